"""Tests for data quality validation and reconciliation checks."""

import pytest
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    concat_ws,
    lit,
    sha2,
    when,
)

from clinicmart.operators import grouping
from clinicmart.operators.columns import MissingColumnsError
from clinicmart.plans.marts import queries as marts
from clinicmart.plans.quality.reconciliation import ReconciliationError, reconcile
from clinicmart.plans.quality.validation import explode_rule_violations, validate
from clinicmart.sources.tables import read_table
from tests.support import assert_same_rows, counted_work, make_table, collect_tuples


def test_every_row_is_written_once_as_clean_or_quarantined(spark, tiny_dir, tmp_path):
    appointments = read_table(spark, tiny_dir, "appointments")
    clean, quarantine = validate(appointments, str(tmp_path)).tables.values()
    assert clean.dtypes == appointments.dtypes
    assert all(row.broken_rules for row in quarantine.collect())
    assert sorted(
        row.row_ord for row in clean.collect() + quarantine.collect()
    ) == sorted(row.row_ord for row in appointments.collect())


@pytest.mark.usefixtures("as_on_a_cluster")
def test_rows_with_unique_ids_are_not_shuffled(spark, tmp_path):
    # Add a synthetic, incompressible 1 kB note so that shuffling full rows shows up in the shuffle size.
    note = concat(*(sha2(concat_ws(":", "id", lit(salt)), 512) for salt in range(8)))
    df = spark.range(0, 4000, 1, 2).select(
        col("id").alias("row_ord"),
        (col("id") % 3980).alias("appointment_id"),
        note.alias("booking_note"),
    )
    appointments = df.unionByName(
        make_table(spark, "appointments", []), allowMissingColumns=True
    )
    with counted_work(spark, tmp_path / "work") as metrics:
        quarantine = validate(appointments, str(tmp_path)).tables["quarantine"]

    assert 0 < metrics["bytes_shuffled"] < 4000 * 1024 / 10
    duplicates = explode_rule_violations(quarantine).where(col("rule") == "repeated_id")
    assert sorted(row.row_ord for row in duplicates.collect()) == list(
        range(3980, 4000)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("filter_words", [1, grouping.FILTER_WORDS])
def test_flags_only_later_rows_with_same_non_null_id_as_duplicates(
    spark, tmp_path, monkeypatch, filter_words
):
    monkeypatch.setattr(grouping, "FILTER_WORDS", filter_words)
    null_id_rows = [(1, None, False), (2, None, False)]
    duplicate_rows = [(3, 7, False), (3, 7, False), (4, 7, True), (4, 7, True)]
    null_order_rows = [(None, 8, False), (5, 8, False), (None, 9, False)]
    expected = [
        *null_id_rows,
        *duplicate_rows,
        *null_order_rows,
        *((key, key, False) for key in range(100, 200)),
    ]
    expected += [(key + 100, key, True) for key in range(100, 150)]
    df = make_table(
        spark,
        "appointments",
        [{"row_ord": pos, "appointment_id": key} for pos, key, _ in expected],
    )

    quarantine = validate(df, str(tmp_path)).tables["quarantine"]
    actual = quarantine.select(
        "row_ord", "appointment_id", array_contains("broken_rules", "repeated_id")
    )
    assert_same_rows(collect_tuples(actual), expected)


def test_validation_error_lists_missing_columns(spark, tiny_dir, tmp_path):
    with pytest.raises(MissingColumnsError, match="no_show, age$"):
        validate(
            read_table(spark, tiny_dir, "appointments").drop("age", "no_show"),
            str(tmp_path),
        )


def test_reconciliation_detects_one_cent_revenue_mismatch(spark, tiny_dir):
    fact, patients, funnel = (
        build(spark, tiny_dir)
        for build in (marts.fact_appointments, marts.dim_patients, marts.monthly_funnel)
    )
    one_cent = when(col("patient_id") == patients.first().patient_id, 0.01).otherwise(0)
    tampered = patients.withColumn(
        "lifetime_revenue", col("lifetime_revenue") + one_cent
    )
    with pytest.raises(ReconciliationError, match="dim_patients has revenue_cents"):
        reconcile(read_table(spark, tiny_dir, "appointments"), fact, tampered, funnel)
