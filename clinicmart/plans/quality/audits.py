"""Audits of referential integrity and of the manually entered first-visit flag."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from clinicmart.functions.amounts import sum_or_zero
from clinicmart.functions.base import all_not_null, first_match
from clinicmart.schemas import ROW_ORDER

# Foreign keys of the reporting model, as (referencing table, key column, dimension table).
FOREIGN_KEYS = (
    ("appointments", "clinic_id", "clinics"),
    ("appointments", "treatment_id", "treatments"),
    ("visits", "patient_id", "patients"),
    ("visits", "clinic_id", "clinics"),
    ("visits", "treatment_id", "treatments"),
    ("patients", "clinic_id", "clinics"),
    ("marketing_funnel", "channel", "channels"),
)
AUDITED_TABLES = tuple(
    dict.fromkeys(
        name for table, _, dimension in FOREIGN_KEYS for name in (table, dimension)
    )
)


def audit_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run :func:`audit_foreign_key` on every foreign key of the reporting model, returning one row for each."""
    results = (
        audit_foreign_key(tables[table], tables[dimension], key).select(
            lit(f"{table}.{key}").alias("relation"), "*"
        )
        for table, key, dimension in FOREIGN_KEYS
    )
    return reduce(DataFrame.unionByName, results)


def audit_foreign_key(table: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return a single row with counts of null keys, orphan rows and keys, and unreferenced dimension rows.

    Both sides are unioned and counted per key in one aggregation, avoiding a join that a hot key could skew.
    """
    references = table.select(key, lit(True).alias("refers"))
    combined = references.unionByName(dimension.select(key, lit(False).alias("refers")))
    counts = combined.groupBy(key).agg(
        count_if("refers").alias("uses"), count_if(~col("refers")).alias("entries")
    )
    is_orphan = all_not_null(key) & (col("entries") == 0)
    return counts.agg(
        sum_or_zero("uses").alias("total_rows"),
        sum_or_zero("uses", where=~all_not_null(key)).alias("null_rows"),
        sum_or_zero("uses", where=is_orphan).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
        sum_or_zero("entries", where=~all_not_null(key) | (col("uses") == 0)).alias(
            "unused_keys"
        ),
    )


def audit_first_visits(appointments: DataFrame) -> DataFrame:
    """Find patients whose first-visit flag is missing, set more than once or not on their earliest appointment."""
    earliest = F.min(
        struct(col("appointment_day").isNull(), "appointment_day", ROW_ORDER)
    )
    patients = (
        appointments.where(all_not_null("patient_id"))
        .groupBy("patient_id")
        .agg(
            count_if("is_first_visit").alias("flagged_rows"),
            F.min(when(col("is_first_visit"), col(ROW_ORDER))).alias(
                "first_flagged_row"
            ),
            earliest[ROW_ORDER].alias("earliest_row"),
        )
    )
    issue = first_match(
        [
            (col("flagged_rows") == 0, "none_flagged"),
            (col("flagged_rows") > 1, "several_flagged"),
            (col("first_flagged_row") != col("earliest_row"), "not_earliest"),
        ]
    )
    return patients.select(
        "patient_id", issue.alias("issue"), *patients.columns[1:]
    ).where(all_not_null("issue"))
