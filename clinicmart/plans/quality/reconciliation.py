"""Reconciliation checks that the marts are consistent with the source log and with each other."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, struct

from clinicmart.functions.amounts import cents, cents_to_dollars, sum_or_zero
from clinicmart.functions.base import all_not_null
from clinicmart.functions.cleaning import to_flag, is_attended
from clinicmart.operators.columns import aggregate_to_rows, rename_case_sensitive
from clinicmart.plans.marts.funnel import has_funnel_keys
from clinicmart.runtime.scratch import checkpoint
from clinicmart.schemas import EXPORT_HEADERS
from clinicmart.sources.outputs import read_back
from clinicmart.sources.tables import find_tables


class ReconciliationError(RuntimeError):
    """Raised when an output and the rows excluded from it do not add up to the input."""


def reconcile_written(log: DataFrame, marts_folder: str) -> DataFrame:
    """Read the marts in ``marts_folder`` and reconcile them against their source log."""
    spark = log.sparkSession
    paths = find_tables(
        spark, marts_folder, ("fact_appointments", "dim_patients", "agg_monthly_funnel")
    )
    return reconcile(
        log,
        *(
            rename_case_sensitive(read_back(spark, path), EXPORT_HEADERS)
            for path in paths
        ),
    )


def reconcile(
    log: DataFrame, fact: DataFrame, patients: DataFrame, funnel: DataFrame
) -> DataFrame:
    """Return one row per mart with its totals and the count and revenue of the log rows it excludes.

    Raises :class:`ReconciliationError` if a mart's appointments, attendance or revenue, plus those of
    its excluded rows, do not match the log's totals.
    """
    marts = {
        "fact_appointments": (
            fact,
            _totals_struct(
                to_flag(all_not_null("appointment_id")),
                1 - col("no_show"),
                "revenue_usd",
            ),
        ),
        "dim_patients": (
            patients,
            _totals_struct(
                col("total_appointments"), col("attended_visits"), "lifetime_revenue"
            ),
        ),
        "agg_monthly_funnel": (
            funnel,
            _totals_struct(col("total_leads"), col("attended"), "total_revenue"),
        ),
    }
    exclusion_filters = {
        "fact_appointments": lit(False),
        "dim_patients": ~all_not_null("patient_id"),
        "agg_monthly_funnel": ~has_funnel_keys(),
    }

    def build_log_totals(where: Column | None = None) -> Column:
        return _totals_struct(
            to_flag(all_not_null("appointment_id")),
            to_flag(is_attended()),
            "revenue_usd",
            where,
        )

    log_aggs = {
        mart: {
            "left_out_rows": count_if(where),
            "left_out": build_log_totals(where),
            "whole": build_log_totals(),
        }
        for mart, where in exclusion_filters.items()
    }
    mart_totals = (
        df.agg(lit(mart).alias("mart"), totals.alias("built"))
        for mart, (df, totals) in marts.items()
    )
    report = checkpoint(
        reduce(DataFrame.unionByName, mart_totals).join(
            aggregate_to_rows(log, "mart", log_aggs), "mart"
        )
    )

    for row in report.take(len(marts)):
        for measure, expected in row.whole.asDict().items():
            if row.built[measure] + row.left_out[measure] != expected:
                raise ReconciliationError(
                    f"{row.mart} has {measure} {row.built[measure]} and leaves out {row.left_out[measure]}, "
                    f"but the log has {expected}"
                )
    return report.select(
        "mart",
        "built.appointments",
        "built.attended",
        cents_to_dollars(col("built.revenue_cents")).alias("revenue"),
        "left_out_rows",
        cents_to_dollars(col("left_out.revenue_cents")).alias("left_out_revenue"),
    )


def _totals_struct(
    appointments: Column,
    attended: Column,
    revenue_column: str,
    where: Column | None = None,
) -> Column:
    return struct(
        sum_or_zero(appointments, where).alias("appointments"),
        sum_or_zero(attended, where).alias("attended"),
        sum_or_zero(cents(revenue_column), where).alias("revenue_cents"),
    )
