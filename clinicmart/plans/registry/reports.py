"""Summary metrics for sanity-checking the clinic network's data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    lit,
    sort_array,
    struct,
)

from clinicmart.functions.amounts import safe_divide, sum_dollars, sum_or_zero
from clinicmart.functions.base import all_not_null
from clinicmart.operators.columns import add_missing_columns, combine_single_row_tables
from clinicmart.operators.grouping import report_row_number


def summarize_network(
    patients: DataFrame, visits: DataFrame, funnel: DataFrame
) -> DataFrame:
    """Summarize row counts, revenue, months and conversion rates in one row, without deduplicating the inputs."""
    leads, consultations, new_patients = map(
        sum_or_zero, ("leads", "consultations", "new_patients")
    )
    funnel_metrics = funnel.agg(
        count_distinct("yearmonth").alias("funnel_months"),
        safe_divide(consultations, leads).alias("lead_to_consult"),
        safe_divide(new_patients, consultations).alias("consult_to_patient"),
    )
    totals = combine_single_row_tables(
        visits.agg(count("*").alias("n_visits"), sum_dollars().alias("total_revenue")),
        patients.agg(count("*").alias("n_patients")),
        funnel_metrics,
    )
    visits_per_patient = safe_divide("n_visits", "n_patients").alias(
        "visits_per_patient"
    )
    return totals.select(
        "n_patients",
        "n_visits",
        visits_per_patient,
        "total_revenue",
        *funnel_metrics.columns
    )


def break_down_network(visits: DataFrame, patients: DataFrame) -> DataFrame:
    """Count visits per clinic, ranked by clinic ID, and patients per channel, ranked by descending count."""

    def count_by(
        df: DataFrame, column: str, breakdown: str, *sort_keys: Column
    ) -> DataFrame:
        counts = (
            df.where(all_not_null(column))
            .groupBy(col(column).alias("label"))
            .agg(count("*").alias("n_rows"))
        )
        return counts.select(
            lit(breakdown).alias("breakdown"),
            "*",
            report_row_number(*sort_keys, "label").alias("sort_pos"),
        )

    return count_by(visits, "clinic_id", "visits_per_clinic").unionByName(
        count_by(
            patients, "acquisition_channel", "patients_per_channel", desc("n_rows")
        )
    )


def list_category_members(treatments: DataFrame, visits: DataFrame) -> DataFrame:
    """List each category's treatments and their distinct visit counts, sorted by catalog position, then by ID."""
    treatments = add_missing_columns(treatments, {"catalog_pos": "int"}, "treatments")
    visit_counts = visits.groupBy("treatment_id").agg(
        count_distinct("visit_id").alias("given")
    )
    member = struct(
        "catalog_pos", "treatment_id", coalesce("given", lit(0)).alias("given")
    )
    members = sort_array(collect_list(member))
    return (
        treatments.join(visit_counts, "treatment_id", "left")
        .groupBy("category")
        .agg(
            members["treatment_id"].alias("treatment_ids"),
            members["given"].alias("visit_counts"),
        )
    )
