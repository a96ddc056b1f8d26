"""Call lists of patients overdue for a repeat treatment, based on that treatment's median gap between visits."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_add,
    datediff,
    explode,
    lit,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from clinicmart.functions.base import all_not_null
from clinicmart.operators.joins import broadcast_if_small
from clinicmart.operators.ordering import OrderedRows, row_number
from clinicmart.runtime.scratch import materialize
from clinicmart.sources.outputs import write_table


def write_call_lists(
    visits: DataFrame, patients: DataFrame, as_of: date, output_dir: str
) -> DataFrame:
    """Write all call lists to ``recall_list``, sorted by clinic and call order, and return the table read back."""
    overdue = materialize(find_overdue_patients(visits, patients, as_of))
    return write_table(
        overdue.orderBy("clinic_id", "call_order"), output_dir, "recall_list"
    )


def find_overdue_patients(
    visits: DataFrame, patients: DataFrame, as_of: date
) -> DataFrame:
    """Return registered patients with a treatment due after their latest visit and before ``as_of``.

    Each row shows the patient's most recently due treatment. Within a clinic, the least overdue are called first.
    The ``collect_set`` per patient and treatment holds at most one entry per day, so it is bounded even for hot keys.
    """
    visit_dates = sort_array(collect_set("visit_date"))
    treatment_history = materialize(
        visits.where(
            all_not_null("patient_id", "treatment_id") & (col("visit_date") <= as_of)
        )
        .groupBy("patient_id", "treatment_id")
        .agg(visit_dates.alias("days"), F.max("visit_date").alias("last_date"))
        .join(patients, "patient_id", "left_semi")
    )
    due_date = date_add("last_date", "usual_gap_days")
    days_overdue = datediff(lit(as_of), due_date).alias("days_overdue")
    details = struct(
        days_overdue,
        "treatment_id",
        "last_date",
        "usual_gap_days",
        due_date.alias("due_date"),
    )
    overdue = (
        treatment_history.join(
            broadcast_if_small(_compute_median_gaps(treatment_history)),
            "treatment_id",
            "left",
        )
        .groupBy("patient_id")
        .agg(
            F.min(when(due_date < as_of, details)).alias("latest"),
            F.max("last_date").alias("last_seen"),
        )
        .where(col("latest.due_date") > col("last_seen"))
        .join(patients, "patient_id")
        .select("patient_id", "clinic_id", "email", "latest.*")
    )
    ordered = OrderedRows.of(
        materialize(overdue), ["clinic_id"], ["days_overdue", "patient_id"]
    )
    output_columns = [name for name in overdue.columns if name != "days_overdue"]
    return (
        ordered.add(call_order=row_number())
        .rows()
        .select(*output_columns, "days_overdue", "call_order")
    )


def _compute_median_gaps(treatment_history: DataFrame) -> DataFrame:
    """Compute each treatment's lower median gap between visits from cumulative gap counts."""
    gaps = zip_with(
        F.slice("days", 2, size("days")),
        "days",
        lambda end, start: datediff(end, start),
    )
    gap_rows = treatment_history.select(
        "treatment_id", explode(gaps).alias("gap")
    ).where(all_not_null("gap"))
    window = Window.partitionBy("treatment_id")
    reaches_median = 2 * F.sum("count").over(window.orderBy("gap")) >= F.sum(
        "count"
    ).over(window)
    gap_counts = (
        gap_rows.groupBy("treatment_id", "gap")
        .count()
        .withColumn("past_half", reaches_median)
    )
    return (
        gap_counts.where("past_half")
        .groupBy("treatment_id")
        .agg(F.min("gap").alias("usual_gap_days"))
    )
