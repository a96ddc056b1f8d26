"""One query per pipeline step, each reading from a directory of input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    lit,
)

from clinicmart.functions import amounts, bands, cleaning, dates, draws, text
from clinicmart.functions.base import alias_columns, all_not_null
from clinicmart.operators import columns, grouping, joins, ordering, quantiles
from clinicmart.periods import LAST_DAY
from clinicmart.plans.enrichment import assignments, catalogs
from clinicmart.plans.marketing import planning
from clinicmart.plans.marts import cohorts, dimensions, fact, rfm, star_schema
from clinicmart.runtime.scratch import scratch_folder
from clinicmart.schemas import ROW_ORDER, TABLES, TIME_COLUMNS
from clinicmart.sources import outputs
from clinicmart.sources.tables import read_table, read_tables

# Inputs and outputs


def load_required_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each mart input table, or raise an error listing all missing tables."""
    return _build_input_manifest(spark, data_dir, *star_schema.INPUTS)


def table_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of every input table."""
    return _build_input_manifest(spark, data_dir, *TABLES)


def catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the preset clinics with the number of patients each would be assigned from the raw appointments."""
    preset_catalogs = catalogs.build_preset_catalogs(spark)
    patients = (
        read_table(spark, data_dir, "appointments_raw")
        .where(all_not_null("patient_id"))
        .select("patient_id")
        .distinct()
    )
    patient_counts = (
        assignments.with_clinic(patients, preset_catalogs.choice_weights)
        .groupBy("clinic_id")
        .agg(count("*").alias("patients"))
    )
    return (
        preset_catalogs.clinics.select("clinic_id", "tier")
        .join(patient_counts, "clinic_id", "left")
        .fillna(0)
    )


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the appointments as CSV to a scratch directory and return the table read back."""
    appointments = columns.replace_nans_with_nulls(
        read_table(spark, data_dir, "appointments")
    )
    return outputs.write_table(
        appointments, scratch_folder(spark, "export"), "appointments"
    )


# Cleaning


def encode_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each row's no-show and first-visit flags as 0 or 1."""
    is_no_show = cleaning.is_no_show()
    return _select_per_row(
        spark,
        data_dir,
        no_show=cleaning.to_flag(is_no_show),
        is_first_visit=cleaning.to_flag("is_first_visit"),
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's revenue, satisfaction score and lead days, with missing values handled as in the fact table."""
    cleaned = fact.clean_appointments(read_table(spark, data_dir, "appointments"))
    return cleaned.select(
        ROW_ORDER, "revenue_usd", "satisfaction_score", "booking_lead_days"
    )


def clamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's recorded age and that age clamped to a minimum of 0."""
    return _select_per_row(
        spark, data_dir, recorded_age=col("age"), age=cleaning.clamp("age", low=0)
    )


def add_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the missing load date to the raw appointments as a null column, with a warning."""
    return columns.add_missing_columns(
        read_table(spark, data_dir, "appointments_raw"),
        {"loaded_on": "date"},
        "the raw log",
    )


def prune_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the personally identifying columns from the appointments."""
    return fact.drop_identity_columns(
        columns.replace_nans_with_nulls(read_table(spark, data_dir, "appointments"))
    )


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the appointments to attended first visits."""
    first_visits = read_table(spark, data_dir, "appointments").where(
        cleaning.is_attended() & col("is_first_visit")
    )
    return first_visits.select(ROW_ORDER, "patient_id", "clinic_id", "appointment_day")


def mask_no_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's revenue and satisfaction score, with zero revenue and a null score for no-shows."""
    revenue = cleaning.nan_to_null("revenue_usd")
    score = cleaning.nan_to_null("satisfaction_score")
    return _select_per_row(
        spark,
        data_dir,
        revenue_usd=cleaning.replace_if_no_show(revenue, 0.0),
        satisfaction_score=cleaning.replace_if_no_show(score),
    )


# Labels


def lead_time_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's booking lead time bucket."""
    return _select_per_row(spark, data_dir, lead_time_bucket=bands.lead_time_bucket())


def age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's reporting age band."""
    return _select_per_row(spark, data_dir, age_band=bands.age_band())


def age_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's age-based treatment preference segment."""
    return _select_per_row(spark, data_dir, age_segment=bands.age_segment())


def rule_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's marketing segment."""
    return _select_per_row(spark, data_dir, channel_segment=bands.channel_segment())


def value_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients per observed RFM score and value tier."""
    segments = rfm.segment_patients(read_table(spark, data_dir, "appointments"))
    return segments.groupBy("rfm_score", "ltv_tier").agg(count("*").alias("patients"))


def capitalize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capitalize each row's clinic tier for display."""
    return _select_per_row(spark, data_dir, tier_label=text.capitalize("clinic_tier"))


def compose_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an undeliverable email address for each registered patient, for test copies of the registry."""
    names = map(text.without_spaces, ("first_name", "last_name"))
    email = text.compose_email(*names, assignments.email_number(), lit("example.com"))
    return read_table(spark, data_dir, "patients").select(
        "patient_id", email.alias("email")
    )


def hash_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hash bucket of each row's patient ID, which determines the clinic assignment."""
    return _select_per_row(
        spark,
        data_dir,
        hash_bucket=draws.hash_bucket(draws.key_to_string("patient_id")),
    )


# Dates and timestamps


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's scheduled and appointment timestamps, returning null for unparseable values."""
    timestamps = (dates.parse_time(name).alias(name) for name in TIME_COLUMNS)
    return read_table(spark, data_dir, "appointments_raw").select(
        ROW_ORDER, *timestamps
    )


def booking_lead_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw row's lead time in floored 24-hour periods and in calendar days."""
    return parse_timestamps(spark, data_dir).select(
        ROW_ORDER,
        dates.booking_lead_days(*TIME_COLUMNS).alias("booking_lead_days"),
        dates.booking_lead_days(*TIME_COLUMNS, calendar_days=True).alias(
            "calendar_lead_days"
        ),
    )


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension with calendar attributes for each distinct appointment date."""
    days = read_table(spark, data_dir, "appointments").select(
        dates.to_calendar_date("appointment_day").alias("day")
    )
    return (
        days.where(all_not_null("day"))
        .distinct()
        .select(*alias_columns(dates.calendar_parts("day")))
    )


def years_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many years each row's clinic had been open on the appointment date."""
    appointments, clinics = read_tables(spark, data_dir, "appointments", "clinics")
    opening_dates = joins.broadcast_if_small(
        clinics.select("clinic_id", dates.parse_time("opened_date").alias("opened"))
    )
    years = dates.years_between("opened", "appointment_day")
    return appointments.join(opening_dates, "clinic_id", "left").select(
        ROW_ORDER, years.alias("years_open")
    )


def month_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's appointment month and the number of months from it to the load date."""
    month = dates.to_month_index("appointment_day")
    return _select_per_row(
        spark,
        data_dir,
        yearmonth=dates.month_label(month),
        months_to_load=dates.to_month_index("loaded_on") - month,
    )


def month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each campaign into one row per active month."""
    months = planning.explode_campaign_months(
        read_table(spark, data_dir, "campaigns"), LAST_DAY
    )
    return months.select("campaign_id", dates.month_start("month").alias("month_start"))


# Lookups


def dimension_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current catalog attributes of each row's treatment."""
    appointments, treatments = read_tables(
        spark, data_dir, "appointments", "treatments"
    )
    joined = appointments.select(ROW_ORDER, "treatment_id").join(
        joins.broadcast_if_small(treatments), "treatment_id", "left"
    )
    return joined.select(ROW_ORDER, "treatment_name", "category", "base_price")


def optional_attribute_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the monthly rent of each row's clinic."""
    return fact.attach_rent(
        *read_tables(spark, data_dir, "appointments", "clinics")
    ).select(ROW_ORDER, fact.RENT)


def membership_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rows whose clinic is listed as premium in the catalog."""
    appointments, clinics = read_tables(spark, data_dir, "appointments", "clinics")
    premium = joins.broadcast_if_small(
        clinics.where(col("tier") == "premium").select("clinic_id", "tier")
    )
    return appointments.join(premium, "clinic_id", "left").select(
        ROW_ORDER, all_not_null("tier").alias("is_premium")
    )


def first_visit_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each patient's first row in the raw appointments, by source row order."""
    raw = read_table(spark, data_dir, "appointments_raw")
    joined = joins.join_lookup(
        raw,
        assignments.get_first_occurrences(raw).drop("name_pool"),
        ["patient_id"],
        [ROW_ORDER],
    )
    return joined.select(
        ROW_ORDER, (col(ROW_ORDER) == col("first_row")).alias("is_first_visit")
    )


def attach_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the cohort month of each row's patient."""
    appointments = read_table(spark, data_dir, "appointments")
    joined = joins.join_lookup(
        appointments,
        cohorts.patient_cohorts(appointments).select("patient_id", "cohort"),
        ["patient_id"],
        [ROW_ORDER],
    )
    return joined.select(ROW_ORDER, dates.month_label("cohort").alias("cohort_month"))


def attach_cohort_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active patients per cohort and month, with the cohort size used as the retention denominator."""
    cohort_activity = cohorts.cohort_cells(read_table(spark, data_dir, "appointments"))
    return cohort_activity.withColumns(
        {name: dates.month_label(name) for name in ("cohort", "month")}
    )


def attach_as_of_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's first and last appointment times, with the latest time overall as ``as_of``."""
    as_of = (
        read_table(spark, data_dir, "appointments")
        .agg(F.max("appointment_day"))
        .scalar()
    )
    return activity_span(spark, data_dir).withColumn("as_of", as_of)


# Per-patient aggregations


def first_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first non-null value of every attribute for each patient."""
    return _aggregate_per_patient(
        spark,
        data_dir,
        **{
            name: grouping.first_non_null(name)
            for name in dimensions.PATIENT_ATTRIBUTES
        }
    )


def activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's first and last appointment times, including no-shows."""
    return _aggregate_per_patient(
        spark,
        data_dir,
        first_seen=F.min("appointment_day"),
        last_seen=F.max("appointment_day"),
    )


def recency_tenure_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's recency (since last appointment) and tenure (first to last) in whole days."""
    return attach_as_of_date(spark, data_dir).select(
        "patient_id",
        dates.elapsed_days("last_seen", "as_of").alias("recency_days"),
        dates.elapsed_days("first_seen", "last_seen").alias("tenure_days"),
    )


def grouped_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's row count, non-null appointment ID count and total revenue."""
    return _aggregate_per_patient(
        spark,
        data_dir,
        n_rows=count("*"),
        appointments=count("appointment_id"),
        revenue=amounts.sum_dollars(),
    )


def conditional_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each patient's attended appointments and no-shows."""
    return _aggregate_per_patient(
        spark,
        data_dir,
        attended=count_if(cleaning.is_attended()),
        no_shows=count_if(cleaning.is_no_show()),
    )


def conditional_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded mean of each patient's positive revenue amounts."""
    return _aggregate_per_patient(
        spark, data_dir, avg_spend=amounts.mean_positive_dollars()
    )


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each patient's positive revenue amounts, rounded half-even to the cent."""
    return _aggregate_per_patient(
        spark,
        data_dir,
        avg_spend=amounts.round_half_even(amounts.mean_positive_dollars(), 2),
    )


def percent_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's show-up rate as a percentage."""
    return _aggregate_per_patient(
        spark,
        data_dir,
        show_up_rate_pct=amounts.percent_rate(
            count_if(cleaning.is_attended()), count("*")
        ),
    )


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct treatment categories each patient has booked."""
    return _aggregate_per_patient(
        spark, data_dir, treatment_diversity=count_distinct("treatment_category")
    )


# Sorting, ranking and distributions


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each no-show, gender and clinic tier value as spelled in the appointments."""
    return grouping.label_distribution(
        read_table(spark, data_dir, "appointments"),
        ["no_show", "gender", "clinic_tier"],
    )


def global_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rows by ascending revenue, breaking ties by source row order."""
    revenue = _select_per_row(spark, data_dir, cents=amounts.cents())
    return ordering.add_global_row_number(
        revenue, ["cents", ROW_ORDER], "revenue_rank"
    ).drop("cents")


def quantile_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row a revenue quartile, breaking ties by source row order."""
    revenue = _select_per_row(spark, data_dir, cents=amounts.cents())
    return revenue.select(
        ROW_ORDER,
        quantiles.rank_bins(revenue, ["cents"], ROW_ORDER)["cents"].alias(
            "revenue_quartile"
        ),
    )


def multi_key_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each appointment a sort position by clinic, time and source row order, with nulls last."""
    appointments = read_table(spark, data_dir, "appointments").select(
        "clinic_id", "appointment_day", ROW_ORDER
    )
    return ordering.add_global_row_number(
        appointments,
        [asc_nulls_last(name) for name in appointments.columns],
        "sort_pos",
    )


def priority_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per recorded tier and clinic, ranking premium first and standard second."""
    counts = (
        read_table(spark, data_dir, "appointments")
        .groupBy("clinic_tier", "clinic_id")
        .agg(count("*").alias("n_rows"))
    )
    sort_keys = bands.priority_sort_key("clinic_tier", dimensions.TIER_ORDER), *map(
        asc_nulls_last, ("clinic_id", "clinic_tier")
    )
    return counts.withColumn("sort_pos", grouping.report_row_number(*sort_keys))


def _build_input_manifest(
    spark: SparkSession, data_dir: str, *table_names: str
) -> DataFrame:
    return outputs.table_manifest(
        dict(zip(table_names, read_tables(spark, data_dir, *table_names), strict=True))
    )


def _select_per_row(
    spark: SparkSession, data_dir: str, **expressions: Column
) -> DataFrame:
    return read_table(spark, data_dir, "appointments").select(
        ROW_ORDER, *alias_columns(expressions)
    )


def _aggregate_per_patient(
    spark: SparkSession, data_dir: str, **measures: Column
) -> DataFrame:
    appointments = read_table(spark, data_dir, "appointments")
    return (
        appointments.where(all_not_null("patient_id"))
        .groupBy("patient_id")
        .agg(*alias_columns(measures))
    )
