"""Individual assignment steps of the enrichment pipeline.

Appointment-level sampling is keyed by row position in the log and patient-level sampling by
patient id, so results are stable across reruns and when other rows are added or removed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, when

from clinicmart.functions import draws
from clinicmart.functions.amounts import round_half_even
from clinicmart.functions.bands import age_segment, channel_segment
from clinicmart.functions.base import all_not_null
from clinicmart.functions.cleaning import replace_if_no_show
from clinicmart.functions.draws import DEFAULT_SEED
from clinicmart.functions.text import compose_email
from clinicmart.operators.grouping import first_non_null
from clinicmart.operators.joins import broadcast_if_small
from clinicmart.operators.weighted import assign_by_hash, draw_weighted
from clinicmart.plans.enrichment.presets import CLINIC_WEIGHTS
from clinicmart.schemas import ROW_ORDER

PREMIUM_SURCHARGE = 1.15
PRICE_SPREAD = 0.08
LOWEST_PRICE_FACTOR = 0.75
HIGHEST_PRICE_FACTOR = 1.30
SATISFACTION_PROBABILITIES = {3.0: 0.10, 4.0: 0.45, 5.0: 0.45}


def assign_patient_slots(
    log: DataFrame, weights: Sequence[float] = CLINIC_WEIGHTS
) -> DataFrame:
    """Return each patient's hash bucket and weighted slot, with the id read as an integer and as a float.

    The two hash differently, which shows who would be reassigned to another clinic if an export changed its id type.
    """
    slot_weights = dict(enumerate(weights, start=1))
    bucket_columns = {
        "hash_bucket": draws.hash_bucket(draws.key_to_string("patient_id")),
        "float_bucket": draws.hash_bucket(
            draws.key_to_string("patient_id", as_float=True)
        ),
    }
    patients = (
        log.where(all_not_null("patient_id"))
        .select("patient_id")
        .distinct()
        .withColumns(bucket_columns)
    )
    return patients.select(
        "patient_id",
        "hash_bucket",
        draws.weighted_choice("hash_bucket", slot_weights, draws.HASH_BUCKETS).alias(
            "slot"
        ),
        "float_bucket",
        draws.weighted_choice("float_bucket", slot_weights, draws.HASH_BUCKETS).alias(
            "float_slot"
        ),
    )


def with_clinic(
    rows: DataFrame, choice_weights: DataFrame, ids_as_floats: bool = False
) -> DataFrame:
    """Add ``clinic_id`` by hashing the patient id, so a patient is always assigned the same clinic."""
    hash_key = draws.key_to_string("patient_id", ids_as_floats)
    return assign_by_hash(
        rows, _filter_weights_by_kind(choice_weights, "clinic"), "clinic_id", hash_key
    )


def with_treatment(
    log: DataFrame, choice_weights: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``treatment_id``, sampled using the weights for the row's age segment."""
    return draw_weighted(
        log,
        _filter_weights_by_kind(choice_weights, "treatment"),
        "treatment_id",
        ROW_ORDER,
        seed,
        age_segment(),
    )


def with_channel(
    log: DataFrame, choice_weights: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``acquisition_channel``, sampled per appointment using the weights for its marketing segment."""
    channel_weights = _filter_weights_by_kind(choice_weights, "channel")
    return draw_weighted(
        log, channel_weights, "acquisition_channel", ROW_ORDER, seed, channel_segment()
    )


def satisfaction_score(seed: int = DEFAULT_SEED) -> Column:
    """Return a sampled satisfaction score for attended appointments and null for no-shows."""
    random_value = draws.random_draw(ROW_ORDER, "satisfaction", seed)
    return replace_if_no_show(
        draws.weighted_choice(
            random_value, SATISFACTION_PROBABILITIES, draws.MAX_RANDOM_DRAW
        )
    )


def list_price() -> Column:
    """Return ``base_price``, with a surcharge applied when ``clinic_tier`` is premium."""
    return col("base_price") * when(
        col("clinic_tier") == "premium", PREMIUM_SURCHARGE
    ).otherwise(1.0)


def billed_price(seed: int = DEFAULT_SEED) -> Column:
    """Return the list price with clipped Gaussian noise, rounded to cents, or zero for no-shows."""
    noise = 1 + PRICE_SPREAD * draws.standard_normal(ROW_ORDER, "price", seed)
    factor = least(greatest(noise, lit(LOWEST_PRICE_FACTOR)), lit(HIGHEST_PRICE_FACTOR))
    return replace_if_no_show(round_half_even(list_price() * factor, 2), 0.0)


def price_appointments(
    appointments: DataFrame, treatments: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute each appointment's list and billed prices from the catalog, ignoring recorded revenue."""
    prices = broadcast_if_small(treatments.select("treatment_id", "base_price"))
    return appointments.join(prices, "treatment_id", "left").select(
        ROW_ORDER,
        list_price().alias("list_price"),
        billed_price(seed).alias("priced_usd"),
    )


def get_first_occurrences(log: DataFrame) -> DataFrame:
    """Return each patient's ``first_row`` in the log and the ``name_pool`` for their first non-null gender.

    Rows with a null patient id are grouped as one patient.
    """
    return log.groupBy("patient_id").agg(
        F.min(ROW_ORDER).alias("first_row"),
        when(first_non_null(col("gender") == "F"), "F")
        .otherwise("other")
        .alias("name_pool"),
    )


def email_number(seed: int = DEFAULT_SEED) -> Column:
    """Return the numeric part of a patient's synthetic email address."""
    return draws.uniform_int("patient_id", "email number", 10, 999, seed)


def with_pseudonym(
    patients: DataFrame, choice_weights: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a synthetic ``first_name``, ``last_name`` and ``email`` to rows with ``patient_id`` and ``name_pool``."""
    for kind, segment in (
        ("first_name", col("name_pool")),
        ("last_name", None),
        ("domain", None),
    ):
        patients = draw_weighted(
            patients,
            _filter_weights_by_kind(choice_weights, kind),
            kind,
            "patient_id",
            seed,
            segment,
        )
    email = compose_email("first_name", "last_name", email_number(seed), "domain")
    return patients.withColumn("email", email).drop("domain")


def pseudonymize(
    log: DataFrame, choice_weights: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate one synthetic identity per patient in the log."""
    return with_pseudonym(
        get_first_occurrences(log.where(all_not_null("patient_id"))).drop("first_row"),
        choice_weights,
        seed,
    )


def _filter_weights_by_kind(choice_weights: DataFrame, kind: str) -> DataFrame:
    return choice_weights.where(col("kind") == kind)
