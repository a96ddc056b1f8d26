"""Catalogs and sampling weights used for enrichment."""

from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, stack

from clinicmart.functions.bands import age_segment, channel_segment
from clinicmart.functions.base import all_not_null
from clinicmart.operators.grouping import report_row_number
from clinicmart.plans.enrichment import presets
from clinicmart.runtime.literals import create_literal_table
from clinicmart.sources.tables import read_tables

CATALOG_TABLES = ("choice_weights", "clinics", "treatments")


class Catalogs(NamedTuple):
    """The three reference tables that describe a clinic network."""

    choice_weights: DataFrame
    clinics: DataFrame
    treatments: DataFrame


def read_catalogs(spark: SparkSession, folder: str) -> Catalogs:
    """Read the catalog tables from a folder."""
    return Catalogs(*read_tables(spark, folder, *CATALOG_TABLES))


def build_preset_catalogs(spark: SparkSession) -> Catalogs:
    """Build the catalogs for the preset clinic network."""
    weights = [
        (weight_id, *entry)
        for weight_id, entry in enumerate(_preset_weights(), start=1)
    ]
    return Catalogs(
        create_literal_table(
            spark,
            weights,
            "weight_id bigint, kind string, segment string, item string, weight double",
        ),
        create_literal_table(spark, presets.CLINICS, presets.CLINIC_SCHEMA),
        create_literal_table(spark, presets.TREATMENTS, presets.TREATMENT_SCHEMA),
    )


def compute_observed_weights(appointments: DataFrame) -> DataFrame:
    """Compute clinic, treatment and channel weights from their frequencies in a real log.

    The result has the same columns as ``choice_weights``, so enrichment can sample from the observed distribution.
    """
    choices = {
        "clinic": (lit("all"), "clinic_id"),
        "treatment": (age_segment(), "treatment_id"),
        "channel": (channel_segment(), "acquisition_channel"),
    }
    stack_args = [
        expr
        for kind, (segment, item) in choices.items()
        for expr in (lit(kind), segment, col(item))
    ]
    counts = (
        appointments.select(
            stack(lit(len(choices)), *stack_args).alias("kind", "segment", "item")
        )
        .where(all_not_null("item"))
        .groupBy("kind", "segment", "item")
        .agg(count("*").alias("weight"))
    )
    return counts.select(
        report_row_number("kind", "segment", "item").alias("weight_id"), "*"
    )


def _preset_weights() -> Iterator[tuple[str, str, str, float]]:
    treatment_ids = [treatment[0] for treatment in presets.TREATMENTS]
    distributions = [
        (
            "clinic",
            "all",
            [clinic[0] for clinic in presets.CLINICS],
            presets.CLINIC_WEIGHTS,
        ),
        *(
            ("treatment", segment, treatment_ids, weights)
            for segment, weights in presets.TREATMENT_WEIGHTS.items()
        ),
        *(
            ("channel", segment, presets.CHANNELS, weights)
            for segment, weights in presets.CHANNEL_WEIGHTS.items()
        ),
        *(
            ("first_name", pool, names, repeat(1.0))
            for pool, names in presets.FIRST_NAMES.items()
        ),
        ("last_name", "all", presets.LAST_NAMES, repeat(1.0)),
        ("domain", "all", presets.DOMAINS, repeat(1.0)),
    ]
    for kind, segment, items, weights in distributions:
        for item, weight in zip(items, weights, strict=False):
            yield kind, segment, item, weight
