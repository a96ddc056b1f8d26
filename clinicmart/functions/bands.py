"""Bucketing for lead time, age and customer value, and the segments used for weighted sampling."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from clinicmart.functions.base import ColumnOrName, as_column, first_match

# Bin edges and labels expected by the dashboards. The labels use en dashes.
LEAD_TIME_EDGES = (-1, 0, 7, 30, 9999)
LEAD_TIME_LABELS = ("Same day", "1–7 days", "8–30 days", "30+ days")
AGE_EDGES = (17, 29, 44, 59, 120)
AGE_LABELS = ("18–29", "30–44", "45–59", "60+")
OUT_OF_RANGE_LABEL = "nan"

# Minimum RFM score for each value tier, highest tier first.
VALUE_TIERS = ((10, "Champion"), (7, "Loyalist"), (5, "At-Risk"), (0, "Lost"))

# Exclusive upper age bound for each treatment-preference segment. These labels use plain hyphens.
AGE_SEGMENTS = ((30, "18-29"), (45, "30-44"), (60, "45-59"))
OLDEST_SEGMENT = "60+"


def band(
    value: ColumnOrName,
    edges: Sequence[float],
    labels: Sequence[str],
    default: str = OUT_OF_RANGE_LABEL,
) -> Column:
    """Return the label of the right-closed bin containing ``value``, or ``default`` if null or out of range."""
    value = as_column(value)
    intervals = zip(edges[:-1], edges[1:], labels, strict=True)
    return first_match(
        (((value > low) & (value <= high), label) for low, high, label in intervals),
        default,
    )


def lead_time_bucket(lead_days: ColumnOrName = "booking_lead_days") -> Column:
    """Bucket the booking lead time, treating null as a same-day booking."""
    return band(
        coalesce(as_column(lead_days), lit(0)), LEAD_TIME_EDGES, LEAD_TIME_LABELS
    )


def age_band(age: ColumnOrName = "age") -> Column:
    """Return the adult age band used in reports. Minors and invalid ages get the out-of-range label."""
    return band(age, AGE_EDGES, AGE_LABELS)


def age_segment(age: ColumnOrName = "age") -> Column:
    """Return the treatment-preference segment. The outer segments are unbounded, and null maps to the oldest."""
    return first_match(
        ((as_column(age) < upper_bound, label) for upper_bound, label in AGE_SEGMENTS),
        OLDEST_SEGMENT,
    )


def channel_segment(
    gender: ColumnOrName = "gender",
    age: ColumnOrName = "age",
    scholarship: ColumnOrName = "scholarship",
) -> Column:
    """Return the marketing segment of the first matching rule."""
    return first_match(
        [
            ((as_column(gender) == "F") & (as_column(age) < 40), "young_female"),
            (as_column(scholarship) == 1, "scholarship"),
        ],
        otherwise="default",
    )


def value_tier(rfm_score: ColumnOrName) -> Column:
    """Return the value tier for an RFM score, or null if the score is null."""
    return first_match(
        (as_column(rfm_score) >= min_score, tier) for min_score, tier in VALUE_TIERS
    )


def priority_sort_key(value: ColumnOrName, priorities: Sequence[str]) -> Column:
    """Build a sort key that puts the values in ``priorities`` first, in the given order, and all others last."""
    return first_match(
        ((as_column(value) == item, rank) for rank, item in enumerate(priorities)),
        len(priorities),
    )
