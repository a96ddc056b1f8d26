"""Stratified sampling of patients for campaign control groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from clinicmart.functions.draws import DEFAULT_SEED, random_draw
from clinicmart.operators.ordering import OrderedRows, group_sum, row_number

STRATA = ("clinic_id", "acquisition_channel")


def flag_stratified_sample(
    patients: DataFrame,
    one_in_n: int = 10,
    strata: Sequence[str] = STRATA,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return all patients, with ``in_sample`` true for exactly ``ceil(stratum_size / one_in_n)`` per stratum.

    The patients with the lowest deterministic random values are sampled. Null counts as a separate stratum value.
    """
    randomized = patients.select(
        "patient_id", *strata, random_draw("patient_id", "sample", seed).alias("draw")
    )
    ranked = OrderedRows.of(randomized, strata, ["draw", "patient_id"]).add(
        place=row_number(), stratum_size=group_sum(lit(1))
    )
    in_sample = (col("place") - 1) * one_in_n < col("stratum_size")
    return ranked.rows().select(
        "patient_id", *strata, "stratum_size", in_sample.alias("in_sample")
    )
