"""Ad spend response curves for patient acquisition, and budget reallocation.

A campaign's ad *pressure* (adstock) in a channel is its spend per baseline lead, averaged over the current
and preceding months with decaying weights (carry-over). Its new patients per baseline lead are modelled as
the saturation curve ``floor + lift * pressure / (pressure + half_point)``.

The fit uses observational rather than experimental data, so proposed spend stays close to observed spend.
"""

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    greatest,
    inline,
    least,
    lit,
    regr_slope,
    row_number,
    sequence,
    struct,
    var_pop,
    when,
)

from clinicmart.functions.amounts import safe_divide, round_half_even, sum_or_zero
from clinicmart.functions.cleaning import clamp
from clinicmart.functions.dates import date_to_month_index
from clinicmart.operators.joins import broadcast_if_small
from clinicmart.runtime.scratch import checkpoint, materialize

CARRY_OVER_MONTHS = 12
# Below this holdout R-squared, a channel's allowed spend change is scaled down proportionally.
MIN_TRUSTED_R2 = 0.5
# Grid search values: the previous month's weight, and the half-saturation point as a multiple of mean pressure.
CARRY_OVER_RATES = (0.0, 0.15, 0.3, 0.5, 0.7)
HALF_SATURATION_POINTS = (0.25, 0.5, 1.0, 2.0, 4.0, 8.0, 16.0)
BUDGET_STEPS = 100


def model_spend_response(
    reports: DataFrame,
    holdout_start: date,
    max_change: float = 0.5,
    carry_over_months: int = CARRY_OVER_MONTHS,
) -> DataFrame:
    """Return one row per channel with its fitted curve, holdout R-squared, and current and proposed spend.

    ``reports`` are deduplicated marketing reports with ``month`` and ``base_leads``. Curves are fitted on months
    before ``holdout_start``. The holdout months determine ``holdout_r2`` and the budget to reallocate. Each
    channel's spend changes by at most the fraction ``max_change``, or less if its curve fits poorly. A
    channel without training data has no curve and keeps its spend.
    """
    curves = checkpoint(
        fit_response_curves(
            _aggregate_campaign_months(
                reports, date_to_month_index(holdout_start), carry_over_months
            )
        )
    )
    proposal = curves.join(allocate_budget(curves, max_change), "channel")
    marginal_patients = _predict_new_patients(col("spend") + 1) - _predict_new_patients(
        col("spend")
    )
    return proposal.select(
        "channel",
        "training_months",
        when(col("training_months") > 0, col("carry_over")).alias("carry_over"),
        round_half_even(col("half_point") * col("base_leads"), 2).alias(
            "half_saturation_spend"
        ),
        "holdout_r2",
        round_half_even("spend", 2).alias("current_spend"),
        _predict_new_patients(col("spend")).alias("current_new_patients"),
        safe_divide(lit(1), marginal_patients).alias("marginal_cost_per_patient"),
        round_half_even("proposed_spend", 2).alias("proposed_spend"),
        _predict_new_patients(col("proposed_spend")).alias("proposed_new_patients"),
    )


def fit_response_curves(monthly: DataFrame) -> DataFrame:
    """Return each channel's best-fitting curve, with the ``spend`` and ``base_leads`` of the holdout months.

    For a fixed carry-over and half-saturation point the model is linear, so a single aggregation fits
    every candidate. A channel whose response does not increase with spend gets a flat curve.
    """
    means = materialize(
        monthly.where(~col("held_out"))
        .groupBy("channel")
        .agg(avg("pressure_0").alias("usual"))
    )
    candidates = array(
        *(
            struct(lit(c).alias("carry_over"), lit(h).alias("scale"))
            for c, h in product(CARRY_OVER_RATES, HALF_SATURATION_POINTS)
        )
    )
    pressure_columns = [
        name for name in monthly.columns if name.startswith("pressure_")
    ]
    lags = [
        (F.pow("carry_over", lag), col(name))
        for lag, name in enumerate(pressure_columns)
    ]
    pressure = sum(weight * value for weight, value in lags) / sum(
        weight for weight, _ in lags
    )
    effect = coalesce(safe_divide(pressure, pressure + col("half_point")), lit(0.0))
    candidate_effects = (
        monthly.join(broadcast_if_small(means), "channel", "left")
        .select("*", inline(candidates))
        .withColumn("half_point", col("scale") * col("usual"))
        .withColumn("effect", effect)
    )

    is_holdout = col("held_out")
    x = when(~is_holdout, col("effect"))
    y = when(~is_holdout, col("yield"))
    holdout_x = when(is_holdout, col("effect"))
    holdout_y = when(is_holdout, col("yield"))
    lift = greatest(regr_slope(y, x), lit(0.0))
    intercept = avg(y) - lift * avg(x)

    def mean_squared_error(x: Column, y: Column) -> Column:
        bias = avg(y) - intercept - lift * avg(x)
        return (
            var_pop(y)
            - 2 * lift * covar_pop(x, y)
            + lift * lift * var_pop(x)
            + bias * bias
        )

    fits = candidate_effects.groupBy("channel", "carry_over", "scale").agg(
        F.max("half_point").alias("half_point"),
        count(y).alias("training_months"),
        intercept.alias("floor"),
        lift.alias("lift"),
        F.round(safe_divide(mean_squared_error(x, y), var_pop(y)), 9).alias(
            "unexplained"
        ),
        (
            1
            - safe_divide(mean_squared_error(holdout_x, holdout_y), var_pop(holdout_y))
        ).alias("holdout_r2"),
        (mean_squared_error(holdout_x, holdout_y) < 1e-18).alias("is_exact"),
        sum_or_zero("spend", is_holdout).alias("spend"),
        sum_or_zero("base_leads", is_holdout).alias("base_leads"),
    )
    rank_window = Window.partitionBy("channel").orderBy(
        "unexplained", "carry_over", "scale"
    )
    return (
        fits.withColumn("place", row_number().over(rank_window))
        .where(col("place") == 1)
        .drop("place")
    )


def allocate_budget(curves: DataFrame, max_change: float) -> DataFrame:
    """Compute each channel's ``proposed_spend``, keeping the total budget unchanged.

    Every channel starts at its minimum allowed spend, and the remainder is allocated in small steps by
    highest marginal gain in patients. The curves are concave, so this greedy allocation is optimal.
    """
    weight = when(col("is_exact"), 1).otherwise(
        clamp(coalesce("holdout_r2", lit(0)) / MIN_TRUSTED_R2, 0, 1)
    )
    max_delta = col("spend") * max_change * weight
    min_spend = col("spend") - max_delta
    step_size = 2 * max_delta / BUDGET_STEPS
    step_start = min_spend + col("step") * step_size
    gain = safe_divide(
        _predict_new_patients(step_start + step_size)
        - _predict_new_patients(step_start),
        step_size,
    )
    gain_window = Window.orderBy(gain.desc_nulls_last(), "step", "channel")
    remaining = F.sum(step_size).over(Window.partitionBy()) / 2 - (
        F.sum(step_size).over(gain_window) - step_size
    )
    steps = curves.withColumn("step", explode(sequence(lit(0), lit(BUDGET_STEPS - 1))))
    allocations = steps.withColumn("funded", least(clamp(remaining, low=0), step_size))
    return allocations.groupBy("channel").agg(
        (F.max(min_spend) + F.sum("funded")).alias("proposed_spend")
    )


def _aggregate_campaign_months(
    reports: DataFrame, holdout_month: int, carry_over_months: int
) -> DataFrame:
    """Aggregate by channel, campaign and month, adding lagged pressures. Missing lags default to the current value."""
    monthly = (
        reports.where((col("ad_spend_usd") >= 0) & (col("new_patients") >= 0))
        .groupBy("channel", "campaign_id", "base_leads", "month")
        .agg(
            avg("ad_spend_usd").alias("spend"),
            safe_divide(avg("new_patients"), "base_leads").alias("yield"),
        )
    )
    pressure = col("spend") / col("base_leads")
    campaign_window = Window.partitionBy("channel", "campaign_id").orderBy("month")
    lagged = {
        f"pressure_{lag}": coalesce(
            F.max(pressure).over(campaign_window.rangeBetween(-lag, -lag)), pressure
        )
        for lag in range(carry_over_months + 1)
    }
    return materialize(
        monthly.withColumns({**lagged, "held_out": col("month") >= holdout_month})
    )


def _predict_new_patients(spend: Column) -> Column:
    """Predict a channel's new patients for a total spend, split across campaigns in proportion to baseline leads."""
    effect = coalesce(
        safe_divide(spend, spend + col("half_point") * col("base_leads")), lit(0.0)
    )
    return col("base_leads") * (col("floor") + col("lift") * effect)
