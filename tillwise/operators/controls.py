"""Difference-in-differences estimates of campaign effects, using similar non-recipients as the control group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.exact import fraction, mean
from tillwise.operators.lift import BASELINE_DAYS, daily_activity, window_totals
from tillwise.sources.scratch import materialize

MIN_ARM_SIZE = 10


def household_changes(
    lines: DataFrame, campaigns: DataFrame, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Compute the change from baseline (`d_cents`, `d_trips`) per campaign for every buyer with a baseline trip.

    Non-recipients are included. Activity is joined to campaign windows on day, which avoids a household self-join.
    """
    activity = materialize(daily_activity(lines))
    start = F.col("start_day").cast("long")
    window_days = F.filter(
        "days",
        lambda day: day.between(
            start - baseline_days, F.greatest(start - 1, "end_day")
        ),
    )
    with_days = campaigns.withColumn(
        "days", activity.agg(F.collect_set("day")).scalar()
    )
    campaign_days = materialize(
        with_days.select(*campaigns.columns, F.explode(window_days).alias("day"))
    )
    totals = window_totals(activity, campaign_days, baseline_days, on="day").filter(
        F.col("pre_trips") >= 1
    )
    return totals.withColumns(
        {
            f"d_{name}": F.col(f"dur_{name}") - F.col(f"pre_{name}")
            for name in ("cents", "trips")
        }
    )


def control_effect(
    changes: DataFrame,
    events: DataFrame,
    segments: DataFrame,
    min_arm_size: int = MIN_ARM_SIZE,
) -> DataFrame:
    """Estimate the treatment effect for each campaign and `rfm_segment` with at least one recipient.

    Returns the mean change in each arm, their difference and its standard error. Only households in `segments` are
    included, and effects are null unless both arms have at least `min_arm_size` households.
    `campaign_spend_effect` is the mean of a campaign's segment effects, weighted by recipient count.
    """
    join_keys = ["household_key", "campaign_id"]
    flagged = changes.join(
        events.select(*join_keys, F.lit(True).alias("was_sent")), join_keys, "left"
    )
    is_treated = F.col("was_sent").isNotNull()

    def split_by_arm(name: str) -> tuple[Column, Column]:
        return F.when(is_treated, F.col(name)), F.when(~is_treated, F.col(name))

    (treated, control), (treated_trips, control_trips) = split_by_arm(
        "d_cents"
    ), split_by_arm("d_trips")
    meets_min_size = F.least(F.count(treated), F.count(control)) >= min_arm_size
    variance = sum(
        fraction(F.var_samp(arm), F.count(arm)) for arm in (treated, control)
    )
    segment_effects = (
        flagged.join(segments.select("household_key", "rfm_segment"), "household_key")
        .groupBy("campaign_id", "rfm_segment", "campaign_type")
        .agg(
            F.count(treated).alias("n_treated"),
            F.count(control).alias("n_control"),
            (mean(treated) / 100).alias("treated_d_spend"),
            (mean(control) / 100).alias("control_d_spend"),
            F.when(meets_min_size, (mean(treated) - mean(control)) / 100).alias(
                "spend_effect"
            ),
            F.when(meets_min_size, mean(treated_trips) - mean(control_trips)).alias(
                "trips_effect"
            ),
            F.when(meets_min_size, F.sqrt(variance) / 100).alias("spend_std_err"),
        )
        .filter(F.col("n_treated") > 0)
    )
    window = Window.partitionBy("campaign_id")
    weight = F.when(F.col("spend_effect").isNotNull(), F.col("n_treated"))
    weighted_effect = fraction(
        F.sum(F.col("spend_effect") * weight).over(window), F.sum(weight).over(window)
    )
    return segment_effects.withColumn("campaign_spend_effect", weighted_effect)
