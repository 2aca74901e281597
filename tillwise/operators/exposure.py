"""Campaign exposure and coupon usage metrics, and comparisons of treated and untreated buyers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import alias_columns
from tillwise.functions.exact import fraction, mean, percent, rounded_percent
from tillwise.operators.ordering import BinRule, even_runs, with_bins
from tillwise.operators.segments import RFM_SEGMENTS
from tillwise.sources.local import create_local_dataframe

# Minimum number of buyers in each arm of a comparison, per treatment flag.
MIN_ARM_SIZES = {"exposed": 10, "redeemed": 20}

_BEHAVIOUR_COLUMNS = {
    "spend": "lifetime_spend",
    "trips": "total_trips",
    "basket": "avg_basket_value",
}


def with_membership_flags(buyers: DataFrame, **tables: DataFrame) -> DataFrame:
    """Add a boolean column per keyword argument indicating whether the household appears in that table."""
    for flag, table in tables.items():
        members = table.select("household_key").distinct().withColumn(flag, F.lit(True))
        buyers = buyers.join(members, "household_key", "left").fillna(False, [flag])
    return buyers


def exposure_by_spend_quintile(
    spend: DataFrame, assignments: DataFrame, bin_rule: BinRule = even_runs
) -> DataFrame:
    """Compute the campaign exposure rate per spend quintile, and the ratio of the top quintile's to the bottom's."""
    binned = with_bins(
        spend,
        {"spend_quintile": F.col("lifetime_spend")},
        5,
        bin_rule,
        ["household_key"],
    )
    quintiles = (
        with_membership_flags(binned, exposed=assignments)
        .groupBy("spend_quintile")
        .agg(
            F.count("*").alias("n_households"),
            F.round(F.min("lifetime_spend")).cast("double").alias("min_spend"),
            F.round(F.max("lifetime_spend")).cast("double").alias("max_spend"),
            mean("lifetime_spend").alias("avg_spend"),
            F.count_if("exposed").alias("n_exposed"),
            rounded_percent(F.count_if("exposed"), F.count("*"), 1).alias(
                "exposure_rate_pct"
            ),
        )
    )

    def get_exposure_rate(quintile: int) -> Column:
        return F.max(
            F.when(F.col("spend_quintile") == quintile, F.col("exposure_rate_pct"))
        ).over(Window.partitionBy())

    return quintiles.withColumn(
        "top_bottom_ratio", fraction(get_exposure_rate(5), get_exposure_rate(1))
    )


def promotion_usage(buyers: DataFrame, discounts: DataFrame) -> DataFrame:
    """Summarize exposure, redemptions and discounts per segment. `buyers` needs `exposed` and `redeemed` flags.

    Most point-of-sale systems store discounts as negative amounts, so discount users are counted both by positive
    total and by non-zero total.
    """
    n_households = F.count("*")
    coupon_value = F.col("coupon_value")
    n_exposed = F.count_if("exposed")
    n_redeemers = F.count_if("redeemed")
    n_users = F.count_if(coupon_value > 0)
    agg_exprs = {
        "n_households": n_households,
        "n_exposed": n_exposed,
        "n_redeemers": n_redeemers,
        "n_discount_users": n_users,
        "n_discount_users_any_sign": F.count_if(coupon_value != 0),
        "exposure_pct": percent(n_exposed, n_households),
        "redeemer_pct": percent(n_redeemers, n_households),
        "discount_pct": percent(n_users, n_households),
        "avg_coupon_value": mean(coupon_value),
        "avg_retail_disc": mean("retail_disc"),
        **{f"avg_{name}": mean(column) for name, column in _BEHAVIOUR_COLUMNS.items()},
    }
    return (
        buyers.join(discounts, "household_key", "left")
        .groupBy("rfm_segment")
        .agg(*alias_columns(agg_exprs))
    )


def within_segment_effect(
    buyers: DataFrame, min_arm_sizes: Mapping[str, int] = MIN_ARM_SIZES
) -> DataFrame:
    """Compare treated and untreated buyers within each segment, for each treatment flag in `min_arm_sizes`.

    Every segment gets a row. Its means and differences are null unless both arms meet the minimum size.
    """
    group_keys = ["treatment", "rfm_segment"]
    arms = {"treated": F.col("is_treated"), "untreated": ~F.col("is_treated")}
    means = {
        f"{name}_{arm}": mean(F.when(is_in_arm, F.col(column)))
        for name, column in _BEHAVIOUR_COLUMNS.items()
        for arm, is_in_arm in arms.items()
    }
    unpivoted = buyers.unpivot(
        ["rfm_segment", *_BEHAVIOUR_COLUMNS.values()],
        list(min_arm_sizes),
        "treatment",
        "is_treated",
    )
    arm_stats = unpivoted.groupBy(*group_keys).agg(
        *[F.count_if(is_in_arm).alias(f"n_{arm}") for arm, is_in_arm in arms.items()],
        *alias_columns(means),
    )

    grid_rows = [
        (*treatment, segment)
        for treatment in min_arm_sizes.items()
        for segment in RFM_SEGMENTS
    ]
    grid = create_local_dataframe(
        buyers.sparkSession,
        grid_rows,
        "treatment string, minimum long, rfm_segment string",
    )
    joined = grid.join(arm_stats, group_keys, "left").fillna(
        0, ["n_treated", "n_untreated"]
    )

    metrics = {name: F.col(name) for name in means}
    for name in _BEHAVIOUR_COLUMNS:
        treated = F.col(f"{name}_treated")
        untreated = F.col(f"{name}_untreated")
        metrics[f"{name}_delta_pct"] = percent(treated - untreated, untreated)
    meets_min_size = F.least("n_treated", "n_untreated") >= F.col("minimum")
    masked_metrics = {
        name: F.when(meets_min_size, value) for name, value in metrics.items()
    }
    return joined.select(
        *group_keys, "n_treated", "n_untreated", *alias_columns(masked_metrics)
    )


def targeting_gap(
    profiles: DataFrame, segment: str = "Other", campaign_threshold: int = 5
) -> DataFrame:
    """Compare the number of campaigns received by one segment with that of all other scored households."""
    scored = profiles.filter(F.col("rfm_segment").isNotNull())
    segment_group = F.when(F.col("rfm_segment") == segment, segment).otherwise(
        f"Non-{segment}"
    )
    n_campaigns = F.array_size("active_campaigns")
    # The exact median keeps one counter per distinct value, so its state is bounded by the number of campaigns.
    return scored.groupBy(segment_group.alias("segment_group")).agg(
        F.count("*").alias("n_households"),
        percent(F.count_if(n_campaigns > 0), F.count("*")).alias("pct_any_campaign"),
        percent(F.count_if(n_campaigns >= campaign_threshold), F.count("*")).alias(
            f"pct_{campaign_threshold}plus"
        ),
        mean(n_campaigns).alias("avg_campaigns"),
        F.median(n_campaigns).alias("median_campaigns"),
    )
