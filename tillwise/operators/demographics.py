"""Lifetime spend broken down by the levels of the coded demographic attributes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.exact import (
    MONEY_TYPE,
    to_cents,
    from_cents,
    decimal_divide,
    rounded_mean,
    rounded_percent,
    rounded_ratio,
)
from tillwise.operators.ordering import with_running_sums
from tillwise.operators.quantiles import quantile_from_counts
from tillwise.sources.schemas import CLASSIFICATIONS

_LEVEL_KEY = ["attribute", "level_value"]


def household_levels(
    spend: DataFrame,
    demographics: DataFrame,
    attributes: Sequence[str] = CLASSIFICATIONS,
    keep_null: bool = False,
) -> DataFrame:
    """Join spend to demographics and unpivot to one `level_value` and `lifetime_spend` row per buyer and attribute."""
    joined = spend.join(demographics, "household_key")
    levels = joined.unpivot("lifetime_spend", list(attributes), *_LEVEL_KEY)
    return levels if keep_null else levels.filter(F.col("level_value").isNotNull())


def level_totals(levels: DataFrame) -> DataFrame:
    """Aggregate `household_levels` into household counts and spend per level.

    Each level also gets its spend share, rank and premium over the next level within the attribute.
    """
    weighted_values = levels.withColumns(
        {"value": to_cents("lifetime_spend"), "n": F.lit(1)}
    )
    return _rank_levels(weighted_values.groupBy(*_LEVEL_KEY).agg(*_spend_aggs()))


def _spend_aggs() -> list[Column]:
    """Build spend aggregates over amounts in cents (`value`), weighted by household count (`n`)."""
    n_households = F.sum("n")
    total = from_cents(F.sum(F.col("value") * F.col("n")))
    return [
        n_households.alias("n_households"),
        total.alias("total_spend"),
        rounded_ratio(total, n_households, 2).alias("avg_lifetime_spend"),
        from_cents(F.min("value")).alias("min_spend"),
        from_cents(F.max("value")).alias("max_spend"),
    ]


def _rank_levels(totals: DataFrame) -> DataFrame:
    attribute_window = Window.partitionBy("attribute")
    rank_window = attribute_window.orderBy(
        F.desc("avg_lifetime_spend"), F.asc_nulls_last("level_value")
    )
    premium = F.col("avg_lifetime_spend") - F.lead("avg_lifetime_spend").over(
        rank_window
    )
    # With one row per coded level, the data fits in a single partition, which avoids further shuffles.
    return totals.coalesce(1).withColumns(
        {
            "pct_of_total_spend": rounded_percent(
                "total_spend", F.sum("total_spend").over(attribute_window), 1
            ),
            "level_rank": F.row_number().over(rank_window),
            "premium_over_next": premium.cast(MONEY_TYPE),
        }
    )


def spend_by_level(
    spend: DataFrame,
    demographics: DataFrame,
    attributes: Sequence[str] = CLASSIFICATIONS,
    keep_null: bool = False,
) -> DataFrame:
    """Compute `level_totals` metrics and the exact median per level from a single frequency table."""
    levels = household_levels(spend, demographics, attributes, keep_null)
    value_counts = levels.groupBy(
        *_LEVEL_KEY, to_cents("lifetime_spend").alias("value")
    ).agg(F.count("*").alias("n"))
    median = from_cents(F.round(quantile_from_counts(0.5)).cast("long")).alias(
        "median_spend"
    )
    totals = (
        with_running_sums(value_counts, ["value"], ["n"], _LEVEL_KEY)
        .groupBy(*_LEVEL_KEY)
        .agg(*_spend_aggs(), median)
    )
    return _rank_levels(totals).select(
        *_LEVEL_KEY,
        "n_households",
        "avg_lifetime_spend",
        "median_spend",
        "min_spend",
        "max_spend",
        "pct_of_total_spend",
        "level_rank",
        "premium_over_next",
    )


def demographic_signal(totals: DataFrame) -> DataFrame:
    """Rank attributes by the range of mean spend across their levels in `level_totals`."""
    level_mean = decimal_divide("total_spend", "n_households")
    spread_aggs = {
        "min_group_avg": F.min(level_mean),
        "max_group_avg": F.max(level_mean),
        "spend_spread": F.max(level_mean) - F.min(level_mean),
    }
    rounded_aggs = [
        F.round(expr).cast("double").alias(name) for name, expr in spread_aggs.items()
    ]
    attribute_stats = totals.groupBy("attribute").agg(
        F.count("*").alias("n_levels"), *rounded_aggs
    )
    rank_window = Window.orderBy(F.desc("spend_spread"), "attribute")
    return attribute_stats.withColumn("signal_rank", F.row_number().over(rank_window))


def crosstab(
    spend: DataFrame,
    demographics: DataFrame,
    first_col: str = "classification_3",
    second_col: str = "classification_2",
) -> DataFrame:
    """Compute buyer count and mean spend for each pair of levels of two attributes. Null is treated as a level."""
    grouped = spend.join(demographics, "household_key").groupBy(first_col, second_col)
    return grouped.agg(
        F.count("*").alias("n_households"),
        rounded_mean("lifetime_spend", 2).alias("avg_lifetime_spend"),
    )
