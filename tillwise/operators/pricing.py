"""Commodity price tiers, and analysis of whether households trade down to cheaper tiers as prices rise."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import first_match
from tillwise.functions.days import DEFAULT_CALENDAR, Calendar, week_of
from tillwise.functions.exact import (
    to_cents,
    fraction,
    mean,
    from_cents,
    decimal_divide,
    rounded_percent,
    sum_money,
)
from tillwise.functions.statistics import correlation
from tillwise.operators.households import filter_loyalty_lines
from tillwise.operators.ordering import BinRule, even_runs, rank_quantiles, with_bins
from tillwise.operators.quantiles import MEDIAN, QUARTILES, compute_quantiles
from tillwise.sources.scratch import materialize

# Maps each tier to its spend column in the panel, in ascending price order.
TIERS = {
    "Budget": "budget_spend",
    "Low-Mid": "low_mid_spend",
    "High-Mid": "high_mid_spend",
    "Premium": "premium_spend",
}
BUDGET, PREMIUM = "Budget", "Premium"

# The classification_3 levels in the Low and High demographic groups. Any other level maps to Mid.
GROUP_LEVELS = {
    "Low": ("Level1", "Level2", "Level3"),
    "High": ("Level10", "Level11", "Level12"),
}
GROUPS = ("Low", "Mid", "High")
UNKNOWN_GROUP = "Unknown"

# Matches commodities that are accounting entries rather than merchandise.
_NON_MERCHANDISE_PATTERN = "(?i)COUPON|MISC"


@dataclass(frozen=True)
class TierMethod:
    """Tiering configuration: the minimum sales volume per commodity, and how prices are ranked and binned."""

    name: str
    volume_column: str
    min_volume: int
    price_decimals: int
    ranks_rounded_price: bool
    rule: BinRule


BY_UNITS = TierMethod(
    "units",
    "total_units",
    50,
    price_decimals=3,
    ranks_rounded_price=False,
    rule=even_runs,
)
BY_LINES = TierMethod(
    "lines",
    "n_lines",
    100,
    price_decimals=4,
    ranks_rounded_price=True,
    rule=rank_quantiles,
)


def commodity_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate line count, units and sales per merchandise commodity, over lines with a positive quantity."""
    merchandise = products.filter(
        ~F.col("commodity").rlike(_NON_MERCHANDISE_PATTERN)
    ).select("product_id", "commodity")
    return (
        lines.filter(F.col("quantity") > 0)
        .join(merchandise, "product_id")
        .groupBy("commodity")
        .agg(
            F.count("*").alias("n_lines"),
            F.sum("quantity").alias("total_units"),
            sum_money("sales_value").alias("sales"),
        )
    )


def price_tiers(sales: DataFrame, method: TierMethod) -> DataFrame:
    """Compute the unit price and tier of each commodity in `commodity_sales`.

    The ranking runs in a single task, but its input is bounded by the size of the product catalog.
    """
    price = decimal_divide("sales", "total_units")
    rounded_price = F.round(price, method.price_decimals)
    ranked = sales.filter(F.col(method.volume_column) >= method.min_volume).withColumns(
        {
            "rank": F.row_number().over(
                Window.orderBy(
                    rounded_price if method.ranks_rounded_price else price, "commodity"
                )
            ),
            "size": F.count("*").over(Window.partitionBy()),
        }
    )
    return ranked.select(
        F.lit(method.name).alias("method"),
        "commodity",
        "n_lines",
        "total_units",
        rounded_price.cast("double").alias("avg_unit_price"),
        F.get(
            F.lit(list(TIERS)),
            method.rule(F.col("rank"), F.col("size"), len(TIERS)) - 1,
        ).alias("price_tier"),
    )


def tier_profile(tiers: DataFrame, n_extremes: int = 10) -> DataFrame:
    """Summarize prices per tier, listing the cheapest Budget and the most expensive Premium commodities."""
    price = F.col("avg_unit_price")
    tier = F.col("price_tier")
    extremes_window = Window.partitionBy(tier).orderBy(
        F.when(tier == PREMIUM, -price).otherwise(price), "commodity"
    )
    ranked = tiers.withColumn("place", F.row_number().over(extremes_window))
    extreme_entry = F.when(F.col("place") <= n_extremes, F.struct("place", "commodity"))
    extreme_names = F.array_sort(F.collect_list(extreme_entry))["commodity"]
    return ranked.groupBy(tier).agg(
        F.count("*").alias("n_commodities"),
        F.avg(price).alias("mean_price"),
        F.stddev_samp(price).alias("stddev_price"),
        F.min(price).alias("min_price"),
        *[
            F.percentile(price, probability).alias(f"{label}_price")
            for label, probability in QUARTILES.items()
        ],
        F.max(price).alias("max_price"),
        F.when(tier.isin(BUDGET, PREMIUM), F.array_join(extreme_names, "|")).alias(
            "extremes"
        ),
    )


def tiered_lines(
    lines: DataFrame,
    products: DataFrame,
    tiers: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return the steady-state lines of tiered commodities with their `price_tier`."""
    # Materialize the lookup so that Spark knows its size when choosing between a broadcast and a shuffle join.
    product_tiers = materialize(
        products.join(tiers, "commodity").select("product_id", "price_tier")
    )
    return lines.filter(calendar.is_steady()).join(product_tiers, "product_id")


def demographic_group(level_col: str = "classification_3") -> Column:
    conditions = {
        group: F.col(level_col).isin(*levels) for group, levels in GROUP_LEVELS.items()
    }
    return first_match({UNKNOWN_GROUP: F.col(level_col).isNull(), **conditions}, "Mid")


def _tier_spend_aggs() -> list[Column]:
    """Build aggregates over `tiered_lines` that sum each tier's spend in cents, aliased to its spend column."""
    return [
        F.sum(
            F.when(F.col("price_tier") == tier, to_cents("sales_value")).otherwise(0)
        ).alias(column)
        for tier, column in TIERS.items()
    ]


def _total_tier_spend() -> Column:
    return sum(F.col(column) for column in TIERS.values())


def _budget_and_premium_shares() -> list[Column]:
    return [
        rounded_percent(TIERS[BUDGET], _total_tier_spend(), 2).alias(
            "budget_share_pct"
        ),
        rounded_percent(TIERS[PREMIUM], _total_tier_spend(), 2).alias(
            "premium_share_pct"
        ),
    ]


def weekly_tier_share(
    tiered: DataFrame,
    weekly_inflation: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Compute the Budget and Premium spend shares of `tiered_lines` per week and calendar year.

    Also adds the correlation between the Budget share and inflation.
    """
    weekly_spend = tiered.groupBy(
        week_of().alias("week_num"), F.year(calendar.date_of()).alias("year")
    ).agg(calendar.date_of(F.min("day")).alias("week_start_date"), *_tier_spend_aggs())
    shares = weekly_spend.join(
        F.broadcast(weekly_inflation.select("week_num", "ppd_index")), "week_num"
    ).select(
        "week_num",
        "year",
        "week_start_date",
        "ppd_index",
        *_budget_and_premium_shares(),
    )
    return shares.withColumn(
        "ppd_budget_corr",
        correlation("ppd_index", "budget_share_pct", Window.partitionBy()),
    )


def tier_share_by_group(
    tiered: DataFrame,
    weekly_inflation: DataFrame,
    demographics: DataFrame,
    bucket_bounds: tuple[int, int] = (2, 4),
) -> DataFrame:
    """Compute the Budget and Premium spend shares of `tiered_lines` per demographic group and inflation bucket."""
    low, high = bucket_bounds
    ppd_index = F.col("ppd_index")
    bucket_conditions = {
        f"Low PPD (< {low})": ppd_index < low,
        f"Mid PPD ({low}-{high})": ppd_index < high,
    }
    bucket = first_match(bucket_conditions, f"High PPD ({high}+)")
    week_buckets = F.broadcast(
        weekly_inflation.select("week_num", bucket.alias("ppd_bucket"))
    )
    bucketed_lines = filter_loyalty_lines(tiered).join(
        week_buckets, week_of() == F.col("week_num")
    )
    household_spend = bucketed_lines.groupBy("household_key", "ppd_bucket").agg(
        *_tier_spend_aggs()
    )
    groups = demographics.select("household_key", demographic_group().alias("c3_group"))
    return (
        household_spend.join(
            groups.filter(F.col("c3_group") != UNKNOWN_GROUP), "household_key"
        )
        .groupBy("ppd_bucket", "c3_group")
        .agg(
            F.count("*").alias("n_households"),
            *[F.sum(column).alias(column) for column in TIERS.values()],
        )
        .select("ppd_bucket", "c3_group", "n_households", *_budget_and_premium_shares())
    )


def budget_share_matrix(group_shares: DataFrame) -> DataFrame:
    """Pivot the Budget shares from `tier_share_by_group` into one column per demographic group."""
    return (
        group_shares.groupBy("ppd_bucket")
        .pivot("c3_group", list(GROUPS))
        .agg(F.max("budget_share_pct"))
    )


def household_week_panel(
    tiered: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Aggregate tier spend per household and week, splitting weeks at month boundaries and dropping zero totals."""
    sale_date = calendar.date_of()
    period_cols = {
        "week_num": week_of(),
        "year": F.year(sale_date),
        "month": F.month(sale_date),
    }
    weekly_spend = (
        filter_loyalty_lines(tiered)
        .withColumns(period_cols)
        .groupBy("household_key", *period_cols)
        .agg(*_tier_spend_aggs())
    )
    total = _total_tier_spend()
    return weekly_spend.filter(total != 0).select(
        "household_key",
        *period_cols,
        *[from_cents(column).alias(column) for column in TIERS.values()],
        from_cents(total).alias("total_spend"),
        fraction(TIERS[BUDGET], total).alias("budget_share"),
        fraction(TIERS[PREMIUM], total).alias("premium_share"),
    )


def with_covariates(
    panel: DataFrame,
    weekly_inflation: DataFrame,
    demographics: DataFrame,
    year_step: int = 52,
) -> DataFrame:
    """Add inflation and demographic covariates, plus a `week_trend` for rows that have both.

    Inflation is joined on week and year, so it is null for the January part of a week that spans New Year. The trend is
    the running week number plus `year_step` for each year after the first; a step of 0 gives a continuous trend.
    """
    inflation = F.broadcast(weekly_inflation.select("week_num", "year", "ppd_index"))
    joined = panel.join(inflation, ["week_num", "year"], "left").join(
        demographics, "household_key", "left"
    )
    enriched = materialize(
        joined.select(
            *panel.columns,
            "ppd_index",
            "classification_3",
            demographic_group().alias("c3_group"),
        )
    )
    is_complete = F.col("ppd_index").isNotNull() & (F.col("c3_group") != UNKNOWN_GROUP)
    (first_year,) = enriched.filter(is_complete).agg(F.min("year")).first()
    trend = (F.col("year") - F.lit(first_year).cast("int")) * year_step + F.col(
        "week_num"
    )
    return enriched.withColumn("week_trend", F.when(is_complete, trend))


def filter_complete_rows(panel: DataFrame) -> DataFrame:
    """Return the panel rows with no missing covariates."""
    return panel.filter(F.col("week_trend").isNotNull())


def weeks_without_inflation(panel: DataFrame) -> DataFrame:
    """Count the panel rows with no matching inflation value, per year and week."""
    return (
        panel.filter(F.col("ppd_index").isNull())
        .groupBy("year", "week_num")
        .agg(F.count("*").alias("n_rows"))
    )


def weekly_budget_share(panel: DataFrame) -> DataFrame:
    """Compute the mean household Budget share and mean inflation per year and week."""
    by_week = filter_complete_rows(panel).groupBy("year", "week_num")
    return by_week.agg(
        F.avg("budget_share").alias("avg_budget_share"),
        mean("ppd_index").alias("avg_ppd_index"),
    )


def trade_down_summary(panel: DataFrame) -> DataFrame:
    """Compute the median Budget share per demographic group and inflation quintile of the panel rows."""
    key_cols = ["household_key", "week_num", "year", "month"]
    group_cols = ["ppd_quintile", "c3_group"]
    complete_rows = filter_complete_rows(panel).select(
        *key_cols, "ppd_index", "c3_group", "budget_share"
    )
    binned = with_bins(
        complete_rows, {"ppd_quintile": F.col("ppd_index")}, 5, rank_quantiles, key_cols
    )
    group_stats = binned.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        F.min("ppd_index").alias("min_ppd"),
        F.max("ppd_index").alias("max_ppd"),
    )
    medians = compute_quantiles(binned, ["budget_share"], MEDIAN, group_cols)
    return group_stats.join(medians, group_cols).withColumnRenamed(
        "budget_share_median", "median_budget_share"
    )
