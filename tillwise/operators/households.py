"""Household purchase metrics: category mix, spend and frequency.

A *line* is a transaction line item and a *buyer* is a household with at least one line. To mitigate skew, every
function pre-aggregates at a finer grain than the household (basket, day, category), so even a loyalty card with a
third of all lines is distributed across the cluster.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.bitmaps import (
    BLOCK_SIZE,
    bit_mask,
    block_index,
    highest_set_bit,
    lowest_set_bit,
)
from tillwise.functions.exact import to_cents, from_cents, rounded_ratio, sum_money
from tillwise.operators.hierarchy import encode_categories
from tillwise.sources.scratch import materialize

DEFAULT_STORE = 367
MAX_BROADCAST_KEYS = 2_000_000
RECENT_LINES = 10
RECENT_LINE_COLUMNS = (
    "transaction_id",
    "basket_id",
    "day",
    "quantity",
    "sales_value",
    "retail_disc",
    "coupon_disc",
    "store_id",
)


def filter_loyalty_lines(lines: DataFrame) -> DataFrame:
    """Return the lines purchased with a loyalty card."""
    return lines.filter(F.col("household_key").isNotNull())


def filter_lines_by_household(
    lines: DataFrame, households: DataFrame, max_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return the lines for `households`, which should be materialized.

    Up to `max_keys` households, a broadcast join filters the lines during the scan. Larger sets use a shuffle join.
    """
    keys = households.select("household_key")
    return lines.join(
        F.broadcast(keys) if keys.count() <= max_keys else keys,
        "household_key",
        "left_semi",
    )


def latest_day(lines: DataFrame) -> Column:
    """Return the reference day for recency: the maximum over all lines, with or without a loyalty card."""
    return lines.agg(F.max("day")).scalar()


def basket_value() -> Column:
    """Compute mean spend per trip from `lifetime_spend` and `total_trips`."""
    return rounded_ratio("lifetime_spend", "total_trips", 2)


def recency_days(as_of_day: Column) -> Column:
    """Compute the days from `last_day` to `as_of_day`, or 0 for a buyer with no dated lines."""
    return F.coalesce(as_of_day - F.col("last_day"), F.lit(0))


def purchase_interval() -> Column:
    """Compute the mean interval between shopping days from `first_day`, `last_day` and `distinct_days`; 0 if none."""
    avg_interval = rounded_ratio(
        F.col("last_day") - F.col("first_day"), F.col("distinct_days") - 1, 1
    )
    return F.coalesce(avg_interval.cast("double"), F.lit(0.0))


def lifetime_spend(lines: DataFrame) -> DataFrame:
    """Return each buyer's total spend, including refunds."""
    return (
        filter_loyalty_lines(lines)
        .groupBy("household_key")
        .agg(sum_money("sales_value").alias("lifetime_spend"))
    )


def buyer_totals(lines: DataFrame, as_of_day: Column | None = None) -> DataFrame:
    """Return each buyer's spend, trips, first and last day, basket value and days since the last purchase.

    Recency is relative to `as_of_day`, which defaults to `latest_day(lines)`. The lines are scanned once.
    """
    totals = lines.groupBy("household_key").agg(
        sum_money("sales_value").alias("lifetime_spend"), *_trip_and_day_aggs()
    )
    return _buyers_from_totals(totals, as_of_day)


def _trip_and_day_aggs() -> list[Column]:
    first_day = F.min("day").alias("first_day")
    last_day = F.max("day").alias("last_day")
    return [F.count_distinct("basket_id").alias("total_trips"), first_day, last_day]


def _buyers_from_totals(totals: DataFrame, as_of_day: Column | None) -> DataFrame:
    """Filter `totals` to buyers and add basket value and recency.

    `totals` includes a row for non-loyalty lines, so once materialized it also provides the overall latest day.
    """
    if as_of_day is None:
        totals = materialize(totals)
        as_of_day = totals.agg(F.max("last_day")).scalar()
    derived_columns = {
        "avg_basket_value": basket_value(),
        "days_since_last_purchase": recency_days(as_of_day),
    }
    return filter_loyalty_lines(totals).withColumns(derived_columns)


def visit_totals(lines: DataFrame, n_recent: int | None = None) -> DataFrame:
    """Aggregate spend, trips and shopping days per `household_key`, including the null key.

    Each line contributes once to its basket and once to a day bitmap. A single aggregation deduplicates both baskets
    and days, so the two distinct counts need no expansion or further shuffle of the baskets.

    `n_recent` adds the column `recent_cutoff_column(n_recent)`: a day on or after which the household has at least
    that many lines, or null.
    """
    is_basket_row = F.col("_for_basket")
    exploded = lines.withColumn("_for_basket", F.explode(F.lit([True, False]))).select(
        "household_key",
        F.when(is_basket_row, F.col("basket_id")).alias("basket_id"),
        F.when(is_basket_row, to_cents("sales_value"))
        .otherwise(F.isnotnull("day").cast("long"))
        .alias("amount"),
        F.when(~is_basket_row, F.col("day")).alias("day"),
    )
    # There is one group per basket, so keep rows narrow: `amount` holds a basket's cents or a day block's line count.
    grouped = exploded.groupBy(
        "household_key", "basket_id", block_index("day").alias("block")
    ).agg(F.sum("amount").alias("amount"), F.bit_or(bit_mask("day")).alias("days"))
    block_start = F.col("block") * BLOCK_SIZE
    partial_totals = grouped.withColumns(
        {
            "cents": F.when(block_start.isNull(), F.col("amount")).otherwise(0),
            "n_lines": F.when(block_start.isNotNull(), F.col("amount")),
            "first_day": block_start + lowest_set_bit("days"),
            "last_day": block_start + highest_set_bit("days"),
        }
    )
    cutoff = F.max(F.when(F.col("n_lines") >= n_recent, F.col("first_day")))
    return partial_totals.groupBy("household_key").agg(
        from_cents(F.sum("cents")).alias("lifetime_spend"),
        F.count("basket_id").alias("total_trips"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.coalesce(F.sum(F.bit_count("days")), F.lit(0)).alias("distinct_days"),
        *([cutoff.alias(recent_cutoff_column(n_recent))] if n_recent else []),
    )


def recent_cutoff_column(count: int) -> str:
    """Return the name of the column holding a lower bound on the days of a household's latest `count` lines."""
    return f"latest_{count}_from"


def household_metrics(
    lines: DataFrame,
    redemption_counts: DataFrame,
    as_of_day: Column | None = None,
    n_recent: int | None = None,
) -> DataFrame:
    """Return `buyer_totals` plus purchase interval and coupon usage. For `n_recent`, see `visit_totals`.

    `redemption_counts` holds `n_redemptions` per household. When it counts one row per product that a coupon was valid
    for, as `campaigns.redemption_counts` does by default, the rate per trip can be far above 1.
    """
    buyers = _buyers_from_totals(visit_totals(lines, n_recent), as_of_day)
    joined = buyers.join(redemption_counts, "household_key", "left").fillna(
        0, ["n_redemptions"]
    )
    return joined.withColumns(
        {
            "avg_inter_purchase_days": purchase_interval(),
            "coupon_redemption_rate": rounded_ratio(
                "n_redemptions", "total_trips", 4
            ).cast("double"),
        }
    )


def discount_totals(lines: DataFrame) -> DataFrame:
    """Sum each buyer's coupon value and retail discount, preserving the source signs.

    Lines with a null in either coupon column do not contribute to the coupon value.
    """
    return (
        filter_loyalty_lines(lines)
        .groupBy("household_key")
        .agg(
            sum_money(F.col("coupon_disc") + F.col("coupon_match_disc")).alias(
                "coupon_value"
            ),
            sum_money("retail_disc").alias("retail_disc"),
        )
    )


def top_categories(lines: DataFrame, products: DataFrame, count: int = 5) -> DataFrame:
    """Return each buyer's top (department, commodity) pairs, with their share of its spend on known products."""
    category_codes, category_names = encode_categories(
        products, "department", "commodity"
    )
    categorised = filter_loyalty_lines(lines).join(category_codes, "product_id")
    spend = categorised.groupBy("household_key", "category").agg(
        F.sum(to_cents("sales_value")).alias("cents")
    )
    rank_window = Window.partitionBy("household_key").orderBy(
        F.desc("cents"), "category"
    )
    household_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = spend.withColumns(
        {
            "category_rank": F.row_number().over(rank_window),
            "all_cents": F.sum("cents").over(household_window),
        }
    )
    return (
        ranked.filter(F.col("category_rank") <= count)
        .join(category_names, "category")
        .select(
            "household_key",
            "category_rank",
            "department",
            "commodity",
            from_cents("cents").alias("spend"),
            rounded_ratio("cents", "all_cents", 4).cast("double").alias("spend_share"),
        )
    )


def recent_transactions(
    lines: DataFrame,
    count: int = RECENT_LINES,
    totals: DataFrame | None = None,
    max_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return each buyer's latest lines. Each task keeps at most `count` per household before the shuffle.

    `totals` is the materialized output of `visit_totals(lines, count)`. It is used to prune older lines before the sort
    for roughly the `max_keys` most frequent buyers, and does not affect the result.
    """
    if totals is not None:
        cutoff = F.col(recent_cutoff_column(count))
        cutoffs = _most_frequent_buyers(
            totals.filter(cutoff > F.col("first_day")), max_keys
        ).select("household_key", cutoff)
        lines = lines.join(F.broadcast(cutoffs), "household_key", "left").filter(
            cutoff.isNull() | (F.col("day") >= cutoff)
        )
    recency_window = Window.partitionBy("household_key").orderBy(
        F.desc_nulls_last("day"), F.desc("basket_id"), F.desc("transaction_id")
    )
    ranked = filter_loyalty_lines(lines).select(
        "household_key",
        F.row_number().over(recency_window).alias("line_rank"),
        *RECENT_LINE_COLUMNS,
    )
    return ranked.filter(F.col("line_rank") <= count)


def _most_frequent_buyers(totals: DataFrame, count: int) -> DataFrame:
    """Return the buyers with the most trips. The `count` limit is approximate and may be slightly exceeded."""
    fraction = count / max(totals.count(), 1)
    if fraction >= 1:
        return totals
    (trip_threshold,) = totals.approxQuantile(
        "total_trips", [1 - fraction], fraction / 100
    )
    return totals.filter(F.col("total_trips") > trip_threshold)


def last_stores(lines: DataFrame) -> DataFrame:
    """Return the store on each buyer's latest line as `last_store_id`."""
    return recent_transactions(lines, 1).select(
        "household_key", F.col("store_id").alias("last_store_id")
    )


def with_home_store(
    households: DataFrame, stores: DataFrame, default_store: int = DEFAULT_STORE
) -> DataFrame:
    """Replace `last_store_id` with a store and its coordinates, using the default if it is unknown or not geocoded."""
    point = F.struct("longitude", "latitude")
    geocoded_stores = stores.filter(
        F.isnotnull("longitude") & F.isnotnull("latitude")
    ).select(F.col("store_id").alias("last_store_id"), point.alias("_point"))
    default_point = (
        stores.filter(F.col("store_id") == default_store).select(point).scalar()
    )
    is_default = F.col("_point").isNull()
    enriched = households.join(geocoded_stores, "last_store_id", "left").withColumns(
        {
            "store_id": F.when(is_default, default_store).otherwise(
                F.col("last_store_id")
            ),
            "is_default": is_default,
            "_point": F.coalesce("_point", default_point),
        }
    )
    return enriched.select("*", "_point.*").drop("last_store_id", "_point")


def home_stores(
    households: DataFrame,
    lines: DataFrame,
    stores: DataFrame,
    default_store: int = DEFAULT_STORE,
) -> DataFrame:
    """Add every household's home store: the one on its latest line, or the default."""
    return with_home_store(
        households.join(last_stores(lines), "household_key", "left"),
        stores,
        default_store,
    )
