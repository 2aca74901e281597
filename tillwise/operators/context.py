"""Daily inflation and weather context, and trailing aggregates over each buyer's most recent purchase days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.bitmaps import (
    BLOCK_SIZE,
    bit_mask,
    block_index,
    bitmap_contains,
)
from tillwise.functions.exact import rounded_mean
from tillwise.operators.households import filter_loyalty_lines
from tillwise.operators.weather import FLAG_COLUMNS

# Fallback for periods with no temperature readings, in degrees Fahrenheit.
DEFAULT_TEMPERATURE = 70.0

LAST_PURCHASE_COLUMNS = {
    "ppd_at_last_purchase": "ppd_index",
    "food_inflation_at_last": "food_inflation",
    "apparel_inflation_at_last": "apparel_inflation",
}
WEATHER_COUNTS = ("rain_days_last90d", "heat_days_last90d", "cold_days_last90d")
RECENT_CONDITIONS = ("avg_ppd_last90d", "avg_temp_last90d", *WEATHER_COUNTS)
TRAILING_COLUMNS = (*LAST_PURCHASE_COLUMNS, *RECENT_CONDITIONS)


def daily_context(
    calendar_table: DataFrame, weekly_inflation: DataFrame, weather: DataFrame
) -> DataFrame:
    """Left-join weekly inflation and weather onto each calendar `day`. The result is small enough to broadcast."""
    return (
        calendar_table.select(F.col("day_int").alias("day"), "week_num")
        .join(
            F.broadcast(
                weekly_inflation.select("week_num", *LAST_PURCHASE_COLUMNS.values())
            ),
            "week_num",
            "left",
        )
        .join(
            F.broadcast(weather.select("day", "temp_max_f", *FLAG_COLUMNS)),
            "day",
            "left",
        )
    )


def weather_and_inflation_aggs(
    inflation_alias: str, temp_alias: str, *count_aliases: str
) -> list[Column]:
    """Build aliased `daily_context` aggregates: mean inflation, mean temperature, and rainy, hot and cold day counts."""
    return [
        F.coalesce(rounded_mean("ppd_index", 4).cast("double"), F.lit(0.0)).alias(
            inflation_alias
        ),
        F.coalesce(
            rounded_mean("temp_max_f", 1).cast("double"), F.lit(DEFAULT_TEMPERATURE)
        ).alias(temp_alias),
        *[
            F.count_if(F.col(flag) == 1).cast("int").alias(name)
            for flag, name in zip(FLAG_COLUMNS, count_aliases, strict=True)
        ],
    ]


def trailing_context(
    lines: DataFrame, context: DataFrame, lookback_days: int = 90
) -> DataFrame:
    """Compute inflation at each buyer's last purchase, plus trailing weather and inflation aggregates.

    The window covers the last purchase day and the `lookback_days` before it. Only purchase days are included, so the
    weather counts also reflect how often the household shops.
    """
    blocks = (
        filter_loyalty_lines(lines)
        .groupBy("household_key", block_index("day").alias("block"))
        .agg(F.bit_or(bit_mask("day")).alias("days"), F.max("day").alias("last_day"))
    )
    blocks = blocks.withColumn(
        "last_day", F.max("last_day").over(Window.partitionBy("household_key"))
    )
    # Explode only bitmaps that overlap the window. Lines with a null day yield one row so their buyer is not dropped.
    is_undated = F.col("block").isNull()
    bit_offset = F.col("place")
    recent_blocks = blocks.filter(
        is_undated
        | (
            F.col("block")
            >= block_index(F.col("last_day").cast("long") - lookback_days)
        )
    )
    exploded = recent_blocks.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.lit(BLOCK_SIZE - 1)))
    )
    visits = exploded.filter(
        F.when(is_undated, bit_offset == 0).otherwise(
            bitmap_contains("days", bit_offset)
        )
    )
    day = F.col("block") * BLOCK_SIZE + bit_offset
    visit_days = visits.select(
        "household_key", day.alias("day"), (F.col("last_day") - day).alias("age")
    )
    recent = visit_days.filter(
        F.col("age").isNull() | (F.col("age") <= lookback_days)
    ).join(F.broadcast(context), "day", "left")
    last_purchase_aggs = [
        F.coalesce(
            F.max(F.when(F.col("age") == 0, F.col(index_col))).cast("double"),
            F.lit(0.0),
        ).alias(name)
        for name, index_col in LAST_PURCHASE_COLUMNS.items()
    ]
    return recent.groupBy("household_key").agg(
        *last_purchase_aggs, *weather_and_inflation_aggs(*RECENT_CONDITIONS)
    )
