"""Build the daily weather table from raw feed payloads and analyse sales by weather condition.

The weather table has at most one row per calendar day, so it is always broadcast.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import first_match
from tillwise.functions.days import DEFAULT_CALENDAR, Calendar
from tillwise.functions.exact import to_cents, mean, from_cents, percent, sum_money
from tillwise.functions.parsing import iso_date, parse_json_object
from tillwise.operators.hierarchy import encode_categories
from tillwise.operators.quantiles import MEDIAN, compute_quantiles
from tillwise.sources.scratch import materialize

COLD = "Extreme Cold"
HEAT = "Extreme Heat"
RAIN = "Rain"
NORMAL = "Normal"
READING_COLUMNS = ("temp_max_f", "precip_mm")
FLAG_COLUMNS = ("rain_flag", "extreme_heat_flag", "extreme_cold_flag")
BASKET_PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

_PAYLOAD_BODY_SCHEMA = "daily: struct<time: array<string>, temperature_2m_max: array<double>, precipitation_sum: array<double>>"
_BASKET_KEY = ("basket_id", "household_key", "day")


@dataclass(frozen=True)
class WeatherThresholds:
    """Exclusive thresholds for the weather flags. A reading equal to its threshold is not flagged."""

    rain_mm: float = 2.5
    heat_f: float = 95
    cold_f: float = 32


DEFAULT_THRESHOLDS = WeatherThresholds()


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse weather payloads into a `daily` struct, setting `is_usable` if all three arrays exist with equal lengths."""
    parsed = payloads.filter(F.col("feed") == "weather").withColumn(
        "daily", parse_json_object("body", _PAYLOAD_BODY_SCHEMA)["daily"]
    )
    n_days = F.array_size("daily.time")
    lengths_match = (n_days == F.array_size("daily.temperature_2m_max")) & (
        n_days == F.array_size("daily.precipitation_sum")
    )
    return parsed.withColumn("is_usable", F.coalesce(lengths_match, F.lit(False)))


def get_latest_daily_readings(
    parsed: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the most recently ingested readings for each calendar day, even if they are null."""
    entries = parsed.filter("is_usable").select(
        "payload_id",
        F.posexplode(
            F.arrays_zip(
                "daily.time", "daily.temperature_2m_max", "daily.precipitation_sum"
            )
        ).alias("position", "entry"),
    )
    readings = entries.withColumn("calendar_date", iso_date("entry.time"))
    readings = readings.withColumn("day", calendar.day_of("calendar_date"))
    ingestion_order = F.struct("payload_id", "position")
    return (
        readings.filter(calendar.covers())
        .groupBy("calendar_date", "day")
        .agg(
            F.max_by("entry.temperature_2m_max", ingestion_order).alias("temp_max_f"),
            F.max_by("entry.precipitation_sum", ingestion_order).alias("precip_mm"),
        )
    )


def with_weather_flags(
    readings: DataFrame, thresholds: WeatherThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add the three 0/1 flags and `weather_condition`, with precedence cold > heat > rain."""
    is_rainy = F.col("precip_mm") > thresholds.rain_mm
    is_hot = F.col("temp_max_f") > thresholds.heat_f
    is_cold = F.col("temp_max_f") < thresholds.cold_f
    flags = {
        name: F.when(predicate, 1).otherwise(0)
        for name, predicate in zip(FLAG_COLUMNS, (is_rainy, is_hot, is_cold))
    }
    condition = first_match({COLD: is_cold, HEAT: is_hot, RAIN: is_rainy}, NORMAL)
    return readings.withColumns({**flags, "weather_condition": condition})


def build_daily_weather(
    payloads: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
    thresholds: WeatherThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Build the daily weather table. Flags are computed before the readings are rounded to one decimal place."""
    flagged = with_weather_flags(
        get_latest_daily_readings(parse_payloads(payloads), calendar), thresholds
    )
    return flagged.withColumns(
        {
            "temp_max_f": F.col("temp_max_f").try_cast("decimal(5,1)"),
            "precip_mm": F.col("precip_mm").try_cast("decimal(6,1)"),
        }
    )


def _join_weather_condition(df: DataFrame, weather: DataFrame) -> DataFrame:
    return df.join(F.broadcast(weather.select("day", "weather_condition")), "day")


def aggregate_baskets_with_weather(
    lines: DataFrame, products: DataFrame, weather: DataFrame
) -> DataFrame:
    """Aggregate value, units and distinct product and department counts by basket, household and day.

    The result is inner-joined to the weather table, so days without a weather record are dropped.
    """
    departments, _ = encode_categories(
        products.dropna(subset="department"), "department"
    )
    enriched_lines = lines.join(departments, "product_id", "left")
    # A basket's lines are co-located in the input files and its sets are bounded by the number of products, so partial
    # aggregation combines nearly all lines before the single shuffle.
    baskets = enriched_lines.groupBy(*_BASKET_KEY).agg(
        sum_money("sales_value").alias("basket_value"),
        F.sum(F.coalesce("quantity", F.lit(0))).alias("units"),
        F.array_size(F.collect_set("product_id")).alias("distinct_products"),
        F.array_size(F.collect_set("category")).alias("distinct_departments"),
    )
    return baskets.join(
        F.broadcast(weather.select("day", "weather_condition", *FLAG_COLUMNS)), "day"
    )


def summarize_baskets(baskets: DataFrame) -> DataFrame:
    """Compute basket means and exact medians per weather condition from `aggregate_baskets_with_weather` output."""
    measures = ["basket_value", "units", "distinct_products", "distinct_departments"]
    materialized = materialize(baskets.select("weather_condition", *measures))
    means = materialized.groupBy("weather_condition").agg(
        F.count("*").alias("baskets"),
        *[mean(name).alias(f"avg_{name}") for name in measures],
    )
    medians = compute_quantiles(
        materialized, ["basket_value", "units"], MEDIAN, ["weather_condition"]
    )
    return means.join(medians, "weather_condition").select(
        "weather_condition",
        "baskets",
        "avg_basket_value",
        F.col("basket_value_median").alias("median_basket_value"),
        "avg_units",
        F.col("units_median").alias("median_units"),
        "avg_distinct_products",
        "avg_distinct_departments",
    )


def compute_approx_basket_quantiles(
    lines: DataFrame,
    weather: DataFrame,
    probabilities: Mapping[str, float] = BASKET_PERCENTILES,
    relative_error: float = 0.0002,
) -> DataFrame:
    """Compute approximate basket value quantiles per weather condition, with rank error bounded by `relative_error`."""
    baskets = lines.groupBy(*_BASKET_KEY).agg(
        F.sum(to_cents("sales_value")).alias("cents")
    )
    approx_quantiles = (
        _join_weather_condition(baskets, weather)
        .groupBy("weather_condition")
        .agg(
            F.count("*").alias("baskets"),
            F.percentile_approx(
                "cents", list(probabilities.values()), round(1 / relative_error)
            ).alias("estimates"),
        )
    )
    quantile_columns = [
        from_cents(F.col("estimates")[index]).alias(name)
        for index, name in enumerate(probabilities)
    ]
    return approx_quantiles.select("weather_condition", "baskets", *quantile_columns)


def aggregate_department_sales(
    lines: DataFrame, products: DataFrame, weather: DataFrame
) -> DataFrame:
    """Aggregate line count, units, sales and basket count by weather condition and non-null department."""
    departments = products.select("product_id", "department").dropna()
    return (
        _join_weather_condition(lines, weather)
        .join(departments, "product_id")
        .groupBy("weather_condition", "department")
        .agg(
            F.count("*").alias("line_count"),
            F.sum(F.coalesce("quantity", F.lit(0))).alias("total_units"),
            sum_money("sales_value").alias("total_sales"),
            F.count_distinct("basket_id").alias("baskets"),
        )
    )


def compute_department_lift(
    sales: DataFrame, weather: DataFrame | None = None, baseline: str = NORMAL
) -> DataFrame:
    """Add each department's percentage sales lift over `baseline`, ranked within each weather condition.

    `sales` is the output of `aggregate_department_sales`. By default, raw totals are compared even though conditions
    cover different numbers of days. Pass the daily `weather` table to normalise to sales per day.
    """
    if weather is None:
        with_day_counts = sales.withColumn("count", F.lit(1))
    else:
        with_day_counts = sales.join(
            weather.groupBy("weather_condition").count(), "weather_condition"
        )
    is_baseline = F.col("weather_condition") == baseline
    baseline_totals = F.max(F.when(is_baseline, F.struct("total_sales", "count"))).over(
        Window.partitionBy("department")
    )
    scaled_baseline = to_cents(F.col("_base.total_sales")) * F.col("count")
    lift = F.when(
        ~is_baseline,
        percent(
            to_cents("total_sales") * F.col("_base.count") - scaled_baseline,
            scaled_baseline,
        ),
    )
    with_lift = with_day_counts.withColumn("_base", baseline_totals).select(
        *sales.columns, lift.alias("sales_lift_pct")
    )
    rank_window = Window.partitionBy("weather_condition").orderBy(
        F.desc_nulls_last("sales_lift_pct"), "department"
    )
    rank = F.when(F.col("sales_lift_pct").isNotNull(), F.row_number().over(rank_window))
    return with_lift.withColumn("lift_rank", rank)
