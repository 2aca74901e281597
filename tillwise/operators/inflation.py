"""Transform raw consumer price index (CPI) responses into monthly series and a weekly inflation table.

`ppd_index` (purchasing power decline) is the percentage change in the all-items index since the base month.
After the first aggregation there is only one row per month or day, so unpartitioned windows are safe here.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import alias_columns
from tillwise.functions.exact import mean, rounded_double
from tillwise.functions.parsing import decimal_number, iso_date, parse_json_object

# Maps each CPI feed to the column holding its percentage change since the base month.
INDEXES = {
    "cpi_all": "ppd_index",
    "cpi_food": "food_inflation",
    "cpi_core": "core_inflation",
    "cpi_apparel": "apparel_inflation",
}
RECONCILED_INDEXES = {
    "ppd": "ppd_index",
    "food": "food_inflation",
    "apparel": "apparel_inflation",
}
API, FALLBACK = "api", "fallback"
BASE_MONTH = "2023-01"

_BODY_SCHEMA = "observations: array<struct<date: string, value: string>>"


def _year_month(date_column: Column) -> Column:
    return F.substring(date_column.cast("string"), 1, 7)


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse `observations` from the CPI payloads, setting `is_usable` where the body contains that array."""
    cpi_payloads = payloads.filter(F.col("feed").isin(*INDEXES))
    parsed = cpi_payloads.withColumn(
        "observations", parse_json_object("body", _BODY_SCHEMA)["observations"]
    )
    return parsed.withColumn("is_usable", F.col("observations").isNotNull())


def feed_origins(parsed: DataFrame) -> DataFrame:
    """Return the `origin` each feed is read from, or null if it has no usable payload."""

    def has_usable_payload(origin: str) -> Column:
        return F.bool_or(F.col("is_usable") & (F.col("origin") == origin))

    return parsed.groupBy("feed").agg(
        F.when(has_usable_payload(API), API)
        .when(has_usable_payload(FALLBACK), FALLBACK)
        .alias("origin")
    )


def monthly_series(parsed: DataFrame) -> DataFrame:
    """Pivot observations to one row per month (`ym`) and one column per feed.

    A feed uses its fallback source only if the API never returned a usable payload. The latest observation for each
    month is kept, even if its value is null.
    """
    observations = parsed.filter(
        F.col("is_usable") & F.col("origin").isin(API, FALLBACK)
    ).select(
        "feed",
        "origin",
        "payload_id",
        F.posexplode_outer("observations").alias("position", "observation"),
    )
    latest = observations.groupBy(
        "feed", "origin", _year_month(iso_date("observation.date")).alias("ym")
    ).agg(
        F.max_by(
            decimal_number("observation.value"), F.struct("payload_id", "position")
        ).alias("value")
    )
    is_api = F.col("origin") == API
    flagged = latest.coalesce(1).withColumn(
        "has_api", F.bool_or(is_api).over(Window.partitionBy("feed"))
    )
    return (
        flagged.filter((is_api == F.col("has_api")) & F.col("ym").isNotNull())
        .groupBy("ym")
        .agg(
            *[
                F.max(F.when(F.col("feed") == feed, F.col("value"))).alias(feed)
                for feed in INDEXES
            ]
        )
    )


def rebase(series: DataFrame, base_month: str = BASE_MONTH) -> DataFrame:
    """Add each feed's percentage change since `base_month`; null where either value is missing or the base is 0."""

    def pct_change_from_base(feed: str) -> Column:
        base_value = F.max(F.when(F.col("ym") == base_month, F.col(feed))).over(
            Window.partitionBy()
        )
        return (F.try_divide(feed, base_value) - 1) * 100

    return series.withColumns(
        {index: pct_change_from_base(feed) for feed, index in INDEXES.items()}
    )


def price_series(payloads: DataFrame, base_month: str = BASE_MONTH) -> DataFrame:
    """Build the monthly levels and percentage changes since `base_month` for all four series from raw payloads."""
    return rebase(monthly_series(parse_payloads(payloads)), base_month)


def daily_indexes(series: DataFrame, calendar_table: DataFrame) -> DataFrame:
    """Join each calendar day to its month's indexes, forward-filling missing values."""
    monthly = F.broadcast(series.select("ym", *INDEXES.values()))
    daily = calendar_table.withColumn("ym", _year_month(F.col("calendar_date"))).join(
        monthly, "ym", "left"
    )
    fill_window = Window.orderBy("day_int").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumns(
        {
            index: F.last(index, ignorenulls=True).over(fill_window)
            for index in INDEXES.values()
        }
    )


def weekly_indexes(daily: DataFrame) -> DataFrame:
    """Return each week's first non-null index values, rounded to four decimals.

    Year and month come from the first day of the week. Weeks without a `ppd_index` are dropped.
    """

    def first_non_null(name: str) -> Column:
        return F.min_by(name, F.when(F.col(name).isNotNull(), F.col("day_int")))

    weekly = daily.groupBy("week_num").agg(
        first_non_null("year").alias("year"),
        first_non_null("month").alias("month"),
        *[
            rounded_double(first_non_null(index), 4)
            .try_cast("decimal(8,4)")
            .alias(index)
            for index in INDEXES.values()
        ],
    )
    return weekly.filter(F.col("ppd_index").isNotNull())


def reconcile_indexes(
    weekly: DataFrame,
    reference: DataFrame,
    indexes: Mapping[str, str] = RECONCILED_INDEXES,
) -> DataFrame:
    """Return each month's mean of `weekly` minus the `reference` value, plus the overall mean absolute difference."""
    monthly_means = weekly.groupBy("year", "month").agg(
        *[mean(index).alias(prefix) for prefix, index in indexes.items()]
    )
    joined = monthly_means.join(
        reference, F.format_string("%04d-%02d", "year", "month") == F.col("ym")
    )
    diffs = {prefix: F.col(prefix) - F.col(index) for prefix, index in indexes.items()}
    return joined.select(
        "year",
        "month",
        *alias_columns({f"{prefix}_diff": diff for prefix, diff in diffs.items()}),
        *alias_columns(
            {
                f"{prefix}_mean_abs_diff": F.avg(F.abs(diff)).over(Window.partitionBy())
                for prefix, diff in diffs.items()
            }
        ),
    )
