"""Load the calendar, inflation and weather tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.concurrency import run_concurrently
from tillwise.functions.days import DEFAULT_CALENDAR, Calendar
from tillwise.operators import inflation, weather
from tillwise.operators.quality import repeated_keys
from tillwise.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

CALENDAR_TABLE = "ext_calendar"
PRICE_SERIES_TABLE = "ext_price_series"
WEEKLY_INFLATION_TABLE = "ext_macro_weekly"
WEATHER_TABLE = "ext_weather_daily"


def load_calendar(
    warehouse: Warehouse, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Insert missing days into the calendar table and return it. Raises ValueError if it contains duplicate days."""
    warehouse.insert_missing(
        CALENDAR_TABLE, calendar.table(warehouse.spark), ["day_int"]
    )
    calendar_df = warehouse.read(CALENDAR_TABLE)
    if not repeated_keys(calendar_df, ["day_int"]).isEmpty():
        raise ValueError(f"{CALENDAR_TABLE} holds a day more than once")
    return calendar_df


def _quarantine_invalid_payloads(
    parsed_df: DataFrame, warehouse: Warehouse, table: str
) -> None:
    invalid_df = parsed_df.filter(~F.col("is_usable")).select(
        "payload_id", "feed", "origin", "fetched_at", "body"
    )
    warehouse.insert_missing(table, invalid_df, ["payload_id"])


def load_price_series(
    payloads_df: DataFrame, warehouse: Warehouse, base_month: str = inflation.BASE_MONTH
) -> DataFrame:
    """Overwrite the monthly price table and return it. Each feed's source is recorded in `price_feed_origins`."""
    parsed_df = inflation.parse_payloads(payloads_df)
    series_df, origins, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            PRICE_SERIES_TABLE,
            inflation.rebase(inflation.monthly_series(parsed_df), base_month),
        ),
        lambda: warehouse.replace(
            "price_feed_origins", inflation.feed_origins(parsed_df)
        ).collect(),
        lambda: _quarantine_invalid_payloads(
            parsed_df, warehouse, "quarantine_price_payloads"
        ),
    )
    fallback_feeds = sorted(
        feed for feed, origin in origins if origin == inflation.FALLBACK
    )
    if fallback_feeds:
        logger.warning("Used the fallback source for %s", ", ".join(fallback_feeds))
    return series_df


def load_weekly_inflation(weekly_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert the weekly inflation table and return it. Existing weeks get new indexes but keep their year and month."""
    counts = warehouse.upsert(
        WEEKLY_INFLATION_TABLE,
        weekly_df,
        ["week_num"],
        update=list(inflation.INDEXES.values()),
    )
    logger.info("%s: %s", WEEKLY_INFLATION_TABLE, counts)
    return warehouse.read(WEEKLY_INFLATION_TABLE)


def load_weather(
    payloads_df: DataFrame, warehouse: Warehouse, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Upsert the daily weather table and return it."""
    counts, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.upsert(
            WEATHER_TABLE,
            weather.build_daily_weather(payloads_df, calendar),
            ["calendar_date"],
        ),
        lambda: _quarantine_invalid_payloads(
            weather.parse_payloads(payloads_df),
            warehouse,
            "quarantine_weather_payloads",
        ),
    )
    logger.info("%s: %s", WEATHER_TABLE, counts)
    return warehouse.read(WEATHER_TABLE)
