"""Queries that load the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.dataset import Dataset
from tillwise.jobs import campaign_tables, context_tables, star_schema
from tillwise.jobs.loaded_data import with_warehouse_tables
from tillwise.operators import campaigns
from tillwise.operators.hierarchy import LEVELS
from tillwise.sources.warehouse import Warehouse


def product_hierarchy_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Normalise products into department, commodity and sub-commodity tables, and return all hierarchy nodes."""
    nodes = star_schema.load_product_hierarchy(
        Dataset(spark, data_dir).products, Warehouse(spark, warehouse_dir)
    )
    return nodes.select("node_type", *LEVELS, "n_products")


def campaign_load_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarise reach, coupons and redemptions per campaign type.

    Reads the warehouse tables where available, falling back to the cleaned input files.
    """
    data = with_warehouse_tables(
        Dataset(spark, data_dir), Warehouse(spark, warehouse_dir)
    )
    return campaigns.load_summary(
        data.campaigns,
        data.assignments,
        data.coupons,
        data.redemptions,
        data.households,
    )


def household_universe_extend(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Add households found only in redemptions to `dim_households`, and return all households with campaign counts."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.insert_missing("dim_households", data.households)
    campaign_tables.extend_households(
        data["coupon_redempt"], data["campaign_table"], warehouse
    )
    return (
        warehouse.read("dim_households")
        .join(
            data.households.withColumn("is_added", F.lit(False)),
            "household_key",
            "left",
        )
        .join(
            campaigns.count_campaigns_sent(data["campaign_table"]),
            "household_key",
            "left",
        )
        .fillna({"is_added": True, "n_campaigns": 0})
    )


def redemption_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write one fact row per redemption and eligible product, and return the rows with campaign and product details."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    campaign_tables.store_redemption_fact(data.redemptions, data.coupons, warehouse)
    return campaigns.redemption_details(
        warehouse.read(campaign_tables.REDEMPTION_FACT), data.campaigns, data.products
    )


def calendar_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the calendar table and return daily transaction line counts to reveal gaps in the source data."""
    data = Dataset(spark, data_dir)
    daily_line_counts = data.lines.groupBy(F.col("day").alias("day_int")).agg(
        F.count("*").alias("n_lines")
    )
    calendar_days = context_tables.load_calendar(
        Warehouse(spark, warehouse_dir), data.calendar
    )
    return calendar_days.join(daily_line_counts, "day_int", "left").fillna(
        0, ["n_lines"]
    )


def price_series_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the four monthly price series and their change since the base month."""
    return context_tables.load_price_series(
        Dataset(spark, data_dir)["feed_payloads"], Warehouse(spark, warehouse_dir)
    )


def macro_weekly_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the weekly inflation table."""
    weekly_inflation = Dataset(spark, data_dir).weekly_inflation
    return context_tables.load_weekly_inflation(
        weekly_inflation, Warehouse(spark, warehouse_dir)
    )


def weather_daily_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the daily weather table, keeping the most recently ingested readings for each day."""
    return context_tables.load_weather(
        Dataset(spark, data_dir)["feed_payloads"], Warehouse(spark, warehouse_dir)
    )
