"""Queries for price tier and trade-down analysis."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillwise.dataset import Dataset
from tillwise.models import effects
from tillwise.operators import pricing
from tillwise.operators.pricing import BY_LINES, BY_UNITS
from tillwise.sources.scratch import materialize
from tillwise.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commodity's unit price and price tier under both tiering methods."""
    sales_df = materialize(Dataset(spark, data_dir).commodity_sales)
    return pricing.price_tiers(sales_df, BY_UNITS).unionByName(
        pricing.price_tiers(sales_df, BY_LINES)
    )


def tier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the prices in each tier and list the cheapest and most expensive commodities."""
    return pricing.tier_profile(
        pricing.price_tiers(Dataset(spark, data_dir).commodity_sales, BY_LINES)
    )


def weekly_tier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Budget and Premium shares of weekly spend alongside inflation."""
    dataset = Dataset(spark, data_dir)
    return pricing.weekly_tier_share(
        dataset.tiered_lines(BY_UNITS), dataset.weekly_inflation
    )


def tier_share_by_group(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return Budget and Premium shares per demographic group and inflation band. Also writes `budget_share_matrix`."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    shares = pricing.tier_share_by_group(
        dataset.tiered_lines(BY_UNITS), dataset.weekly_inflation, dataset.demographics
    )
    stored_df = warehouse.replace("tier_share_by_group", shares)
    warehouse.replace("budget_share_matrix", pricing.budget_share_matrix(stored_df))
    return stored_df


def household_week_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's weekly spend per price tier, with inflation, demographic group and time trend."""
    panel_df = Dataset(spark, data_dir).panel
    for year, week, n_rows in pricing.weeks_without_inflation(panel_df).collect():
        logger.info(
            "Week %d has no inflation value for %d, which affects %d panel rows",
            week,
            year,
            n_rows,
        )
    return panel_df.drop("classification_3")


def trade_down_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the Budget share on inflation, overall and by demographic group."""
    return effects.trade_down_regression(Dataset(spark, data_dir).panel)


def trade_down_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of inflation on each demographic level's Budget share, relative to the first level."""
    return effects.trade_down_by_level(Dataset(spark, data_dir).panel)


def trade_down_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return median Budget share per demographic group and inflation quintile. Also writes `weekly_budget_share`."""
    panel_df = Dataset(spark, data_dir).panel
    Warehouse(spark, warehouse_dir).replace(
        "weekly_budget_share", pricing.weekly_budget_share(panel_df)
    )
    return pricing.trade_down_summary(panel_df)
