"""Queries for household-level metrics and segmentation."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.dataset import Dataset
from tillwise.operators import households, segments
from tillwise.sources.scratch import materialize

_RFM_MEASURES = ("days_since_last_purchase", "total_trips", "lifetime_spend")
_RFM_COLUMNS = ("household_key", *_RFM_MEASURES, "r_score", "f_score", "m_score")


def household_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's spend, trips, basket value, inter-purchase interval, recency and coupon redemption rate."""
    return Dataset(spark, data_dir).metrics.select(
        "household_key",
        "lifetime_spend",
        "total_trips",
        "distinct_days",
        "avg_basket_value",
        "avg_inter_purchase_days",
        "days_since_last_purchase",
        "coupon_redemption_rate",
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's top five categories and their share of the buyer's spend."""
    data = Dataset(spark, data_dir)
    return households.top_categories(data.lines, data.products)


def recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's ten most recent transaction lines."""
    return households.recent_transactions(Dataset(spark, data_dir).lines)


def household_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered household's home store and coordinates."""
    data = Dataset(spark, data_dir)
    return households.home_stores(data.households, data.lines, data.stores)


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's exact recency, frequency and monetary (RFM) quintiles and the resulting segment."""
    return Dataset(spark, data_dir).rfm.select(*_RFM_COLUMNS, "rfm_code", "rfm_segment")


def approx_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's RFM scores and segment using approximate quintile boundaries."""
    buyers = materialize(Dataset(spark, data_dir).buyers)
    return segments.compute_approx_rfm_segments(buyers).select(
        *_RFM_COLUMNS, "rfm_segment"
    )


def segment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each segment's actual and expected share of buyers."""
    return segments.compute_segment_drift(Dataset(spark, data_dir).rfm)


def value_risk_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise buyers by value tier and lapsed status."""
    return segments.value_risk_matrix(Dataset(spark, data_dir).buyers)


def priority_retention_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lapsed high- and mid-value buyers, ranked by outreach priority."""
    return segments.priority_retention_list(Dataset(spark, data_dir).buyers)
