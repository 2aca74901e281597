"""Queries that filter, rank and count households by profile attributes.

If `warehouse_dir` is set, they read the profiles stored by a previous refresh without scanning transaction lines.
Otherwise, they build only the profile sections they need.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwise.dataset import Dataset
from tillwise.jobs.profile_store import read_registered_profiles
from tillwise.operators import audiences, exposure, households, segments
from tillwise.operators.profiles import flatten, with_categories
from tillwise.sources.scratch import materialize
from tillwise.sources.warehouse import Warehouse


def _load_profiles(
    data: Dataset, warehouse_dir: str | None, *sections: str
) -> DataFrame:
    return (
        read_registered_profiles(Warehouse(data.spark, warehouse_dir))
        if warehouse_dir
        else data.profiles(*sections)
    )


def _load_materialized_profiles(
    data: Dataset, warehouse_dir: str | None, *sections: str
) -> DataFrame:
    profiles = _load_profiles(data, warehouse_dir, *sections)
    return profiles if warehouse_dir else materialize(profiles)


def _with_categories(top_households: DataFrame, data: Dataset) -> DataFrame:
    """Add preferred categories to a top-k result if missing, using only those households' transaction lines."""
    if "preferred_categories" in top_households.columns:
        return top_households
    materialized = materialize(top_households)
    household_lines = households.filter_lines_by_household(data.lines, materialized)
    return with_categories(
        materialized, households.top_categories(household_lines, data.products)
    )


def profile_lookup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return a summary profile for each household in the scoring requests."""
    data = Dataset(spark, data_dir)
    scoring_requests = data["scoring_requests"]
    source = data if warehouse_dir else data.narrowed_to(scoring_requests)
    profiles = _load_profiles(
        source,
        warehouse_dir,
        "demographics",
        "totals",
        "labels",
        "categories",
        "recent",
    )
    measures = ["lifetime_spend", "total_trips", "days_since_last_purchase"]
    return flatten(
        audiences.lookup_profiles(profiles, scoring_requests),
        [
            "household_key",
            "is_found",
            "classification_3",
            *measures,
            "segments",
            "commodities",
            "recent_baskets",
        ],
    )


def overdue_households(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the households inactive for 30 days and return the ten that have been inactive longest."""
    return flatten(
        audiences.overdue(
            _load_materialized_profiles(
                Dataset(spark, data_dir), warehouse_dir, "totals"
            )
        ),
        [
            "household_key",
            "list_rank",
            "days_since_last_purchase",
            "lifetime_spend",
            "total_trips",
            "n_overdue",
        ],
    )


def segment_profile(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarise each segment's size, spend, shopping behaviour, scores and campaign exposure."""
    return segments.summarize_segments(
        _load_profiles(Dataset(spark, data_dir), warehouse_dir, "rfm", "campaigns")
    )


def targeting_gap(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check whether the "Other" segment receives fewer campaigns than the remaining segments."""
    return exposure.targeting_gap(
        _load_profiles(Dataset(spark, data_dir), warehouse_dir, "rfm", "campaigns")
    )


def segment_label_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count households per marketing label or segment name."""
    return audiences.label_counts(
        _load_profiles(Dataset(spark, data_dir), warehouse_dir, "labels", "rfm")
    )


def segment_members(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    labels: tuple[str, ...] = ("Price Sensitive",),
) -> DataFrame:
    """Return all households with any of the given labels."""
    profiles = _load_materialized_profiles(
        Dataset(spark, data_dir), warehouse_dir, "labels", "rfm"
    )
    members = audiences.label_members(profiles, labels)
    return flatten(
        members, ["household_key", "segments", "lifetime_spend", "n_members"]
    )


def top_spenders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the ten highest-spending households, each with its top commodity."""
    data = Dataset(spark, data_dir)
    return flatten(
        _with_categories(
            audiences.top_spenders(_load_profiles(data, warehouse_dir, "totals")), data
        ),
        [
            "household_key",
            "list_rank",
            "lifetime_spend",
            "total_trips",
            "avg_basket_value",
            "top_commodity",
        ],
    )


def recency_buckets(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate household counts and revenue by time since last purchase."""
    return audiences.recency_buckets(
        _load_profiles(Dataset(spark, data_dir), warehouse_dir, "totals")
    )


def popular_categories(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the fifteen categories that appear most often in a household's top five."""
    return audiences.popular_categories(
        _load_profiles(Dataset(spark, data_dir), warehouse_dir, "categories")
    )


def households_within_radius(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return all households whose home store is in the home market, flagging the ten nearest to its centre."""
    nearby = audiences.nearest_households(
        _load_materialized_profiles(Dataset(spark, data_dir), warehouse_dir, "store")
    )
    return flatten(
        nearby.withColumnRenamed("is_nearest", "is_nearest_ten"),
        [
            "household_key",
            "store_id",
            "distance_metres",
            "distance_miles",
            "is_nearest_ten",
            "n_within",
        ],
    )


def local_overdue(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the ten nearest high-spending households inactive for 20 days, for a local win-back offer."""
    data = Dataset(spark, data_dir)
    measures = ["distance_miles", "days_since_last_purchase", "lifetime_spend"]
    return flatten(
        _with_categories(
            audiences.local_overdue(
                _load_materialized_profiles(data, warehouse_dir, "totals", "store")
            ),
            data,
        ),
        [
            "household_key",
            "list_rank",
            "store_id",
            *measures,
            "top_commodity",
            "n_matching",
        ],
    )


def audience_stats(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarise the size and behaviour of the four standard marketing audiences."""
    profiles = _load_materialized_profiles(
        Dataset(spark, data_dir), warehouse_dir, "rfm", "store"
    )
    return audiences.audience_stats(profiles, audiences.standard_audiences(profiles))


def lapsed_high_spenders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the highest-spending lapsed households, overall and in the "Other" segment."""
    data = Dataset(spark, data_dir)
    measures = [
        "lifetime_spend",
        "days_since_last_purchase",
        "total_trips",
        "avg_basket_value",
        "n_campaigns",
    ]
    profiles = _load_materialized_profiles(data, warehouse_dir, "rfm", "campaigns")
    return flatten(
        _with_categories(audiences.lapsed_high_spenders(profiles), data),
        [
            "cohort",
            "household_key",
            "list_rank",
            "rfm_segment",
            *measures,
            "top_commodity",
            "n_matching",
        ],
    )


def store_catchment(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the top ten home stores by household count."""
    return audiences.store_catchment(
        _load_profiles(Dataset(spark, data_dir), warehouse_dir, "rfm", "store")
    )
