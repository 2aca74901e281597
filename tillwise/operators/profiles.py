"""Nested household profiles, with one denormalized row per household.

Each `with_...` function adds one top-level field to a DataFrame keyed by household. The profile job applies them all;
an analysis without stored profiles applies only the ones it needs. Missing numbers default to 0 and missing arrays to
empty. Array sizes are bounded: each array is either truncated to a fixed length or holds distinct campaigns or labels.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.operators.context import WEATHER_COUNTS
from tillwise.operators.households import (
    DEFAULT_STORE,
    RECENT_LINE_COLUMNS,
    home_stores,
    with_home_store,
)
from tillwise.sources.schemas import CLASSIFICATIONS

PROFILE_VERSION = "profile_v1"
FINANCIAL_METRICS = (
    "lifetime_spend",
    "avg_basket_value",
    "total_trips",
    "avg_inter_purchase_days",
    "days_since_last_purchase",
    "coupon_redemption_rate",
)
SCORE_TYPES = {
    "churn_risk_score": "double",
    "churn_label": "string",
    "clv_segment": "string",
    "model_version": "string",
    "score_threshold": "double",
    "scored_at": "timestamp",
}
CONTEXT_FIELDS = (
    "ppd_at_last_purchase",
    "food_inflation_at_last",
    "avg_temp_last90d",
    *WEATHER_COUNTS,
)

# All stored profiles share this schema, regardless of which jobs have run. Fields are null until a job populates them.
PROFILE_SCHEMA = f"""
    profile_id string,
    household_key long,
    demographics struct<{", ".join(f"{name}: string" for name in CLASSIFICATIONS)}>,
    financial_metrics struct<
        lifetime_spend: decimal(18,2), avg_basket_value: decimal(18,2), total_trips: long,
        avg_inter_purchase_days: double, days_since_last_purchase: int, coupon_redemption_rate: double>,
    segments array<string>,
    preferred_categories array<struct<department: string, commodity: string, spend_share: double>>,
    recent_transactions array<struct<
        transaction_id: long, basket_id: long, day: int, quantity: int, sales_value: decimal(10,2),
        retail_disc: decimal(10,2), coupon_disc: decimal(10,2), store_id: long>>,
    active_campaigns array<struct<campaign_id: long, campaign_type: string, start_day: int, end_day: int>>,
    nearest_store struct<store_id: long, location: struct<type: string, coordinates: array<double>>>,
    rfm_segment string,
    rfm_scores struct<r_score: int, f_score: int, m_score: int, rfm_code: string>,
    ml_scores struct<{", ".join(f"{name}: {kind}" for name, kind in SCORE_TYPES.items())}>,
    exog_context struct<
        ppd_at_last_purchase: double, food_inflation_at_last: double, avg_temp_last90d: double,
        rain_days_last90d: int, heat_days_last90d: int, cold_days_last90d: int>,
    created_at timestamp,
    updated_at timestamp,
    etl_version string
"""

_MISSING_NAME = "-"


def profile_id() -> Column:
    return F.concat(F.lit("HH_"), F.col("household_key").cast("string")).alias(
        "profile_id"
    )


def _with_field(
    profiles: DataFrame, source: DataFrame, name: str, value: Column
) -> DataFrame:
    """Left-join `source` and add one field computed from it. `source` must have at most one row per household."""
    return profiles.join(source, "household_key", "left").select(
        *profiles.columns, value.alias(name)
    )


def with_nested_array(
    profiles: DataFrame, child_df: DataFrame, name: str, element: Column, order_by: str
) -> DataFrame:
    """Collect each household's child rows into an array of `element` values, sorted by `order_by` ascending."""
    elements = F.sort_array(
        F.collect_list(F.struct(F.col(order_by).alias("place"), element.alias("entry")))
    )["entry"]
    household_arrays = child_df.groupBy("household_key").agg(elements.alias(name))
    return _with_field(profiles, household_arrays, name, F.coalesce(name, F.array()))


def with_demographics(profiles: DataFrame, demographics: DataFrame) -> DataFrame:
    return _with_field(
        profiles, demographics, "demographics", F.struct(*CLASSIFICATIONS)
    )


def financial_metrics(metrics: DataFrame) -> Column:
    """Build a struct of the financial metrics present in `metrics`, replacing nulls with 0."""
    dtypes = dict(metrics.dtypes)
    return F.struct(
        *[
            F.coalesce(name, F.lit(0).cast(dtypes[name])).alias(name)
            for name in FINANCIAL_METRICS
            if name in dtypes
        ]
    )


def with_financial_metrics(profiles: DataFrame, metrics: DataFrame) -> DataFrame:
    return _with_field(
        profiles, metrics, "financial_metrics", financial_metrics(metrics)
    )


def with_categories(profiles: DataFrame, top_categories: DataFrame) -> DataFrame:
    element = F.struct("department", "commodity", "spend_share")
    return with_nested_array(
        profiles, top_categories, "preferred_categories", element, "category_rank"
    )


def with_recent_transactions(profiles: DataFrame, recent_lines: DataFrame) -> DataFrame:
    return with_nested_array(
        profiles,
        recent_lines,
        "recent_transactions",
        F.struct(*RECENT_LINE_COLUMNS),
        "line_rank",
    )


def with_campaigns(profiles: DataFrame, events: DataFrame) -> DataFrame:
    """Add `active_campaigns`, which lists every campaign ever sent to the household, including ended ones."""
    element = F.struct("campaign_id", "campaign_type", "start_day", "end_day")
    return with_nested_array(
        profiles, events, "active_campaigns", element, "campaign_id"
    )


def with_labels(profiles: DataFrame, labels: DataFrame) -> DataFrame:
    return with_nested_array(
        profiles, labels, "segments", F.col("segment_label"), "segment_label"
    )


def with_store(
    profiles: DataFrame,
    lines: DataFrame,
    stores: DataFrame,
    default_store: int = DEFAULT_STORE,
) -> DataFrame:
    """Add `nearest_store`, the home store with its location as a GeoJSON point.

    Uses `recent_transactions` when present to avoid scanning `lines`.
    """
    if "recent_transactions" in profiles.columns:
        last_store = F.get("recent_transactions.store_id", 0)
        enriched = with_home_store(
            profiles.withColumn("last_store_id", last_store), stores, default_store
        )
    else:
        enriched = home_stores(profiles, lines, stores, default_store)
    point = F.struct(
        F.lit("Point").alias("type"),
        F.array("longitude", "latitude").alias("coordinates"),
    )
    return enriched.select(
        *profiles.columns,
        F.struct("store_id", point.alias("location")).alias("nearest_store"),
    )


def with_rfm(profiles: DataFrame, rfm: DataFrame) -> DataFrame:
    """Add `rfm_segment` and `rfm_scores` (null for non-buyers), and merge the segment into `segments` if it exists."""
    scores = F.struct("r_score", "f_score", "m_score", "rfm_code").alias("rfm_scores")
    scored = profiles.join(
        rfm.select("household_key", "rfm_segment", scores), "household_key", "left"
    )
    if "segments" not in profiles.columns:
        return scored
    labels = F.coalesce("segments", F.array())
    segment = F.array_compact(F.array("rfm_segment"))
    return scored.withColumn(
        "segments", F.concat(labels, F.array_except(segment, labels))
    )


def conform_to_profile_schema(df: DataFrame) -> DataFrame:
    """Cast `df` to `PROFILE_SCHEMA`, filling missing top-level fields with nulls."""
    return df.select(
        *[
            (F.col(field.name) if field.name in df.columns else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(PROFILE_SCHEMA)
        ]
    )


def with_profile_metadata(
    profiles: DataFrame, as_of: datetime, version: str = PROFILE_VERSION
) -> DataFrame:
    """Add the ID, default scores, timestamps and version to new profiles, and conform them to `PROFILE_SCHEMA`."""
    score_defaults = {"churn_risk_score": 0}
    score_cols = [
        F.lit(score_defaults.get(name)).cast(dtype).alias(name)
        for name, dtype in SCORE_TYPES.items()
    ]
    audit_cols = {
        "created_at": F.lit(as_of),
        "updated_at": F.lit(as_of),
        "etl_version": F.lit(version),
    }
    return conform_to_profile_schema(
        profiles.withColumns(
            {
                "profile_id": profile_id(),
                "ml_scores": F.struct(*score_cols),
                **audit_cols,
            }
        )
    )


def nest_score_fields(scored: DataFrame) -> DataFrame:
    """Build the `ml_scores` and `exog_context` structs from a flat DataFrame that contains all their fields."""
    return scored.select(
        "household_key",
        F.struct(
            *[
                F.col(name).cast(dtype).alias(name)
                for name, dtype in SCORE_TYPES.items()
            ]
        ).alias("ml_scores"),
        F.struct(*CONTEXT_FIELDS).alias("exog_context"),
    )


def flatten(profiles: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select flat columns by name: top-level columns, struct fields, or columns derived from the arrays.

    `commodities`, `recent_baskets`, `campaigns` and `segments` join an array's elements with "|". `top_commodity` is
    the first preferred commodity and `n_campaigns` the number of campaigns. Missing commodity names become "-".
    """

    def join_array(path: str) -> Column:
        return F.array_join(F.col(path).cast("array<string>"), "|", _MISSING_NAME)

    derived_cols = {
        "commodities": join_array("preferred_categories.commodity"),
        "recent_baskets": join_array("recent_transactions.basket_id"),
        "campaigns": join_array("active_campaigns.campaign_id"),
        "segments": join_array("segments"),
        "top_commodity": F.coalesce(
            F.get("preferred_categories.commodity", 0), F.lit(_MISSING_NAME)
        ),
        "n_campaigns": F.array_size("active_campaigns").cast("long"),
    }
    paths = {
        subfield: f"{field.name}.{subfield}"
        for field in profiles.schema
        for subfield in getattr(field.dataType, "names", ())
        if subfield not in profiles.columns
    }
    return profiles.select(
        *[
            derived_cols.get(name, F.col(paths.get(name, name))).alias(name)
            for name in columns
        ]
    )
