"""Build the feature table: one row of numeric features per buyer, with the churn label."""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.statistics import correlation
from tillwise.models.encoding import encode
from tillwise.models.gram import gram_matrix
from tillwise.operators.campaigns import CAMPAIGN_TYPES
from tillwise.operators.context import TRAILING_COLUMNS, WEATHER_COUNTS
from tillwise.operators.segments import LAPSE_DAYS, has_lapsed
from tillwise.sources.local import create_local_dataframe
from tillwise.sources.schemas import CLASSIFICATIONS

LABEL = "churn"

_TYPE_FLAGS = {
    f"has_{campaign_type.lower()}": campaign_type for campaign_type in CAMPAIGN_TYPES
}

ALL_FEATURES = (
    "lifetime_spend",
    "avg_basket_value",
    "total_trips",
    "distinct_days",
    "days_since_last_purchase",
    "coupon_redemption_rate",
    "avg_inter_purchase_days",
    "r_score",
    "f_score",
    "m_score",
    "n_campaigns",
    "n_campaign_types",
    *_TYPE_FLAGS,
    "n_redemptions",
    "has_redeemed",
    *TRAILING_COLUMNS,
    *CLASSIFICATIONS,
)

# The label is derived from recency, so recency and any feature that reveals the last purchase date leak the target.
RECENCY_FEATURES = ("days_since_last_purchase", "r_score")
LEAKY_FEATURES = (
    *RECENCY_FEATURES,
    *(name for name in TRAILING_COLUMNS if name not in WEATHER_COUNTS),
)

INTERNAL_FEATURES = (
    "total_trips",
    "lifetime_spend",
    "avg_basket_value",
    "avg_inter_purchase_days",
    "distinct_days",
    "f_score",
    "m_score",
    "n_campaigns",
    "n_campaign_types",
    "n_redemptions",
    "has_redeemed",
    *_TYPE_FLAGS,
    *CLASSIFICATIONS,
)
CHURN_FEATURES = (*INTERNAL_FEATURES, *WEATHER_COUNTS)
VALUE_FEATURES = ("lifetime_spend", "total_trips", "avg_basket_value")
# A buyer with a single shopping day has no interval between purchases.
NULLABLE_FEATURES = ("avg_inter_purchase_days",)


def with_churn_label(buyers: DataFrame, lapse_days: int = LAPSE_DAYS) -> DataFrame:
    """Add `churn`: 1 if the buyer has been inactive for `lapse_days`, otherwise 0."""
    return buyers.withColumn(LABEL, has_lapsed(lapse_days).cast("int"))


def household_features(
    scored_metrics: DataFrame,
    events: DataFrame,
    trailing_context: DataFrame,
    demographics: DataFrame,
    encoding: DataFrame,
    lapse_days: int = LAPSE_DAYS,
) -> DataFrame:
    """Join household metrics that carry RFM scores with campaign counts, outside conditions and coded demographics."""
    campaign_features = events.groupBy("household_key").agg(
        F.count("*").alias("n_campaigns"),
        F.count_distinct("campaign_type").alias("n_campaign_types"),
        *[
            F.bool_or(F.col("campaign_type") == kind).cast("int").alias(flag)
            for flag, kind in _TYPE_FLAGS.items()
        ],
    )
    joined = (
        scored_metrics.join(campaign_features, "household_key", "left")
        .fillna(0, campaign_features.columns[1:])
        .join(trailing_context, "household_key", "left")
        .join(demographics, "household_key", "left")
        .withColumns(
            {
                "avg_inter_purchase_days": F.when(
                    F.col("distinct_days") > 1, F.col("avg_inter_purchase_days")
                ),
                "has_redeemed": (F.col("n_redemptions") > 0).cast("int"),
            }
        )
    )
    labelled = with_churn_label(
        encode(joined, encoding, for_null="is_fill"), lapse_days
    )
    return labelled.select("household_key", *ALL_FEATURES, LABEL)


def screen_for_leakage(
    df: DataFrame,
    features: Sequence[str] = ALL_FEATURES,
    excluded: Sequence[str] = LEAKY_FEATURES,
) -> DataFrame:
    """Rank features by absolute correlation with the label and flag those excluded from the model."""
    numeric = df.select(LABEL, *[F.col(name).cast("double") for name in features])
    correlations = (
        numeric.unpivot(LABEL, list(features), "feature", "value")
        .groupBy("feature")
        .agg(
            F.count("value").alias("n_pairs"),
            correlation("value", LABEL).alias("corr_with_churn"),
        )
    )
    rank_window = Window.orderBy(
        F.round(F.abs("corr_with_churn"), 9).desc_nulls_last(), "feature"
    )
    return correlations.withColumns(
        {
            "strength_rank": F.row_number().over(rank_window),
            "is_excluded": F.col("feature").isin(*excluded),
        }
    )


def feature_correlations(
    df: DataFrame, features: Sequence[str] = ALL_FEATURES
) -> DataFrame:
    """Compute Pearson correlations over pairwise complete rows; null if either feature is constant on those rows."""
    features = sorted(features)
    means = df.agg(*[F.avg(F.col(name).cast("double")) for name in features]).first()
    centred = [
        F.coalesce(F.col(name) - (mean or 0.0), F.lit(0.0))
        for name, mean in zip(features, means)
    ]
    gram = gram_matrix(
        df,
        [*map(F.isnotnull, features), *centred, *[value * value for value in centred]],
    )

    # Nulls are filled with 0, so multiplying by another feature's non-null indicator sums over pairwise complete rows.
    n_cols = len(features)
    counts, sums, sum_squares = np.split(gram[:, :n_cols], 3)
    with np.errstate(divide="ignore", invalid="ignore"):
        centred_ss = sum_squares - sums**2 / counts
        cross_products = (
            gram[n_cols : 2 * n_cols, n_cols : 2 * n_cols] - sums * sums.T / counts
        )
        corr = np.clip(cross_products / np.sqrt(centred_ss * centred_ss.T), -1, 1)
    corr[abs(corr) < 1e-9] = 0
    varies = centred_ss > 1e-12 * sum_squares
    rows = [
        (
            features[a],
            features[b],
            int(counts[a, b]),
            float(corr[a, b]) if varies[a, b] and varies[b, a] else None,
        )
        for a, b in combinations(range(n_cols), 2)
    ]
    schema = "feature_a string, feature_b string, n_pairs long, correlation double"
    return create_local_dataframe(df.sparkSession, rows, schema)
