"""Out-of-time churn backtest. Unlike the standard historical label, churn is observed after the feature cutoff."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.concurrency import map_concurrently
from tillwise.dataset import Dataset
from tillwise.models import churn
from tillwise.models.evaluation import ranking_metrics
from tillwise.models.features import CHURN_FEATURES, LABEL
from tillwise.models.split import TEST, TRAIN, stratified_split
from tillwise.operators.segments import LAPSE_DAYS
from tillwise.sources.scratch import materialize

# Recency causes no target leakage here because the label is observed after the cutoff.
FORECAST_FEATURES = (*CHURN_FEATURES, "days_since_last_purchase")
_OUTPUT_FEATURES = (
    "lifetime_spend",
    "total_trips",
    "days_since_last_purchase",
    "n_campaigns",
    "n_redemptions",
)


def build_snapshot(
    data: Dataset, cutoff_day: int, encoding_df: DataFrame, horizon: int = LAPSE_DAYS
) -> DataFrame:
    """Build buyer features as of `cutoff_day`. The churn label is 1 if no purchase follows within `horizon` days."""
    future_lines_df = data.lines.filter(
        F.col("day").between(cutoff_day + 1, cutoff_day + horizon)
    )
    retained_df = future_lines_df.select(
        "household_key", F.lit(0).alias(LABEL)
    ).distinct()
    features_df = data.known_on(cutoff_day).coded_as(encoding_df).drop(LABEL)
    return (
        features_df.join(retained_df, "household_key", "left")
        .fillna(1, [LABEL])
        .withColumn("cutoff_day", F.lit(cutoff_day))
    )


def run_churn_backtest(
    data: Dataset,
    horizon: int = LAPSE_DAYS,
    boosting_config: churn.BoostingConfig = churn.DEFAULT_BOOSTING_CONFIG,
) -> DataFrame:
    """Train on the snapshot two horizons before the latest day, then score it and the test snapshot one horizon later.

    Returns one row per snapshot and buyer, with the churn probability and that snapshot's ranking metrics.
    """
    latest_day = data.lines.agg(F.max("day")).first()[0]
    if latest_day is None:
        raise ValueError("There are no dated purchase lines to look back on")
    cutoffs = {TRAIN: latest_day - 2 * horizon, TEST: latest_day - horizon}
    encoding_df = data.known_on(cutoffs[TRAIN]).encoding

    def materialize_snapshot(name: str) -> DataFrame:
        return materialize(
            build_snapshot(data, cutoffs[name], encoding_df, horizon).withColumn(
                "snapshot", F.lit(name)
            )
        )

    train_df, test_df = map_concurrently(data.spark, materialize_snapshot, cutoffs)
    model = churn.train(
        stratified_split(train_df, test_share=0), FORECAST_FEATURES, boosting_config
    )
    columns = [
        "snapshot",
        "household_key",
        "cutoff_day",
        *_OUTPUT_FEATURES,
        "rain_days_last90d",
        LABEL,
        "churn_prob",
    ]
    scored_df = materialize(
        model.with_probability(train_df.unionByName(test_df)).select(*columns)
    )
    metrics_df = ranking_metrics(scored_df, "churn_prob", ["snapshot"]).select(
        "snapshot", "roc_auc", "average_precision"
    )
    return scored_df.join(F.broadcast(metrics_df), "snapshot")
