"""Feature preparation, training, scoring and explainability queries for the churn and customer value models.

Queries that apply a model load it from `bundle_dir`. If it is omitted, they train a new model first.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.clock import now
from tillwise.concurrency import run_concurrently
from tillwise.dataset import Dataset
from tillwise.jobs import backtest, modelling
from tillwise.jobs.profile_store import PROFILES_TABLE
from tillwise.models import churn, evaluation, explain, features, split, value
from tillwise.models.bundle import Bundle
from tillwise.models.requests import RESULT_COLUMNS
from tillwise.operators import audiences, segments
from tillwise.operators.ordering import with_top_flag
from tillwise.operators.profiles import flatten
from tillwise.sources.scratch import materialize
from tillwise.sources.warehouse import Warehouse


def trailing_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inflation and weather features for the period of each buyer's latest purchases."""
    return Dataset(spark, data_dir).trailing_context


def demographic_encoding(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit and store the integer encoding and imputation values for the demographic attributes."""
    encoding = Warehouse(spark, warehouse_dir).replace(
        "demographic_encoding", Dataset(spark, data_dir).encoding
    )
    return encoding.drop("is_fill", "is_fallback")


def household_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the feature table, which holds each buyer's features and churn label."""
    feature_table = Dataset(spark, data_dir).features
    modelling.validate_features(feature_table)
    return feature_table


def leakage_screen(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Screen features for target leakage by correlation with the churn label. Also writes `feature_correlations`."""
    feature_table = Dataset(spark, data_dir).features
    Warehouse(spark, warehouse_dir).replace(
        "feature_correlations", features.feature_correlations(feature_table)
    )
    return features.screen_for_leakage(feature_table)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations to identify redundant features."""
    return features.feature_correlations(Dataset(spark, data_dir).features)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign buyers to a 75/25 train/test split stratified by churn label, with training weights."""
    labelled = features.with_churn_label(Dataset(spark, data_dir).buyers).select(
        "household_key", features.LABEL
    )
    return split.stratified_split(labelled).drop("is_validation", "fit_weight")


def churn_model_train(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train and save the churn model, then return the reloaded model's probabilities and holdout metrics."""
    data = Dataset(spark, data_dir)
    bundle_path = modelling.save_bundle(
        Bundle(churn.train(data.split), data.encoding),
        Warehouse(spark, warehouse_dir),
        now(),
    )
    return churn.held_out_report(Bundle.load(spark, bundle_path).churn, data.split)


def _materialize_holdout_scores(data: Dataset) -> DataFrame:
    """Train the churn model and materialize its holdout scores so that filters on the score do not rerun inference."""
    holdout = data.split.filter(F.col("data_split") == split.TEST)
    return materialize(
        churn.train(data.split)
        .with_probability(holdout, "score")
        .select(features.LABEL, "score")
    )


def churn_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn model's holdout precision, recall and F1 at four candidate thresholds."""
    return evaluation.classification_report(
        _materialize_holdout_scores(Dataset(spark, data_dir))
    )


def churn_holdout_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn model's holdout precision, recall and F1 at every threshold, flagging the ten best."""
    return evaluation.threshold_curve(
        _materialize_holdout_scores(Dataset(spark, data_dir))
    )


def churn_feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churn feature sets to measure the predictive value of weather and inflation and identify target leakage."""
    return churn.compare_feature_sets(Dataset(spark, data_dir).split)


def churn_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the churn model by training on an earlier snapshot of buyers and evaluating on a later 30-day period."""
    return backtest.run_churn_backtest(Dataset(spark, data_dir))


def _load_or_train_bundle(data: Dataset, bundle_dir: str | None) -> Bundle:
    return (
        Bundle.load(data.spark, bundle_dir)
        if bundle_dir
        else Bundle(churn.train(data.split), data.encoding)
    )


def _get_model_and_features(
    data: Dataset, bundle_dir: str | None
) -> tuple[churn.ChurnModel, DataFrame]:
    bundle = _load_or_train_bundle(data, bundle_dir)
    return bundle.churn, data.coded_as(bundle.encoding)


def churn_feature_importance(
    spark: SparkSession, data_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """Return the churn model's feature importances."""
    return _load_or_train_bundle(
        Dataset(spark, data_dir), bundle_dir
    ).churn.importances(spark)


def churn_shap_values(
    spark: SparkSession, data_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """Compute SHAP values (additive feature contributions) for each buyer's churn score."""
    return explain.shap_values(
        *_get_model_and_features(Dataset(spark, data_dir), bundle_dir)
    )


def churn_shap_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Publish churn explanations and return the features ranked by mean absolute SHAP value."""
    model, feature_table = _get_model_and_features(Dataset(spark, data_dir), bundle_dir)
    return modelling.publish_explanations(
        model, feature_table, Warehouse(spark, warehouse_dir)
    )


def churn_scores_publish(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Score every buyer, upsert the score table and flag the ten buyers with the highest churn risk."""
    model, feature_table = _get_model_and_features(Dataset(spark, data_dir), bundle_dir)
    published = modelling.publish_churn_scores(
        model, feature_table, Warehouse(spark, warehouse_dir), now()
    )
    scores = published.select(
        "household_key", "churn_risk_score", "churn_label", "model_version"
    )
    flagged = with_top_flag(
        scores,
        [F.desc("churn_risk_score"), "household_key"],
        10,
        "household_key",
        "is_top_ten",
    )
    purchase_metrics = feature_table.select(
        "household_key", "lifetime_spend", "days_since_last_purchase"
    )
    return flagged.join(purchase_metrics, "household_key", "left")


def clv_segments_publish(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Cluster buyers into High, Mid and Low Value segments and overwrite the segment table."""
    rfm = Dataset(spark, data_dir).rfm
    model = (
        modelling.load_models(spark, bundle_dir).value
        if bundle_dir
        else value.fit_value_model(rfm)
    )
    published = modelling.publish_value_segments(
        model, rfm, Warehouse(spark, warehouse_dir), now()
    )
    return published.drop("model_version", "scored_at")


def clv_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elbow curve for two to seven customer value clusters."""
    return value.elbow_curve(
        materialize(
            Dataset(spark, data_dir).buyers.select(
                "household_key", *features.VALUE_FEATURES
            )
        )
    )


def score_requests_batch(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Batch-score all requests using a saved bundle of the churn and value models."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    bundle_path = bundle_dir or modelling.save_bundle(
        modelling.train_models(data), warehouse, now()
    )
    results = modelling.score_requests(
        modelling.load_models(spark, bundle_path), data["scoring_requests"], warehouse
    )
    return results.select("request_id", "household_key", "status", *RESULT_COLUMNS)


def _score_and_tier_buyers(data: Dataset, bundle_dir: str | None) -> DataFrame:
    """Compute each buyer's churn score, RFM segment and spend tertile.

    Tertiles are used instead of clusters because a single outlier can form its own cluster.
    """
    bundle = Bundle.load(data.spark, bundle_dir) if bundle_dir else None
    feature_table = data.coded_as(bundle.encoding) if bundle else data.features
    # The tertiles do not depend on the model, so compute them concurrently on the cores that training leaves idle.
    model, tiered = run_concurrently(
        data.spark,
        lambda: bundle.churn if bundle else churn.train(data.split),
        lambda: segments.value_tiers(segments.with_segment_name(feature_table)),
    )
    return model.score(tiered)


def retention_audiences(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Assign buyers to retention audiences at two risk thresholds and publish the result."""
    scored = _score_and_tier_buyers(Dataset(spark, data_dir), bundle_dir)
    return modelling.publish_retention_audiences(
        scored, Warehouse(spark, warehouse_dir)
    )


def high_value_at_risk(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Count the High Value households labelled At Risk and return the ten with the highest churn risk.

    Uses the stored profiles if they exist and `bundle_dir` is not set.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse.exists(PROFILES_TABLE) and not bundle_dir:
        scored = warehouse.read(PROFILES_TABLE)
    else:
        scores = F.struct(
            "churn_risk_score", "churn_label", F.col("clv_tier").alias("clv_segment")
        ).alias("ml_scores")
        tiered = _score_and_tier_buyers(Dataset(spark, data_dir), bundle_dir)
        # Filter by tier here so it runs before inference. Spark cannot push the predicate through a materialized table.
        high_value_buyers = tiered.filter(F.col("clv_tier") == segments.HIGH_VALUE)
        scored = materialize(
            high_value_buyers.select("household_key", "lifetime_spend", scores)
        )
    columns = [
        "household_key",
        "list_rank",
        "churn_risk_score",
        "lifetime_spend",
        "n_matching",
    ]
    return flatten(audiences.high_value_at_risk(scored), columns)
