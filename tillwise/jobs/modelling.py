"""Train and save the churn and value models, and publish their predictions for each buyer."""

import json
import logging
import uuid
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.concurrency import map_concurrently, run_concurrently
from tillwise.dataset import Dataset
from tillwise.jobs import profile_store
from tillwise.models import churn, explain, requests, value
from tillwise.models.bundle import Bundle
from tillwise.models.features import LABEL
from tillwise.operators import retention, segments
from tillwise.operators.merge import union_by_name
from tillwise.sources.filesystem import Location
from tillwise.sources.scratch import materialize
from tillwise.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

CHURN_SCORES = "mart_churn_scores"
VALUE_SEGMENTS = "mart_household_segments"
SCORED_REQUESTS = "scored_requests"
REJECTED_REQUESTS = "rejected_requests"


def validate_features(features: DataFrame) -> float | None:
    """Log and return the churn rate. Raises on duplicate households, e.g. from a duplicate dimension row."""
    summary = features.agg(
        F.count("*"), F.count_distinct("household_key"), F.avg(LABEL)
    )
    n_rows, n_households, churn_rate = summary.first()
    if n_rows != n_households:
        raise ValueError(
            f"The feature table has {n_rows} rows for {n_households} households"
        )
    logger.info("%d buyers, churn rate %s", n_rows, churn_rate)
    return churn_rate


def _new_model_folder(warehouse: Warehouse, version: str, as_of: datetime) -> Location:
    return (
        warehouse.root
        / "models"
        / f"{version}-{as_of:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )


def train_models(data: Dataset) -> Bundle:
    """Fit the churn model and the value model on the same buyers."""
    features = data.features
    churn_model, value_model = run_concurrently(
        data.spark,
        lambda: churn.train(data.split),
        lambda: value.fit_value_model(features),
    )
    return Bundle(churn_model, data.encoding, value_model)


def load_models(spark: SparkSession, bundle_dir: str) -> Bundle:
    """Load a saved bundle containing both models. Raises FileNotFoundError if the bundle is incomplete."""
    bundle = Bundle.load(spark, bundle_dir)
    if bundle.value is None:
        raise FileNotFoundError(f"The bundle {bundle_dir} lacks a value model")
    return bundle


def save_bundle(bundle: Bundle, warehouse: Warehouse, as_of: datetime) -> str:
    """Save the bundle in a new folder under `models`, and return its path."""
    path = str(_new_model_folder(warehouse, bundle.churn.version, as_of))
    bundle.save(path)
    logger.info("Saved the model bundle in %s", path)
    return path


def publish_churn_scores(
    model: churn.ChurnModel, features: DataFrame, warehouse: Warehouse, as_of: datetime
) -> DataFrame:
    """Upsert every buyer's score, preserving any existing `clv_segment`, and return the score table."""
    scores = model.score(features).select(
        "household_key",
        "churn_risk_score",
        "churn_label",
        F.lit(None).cast("string").alias("clv_segment"),
        F.lit(model.version).alias("model_version"),
        F.lit(as_of).alias("scored_at"),
    )
    warehouse.upsert(
        CHURN_SCORES,
        scores,
        ["household_key"],
        scores.drop("clv_segment").columns,
        stamps=["scored_at"],
    )
    stored_scores = warehouse.read(CHURN_SCORES)
    logger.info(
        "Buyers per churn label: %s",
        dict(stored_scores.groupBy("churn_label").count().collect()),
    )
    return stored_scores


def publish_value_segments(
    model: value.ValueModel, rfm: DataFrame, warehouse: Warehouse, as_of: datetime
) -> DataFrame:
    """Save the model, overwrite the segment table and its summary, and return the segment table."""
    (
        _new_model_folder(warehouse, model.version, as_of) / "value_model.json"
    ).create_text(json.dumps(asdict(model)))
    segmented_buyers = model.assign(
        rfm.select("household_key", *model.scaling.features, "rfm_segment")
    )
    metadata_columns = {
        "model_version": F.lit(model.version),
        "scored_at": F.lit(as_of),
    }
    stored_segments = warehouse.replace(
        VALUE_SEGMENTS, segmented_buyers.withColumns(metadata_columns)
    )
    warehouse.replace(
        "value_segment_summary",
        value.segment_summary(stored_segments, model.scaling.features),
    )
    return stored_segments


def score_buyers(bundle: Bundle, features: DataFrame) -> DataFrame:
    """Add both models' predictions and the churn model's version and threshold to the feature table."""
    metadata_columns = {
        "model_version": F.lit(bundle.churn.version),
        "score_threshold": F.lit(bundle.churn.threshold),
    }
    return bundle.value.assign(bundle.churn.score(features)).withColumns(
        metadata_columns
    )


def publish_all(
    bundle: Bundle, features: DataFrame, warehouse: Warehouse, as_of: datetime
) -> None:
    """Write the bundle's predictions to both score tables and, if it exists, the profiles table."""
    publish_churn_scores(bundle.churn, features, warehouse, as_of)
    publish_value_segments(
        bundle.value, segments.with_segment_name(features), warehouse, as_of
    )
    if warehouse.exists(profile_store.PROFILES_TABLE):
        profile_store.write_back_scores(
            score_buyers(bundle, features), warehouse, as_of
        )


def score_requests(
    bundle: Bundle, incoming_requests: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Score or reject each distinct incoming request using the bundle, and return the results.

    Scored and rejected requests go to separate tables, keyed by `request_id` and `bundle`, so results from earlier
    models are preserved.
    """
    validated_requests = materialize(
        requests.validate_requests(incoming_requests, bundle)
    )
    merge_key = ["request_id", "bundle"]
    results_by_table = {
        SCORED_REQUESTS: requests.score(validated_requests, bundle),
        REJECTED_REQUESTS: requests.get_rejected_requests(validated_requests),
    }

    def write_results(table: str) -> DataFrame:
        results = materialize(
            results_by_table[table].withColumn("bundle", F.lit(bundle.fingerprint))
        )
        warehouse.insert_missing(table, results, merge_key, rising="request_id")
        return results

    return union_by_name(
        map_concurrently(warehouse.spark, write_results, results_by_table)
    )


def publish_explanations(
    model: churn.ChurnModel, features: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write the SHAP summary and the dependence data for the top features, and return the summary."""
    shap_values = materialize(
        explain.shap_values(model, features).drop("base_value", "churn_prob")
    )
    summary = warehouse.replace("churn_shap_summary", explain.shap_summary(shap_values))
    warehouse.replace(
        "churn_shap_dependence", explain.shap_dependence(shap_values, summary)
    )
    return summary


def publish_retention_audiences(
    scored_buyers: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write the audiences, their sizes and highest-risk shortlists for two of them, and return the audiences."""
    audiences = warehouse.replace(
        "retention_audiences", retention.build_retention_audiences(scored_buyers)
    )
    shortlist_audiences = ("high_value_at_risk", "priority_retention")
    min_threshold_audiences = audiences.filter(
        F.col("threshold") == min(retention.RISK_THRESHOLDS)
    )
    shortlists = union_by_name(
        retention.get_highest_risk_members(min_threshold_audiences, name)
        for name in shortlist_audiences
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            "retention_audience_sizes", retention.compute_audience_sizes(audiences)
        ),
        lambda: warehouse.replace("retention_shortlists", shortlists),
    )
    return audiences
