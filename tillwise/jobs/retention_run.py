"""Daily batch inference: score buyers, explain the scores, update profiles and build audiences from stored scores."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.concurrency import map_concurrently
from tillwise.dataset import Dataset
from tillwise.jobs import modelling, profile_store
from tillwise.models import explain
from tillwise.operators import retention, segments
from tillwise.operators.merge import union_by_name
from tillwise.operators.profiles import flatten
from tillwise.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

AUDIENCES_TABLE = "deployed_audiences"


def run_retention(
    data: Dataset, bundle_dir: str, warehouse: Warehouse, as_of: datetime
) -> DataFrame:
    """Score buyers and return one row per buyer with stored scores, top churn driver and three audience flags.

    No models are trained, and an incomplete bundle fails the run before anything is written. Audience sizes, the ten
    highest-risk members per audience and feature importances are written to the other `deployed_*` tables.
    """
    bundle = modelling.load_models(data.spark, bundle_dir)
    features = data.coded_as(bundle.encoding)
    profile_store.write_back_scores(
        modelling.score_buyers(bundle, features), warehouse, as_of
    )

    profile_columns = [
        "household_key",
        "churn_risk_score",
        "churn_label",
        "model_version",
        "clv_segment",
    ]
    scaling = bundle.value.scaling
    scaled_spend = scaling.standardised()[
        scaling.features.index("lifetime_spend")
    ].alias("scaled_spend")
    buyer_attributes = segments.with_segment_name(features).select(
        "household_key", scaled_spend, "rfm_segment"
    )
    buyers = (
        flatten(warehouse.read(profile_store.PROFILES_TABLE), profile_columns)
        .join(buyer_attributes, "household_key")
        .join(
            explain.top_drivers(explain.shap_values(bundle.churn, features)),
            "household_key",
        )
    )
    flagged_buyers = retention.with_audience_flags(
        buyers, F.col("churn_label") == segments.AT_RISK, F.col("clv_segment")
    )
    audiences = warehouse.replace(AUDIENCES_TABLE, flagged_buyers)

    metadata_columns = {
        "model_version": F.lit(bundle.churn.version),
        "threshold": F.lit(bundle.churn.threshold),
    }
    reports = {
        "deployed_audience_sizes": audiences.agg(
            *[F.count_if(name).alias(name) for name in retention.AUDIENCES]
        ),
        "deployed_shortlists": union_by_name(
            retention.get_highest_risk_members(audiences, name)
            for name in retention.AUDIENCES
        ),
        "deployed_model": bundle.churn.importances(data.spark).withColumns(
            metadata_columns
        ),
    }
    sizes, *_ = map_concurrently(
        data.spark, lambda table: warehouse.replace(table, reports[table]), reports
    )
    logger.info(
        "Audiences of %s at threshold %s: %s",
        bundle.churn.version,
        bundle.churn.threshold,
        sizes.first(),
    )
    return audiences
