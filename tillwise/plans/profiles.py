"""Queries that build and update the stored profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.clock import now
from tillwise.dataset import Dataset
from tillwise.functions.columns import first_match
from tillwise.jobs import modelling, profile_store
from tillwise.jobs.profile_store import PROFILES_TABLE
from tillwise.operators.profiles import CONTEXT_FIELDS, FINANCIAL_METRICS, flatten
from tillwise.sources.warehouse import Warehouse


def profile_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and store a nested profile for every registered household, and return the stored profiles flattened."""
    warehouse = Warehouse(spark, warehouse_dir)
    profile_store.build_profiles(Dataset(spark, data_dir), warehouse, now())
    array_columns = ["commodities", "recent_baskets", "campaigns", "segments"]
    columns = [
        "household_key",
        "profile_id",
        "classification_3",
        *FINANCIAL_METRICS,
        "store_id",
        *array_columns,
    ]
    return flatten(warehouse.read(PROFILES_TABLE), columns)


def profile_health(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the profiles and audit their coverage, field completeness and array lengths."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    profile_store.build_profiles(dataset, warehouse, now())
    return profile_store.audit_profiles(dataset.households, warehouse)


def profile_rfm_writeback(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write RFM segments back to the stored profiles, building the profiles first if they do not exist."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.exists(PROFILES_TABLE):
        profile_store.build_profiles(dataset, warehouse, now())
    profile_store.write_back_rfm(dataset.rfm, warehouse, now())
    return flatten(
        warehouse.read(PROFILES_TABLE),
        ["household_key", "rfm_segment", "rfm_code", "segments"],
    )


def profile_score_writeback(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Build the profiles and write each buyer's model scores and external context back to their profile."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    bundle = (
        modelling.load_models(spark, bundle_dir)
        if bundle_dir
        else modelling.train_models(dataset)
    )
    profile_store.build_profiles(dataset, warehouse, now())
    profile_store.write_back_scores(
        modelling.score_buyers(bundle, dataset.coded_as(bundle.encoding)),
        warehouse,
        now(),
    )
    actions = {
        "untouched": F.col("ml_scores.scored_at").isNull(),
        "inserted": F.col("financial_metrics").isNull(),
    }
    score_columns = [
        "churn_risk_score",
        "churn_label",
        "clv_segment",
        "score_threshold",
    ]
    return flatten(
        warehouse.read(PROFILES_TABLE).withColumn(
            "merge_action", first_match(actions, "updated")
        ),
        [
            "household_key",
            "merge_action",
            "lifetime_spend",
            *score_columns,
            *CONTEXT_FIELDS,
        ],
    )
