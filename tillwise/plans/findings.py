"""Queries that refresh the metric store and publish recurring business reports."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.clock import now
from tillwise.dataset import Dataset
from tillwise.jobs import insights
from tillwise.jobs.metric_store import (
    compute_metrics,
    report_stored_metrics,
    upsert_metrics,
)
from tillwise.operators import findings
from tillwise.sources.warehouse import Warehouse

_DISPLAY_COLUMNS = ("metric_name", "metric_value", "metric_label")


def _refresh_section(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, section: str
) -> DataFrame:
    stored_metrics = upsert_metrics(
        compute_metrics(Dataset(spark, data_dir), [section]),
        Warehouse(spark, warehouse_dir),
        now(),
    )
    return stored_metrics.filter(stored_metrics["section"] == section)


def metrics_mart_trends(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the steady-state weekly statistics and the mean year-over-year change."""
    return _refresh_section(spark, data_dir, warehouse_dir, findings.TRENDS).select(
        "metric_name", "metric_value"
    )


def metrics_mart_demographics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert metrics for the highest-spending demographic groups and their spend differences."""
    return _refresh_section(
        spark, data_dir, warehouse_dir, findings.DEMOGRAPHICS
    ).select(*_DISPLAY_COLUMNS)


def metrics_mart_categories(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert department concentration, share and growth metrics."""
    return _refresh_section(spark, data_dir, warehouse_dir, findings.CATEGORIES).select(
        *_DISPLAY_COLUMNS
    )


def department_scorecard(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the category metrics and return them with one row per department."""
    warehouse = Warehouse(spark, warehouse_dir)
    upsert_metrics(
        compute_metrics(Dataset(spark, data_dir), [findings.CATEGORIES]),
        warehouse,
        now(),
    )
    return report_stored_metrics(warehouse)


def metrics_mart_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh and return all four sections of the metric store. The upsert runs twice to demonstrate idempotency."""
    warehouse = Warehouse(spark, warehouse_dir)
    for _ in range(2):
        stored_metrics = upsert_metrics(
            compute_metrics(Dataset(spark, data_dir)), warehouse, now()
        )
    report_stored_metrics(warehouse)
    return stored_metrics.join(
        findings.section_summary(stored_metrics), "section"
    ).select("section", *_DISPLAY_COLUMNS, "n_metrics")


def business_insights_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the eight standard business analyses, store each result and return the headline findings."""
    return insights.publish_report(
        Dataset(spark, data_dir), Warehouse(spark, warehouse_dir)
    )
