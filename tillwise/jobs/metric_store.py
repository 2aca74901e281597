"""Compute the recurring analysis metrics and store them in a single long-format table."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.concurrency import map_concurrently
from tillwise.dataset import Dataset
from tillwise.operators import demographics, departments, exposure, findings, trends
from tillwise.operators.merge import union_by_name
from tillwise.sources.scratch import materialize
from tillwise.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

METRICS_TABLE = "mart_metrics"
HEADLINE_METRICS = (
    "avg_yoy_change_pct",
    "strongest_signal_spread",
    "n_depts_to_reach_85pct",
    "top_vs_bottom_exposure_ratio",
)
SCORECARD_COLUMNS = {
    "revenue_share_pct": "dept_revenue_share_%",
    "yoy_growth_pct": "dept_yoy_growth_%",
}


def _compute_trend_metrics(data: Dataset) -> DataFrame:
    steady_state_stats = trends.compute_steady_state_stats(
        trends.weekly_spend(data.lines, data.calendar), data.calendar
    )
    return findings.trend_metrics(
        steady_state_stats, trends.compute_weekly_yoy(data.lines, data.calendar)
    )


def _compute_demographic_metrics(data: Dataset) -> DataFrame:
    totals = materialize(
        demographics.level_totals(
            demographics.household_levels(data.spend, data.demographics)
        )
    )
    return findings.demographic_metrics(totals, demographics.demographic_signal(totals))


def _compute_category_metrics(data: Dataset) -> DataFrame:
    sales = materialize(
        departments.daily_sales(departments.department_lines(data.lines, data.products))
    )
    report_fns = (
        departments.revenue_shares,
        departments.department_wow,
        departments.department_yoy,
    )
    return findings.category_metrics(
        *[report_fn(sales, data.calendar) for report_fn in report_fns]
    )


def _compute_targeting_metrics(data: Dataset) -> DataFrame:
    return findings.targeting_metrics(
        materialize(exposure.exposure_by_spend_quintile(data.spend, data.assignments))
    )


SECTIONS = {
    findings.TRENDS: _compute_trend_metrics,
    findings.DEMOGRAPHICS: _compute_demographic_metrics,
    findings.CATEGORIES: _compute_category_metrics,
    findings.TARGETING: _compute_targeting_metrics,
}


def compute_metrics(
    data: Dataset, sections: Sequence[str] = tuple(SECTIONS)
) -> DataFrame:
    """Compute the metrics for the given sections concurrently and union the results."""
    return union_by_name(
        map_concurrently(
            data.spark, lambda section: materialize(SECTIONS[section](data)), sections
        )
    )


def upsert_metrics(
    metrics: DataFrame, warehouse: Warehouse, as_of: datetime
) -> DataFrame:
    """Upsert metrics by section and name, preserving other stored metrics, and return the full table."""
    updates = metrics.withColumn("computed_at", F.lit(as_of))
    logger.info(
        "%s: %s",
        METRICS_TABLE,
        warehouse.upsert(
            METRICS_TABLE, updates, findings.METRIC_KEY, stamps=["computed_at"]
        ),
    )
    return warehouse.read(METRICS_TABLE)


def report_stored_metrics(warehouse: Warehouse) -> DataFrame:
    """Log a summary of each section and the headline metrics, then write and return the department scorecard."""
    metrics = warehouse.read(METRICS_TABLE)
    for section, n_metrics, last_run in findings.section_summary(metrics).collect():
        logger.info(
            "%s holds %d metrics, last computed %s", section, n_metrics, last_run
        )
    for metric in findings.lookup_metrics(metrics, HEADLINE_METRICS).collect():
        logger.info("%s = %s", metric.metric_name, metric.metric_value)
    return warehouse.replace(
        "department_scorecard",
        findings.pivot_metrics(metrics, findings.CATEGORIES, SCORECARD_COLUMNS),
    )
