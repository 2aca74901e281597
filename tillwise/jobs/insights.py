"""Business report: eight standard analyses, each with a detail table and a headline metric."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.concurrency import map_concurrently
from tillwise.dataset import Dataset
from tillwise.operators import (
    demographics,
    departments,
    exposure,
    lift,
    pricing,
    segments,
    trends,
)
from tillwise.operators.merge import union_by_name
from tillwise.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ReportSpec:
    """Defines one analysis. `answer` builds the detail table; `value` and `label` aggregate it into the headline."""

    finding: str
    table: str
    answer: Callable[[], DataFrame]
    value: Column
    label: Column | None = None


def build_report_specs(data: Dataset) -> list[ReportSpec]:
    lines_df = data.lines
    calendar = data.calendar
    buyers_df = data.rfm
    levels_df = demographics.household_levels(buyers_df, data.demographics)
    lift_sort_key = F.when(
        F.col("campaign_type").isNotNull(),
        F.struct(-F.col("avg_spend_lift"), "campaign_type"),
    )
    return [
        ReportSpec(
            "yoy_growth_pct",
            "report_yoy_weekly",
            lambda: trends.compute_weekly_yoy(lines_df, calendar),
            F.max("avg_matched_change_pct"),
        ),
        ReportSpec(
            "strongest_demographic",
            "report_demographic_signal",
            lambda: demographics.demographic_signal(
                demographics.level_totals(levels_df)
            ),
            F.min_by("spend_spread", "signal_rank"),
            F.min_by("attribute", "signal_rank"),
        ),
        ReportSpec(
            "top_department",
            "report_revenue_concentration",
            lambda: departments.revenue_concentration(
                departments.department_lines(lines_df, data.products)
            ),
            F.min_by("revenue_share_pct", "revenue_rank"),
            F.min_by("department", "revenue_rank"),
        ),
        ReportSpec(
            "best_campaign_type",
            "report_lift_by_campaign_type",
            lambda: lift.lift_by_campaign_type(data.campaign_windows),
            F.min_by("avg_spend_lift", lift_sort_key),
            F.min_by("campaign_type", lift_sort_key),
        ),
        ReportSpec(
            "exposure_ratio",
            "report_exposure_by_spend_quintile",
            lambda: exposure.exposure_by_spend_quintile(buyers_df, data.assignments),
            F.max("top_bottom_ratio"),
        ),
        ReportSpec(
            "trade_down_corr",
            "report_weekly_tier_share",
            lambda: pricing.weekly_tier_share(
                data.tiered_lines(pricing.BY_UNITS), data.weekly_inflation, calendar
            ),
            F.max("ppd_budget_corr"),
        ),
        ReportSpec(
            "priority_households",
            "report_priority_retention_list",
            lambda: segments.priority_retention_list(buyers_df),
            F.count("*"),
        ),
        ReportSpec(
            "other_segment_campaigns",
            "report_segment_profile",
            lambda: segments.summarize_segments(data.profiles("rfm", "campaigns")),
            F.max(F.when(F.col("rfm_segment") == "Other", F.col("avg_campaigns"))),
        ),
    ]


def publish_report(data: Dataset, warehouse: Warehouse) -> DataFrame:
    """Overwrite each detail table, then the headlines table, and return the headlines."""

    def publish(spec: ReportSpec) -> DataFrame:
        return warehouse.replace(spec.table, spec.answer()).agg(
            F.lit(spec.finding).alias("finding"),
            spec.value.cast("double").alias("finding_value"),
            F.lit(spec.label).cast("string").alias("finding_label"),
        )

    return warehouse.replace(
        "report_headlines",
        union_by_name(map_concurrently(data.spark, publish, build_report_specs(data))),
    )
