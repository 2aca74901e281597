"""Convert reports to long-format metrics with `section`, `metric_name`, `metric_value`, `metric_label` and `notes`.

The inputs are aggregated reports with one row per week, level, department or quintile.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import ColumnOrName, as_column
from tillwise.functions.exact import rounded_mean, rounded_ratio
from tillwise.operators.departments import departments_to_reach_share

TRENDS = "Q1_spending_trends"
DEMOGRAPHICS = "Q2_demographics"
CATEGORIES = "Q3_category_growth"
TARGETING = "Q4_campaign_bias"
METRIC_KEY = ("section", "metric_name")

_VALUE_TYPE = "decimal(18,4)"


def _metric_struct(
    name: str | Column,
    value: ColumnOrName | None,
    notes: str,
    label: ColumnOrName | None = None,
    only_if: Column | None = None,
) -> Column:
    """Build a metric struct column that is null on rows where `only_if` does not hold."""
    metric = F.struct(
        F.lit(name).alias("metric_name"),
        (F.lit(None) if value is None else as_column(value))
        .cast(_VALUE_TYPE)
        .alias("metric_value"),
        (F.lit(None) if label is None else as_column(label))
        .cast("string")
        .alias("metric_label"),
        F.lit(notes).alias("notes"),
    )
    return metric if only_if is None else F.when(only_if, metric)


def _unpivot_metrics(
    report: DataFrame,
    section: str,
    metrics: Sequence[Column],
    last_by: str | None = None,
) -> DataFrame:
    """Unpivot a report into metric rows. If `last_by` is set, deduplicate by name, keeping the last in that order."""
    metric_rows = report.select(
        "*", F.explode(F.array(*metrics)).alias("metric")
    ).filter(F.col("metric").isNotNull())
    if last_by:
        metric_rows = metric_rows.groupBy("metric.metric_name").agg(
            F.max_by("metric", last_by).alias("metric")
        )
    return metric_rows.select(F.lit(section).alias("section"), "metric.*")


def _build_metric_name(
    prefix: str, suffix: ColumnOrName, separators: str = " "
) -> Column:
    return F.concat(
        F.lit(prefix),
        F.translate(
            as_column(suffix).cast("string"), separators, "_" * len(separators)
        ),
    )


def trend_metrics(steady_stats: DataFrame, yoy: DataFrame) -> DataFrame:
    """Return a metric per `trends.compute_steady_state_stats` column, plus the mean year-on-year change.

    The mean is taken over the rounded changes from `trends.compute_weekly_yoy`.
    """
    avg_change = yoy.agg(
        rounded_mean(
            F.col("yoy_change_pct").cast(_VALUE_TYPE), 2, half_even=True
        ).alias("change")
    )
    weekly_metrics = [
        _metric_struct(name, name, "Statistic of the weekly totals")
        for name in steady_stats.columns
    ]
    yoy_metrics = [
        _metric_struct(
            "avg_yoy_change_pct",
            "change",
            "Mean change of the weeks that both years have",
        )
    ]
    return _unpivot_metrics(steady_stats, TRENDS, weekly_metrics).unionByName(
        _unpivot_metrics(avg_change, TRENDS, yoy_metrics)
    )


def demographic_metrics(
    totals: DataFrame,
    signal: DataFrame,
    detail_attr: str = "classification_3",
    comparison_attr: str = "classification_2",
) -> DataFrame:
    """Return demographic spend metrics from `level_totals`.

    Covers every level of `detail_attr`, the top level of `comparison_attr`, and the attribute with the widest spread.
    """
    rank = F.col("level_rank")
    spend = F.col("avg_lifetime_spend")
    level = F.col("level_value")
    attr_window = Window.partitionBy("attribute")
    levels = totals.withColumns(
        {
            "n_levels": F.count("*").over(attr_window),
            "lowest": F.min(spend).over(attr_window),
        }
    )
    is_detail_attr = F.col("attribute") == detail_attr
    is_top = is_detail_attr & (rank == 1)
    is_bottom = is_detail_attr & (rank == F.col("n_levels"))
    is_comparison_top = (F.col("attribute") == comparison_attr) & (rank == 1)
    has_second = is_comparison_top & (F.col("n_levels") > 1)
    level_metrics = [
        _metric_struct(
            f"{detail_attr}_top_group",
            spend,
            "Highest mean lifetime spend",
            level,
            is_top,
        ),
        _metric_struct(
            f"{detail_attr}_bottom_group",
            spend,
            "Lowest mean lifetime spend",
            level,
            is_bottom,
        ),
        _metric_struct(
            f"{detail_attr}_spend_spread",
            spend - F.col("lowest"),
            "Highest minus lowest mean",
            only_if=is_top,
        ),
        _metric_struct(
            f"{detail_attr}_n_levels", "n_levels", "Number of levels", only_if=is_top
        ),
        _metric_struct(
            _build_metric_name(f"{detail_attr}_avg_spend_level_", level),
            spend,
            "Mean lifetime spend",
            level,
            is_detail_attr,
        ),
        _metric_struct(
            f"{comparison_attr}_top_group_avg_spend",
            spend,
            "Highest mean lifetime spend",
            level,
            is_comparison_top,
        ),
        _metric_struct(
            f"{comparison_attr}_premium_over_second",
            "premium_over_next",
            "Lead of the top level",
            only_if=has_second,
        ),
    ]
    signal_metrics = [
        _metric_struct(
            "strongest_signal_classification",
            None,
            "Attribute with the widest spread",
            "attribute",
        ),
        _metric_struct(
            "strongest_signal_spread",
            "spend_spread",
            "Widest spread of mean lifetime spend",
        ),
    ]
    return _unpivot_metrics(
        levels, DEMOGRAPHICS, level_metrics, last_by="level_rank"
    ).unionByName(
        _unpivot_metrics(
            signal.filter(F.col("signal_rank") == 1), DEMOGRAPHICS, signal_metrics
        )
    )


def category_metrics(
    shares: DataFrame, wow: DataFrame, yoy: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return revenue concentration, the `top_n` shares and all growth rates from the three `departments` reports."""
    department = F.col("department")
    share = F.col("revenue_share_pct").cast(_VALUE_TYPE)
    rank = F.col("place")
    report = (
        shares.join(
            wow.select("department", "avg_wow_growth_pct"), "department", "left"
        )
        .join(yoy.select("department", "yoy_growth_pct"), "department", "left")
        .withColumn(
            "place", F.row_number().over(Window.orderBy("revenue_rank", "department"))
        )
    )
    wow_growth = F.col("avg_wow_growth_pct")
    yoy_growth = F.col("yoy_growth_pct")
    summary = report.agg(
        F.max(F.when(department == "GROCERY", share)).alias("grocery"),
        F.sum(F.when(rank <= 5, share)).alias("top_five"),
        departments_to_reach_share(85).alias("needed"),
        F.count("*").alias("departments"),
        F.max(wow_growth).alias("growth"),
        F.min_by(
            department,
            F.when(wow_growth.isNotNull(), F.struct(-wow_growth, department)),
        ).alias("fastest"),
    )
    summary_metrics = [
        _metric_struct(
            "grocery_revenue_share_pct",
            "grocery",
            "Share of steady-state revenue",
            F.lit("GROCERY"),
        ),
        _metric_struct(
            "top5_dept_cumulative_share_pct",
            "top_five",
            "Sum of the five largest shares",
        ),
        _metric_struct(
            "n_depts_to_reach_85pct",
            "needed",
            "Departments that make up 85% of revenue",
        ),
        _metric_struct(
            "n_departments_total", "departments", "Departments with a steady-state sale"
        ),
        _metric_struct(
            "fastest_wow_growth_dept",
            "growth",
            "Highest mean week-on-week growth",
            "fastest",
        ),
    ]
    share_name = _build_metric_name("dept_revenue_share_", department, " /")
    growth_name = _build_metric_name("dept_yoy_growth_", department, " /")
    department_metrics = [
        _metric_struct(
            share_name,
            share,
            "Share of steady-state revenue",
            department,
            rank <= top_n,
        ),
        _metric_struct(
            growth_name,
            yoy_growth,
            "Year-on-year revenue growth",
            department,
            yoy_growth.isNotNull(),
        ),
    ]
    return _unpivot_metrics(summary, CATEGORIES, summary_metrics).unionByName(
        _unpivot_metrics(report, CATEGORIES, department_metrics, last_by="place")
    )


def targeting_metrics(quintiles: DataFrame) -> DataFrame:
    """Return the rates from `exposure.exposure_by_spend_quintile` and the top-to-bottom quintile ratio."""
    quintile = F.col("spend_quintile")
    rate = F.col("exposure_rate_pct")
    label = _build_metric_name("quintile_", quintile)
    notes = "Percentage of the spend quintile that was sent a campaign"
    rate_metrics = [
        _metric_struct(
            _build_metric_name("exposure_rate_quintile_", quintile), rate, notes, label
        ),
        _metric_struct(
            "bottom_quintile_exposure_rate_pct", rate, notes, label, quintile == 1
        ),
        _metric_struct(
            "top_quintile_exposure_rate_pct", rate, notes, label, quintile == 5
        ),
    ]
    top_rate = F.max(F.when(quintile == 5, rate))
    bottom_rate = F.max(F.when(quintile == 1, rate))
    ratio = quintiles.agg(
        rounded_ratio(top_rate, bottom_rate, 1, half_even=True).alias("ratio")
    )
    bias_metrics = [
        _metric_struct(
            "top_vs_bottom_exposure_ratio",
            "ratio",
            "Top quintile's rate over the bottom quintile's",
        )
    ]
    return _unpivot_metrics(quintiles, TARGETING, rate_metrics).unionByName(
        _unpivot_metrics(ratio, TARGETING, bias_metrics)
    )


def section_summary(metric_store: DataFrame) -> DataFrame:
    """Return the metric count and last run time for each section."""
    return metric_store.groupBy("section").agg(
        F.count("*").alias("n_metrics"), F.max("computed_at").alias("last_run")
    )


def lookup_metrics(metric_store: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the stored metrics with the given names."""
    return metric_store.filter(F.col("metric_name").isin(*names))


def pivot_metrics(
    metric_store: DataFrame, section: str, column_patterns: Mapping[str, str]
) -> DataFrame:
    """Pivot a section to one row per label. `column_patterns` maps output columns to LIKE patterns, such as "%_pct"."""
    labelled = metric_store.filter(
        (F.col("section") == section) & F.col("metric_label").isNotNull()
    )
    return labelled.groupBy("metric_label").agg(
        *[
            F.max(
                F.when(F.col("metric_name").like(pattern), F.col("metric_value"))
            ).alias(name)
            for name, pattern in column_patterns.items()
        ]
    )
