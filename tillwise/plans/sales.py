"""Queries for spend over time, by demographic level, by department and by weather."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.dataset import Dataset
from tillwise.operators import demographics, departments, trends, weather


def _load_department_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    return departments.department_lines(data.lines, data.products)


def weekly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate baskets, active households and spend by week."""
    return trends.weekly_spend(Dataset(spark, data_dir).lines)


def steady_weekly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for weekly spend, excluding the ramp-up period and the partial final week."""
    stat_columns = [
        f"{stat}_weekly_spend_steady_state"
        for stat in ("min", "max", "avg", "median", "stddev")
    ]
    return trends.compute_steady_state_stats(weekly_spend(spark, data_dir)).select(
        "n_steady_state_weeks", *stat_columns
    )


def yoy_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each steady-state week's spend and households with the same week of the prior year."""
    return trends.compute_weekly_yoy(Dataset(spark, data_dir).lines)


def demographic_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank demographic attributes by the spread in mean spend across their levels."""
    data = Dataset(spark, data_dir)
    levels_df = demographics.household_levels(data.spend, data.demographics)
    return demographics.demographic_signal(demographics.level_totals(levels_df))


def spend_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime spend, share and lead for each level of each demographic attribute."""
    data = Dataset(spark, data_dir)
    return demographics.spend_by_level(data.spend, data.demographics)


def demographic_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate household count and mean spend by two demographic attributes."""
    data = Dataset(spark, data_dir)
    return demographics.crosstab(data.spend, data.demographics)


def department_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by steady-state revenue, with their share of revenue and buyers."""
    data = Dataset(spark, data_dir)
    return departments.department_share(data.lines, data.products)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated revenue is in the top departments."""
    return departments.revenue_concentration(_load_department_lines(spark, data_dir))


def department_wow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and volatility of each department's week-over-week growth."""
    return departments.department_wow(_load_department_lines(spark, data_dir))


def department_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's steady-state revenue with the prior year."""
    return departments.department_yoy(_load_department_lines(spark, data_dir))


def leading_department_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth for the 15 largest named departments."""
    return departments.leading_department_growth(
        _load_department_lines(spark, data_dir)
    )


def approx_department_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct household and basket counts per department, weekly and overall."""
    return departments.approx_reach(_load_department_lines(spark, data_dir))


def basket_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize basket value, size and variety by weather condition."""
    data = Dataset(spark, data_dir)
    return weather.summarize_baskets(
        weather.aggregate_baskets_with_weather(data.lines, data.products, data.weather)
    )


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of basket value by weather condition."""
    data = Dataset(spark, data_dir)
    return weather.compute_approx_basket_quantiles(data.lines, data.weather)


def category_weather_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's sales lift in rain, heat and cold relative to normal weather."""
    data = Dataset(spark, data_dir)
    return weather.compute_department_lift(
        weather.aggregate_department_sales(data.lines, data.products, data.weather)
    )
