"""Weekly spend trends. Results have one row per week, so unpartitioned windows are safe here."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import alias_columns
from tillwise.functions.days import DEFAULT_CALENDAR, STEADY_STATE, Calendar, week_of
from tillwise.functions.exact import (
    to_cents,
    from_cents,
    percent,
    rounded_mean,
    rounded_percent,
    rounded_ratio,
    sum_money,
)

BASE_YEAR, COMPARED_YEAR = 2023, 2024


def spend_per_household() -> Column:
    return rounded_ratio("total_spend", "active_households", 2)


def weekly_spend(lines: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Aggregate baskets, active households and spend for each week with sales, dated by its first sale."""
    weekly_totals = (
        lines.filter(calendar.covers())
        .groupBy(week_of().alias("week_num"))
        .agg(
            calendar.date_of(F.min("day")).alias("week_start_date"),
            F.count_distinct("basket_id").alias("baskets"),
            F.count_distinct("household_key").alias("active_households"),
            sum_money("sales_value").alias("total_spend"),
        )
    )
    return weekly_totals.withColumns(
        {"spend_per_hh": spend_per_household(), "window_flag": calendar.period_of()}
    )


def compute_steady_state_stats(
    weekly_spend: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Summarise the steady-state weeks from `weekly_spend` in a single row.

    Ramp-up and truncated weeks are only counted. Statistics use half-even rounding.
    """
    is_steady = F.col("window_flag") == STEADY_STATE
    spend = F.when(is_steady, F.col("total_spend"))
    spend_cents = F.when(is_steady, to_cents("total_spend"))

    def steady_state_mean(col_name: str, scale: int) -> Column:
        return rounded_mean(F.when(is_steady, F.col(col_name)), scale, half_even=True)

    statistics = {
        "n_steady_state_weeks": F.count_if(is_steady),
        "avg_weekly_spend_steady_state": steady_state_mean("total_spend", 2),
        "median_weekly_spend_steady_state": from_cents(
            F.rint(F.median(spend_cents)).cast("long")
        ),
        "min_weekly_spend_steady_state": F.min(spend),
        "max_weekly_spend_steady_state": F.max(spend),
        "stddev_weekly_spend_steady_state": from_cents(
            F.rint(F.stddev_samp(spend_cents)).cast("long")
        ),
        "avg_active_households_per_week": steady_state_mean("active_households", 1),
        "avg_spend_per_hh_per_week": steady_state_mean("spend_per_hh", 2),
        "n_rampup_weeks": F.count_if(calendar.is_rampup()),
        "n_truncation_weeks": F.count_if(calendar.is_truncated()),
    }
    return weekly_spend.agg(*alias_columns(statistics))


def compute_weekly_yoy(
    lines: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
    years: tuple[int, int] = (BASE_YEAR, COMPARED_YEAR),
    matched_only: bool = False,
) -> DataFrame:
    """Compute steady-state spend, household counts and year-over-year spend change per ISO week for two calendar years.

    Weeks present in only one year have nulls for the other year, or are dropped if `matched_only` is set.
    """
    sale_date = calendar.date_of()
    weekly_totals = (
        lines.filter(calendar.is_steady())
        .groupBy(
            F.weekofyear(sale_date).alias("week_of_year"),
            F.year(sale_date).alias("year"),
        )
        .agg(
            sum_money("sales_value").alias("spend"),
            F.count_distinct("household_key").alias("households"),
        )
    )
    pivoted = (
        weekly_totals.coalesce(1)
        .groupBy("week_of_year")
        .agg(
            *[
                F.max(F.when(F.col("year") == year, F.col(measure))).alias(
                    f"{measure}_{year}"
                )
                for measure in ("spend", "households")
                for year in years
            ]
        )
    )
    base_spend, comparison_spend = (F.col(f"spend_{year}") for year in years)
    week_filter = (
        base_spend.isNotNull() & comparison_spend.isNotNull()
        if matched_only
        else base_spend.isNotNull() | comparison_spend.isNotNull()
    )
    return pivoted.filter(week_filter).withColumns(
        {
            "yoy_change_pct": rounded_percent(
                comparison_spend - base_spend, base_spend, 1, half_even=True
            ),
            "avg_matched_change_pct": F.avg(
                percent(comparison_spend - base_spend, base_spend)
            ).over(Window.partitionBy()),
        }
    )
