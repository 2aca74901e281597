"""Department revenue, reach and growth metrics.

A *sales* input has `department`, `day` and `sales_value` columns and can be line-level or pre-aggregated.
Window functions run after aggregation, over one row per department or per department and week.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.days import DEFAULT_CALENDAR, Calendar, week_of
from tillwise.functions.exact import (
    to_cents,
    from_cents,
    percent,
    rounded_double,
    rounded_percent,
    sum_money,
)
from tillwise.operators.trends import BASE_YEAR, COMPARED_YEAR

UNKNOWN = "UNKNOWN"
ALL_WEEKS = 0


def department_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add the nullable `department` column to each line, dropping lines with unknown products."""
    return lines.join(products.select("product_id", "department"), "product_id")


def daily_sales(sales: DataFrame) -> DataFrame:
    """Pre-aggregate sales by department and day, giving a smaller input for revenue-only metrics."""
    return sales.groupBy("department", "day").agg(
        sum_money("sales_value").alias("sales_value")
    )


def _department_name() -> Column:
    return F.coalesce("department", F.lit(UNKNOWN)).alias("department")


def _with_shares(revenue: DataFrame, ties_share_rank: bool = True) -> DataFrame:
    rank_window = Window.orderBy(F.desc("total_revenue"), "department")
    grand_total = F.sum("total_revenue").over(Window.partitionBy())
    running_total = F.sum("total_revenue").over(
        rank_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rank_with_ties = F.rank().over(Window.orderBy(F.desc("total_revenue")))
    return revenue.withColumns(
        {
            "revenue_share_pct": rounded_percent("total_revenue", grand_total, 2),
            "cumulative_share_pct": rounded_percent(running_total, grand_total, 1),
            "revenue_rank": (
                rank_with_ties if ties_share_rank else F.row_number().over(rank_window)
            ),
        }
    )


def revenue_shares(
    sales: DataFrame, calendar: Calendar = DEFAULT_CALENDAR, *aggregates: Column
) -> DataFrame:
    """Compute steady-state revenue per department, with its share, cumulative share, rank and extra `aggregates`."""
    grouped = sales.filter(calendar.is_steady()).groupBy(_department_name())
    return _with_shares(
        grouped.agg(sum_money("sales_value").alias("total_revenue"), *aggregates)
    )


def department_share(
    lines: DataFrame, products: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return `revenue_shares` with each department's buyer count and its penetration among all-time buyers."""
    buyer_count = F.count_distinct("household_key")
    shares = revenue_shares(
        department_lines(lines, products), calendar, buyer_count.alias("n_households")
    )
    return shares.select(
        *shares.drop("n_households").columns,
        "n_households",
        rounded_percent("n_households", lines.agg(buyer_count).scalar(), 1).alias(
            "penetration_pct"
        ),
    )


def departments_to_reach_share(target_pct: float) -> Column:
    """Build an aggregate for the minimum rank at which the cumulative share reaches `target_pct`."""
    return F.min(
        F.when(F.col("cumulative_share_pct") >= target_pct, F.col("revenue_rank"))
    )


def revenue_concentration(sales: DataFrame, target_pct: int = 85) -> DataFrame:
    """Compute all-time revenue shares for non-null departments.

    Also reports the combined share of the top five and the number of departments needed to reach `target_pct`.
    """
    department_sales = sales.filter(F.col("department").isNotNull())
    revenue = department_sales.groupBy("department").agg(
        sum_money("sales_value").alias("total_revenue")
    )
    top_five_share = F.max_by(
        "cumulative_share_pct",
        F.when(F.col("revenue_rank") <= 5, F.col("revenue_rank")),
    )
    return _with_shares(revenue, ties_share_rank=False).select(
        "department",
        "total_revenue",
        "revenue_rank",
        "revenue_share_pct",
        "cumulative_share_pct",
        top_five_share.over(Window.partitionBy()).alias("top_five_share_pct"),
        departments_to_reach_share(target_pct)
        .over(Window.partitionBy())
        .alias(f"n_depts_to_{target_pct}pct"),
    )


def department_wow(
    sales: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute the mean and standard deviation of steady-state week-over-week growth per department.

    Only departments with sales in at least two weeks are returned. Each week is compared with the department's
    previous week with sales, provided that week's revenue was positive. Sales with a null department are excluded from
    growth but count towards rank and share, as in `revenue_shares`.
    """
    weekly = (
        sales.filter(calendar.is_steady())
        .groupBy("department", week_of().alias("week_num"))
        .agg(F.sum(to_cents("sales_value")).alias("cents"))
    )
    lagged = weekly.withColumns(
        {
            "previous": F.lag("cents").over(
                Window.partitionBy("department").orderBy("week_num")
            ),
            "is_named": F.col("department").isNotNull(),
        }
    )
    previous = F.col("previous")
    growth = F.when(
        F.col("is_named") & (previous > 0), percent(F.col("cents") - previous, previous)
    )
    growth_stats = lagged.groupBy(_department_name()).agg(
        from_cents(F.sum("cents")).alias("total_revenue"),
        F.count_if("is_named").alias("n_weeks"),
        F.count(growth).alias("n_changes"),
        rounded_double(F.avg(growth), 3).alias("avg_wow_growth_pct"),
        rounded_double(F.stddev_samp(growth), 3).alias("stddev_wow"),
    )
    return (
        _with_shares(growth_stats)
        .filter(F.col("n_weeks") >= 2)
        .select(
            "department",
            "n_changes",
            "avg_wow_growth_pct",
            "stddev_wow",
            "revenue_rank",
            "revenue_share_pct",
        )
    )


def department_yoy(
    sales: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
    years: tuple[int, int] = (BASE_YEAR, COMPARED_YEAR),
    major_revenue: float = 50_000,
    major_rank: int = 15,
    per_day: bool = False,
) -> DataFrame:
    """Compute each department's steady-state revenue in two calendar years, its growth and its combined revenue rank.

    The years have different numbers of steady-state days. Growth compares totals, or daily means if `per_day` is set.
    """
    yearly = (
        sales.filter(calendar.is_steady())
        .groupBy(_department_name())
        .agg(
            *[
                from_cents(
                    F.sum(F.when(calendar.is_in_year(year), to_cents("sales_value")))
                ).alias(f"revenue_{year}")
                for year in years
            ]
        )
    )
    prior, current = (F.col(f"revenue_{year}") for year in years)
    total = F.coalesce(prior + current, prior, current)
    prior_days, current_days = (
        calendar.steady_days_in(year) if per_day else 1 for year in years
    )
    ranked = yearly.filter(total.isNotNull()).withColumns(
        {
            "yoy_growth_pct": rounded_percent(
                current * prior_days - prior * current_days, prior * current_days, 1
            ),
            "revenue_rank": F.rank().over(Window.orderBy(total.desc())),
        }
    )
    return ranked.withColumn(
        "is_major", (total > major_revenue) & (F.col("revenue_rank") <= major_rank)
    )


def leading_department_growth(
    sales: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
    years: tuple[int, int] = (BASE_YEAR, COMPARED_YEAR),
    count: int = 15,
    min_revenue: float | None = None,
) -> DataFrame:
    """Return the top `count` non-null departments from `department_yoy`, dense-ranked. Years without sales show 0."""
    revenue_cols = [f"revenue_{year}" for year in years]
    growth = department_yoy(
        sales.filter(F.col("department").isNotNull()), calendar, years
    ).fillna(0, revenue_cols)
    prior, current = map(F.col, revenue_cols)
    if min_revenue is not None:
        growth = growth.filter(prior + current > min_revenue)
    ranked = growth.drop("is_major").withColumns(
        {
            "yoy_growth_pct": rounded_percent(current - prior, prior, 1),
            "revenue_rank": F.dense_rank().over(Window.orderBy("revenue_rank")),
        }
    )
    return ranked.orderBy("revenue_rank", "department").limit(count)


def approx_reach(
    lines: DataFrame, calendar: Calendar = DEFAULT_CALENDAR, lg_config_k: int = 14
) -> DataFrame:
    """Estimate distinct households and baskets per department and steady-state week from `department_lines`.

    Only fixed-size HyperLogLog sketches are shuffled. With `lg_config_k=14` their standard error is 0.8%. Week 0 is
    the rollup of all weeks, computed as the union of the weekly sketches.
    """
    weekly = (
        lines.filter(calendar.is_steady())
        .groupBy(week_of().alias("week"), _department_name())
        .agg(
            F.count("*").alias("n_lines"),
            F.hll_sketch_agg("household_key", lg_config_k).alias("households"),
            F.hll_sketch_agg("basket_id", lg_config_k).alias("baskets"),
        )
    )
    with_rollup = weekly.withColumn(
        "week_num", F.explode(F.array("week", F.lit(ALL_WEEKS)))
    )
    return with_rollup.groupBy("department", "week_num").agg(
        F.sum("n_lines").alias("n_lines"),
        F.hll_sketch_estimate(F.hll_union_agg("households")).alias("approx_households"),
        F.hll_sketch_estimate(F.hll_union_agg("baskets")).alias("approx_baskets"),
    )
