"""Tests that sketch-based queries stay within their documented error bounds."""

import numpy as np
from pyspark.sql import functions as F

from tests.support import collect_by_key, run_sql
from tillwise.operators import weather
from tillwise.plans import households, sales, sql


def is_within_rank_tolerance(value, sorted_values: np.ndarray, quantile: float) -> bool:
    """Return whether `value` occurs within 0.001 * n + 1 ranks of the quantile's target rank, for n values."""
    ranks = np.flatnonzero(sorted_values == value) + 1
    return bool(
        (
            abs(ranks - quantile * len(sorted_values)) <= 0.001 * len(sorted_values) + 1
        ).any()
    )


def test_department_reach(spark, sample_dir):
    exact_sql = f"""
        SELECT coalesce(department, 'UNKNOWN') AS name, coalesce(week_num, 0) AS week, count(*) AS n_lines,
               count(DISTINCT household_key) AS households, count(DISTINCT basket_id) AS baskets
        FROM ({sql.build_statement("steady_product_lines")})
        GROUP BY name, ROLLUP (week_num)
    """
    expected = run_sql(exact_sql, sample_dir).to_pylist()
    estimates = collect_by_key(
        sales.approx_department_reach(spark, sample_dir), "department", "week_num"
    )
    assert len(estimates) == len(expected)
    for row in expected:
        estimate = estimates[row["name"], row["week"]]
        assert estimate["n_lines"] == row["n_lines"]
        for metric in ("households", "baskets"):
            assert abs(estimate[f"approx_{metric}"] - row[metric]) <= max(
                2, 0.05 * row[metric]
            )


def test_basket_quantiles(spark, sample, sample_dir):
    baskets_pdf = weather.aggregate_baskets_with_weather(
        sample.lines, sample.products, sample.weather
    ).toPandas()
    estimates = collect_by_key(
        sales.approx_basket_quantiles(spark, sample_dir), "weather_condition"
    )
    assert estimates.keys() == set(baskets_pdf.weather_condition)
    for condition, values in baskets_pdf.groupby("weather_condition").basket_value:
        assert estimates[condition]["baskets"] == len(values)
        for name, quantile in weather.BASKET_PERCENTILES.items():
            assert is_within_rank_tolerance(
                estimates[condition][name], np.sort(values), quantile
            )


def test_rfm_cut_points(spark, sample_dir):
    scored_pdf = (
        households.approx_rfm_segments(spark, sample_dir)
        .withColumn("absence", 6 - F.col("r_score"))
        .toPandas()
    )
    metric_by_score = {
        "absence": "days_since_last_purchase",
        "f_score": "total_trips",
        "m_score": "lifetime_spend",
    }
    for score_col, metric_col in metric_by_score.items():
        for quintile in range(1, 5):
            cut_point = scored_pdf[metric_col][scored_pdf[score_col] <= quintile].max()
            assert (
                (scored_pdf[metric_col] > cut_point)
                == (scored_pdf[score_col] > quintile)
            ).all()
            assert is_within_rank_tolerance(
                cut_point, np.sort(scored_pdf[metric_col]), quintile / 5
            )
