"""Small test cases with hand-calculated results, including options that the built-in queries do not use."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_input_df,
    collect_by_key,
    make_line_item,
    make_line_items_df,
    collect_rows,
)
from tillwise.operators import (
    audiences,
    campaigns,
    demographics,
    departments,
    exposure,
    findings,
    households,
    lift,
    pricing,
    profiles,
    segments,
    trends,
    weather,
)
from tillwise.operators.ordering import rank_quantiles
from tillwise.sources.local import create_local_dataframe


@pytest.fixture(scope="module")
def lines(spark):
    """Line items around a campaign on days 100 to 110, with a baseline window of days 72 to 99."""
    return make_line_items_df(
        spark,
        make_line_item(1, 100, 71, "99.00"),
        make_line_item(1, 101, 72, "10.00"),
        make_line_item(1, 101, 72, "5.00"),
        make_line_item(1, 102, 99, "5.00"),
        make_line_item(1, 103, 100, "30.00"),
        make_line_item(1, 104, 110, "20.00"),
        make_line_item(1, 105, 111, "7.00"),
        make_line_item(2, 200, 105, "40.00"),
        make_line_item(3, 300, 80, "0.00"),
        make_line_item(4, 400, 90, "8.00"),
    )


@pytest.fixture(scope="module")
def events(spark):
    rows = [(household_key, 1, "TypeA", 100, 110) for household_key in range(1, 6)]
    schema = "household_key long, campaign_id long, campaign_type string, start_day int, end_day int"
    return create_local_dataframe(spark, rows, schema)


def test_lift_counts_only_events_with_baseline_trips(lines, events):
    actual = collect_rows(
        lift.lift_by_campaign_type(lift.campaign_windows(lines, events))
    )
    assert actual == [
        ("TypeA", 3, Decimal("9.33"), Decimal("16.67"), Decimal("7.33"), 25.0, -0.7)
    ]


def test_campaign_windows_can_include_events_without_baseline_trips(lines, events):
    windows_df = lift.campaign_windows(lines, events, min_pre_trips=0)
    expected = [(1, 2, 2), (2, 0, 1), (3, 1, 0), (4, 1, 0), (5, 0, 0)]
    assert (
        collect_rows(windows_df, "household_key", "pre_trips", "dur_trips") == expected
    )


def test_multi_day_basket_counts_as_one_trip_per_window(spark, events):
    lines_df = make_line_items_df(
        spark,
        *[
            make_line_item(1, 9, day, "1.00")
            for day in (60, 80, 99, 100, 105, 120, None)
        ],
    )
    actual = collect_rows(
        lift.campaign_windows(lines_df, events),
        "pre_trips",
        "dur_trips",
        "pre_spend",
        "dur_spend",
    )
    assert actual == [(1, 1, 2, 2)]


def test_household_metrics(spark, lines):
    redemption_counts_df = create_local_dataframe(
        spark, [(1, 4)], "household_key long, n_redemptions long"
    )
    actual = collect_rows(
        households.household_metrics(lines, redemption_counts_df),
        "household_key",
        *profiles.FINANCIAL_METRICS,
    )
    assert actual[:2] == [
        (1, 176, Decimal("29.33"), 6, 8.0, 0, 0.6667),
        (2, 40, 40, 1, 0.0, 6, 0.0),
    ]


def test_household_filter_is_consistent_across_key_limits(lines, events):
    households_df = events.filter("household_key > 2")
    assert [
        households.filter_lines_by_household(lines, households_df, limit).count()
        for limit in (3, 2)
    ] == [2, 2]


def test_distinct_days_handles_boundary_values(spark):
    days = [-65, -64, -1, 0, 0, 63, 64, 127, 2**31 - 1, None]
    lines_df = make_line_items_df(
        spark, *[make_line_item(1, 1, day, None) for day in days]
    )
    assert collect_rows(
        households.visit_totals(lines_df), "household_key", "distinct_days"
    ) == [(1, 8)]


def test_redemption_counts_once_per_eligible_product(spark):
    redemptions_df = create_local_dataframe(
        spark,
        [(1, 5, 70, 1), (1, 5, 71, 1)],
        "household_key long, day int, coupon_upc long, campaign_id long",
    )
    coupons_df = create_local_dataframe(
        spark,
        [(1, 70, product_id) for product_id in (1, 2, 3)],
        "campaign_id long, coupon_upc long, product_id long",
    )
    assert collect_rows(
        campaigns.build_redemption_fact(redemptions_df, coupons_df), "product_id"
    ) == [(1,), (2,), (3,), (None,)]
    assert collect_rows(campaigns.redemption_counts(redemptions_df, coupons_df)) == [
        (1, 4)
    ]
    assert collect_rows(campaigns.redemption_counts(redemptions_df)) == [(1, 2)]


def test_first_matching_rule_determines_segment(spark):
    expected = {
        "111": "Other",
        "231": "At Risk",
        "323": "Potential",
        "341": "Loyal",
        "411": "New",
        "444": "Champions",
    }
    scores_df = create_local_dataframe(
        spark,
        [map(int, code) for code in expected],
        "r_score int, f_score int, m_score int",
    )
    assert collect_rows(
        segments.with_segment_name(scores_df), "rfm_code", "rfm_segment"
    ) == list(expected.items())


def test_difference_equal_to_tolerance_is_not_flagged_as_drift(spark):
    rfm_df = spark.range(1000).select(
        F.when(F.col("id") < 123, "At Risk").otherwise("Other").alias("rfm_segment")
    )
    drift = collect_by_key(segments.compute_segment_drift(rfm_df), "rfm_segment")
    assert [
        drift[segment]["is_drifted"] for segment in ("At Risk", "New", "Loyal")
    ] == [False, False, True]


def test_recency_buckets_can_exclude_non_buyers(spark):
    rows = [(6, 1), (7, 1), (9999, 1), (None, 1), (0, 0)]
    metrics_df = create_local_dataframe(
        spark, rows, "days_since_last_purchase int, total_trips long"
    )
    profiles_df = metrics_df.select(
        F.struct("*", F.lit(1).alias("lifetime_spend")).alias("financial_metrics")
    )
    counts = [
        collect_rows(audiences.recency_buckets(profiles_df, buyers_only=buyers_only))
        for buyers_only in (False, True)
    ]
    assert [row[:2] for row in counts[0]] == [
        ("0-6 days", 2),
        ("7-13 days", 1),
        ("Unknown", 2),
    ]
    assert counts[1][0][:2] == ("0-6 days", 1)


def test_weekly_yoy_rounds_half_to_even_and_can_drop_unmatched_weeks(spark):
    lines_df = make_line_items_df(
        spark,
        make_line_item(1, 1, 130, "400.00"),
        make_line_item(1, 2, 494, "449.00"),
        make_line_item(1, 3, 400, "1.00"),
    )
    assert collect_rows(
        trends.compute_weekly_yoy(lines_df), "week_of_year", "yoy_change_pct"
    ) == [(5, None), (19, 12.2)]
    assert collect_rows(
        trends.compute_weekly_yoy(lines_df, matched_only=True), "avg_matched_change_pct"
    ) == [(12.25,)]


def test_department_growth_can_adjust_for_year_length(spark):
    rows = [("DELI", 200, Decimal(253)), ("DELI", 500, Decimal(342))]
    sales_df = create_local_dataframe(
        spark, rows, "department string, day int, sales_value decimal(10,2)"
    )
    growth = [
        departments.department_yoy(sales_df, per_day=per_day).first().yoy_growth_pct
        for per_day in (False, True)
    ]
    assert growth == [35.2, 0.0]
    assert departments.leading_department_growth(sales_df, min_revenue=595).isEmpty()


def test_weather_lift_can_adjust_for_condition_frequency(spark):
    rows = [("Normal", "DELI", Decimal(400)), ("Rain", "DELI", Decimal(150))]
    sales_df = create_local_dataframe(
        spark,
        rows,
        "weather_condition string, department string, total_sales decimal(18,2)",
    )
    days_df = create_local_dataframe(
        spark, [("Normal",)] * 4 + [("Rain",)], "weather_condition string"
    )
    lifts = [
        collect_by_key(
            weather.compute_department_lift(sales_df, conditions_df),
            "weather_condition",
        )["Rain"]
        for conditions_df in (None, days_df)
    ]
    assert [row["sales_lift_pct"] for row in lifts] == [-62.5, 50.0]


def test_spend_by_level_can_keep_null_level(spark, lines):
    demographics_df = make_input_df(
        spark,
        "dim_demographics",
        [{"household_key": 1, "classification_1": "A"}, {"household_key": 2}],
    )
    spend_df = households.lifetime_spend(lines)
    levels_df = demographics.spend_by_level(
        spend_df, demographics_df, ["classification_1"], keep_null=True
    )
    assert collect_rows(
        levels_df, "level_value", "median_spend", "premium_over_next"
    ) == [("A", 176, 136), (None, 40, None)]


def test_spend_quintiles_support_both_binning_methods(spark, events):
    spend_df = households.lifetime_spend(
        make_line_items_df(
            spark, *[make_line_item(key, key, 1, f"{key}.00") for key in range(1, 8)]
        )
    )
    default_df = exposure.exposure_by_spend_quintile(spend_df, events)
    rank_quantile_df = exposure.exposure_by_spend_quintile(
        spend_df, events, rank_quantiles
    )
    quintile_sizes = [
        [row[1] for row in collect_rows(df)] for df in (default_df, rank_quantile_df)
    ]
    assert quintile_sizes == [[2, 2, 1, 1, 1], [2, 1, 1, 1, 2]]


def test_panel_splits_week_at_year_boundary_and_supports_continuous_trend(spark):
    lines_df = make_line_items_df(
        spark, *[make_line_item(1, day, day, "2.00") for day in (365, 366, 372)]
    )
    panel_df = pricing.household_week_panel(
        lines_df.withColumn("price_tier", F.lit("Budget"))
    )
    inflation_df = create_local_dataframe(
        spark,
        [(53, 2023, 1.0), (54, 2024, 2.0)],
        "week_num int, year int, ppd_index double",
    )
    demographics_df = make_input_df(
        spark, "dim_demographics", [{"household_key": 1, "classification_3": "Level1"}]
    )
    offset_trend_df, continuous_trend_df = (
        pricing.with_covariates(panel_df, inflation_df, demographics_df, year_offset)
        for year_offset in (52, 0)
    )
    assert collect_rows(offset_trend_df, "week_num", "year", "week_trend") == [
        (53, 2023, 53),
        (53, 2024, None),
        (54, 2024, 106),
    ]
    assert collect_rows(continuous_trend_df, "week_trend") == [(53,), (54,), (None,)]
    assert collect_rows(pricing.weeks_without_inflation(offset_trend_df)) == [
        (2024, 53, 1)
    ]
    assert collect_rows(pricing.weekly_budget_share(offset_trend_df)) == [
        (2023, 53, 1.0, 1.0),
        (2024, 54, 1.0, 2.0),
    ]


def test_metrics_can_be_looked_up_and_pivoted_by_suffix(spark):
    rows = [
        ("s", "deli_share", 1.0, "DELI"),
        ("s", "deli_growth", 2.0, "DELI"),
        ("other", "x_share", 3.0, "X"),
    ]
    metrics_df = create_local_dataframe(
        spark,
        rows,
        "section string, metric_name string, metric_value double, metric_label string",
    )
    assert collect_rows(
        findings.lookup_metrics(metrics_df, ["x_share"]), "metric_value"
    ) == [(3.0,)]
    assert collect_rows(
        findings.pivot_metrics(
            metrics_df, "s", {"share": "%_share", "growth": "%_growth"}
        )
    ) == [("DELI", 1.0, 2.0)]
