"""Compare reports with hand-calculated results on synthetic rows covering ties, rounding midpoints and boundaries."""

from datetime import date
from decimal import Decimal

import pytest

from tests.awkward import make_price_payload, make_weather_payload
from tests.support import (
    make_line_item,
    assign_transaction_ids,
    collect_rows,
    write_inputs,
)
from tillwise.operators import exposure, lift
from tillwise.plans.catalog import QUERIES
from tillwise.sources.local import create_local_dataframe

DAYS_112_113_203 = ["2023-04-22", "2023-04-23", "2023-07-22"]
TABLES = {
    "fact_transactions": assign_transaction_ids(
        [
            make_line_item(1, 1, 112, "8.00", product_id=1, store_id=1),
            make_line_item(1, 2, 113, "10.00", product_id=1, store_id=1, quantity=2),
            make_line_item(1, 2, 113, "5.01", product_id=2, store_id=1, quantity=1),
            make_line_item(2, 3, 119, None, product_id=2, store_id=2),
            make_line_item(2, 4, 120, "15.00", product_id=1, store_id=2),
            make_line_item(1, 5, 203, "0.00", product_id=1, store_id=1),
            make_line_item(3, 6, 173, "19.99", product_id=2, store_id=3),
            make_line_item(4, 7, 174, "30.00", product_id=3, store_id=9),
            make_line_item(None, 8, None, "2.00", product_id=1),
        ]
    ),
    "dim_households": [(1,), (2,), (3,), (4,)],
    "dim_products": [
        {"product_id": 1, "department": "B"},
        {"product_id": 2, "department": "A"},
        {"product_id": 3},
    ],
    "dim_demographics": [
        {"household_key": key, "classification_1": class_1, "classification_2": class_2}
        for key, class_1, class_2 in [
            (1, "x", "p"),
            (2, "y", "p"),
            (3, None, "q"),
            (4, "y", None),
        ]
    ],
    # A degree of latitude is 111,319.49 m, so five miles are 0.072285 degrees.
    "dim_stores": [
        (key, None, None, 33.1032 + lat_offset, -96.6698)
        for key, lat_offset in [(1, 0.07228), (2, 0.07229), (3, 0), (367, 1)]
    ],
    "campaign_desc": [
        (1, 1, "A", 112, 114),
        (2, 2, "B", 9, 8),
        (3, 3, "C", 711, 720),
        (4, 4, None, 5, None),
    ],
    "feed_payloads": [
        (
            1,
            "cpi_all",
            "api",
            None,
            make_price_payload(
                ("2023-01-01", "200"), ("2023-04-01", "202"), ("2023-07-01", "205")
            ),
        ),
        (
            2,
            "weather",
            "api",
            None,
            make_weather_payload(DAYS_112_113_203, [31, 95, 96.1], [3, 2.5, 9]),
        ),
        # Payloads with trailing content after the JSON object must not override valid payloads.
        (
            3,
            "cpi_all",
            "api",
            None,
            make_price_payload(("2023-04-01", "999")) + "}<html>502",
        ),
        (
            4,
            "weather",
            "api",
            None,
            make_weather_payload(["2023-04-23"], [0], [0]) + ',"x":1',
        ),
        (
            5,
            "weather",
            "api",
            None,
            make_weather_payload(["2023-04-22"], [99], [0]) + "}",
        ),
        (
            6,
            "cpi_all",
            "fallback",
            None,
            make_price_payload(
                ("2023-01-01", "50"), ("2023-04-01", "50"), ("2023-05-01", "52")
            ),
        ),
    ],
}

# Query name -> (columns to check, expected rows). Households 1 to 4 spend 23.01, 15, 19.99 and 30.
EXPECTED = {
    "weekly_spend": (
        "week_num week_start_date baskets spend_per_hh window_flag",
        [
            (16, date(2023, 4, 22), 1, 8, "Ramp-up (Wks 1-16)"),
            (17, date(2023, 4, 23), 2, Decimal("7.51"), "Steady state"),
            (18, date(2023, 4, 30), 1, 15, "Steady state"),
            (25, date(2023, 6, 22), 2, 25, "Steady state"),
            (29, date(2023, 7, 22), 1, 0, "Steady state"),
        ],
    ),
    "department_share": (
        "department revenue_share_pct cumulative_share_pct revenue_rank penetration_pct",
        [
            ("A", 31.25, 68.8, 2, 75),
            ("B", 31.25, 100, 2, 50),
            ("UNKNOWN", 37.5, 37.5, 1, 25),
        ],
    ),
    "department_wow": (
        "department n_changes avg_wow_growth_pct stddev_wow",
        [("A", 1, 299.002, None), ("B", 2, -25, 106.066)],
    ),
    "revenue_concentration": (
        "department revenue_rank cumulative_share_pct top_five_share_pct n_depts_to_85pct",
        [("A", 2, 100, 100, 2), ("B", 1, 58.3, 100, 2)],
    ),
    "demographic_signal": (
        "attribute n_levels min_group_avg max_group_avg spend_spread signal_rank",
        [("classification_1", 2, 23, 23, 1, 1), ("classification_2", 2, 19, 20, 1, 2)],
    ),
    "spend_by_level": (
        "level_value median_spend pct_of_total_spend premium_over_next",
        [
            ("p", Decimal("19.01"), 65.5, None),
            ("q", Decimal("19.99"), 34.5, Decimal("0.98")),
            ("x", Decimal("23.01"), 33.8, Decimal("0.51")),
            ("y", 22.5, 66.2, None),
        ],
    ),
    "value_risk_matrix": (
        "clv_tier risk_status n_households avg_lifetime_spend avg_basket avg_days_absent",
        [
            ("High Value", "Active", 2, 27, Decimal("18.84"), 14.5),
            ("Low Value", "At Risk", 1, 15, 7.5, 83),
            ("Mid Value", "At Risk", 1, 20, Decimal("19.99"), 30),
        ],
    ),
    "priority_retention_list": (
        "household_key clv_tier call_order",
        [(3, "Mid Value", 1)],
    ),
    "campaign_context": (
        "campaign_id campaign_days avg_ppd_during_campaign avg_temp_campaign rain_days_campaign cold_days_campaign",
        [
            (1, 3, 1, 63, 1, 1),
            (2, 0, 0, 70, 0, 0),
            (3, 10, 2.5, 70, 0, 0),
            (4, None, 0, 70, 0, 0),
        ],
    ),
    "trailing_context": (
        "household_key ppd_at_last_purchase avg_ppd_last90d avg_temp_last90d heat_days_last90d cold_days_last90d",
        [
            (1, 2.5, 1.75, 95.6, 1, 0),
            (2, 1, 1, 70, 0, 0),
            (3, 1, 1, 70, 0, 0),
            (4, 1, 1, 70, 0, 0),
        ],
    ),
    "basket_weather_summary": (
        "weather_condition baskets median_basket_value avg_units avg_distinct_departments",
        [
            ("Extreme Cold", 1, 8, 0, 1),
            ("Extreme Heat", 1, 0, 0, 1),
            ("Normal", 1, 15.01, 3, 2),
        ],
    ),
    "macro_reconciliation": (
        "month ppd_diff food_diff ppd_mean_abs_diff",
        [
            pytest.approx((month, diff, None, 4 / 3))
            for month, diff in [(1, 0), (4, 1), (5, -3)]
        ],
    ),
    "business_insights_report": (
        "finding finding_value finding_label",
        [
            ("best_campaign_type", None, None),
            ("exposure_ratio", None, None),
            ("other_segment_campaigns", 0, None),
            ("priority_households", 1, None),
            ("strongest_demographic", 1, "classification_1"),
            ("top_department", 58.33, "B"),
            ("trade_down_corr", None, None),
            ("yoy_growth_pct", None, None),
        ],
    ),
    "households_within_radius": (
        "household_key distance_miles n_within",
        [(1, 5, 2), (3, 0, 2)],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("by_hand"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, folder, name):
    columns, expected_rows = EXPECTED[name]
    assert collect_rows(QUERIES[name](spark, folder), *columns.split()) == expected_rows


def test_price_tiers_and_weekly_tier_shares(spark, tmp_path):
    sales = {
        "b": (50, "50"),
        "B": (50, "50"),
        "C": (80, "81"),
        "D": (50, "100"),
        "E": (50, "119"),
    }
    sales |= {"too rare": (49, "1"), "Misc. items": (50, "1"), "returned": (-50, "1")}
    purchases = [
        make_line_item(1, 1, 113, amount, product_id=key, quantity=qty)
        for key, (qty, amount) in enumerate(sales.values())
    ]
    products = [
        {"product_id": key, "commodity": name} for key, name in enumerate(sales)
    ]
    overrides = {
        "dim_products": products,
        "dim_demographics": [{"household_key": 1, "classification_3": "level1"}],
    }
    data_dir = write_inputs(
        tmp_path,
        **TABLES | overrides | {"fact_transactions": assign_transaction_ids(purchases)}
    )
    assert collect_rows(
        QUERIES["price_tiers"](spark, data_dir),
        "commodity",
        "avg_unit_price",
        "price_tier",
    ) == [
        ("B", 1, "Budget"),
        ("C", 1.013, "Low-Mid"),
        ("D", 2, "High-Mid"),
        ("E", 2.38, "Premium"),
        ("b", 1, "Budget"),
    ]
    assert collect_rows(QUERIES["weekly_tier_share"](spark, data_dir)) == [
        (17, 2023, date(2023, 4, 23), 1, 25, 29.75, None)
    ]
    assert collect_rows(QUERIES["tier_share_by_group"](spark, data_dir)) == [
        ("Low PPD (< 2)", "Mid", 1, 25, 29.75)
    ]


def test_local_overdue_requires_20_days_inactive_and_spend_above_500(spark, tmp_path):
    visits = [
        (1, 80, "500.01"),
        (2, 80, "500.00"),
        (3, 81, "900.00"),
        (None, 100, "1.00"),
    ]
    purchases = assign_transaction_ids(
        make_line_item(key, 1, day, amount, store_id=1) for key, day, amount in visits
    )
    result_df = QUERIES["local_overdue"](
        spark, write_inputs(tmp_path, **TABLES | {"fact_transactions": purchases})
    )
    assert collect_rows(result_df) == [(1, 1, 1, 5, 20, Decimal("500.01"), "-", 1)]


def test_lift_is_winsorized_before_dropping_null_campaign_types(spark):
    events = [
        (1, "A", 1.0, 0.0),
        (1, "A", 1.0, 100.0),
        (2, None, 1.0, 1100.0),
        (2, "A", 0.99, 9999.0),
    ]
    schema = (
        "household_key long, campaign_type string, pre_spend double, d_spend_pct double"
    )
    windows = create_local_dataframe(spark, events, schema).selectExpr(
        "*", "d_spend_pct / 100 AS d_spend", "1 AS d_trips"
    )
    rfm = create_local_dataframe(
        spark, [(1, "Other"), (2, "Loyal")], "household_key long, rfm_segment string"
    )
    # The 1st and 99th percentiles are 2 and 1080 over all three events, and 1 and 99 within the "Other" segment.
    lift_df = lift.robust_lift(windows, rfm).select(
        "n_events", "n_households", "d_spend_p25", "d_spend_pct_p25"
    )
    assert collect_rows(lift_df) == [pytest.approx((2, 1, 0.25, 26.5))]
    leaderboard_df = lift.campaign_leaderboard(windows, rfm)
    assert dict(
        collect_rows(leaderboard_df, "cohort", "d_spend_pct_median")
    ) == pytest.approx({"All": 51, "Other": 50})


def test_within_segment_effect_requires_minimum_treated_and_control_sizes(spark):
    buyers = spark.range(39).selectExpr(
        "id AS household_key",
        "if(id < 20, 'Loyal', 'New') AS rfm_segment",
        "if(id % 2 = 0, 30, 20) AS lifetime_spend",
        "2 AS total_trips",
        "0 AS avg_basket_value",
    )
    treated_df = buyers.filter("household_key % 2 = 0")
    effects = exposure.within_segment_effect(
        exposure.with_membership_flags(buyers, exposed=treated_df, redeemed=treated_df)
    )
    columns = (
        "treatment",
        "rfm_segment",
        "n_untreated",
        "spend_delta_pct",
        "basket_delta_pct",
    )
    assert effects.count() == 12
    assert collect_rows(effects.filter("n_treated = 10"), *columns) == [
        ("exposed", "Loyal", 10, 50, None),
        ("exposed", "New", 9, None, None),
        ("redeemed", "Loyal", 10, None, None),
        ("redeemed", "New", 9, None, None),
    ]
