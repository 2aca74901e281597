from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import collect_by_key
from tillwise.functions import parsing
from tillwise.functions.days import Calendar
from tillwise.functions.exact import to_cents, from_cents, rounded_double, rounded_ratio
from tillwise.functions.geo import Area
from tillwise.functions.statistics import correlation
from tillwise.sources.local import create_local_dataframe


def evaluate(spark, expression, data_type, values):
    """Load `values` into column `x` and return the result of `expression` for each row."""
    df = create_local_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**12), 10**12), st.integers(-(10**9), 10**9)),
        max_size=50,
    )
)
def test_rounded_ratio_matches_exact_fraction_rounding(spark, generated_pairs):
    pairs = [
        *generated_pairs,
        (1, 8),
        (-1, 8),
        (3, 8),
        (1005, 1000),
        (5, 0),
        (124_999_999_999, 10**12),
    ]
    result_df = create_local_dataframe(spark, pairs, "a long, b long").select(
        rounded_ratio("a", "b", 2), rounded_ratio("a", "b", 2, half_even=True)
    )
    for (a, b), (half_up, half_even) in zip(pairs, result_df.collect()):
        if b == 0:
            assert half_up is None and half_even is None
            continue
        hundredths = Fraction(100 * a, b)
        assert half_up * 100 == int(abs(hundredths) + Fraction(1, 2)) * (
            1 if hundredths > 0 else -1
        )
        assert half_even * 100 == round(hundredths)


def test_cents_round_trip_preserves_amounts(spark):
    amounts = [
        Decimal(text)
        for text in ("0.29", "-0.07", "1.15", "99999999.99", "1234567890123.57")
    ]
    assert evaluate(
        spark, from_cents(to_cents("x")), "decimal(18,2)", [*amounts, None]
    ) == [*amounts, 0]


def test_rounded_double_ignores_floating_point_error_at_ties(spark):
    assert evaluate(
        spark, rounded_double("x", 1), "double", [0.35 - 1e-15, -0.25, 0.3499]
    ) == [0.4, -0.3, 0.3]


@pytest.mark.parametrize(
    ("reader", "cases"),
    [
        (
            parsing.whole_number,
            {
                "12": 12,
                " 12.0 ": 12,
                "-3": -3,
                "12.5": None,
                "abc": None,
                "": None,
                "9" * 20: None,
            },
        ),
        (
            parsing.coupon_code,
            {
                " 012 ": 12,
                "12.75": 12,
                "12.": None,
                "-1": None,
                "1" * 19: None,
                "12\n": None,
            },
        ),
        (parsing.coupon_code, {"١٢": None, "\t12": None, None: None}),
        (
            parsing.decimal_number,
            {"172.5": 172.5, "-.5": -0.5, ".": None, "NaN": None, "1d": None},
        ),
        (
            parsing.iso_date,
            {
                "2024-02-29": date(2024, 2, 29),
                "2023-02-29": None,
                "2023-1-01": None,
                "2023": None,
            },
        ),
    ],
)
def test_parsers_accept_only_well_formed_text(spark, reader, cases):
    assert evaluate(spark, reader("x"), "string", cases) == list(cases.values())


def test_parse_json_object_requires_single_complete_object(spark):
    invalid = [
        '[{"a": 1}]',
        '{"a": 1} x',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1',
        "null",
        "5",
        "",
        None,
    ]
    invalid += [
        '{"a": 1}' + suffix for suffix in ("}", "} junk", ',"x":1', "]", ',{"a": 2}')
    ]
    parsed = evaluate(
        spark,
        parsing.parse_json_object("x", "a: double"),
        "string",
        ['{"a": 1, "b": 2}', " {} ", *invalid],
    )
    assert parsed == [(1.0,), (None,), *[None] * len(invalid)]


def test_calendar_weeks_and_periods(spark):
    days = collect_by_key(
        Calendar().table(spark).withColumn("steady", Calendar().is_steady("day_int")),
        "day_int",
    )
    assert [days[day]["week_num"] for day in (1, 112, 113, 365, 366, 707, 708)] == [
        1,
        16,
        17,
        53,
        53,
        101,
        102,
    ]
    assert (days[1]["year"], days[1]["week_of_year"], days[711]["calendar_date"]) == (
        2023,
        52,
        date(2024, 12, 11),
    )
    assert [day for day, row in days.items() if row["steady"]] == list(range(113, 708))
    assert all(
        row["steady"] != (row["is_rampup"] or row["is_truncation"])
        for row in days.values()
    )
    assert [Calendar().steady_days_in(year) for year in (2022, 2023, 2024)] == [
        0,
        253,
        342,
    ]


def test_distance_along_the_equator(spark):
    distance = Area(0, 0, 1).metres_from_centre(F.col("x"), F.lit(0.0))
    assert evaluate(
        spark, distance, "double", [0.0, 1.0, 180.0, None]
    ) == pytest.approx([0, 111319.49, 20037508, None])


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 2), (2, 0), (9, None)], -1),
        ([(0.1, 1), (0.1, 2), (0.1, 4), (5, None)], None),
        ([(1, 1)], None),
    ],
)
def test_correlation_is_null_where_undefined(spark, pairs, expected):
    df = create_local_dataframe(spark, pairs, "x double, y double")
    assert df.agg(correlation("x", "y")).first()[0] == pytest.approx(expected)


def test_correlation_with_constant_is_null_across_partitions(spark):
    df = spark.range(1000, numPartitions=7).withColumn(
        "constant", F.col("id") * 0 + 0.1
    )
    assert df.agg(correlation("id", "constant")).first()[0] is None
