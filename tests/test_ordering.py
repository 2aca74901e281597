"""Compare distributed ranks, running sums and quantiles on multi-partition data with single-machine equivalents."""

import random
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import collect_by_key, get_physical_plan, collect_rows
from tillwise.operators import ordering, quantiles
from tillwise.sources.local import create_local_dataframe

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = "id long, team string, level long, amount double"


def make_skewed_rows(size: int) -> list[tuple]:
    """Generate skewed rows where about half share one team and about half share one level."""
    rng = random.Random(size)
    return [
        (
            key * 7919 % 10007 - 5000,
            rng.choice(["hot", "hot", "cold", None]),
            rng.choice([0, rng.randint(-9, 9)]),
            rng.choice([None, 1.5, rng.gauss(0, 100), rng.gauss(0, 100)]),
        )
        for key in range(size)
    ]


@pytest.mark.parametrize("size", [0, 1, 500])
def test_row_numbers_follow_sort_order(spark, size):
    rows = make_skewed_rows(size)
    numbered_df, count = ordering.with_row_number(
        create_local_dataframe(spark, rows, SCHEMA), [F.desc("level"), "id"]
    )
    expected = [row[0] for row in sorted(rows, key=lambda row: (-row[2], row[0]))]
    assert count == size
    assert collect_rows(numbered_df, "position", "id") == list(
        enumerate(expected, start=1)
    )


def test_bin_rules_match_ntile_and_qcut(spark):
    pairs = [(rank, size) for size in range(2, 60) for rank in range(1, size + 1)]
    df = create_local_dataframe(spark, pairs, "rank long, size long")
    for n_bins in (3, 4, 5):
        bin_exprs = [
            rule(F.col("rank"), F.col("size"), n_bins)
            for rule in (ordering.even_runs, ordering.rank_quantiles)
        ]
        ntile_bins, qcut_bins = zip(*df.select(*bin_exprs).collect())
        sizes = range(2, 60)
        assert list(ntile_bins) == [
            n + 1
            for s in sizes
            for n, bucket in enumerate(np.array_split(range(s), n_bins))
            for _ in bucket
        ]
        if n_bins > 3:
            assert list(qcut_bins) == [
                code + 1
                for size in sizes
                for code in pd.qcut(range(1, size + 1), n_bins).codes
            ]


@pytest.mark.parametrize("size", [0, 1, 2, 7, 400])
def test_multiple_measures_are_binned_independently(spark, size):
    rows = make_skewed_rows(size)
    measures = {"rising": F.col("level"), "falling": -F.col("level")}
    binned_df = ordering.with_bins(
        create_local_dataframe(spark, rows, SCHEMA),
        measures,
        5,
        ordering.rank_quantiles,
        ["id"],
    )
    actual = collect_by_key(binned_df, "id")
    assert {tuple(row.values())[:4] for row in actual.values()} == set(rows)
    for name, sign in (("rising", 1), ("falling", -1)):
        sorted_rows = sorted(rows, key=lambda row: (sign * row[2], row[0]))
        expected = [max(1, -(-5 * index // max(size - 1, 1))) for index in range(size)]
        assert [actual[row[0]][name] for row in sorted_rows] == expected


@pytest.mark.parametrize("piece_rows", [7, 1000])
def test_running_sums_accumulate_across_partitions_and_chunks(spark, piece_rows):
    rows = make_skewed_rows(500)
    df = create_local_dataframe(spark, rows, SCHEMA)
    summed_df = ordering.with_running_sums(
        df, [F.desc("id")], ["level"], by=["team"], piece_rows=piece_rows
    )
    assert "SinglePartition" not in get_physical_plan(summed_df)
    actual = collect_by_key(summed_df, "id")
    for team in ("hot", "cold", None):
        team_rows = sorted((row for row in rows if row[1] == team), reverse=True)
        expected = list(accumulate(row[2] for row in team_rows))
        assert [actual[row[0]]["running_level"] for row in team_rows] == expected
        assert {actual[row[0]]["total_level"] for row in team_rows} == {expected[-1]}


@pytest.mark.parametrize("size", [12, 500])
def test_quantile_interpolation_matches_numpy(spark, size):
    rows = make_skewed_rows(size)
    probabilities = {
        "least": 0.0,
        "low": 0.01,
        "middle": 0.5,
        "upper": 0.75,
        "most": 1.0,
    }
    result_df = quantiles.compute_quantiles(
        create_local_dataframe(spark, rows, SCHEMA),
        ["level", "amount"],
        probabilities,
        by=["team"],
    )
    for team, result_row in collect_by_key(result_df, "team").items():
        for index, column in ((2, "level"), (3, "amount")):
            values = [
                row[index] for row in rows if row[1] == team and row[index] is not None
            ]
            expected = (
                np.quantile(values, list(probabilities.values())).tolist()
                if values
                else [None] * 5
            )
            assert [
                result_row[f"{column}_{label}"] for label in probabilities
            ] == pytest.approx(expected)


def test_winsorize_clips_each_cohort_and_preserves_nulls(spark):
    rows = [
        (team, value * scale)
        for team, scale in (("a", 1.0), (None, 10.0))
        for value in range(101)
    ] + [("a", None)]
    df = create_local_dataframe(spark, rows, "team string, x double")
    clipped = collect_by_key(
        quantiles.winsorize(df, "x", "clipped", by=["team"]), "team", "x"
    )
    keys = [("a", 0), ("a", 50), ("a", 100), ("a", None), (None, 0), (None, 1000)]
    assert [clipped[key]["clipped"] for key in keys] == [1, 50, 99, None, 10, 990]


def test_describe_stddev_is_numerically_stable(spark):
    df = create_local_dataframe(
        spark,
        [(1e9 + offset, 0.1) for offset in (1, 2, 2, 7)],
        "large double, constant double",
    )
    stats = collect_by_key(
        quantiles.describe(quantiles.count_values(df, df.columns)), "column_name"
    )
    assert stats["large"]["stddev"] == pytest.approx(
        np.std([1, 2, 2, 7], ddof=1), rel=1e-12
    )
    assert stats["constant"]["stddev"] == 0
