"""Check that per-household cutoffs filter out old line items before sorting without changing the result."""

import random

import pytest

from tests.support import (
    assert_same_table,
    make_line_item,
    make_line_items_df,
    get_physical_plan,
    collect_rows,
)
from tillwise.dataset import Dataset
from tillwise.operators import households


def test_cutoff_is_first_purchase_day_of_latest_bucket_with_enough_lines(spark):
    days = {
        1: [3, 4, 5, 70, 70, 127, 128, None],
        2: [1, 64, 128],
        3: [None] * 3,
        4: [-64, -2, -1],
    }
    lines = make_line_items_df(
        spark,
        *[make_line_item(key, None, day, "9.00") for key in days for day in days[key]]
    )
    cutoffs = collect_rows(
        households.visit_totals(lines, 3),
        "household_key",
        households.recent_cutoff_column(3),
    )
    assert cutoffs == [(1, 70), (2, None), (3, None), (4, -64)]


@pytest.mark.parametrize("max_keys", [3, 100])
def test_cutoffs_preserve_recent_transactions_regardless_of_max_keys(spark, max_keys):
    rng = random.Random(0)
    keys = [key or None for key in range(30) for _ in range(1 + 2 * key)]
    days = [rng.choice([None, *range(-70, 300, 19)]) for _ in keys]
    lines = make_line_items_df(
        spark,
        *[
            make_line_item(key, rng.randrange(40), day, "1.00")
            for key, day in zip(keys, days)
        ]
    )
    prefiltered_df = households.recent_transactions(
        lines, 4, households.visit_totals(lines, 4), max_keys
    )
    assert_same_table(prefiltered_df, households.recent_transactions(lines, 4))


def test_profiles_reuse_cutoffs_from_household_metrics(spark, awkward_dir):
    profiles = (
        Dataset(spark, awkward_dir)
        .profiles("metrics", "recent")
        .drop("financial_metrics")
    )
    assert "latest_10_from" in get_physical_plan(profiles)
    assert_same_table(profiles, Dataset(spark, awkward_dir).profiles("recent"))
