"""Distinct shopping days are counted using bitmaps, which must be correct at bucket boundaries."""

from tests.support import (
    make_line_item,
    make_line_items_df,
    get_physical_plan,
    collect_rows,
)
from tillwise.operators import households


def test_distinct_trips_and_days_are_counted_without_expand_operator(spark):
    visits = [
        (1, 1, -1),
        (1, 1, 0),
        (1, 2, 63),
        (1, 2, 64),
        (1, 3, 64),
        (1, None, 128),
        (2, 1, None),
        (3, None, None),
    ]
    totals_df = households.visit_totals(
        make_line_items_df(
            spark, *[make_line_item(*visit, "1.00") for visit in visits * 2]
        )
    )
    assert (
        "Expand" not in get_physical_plan(totals_df)
        and get_physical_plan(totals_df).count("Exchange hashpartitioning") <= 2
    )
    assert collect_rows(totals_df) == [
        (1, 12, 3, -1, 128, 5),
        (2, 2, 1, None, None, 0),
        (3, 2, 0, None, None, 0),
    ]
