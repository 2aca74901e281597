"""Trailing-window context features for each buyer, computed from bitmaps of shopping days."""

from pyspark.sql import functions as F

from tests.support import (
    make_line_item,
    make_line_items_df,
    get_physical_plan,
    collect_rows,
)
from tillwise.operators import context
from tillwise.operators.weather import FLAG_COLUMNS


def test_trailing_context_aggregates_days_into_bitmaps_before_shuffle(spark):
    days_df = spark.range(-200, 400).select(F.col("id").cast("int").alias("day"))
    index_columns = dict.fromkeys(
        [*context.LAST_PURCHASE_COLUMNS.values(), "temp_max_f"], F.col("day")
    )
    conditions_df = days_df.withColumns(
        {**index_columns, **dict.fromkeys(FLAG_COLUMNS, F.lit(1))}
    )
    visits = [
        (1, 5),
        (1, 62),
        (1, 63),
        (1, 64),
        (1, 64),
        (1, 153),
        (1, None),
        (2, None),
        (3, -92),
        (3, -91),
        (3, -1),
    ]
    result_df = context.trailing_context(
        make_line_items_df(
            spark, *[make_line_item(key, 1, day, "1.00") for key, day in visits]
        ),
        conditions_df,
    )
    columns = ("household_key", "ppd_at_last_purchase", "rain_days_last90d")
    assert collect_rows(result_df, *columns) == [(1, 153, 3), (2, 0, 0), (3, -1, 2)]
    assert "partial_bit_or" in get_physical_plan(result_df)
