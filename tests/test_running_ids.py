"""Incremental loads compare increasing IDs using bitmaps, which must be exact for any ID value."""

from tests.support import get_physical_plan, collect_rows
from tillwise.operators import merge


def test_existing_ids_are_joined_as_bitmaps(spark):
    existing_ids = [-(2**63), -64, -1, 0, 63, 128, 2**63 - 1]
    new_ids = [-65, 1, 62, 64, 127, 2**40, None]
    existing_df, incoming_df = (
        spark.createDataFrame([(key,) for key in keys], "id long")
        for keys in (existing_ids, existing_ids + new_ids)
    )
    new_rows_df = merge.find_new_rows(existing_df, incoming_df, ["id"], rising="id")
    assert collect_rows(new_rows_df) == [(key,) for key in new_ids]
    assert "partial_bit_or" in get_physical_plan(new_rows_df)
