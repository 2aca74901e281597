"""Helpers for joining a narrow lookup table to a large table, such as the documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.sources.scratch import materialize

MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame of a few fixed-width columns and add a broadcast hint if its row count is small enough.

    Broadcasting avoids shuffling the large side. Larger tables fall back to a shuffle join, where Spark can split skewed
    keys, which it cannot do when the join is adjacent to an aggregation on the same key. The join result is the same
    either way.
    """
    materialized_df = materialize(df)
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= MAX_BROADCAST_ROWS
        else materialized_df
    )
