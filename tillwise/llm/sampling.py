"""Bounded samples for fitting models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_sample(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Return up to `max_rows` rows with the lowest `key_col` hashes, in hash order, regardless of partitioning.

    A prefilter keeps about twice that many rows, so the final limit does not receive `max_rows` rows from every task.
    """
    fraction = min((2 * max_rows + 100) / max(df.count(), 1), 1)
    max_hash = min(int(fraction * 2**64) - 2**63, 2**63 - 1)
    return (
        df.filter(F.xxhash64(key_col) <= max_hash)
        .orderBy(F.xxhash64(key_col), key_col)
        .limit(max_rows)
    )
