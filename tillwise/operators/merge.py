"""Union, deduplication and upsert helpers. Key comparisons are null-safe."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillwise.functions.bitmaps import bit_mask, block_index, bitmap_contains
from tillwise.functions.columns import ColumnOrName, first_match

CHANGE_COLUMN = "_change"
INSERTED = "inserted"
MODIFIED = "modified"
UNCHANGED = "unchanged"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_missing_columns(df: DataFrame, other: DataFrame) -> DataFrame:
    """Add the columns that exist only in `other` as typed nulls."""
    missing_fields = [field for field in other.schema if field.name not in df.columns]
    return df.select(
        "*",
        *[
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in missing_fields
        ],
    )


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key by `order_by`. Each task deduplicates before the shuffle, limiting hot-key skew."""
    ranked = df.withColumn(
        "_turn", F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    )
    return ranked.filter(F.col("_turn") == 1).drop("_turn")


def find_new_rows(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    rising: str | None = None,
) -> DataFrame:
    """Return the incoming rows whose key does not exist in `stored`.

    `rising` optionally names a non-null key column that increases over time. Only stored rows within its incoming
    range are then compared, so a daily load skips files from earlier days at the cost of one extra scan of the incoming
    column. If it is a sequential ID and the only key column, stored IDs are joined as bitmaps rather than row by row.
    """
    if rising:
        stored = stored.filter(
            F.col(rising).between(*incoming.agg(F.min(rising), F.max(rising)).first())
        )
        if (
            list(key) == [rising]
            and stored.schema[rising].dataType
            == incoming.schema[rising].dataType
            == LongType()
        ):
            id_bitmaps = stored.groupBy(block_index(rising).alias("_block")).agg(
                F.bit_or(bit_mask(rising)).alias("_ids")
            )
            return incoming.join(
                id_bitmaps,
                (block_index(rising) == F.col("_block"))
                & bitmap_contains("_ids", rising),
                "left_anti",
            )
    return incoming.alias("incoming").join(
        stored.alias("stored"), _columns_equal(key), "left_anti"
    )


def find_matching_rows(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key exists in `incoming`.

    Spark broadcasts a small set of keys, so unmatched stored rows are not shuffled.
    """
    return stored.alias("stored").join(
        incoming.alias("incoming"), _columns_equal(key), "left_semi"
    )


def merge(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    update_columns: Sequence[str] | None = None,
    insert_unmatched: bool = True,
    audit_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the rows added or replaced by upserting `incoming`, which must have one row per key, into `stored`.

    Matched rows take `update_columns` (by default all incoming columns) from `incoming`, including nulls, and keep
    their other values. Unmatched incoming rows are inserted in full if `insert_unmatched` is set. Columns missing from
    either side are filled with nulls.

    The `_change` column holds each row's change type: inserted, modified, or unchanged (matched and equal in all
    updated columns, ignoring `audit_columns`).
    """
    columns_to_set = [
        name
        for name in (incoming.columns if update_columns is None else update_columns)
        if name not in key
    ]
    stored_aligned = with_missing_columns(stored, incoming)
    incoming_aligned = with_missing_columns(incoming, stored)
    stored_flagged = stored_aligned.withColumn("_is_stored", F.lit(True)).alias(
        "stored"
    )
    joined = stored_flagged.join(
        incoming_aligned.alias("incoming"),
        _columns_equal(key),
        "right" if insert_unmatched else "inner",
    )
    is_new = F.col("_is_stored").isNull()

    def merge_column(name: str) -> Column:
        use_incoming = is_new | F.lit(name in columns_to_set)
        return (
            F.when(use_incoming, F.col(f"incoming.{name}"))
            .otherwise(F.col(f"stored.{name}"))
            .alias(name)
        )

    is_unchanged = _columns_equal(
        [name for name in columns_to_set if name not in audit_columns]
    )
    change_type = first_match({INSERTED: is_new, UNCHANGED: is_unchanged}, MODIFIED)
    return joined.select(
        *map(merge_column, stored_aligned.columns), change_type.alias(CHANGE_COLUMN)
    )


def _columns_equal(columns: Sequence[str]) -> Column:
    condition = F.lit(True)
    for name in columns:
        condition &= F.col(f"stored.{name}").eqNullSafe(F.col(f"incoming.{name}"))
    return condition
