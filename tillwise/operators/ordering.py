"""Exact row numbers, running sums and equal-frequency bins for DataFrames of any size.

An unpartitioned window sorts all rows in a single task, and a partitioned window does the same for a large group.
This module range-partitions the rows by sort order instead. Each partition is processed independently and then offset
by the totals of the preceding partitions. The partitions are materialized first, because range boundaries are sampled
and must not change between the two passes.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import ColumnOrName, first_match
from tillwise.sources.scratch import materialize

BinRule = Callable[[Column, Column, int], Column]

# `monotonically_increasing_id` stores the row index in this many low bits and the partition ID in the upper bits.
_ROW_BITS = 33


def _sort_with_row_id(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort and materialize `df` with an increasing `_id` that is consecutive only within each partition."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(sorted_df.withColumn("_id", F.monotonically_increasing_id()))


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str = "position"
) -> tuple[DataFrame, int]:
    """Return `df` with a 1-based row number, and the row count. `order_by` should end in a unique key."""
    sorted_df = _sort_with_row_id(df, order_by)
    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    offset = F.get(
        F.expr(f"array({', '.join(f'{start}L' for start in offsets)})"), partition_id
    )
    row_number = offset + F.col("_id").bitwiseAND(2**_ROW_BITS - 1) + 1
    return sorted_df.withColumn(output_col, row_number).drop("_id"), offsets[-1]


def with_running_sums(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    count_cols: Sequence[str],
    by: Sequence[str] = (),
    piece_rows: int = 100_000,
) -> DataFrame:
    """Add `running_<name>` (ordered by `order_by`) and `total_<name>` for each of `count_cols`, per `by` group.

    Rows are processed in chunks, so each window partition holds at most `piece_rows` rows, or one row per chunk.
    """
    chunk_key = F.struct(
        _integer_divide(F.col("_id"), F.lit(piece_rows)).alias("_number"), *by
    )
    chunked = _sort_with_row_id(df, [*by, *order_by]).withColumn("_piece", chunk_key)

    group_window = Window.partitionBy(*[f"_piece.{name}" for name in by])
    offset_window = group_window.orderBy("_piece._number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    chunk_totals = chunked.groupBy("_piece").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    offsets = chunk_totals.select(
        "_piece",
        *[
            F.coalesce(F.sum(name).over(offset_window), F.lit(0)).alias(
                f"_before_{name}"
            )
            for name in count_cols
        ],
        *[F.sum(name).over(group_window).alias(f"total_{name}") for name in count_cols],
    )

    running_window = (
        Window.partitionBy("_piece")
        .orderBy("_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_sums = chunked.withColumns(
        {f"_within_{name}": F.sum(name).over(running_window) for name in count_cols}
    )
    return local_sums.join(offsets, "_piece").select(
        *df.columns,
        *[
            (F.col(f"_before_{name}") + F.col(f"_within_{name}")).alias(
                f"running_{name}"
            )
            for name in count_cols
        ],
        *[f"total_{name}" for name in count_cols],
    )


def even_runs(rank: Column, size: Column, bins: int) -> Column:
    """Assign bins like SQL's NTILE: bin sizes differ by at most one, with the larger bins first."""
    base_size = _integer_divide(size, F.lit(bins))
    n_large_bins = size % bins
    in_large_bin = rank <= n_large_bins * (base_size + 1)
    bin_index = F.when(
        in_large_bin, _integer_divide(rank - 1, base_size + 1)
    ).otherwise(_integer_divide(rank - 1 - n_large_bins, base_size))
    return (bin_index + 1).cast("int")


def rank_quantiles(rank: Column, size: Column, bins: int) -> Column:
    """Assign bins by interpolated rank quantiles: `max(1, ceil(bins * (rank - 1) / (size - 1)))`."""
    rank_range = F.greatest(size - 1, F.lit(1))
    return F.greatest(
        _integer_divide((rank - 1) * bins + rank_range - 1, rank_range), F.lit(1)
    ).cast("int")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def with_bins(
    df: DataFrame,
    measures: Mapping[str, Column],
    bins: int,
    bin_rule: BinRule,
    key_cols: Sequence[str],
) -> DataFrame:
    """Add a 1-based bin column for each measure, ranking the rows by that measure in ascending order.

    Ties are broken by the unique key `key_cols`, so equal values may fall in different bins and skewed values are
    spread across tasks. Measures must be non-null and share a common type.
    """
    if len(measures) == 1:
        ((name, measure),) = measures.items()
        ranked, size = with_row_number(df, [measure, *key_cols], name)
        return ranked.withColumn(name, bin_rule(F.col(name), F.lit(size), bins))
    return _with_bins_in_one_sort(df, measures, bins, bin_rule, key_cols)


def _with_bins_in_one_sort(
    df: DataFrame,
    measures: Mapping[str, Column],
    bins: int,
    bin_rule: BinRule,
    key_cols: Sequence[str],
) -> DataFrame:
    """Explode the rows by measure, sort once to find each bin's lower boundary, and bin rows by those boundaries."""
    exploded = df.select(
        "*", F.posexplode(F.array(*measures.values())).alias("_measure", "_value")
    )
    # Keep the non-key columns on the first copy of each row to avoid recomputing or materializing the input again.
    is_first_copy = F.col("_measure") == 0
    order_by = ["_measure", "_value", *key_cols]
    payload_cols = [
        F.when(is_first_copy, F.col(name)).alias(name)
        for name in df.columns
        if name not in key_cols
    ]
    ranked, exploded_count = with_row_number(
        exploded.select(*order_by, *payload_cols), order_by, "_position"
    )

    size = F.lit(exploded_count // len(measures)).cast("long")
    rank = F.col("_position") - F.col("_measure") * size
    is_bin_start = (rank > 1) & (
        bin_rule(rank, size, bins) != bin_rule(rank - 1, size, bins)
    )
    # Collects at most `bins - 1` rows per measure, sorted with the highest bin first.
    boundaries = sorted(
        ranked.filter(is_bin_start)
        .select(bin_rule(rank, size, bins), *order_by)
        .collect(),
        reverse=True,
    )

    def assign_bin(index: int, measure: Column) -> Column:
        sort_key = [measure, *map(F.col, key_cols)]
        conditions = {
            bin_number: _lexicographic_gte(sort_key, boundary)
            for bin_number, measure_index, *boundary in boundaries
            if measure_index == index
        }
        return first_match(conditions, 1)

    restored = ranked.filter(is_first_copy).select(*df.columns)
    return restored.withColumns(
        {name: assign_bin(index, measures[name]) for index, name in enumerate(measures)}
    )


def _lexicographic_gte(columns: Sequence[Column], values: Sequence) -> Column:
    """Return whether `columns` is lexicographically greater than or equal to `values`."""
    if len(columns) == 1:
        return columns[0] >= values[0]
    return (columns[0] > values[0]) | (
        (columns[0] == values[0]) & _lexicographic_gte(columns[1:], values[1:])
    )


def top_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int, rank: str = "list_rank"
) -> DataFrame:
    """Return the top `n` rows by `order_by` with a 1-based rank. Each task emits only its local top `n`."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank, F.row_number().over(Window.orderBy(*order_by)))
    )


def with_top_flag(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    n: int,
    key_col: str,
    output_col: str,
) -> DataFrame:
    """Flag the top `n` rows by `order_by`. Scans `df` twice."""
    top_keys = df.orderBy(*order_by).limit(n).agg(F.collect_list(key_col))
    return df.withColumn(
        output_col, F.array_contains(top_keys.scalar(), F.col(key_col))
    )


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery."""
    return df.agg(F.count("*")).scalar()
