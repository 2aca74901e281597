"""Shared streaming utilities: file sources, checkpointing and exactly-once updates to running totals.

Late data is always accepted, so there are no watermarks and deduplication state grows with the number of distinct keys.
State is therefore stored on disk in RocksDB, unless the session is configured otherwise.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.columns import alias_columns
from tillwise.operators.merge import find_matching_rows, find_new_rows
from tillwise.sources.schemas import INPUT_SCHEMAS
from tillwise.sources.scratch import materialized
from tillwise.sources.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, int], None]
Combiner = Callable[[str], Column]

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would add a lookup to every write.
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}
_STREAM_START_LOCK = Lock()


def read_file_stream(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory using the input table's declared schema."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(source_dir)


def start(
    stream: DataFrame,
    name: str,
    batch_handler: BatchHandler,
    warehouse: Warehouse,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query checkpointed in the warehouse, resuming from any existing checkpoint for `name`.

    The query polls for new files every `trigger_interval`, such as "5 minutes". Without an interval, it processes all
    available data and stops.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(batch_handler)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(stream.sparkSession):
        return writer.start(checkpointLocation=str(warehouse.root / "_progress" / name))


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply RocksDB defaults. They are only needed at startup, when a query copies the session config."""
    with _STREAM_START_LOCK:
        unset_keys = [
            name for name in _STATE_SETTINGS if spark.conf.get(name, None) is None
        ]
        for name in unset_keys:
            spark.conf.set(name, _STATE_SETTINGS[name])
        try:
            yield
        finally:
            for name in unset_keys:
                spark.conf.unset(name)


def deduplicate_keys(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Emit each distinct key once, in the first micro-batch that contains it.

    `dropDuplicates` would send every duplicate of a key to one task, whereas partial aggregation combines them before
    the shuffle. In a stream, `current_timestamp` is the batch timestamp, even on replay, so a key is new when its
    first-seen and last-seen timestamps are equal.
    """
    grouped = stream.withColumn("_seen", F.current_timestamp()).groupBy(*key_cols)
    key_timestamps = grouped.agg(
        F.min("_seen").alias("_first"), F.max("_seen").alias("_last")
    )
    return key_timestamps.filter(F.col("_first") == F.col("_last")).select(*key_cols)


def find_new_members(
    warehouse: Warehouse,
    table: str,
    batch_df: DataFrame,
    group_col: str,
    member_col: str,
) -> DataFrame:
    """Return the batch's distinct (group, member) pairs that are not yet in `table`, excluding null members.

    Intended for high-cardinality keys, where `deduplicate_keys` would read and write state for nearly every row. Only
    stored pairs within the batch's `member_col` range are read, and a small batch is broadcast for the join.
    """
    pairs = batch_df.select(group_col, member_col).dropna(subset=member_col)
    if not warehouse.exists(table):
        return pairs.distinct()
    in_range = F.col(member_col).between(
        *pairs.agg(F.min(member_col), F.max(member_col)).first()
    )
    # Filter explicitly so both joins reuse the batch's shuffle; Spark would infer this filter for the first join only.
    distinct_pairs = pairs.filter(in_range).distinct()
    existing_pairs = find_matching_rows(
        warehouse.read(table).filter(in_range), distinct_pairs, pairs.columns
    )
    return find_new_rows(existing_pairs, distinct_pairs, pairs.columns)


def append_batch_once(
    warehouse: Warehouse, table: str, df: DataFrame, batch_id: int
) -> None:
    """Append a batch idempotently, skipping it if it is already committed to the table."""
    if not warehouse.has_batch(table, batch_id):
        warehouse.append(table, df, batch_id)


def add_up(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0))


def upsert_running_totals(
    warehouse: Warehouse,
    table: str,
    increments: DataFrame,
    key_cols: Sequence[str],
    combiners: Mapping[str, Combiner],
    batch_id: int,
) -> None:
    """Merge a batch's increments into a table of running totals, unless the batch is already committed.

    Only the keys in the batch are aggregated and written. A replayed batch is still computed, because otherwise the
    streaming state would not advance.
    """

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_cols).agg(
            *alias_columns({name: combine(name) for name, combine in combiners.items()})
        )

    with materialized(aggregate_by_key(increments)) as batch_totals:
        if not warehouse.exists(table):
            warehouse.replace(table, batch_totals, batch_id)
        elif not warehouse.has_batch(table, batch_id):
            with materialized(
                aggregate_by_key(
                    batch_totals.unionByName(
                        find_matching_rows(
                            warehouse.read(table), batch_totals, key_cols
                        )
                    )
                )
            ) as updated_totals:
                warehouse.upsert(table, updated_totals, key_cols, batch_id=batch_id)
