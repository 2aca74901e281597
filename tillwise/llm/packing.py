"""Pack tokenised documents into training sequences of near-equal length.

Documents are tokenised once and split into chunks of at most the window size. Chunks are hash-partitioned into shards
of a fixed expected size, so long or heavily duplicated documents cause no skew, and each shard is bin-packed with the
differencing method. Token ids are shuffled once, in the smallest integer type that fits them.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import configure_arrow_batch_size, iter_text_slices
from tillwise.llm.byte_pairs import TextEncoder
from tillwise.llm.differencing import pack_windows
from tillwise.llm.expressions import text_or_empty
from tillwise.llm.tokens import TOKEN_ID_DTYPE

WINDOW_TOKENS = 2048
# Per-row overhead added to the text size when sizing shards. This also bounds the number of rows per shard.
_ROW_BYTES = 64

# A slice of an item: (item index, start offset, end offset).
Part = tuple[int, int, int]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    capacity: int = WINDOW_TOKENS,
    eos_id: int = 1,
    max_padding: float = 0.01,
    shard_bytes: int = 1 << 22,
) -> DataFrame:
    """Tokenise documents and pack them into sequences, returning one row per chunk.

    The output columns are `doc_id`, `start`, `length`, `token_ids`, `doc_tokens`, `sequence_id` and `offset`.

    Each document's `text` is encoded and followed by `eos_id`, and every token belongs to exactly one chunk. The chunks
    of a sequence are contiguous and total at most `capacity` tokens. Sequence ids are unique but not consecutive. See
    `plan_windows` for how `max_padding` trades off document splitting against padding. Each task holds the tokens of
    about `shard_bytes` of text at a time.

    Null or empty text yields only the EOS token. Every row is packed, including those with a null or duplicate id.
    Empty input returns no rows, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A window must hold at least one token")
    configure_arrow_batch_size(docs.sparkSession)
    encoder = TextEncoder(tokenizer_file)
    shuffle_dtype = np.min_scalar_type(max(encoder.highest_id, eos_id))
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(text_or_empty("text")).alias("text"),
    )
    total_bytes = texts.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 1

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = Counter()
        partition_id = TaskContext.get().partitionId()
        for batch in batches:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for text_slice in iter_text_slices(batch["text"]):
                rows = []
                for text, doc_id in zip(text_slice, doc_ids):
                    ids = np.append(encoder.encode(text), eos_id).astype(shuffle_dtype)
                    # Salt duplicate document ids so they do not all hash to the same shard.
                    salt = (
                        doc_counts[doc_id] and partition_id << 32 | doc_counts[doc_id]
                    )
                    doc_counts[doc_id] += 1
                    starts = range(0, len(ids), capacity)
                    rows += [
                        (
                            doc_id,
                            salt,
                            start,
                            len(ids),
                            ids[start : start + capacity].tobytes(),
                        )
                        for start in starts
                    ]
                yield _to_record_batch(rows, "doc_id", "repeat", "start", "doc_tokens")

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        columns = ["doc_id", "start", "doc_tokens", "token_ids"]
        sorted_chunks = shard.select(columns).sort_by(
            [(name, "ascending") for name in columns]
        )
        doc_ids, starts, doc_tokens, token_bytes = sorted_chunks.to_pydict().values()
        ids = [
            np.frombuffer(data, shuffle_dtype).astype(TOKEN_ID_DTYPE)
            for data in token_bytes
        ]
        rows = []
        windows = plan_windows(list(map(len, ids)), capacity, max_padding)
        for sequence_id, window in enumerate(windows, start=key[0].as_py() << 32):
            offset = 0
            for item, start, end in window:
                metadata = (
                    starts[item] + start,
                    end - start,
                    doc_tokens[item],
                    sequence_id,
                    offset,
                )
                rows.append((doc_ids[item], *metadata, ids[item][start:end].tobytes()))
                offset += end - start
        return pa.table(
            _to_record_batch(
                rows, "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"
            )
        )

    chunks = texts.mapInArrow(
        tokenise,
        "doc_id long, repeat long, start long, doc_tokens long, token_ids binary",
    )
    shard = F.pmod(
        F.xxhash64("doc_id", "repeat", "start", "token_ids"),
        F.lit(math.ceil(total_bytes / shard_bytes)),
    )
    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
    return (
        chunks.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )


def _to_record_batch(rows: list[tuple], *int_columns: str) -> pa.RecordBatch:
    """Convert rows to an Arrow batch with the given int64 columns followed by a binary `token_ids` column."""
    schema = pa.schema(
        [*((name, pa.int64()) for name in int_columns), ("token_ids", pa.binary())]
    )
    return pa.record_batch([list(column) for column in zip(*rows)], schema=schema)


def plan_windows(
    lengths: Sequence[int], capacity: int, max_padding: float
) -> list[list[Part]]:
    """Assign items of 1 to `capacity` tokens to windows and return the parts in each window.

    Full-length items get their own window. The rest stay unsplit if the window count exceeds the theoretical minimum
    by at most the fraction `max_padding`. Otherwise the tails of the longest parts are split off, doubling the number
    of splits on each retry until everything fits.
    """
    full_windows = [
        [(item, 0, length)] for item, length in enumerate(lengths) if length == capacity
    ]
    parts = [
        (item, 0, length) for item, length in enumerate(lengths) if length < capacity
    ]
    max_windows = math.floor(
        math.ceil(sum(lengths) / capacity) * (1 + max_padding)
    ) - len(full_windows)
    n_splits = math.ceil(len(parts) / 4)
    while (
        windows := pack_windows(
            [end - start for _, start, end in parts], capacity, max_windows
        )
    ) is None:
        parts.sort(key=lambda part: part[1] - part[2])
        parts[:n_splits] = [
            subpart
            for rank, part in enumerate(parts[:n_splits])
            for subpart in _split_tail(part, rank)
        ]
        n_splits *= 2
    return full_windows + [
        [parts[index] for index in sorted(window, key=parts.__getitem__)]
        for window in windows
    ]


def _split_tail(part: Part, rank: int) -> list[Part]:
    """Split a part into a head and a tail.

    Differencing needs short items of varied lengths to balance windows, so the tail fraction is the cubed fractional
    part of a multiple of the golden ratio.
    """
    item, start, end = part
    split_point = end - math.ceil(
        (end - start - 1) * ((rank + 1) * 0.6180339887 % 1) ** 3
    )
    return [
        (item, low, high)
        for low, high in pairwise((start, split_point, end))
        if low < high
    ]


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `token_ids`, `n_tokens` and the `offsets` where attention resets."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    return chunks.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_chunks["token_ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("token_ids"),
        F.sum("length").alias("n_tokens"),
        sorted_chunks["offset"].alias("offsets"),
    )
