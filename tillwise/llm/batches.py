"""Run NumPy code over whole texts in batches bounded by byte size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 21
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Takes a list of texts and returns one sequence of values per result column.
TextBatchFunction = Callable[[list[str]], Sequence[Sequence]]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `SLICE_BYTES`, unless the session already sets a limit.

    The default is 64 MB per batch, and each task holds two copies in off-heap memory that Spark does not track.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)


def slice_by_size(sizes: Sequence[int], limit: int) -> list[slice]:
    """Split items into contiguous slices. A slice may exceed `limit`, but by less than the size of its last item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    slice_starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*slice_starts, len(sizes)])]


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[list[str]]:
    """Yield texts in order, in lists of about `limit` bytes. Nulls become empty strings, and no text is split."""
    texts = texts.fill_null("")
    for batch_slice in slice_by_size(pc.binary_length(texts).to_numpy(), limit):
        yield texts[batch_slice].to_pylist()


def apply_text_udf(
    text_column: str, batch_fn: TextBatchFunction, schema: str
) -> Column:
    """Apply `batch_fn` to `text_column` and return a struct of `schema`. Invalid UTF-8 is replaced with U+FFFD."""
    configure_arrow_batch_size(SparkSession.active())
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    @F.arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_slices(batch):
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(batch_fn(texts), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    return process_batches(F.make_valid_utf8(F.col(text_column).cast("string")))


def with_text_udf_columns(
    df: DataFrame, text_column: str, batch_fn: TextBatchFunction, schema: str
) -> DataFrame:
    """Add the columns in `schema` by applying `batch_fn` to `text_column`."""
    column_names = StructType.fromDDL(schema).names
    # Store the struct temporarily under the first output column's name to avoid overwriting any other input column.
    struct_df = df.withColumn(
        column_names[0], apply_text_udf(text_column, batch_fn, schema)
    )
    return struct_df.withColumns(
        {name: F.col(column_names[0])[name] for name in column_names}
    )


def pack_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from the slices of `values` between consecutive `offsets`, without copying the values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_binary_array(
    binary_array: pa.LargeBinaryArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of `binary_array`. Inverse of `pack_binary_array`."""
    _, offsets, data = binary_array.buffers()
    offsets = (
        np.frombuffer(offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset)
        // np.dtype(dtype).itemsize
    )
    return np.frombuffer(data, dtype, offsets[-1]), offsets
