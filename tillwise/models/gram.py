"""Distributed Gram matrix computation, providing sufficient statistics for regressions and correlations."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def gram_matrix(df: DataFrame, columns: Sequence[Column]) -> np.ndarray:
    """Compute X'X for the given columns by summing per-partition Gram matrices. The columns must be non-null."""
    n_cols = len(columns)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros((n_cols, n_cols))
        for batch in batches:
            transposed = np.array([column.to_numpy() for column in batch.columns])
            product += transposed @ transposed.T
        yield pa.record_batch(
            {"cell": np.arange(product.size, dtype=np.int64), "value": product.ravel()}
        )

    x = df.select(
        *[
            column.cast("double").alias(f"x{index}")
            for index, column in enumerate(columns)
        ]
    )
    cells = (
        x.mapInArrow(compute_partial_gram, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value"))
        .toArrow()
    )
    gram = np.zeros(n_cols * n_cols)
    gram[cells.column(0).to_numpy()] = cells.column(1).to_numpy()
    return gram.reshape(n_cols, n_cols)
