"""Compute the exact ROC-AUC of an additive tree ensemble after each tree.

There is one score per row and tree, so scores are shuffled as packed arrays. Each tree's scores are range-partitioned
into slices. One task counts the concordant pairs within a slice, and cross-slice pairs are derived from slice totals.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.exact import fraction
from tillwise.models.features import LABEL

SLICE_ROWS = 250_000
# Slice boundaries are estimated from a sample. They only balance the tasks and do not affect the result.
_SAMPLED_PER_SLICE, _MAX_SAMPLED = 100, 20_000


def roc_auc_by_tree(
    df: DataFrame,
    leaf_values: Sequence[Sequence[float]],
    n_rows: int,
    rows_per_slice: int = SLICE_ROWS,
) -> list[float]:
    """Return the ROC-AUC after each tree, or an empty list if either class is missing.

    `df` has `n_rows` labelled rows. Its `leaves` column holds one index per tree into that tree's `leaf_values`.
    """
    max_leaves = max(map(len, leaf_values))
    values = np.array(
        [np.pad(tree, (0, max_leaves - len(tree))) for tree in leaf_values], dtype=float
    )

    def compute_margins(leaves: pa.ListArray) -> np.ndarray:
        leaf_indices = (
            leaves.flatten()
            .to_numpy()
            .reshape(-1, len(values))
            .T.astype(np.intp, order="C")
        )
        return np.take_along_axis(values, leaf_indices, axis=1).cumsum(axis=0)

    n_slices, bounds = math.ceil(n_rows / rows_per_slice), np.empty((len(values), 0))
    if n_slices > 1:
        sample_fraction = (
            min(_SAMPLED_PER_SLICE * n_slices, _MAX_SAMPLED, n_rows) / n_rows
        )
        sampled = (
            df.sample(fraction=sample_fraction, seed=0)
            .toArrow()["leaves"]
            .combine_chunks()
        )
        bounds = np.quantile(
            compute_margins(sampled), np.arange(1, n_slices) / n_slices, axis=1
        ).T

    counts_dtype = np.dtype(
        [("score", "<f8"), ("positives", "<i8"), ("negatives", "<i8")]
    )

    def count_by_score(
        scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
    ) -> np.ndarray:
        distinct, bins = np.unique(scores, return_inverse=True)
        return np.rec.fromarrays(
            [distinct, np.bincount(bins, positives), np.bincount(bins, negatives)],
            counts_dtype,
        )

    def split_into_slices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch[LABEL].to_numpy(zero_copy_only=False)
            for tree, scores in enumerate(compute_margins(batch["leaves"])):
                counts = count_by_score(scores, labels == 1, labels == 0)
                chunks = [
                    chunk.tobytes()
                    for chunk in np.split(
                        counts, np.searchsorted(counts["score"], bounds[tree])
                    )
                ]
                yield pa.record_batch(
                    {
                        "tree": [tree] * len(chunks),
                        "slice": range(len(chunks)),
                        "tally": chunks,
                    }
                )

    def count_pairs(chunks: pa.Table) -> pa.Table:
        combined = np.frombuffer(b"".join(chunks["tally"].to_pylist()), counts_dtype)
        counts = count_by_score(
            combined["score"], combined["positives"], combined["negatives"]
        )
        positives = counts["positives"].astype(float)
        negatives = counts["negatives"].astype(float)
        u_statistic = (positives * (negatives.cumsum() - negatives / 2)).sum()
        totals = {
            "positives": [positives.sum()],
            "negatives": [negatives.sum()],
            "won": [u_statistic],
        }
        return pa.table(
            {"tree": chunks["tree"][:1], "slice": chunks["slice"][:1], **totals}
        )

    chunks = df.select(LABEL, "leaves").mapInArrow(
        split_into_slices, "tree long, slice long, tally binary"
    )
    slices = chunks.groupBy("tree", "slice").applyInArrow(
        count_pairs,
        "tree long, slice long, positives double, negatives double, won double",
    )
    lower_negatives = F.sum("negatives").over(
        Window.partitionBy("tree").orderBy("slice")
    ) - F.col("negatives")
    pair_counts = slices.withColumn(
        "won", F.col("won") + F.col("positives") * lower_negatives
    )
    aucs = pair_counts.groupBy("tree").agg(
        fraction(F.sum("won"), F.sum("positives") * F.sum("negatives")).alias("auc")
    )
    return [auc for _, auc in sorted(aucs.dropna().collect())]
