"""Customer value segments: k-means clusters of standardised spend, trips and basket value."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.concurrency import map_concurrently
from tillwise.functions.exact import rounded_mean
from tillwise.models.features import VALUE_FEATURES
from tillwise.models.layout import repartition_for_training
from tillwise.models.split import SEED
from tillwise.operators.segments import VALUE_TIERS
from tillwise.sources.local import create_local_dataframe

MODEL_VERSION = "value_kmeans_v1"
N_INIT = 10

# A run has converged when no centre moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 1e-4
_MAX_ITERATIONS = 300


@dataclass(frozen=True)
class Scaling:
    """Each feature's mean and population standard deviation over `n_rows` buyers."""

    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]
    n_rows: int

    @classmethod
    def of(cls, buyers: DataFrame, features: Sequence[str]) -> "Scaling":
        """Compute the scaling statistics. Moments are summed as decimals so that the result is deterministic."""
        decimal_cols = [F.col(name).cast("decimal(18,4)") for name in features]
        aggregates = F.array(*map(F.sum, decimal_cols)), F.array(
            *[F.sum(value * value) for value in decimal_cols]
        )
        n_rows, sums, sum_sq = buyers.agg(F.count("*"), *aggregates).first()
        means, mean_squares = (
            [Fraction(total or 0) / max(n_rows, 1) for total in totals]
            for totals in (sums, sum_sq)
        )
        stddevs = [
            math.sqrt(mean_square - mean**2)
            for mean, mean_square in zip(means, mean_squares)
        ]
        return cls(list(features), [float(mean) for mean in means], stddevs, n_rows)

    def standardised(self) -> list[Column]:
        """Return the features scaled to zero mean and unit variance. Constant features become 0."""
        return [
            (F.col(name).cast("double") - mean) * (1 / stddev if stddev else 0.0)
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
        ]


@dataclass(frozen=True)
class ValueModel:
    """Cluster centres in standardised space, with a segment name for each."""

    scaling: Scaling
    centres: Sequence[Sequence[float]]
    names: Sequence[str]
    version: str = MODEL_VERSION

    @classmethod
    def from_dict(cls, data: dict) -> "ValueModel":
        """Deserialise a model from the output of `dataclasses.asdict`."""
        return cls(**{**data, "scaling": Scaling(**data["scaling"])})

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the nearest centre's index as `clv_cluster` and its segment name as `clv_segment`."""
        point = self.scaling.standardised()
        distances = F.array(
            *[
                sum((x - c) ** 2 for x, c in zip(point, centre))
                for centre in self.centres
            ]
        )
        nearest = (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
        clustered = df.withColumn("clv_cluster", nearest)
        return clustered.withColumn(
            "clv_segment", F.get(F.lit(list(self.names)), "clv_cluster")
        )


@dataclass(frozen=True, order=True)
class _Clustering:
    cost: float
    centres: list[list[float]]


def fit_value_model(
    buyers: DataFrame,
    segment_names: Sequence[str] = VALUE_TIERS,
    features: Sequence[str] = VALUE_FEATURES,
    starts: int = N_INIT,
) -> ValueModel:
    """Fit one cluster per segment name, numbering and naming them in descending order of the first feature's mean."""
    scaling = Scaling.of(buyers, features)
    if not scaling.n_rows:
        raise ValueError("There are no buyers to cluster")
    (best,) = _fit_best_clusterings(buyers, scaling, [len(segment_names)], starts)
    # Centres are cluster means and standardisation preserves order, so this also sorts by the unscaled means.
    centres = sorted(best.centres, reverse=True)
    return ValueModel(scaling, centres, list(segment_names[: len(centres)]))


def elbow_curve(
    buyers: DataFrame,
    cluster_counts: Sequence[int] = range(2, 8),
    features: Sequence[str] = VALUE_FEATURES,
    starts: int = N_INIT,
) -> DataFrame:
    """Return the lowest inertia found and the fraction of variance explained for each cluster count."""
    scaling = Scaling.of(buyers, features)
    total_ss = float(scaling.n_rows * sum(stddev > 0 for stddev in scaling.deviations))
    costs = [
        best.cost
        for best in _fit_best_clusterings(buyers, scaling, cluster_counts, starts)
    ]
    return create_local_dataframe(
        buyers.sparkSession,
        [
            (
                k,
                scaling.n_rows,
                total_ss,
                cost,
                1 - cost / total_ss if total_ss else None,
            )
            for k, cost in zip(cluster_counts, costs)
        ],
        "k int, n_buyers long, total_ss double, inertia double, explained_share double",
    )


def segment_summary(
    segmented: DataFrame, features: Sequence[str] = VALUE_FEATURES
) -> DataFrame:
    """Return the household count and feature means for each value segment."""
    return segmented.groupBy("clv_segment").agg(
        F.count("*").alias("n_households"),
        *[rounded_mean(name, 2).alias(f"mean_{name}") for name in features],
    )


def _fit_best_clusterings(
    buyers: DataFrame, scaling: Scaling, cluster_counts: Sequence[int], starts: int
) -> list[_Clustering]:
    """Return the lowest-inertia clustering for each k. With at most k distinct points, each is its own cluster."""
    point = F.array(*scaling.standardised())
    distinct_points = [
        row[0] for row in buyers.select(point).distinct().take(max(cluster_counts) + 1)
    ]
    candidates = {
        k: [_Clustering(0.0, distinct_points)] if len(distinct_points) <= k else []
        for k in cluster_counts
    }
    runs = [
        (k, SEED + offset)
        for k in cluster_counts
        if not candidates[k]
        for offset in range(starts)
    ]

    partitioned = repartition_for_training(
        buyers.select("household_key", *scaling.features), scaling.n_rows
    )
    points = partitioned.select(array_to_vector(point).alias("features")).persist()

    def init_centres(run: tuple[int, int]) -> np.ndarray:
        k, seed = run
        return np.array(KMeans(k=k, seed=seed, maxIter=0).fit(points).clusterCenters())

    try:
        points.count()
        clusterings = _run_lloyd_iterations(
            points, map_concurrently(buyers.sparkSession, init_centres, runs)
        )
        for (k, _), clustering in zip(runs, clusterings):
            candidates[k].append(clustering)
    finally:
        points.unpersist()
    return [min(candidates[k]) for k in cluster_counts]


def _run_lloyd_iterations(
    points: DataFrame, starts: Sequence[np.ndarray]
) -> list[_Clustering]:
    """Run Lloyd's algorithm from each set of initial centres in `starts`. Empty clusters keep their previous centre.

    MLlib would make one pass per run and iteration. Here all runs share one pass per iteration, and each core returns
    one small array, so the data collected to the driver does not grow with the number of points.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            transposed = batch.column(0).flatten().to_numpy().reshape(len(batch), -1).T
            yield pa.record_batch(
                {"size": [len(batch)], "block": [transposed.tobytes()]}
            )

    packed = points.select(vector_to_array("features").alias("point")).mapInArrow(
        pack_batches, "size long, block binary"
    )
    blocks = packed.rdd.map(lambda row: np.frombuffer(row.block).reshape(-1, row.size))
    blocks = blocks.coalesce(
        points.sparkSession.sparkContext.defaultParallelism
    ).persist(StorageLevel.MEMORY_AND_DISK)
    active, results = dict(enumerate(starts)), {}
    try:
        for _ in range(_MAX_ITERATIONS):
            if not active:
                break
            for (run_id, centres), totals in zip(
                list(active.items()), _cluster_totals(blocks, list(active.values()))
            ):
                sizes, costs, sums = totals[:, :1], totals[:, 1], totals[:, 2:]
                active[run_id] = means = np.divide(
                    sums, sizes, out=centres.copy(), where=sizes > 0
                )
                results[run_id] = _Clustering(
                    round(float(costs.sum()), 9), means.tolist()
                )
                if ((means - centres) ** 2).sum(
                    axis=1
                ).max() <= _CONVERGENCE_TOLERANCE**2:
                    del active[run_id]
    finally:
        blocks.unpersist()
    return [results[run_id] for run_id in range(len(starts))]


def _cluster_totals(blocks: RDD, starts: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return one array per run with a row per cluster: point count, sum of squared distances and coordinate sums."""

    def sum_block(block: np.ndarray, centres: np.ndarray) -> np.ndarray:
        nearest = np.zeros(block.shape[1], np.intp)
        min_dist = np.full(block.shape[1], np.inf)
        for index, centre in enumerate(centres):
            offsets = block - centre[:, None]
            distances = np.einsum("ij,ij->j", offsets, offsets)
            np.maximum(nearest, index * (distances < min_dist), out=nearest)
            np.minimum(min_dist, distances, out=min_dist)
        return np.column_stack(
            [
                np.bincount(nearest, weights, len(centres))
                for weights in (None, min_dist, *block)
            ]
        )

    totals = blocks.map(
        lambda block: np.vstack([sum_block(block, centres) for centres in starts])
    ).reduce(np.add)
    return np.split(totals, np.cumsum([len(centres) for centres in starts])[:-1])
