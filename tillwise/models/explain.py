"""SHAP values for the churn model's log-odds, using path-dependent TreeSHAP (Lundberg, Erion and Lee 2018).

The model is a sum over leaves. Each leaf involves only the few features on its path, and its contribution to each
depends only on which of their intervals a buyer falls in. Adjacent leaves share most of their splits, so their
contributions are summed into one lookup table. Explaining a batch of buyers then takes comparisons and a few lookups.
"""

import math
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.models.churn import ChurnModel, model_inputs
from tillwise.sources.schemas import require_columns
from tillwise.sources.scratch import create_scratch_folder

# Maps each feature on a path to its interval (low, high] and cover fraction (share of training weight on that branch).
Path = dict[int, tuple[float, float, float]]
Leaf = tuple[float, Path]
# (feature index, split threshold)
TreeSplit = tuple[int, float]

# Many trees share the same splits, so cache up to this many split results per batch.
_MAX_CACHED_SPLITS = 1024
# Each split doubles the lookup table size. This many split results fit in a byte and cover half a tree of depth 4.
_SPLITS_PER_TABLE = 8

_quadrature = cache(np.polynomial.legendre.leggauss)


def shap_values(model: ChurnModel, features_df: DataFrame) -> DataFrame:
    """Return one SHAP value per buyer and feature. A buyer's contributions plus `base_value` equal its churn log-odds."""
    leaves = list(extract_leaves(features_df.sparkSession, model))
    base_value = sum(
        value * math.prod(cover for _, _, cover in path.values())
        for value, path in leaves
    )
    # The number and size of the lookup tables depend only on the trees, not on the data volume.
    lookup_tables = [
        (splits, _batch_shap_values(splits, batch))
        for splits, batch in _batch_leaves(leaves)
    ]

    @F.pandas_udf("array<double>")
    def compute_contributions(inputs: pd.Series) -> pd.Series:
        feature_values = np.stack(inputs.to_numpy()).T.copy()
        totals = np.zeros_like(feature_values)

        @lru_cache(_MAX_CACHED_SPLITS)
        def is_above(feature: int, threshold: float) -> np.ndarray:
            return (~(feature_values[feature] <= threshold)).view(np.uint8)

        for splits, lookup_table in lookup_tables:
            bitmasks = np.zeros(len(inputs), np.min_scalar_type((1 << len(splits)) - 1))
            for split in reversed(splits):
                bitmasks += bitmasks + is_above(*split)
            indices = bitmasks.astype(np.intp)
            for feature, contributions in lookup_table.items():
                totals[feature] += contributions.take(indices)
        return pd.Series(list(totals.T))

    # Repartition explicitly: Spark sizes tasks by input bytes, but each small row here needs thousands of lookups.
    n_partitions = features_df.sparkSession.sparkContext.defaultParallelism
    require_columns("The feature table", features_df.columns, model.features)
    repartitioned_df = features_df.select("household_key", *model.features).repartition(
        n_partitions, "household_key"
    )
    shap_df = model.with_probability(repartitioned_df).select(
        "household_key",
        "churn_prob",
        F.lit(list(model.features)).alias("feature"),
        F.array(*[F.col(name).cast("double") for name in model.features]).alias(
            "feature_value"
        ),
        compute_contributions(model_inputs(model.features)).alias("contribution"),
    )
    return shap_df.select(
        "household_key",
        F.inline(F.arrays_zip("feature", "feature_value", "contribution")),
        F.lit(base_value).alias("base_value"),
        "churn_prob",
    )


def extract_leaves(spark: SparkSession, model: ChurnModel) -> Iterator[Leaf]:
    """Yield each leaf's log-odds contribution and path. Python can only access tree nodes through a saved model."""
    folder = create_scratch_folder(spark, "trees")
    model.trees.save(str(folder))
    nodes_df = spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*")
    nodes = {(node.treeID, node.id): node for node in nodes_df.collect()}

    def traverse(node: Row, path: Path) -> Iterator[Leaf]:
        if node.leftChild < 0:
            yield node.prediction, path
            return
        feature, (threshold,) = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        low, high, cover = path.get(feature, (-math.inf, math.inf, 1.0))
        left = nodes[node.treeID, node.leftChild]
        right = nodes[node.treeID, node.rightChild]
        total_weight = left.impurityStats[0] + right.impurityStats[0]
        for child, bounds in (
            (left, (low, min(high, threshold))),
            (right, (max(low, threshold), high)),
        ):
            yield from traverse(
                child,
                {
                    **path,
                    feature: (*bounds, cover * child.impurityStats[0] / total_weight),
                },
            )

    for tree_id, tree_weight in enumerate(model.trees.treeWeights):
        for prediction, path in traverse(nodes[tree_id, 0], {}):
            # MLlib's margin is half the log-odds.
            yield 2 * tree_weight * prediction, path


def _batch_leaves(
    leaves: Sequence[Leaf],
) -> Iterator[tuple[list[TreeSplit], list[Leaf]]]:
    """Yield (splits, leaves) batches of consecutive leaves with few splits. Leaves with no path contribute nothing."""
    splits, batch = set(), []
    for value, path in leaves:
        leaf_splits = {
            (feature, bound)
            for feature, (*bounds, _) in path.items()
            for bound in bounds
            if math.isfinite(bound)
        }
        if batch and len(splits | leaf_splits) > _SPLITS_PER_TABLE:
            yield sorted(splits), batch
            splits, batch = set(), []
        if path:
            splits |= leaf_splits
            batch.append((value, path))
    if batch:
        yield sorted(splits), batch


def _batch_shap_values(
    splits: Sequence[TreeSplit], leaves: Sequence[Leaf]
) -> dict[int, np.ndarray]:
    """Sum the leaves' SHAP values per feature, indexed by a bitmask of the split thresholds that a buyer exceeds."""
    bitmasks = np.arange(1 << len(splits))
    is_above = {split: bitmasks >> bit & 1 for bit, split in enumerate(splits)}
    lookup_table = {}
    for value, path in leaves:
        indices = np.zeros_like(bitmasks)
        for bit, (feature, (low, high, _)) in enumerate(path.items()):
            indices |= (
                is_above.get((feature, low), 1) & ~is_above.get((feature, high), 0)
            ) << bit
        for feature, contributions in zip(path, _leaf_shap_values(value, path)):
            lookup_table[feature] = (
                lookup_table.get(feature, 0) + contributions[indices]
            )
    return lookup_table


def _leaf_shap_values(leaf_value: float, path: Path) -> np.ndarray:
    """Return one leaf's SHAP values, with a row per path feature and a column per bitmask of matched intervals.

    A feature in the coalition multiplies the leaf value by 0 or 1, and an absent one by its cover fraction. The
    Shapley value of this product is an integral over the probability that each other feature is present (Owen 1972).
    The integrand is a polynomial, so Gauss-Legendre quadrature is exact.
    """
    n_features = len(path)
    covers = np.array([cover for _, _, cover in path.values()])[:, None]
    deltas = (np.arange(1 << n_features) >> np.arange(n_features)[:, None] & 1) - covers
    points, weights = _quadrature(n_features)
    factors = covers[..., None] + deltas[..., None] * (points + 1) / 2
    other_products = np.array(
        [
            np.delete(factors, feature, axis=0).prod(axis=0)
            for feature in range(n_features)
        ]
    )
    return leaf_value * deltas * (other_products @ weights) / 2


def shap_summary(shap_df: DataFrame) -> DataFrame:
    """Rank features by mean absolute SHAP value."""
    summary_df = shap_df.groupBy("feature").agg(
        F.count("*").alias("n_buyers"),
        F.avg("feature_value").alias("mean_feature_value"),
        F.avg(F.abs("contribution")).alias("mean_abs_contribution"),
        F.avg("contribution").alias("mean_contribution"),
    )
    rank_window = Window.orderBy(F.desc("mean_abs_contribution"), "feature")
    return summary_df.withColumn("driver_rank", F.row_number().over(rank_window))


def top_drivers(shap_df: DataFrame) -> DataFrame:
    """Return each buyer's highest signed contribution and its feature, breaking ties by feature name."""
    top_driver = F.min(
        F.struct((-F.col("contribution")).alias("weakness"), "feature", "contribution")
    )
    return shap_df.groupBy("household_key").agg(
        top_driver["feature"].alias("top_driver"),
        top_driver["contribution"].alias("top_contribution"),
    )


def shap_dependence(
    shap_df: DataFrame, summary_df: DataFrame, top_n: int = 4
) -> DataFrame:
    """Return dependence plot data: each buyer's feature value and contribution for the `top_n` features."""
    top_features_df = F.broadcast(summary_df.where(F.col("driver_rank") <= top_n))
    filtered_df = shap_df.join(top_features_df, "feature", "left_semi")
    return filtered_df.select(
        "household_key", "feature", "feature_value", "contribution"
    )
