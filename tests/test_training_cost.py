"""Early stopping is exact and does not multiply the cost of training."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from tillwise.models import churn
from tillwise.models.learning_curve import roc_auc_by_tree
from tillwise.models.split import stratified_split
from tillwise.sources.local import create_local_dataframe


def test_steadily_improving_model_is_fitted_only_twice(spark, monkeypatch):
    split_df = stratified_split(
        spark.range(200).selectExpr(
            "id AS household_key", "id AS a", "int(id % 7 < 2) AS churn"
        )
    )
    tree_counts, original_fit = [], GBTClassifier.fit
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda self, df: tree_counts.append(self.getMaxIter())
        or original_fit(self, df),
    )
    monkeypatch.setattr(
        churn,
        "staged_roc_auc",
        lambda gbt_model, df: list(range(gbt_model.getNumTrees)),
    )
    model = churn.train(
        split_df, ["a"], churn.BoostingConfig(max_trees=18, depth=1, patience=2)
    )
    assert tree_counts == [4, 18] and model.trees.getNumTrees == 18


def test_tree_count_doubles_once_when_auc_plateaus():
    plateau_curve = [0.7] * 40 + [0.8] * 6
    auc_curves = [], plateau_curve, plateau_curve + [0.8] * 45 + [0.9]
    assert [
        churn.next_tree_count(auc_curve, churn.BoostingConfig())
        for auc_curve in auc_curves
    ] == [46, 92, 400]


@pytest.mark.parametrize("slice_rows", [40, 1000])
def test_roc_auc_by_tree_matches_pairwise_auc_for_any_slice_size(spark, slice_rows):
    rng = np.random.default_rng(0)
    leaf_values = [[0.5], [-1.0, 0.25], *rng.normal(size=(3, 5)).tolist()]
    leaf_indices = np.array([rng.integers(len(tree), size=300) for tree in leaf_values])
    labels = rng.integers(2, size=300)
    leaves_df = create_local_dataframe(
        spark,
        zip(labels.tolist(), leaf_indices.T.tolist()),
        "churn int, leaves array<int>",
    ).repartition(3)
    margins = np.cumsum(
        [np.take(tree, indices) for tree, indices in zip(leaf_values, leaf_indices)],
        axis=0,
    )
    expected = [
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
        for scores in margins
    ]
    assert roc_auc_by_tree(leaves_df, leaf_values, 300, slice_rows) == pytest.approx(
        expected, abs=1e-12
    )


@pytest.fixture
def grown(monkeypatch):
    """Record the tree count of each fit, with the large-table threshold lowered to 100 rows."""
    tree_counts, original_fit = [], GBTClassifier.fit
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda self, df: tree_counts.append(self.getMaxIter())
        or original_fit(self, df),
    )
    monkeypatch.setattr(churn, "ROWS_PER_TASK", 100, raising=False)
    return tree_counts


@pytest.fixture(scope="module")
def few_buyers(spark):
    return stratified_split(
        spark.range(200).selectExpr(
            "id AS household_key", "id AS a", "int(id % 7 < 2) AS churn"
        )
    )


@pytest.mark.parametrize(
    ("quality", "lengths"),
    [([0.6, 0.7] + [0.8] * 10, [4, 12]), ([0.6] * 12, [4, 7]), ([], [4, 7])],
)
def test_trial_fit_on_large_table_does_not_change_final_model(
    few_buyers, grown, monkeypatch, quality, lengths
):
    monkeypatch.setattr(
        churn, "staged_roc_auc", lambda gbt_model, df: quality[: gbt_model.getNumTrees]
    )
    config = churn.BoostingConfig(max_trees=12, depth=1, patience=4)
    model = churn.train(few_buyers, ["a"], config)
    assert grown == lengths
    monkeypatch.setattr(churn, "ROWS_PER_TASK", 1000)
    assert churn.train(few_buyers, ["a"], config).version == model.version


def test_label_leakage_fits_no_trees_past_early_stopping_point(few_buyers, grown):
    leaky_df = few_buyers.withColumn("a", few_buyers.churn)
    model = churn.train(leaky_df, ["a"], churn.BoostingConfig(depth=1, patience=4))
    assert grown == [4, 5] and model.trees.getNumTrees == 5


def test_validation_partition_count_scales_with_rows_times_trees(
    spark, few_buyers, monkeypatch
):
    gbt_model = churn.train(
        few_buyers, ["a"], churn.BoostingConfig(max_trees=2, depth=1)
    ).trees
    monkeypatch.setattr(churn, "_WALKS_PER_TASK", 200, raising=False)
    monkeypatch.setattr(
        churn,
        "roc_auc_by_tree",
        lambda leaves_df, *args: leaves_df.rdd.getNumPartitions(),
    )
    n_partitions = churn.staged_roc_auc(
        gbt_model, churn.with_feature_vector(few_buyers, ["a"])
    )
    assert n_partitions == min(2, spark.sparkContext.defaultParallelism)


@pytest.mark.parametrize(
    ("n_rows", "n_tasks"), [(30_000, 2), (300_000, 8), (1_900_000, 10)]
)
def test_training_partition_count_grows_slower_than_row_count(
    spark, monkeypatch, n_rows, n_tasks
):
    def interrupt_fit(self, df):
        raise InterruptedError(df.rdd.getNumPartitions())

    columns = (
        "id AS household_key",
        "id AS a",
        "0 AS churn",
        "1D AS fit_weight",
        "false AS is_validation",
    )
    monkeypatch.setattr(GBTClassifier, "fit", interrupt_fit)
    with pytest.raises(InterruptedError, match=f"^{n_tasks}$"):
        churn.train(
            spark.range(n_rows).selectExpr(*columns, "'train' AS data_split"), ["a"]
        )


def test_model_is_not_rebuilt_when_all_trees_are_kept(few_buyers, monkeypatch):
    fitted_models = []
    original_fit = GBTClassifier.fit
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda self, df: fitted_models.append(original_fit(self, df))
        or fitted_models[-1],
    )
    assert (
        churn.train(few_buyers, ["a"], churn.BoostingConfig(max_trees=2, depth=1)).trees
        is fitted_models[-1]
    )
