"""Churn model based on MLlib gradient-boosted trees."""

import hashlib
import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.concurrency import map_concurrently
from tillwise.models.evaluation import ranking_metrics
from tillwise.models.features import (
    CHURN_FEATURES,
    INTERNAL_FEATURES,
    LABEL,
    RECENCY_FEATURES,
)
from tillwise.models.layout import ROWS_PER_TASK, repartition_for_boosting
from tillwise.models.learning_curve import roc_auc_by_tree
from tillwise.models.split import SEED, TEST, TRAIN
from tillwise.operators.context import TRAILING_COLUMNS
from tillwise.operators.segments import risk_label
from tillwise.sources.local import create_local_dataframe
from tillwise.sources.schemas import require_columns
from tillwise.sources.scratch import materialize, get_shared_folder

RISK_THRESHOLD = 0.5
# MLlib trees do not accept nulls. This sentinel is below any real interval, so a split can isolate missing values.
MISSING_VALUE = -1.0
# Minimum information gain for a split. Smaller gains are floating-point noise in an already pure node.
_FLOAT_TOLERANCE = 1e-12
# Large validation sets detect even small gains, so training rarely stops early if the first few trees improve at all.
_INITIAL_TREE_COUNT = 4
# Number of tree traversals (rows x trees) that justifies a separate task.
_WALKS_PER_TASK = 400_000

BASELINE_SET = "internal_clean"
FEATURE_SETS = {
    "weather_clean": CHURN_FEATURES,
    BASELINE_SET: INTERNAL_FEATURES,
    "internal_leaky": (*INTERNAL_FEATURES, *RECENCY_FEATURES),
    "all_leaky": (*INTERNAL_FEATURES, *RECENCY_FEATURES, *TRAILING_COLUMNS),
}


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. Training stops after `patience` rounds without improvement in validation ROC-AUC."""

    max_trees: int = 400
    depth: int = 4
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    split_candidates: int = 256
    patience: int = 30
    seed: int = SEED


DEFAULT_BOOSTING_CONFIG = BoostingConfig()


@dataclass(frozen=True)
class ChurnModel:
    """A fitted churn model. `version` is a hash of the features and trees, so it changes exactly when they do."""

    trees: GBTClassificationModel
    features: tuple[str, ...]
    version: str
    threshold: float = RISK_THRESHOLD

    def with_probability(self, df: DataFrame, name: str = "churn_prob") -> DataFrame:
        """Add the predicted churn probability as column `name`."""
        scored_df = self.trees.transform(with_feature_vector(df, self.features))
        return scored_df.select(
            *df.columns, vector_to_array(F.col("probability"))[1].alias(name)
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add `churn_risk_score`, rounded to six decimals, and `churn_label`, based on the unrounded probability."""
        probability = F.col("_probability")
        return self.with_probability(df, "_probability").select(
            *df.columns,
            F.round(probability, 6).alias("churn_risk_score"),
            risk_label(probability >= self.threshold).alias("churn_label"),
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return ranked, normalized gain-based feature importances, flagging features from external sources."""
        gains = zip(self.features, self.trees.featureImportances.toArray().tolist())
        ranked = enumerate(sorted(gains, key=lambda item: (-item[1], item[0])), start=1)
        return create_local_dataframe(
            spark,
            [
                (name, gain, rank, rank <= 20, name in TRAILING_COLUMNS)
                for rank, (name, gain) in ranked
            ],
            "feature string, importance double, importance_rank int, is_top_twenty boolean, is_external boolean",
        )


def model_inputs(features: Sequence[str]) -> Column:
    """Return the features as an array of doubles, replacing nulls with `MISSING_VALUE`."""
    return F.array(
        *[
            F.coalesce(F.col(name).cast("double"), F.lit(MISSING_VALUE))
            for name in features
        ]
    )


def with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add `model_inputs` as an MLlib vector column. Raises if a feature column is missing."""
    require_columns("The feature table", df.columns, features)
    return df.withColumn("_inputs", array_to_vector(model_inputs(features)))


def train(
    split: DataFrame,
    features: Sequence[str] = CHURN_FEATURES,
    boosting: BoostingConfig = DEFAULT_BOOSTING_CONFIG,
) -> ChurnModel:
    """Fit on the weighted training rows of a `stratified_split` with validation early stopping. Test rows are unused.

    MLlib supports neither patience nor warm starts. However, earlier trees do not depend on the total tree count, so a
    fit that ends before the stopping round is rerun with more trees and then truncated at that round.
    """
    train_val_df = with_feature_vector(
        split.filter(F.col("data_split") == TRAIN), features
    )
    train_df = train_val_df.filter(~F.col("is_validation")).select(
        "household_key", "_inputs", LABEL, "fit_weight"
    )
    n_rows = train_df.count()
    if not n_rows:
        raise ValueError("There are no buyers to train the churn model on")
    classifier = GBTClassifier(
        featuresCol="_inputs",
        labelCol=LABEL,
        weightCol="fit_weight",
        maxDepth=boosting.depth,
        maxBins=boosting.split_candidates,
        stepSize=boosting.learning_rate,
        subsamplingRate=boosting.row_share,
        featureSubsetStrategy=str(boosting.feature_share),
        minInfoGain=_FLOAT_TOLERANCE,
        seed=boosting.seed,
    )
    # Checkpoint to truncate the lineage, which would otherwise ship with each of MLlib's thousands of tasks.
    get_shared_folder(split.sparkSession)
    checkpointed_df = repartition_for_boosting(train_df, n_rows).checkpoint()
    n_trained = 0
    n_required = min(1 + boosting.patience, boosting.max_trees)
    auc_history = []
    while n_trained < n_required:
        is_trial = not n_trained and n_rows > ROWS_PER_TASK
        n_trained = (
            min(_INITIAL_TREE_COUNT, n_required)
            if is_trial
            else next_tree_count(auc_history, boosting)
        )
        ensemble = classifier.setMaxIter(n_trained).fit(checkpointed_df)
        auc_history = staged_roc_auc(ensemble, train_val_df.filter("is_validation"))
        n_required = min(
            early_stopping_round(auc_history, boosting.patience), boosting.max_trees
        )
    final_ensemble = _truncate_ensemble(ensemble, n_required)
    digest = hashlib.sha256(
        repr((tuple(features), _describe_trees(final_ensemble))).encode()
    ).hexdigest()
    return ChurnModel(final_ensemble, tuple(features), f"churn_gbt_{digest[:12]}")


def next_tree_count(auc_history: Sequence[float], boosting: BoostingConfig) -> int:
    """Return the tree count for the next fit, given the per-round ROC-AUC of the previous fit, if any.

    Each fit starts from scratch. The first is short and is doubled once if improvements have become rare, since early
    stopping is then likely soon. Otherwise `max_trees` is used, as it is after a shorter trial fit that improved.
    This heuristic affects only the training cost, never the resulting model.
    """
    initial_count = 1 + boosting.patience + boosting.patience // 2
    if max(auc_history, default=0) == 1:
        # A perfect ROC-AUC cannot improve, so the stopping round is already known.
        return min(
            early_stopping_round(auc_history, boosting.patience), boosting.max_trees
        )
    if len(auc_history) < initial_count:
        return (
            boosting.max_trees
            if auc_history and auc_history[0] < max(auc_history)
            else min(initial_count, boosting.max_trees)
        )
    running_best = list(accumulate(auc_history, max))
    n_recent_improvements = len(set(running_best[-1 - boosting.patience :])) - 1
    is_plateauing = (
        len(auc_history) <= initial_count
        and 3 * n_recent_improvements <= boosting.patience
    )
    return (
        min(2 * initial_count, boosting.max_trees)
        if is_plateauing
        else boosting.max_trees
    )


def early_stopping_round(auc_history: Sequence[float], patience: int) -> int:
    """Return the 1-based round `patience` rounds after the last improvement. It may exceed `len(auc_history)`."""
    best_index = 0
    for index, auc in enumerate(auc_history):
        if index <= best_index + patience and auc > auc_history[best_index]:
            best_index = index
    return best_index + 1 + patience


def staged_roc_auc(ensemble: GBTClassificationModel, df: DataFrame) -> list[float]:
    """Return the ROC-AUC after each boosting round. No values are returned unless `df` contains both classes."""
    leaf_values = [
        [weight * float(value) for value in re.findall(r"Predict: (\S+)", tree)]
        for tree, weight in zip(
            _describe_trees(ensemble), ensemble.treeWeights, strict=True
        )
    ]
    n_rows = df.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        1, min(math.ceil(n_rows * len(leaf_values) / _WALKS_PER_TASK), parallelism)
    )
    repartitioned_df = df.select("household_key", "_inputs", LABEL).repartition(
        n_partitions, "household_key"
    )
    leaf_indices = vector_to_array("_leaves", "float32").alias("leaves")
    leaves_df = ensemble.transform(
        repartitioned_df, {ensemble.leafCol: "_leaves"}
    ).select(LABEL, leaf_indices)
    return roc_auc_by_tree(leaves_df, leaf_values, n_rows)


def _describe_trees(ensemble: GBTClassificationModel) -> list[str]:
    """Return each tree's debug string, which lists its splits and leaves in MLlib's leaf index order."""
    return re.split(r"Tree \d+ \(weight", ensemble.toDebugString)[1:]


def _truncate_ensemble(
    ensemble: GBTClassificationModel, count: int
) -> GBTClassificationModel:
    """Keep the first `count` trees and the model's params. Only MLlib's JVM API can build a model from trees."""
    if count >= ensemble.getNumTrees:
        return ensemble
    java_class = (
        SparkSession.active()._jvm.org.apache.spark.ml.classification.GBTClassificationModel
    )
    java_obj = ensemble._java_obj
    truncated = java_class(
        ensemble.uid,
        java_obj.trees()[:count],
        java_obj.treeWeights()[:count],
        ensemble.numFeatures,
    )
    return ensemble._copyValues(GBTClassificationModel(truncated))


def held_out_report(model: ChurnModel, split: DataFrame) -> DataFrame:
    """Return each buyer's churn probability along with the test set ROC-AUC and average precision."""
    scored_df = materialize(
        model.with_probability(split).select(
            "household_key", LABEL, "data_split", "churn_prob"
        )
    )
    test_metrics = ranking_metrics(
        scored_df.filter(F.col("data_split") == TEST), "churn_prob"
    ).first()
    return scored_df.withColumns(
        {
            f"test_{name}": F.lit(test_metrics[name]).cast("double")
            for name in ("roc_auc", "average_precision")
        }
    )


def compare_feature_sets(
    split: DataFrame,
    feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS,
    baseline: str = BASELINE_SET,
    boosting: BoostingConfig = DEFAULT_BOOSTING_CONFIG,
) -> DataFrame:
    """Train one model per feature set on the same split and compare them. Perfect scores are flagged as leakage."""
    models = map_concurrently(
        split.sparkSession,
        lambda features: train(split, features, boosting),
        feature_sets.values(),
    )
    test_df = split.filter(F.col("data_split") == TEST)
    for name, model in zip(feature_sets, models):
        test_df = model.with_probability(test_df, name)
    metrics_df = ranking_metrics(
        test_df.unpivot(LABEL, list(feature_sets), "feature_set", "score"),
        by=["feature_set"],
    )

    sizes = dict(split.groupBy("data_split").count().collect())
    metadata_df = create_local_dataframe(
        split.sparkSession,
        [
            (name, len(features), sizes.get(TRAIN, 0), sizes.get(TEST, 0))
            for name, features in feature_sets.items()
        ],
        "feature_set string, n_features int, n_train long, n_test long",
    )
    gains = {
        gain: F.col(name)
        - F.max(F.when(F.col("feature_set") == baseline, F.col(name))).over(
            Window.partitionBy()
        )
        for gain, name in (("auc_gain", "roc_auc"), ("ap_gain", "average_precision"))
    }
    is_perfect = (F.col("roc_auc") >= 1 - 1e-9) & (
        F.col("average_precision") >= 1 - 1e-9
    )
    comparison_df = metadata_df.join(
        metrics_df.drop("n_positive", "n_negative"), "feature_set", "left"
    )
    return comparison_df.withColumns(
        {**gains, "leakage_flag": F.coalesce(is_perfect, F.lit(False))}
    )
