"""Detect and redact personally identifiable information (PII) using built-in Spark functions.

Strict-format matches are always reported. Looser patterns generate many more overlapping candidate spans, which
gradient-boosted trees score from their format and context words. Candidates are accepted by a per-kind threshold
calibrated on held-out examples. The fitted trees are embedded in the column expression, so a corpus is redacted in a
single pass without a shuffle.
"""

import json
from dataclasses import dataclass
from functools import cache

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.expressions import let, text_or_empty
from tillwise.llm.personal_examples import generate_labelled_texts
from tillwise.llm.personal_formats import (
    PII_KINDS,
    find_candidate_spans,
    find_strict_spans,
)
from tillwise.llm.spans import (
    kind_rank,
    drop_nested_spans,
    redact,
    sort_spans,
    make_span,
)
from tillwise.sources.scratch import materialize, create_scratch_folder

_TREES_SCHEMA = "array<array<struct<feature: int, cut: double, left: int, right: int, log_odds: double>>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the PII detector.

    At most `max_candidates` labelled spans are used. `miss_cost` is the cost of a false negative relative to a false
    positive.
    """

    max_candidates: int = 50_000
    trees: int = 12
    depth: int = 7
    rate: float = 0.4
    miss_cost: float = 2.0
    seed: int = 6


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class PiiDetector:
    """Gradient-boosted trees with a redaction threshold per PII kind.

    Each tree is serialised as a JSON list of nodes, in which leaves point to themselves.
    """

    trees: str
    depth: int
    thresholds: dict[str, float]

    def score(self, features: Column) -> Column:
        """Return the probability that a candidate with these features is PII."""

        def predict_tree(nodes: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return nodes[
                    F.when(
                        features[node["feature"]] <= node["cut"], node["left"]
                    ).otherwise(node["right"])
                ]

            return F.aggregate(F.array_repeat(F.lit(0), self.depth), nodes[0], descend)[
                "log_odds"
            ]

        trees = F.from_json(F.lit(self.trees), _TREES_SCHEMA)
        return 1 / (
            1
            + F.exp(
                -F.aggregate(
                    trees, F.lit(0.0), lambda acc, nodes: acc + predict_tree(nodes)
                )
            )
        )

    def accepted_spans(self, text: Column) -> Column:
        """Return the candidate spans that meet their kind's threshold, which is 0.5 for uncalibrated kinds."""
        thresholds = F.create_map(
            *[
                F.lit(item)
                for kind in PII_KINDS
                for item in (kind, self.thresholds.get(kind, 0.5))
            ]
        )
        accepted = F.filter(
            find_candidate_spans(text),
            lambda span: self.score(span["features"]) >= thresholds[span["kind"]],
        )
        return F.transform(accepted, lambda span: make_span(span["kind"], span))


def with_pii_spans(
    docs: DataFrame, detector: PiiDetector, text_col: str = "text"
) -> DataFrame:
    """Add `base_spans` (strict-format matches) and `spans` (those plus accepted candidates not nested in another span).

    Both are arrays of `kind`, `start` and `end` structs, sorted by `PII_KINDS` order and then by start. Null text is
    treated as empty and has no spans. Each row is scanned independently and in full, regardless of length. Duplicate
    spans are resolved in favour of the strict match.
    """

    def add_accepted_spans(strict: Column) -> Column:
        combined = F.concat(
            strict,
            drop_nested_spans(
                F.concat(strict, detector.accepted_spans(text_or_empty(text_col)))
            ),
        )
        sorted_spans = sort_spans(
            combined,
            lambda span: [kind_rank(span, PII_KINDS), span["start"], span["end"]],
        )
        deduplicated = let(
            sorted_spans,
            lambda spans: F.filter(
                spans, lambda span, i: ~span.eqNullSafe(F.get(spans, i - 1))
            ),
        )
        return F.struct(strict.alias("base_spans"), deduplicated.alias("spans"))

    spans_df = docs.withColumn(
        "base_spans",
        let(find_strict_spans(text_or_empty(text_col)), add_accepted_spans),
    )
    return spans_df.withColumns(
        {name: F.col("base_spans")[name] for name in ("base_spans", "spans")}
    )


def redact_pii(
    docs: DataFrame, detector: PiiDetector, text_col: str = "text"
) -> DataFrame:
    """Replace each span from `with_pii_spans` with its kind, such as `[PHONE]`. Other text and nulls are preserved."""
    spans = F.concat(
        find_strict_spans(text_or_empty(text_col)),
        detector.accepted_spans(text_or_empty(text_col)),
    )
    return docs.withColumn(text_col, redact(F.col(text_col), spans))


@cache
def standard_detector(spark: SparkSession) -> PiiDetector:
    """Train a detector on synthetic examples, cached per session. Training on annotated corpus text works better."""
    return fit(materialize(generate_labelled_texts(spark)))


def fit(
    annotated_df: DataFrame, training: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> PiiDetector:
    """Train on rows of `text` and all its PII `spans`, holding out a quarter to calibrate the thresholds."""
    candidates_df = annotated_df.select(
        F.xxhash64("text").alias("key"),
        "spans",
        F.inline_outer(find_candidate_spans(text_or_empty("text"))),
    )
    candidate_span = F.struct("kind", "start", "end")
    label = F.coalesce(
        F.exists("spans", lambda span: make_span(span["kind"], span) == candidate_span),
        F.lit(False),
    )
    labelled_df = candidates_df.dropna(subset="kind").select(
        "key", "kind", "features", label.cast("int").alias("label")
    )
    sample_df = materialize(
        labelled_df.orderBy(*labelled_df.columns).limit(training.max_candidates)
    )

    is_held_out = F.col("key") % 4 == 0
    train_df = sample_df.filter(~is_held_out).withColumn(
        "features", array_to_vector("features")
    )
    if train_df.isEmpty():
        raise ValueError("The annotated texts hold no candidates to learn from")
    classifier = GBTClassifier(
        maxIter=training.trees,
        maxDepth=training.depth,
        stepSize=training.rate,
        seed=training.seed,
    )
    trees = _export_trees_json(
        annotated_df.sparkSession, classifier.setMinInstancesPerNode(5).fit(train_df)
    )

    score = PiiDetector(trees, training.depth, {}).score(F.col("features"))
    return PiiDetector(
        trees,
        training.depth,
        _calibrate_thresholds(
            sample_df.filter(is_held_out).withColumn("score", score), training
        ),
    )


def _export_trees_json(spark: SparkSession, model: GBTClassificationModel) -> str:
    """Serialise the model's trees to JSON.

    The model is saved first because Python cannot otherwise access its nodes. Predictions are doubled because MLlib's
    margin is half the log-odds.
    """
    folder = create_scratch_folder(spark, "trees")
    model.save(str(folder))
    weights = model.treeWeights
    trees = [[] for _ in weights]
    for tree_id, node in sorted(
        spark.read.parquet(f"{folder}/data").select("treeID", "nodeData").collect()
    ):
        if node.leftChild < 0:
            split = {"feature": 0, "cut": 0.0, "left": node.id, "right": node.id}
        else:
            (threshold,) = node.split.leftCategoriesOrThreshold
            split = {
                "feature": node.split.featureIndex,
                "cut": threshold,
                "left": node.leftChild,
                "right": node.rightChild,
            }
        trees[tree_id].append(
            {**split, "log_odds": 2 * weights[tree_id] * node.prediction}
        )
    folder.remove()
    return json.dumps(trees)


def _calibrate_thresholds(
    scored_df: DataFrame, training: TrainingConfig
) -> dict[str, float]:
    """Return the threshold that minimises misclassification cost for each kind, midway between adjacent scores."""
    gain = F.sum(F.when(F.col("label") == 1, training.miss_cost).otherwise(-1.0))
    score_window = Window.partitionBy("kind").orderBy(F.desc("score"))
    thresholds_df = (
        scored_df.groupBy("kind", "score")
        .agg(gain.alias("gain"))
        .select(
            "kind",
            F.sum("gain").over(score_window).alias("gain"),
            (
                (F.col("score") + F.lead("score", default=0.0).over(score_window)) / 2
            ).alias("threshold"),
        )
    )
    best = F.max(F.struct("gain", "threshold"))
    return dict(
        thresholds_df.groupBy("kind")
        .agg(F.when(best["gain"] > 0, best["threshold"]).otherwise(1.0))
        .collect()
    )
