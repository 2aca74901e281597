"""Document quality classifier: a byte-level network trained on a bounded sample and applied to each full text."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import apply_text_udf, with_text_udf_columns
from tillwise.llm.byte_network import CHUNK_BYTES, ByteNetwork, chunks_of
from tillwise.llm.learning import Weights, minimise
from tillwise.llm.sampling import hash_sample
from tillwise.sources.scratch import materialize

KEEP_THRESHOLD = 0.3


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Training uses up to `max_documents` labelled documents and up to `max_chunks` evenly spaced chunks from each.
    """

    max_documents: int = 6000
    max_chunks: int = 16
    steps: int = 500
    batch_documents: int = 32
    rate: float = 0.02
    l2: float = 0.001
    filters: int = 32
    width: int = 5
    hidden: int = 16
    seed: int = 4


DEFAULT_TRAINING_CONFIG = TrainingConfig()


def fit(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    training: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> ByteNetwork:
    """Train a network to predict the binary `label_col` from `text`, joining labels to documents on `doc_id`.

    Null labels and labels without a matching document are ignored, and multiple labels for a document are averaged.
    Unless both classes are present, training is skipped and every text gets the smoothed positive rate (0.5 with no
    examples). The result is deterministic regardless of input partitioning.
    """
    doc_chunks, targets = _sample_training_data(
        docs_df,
        labels_df.select("doc_id", F.col(label_col).cast("double").alias("target")),
        training,
    )
    rng = np.random.default_rng(training.seed)
    prior = (targets.sum() + 1) / (len(targets) + 2)
    network = ByteNetwork(rng, prior, training.filters, training.width, training.hidden)
    positive_indices = np.flatnonzero(targets == targets.max(initial=0))

    def sample_augmented_chunks(doc_idx: int) -> np.ndarray:
        """Sample random chunks to limit overfitting. May append a high-quality chunk, which preserves the label."""
        sampled_chunks = rng.permutation(doc_chunks[doc_idx])[: 2 + rng.geometric(0.25)]
        return np.vstack(
            [
                sampled_chunks,
                rng.permutation(doc_chunks[rng.choice(positive_indices)])[
                    : rng.integers(2)
                ],
            ]
        )

    def compute_batch_gradients() -> Weights:
        batch_indices = rng.integers(len(doc_chunks), size=training.batch_documents)
        return network.gradients(
            [sample_augmented_chunks(doc_idx) for doc_idx in batch_indices],
            targets[batch_indices],
        )

    if len(set(targets)) > 1:
        network.centre(np.array([chunks[0] for chunks in doc_chunks]))
        minimise(
            network.weights,
            compute_batch_gradients,
            training.steps,
            training.rate,
            training.l2,
        )
    return network


def _sample_training_data(
    docs_df: DataFrame, labels_df: DataFrame, training: TrainingConfig
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect chunks and targets for the labelled documents with the lowest id hashes.

    Only text from the sampled documents is shuffled or collected.
    """
    targets_df = (
        labels_df.dropna().groupBy("doc_id").agg(F.avg("target").alias("target"))
    )
    matched_df = targets_df.join(docs_df.select("doc_id").distinct(), "doc_id")
    sample_df = hash_sample(materialize(matched_df), "doc_id", training.max_documents)

    def select_evenly_spaced_chunks(texts: list[str]) -> tuple[list]:
        selected_chunks = []
        for chunks in map(chunks_of, texts):
            positions = np.linspace(
                0, len(chunks) - 1, min(len(chunks), training.max_chunks)
            )
            selected_chunks.append(chunks[positions.round().astype(int)].tobytes())
        return (selected_chunks,)

    texts_df = docs_df.select("doc_id", "text").join(F.broadcast(sample_df), "doc_id")
    chunks_df = with_text_udf_columns(
        texts_df, "text", select_evenly_spaced_chunks, "chunks binary"
    )
    rows = sorted(
        chunks_df.groupBy("doc_id", "target")
        .agg(F.min("chunks").alias("chunks"))
        .collect()
    )
    chunks = [
        np.frombuffer(row.chunks, np.uint8).reshape(-1, CHUNK_BYTES) for row in rows
    ]
    return chunks, np.array([row.target for row in rows])


def with_quality_scores(
    docs_df: DataFrame, network: ByteNetwork, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Add `score`, the probability of label 1 given only `text`, and `predicted`: 1 if `score >= threshold`, else 0.

    Null text is scored as an empty string. Long texts are not truncated, and identical texts get identical scores.
    """
    scored_df = docs_df.withColumn("score", _score(network))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality_score(
    docs_df: DataFrame, network: ByteNetwork, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return the rows that `with_quality_scores` classifies as high quality, with the schema unchanged."""
    return docs_df.filter(_score(network) >= threshold)


def _score(network: ByteNetwork) -> Column:
    def score_batch(texts: list[str]) -> tuple[np.ndarray]:
        return (network.probabilities([chunks_of(text) for text in texts]),)

    return apply_text_udf("text", score_batch, "score double")["score"]
