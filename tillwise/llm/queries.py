"""Predefined queries. Each takes `(spark, data_dir)` and runs one operator on a full table with production settings."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import (
    chat,
    main_text,
    near_duplicates,
    neighbours,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    secret_scan,
    sentence_pieces,
)
from tillwise.llm.byte_network import ByteNetwork
from tillwise.llm.minhash import SimilarityConfig
from tillwise.llm.personal_formats import STRICT_FORMATS
from tillwise.llm.spans import count_spans, format_spans
from tillwise.llm.tokens import TOKEN_ID_DTYPE, resolve_vocabulary_path

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet in `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests for comparing runs or tokenizers."""
    encoded_df = sentence_pieces.with_sentencepiece_tokens(
        read(spark, data_dir, "documents"), resolve_vocabulary_path(SENTENCEPIECE_MODEL)
    )
    return encoded_df.select(
        "doc_id",
        (F.length("token_ids") / TOKEN_ID_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "matches_library",
    )


def adaptive_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess every document against the quality limits for its language and source."""
    return quality_rules.assess_quality(read(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings for each vector whose id is divisible by 20."""
    return neighbours.find_nearest_neighbours(
        read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0
    )


def train_quality_network(spark: SparkSession, data_dir: str) -> ByteNetwork:
    """Train the quality classifier on the labelled documents in `data_dir`, excluding the holdout set."""
    train_labels_df = read(spark, data_dir, "labels").filter(~_is_held_out())
    return quality_classifier.fit(read(spark, data_dir, "documents"), train_labels_df)


def _is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set reserved for evaluating the classifier."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with the byte-level quality network and flag those held out from training."""
    scored_df = quality_classifier.with_quality_scores(
        read(spark, data_dir, "documents"), train_quality_network(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that are connected by a Jaccard similarity of at least 0.85."""
    return near_duplicates.find_duplicate_groups(
        read(spark, data_dir, "documents"), SimilarityConfig(threshold=0.85)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, with counts and a digest of the strict-format matches."""
    detector = personal_data.standard_detector(spark)
    return _build_span_report(
        personal_data.with_pii_spans(read(spark, data_dir, "documents"), detector),
        STRICT_FORMATS,
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document, with counts and a digest of the base rule matches."""
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    spans_df = secret_scan.with_secret_spans(read(spark, data_dir, "documents"))
    return _build_span_report(
        spans_df.withColumn(
            "base_spans", F.filter("spans", lambda span: span["kind"].isin(kinds))
        ),
        kinds,
    )


def _build_span_report(spans_df: DataFrame, kinds: Iterable[str]) -> DataFrame:
    return spans_df.select(
        "doc_id",
        *[count_spans(F.col("base_spans"), kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(format_spans(F.col("base_spans")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, removing menus, adverts, comments and other boilerplate."""
    pages_df = read(spark, data_dir, "pages")
    extracted_df = main_text.with_main_text(pages_df, main_text.fit_to_corpus(pages_df))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation as ChatML, repairing roles and marking assistant spans."""
    return chat.format_chats(read(spark, data_dir, "conversations"))


def balanced_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each segment's position and token id checksum."""
    segments_df = packing.pack_documents(
        read(spark, data_dir, "documents"), resolve_vocabulary_path(PACKING_TOKENIZER)
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return segments_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
