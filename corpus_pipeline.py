"""Preprocess raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last preserve
the `documents` schema. Cheap filters run first to reduce the input to later stages, and PII is redacted after
deduplication so that similarity is computed on the original text. Null texts are treated as empty and dropped by the
first stage, duplicate rows are removed by the third, and empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import (
    near_duplicates,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    queries,
)
from tillwise.llm.tokens import resolve_vocabulary_path
from tillwise.session import get_session
from tillwise.sources.scratch import materialize_step


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, highly repetitive, or outliers for their language and source."""
    return quality_rules.filter_by_quality(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents the classifier rejects. It trains on the unfiltered table, which still has negative examples."""
    return quality_classifier.filter_by_quality_score(
        docs, queries.train_quality_network(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per connected component, linking documents with five-word shingle similarity >= 0.8."""
    return near_duplicates.keep_one_per_group(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`."""
    redacted_df = personal_data.redact_pii(docs, personal_data.standard_detector(spark))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the segments with their token ids and CRC32 checksums."""
    segments_df = packing.pack_documents(
        docs, resolve_vocabulary_path(queries.PACKING_TOKENIZER)
    )
    return segments_df.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result to shared storage."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate, redact and pack a corpus."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the training sequences"
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    args = parser.parse_args()
    packing.assemble_sequences(run(get_session(args.master), args.input)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
