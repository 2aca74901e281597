"""Helpers for building and inspecting small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_physical_plan
from tillwise.sources.local import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\x0b \r",
    "a",
    "naïve 😀 常客 x",
    "﻿nul\0byte",
    "same text",
    "same text",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = (
        "an er in on re th es ou ti st le ch ment ung ado ra is or ly co".split()
    )
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return " ".join(word + rng.choice([""] * 10 + [".", ","]) for word in words)


def make_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    texts = list(texts)
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in zip(ids or range(len(texts)), texts)
    ]
    return create_local_dataframe(spark, rows, DOCUMENT_SCHEMA).coalesce(2)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns that collide with an operator's internal column names, plus one whose name needs quoting."""
    return df.withColumns(
        {name: F.lit("extra") for name in (*column_names, "odd.name")}
    )


def collect_sorted(df: DataFrame, sort_key: str = "doc_id") -> list[dict]:
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row[sort_key] is None, row[sort_key])
    )


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        operator in get_physical_plan(df)
        for operator in ("Python", "Pandas", "InArrow")
    )
