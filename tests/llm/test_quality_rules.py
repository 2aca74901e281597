import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import collect_rows
from tillwise.llm.quality_rules import (
    BASE_COUNTS,
    QualityRules,
    assess_quality,
    filter_by_quality,
    text_counts,
)
from tillwise.sources.local import create_local_dataframe


def counted_by_hand(text: str | None) -> list[int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_counts_match_reference_implementation(spark):
    rng = random.Random(2)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "#", "\n", "\r", "é😀\t"], k=size))
        for size in range(120)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, "x " * 50_000, generate_text(1, 50_000)]
    rows = collect_sorted(
        assess_quality(
            with_conflicting_columns(
                make_documents_df(spark, texts), "group", "n_words", "kept"
            )
        )
    )
    assert [[row[name] for name in BASE_COUNTS] for row in rows] == list(
        map(counted_by_hand, texts)
    )
    assert not uses_python_udf(
        make_documents_df(spark, texts)
        .repartition(2)
        .select(text_counts(F.col("text")))
    )


def test_base_rules_fail_just_outside_thresholds(spark):
    def make_unique_words(count: int, prefix: str) -> str:
        return " ".join(f"{prefix}{index:03}" for index in range(count))

    repeated_text = f"{make_unique_words(25, 'r')} {make_unique_words(25, 'r')}"
    texts = [
        make_unique_words(49, "w"),
        make_unique_words(50, "w"),
        f"{repeated_text} {make_unique_words(50, 'w')}",
        f"{repeated_text} {make_unique_words(49, 'w')}",
    ]
    assert [
        row["base_failed"]
        for row in collect_sorted(assess_quality(make_documents_df(spark, texts)))
    ] == [True, False, False, True]


def test_quality_is_assessed_relative_to_peer_group(spark, as_if_large):
    def make_tabular_text(seed: int) -> str:
        return generate_text(seed, 80).replace(" ", "| ")

    rows = [(seed, generate_text(seed, 80), "en", "news", 0) for seed in range(60)]
    rows += [
        (seed, make_tabular_text(seed), None, "tables", 0) for seed in range(60, 75)
    ]
    group_by_doc_id = {
        100: ("en", "news"),
        101: (None, "tables"),
        102: ("en", None),
        103: ("xx", "rare"),
    }
    rows += [
        (doc_id, make_tabular_text(7), *group, 0)
        for doc_id, group in group_by_doc_id.items()
    ]
    decisions = collect_sorted(
        assess_quality(
            create_local_dataframe(spark, rows, DOCUMENT_SCHEMA),
            QualityRules(min_peers=10),
        )
    )
    assert all(row["kept"] for row in decisions[:75])
    assert [
        (row["kept"], row["peers"], "symbols" in row["broken_rules"])
        for row in decisions[75:]
    ] == [
        (False, "source", True),
        (True, "source", False),
        (False, "language", True),
        (False, "corpus", True),
    ]


def test_filter_distinguishes_rows_with_null_or_duplicate_ids(spark):
    clean_text = generate_text(1, 80)
    uppercase_text = generate_text(2, 80).upper()
    texts = [
        *[generate_text(seed, 80) for seed in range(3, 13)],
        clean_text,
        clean_text,
        uppercase_text,
        clean_text,
        uppercase_text,
        None,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, [*range(10), 50, 50, 50, None, None, 51]),
        "row_key",
        "kept",
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_rows(filtered_df, "doc_id", "text") == [
        *enumerate(texts[:10]),
        (50, clean_text),
        (50, clean_text),
        (None, clean_text),
    ]


def test_handles_empty_input_and_blank_texts(spark):
    assert assess_quality(make_documents_df(spark, [])).collect() == []
    assert (
        collect_rows(
            assess_quality(make_documents_df(spark, [None, " "])), "base_failed", "kept"
        )
        == [(True, False)] * 2
    )
