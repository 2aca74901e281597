import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows
from tillwise.llm import joins
from tillwise.llm.components import find_connected_components
from tillwise.llm.minhash import SimilarityConfig
from tillwise.llm.near_duplicates import find_duplicate_groups, keep_one_per_group
from tillwise.sources.local import create_local_dataframe


def brute_force_groups(texts: list[str | None], threshold_pct: int) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
    labels = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        n_shared = len(left & right)
        if n_shared and 100 * n_shared >= threshold_pct * (
            len(left) + len(right) - n_shared
        ):
            low, high = sorted((labels[left_id], labels[right_id]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def make_near_duplicate_corpus() -> list[str | None]:
    """Build exact duplicates, near duplicates around the threshold, a transitive chain, and texts sharing a passage."""
    rng = random.Random(5)
    base = generate_text(1, 200)
    passage = generate_text(2, 100)
    chain_words = generate_text(3, 500).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "SAME\n text",
        "NAÏVE",
        "naïve",
        *[base] * 30,
        generate_text(4, 100_000),
        generate_text(4, 100_000) + " end",
    ]
    texts += [apply_random_edits(base, rng.randint(1, 5), rng) for _ in range(70)]
    texts += [apply_random_edits(generate_text(5, 200), 2, rng) for _ in range(40)]
    texts += [" ".join(chain_words[start : start + 150]) for start in range(0, 350, 9)]
    texts += [
        f"{passage} {generate_text(seed, rng.randint(5, 60))}"
        for seed in range(100, 160)
    ]
    texts += [" ".join(map(str, range(n_words))) for n_words in (104, 89, 76)]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("block_shingles", "max_broadcast"), [(250_000, 10**6), (3000, -1)]
)
def test_duplicate_groups_match_brute_force(
    spark, monkeypatch, configure, block_shingles, max_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast)
    configure("spark.sql.autoBroadcastJoinThreshold", str(max_broadcast))
    texts = make_near_duplicate_corpus()
    docs = with_conflicting_columns(
        make_documents_df(spark, texts), "node", "buckets", "kept"
    )
    assert collect_rows(
        find_duplicate_groups(docs, SimilarityConfig(0.85), block_shingles)
    ) == brute_force_groups(texts, 85)


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    text_a = generate_text(1, 100)
    text_b = generate_text(2, 100)
    rows = [
        (5, text_a),
        (5, text_a),
        (7, text_a + " more"),
        (8, text_b),
        (8, "short"),
        (None, text_a),
        (9, None),
        (10, None),
    ]
    ids, texts = zip(*rows)
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, ids), "kept", "row", "count"
    )
    deduplicated_df = keep_one_per_group(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_rows(deduplicated_df, "doc_id", "text") == [
        (5, text_a),
        (8, text_b),
        (9, None),
        (10, None),
        (None, text_a),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_minhash_signatures_estimate_jaccard_similarity():
    config = SimilarityConfig()
    shingles = np.random.default_rng(0).integers(0, 2**64, (50, 1000), np.uint64)
    estimates = [
        (config.signature(row[:800]) == config.signature(row[200:])).mean()
        for row in shingles
    ]
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.015)
    assert np.std(estimates) < 1.3 * (0.6 * 0.4 / config.coordinates) ** 0.5


def test_finds_connected_components_of_long_paths(spark):
    shuffled = random.Random(1).sample(range(100, 140), 40)
    edges = [
        (max(pair), min(pair))
        for path in (range(40), shuffled)
        for pair in pairwise(path)
    ]
    components_df = find_connected_components(
        create_local_dataframe(spark, edges, "node long, root long")
    )
    assert collect_rows(components_df) == [
        (root + offset, root) for root in (0, 100) for offset in range(1, 40)
    ]
