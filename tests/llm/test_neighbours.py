import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import with_conflicting_columns
from tests.support import collect_rows
from tillwise.llm.multi_index import InvertedLists, MultiIndex
from tillwise.llm.neighbours import SearchConfig, find_nearest_neighbours
from tillwise.sources.local import create_local_dataframe


def make_embeddings_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "vec_id long, embedding array<float>"
    ).coalesce(2)


def test_traverse_visits_each_cell_once_in_distance_order():
    rng = np.random.default_rng(0)
    codebooks = rng.normal(size=(6, 4)), rng.normal(size=(6, 3))
    index = MultiIndex(np.hstack(codebooks), side=6)
    query = rng.normal(size=7)
    centroids = np.array(
        [np.append(first, second) for first in codebooks[0] for second in codebooks[1]]
    )
    assert (
        list(index.traverse(query))
        == index.cells_of(centroids)[np.argsort(-centroids @ query)].tolist()
    )


def test_reranking_is_exact_within_probed_cells():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 9))[rng.integers(40, size=300)]
    ids = rng.permutation(300)
    cells = rng.integers(12, size=300)
    probe_mask = rng.random((50, 12)) < 0.2
    inverted_lists = InvertedLists(ids, cells, vectors)
    for query, (top_indices, scores) in enumerate(
        inverted_lists.rerank(ids[:50], vectors[:50], probe_mask, 30)
    ):
        candidates = [
            i for i in range(300) if probe_mask[query, cells[i]] and i != query
        ]
        expected = sorted(
            (-math.fsum(vectors[i] * vectors[query]), ids[i]) for i in candidates
        )[:30]
        assert inverted_lists.ids[top_indices].tolist() == [
            vec_id for _, vec_id in expected
        ]
        assert scores.tolist() == pytest.approx([-distance for distance, _ in expected])


def test_results_are_independent_of_shard_and_block_size(spark):
    vectors = np.random.default_rng(2).integers(-2, 3, (300, 6)).astype(np.float32)
    vectors[::3] = vectors[0]
    df = make_embeddings_df(spark, enumerate(vectors))
    is_query = F.col("vec_id") % 5 == 0
    base_config = SearchConfig(side=4)
    sharded_config = SearchConfig(side=4, shard_rows=40, block_queries=16)
    assert collect_rows(
        find_nearest_neighbours(df, is_query, sharded_config)
    ) == collect_rows(find_nearest_neighbours(df, is_query, base_config))


@pytest.mark.parametrize(
    "shape", ["featureless", "clusters of unequal length, a third of them copies"]
)
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    if shape != "featureless":
        vectors += 3 * rng.normal(size=(30, 16))[rng.integers(30, size=3000)]
        vectors *= rng.lognormal(0, 0.5, (3000, 1))
        vectors[::3] = vectors[0]
    config = SearchConfig(side=16, shard_rows=400, block_queries=128)
    neighbours_pdf = find_nearest_neighbours(
        make_embeddings_df(spark, enumerate(vectors)), F.col("vec_id") % 10 == 0, config
    ).toPandas()

    scores = np.einsum("qd,vd->qv", vectors[::10].astype(float), vectors.astype(float))
    scores[np.arange(300), np.arange(0, 3000, 10)] = -np.inf
    hits = 0
    for query_id, rows in neighbours_pdf.sort_values("rank").groupby("query_id"):
        exact_scores = scores[query_id // 10]
        assert list(rows["rank"]) == list(range(1, 21))
        assert list(rows.vec_id) == sorted(
            rows.vec_id, key=lambda vec_id: (-exact_scores[vec_id], vec_id)
        )
        np.testing.assert_allclose(rows.score, exact_scores[rows.vec_id], rtol=1e-12)
        hits += len({*rows.vec_id} & {*np.argsort(-exact_scores, kind="stable")[:20]})
    assert hits / (300 * 20) >= 0.94


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_rows = [
        (10, None),
        (20, [0, 0]),
        (30, [1, None]),
        (40, [1, math.nan]),
        (50, [math.inf, 1]),
        (60, []),
    ]
    rows = [
        (0, [1, 2]),
        (2, [3, 0]),
        (1, [1, 1]),
        (1, [1, 1]),
        (3, [-1]),
        (3, [9, 9]),
        (None, [5, 5]),
        *invalid_rows,
    ]
    df = with_conflicting_columns(
        make_embeddings_df(spark, rows), "cell", "vector", "score"
    )
    neighbours_df = find_nearest_neighbours(df, F.col("vec_id") % 10 == 0)
    assert collect_rows(neighbours_df) == [
        (0, 1, 1, 3.0),
        (0, 2, 2, 3.0),
        (0, 3, 3, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])], [(0, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    neighbours_df = find_nearest_neighbours(
        make_embeddings_df(spark, rows), F.col("vec_id") == 0
    )
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert neighbours_df.collect() == []
