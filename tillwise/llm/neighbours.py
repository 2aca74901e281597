"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Each vector is assigned to a cell, and the cells are range-partitioned into equal-sized shards, so a skewed cell spans
many shards. Each query computes its probed cells once, is routed to the shards that hold them, and is scored exactly
against their entries. The probe depth is calibrated: ground-truth neighbours for a sample of queries are found by
brute force, and the depth is set to reach the target recall. Clustered data therefore needs fewer probes than
unstructured data for the same recall.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.joins import broadcast_if_small
from tillwise.llm.multi_index import InvertedLists, MultiIndex
from tillwise.llm.sampling import hash_sample
from tillwise.sources.scratch import materialize

logger = logging.getLogger(__name__)

_CANDIDATE_SCHEMA = "query_id long, vec_id long, cell int, score double"
_QUERY_BATCH_SIZE = 200


@dataclass(frozen=True)
class SearchConfig:
    """Settings for approximate nearest neighbour search.

    Codebooks of `side` centroids are fitted on `fit_rows` vectors, and the probe depth is calibrated on
    `calibration_queries` queries. Each task holds about `shard_rows` entries and `block_queries` queries; these two
    settings do not affect the result.
    """

    neighbours: int = 20
    recall: float = 0.97
    side: int = 64
    fit_rows: int = 10_000
    calibration_queries: int = 200
    shard_rows: int = 8192
    block_queries: int = 8192


DEFAULT_SEARCH_CONFIG = SearchConfig()


def find_nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    config: SearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Return the nearest neighbours of each row whose `vec_id` satisfies `is_query`, excluding the row itself.

    The output columns are `query_id`, `rank`, `vec_id` and `score`. The score is the double-precision inner product,
    with ties broken by the smaller id. A query gets fewer than `config.neighbours` rows only if no more exist.

    Rows are dropped if their id is null or their `embedding` is null, all zeros or contains a null or non-finite value.
    Duplicate ids keep the lexicographically smallest vector. Shorter vectors are zero-padded. Empty input returns no
    rows, and other columns are ignored.
    """
    valid_df = materialize(_clean_embeddings(embeddings))
    n_queries, n_dims = valid_df.agg(
        F.count_if(is_query), F.greatest(F.max(F.size("vector")), F.lit(2))
    ).first()
    if not n_queries:
        return embeddings.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )
    vectors = valid_df.withColumn(
        "vector",
        F.concat("vector", F.array_repeat(F.lit(0.0), n_dims - F.size("vector"))),
    )
    training_sample = hash_sample(vectors, "vec_id", config.fit_rows).toArrow()
    index = MultiIndex(np.stack(training_sample["vector"].to_numpy()), config.side)

    assign_cell = F.pandas_udf(
        lambda batch: pd.Series(index.cells_of(np.stack(batch))), "int"
    )
    entries = materialize(vectors.withColumn("cell", assign_cell("vector")))
    queries = vectors.where(is_query)
    depth = _calibrate_probe_depth(
        entries,
        hash_sample(queries, "vec_id", config.calibration_queries),
        index,
        config,
    )
    candidates = _search_shards(entries, queries, index, depth, config)
    return _select_top_k(candidates, config.neighbours).select(
        "query_id", "rank", "vec_id", "score"
    )


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    valid_df = vectors.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return candidates.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )


def _score_candidates(
    entries: pd.DataFrame, queries: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Return each query's top `k` entries from the cells set in its `visited` bitmap."""
    if entries.empty or queries.empty:
        return pd.DataFrame()
    # Among duplicate vectors only the smallest ids can reach the top k. Keep one extra, as one may be the query itself.
    sorted_entries = entries.sort_values("vec_id")
    candidates = sorted_entries.groupby(
        ["cell", sorted_entries["vector"].map(np.ndarray.tobytes)], sort=False
    ).head(k + 1)
    lists = InvertedLists(
        candidates["vec_id"].to_numpy(),
        candidates["cell"].to_numpy(),
        np.stack(candidates["vector"]),
    )
    results = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries.iloc[start : start + _QUERY_BATCH_SIZE]
        bitmaps = np.frombuffer(b"".join(batch["visited"]), np.uint8).reshape(
            len(batch), -1
        )
        ids = batch["vec_id"].to_numpy()
        visited = np.unpackbits(bitmaps, axis=1).view(bool)
        for query_id, (top_k, scores) in zip(
            ids, lists.rerank(ids, np.stack(batch["vector"]), visited, k)
        ):
            results.append(
                (
                    np.full(len(top_k), query_id),
                    lists.ids[top_k],
                    lists.cells[top_k],
                    scores,
                )
            )
    return pd.DataFrame(
        dict(
            zip(
                ("query_id", "vec_id", "cell", "score"),
                map(np.concatenate, zip(*results)),
            )
        )
    )


def _calibrate_probe_depth(
    entries: DataFrame, query_sample: DataFrame, index: MultiIndex, config: SearchConfig
) -> int:
    """Return the number of cells the sampled queries must probe to reach the target recall over all entries."""
    queries = (
        query_sample.toArrow()
        .to_pandas()
        .assign(visited=b"\xff" * math.ceil(index.side**2 / 8))
    )

    def search_brute_force(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            _score_candidates(batch, queries, config.neighbours) for batch in batches
        )

    ground_truth = _select_top_k(
        entries.mapInPandas(search_brute_force, _CANDIDATE_SCHEMA), config.neighbours
    )
    cells_by_query = dict(
        ground_truth.groupBy("query_id").agg(F.collect_list("cell")).collect()
    )
    depths = [1]
    for query_id, query in zip(queries["vec_id"], queries["vector"]):
        depths += (
            1
            + np.argsort(list(index.traverse(query)))[cells_by_query.get(query_id, [])]
        ).tolist()
    depth = int(np.quantile(depths, config.recall, method="higher"))
    logger.info(
        "Visiting %d of %d cells gives recall %.3f",
        depth,
        index.side**2,
        np.less_equal(depths, depth).mean(),
    )
    return depth


def _search_shards(
    entries: DataFrame,
    queries: DataFrame,
    index: MultiIndex,
    depth: int,
    config: SearchConfig,
) -> DataFrame:
    """Return each query's top candidates from every shard that overlaps its probed cells."""
    sizes = np.zeros(index.side**2, np.int64)
    for cell, size in entries.groupBy("cell").count().collect():
        sizes[cell] = size
    offsets = np.cumsum(sizes) - sizes
    n_shards = math.ceil(sizes.sum() / config.shard_rows)
    shard_rows = math.ceil(sizes.sum() / n_shards)

    def assign_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            position = offsets[batch["cell"]] + batch.pop("hash") % sizes[batch["cell"]]
            yield batch.assign(shard=position // shard_rows)

    def probe_cells(query: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Return a bitmap of the probed cells and the ids of the shards they overlap."""
        cells = index.traverse(query)
        visited = np.zeros(len(sizes), bool)
        visited[np.fromiter(islice(cells, depth), np.intp)] = True
        n_entries = sizes[visited].sum()
        while (
            n_entries <= config.neighbours and (cell := next(cells, None)) is not None
        ):
            visited[cell] = True
            n_entries += sizes[cell]
        non_empty = visited & (sizes > 0)
        range_starts = np.bincount(
            offsets[non_empty] // shard_rows, minlength=n_shards + 1
        )
        range_ends = np.bincount(
            (offsets + sizes - 1)[non_empty] // shard_rows + 1, minlength=n_shards + 1
        )
        return np.packbits(visited).tobytes(), np.flatnonzero(
            np.cumsum(range_starts - range_ends)
        )

    def route_queries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            visited, shards = zip(*map(probe_cells, batch["vector"]))
            yield batch.assign(visited=visited, shards=shards)

    hashed_entries = entries.withColumn("hash", F.xxhash64("vec_id"))
    sharded_entries = hashed_entries.mapInPandas(
        assign_shards, "vec_id long, vector array<double>, cell int, shard long"
    )
    routed_queries = queries.mapInPandas(
        route_queries,
        "vec_id long, vector array<double>, visited binary, shards array<long>",
    )
    return _score_in_blocks(sharded_entries, materialize(routed_queries), config)


def _score_in_blocks(
    sharded_entries: DataFrame, routed_queries: DataFrame, config: SearchConfig
) -> DataFrame:
    """Score each shard's queries in hashed blocks. Shards are replicated per block, and skipped if never queried."""
    shard_queries = routed_queries.select(
        "vec_id", "vector", "visited", F.explode("shards").alias("shard")
    )
    n_blocks = F.ceil(F.count("*") / config.block_queries).alias("n_blocks")
    block_counts = broadcast_if_small(shard_queries.groupBy("shard").agg(n_blocks))
    replica_block_id = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias(
        "block"
    )
    query_block_id = F.pmod(F.xxhash64("vec_id", "shard"), "n_blocks").alias("block")
    shard_replicas = sharded_entries.join(block_counts, "shard").select(
        *sharded_entries.columns, replica_block_id
    )
    query_blocks = shard_queries.join(block_counts, "shard").select(
        *shard_queries.columns, query_block_id
    )
    cogrouped = shard_replicas.groupBy("shard", "block").cogroup(
        query_blocks.groupBy("shard", "block")
    )
    return cogrouped.applyInPandas(
        lambda shard, queries: _score_candidates(shard, queries, config.neighbours),
        _CANDIDATE_SCHEMA,
    )
