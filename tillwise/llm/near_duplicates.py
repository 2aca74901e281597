"""Near-duplicate document detection using circulant MinHash, LSH banding and exact Jaccard verification.

Every pair of documents sharing a bucket is either verified or already connected. Buckets are not capped, and candidate
pairs are never materialized as rows: shingle sets are shuffled to tasks in bounded-size tiles, and each task returns
only the edges that merge components.

1. Deduplicate documents with identical shingle sets, so exact duplicates add no further cost.
2. Assign each document in a shared bucket to an anchor, the most central document across its buckets. Compare each
   anchor with small blocks of its assigned documents. This resolves typical groups and connects very large groups of
   near-duplicates in linear time.
3. In buckets that still span multiple blocks and components, prune documents that share too few shingles with other
   components to match. This eliminates buckets caused by shared boilerplate.
4. Compare the remaining documents in those buckets, one pair of blocks at a time.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillwise.llm.batches import with_text_udf_columns
from tillwise.llm.components import find_connected_components
from tillwise.llm.joins import broadcast_if_small
from tillwise.llm.minhash import SimilarityConfig
from tillwise.operators.ordering import with_running_sums
from tillwise.sources.scratch import materialize

DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()
BLOCK_SHINGLES = 250_000
# Minimum weight of a document in a block, which also bounds the block's row count.
_MIN_WEIGHT = 200
# Anchor blocks are smaller by this factor, since having more of them does not multiply the work.
_ANCHOR_BLOCK_DIVISOR = 10


def find_duplicate_groups(
    docs_df: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `kept` for each input row.

    Null or blank texts have no shingles and never match. Rows with a null id never match either, and are kept with a
    null component. Rows sharing an id are treated as one document, which can match on any of its texts. The threshold
    is inclusive, and texts are never truncated. Empty input returns no rows, and other columns are ignored.
    `block_shingles` controls task size and does not affect the result.
    """
    texts_df = docs_df.select(F.col("doc_id").cast("long"), "text")
    sketches_df = materialize(_compute_sketches(texts_df, similarity))

    by_digest = sketches_df.filter(
        (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    ).groupBy("digest")
    exact_duplicates_df = by_digest.agg(
        F.min("doc_id").alias("original"), F.count("*").alias("n_rows")
    ).filter(F.col("n_rows") > 1)
    node = F.when(F.col("doc_id").isNotNull(), F.coalesce("original", "doc_id"))
    nodes_df = sketches_df.join(
        broadcast_if_small(exact_duplicates_df.drop("n_rows")), "digest", "left"
    ).withColumn("node", node)

    members_df = _find_shared_buckets(nodes_df.filter(F.col("node") == F.col("doc_id")))
    anchor_blocks_df = _assign_anchor_blocks(
        members_df, max(block_shingles // _ANCHOR_BLOCK_DIVISOR, 1)
    )
    shingles_df = materialize(
        _compute_shingle_sets(
            texts_df.toDF("node", "text").join(anchor_blocks_df, "node", "left_semi"),
            similarity,
        )
    )

    anchor_tiles_df = anchor_blocks_df.select(
        F.explode(F.array("node", "anchor")).alias("node"), F.col("block").alias("tile")
    )
    roots_df = find_connected_components(
        _find_verified_edges(
            anchor_tiles_df.withColumn("root", F.col("node")), shingles_df, similarity
        )
    )

    assigned_df = members_df.select("bucket", "node").join(
        _with_root(anchor_blocks_df, roots_df), "node"
    )
    unresolved_df = _filter_unresolved_buckets(assigned_df)
    if not unresolved_df.isEmpty():
        unresolved_df = _filter_unresolved_buckets(
            unresolved_df.join(
                _filter_linkable_nodes(unresolved_df, shingles_df, similarity),
                "node",
                "left_semi",
            )
        )
    if not unresolved_df.isEmpty():
        roots_df = find_connected_components(
            roots_df.unionByName(
                _find_verified_edges(
                    _route_block_pairs(unresolved_df, block_shingles),
                    shingles_df,
                    similarity,
                )
            )
        )

    is_kept = F.col("doc_id").eqNullSafe(F.col("root")).alias("kept")
    return _with_root(nodes_df, roots_df).select(
        "doc_id", "n_shingles", F.col("root").alias("component_id"), is_kept
    )


def keep_one_per_group(
    docs_df: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return the rows that `find_duplicate_groups` marks as kept, with all their columns.

    Rows sharing an id are deduplicated by keeping the one with the longest text.
    """
    id_counts_df = (
        find_duplicate_groups(docs_df, similarity)
        .filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids_df = broadcast_if_small(
        id_counts_df.filter(~F.col("kept") | (F.col("count") > 1)).select(
            "doc_id", "kept"
        )
    )
    repeated_id_docs_df = docs_df.join(
        broadcast_if_small(duplicate_ids_df.filter("kept")), "doc_id", "left_semi"
    )
    longest_row = F.max_by(F.struct("*"), F.struct(F.length("text"), "text")).alias(
        "row"
    )
    deduplicated_df = (
        repeated_id_docs_df.groupBy("doc_id").agg(longest_row).select("row.*")
    )
    return docs_df.join(
        duplicate_ids_df, docs_df.doc_id == duplicate_ids_df.doc_id, "left_anti"
    ).unionByName(deduplicated_df)


def _compute_sketches(texts_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: list[str]) -> tuple[list, ...]:
        shingle_sets = [similarity.shingles(text) for text in batch]
        return (
            list(map(len, shingle_sets)),
            list(map(xxh3_128_digest, shingle_sets)),
            list(map(similarity.buckets, shingle_sets)),
        )

    return with_text_udf_columns(
        texts_df,
        "text",
        sketch_batch,
        "n_shingles long, digest binary, buckets array<long>",
    ).drop("text")


def _compute_shingle_sets(
    texts_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute shingle sets for the few documents that need them, as the sets take more space than the texts."""

    def shingle_batch(batch: list[str]) -> tuple[list, ...]:
        shingle_sets = [similarity.shingles(text) for text in batch]
        return [shingles.view(np.int64) for shingles in shingle_sets], list(
            map(similarity.buckets, shingle_sets)
        )

    return with_text_udf_columns(
        texts_df, "text", shingle_batch, "shingles array<long>, buckets array<long>"
    ).drop("text")


def _find_shared_buckets(sketches_df: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple nodes. A node's `centrality` is the total size of its shared buckets."""
    members_df = sketches_df.select(
        "node", "n_shingles", F.explode("buckets").alias("bucket")
    )
    bucket_sizes_df = broadcast_if_small(
        members_df.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    centrality = F.sum("count").over(Window.partitionBy("node"))
    return materialize(
        members_df.join(bucket_sizes_df, "bucket")
        .withColumn("centrality", centrality)
        .drop("count")
    )


def _assign_anchor_blocks(members_df: DataFrame, block_shingles: int) -> DataFrame:
    """Return each node's `weight`, `anchor` and `block`, hash-partitioning each anchor's nodes into blocks."""
    pivots_df = broadcast_if_small(
        members_df.groupBy("bucket").agg(
            F.max(F.struct("centrality", "node")).alias("pivot")
        )
    )
    weight = F.greatest(F.max("n_shingles"), F.lit(_MIN_WEIGHT)).alias("weight")
    anchor = F.max("pivot")["node"].alias("anchor")
    node_anchors_df = materialize(
        members_df.join(pivots_df, "bucket").groupBy("node").agg(weight, anchor)
    )
    block_counts_df = broadcast_if_small(
        node_anchors_df.groupBy("anchor").agg(
            F.ceil(F.sum("weight") / block_shingles).alias("n_blocks")
        )
    )
    block = F.xxhash64("anchor", F.pmod(F.xxhash64("node"), "n_blocks"))
    return broadcast_if_small(
        node_anchors_df.join(block_counts_df, "anchor").select(
            "node", "weight", "anchor", block.alias("block")
        )
    )


def _with_root(nodes_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    return nodes_df.join(roots_df, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _find_verified_edges(
    node_tiles_df: DataFrame, shingles_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the nodes within each `tile` and return the verified edges between their component roots."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        labels = tile["root"].to_numpy()
        buckets = np.stack(tile["buckets"].to_numpy())
        merged = similarity.merged_labels(
            labels, list(tile["shingles"].to_numpy()), buckets
        )
        return pa.table(
            {"node": labels[merged != labels], "root": merged[merged != labels]}
        )

    by_tile = (
        node_tiles_df.select("node", "root", "tile")
        .distinct()
        .join(shingles_df, "node")
        .groupBy("tile")
    )
    return by_tile.applyInArrow(verify_tile, "node long, root long")


def _has_multiple_values(col_name: str) -> Column:
    return F.min(col_name) != F.max(col_name)


def _filter_unresolved_buckets(members_df: DataFrame) -> DataFrame:
    """Return the members of buckets that may contain a pair not yet connected or compared."""
    buckets_df = members_df.groupBy("bucket").agg(
        (_has_multiple_values("root") & _has_multiple_values("block")).alias("is_open")
    )
    return materialize(
        members_df.join(
            broadcast_if_small(buckets_df.filter("is_open")), "bucket", "left_semi"
        )
    )


def _filter_linkable_nodes(
    members_df: DataFrame, shingles_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the nodes that share enough shingles with other components to potentially reach the threshold."""
    node_shingles_df = (
        members_df.select("node", "root").distinct().join(shingles_df, "node")
    )
    postings_df = node_shingles_df.select(
        "node", "root", F.size("shingles").cast("long").alias("size"), "shingles"
    ).select("node", "root", "size", F.explode("shingles").alias("shingle"))
    shared_shingles_df = broadcast_if_small(
        postings_df.groupBy("shingle")
        .agg(_has_multiple_values("root").alias("crosses"))
        .filter("crosses")
    )
    shared_counts_df = (
        postings_df.join(shared_shingles_df, "shingle", "left_semi")
        .groupBy("node", "size")
        .count()
    )
    return broadcast_if_small(
        shared_counts_df.filter(
            similarity.is_reached(F.col("count"), F.col("size"))
        ).select("node")
    )


def _route_block_pairs(members_df: DataFrame, block_shingles: int) -> DataFrame:
    """Assign tiles that pair each node with every block containing a same-bucket node from another component.

    Nodes are reassigned to blocks by component, so blocks within one large component are never compared to each other.
    """
    nodes_df = materialize(
        members_df.select("anchor", "root", "node", "weight").distinct()
    )
    running_weights_df = with_running_sums(
        nodes_df, ["anchor", "root", "node"], ["weight"]
    )
    blocks_df = broadcast_if_small(
        running_weights_df.select(
            "node", F.floor(F.col("running_weight") / block_shingles).alias("block")
        )
    )
    assigned_df = members_df.select("bucket", "node", "root").join(blocks_df, "node")
    only_root = F.when(~_has_multiple_values("root"), F.min("root")).alias("only_root")
    bucket_blocks_df = broadcast_if_small(
        assigned_df.groupBy("bucket", F.col("block").alias("other")).agg(only_root)
    )
    candidates_df = assigned_df.join(bucket_blocks_df, "bucket").filter(
        ~F.col("root").eqNullSafe(F.col("only_root"))
    )
    return candidates_df.withColumn(
        "tile", F.xxhash64(F.least("block", "other"), F.greatest("block", "other"))
    )
