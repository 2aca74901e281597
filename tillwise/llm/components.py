"""Join-based connected components using connect, shortcut and alter (Liu and Tarjan 2019), in O(log^2 n) iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.joins import broadcast_if_small
from tillwise.sources.scratch import materialize


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a `node` to a smaller `root`.

    Returns one row per node, excluding the component roots. Each iteration is materialized to the shared scratch
    directory and never increases the edge count.
    """
    edges_df = materialize(edges_df.select("node", "root").distinct())
    while not _is_star_forest(edges_df):
        parents_df = broadcast_if_small(
            edges_df.groupBy("node").agg(F.min("root").alias("lowest"))
        )
        joined_df = edges_df.join(parents_df, "node").join(
            parents_df.toDF("root", "above"), "root", "left"
        )
        # Shortcut the edge to a node's parent (smallest neighbour) to its grandparent. Move its other edges to the parent.
        src = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
            F.col("lowest")
        )
        dst = F.coalesce("above", "root")
        updated_df = joined_df.filter(src != dst).select(
            F.greatest(src, dst), F.least(src, dst)
        )
        edges_df = materialize(updated_df.toDF("node", "root").distinct())
    return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has an outgoing edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "end")
    )
    role_counts_df = endpoints_df.groupBy("end").agg(
        (F.count_if(F.col("is_root") == 0) + F.max("is_root")).alias("roles")
    )
    return role_counts_df.filter(F.col("roles") > 1).count() == 0
