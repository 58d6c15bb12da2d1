"""Distributed connected components.

Large-star and small-star steps alternate until every component is a star around its minimum node
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The number of edges never
grows. High-degree nodes only go through partial aggregations and two-table joins, whose skewed
partitions Spark splits.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.llm.scratch import Scratch


def connected_components(pairs_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``node, root`` for every non-root node. A component's root is its minimum node.

    Args:
        pairs_df: Two-column undirected edge list. Self-loops, duplicates and nulls are ignored.
    """
    node, root = F.col("node"), F.col("root")
    edges_df = pairs_df.toDF("a", "b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    while True:
        edges_df = scratch.store(edges_df.filter(node != root).distinct())
        # A node has not converged if it has multiple roots, or has a root and is also a root.
        endpoints_df = edges_df.select(
            F.explode(F.array(node, root)).alias("end"), root
        )
        bounds_df = endpoints_df.groupBy("end").agg(
            F.min(root).alias("low"), F.max(root).alias("high")
        )
        unconverged_df = scratch.store(bounds_df.filter(F.col("low") < F.col("high")))
        if unconverged_df.isEmpty():
            return edges_df
        large_star_df = edges_df.join(unconverged_df, root == F.col("end"), "left")
        large_star_df = large_star_df.select(
            node, F.coalesce("low", root).alias("root")
        )
        min_roots_df = scratch.store(
            large_star_df.groupBy(node).agg(F.min(root).alias("low"))
        )
        edges_df = large_star_df.join(min_roots_df, "node").select(
            F.when(root == F.col("low"), node).otherwise(root).alias("node"),
            F.col("low").alias("root"),
        )
