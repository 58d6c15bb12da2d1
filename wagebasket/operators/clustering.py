"""K-means clustering of price paths.

Centroids are initialized from equal-sized groups of foods sorted by total price growth, which
Spark's built-in k-means does not support. Each iteration can only improve on this initialization,
no random seed is needed, and low cluster ids tend to hold the foods with the lowest price growth.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.columns import CATEGORY
from wagebasket.operators.paths import assign, nearest_centroid, vector_sum
from wagebasket.sources.workspace import checkpoint

# Distances between paths below this tolerance are treated as floating-point noise.
_PATH_TOLERANCE = 1e-7


def cluster_paths(
    paths: DataFrame,
    num_clusters: int,
    unsettled_share: float = 0.02,
    max_passes: int = 1000,
) -> DataFrame:
    """Assign each food a ``cluster_id``. No cluster is empty if there are enough distinct paths.

    The algorithm converges once at most ``unsettled_share`` of the foods are closer to another
    cluster's centroid than to their own.

    Raises:
        RuntimeError: If it does not converge within ``max_passes`` iterations. Unconverged labels
            are never returned.
    """
    total_growth = F.aggregate("path", F.lit(0.0), lambda acc, change: acc + change)
    sorted_paths = checkpoint(
        paths.orderBy(total_growth, CATEGORY).withColumns(
            {"part": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    num_foods, num_years = sorted_paths.agg(F.count("*"), F.max(F.size("path"))).first()
    if not num_foods:
        return sorted_paths.select(CATEGORY, F.lit(0).alias("cluster_id"))

    centroids = _ntile_centroids(sorted_paths, num_foods, num_years, num_clusters)
    assignment = assign(sorted_paths, centroids)
    for _ in range(max_passes):
        empty_clusters = np.flatnonzero(assignment.sizes == 0)
        should_reseed = len(empty_clusters) > 0 and assignment.radius > _PATH_TOLERANCE
        if should_reseed:
            assignment.means[empty_clusters[0]] = assignment.farthest
        next_assignment = assign(sorted_paths, assignment.means, before=centroids)
        if not should_reseed and next_assignment.moved <= unsettled_share * num_foods:
            return sorted_paths.select(
                CATEGORY, nearest_centroid(centroids).alias("cluster_id")
            )
        centroids = assignment.means
        assignment = next_assignment
    raise RuntimeError(f"the clusters did not settle in {max_passes} passes")


def _ntile_centroids(
    sorted_paths: DataFrame, num_foods: int, num_years: int, num_groups: int
) -> np.ndarray:
    """Compute the mean path of each ``ntile``.

    Row numbers are derived from partition sizes to avoid moving all rows into a single task.
    """
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    partition_offsets = (
        sorted_paths.groupBy("part")
        .agg(F.count("*").alias("size"), F.min("serial").alias("first"))
        .select(
            "part",
            (F.zeroifnull(F.sum("size").over(preceding_window)) - F.col("first")).alias(
                "shift"
            ),
        )
    )
    group_size, remainder = divmod(num_foods, num_groups)
    group_starts = [
        group * group_size + min(group, remainder) for group in range(num_groups)
    ]
    row_index = F.col("serial") + F.col("shift")
    # The offsets have one row per partition, so they are safe to broadcast.
    totals = (
        sorted_paths.join(F.broadcast(partition_offsets), "part")
        .withColumn(
            "group",
            F.size(F.filter(F.lit(group_starts), lambda start: start <= row_index)),
        )
        .groupBy("group")
        .agg(F.count("*").alias("size"), vector_sum("path", num_years).alias("total"))
        .collect()
    )
    return np.array([np.array(row.total) / row.size for row in sorted(totals)])
