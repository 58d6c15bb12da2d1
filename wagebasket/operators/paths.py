"""Price paths (vectors of each food's yearly log price changes) and k-means steps on them."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagebasket.columns import CATEGORY
from wagebasket.functions import exact
from wagebasket.operators.indices import consecutive_positive_prices
from wagebasket.sources.workspace import checkpoint

_POINTS_PER_CHUNK = 128


def price_paths(prices: DataFrame, min_changes: int = 5) -> DataFrame:
    """Build a ``path`` per food with at least ``min_changes`` changes; missing years are 0."""
    log_change = F.log(exact.unrounded_ratio("avg_price", "prev_avg_price"))
    food_changes = checkpoint(
        consecutive_positive_prices(prices)
        .groupBy(CATEGORY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("year", log_change))).alias(
                "changes"
            )
        )
        .filter(F.size("changes") >= min_changes)
    )
    year_rows = (
        food_changes.select(F.explode(F.map_keys("changes"))).distinct().collect()
    )
    years = F.lit(sorted(row[0] for row in year_rows)).cast("array<int>")
    path = F.transform(
        years, lambda year: F.coalesce(F.col("changes")[year], F.lit(0.0))
    )
    return food_changes.select(CATEGORY, path.alias("path"))


def as_matrix(paths: pa.Array) -> np.ndarray:
    """Convert an Arrow array of paths to a NumPy matrix with one row per path."""
    return paths.flatten().to_numpy().reshape(len(paths), -1)


def nearest(points: np.ndarray, targets: np.ndarray, count: int = 1) -> np.ndarray:
    """Return the indices of each point's ``count`` nearest targets; ties go to the lowest index."""
    half_sq_norms = (targets**2).sum(axis=1) / 2
    indices = np.empty((len(points), min(count, len(targets))), int)
    for start in range(0, len(points), _POINTS_PER_CHUNK):
        chunk = slice(start, start + _POINTS_PER_CHUNK)
        # Omit the point's own norm: it is constant across targets and does not affect the ranking.
        distance_scores = half_sq_norms - points[chunk] @ targets.T
        for rank in range(indices.shape[1]):
            indices[chunk, rank] = distance_scores.argmin(axis=1)
            distance_scores[np.arange(len(distance_scores)), indices[chunk, rank]] = (
                np.inf
            )
    return indices


def nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the index of the centroid nearest to each row's ``path``."""

    @F.arrow_udf("int")
    def predict_cluster(paths: pa.Array) -> pa.Array:
        return pa.array(nearest(as_matrix(paths), centroids)[:, 0], pa.int32())

    return predict_cluster("path")


class ClusterAssignment(NamedTuple):
    """Cluster statistics after assigning each path to its nearest centroid.

    Attributes:
        sizes: Number of paths per cluster.
        means: Mean path per cluster; an empty cluster keeps its centroid.
        moved: Number of paths that changed cluster.
        farthest: The path farthest from its assigned centroid.
        radius: Distance from that path to its centroid.
    """

    sizes: np.ndarray
    means: np.ndarray
    moved: int
    farthest: np.ndarray
    radius: float


def assign(
    paths: DataFrame, centroids: np.ndarray, before: np.ndarray | None = None
) -> ClusterAssignment:
    """Run one iteration of Lloyd's algorithm, shuffling only per-cluster partial aggregates."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = as_matrix(batch["path"])
            labels = nearest(points, centroids)[:, 0]
            prev_labels = labels if before is None else nearest(points, before)[:, 0]
            distances = np.linalg.norm(points - centroids[labels], axis=1)
            order = np.lexsort((-distances, labels))
            cluster_ids, starts, sizes = np.unique(
                labels[order], return_index=True, return_counts=True
            )
            yield pa.record_batch(
                {
                    "centre": cluster_ids,
                    "size": sizes,
                    "total": list(np.add.reduceat(points[order], starts)),
                    "moved": np.add.reduceat(
                        (labels != prev_labels)[order].astype(np.int64), starts
                    ),
                    "radius": distances[order[starts]],
                    "path": list(points[order[starts]]),
                }
            )

    schema = "centre long, size long, total array<double>, moved long, radius double, "
    summaries = (
        paths.select("path")
        .mapInArrow(aggregate_batches, schema + "path array<double>")
        .groupBy("centre")
        .agg(
            F.sum("size").alias("size"),
            vector_sum("total", centroids.shape[1]).alias("total"),
            F.sum("moved").alias("moved"),
            F.max(F.struct("radius", "path")).alias("edge"),
        )
        .collect()
    )
    sizes = np.zeros(len(centroids), np.int64)
    means = centroids.copy()
    for row in summaries:
        sizes[row.centre], means[row.centre] = row.size, np.array(row.total) / row.size
    radius, farthest = max(row.edge for row in summaries)
    return ClusterAssignment(
        sizes, means, sum(row.moved for row in summaries), np.array(farthest), radius
    )


def vector_sum(column: str, length: int) -> Column:
    """Return an aggregate expression for the element-wise sum of fixed-length arrays."""
    return F.array(*(F.sum(F.col(column)[i]) for i in range(length)))
