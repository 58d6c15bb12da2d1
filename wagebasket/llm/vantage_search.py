"""Approximate nearest neighbours by inner product, with vantage-point trees in each shard.

A shard's rows are split into bands of similar norm, and each band's unit vectors are indexed in a
tree. The band's norm range and a query's k-th best score determine the search radius. A subtree is
pruned when its distance lower bound, multiplied by a pruning factor, exceeds that radius. A factor
of 1 gives an exact search; larger factors prune more. The loss in recall depends on the data, so
each tile measures it on sampled queries and lowers the factor if needed.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.llm.tiles import Leaders, Tiling, search_in_tiles, squared_norm

VANTAGE_TRIALS = 8
TRIAL_QUERIES = 128
# Maximum ratio between the largest and smallest row norms in a tree.
BAND_RATIO = 1.25
# Tolerance for rounding error in unit-sphere distances, which the square root amplifies near zero.
_EPSILON = 1e-6


def nearest_neighbours(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    factor: float = 4.0,
    leaf_rows: int = 128,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tiling: Tiling = Tiling(),
    min_recall: float = 0.9,
) -> DataFrame:
    """Find each query's approximate top ``k`` rows by inner product.

    Returns ``query_id, rank, vec_id, score``, ranked from 1 with ties going to the smaller id.
    Scores use the original vectors and are summed sequentially in double precision. Self-matches
    are excluded by id. A query matches all rows if there are fewer than ``k``, and an empty table
    gives no results. Other columns are ignored.

    A row is dropped if its id is null, or its vector is null, empty or zero or has a null or
    non-finite component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the
    lexicographically smallest vector.

    Args:
        factor: Maximum pruning factor. Must be at least 1.
        min_recall: Minimum recall on a tile's sampled queries. Each tile lowers its pruning factor
            until this is met, falling back to an exact search.
    """
    if factor < 1 or leaf_rows < 1:
        raise ValueError("factor and leaf_rows must be at least 1")
    if not 0 <= min_recall <= 1:
        raise ValueError("min_recall must be between 0 and 1")

    def select_valid(df: DataFrame) -> DataFrame:
        norm_sq = squared_norm(vector_column)
        return df.filter((norm_sq > 0) & (norm_sq < float("inf"))).select(
            F.col(id_column).cast("long").alias("id"),
            F.col(vector_column).alias("vector"),
        )

    search = partial(
        search_tree, factor=factor, leaf_rows=leaf_rows, min_recall=min_recall
    )
    return search_in_tiles(
        select_valid(queries), select_valid(rows), k, search, pa.float64(), tiling
    )


def recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours found in ``approx_df``, or 1 if none exist."""
    join_keys = ["query_id", "vec_id"]
    joined_df = exact_df.join(
        approx_df.select(*join_keys, F.lit(1.0).alias("hit")), join_keys, "left"
    )
    hit_rate = joined_df.agg(F.avg(F.coalesce("hit", F.lit(0.0)))).first()[0]
    return 1.0 if hit_rate is None else hit_rate


class Node(NamedTuple):
    """A VP-tree node: either a leaf of ``rows`` or a ``vantage`` point with children.

    Each entry in ``shells`` is (min distance, max distance, child), relative to the vantage point.
    """

    rows: np.ndarray
    vantage: np.ndarray | None = None
    shells: Sequence[tuple[float, float, "Node"]] = ()


class NormBand(NamedTuple):
    """A VP-tree over a band's unit vectors, with the band's minimum and maximum norms."""

    root: Node
    shortest: float
    longest: float


def search_tree(
    queries: np.ndarray,
    rows: np.ndarray,
    leaders: Leaders,
    factor: float,
    leaf_rows: int,
    min_recall: float = 0.0,
) -> None:
    """Index the rows, calibrate pruning to ``min_recall``, and add candidates to ``leaders``."""
    bands = _build_norm_bands(rows, leaf_rows)
    if factor > 1 and min_recall > 0:
        factor = _calibrate_pruning_factor(
            queries, rows, bands, leaders, factor, min_recall
        )
    for band in bands:
        _search_band(queries, rows, band, leaders, factor)


def _build_norm_bands(rows: np.ndarray, leaf_rows: int) -> list[NormBand]:
    """Group rows into bands by descending norm. Only single-leaf bands may exceed ``BAND_RATIO``."""
    norms = np.linalg.norm(rows, axis=1)
    points = rows / norms[:, None]
    order = norms.argsort(kind="stable")
    norms, bands, end = norms[order], [], len(rows)
    while end:
        start = min(
            norms.searchsorted(norms[end - 1] / BAND_RATIO), max(0, end - leaf_rows)
        )
        root = _build_vp_tree(points, np.sort(order[start:end]), leaf_rows)
        bands.append(NormBand(root, norms[start], norms[end - 1]))
        end = start
    return bands


def _calibrate_pruning_factor(
    queries: np.ndarray,
    rows: np.ndarray,
    bands: list[NormBand],
    leaders: Leaders,
    factor: float,
    min_recall: float,
) -> float:
    """Lower the factor until sample recall exceeds ``min_recall`` by three standard errors."""

    def find_neighbours(factor: float) -> list[set[int]]:
        sample_idx, sample_leaders = leaders.trial(TRIAL_QUERIES)
        for band in bands:
            _search_band(queries[sample_idx], rows, band, sample_leaders, factor)
        neighbours_by_query: dict[int, set[int]] = {}
        for pair in sample_leaders.settle().to_pylist():
            neighbours_by_query.setdefault(pair["query_id"], set()).add(pair["vec_id"])
        return list(neighbours_by_query.values())

    exact = find_neighbours(1)
    while exact and factor > 1:
        pairs = zip(exact, find_neighbours(factor), strict=True)
        recalls = np.array(
            [len(expected & found) / len(expected) for expected, found in pairs]
        )
        if recalls.mean() - 3 * recalls.std() / np.sqrt(len(recalls)) >= min_recall:
            return factor
        factor /= 1.5
    return 1


def _search_band(
    queries: np.ndarray,
    rows: np.ndarray,
    band: NormBand,
    leaders: Leaders,
    factor: float,
) -> None:
    """Traverse a band's tree with a batch of queries, adding leaf candidates to ``leaders``."""
    query_norms = np.linalg.norm(queries, axis=1)
    unit_queries = queries / query_norms[:, None]
    max_scores = query_norms * band.longest
    initial_leaf_ids = np.full(len(queries), -1)

    def scan_leaf(leaf: Node, active_idx: np.ndarray) -> None:
        threshold = leaders.floor[active_idx] - _EPSILON * max_scores[active_idx]
        query_idx, row_idx = np.nonzero(
            queries[active_idx] @ rows[leaf.rows].T >= threshold[:, None]
        )
        query_idx = active_idx[query_idx]
        row_idx = leaf.rows[row_idx]
        leaders.offer(
            query_idx, row_idx, _ordered_dot_products(queries, rows, query_idx, row_idx)
        )

    def scan_initial_leaves(node: Node, active_idx: np.ndarray) -> None:
        """Scan the leaf that each query falls in to initialise its search radius."""
        if not node.shells:
            initial_leaf_ids[active_idx] = node.rows[0]
            scan_leaf(node, active_idx)
            return
        (_, median, inner), (_, _, outer) = node.shells
        is_inside = (
            _cosine_to_euclidean(unit_queries[active_idx] @ node.vantage) <= median
        )
        scan_initial_leaves(inner, active_idx[is_inside])
        scan_initial_leaves(outer, active_idx[~is_inside])

    def search_subtree(
        node: Node, active_idx: np.ndarray, lower_bound: np.ndarray
    ) -> None:
        threshold = leaders.floor[active_idx] / query_norms[active_idx]
        # When cosine similarity is negative, a smaller norm gives a higher inner product.
        radius = _cosine_to_euclidean(
            threshold / np.where(threshold > 0, band.longest, band.shortest)
        )
        within_radius = factor * (lower_bound - _EPSILON) <= radius
        active_idx = active_idx[within_radius]
        lower_bound = lower_bound[within_radius]
        if not node.shells:
            scan_leaf(node, active_idx[initial_leaf_ids[active_idx] != node.rows[0]])
        elif len(active_idx):
            dist = _cosine_to_euclidean(unit_queries[active_idx] @ node.vantage)
            for min_dist, max_dist, child in node.shells:
                search_subtree(
                    child,
                    active_idx,
                    np.maximum(
                        lower_bound, np.maximum(min_dist - dist, dist - max_dist)
                    ),
                )

    active_idx = np.flatnonzero(leaders.floor <= (1 + _EPSILON) * max_scores)
    scan_initial_leaves(band.root, active_idx)
    leaders.settle()
    search_subtree(band.root, active_idx, np.zeros(len(active_idx)))


def _build_vp_tree(points: np.ndarray, row_idx: np.ndarray, leaf_rows: int) -> Node:
    """Build a VP-tree by median splits around the candidate with the highest distance variance."""
    if len(row_idx) <= leaf_rows:
        return Node(row_idx)
    candidates = points[
        row_idx[np.linspace(0, len(row_idx) - 1, VANTAGE_TRIALS).astype(int)]
    ]
    candidate_dists = _cosine_to_euclidean(candidates @ points[row_idx].T)
    best_idx = candidate_dists.var(axis=1).argmax()
    dist = candidate_dists[best_idx]
    shells = [
        (
            dist[half[0]],
            dist[half[-1]],
            _build_vp_tree(points, row_idx[half], leaf_rows),
        )
        for half in np.array_split(dist.argsort(kind="stable"), 2)
    ]
    return Node(row_idx, candidates[best_idx], shells)


def _cosine_to_euclidean(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _ordered_dot_products(
    queries: np.ndarray, rows: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Compute inner products left to right so duplicate vectors tie regardless of position."""
    scores = np.empty(len(query_idx))
    batch_size = max(1, (1 << 18) // rows.shape[1])
    for start in range(0, len(query_idx), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = (queries[query_idx[batch]] * rows[row_idx[batch]]).cumsum(
            axis=1
        )[:, -1]
    return scores
