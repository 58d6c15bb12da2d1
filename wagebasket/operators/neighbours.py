"""Approximate nearest neighbours of price paths, using beam search over a tree of cells.

A sample of foods serves as cell pivots, and the pivots are subsampled recursively up to a single
root cell. Each node is assigned to the nearest pivot in the level above. All foods traverse the
tree together, keeping the nearest few pivots at each level, so the number of comparisons per food
grows with tree depth. Each level is a shuffle; pivots are never collected to the driver.

The required beam width depends on the data. Recall is measured on a sample of foods whose exact
neighbours are known, and the search is repeated with double the width until it meets the target.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.columns import CATEGORY
from wagebasket.operators.joins import size_aware_join, repartition_by_key
from wagebasket.operators.paths import as_matrix, nearest
from wagebasket.sources.workspace import checkpoint

# Large enough to estimate recall to about half a percentage point, regardless of dataset size.
RECALL_SAMPLE_SIZE = 1_000

_PAIR_SCHEMA = f"{CATEGORY} string, neighbour_code string, distance double"
_NEIGHBOUR_ORDER = ["distance", "neighbour_code"]


class SearchTreeConfig(NamedTuple):
    """Tuning parameters for the search tree.

    Attributes:
        cell_foods: Average number of foods per leaf cell.
        branches: Average number of pivots per internal cell (the branching factor).
        first_width: Initial beam width, the number of pivots kept per food at each level.
        tile_foods: Approximate number of query or candidate foods held in memory per tile.
    """

    cell_foods: int = 128
    branches: int = 256
    first_width: int = 8
    tile_foods: int = 20_000


def nearest_paths(
    paths: DataFrame,
    count: int,
    min_recall: float = 0.95,
    tree: SearchTreeConfig = SearchTreeConfig(),
) -> DataFrame:
    """Find each food's nearest neighbours, ranked by exact Euclidean distance, then by code.

    Args:
        count: Neighbours per food; all other foods if there are fewer.
        min_recall: Fraction of the true neighbours that the search must find.
    """
    # Ties are broken by code, so only the first count + 1 of any identical paths can be neighbours.
    eligible = _top_n_per_group(paths, count + 1, ["path"], [CATEGORY]).drop("rank")
    candidates = checkpoint(
        eligible.withColumn("draw", F.xxhash64(CATEGORY) / 2.0**64 + 0.5)
    )
    num_candidates, min_draw = candidates.agg(F.count("*"), F.min("draw")).first()
    if not num_candidates:
        return _rank_neighbours(
            paths.sparkSession.createDataFrame([], _PAIR_SCHEMA), count
        )

    levels = [candidates]
    sample_fraction = 1 / tree.cell_foods
    while sample_fraction * num_candidates > tree.first_width:
        levels.insert(
            0, candidates.filter(F.col("draw") <= max(sample_fraction, min_draw))
        )
        sample_fraction /= tree.branches
    beam_width = max(tree.first_width, count + 1)
    exact_radii = None
    # Keeping every pivot amounts to a brute-force search, which the root cell does directly.
    while beam_width < num_candidates / tree.cell_foods:
        exact_radii = exact_radii or checkpoint(
            _exact_knn_radii(paths, candidates, count)
        )
        neighbours = checkpoint(
            _traverse_tree(paths, levels, beam_width, count, tree.tile_foods)
        )
        if _recall(neighbours, exact_radii) >= min_recall:
            return neighbours
        beam_width *= 2
    return _traverse_tree(paths, [candidates], beam_width, count, tree.tile_foods)


def _traverse_tree(
    paths: DataFrame,
    levels: list[DataFrame],
    beam_width: int,
    count: int,
    tile_foods: int,
) -> DataFrame:
    """Search from the root to the leaves, keeping each food's ``beam_width`` nearest pivots."""
    queries = paths.withColumns({"cell": F.lit(""), "rank": F.lit(1)})
    for pivots in levels[:-1]:
        pairs = _search_level(queries, pivots, beam_width, tile_foods)
        beam = checkpoint(
            _top_n_per_group(pairs, beam_width, [CATEGORY], _NEIGHBOUR_ORDER).drop(
                "distance"
            )
        )
        queries = paths.join(beam.withColumnRenamed("neighbour_code", "cell"), CATEGORY)
    return _rank_neighbours(
        _search_level(queries, levels[-1], count + 1, tile_foods), count
    )


def _search_level(
    queries: DataFrame, level: DataFrame, count: int, tile_foods: int
) -> DataFrame:
    """Find each query food's nearest candidates from ``level`` in every cell it probes.

    Each food in the level belongs to its own top-ranked cell. Skewed cells, with many candidates or
    queries, are split into tiles that together cover every query-candidate pair.
    """
    candidates = queries.filter(F.col("rank") == 1).join(level, CATEGORY, "left_semi")
    cell_rows = queries.withColumn("visits", F.lit(True)).unionByName(
        candidates.withColumn("visits", F.lit(False))
    )
    is_query = F.col("visits")
    tile_counts = cell_rows.groupBy("cell").agg(
        (F.floor(F.count_if(is_query) / tile_foods) + 1).alias("rows"),
        (F.floor(F.count_if(~is_query) / tile_foods) + 1).alias("columns"),
    )

    def explode_tile_indices(count_col: str, is_hashed: Column) -> Column:
        num_tiles = F.coalesce(count_col, F.lit(1))
        bucket = F.array(F.pmod(F.xxhash64(CATEGORY), num_tiles))
        return F.explode(
            F.when(is_hashed, bucket).otherwise(F.sequence(F.lit(0), num_tiles - 1))
        )

    tiled = (
        size_aware_join(
            cell_rows,
            tile_counts.filter(F.col("rows") * F.col("columns") > 1),
            ["cell"],
            "left",
        )
        .withColumn("row", explode_tile_indices("rows", is_hashed=is_query))
        .withColumn("column", explode_tile_indices("columns", is_hashed=~is_query))
        .drop("rows", "columns", "rank")
    )
    tile_keys = ("cell", "row", "column")
    tiles = repartition_by_key(tiled, *tile_keys).groupBy(*tile_keys)
    return tiles.applyInArrow(lambda table: _compare(table, count), _PAIR_SCHEMA)


def _exact_knn_radii(paths: DataFrame, candidates: DataFrame, count: int) -> DataFrame:
    """Compute each sampled food's exact k-th neighbour distance in one scan of the candidates."""
    sample = (
        paths.orderBy(F.xxhash64(F.lit("trial"), CATEGORY))
        .limit(RECALL_SAMPLE_SIZE)
        .toArrow()
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _closest_pairs(sample, pa.table(batch), count + 1).to_batches()

    neighbours = _rank_neighbours(
        candidates.mapInArrow(search_batches, _PAIR_SCHEMA), count
    )
    return neighbours.groupBy(CATEGORY).agg(F.max("distance").alias("radius"))


def _recall(neighbours: DataFrame, exact_radii: DataFrame) -> float:
    is_hit = (F.col("distance") <= F.col("radius")).cast("int")
    return (
        neighbours.join(F.broadcast(exact_radii), CATEGORY)
        .agg(F.avg(is_hit))
        .first()[0]
    )


def _rank_neighbours(pairs: DataFrame, count: int) -> DataFrame:
    non_self_pairs = pairs.filter(F.col(CATEGORY) != F.col("neighbour_code"))
    non_self_pairs = non_self_pairs.withColumn("distance", F.round("distance", 6))
    return _top_n_per_group(non_self_pairs, count, [CATEGORY], _NEIGHBOUR_ORDER).select(
        CATEGORY, F.col("rank").alias("neighbour_rank"), "neighbour_code", "distance"
    )


def _top_n_per_group(
    df: DataFrame, count: int, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Return the top ``count`` rows per group. Spark applies the limit per task before shuffling."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= count)


def _compare(tile: pa.Table, count: int) -> pa.Table:
    is_query = tile["visits"]
    return _closest_pairs(
        tile.filter(is_query), tile.filter(pc.invert(is_query)), count
    )


def _closest_pairs(queries: pa.Table, candidates: pa.Table, count: int) -> pa.Table:
    candidates = candidates.sort_by(CATEGORY)
    point_idx = np.zeros(0, int)
    target_idx = np.zeros(0, int)
    distances = np.zeros(0)
    if len(queries) and len(candidates):
        points, targets = (
            as_matrix(table["path"].combine_chunks()) for table in (queries, candidates)
        )
        indices = nearest(points, targets, count)
        point_idx = np.repeat(np.arange(len(points)), indices.shape[1])
        target_idx = indices.ravel()
        distances = np.linalg.norm(points[point_idx] - targets[target_idx], axis=1)
    codes = queries[CATEGORY].take(point_idx), candidates[CATEGORY].take(target_idx)
    return pa.table([*codes, distances], [CATEGORY, "neighbour_code", "distance"])
