"""Distributed top-k vector search in tiles of bounded size.

Rows are hash-partitioned by id into shards, and queries into blocks. Each (block, shard) pair is a
tile searched by one task, and a window function merges the per-tile results. Nothing is broadcast
or collected, and duplicate vectors are spread across all shards.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wagebasket.operators.joins import repartition_by_key
from wagebasket.sources.workspace import checkpoint


class Tiling(NamedTuple):
    """Target average number of rows and queries per tile."""

    shard_rows: int = 16_384
    block_queries: int = 4_096


class Leaders:
    """Running top ``k`` rows per query in a tile, ordered by descending score, then ascending id.

    Attributes:
        floor: The per-query score threshold below which a row cannot enter the top ``k``.
    """

    def __init__(self, query_ids: np.ndarray, row_ids: np.ndarray, k: int) -> None:
        self.floor = np.full(len(query_ids), -np.inf)
        self._query_ids = query_ids
        self._row_ids = row_ids
        self._k = k
        self._held: list[tuple[np.ndarray, ...]] = []
        self._unsettled = 0

    def offer(
        self, query_idx: np.ndarray, row_idx: np.ndarray, scores: np.ndarray
    ) -> None:
        """Add candidate (query, row) pairs by their indices in the tile, skipping self-matches."""
        ids = self._row_ids[row_idx]
        is_eligible = (scores >= self.floor[query_idx]) & (
            ids != self._query_ids[query_idx]
        )
        self._held.append(
            (query_idx[is_eligible], ids[is_eligible], scores[is_eligible])
        )
        self._unsettled += np.count_nonzero(is_eligible)
        if 2 * self._unsettled >= self._k * len(self.floor):
            self.settle()

    def settle(self) -> pa.Table:
        """Prune buffered candidates, update the thresholds, and return each query's top ``k``."""
        query_idx, ids, scores = map(np.concatenate, zip(*self._held, strict=True))
        order = np.lexsort((ids, -scores, query_idx))
        rank = np.arange(1, len(order) + 1) - query_idx[order].searchsorted(
            query_idx[order]
        )
        kth = order[rank == self._k]
        top_k = order[rank <= self._k]
        self.floor[query_idx[kth]] = scores[kth]
        self._held, self._unsettled = [(query_idx[top_k], ids[top_k], scores[top_k])], 0
        columns = [self._query_ids[query_idx[top_k]], ids[top_k], scores[top_k]]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    def trial(self, sample_size: int) -> tuple[np.ndarray, "Leaders"]:
        """Return the indices of up to ``sample_size`` queries and an empty ``Leaders`` for them.

        The sample is deterministic and depends only on the query ids.
        """
        sample_idx = np.random.default_rng(0).permutation(self._query_ids.argsort())[
            :sample_size
        ]
        return sample_idx, Leaders(self._query_ids[sample_idx], self._row_ids, self._k)


# Takes a tile's query and row matrices and adds candidate pairs to the top-k accumulator.
TileSearch = Callable[[np.ndarray, np.ndarray, Leaders], None]


def squared_norm(vector: str | Column) -> Column:
    """Compute the squared L2 norm in double precision.

    The result is null for a null vector or component, and non-finite for a non-finite component.
    """
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def search_in_tiles(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    search: TileSearch,
    score_type: pa.DataType,
    tiling: Tiling,
) -> DataFrame:
    """Return each query's top ``k`` rows as ``query_id, rank, vec_id, score``.

    Both DataFrames need an ``id`` column and a ``vector`` column without nulls. Vectors are passed
    to ``search`` as doubles, zero-padded to a common length. Rows with a null id are dropped, and
    duplicate ids keep the lexicographically smallest vector. Self-matches are excluded.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _deduplicate_by_id(queries)
    rows = _deduplicate_by_id(rows)
    num_blocks = max(1, math.ceil(queries.count() / tiling.block_queries))
    num_shards = max(1, math.ceil(rows.count() / tiling.shard_rows))
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )

    def hash_partition(num_partitions: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(num_partitions)).cast("int")

    def explode_partitions(num_partitions: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))

    def group_by_tile(df: DataFrame, block: Column, shard: Column):
        tiled_df = df.select("id", "vector", block.alias("block"), shard.alias("shard"))
        return repartition_by_key(tiled_df, "block", "shard").groupBy("block", "shard")

    def search_tile(query_table: pa.Table, row_table: pa.Table) -> pa.Table:
        if not query_table.num_rows or not row_table.num_rows:
            return schema.empty_table()
        row_table = row_table.sort_by("id")
        matrix = _to_matrix(
            [*query_table["vector"].chunks, *row_table["vector"].chunks]
        )
        query_vectors = matrix[: query_table.num_rows]
        row_vectors = matrix[query_table.num_rows :]
        # Duplicate vectors tie, so keep only the first k, plus one in case of a self-match.
        is_candidate = _count_prior_duplicates(row_vectors) <= k
        leaders = Leaders(
            query_table["id"].to_numpy(), row_table["id"].to_numpy()[is_candidate], k
        )
        search(query_vectors, row_vectors[is_candidate], leaders)
        return leaders.settle()

    query_groups = group_by_tile(
        queries, hash_partition(num_blocks), explode_partitions(num_shards)
    )
    row_groups = group_by_tile(
        rows, explode_partitions(num_blocks), hash_partition(num_shards)
    )
    matches_df = query_groups.cogroup(row_groups).applyInArrow(
        search_tile, from_arrow_schema(schema)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    valid_df = df.where(F.col("id").isNotNull())
    return checkpoint(valid_df.groupBy("id").agg(F.min("vector").alias("vector")))


def _to_matrix(chunks: list[pa.Array]) -> np.ndarray:
    vectors = pa.concat_arrays([chunk.cast(pa.list_(pa.float64())) for chunk in chunks])
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _count_prior_duplicates(matrix: np.ndarray) -> np.ndarray:
    """Count the identical rows that precede each row."""
    rows = matrix.view(f"V{matrix.shape[1] * matrix.itemsize}").ravel()
    order = rows.argsort(kind="stable")
    counts = np.empty(len(rows), np.int64)
    counts[order] = np.arange(len(rows)) - rows[order].searchsorted(rows[order])
    return counts
