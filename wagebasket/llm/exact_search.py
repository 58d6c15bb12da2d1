"""Exact top-k search by integer inner product, with columnar branch and bound.

Each shard is laid out by dimension, in descending order of weight. Scores accumulate one block of
dimensions at a time. By the Cauchy-Schwarz inequality, the remaining dimensions add at most the
product of the query's and row's residual norms. Pairs whose upper bound is below the query's k-th
best score are pruned, and the remaining candidates switch to a sparse representation as soon as
that is cheaper than a dense matrix product.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.llm.tiles import Leaders, Tiling, search_in_tiles, squared_norm

DIMENSION_BLOCKS = 8
# Pruning thresholds are updated after each chunk of this many rows.
STRIP_ROWS = 128
# Scoring one sparse pair costs about as much as this many pairs in a dense matrix product.
SPARSE_PAIR_COST = 16


def exact_top_k(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    scale: float = 256.0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Find each query's top ``k`` inner products, quantising each component x to floor(scale * x).

    Returns ``query_id, rank, vec_id, score``, ranked from 1 with ties broken by the smaller id. A
    query never matches the row with its own id. It matches all other rows if there are fewer than
    ``k``, and none if the table is empty. Other columns are ignored.

    A row is excluded if its id or vector is null, a component is null or not finite, or its
    scaled norm exceeds 3e9, where scores would overflow. Shorter vectors are zero-padded.
    Rows are deduplicated by id, keeping the minimum vector.
    """

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        return df.filter(squared_norm(vector_column) <= (3e9 / scale) ** 2).select(
            F.col(id_column).cast("long").alias("id"),
            F.col(vector_column).alias("vector"),
        )

    def search_tile(
        query_vectors: np.ndarray, row_vectors: np.ndarray, top_k: Leaders
    ) -> None:
        branch_and_bound(
            *(
                np.floor(scale * x).astype(np.int64)
                for x in (query_vectors, row_vectors)
            ),
            top_k
        )

    return search_in_tiles(
        select_valid_vectors(queries),
        select_valid_vectors(rows),
        k,
        search_tile,
        pa.int64(),
        tiling,
    )


def branch_and_bound(queries: np.ndarray, rows: np.ndarray, top_k: Leaders) -> None:
    """Update ``top_k`` with the exact score of every query-row pair that is not pruned."""
    weights = np.square(queries, dtype=float).sum(axis=0) * np.square(
        rows, dtype=float
    ).sum(axis=0)
    dim_order = np.argsort(-weights, kind="stable")
    (query_blocks, query_norms), (row_blocks, row_norms) = _to_vertical_layout(
        queries, dim_order
    ), _to_vertical_layout(rows, dim_order)
    score_bound = query_norms[0].max() * row_norms[0].max()
    if score_bound < 2**52:
        # Doubles represent every partial sum exactly, and multiply much faster than integers.
        query_blocks = query_blocks.astype(float)
        row_blocks = row_blocks.astype(float)

    for chunk_start in range(0, len(rows), STRIP_ROWS):
        chunk_slice = slice(chunk_start, chunk_start + STRIP_ROWS)
        thresholds = top_k.floor - 1e-9 * score_bound
        blocks = iter(range(DIMENSION_BLOCKS))
        scores = 0
        for block in blocks:
            scores = scores + query_blocks[block].T @ row_blocks[block, :, chunk_slice]
            residual_bound = np.outer(
                query_norms[block + 1], row_norms[block + 1, chunk_slice]
            )
            is_candidate = scores + residual_bound >= thresholds[:, None]
            if np.count_nonzero(is_candidate) * SPARSE_PAIR_COST <= is_candidate.size:
                break
        query_idx, row_idx = np.nonzero(is_candidate)
        row_idx = row_idx + chunk_start
        scores = scores[is_candidate]
        for block in blocks:
            scores += (
                query_blocks[block][:, query_idx] * row_blocks[block][:, row_idx]
            ).sum(axis=0)
            residual_bound = (
                query_norms[block + 1, query_idx] * row_norms[block + 1, row_idx]
            )
            is_candidate = scores + residual_bound >= thresholds[query_idx]
            query_idx = query_idx[is_candidate]
            row_idx = row_idx[is_candidate]
            scores = scores[is_candidate]
        top_k.offer(query_idx, row_idx, scores.astype(np.int64))


def _to_vertical_layout(
    vectors: np.ndarray, dim_order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return components shaped (block, dimension, vector) and residual norms from each block on."""
    block_size = math.ceil(len(dim_order) / DIMENSION_BLOCKS)
    columns = np.zeros((DIMENSION_BLOCKS + 1, block_size, len(vectors)), np.int64)
    columns.reshape(-1, len(vectors))[: len(dim_order)] = vectors.T[dim_order]
    squared_norms = np.square(columns, dtype=float).sum(axis=1)
    return columns[:-1], np.sqrt(squared_norms[::-1].cumsum(axis=0)[::-1])
