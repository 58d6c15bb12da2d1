"""Tests for exact and approximate vector search against a brute-force baseline."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import table
from wagebasket.llm import jobs
from wagebasket.llm.exact_search import branch_and_bound, exact_top_k
from wagebasket.llm.tiles import Leaders, Tiling
from wagebasket.llm.vantage_search import nearest_neighbours, recall, search_tree

SCHEMA = "vec_id bigint, embedding array<double>"
SMALL_TILES = Tiling(shard_rows=150, block_queries=40)
INVALID_VECTORS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [math.nan, 9.0]),
    (-4, [math.inf, 9.0]),
    (-5, [1e200, 9.0]),
    (None, [9.0, 9.0]),
]


def brute_force_top_k(vectors: dict[int, list], query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in sorted(query_ids):
        scores = {}
        for candidate_id in vectors.keys() - {query_id}:
            scores[candidate_id] = 0
            for a, b in zip(vectors[query_id], vectors[candidate_id], strict=False):
                scores[candidate_id] += a * b
        top_k = sorted(scores.items(), key=lambda pair: (-pair[1], pair[0]))[:k]
        results += [(query_id, rank, *pair) for rank, pair in enumerate(top_k, 1)]
    return results


def quantise_vectors(vectors: dict[int, list]) -> dict[int, list]:
    return {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }


@pytest.fixture(scope="module")
def vectors() -> dict[int, list]:
    """Return vectors with varying norms and dimensions, a third of which are identical."""
    rng = np.random.default_rng(0)
    embeddings = rng.normal(size=(600, 19)) * rng.lognormal(size=(600, 1))
    embeddings[::3] = 3 * embeddings[0]
    return dict(enumerate(embeddings.tolist())) | {605: [4.0, -2.0], 610: [0.5] * 40}


def make_search_dataframes(spark, vectors):
    df = table(
        spark, [*vectors.items(), *[*vectors.items()][:50], *INVALID_VECTORS], SCHEMA
    )
    return df.filter("vec_id % 5 = 0 OR vec_id < 0 OR vec_id IS NULL"), df


def test_exact_search_across_tiles_with_ties_and_edge_cases(spark, vectors):
    vectors = vectors | {
        615: [0.0] * 19,
        620: [],
        625: [1e7 + 0.3, 0.1],
        626: [1e7 + 0.3, 0.2],
    }
    result_df = exact_top_k(
        *make_search_dataframes(spark, vectors), k=5, tiling=SMALL_TILES
    )
    query_ids = [vec_id for vec_id in vectors if vec_id % 5 == 0]
    assert sorted(result_df.collect()) == brute_force_top_k(
        quantise_vectors(vectors), query_ids, 5
    )


def test_factor_one_is_exact_across_tiles_with_ties_and_edge_cases(spark, vectors):
    queries_df, vectors_df = make_search_dataframes(
        spark, vectors | {615: [0.0] * 19, 620: []}
    )
    result_df = nearest_neighbours(
        queries_df, vectors_df, k=7, factor=1, leaf_rows=4, tiling=SMALL_TILES
    )
    query_ids = [vec_id for vec_id in vectors if vec_id % 5 == 0]
    assert sorted(result_df.collect()) == brute_force_top_k(vectors, query_ids, 7)


@pytest.mark.parametrize("search", [exact_top_k, nearest_neighbours])
def test_search_with_fewer_than_k_candidates(spark, search):
    df = table(spark, [(1, [1.0]), (2, [-1.0]), (3, [2.0])], SCHEMA)
    first_df = df.filter("vec_id = 1")
    assert [row[:3] for row in search(first_df, df, k=5).collect()] == [
        (1, 1, 3),
        (1, 2, 2),
    ]
    for queries_df, candidates_df in [
        (first_df, first_df),
        (first_df, df.limit(0)),
        (df.limit(0), df),
    ]:
        assert search(queries_df, candidates_df, k=5).collect() == []


class CountingTopK(Leaders):
    offered = 0

    def offer(self, queries, rows, scores):
        self.offered += len(rows)
        super().offer(queries, rows, scores)


def test_branch_and_bound_prunes_most_pairs_and_stays_exact():
    embeddings = (
        np.random.default_rng(1).normal(size=(6000, 32)) * np.arange(32) ** 2
    ).astype(np.int64)
    top_k = CountingTopK(np.arange(-50, 0), np.arange(6000), k=5)
    branch_and_bound(embeddings[:50], embeddings, top_k)
    expected_ids = np.argsort(-embeddings[:50] @ embeddings.T, axis=1, kind="stable")[
        :, :5
    ]
    assert top_k.settle()["vec_id"].to_pylist() == expected_ids.ravel().tolist()
    assert top_k.offered < 0.05 * 50 * 6000


def test_larger_factor_lowers_recall():
    embeddings = np.random.default_rng(2).normal(size=(4000, 6))
    expected_ids = np.argsort(-embeddings[:100] @ embeddings.T, axis=1)[:, :10]

    def compute_recall(factor: float) -> float:
        top_k = Leaders(np.arange(-100, 0), np.arange(4000), k=10)
        search_tree(embeddings[:100], embeddings, top_k, factor, leaf_rows=8)
        actual_ids = top_k.settle()["vec_id"].to_numpy().reshape(100, 10)
        return np.mean(
            [np.isin(a, b) for a, b in zip(expected_ids, actual_ids, strict=True)]
        )

    assert 1 == compute_recall(1) > compute_recall(4) > compute_recall(50)


@pytest.mark.parametrize(
    "shape", ["one long vector", "log-normal norms", "few dimensions"]
)
def test_production_settings_meet_recall_target(spark, tmp_path, shape):
    rng = np.random.default_rng(3)
    embeddings = rng.normal(size=(4000, 8 if shape == "few dimensions" else 64))
    embeddings /= np.linalg.norm(embeddings, axis=1, keepdims=True)
    if shape == "one long vector":
        embeddings[7] *= 3
    if shape == "log-normal norms":
        embeddings *= rng.lognormal(sigma=0.3, size=(4000, 1))
    arrow_table = pa.table({"vec_id": range(4000), "embedding": embeddings.tolist()})
    pq.write_table(arrow_table, tmp_path / "embeddings.parquet")

    query_ids = np.arange(0, 4000, 20)
    scores = embeddings[query_ids] @ embeddings.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    exact_pairs = set(
        zip(query_ids.repeat(20), np.argsort(-scores)[:, :20].ravel(), strict=True)
    )
    results = jobs.approximate_neighbours(spark, str(tmp_path)).collect()
    assert len(results) == len(exact_pairs)
    assert (
        np.mean([(row.query_id, row.vec_id) in exact_pairs for row in results]) >= 0.9
    )


def test_factor_one_is_exact_when_all_scores_are_negative():
    rng = np.random.default_rng(4)
    embeddings = rng.uniform(1, 2, size=(2000, 3))
    queries = -rng.uniform(size=(50, 3))
    top_k = Leaders(np.arange(-50, 0), np.arange(2000), k=5)
    search_tree(queries, embeddings, top_k, factor=1, leaf_rows=4)
    expected_ids = np.argsort(-queries @ embeddings.T, axis=1)[:, :5]
    assert top_k.settle()["vec_id"].to_pylist() == expected_ids.ravel().tolist()


def test_neighbour_jobs_on_sample_embeddings(spark, large):
    columns = pq.read_table(f"{large}/embeddings.parquet").to_pydict()
    vectors = dict(zip(columns["vec_id"], columns["embedding"], strict=True))
    expected = brute_force_top_k(
        quantise_vectors(vectors), [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    assert sorted(jobs.exact_neighbours(spark, large).collect()) == expected

    approximate_df = jobs.approximate_neighbours(spark, large)
    exact_rows = brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert approximate_df.count() == len(exact_rows)
    assert (
        recall(approximate_df, spark.createDataFrame(exact_rows, approximate_df.schema))
        >= 0.95
    )
