"""Test nearest-neighbour search and clustering of price paths against brute-force references."""

import numpy as np
import pandas as pd
import pytest

from tests.support import select
from wagebasket.columns import CATEGORY
from wagebasket.operators import neighbours
from wagebasket.operators.clustering import cluster_paths
from wagebasket.operators.neighbours import nearest_paths
from wagebasket.plans import models


def compute_expected_paths(data_dir: str) -> pd.DataFrame:
    changes = select(
        data_dir, "SELECT *, ln((before + rise) / before) AS change FROM positive_steps"
    )
    return (
        changes.pivot(index=CATEGORY, columns="year", values="change")
        .dropna(thresh=5)
        .fillna(0)
    )


def make_paths(points) -> pd.DataFrame:
    return pd.DataFrame(
        points, index=[f"F{i:05}" for i in range(len(points))], dtype=float
    )


def to_spark_df(spark, paths: pd.DataFrame):
    rows = list(zip(paths.index, paths.to_numpy().tolist(), strict=True))
    return spark.createDataFrame(rows, f"{CATEGORY} string, path array<double>")


def make_paths_with_duplicates(count: int) -> pd.DataFrame:
    """Generate random paths in which every third path is all zeros."""
    points = np.random.default_rng(3).normal(size=(count, 8))
    points[::3] = 0
    return make_paths(points)


def check_neighbours(result: pd.DataFrame, paths: pd.DataFrame) -> None:
    k, hits = min(5, len(paths) - 1), 0
    assert len(result) == k * len(paths)
    for code, rows in result.sort_values("neighbour_rank").groupby(CATEGORY):
        distances = pd.Series(
            np.linalg.norm(paths - paths.loc[code], axis=1), paths.index
        )
        distances = distances.drop(code).round(6)
        ranked = list(zip(rows.distance, rows.neighbour_code, strict=True))
        assert list(rows.neighbour_rank) == list(range(1, k + 1))
        assert ranked == sorted(set(ranked))
        np.testing.assert_allclose(
            rows.distance, distances[rows.neighbour_code], atol=1e-9
        )
        hits += (rows.distance <= distances.nsmallest(k).max() + 1e-9).sum()
    assert hits >= 0.9 * len(result)


def check_clusters(result: pd.DataFrame, paths: pd.DataFrame) -> None:
    labels = result.set_index(CATEGORY).cluster_id.sort_index()
    assert list(labels.index) == list(paths.index)
    assert labels.between(0, 5).all()
    assert labels.nunique() == min(6, len(paths.drop_duplicates()))

    def squared_errors(assignments) -> pd.Series:
        return ((paths - paths.groupby(assignments).transform("mean")) ** 2).sum(axis=1)

    centroids = paths.groupby(labels).mean().to_numpy()
    min_sq_distances = (
        ((paths.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    assert (squared_errors(labels) <= min_sq_distances + 1e-12).mean() >= 0.95
    growth_bins = np.array_split(paths.sum(axis=1).sort_values(kind="stable").index, 6)
    baseline_labels = pd.Series(
        {code: i for i, codes in enumerate(growth_bins) for code in codes}
    )
    assert squared_errors(labels).sum() <= squared_errors(baseline_labels).sum() + 1e-12


@pytest.mark.parametrize("dataset", ["small", "large", "messy"])
def test_similar_price_paths_meet_recall_target(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    check_neighbours(
        models.similar_price_paths(spark, data_dir).toPandas(),
        compute_expected_paths(data_dir),
    )


def test_oversized_cells_are_searched_exhaustively_in_tiles(spark):
    paths = make_paths_with_duplicates(900)
    config = neighbours.SearchTreeConfig(tile_foods=25)
    result = nearest_paths(to_spark_df(spark, paths), 5, tree=config).toPandas()
    check_neighbours(result, paths)
    last_duplicate = result[result[CATEGORY] == "F00897"]
    assert sorted(last_duplicate.neighbour_code) == list(paths.index[:15:3])


def test_comparison_count_scales_near_linearly_with_food_count(spark, monkeypatch):
    comparisons = spark.sparkContext.accumulator(0)
    original_compare = neighbours._compare

    def counting_compare(tile, count):
        query_count = sum(tile["visits"].to_pylist())
        comparisons.add(query_count * (len(tile) - query_count))
        return original_compare(tile, count)

    def comparisons_per_food(food_count: int) -> float:
        # Generate twelve annual changes from four latent factors.
        rng = np.random.default_rng(4)
        points = (rng.normal(size=(12, 4)) @ rng.normal(size=(4, food_count))).T
        comparisons.value = 0
        config = neighbours.SearchTreeConfig(cell_foods=24, branches=16, first_width=6)
        result = nearest_paths(
            to_spark_df(spark, make_paths(points)), 5, 0.93, config
        ).toPandas()
        result = (
            result.sort_values([CATEGORY, "neighbour_rank"])
            .distance.to_numpy()
            .reshape(-1, 5)
        )
        kth_distances = [
            np.partition(np.linalg.norm(points - query, axis=1), 5)[5]
            for query in points[:1000]
        ]
        assert np.mean(result[:1000].T <= np.array(kth_distances) + 1e-6) >= 0.9
        return comparisons.value / food_count

    monkeypatch.setattr(neighbours, "_compare", counting_compare)
    assert comparisons_per_food(32_000) < 1.75 * comparisons_per_food(2_000)


def test_search_widens_when_recall_is_low(spark):
    paths = make_paths(np.random.default_rng(5).normal(size=(400, 30)))
    config = neighbours.SearchTreeConfig(cell_foods=8, first_width=1)
    check_neighbours(
        nearest_paths(to_spark_df(spark, paths), 5, tree=config).toPandas(), paths
    )


@pytest.mark.parametrize("count", [1, 3])
def test_returns_all_other_foods_when_fewer_than_k(spark, count):
    paths = make_paths_with_duplicates(count)
    check_neighbours(nearest_paths(to_spark_df(spark, paths), 5).toPandas(), paths)


@pytest.mark.parametrize("dataset", ["small", "large", "messy"])
def test_clustering_converges_and_beats_quantile_baseline(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    check_clusters(
        models.price_path_clusters(spark, data_dir).toPandas(),
        compute_expected_paths(data_dir),
    )


@pytest.mark.parametrize("others", [2, 5])
def test_distinct_paths_get_separate_clusters_despite_many_duplicates(spark, others):
    paths = make_paths(
        [[0.1, 0.1]] * 200 + [[step, -step] for step in range(1, others + 1)]
    )
    check_clusters(cluster_paths(to_spark_df(spark, paths), 6).toPandas(), paths)


def test_clustering_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="did not settle"):
        cluster_paths(
            to_spark_df(spark, make_paths_with_duplicates(900)),
            6,
            unsettled_share=0,
            max_passes=1,
        )
