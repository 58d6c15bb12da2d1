"""Test inflation episode segmentation against an exhaustive search of change points."""

from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import select
from wagebasket.columns import CATEGORY
from wagebasket.operators.episodes import optimal_segmentation
from wagebasket.plans import models

PRICE_FACTORS_SQL = """
    SELECT food_category_code, n.month_start, n.price / o.price AS factor
    FROM monthly_prices n JOIN monthly_prices o USING (food_category_code)
    WHERE n.month_start = o.month_start + INTERVAL 1 YEAR
"""


def episode_cost(values: np.ndarray) -> float:
    return np.abs(values - np.median(values)).sum() + 0.5


def assert_optimal_segmentation(values: np.ndarray, labels: np.ndarray) -> None:
    @cache
    def min_cost(start: int) -> float:
        ends = range(start + 6, len(values) - 5)
        split_costs = (episode_cost(values[start:end]) + min_cost(end) for end in ends)
        return min([episode_cost(values[start:]), *split_costs])

    episodes = [values[labels == label] for label in range(1, labels[-1] + 1)]
    assert np.array_equal(np.concatenate(episodes), values)
    assert min(map(len, episodes)) >= min(6, len(values))
    assert sum(map(episode_cost, episodes)) == pytest.approx(min_cost(0))


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.floats(-1, 1), st.integers(1, 8)), min_size=1, max_size=12)
)
def test_segmentation_minimises_cost(runs):
    values = np.repeat(*zip(*runs, strict=True))
    assert_optimal_segmentation(values, optimal_segmentation(values, 6, 0.5))


def test_segmentation_detects_level_shift_and_ignores_spike():
    values = np.repeat([0.02, 2.3, 0.02, 0.3, 0.02], [10, 1, 9, 12, 8])
    assert (
        optimal_segmentation(values, 6, 0.5).tolist() == [1] * 20 + [2] * 12 + [3] * 8
    )


@pytest.mark.parametrize("dataset", ["small", "messy"])
def test_assigns_episode_to_every_month_with_prior_year_price(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    keys = [CATEGORY, "month_start"]
    result = (
        models.food_inflation_episodes(spark, data_dir).toPandas().sort_values(keys)
    )
    np.testing.assert_allclose(
        result.yoy_factor, select(data_dir, PRICE_FACTORS_SQL).sort_values(keys).factor
    )
    for _, rows in result.groupby(CATEGORY):
        log_factors = np.log(rows.yoy_factor)
        assert_optimal_segmentation(
            log_factors.to_numpy(), rows.episode_number.to_numpy()
        )
        medians = log_factors.groupby(rows.episode_number).transform("median")
        np.testing.assert_allclose(rows.episode_factor, np.exp(medians))
