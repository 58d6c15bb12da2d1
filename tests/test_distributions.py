"""Test medians, Huber means, Gini, sketches and the bootstrap against brute-force references."""

import numpy as np
import pandas as pd
import pytest

from tests.datasets import money
from tests.support import assert_same_rows, rows, select
from wagebasket.columns import CATEGORY, INDUSTRY
from wagebasket.operators import bootstrap, inequality, medians
from wagebasket.plans import models, prices, wages
from wagebasket.session import session_options
from wagebasket.sources.readers import Sources


def huber_by_bisection(values: np.ndarray) -> tuple[int, float, float]:
    median = np.median(values)
    threshold = 2 * np.median(np.abs(values - median))
    low, high = (values.min(), values.max()) if threshold else (median, median)
    for _ in range(80):
        mid = (low + high) / 2
        if np.clip(values - mid, -threshold, threshold).sum() > 0:
            low = mid
        else:
            high = mid
    return len(values), float(median), float(high)


@pytest.fixture(scope="module")
def groups() -> dict[str, np.ndarray]:
    """Return groups of varying size; the large ones span many value buckets."""
    rng = np.random.default_rng(11)
    return {
        "wide": rng.normal(9000, 8000, 2000).round(2),
        "odd": rng.lognormal(7, 1.5, 501).round(2),
        "mostly_equal": np.array([5000.0] * 400 + [1.0, 90000.0] * 50),
        "two_camps": np.array([10.0] * 100 + [70000.01] * 100),
        "never_positive": np.array([0.0] * 80 + [-3.5] * 70),
        "small": np.array([3.0, 4.0, 4.5, 400.0]),
        "single": np.array([-2.0]),
    }


@pytest.fixture(scope="module")
def observations(spark, groups):
    values = [(name, money(value)) for name, group in groups.items() for value in group]
    return spark.createDataFrame(
        values, "name string, value decimal(18,2)"
    ).checkpoint()


@pytest.fixture(params=["100", "1000000"], ids=["banded", "whole"])
def either_method(spark, request):
    with session_options(spark, {"spark.wagebasket.hotGroupRows": request.param}):
        yield


@pytest.mark.usefixtures("either_method")
def test_huber_means_match_reference_with_and_without_bucketing(observations, groups):
    expected = [(name, *huber_by_bisection(values)) for name, values in groups.items()]
    assert_same_rows(rows(medians.huber_means(observations, ["name"])), expected, 1e-10)


@pytest.mark.usefixtures("either_method")
def test_with_median_adds_group_median_of_positive_values(observations, groups):
    result = medians.with_median(medians.histogram(observations, ["name"]), ["name"])
    expected = [
        (
            name,
            float(100 * np.median(group[group > 0])) if group.max() > 0 else None,
            len(group),
        )
        for name, group in groups.items()
    ]
    assert_same_rows(
        rows(result.groupBy("name", "median_cents").sum("count")), expected
    )


@pytest.mark.parametrize("dataset", ["medium", "messy"])
def test_robust_annual_prices(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    quotes = select(
        data_dir, "SELECT * FROM quotes WHERE region_code IS NULL AND cents IS NOT NULL"
    )
    expected = [
        (int(year), code, *huber_by_bisection(cents.to_numpy(float) / 100))
        for (year, code), cents in quotes.groupby(["year", CATEGORY]).cents
    ]
    assert_same_rows(
        rows(prices.robust_annual_prices(spark, data_dir)), expected, 1e-10
    )


@pytest.mark.parametrize("dataset", ["medium", "messy"])
def test_core_food_inflation(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    price_changes = select(
        data_dir, "SELECT year, round(10000 * rise / before) AS bp FROM positive_steps"
    )
    expected = [
        (int(year), *huber_by_bisection(changes.to_numpy() / 100))
        for year, changes in price_changes.groupby("year").bp
    ]
    assert_same_rows(rows(prices.core_food_inflation(spark, data_dir)), expected, 1e-10)


@pytest.mark.parametrize("band_width", [1, 1000, 10**9])
def test_gini_matches_pairwise_mean_difference_formula(
    observations, groups, band_width
):
    result = inequality.gini(observations.where("value > 0"), ["name"], band_width)
    expected = {
        name: round(
            100
            * np.abs(positive[:, None] - positive).sum()
            / (2 * len(positive) * positive.sum()),
            4,
        )
        for name, values in groups.items()
        if len(positive := values[values > 0])
    }
    assert {row.name: float(row.gini) for row in result.collect()} == expected


def is_within_rank_tolerance(
    values: np.ndarray, estimate: float, quantile: float, tolerance: float
) -> bool:
    ranks = np.flatnonzero(np.sort(values) == estimate) + 1
    return (np.abs(ranks - quantile * len(values)) <= tolerance * len(values) + 1).any()


@pytest.mark.parametrize("dataset", ["medium", "messy"])
def test_price_quantiles_are_within_rank_tolerance(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    quotes = select(data_dir, "SELECT * FROM quotes WHERE cents > 0").groupby(
        ["year", CATEGORY]
    )
    result = prices.approx_price_quantiles(spark, data_dir).collect()
    assert len(result) == quotes.ngroups
    for year, code, count, *estimates in result:
        values = quotes.get_group((year, code)).cents.to_numpy() / 100
        assert count == len(values)
        assert estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.1, 0.5, 0.9), strict=True):
            assert is_within_rank_tolerance(values, estimate, quantile, 0.01)


@pytest.mark.parametrize("dataset", ["large", "messy"])
def test_wage_deciles_are_within_rank_tolerance(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    reports = (
        select(data_dir, "SELECT * FROM wage_rows WHERE cents > 0")
        .groupby("year")
        .cents
    )
    result = wages.approx_wage_deciles(spark, data_dir).collect()
    assert len({row[:2] for row in result}) == len(result) == 9 * reports.ngroups
    for year, decile, count, wage in result:
        values = reports.get_group(year).to_numpy() / 100
        assert count == len(values)
        assert is_within_rank_tolerance(values, wage, decile / 10, 0.001)


@pytest.mark.parametrize("dataset", ["large", "messy"])
def test_coverage_estimates_are_close_to_exact_counts(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    expected = select(
        data_dir,
        """SELECT year(date_from) AS year, region_code, count(*), count(DISTINCT category_code),
                  count(DISTINCT price_id),
                  list_unique(flatten(list(list(DISTINCT category_code))
                                      OVER (PARTITION BY region_code ORDER BY year(date_from))))
           FROM prices WHERE date_from IS NOT NULL GROUP BY 1, 2""",
    )
    result = prices.approx_survey_coverage(spark, data_dir).toPandas()
    result, expected = (
        df.sort_values(["year", "region_code"]) for df in (result, expected)
    )
    assert (
        result.iloc[:, :3].to_numpy().tolist()
        == expected.iloc[:, :3].to_numpy().tolist()
    )
    estimates = result.iloc[:, 3:].to_numpy()
    counts = expected.iloc[:, 3:].to_numpy()
    assert (np.abs(estimates - counts) <= 0.1 * counts).all()


@pytest.mark.parametrize("dataset", ["small", "medium", "large", "messy"])
def test_bootstrap_standard_errors_match_delta_method(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    expected = select(
        data_dir,
        """WITH years AS (
               SELECT industry_branch_code, year, avg(cents) AS mean,
                      var_pop(cents) / count(*) / avg(cents) ** 2 AS noise
               FROM wage_rows WHERE cents > 0 GROUP BY ALL HAVING count(*) >= 5
           )
           SELECT industry_branch_code, n.year, n.mean / o.mean AS wage_factor,
                  wage_factor * sqrt(n.noise + o.noise) AS std_error
           FROM years n JOIN years o USING (industry_branch_code) WHERE o.year = n.year - 1""",
    )
    result = models.wage_change_bootstrap(spark, data_dir).toPandas()
    result, expected = (
        df.set_index([INDUSTRY, "year"]).sort_index() for df in (result, expected)
    )
    pd.testing.assert_series_equal(result.wage_factor, expected.wage_factor, rtol=1e-12)
    assert (
        np.isclose(result.std_error, expected.std_error, rtol=0.25, atol=1e-9).mean()
        >= 0.95
    )


def test_bucketed_resampling_matches_plain_bootstrap_standard_error(
    observations, groups
):
    for row in bootstrap.bootstrap_means(
        observations, ["name"], resamples=2000
    ).collect():
        values = groups[row.name]
        assert (row.size, row.mean) == (len(values), pytest.approx(values.mean()))
        assert np.std(row.resampled) == pytest.approx(
            values.std() / len(values) ** 0.5, rel=0.06
        )


def test_bootstrap_does_not_depend_on_partitioning(spark, messy):
    tables = Sources(spark, messy).open("payroll", "industries")
    repartitioned = {name: table.repartition(5) for name, table in tables.items()}
    first, second = (
        rows(models.wage_change_bootstrap(spark, t)) for t in (tables, repartitioned)
    )
    assert first
    assert sorted(first) == sorted(second)
