"""Test wage and price imputation for cell coverage, holdout leakage and holdout accuracy."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import datasets
from tests.datasets import industry, report
from tests.support import assert_same_rows, rows, select
from wagebasket.columns import CATEGORY, INDUSTRY, REGION
from wagebasket.operators import imputation
from wagebasket.plans import models
from wagebasket.plans.inputs import Inputs
from wagebasket.settings import DEFAULTS


def evaluate_imputation(
    result: pd.DataFrame, grid: pd.DataFrame, keys: list[str], group_keys: list[str]
) -> float:
    """Validate the imputed cells and return their error relative to a group-mean baseline."""
    observed = grid.actual.where(~grid.hidden)
    grid["plain"] = observed.groupby([grid[key] for key in group_keys]).transform(
        "mean"
    )
    expected = grid[observed.isna()].set_index(keys).sort_index()
    result = result.set_index(keys).sort_index()
    actual, estimate = (result[name] for name in result.columns)
    assert list(result.index) == list(expected.index)
    np.testing.assert_allclose(actual, expected.actual, rtol=1e-12)
    assert np.isfinite(np.log(estimate)).all()
    errors = np.log(
        pd.DataFrame({"model": estimate / actual, "plain": expected.plain / actual})
    )
    errors = errors.dropna().abs().mean()
    return errors.model / errors.plain


def wage_error(spark, folder: str) -> float:
    cells = select(
        folder,
        """SELECT industry_branch_code, year, quarter, avg(cents) / 100 AS actual FROM wage_rows
           WHERE cents > 0 AND quarter BETWEEN 1 AND 4 GROUP BY ALL""",
    )
    quarters = cells[["year", "quarter"]].drop_duplicates()
    grid = (
        cells[[INDUSTRY]]
        .drop_duplicates()
        .merge(quarters, how="cross")
        .merge(cells, how="left")
    )
    first_code_point = grid[INDUSTRY].map(lambda code: ord(code[0]) if code else 0)
    grid["hidden"] = (first_code_point + grid.year + grid.quarter) % 5 == 0
    result = models.missing_wage_imputation(spark, folder).toPandas()
    return evaluate_imputation(
        result, grid, [INDUSTRY, "year", "quarter"], [INDUSTRY, "year"]
    )


def price_error(spark, folder: str) -> float:
    cells = select(
        folder,
        """SELECT year, food_category_code, region_code, avg(cents) / 100 AS actual FROM quotes
           WHERE cents > 0 AND region_code <> '' GROUP BY ALL""",
    ).sort_values(REGION)
    by_food_year = cells.groupby(["year", CATEGORY])
    region_count = by_food_year.actual.transform("size")
    cells["hidden"] = (region_count >= 3) & (
        by_food_year.cumcount() == cells.year % region_count
    )
    grid = cells[["year", CATEGORY]].drop_duplicates()
    grid = grid.merge(cells[[REGION]].drop_duplicates(), how="cross").merge(
        cells, how="left"
    )
    grid["hidden"] = grid.hidden.eq(True)
    result = models.regional_price_imputation(spark, folder).toPandas()
    return evaluate_imputation(
        result, grid, ["year", CATEGORY, REGION], ["year", CATEGORY]
    )


@pytest.mark.parametrize("dataset", ["small", "medium"])
def test_wage_imputation_beats_industry_year_mean(spark, request, dataset):
    assert wage_error(spark, request.getfixturevalue(dataset)) <= 0.95


@pytest.mark.parametrize("dataset", ["small", "medium"])
def test_price_imputation_beats_food_year_mean(spark, request, dataset):
    assert price_error(spark, request.getfixturevalue(dataset)) <= 0.9


@pytest.mark.parametrize("error", [wage_error, price_error])
def test_imputes_expected_cells_for_messy_sources(spark, messy, error):
    assert np.isfinite(error(spark, messy))


def test_holdout_values_do_not_affect_estimates(spark, messy):
    inputs = Inputs(spark, messy, DEFAULTS)
    wages = imputation.wage_cells(
        inputs.wage_reports(), inputs.industries, hold_out=True
    )
    prices = imputation.regional_cells(
        inputs.quotes(), inputs.categories, hold_out=True
    )
    factor = F.when(F.col("is_hidden"), 7).otherwise(1)
    perturbed_cols = {
        name: F.col(name) * factor for name in ("actual", "typical", "observations")
    }
    for cells, estimator in [
        (wages, imputation.estimate_wages),
        (prices, imputation.estimate_regional_prices),
    ]:
        before, after = (
            rows(estimator(df).drop("actual_wage", "actual_price"))
            for df in (cells, cells.withColumns(perturbed_cols))
        )
        assert_same_rows(before, after)


def test_imputes_wage_when_all_cells_are_held_out(spark, tmp_path):
    folder = datasets.write(
        tmp_path, payroll=[report(2004, "A", 100)], industries=[industry("A")]
    )
    (cell,) = models.missing_wage_imputation(spark, folder).collect()
    assert cell.actual_wage == 100
    assert cell.estimated_wage > 0
    assert models.missing_wage_imputation(spark, folder, hold_out=False).isEmpty()
