"""Validate price parities, wage response models and the GDP lead test against dense least squares."""

import numpy as np
import pandas as pd
import pytest

from tests import datasets
from tests.datasets import HOME_COUNTRY, economy, food, industry, quote, report
from tests.support import assert_same_rows, rows, select
from wagebasket.columns import CATEGORY, INDUSTRY, REGION
from wagebasket.operators import causality
from wagebasket.plans import economy as economy_jobs
from wagebasket.plans import models


@pytest.mark.parametrize("dataset", ["medium", "messy"])
def test_parities_match_dummy_variable_regression(spark, request, dataset):
    source_dir = request.getfixturevalue(dataset)
    log_prices = select(
        source_dir,
        """SELECT year, food_category_code, region_code, ln(avg(cents)) AS log_price FROM quotes
           WHERE cents > 0 AND region_code IS NOT NULL GROUP BY ALL""",
    )
    expected = []
    for year, group in log_prices.groupby("year"):
        region_dummies = pd.get_dummies(group[REGION])
        food_dummies = pd.get_dummies(group[CATEGORY])
        coefs = np.linalg.lstsq(
            np.hstack([region_dummies, food_dummies]).astype(float), group.log_price
        )[0]
        log_parities = coefs[: region_dummies.shape[1]]
        for region, parity in zip(
            region_dummies, np.exp(log_parities - log_parities.mean()), strict=True
        ):
            expected.append(
                (int(year), region, int(region_dummies[region].sum()), float(parity))
            )
    assert_same_rows(
        rows(models.regional_price_parities(spark, source_dir)), expected, 1e-10
    )


def test_parities_have_unit_geometric_mean_per_connected_component(spark, tmp_path):
    prices = [("a", "R1", 10), ("a", "R2", 20), ("b", "R2", 500), ("b", "", 1000)]
    prices += [("c", "R4", 1), ("c", "R5", 9), ("d", "R6", 77)]
    source_dir = datasets.write(
        tmp_path,
        prices=[quote(2020, code, value, region) for code, region, value in prices],
        categories=[food(code) for code in "abcd"],
    )
    result = models.regional_price_parities(spark, source_dir).select(
        REGION, "price_parity"
    )
    expected = {"R1": 0.5, "R2": 1, "": 2, "R4": 1 / 3, "R5": 3, "R6": 1}
    assert dict(rows(result)) == pytest.approx(expected)


@pytest.mark.parametrize("dataset", ["medium", "messy"])
def test_wage_response_matches_least_squares(spark, request, dataset):
    source_dir = request.getfixturevalue(dataset)
    observations = select(
        source_dir,
        """WITH rates AS (
               SELECT n.year, 100 * (n.gdp - o.gdp) / o.gdp AS rate
               FROM home n JOIN home o ON o.year = n.year - 1 AND o.gdp <> 0
           )
           SELECT industry_branch_code, 100 * (n.wage - o.wage) / o.wage AS growth, 1 AS constant,
                  a.rate AS now, b.rate AS before
           FROM yearly_wages n JOIN yearly_wages o USING (industry_branch_code)
           JOIN rates a ON a.year = n.year JOIN rates b ON b.year = o.year
           WHERE o.year = n.year - 1 AND o.wage <> 0""",
    ).dropna()
    expected = [
        (
            code,
            len(group),
            *np.linalg.lstsq(group.iloc[:, 2:], group.growth)[0].round(4).tolist(),
        )
        for code, group in observations.groupby(INDUSTRY)
        if len(group) >= 5
    ]
    assert expected
    assert_same_rows(rows(economy_jobs.gdp_effect_models(spark, source_dir)), expected)


def test_constant_gdp_growth_yields_null_coefficients(spark, tmp_path):
    years = range(2000, 2009)
    source_dir = datasets.write(
        tmp_path,
        industries=[industry("A")],
        payroll=[report(year, "A", 1000 + year % 7) for year in years],
        economies=[
            economy(HOME_COUNTRY, year, 3 ** (2008 - year) * 4 ** (year - 2000))
            for year in years
        ],
    )
    assert rows(economy_jobs.gdp_effect_models(spark, source_dir)) == [
        ("A", 7, None, None, None)
    ]


@pytest.mark.parametrize(
    ("statistic", "freedom", "p_value"),
    [(12.706, 1, 0.05), (2.228, 10, 0.05), (-2.750, 30, 0.01), (0, 7, 1)],
)
def test_p_values_match_t_table(statistic, freedom, p_value):
    assert causality.two_sided_p_value(statistic, 1, freedom) == pytest.approx(
        p_value, rel=1e-3
    )


def test_lead_test_distinguishes_effect_from_common_shocks_and_anticipation(spark):
    rng = np.random.default_rng(5)
    years = np.arange(1980, 2020)
    gdp = rng.normal(2, 2, 40)
    shocks = rng.normal(0, 0.5, 40)

    def make_panel(
        common_factor: np.ndarray, num_series: int, noise_std: float = 1
    ) -> pd.DataFrame:
        growth = common_factor + rng.normal(
            0, noise_std, (num_series, len(common_factor))
        )
        index = pd.MultiIndex.from_product(
            [map(str, range(num_series)), years[: len(common_factor)]]
        )
        return pd.Series(growth.ravel(), index).reset_index()

    panels = {
        "led": make_panel(0.6 * np.roll(gdp, 1) + shocks, 30),
        "shocked": make_panel(4 * shocks, 300),
        "foreseeing": make_panel(
            0.6 * (np.roll(gdp, 1) + np.roll(gdp, -1)) + shocks, 30
        ),
        "brief": make_panel(shocks[:6], 30),
    }
    schema = "series string, year int, growth double"
    outcomes = {
        name: spark.createDataFrame(panel, schema) for name, panel in panels.items()
    }
    result = causality.gdp_lead_test(
        outcomes, spark.createDataFrame(make_panel(gdp, 1, 0), schema)
    )
    result = result.toPandas().set_index("outcome")

    assert result.verdict.to_dict() == {
        "led": "gdp_leads",
        "shocked": "no_evidence",
        "foreseeing": "confounded",
        "brief": "too_little_data",
    }
    growth = panels["led"][0].to_numpy().reshape(30, 40)
    design = [np.tile(gdp[:-1], 30), np.tile(gdp[1:], 30), growth[:, :-1].ravel()]
    design = np.column_stack([*design, np.repeat(np.eye(30), 39, axis=0)])
    effect = np.linalg.lstsq(design, growth[:, 1:].ravel())[0][0]
    assert result.next_year_effect["led"] == pytest.approx(effect, abs=1e-4)
    assert abs(effect - 0.6) < 3 * result.std_error["led"]


@pytest.mark.parametrize("dataset", ["medium", "messy"])
def test_lead_test_returns_verdict_for_wages_and_prices(spark, request, dataset):
    result = models.gdp_causal_effect(spark, request.getfixturevalue(dataset)).collect()
    assert sorted(row.outcome for row in result) == ["prices", "wages"]
    assert all(
        row.verdict == "too_little_data" or 0 <= row.p_value <= 1 for row in result
    )
