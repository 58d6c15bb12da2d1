"""Test trend smoothing against a dense solver, and adjustment and forecasts against known values."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from dateutil.easter import easter

from tests import datasets
from tests.datasets import food, quote
from tests.support import select
from wagebasket.columns import CATEGORY
from wagebasket.operators import decomposition
from wagebasket.plans import models

KEY_COLUMNS = [CATEGORY, "month_start"]


def monthly_prices(data_dir: str) -> pd.DataFrame:
    prices = select(data_dir, "SELECT * FROM monthly_prices").sort_values(KEY_COLUMNS)
    return prices.assign(month_start=prices.month_start.dt.date)


def series(spark, **prices_by_food):
    """Build a DataFrame of monthly prices starting in January 2000, skipping NaNs."""
    rows = [
        (code, date(2000 + month // 12, month % 12 + 1, 1), float(price))
        for code, prices in prices_by_food.items()
        for month, price in enumerate(prices)
        if not np.isnan(price)
    ]
    return spark.createDataFrame(
        rows, f"{CATEGORY} string, month_start date, price double"
    )


@pytest.mark.parametrize("dataset", ["medium", "messy"])
def test_trend_solves_the_penalised_least_squares_problem(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    result = (
        models.price_trend_smoothing(spark, data_dir)
        .toPandas()
        .sort_values(KEY_COLUMNS)
    )
    expected = []
    for code, rows in monthly_prices(data_dir).groupby(CATEGORY):
        if len(rows) < 3:
            continue
        months = pd.date_range(
            rows.month_start.min(), rows.month_start.max(), freq="MS"
        ).date
        prices = rows.set_index("month_start").price.reindex(months).to_numpy()
        second_diff = np.diff(np.eye(len(months)), 2, axis=0)
        system_matrix = np.diag(~np.isnan(prices)) + 14400 * second_diff.T @ second_diff
        trend = np.exp(np.linalg.solve(system_matrix, np.nan_to_num(np.log(prices))))
        expected.append(
            pd.DataFrame(
                {
                    CATEGORY: code,
                    "month_start": months,
                    "price": prices,
                    "trend_price": trend,
                }
            )
        )
    pd.testing.assert_frame_equal(
        result.reset_index(drop=True), pd.concat(expected, ignore_index=True), rtol=1e-7
    )


def test_trend_preserves_constant_growth_across_long_gaps(spark):
    growing = 10 * 1.002 ** np.arange(900)
    sparse = np.where(np.isin(np.arange(900), [0, 1, 899]), growing, np.nan)
    prices_df = series(spark, sparse=sparse, short=growing[:3], too_short=growing[:2])
    result = decomposition.smooth_trend(prices_df).toPandas().sort_values(KEY_COLUMNS)
    np.testing.assert_allclose(result.trend_price, [*growing[:3], *growing], rtol=1e-9)


def test_adjustment_recovers_moving_seasonality_easter_effect_and_spikes(spark):
    time = np.arange(240)
    baseline = 50 * np.exp(
        0.003 * time + np.random.default_rng(1).normal(0, 0.004, 240)
    )
    seasonal = np.exp(np.linspace(0.05, 0.15, 240) * np.sin(2 * np.pi * time / 12))
    holiday = np.ones(240)
    for year in range(20):
        for day in pd.date_range(end=easter(2000 + year), periods=11)[:-1]:
            holiday[12 * year + day.month - 1] *= np.exp(0.01)
    spikes = np.ones(240)
    spikes[[30, 100, 230, 239]] = [10, 0.1, 1.5, 10]
    prices_df = series(
        spark, eggs=baseline * seasonal * holiday * spikes, flour=baseline * seasonal
    )

    result = (
        decomposition.seasonally_adjust(prices_df).toPandas().sort_values(KEY_COLUMNS)
    )

    eggs, flour = (rows for _, rows in result.groupby(CATEGORY))
    assert np.std(np.log(eggs.adjusted_price / baseline)) < 0.007
    assert list(np.flatnonzero(np.abs(np.log(eggs.spike_factor)) > 0.1)) == [
        30,
        100,
        230,
        239,
    ]
    assert np.ptp(np.log(eggs.holiday_factor.iloc[2::12])) == pytest.approx(
        0.1, abs=0.015
    )
    assert (flour.holiday_factor == 1).all()
    assert flour.seasonal_factor.iloc[3] < 1.09 < 1.13 < flour.seasonal_factor.iloc[231]


@pytest.mark.parametrize("dataset", ["medium", "messy"])
def test_adjustment_components_reconstruct_original_prices(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    result = (
        models.seasonally_adjusted_prices(spark, data_dir)
        .toPandas()
        .sort_values(KEY_COLUMNS)
    )
    expected = monthly_prices(data_dir)
    components = result[
        ["adjusted_price", "seasonal_factor", "holiday_factor", "spike_factor"]
    ]
    np.testing.assert_allclose(
        components.prod(axis=1, skipna=False), expected.price, rtol=1e-12
    )
    assert (result.spike_factor != 1).mean() < 0.1


def test_adjustment_preserves_constant_single_season_price(spark):
    summer_only = np.where(np.isin(np.arange(120) % 12, [5, 6, 7]), 12.5, np.nan)
    result = decomposition.seasonally_adjust(
        series(spark, berries=summer_only)
    ).toPandas()
    np.testing.assert_allclose(result.adjusted_price, np.full(30, 12.5))


def run_seasonal_adjustment(spark, **prices_by_food) -> dict[str, pd.DataFrame]:
    result = decomposition.seasonally_adjust(series(spark, **prices_by_food)).toPandas()
    return dict(list(result.sort_values(KEY_COLUMNS).groupby(CATEGORY)))


def test_adjustment_removes_spike_for_any_series_length(spark):
    spiked = {
        f"{position} of {length}": np.where(np.arange(length) == position, 200, 20)
        for length in (3, 6, 13, 23, 24, 25, 60)
        for position in range(length)
    }
    for name, rows in run_seasonal_adjustment(spark, **spiked, single=[20]).items():
        np.testing.assert_allclose(
            rows[["adjusted_price", "trend_price"]], 20, err_msg=name
        )


def test_adjustment_preserves_level_shift_at_any_position(spark):
    shifted = {
        f"{position} of {length}": np.where(np.arange(length) >= position, 26, 20)
        for length in (2, 6, 23, 24, 36, 120)
        for position in range(1, length)
    }
    for name, rows in run_seasonal_adjustment(spark, **shifted).items():
        np.testing.assert_allclose(rows.adjusted_price, shifted[name], err_msg=name)
        np.testing.assert_allclose(rows.trend_price, shifted[name], err_msg=name)


@pytest.mark.parametrize("step_month", [55, 116])
def test_adjustment_preserves_level_shift_with_seasonality_trend_and_noise(
    spark, step_month
):
    time = np.arange(120)
    noise = np.random.default_rng(2).normal(0, 0.005, 120)
    expected = np.where(time >= step_month, 26, 20) * np.exp(0.003 * time + noise)
    (rows,) = run_seasonal_adjustment(
        spark, food=expected * np.exp(0.1 * np.sin(2 * np.pi * time / 12))
    ).values()
    np.testing.assert_allclose(rows.adjusted_price, expected, rtol=0.01)
    assert (rows.spike_factor == 1).all()


def test_level_shifts_in_sample_data_are_not_flagged_as_spikes(spark, large):
    result = (
        models.seasonally_adjusted_prices(spark, large)
        .toPandas()
        .set_index(KEY_COLUMNS)
        .sort_index()
    )
    rolling_sign_sums = (
        np.sign(np.log(result.spike_factor)).groupby(CATEGORY).rolling(3).sum()
    )
    assert rolling_sign_sums.abs().max() < 3
    shifted = result.loc["K1001872"].loc[date(2009, 6, 1) : date(2009, 11, 1)]
    assert (shifted.spike_factor == 1).all()
    assert (
        shifted.adjusted_price.iloc[1:] > 1.12 * shifted.adjusted_price.iloc[0]
    ).all()


def evaluate_forecast(spark, data_dir: str) -> float:
    """Validate the forecast rows and return the error relative to a naive last-price forecast."""
    result = models.price_forecast(spark, data_dir).toPandas()
    prices = monthly_prices(data_dir)
    test_year = prices.month_start.max().year
    history = prices[prices.month_start < date(test_year, 1, 1)].groupby(CATEGORY)
    latest = history.last()[history.size() >= 24]
    latest = latest[latest.month_start >= date(test_year - 1, 1, 1)]

    months = [date(test_year, month, 1) for month in range(1, 13)]
    expected_index = pd.MultiIndex.from_product([latest.index, months])
    result = result.set_index(KEY_COLUMNS).sort_index()
    assert list(result.index) == list(expected_index)
    np.testing.assert_allclose(
        result.actual_price, prices.set_index(KEY_COLUMNS).price.reindex(expected_index)
    )
    assert np.isfinite(np.log(result.forecast_price)).all()
    forecast_error = np.abs(np.log(result.forecast_price / result.actual_price)).mean()
    naive_error = np.abs(
        np.log(latest.price.repeat(12).to_numpy() / result.actual_price)
    ).mean()
    return forecast_error / naive_error


@pytest.mark.parametrize("dataset", ["small", "medium", "large"])
def test_forecast_beats_naive_baseline(spark, request, dataset):
    assert evaluate_forecast(spark, request.getfixturevalue(dataset)) <= 0.9


def test_forecast_returns_expected_rows_for_messy_sources(spark, messy):
    assert np.isfinite(evaluate_forecast(spark, messy))


def test_test_year_does_not_leak_into_forecast(spark, tmp_path):
    def run_forecast(name: str, test_year_price: int) -> list[float]:
        prices = [
            quote(date(2020 + m // 12, m % 12 + 1, 3), "F", 20 + m % 5)
            for m in range(36)
        ]
        prices.append(quote(date(2023, 2, 1), "F", test_year_price))
        data_dir = datasets.write(
            tmp_path / name, prices=prices, categories=[food("F")]
        )
        result = models.price_forecast(spark, data_dir).orderBy("month_start")
        return [row.forecast_price for row in result.collect()]

    low_price_forecast = run_forecast("cheap", 1)
    assert len(low_price_forecast) == 12
    assert low_price_forecast == run_forecast("dear", 1000)
