"""Trend estimation, seasonal decomposition and forecasting of monthly food prices.

Spark collects each food's monthly series into one row, whose size is bounded by the date range.
Each Arrow batch is then pivoted into a (months, foods) matrix so that all its series are fitted in
one vectorised pass. All models are additive in log space, so effects are proportional to the price.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from dateutil.easter import easter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.columns import CATEGORY
from wagebasket.functions.periods import (
    FIRST_YEAR,
    LAST_YEAR,
    month_number,
    month_start,
)
from wagebasket.operators.breaks import detect_breaks, nan_median, first_differences
from wagebasket.operators.joins import repartition_by_key
from wagebasket.sources.workspace import checkpoint

LONG_RUN_SMOOTHNESS = 14400
CYCLE_SMOOTHNESS = 200
SEASON_MEMORY_YEARS = 3
EASTER_DAYS = 10
MIN_FORECAST_MONTHS = 24
# Minimum log change flagged as a spike in each pass. The first is high to preserve Easter effects.
SPIKE_TOLERANCES = (0.2, 0.02, 0.02, 0.02)


def smooth_trend(
    monthly: DataFrame, smoothness: float = LONG_RUN_SMOOTHNESS
) -> DataFrame:
    """Fit a Hodrick-Prescott trend, spanning gaps, to each food with at least three prices."""

    def fit(months: np.ndarray, prices: np.ndarray) -> _FitOutput:
        observed = ~np.isnan(prices)
        in_span = _observed_span_mask(observed)
        trend = _hp_filter(np.nan_to_num(np.log(prices)), observed, in_span, smoothness)
        return _FitOutput(in_span, months, [prices, np.exp(trend)])

    return _fit_per_food(monthly, 3, fit, ["price", "trend_price"])


def seasonally_adjust(monthly: DataFrame) -> DataFrame:
    """Decompose each price into seasonal, Easter and spike factors and an adjusted price.

    The product of the three factors and ``adjusted_price`` is ``price``. Only transient jumps are
    spikes; level shifts remain in ``adjusted_price`` and ``trend_price``. Series of any length use
    the same model, but a calendar month needs prices in two years to get a seasonal effect.
    """

    def fit(months: np.ndarray, prices: np.ndarray) -> _FitOutput:
        components = _decompose(months, prices)
        factors = np.exp([components.season, components.holiday, components.spike])
        outputs = [
            prices,
            *factors,
            prices / factors.prod(axis=0),
            np.exp(components.trend),
        ]
        return _FitOutput(~np.isnan(prices), months, outputs)

    factor_cols = ["seasonal_factor", "holiday_factor", "spike_factor"]
    return _fit_per_food(
        monthly, 1, fit, ["price", *factor_cols, "adjusted_price", "trend_price"]
    )


def forecast_next_year(monthly: DataFrame) -> DataFrame:
    """Return ``forecast_price`` for the twelve months after each food's last observed year.

    Extrapolates the latest adjusted level at the long-run drift and reapplies the latest
    seasonal component.
    """

    def fit(months: np.ndarray, prices: np.ndarray) -> _FitOutput:
        components = _decompose(months, prices)
        adjusted = (
            np.nan_to_num(np.log(prices)) - components.season - components.holiday
        )
        age = np.arange(len(prices))[::-1, None]
        drift = _weighted_slope(adjusted, components.regular)
        min_age = np.where(components.regular, age, len(prices)).min(axis=0)
        recency_weights = components.regular * 0.5 ** np.abs(age - min_age)
        level = np.average(adjusted + drift * age, axis=0, weights=recency_weights)
        horizons = np.arange(1, 13)[:, None]
        forecast = np.exp(level + drift * horizons + components.season[-12:])
        return _FitOutput(
            np.ones(forecast.shape, bool), months[-1] + horizons, [forecast]
        )

    return _fit_per_food(monthly, MIN_FORECAST_MONTHS, fit, ["forecast_price"])


def backtest_forecast(monthly: DataFrame) -> DataFrame:
    """Hold out the latest year, forecast it from earlier years and join the actual prices."""
    monthly = checkpoint(monthly)
    year = F.year("month_start")
    test_year = monthly.agg(F.max(year)).scalar()
    forecasts = forecast_next_year(monthly.where(year < test_year)).where(
        year == test_year
    )
    actuals = monthly.where(year == test_year).withColumnRenamed(
        "price", "actual_price"
    )
    return actuals.join(forecasts, [CATEGORY, "month_start"], "right")


class _FitOutput(NamedTuple):
    """Fit results as (months, foods) matrices: output mask, month numbers and column values."""

    wanted: np.ndarray
    months: np.ndarray
    figures: list[np.ndarray]


class _Components(NamedTuple):
    """Log-price components, plus a ``regular`` mask of observed months without a spike."""

    trend: np.ndarray
    season: np.ndarray
    holiday: np.ndarray
    spike: np.ndarray
    regular: np.ndarray


def _fit_per_food(
    monthly: DataFrame,
    min_months: int,
    fit: Callable[[np.ndarray, np.ndarray], _FitOutput],
    names: list[str],
) -> DataFrame:
    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Bucket by series length so one outlier date cannot inflate the matrix for all foods.
            buckets = batch["years"].to_numpy() // 32
            for sub_batch in (
                batch.filter(buckets == bucket) for bucket in np.unique(buckets)
            ):
                mask, months, outputs = fit(*_to_matrices(sub_batch))
                foods = sub_batch[CATEGORY].take(np.nonzero(mask)[1])
                columns = [
                    pa.array(output[mask], from_pandas=True) for output in outputs
                ]
                yield pa.record_batch(
                    [foods, months[mask].astype(np.int32), *columns],
                    [CATEGORY, "month", *names],
                )

    point = F.struct(month_number("month_start").alias("month"), "price")
    series = (
        repartition_by_key(monthly, CATEGORY)
        .groupBy(CATEGORY)
        .agg(
            F.collect_list(point).alias("points"),
            F.year(F.max("month_start")).alias("last_year"),
            (F.year(F.max("month_start")) - F.year(F.min("month_start")) + 1).alias(
                "years"
            ),
        )
        .where(F.size("points") >= min_months)
    )
    schema = ", ".join(
        [f"{CATEGORY} string", "month int", *(f"{name} double" for name in names)]
    )
    return series.mapInArrow(fit_batches, schema).select(
        CATEGORY, month_start(F.col("month")).alias("month_start"), *names
    )


def _to_matrices(series: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Build month and NaN-padded price matrices of whole years, ending at each food's last year."""
    n_months = 12 * series["years"].to_numpy().max()
    first_month = 12 * (series["last_year"].to_numpy() + 1) - n_months
    food_idx = series["points"].value_parent_indices().to_numpy()
    month, price = (field.to_numpy() for field in series["points"].flatten().flatten())
    prices = np.full((n_months, len(series)), np.nan)
    prices[month - first_month[food_idx], food_idx] = price
    return first_month + np.arange(n_months)[:, None], prices


def _observed_span_mask(observed: np.ndarray) -> np.ndarray:
    return (
        np.logical_or.accumulate(observed)
        & np.logical_or.accumulate(observed[::-1])[::-1]
    )


def _centred_time(weights: np.ndarray) -> np.ndarray:
    time = np.arange(len(weights))[:, None]
    return time - (weights * time).sum(axis=0) / weights.sum(axis=0)


def _weighted_slope(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    time = _centred_time(weights)
    return (weights * time * values).sum(axis=0) / (weights * time**2).sum(
        axis=0
    ).clip(1e-9)


def _hp_filter(
    values: np.ndarray, weights: np.ndarray, in_span: np.ndarray, smoothness: float
) -> np.ndarray:
    """Minimise weighted squared errors plus ``smoothness`` times squared second differences.

    The normal equations are pentadiagonal, so Gaussian elimination is linear in the number of
    months. A linear trend is not penalised, so it is removed first to preserve numerical precision.
    """
    linear_trend = np.average(values, axis=0, weights=weights)
    linear_trend = linear_trend + _weighted_slope(values, weights) * _centred_time(
        weights
    )
    penalty = np.pad(
        smoothness * (in_span[:-2] & in_span[2:]).astype(float), ((2, 4), (0, 0))
    )
    start_penalty = penalty[2:]
    mid_penalty = penalty[1:-1]
    end_penalty = penalty[:-2]
    padding = ((0, 2), (0, 0))
    diagonal = (
        np.pad(weights | ~in_span, padding)
        + start_penalty
        + 4 * mid_penalty
        + end_penalty
    )
    off_diag1 = -2 * (start_penalty + mid_penalty)
    off_diag2 = start_penalty
    solution = np.pad(weights * (values - linear_trend), padding)
    for month in range(len(values)):
        factor1 = off_diag1[month] / diagonal[month]
        factor2 = off_diag2[month] / diagonal[month]
        diagonal[month + 1] -= factor1 * off_diag1[month]
        off_diag1[month + 1] -= factor1 * off_diag2[month]
        diagonal[month + 2] -= factor2 * off_diag2[month]
        solution[month + 1] -= factor1 * solution[month]
        solution[month + 2] -= factor2 * solution[month]
    for month in reversed(range(len(values))):
        upper_sum = (
            off_diag1[month] * solution[month + 1]
            + off_diag2[month] * solution[month + 2]
        )
        solution[month] = (solution[month] - upper_sum) / diagonal[month]
    return np.where(in_span, linear_trend + solution[:-2], 0)


def _decompose(months: np.ndarray, prices: np.ndarray) -> _Components:
    """Backfit breaks, trend, Easter effect and seasonality, each on the residuals of the others."""
    observed = ~np.isnan(prices)
    in_span = _observed_span_mask(observed)
    log_prices = np.nan_to_num(np.log(prices))
    exposure = _easter_exposure(months)
    recurring = np.tile(
        _reshape_by_year(observed).sum(axis=0) > 1, (len(prices) // 12, 1)
    )
    season = _fixed_seasonality(log_prices, observed)
    holiday = np.zeros_like(log_prices)
    for tolerance in SPIKE_TOLERANCES:
        spike, level, regular = detect_breaks(
            log_prices - season - holiday, observed, tolerance
        )
        residual = log_prices - season - holiday - spike - level
        trend = level + _hp_filter(residual, observed, in_span, CYCLE_SMOOTHNESS)
        holiday = _holiday_effect(log_prices - trend, regular, exposure)
        season = _moving_seasonality(log_prices - trend - holiday, regular & recurring)
    spike, _, regular = detect_breaks(
        log_prices - season - holiday, observed, SPIKE_TOLERANCES[-1]
    )
    return _Components(trend, season, holiday, spike, regular)


def _reshape_by_year(values: np.ndarray) -> np.ndarray:
    return values.reshape(len(values) // 12, 12, -1)


def _fixed_seasonality(log_prices: np.ndarray, observed: np.ndarray) -> np.ndarray:
    """Estimate fixed seasonality, robust to breaks, from each calendar month's median change."""
    changes = first_differences(log_prices, observed)
    changes = _reshape_by_year(changes - nan_median(changes))
    # Append an all-zero year as a tie-breaker for when two years disagree.
    median_change = nan_median(np.concatenate([changes, np.zeros_like(changes[:1])]))
    median_change *= np.isfinite(changes).sum(axis=0) > 1
    season = (median_change - median_change.mean(axis=0)).cumsum(axis=0)
    return np.tile(season - season.mean(axis=0), (len(changes), 1))


def _moving_seasonality(detrended: np.ndarray, regular: np.ndarray) -> np.ndarray:
    """Average each calendar month over nearby years, centred to sum to zero within each year."""
    totals = _smooth_across_years(_reshape_by_year(regular * detrended))
    weights = _smooth_across_years(_reshape_by_year(regular))
    has_data = weights > 0
    means = np.divide(totals, weights, out=np.zeros_like(totals), where=has_data)
    centre = means.sum(axis=1, keepdims=True) / np.maximum(
        has_data.sum(axis=1, keepdims=True), 1
    )
    return (has_data * (means - centre)).reshape(detrended.shape)


def _smooth_across_years(values: np.ndarray) -> np.ndarray:
    """Compute a two-sided, exponentially weighted sum across years."""
    decay = np.exp(-1 / SEASON_MEMORY_YEARS)
    past = values.astype(float)
    future = values.astype(float)
    for year in range(1, len(values)):
        past[year] += decay * past[year - 1]
        future[-1 - year] += decay * future[-year]
    return past + future - values


def _easter_exposure(months: np.ndarray) -> np.ndarray:
    """Return each month's share of the pre-Easter window, minus its long-run mean share."""
    min_year = months.min() // 12
    max_year = months.max() // 12
    march_share = _march_shares(
        np.clip(np.arange(min_year, max_year + 1), FIRST_YEAR, LAST_YEAR)
    )
    march_share -= _march_shares(np.arange(1900, 2100)).mean()
    exposure = np.zeros((len(march_share), 12))
    exposure[:, 2], exposure[:, 3] = march_share, -march_share
    return exposure.ravel()[months - 12 * min_year]


def _march_shares(years: np.ndarray) -> np.ndarray:
    april_days = [
        sunday.day - 1 if sunday.month == 4 else 0 for sunday in map(easter, years)
    ]
    return 1 - np.minimum(april_days, EASTER_DAYS) / EASTER_DAYS


def _holiday_effect(
    detrended: np.ndarray, regular: np.ndarray, exposure: np.ndarray
) -> np.ndarray:
    """Regress on holiday exposure, net of seasonality; keep effects above three standard errors."""
    in_sample = regular & (exposure != 0)
    x = in_sample * (exposure - _moving_seasonality(exposure, regular))
    y = in_sample * (detrended - _moving_seasonality(detrended, regular))
    sum_sq_x = (x**2).sum(axis=0)
    effect = (x * y).sum(axis=0) / np.maximum(sum_sq_x, 1e-9)
    residual_var = ((y - effect * x) ** 2).sum(axis=0) / np.maximum(
        in_sample.sum(axis=0) - 3, 1
    )
    is_significant = (sum_sq_x > 1) & (effect**2 * sum_sq_x > 9 * residual_var)
    return exposure * np.where(is_significant, effect, 0)
