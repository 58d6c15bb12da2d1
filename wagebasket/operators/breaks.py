"""Detect transient spikes and level shifts in log-price matrices of shape (months, foods).

A rolling median over five observed months preserves step changes and filters out deviations that
last one or two months. Its residuals therefore identify spikes, and its jumps identify level shifts.
"""

from typing import NamedTuple

import numpy as np

# Break threshold, in robust standard deviations of a food's monthly noise.
THRESHOLD_DEVIATIONS = 4.5
MIN_LEVEL_SHIFT = 0.02
# A doubling always counts as a break, regardless of the noise level.
CERTAIN_BREAK_THRESHOLD = np.log(2)
# Reversion cannot be observed at the endpoints of a series, so only jumps large enough to suggest
# a data entry error count as spikes there.
ENDPOINT_SPIKE_THRESHOLD = np.log(3)


class Breaks(NamedTuple):
    """Each month's ``spike`` and cumulative ``level`` shift, plus a ``regular`` mask of the months
    that have a price and are neither a spike nor an unconfirmed jump at an endpoint.
    """

    spike: np.ndarray
    level: np.ndarray
    regular: np.ndarray


def detect_breaks(
    log_prices: np.ndarray, observed: np.ndarray, min_spike: float
) -> Breaks:
    """Detect spikes and level shifts in seasonally adjusted series, skipping missing months."""
    neighbours = _Neighbours(observed)
    changes = first_differences(log_prices, observed)
    elapsed = first_differences(np.indices(log_prices.shape)[0], observed)
    drift = nan_median(changes / elapsed) * elapsed
    threshold = (
        THRESHOLD_DEVIATIONS * 1.4826 * nan_median(np.abs(changes - drift)) / np.sqrt(2)
    )

    rolling_median = np.median(
        [neighbours(log_prices, offset) for offset in range(-2, 3)], axis=0
    )
    direction = np.where(neighbours.turn == 0, 1, -1)
    endpoint_median = np.median(
        [neighbours(log_prices, offset * direction) for offset in range(3)], axis=0
    )
    is_endpoint = ((neighbours.turn == 0) | (neighbours.turn == neighbours.last)) & (
        neighbours.last > 1
    )
    residual = observed * (
        log_prices - np.where(is_endpoint, endpoint_median, rolling_median)
    )
    is_outlier = np.abs(residual) > threshold.clip(min_spike, CERTAIN_BREAK_THRESHOLD)
    spike = residual * np.where(
        is_endpoint, np.abs(residual) > ENDPOINT_SPIKE_THRESHOLD, is_outlier
    )

    jump = first_differences(log_prices - spike, observed) - drift
    smoothed_jump = (
        first_differences(rolling_median - is_endpoint * spike, observed) - drift
    )
    is_level_shift = np.minimum(np.abs(jump), np.abs(smoothed_jump)) > threshold.clip(
        MIN_LEVEL_SHIFT, CERTAIN_BREAK_THRESHOLD
    )
    return Breaks(
        spike, np.where(is_level_shift, jump, 0).cumsum(axis=0), observed & ~is_outlier
    )


def first_differences(values: np.ndarray, observed: np.ndarray) -> np.ndarray:
    """Return each observed month's change from the previous observation, or NaN where undefined."""
    neighbours = _Neighbours(observed)
    return np.where(
        observed & (neighbours.turn > 0), values - neighbours(values, -1), np.nan
    )


def nan_median(values: np.ndarray) -> np.ndarray:
    """Return the median along the first axis ignoring NaN, or 0 if all values are NaN."""
    sorted_values = np.sort(values, axis=0)
    count = np.isfinite(values).sum(axis=0)
    middle_values = np.take_along_axis(
        sorted_values, np.array([(count - 1) // 2, count // 2]), axis=0
    )
    return np.nan_to_num(middle_values.mean(axis=0))


class _Neighbours:
    """Lead/lag lookup over observed months, clamped to each food's first and last observation."""

    def __init__(self, observed: np.ndarray) -> None:
        self.turn = observed.cumsum(axis=0) - 1
        self.last = observed.sum(axis=0) - 1
        self._months = np.argsort(~observed, axis=0, kind="stable")

    def __call__(self, values: np.ndarray, offset: int | np.ndarray) -> np.ndarray:
        month_indices = np.take_along_axis(
            self._months, (self.turn + offset).clip(0, self.last), axis=0
        )
        return np.take_along_axis(values, month_indices, axis=0)
