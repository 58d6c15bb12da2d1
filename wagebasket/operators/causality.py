"""A panel regression test of whether GDP growth leads wage and price growth.

Each series' log growth is regressed on the previous year's GDP growth, controlling for current GDP
growth, the series' own lagged growth and a series fixed effect. All series share the same GDP, so
thousands of foods add no independent evidence about it. Standard errors therefore come from a
leave-one-year-out jackknife. As a placebo test, next year's GDP growth must show no effect on
current growth.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.operators.joins import broadcast_join_by_period
from wagebasket.operators.series import (
    consecutive_years,
    history_window,
    lag_by_periods,
)
from wagebasket.sources.workspace import checkpoint

MIN_YEARS = 8

_CONTROLS = ["gdp_now", "prev_growth"]
_FIT_SCHEMA = "outcome string, observations long, years int, effect double, error double, p_value double"


def log_growth(series: DataFrame, key: str, value_column: str) -> DataFrame:
    """Compute 100 times the log change from the previous calendar year, using positive values only."""
    lagged = consecutive_years(
        series.where(F.col(value_column) > 0), [key], value_column
    )
    growth = 100 * (F.log(value_column) - F.log(f"prev_{value_column}"))
    return lagged.select(F.col(key).alias("series"), "year", growth.alias("growth"))


def gdp_lead_test(
    outcomes: Mapping[str, DataFrame], gdp: DataFrame, significance: float = 0.05
) -> DataFrame:
    """Estimate each outcome's next-year growth per point of GDP growth and assign a verdict.

    The verdict is ``gdp_leads`` if the effect is significant after Bonferroni correction and the
    placebo is not, ``confounded`` if both are significant, and ``no_evidence`` if the effect is not.
    Otherwise the effect or its placebo cannot be estimated, and the verdict is ``too_little_data``.

    Args:
        outcomes: The :func:`log_growth` of each group of series, keyed by outcome name.
        gdp: The :func:`log_growth` of one country's GDP.
    """
    gdp = gdp.select(
        "year",
        lag_by_periods("growth", history_window(), 1).alias("gdp_before"),
        F.col("growth").alias("gdp_now"),
        lag_by_periods("growth", history_window(), -1).alias("gdp_after"),
    )
    outcome_panels = (
        consecutive_years(growth, ["series"], "growth").withColumn(
            "outcome", F.lit(name)
        )
        for name, growth in outcomes.items()
    )
    panel = checkpoint(
        broadcast_join_by_period(reduce(DataFrame.union, outcome_panels), gdp)
    )
    placebo = _fit(panel, ["gdp_after", "gdp_before", *_CONTROLS]).select(
        "outcome", F.col("p_value").alias("placebo_p_value")
    )
    p_value = F.col("p_value")
    placebo_p_value = F.col("placebo_p_value")
    verdict = (
        F.when(p_value >= significance / len(outcomes), "no_evidence")
        .when(p_value.isNull() | placebo_p_value.isNull(), "too_little_data")
        .when(placebo_p_value < significance, "confounded")
        .otherwise("gdp_leads")
    )
    return (
        _fit(panel, ["gdp_before", *_CONTROLS])
        .join(placebo, "outcome", "left")
        .select(
            "outcome",
            F.col("observations").alias("observation_count"),
            F.col("years").alias("year_count"),
            F.round("effect", 4).alias("next_year_effect"),
            F.round("error", 4).alias("std_error"),
            F.round(p_value, 4).alias("p_value"),
            F.round(placebo_p_value, 4).alias("placebo_p_value"),
            verdict.alias("verdict"),
        )
    )


def _fit(panel: DataFrame, regressors: Sequence[str]) -> DataFrame:
    """Estimate the first regressor's coefficient per outcome from yearly sums of cross-products."""
    variables = [*regressors, "growth"]
    series_window = Window.partitionBy("outcome", "series")
    cross_products = F.array(
        *(F.sum(F.col(a) * F.col(b)) for a in regressors for b in variables)
    )
    return (
        panel.dropna(subset=variables)
        .withColumns(
            {name: F.col(name) - F.avg(name).over(series_window) for name in variables}
        )
        .groupBy("outcome", "year")
        .agg(F.count("*").alias("observations"), cross_products.alias("products"))
        .groupBy("outcome")
        .applyInPandas(
            lambda yearly_stats: _jackknife(yearly_stats, len(regressors)), _FIT_SCHEMA
        )
    )


def _jackknife(yearly_stats: pd.DataFrame, num_regressors: int) -> pd.DataFrame:
    cross_products = np.stack(yearly_stats["products"]).reshape(
        len(yearly_stats), num_regressors, num_regressors + 1
    )
    full_sample = cross_products.sum(axis=0, keepdims=True)
    samples = np.concatenate([full_sample, full_sample - cross_products])
    xtx, xty = samples[..., :-1], samples[..., -1:]
    tolerance = 1e-9 * yearly_stats["observations"].sum()
    effect = std_error = p_value = np.nan
    if (
        len(yearly_stats) >= MIN_YEARS
        and (np.linalg.matrix_rank(xtx, tolerance) == num_regressors).all()
    ):
        effect, *jackknife_estimates = np.linalg.solve(xtx, xty)[:, 0, 0]
        std_error = np.sqrt((len(yearly_stats) - 1) * np.var(jackknife_estimates))
        p_value = two_sided_p_value(effect, std_error, len(yearly_stats) - 1)
    row = [
        yearly_stats["outcome"].iloc[0],
        yearly_stats["observations"].sum(),
        len(yearly_stats),
    ]
    return pd.DataFrame([[*row, effect, std_error, p_value]])


def two_sided_p_value(
    estimate: float, std_error: float, degrees_of_freedom: int
) -> float:
    """Compute the two-sided Student's t p-value using Gauss-Legendre quadrature.

    A tangent substitution reduces the density to a power of the cosine.
    """
    nodes, weights = np.polynomial.legendre.leggauss(64)

    def integrate_tail(angle: float) -> float:
        half_width = (np.pi / 2 - angle) / 2
        return (
            half_width
            * weights
            @ np.cos(angle + half_width * (nodes + 1)) ** (degrees_of_freedom - 1)
        )

    return integrate_tail(
        np.arctan2(abs(estimate), std_error * np.sqrt(degrees_of_freedom))
    ) / integrate_tail(0)
