"""Queries for the study's five research questions, with results sorted for presentation."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagebasket.columns import CATEGORY, CATEGORY_NAME, INDUSTRY, INDUSTRY_NAME
from wagebasket.functions import exact, labels
from wagebasket.functions.text import contains_any
from wagebasket.operators.annual import AnnualSeries, national_wage
from wagebasket.operators.joins import (
    filter_to_matching_years,
    broadcast_join_by_period,
)
from wagebasket.operators.series import first_and_last_years, with_change, with_lag
from wagebasket.sources.workspace import checkpoint

_STAPLE_COLUMNS = (CATEGORY_NAME, "food_price_unit", "avg_price")


def wage_changes(series: AnnualSeries) -> DataFrame:
    """Return annual wages with the percent change from the industry's previous comparable year."""
    return with_change(
        series.comparable_wages(), [INDUSTRY], "avg_wages", "yoy_change_pct"
    )


def price_changes(series: AnnualSeries) -> DataFrame:
    """Return annual prices with the percent change from the food's previous comparable year."""
    prices = series.comparable_prices().select(
        "year", CATEGORY, CATEGORY_NAME, "avg_price"
    )
    return with_change(prices, [CATEGORY], "avg_price", "yoy_change_pct")


def labelled_wage_changes(series: AnnualSeries) -> DataFrame:
    """Return wage changes with a ``trend`` label, dropping rows with a null previous wage."""
    changes = wage_changes(series).dropna(subset=["prev_avg_wages"]).drop(INDUSTRY)
    return changes.withColumn("trend", labels.trend_label(F.col("yoy_change_pct")))


def wage_trend(series: AnnualSeries) -> DataFrame:
    """Report the wage trend for each industry and year."""
    return labelled_wage_changes(series).orderBy(INDUSTRY_NAME, "year")


def basket_prices(
    prices: DataFrame, terms: Iterable[str], case_sensitive: bool = False
) -> DataFrame:
    """Return deduplicated annual prices for foods whose name contains any of the terms."""
    staples = prices.filter(contains_any(F.col(CATEGORY_NAME), terms, case_sensitive))
    return staples.select("year", *_STAPLE_COLUMNS).distinct()


def purchasing_power(
    series: AnnualSeries, terms: Iterable[str], case_sensitive: bool = False
) -> DataFrame:
    """Compute units of each staple the national wage buys in the first and last comparable year."""
    # Non-staples are deduplicated to one null row per year, which marks the year as having prices.
    # A single scan of the quotes therefore yields both the staples and the comparable years.
    staple = F.when(
        contains_any(F.col(CATEGORY_NAME), terms, case_sensitive),
        F.struct(*_STAPLE_COLUMNS),
    )
    prices = checkpoint(series.prices.select("year", staple.alias("staple")).distinct())
    staples = prices.filter(F.col("staple").isNotNull()).select("year", "staple.*")
    quantity = exact.affordable_quantity("avg_national_wage", "avg_price")
    return (
        broadcast_join_by_period(
            staples,
            first_and_last_years(
                filter_to_matching_years(national_wage(series.wages), prices)
            ),
        )
        .select(
            "year",
            F.col("avg_national_wage").alias("avg_monthly_wage_czk"),
            CATEGORY_NAME,
            F.col("avg_price").alias("price_per_unit"),
            "food_price_unit",
            quantity.alias("quantity_affordable"),
        )
        .orderBy("year", CATEGORY_NAME)
    )


def mean_growth(changes: DataFrame, code_col: str, name_col: str) -> DataFrame:
    """Return the name and arithmetic mean of the non-null, rounded yearly changes for each code."""
    growth = exact.ratio(F.sum("yoy_change_pct"), F.count("*")).alias(
        "avg_annual_growth_pct"
    )
    return (
        changes.dropna(subset=["yoy_change_pct"])
        .groupBy(code_col, name_col)
        .agg(growth)
        .drop(code_col)
    )


def price_growth_ranking(series: AnnualSeries) -> DataFrame:
    """Rank foods by mean annual price growth, slowest first."""
    growth = mean_growth(price_changes(series), CATEGORY, CATEGORY_NAME)
    return growth.orderBy("avg_annual_growth_pct", CATEGORY_NAME)


def growth_comparison(wage: str, price: str) -> list[Column]:
    """Build expressions for wage and price growth from their ``prev_`` columns, and their gap."""
    return [
        exact.percent_change(wage, f"prev_{wage}").alias("wage_growth_pct"),
        exact.percent_change(price, f"prev_{price}").alias("price_growth_pct"),
        exact.growth_gap(price, f"prev_{price}", wage, f"prev_{wage}").alias(
            "difference_pct"
        ),
    ]


def national_growth(national_levels: DataFrame) -> DataFrame:
    """Compute national wage and price growth where the previous comparable year has both values."""
    return (
        with_lag(national_levels, [], "avg_national_wage", "avg_national_price")
        .dropna(subset=["prev_avg_national_wage", "prev_avg_national_price"])
        .select("year", *growth_comparison("avg_national_wage", "avg_national_price"))
    )


def price_wage_gap(national_levels: DataFrame, threshold: float) -> DataFrame:
    """Flag years in which food price growth exceeded wage growth by more than ``threshold``."""
    gap_label = labels.gap_label(F.col("difference_pct"), threshold)
    return (
        national_growth(national_levels)
        .withColumn("significant_gap", gap_label)
        .orderBy("year")
    )


def gdp_wage_price_growth(
    gdp_growth: DataFrame, national_levels: DataFrame, fill_first_year: bool = False
) -> DataFrame:
    """Compare GDP growth with wage and price growth in the same year.

    Wage and price growth are computed against the previous output row, so both are null in the
    first row. With ``fill_first_year``, that row is compared with the year preceding the output
    range.
    """
    annual = broadcast_join_by_period(gdp_growth, national_levels)
    if not fill_first_year:
        annual = annual.dropna(subset=["prev_gdp"])
    annual = with_change(annual, [], "avg_national_wage", "wage_growth_pct")
    annual = with_change(annual, [], "avg_national_price", "price_growth_pct")
    return (
        annual.dropna(subset=["prev_gdp"])
        .select(
            "year",
            "gdp",
            "gdp_growth_pct",
            "avg_national_wage",
            "wage_growth_pct",
            "avg_national_price",
            "price_growth_pct",
        )
        .orderBy("year")
    )
