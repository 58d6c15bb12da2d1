"""Question 5 and related reports: how GDP growth relates to wage and food price growth."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wagebasket.operators import gdp, questions
from wagebasket.operators.series import year_span
from wagebasket.plans.inputs import Inputs, as_report
from wagebasket.plans.store import StudyStore
from wagebasket.settings import DEFAULTS, Settings
from wagebasket.sources.readers import Location
from wagebasket.sources.workspace import checkpoint


def gdp_growth(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute GDP growth per European country within the comparable period.

    Growth is relative to the previous year with data. Each country's first year is kept with null
    growth. Duplicate rows are counted once.
    """
    inputs = Inputs(spark, location, settings)
    return as_report(gdp.gdp_growth(inputs.macro_panel(inputs.series().span())))


def european_gdp_per_head(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank European countries by GDP per capita to benchmark the home country.

    Returns one row per country and year in the comparable period with GDP and population data. Ties
    share a rank, and each row includes that year's GDP per capita for all these countries combined.
    """
    inputs = Inputs(spark, location, settings)
    return as_report(gdp.gdp_per_capita(inputs.macro_panel(inputs.series().span())))


def gdp_wage_price_growth(
    spark: SparkSession,
    location: Location | StudyStore,
    settings: Settings = DEFAULTS,
    fill_first_year: bool = False,
) -> DataFrame:
    """Question 5: compare home country GDP growth with same-year wage and food price growth.

    Returns one row per comparable year with an earlier GDP value in the period, sorted by year.
    Wage and price growth are relative to the previous output row, so they are null in the first
    row unless ``fill_first_year`` is set.
    """
    home_growth, levels = _home_growth_and_levels(spark, location, settings)
    return as_report(
        questions.gdp_wage_price_growth(home_growth, levels, fill_first_year)
    )


def gdp_lagged_effect(
    spark: SparkSession,
    location: Location | StudyStore,
    settings: Settings = DEFAULTS,
    lags: Sequence[int] = gdp.LAGS,
) -> DataFrame:
    """Compare GDP growth with wage and price growth at each lag (0 and 1 years by default).

    ``year`` is the year of the GDP growth; wage and price growth are from ``lag_years`` later.
    """
    return as_report(_lagged_effect(spark, location, settings, lags))


def gdp_correlation(
    spark: SparkSession,
    location: Location | StudyStore,
    settings: Settings = DEFAULTS,
    lags: Sequence[int] = gdp.LAGS,
) -> DataFrame:
    """Correlate wage and price growth with GDP growth at each lag (0 and 1 years by default).

    Computes Pearson correlations over the ``n`` complete rows of :func:`gdp_lagged_effect` per lag.
    The correlation is null if either series is constant.
    """
    return gdp.lagged_correlation(_lagged_effect(spark, location, settings, lags))


def category_gdp_correlation(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Correlate each food's price growth with GDP growth at lags of 0 and 1 years.

    Growth uses consecutive calendar years only. Each food needs at least three pairs per lag.
    """
    inputs = Inputs(spark, location, settings)
    return gdp.food_correlation(inputs.annual_prices(), inputs.home_economy())


def gdp_effect_models(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Regress each industry's wage growth on current and lagged GDP growth, in percentage points.

    Fits a least-squares model per industry with at least five years of data. The coefficients are
    null when GDP growth varies too little to separate the effects.
    """
    inputs = Inputs(spark, location, settings)
    return gdp.wage_response_models(inputs.annual_wages(), inputs.home_economy())


def _home_growth_and_levels(
    spark: SparkSession, location: Location | StudyStore, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    if isinstance(location, StudyStore):
        levels = location.series().national_levels()
        indicators = location.indicators()
    else:
        inputs = Inputs(spark, location, settings)
        inputs.open_all()
        # The levels are reused for the year range; checkpoint to avoid rescanning both sources.
        levels = checkpoint(inputs.series().national_levels())
        indicators = inputs.macro_panel(year_span(levels))
    return gdp.filter_country(gdp.gdp_growth(indicators), settings.home_country), levels


def _lagged_effect(
    spark: SparkSession,
    location: Location | StudyStore,
    settings: Settings,
    lags: Sequence[int],
) -> DataFrame:
    home_growth, levels = _home_growth_and_levels(spark, location, settings)
    return gdp.lagged_effect(home_growth, questions.national_growth(levels), lags)
