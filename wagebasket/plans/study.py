"""Jobs for the five food affordability questions and their underlying annual series.

Comparable years have both wage reports for a listed industry and national quotes for a listed
food. Every mean and percentage is rounded to two decimal places before downstream use. Changes are
measured against the previous row of a series, even across missing years.

Jobs that use comparable years accept either the source location or a
:class:`~wagebasket.plans.store.StudyStore`, whose primary table yields the same results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.columns import REGION
from wagebasket.functions import labels
from wagebasket.operators import annual, questions
from wagebasket.plans.inputs import Inputs, as_report
from wagebasket.plans.store import StudyStore
from wagebasket.settings import DEFAULTS, Settings
from wagebasket.sources.readers import Location


def annual_wages(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the average gross wage per industry and year, for all years in the payroll data.

    Only industries in the lookup table are included, which excludes all-industry figures. If all of
    an industry's values for a year are null, its row is kept with a null wage.
    """
    return as_report(Inputs(spark, location, settings).annual_wages())


def annual_prices(
    spark: SparkSession,
    location: Location,
    settings: Settings = DEFAULTS,
    region_code: str | None = None,
) -> DataFrame:
    """Compute the average national price per food and year, with pack size, for all quoted years.

    Only foods in the lookup table are included. Quotes are weighted equally regardless of date. If
    all of a food's values for a year are null, its row is kept with a null price. If
    ``region_code`` is given, that region's quotes are used instead of the national ones.
    """
    inputs = Inputs(spark, location, settings)
    quotes = inputs.quotes().filter(F.col(REGION).eqNullSafe(region_code))
    return as_report(annual.annual_prices(quotes, inputs.categories))


def comparable_period(
    spark: SparkSession, location: Location | StudyStore, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first and last year with both wages and prices, or nulls if there is none."""
    return _load_annual_series(spark, location, settings).span()


def national_wage(
    spark: SparkSession, location: Location | StudyStore, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the unweighted mean wage across industries for each comparable year."""
    series = _load_annual_series(spark, location, settings)
    return as_report(annual.national_wage(series.comparable_wages()))


def national_price(
    spark: SparkSession, location: Location | StudyStore, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the unweighted mean price across foods for each comparable year."""
    series = _load_annual_series(spark, location, settings)
    return as_report(annual.national_price(series.comparable_prices()))


def wage_trend(
    spark: SparkSession, location: Location | StudyStore, settings: Settings = DEFAULTS
) -> DataFrame:
    """Question 1: label each industry's annual wage change as a fall, no change or a rise.

    Returns one row per industry and year with a known previous wage, ordered by industry name and
    year. The label is based on the rounded change.
    """
    return as_report(
        questions.wage_trend(_load_annual_series(spark, location, settings))
    )


def wage_declines(
    spark: SparkSession, location: Location | StudyStore, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the industries and years in which the average wage fell."""
    changes = questions.labelled_wage_changes(
        _load_annual_series(spark, location, settings)
    )
    return as_report(changes.filter(F.col("trend") == labels.FALL))


def basket_prices(
    spark: SparkSession,
    location: Location | StudyStore,
    settings: Settings = DEFAULTS,
    case_sensitive: bool = False,
) -> DataFrame:
    """Return milk and bread prices for each comparable year, matching keywords in food names.

    Matching is accent-sensitive and, by default, case-insensitive. Foods with the same name, unit
    and price are deduplicated.
    """
    prices = _load_annual_series(spark, location, settings).comparable_prices()
    return as_report(
        questions.basket_prices(prices, settings.basket_terms, case_sensitive)
    )


def purchasing_power(
    spark: SparkSession,
    location: Location | StudyStore,
    settings: Settings = DEFAULTS,
    case_sensitive: bool = False,
) -> DataFrame:
    """Question 2: compute how much milk and bread the national wage could buy.

    Returns one row per distinct staple for the first and last comparable year, ordered by year and
    name. The quantity is the number of packs, regardless of size, rounded to the nearest integer.
    """
    series = _load_annual_series(spark, location, settings)
    return as_report(
        questions.purchasing_power(series, settings.basket_terms, case_sensitive)
    )


def price_changes(
    spark: SparkSession, location: Location | StudyStore, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each food's annual price and its percent change from the previous comparable year.

    Each food's first year is kept, with a null change.
    """
    return as_report(
        questions.price_changes(_load_annual_series(spark, location, settings))
    )


def price_growth_ranking(
    spark: SparkSession, location: Location | StudyStore, settings: Settings = DEFAULTS
) -> DataFrame:
    """Question 3: rank foods by mean annual price change, in ascending order.

    Volatility biases the arithmetic mean upwards; ``compound_price_growth`` avoids this. Foods with
    no computable change are excluded, and codes that share a name keep separate rows.
    """
    return as_report(
        questions.price_growth_ranking(_load_annual_series(spark, location, settings))
    )


def slowest_category(
    spark: SparkSession,
    location: Location | StudyStore,
    settings: Settings = DEFAULTS,
    count: int = 1,
) -> DataFrame:
    """Return the ``count`` foods with the slowest price growth, breaking ties by name."""
    ranking = questions.price_growth_ranking(
        _load_annual_series(spark, location, settings)
    )
    return as_report(ranking.limit(count))


def price_wage_gap(
    spark: SparkSession, location: Location | StudyStore, settings: Settings = DEFAULTS
) -> DataFrame:
    """Question 4: compute national price growth minus wage growth and flag significant gaps.

    Returns one row per comparable year after the first, ordered by year. The gap is computed before
    the two rates are rounded, so it can deviate from their displayed difference by 0.01.
    """
    levels = _load_annual_series(spark, location, settings).national_levels()
    return as_report(questions.price_wage_gap(levels, settings.gap_threshold))


def significant_gap_years(
    spark: SparkSession, location: Location | StudyStore, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the years when food price growth exceeded wage growth by more than the threshold."""
    return price_wage_gap(spark, location, settings).filter(
        F.col("significant_gap") == labels.GAP
    )


def _load_annual_series(
    spark: SparkSession, location: Location | StudyStore, settings: Settings
) -> annual.AnnualSeries:
    if isinstance(location, StudyStore):
        return location.series()
    return Inputs(spark, location, settings).series()
