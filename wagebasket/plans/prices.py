"""Reports on food prices: growth, monthly changes, regional spread and distribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.columns import CATEGORY
from wagebasket.operators import (
    indices,
    medians,
    monthly,
    observations,
    regions,
    sketches,
)
from wagebasket.plans.inputs import Inputs, as_report
from wagebasket.settings import DEFAULTS, Settings
from wagebasket.sources.readers import Location


def compound_price_growth(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each food's compound annual growth factor, which volatility and gaps do not bias.

    Growth is measured from the food's first positive annual price to its last; 1 means no change.
    """
    return as_report(
        indices.compound_growth(Inputs(spark, location, settings).annual_prices())
    )


def food_price_index(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a chained food price index that is independent of pack sizes and basket composition.

    The index starts at 100. Each year's link is the geometric mean change of the foods that have a
    positive price both in that year and in the previous year of the index.
    """
    return indices.chained_index(Inputs(spark, location, settings).annual_prices())


def basket_composition_effect(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how much national price growth is due to foods entering or leaving the basket.

    Returns one row per comparable year after the first, with the matched, added and dropped foods,
    and the growth over all foods and over matched foods only.
    """
    prices = Inputs(spark, location, settings).series().comparable_prices()
    return as_report(indices.composition_effect(prices))


def core_food_inflation(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute annual food inflation measures that are robust to outliers.

    Returns one row per year, with the median and Huber mean price change of the foods that have a
    positive price in both that year and the previous one.
    """
    return indices.core_inflation(Inputs(spark, location, settings).annual_prices())


def inflation_contributions(
    spark: SparkSession,
    location: Location,
    settings: Settings = DEFAULTS,
    count: int = 10,
) -> DataFrame:
    """Return the ``count`` foods that contributed most to each year's national price change.

    Across all foods with a positive price in both years, the percentage-point contributions sum to
    the growth of their mean price.
    """
    prices = Inputs(spark, location, settings).annual_prices()
    return as_report(indices.largest_contributions(prices, count))


def robust_annual_prices(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute median and Huber mean annual national prices, which are robust to mistyped quotes.

    The Huber mean uses every quote but clips residuals at two median absolute deviations. Both
    statistics are exact and unrounded.
    """
    inputs = Inputs(spark, location, settings)
    quotes = observations.filter_non_null(inputs.national_quotes()).dropna(
        subset=[CATEGORY]
    )
    means = medians.huber_means(quotes, [CATEGORY, "year"])
    return observations.filter_listed_foods(means, inputs.categories).select(
        "year",
        CATEGORY,
        F.col("size").alias("quote_count"),
        F.col("median").alias("median_price"),
        F.col("huber_mean").alias("robust_price"),
    )


def monthly_price_inflation(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute month-over-month and year-over-year inflation per food, nationally and per region.

    Uses only positive quotes. A change is null if the exact comparison month has no price.
    """
    inputs = Inputs(spark, location, settings)
    return as_report(monthly.monthly_inflation(inputs.quotes(), inputs.categories))


def price_change_frequency(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the frequency and size of each food's national price changes, exposing stale quotes.

    Computed over the ``month_count`` months whose previous month has a price.
    """
    inputs = Inputs(spark, location, settings)
    return as_report(
        monthly.change_frequency(inputs.national_quotes(), inputs.categories)
    )


def rolling_price_stats(
    spark: SparkSession,
    location: Location,
    settings: Settings = DEFAULTS,
    weeks: int = 52,
) -> DataFrame:
    """Compute each food's rolling mean, minimum and maximum price, nationally and per region.

    Returns one row per date with a positive quote, over a trailing window of ``weeks`` weeks. The
    mean is over quotes, not dates, and partial windows are allowed at the start of a series.
    """
    inputs = Inputs(spark, location, settings)
    return as_report(
        monthly.rolling_stats(inputs.quotes(), inputs.categories, days=7 * weeks)
    )


def monthly_price_fill(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fill gaps in each food's national monthly prices by linear interpolation.

    Interpolated months are flagged. Series are not extrapolated.
    """
    return monthly.interpolate_gaps(Inputs(spark, location, settings).monthly_prices())


def price_seasonality(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each food's monthly seasonal indices, relative to its annual price level.

    Returns twelve indices per food, averaging 1. Uses only years in which the food has a national
    price in every month.
    """
    return monthly.seasonal_indices(Inputs(spark, location, settings).monthly_prices())


def price_trend_models(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each food's price growth rate from all its quotes, nationally and per region.

    Fits a log-linear trend to each series that spans at least a year.
    """
    inputs = Inputs(spark, location, settings)
    return monthly.log_linear_trends(inputs.quotes(), inputs.categories)


def regional_price_spread(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cheapest and most expensive region per food and year, with their price spread.

    Uses only positive quotes. A food must be quoted in at least two regions in the year.
    """
    inputs = Inputs(spark, location, settings)
    return as_report(regions.price_spread(inputs.quotes(), inputs.categories))


def approx_price_quantiles(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the approximate 10th, 50th and 90th price percentiles per food and year.

    Uses all positive quotes, both national and regional. Each percentile is an observed price, with
    a rank error of at most 0.1 %.
    """
    inputs = Inputs(spark, location, settings)
    return sketches.price_quantiles(inputs.quotes(), inputs.categories)


def approx_survey_coverage(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the annual and cumulative number of foods and quotes collected per region.

    Includes every row with a date, regardless of code or value. Row counts are exact; distinct
    counts are typically within 2 %.
    """
    return sketches.approx_coverage(Inputs(spark, location, settings).quotes())
