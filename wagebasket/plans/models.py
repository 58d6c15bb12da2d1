"""Modelling jobs: trends, forecasts, imputation, similarity and significance tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.columns import CATEGORY, INDUSTRY
from wagebasket.operators import (
    annual,
    bootstrap,
    causality,
    clustering,
    decomposition,
    episodes,
    imputation,
    neighbours,
    paths,
    regions,
)
from wagebasket.plans.inputs import Inputs
from wagebasket.settings import DEFAULTS, Settings
from wagebasket.sources.readers import Location


def price_trend_smoothing(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the long-run trend of each food's national monthly price.

    Applies a Hodrick-Prescott filter to the log prices of foods with at least three prices. Returns
    one row per food and month from its first price to its last, including missing months.
    """
    return decomposition.smooth_trend(
        Inputs(spark, location, settings).monthly_prices()
    )


def seasonally_adjusted_prices(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Adjust national monthly prices for moving seasonality, the Easter effect and one-off spikes.

    Returns one row per food and month with a price, containing the three removed factors, the
    adjusted price and the trend. Level shifts remain in both the adjusted price and the trend.
    """
    return decomposition.seasonally_adjust(
        Inputs(spark, location, settings).monthly_prices()
    )


def food_inflation_episodes(
    spark: SparkSession,
    location: Location,
    settings: Settings = DEFAULTS,
    min_months: int = 6,
    penalty: float = 0.5,
) -> DataFrame:
    """Segment each food's price history into episodes of steady inflation to date price surges.

    Returns one row per food and month that also has a price a year earlier. An episode has at least
    ``min_months`` rows. A change point is added only if it reduces the cost, measured in log
    deviations, by more than ``penalty``.
    """
    monthly_prices = Inputs(spark, location, settings).monthly_prices()
    return episodes.inflation_episodes(monthly_prices, min_months, penalty)


def price_forecast(
    spark: SparkSession,
    location: Location,
    settings: Settings = DEFAULTS,
    hold_out: bool = True,
) -> DataFrame:
    """Forecast each food's national monthly price one year ahead.

    With ``hold_out``, backtests on the last year of data. Otherwise fits on all data and forecasts
    the year after each food's last year.
    """
    forecast = (
        decomposition.backtest_forecast
        if hold_out
        else decomposition.forecast_next_year
    )
    return forecast(Inputs(spark, location, settings).monthly_prices())


def regional_price_parities(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each region's annual food price level, adjusting for differences in food coverage.

    A parity of 1.05 means prices are 5 % above the geometric mean of the regions connected to it
    through shared foods.
    """
    inputs = Inputs(spark, location, settings)
    return regions.price_parities(inputs.quotes(), inputs.categories)


def regional_price_imputation(
    spark: SparkSession,
    location: Location,
    settings: Settings = DEFAULTS,
    hold_out: bool = True,
) -> DataFrame:
    """Impute each food's annual price in regions that have no quote.

    With ``hold_out``, some known prices are masked for validation and returned with their
    ``actual_price``. Otherwise all known prices are used for the estimates.
    """
    inputs = Inputs(spark, location, settings)
    cells = imputation.regional_cells(inputs.quotes(), inputs.categories, hold_out)
    return imputation.estimate_regional_prices(cells)


def missing_wage_imputation(
    spark: SparkSession,
    location: Location,
    settings: Settings = DEFAULTS,
    hold_out: bool = True,
) -> DataFrame:
    """Impute missing or suppressed quarterly wages for each industry.

    With ``hold_out``, some known wages are masked for validation and returned with their
    ``actual_wage``. Otherwise all known wages are used for the estimates.
    """
    inputs = Inputs(spark, location, settings)
    cells = imputation.wage_cells(inputs.wage_reports(), inputs.industries, hold_out)
    return imputation.estimate_wages(cells)


def wage_change_bootstrap(
    spark: SparkSession,
    location: Location,
    settings: Settings = DEFAULTS,
    resamples: int = 250,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap the standard error of each annual wage change to tell real declines from noise.

    Returns one row per industry and year with at least five positive reports in both that year and
    the previous one. A ``wage_factor`` within about two standard errors of 1 may be due to chance.
    Results are deterministic.
    """
    reports = Inputs(spark, location, settings).industry_reports()
    return bootstrap.wage_change_standard_errors(reports, resamples, seed)


def similar_price_paths(
    spark: SparkSession,
    location: Location,
    settings: Settings = DEFAULTS,
    count: int = 5,
) -> DataFrame:
    """Find each food's ``count`` nearest neighbours by annual price changes.

    Foods need at least five annual changes. Distances are exact; the search is approximate and is
    widened until it reaches 95 % recall.
    """
    price_paths = paths.price_paths(Inputs(spark, location, settings).annual_prices())
    return neighbours.nearest_paths(price_paths, count)


def price_path_clusters(
    spark: SparkSession,
    location: Location,
    settings: Settings = DEFAULTS,
    clusters: int = 6,
) -> DataFrame:
    """Cluster foods with k-means on their annual log price changes.

    Foods need at least five annual changes.
    """
    price_paths = paths.price_paths(Inputs(spark, location, settings).annual_prices())
    return clustering.cluster_paths(price_paths, clusters)


def gdp_causal_effect(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test whether GDP growth leads wage and price growth, across all industries and foods.

    Returns one row for wages and one for prices; see :mod:`wagebasket.operators.causality` for the
    test. It shows only that GDP moves first, which a confounder could also explain.
    """
    inputs = Inputs(spark, location, settings)
    indicators = annual.continent_indicators(
        inputs.economies, inputs.countries, settings.continent
    )
    home_economy = indicators.filter(
        F.col("country") == settings.home_country
    ).distinct()
    outcomes = {
        "wages": causality.log_growth(inputs.annual_wages(), INDUSTRY, "avg_wages"),
        "prices": causality.log_growth(inputs.annual_prices(), CATEGORY, "avg_price"),
    }
    return causality.gdp_lead_test(
        outcomes, causality.log_growth(home_economy, "country", "gdp")
    )
