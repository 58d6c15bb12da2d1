"""Drill-down reports on the source rows and intermediate results behind the study.

Use these jobs to trace an unexpected value through each pipeline stage: filtered source rows,
join results, aggregates, and the baseline rows used to compute changes.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagebasket.columns import CATEGORY, CATEGORY_NAME, INDUSTRY, INDUSTRY_NAME, REGION
from wagebasket.functions import exact, labels
from wagebasket.functions.text import contains_any
from wagebasket.operators import affordability, annual, observations, questions, series
from wagebasket.operators.joins import (
    filter_to_matching_years,
    broadcast_join_by_period,
)
from wagebasket.plans.inputs import Inputs, as_report
from wagebasket.plans.store import StudyStore
from wagebasket.settings import DEFAULTS, Settings
from wagebasket.sources.readers import Location
from wagebasket.sources.schemas import WAGE_PRICE_PANEL
from wagebasket.sources.tables import StoredTable
from wagebasket.sources.workspace import new_scratch_path

_REPORT_COLUMNS = ("payroll_id", "year", "quarter", INDUSTRY, "value")
_QUOTE_COLUMNS = ("price_id", "date_from", CATEGORY, "value")


def loaded_quotes(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all price rows, read with the declared schema."""
    return as_report(Inputs(spark, location, settings).prices)


def dated_quotes(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return quotes with a non-null date, adding the year and using the study's column names."""
    return as_report(
        Inputs(spark, location, settings)
        .quotes()
        .select(*_QUOTE_COLUMNS, REGION, "year")
    )


def national_quotes(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return dated national quotes, the only quotes used to compute annual prices."""
    return as_report(
        Inputs(spark, location, settings).national_quotes().select(*_QUOTE_COLUMNS)
    )


def wage_reports(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return dated payroll rows for the wage measure, including all-industry rows."""
    return as_report(
        Inputs(spark, location, settings).wage_reports().select(*_REPORT_COLUMNS)
    )


def valued_wage_reports(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return wage reports with a non-null value, which are the ones included in averages."""
    reports = observations.filter_non_null(
        Inputs(spark, location, settings).wage_reports()
    )
    return as_report(reports.select(*_REPORT_COLUMNS))


def named_wage_reports(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return wage reports that match the industry lookup table, with the industry name."""
    reports = Inputs(spark, location, settings).industry_reports()
    return as_report(reports.select(*_REPORT_COLUMNS, INDUSTRY_NAME))


def staple_foods(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return food categories whose name matches the basket terms (milk and bread by default)."""
    categories = Inputs(spark, location, settings).categories
    return categories.filter(contains_any(F.col("name"), settings.basket_terms))


def quoted_codes(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return distinct raw food codes quoted per year, including those not in the lookup table."""
    return (
        Inputs(spark, location, settings).quotes().select("year", CATEGORY).distinct()
    )


def quotes_per_year(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count total and national quotes per calendar year."""
    quotes = Inputs(spark, location, settings).quotes()
    return quotes.groupBy("year").agg(
        F.count("*").alias("quote_count"),
        F.count_if(F.isnull(REGION)).alias("national_count"),
    )


def quoted_period(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first and last years with any quote."""
    return series.year_span(Inputs(spark, location, settings).quotes())


def payroll_measure_means(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the yearly mean of each payroll measure to help verify the measure codes."""
    reports = observations.dated_reports(Inputs(spark, location, settings).payroll)
    measure_keys = ["value_type_code", "calculation_code"]
    return as_report(series.yearly_mean(reports, measure_keys, "avg_value"))


def regional_annual_prices(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute annual prices per food and region from quotes excluded from the main study."""
    return as_report(_regional_prices(Inputs(spark, location, settings)))


def regional_price_levels(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each region's yearly price level as a mean of means, like the national level."""
    prices = _regional_prices(Inputs(spark, location, settings))
    return as_report(
        prices.groupBy("year", REGION).agg(exact.mean("avg_price").alias("avg_price"))
    )


def whole_crown_prices(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute annual national prices to two decimals and whole crowns, without double rounding."""
    inputs = Inputs(spark, location, settings)
    whole_crowns = exact.ratio(F.sum("value"), F.count("value"), places=0).cast("long")
    grouped = inputs.national_quotes().groupBy(CATEGORY, "year")
    prices = grouped.agg(
        exact.mean("value").alias("avg_price"), whole_crowns.alias("whole_crowns")
    )
    return as_report(observations.filter_listed_foods(prices, inputs.categories))


def price_list(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return annual prices sorted by year, food name and food code."""
    prices = Inputs(spark, location, settings).annual_prices()
    selected = prices.select("year", CATEGORY_NAME, CATEGORY, "avg_price")
    return as_report(selected.orderBy("year", CATEGORY_NAME, CATEGORY))


def foods_by_price(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sort foods by ascending mean pack price. The most expensive dominate the national price."""
    grouped = (
        Inputs(spark, location, settings)
        .annual_prices()
        .groupBy(CATEGORY, CATEGORY_NAME)
    )
    means = grouped.agg(exact.mean("avg_price").alias("avg_price"))
    return as_report(means.orderBy("avg_price", CATEGORY))


def wages_in_period(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return annual wages within the comparable period, including years without prices."""
    annual_series = (
        Inputs(spark, location, settings).series().figures_only().keeping_wages()
    )
    return as_report(series.filter_to_span(annual_series.wages, annual_series.span()))


def wages_from_period_start(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return annual wages with their offset from the first comparable year, negative if earlier."""
    annual_series = (
        Inputs(spark, location, settings).series().figures_only().keeping_wages()
    )
    year_offset = F.col("year") - annual_series.span().select("first_year").scalar()
    return as_report(annual_series.wages.withColumn("years_from_start", year_offset))


def end_year_prices(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all annual prices for the first and last comparable years."""
    annual_series = (
        Inputs(spark, location, settings).series().figures_only().keeping_prices()
    )
    return as_report(
        filter_to_matching_years(
            annual_series.prices,
            series.first_and_last_years(annual_series.comparable_years()),
        )
    )


def wage_price_pairs(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Preview the primary table's keys and measures without writing the table."""
    panel = Inputs(spark, location, settings).series().panel()
    return as_report(panel.select("year", INDUSTRY, "avg_wages", CATEGORY, "avg_price"))


def matched_countries(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Preview the secondary table's countries and their row counts."""
    inputs = Inputs(spark, location, settings)
    panel = inputs.macro_panel(inputs.series().span())
    return panel.groupBy("country", "capital_city").agg(F.count("*").alias("row_count"))


def national_levels(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the national wage and national price for years that have both."""
    return as_report(Inputs(spark, location, settings).series().national_levels())


def levels_with_gdp(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join the national price and wage with home country GDP for years that have all three."""
    inputs = Inputs(spark, location, settings)
    home_gdp = inputs.home_economy().select("year", "gdp").dropna()
    return as_report(
        broadcast_join_by_period(inputs.series().national_levels(), home_gdp)
    )


def wages_beside_national(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each industry's annual wage with that year's national mean across industries."""
    wages = Inputs(spark, location, settings).annual_wages().drop(INDUSTRY_NAME)
    year_window = Window.partitionBy("year")
    national_wage = exact.mean_from_total(
        F.sum("avg_wages").over(year_window), F.count("avg_wages").over(year_window)
    )
    return as_report(wages.withColumn("avg_national_wage", national_wage))


def previous_wages(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return comparable wages with the lagged year and wage used to compute their change."""
    wages = (
        Inputs(spark, location, settings)
        .series()
        .comparable_wages()
        .drop(INDUSTRY_NAME)
    )
    return as_report(series.with_lag(wages, [INDUSTRY], "year", "avg_wages"))


def previous_levels(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return national levels with the lagged year and levels used to compute their growth."""
    levels = Inputs(spark, location, settings).series().national_levels()
    return as_report(series.with_lag(levels, [], *levels.columns))


def previous_positive_prices(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return positive annual prices with each food's previous positive price and its year."""
    prices = (
        Inputs(spark, location, settings).annual_prices().filter(F.col("avg_price") > 0)
    )
    prices = prices.select("year", CATEGORY, "avg_price")
    return as_report(series.with_lag(prices, [CATEGORY], "year", "avg_price"))


def price_trend(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label each non-null yearly price change as a fall, no change or rise, as for wages."""
    changes = questions.price_changes(Inputs(spark, location, settings).series())
    changes = changes.select("year", CATEGORY, "yoy_change_pct").dropna()
    return as_report(
        changes.withColumn("trend", labels.trend_label(F.col("yoy_change_pct")))
    )


def mean_wage_growth(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute mean yearly wage growth per industry, for comparison with food price growth."""
    changes = questions.wage_changes(Inputs(spark, location, settings).series())
    return as_report(questions.mean_growth(changes, INDUSTRY, INDUSTRY_NAME))


def food_inflation(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the national price and its growth for all quoted years, with or without wage data."""
    levels = annual.national_price(Inputs(spark, location, settings).annual_prices())
    return as_report(
        series.with_change(levels, [], "avg_national_price", "price_growth_pct")
    )


def staple_inflation(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the national price and its growth using only milk and bread."""
    prices = Inputs(spark, location, settings).annual_prices()
    return (
        prices.filter(contains_any(F.col(CATEGORY_NAME), settings.basket_terms))
        .transform(annual.national_price)
        .transform(series.with_change, [], "avg_national_price", "price_growth_pct")
        .transform(as_report)
    )


def packs_per_national_wage(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute how many packs of each food the national wage buys in each comparable year."""
    return affordability.national_affordability(
        Inputs(spark, location, settings).series()
    )


def food_growth_gaps(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each food's yearly price growth minus national wage growth, in percentage points."""
    annual_series = Inputs(spark, location, settings).series()
    joined = broadcast_join_by_period(
        series.consecutive_years(annual_series.prices, [CATEGORY], "avg_price"),
        series.consecutive_years(
            annual.national_wage(annual_series.wages), [], "avg_national_wage"
        ),
    )
    growth_columns = questions.growth_comparison("avg_national_wage", "avg_price")
    return as_report(joined.select("year", CATEGORY, *growth_columns))


def stored_annual_prices(
    spark: SparkSession,
    location: Location,
    settings: Settings = DEFAULTS,
    name: str | None = None,
) -> DataFrame:
    """Create or overwrite the annual prices table for downstream tools, then read it back."""
    schema = {column: WAGE_PRICE_PANEL[column] for column in annual.PRICE_COLUMNS}
    table = StoredTable(spark, name or new_scratch_path(spark, "annual_prices"), schema)
    table.replace(Inputs(spark, location, settings).annual_prices())
    return as_report(table.read())


def wages_in_primary_table(
    spark: SparkSession,
    location: Location,
    settings: Settings = DEFAULTS,
    primary: str | None = None,
) -> DataFrame:
    """Write the primary table and read back the wages available to downstream queries."""
    store = StudyStore(spark, primary)
    store.replace_primary(Inputs(spark, location, settings))
    return as_report(annual.AnnualSeries.from_panel(store.primary.read()).wages)


def _regional_prices(inputs: Inputs) -> DataFrame:
    quotes = observations.filter_regional(inputs.quotes())
    prices = series.yearly_mean(quotes, [CATEGORY, REGION], "avg_price")
    return observations.filter_listed_foods(prices, inputs.categories)
