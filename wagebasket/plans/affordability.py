"""Purchasing power reports at a finer grain than the study's national aggregates."""

from pyspark.sql import DataFrame, SparkSession

from wagebasket.operators import affordability
from wagebasket.plans.inputs import Inputs, as_report
from wagebasket.settings import DEFAULTS, Settings
from wagebasket.sources.readers import Location


def industry_purchasing_power(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute how many packs of each food each industry's wage buys, and the change over time.

    Returns one row per comparable year, industry and food. The change is in packs, relative to the
    previous year with both a wage and a price.
    """
    return affordability.industry_purchasing_power(
        Inputs(spark, location, settings).series()
    )


def affordability_losses(
    spark: SparkSession,
    location: Location,
    settings: Settings = DEFAULTS,
    count: int = 10,
) -> DataFrame:
    """Return the ``count`` foods with the worst affordability change for each industry.

    Compares the wage-to-price ratio between the first and last comparable years, for industries
    and foods with positive values in both. Ties are broken by food code.
    """
    series = Inputs(spark, location, settings).series()
    return as_report(affordability.affordability_losses(series, count))


def industry_category_gaps(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each year, industry and food whose price-wage growth gap exceeds the threshold.

    Growth is relative to the previous comparable year and is undefined if that value is missing.
    """
    series = Inputs(spark, location, settings).series()
    return as_report(affordability.industry_food_gaps(series, settings.gap_threshold))


def regional_purchasing_power(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute how much milk and bread the national wage buys per region and year.

    Uses the regional quotes excluded from the main study, for every year with wage data.
    """
    inputs = Inputs(spark, location, settings)
    return as_report(
        affordability.regional_purchasing_power(
            inputs.quotes(),
            inputs.categories,
            inputs.annual_wages(),
            settings.basket_terms,
        )
    )


def unit_price_affordability(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute prices per kilogram, litre or piece so that different pack sizes are comparable.

    Also returns the unrounded number of units the national wage buys. Foods with an unsupported
    unit, no valid pack size or no positive price are excluded.
    """
    return affordability.unit_price_affordability(
        Inputs(spark, location, settings).series()
    )


def monthly_purchasing_power(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly affordability per food, including months after the latest wage data.

    Each month's mean positive national quote is matched to the all-industry wage of the latest
    quarter that ended before the month began.
    """
    inputs = Inputs(spark, location, settings)
    return as_report(
        affordability.monthly_purchasing_power(
            inputs.national_quotes(), inputs.categories, inputs.wage_reports()
        )
    )


def quarterly_price_wage_gap(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute quarterly price growth minus wage growth to expose gaps hidden by annual averages.

    Each quarter is compared with the same quarter of the previous year to remove seasonality.
    """
    inputs = Inputs(spark, location, settings)
    return as_report(
        affordability.quarterly_gap(
            inputs.wage_reports(),
            inputs.industries,
            inputs.national_quotes(),
            inputs.categories,
            settings.gap_threshold,
        )
    )


def real_wages(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute real wages per industry, using the first year's food prices as the base.

    Wages are deflated by the national price. The change is relative to the industry's previous row.
    """
    return as_report(
        affordability.real_wages(Inputs(spark, location, settings).series())
    )


def affordability_setbacks(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each food's maximum affordability drawdown and its recovery year.

    Affordability is the number of packs the national wage buys. Foods with no drawdown are omitted.
    """
    packs = affordability.national_affordability(
        Inputs(spark, location, settings).series()
    )
    return as_report(affordability.max_drawdowns(packs))


def wage_shortfall(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count reported wages below the wage required to maintain purchasing power for each food.

    Returns one row per year and food with a positive price and national wage. The required wage
    buys as many packs as the national wage did in the food's first such year. Counts are exact.
    """
    inputs = Inputs(spark, location, settings)
    return as_report(
        affordability.wage_shortfall(inputs.series(), inputs.industry_reports())
    )
