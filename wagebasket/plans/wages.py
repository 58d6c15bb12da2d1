"""Reports on wage variation across industries and individual wage reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.operators import inequality, observations, questions, sketches, wages
from wagebasket.operators.joins import broadcast_join_by_period
from wagebasket.plans.inputs import Inputs, as_report
from wagebasket.settings import DEFAULTS, Settings
from wagebasket.sources.readers import Location


def industry_wage_summary(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the frequency, duration and size of wage declines, with one row per industry.

    A null change ends a streak of declines; a missing year does not. Ties for the worst year
    resolve to the earliest.
    """
    changes = questions.wage_changes(Inputs(spark, location, settings).series())
    return as_report(wages.decline_summary(changes))


def industry_wage_ranks(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank industries by wage within each year and report their rank changes.

    Ties share a rank. The rank gain is relative to the previous calendar year. Each wage is also
    given as a percentage of the national wage.
    """
    return as_report(
        wages.rank_industries(Inputs(spark, location, settings).annual_wages())
    )


def employment_weighted_wage(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the employment-weighted national wage with the unweighted mean.

    Both means cover the industries that have a wage and positive employment in that year.
    """
    return as_report(
        wages.weighted_wage(_wages_with_employment(Inputs(spark, location, settings)))
    )


def wage_growth_sources(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose wage growth into pay changes and employment shifts across industries (shift-share).

    Returns one row per year. The two effects sum to the growth of the employment-weighted wage.
    """
    return as_report(
        wages.shift_share(_wages_with_employment(Inputs(spark, location, settings)))
    )


def wage_inequality(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the Gini coefficient of each year's reported wages with the country's published one.

    Each positive report for a listed industry is one observation. The coefficient is exact and
    ranges from 0 to 100.
    """
    inputs = Inputs(spark, location, settings)
    wage_gini = inequality.gini(
        observations.filter_positive(inputs.industry_reports()), ["year"]
    )
    wage_gini = wage_gini.withColumnsRenamed(
        {"size": "report_count", "gini": "wage_gini"}
    )
    published_gini = inputs.home_economy().select(
        "year", F.col("gini").alias("published_gini")
    )
    return as_report(broadcast_join_by_period(wage_gini, published_gini, how="left"))


def wage_report_cube(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a cube of wages by year, quarter and industry, with all subtotals.

    A null dimension marks a total over that dimension. Means are over reports, not subgroups.
    """
    inputs = Inputs(spark, location, settings)
    return as_report(wages.report_cube(inputs.wage_reports(), inputs.industries))


def approx_wage_deciles(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate wage deciles per year, which reflect typical income better than the mean.

    Each decile is an observed positive wage, with a rank error of at most 0.01 %.
    """
    return sketches.wage_deciles(Inputs(spark, location, settings).industry_reports())


def _wages_with_employment(inputs: Inputs) -> DataFrame:
    return wages.wages_with_employment(
        inputs.payroll,
        inputs.industries,
        inputs.settings.wage_type_code,
        inputs.settings.staff_type_code,
        inputs.settings.calculation_code,
    )
