"""Annual wages and prices, their national aggregates, and the study's two panel tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.columns import CATEGORY, CATEGORY_NAME, INDUSTRY, INDUSTRY_NAME
from wagebasket.functions import exact
from wagebasket.operators.joins import (
    filter_to_matching_years,
    size_aware_join,
    broadcast_join_by_period,
)
from wagebasket.operators.series import filter_to_span, year_span, yearly_mean
from wagebasket.sources.schemas import MACRO_PANEL, WAGE_PRICE_PANEL
from wagebasket.sources.workspace import checkpoint

WAGE_COLUMNS = ("year", INDUSTRY, INDUSTRY_NAME, "avg_wages")
PRICE_COLUMNS = (
    "year",
    CATEGORY,
    CATEGORY_NAME,
    "food_price_value",
    "food_price_unit",
    "avg_price",
)


def annual_wages(reports: DataFrame, industries: DataFrame) -> DataFrame:
    """Compute the mean reported wage per year for each industry in the lookup table."""
    avg_wages = yearly_mean(reports, [INDUSTRY], "avg_wages")
    industry_lookup = industries.withColumnsRenamed(
        {"code": INDUSTRY, "name": INDUSTRY_NAME}
    )
    return avg_wages.join(industry_lookup, INDUSTRY).select(*WAGE_COLUMNS)


def annual_prices(quotes: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute the mean quoted price per year for each food in the lookup table.

    Quotes are aggregated before the lookup join, so the join processes one row per food and year
    regardless of how many quotes a food has.
    """
    avg_prices = yearly_mean(quotes, [CATEGORY], "avg_price")
    category_lookup = categories.withColumnsRenamed(
        {
            "code": CATEGORY,
            "name": CATEGORY_NAME,
            "price_value": "food_price_value",
            "price_unit": "food_price_unit",
        }
    )
    return avg_prices.join(category_lookup, CATEGORY).select(*PRICE_COLUMNS)


def national_wage(wages: DataFrame) -> DataFrame:
    """Compute the unweighted mean of the annual wages for each year."""
    return wages.groupBy("year").agg(exact.mean("avg_wages").alias("avg_national_wage"))


def national_price(prices: DataFrame) -> DataFrame:
    """Compute the unweighted mean of the annual prices for each year, ignoring pack sizes."""
    return prices.groupBy("year").agg(
        exact.mean("avg_price").alias("avg_national_price")
    )


@dataclass(frozen=True)
class AnnualSeries:
    """Annual wage and price series. Years present in both are the comparable years.

    Analyses use these two narrow DataFrames. The denormalized panel, which repeats each price for
    every industry, is only built when it is needed as a table.
    """

    wages: DataFrame
    prices: DataFrame

    @classmethod
    def from_panel(cls, panel: DataFrame) -> "AnnualSeries":
        """Reconstruct both series from a :meth:`panel`."""
        return cls(
            panel.select(*WAGE_COLUMNS).distinct(),
            panel.select(*PRICE_COLUMNS).distinct(),
        )

    def figures_only(self) -> "AnnualSeries":
        """Drop the name and pack columns from both series to reduce checkpoint and join sizes."""
        return AnnualSeries(
            self.wages.select("year", INDUSTRY, "avg_wages"),
            self.prices.select("year", CATEGORY, "avg_price"),
        )

    def keeping_wages(self) -> "AnnualSeries":
        """Checkpoint the wages, for an analysis that would otherwise scan the payroll twice."""
        return AnnualSeries(checkpoint(self.wages), self.prices)

    def keeping_prices(self) -> "AnnualSeries":
        """Checkpoint the prices, for an analysis that would otherwise scan the quotes twice."""
        return AnnualSeries(self.wages, checkpoint(self.prices))

    def comparable_wages(self) -> DataFrame:
        """Return the annual wages for the comparable years."""
        return filter_to_matching_years(self.wages, self.prices)

    def comparable_prices(self) -> DataFrame:
        """Return the annual prices for the comparable years."""
        return filter_to_matching_years(self.prices, self.wages)

    def comparable_years(self) -> DataFrame:
        """Return one row per comparable ``year``."""
        return filter_to_matching_years(
            self.wages.select("year").distinct(), self.prices
        )

    def span(self) -> DataFrame:
        """Return a single row with the first and last comparable years."""
        return year_span(self.comparable_wages())

    def national_levels(self) -> DataFrame:
        """Return the national wage and national price for each comparable year."""
        return broadcast_join_by_period(
            national_price(self.prices), national_wage(self.wages)
        )

    def panel(self) -> DataFrame:
        """Join wages and prices into one row per comparable year, industry and food.

        Prices are range-partitioned by year and food before the join fans them out. This spreads
        the write of the few year partitions evenly across tasks without shuffling the panel itself.
        """
        prices = self.prices.repartitionByRange("year", CATEGORY)
        return size_aware_join(prices, self.wages, ["year"]).select(*WAGE_PRICE_PANEL)


def continent_indicators(
    economies: DataFrame, countries: DataFrame, continent: str
) -> DataFrame:
    """Join indicators to country attributes for one continent. Duplicate join keys fan out."""
    continent_countries = countries.filter(F.col("continent") == continent)
    return economies.join(continent_countries, "country").select(*MACRO_PANEL)


def macro_panel(
    economies: DataFrame, countries: DataFrame, span: DataFrame, continent: str
) -> DataFrame:
    """Return a continent's indicators for the years in ``span``, excluding rows with null GDP."""
    economies_with_gdp = economies.filter(F.col("gdp").isNotNull())
    return continent_indicators(
        filter_to_span(economies_with_gdp, span), countries, continent
    )
