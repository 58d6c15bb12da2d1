"""Shared input loading and output formatting for report jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.operators import annual, gdp, monthly, observations
from wagebasket.settings import Settings
from wagebasket.sources.readers import Location, Sources


class Inputs(Sources):
    """Source tables, plus the filtered datasets and time series defined by the study settings."""

    def __init__(
        self, spark: SparkSession, location: Location, settings: Settings
    ) -> None:
        super().__init__(spark, location, settings.loaded_before, settings.layout)
        self.settings = settings

    def wage_reports(self) -> DataFrame:
        """Return dated payroll rows for the wage measure, regardless of industry."""
        return observations.filter_measure(
            self.payroll, self.settings.wage_type_code, self.settings.calculation_code
        )

    def industry_reports(self) -> DataFrame:
        """Return wage reports that match the industry lookup table, with the industry name."""
        self.open("payroll", "industries")
        return observations.with_industry(self.wage_reports(), self.industries)

    def quotes(self) -> DataFrame:
        """Return dated price rows, both national and regional."""
        return observations.dated_quotes(self.prices)

    def national_quotes(self) -> DataFrame:
        """Return dated price rows at the national level."""
        return observations.filter_national(self.quotes())

    def annual_wages(self) -> DataFrame:
        """Compute the mean wage per year for each industry in the lookup table."""
        self.open("payroll", "industries")
        return annual.annual_wages(self.wage_reports(), self.industries)

    def annual_prices(self) -> DataFrame:
        """Compute the mean national price per year for each food in the lookup table."""
        self.open("prices", "categories")
        return annual.annual_prices(self.national_quotes(), self.categories)

    def monthly_prices(self) -> DataFrame:
        """Average positive national quotes by month for foods in the lookup table, unrounded."""
        self.open("prices", "categories")
        return monthly.monthly_prices(self.national_quotes(), self.categories)

    def series(self) -> annual.AnnualSeries:
        """Return annual wages and prices as an ``AnnualSeries``."""
        self.open("payroll", "industries", "prices", "categories")
        return annual.AnnualSeries(self.annual_wages(), self.annual_prices())

    def macro_panel(self, span: DataFrame) -> DataFrame:
        """Return macroeconomic indicators for the configured continent over a year range."""
        self.open("economies", "countries")
        return annual.macro_panel(
            self.economies, self.countries, span, self.settings.continent
        )

    def home_economy(self) -> DataFrame:
        """Return the home country's macroeconomic indicators, one row per year."""
        return gdp.filter_country(self.economies, self.settings.home_country)


def as_report(result: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Call only after all exact arithmetic is complete."""
    decimal_columns = [
        name for name, dtype in result.dtypes if dtype.startswith("decimal")
    ]
    return result.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
