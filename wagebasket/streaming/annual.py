"""Streaming annual aggregates, updated incrementally as rows arrive.

The state store holds one sum and count per code and year. Each micro-batch emits and writes only
the aggregates that changed. They are filtered against the lookup tables at read time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.columns import CATEGORY, INDUSTRY
from wagebasket.functions import exact
from wagebasket.operators import observations
from wagebasket.operators.series import yearly_mean
from wagebasket.streaming.batch_log import BatchLog
from wagebasket.streaming.feed import Feed, Streams

_MONEY_TYPE = exact.MONEY.simpleString()


class AnnualPrices(Feed):
    """Maintains the average national price and quote count per food category and year."""

    streamed = ("prices",)
    output_mode = "update"

    @property
    def prices(self) -> BatchLog:
        schema = {
            "year": "int",
            CATEGORY: "string",
            "quote_count": "bigint",
            "avg_price": _MONEY_TYPE,
        }
        return self._log("annual_prices", schema, keys=["year", CATEGORY])

    def changes(self, streams: Streams) -> DataFrame:
        quotes = observations.filter_national(
            observations.dated_quotes(streams["prices"])
        )
        return quotes.groupBy("year", CATEGORY).agg(
            F.count("value").alias("quote_count"),
            exact.mean("value").alias("avg_price"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.prices.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        listed_prices = observations.filter_listed_foods(
            self.prices.read(), self.static.categories
        )
        return listed_prices.select(*self.prices.schema)


class WagePriceLevels(Feed):
    """Maintains the average national wage, average national food price and their ratio per year.

    Both streams run in one query, so they share a checkpoint and either may run ahead. A year
    appears in the result once both streams have data for it.
    """

    streamed = ("payroll", "prices")
    output_mode = "update"

    @property
    def figures(self) -> BatchLog:
        """Annual mean wages (null category) and annual mean prices (null industry)."""
        schema = {
            "year": "int",
            INDUSTRY: "string",
            CATEGORY: "string",
            "mean": _MONEY_TYPE,
        }
        return self._log("annual_figures", schema, ["year", INDUSTRY, CATEGORY], "year")

    @property
    def levels(self) -> BatchLog:
        schema = {
            "year": "int",
            "avg_national_wage": _MONEY_TYPE,
            "avg_national_price": _MONEY_TYPE,
            "quantity_affordable": "bigint",
        }
        return self._log("levels", schema, keys=["year"])

    def changes(self, streams: Streams) -> DataFrame:
        wages = observations.filter_measure(
            streams["payroll"],
            self.settings.wage_type_code,
            self.settings.calculation_code,
        )
        quotes = observations.filter_national(
            observations.dated_quotes(streams["prices"])
        )
        wages_and_prices = wages.select("year", INDUSTRY, "value").unionByName(
            quotes.select("year", CATEGORY, "value"), allowMissingColumns=True
        )
        return yearly_mean(wages_and_prices, [INDUSTRY, CATEGORY], "mean")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        segment = self.figures.append(batch_df, batch_id)
        annual_means = self.figures.read(segment.partitions())
        listed_means = observations.filter_listed_industries(
            annual_means, self.static.industries
        ).unionByName(
            observations.filter_listed_foods(annual_means, self.static.categories)
        )
        self.levels.append(_national_levels(listed_means), batch_id)

    def result(self) -> DataFrame:
        return self.levels.read()


def _national_levels(annual_means: DataFrame) -> DataFrame:
    is_wage = F.col(INDUSTRY).isNotNull()
    quantity_affordable = exact.affordable_quantity(
        "avg_national_wage", "avg_national_price"
    )
    return (
        annual_means.groupBy("year")
        .agg(
            exact.mean(F.when(is_wage, F.col("mean"))).alias("avg_national_wage"),
            exact.mean(F.when(~is_wage, F.col("mean"))).alias("avg_national_price"),
            (F.bool_or(is_wage) & F.bool_or(~is_wage)).alias("has_both"),
        )
        .filter("has_both")
        .withColumn("quantity_affordable", quantity_affordable)
    )
