"""Streaming alerts for price spikes."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.columns import CATEGORY
from wagebasket.functions import exact
from wagebasket.operators import observations
from wagebasket.operators.annual import annual_prices
from wagebasket.operators.joins import size_aware_join
from wagebasket.settings import DEFAULTS, Settings
from wagebasket.sources.readers import Location
from wagebasket.sources.tables import StoredTable
from wagebasket.streaming.feed import Feed, Streams

_MONEY_TYPE = exact.MONEY.simpleString()
_QUOTE_SCHEMA = {
    "price_id": "bigint",
    "date_from": "date",
    CATEGORY: "string",
    "value": _MONEY_TYPE,
}
_ALERT_SCHEMA = {
    **_QUOTE_SCHEMA,
    "prev_avg_price": _MONEY_TYPE,
    "rise_pct": "decimal(38,2)",
    "year": "int",
}
_BASELINE_SCHEMA = {"year": "int", CATEGORY: "string", "prev_avg_price": _MONEY_TYPE}


class PriceAlerts(Feed):
    """Emits one alert per national quote above ``factor`` times its category's prior-year average.

    The baseline is built from the static ``prices`` table on first start and reused across
    restarts. New alerts are deduplicated against the stored ones, so the streaming query is
    stateless. Each micro-batch reads only the baseline and alert partitions for its quotes' years.
    """

    streamed = ("prices",)
    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        folder: str,
        settings: Settings = DEFAULTS,
        factor: Decimal = Decimal("1.25"),
    ) -> None:
        super().__init__(spark, location, folder, settings)
        self.factor = factor
        self.baseline = StoredTable(
            spark, f"{folder}/baseline", _BASELINE_SCHEMA, partition_by="year"
        )
        self.alerts = self._log("alerts", _ALERT_SCHEMA, partition_by="year")

    def prepare(self) -> None:
        if not self.baseline.is_complete():
            self.renew_baseline()

    def renew_baseline(self) -> None:
        """Store each category's positive annual average price as the following year's baseline."""
        quotes_df = observations.filter_national(
            observations.dated_quotes(self.static.prices)
        )
        prices_df = annual_prices(quotes_df, self.static.categories).filter(
            F.col("avg_price") > 0
        )
        baseline_columns = {
            "year": F.col("year") + 1,
            "prev_avg_price": F.col("avg_price"),
        }
        self.baseline.replace(
            prices_df.withColumns(baseline_columns).hint("rebalance", "year")
        )

    def changes(self, streams: Streams) -> DataFrame:
        quotes_df = observations.filter_national(
            observations.dated_quotes(streams["prices"])
        )
        return observations.filter_positive(quotes_df).select(*_QUOTE_SCHEMA, "year")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        years = [row.year for row in batch_df.select("year").distinct().collect()]
        join_keys = ["year", CATEGORY]
        baseline_df = self.baseline.read_partitions(years).join(
            batch_df.select(*join_keys).distinct(), join_keys, "left_semi"
        )
        existing_alerts_df = self.alerts.read(years, batches=batch_id)
        new_alerts_df = (
            size_aware_join(batch_df, baseline_df, join_keys)
            .filter(F.col("value") > F.col("prev_avg_price") * self.factor)
            .distinct()
            .join(existing_alerts_df, list(_QUOTE_SCHEMA), "left_anti")
            .withColumn("rise_pct", exact.percent_change("value", "prev_avg_price"))
        )
        self.alerts.append(new_alerts_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("year")
