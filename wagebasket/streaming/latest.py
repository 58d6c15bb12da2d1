"""Streaming job that tracks the latest price of each food category."""

from pyspark.sql import DataFrame

from wagebasket.columns import CATEGORY, REGION
from wagebasket.operators import observations
from wagebasket.operators.versions import max_row_per_key
from wagebasket.streaming.batch_log import BatchLog
from wagebasket.streaming.feed import Feed, Streams

_SCHEMA = {
    CATEGORY: "string",
    REGION: "string",
    "price_id": "bigint",
    "date_from": "date",
    "value": "decimal(18,2)",
}


class LatestPrices(Feed):
    """Maintains the latest positive quote per food category, nationally and in each region.

    Quotes are ordered by event time (``date_from``), then ingestion time (``loaded_at``), so a
    late-arriving quote for an earlier week never overwrites one for a later week.
    """

    streamed = ("prices",)
    output_mode = "update"

    @property
    def prices(self) -> BatchLog:
        return self._log("latest_prices", _SCHEMA, keys=[CATEGORY, REGION])

    def changes(self, streams: Streams) -> DataFrame:
        quotes = observations.filter_positive(
            observations.dated_quotes(streams["prices"])
        )
        order_by = ["date_from", "loaded_at", "price_id", "value"]
        return max_row_per_key(quotes, [CATEGORY, REGION], order_by)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.prices.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return observations.filter_listed_foods(
            self.prices.read(), self.static.categories
        )
