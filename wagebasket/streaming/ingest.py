"""Streaming payroll ingestion with deduplication and validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.columns import INDUSTRY
from wagebasket.functions.ids import id_range
from wagebasket.operators.observations import with_industry
from wagebasket.sources.schemas import SOURCE_SCHEMAS
from wagebasket.sources.workspace import written_out
from wagebasket.streaming.batch_log import BatchLog
from wagebasket.streaming.feed import Feed, Streams

ACCEPTED = "accepted"

_STORED_SCHEMA = {**SOURCE_SCHEMAS["payroll"], "id_range": "bigint"}


class PayrollIngest(Feed):
    """Deduplicates payroll rows, stores the valid ones and quarantines the rest.

    Duplicates can arrive arbitrarily late, so each micro-batch is deduplicated against the stored
    rows in the matching ``id_range`` partitions. The query is stateless. Corrections differ from
    their original rows and are retained.
    """

    streamed = ("payroll",)
    output_mode = "append"

    @property
    def accepted(self) -> BatchLog:
        return self._log("payroll", _STORED_SCHEMA, partition_by="id_range")

    @property
    def quarantine(self) -> BatchLog:
        return self._log(
            "quarantine",
            {**_STORED_SCHEMA, "status": "string"},
            partition_by="id_range",
        )

    def changes(self, streams: Streams) -> DataFrame:
        return streams["payroll"].withColumn(
            "id_range", F.zeroifnull(id_range("payroll_id"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        id_ranges = [
            row.id_range for row in batch_df.select("id_range").distinct().collect()
        ]
        new_rows = batch_df.distinct().subtract(
            self._stored(id_ranges, batch_id).drop("status")
        )
        with written_out(
            with_status(new_rows, self.static.industries), self.spark
        ) as classified_rows:
            self.accepted.append(
                classified_rows.filter(F.col("status") == ACCEPTED), batch_id
            )
            self.quarantine.append(
                classified_rows.filter(F.col("status") != ACCEPTED), batch_id
            )

    def result(self) -> DataFrame:
        """Count rows and sum values by status and year for batches committed to both tables."""
        return (
            self._stored(None, self.quarantine.batches())
            .groupBy("status", "payroll_year")
            .agg(F.count("*").alias("row_count"), F.sum("value").alias("value_total"))
        )

    def _stored(self, id_ranges: list[int] | None, num_batches: int) -> DataFrame:
        accepted_rows = self.accepted.read(id_ranges, num_batches).withColumn(
            "status", F.lit(ACCEPTED)
        )
        return accepted_rows.union(self.quarantine.read(id_ranges, num_batches))


def with_status(payroll: DataFrame, industries: DataFrame) -> DataFrame:
    """Add a ``status`` column with each row's first validation failure, or ``accepted``."""
    status = (
        F.when(F.isnull("payroll_year"), "no_year")
        .when(F.isnull("value_type_code") | F.isnull("calculation_code"), "no_measure")
        .when(F.isnotnull(INDUSTRY) & F.isnull("is_listed"), "unknown_code")
        .when(F.isnull("value"), "null_value")
        .otherwise(ACCEPTED)
    )
    enriched_payroll = with_industry(payroll, industries, "left")
    return enriched_payroll.select(*payroll.columns, status.alias("status"))
