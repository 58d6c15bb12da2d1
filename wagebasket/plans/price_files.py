"""Ingestion of price quotes from CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.sources.schemas import SOURCE_SCHEMAS
from wagebasket.sources.tables import StoredTable
from wagebasket.sources.text_files import LOADED, read_csv_files
from wagebasket.sources.workspace import written_out

QUARANTINE_SCHEMA = {
    "status": "string",
    "file": "string",
    "header": "array<string>",
    "fields": "array<string>",
    "loaded_at": "timestamp_ntz",
}


class PriceFileLoad:
    """Loads valid CSV rows into a typed ``prices`` source table and quarantines the rest.

    The quarantine table preserves each row's raw fields. Both table names are paths or catalog
    names.
    """

    def __init__(self, spark: SparkSession, prices: str, quarantine: str) -> None:
        self.prices = StoredTable(spark, prices, SOURCE_SCHEMAS["prices"])
        self.quarantine = StoredTable(spark, quarantine, QUARANTINE_SCHEMA)

    def load(self, input_dir: str) -> None:
        """Overwrite both tables from all files under ``input_dir``. The load is idempotent."""
        spark = self.prices.spark
        parsed_df = read_csv_files(spark, input_dir, SOURCE_SCHEMAS["prices"])
        with written_out(parsed_df, spark, split_by="status") as staged_df:
            self.quarantine.replace(staged_df.filter(F.col("status") != LOADED))
            self.prices.replace(staged_df.filter(F.col("status") == LOADED))

    def summary(self) -> DataFrame:
        """Count stored rows by delivery year and status, with control totals for loaded rows."""
        year = F.year("loaded_at").alias("delivery_year")
        loaded = self.prices.read().groupBy(year, F.lit(LOADED).alias("status"))
        quarantined = self.quarantine.read().groupBy(year, "status")
        return loaded.agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("region_code")).alias("national_count"),
            F.count_distinct("category_code").alias("category_count"),
            F.sum("value").alias("value_total"),
        ).unionByName(
            quarantined.agg(F.count("*").alias("row_count")), allowMissingColumns=True
        )
