"""Intermediate tables kept in shared storage so that they survive executor loss."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from wagebasket.session import session_options
from wagebasket.sources.workspace import scratch_folder

# Writing a table truncates its lineage, so its shuffle files need not wait for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new path as Parquet and read it back."""
    spark = df.sparkSession
    with session_options(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Context manager for temporary tables that are deleted on exit.

    Unlike checkpoints, they support column pruning and give Spark accurate sizes for join planning.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._folder = scratch_folder(spark, purpose)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def new_path(self) -> str:
        return f"{self._folder.path}/{uuid.uuid4().hex}"

    def store(self, df: DataFrame) -> DataFrame:
        return write_table(df, self.new_path())
