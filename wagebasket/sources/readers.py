"""Source table readers that enforce the declared schemas."""

from collections.abc import Mapping
from contextlib import suppress
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.functions.periods import timestamp_ntz_literal
from wagebasket.sources.footers import input_files, require_columns
from wagebasket.sources.layout import DEFAULT_LAYOUT, Layout
from wagebasket.sources.schemas import SOURCE_SCHEMAS, to_ddl

Location = str | Path | Mapping[str, str | DataFrame]


def is_path(name: str) -> bool:
    """Return whether a name is a path. Paths contain a slash; catalog names never do."""
    return "/" in name


def read_source(
    spark: SparkSession, location: Location, table: str, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Read a source table, ignoring extra columns and failing if any file lacks a required one.

    Args:
        location: A directory containing ``<table>.parquet``, a catalog database containing
            ``<table>``, or a mapping from each table to its path, catalog name or DataFrame.
        table: One of the names in :data:`wagebasket.sources.schemas.SOURCE_SCHEMAS`.
    """
    if isinstance(location, Mapping):
        source = location[table]
    elif isinstance(location, Path):
        source = str(location.absolute() / f"{table}.parquet")
    elif is_path(location):
        source = f"{location.rstrip('/')}/{table}.parquet"
    else:
        source = f"{location}.{table}"
    if not isinstance(source, str):
        return layout.conform(source, table)
    raw_df = spark.read.parquet(source) if is_path(source) else spark.table(source)
    df = layout.conform(raw_df, table)
    files = input_files(raw_df)
    # For a path with a single file, the schema validated above is already that file's schema.
    needs_file_check = (
        len(files) > 1 if is_path(source) else _is_plain_parquet(spark, source)
    )
    if needs_file_check:
        require_columns(spark, files, layout.stored_schema(table), table)
    return df


def table_property(spark: SparkSession, name: str, key: str) -> str | None:
    """Return a value from ``DESCRIBE TABLE EXTENDED``, such as ``Location``, or None if absent."""
    details_df = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": name})
    return {row.col_name: row.data_type for row in details_df.collect()}.get(key)


def _is_plain_parquet(spark: SparkSession, name: str) -> bool:
    return (table_property(spark, name, "Provider") or "").lower() == "parquet"


class LandingZone:
    """A directory that receives incoming Parquet files for one source table."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: str,
        layout: Layout = DEFAULT_LAYOUT,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._table = table
        self._schema = layout.stored_schema(table)
        self._checked: set[str] = set()

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the raw rows. Missing columns read as null, so call :meth:`check` per batch."""
        reader = self._spark.readStream.schema(to_ddl(self._schema))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(self._folder)

    def check(self) -> None:
        """Raise MissingColumnError if a file added since the last check lacks a column."""
        files = set(
            input_files(
                self._spark.read.schema(to_ddl(self._schema)).parquet(self._folder)
            )
        )
        require_columns(
            self._spark, sorted(files - self._checked), self._schema, self._table
        )
        self._checked = files


class Sources:
    """Lazy access to the six source tables at one location."""

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        loaded_before: datetime | None = None,
        layout: Layout = DEFAULT_LAYOUT,
    ) -> None:
        self.spark = spark
        self._location = location
        self._loaded_before = loaded_before
        self._layout = layout
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return a source table, excluding rows loaded at or after the cutoff if one is set."""
        if name not in self._opened:
            df = read_source(self.spark, self._location, name, self._layout)
            if self._loaded_before and "loaded_at" in SOURCE_SCHEMAS[name]:
                df = df.filter(
                    F.col("loaded_at") < timestamp_ntz_literal(self._loaded_before)
                )
            self._opened[name] = df
        return self._opened[name]

    def open(self, *names: str) -> dict[str, DataFrame]:
        """Open tables concurrently, since file listing and schema reads are I/O-bound."""

        def prefetch(name: str) -> None:
            # Failed reads are retried below on the calling thread, where errors propagate.
            with suppress(Exception):
                self.table(name)

        threads = [
            InheritableThread(partial(prefetch, name), session=self.spark)
            for name in names
            if name not in self._opened
        ]
        for thread in threads:
            thread.start()
        for thread in threads:
            thread.join()
        return {name: self.table(name) for name in names}

    def open_all(self) -> dict[str, DataFrame]:
        """Open every source table, which also validates its required columns."""
        return self.open(*SOURCE_SCHEMAS)

    @property
    def payroll(self) -> DataFrame:
        """Quarterly wage and headcount reports. A null industry marks an all-industry figure."""
        return self.table("payroll")

    @property
    def industries(self) -> DataFrame:
        """Industry lookup table; codes are unique."""
        return self.table("industries")

    @property
    def prices(self) -> DataFrame:
        """Food price quotes. A null region marks a national quote."""
        return self.table("prices")

    @property
    def categories(self) -> DataFrame:
        """Food category lookup table; codes are unique, and its size grows with quote volume."""
        return self.table("categories")

    @property
    def economies(self) -> DataFrame:
        """Economic indicators per country and year; may contain duplicate rows."""
        return self.table("economies")

    @property
    def countries(self) -> DataFrame:
        """Country lookup table; may contain duplicate rows."""
        return self.table("countries")
