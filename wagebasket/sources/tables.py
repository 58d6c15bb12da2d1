"""Derived tables, stored as Parquet under a path or a catalog name."""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.sources.folders import Folder
from wagebasket.sources.readers import is_path, table_property
from wagebasket.sources.schemas import Schema, conform, to_ddl, empty_dataframe
from wagebasket.sources.workspace import written_out

# Spark's readers skip names that start with an underscore.
_STATE_DIR = "_state"
MARKERS_DIR = "_stamps"
_PARTITIONS_BEFORE = "_partitions_before"
_PUBLISHED_MARKER = "_PUBLISHED"
# Spark writes new partitions to a staging directory, marks it complete, and then commits them.
_STAGE_PREFIX = ".spark-staging-"
_SUCCESS_MARKER = "_SUCCESS"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_STAGED_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "dynamic",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class UnexpectedFilesError(ValueError):
    """Raised when a table's path contains files that are not table data."""


class UnfinishedBuildError(RuntimeError):
    """Raised when a table is missing, partially written, or left over from an interrupted run."""


@dataclass(frozen=True)
class StoredTable:
    """A table written by the library. Concurrent writers are not supported.

    Attributes:
        name: A path if it contains a slash, otherwise a name in the session's catalog.
        partition_by: A non-null integer partition column. Only partitioned tables support
            incremental updates.
    """

    spark: SparkSession
    name: str
    schema: Schema
    partition_by: str | None = None

    def exists(self) -> bool:
        if is_path(self.name):
            return self._folder().exists()
        return self.spark.catalog.tableExists(self.name)

    def was_built(self) -> bool:
        """Return whether the table exists and its last :meth:`replace` completed."""
        return self.exists() and (self._folder() / _STATE_DIR).exists()

    def is_complete(self) -> bool:
        """Return whether the table was built and has no unfinished partition overwrite."""
        return self.exists() and self._folder().marker(_STATE_DIR) == "whole"

    def partitions(self) -> list[int]:
        """Return the sorted partition values from directory names, without scanning data."""
        return sorted(map(int, self._partition_names()))

    def read(self) -> DataFrame:
        """Read the table's current contents.

        Raises:
            UnfinishedBuildError: If the table was never written, or a write has not completed.
        """
        if not self.is_complete():
            raise UnfinishedBuildError(
                f"{self.name} is missing or unfinished; run its job again"
            )
        if is_path(self.name):
            return self._read_path(self.name)
        self.spark.catalog.refreshTable(self.name)
        return conform(self.spark.table(self.name), self.schema, self.name)

    def read_if_any(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        return (
            self.read() if self.exists() else empty_dataframe(self.spark, self.schema)
        )

    def read_partitions(self, values: Sequence[int]) -> DataFrame:
        """Read only the given partitions."""
        return self.read().filter(F.col(self.partition_by).isin(list(values)))

    def replace(self, df: DataFrame) -> None:
        """Create or fully replace the table.

        If the table exists, the new rows are first staged in the shared directory, so the table
        stays readable if computing them fails.

        Raises:
            UnexpectedFilesError: If the path contains unrelated files. This prevents data loss
                from a mistyped path.
        """
        df = conform(df, self.schema, self.name)
        with (
            written_out(df, self.spark) if self.exists() else nullcontext(df)
        ) as output_df:
            self.overwrite(output_df)

    def overwrite(self, df: DataFrame) -> None:
        """Like :meth:`replace` but without staging, for when the existing rows are disposable."""
        writer = (
            conform(df, self.schema, self.name)
            .write.format("parquet")
            .mode("overwrite")
        )
        if self.partition_by:
            writer = writer.partitionBy(self.partition_by)
        if is_path(self.name):
            self._refuse_foreign_files()
            writer.option("partitionOverwriteMode", "static").save(self.name)
        else:
            writer.saveAsTable(self.name)
        self._folder().mark(_STATE_DIR, "whole")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Rows are written once to a staging directory and committed when the write completes.
        """
        if not self.exists():
            self.replace(df)
            return
        folder = self._folder()
        folder.mark(_PARTITIONS_BEFORE, " ".join(map(str, self.partitions())))
        folder.mark(_STATE_DIR, "changing")
        self._swap_in(conform(df, self.schema, self.name))
        folder.mark(_STATE_DIR, "whole")

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: MergeFunction,
        touched: list[int] | None = None,
    ) -> list[int]:
        """Merge updates by rewriting the affected partitions, and return their partition values.

        The first merge writes the whole table and returns all of its partitions. If a run fails
        while committing the merged partitions, the next merge completes that commit first, so no
        rows are lost.

        Args:
            updates_df: Rows with the table's columns. May be evaluated more than once.
            merge_fn: Builds the partitions' new rows from their existing rows and the updates.
            touched: All partition values in ``updates_df``, if already known. Avoids an extra scan
                of the updates.

        Raises:
            UnfinishedBuildError: If a partition was lost to a file system failure during a commit.
        """
        updates_df = conform(updates_df, self.schema, self.name)
        if not self.was_built():
            self.replace(
                self._clustered(merge_fn(self._rows_of_a_stopped_build(), updates_df))
            )
            names = self._partition_names()
            return [None if name == _NULL_PARTITION else int(name) for name in names]
        if touched is None:
            touched = [
                row[0]
                for row in updates_df.select(self.partition_by).distinct().collect()
            ]
        if not self.is_complete():
            self._finish_interrupted_swaps()
        if touched:
            merged_df = merge_fn(self.read_partitions(touched), updates_df)
            self.replace_partitions(self._clustered(merged_df))
        return touched

    def stamp(self, label: str) -> None:
        """Write a marker for the table's current contents. Replacing the table clears markers."""
        (self._folder() / MARKERS_DIR).mark(label)

    def stamps(self) -> list[str]:
        """Return the marker labels for the table's current contents."""
        return (self._folder() / MARKERS_DIR).names() if self.exists() else []

    def _folder(self) -> Folder:
        if is_path(self.name):
            return Folder(self.spark, self.name)
        return Folder(self.spark, table_property(self.spark, self.name, "Location"))

    def _partition_names(self) -> list[str]:
        entries = (name.partition("=") for name in self._folder().names())
        return [value for column, _, value in entries if column == self.partition_by]

    def _read_path(self, path: str) -> DataFrame:
        return (
            self.spark.read.schema(to_ddl(self.schema))
            .parquet(path)
            .select(*self.schema)
        )

    def _rows_of_a_stopped_build(self) -> DataFrame:
        if self.exists():
            return self._read_path(self._folder().path)
        return empty_dataframe(self.spark, self.schema)

    def _clustered(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", self.partition_by)

    def _swap_in(self, df: DataFrame) -> None:
        writer = df.write.partitionBy(self.partition_by).options(
            **_STAGED_OVERWRITE_OPTIONS
        )
        writer.parquet(self._folder().path, "overwrite")
        if not is_path(self.name):
            self.spark.catalog.recoverPartitions(self.name)

    def _finish_interrupted_swaps(self) -> None:
        """Publish data left in completed staging directories and verify no partition was lost."""
        folder = self._folder()
        for staging in (
            folder / name for name in folder.names() if name.startswith(_STAGE_PREFIX)
        ):
            if (staging / _SUCCESS_MARKER).exists() and not (
                staging / _PUBLISHED_MARKER
            ).exists():
                self._swap_in(self._read_path(staging.path))
                staging.mark(_PUBLISHED_MARKER)
        if missing := {*map(int, (folder.marker(_PARTITIONS_BEFORE) or "").split())} - {
            *self.partitions()
        }:
            raise UnfinishedBuildError(
                f"{self.name} has lost partition {min(missing)}; build it anew"
            )
        if not is_path(self.name):
            self.spark.catalog.recoverPartitions(self.name)
        folder.mark(_STATE_DIR, "whole")

    def _refuse_foreign_files(self) -> None:
        allowed_prefixes = (
            "_",
            ".",
            f"{self.partition_by}=" if self.partition_by else "part-",
        )
        unexpected = [
            name
            for name in self._folder().names()
            if not name.startswith(allowed_prefixes)
        ]
        if unexpected:
            raise UnexpectedFilesError(
                f"{self.name} holds {unexpected[0]}, which is not table data"
            )
