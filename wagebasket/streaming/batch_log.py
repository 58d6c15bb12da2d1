"""A log-structured table of numbered batches, with amortized write cost driven by batch size.

Each batch is written to its own segment directory. Every 16th batch also compacts the previous
15 segments, every 256th compacts the next level too, and so on. A row is therefore rewritten
once per level, and a reader opens at most 15 segments per level.

The committed batch count determines which segments are active. The one being written is never
active, so readers see only complete batches, even after a crash. Directories superseded by
compaction are reused later.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.operators.versions import max_row_per_key
from wagebasket.sources.folders import Folder
from wagebasket.sources.schemas import Schema, conform, empty_dataframe
from wagebasket.sources.tables import MARKERS_DIR, StoredTable

BASE = 16

_MARKER_PREFIX = "batches-"


@dataclass(frozen=True)
class BatchLog:
    """A single-writer table of batches with consecutive IDs starting at 0.

    Attributes:
        keys: Optional upsert keys. A row replaces one from an earlier batch with the same keys,
            using null-safe equality.
        partition_by: A non-null integer column used for partition pruning.
    """

    spark: SparkSession
    path: str
    schema: Schema
    keys: Sequence[str] = ()
    partition_by: str | None = None
    base: int = BASE

    def batches(self) -> int:
        """Return the number of committed batches."""
        markers = Folder(self.spark, self.path).matches(
            f"*/{MARKERS_DIR}/{_MARKER_PREFIX}*"
        )
        return max(
            (int(marker.removeprefix(_MARKER_PREFIX)) for marker in markers), default=0
        )

    def append(self, df: DataFrame, batch_id: int) -> StoredTable:
        """Commit the next batch and return its segment. Replaying the last batch is idempotent.

        Raises:
            ValueError: If ``batch_id`` is neither the next nor the last committed batch, for
                example when a feed has lost its checkpoint.
        """
        num_committed = self.batches()
        if batch_id not in (num_committed - 1, num_committed):
            raise ValueError(
                f"{self.path} holds {num_committed} batches and cannot take {batch_id}"
            )
        *retained_segments, target = self._folders(batch_id + 1)
        if batch_id < num_committed:
            # Force evaluation: Spark commits streaming state only if the batch is computed.
            df.write.format("noop").mode("append").save()
            return target
        df = conform(df.withColumn("batch", F.lit(batch_id)), target.schema, self.path)
        if segments_to_compact := self._folders(batch_id)[len(retained_segments) :]:
            df = self._latest(
                self._union([*(segment.read() for segment in segments_to_compact), df])
            )
            df = df.hint("rebalance", *filter(None, [self.partition_by]))
        target.overwrite(df)
        target.stamp(f"{_MARKER_PREFIX}{batch_id + 1}")
        return target

    def read(
        self, partition_values: Sequence[int] | None = None, batches: int | None = None
    ) -> DataFrame:
        """Return a snapshot of the table, which is empty until the first batch is committed.

        Args:
            partition_values: If given, read only these partitions.
            batches: Read the table as of this batch count, which may be one less than the
                current count.
        """
        segments = self._folders(self.batches() if batches is None else batches)
        df = self._union([segment.read() for segment in segments])
        if partition_values is not None:
            df = df.filter(F.col(self.partition_by).isin(list(partition_values)))
        return (self._latest(df) if len(segments) > 1 else df).select(*self.schema)

    @property
    def _stored(self) -> Schema:
        return {**self.schema, "batch": "bigint"}

    def _folders(self, batches: int) -> list[StoredTable]:
        """Return the active segments for the given batch count, oldest first."""
        paths, level = [], 0
        while batches:
            batches, num_segments = divmod(batches, self.base)
            paths[:0] = (
                f"{self.path}/{level}-{index}" for index in range(num_segments)
            )
            level += 1
        return [
            StoredTable(self.spark, path, self._stored, self.partition_by)
            for path in paths
        ]

    def _union(self, dfs: list[DataFrame]) -> DataFrame:
        # Start from the table's own session to restore adaptive query execution (AQE), which is
        # disabled in the session of a stateful streaming query.
        return reduce(DataFrame.union, dfs, empty_dataframe(self.spark, self._stored))

    def _latest(self, df: DataFrame) -> DataFrame:
        non_key_columns = [name for name in self.schema if name not in self.keys]
        return (
            max_row_per_key(df, self.keys, ["batch", *non_key_columns])
            if self.keys
            else df
        )
