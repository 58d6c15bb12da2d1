"""Base class and shared configuration for Structured Streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wagebasket.session import session_options, shuffle_partitions
from wagebasket.settings import DEFAULTS, Settings
from wagebasket.sources.readers import LandingZone, Location, Sources
from wagebasket.sources.schemas import Schema
from wagebasket.streaming.batch_log import BatchLog

# State grows with key cardinality, so keep it on disk. Session config overrides these defaults.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

Streams = Mapping[str, DataFrame]


class Feed(ABC):
    """A streaming job that stores its output tables and checkpoint in one directory.

    Restarting a feed on the same directory resumes from its checkpoint. Spark replays the
    in-flight micro-batch, and writes are idempotent, so no rows are lost or duplicated. Feeds use
    no watermark because data can arrive years late and must still be included. Each micro-batch
    writes only its changes, and results always reflect complete batches.

    Args:
        location: Location of the static tables, such as the lookup tables.
        folder: Output and checkpoint directory, accessible to all executors.
    """

    streamed: ClassVar[tuple[str, ...]]
    output_mode: ClassVar[str]

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        folder: str,
        settings: Settings = DEFAULTS,
    ) -> None:
        self.spark = spark
        self.static = Sources(spark, location, layout=settings.layout)
        self.folder = folder
        self.settings = settings

    @abstractmethod
    def changes(self, streams: Streams) -> DataFrame:
        """Build the output stream from the ``streamed`` source tables."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of :meth:`changes`. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the output tables."""

    def prepare(self) -> None:
        """Write any data required before the first micro-batch. No-op by default."""

    def start(
        self,
        streams: Streams,
        interval: str | None = None,
        num_partitions: int | None = None,
        landing_zones: Sequence[LandingZone] = (),
    ) -> StreamingQuery:
        """Start the query on streaming DataFrames from any source.

        Args:
            interval: Trigger interval. If omitted, the query processes available data and stops.
            num_partitions: Shuffle partitions per micro-batch, defaulting to the session setting.
                Small partitions are not coalesced, and the state store keeps the count from the
                first run.
            landing_zones: Landing zones whose new files are checked for missing columns before
                each micro-batch is written.
        """

        def validate_and_write_batch(batch_df: DataFrame, batch_id: int) -> None:
            for zone in landing_zones:
                zone.check()
            self.store(batch_df, batch_id)

        self.prepare()
        changes = self.changes(
            {
                table: self.settings.layout.conform(streams[table], table)
                for table in self.streamed
            }
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            changes.writeStream.outputMode(self.output_mode)
            .foreachBatch(validate_and_write_batch)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
        )
        options = {
            key: self.spark.conf.get(key, value)
            for key, value in STATE_STORE_DEFAULTS.items()
        }
        options["spark.sql.shuffle.partitions"] = str(
            num_partitions or shuffle_partitions(changes)
        )
        with session_options(self.spark, options):
            return writer.start()

    def follow(
        self,
        input_dir: str,
        interval: str | None = None,
        num_partitions: int | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Call :meth:`start` on streams of the Parquet files arriving in ``<input_dir>/<table>``."""
        spark, layout = self.spark, self.settings.layout
        zones = {
            name: LandingZone(spark, f"{input_dir}/{name}", name, layout)
            for name in self.streamed
        }
        streams = {name: zones[name].stream(files_per_batch) for name in zones}
        return self.start(streams, interval, num_partitions, list(zones.values()))

    def _log(
        self,
        name: str,
        schema: Schema,
        keys: Sequence[str] = (),
        partition_by: str | None = None,
    ) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/{name}", schema, keys, partition_by)
