"""A persisted table holding the latest version of each price quote."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.functions.ids import id_range
from wagebasket.operators.versions import latest_versions
from wagebasket.session import size_limit
from wagebasket.sources.schemas import SOURCE_SCHEMAS
from wagebasket.sources.tables import StoredTable

# Estimated size of one ID in a broadcast hash table.
_BYTES_PER_ID = 64


class CurrentQuotes:
    """A table with one row per ``price_id``, maintained by upserting batches of price rows.

    The table is partitioned into buckets by ID range. A batch of recent quotes and corrections
    therefore rewrites only a few buckets, once each, and new IDs stay out of historical buckets.

    Args:
        ids_per_bucket: Fixed width of each ID range. By default, ranges widen as IDs grow, which
            also suits sparse IDs. Set this if the IDs are dense but start far from zero.
    """

    def __init__(
        self, spark: SparkSession, name: str, ids_per_bucket: int | None = None
    ) -> None:
        self._table = StoredTable(
            spark, name, {**SOURCE_SCHEMAS["prices"], "bucket": "bigint"}, "bucket"
        )
        self._bucket = id_range("price_id", ids_per_bucket)
        self._layout = (
            f"ranges-of-{ids_per_bucket}" if ids_per_bucket else "widening-ranges"
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch of price rows by ``price_id``.

        Stored and incoming rows are deduplicated by the same rule, so merges are idempotent and
        batches may arrive in any order.

        Raises:
            ValueError: If the table uses a different bucket layout, which would put versions of
                the same quote in different buckets.
        """
        if conflicting_layouts := set(self._table.stamps()) - {self._layout}:
            raise ValueError(
                f"{self._table.name} has {conflicting_layouts.pop()}, not {self._layout}"
            )
        batch = batch.withColumn("bucket", self._bucket)
        if self._table.was_built():
            # A single pass over the IDs gives both the affected buckets and the batch size.
            bucket_counts = dict(batch.groupBy("bucket").count().collect())
            can_broadcast = _BYTES_PER_ID * sum(bucket_counts.values()) <= size_limit(
                batch, "broadcastBytes"
            )
            self._table.merge(
                batch,
                partial(_upsert_batch, few_ids=can_broadcast),
                touched=list(bucket_counts),
            )
        else:
            self._table.merge(batch, _upsert_batch)
        self._table.stamp(self._layout)

    def read(self) -> DataFrame:
        """Return current quotes with the ``prices`` source schema; empty before the first merge.

        Raises:
            UnfinishedBuildError: If a merge is in progress or was interrupted.
        """
        return self._table.read_if_any().drop("bucket")


def _upsert_batch(
    stored: DataFrame, batch: DataFrame, few_ids: bool = False
) -> DataFrame:
    """Upsert a batch. With ``few_ids``, broadcast its IDs and deduplicate only matching rows."""
    if not few_ids:
        return latest_versions(stored.union(batch), "bucket")
    batch_ids = F.broadcast(batch.select("price_id"))
    candidates = stored.join(batch_ids, "price_id", "left_semi").union(batch)
    return stored.join(batch_ids, "price_id", "left_anti").union(
        latest_versions(candidates, "bucket")
    )
