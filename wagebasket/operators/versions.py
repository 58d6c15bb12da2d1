"""Deduplication of repeated and corrected price quotes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Return each key with its maximum tuple of ``order_columns``. Nulls sort lowest.

    Using an aggregate reduces the data to one row per key and task before the shuffle, supports
    streaming, and makes the result independent of row order and duplicates.
    """
    max_rows = df.groupBy(*keys).agg(F.max(F.struct(*order_columns)).alias("winner"))
    return max_rows.select(*keys, "winner.*")


def latest_versions(prices: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep the last loaded row per ``price_id`` and ``extra_keys``; other columns break ties."""
    order_columns = ["loaded_at", "value", "date_from", "category_code", "region_code"]
    return max_row_per_key(prices, ["price_id", *extra_keys], order_columns).select(
        *prices.columns
    )
