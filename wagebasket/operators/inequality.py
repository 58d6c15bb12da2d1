"""Exact Gini coefficient, computed without a self-join or sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.functions import exact

BUCKET_WIDTH = 1000


def gini(
    observations: DataFrame, keys: Sequence[str], bucket_width: int = BUCKET_WIDTH
) -> DataFrame:
    """Return ``size`` and ``gini`` (0 to 100, 4 decimal places) for each group of positive values.

    Observations are first counted by distinct value. The counts are then merged into range buckets
    at most ``bucket_width`` wide, and the buckets into one row per group.
    """
    value_counts = observations.groupBy(*keys, "value").agg(F.count("*").alias("size"))
    value_counts = value_counts.withColumns(
        {
            "total": F.col("value") * F.col("size"),
            "differences": F.lit(0),
            "band": F.floor(F.col("value").cast("double") / bucket_width),
        }
    )
    groups = _merge_buckets(
        _merge_buckets(value_counts, [*keys, "band"], "value"), keys, "band"
    )
    coefficient = exact.ratio(
        100 * F.col("differences"), F.col("size") * F.col("total"), places=4
    )
    return groups.select(*keys, "size", coefficient.alias("gini"))


def _merge_buckets(
    buckets: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Merge buckets with disjoint value ranges, summing all pairwise differences.

    Every value in a bucket exceeds all values in lower buckets, so cross-bucket differences can be
    derived from counts and sums alone.
    """
    window = Window.partitionBy(*keys).orderBy(order_col)
    size, total = F.col("size"), F.col("total")
    cross_bucket_diffs = total * F.sum(size).over(window) - size * F.sum(total).over(
        window
    )
    return (
        buckets.withColumn("differences", F.col("differences") + cross_bucket_diffs)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in ("size", "total", "differences")))
    )
