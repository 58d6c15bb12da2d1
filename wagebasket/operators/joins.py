"""Join strategies that preserve parallelism on skewed or low-cardinality keys.

A study spans a few dozen years and one food can account for a third of all quotes, so a plain
shuffle on either key would leave most tasks idle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.session import shuffle_partitions, size_limit
from wagebasket.sources.workspace import checkpoint

MAX_SALTED_KEYS = 10_000


def broadcast_join_by_period(
    df: DataFrame,
    per_period: DataFrame,
    on: str | list[str] = "year",
    how: str = "inner",
) -> DataFrame:
    """Broadcast join a lookup with one row per period. Its size is bounded by the date range."""
    return df.join(F.broadcast(per_period), on, how)


def filter_to_matching_years(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return the rows whose year also appears in ``other``.

    Avoids a semi join, which Spark would push down to the scan, blocking it on ``other``.
    """
    return broadcast_join_by_period(df, other.select("year").distinct())


def size_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left-sided join with a lookup that is usually small but unbounded in size.

    The lookup is materialised and measured first. It is broadcast if it fits within the session's
    limit; otherwise the join falls back to :func:`salted_join`.
    """
    lookup = checkpoint(lookup)
    lookup_bytes = (
        lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if lookup_bytes <= size_limit(df, "broadcastBytes"):
        return df.join(F.broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, how, counts)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left-sided shuffle join, salting hot keys to spread them across tasks.

    A first pass counts the rows per key, and only the lookup rows of hot keys are replicated. At
    most ``MAX_SALTED_KEYS`` counts are broadcast; any other key has too small a share to matter.

    Args:
        counts: Optional precomputed ``count`` of rows per key, which skips the first pass.
    """
    on = list(on)
    required_salts = F.ceil(F.col("count") / size_limit(df, "rowsPerSalt"))
    n_salts = F.least(required_salts, F.lit(shuffle_partitions(df)))
    counts = df.groupBy(*on).count() if counts is None else counts
    top_keys = (
        counts.filter(n_salts > 1).orderBy(F.desc("count")).limit(MAX_SALTED_KEYS)
    )
    hot_keys = F.broadcast(checkpoint(top_keys.select(*on, n_salts.alias("salts"))))
    n_salts = F.coalesce("salts", F.lit(1))
    # The salt must be deterministic so that task retries assign the same values. Hashing the
    # partition ID as well spreads out even duplicate rows.
    hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
    salt = F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), n_salts)
    salted_df = df.join(hot_keys, on, "left").withColumn("salt", salt)
    replicated_lookup = lookup.join(hot_keys, on, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_lookup, [*on, "salt"], how).drop("salt", "salts")


def repartition_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key across all shuffle partitions, ahead of compute-heavy work.

    Adaptive query execution sizes tasks by input bytes and would otherwise coalesce the partitions.
    """
    return df.repartition(shuffle_partitions(df), *keys)
