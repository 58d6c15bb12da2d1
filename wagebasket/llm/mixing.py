"""Mix sources to target weights with word-level precision.

A source whose target exceeds its size is repeated in full as many times as fits. To fill the
remaining budget, documents are counted by exact length, a subset-sum solver chooses how many of
each length to sample, and a seeded ordering selects the documents. The solver only receives a
source's distinct lengths, which number fewer than the square root of twice its size.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.llm.knapsack import fit_budget
from wagebasket.llm.texts import word_count
from wagebasket.session import shuffle_partitions
from wagebasket.sources.workspace import checkpoint

Weights = Mapping[str | None, float] | DataFrame

# Relative error allowed on a source's target before its documents are repeated unevenly.
PROPORTIONAL_TOLERANCE = 0.01

_SOURCE_SIZE_KEYS = ["origin", "size"]
_QUOTA_SCHEMA = (
    "origin struct<source: string>, size bigint, source_size bigint, target double, "
    "passes bigint, extra bigint"
)


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources sorted by code point, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(
        F.lit([float(weight) for weight in cycle]), source_index % len(cycle)
    )
    return docs.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, copies, taken, draw`` for each row.

    The budget, ``share`` of the total size, is split across sources by weight. Each target is
    capped at ``max_repeats`` times the source's size and the excess is redistributed. ``taken``
    sums as close to the target as :func:`fit_budget` can get. Copy counts within a source differ by
    at most one, unless a few long documents would make that miss the target by over 1%. The result
    depends on the rows and the seed, not on partitioning.

    Null is a valid source and a valid id. Documents of size 0, such as null and empty texts, are
    never sampled. Documents of equal size are ordered by a hash of the seed, id and text. Duplicate
    rows count as separate documents. Empty input returns no rows.

    Args:
        docs: Documents with ``doc_id``, ``source`` and ``text``. Other columns are ignored.
        weights: A mapping, or a DataFrame of ``source`` and ``weight``. Unlisted sources are not
            sampled.
        size: The length of a document, such as its token count. Defaults to its word count.
    """
    if share < 0 or max_repeats < 1:
        raise ValueError(
            "share must not be negative, and max_repeats must be at least 1"
        )
    size = F.greatest(
        word_count("text") if size is None else size.cast("long"), F.lit(0)
    )
    doc_sizes = checkpoint(
        docs.select(
            "doc_id",
            _source_join_key(),
            size.alias("size"),
            _sampling_hash(seed).alias("draw"),
        )
    )
    # Slice each length by hash range so that no single task sorts all documents of a common length.
    slice_width = (1 << 63) // max(shuffle_partitions(docs), 2)
    doc_sizes = doc_sizes.withColumn(
        "slice", F.call_function("div", "draw", F.lit(slice_width))
    )
    slices = checkpoint(doc_sizes.groupBy(*_SOURCE_SIZE_KEYS, "slice").count())
    size_counts = slices.groupBy(*_SOURCE_SIZE_KEYS).agg(F.sum("count").alias("count"))

    def compute_source_quotas(table: pa.Table) -> pa.Table:
        return _compute_quotas(table, max_repeats, seed)

    targets = _compute_targets(
        size_counts, _build_weights_df(docs, weights), share, max_repeats
    )
    quotas = (
        size_counts.join(targets, "origin")
        .groupBy("origin")
        .applyInArrow(compute_source_quotas, _QUOTA_SCHEMA)
    )
    slice_offset = F.sum("count").over(
        Window.partitionBy(*_SOURCE_SIZE_KEYS).orderBy("slice")
    ) - F.col("count")
    slices = slices.withColumn("earlier", slice_offset).join(quotas, _SOURCE_SIZE_KEYS)

    rank_in_slice = F.row_number().over(
        Window.partitionBy(*_SOURCE_SIZE_KEYS, "slice").orderBy("draw", "doc_id")
    )
    extra_copy = (F.col("earlier") + rank_in_slice <= F.col("extra")).cast("long")
    copies = F.when(F.col("size") > 0, F.col("passes") + extra_copy).otherwise(0)
    plan = doc_sizes.join(slices, [*_SOURCE_SIZE_KEYS, "slice"]).withColumn(
        "copies", copies
    )
    sampled_size = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        "copies",
        sampled_size,
        "draw",
    )


def mix_sources(
    docs: DataFrame, weights: Weights, seed: int = 0, **options
) -> DataFrame:
    """Return the documents with all columns, each repeated as specified by :func:`plan_mix`.

    Rows are shuffled by sampling hash, so every partition is representative of the mix. Rows with
    the same id, source and text are deduplicated to one row, which receives all their copies.
    """
    plan = plan_mix(docs, weights, seed=seed, **options).filter(F.col("copies") > 0)
    keyed_plan = plan.select(
        F.struct("draw", "doc_id", _source_join_key()).alias("key"), "copies"
    )
    copy_counts = keyed_plan.groupBy("key").agg(F.sum("copies").alias("copies"))

    join_key = F.struct(
        _sampling_hash(seed).alias("draw"), "doc_id", _source_join_key()
    )
    unique_docs = docs.select(
        join_key.alias("key"), F.struct("*").alias("row")
    ).dropDuplicates(["key"])
    copy_index = F.explode(F.sequence(F.lit(1), "copies"))
    return (
        unique_docs.join(copy_counts, "key").select("row", copy_index).select("row.*")
    )


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)


def _build_weights_df(docs: DataFrame, weights: Weights) -> DataFrame:
    if not isinstance(weights, DataFrame):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = docs.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
    positive_weights = weights.filter(F.col("weight") > 0).select(
        _source_join_key(), "weight"
    )
    return positive_weights.groupBy("origin").agg(
        F.max("weight").cast("double").alias("weight")
    )


def _compute_targets(
    size_counts: DataFrame, weights: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's size and target by water-filling over one row per source.

    Sources saturate in order of capacity divided by weight. For each source, assume all earlier
    ones are saturated and compute the remaining budget per unit of remaining weight. The true water
    level is the maximum of these values.
    """
    total_size = F.sum(F.col("size") * F.col("count"))
    source_sizes = size_counts.groupBy("origin").agg(total_size.alias("source_size"))
    sources = source_sizes.join(weights, "origin", "left").fillna({"weight": 0.0})
    weight = F.col("weight")
    capacity = F.when(weight > 0, F.col("source_size") * max_repeats).otherwise(0)

    fill_window = Window.orderBy(F.try_divide(capacity, weight), "origin")
    global_window = fill_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = (
        F.sum("source_size").over(global_window) * float(share)
        - F.sum(capacity).over(fill_window)
        + capacity
    )
    reverse_window = Window.orderBy(
        F.try_divide(capacity, weight).desc(), F.desc("origin")
    )
    sources = sources.withColumn(
        "level", F.try_divide(remaining_budget, F.sum(weight).over(reverse_window))
    )
    target = F.least(
        capacity.cast("double"), weight * F.max("level").over(global_window)
    )
    return sources.select("origin", "source_size", target.alias("target"))


def _compute_quotas(size_counts: pa.Table, max_repeats: int, seed: int) -> pa.Table:
    """Compute, per length in one source, the full passes and how many documents get an extra copy."""
    size_counts = size_counts.sort_by("size")
    source_size = size_counts["source_size"][0].as_py()
    target = size_counts["target"][0].as_py()
    sizes = size_counts["size"].to_numpy()
    counts = size_counts["count"].to_numpy()
    budget = math.floor(target + 0.5)
    seed = seed + source_size

    def budget_error(candidate_counts: np.ndarray) -> int:
        return abs(sizes @ candidate_counts - budget)

    passes, remainder = divmod(budget, max(source_size, 1))
    sample_counts = passes * counts + fit_budget(sizes, counts, remainder, seed)
    if budget_error(sample_counts) > PROPORTIONAL_TOLERANCE * budget:
        sample_counts = min(
            sample_counts,
            fit_budget(sizes, max_repeats * counts, budget, seed),
            key=budget_error,
        )
    quotas = size_counts.select([*_SOURCE_SIZE_KEYS, "source_size", "target"])
    return quotas.append_column("passes", [sample_counts // counts]).append_column(
        "extra", [sample_counts % counts]
    )
