"""Exact, skew-aware medians and Huber means for groups of any size.

One scan reduces the observations to counts per group and distinct value. A normal-sized group is
then sorted by a single task, so all its statistics need one shuffle. A hot group, one with very
many distinct values, is split into range buckets that are sorted by separate tasks.

Amounts are stored as cents in doubles, which represent whole and half cents exactly.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.operators.joins import size_aware_join
from wagebasket.session import size_limit
from wagebasket.sources.workspace import checkpoint

BUCKET_WIDTH_CENTS = 10_000


def histogram(observations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute and checkpoint the ``count`` of each ``value`` in each group."""
    return checkpoint(observations.groupBy(*keys, "value").count())


def with_median(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each value in ``cents`` and its group's ``median_cents`` to a :func:`histogram`.

    The median uses only positive values and is null for a group that has none. Keys and values
    must not be null.
    """
    points = _with_cents(counts).withColumn(
        "weight", F.when(F.col("value") > 0, F.col("count"))
    )
    columns = [*counts.columns, "cents", "median_cents"]
    return _aggregate_skew_aware(
        points,
        keys,
        lambda groups, df: groups.with_median(df, "cents").select(*columns),
    )


def count_below(
    observations: DataFrame, thresholds: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """For each distinct key and ``value`` in ``thresholds``, return the group's ``size`` and the
    number of observations strictly ``below`` that value, without a pairwise join.
    """
    combined = observations.select(
        *keys, "value", F.lit(1).alias("weight")
    ).unionByName(thresholds.select(*keys, "value", F.lit(0).alias("weight")))
    points = combined.groupBy(*keys, "value").agg(
        F.sum("weight").alias("weight"), (F.min("weight") == 0).alias("is_limit")
    )
    ranked = _BucketedGroups(keys).with_running_sums(
        checkpoint(_with_cents(points)), "cents", size=F.col("weight")
    )
    below = (F.col("size") - F.col("weight")).alias("below")
    return ranked.filter("is_limit").select(
        *keys, "value", F.col("size_total").alias("size"), below
    )


def huber_means(observations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's ``size``, ``median`` and ``huber_mean``.

    The Huber mean is the point at which the deviations sum to zero once each is clipped to twice
    the median absolute deviation, which limits the influence of outliers. Keys and values must not
    be null.
    """
    points = _with_cents(histogram(observations, keys)).withColumnRenamed(
        "count", "weight"
    )
    return _aggregate_skew_aware(points.drop("value"), keys, _huber_means)


@dataclass(frozen=True)
class _UnbucketedGroups:
    """Weighted statistics for groups small enough to be sorted by a single task."""

    keys: Sequence[str]

    def with_running_sums(
        self, points: DataFrame, order_col: str, **terms: Column
    ) -> DataFrame:
        """Add each term's running sum, and its group total as ``<term>_total``."""
        window = Window.partitionBy(*self.keys).orderBy(order_col)
        frames = {
            "": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
            "_total": window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            ),
        }
        return points.withColumns(
            {
                name + suffix: F.sum(terms[name]).over(frames[suffix])
                for name in terms
                for suffix in frames
            }
        )

    def with_median(self, points: DataFrame, column: str) -> DataFrame:
        group_window = Window.partitionBy(*self.keys)
        lower, upper = _middle_values(column)
        ranked = self.with_running_sums(points, column, position=F.col("weight"))
        median = (lower.over(group_window) + upper.over(group_window)) / 2
        return ranked.select(*points.columns, median.alias(f"median_{column}"))


@dataclass(frozen=True)
class _BucketedGroups:
    """Weighted statistics for large groups, sorted per range bucket instead of per group."""

    keys: Sequence[str]

    def with_running_sums(
        self, points: DataFrame, order_col: str, **terms: Column
    ) -> DataFrame:
        bucket_keys = [*self.keys, "band"]
        points = points.withColumn(
            "band", F.floor(F.col(order_col) / BUCKET_WIDTH_CENTS)
        )
        terms = {name: F.zeroifnull(term) for name, term in terms.items()}
        sums = points.groupBy(*bucket_keys).agg(
            *(F.sum(terms[name]).alias(name) for name in terms)
        )
        offsets = _UnbucketedGroups(self.keys).with_running_sums(
            sums, "band", **{f"bands_{name}": F.col(name) for name in terms}
        )
        points = _UnbucketedGroups(bucket_keys).with_running_sums(
            points.join(offsets.drop(*terms), bucket_keys), order_col, **terms
        )
        for name in terms:
            bucket_offset = F.col(f"bands_{name}") - F.col(f"{name}_total")
            points = points.withColumns(
                {
                    name: bucket_offset + F.col(name),
                    f"{name}_total": F.col(f"bands_{name}_total"),
                }
            )
        return points

    def medians(self, points: DataFrame, column: str) -> DataFrame:
        lower, upper = _middle_values(column)
        ranked = self.with_running_sums(points, column, position=F.col("weight"))
        return ranked.groupBy(*self.keys).agg(
            ((lower + upper) / 2).alias(f"median_{column}")
        )

    def with_median(self, points: DataFrame, column: str) -> DataFrame:
        return size_aware_join(points, self.medians(points, column), self.keys)


def _middle_values(column: str) -> tuple[Column, Column]:
    offset = 2 * F.col("position") - F.col("position_total")
    return F.min(F.when(offset >= 0, F.col(column))), F.min(
        F.when(offset > 0, F.col(column))
    )


def _with_cents(observations: DataFrame) -> DataFrame:
    return observations.withColumn("cents", (F.col("value") * 100).cast("double"))


def _aggregate_skew_aware(
    points: DataFrame, keys: Sequence[str], agg_fn: Callable
) -> DataFrame:
    """Apply ``agg_fn`` to all groups, using range buckets only for hot groups."""
    is_hot = F.col("count") > size_limit(points, "hotGroupRows")
    hot_keys = checkpoint(points.groupBy(*keys).count().filter(is_hot).drop("count"))
    if hot_keys.isEmpty():
        return agg_fn(_UnbucketedGroups(keys), points)
    unbucketed = agg_fn(
        _UnbucketedGroups(keys), size_aware_join(points, hot_keys, keys, "left_anti")
    )
    return unbucketed.union(
        agg_fn(
            _BucketedGroups(keys), size_aware_join(points, hot_keys, keys, "left_semi")
        )
    )


def _huber_means(
    groups: _UnbucketedGroups | _BucketedGroups, points: DataFrame
) -> DataFrame:
    cents = F.col("cents")
    median = F.col("median_cents")
    points = groups.with_median(points, "cents").withColumn(
        "deviation", F.abs(cents - median)
    )
    points = groups.with_median(points, "deviation")
    clip = 2 * F.col("median_deviation")

    # The score (sum of clipped deviations) is piecewise linear and non-increasing, with knots at
    # each value +/- clip. Evaluate it at every knot with running sums, then interpolate the root.
    side = F.col("side")
    knot = F.col("bend")
    weight = F.col("weight")
    exploded = points.withColumn("side", F.explode(F.lit([1, -1])))
    knots = groups.with_running_sums(
        exploded.withColumn("bend", cents - side * clip),
        "bend",
        size=F.when(side == 1, weight),
        slope=side * weight,
        offset=side * weight * knot,
    )
    score = F.col("size_total") * clip - F.col("slope") * knot + F.col("offset")
    left_knot = F.max(F.when(score > 0, knot))
    left_score = F.min(F.when(score > 0, score))
    right_knot = F.min(F.when(score <= 0, knot))
    right_score = F.max(F.when(score <= 0, score))
    root = left_knot + (right_knot - left_knot) * left_score / (
        left_score - right_score
    )
    return knots.groupBy(*groups.keys).agg(
        F.max("size_total").alias("size"),
        (F.max(median) / 100).alias("median"),
        (F.when(F.max(clip) > 0, root).otherwise(F.max(median)) / 100).alias(
            "huber_mean"
        ),
    )
