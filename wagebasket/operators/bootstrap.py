"""Distributed bootstrap resampling that never loads a whole group into one task.

Each group is aggregated to counts per distinct value and bucketed by value. Sampling its rows with
replacement is equivalent to allocating the draws across buckets and then sampling within each.
All buckets in a group share a seed, so each independently computes the same allocation, and the
resamples are reproducible regardless of partitioning.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.columns import INDUSTRY
from wagebasket.operators.joins import repartition_by_key
from wagebasket.operators.observations import filter_positive
from wagebasket.operators.series import consecutive_years
from wagebasket.sources.workspace import checkpoint

BUCKET_WIDTH = 2500
_COUNTS_PER_CHUNK = 1_000_000


def bootstrap_means(
    observations: DataFrame,
    keys: Sequence[str],
    resamples: int,
    seed: int = 0,
    bucket_width: int = BUCKET_WIDTH,
) -> DataFrame:
    """Return each group's ``size``, ``mean`` value and array of ``resampled`` means."""
    amount = F.col("value").cast("double")
    value_count = F.struct(amount.alias("amount"), "copies")
    buckets = checkpoint(
        observations.groupBy(*keys, "value")
        .agg(F.count("*").alias("copies"))
        .groupBy(*keys, F.floor(amount / bucket_width).alias("band"))
        .agg(
            F.sum("copies").alias("size"),
            F.sum(F.col("value") * F.col("copies")).alias("total"),
            F.sort_array(F.collect_list(value_count)).alias("counts"),
        )
    )
    histograms = buckets.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("band", "size"))).alias("layout")
    )

    @F.pandas_udf("array<double>")
    def resample_totals(*columns: pd.Series) -> pd.Series:
        return pd.Series(
            [
                _resample_bucket_totals(resamples, *bucket)
                for bucket in zip(*columns, strict=True)
            ]
        )

    totals = resample_totals(
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 1),
        F.col("layout.size"),
        F.array_position("layout.band", F.col("band")) - 1,
        F.col("counts.amount"),
        F.col("counts.copies"),
    )
    groups = (
        repartition_by_key(buckets.join(histograms, list(keys)), *keys, "band")
        .withColumn("totals", totals)
        .groupBy(*keys)
        .agg(
            F.sum("size").alias("size"),
            (F.sum("total").cast("double") / F.sum("size")).alias("mean"),
            F.sort_array(F.collect_list(F.struct("band", "totals"))).alias("bands"),
        )
    )
    resampled = F.aggregate(
        "bands.totals",
        F.array_repeat(F.lit(0.0), resamples),
        lambda acc, bucket_totals: F.zip_with(
            acc, bucket_totals, lambda a, b: a + b / F.col("size")
        ),
    )
    return groups.select(*keys, "size", "mean", resampled.alias("resampled"))


def wage_change_standard_errors(
    reports: DataFrame, resamples: int, seed: int = 0, min_reports: int = 5
) -> DataFrame:
    """Compute each industry's year-over-year mean wage ratio and its bootstrap standard error."""
    annual_means = bootstrap_means(
        filter_positive(reports), [INDUSTRY, "year"], resamples, seed
    )
    annual_means = annual_means.where(F.col("size") >= min_reports)
    growth_factors = F.zip_with(
        "resampled", "prev_resampled", lambda current, previous: current / previous
    )
    return (
        consecutive_years(annual_means, [INDUSTRY], "mean", "resampled")
        .withColumn("wage_factor", F.col("mean") / F.col("prev_mean"))
        .withColumn("factor", F.explode(growth_factors))
        .groupBy(INDUSTRY, "year", "wage_factor")
        .agg(F.stddev_samp("factor").alias("std_error"))
    )


def _resample_bucket_totals(
    resamples: int,
    seed: int,
    bucket_sizes: np.ndarray,
    bucket_index: int,
    amounts: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Return one bucket's contribution to its group's total in each resample."""
    group_size = bucket_sizes.sum()
    draws = np.random.default_rng(seed).multinomial(
        group_size, bucket_sizes / group_size, resamples
    )[:, bucket_index]
    rng = np.random.default_rng([seed, bucket_index + 1])
    probabilities = counts / counts.sum()
    chunks = np.array_split(draws, 1 + resamples * len(amounts) // _COUNTS_PER_CHUNK)
    return np.concatenate(
        [rng.multinomial(chunk, probabilities) @ amounts for chunk in chunks]
    )
