"""Change-point detection that segments each food's prices into episodes of stable inflation.

Year-over-year changes remove seasonality, and the median is robust to one-off spikes. The optimal
segmentation therefore minimises the absolute deviations of log changes from their episode's median,
plus a penalty per episode. It is solved exactly by dynamic programming over one array per food.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.columns import CATEGORY
from wagebasket.functions.periods import month_number
from wagebasket.operators.joins import repartition_by_key
from wagebasket.operators.series import history_window, lag_by_periods


def inflation_episodes(
    monthly: DataFrame, min_months: int, penalty: float
) -> DataFrame:
    """Return each month's ``yoy_factor`` with its episode's number and median factor."""

    @F.arrow_udf("array<int>")
    def assign_episodes(changes: pa.Array) -> pa.Array:
        labels = [
            optimal_segmentation(np.log(series.values.to_numpy()), min_months, penalty)
            for series in changes
        ]
        return pa.array(labels, pa.list_(pa.int32()))

    prev_price = lag_by_periods(
        "price", history_window([CATEGORY], month_number("month_start")), 12
    )
    factors = (
        repartition_by_key(monthly, CATEGORY)
        .withColumn("yoy_factor", F.col("price") / prev_price)
        .dropna()
    )
    months = F.array_sort(F.collect_list(F.struct("month_start", "yoy_factor")))
    food_series = factors.groupBy(CATEGORY).agg(months.alias("month"))
    segmented = food_series.withColumn(
        "episode_number", assign_episodes("month.yoy_factor")
    )
    exploded = segmented.select(
        CATEGORY, F.inline(F.arrays_zip("month", "episode_number"))
    )
    median_log = F.median(F.log("yoy_factor")).over(
        Window.partitionBy(CATEGORY, "episode_number")
    )
    return exploded.select(CATEGORY, "month.*", "episode_number").withColumn(
        "episode_factor", F.exp(median_log)
    )


def optimal_segmentation(
    values: np.ndarray, min_length: int, penalty: float
) -> np.ndarray:
    """Return each value's 1-based episode number. A series too short to split is one episode.

    An episode's optimal level is always one of the input values, so it is enough to track the
    lowest-cost start index for each candidate level. This takes quadratic time and linear memory.
    """
    cost = np.append(0, np.full(len(values), np.inf))
    backpointers = np.zeros(len(values) + 1, int)
    start_cost = np.full(len(values), np.inf)
    best_start = np.zeros(len(values), int)
    # Prefix sums of absolute deviations from each level, up to the end and the latest valid start.
    end_dev = np.abs(values[: min_length - 1, None] - values).sum(axis=0)
    start_dev = np.zeros(len(values))
    for start, end in enumerate(range(min_length, len(values) + 1)):
        end_dev += np.abs(values[end - 1] - values)
        best_start[cost[start] - start_dev < start_cost] = start
        start_cost = np.minimum(start_cost, cost[start] - start_dev)
        best = (start_cost + end_dev).argmin()
        cost[end], backpointers[end] = (
            start_cost[best] + end_dev[best] + penalty,
            best_start[best],
        )
        start_dev += np.abs(values[start] - values)

    is_episode_start = np.zeros(len(values), bool)
    end = len(values)
    while end:
        end = backpointers[end]
        is_episode_start[end] = True
    return is_episode_start.cumsum(dtype=np.int32)
