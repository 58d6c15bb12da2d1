"""Approximate quantiles and distinct counts using fixed-size, mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.columns import CATEGORY, REGION
from wagebasket.operators.observations import filter_listed_foods, filter_positive
from wagebasket.operators.series import history_window

PRICE_QUANTILES = {"p10_price": 0.1, "p50_price": 0.5, "p90_price": 0.9}


def price_quantiles(
    quotes: DataFrame, categories: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate p10, p50 and p90 of positive quotes per food and year (rank error <= 1/accuracy)."""
    estimates = F.percentile_approx(
        F.col("value").cast("double"), list(PRICE_QUANTILES.values()), accuracy
    )
    quantiles = (
        filter_positive(quotes)
        .groupBy("year", CATEGORY)
        .agg(F.count("*").alias("quote_count"), estimates.alias("estimates"))
    )
    return filter_listed_foods(quantiles, categories).select(
        "year",
        CATEGORY,
        "quote_count",
        *(
            F.col("estimates")[index].alias(name)
            for index, name in enumerate(PRICE_QUANTILES)
        ),
    )


def wage_deciles(reports: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the nine deciles of positive wages per year (rank error <= 1/accuracy)."""
    estimates = F.percentile_approx(
        F.col("value").cast("double"),
        [decile / 10 for decile in range(1, 10)],
        accuracy,
    )
    return (
        filter_positive(reports)
        .groupBy("year")
        .agg(F.count("*").alias("report_count"), estimates.alias("estimates"))
        .select(
            "year", "report_count", F.posexplode("estimates").alias("place", "wage")
        )
        .select("year", (F.col("place") + 1).alias("decile"), "report_count", "wage")
    )


def approx_coverage(quotes: DataFrame) -> DataFrame:
    """Estimate distinct foods, quotes and cumulative foods per region and year (1.6% error).

    The cumulative count unions the yearly HyperLogLog sketches, which avoids rescanning the input.
    """
    # Hash the codes because the sketch ignores empty strings.
    category_hash = F.when(F.col(CATEGORY).isNotNull(), F.xxhash64(CATEGORY))
    yearly = quotes.groupBy("year", REGION).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(category_hash).alias("foods"),
        F.hll_sketch_estimate(F.hll_sketch_agg("price_id")).alias("quote_estimate"),
    )
    cumulative_sketch = F.hll_union_agg("foods").over(history_window([REGION]))
    return yearly.select(
        "year",
        REGION,
        "row_count",
        F.hll_sketch_estimate("foods").alias("category_estimate"),
        "quote_estimate",
        F.hll_sketch_estimate(cumulative_sketch).alias("categories_to_date"),
    )
