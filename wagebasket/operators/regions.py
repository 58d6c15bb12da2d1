"""Regional price comparisons, based on the positive regional quotes of listed foods."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.columns import CATEGORY, REGION
from wagebasket.functions import exact
from wagebasket.operators.observations import (
    filter_listed_foods,
    filter_positive,
    filter_regional,
)
from wagebasket.operators.series import yearly_mean


def price_spread(quotes: DataFrame, categories: DataFrame) -> DataFrame:
    """Find the cheapest and most expensive region per food and year; ties go to the lowest code."""
    prices = yearly_mean(
        filter_positive(filter_regional(quotes)), [CATEGORY, REGION], "price"
    )
    price = F.col("price")
    # Partitioning by food alone lets the lookup join and the aggregation share one shuffle.
    return (
        filter_listed_foods(prices.repartition(CATEGORY), categories)
        .groupBy("year", CATEGORY)
        .agg(
            F.count("*").alias("region_count"),
            F.min(F.struct(price, REGION))[REGION].alias("cheapest_region"),
            F.min(price).alias("min_price"),
            F.min(F.struct(-price, REGION))[REGION].alias("dearest_region"),
            F.max(price).alias("max_price"),
        )
        .where(F.col("region_count") > 1)
        .withColumn("spread_pct", exact.percent_change("max_price", "min_price"))
    )


def price_parities(quotes: DataFrame, categories: DataFrame) -> DataFrame:
    """Estimate each region's annual price level with the country-product-dummy (CPD) method.

    Log prices are modelled as a food fixed effect plus a regional parity. Eliminating the food
    effects leaves one normal equation per region, regardless of the number of foods. Tasks compute
    partial sums of the equation terms, and each year's small system is solved exactly.
    """
    regional_prices = (
        filter_positive(filter_regional(quotes))
        .groupBy("year", CATEGORY, REGION)
        .agg(F.log(exact.unrounded_mean("value")).alias("log_price"))
    )
    prices_by_food = (
        filter_listed_foods(regional_prices.repartition(CATEGORY), categories)
        .groupBy("year", CATEGORY)
        .agg(F.collect_list(F.struct(REGION, "log_price")).alias("cells"))
        .drop(CATEGORY)
    )
    terms_schema = "year int, region string, other string, weight double, excess double, foods long"
    return (
        prices_by_food.mapInArrow(_normal_equation_terms, terms_schema)
        .groupBy("year", "region", "other")
        .agg(*(F.sum(name).alias(name) for name in ("weight", "excess", "foods")))
        .groupBy("year")
        .applyInPandas(
            _solve_year,
            f"year int, {REGION} string, category_count long, price_parity double",
        )
    )


def _normal_equation_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of region-pair weights and log price deviations from each food's mean."""
    for batch in batches:
        years = batch["year"].to_numpy()
        for year in np.unique(years):
            food_prices = batch["cells"].filter(years == year)
            region_codes, log_prices = food_prices.flatten().flatten()
            regions = region_codes.dictionary_encode()
            log_matrix = np.full((len(food_prices), len(regions.dictionary)), np.nan)
            log_matrix[food_prices.value_parent_indices(), regions.indices] = log_prices
            has_price = ~np.isnan(log_matrix)
            weights = has_price.T @ (has_price / has_price.sum(axis=1, keepdims=True))
            deviations = np.nansum(
                log_matrix - np.nanmean(log_matrix, axis=1, keepdims=True), axis=0
            )
            region_idx, other_idx = np.nonzero(weights)
            yield pa.record_batch(
                {
                    "year": np.full(len(region_idx), year),
                    "region": regions.dictionary.take(region_idx),
                    "other": regions.dictionary.take(other_idx),
                    "weight": weights[region_idx, other_idx],
                    "excess": deviations[region_idx] * (region_idx == other_idx),
                    "foods": has_price.sum(axis=0)[region_idx]
                    * (region_idx == other_idx),
                }
            )


def _solve_year(terms: pd.DataFrame) -> pd.DataFrame:
    region_totals = terms.groupby("region")[["excess", "foods"]].sum()
    weights = (
        terms.pivot(index="region", columns="other", values="weight")
        .fillna(0)
        .to_numpy()
    )
    connected = weights > 0
    for _ in range(len(region_totals).bit_length()):
        connected = connected.astype(float) @ connected > 0
    # Log parities are identified only up to a constant per connected component of regions. Adding
    # the component's sum to each of its equations selects the zero-mean solution.
    food_counts = region_totals["foods"].to_numpy()
    coefficients = (
        np.diag(food_counts)
        - weights
        + connected * (food_counts / connected.sum(axis=1))[:, None]
    )
    return pd.DataFrame(
        {
            "year": terms["year"].iloc[0],
            REGION: region_totals.index,
            "category_count": food_counts,
            "price_parity": np.exp(
                np.linalg.solve(coefficients, region_totals["excess"].to_numpy())
            ),
        }
    )
