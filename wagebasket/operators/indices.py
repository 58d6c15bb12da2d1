"""Price growth measures that are robust to foods entering and leaving the dataset."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.columns import CATEGORY
from wagebasket.functions import exact
from wagebasket.operators.joins import broadcast_join_by_period
from wagebasket.operators.medians import huber_means
from wagebasket.operators.series import consecutive_years, history_window, with_lag
from wagebasket.sources.workspace import checkpoint


def consecutive_positive_prices(prices: DataFrame) -> DataFrame:
    """Return positive annual prices with a positive ``prev_avg_price`` one calendar year before."""
    positive = prices.filter(F.col("avg_price") > 0).select(
        "year", CATEGORY, "avg_price"
    )
    return consecutive_years(positive, [CATEGORY], "avg_price")


def compound_growth(prices: DataFrame) -> DataFrame:
    """Compute each food's compound annual growth factor from its first to last positive price."""
    endpoints = (
        prices.filter(F.col("avg_price") > 0)
        .groupBy(CATEGORY)
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.min_by("avg_price", "year").alias("first_price"),
            F.max_by("avg_price", "year").alias("last_price"),
        )
    )
    n_years = F.col("last_year") - F.col("first_year")
    growth = exact.unrounded_ratio("last_price", "first_price")
    return endpoints.filter(n_years > 0).withColumn(
        "annual_factor", F.pow(growth, 1 / n_years)
    )


def chained_index(prices: DataFrame) -> DataFrame:
    """Build a chained Jevons index from the geometric mean change of foods priced in both years."""
    log_change = F.log(exact.unrounded_ratio("avg_price", "prev_avg_price"))
    cohorts = _aggregate_cohorts(
        prices.filter(F.col("avg_price") > 0), F.avg(log_change).alias("log_link")
    )
    annual_links = cohorts.groupBy("year").agg(
        F.zeroifnull(_matched_cohort_value("foods")).alias("matched_count"),
        _matched_cohort_value("log_link").alias("log_link"),
    )
    return annual_links.select(
        "year",
        "matched_count",
        F.exp("log_link").alias("link_factor"),
        (100 * F.exp(F.sum(F.zeroifnull("log_link")).over(history_window()))).alias(
            "price_index"
        ),
    )


def composition_effect(prices: DataFrame) -> DataFrame:
    """Compare mean price growth across all foods with that of foods priced in both years."""
    is_paired = F.col("avg_price").isNotNull() & F.col("prev_avg_price").isNotNull()
    cohorts = _aggregate_cohorts(
        prices,
        F.sum("avg_price").alias("total"),
        F.count_if(is_paired).alias("pairs"),
        exact.mean(F.when(is_paired, F.col("avg_price"))).alias("paired_now"),
        exact.mean(F.when(is_paired, F.col("prev_avg_price"))).alias("paired_before"),
    )
    annual_stats = cohorts.groupBy("year").agg(
        F.sum("foods").alias("foods"),
        exact.mean_from_total(F.sum("total"), F.sum("foods")).alias("level"),
        F.zeroifnull(_matched_cohort_value("pairs")).alias("matched_count"),
        _matched_cohort_value("paired_now").alias("paired_now"),
        _matched_cohort_value("paired_before").alias("paired_before"),
    )
    return (
        with_lag(annual_stats, [], "foods", "level")
        .dropna(subset=["prev_foods"])
        .select(
            "year",
            "matched_count",
            (F.col("foods") - F.col("matched_count")).alias("entered_count"),
            (F.col("prev_foods") - F.col("matched_count")).alias("left_count"),
            exact.percent_change("level", "prev_level").alias("price_growth_pct"),
            exact.percent_change("paired_now", "paired_before").alias(
                "matched_growth_pct"
            ),
        )
    )


def core_inflation(prices: DataFrame) -> DataFrame:
    """Compute the median and Huber mean of year-over-year price changes across foods."""
    change = exact.percent_change("avg_price", "prev_avg_price").alias("value")
    changes = checkpoint(consecutive_positive_prices(prices).select("year", change))
    return huber_means(changes, ["year"]).toDF(
        "year", "category_count", "median_change_pct", "robust_change_pct"
    )


def largest_contributions(prices: DataFrame, top_n: int) -> DataFrame:
    """Return each year's top foods by absolute percentage-point impact on mean price growth."""
    price_pairs = checkpoint(consecutive_positive_prices(prices))
    base_totals = price_pairs.groupBy("year").agg(F.sum("prev_avg_price").alias("base"))
    price_change = F.col("avg_price") - F.col("prev_avg_price")
    rank_window = Window.partitionBy("year").orderBy(
        F.abs(price_change).desc(), CATEGORY
    )
    top_foods = price_pairs.withColumn(
        "contribution_rank", F.row_number().over(rank_window)
    ).filter(F.col("contribution_rank") <= top_n)
    return broadcast_join_by_period(top_foods, base_totals).select(
        "year",
        "contribution_rank",
        CATEGORY,
        exact.percent_change("avg_price", "prev_avg_price").alias("yoy_change_pct"),
        exact.ratio(100 * price_change, "base", places=4).alias("contribution_points"),
    )


def _aggregate_cohorts(prices: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate each year's foods into cohorts by the year in which they last appeared.

    ``is_matched`` flags the cohort last seen in the preceding year of the overall series. Deriving
    that year from the small set of cohorts avoids a second scan of the prices.
    """
    cohorts = (
        with_lag(prices, [CATEGORY], "year", "avg_price")
        .groupBy("year", "prev_year")
        .agg(F.count("avg_price").alias("foods"), *aggregates)
    )
    prior_year = F.max("year").over(
        history_window().rangeBetween(Window.unboundedPreceding, -1)
    )
    return cohorts.withColumn("is_matched", F.col("prev_year") == prior_year)


def _matched_cohort_value(column: str) -> Column:
    return F.max(F.when(F.col("is_matched"), F.col(column)))
