"""Data quality checks for source issues that would silently change the study's results."""

from collections.abc import Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.columns import CATEGORY, REGION
from wagebasket.functions import exact
from wagebasket.functions.text import is_empty_or_padded
from wagebasket.operators.joins import size_aware_join
from wagebasket.operators.medians import histogram, with_median
from wagebasket.operators.observations import (
    dated_quotes,
    filter_listed_foods,
    filter_national,
    filter_non_null,
)
from wagebasket.operators.series import with_lag
from wagebasket.operators.versions import latest_versions


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column with counts of rows, nulls, distinct values and empty or padded strings.

    Each column is scanned and aggregated separately. This costs no extra I/O with Parquet and is
    three times as fast as one multi-distinct aggregation, which replicates every row per column.
    """

    def count_values(name: str, dtype: str) -> DataFrame:
        is_padded = (
            is_empty_or_padded(F.col(name)) if dtype == "string" else F.lit(False)
        )
        return (
            df.groupBy(name)
            .count()
            .select(F.lit(name), F.isnull(name), is_padded, "count")
        )

    # Zero-count placeholder rows keep every column in the result when the input is empty.
    column_names = df.sparkSession.tvf.explode(F.lit(df.columns))
    placeholders = column_names.select("*", F.lit(True), F.lit(False), F.lit(0))
    counts = reduce(DataFrame.union, starmap(count_values, df.dtypes), placeholders)
    return (
        counts.toDF("column_name", "is_null", "is_padded", "rows")
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(F.col("is_null"), F.col("rows")).otherwise(0)).alias(
                "null_count"
            ),
            F.count_if(~F.col("is_null")).alias("distinct_count"),
            F.sum(F.when(F.col("is_padded"), F.col("rows")).otherwise(0)).alias(
                "padded_count"
            ),
        )
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their total and distinct row counts.

    The first aggregation groups exact duplicates and the second groups versions of a key. Both
    aggregate map-side before the shuffle, so no task receives all rows of a key.
    """
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*keys)
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("version_count"))
        .filter(F.col("row_count") > 1)
        .select(F.concat_ws("|", *keys).alias("key_text"), "row_count", "version_count")
    )


def find_year_gaps(series: DataFrame, key: str, value_col: str) -> DataFrame:
    """Find ranges of missing years between non-null values in each series."""
    observed_years = series.dropna(subset=[value_col]).select(key, "year")
    year = F.col("year")
    prev_year = F.col("prev_year")
    return (
        with_lag(observed_years, [key], "year")
        .filter(year - prev_year > 1)
        .select(
            F.col(key).alias("series_key"),
            (prev_year + 1).alias("from_year"),
            (year - 1).alias("to_year"),
            (year - prev_year - 1).alias("missing_years"),
        )
    )


def compare_national_to_regional(quotes: DataFrame, categories: DataFrame) -> DataFrame:
    """Count dates per food and year where the national price is outside the regional range."""
    national = F.when(F.col(REGION).isNull(), F.col("value"))
    regional = F.when(F.col(REGION).isNotNull(), F.col("value"))
    # Compare the sum with bound * count to avoid rounding the national mean.
    daily_checks = (
        filter_non_null(quotes)
        .groupBy(CATEGORY, "date_from")
        .agg(
            (F.sum(national) < F.min(regional) * F.count(national)).alias("is_below"),
            (F.sum(national) > F.max(regional) * F.count(national)).alias("is_above"),
        )
        .dropna(subset=["is_below"])
    )
    annual_counts = daily_checks.groupBy(
        CATEGORY, F.year("date_from").alias("year")
    ).agg(
        F.count("*").alias("dates_compared"),
        F.count_if("is_below").alias("dates_below"),
        F.count_if("is_above").alias("dates_above"),
    )
    return filter_listed_foods(annual_counts, categories)


def find_outlier_quotes(
    quotes: DataFrame, categories: DataFrame, factor: float
) -> DataFrame:
    """Find quotes that are non-positive or not within ``factor`` times their food's annual median.

    The first scan builds a histogram to identify outlier values; the second retrieves their rows.
    """
    candidates = filter_non_null(quotes).dropna(subset=[CATEGORY])
    keys = [CATEGORY, "year"]
    value_counts = histogram(candidates, keys)
    cents = F.col("cents")
    median = F.col("median_cents")
    reason = (
        F.when(cents <= 0, "not_positive")
        .when(cents > factor * median, "high")
        .when(factor * cents < median, "low")
    )
    outliers = (
        with_median(value_counts, keys)
        .withColumn("reason", reason)
        .dropna(subset=["reason"])
    )
    lookup = filter_listed_foods(outliers, categories).drop("count", "cents")
    return size_aware_join(
        candidates, lookup, [*keys, "value"], counts=value_counts
    ).select(
        "price_id",
        "date_from",
        F.col(CATEGORY).alias("category_code"),
        REGION,
        "value",
        (median / 100).alias("median_value"),
        "reason",
    )


def late_row_impact(national_quotes: DataFrame, categories: DataFrame) -> DataFrame:
    """Compare annual prices with and without late rows, loaded after January of the next year."""
    is_late = F.to_date("loaded_at") >= F.add_months(F.trunc("date_from", "year"), 13)
    prices = (
        national_quotes.withColumn("is_late", is_late)
        .groupBy("year", CATEGORY)
        .agg(
            F.count_if("is_late").alias("late_rows"),
            exact.mean(F.when(~F.col("is_late"), F.col("value"))).alias("early_price"),
            exact.mean("value").alias("final_price"),
        )
        .filter(F.col("late_rows") > 0)
    )
    revision = exact.percent_change("final_price", "early_price").alias("revision_pct")
    return filter_listed_foods(prices, categories).select(*prices.columns, revision)


def correction_impact(prices: DataFrame, categories: DataFrame) -> DataFrame:
    """Return annual prices that change when quotes are deduplicated to their latest version."""
    combined = prices.withColumn("is_current", F.lit(False)).union(
        latest_versions(prices).withColumn("is_current", F.lit(True))
    )
    is_current = F.col("is_current")
    value = F.col("value")
    revised_prices = (
        filter_national(dated_quotes(combined))
        .groupBy("year", CATEGORY)
        .agg(
            exact.mean(F.when(~is_current, value)).alias("study_price"),
            exact.mean(F.when(is_current, value)).alias("corrected_price"),
        )
        .filter(~F.col("study_price").eqNullSafe(F.col("corrected_price")))
    )
    revision = exact.percent_change("corrected_price", "study_price").alias(
        "revision_pct"
    )
    return filter_listed_foods(revised_prices, categories).select(
        *revised_prices.columns, revision
    )
