"""Filters and lookups that select payroll reports and price quotes for analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagebasket.columns import CATEGORY, INDUSTRY, INDUSTRY_NAME, REGION
from wagebasket.operators.joins import size_aware_join


def is_measure(value_type_code: int, calculation_code: int) -> Column:
    """Return a predicate matching one payroll measure; several share the ``value`` column."""
    return (F.col("value_type_code") == value_type_code) & (
        F.col("calculation_code") == calculation_code
    )


def dated_reports(payroll: DataFrame) -> DataFrame:
    """Drop payroll rows with a null year and rename the period to ``year`` and ``quarter``."""
    dated = payroll.filter(F.col("payroll_year").isNotNull())
    return dated.withColumnsRenamed(
        {"payroll_year": "year", "payroll_quarter": "quarter"}
    )


def filter_measure(
    payroll: DataFrame, value_type_code: int, calculation_code: int
) -> DataFrame:
    """Return the dated reports for the given measure."""
    return dated_reports(payroll).filter(is_measure(value_type_code, calculation_code))


def dated_quotes(prices: DataFrame) -> DataFrame:
    """Drop undated price rows, add ``year`` and rename the food key to ``food_category_code``."""
    dated = prices.filter(F.col("date_from").isNotNull())
    return dated.withColumnRenamed("category_code", CATEGORY).withColumn(
        "year", F.year("date_from")
    )


def filter_years(quotes: DataFrame, years: Sequence[int]) -> DataFrame:
    """Keep quotes from the given years. The date range enables Parquet predicate pushdown."""
    start = F.make_date(F.lit(min(years)), F.lit(1), F.lit(1))
    end = F.make_date(F.lit(max(years)), F.lit(12), F.lit(31))
    return quotes.filter(
        F.col("date_from").between(start, end) & F.year("date_from").isin(*years)
    )


def filter_national(quotes: DataFrame) -> DataFrame:
    """Keep national quotes, identified by a null region."""
    return quotes.filter(F.col(REGION).isNull())


def filter_regional(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a non-null region. An empty string counts as a region."""
    return quotes.filter(F.col(REGION).isNotNull())


def filter_economy_wide(reports: DataFrame) -> DataFrame:
    """Keep economy-wide reports, identified by a null industry."""
    return reports.filter(F.col(INDUSTRY).isNull())


def filter_quarterly(reports: DataFrame) -> DataFrame:
    """Keep reports with a valid quarter (1 to 4)."""
    return reports.filter(F.col("quarter").between(1, 4))


def filter_non_null(observations: DataFrame) -> DataFrame:
    """Keep observations with a non-null value, including zero and negative values."""
    return observations.filter(F.col("value").isNotNull())


def filter_positive(observations: DataFrame) -> DataFrame:
    """Keep observations with a value greater than zero."""
    return observations.filter(F.col("value") > 0)


def filter_listed_industries(df: DataFrame, industries: DataFrame) -> DataFrame:
    """Keep aggregated rows whose industry code has an exact match in the lookup table."""
    return df.join(
        industries.select(F.col("code").alias(INDUSTRY)), INDUSTRY, "left_semi"
    )


def with_industry(
    reports: DataFrame, industries: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the industry name and an ``is_listed`` flag onto unaggregated reports.

    Avoids shuffling by industry, a skewed key: one industry may account for a third of the reports.
    """
    lookup = industries.select(
        F.col("code").alias(INDUSTRY),
        F.col("name").alias(INDUSTRY_NAME),
        F.lit(True).alias("is_listed"),
    )
    return size_aware_join(reports, lookup, [INDUSTRY], how)


def filter_listed_foods(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Keep rows whose food code has an exact match in the lookup table.

    Apply this after aggregation: the lookup table grows with the quotes, and the join key is skewed
    (one food may account for a third of them). Spark pushes the semi join down to the scan when the
    table is small enough to broadcast.
    """
    return df.join(
        categories.select(F.col("code").alias(CATEGORY)), CATEGORY, "left_semi"
    )
