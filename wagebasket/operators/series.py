"""Transformations on aggregated time series with one row per key and period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wagebasket.functions import exact


def yearly_mean(observations: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Average ``value`` by year and key. Each task shuffles only one sum and count per group."""
    return observations.groupBy("year", *keys).agg(exact.mean("value").alias(name))


def history_window(
    keys: Sequence[str] = (), period: Column | str = "year"
) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``period``.

    Each key has at most one row per period, so even an unpartitioned series fits in one task.
    """
    return Window.partitionBy(*keys).orderBy(period)


def with_lag(series: DataFrame, keys: Sequence[str], *columns: str) -> DataFrame:
    """Add ``prev_<column>`` from each key's previous row, regardless of gaps between years."""
    return series.withColumns(
        {f"prev_{name}": F.lag(name).over(history_window(keys)) for name in columns}
    )


def with_change(
    series: DataFrame, keys: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add ``prev_<column>`` and the percent change from that value."""
    change = exact.percent_change(column, f"prev_{column}")
    return with_lag(series, keys, column).withColumn(name, change)


def consecutive_years(
    series: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Add ``prev_<column>`` and keep rows whose key also appears in the previous calendar year."""
    lagged = with_lag(series, keys, "year", *columns)
    return lagged.filter(F.col("year") - 1 == F.col("prev_year")).drop("prev_year")


def lag_by_periods(column: str, window: WindowSpec, periods: int) -> Column:
    """Return the value exactly ``periods`` periods earlier, or null if that period is missing."""
    return F.max(column).over(window.rangeBetween(-periods, -periods))


def year_span(series: DataFrame) -> DataFrame:
    """Return one row with ``first_year`` and ``last_year``, both null for an empty series."""
    return series.agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )


def filter_to_span(series: DataFrame, span: DataFrame) -> DataFrame:
    """Filter rows to the inclusive year range returned by :func:`year_span`."""
    bounds = span.select(F.struct("first_year", "last_year")).scalar()
    return series.filter(
        F.col("year").between(bounds["first_year"], bounds["last_year"])
    )


def first_and_last_years(yearly: DataFrame) -> DataFrame:
    """Return the first and last rows of a series with one row per year, without duplicates."""
    is_boundary = (
        F.lag("year").over(history_window()).isNull()
        | F.lead("year").over(history_window()).isNull()
    )
    return yearly.withColumn("is_end", is_boundary).filter("is_end").drop("is_end")
