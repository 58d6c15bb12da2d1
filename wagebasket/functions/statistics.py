"""Statistical aggregates that return null instead of an error or NaN on degenerate input."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_multiple_values(column: str) -> Column:
    """Aggregate: whether the group has at least two distinct non-null values."""
    return F.min(column) < F.max(column)


def correlation(x: str, y: str, places: int = 4) -> Column:
    """Aggregate: Pearson correlation of two non-null columns; null if either is constant.

    ``F.corr`` raises on a constant column under ANSI mode.
    """
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        has_multiple_values(x) & has_multiple_values(y), F.round(coefficient, places)
    )
