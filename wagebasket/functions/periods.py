"""Calendar periods as sequential indices, so intervals can be computed by subtraction."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year range supported by Spark's date type.
FIRST_YEAR = 1
LAST_YEAR = 9999


def month_number(date: Column | str) -> Column:
    """Return the number of months since January of year zero."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month with the given :func:`month_number`."""
    return F.make_date(
        F.floor(month_index / 12).cast("int"), F.pmod(month_index, 12) + 1, F.lit(1)
    )


def quarter_number(year: Column, quarter: Column) -> Column:
    """Return the number of quarters since the first quarter of year zero."""
    return year.cast("long") * 4 + quarter - 1


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, matching the type of ``loaded_at``."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")
