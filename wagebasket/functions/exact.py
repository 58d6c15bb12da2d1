"""Monetary arithmetic with exact HALF_UP rounding (ties round away from zero).

Spark's decimal ``avg`` and ``/`` round to as few as six decimal places, so double rounding can
be off by a cent, and doubles cannot distinguish an exact tie from nearby values. Division by
zero returns null here, regardless of ANSI mode.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)

# Below this magnitude a floating-point quotient is within 0.0005 of the exact value, so it rounds
# the same way unless it is closer than that to a rounding tie.
_MAX_SAFE_ESTIMATE = 1e12
_SAFE_ROUNDING_DISTANCE = 0.499


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def ratio(
    numerator: Column | str, denominator: Column | str, places: int = 2
) -> Column:
    """Divide two decimal or integer columns, rounding once to at most five decimal places.

    Nearly every row takes a floating-point fast path. Only quotients that are near a rounding tie
    or too large for double precision fall back to decimal division, which is several times slower.
    """
    if not 0 <= places <= 5:
        raise ValueError(f"places must be between 0 and 5, not {places}")
    numerator = _to_column(numerator)
    denominator = _to_column(denominator)
    estimate = F.try_divide(
        numerator.cast("double") * 10**places, denominator.cast("double")
    )
    rounded = F.rint(estimate)
    is_safe = (F.abs(estimate - rounded) < _SAFE_ROUNDING_DISTANCE) & (
        F.abs(estimate) < _MAX_SAFE_ESTIMATE
    )

    # Truncate the quotient after one guard digit so that the division has no remainder.
    factor = F.lit(Decimal(10 ** (places + 1)))
    scaled = numerator * factor
    truncated = F.try_divide(
        scaled - F.try_mod(scaled, denominator), denominator * factor
    )

    quantum = F.lit(Decimal(1).scaleb(-places))
    return F.when(is_safe, rounded.cast("long") * quantum).otherwise(
        F.round(truncated, places)
    )


def mean_from_total(total: Column | str, count: Column | str) -> Column:
    """Compute the mean monetary amount from a sum and a count."""
    return ratio(total, count).cast(MONEY)


def mean(amount: Column | str) -> Column:
    """Aggregate: mean of the non-null monetary amounts, or null if there are none."""
    return mean_from_total(F.sum(amount), F.count(amount))


def integer_parts(amount: Column | str, places: int) -> tuple[Column, Column]:
    """Split an amount's unscaled value into ``billions`` and a ``remainder``.

    A decimal sum exceeds 64 bits, so Spark stores and shuffles it as a byte array. These parts are
    summed as longs instead, and hold nine billion :data:`MONEY` values of any size without overflow.
    """
    amount = _to_column(amount)
    divisor = F.lit(10 ** (9 - places))
    return F.call_function("div", amount, divisor), (
        amount % divisor * 10**places
    ).cast("long")


def from_integer_parts(
    billions: Column | str, remainder: Column | str, places: int
) -> Column:
    """Reconstruct an exact decimal total from summed :func:`integer_parts`."""
    unscaled = _to_column(billions) * F.lit(Decimal(10**9)) + _to_column(remainder)
    return (unscaled * F.lit(Decimal(1).scaleb(-places))).cast(DecimalType(38, places))


def percent_change(new: Column | str, old: Column | str) -> Column:
    """Return the percentage change from ``old`` to ``new``, rounded to two decimal places."""
    new, old = _to_column(new), _to_column(old)
    return ratio((new - old) * Decimal(100), old)


def growth_gap(
    new: Column | str,
    old: Column | str,
    other_new: Column | str,
    other_old: Column | str,
) -> Column:
    """Subtract the second growth rate from the first, in percentage points, then round."""
    new, old, other_new, other_old = map(_to_column, (new, old, other_new, other_old))
    return ratio((new * other_old - other_new * old) * 100, old * other_old)


def affordable_quantity(wage: Column | str, price: Column | str) -> Column:
    """Return the number of packs a wage buys, rounded to the nearest integer."""
    return ratio(wage, price, places=0).cast("long")


def unrounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, for use as a model input."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def unrounded_mean(amount: Column | str) -> Column:
    """Aggregate: mean as a double. The sum is exact, so row order cannot change the result."""
    return unrounded_ratio(F.sum(amount), F.count(amount))


def unrounded_change(new: Column | str, old: Column | str) -> Column:
    """Return the percentage change from ``old`` to ``new`` as a double."""
    return unrounded_ratio((_to_column(new) - _to_column(old)) * 100, old)
