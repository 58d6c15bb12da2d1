"""Range bucketing by id, so that a batch touches few storage partitions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INITIAL_RANGE_WIDTH = 1_000_000
_RANGE_BITS = 11


def id_range(id_column: str, width: int | None = None) -> Column:
    """Return the range bucket of an id, with ``width`` ids per bucket. Non-decreasing in the id.

    By default, the first 4,096 buckets on either side of zero hold a million ids each, and then
    the width doubles whenever the id does. Even sparse ids produce fewer than 150,000 buckets.
    """
    sign_mask = F.shiftright(id_column, 63)
    bucket = F.call_function(
        "div",
        sign_mask.bitwiseXOR(F.col(id_column)),
        F.lit(width or _INITIAL_RANGE_WIDTH),
    )
    if width is None:
        exponent = F.greatest(
            F.floor(F.log2(bucket)).cast("int") - _RANGE_BITS, F.lit(0)
        )
        bucket = F.shiftleft(exponent, _RANGE_BITS) + F.call_function(
            "shiftright", bucket, exponent
        )
    return sign_mask.bitwiseXOR(bucket)
