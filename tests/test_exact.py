"""Test exact decimal arithmetic against Python's fractions."""

import math
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wagebasket.functions import exact
from wagebasket.session import session_options

MAX_CENTS = 10**18 - 1


def divide_half_up(
    numerator: int, denominator: int, places: int = 2
) -> Fraction | None:
    if denominator == 0:
        return None
    scaled = Fraction(numerator, denominator) * 10**places
    rounded = math.floor(abs(scaled) + Fraction(1, 2))
    return Fraction(rounded if scaled > 0 else -rounded, 10**places)


def make_amounts_df(spark, cents: list[tuple], *column_names: str):
    columns = {
        name: pa.array(
            [Decimal(value).scaleb(-2) for value in values], pa.decimal128(18, 2)
        )
        for name, values in zip(column_names, zip(*cents, strict=True), strict=True)
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(1)


def cents_up_to(max_cents: int):
    return st.integers(-400, 400) | st.integers(-max_cents, max_cents)


@st.composite
def next_to_a_half(draw) -> tuple[int, int]:
    """Generate cent pairs whose ratio is a rounding tie at two decimals, or one cent off a tie."""
    multiplier = draw(st.integers(1, 10**14))
    return (
        multiplier * (2 * draw(st.integers(-999, 999)) + 1) + draw(st.integers(-1, 1)),
        200 * multiplier,
    )


any_cents = cents_up_to(MAX_CENTS)


@settings(max_examples=12, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(any_cents, any_cents) | next_to_a_half(), min_size=40, max_size=80
    )
)
@example([(1005, 1000), (-1005, 1000), (5, 0), (0, 0), (MAX_CENTS, 1), (1, -MAX_CENTS)])
def test_ratio_rounding_matches_fractions(spark, pairs):
    result = make_amounts_df(spark, pairs, "a", "b").select(
        exact.ratio("a", "b"),
        exact.ratio("a", "b", places=4),
        exact.affordable_quantity("a", "b"),
        exact.percent_change("a", "b"),
    )
    assert [tuple(row) for row in result.collect()] == [
        (
            divide_half_up(a, b),
            divide_half_up(a, b, 4),
            divide_half_up(a, b, 0),
            divide_half_up(100 * (a - b), b),
        )
        for a, b in pairs
    ]


@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(st.tuples(*[cents_up_to(10**15)] * 4), min_size=30, max_size=60))
@example([(80003, 60000, 4, 3), (4, 3, 80003, 60000)])
def test_growth_gap_rounding_matches_fractions(spark, amounts):
    result = make_amounts_df(spark, amounts, *"abcd").select(exact.growth_gap(*"abcd"))
    expected = [divide_half_up(100 * (a * d - c * b), b * d) for a, b, c, d in amounts]
    assert [row[0] for row in result.collect()] == expected


@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(any_cents, min_size=1))
@example([MAX_CENTS] * 50)
@example([1] * 10_000 + [0] * 10_001)
@example([-1, -2])
def test_mean_is_rounded_only_once(spark, values):
    result = make_amounts_df(spark, [(value,) for value in values], "a").agg(
        exact.mean("a")
    )
    assert result.first()[0] == divide_half_up(sum(values), 100 * len(values))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_null_inputs_and_zero_divisors_return_null(spark, ansi):
    with session_options(spark, {"spark.sql.ansi.enabled": ansi}):
        df = make_amounts_df(spark, [(100, 0)], "one", "zero")
        df = df.withColumn("unknown", F.when(F.col("one") < 0, F.col("one")))
        ratios = df.select(
            exact.ratio("one", "zero"), exact.percent_change("unknown", "one")
        )
        assert ratios.first() == (None, None)
        means = df.agg(exact.mean("unknown"), exact.unrounded_mean("unknown"))
        assert means.first() == (None, None)
