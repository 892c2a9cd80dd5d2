"""Exact sums and ratios of volumes and monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count,
    expr,
    lit,
    nullifzero,
    rint,
    try_divide,
    when,
)

from tankbook.schemas import TOTAL

# Volumes and monetary amounts have 6 decimal places.
MILLIONTHS = 1_000_000


def cast_to_total_type(amount: Column) -> Column:
    return amount.cast(TOTAL.simpleString())


def coalesce_zero(amount: Column | str) -> Column:
    return coalesce(amount, lit(0))


def total(amount: Column | str) -> Column:
    """Sum ``amount`` over a group, returning 0 if there are no non-null values."""
    return cast_to_total_type(coalesce_zero(F.sum(amount)))


def fact_total(amount: str, where: str = "true") -> Column:
    """Compute ``total`` for a fact table column over the rows that match a SQL predicate.

    Spark stores a high-precision decimal sum as bytes, decoding and encoding it for every row.
    Summing whole units and millionths as two integers is also exact, is nearly twice as fast, and
    supports nine trillion rows per group without overflow.
    """
    scaled = f"CAST({amount} * {MILLIONTHS} AS BIGINT)"
    units_sum = f"sum({scaled} div {MILLIONTHS}) FILTER (WHERE {where})"
    millionths_sum = f"sum({scaled} % {MILLIONTHS}) FILTER (WHERE {where})"
    return cast_to_total_type(
        expr(f"coalesce({units_sum} + {millionths_sum} * 0.000001, 0)")
    )


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide and round once to ``scale`` decimal places, half away from zero.

    Decimal division already rounds to its own scale, so double rounding would turn 0.12499999 into
    0.13. Floating point is used when the quotient is not close to a tie. The few remaining cases
    fall back to slower integer division, which truncates at one extra decimal place.
    """
    unit = Decimal(10) ** -scale
    estimate = ratio(numerator, denominator) * 10**scale
    rounded = rint(estimate)
    is_float_safe = (F.abs(estimate - rounded) < 0.499) & (F.abs(estimate) < 1e11)
    truncated = call_function("div", numerator * 10 ** (scale + 1), denominator)
    quotient = when(is_float_safe, rounded.cast("bigint") * unit).otherwise(
        truncated * (unit / 10)
    )
    return quotient.cast(f"decimal(18,{scale})")


def mean_price(price_col: str) -> Column:
    """Return a group's mean price, not weighted by volume, to 4 decimal places."""
    return rounded_ratio(fact_total(price_col), nullifzero(count(price_col)), 4)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(part: Column, whole: Column) -> Column:
    return ratio(part, whole) * 100
