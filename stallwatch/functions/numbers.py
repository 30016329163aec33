"""Sums, ratios and rounding whose results do not depend on partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, try_divide, try_mod, when

WIDE_INTEGER_TYPE = "decimal(38,0)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value` over the rows matching `where`, returning 0 if there are no non-null values."""
    value = _to_column(value)
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def safe_divide(
    numerator: Column | str, denominator: Column | str, default: float | None = None
) -> Column:
    """Divide as doubles, returning `default` if either operand is null or the denominator is 0."""
    quotient = try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )
    return quotient if default is None else coalesce(quotient, lit(float(default)))


def percent(
    part: Column | str, whole: Column | str, default: float | None = None
) -> Column:
    """Return `part` as an unrounded percentage of `whole`, or `default` if that is undefined."""
    return safe_divide(_to_column(part) * 100, whole, default)


def to_cents(amount: Column | str) -> Column:
    """Convert a decimal amount to integer cents."""
    return (_to_column(amount) * 100).cast(WIDE_INTEGER_TYPE)


def rounded_ratio(
    numerator: Column | str,
    denominator: Column | str,
    places: int,
    half_even: bool = False,
) -> Column:
    """Return the exact quotient of two integers rounded to `places` decimals, or null if the denominator is 0.

    Ties round away from zero, or to even if `half_even` is set. Both double and decimal division have limited
    precision, so dividing first would cause double rounding. The remainder determines the rounding instead.
    """
    dividend = _to_column(numerator).cast(WIDE_INTEGER_TYPE) * 10**places
    divisor = _to_column(denominator).cast(WIDE_INTEGER_TYPE)
    shifted = F.abs(dividend) * 2 + F.abs(divisor)
    step = F.abs(divisor) * 2
    remainder = try_mod(shifted, step)
    magnitude = try_divide(shifted - remainder, step)
    if half_even:
        magnitude = magnitude - when(try_mod(shifted, step * 2) == step, 1).otherwise(0)
    sign = when((dividend < 0) == (divisor < 0), 1).otherwise(-1)
    return (magnitude * sign).cast("double") / 10**places


def rounded_percent(
    part: Column | str, whole: Column | str, places: int, half_even: bool = False
) -> Column:
    """Return one integer as a percentage of another, rounded exactly to `places` decimals."""
    return rounded_ratio(
        _to_column(part).cast(WIDE_INTEGER_TYPE) * 100, whole, places, half_even
    )


def rounded_mean(total_amount: Column | str, count: Column | str) -> Column:
    """Return `total_amount` divided by `count`, rounded exactly to the nearest cent."""
    return rounded_ratio(to_cents(total_amount), _to_column(count) * 100, 2)


def trend_slope(series: Sequence[Column | str]) -> Column:
    """Return the least-squares slope per step of evenly spaced values (oldest first), or 0 for fewer than two.

    The weights are integers, so the sign of the slope is exact for decimal or integer inputs.
    """
    num_points = len(series)
    if num_points < 2:
        return lit(0.0)
    weighted_sum = sum(
        _to_column(value) * (2 * i - (num_points - 1)) for i, value in enumerate(series)
    )
    return weighted_sum.cast("double") / (num_points * (num_points**2 - 1) // 6)


def probability_bin(probability: Column | str, num_bins: int) -> Column:
    """Return the 1-based bin of a probability among `num_bins` equal-width bins on [0, 1], lower edge inclusive."""
    # Cast to decimal, since floating-point error could put a boundary value in the bin below.
    decimal_probability = _to_column(probability).cast("decimal(5,4)")
    return clip(floor(decimal_probability * num_bins) + 1, 1, num_bins).cast("int")


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to the range [`low`, `high`]."""
    return when(value < low, low).when(value > high, high).otherwise(value)
