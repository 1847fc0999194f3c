"""Sums, ratios and rounding with defined results for empty input and zero denominators."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    lit,
    md5,
    nullif,
    pmod,
    try_divide,
    unhex,
    when,
)

# Money is summed and ranked as a decimal, so results don't depend on row order.
MONEY = "decimal(38,4)"


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def sum_if(condition: Column, column: str) -> Column:
    """Sum ``column`` over rows matching ``condition``, returning 0 if none match."""
    return sum_or_zero(when(condition, col(column)))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return try_divide(_to_double(numerator), _to_double(denominator))


def money_ratio(amount: Column, denominator: Column) -> Column:
    """Compute ``ratio`` in whole ten-thousandths, so that equal quotients give equal doubles."""
    return ratio(amount * 10_000, denominator * 10_000)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning 0 if the denominator is 0 or either operand is null."""
    return coalesce(ratio(numerator, denominator), lit(0.0))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return ratio(_to_double(part) * 100, total)


def round_half_even(value: Column, scale: int) -> Column:
    """Round half to even for reporting, ignoring floating-point noise past nine decimal places."""
    return bround(value.cast("decimal(38,9)"), scale).cast("double")


def rounded_quotient(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the exact quotient rounded half to even, or null if ``denominator`` is 0.

    Rounding based on the remainder avoids the double rounding that decimal division would cause.
    """
    denominator = nullif(denominator, lit(0))
    scaled = numerator.cast(MONEY) * 10**scale
    remainder = pmod(scaled, denominator)
    floor = (scaled - remainder) / denominator
    excess = remainder * 2 - denominator
    should_round_up = (excess > 0) | ((excess == 0) & (pmod(floor, lit(2)) == 1))
    return (floor + should_round_up.cast("int")).cast("double") / 10**scale


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", numerator, lit(denominator))


def shuffle_key(identifier: Column, seed: int) -> Column:
    """Return a deterministic pseudo-random sort key derived from the identifier and seed."""
    return unhex(md5(concat(lit(f"{seed}:"), identifier.cast("string"))))


def explode_literals(values: Iterable) -> Column:
    """Explode a small collection of literals into one row per value."""
    return explode(array(*map(lit, values)))


def _to_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")
