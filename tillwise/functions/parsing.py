"""Strict parsers for exported string columns. Malformed values become null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    regexp_replace,
    substring_index,
    try_to_timestamp,
    unix_micros,
    when,
)

# Strings that represent a missing value.
MISSING_VALUES = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")

_DECIMAL_PATTERN = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)\z"
_INTEGER_PATTERN = r"\A[+-]?(?:\d+(?:\.0*)?|\.0+)\z"
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_MONTH_FIRST_TIMESTAMP_PATTERN = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d?:\d\d)\z"


def missing_as_null(text: Column) -> Column:
    """Replace the strings in ``MISSING_VALUES`` with null."""
    return when(~text.isin(*MISSING_VALUES), text)


def parse_whole_number(text: Column) -> Column:
    """Parse a whole number in plain decimal notation, such as ``12`` or ``12.0``."""
    return when(text.rlike(_INTEGER_PATTERN), _integer_part(text))


def parse_identifier(text: Column) -> Column:
    """Parse a plain decimal and truncate it to an integer; spreadsheets export IDs as ``123.0``."""
    return when(text.rlike(_DECIMAL_PATTERN), _integer_part(text))


def parse_price(text: Column) -> Column:
    """Parse a plain decimal, rounding half up to four decimal places."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("decimal(18,4)"))


def parse_time(text: Column, time_format: str | None = None) -> Column:
    """Parse a ``timestamp_ntz``, using the Spark datetime pattern ``time_format`` if given.

    By default, both ``yyyy-MM-dd HH:mm:ss`` and ``M/d/yyyy H:mm`` are accepted.
    """
    if time_format:
        # Parse as UTC to avoid daylight saving gaps in the session time zone.
        instant = try_to_timestamp(concat(text, lit(" Z")), lit(f"{time_format} X"))
        since_epoch = unix_micros(instant) * expr("INTERVAL '0.000001' SECOND")
        return expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch
    reordered = regexp_replace(text, _MONTH_FIRST_TIMESTAMP_PATTERN, "$3-$1-$2 $4")
    iso = when(text.rlike(_ISO_TIMESTAMP_PATTERN), text).when(
        text.rlike(_MONTH_FIRST_TIMESTAMP_PATTERN), reordered
    )
    return iso.try_cast("timestamp_ntz")


def _integer_part(text: Column) -> Column:
    digits = substring_index(text, ".", 1)
    return when(digits.isin("", "+", "-"), "0").otherwise(digits).try_cast("long")
