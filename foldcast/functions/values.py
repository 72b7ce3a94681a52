"""Expressions for missing values, finite numbers, numeric strings and timestamps."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\v\f\r"

# Optional sign, ASCII digits with at most one decimal point, and an optional exponent, with any
# surrounding ASCII whitespace. Possessive quantifiers prevent backtracking on long digit strings.
DECIMAL_PATTERN = (
    r"\A\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
)

# Numeric parts used to encode a timestamp, named after their SQL functions. Monday is weekday 0.
TIMESTAMP_PARTS = ("year", "month", "day", "hour", "weekday")

_EPOCH_SQL = "timestamp_ntz '1970-01-01 00:00:00'"

# SQL template for a wall-clock timestamp's epoch microseconds, regardless of session time zone.
EPOCH_MICROS_SQL = (
    f"((cast({{0}} AS timestamp_ntz) - {_EPOCH_SQL}) div interval 1 microsecond)"
)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None))


def is_finite(value: Column | str) -> Column:
    """Return whether the value is finite: false for NaN and infinities, null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(is_finite(value), value)


def trim_ascii(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(ASCII_WHITESPACE))


def is_decimal(text: Column) -> Column:
    """Return whether the string is a plain decimal number, ignoring surrounding whitespace."""
    return text.rlike(DECIMAL_PATTERN)


def parse_number(text: Column) -> Column:
    """Parse a string as a finite double, returning null if it is invalid.

    This is stricter than a cast, which would accept ``1.9d``, ``0x1p3`` and ``NaN``.
    """
    return F.when(is_decimal(text), finite_or_null(text.try_cast("double")))


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp column to epoch microseconds, matching ``EPOCH_MICROS_SQL``."""
    elapsed = timestamp.cast("timestamp_ntz") - F.expr(_EPOCH_SQL)
    return F.call_function("div", elapsed, F.expr("interval 1 microsecond"))


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`epoch_micros`."""
    return F.expr(_EPOCH_SQL) + F.expr("interval 1 microsecond") * micros


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which uses the session time zone."""
    micros = epoch_micros(timestamp)
    return from_epoch_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def clamp(value: Column, lower: Column, upper: Column) -> Column:
    """Clamp the value to ``[lower, upper]``. Null values stay null, and null bounds are ignored."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)
