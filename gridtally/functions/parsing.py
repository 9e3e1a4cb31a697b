"""Strict parsers for strings from external sources. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, overlay, unix_micros, when

from gridtally.functions.market_time import from_epoch_micros

# Spark's casts also accept 'NaN', '1d', '0x1p3' or a bare year, so the format is validated first.
_DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_DATE_TIME_PATTERN = r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def finite_or_null(column: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(column) < float("inf"), column)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, allowing a sign, an exponent and surrounding spaces."""
    return when(
        _matches_fully(text, f" *{_DECIMAL_PATTERN} *"),
        finite_or_null(text.try_cast("double")),
    )


def parse_offset_time(text: Column) -> Column:
    """Parse a timestamp with an explicit offset, such as '2024-10-27 02:15:00+01:00', and convert it to UTC."""
    # Spark only parses an offset that follows the seconds field, so insert the seconds if they are missing.
    with_seconds = when(text.substr(17, 1) == ":", text).otherwise(
        overlay(text, lit(":00"), 17, 0)
    )
    micros = unix_micros(with_seconds.try_cast("timestamp_ltz"))
    return when(
        _matches_fully(text, _DATE_TIME_PATTERN + _UTC_OFFSET_PATTERN),
        from_epoch_micros(micros),
    )


def parse_utc_time(text: Column) -> Column:
    """Parse a timestamp that has no offset and is known to be UTC, such as '2025-04-13T00:00'."""
    return when(
        _matches_fully(text, _DATE_TIME_PATTERN), text.try_cast("timestamp_ntz")
    )
