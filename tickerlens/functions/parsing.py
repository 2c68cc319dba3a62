"""Parsing of wire values: numbers carried as text and epoch or text times.

All parsers are total: input that does not parse gives NULL instead of an
error, which keeps them safe under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign, fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def parse_decimal(c: Column) -> Column:
    """Text to double: decimal or scientific notation; the text ``NaN`` is NaN.

    Anything else ('', 'n/a', '-', 'null', '1,234.50', hex, Java suffixes
    such as '1.5d') gives NULL.  Surrounding white space is ignored.
    """
    t = F.trim(c)
    return (
        F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
        .when(t == F.lit("NaN"), F.lit(float("nan")))
        .otherwise(F.lit(None).cast("double"))
    )


def parse_finite_decimal(c: Column) -> Column:
    """Like ``parse_decimal`` but NULL for NaN and for overflow to infinity."""
    t = F.trim(c)
    v = t.try_cast("double")
    return F.when(
        t.rlike(DECIMAL_PATTERN) & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v
    ).otherwise(F.lit(None).cast("double"))


def epoch_millis(c: Column) -> Column:
    """Epoch milliseconds to a UTC timestamp, keeping the milliseconds."""
    return F.timestamp_millis(c)


def epoch_seconds(c: Column) -> Column:
    """Epoch seconds (whole or fractional) to a UTC timestamp."""
    return F.timestamp_seconds(c)


def timestamp_seconds_double(c: Column) -> Column:
    """A timestamp as fractional epoch seconds."""
    return F.unix_micros(c).cast("double") / F.lit(1_000_000.0)


def parse_iso_utc(c: Column) -> Column:
    """ISO-8601 UTC text ending in ``Z``, with or without fractional seconds.

    Example: ``2024-01-13T10:15:00Z`` or ``2024-01-13T10:15:00.250Z``.  The
    zone letter is parsed, so the result does not depend on the session
    time zone.  Other text gives NULL.
    """
    t = F.trim(c)
    return F.when(
        t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?Z$"),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]X")),
    )


def parse_compact_utc(c: Column) -> Column:
    """``yyyyMMdd'T'HHmmss`` text read as UTC; other text gives NULL."""
    t = F.trim(c)
    return F.when(
        t.rlike(r"^[0-9]{8}T[0-9]{6}$"),
        F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit("yyyyMMdd'T'HHmmssX")),
    )


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp as ``yyyy-MM-dd`` (session in UTC)."""
    return F.date_format(ts, "yyyy-MM-dd")
