"""Strict parsing of text fields into typed values."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A decimal integer with an optional sign, nothing else.
INT_PATTERN = r"^[+-]?[0-9]+\z"
# Blanks stripped around a number before parsing: spaces and tabs.
BLANKS_PATTERN = r"^[ \t]+|[ \t]+$"


def parse_int32(col: Column) -> Column:
    """Parse a decimal 32-bit signed integer; anything else gives NULL.

    Leading and trailing blanks are removed first.  Empty text, junk such as
    ``12a``, ``3.5``, ``1e3``, ``0x1F`` or ``NaN``, and values outside 32 bits
    all give NULL, so callers can route them to a quarantine.
    """
    text = F.regexp_replace(col, BLANKS_PATTERN, "")
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def fixed_field(col: Column, start: int, end: int) -> Column:
    """Characters ``[start, end)`` (0-based) of a fixed-width line, untrimmed."""
    return F.substring(col, start + 1, end - start)


def ntz_micros(col: Column) -> Column:
    """Microseconds since the epoch of a wall-clock (timestamp_ntz) value.

    Built from the wall-clock fields read as UTC, so the result orders exactly
    like the wall-clock values whatever the session time zone (a plain cast
    to timestamp would fold the hour skipped at a daylight-saving change).
    """
    ts = F.make_timestamp(
        F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.minute(col),
        F.date_part(F.lit("SECOND"), col), F.lit("UTC"),
    )
    return F.unix_micros(ts)
