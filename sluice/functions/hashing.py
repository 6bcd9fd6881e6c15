"""Feature-hashing slots that any SQL engine can reproduce."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def md5_slot(term: Column, width: int) -> Column:
    """(first 8 hex digits of md5(UTF-8 term), unsigned) mod ``width``."""
    return (F.conv(F.substring(F.md5(term), 1, 8), 16, 10).cast("long") % F.lit(width)).cast("int")
