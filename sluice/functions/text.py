"""Tokenising text columns with built-in regular expressions (JVM side)."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A token is a maximal run of characters other than these five separators:
# space, tab, newline, carriage return, form feed.  Every other character,
# including a non-breaking space, punctuation and letters of any script,
# belongs to the token; case is kept.
SEPARATORS = " \t\n\r\f"
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def tokens(col: Column | str) -> Column:
    """Array of the tokens of a string column; NULL and blank give []."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def split_first(col: Column, sep: str = " ") -> tuple[Column, Column]:
    """Text before the first ``sep`` and everything after it (NULL if absent)."""
    parts = F.split(col, sep, 2)
    return F.get(parts, 0), F.get(parts, 1)


def split_last(col: Column, sep: str = " ") -> tuple[Column, Column]:
    """Text before the last ``sep`` and the text after it.

    With no ``sep`` in the value the head is the empty string and the tail
    the whole value.
    """
    tail = F.substring_index(col, sep, -1)
    head_len = F.length(col) - F.length(tail) - F.lit(len(sep))
    head = F.when(F.instr(col, sep) > 0, col.substr(F.lit(1), head_len)).otherwise(F.lit(""))
    return head, tail
