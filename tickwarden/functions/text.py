"""Text cleaning expressions used by the normalisers and the quality rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed at both ends of symbols and currencies: every Unicode
# white-space character plus the separators U+001C..U+001F, the same set as
# Python's str.strip(). Spark's trim() only removes the ASCII space.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# The symbol rule of both quality gates: 1 to 10 ASCII capitals, dots or
# dashes, matched against the whole value (\z also rejects a final newline).
SYMBOL_PATTERN = r"\A[A-Z.\-]{1,10}\z"


def strip_space(c: Column) -> Column:
    """Remove Unicode white space and U+001C..U+001F at both ends; null stays null."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def clean_upper(c: Column) -> Column:
    """upper(strip(c)): the canonical form of symbols and currencies."""
    return F.upper(strip_space(c))


def symbol_breaks_pattern(c: Column) -> Column:
    """True for a non-null symbol outside the gate's pattern; null for a null symbol."""
    return ~c.rlike(SYMBOL_PATTERN)
