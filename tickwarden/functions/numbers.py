"""Number parsing that never throws, whatever the session's ANSI setting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwarden.functions.text import strip_space

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. Spark's own cast also accepts forms such
# as '1d', 'NaN' or 'Infinity'; those are rejected here first.
DECIMAL_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def decimal_text(c: Column) -> Column:
    """The value stripped of surrounding white space if it is decimal number text, else null."""
    s = strip_space(c)
    return F.when(s.rlike(DECIMAL_TEXT), s)


def to_finite_double(c: Column) -> Column:
    """Decimal number text as a double; non-numbers, NaN, infinities and overflow give null."""
    d = decimal_text(c).try_cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def to_truncated_bigint(c: Column) -> Column:
    """Decimal number text truncated toward zero to bigint; null outside the bigint range."""
    return decimal_text(c).try_cast("decimal(38,18)").try_cast("bigint")


def finite_or_null(c: Column) -> Column:
    """NaN and infinities become null; other values pass through."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def served_decimal(c: Column) -> Column:
    """A double as decimal(38,18) of its shortest decimal text; non-finite or overflow give null."""
    return finite_or_null(c).try_cast("decimal(38,18)")
