"""ISO-8601 checks and parsing, run stamps and trading-day arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 value as the gates accept it: YYYY-MM-DD, optionally followed by
# 'T' or one space and hh:mm:ss with an optional 1-9 digit fraction, then an
# optional 'Z' or +hh:mm / -hh:mm offset. No surrounding white space.
ISO_TEXT = (
    r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,9}))?"
    r"(Z|([+-])([0-9]{2}):([0-9]{2}))?)?\z"
)
_DAY_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _digits(c: Column, pos: int, n: int) -> Column:
    return F.substring(c, pos, n).cast("int")


def _has_offset(c: Column) -> Column:
    # After the shape check, a value with a time ends in Z, in +hh:mm/-hh:mm, or in digits.
    return (F.length(c) >= 25) & F.substring(c, -6, 1).isin("+", "-")


def real_day(c: Column) -> Column:
    """The date named by exactly 'YYYY-MM-DD' text, or null when the text is not one."""
    return F.when(c.rlike(_DAY_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def iso_parses(c: Column) -> Column:
    """True when the text is a real ISO-8601 date or date-time as defined above; null never parses.

    One regular-expression match checks the shape; the fields then sit at fixed
    positions, so the range checks are plain substrings.
    """
    has_time = F.length(c) > 10
    clock_ok = (_digits(c, 12, 2) < 24) & (_digits(c, 15, 2) < 60) & (_digits(c, 18, 2) < 60)
    offset_ok = (_digits(c, -5, 2) < 24) & (_digits(c, -2, 2) < 60)
    ok = (
        c.rlike(ISO_TEXT)
        & F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd").isNotNull()
        & (~has_time | clock_ok)
        & (~_has_offset(c) | offset_ok)
    )
    return F.coalesce(ok, F.lit(False))


def iso_to_timestamp(c: Column) -> Column:
    """The UTC instant of a parsing value (offset applied, none means UTC, fraction cut to
    microseconds); null when it does not parse."""
    has_time = F.length(c) > 10
    day_micros = F.unix_date(F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")).cast("bigint") * F.lit(86_400_000_000)
    zone_len = F.when(_has_offset(c), 6).when(c.endswith("Z"), 1).otherwise(0)
    frac_len = F.greatest(F.length(c) - zone_len - 20, F.lit(0))
    frac_text = F.substring(c, F.lit(21), frac_len)
    frac_micros = F.when(frac_len > 0, F.substring(F.rpad(frac_text, 6, "0"), 1, 6).cast("bigint")).otherwise(0)
    clock = F.when(
        has_time,
        _digits(c, 12, 2).cast("bigint") * 3_600_000_000
        + _digits(c, 15, 2).cast("bigint") * 60_000_000
        + _digits(c, 18, 2).cast("bigint") * 1_000_000
        + frac_micros,
    ).otherwise(F.lit(0).cast("bigint"))
    offset = (_digits(c, -5, 2) * 3600 + _digits(c, -2, 2) * 60).cast("bigint") * 1_000_000
    signed = F.when(~_has_offset(c), F.lit(0).cast("bigint")).when(F.substring(c, -6, 1) == "-", -offset).otherwise(offset)
    return F.when(iso_parses(c), F.timestamp_micros(day_micros + clock - signed))


def run_stamp_time(run_id: Column) -> Column:
    """The instant written in the first 16 characters of a run id (yyyyMMdd'T'HHmmss'Z')."""
    return F.try_to_timestamp(F.substring(run_id, 1, 16), F.lit("yyyyMMdd'T'HHmmss'Z'"))


def iso_utc_text(ts: Column) -> Column:
    """A timestamp as ISO-8601 text in UTC with microseconds and 'Z'."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def last_weekday_on_or_before(d: Column) -> Column:
    """Saturday and Sunday move back to Friday; weekdays stay."""
    wd = F.weekday(d)  # Monday = 0
    return F.when(wd == 5, F.date_sub(d, 1)).when(wd == 6, F.date_sub(d, 2)).otherwise(d)


def first_of_last_n_weekdays(end: Column, n: Column) -> Column:
    """The first day of the n weekdays ending on the weekday ``end`` (n >= 1)."""
    back = n - 1
    weeks = F.floor(back / 5).cast("int")
    rem = (back - weeks * 5).cast("int")
    crosses_weekend = (F.weekday(end) - rem) < 0
    shift = weeks * 7 + rem + F.when(crosses_weekend, 2).otherwise(0)
    return F.date_sub(end, shift)


def weekdays_between(start: Column, end: Column) -> Column:
    """Array of the Monday-to-Friday dates from start to end inclusive; empty if start > end."""
    days = F.sequence(start, F.greatest(start, end), F.expr("interval 1 day"))
    return F.when(start <= end, F.filter(days, lambda x: F.weekday(x) < 5)).otherwise(
        F.array().cast("array<date>")
    )
