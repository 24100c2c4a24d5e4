"""Column expressions shared by the operators; all run inside Spark's code generation."""

from tickwarden.functions.json import field_is_string, field_text, parse_object, sorted_keys
from tickwarden.functions.numbers import (
    decimal_text,
    finite_or_null,
    served_decimal,
    to_finite_double,
    to_truncated_bigint,
)
from tickwarden.functions.text import SYMBOL_PATTERN, clean_upper, strip_space, symbol_breaks_pattern
from tickwarden.functions.times import (
    first_of_last_n_weekdays,
    iso_parses,
    iso_to_timestamp,
    iso_utc_text,
    last_weekday_on_or_before,
    real_day,
    run_stamp_time,
    weekdays_between,
)

__all__ = [
    "SYMBOL_PATTERN",
    "clean_upper",
    "decimal_text",
    "field_is_string",
    "field_text",
    "finite_or_null",
    "first_of_last_n_weekdays",
    "iso_parses",
    "iso_to_timestamp",
    "iso_utc_text",
    "last_weekday_on_or_before",
    "parse_object",
    "real_day",
    "run_stamp_time",
    "served_decimal",
    "sorted_keys",
    "strip_space",
    "symbol_breaks_pattern",
    "to_finite_double",
    "to_truncated_bigint",
    "weekdays_between",
]
