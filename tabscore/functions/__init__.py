"""Column expressions used by the operators. All are native Spark expressions, so
they stay inside whole-stage code generation and behave the same with ANSI mode on
or off."""

from tabscore.functions.text import (
    DECIMAL_PATTERN,
    collapse_value,
    encode_mapping,
    is_blank,
    parse_decimal,
    parse_float32,
    parse_int_trunc,
    parse_numeric_text,
    strip_ascii,
)
from tabscore.functions.time import (
    run_time_from_key,
    utc_date,
    utc_day_start,
    utc_week_start,
)

__all__ = [
    "DECIMAL_PATTERN",
    "collapse_value",
    "encode_mapping",
    "is_blank",
    "parse_decimal",
    "parse_float32",
    "parse_int_trunc",
    "parse_numeric_text",
    "strip_ascii",
    "run_time_from_key",
    "utc_date",
    "utc_day_start",
    "utc_week_start",
]
