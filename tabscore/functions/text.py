"""Parsing and encoding of text fields as typed values.

Raw extracts carry every field as text. These helpers turn text into numbers and
codes with explicit rules instead of Spark's lenient casts (which accept ``1d``,
``Infinity`` or surrounding control characters and differ between ANSI modes).
Anything a rule does not accept becomes NULL; nothing raises.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space ignored around numbers: space, tab, line feed, vertical tab,
# form feed, carriage return.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

# A decimal number with optional sign, fraction and exponent: 12, -1, 12.7, .5, 1., 1e20.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The same surrounded by optional ASCII white space. Spark's casts from text to
# numbers skip surrounding white space themselves, so a value that matches can be
# cast as it is.
PADDED_DECIMAL_PATTERN = (r"^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
                          r"[ \t\n\x0B\f\r]*\z")

# An integer written as an optional sign followed by digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

INT32_MIN = -2147483648
INT32_MAX = 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ascii(c: Column | str) -> Column:
    """Remove leading and trailing ASCII white space."""
    return F.trim(_col(c), F.lit(ASCII_WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True for a non-NULL value that is empty or holds only ASCII spaces."""
    c = _col(c)
    return c.isNotNull() & (F.rtrim(c, F.lit(" ")) == F.lit(""))


def parse_decimal(c: Column | str) -> Column:
    """Read text as a double: a decimal number, exponent allowed, surrounding ASCII
    white space ignored. Anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(PADDED_DECIMAL_PATTERN), c.try_cast("double"))


def parse_int_trunc(c: Column | str) -> Column:
    """Read text as a decimal number and truncate it toward zero to a 32-bit integer;
    NULL when unreadable or outside the 32-bit range ('12.7' -> 12, '1e20' -> NULL)."""
    # try_cast truncates toward zero and gives NULL outside the 32-bit range.
    return parse_decimal(c).try_cast("int")


def parse_float32(c: Column | str) -> Column:
    """Read text as a decimal number rounded to 32-bit float precision, returned as a
    double ('70.35' -> 70.3499984741211, '$70.35' -> NULL); NULL beyond the float range."""
    c = _col(c)
    value = F.when(c.rlike(PADDED_DECIMAL_PATTERN), c.try_cast("float")).cast("double")
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_numeric_text(c: Column | str) -> Column:
    """Amount text as typed in spreadsheets: remove every ASCII space (thousands
    separators and the lone space of an empty amount), treat empty as NULL, then read
    as :func:`parse_float32` ('1 397.47' -> 1397.47, ' ' -> NULL, '1,000' -> NULL)."""
    squeezed = F.replace(_col(c), F.lit(" "), F.lit(""))
    return parse_float32(F.nullif(squeezed, F.lit("")))


def collapse_value(c: Column | str, old: str, new: str) -> Column:
    """Replace one exact value by another; other values and NULL pass through."""
    c = _col(c)
    return F.when(c == F.lit(old), F.lit(new)).otherwise(c)


def encode_mapping(c: Column | str, mapping: Mapping[str, int], on_unknown: str = "null") -> Column:
    """Map exact text values to integer codes. Text that is an optional sign plus
    digits is kept as its integer. Other text: ``"null"`` gives NULL, ``"keep"`` keeps
    the text (the result is then a string column, as an unmapped CASE would give),
    ``"error"`` fails the query naming the value. NULL stays NULL."""
    if on_unknown not in ("null", "keep", "error"):
        raise ValueError(f"on_unknown must be 'null', 'keep' or 'error', not {on_unknown!r}")
    c = _col(c)
    expr = None
    for text, code in mapping.items():
        cond = c == F.lit(text)
        expr = F.when(cond, F.lit(int(code))) if expr is None else expr.when(cond, F.lit(int(code)))
    numeric = c.rlike(INTEGER_PATTERN)
    expr = F.when(numeric, c.try_cast("int")) if expr is None else expr.when(numeric, c.try_cast("int"))
    if on_unknown == "keep":
        return F.coalesce(expr.cast("string"), c)
    if on_unknown == "error":
        return F.when(c.isNull() | expr.isNotNull(), expr).otherwise(
            F.raise_error(F.concat(F.lit("unmapped value: "), c))).cast("int")
    return expr.cast("int")


def values_digest(columns: Sequence[str]) -> Column:
    """A digest of 16 bytes over several text columns, equal for rows whose values are all
    equal (NULL equals NULL only). Each value enters with its length, so that its end is known."""
    parts = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(f"`{c}`")), F.lit("-")) for c in columns]
    return F.unhex(F.md5(F.concat(*parts).cast("binary")))
