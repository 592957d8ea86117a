"""Casting and cleaning of text columns, one projection per call."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from tabscore.functions.text import (
    collapse_value,
    encode_mapping,
    parse_float32,
    parse_int_trunc,
    parse_numeric_text,
)

_CASTS = {
    "int": parse_int_trunc,
    "float": parse_float32,
}


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast text columns in place: ``"int"`` truncates a decimal toward zero to a
    32-bit integer, ``"float"`` reads a decimal at 32-bit float precision as a double.
    Unreadable values become NULL."""
    unknown = set(types.values()) - set(_CASTS)
    if unknown:
        raise ValueError(f"unsupported target types: {sorted(unknown)}")
    return df.withColumns({c: _CASTS[t](df[f"`{c}`"].cast("string")) for c, t in types.items()})


def clean_numeric(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Amount text to double: every space removed, empty to NULL, then read at 32-bit
    float precision."""
    return df.withColumns({c: parse_numeric_text(df[f"`{c}`"].cast("string")) for c in cols})


def collapse_values(df: DataFrame, cols: Iterable[str], old: str, new: str) -> DataFrame:
    """Replace the exact value ``old`` by ``new`` in each column (case-sensitive)."""
    return df.withColumns({c: collapse_value(df[f"`{c}`"], old, new) for c in cols})


def encode_values(
    df: DataFrame, cols: Iterable[str], mapping: Mapping[str, int], on_unknown: str = "null"
) -> DataFrame:
    """Encode text columns as integers by an exact mapping; integer text keeps its
    number, NULL stays NULL, other text follows ``on_unknown`` ("null", "keep" or
    "error", see :func:`~tabscore.functions.text.encode_mapping`)."""
    return df.withColumns({
        c: encode_mapping(df[f"`{c}`"].cast("string"), mapping, on_unknown) for c in cols
    })
