"""One-hot encoding and min-max scaling as single projections.

Both take fitted values (levels, bounds) as arguments; :mod:`tabscore.operators.fit`
produces them. Bounds may be literals or scalar-subquery columns, so fitting and
applying can live in one lazy plan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Bound = Column | float | int | None


def indicator_name(column: str, level: str) -> str:
    """Name of the 0/1 column for one level: ``<column>_<level>`` with every space
    written as an underscore (hyphens and other characters are kept)."""
    return f"{column}_{level.replace(' ', '_')}"


def one_hot(
    df: DataFrame,
    levels: Mapping[str, Sequence[str]],
    drop_source: bool = True,
    on_collision: str = "error",
) -> DataFrame:
    """Append one int 0/1 column per level of each column, in the order given, and
    drop the source columns. NULL or a value outside the levels gives all zeros.

    Two new columns (or a new and an existing column) whose names are equal ignoring
    case cannot be told apart by Spark: ``on_collision="error"`` raises, ``"suffix"``
    appends ``__2``, ``__3``, ... to the later name."""
    if on_collision not in ("error", "suffix"):
        raise ValueError(f"on_collision must be 'error' or 'suffix', not {on_collision!r}")
    new_cols: dict[str, Column] = {}
    taken = {c.lower(): c for c in df.columns if not (drop_source and c in levels)}
    for column, values in levels.items():
        if column not in df.columns:
            raise ValueError(f"column {column!r} is not in the table")
        src = df[f"`{column}`"].cast("string")
        for value in values:
            name = indicator_name(column, str(value))
            clash = taken.get(name.lower())
            if clash is not None and on_collision == "suffix":
                n = 2
                while f"{name}__{n}".lower() in taken:
                    n += 1
                name, clash = f"{name}__{n}", None
            if clash is not None:
                raise ValueError(
                    f"one-hot column {name!r} for level {value!r} of {column!r} "
                    f"collides with column {clash!r}"
                )
            taken[name.lower()] = name
            new_cols[name] = F.when(src == F.lit(str(value)), F.lit(1)).otherwise(F.lit(0))
    keep = [F.col(f"`{c}`") for c in df.columns if not (drop_source and c in levels)]
    return df.select(*keep, *[expr.alias(name) for name, expr in new_cols.items()])


def _as_col(v: Bound) -> Column:
    if isinstance(v, Column):
        return v.cast("double")
    return F.lit(None).cast("double") if v is None else F.lit(float(v))


def scaled(x: Column, lo: Bound, hi: Bound) -> Column:
    """``(x - lo) / (hi - lo)`` as double; a column whose bounds are equal or missing
    keeps its unscaled value."""
    x = x.cast("double")
    lo_c, hi_c = _as_col(lo), _as_col(hi)
    return F.when(hi_c > lo_c, (x - lo_c) / (hi_c - lo_c)).otherwise(x)


def min_max_scale(df: DataFrame, bounds: Mapping[str, tuple[Bound, Bound]]) -> DataFrame:
    """Scale columns in place to [0, 1] with the given (min, max) per column. NULL stays
    NULL; values outside the bounds are not clipped."""
    return df.withColumns({c: scaled(df[f"`{c}`"], lo, hi) for c, (lo, hi) in bounds.items()})
