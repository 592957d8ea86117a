"""Fitting category levels and scaling bounds, and the saved feature spec.

Fitting is one aggregation over the table. Bounds for a single batch are returned as
scalar-subquery columns, so the fit runs inside the same query as the projection that
applies it (Catalyst merges the subqueries into one aggregate, computed once and
inlined before the projection runs). Bounds per batch are joined on the batch key. Only levels, whose number changes
the output schema, are brought to the driver, and only after a cardinality guard.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_MAX_LEVELS = 50


def _fit_value(c: str) -> Column:
    # NaN would make max NaN; it is treated as missing when fitting.
    x = F.col(f"`{c}`").cast("double")
    return F.nanvl(x, F.lit(None).cast("double"))


def bound_aggregates(cols: Sequence[str]) -> list[Column]:
    """min and max (NaN and NULL ignored) and the non-NULL count of each column."""
    out: list[Column] = []
    for i, c in enumerate(cols):
        out += [
            F.min(_fit_value(c)).alias(f"min_{i}"),
            F.max(_fit_value(c)).alias(f"max_{i}"),
            F.count(_fit_value(c)).alias(f"n_{i}"),
        ]
    return out


def lazy_bounds(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[Column, Column]]:
    """Bounds of each column over the whole table as scalar-subquery columns. The
    subquery reads only the columns it fits."""
    fitted = df.agg(*bound_aggregates(cols))
    return {
        c: (fitted.select(f"min_{i}").scalar(), fitted.select(f"max_{i}").scalar())
        for i, c in enumerate(cols)
    }


def bounds_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: column_name, min_value, max_value, n_values."""
    fitted = df.agg(*bound_aggregates(cols))
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"min_{i}").alias("min_value"),
            F.col(f"max_{i}").alias("max_value"),
            F.col(f"n_{i}").alias("n_values"),
        )
        for i, c in enumerate(cols)
    ]
    return fitted.select(F.inline(F.array(*rows)))


def with_batch_bounds(
    df: DataFrame, cols: Sequence[str], by: Sequence[str]
) -> tuple[DataFrame, dict[str, tuple[Column, Column]]]:
    """Join to each row the bounds of its batch (the values of ``by``, never NULL).
    Returns the joined table, whose new columns start with ``__bound_``, and the bounds
    as columns of it."""
    fitted = df.groupBy(*[F.col(f"`{b}`") for b in by]).agg(*bound_aggregates(cols))
    fitted = fitted.select(*[F.col(f"`{b}`") for b in by],
                           *[F.col(f"{end}_{i}").alias(f"__bound_{end}_{i}") for i in range(len(cols)) for end in ("min", "max")])
    return df.join(fitted, list(by)), {
        c: (F.col(f"__bound_min_{i}"), F.col(f"__bound_max_{i}")) for i, c in enumerate(cols)}


def level_counts(df: DataFrame, cols: Sequence[str]) -> dict[str, int]:
    """Exact number of distinct non-NULL values per column, counted from the distinct
    (column, value) rows."""
    values = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(f"`{c}`").cast("string").alias("value")) for c in cols]))).where("value is not null")
    found = {r["name"]: r["count"] for r in values.distinct().groupBy("name").count().collect()}
    return {c: found.get(c, 0) for c in cols}


def check_level_counts(counts: Mapping[str, int], max_levels: int = DEFAULT_MAX_LEVELS) -> None:
    """Stop an encoding job whose columns have more than ``max_levels`` levels."""
    wide = {c: n for c, n in counts.items() if n > max_levels}
    if wide:
        names = ", ".join(f"{c} ({n} levels)" for c, n in wide.items())
        raise ValueError(f"too many levels to one-hot encode, limit {max_levels}: {names}")


def fit_levels(
    df: DataFrame, cols: Sequence[str], max_levels: int = DEFAULT_MAX_LEVELS
) -> dict[str, list[str]]:
    """Distinct non-NULL values of each column, sorted by Unicode code point. The
    cardinality guard runs first, so only bounded value lists reach the driver."""
    check_level_counts(level_counts(df, cols), max_levels)
    row = df.agg(
        *[F.sort_array(F.collect_set(F.col(f"`{c}`").cast("string"))).alias(f"l{i}")
          for i, c in enumerate(cols)]
    ).first()
    return {c: list(row[f"l{i}"]) for i, c in enumerate(cols)}


@dataclass
class FeatureSpec:
    """Saved fit: category levels per column and (min, max) bounds per column."""

    levels: dict[str, list[str]] = field(default_factory=dict)
    bounds: dict[str, tuple[float | None, float | None]] = field(default_factory=dict)

    def to_frame(self, spark: SparkSession, spec_id: str, fitted_at: dt.datetime) -> DataFrame:
        """The spec as rows of (spec_id, fitted_at, column_name, kind, level,
        min_value, max_value)."""
        rows = [
            (spec_id, fitted_at, c, "level", lvl, None, None)
            for c, lvls in self.levels.items() for lvl in lvls
        ] + [
            (spec_id, fitted_at, c, "bound", None, lo, hi) for c, (lo, hi) in self.bounds.items()
        ]
        return spark.createDataFrame(rows, SPEC_SCHEMA)


SPEC_SCHEMA = T.StructType([
    T.StructField("spec_id", T.StringType()),
    T.StructField("fitted_at", T.TimestampType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
])

def load_spec(spec_rows: DataFrame, spec_id: str, features: Sequence[str] | None = None) -> FeatureSpec:
    """Read one saved spec from a table of spec rows; fails when ``spec_id`` is absent.
    With ``features``, the names a model lists, only their levels are read, however many
    the spec holds."""
    rows = spec_rows.filter(F.col("spec_id") == F.lit(spec_id)).select("column_name", "kind", "level", "min_value", "max_value")
    if features is not None:
        named = F.concat_ws("_", "column_name", F.replace("level", F.lit(" "), F.lit("_")))
        rows = rows.filter((F.col("kind") != "level") | named.isin(list(features)))
    rows = rows.collect()
    if not rows:
        raise ValueError(f"feature spec {spec_id!r} not found")
    spec = FeatureSpec()
    for r in rows:
        if r["kind"] == "level":
            if r["level"] is not None:
                spec.levels.setdefault(r["column_name"], []).append(r["level"])
        elif r["kind"] == "bound":
            spec.bounds[r["column_name"]] = (r["min_value"], r["max_value"])
    for c in spec.levels:
        spec.levels[c] = sorted(set(spec.levels[c]), key=lambda s: s.encode("utf-8"))
    return spec
