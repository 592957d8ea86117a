"""Packing feature columns into the model's input vector."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType, T.BooleanType)


def split_features(
    df: DataFrame,
    key: str = "customerID",
    features: Sequence[str] | None = None,
    out: str = "features",
) -> DataFrame:
    """Set the key aside and pack the features, in order, into one ``array<double>``
    (a NULL feature stays NULL inside the array; the array is never NULL).

    ``features`` defaults to every other column in table order. Fails before any job
    when the key is missing or a feature column is missing or not numeric."""
    if key not in df.columns:
        raise ValueError(f"key column {key!r} is missing")
    names = [c for c in df.columns if c != key] if features is None else list(features)
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in names if c not in types]
    if missing:
        raise ValueError(f"feature columns missing: {missing}")
    bad = [c for c in names if not isinstance(types[c], _NUMERIC)]
    if bad:
        raise ValueError(f"feature columns are not numeric: {bad}")
    return df.select(
        F.col(f"`{key}`"),
        F.array(*[F.col(f"`{c}`").cast("double") for c in names]).alias(out),
    )
