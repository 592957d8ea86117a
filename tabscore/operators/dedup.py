"""Deduplication of records.

Each form is one shuffle on the key, and each map task first cuts its own rows to
one per key (a partial window group limit or partial aggregation), so a key holding a
large share of the rows (a placeholder account, the NULL key) costs one row per map
task in the shuffle instead of all its rows in a single reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_KEPT = "__kept"


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Keep, for every distinct value of ``keys``, the row that is greatest by
    ``order_by`` (compared left to right). Keys are compared exactly; all NULL keys
    form one group. Rows tied on every ``order_by`` column must be identical for the
    choice to be unique.

    Planned as ``row_number() == 1`` over the key: Spark applies the limit inside
    each map task before the shuffle (a partial window group limit), so every key,
    however hot, sends at most one row per map task."""
    keys = list(keys)
    order_by = list(order_by)
    missing = [c for c in keys + order_by if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in the table: {missing}")
    w = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(
        *[F.col(f"`{c}`").desc() for c in order_by])
    return df.withColumn(_KEPT, F.row_number().over(w)).filter(F.col(_KEPT) == 1).drop(_KEPT)


def any_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per distinct value of ``keys``; all columns of a kept row
    come from the same input row. For batches where no ordering between repeats is
    known or wanted."""
    return df.dropDuplicates(list(keys))


def distinct_rows(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Drop repeated rows: exact copies when ``keys`` is None, else one row per value
    of ``keys`` (use when rows equal in ``keys`` are known to be copies)."""
    return df.dropDuplicates() if keys is None else df.dropDuplicates(list(keys))
