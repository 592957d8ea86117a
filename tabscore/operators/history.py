"""Keyed histories: latest value per key, merging runs into a current table, and
change points between consecutive records of a key.

Latest-per-key is an aggregation (``max_by`` over an ordering struct) with map-side
partial aggregation, so a hot key costs one row per task. Change points compare each
record with its predecessor; to keep a hot key from landing in one task, records are
first cut into bounded segments (:func:`segmented_previous`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_V = "__v"


def latest_per_key_by(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], values: Sequence[str]
) -> DataFrame:
    """For each key, the ``values`` of the row greatest by ``order`` (a list of
    column expressions compared left to right)."""
    packed = F.max_by(F.struct(*[F.col(f"`{v}`") for v in values]), F.struct(*order))
    out = df.groupBy(*keys).agg(packed.alias(_V))
    return out.select(*keys, *[F.col(_V).getField(v).alias(v) for v in values])


def merge_latest(current: DataFrame | None, runs: DataFrame, key: str = "customerID") -> DataFrame:
    """Merge prediction runs (archive_key, run_at, key, prediction, churn_probability)
    into a current table keyed by ``key`` (prediction, churn_probability,
    first_run_at, last_run_at, n_runs): matched keys are updated, new keys inserted.

    Only runs later than a key's ``last_run_at`` are applied to it, so merging a run
    that was already merged changes nothing. Within a run, a key's row with the larger
    probability (NULL lowest), then larger prediction, wins."""
    if current is not None:
        seen = current.select(key, F.col("last_run_at").alias("__seen"))
        runs = runs.join(seen, key, "left").filter(
            F.col("__seen").isNull() | (F.col("run_at") > F.col("__seen"))
        ).drop("__seen")
    order = [F.col("run_at"), F.col("churn_probability").isNotNull(),
             F.col("churn_probability"), F.col("prediction")]
    agg = runs.groupBy(key).agg(
        F.max_by(F.struct("prediction", "churn_probability", "run_at"), F.struct(*order)).alias(_V),
        F.min("run_at").alias("first_run_at"),
        F.count_distinct("archive_key").alias("n_runs"),
    ).select(
        key, F.col(f"{_V}.prediction").alias("prediction"),
        F.col(f"{_V}.churn_probability").alias("churn_probability"),
        "first_run_at", F.col(f"{_V}.run_at").alias("last_run_at"), "n_runs",
    )
    if current is None:
        return agg
    c, n = current.alias("c"), agg.alias("n")
    merged = c.join(n, key, "full_outer")
    has_new = F.col("n.last_run_at").isNotNull()
    return merged.select(
        key,
        F.when(has_new, F.col("n.prediction")).otherwise(F.col("c.prediction")).alias("prediction"),
        F.when(has_new, F.col("n.churn_probability")).otherwise(F.col("c.churn_probability"))
        .alias("churn_probability"),
        F.coalesce(F.col("c.first_run_at"), F.col("n.first_run_at")).alias("first_run_at"),
        F.when(has_new, F.col("n.last_run_at")).otherwise(F.col("c.last_run_at")).alias("last_run_at"),
        (F.coalesce(F.col("c.n_runs"), F.lit(0)) + F.coalesce(F.col("n.n_runs"), F.lit(0)))
        .cast("long").alias("n_runs"),
    )


def segmented_previous(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    segment: Sequence[Column],
    value: Column,
    prev_name: str = "prev",
    first_name: str = "is_first",
) -> DataFrame:
    """Attach to every row the ``value`` of the previous row of the same ``key`` in
    ``order`` (``prev_name``, NULL for a key's first row) and whether the row is its
    key's first (``first_name``). ``order`` must be a total order within a key.

    ``segment`` expressions cut each key's rows into runs that are contiguous in
    ``order`` and bounded in size, e.g. (landed_at, landing_id, line_no div 100000)
    for lines of landed files. Windows then run per (key, segment), so even a key
    holding a third of all rows is spread over many tasks; the hop from one segment
    to the next is resolved on a small table with one row per (key, segment)."""
    seg_names = [f"__s{i}" for i in range(len(segment))]
    ord_names = [f"__o{i}" for i in range(len(order))]
    base = df.select("*", *[c.alias(n) for c, n in zip(segment, seg_names)],
                     *[c.alias(n) for c, n in zip(order, ord_names)], value.alias(_V))
    ordered = [F.col(n) for n in ord_names]
    w_local = Window.partitionBy(key, *seg_names).orderBy(*ordered)
    local = base.withColumn("__lprev", F.lag(F.col(_V)).over(w_local)) \
        .withColumn("__rn", F.row_number().over(w_local))
    # One row per (key, segment): where it starts and its last value.
    last = base.groupBy(key, *seg_names).agg(
        F.max_by(F.col(_V), F.struct(*ordered)).alias("__last"),
        F.min(F.struct(*ordered)).alias("__start"),
    )
    w_seg = Window.partitionBy(key).orderBy("__start")
    hop = last.select(
        key, *seg_names,
        F.lag("__last").over(w_seg).alias("__sprev"),
        (F.row_number().over(w_seg) == 1).alias("__first_seg"),
    )
    joined = local.join(hop, [key, *seg_names], "left")
    is_first_row = F.col("__rn") == 1
    return joined.select(
        *[F.col(f"`{c}`") for c in df.columns],
        F.when(is_first_row, F.col("__sprev")).otherwise(F.col("__lprev")).alias(prev_name),
        (is_first_row & F.col("__first_seg")).alias(first_name),
    )


def segmented_running_count(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    segment: Sequence[Column],
    out: str = "running",
) -> DataFrame:
    """Number every row of a key 1, 2, ... in ``order`` (a total order), with the same
    segmenting as :func:`segmented_previous`: row numbers within a (key, segment),
    plus the sizes of the key's earlier segments, summed on the small per-segment
    table."""
    seg_names = [f"__s{i}" for i in range(len(segment))]
    ord_names = [f"__o{i}" for i in range(len(order))]
    base = df.select("*", *[c.alias(n) for c, n in zip(segment, seg_names)],
                     *[c.alias(n) for c, n in zip(order, ord_names)])
    ordered = [F.col(n) for n in ord_names]
    local = base.withColumn(
        "__local", F.row_number().over(Window.partitionBy(key, *seg_names).orderBy(*ordered)))
    sizes = base.groupBy(key, *seg_names).agg(
        F.count(F.lit(1)).alias("__n"), F.min(F.struct(*ordered)).alias("__start"))
    w = Window.partitionBy(key).orderBy("__start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(key, *seg_names, F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__off"))
    joined = local.join(offsets, [key, *seg_names], "left")
    return joined.select(*[F.col(f"`{c}`") for c in df.columns],
                         (F.col("__off") + F.col("__local")).alias(out))


def segmented_scan(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    segment: Sequence[Column],
    value: Column,
) -> DataFrame:
    """One segmented pass giving, for every row of a key in ``order``: ``prev`` and
    ``next`` (the ``value`` of the neighbouring rows, NULL at the ends) and ``seq``
    (1, 2, ... along the key). Segmenting as in :func:`segmented_previous`: windows
    per (key, segment), plus one small per-segment table that carries each segment's
    first and last value and size to its neighbours."""
    seg_names = [f"__s{i}" for i in range(len(segment))]
    ord_names = [f"__o{i}" for i in range(len(order))]
    base = df.select("*", *[c.alias(n) for c, n in zip(segment, seg_names)],
                     *[c.alias(n) for c, n in zip(order, ord_names)], value.alias(_V))
    ordered = [F.col(n) for n in ord_names]
    w_local = Window.partitionBy(key, *seg_names).orderBy(*ordered)
    w_all = Window.partitionBy(key, *seg_names)
    local = base.select(
        "*",
        F.lag(F.col(_V)).over(w_local).alias("__lprev"),
        F.lead(F.col(_V)).over(w_local).alias("__lnext"),
        F.row_number().over(w_local).alias("__rn"),
        F.count(F.lit(1)).over(w_all).alias("__size"),
    )
    summary = base.groupBy(key, *seg_names).agg(
        F.min_by(F.col(_V), F.struct(*ordered)).alias("__first"),
        F.max_by(F.col(_V), F.struct(*ordered)).alias("__last"),
        F.min(F.struct(*ordered)).alias("__start"),
        F.count(F.lit(1)).alias("__n"),
    )
    w_seg = Window.partitionBy(key).orderBy("__start")
    hop = summary.select(
        key, *seg_names,
        F.lag("__last").over(w_seg).alias("__sprev"),
        F.lead("__first").over(w_seg).alias("__snext"),
        F.coalesce(F.sum("__n").over(w_seg.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("__off"),
    )
    joined = local.join(hop, [key, *seg_names], "left")
    return joined.select(
        *[F.col(f"`{c}`") for c in df.columns],
        F.when(F.col("__rn") == 1, F.col("__sprev")).otherwise(F.col("__lprev")).alias("prev"),
        F.when(F.col("__rn") == F.col("__size"), F.col("__snext")).otherwise(F.col("__lnext")).alias("next"),
        (F.col("__off") + F.col("__rn")).alias("seq"),
    )
