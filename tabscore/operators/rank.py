"""Running sums and ranks within groups, without putting a group in one task.

A window ordered within a group sends the whole group to one task. Here rows are
range-partitioned on (group, order) instead, so each task holds one sorted slice of
the ordering and a large group spans many tasks. The sliced rows are checkpointed so
the slices stay fixed. Sums run within each slice; the totals of the earlier slices
of the same group (a small table with one row per slice and group) are then added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabscore.session import shared_dir


def running_sum(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    value: Column,
    out: str,
    inclusive: bool = True,
    slices: int | None = None,
) -> DataFrame:
    """Add column ``out``: the sum of ``value`` over the rows of the same ``group``
    that come before the row in ``order`` (and the row itself when ``inclusive``).
    ``order`` must be a total order within a group. ``slices`` sets the number of
    range partitions (default: the session's shuffle partitions)."""
    group = list(group)
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ord_names = [f"__r{i}" for i in range(len(order))]
    base = df.select("*", *[o.alias(a) for o, a in zip(order, ord_names)], value.alias("__val"))
    # Slices come from a sampled range partitioning, so they are fixed once and for
    # all by a checkpoint in the shared folder: both uses below must see the same
    # slices, and a recomputation could sample different boundaries.
    shared_dir(spark)
    sliced = (base.repartitionByRange(n, *group, *ord_names)
              .withColumn("__slice", F.spark_partition_id())
              .checkpoint(eager=True))
    frame = (Window.unboundedPreceding, Window.currentRow) if inclusive else (Window.unboundedPreceding, -1)
    w_local = Window.partitionBy("__slice", *group).orderBy(*ord_names).rowsBetween(*frame)
    local = sliced.withColumn("__local", F.coalesce(F.sum("__val").over(w_local), F.lit(0)))
    totals = sliced.groupBy("__slice", *group).agg(F.sum("__val").alias("__total"))
    w_prev = Window.partitionBy(*group).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__slice", *group, F.coalesce(F.sum("__total").over(w_prev), F.lit(0)).alias("__off"))
    joined = local.join(offsets, ["__slice", *group])
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], (F.col("__off") + F.col("__local")).alias(out))


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], out: str) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its group in ``order``
    (a total order), computed as a distributed running count."""
    return running_sum(df, group, order, F.lit(1).cast("long"), out, inclusive=True)
