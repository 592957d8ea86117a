"""Pairwise statistics of many numeric columns in one pass.

Each task reduces its rows to small co-moment matrices with NumPy (one matrix
product per Arrow batch); Spark then sums the per-task matrices. The shuffle carries
one row per task, whatever the number of rows, and NULLs are handled pairwise: a
pair's statistics use exactly the rows where both columns are present.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_STATS = ("n", "ma", "mb", "saa", "sab", "mina", "maxa")


def _partial_moments(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, sa, saa, sab = (np.zeros((k, k)) for _ in range(4))
        mina, maxa = np.full((k, k), np.inf), np.full((k, k), -np.inf)
        offset = np.full(k, np.nan)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = pdf.to_numpy(dtype="float64", na_value=np.nan)
            m = ~np.isnan(x)
            mf = m.astype("float64")
            # values are summed as distances from the column's first one, so large values keep their digits
            first = x[m.argmax(axis=0), np.arange(k)]
            offset = np.where(np.isnan(offset), first, offset)
            xz = np.where(m, x - offset, 0.0)
            # entry [i, j] is over rows where both column i and column j are present
            n += mf.T @ mf
            sa += xz.T @ mf
            saa += (xz * xz).T @ mf
            sab += xz.T @ xz
            low, high = np.where(m, x, np.inf), np.where(m, x, -np.inf)
            whole = m.all(axis=0)  # only columns with gaps need a look at their own rows
            mina[:, whole] = np.minimum(mina[:, whole], low.min(axis=0)[:, None])
            maxa[:, whole] = np.maximum(maxa[:, whole], high.max(axis=0)[:, None])
            for j in np.flatnonzero(~whole & m.any(axis=0)):
                mina[:, j] = np.minimum(mina[:, j], low[m[:, j]].min(axis=0))
                maxa[:, j] = np.maximum(maxa[:, j], high[m[:, j]].max(axis=0))
        if n.any():
            rows = np.maximum(n, 1)
            mean = np.where(n > 0, np.nan_to_num(offset)[:, None] + sa / rows, 0.0)
            stats = (n, mean, mean.T, saa - sa * sa / rows, sab - sa * sa.T / rows, mina, maxa)
            yield pd.DataFrame({s: [v.ravel()] for s, v in zip(_STATS, stats, strict=True)})
    return run


def pairwise_moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """For every ordered pair (i, j) of ``cols``: n (rows with both present) and, over
    those rows, the summed squared distances of x_i from its mean (saa), the summed products
    of both columns' distances (sab), and min and max of x_i. One row per pair; columns
    i, j, n, saa, sab, mina, maxa."""
    k = len(cols)
    schema = T.StructType([T.StructField(s, T.ArrayType(T.DoubleType())) for s in _STATS])
    partial = df.select(*[F.col(f"`{c}`").cast("double") for c in cols]).mapInPandas(
        _partial_moments(k), schema
    )
    cells = partial.select(F.posexplode(F.arrays_zip(*[F.col(s) for s in _STATS])).alias("pos", "v")).select("pos", "v.*")
    # The tasks' means are close to each other, so their distances from one of them are summed.
    pair = Window.partitionBy("pos")
    some = F.col("n") > 0
    apart = cells.select(
        "*", *[F.when(some, F.col(m) - F.max(F.when(some, F.col(m))).over(pair)).otherwise(0.0).alias(d)
               for m, d in (("ma", "da"), ("mb", "db"))])
    total = apart.groupBy("pos").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("da")).alias("sda"), F.sum(F.col("n") * F.col("db")).alias("sdb"),
        F.sum(F.col("saa") + F.col("n") * F.col("da") * F.col("da")).alias("saa"),
        F.sum(F.col("sab") + F.col("n") * F.col("da") * F.col("db")).alias("sab"),
        F.min("mina").alias("mina"), F.max("maxa").alias("maxa"),
    )
    rows = F.greatest("n", F.lit(1.0))
    return total.select(
        (F.col("pos") / k).cast("int").alias("i"), (F.col("pos") % k).cast("int").alias("j"), F.col("n").cast("long").alias("n"),
        (F.col("saa") - F.col("sda") * F.col("sda") / rows).alias("saa"),
        (F.col("sab") - F.col("sda") * F.col("sdb") / rows).alias("sab"), "mina", "maxa",
    )


def pearson_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every unordered pair of ``cols`` (first before second
    in the given order) over the rows where both are present: feature_a, feature_b,
    n_pairs, correlation (NULL with fewer than two rows or a constant column)."""
    cols = list(cols)
    mom = pairwise_moments(df, cols)
    a = mom.alias("a")
    b = mom.select(F.col("i").alias("bi"), F.col("j").alias("bj"), F.col("saa").alias("sbb"),
                   F.col("mina").alias("minb"), F.col("maxa").alias("maxb"))
    pairs = a.filter(F.col("i") < F.col("j")).join(
        b, (F.col("i") == F.col("bj")) & (F.col("j") == F.col("bi"))
    )
    constant = (F.col("mina") == F.col("maxa")) | (F.col("minb") == F.col("maxb"))
    r = F.try_divide(F.col("sab"), F.sqrt(F.greatest("saa", F.lit(0.0))) * F.sqrt(F.greatest("sbb", F.lit(0.0))))
    names = F.array(*[F.lit(c) for c in cols])
    return pairs.select(
        F.element_at(names, F.col("i") + 1).alias("feature_a"),
        F.element_at(names, F.col("j") + 1).alias("feature_b"),
        F.col("n").alias("n_pairs"),
        F.when((F.col("n") >= 2) & ~constant, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
        .alias("correlation"),
    )
