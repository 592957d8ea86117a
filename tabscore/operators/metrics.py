"""Score monitoring and evaluation: histograms, drift, ROC AUC, confusion counts,
calibration and threshold sweeps. All are aggregations; the only windows run over
already-aggregated tables with at most ten rows per group (histogram bins)."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabscore.operators.rank import running_sum

N_BINS = 10
EMPTY_BIN_SHARE = 0.0001


def probability_bin(p: Column | str, n_bins: int = N_BINS) -> Column:
    """Equal-width bin of a probability in [0, 1]: floor(n * p), with 1.0 in the last."""
    p = F.col(p) if isinstance(p, str) else p
    return F.least(F.floor(p * F.lit(n_bins)), F.lit(n_bins - 1)).cast("int")


def histogram_bins(df: DataFrame, group: str, prob: str) -> DataFrame:
    """Per group and bin (non-NULL probabilities only): n_rows and share of the
    group's scored rows."""
    counted = (df.filter(F.col(prob).isNotNull())
               .groupBy(group, probability_bin(prob).alias("bin"))
               .agg(F.count(F.lit(1)).alias("n_rows")))
    total = F.sum("n_rows").over(Window.partitionBy(group))
    return counted.select(group, "bin", "n_rows", (F.col("n_rows") / total).alias("share"))


def psi_against_baseline(df: DataFrame, group: str, time: str, prob: str,
                         time_of: Callable[[Column], Column]) -> DataFrame:
    """Population stability index of every group's bin shares against the earliest
    group (by ``time``, then ``group``) having a score; a bin absent from either side
    counts as share 0.0001. ``time_of`` gives a group's time from its key, evaluated
    once per group. The baseline itself is not reported."""
    scored = df.filter(F.col(prob).isNotNull())
    counted = scored.groupBy(group, probability_bin(prob).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))
    runs = counted.groupBy(group).agg(F.sum("n").alias("n_scored")).withColumn(time, time_of(F.col(group)))
    baseline = runs.agg(F.min_by(group, F.struct(time, group))).scalar()
    grid = runs.select(group, time, "n_scored", F.explode(F.sequence(F.lit(0), F.lit(N_BINS - 1))).alias("bin"))
    shares = grid.join(counted.select(group, "bin", "n"), [group, "bin"], "left").select(
        group, time, "n_scored", "bin",
        F.coalesce(F.col("n") / F.col("n_scored"), F.lit(EMPTY_BIN_SHARE)).alias("a"),
    )
    base = shares.filter(F.col(group) == baseline).select("bin", F.col("a").alias("b"))
    psi = shares.filter(F.col(group) != baseline).join(F.broadcast(base), "bin")
    return psi.groupBy(group).agg(
        F.first(time).alias(time),
        F.first("n_scored").cast("long").alias("n_scored"),
        F.sum((F.col("a") - F.col("b")) * F.log(F.col("a") / F.col("b"))).alias("psi"),
    )


def auc_by_group(df: DataFrame, group: Sequence[str], score: str, label: str) -> DataFrame:
    """Exact ROC AUC per group (ties count half): for each group, the share of
    (positive, negative) pairs ranked correctly. Rows are first counted per (group,
    score value); a distributed running count of negatives per group then gives every
    positive's number of lower-scored negatives, so no pairs are ever formed and no
    group's scores need to fit in one task."""
    group = list(group)
    per_score = df.groupBy(*group, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )
    ranked = running_sum(per_score, group, [F.col(score)], F.col("neg"), "neg_below", inclusive=False)
    won = F.col("pos") * (F.col("neg_below") + F.col("neg") * F.lit(0.5))
    out = ranked.groupBy(*group).agg(
        F.sum("pos").cast("long").alias("n_pos"),
        F.sum("neg").cast("long").alias("n_neg"),
        F.sum(won).alias("won"),
    )
    return out.filter((F.col("n_pos") > 0) & (F.col("n_neg") > 0)).select(
        *group, "n_pos", "n_neg",
        (F.col("won") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"),
    )


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den)


def threshold_sweep(pairs: DataFrame, prob: str, actual: str, thresholds: Sequence[float]) -> DataFrame:
    """Precision, recall and F1 at each threshold (flagged when prob > t strictly),
    all thresholds in one aggregation pass."""
    aggs = []
    for i, t in enumerate(thresholds):
        flagged = F.col(prob) > F.lit(float(t))
        aggs += [
            F.count_if(flagged & (F.col(actual) == 1)).alias(f"tp{i}"),
            F.count_if(flagged & (F.col(actual) == 0)).alias(f"fp{i}"),
            F.count_if(~flagged & (F.col(actual) == 1)).alias(f"fn{i}"),
        ]
    wide = pairs.agg(*aggs)
    rows = []
    for i, t in enumerate(thresholds):
        tp, fp, fn = F.col(f"tp{i}"), F.col(f"fp{i}"), F.col(f"fn{i}")
        prec, rec = ratio(tp, tp + fp), ratio(tp, tp + fn)
        f1 = F.when(prec.isNotNull() & rec.isNotNull() & ((prec + rec) > 0),
                    F.lit(2.0) * prec * rec / (prec + rec))
        rows.append(F.struct(F.lit(float(t)).alias("threshold"), tp.alias("tp"), fp.alias("fp"),
                             fn.alias("fn"), prec.alias("precision"), rec.alias("recall"), f1.alias("f1")))
    return wide.select(F.inline(F.array(*rows)))
