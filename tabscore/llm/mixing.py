"""Mixing sources to target weights, by thresholds on a hash of each document.

A source's documents are ordered by hash, which is as good as shuffled. Its words summed
by hash bucket show in which bucket the target is reached; only that bucket is divided
further. The document's hash against the threshold then decides, so nothing is sorted
and reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabscore.llm.workspace import Workspace
from tabscore.operators.rank import rank_within
from tabscore.session import read_table

#: What the mix holds, as a share of all words, and how often it may repeat a document.
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)

_BITS = 12
_LEVELS = 4


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, total_share: float = TOTAL_SHARE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to ``source_size`` and ``weight`` per source: shares of
    ``total_share`` times all sizes by weight, none above ``max_repeats`` times the
    source's size; what a source can't take goes to the others by weight."""
    full = F.col("source_size") * max_repeats
    rate = 0.0
    while True:
        met = full <= F.lit(rate) * F.col("weight")
        row = sources.agg(F.sum("source_size").alias("all"), F.sum(F.when(met, full)).alias("met"),
                          F.sum(F.when(~met, F.col("weight"))).alias("open")).first()
        if not row["open"]:
            break
        new = (total_share * (row["all"] or 0) - (row["met"] or 0)) / row["open"]
        if new <= rate * (1 + 1e-12):
            break
        rate = new
    return sources.withColumn("target", F.least(full, F.lit(rate) * F.col("weight")).cast("double"))


def source_key(source: Column) -> Column:
    """Names a source, also the one without a name, for joins."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def mix_thresholds(sizes: DataFrame, targets: DataFrame, space: Workspace) -> DataFrame:
    """The mix as one row per source, for ``times``, from rows with ``source_key``,
    ``hash`` (long) and ``size`` and the sources' targets.

    Each source's whole documents are taken as often as fits its target; the rest of the
    target goes to those with the lowest hash. A source without words has target 0, and
    its documents are taken once."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(1)
    budget = (targets.withColumn("whole", whole.cast("int"))
              .withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
              .withColumn("low", F.lit(0).cast("long")))
    for level in range(1, _LEVELS + 1):
        bucket = F.shiftrightunsigned("hash", 64 - level * _BITS)
        inside = sizes.join(budget.select("source_key", "low"), "source_key").withColumn("bucket", bucket)
        if level > 1:
            inside = inside.where(F.shiftrightunsigned("bucket", _BITS) == F.col("low"))
        sums = inside.groupBy("source_key", "bucket").agg(F.sum("size").alias("words"))
        before = F.coalesce(F.sum("words").over(
            Window.partitionBy("source_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        reached = (sums.withColumn("before", before).join(budget.select("source_key", "budget"), "source_key")
                   .where((F.col("before") <= F.col("budget")) & (F.col("budget") > 0))
                   .groupBy("source_key").agg(F.max_by(F.struct("bucket", "before"), "bucket").alias("at")))
        budget = space.store(
            budget.join(reached, "source_key", "left")
            .withColumn("low", F.coalesce("at.bucket", F.shiftleft("low", _BITS)))
            .withColumn("budget", F.col("budget") - F.coalesce("at.before", F.lit(0))).drop("at"), f"thresholds-{level}")
    # The last bucket, mostly one document, is taken if that comes nearer to the target.
    last = (sizes.join(budget, "source_key").where(_place("hash") == F.col("low")).groupBy("source_key")
            .agg(((F.sum("size") <= 2 * F.first("budget")) & (F.first("budget") > 0)).alias("last_too")))
    return space.store(budget.join(last, "source_key", "left").select(
        "source_key", "source_size", "target", "whole", "low", F.coalesce("last_too", F.lit(False)).alias("last_too")), "thresholds")


def _place(hash_col: str) -> Column:
    return F.shiftrightunsigned(hash_col, 64 - _LEVELS * _BITS)


def times(hash_col: str) -> Column:
    """How often the mix takes a document, given its hash and its source's thresholds.
    Documents with an equal hash are taken alike."""
    extra = (_place(hash_col) < F.col("low")) | ((_place(hash_col) == F.col("low")) & F.col("last_too"))
    return F.col("whole") + extra.cast("int")


def document_hash(doc_id: Column, text: Column) -> Column:
    """A hash of the id, or of the text where there is none."""
    return F.xxhash64(doc_id.cast("long"), F.when(doc_id.isNull(), text.cast("string")))


def _sized(docs: DataFrame, space: Workspace, id_col: str, text_col: str, source_col: str) -> DataFrame:
    source = F.col(f"`{source_col}`").cast("string")
    return space.store(docs.select(
        F.col(f"`{id_col}`").cast("long").alias("doc_id"), source.alias("source"),
        word_count(F.col(f"`{text_col}`").cast("string")).alias("size"),
        source_key(source).alias("source_key"), document_hash(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).alias("hash")), "sizes")


def _thresholds(sizes: DataFrame, space: Workspace, weights: tuple[int, ...]) -> DataFrame:
    sources = space.store(sizes.groupBy("source_key", "source").agg(F.sum("size").alias("source_size")), "sources")
    ranked = rank_within(sources, [], [F.col("source").isNull(), F.col("source")], "place")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    targets = source_targets(space.store(ranked.select("source_key", "source_size", weight.alias("weight")), "weights"))
    return mix_thresholds(sizes, space.store(targets, "targets"), space)


def document_mix(docs: DataFrame, space: Workspace, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                 weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` and ``times``
    of every document. Sources without a name are one source, the last in order. Empty
    texts have size 0. Documents that repeat an id are taken alike; so are copies of a text without id."""
    sizes = _sized(docs, space, id_col, text_col, source_col)
    return (sizes.join(_thresholds(sizes, space, weights), "source_key")
            .select("doc_id", "source", "size", "source_size", "target", times("hash").alias("times")))


def mixed(docs: DataFrame, space: Workspace, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
          weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as ``document_mix`` says. Texts
    meet the thresholds of their source and are not shuffled while these are few."""
    found = _thresholds(_sized(docs, space, id_col, text_col, source_col), space, weights)
    found = found.select(*[F.col(c).alias(c if c in ("whole", "low", "last_too") else f"__{c}") for c in found.columns])
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__row"), source_key(F.col(f"`{source_col}`")).alias("__source_key"),
                       document_hash(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).alias("__hash"))
    return (rows.join(found, "__source_key").withColumn("__times", times("__hash")).where("__times > 0")
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), "__times"))).select("__row.*"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    mix = document_mix(read_table(spark, data_dir, "documents"), Workspace(spark, "mixing"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source", "times")
