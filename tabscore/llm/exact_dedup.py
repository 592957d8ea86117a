"""Exact duplicates among documents that keep arriving, by a state that never forgets.

Documents stream in as files. A keyed state on disk holds for every text seen so far its
digest, how many documents have it, and which of them stays: its identifier and where its
content lies. The state has no expiry, so a text that comes back after years is still a
copy, and a later call reads only the files that have landed since.

A digest met before is only a hint. The full bytes of all texts with such a digest are
compared, and different texts with one digest are kept apart.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.llm.workspace import Workspace

#: Text read by one micro-batch; a job that stops loses no more than that.
BATCH_BYTES = 1 << 40

#: State on disk in every executor, its changes saved with the checkpoint; no space is taken ahead.
_STATE_STORE = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.boundedMemoryUsage": "true",
    "rocksdb.allowFAllocate": "false",
}
#: Documents of one text from which on they are dealt out over many tasks.
_MANY = 1000
#: Bits of the filter that keeps texts of no other document out of the comparison.
_FILTER_BITS = 24


def normalised(text: Column) -> Column:
    """The text with A to Z in lower case and nothing else changed; empty for NULL."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _as_pattern(path: str) -> str:
    """The path as a pattern of its own: streams take folders and patterns, not files."""
    path = path.rstrip("/")
    return path if any(c in path for c in "*?[{") else f"{path[:-1]}[{path[-1]}]"


def remember(spark: SparkSession, source: str, folder: str, id_col: str = "doc_id", text_col: str = "text",
             digest: Callable[[Column], Column] = sha256, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Take the Parquet files under ``source`` that ``folder``'s state has not seen into it.

    Returns the state: ``digest``, ``copies`` (documents with it) and ``retained``, the
    ``id``, ``file`` and ``row`` of the document that stays. It has the largest id; rows
    without id stay only if no other has their text."""
    session = spark.newSession()
    for name, value in _STATE_STORE.items():
        session.conf.set(f"spark.sql.streaming.stateStore.{name}", value)
    arriving = (session.readStream.schema(spark.read.parquet(source).schema).option("maxBytesPerTrigger", str(batch_bytes))
                .parquet(_as_pattern(source)))
    place = F.struct(F.col(f"`{id_col}`").cast("long").alias("id"), F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.row_index").alias("row"))
    state = arriving.groupBy(digest(normalised(F.col(f"`{text_col}`"))).alias("digest")).agg(
        F.count("*").alias("copies"), F.max(place).alias("retained"))

    def changed(entries: DataFrame, batch: int) -> None:
        entries.write.mode("overwrite").parquet(f"{folder}/entries/batch={batch}")

    (state.writeStream.outputMode("update").foreachBatch(changed).option("checkpointLocation", f"{folder}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    # An entry only ever grows, so the last one of a digest is also the largest.
    return (spark.read.schema(state.schema).parquet(f"{folder}/entries").groupBy("digest")
            .agg(F.max(F.struct("copies", "retained")).alias("last")).select("digest", "last.*"))


def _maybe_among(rows: DataFrame, hits: DataFrame) -> DataFrame:
    """The rows whose digest is in ``hits``, and a few others. The filter holds at most
    2^18 numbers of 64 bits, however many hits there are."""
    slot = F.pmod(F.xxhash64("digest"), F.lit(1 << _FILTER_BITS))
    word, bit = F.shiftright(slot, 6).alias("word"), slot.bitwiseAND(63).cast("int")
    filled = hits.select(word, bit.alias("bit")).groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    return rows.withColumns({"word": word, "bit": bit}).join(F.broadcast(filled), "word").where(F.getbit("bits", F.col("bit")) == 1)


def _with_entries(rows: DataFrame, hits: DataFrame) -> DataFrame:
    """The rows with the ``entry`` of their digest, NULL where ``hits`` has none.

    Only entries of very many documents are sent to every task. All others are sorted and
    merged with the rows, so the driver's memory does not depend on how many there are;
    rows that have their entry already are spread by their number there."""
    entry = F.struct("copies", "retained")
    many = hits.where(F.col("copies") >= _MANY).select("digest", entry.alias("large"))
    few = hits.where(F.col("copies") < _MANY).select("digest", F.lit(-1).cast("long").alias("spread"), entry.alias("small"))
    spread = F.when(F.col("large").isNull(), F.lit(-1)).otherwise(F.col("row")).cast("long")
    return (rows.join(F.broadcast(many), "digest", "left").withColumn("spread", spread)
            .join(few.hint("merge"), ["digest", "spread"], "left").withColumn("entry", F.coalesce("large", "small")))


def exact_groups(spark: SparkSession, source: str, space: Workspace, state_folder: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text", digest: Callable[[Column], Column] = sha256, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Every document under ``source`` with the one that stays of those with its text:
    ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Texts are equal if only the case of A to Z differs; NULL counts as empty. Of equal
    texts the largest id stays, and of rows that repeat it exactly one. Documents without
    id can be copies too; ``keep_id`` is NULL where such a one stays. With a
    ``state_folder`` of an earlier call, files seen then are not read into the state again."""
    docs = spark.read.parquet(source)
    if not docs.inputFiles():
        return spark.createDataFrame([], "doc_id long, keep_id long, group_size long, kept boolean, digest binary")
    text = normalised(F.col(f"`{text_col}`"))
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), digest(text).alias("digest"), text.alias("text"),
                       F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    seen = remember(spark, source, state_folder or f"{space.root}/state", id_col, text_col, digest, batch_bytes)
    hits = space.store(seen.where("copies > 1"), "hits")

    # Copies fall together before any shuffle; a digest left with several texts is shared.
    texts = _maybe_among(rows, hits).select("digest", "text").distinct()
    shared = space.store(texts.groupBy("digest").count().where("count > 1").select("digest"), "shared-digests")
    grouped = _with_entries(rows, hits).select(
        "doc_id", F.when(F.col("entry").isNull(), F.col("doc_id")).otherwise(F.col("entry.retained.id")).alias("keep_id"),
        F.coalesce("entry.copies", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce((F.col("file") == F.col("entry.retained.file")) & (F.col("row") == F.col("entry.retained.row")), F.lit(True)).alias("kept"),
        "digest")
    if shared.isEmpty():
        return grouped
    apart = rows.join(shared, "digest", "left_semi")
    texts = space.store(apart.groupBy("digest", "text").agg(
        F.count("*").alias("group_size"), F.max(F.struct("doc_id", "file", "row")).alias("stays")), "texts-apart")
    return grouped.join(shared, "digest", "left_anti").select(*grouped.columns).unionByName(
        apart.join(texts, ["digest", "text"]).select(
            "doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size",
            ((F.col("file") == F.col("stays.file")) & (F.col("row") == F.col("stays.row"))).alias("kept"), "digest"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of all with the same text."""
    found = exact_groups(spark, f"{data_dir.rstrip('/')}/documents.parquet", Workspace(spark, "exact-groups"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
