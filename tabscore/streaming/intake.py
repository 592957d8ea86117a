"""Structured Streaming jobs over raw lines as landed files arrive.

Every job reads a folder of landed files with a fixed schema in arrival order, one file
per micro-batch or, where the result does not depend on that, as many as have landed, and
keeps its progress in a checkpoint folder, so a stopped job resumes where it stopped.
Results go to tables in an output folder:

* Per-day landing counts use Spark's state store and are written per micro-batch,
  partition ``batch_id``, replacing that partition on replay; the current result is the
  latest row per key across partitions. The latest record per customer is merged into a
  stored table with one row per key. The watermarked extraction-day count hands its largest event time from
  one micro-batch to the next, so its late-data rule is exact.
* First-seen keys (from the state store too) and the quarantine are one partition per
  micro-batch, so a replayed micro-batch overwrites its own output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscore.functions.text import parse_float32
from tabscore.functions.time import MICROS_PER_DAY, utc_day_start
from tabscore.operators.history import latest_per_key_by
from tabscore.plans.churn import KEY, LATEST_ORDER, LINE_KEY, RAW_SCHEMA, distinct_lines
from tabscore.plans.validation import CHECKED_COLUMNS, failing_rows
from tabscore.sinks.keyed import KeyedTable

BATCH = "batch_id"

#: Bytes of landed files in one micro-batch where their number is not given.
BATCH_BYTES = 4 << 30

#: For counts of a few rows per landing: every part of a state is opened and saved in each micro-batch.
FEW_PARTS = {"spark.sql.shuffle.partitions": "2"}

#: For state that grows with the customers: on each executor's disk, not in its memory.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def raw_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType = RAW_SCHEMA,
    fmt: str = "parquet",
    files_per_trigger: int | None = 1,
) -> DataFrame:
    """Landed raw files under ``path`` as a stream, ``files_per_trigger`` files per
    micro-batch in arrival (modification time) order; with None all that have landed, up to
    ``BATCH_BYTES``, so that a backlog of many small files takes few micro-batches. Files
    overwritten in place are not read again."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return spark.readStream.format(fmt).schema(schema).option(*limit).load(path)


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` of ``path``, replacing
    only that partition (a replayed micro-batch overwrites its own rows). The number stands
    in the folder's name alone: as a column it would make each micro-batch a new plan to compile."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All micro-batch partitions written by :func:`write_batch_partition`."""
    full = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])
    return spark.read.schema(full).parquet(path)


def run_stream(writer, checkpoint: str, trigger_once: bool = True):
    """Start a prepared ``writeStream`` with its checkpoint; with ``trigger_once`` it
    processes what has landed and stops (availableNow), else it polls every 10 s."""
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger_once else w.trigger(processingTime="10 seconds")
    q = w.start()
    if trigger_once:
        q.awaitTermination()
    return q


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Session settings for the streams started inside, which keep them; the session itself
    gets its own back."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def foreach_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                  trigger_once: bool = True):
    return run_stream(stream.writeStream.foreachBatch(fn), checkpoint, trigger_once)


# --- per-day intake counts ------------------------------------------------------------

DAY_COUNT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("landing_id", T.LongType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("n_null_keys", T.LongType()),
])


def landing_day_counts(spark: SparkSession, source: str, checkpoint: str, output: str,
                       trigger_once: bool = True) -> DataFrame:
    """Running per-UTC-day intake counts: rows, NULL-key rows and landings. The state
    holds one row per (day, landing); each micro-batch's updated rows are written to
    ``output``. Returns the current counts per day."""
    stream = raw_stream(spark, source)
    counts = stream.groupBy(utc_day_start("landed_at").alias("window_start"), "landing_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(KEY).isNull()).alias("n_null_keys"),
    )
    with settings(spark, FEW_PARTS):
        run_stream(counts.writeStream.outputMode("update").foreachBatch(
            lambda df, bid: write_batch_partition(df, output, bid)), checkpoint, trigger_once)
    return current_day_counts(spark, output)


def current_day_counts(spark: SparkSession, output: str) -> DataFrame:
    rows = read_batches(spark, output, DAY_COUNT_SCHEMA)
    latest = latest_per_key_by(rows, ["window_start", "landing_id"], [F.col(BATCH)],
                               ["n_rows", "n_null_keys"])
    return latest.groupBy("window_start").agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.sum("n_null_keys").cast("long").alias("n_null_keys"),
        F.count(F.lit(1)).alias("n_landings"),
    )


WINDOW_COUNT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("max_event", T.TimestampType()),
])

WATERMARK_DELAY_MICROS = 3 * MICROS_PER_DAY


def extract_day_counts(spark: SparkSession, source: str, checkpoint: str, output: str,
                       trigger_once: bool = True) -> DataFrame:
    """Records per UTC extraction day with a three-day watermark on extracted_at.

    The watermark of a micro-batch is the largest extracted_at of all earlier
    micro-batches minus three days (none for the first); a record whose day ends at
    or before it is dropped as too late. Spark's own watermark only promises not to
    drop data inside the delay, so the rule is applied exactly here: each micro-batch
    writes its kept days, with their counts and largest event times, as partition
    ``batch_id`` of ``output``. A day dropped as too late cannot hold the largest event time,
    so these partitions are all that a restart needs; later micro-batches read only the one
    before their own. Returns the current counts per day."""
    counts_path = f"{output.rstrip('/')}/counts"
    largest: dict[int, int | None] = {-1: None}  # micro-batch -> largest event time up to it, in microseconds

    def largest_before(batch_id: int) -> int | None:
        last = batch_id - 1
        if last not in largest:
            known = last - 1 in largest
            rows = (spark.read.schema(WINDOW_COUNT_SCHEMA).parquet(f"{counts_path}/{BATCH}={last}") if known
                    else read_batches(spark, counts_path, WINDOW_COUNT_SCHEMA).where(F.col(BATCH) <= last))
            found = [rows.agg(F.unix_micros(F.max("max_event"))).first()[0], largest.get(last - 1)]
            largest.clear()
            largest[last] = max((t for t in found if t is not None), default=None)
        return largest[last]

    def step(timed: DataFrame, batch_id: int) -> None:
        days = timed.groupBy(utc_day_start("extracted_at").alias("window_start")).agg(
            F.count(F.lit(1)).alias("n_rows"), F.max("extracted_at").alias("max_event"))
        earlier = largest_before(batch_id)
        if earlier is not None:
            days = days.filter(F.unix_micros("window_start") + MICROS_PER_DAY > earlier - WATERMARK_DELAY_MICROS)
        write_batch_partition(days, counts_path, batch_id)

    with settings(spark, FEW_PARTS):
        foreach_batch(raw_stream(spark, source).filter("extracted_at is not null"), step, checkpoint, trigger_once)
    rows = read_batches(spark, counts_path, WINDOW_COUNT_SCHEMA)
    return rows.groupBy("window_start").agg(F.sum("n_rows").cast("long").alias("n_rows"))


# --- keyed state ------------------------------------------------------------------

FIRST_SEEN_SCHEMA = T.StructType([
    T.StructField(KEY, T.StringType()),
    T.StructField("landing_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
])


def first_seen_customers(spark: SparkSession, source: str, checkpoint: str, output: str,
                         trigger_once: bool = True, files_per_trigger: int | None = None) -> DataFrame:
    """Emit each non-NULL customer key once, at the micro-batch where it first
    appears, with its first line (by landed_at, landing_id, line_no).

    The state store keeps each key's first line and the times of the first and the last
    micro-batch that had it. A key is new exactly while both are equal; no micro-batch reads
    what earlier ones have emitted. A replayed micro-batch keeps its time."""
    time = F.unix_micros(F.current_timestamp())
    keyed = raw_stream(spark, source, files_per_trigger=files_per_trigger).select(KEY, *LATEST_ORDER, time.alias("time"))
    seen = keyed.filter(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.min(F.struct(*LATEST_ORDER)).alias("f"), F.min("time").alias("a"), F.max("time").alias("b"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        new = batch.filter("a = b").select(KEY, "f.landing_id", "f.line_no", "f.landed_at")
        write_batch_partition(new, output, batch_id)

    with settings(spark, STATE_ON_DISK):
        run_stream(seen.writeStream.outputMode("update").foreachBatch(emit), checkpoint, trigger_once)
    return read_batches(spark, output, FIRST_SEEN_SCHEMA).drop(BATCH)


LATEST_STATE_SCHEMA = T.StructType([
    T.StructField(KEY, T.StringType()),
    T.StructField("landing_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("MonthlyCharges", T.DoubleType()),
])


def latest_customer_state(spark: SparkSession, source: str, checkpoint: str, output: str,
                          trigger_once: bool = True, files_per_trigger: int | None = None) -> DataFrame:
    """Keep the latest raw line per customer key (NULL keys share one row) as files land:
    each micro-batch is merged into the keyed table ``output``, where a line takes its
    key's place if it is later by (landed_at, landing_id, line_no). A replayed micro-batch
    holds nothing later and changes nothing. Returns the current table."""
    table = KeyedTable(spark, output, [KEY], LATEST_STATE_SCHEMA)
    columns = [f.name for f in LATEST_STATE_SCHEMA]
    order = [F.col(c) for c in (*LATEST_ORDER, "MonthlyCharges")]

    def newest(current: DataFrame, lines: DataFrame) -> DataFrame:
        return latest_per_key_by(current.unionByName(lines), [KEY], order, columns[1:])

    def merge(batch: DataFrame, batch_id: int) -> None:
        lines = batch.withColumn("MonthlyCharges", parse_float32(F.col("MonthlyCharges")))
        table.merge(lines.select(*columns), newest)

    foreach_batch(raw_stream(spark, source, files_per_trigger=files_per_trigger), merge, checkpoint, trigger_once)
    return table.read()


QUARANTINE_SCHEMA = T.StructType([
    T.StructField("landing_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField(KEY, T.StringType()),
    T.StructField("reasons", T.ArrayType(T.StringType())),
])


def quarantine_bad_lines(spark: SparkSession, source: str, checkpoint: str, output: str,
                         trigger_once: bool = True) -> DataFrame:
    """Validate lines as they land and append the failing ones, with their reasons,
    to the quarantine table ``output`` (one partition per micro-batch, replaced on
    replay). Copies of a line arrive in the same landing, so each line appears once. The
    rules are part of the stream, stated once and not for every micro-batch."""

    def emit(failing: DataFrame, batch_id: int) -> None:
        write_batch_partition(distinct_lines(failing).select(*CHECKED_COLUMNS), output, batch_id)

    foreach_batch(failing_rows(raw_stream(spark, source)), emit, checkpoint, trigger_once)
    return read_batches(spark, output, QUARANTINE_SCHEMA).drop(BATCH).dropDuplicates(LINE_KEY)
