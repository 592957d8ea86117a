"""Score what lands and publish every prediction exactly once.

A micro-batch first stores its scores, then publishes them by landing, and last writes its
part of the ledger. Whatever was done before a stop is done again after the restart, with
the same rows, and replaces itself; the ledger has a landing only once it is in all sinks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscore.operators.fit import FeatureSpec
from tabscore.operators.model import LinearModel, score_linear
from tabscore.plans.churn import KEY, RAW_FIELDS, featurize
from tabscore.plans.csv_intake import left_out_reason
from tabscore.sinks.files import Sinks
from tabscore.sinks.landings import publish_landings
from tabscore.sources.csv_files import csv_records
from tabscore.streaming.arrival import SCORE_SCHEMA
from tabscore.streaming.intake import BATCH, foreach_batch, raw_stream, read_batches, write_batch_partition

PUBLISHED, SKIPPED = "published", "skipped"
LEDGER_SCHEMA = T.StructType([
    T.StructField("landing_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("n_flagged", T.LongType()),
])


def _scored(raw: DataFrame, model: LinearModel, path: str, batch_id: int, spec: FeatureSpec | None = None) -> DataFrame:
    """The scores of each landing in ``raw`` as a batch of its own, stored for this micro-batch."""
    feats = featurize(raw, spec, batch=["landing_id"], materialize=spec is None)
    write_batch_partition(score_linear(feats, model, key=["landing_id", KEY]), path, batch_id)
    return read_batches(raw.sparkSession, path, SCORE_SCHEMA).where(F.col(BATCH) == batch_id).drop(BATCH)


def publish_on_arrival(spark: SparkSession, source: str, checkpoint: str, output: str, model: LinearModel, sinks: Sinks,
                       files_per_trigger: int | None = None, trigger_once: bool = True,
                       publish: Callable[[DataFrame, Sinks], None] = publish_landings) -> DataFrame:
    """Score raw landings, one file each, as they land, and publish each once.

    Returns the ledger, a row per landing: ``status`` published, or skipped where its path
    had landed before, with the rows it added to the table and how many are flagged."""
    ledger = f"{output.rstrip('/')}/ledger"

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        landings = batch.groupBy("source_file", "landing_id").agg(F.min("landed_at").alias("t"))
        first = landings.groupBy("source_file").agg(F.min_by("landing_id", F.struct("t", "landing_id")).alias("landing_id"))
        if batch_id > 0:
            earlier = read_batches(session, ledger, LEDGER_SCHEMA).where((F.col(BATCH) < batch_id) & (F.col("status") == PUBLISHED))
            first = first.join(earlier, "source_file", "left_anti")
        scores = _scored(batch.join(first.select("landing_id"), "landing_id", "left_semi"), model, f"{output.rstrip('/')}/scores", batch_id)
        publish(scores, sinks)
        counts = scores.groupBy("landing_id").agg(F.count("*").alias("n_rows"), F.count_if(F.col("prediction") == 1).alias("n_flagged"))
        status = F.when(F.col("n_rows").isNull(), SKIPPED).otherwise(PUBLISHED)
        write_batch_partition(landings.join(counts, "landing_id", "left").select(
            "landing_id", "source_file", status.alias("status"), F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
            F.coalesce("n_flagged", F.lit(0)).alias("n_flagged")), ledger, batch_id)

    foreach_batch(raw_stream(spark, source, files_per_trigger=files_per_trigger), step, checkpoint, trigger_once)
    return read_batches(spark, ledger, LEDGER_SCHEMA).drop(BATCH, "source_file")


def score_csv_on_arrival(files: DataFrame, to_blocks: Callable[[DataFrame], DataFrame], checkpoint: str, output: str, model: LinearModel,
                         sinks: Sinks, spec: FeatureSpec | None = None, trigger_once: bool = True,
                         publish: Callable[[DataFrame, Sinks], None] = publish_landings) -> DataFrame:
    """Score CSV files as they land, each as a batch of its own and read by its own header.

    ``files`` is a stream whose micro-batches ``to_blocks`` turns into the blocks of whole
    files, with ``landing_id``, ``source_file`` and ``landed_at``. Files that lack a field and
    records that do not match their header go to the table ``quarantine`` with the reason.
    Returns all scores so far, one row per ``landing_id`` and customer."""
    base = output.rstrip("/")

    def step(batch: DataFrame, batch_id: int) -> None:
        records = csv_records(to_blocks(batch), "landing_id", RAW_FIELDS).withColumn("reason", left_out_reason())
        write_batch_partition(records, f"{base}/records", batch_id)
        records = read_batches(batch.sparkSession, f"{base}/records", records.schema).where(F.col(BATCH) == batch_id).drop(BATCH)
        write_batch_partition(records.where("reason is not null"), f"{base}/quarantine", batch_id)
        publish(_scored(records.where("reason is null and line_no > 1"), model, f"{base}/scores", batch_id, spec), sinks)

    foreach_batch(files, step, checkpoint, trigger_once)
    return read_batches(files.sparkSession, f"{base}/scores", SCORE_SCHEMA).drop(BATCH)
