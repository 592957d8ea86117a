"""Jobs on delivered CSV files: check them, and score customers from them directly."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.plans.churn import RAW_FIELDS
from tabscore.plans.scoring import PRODUCTION_MODEL, model, run_scoring, run_sinks, score_raw
from tabscore.session import new_run_dir, read_table
from tabscore.sources.csv_files import csv_records, table_blocks

log = logging.getLogger(__name__)

#: The free text that some files have besides the customer fields.
NOTE = "agent_note"


def delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered files in blocks, with the landing details of raw lines."""
    return table_blocks(read_table(spark, data_dir, "landed_csv").select(
        F.col("file_id").alias("landing_id"), F.col("path").alias("source_file"), "landed_at", "content"))


def left_out_reason(missing: str = "missing", aligned: str = "aligned") -> Column:
    """Why a record takes no part, NULL if it does: its file lacks a field, or its values
    do not match the header."""
    return F.when(F.size(missing) > 0, F.concat(F.lit("missing fields: "), F.array_join(missing, ", "))).when(
        ~F.col(aligned), "values do not match the header")


def score_landed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily scoring job on delivered CSV files, each read by its own header.

    Files that lack a field and records that do not fit their header go to a quarantine
    table with the reason; all others are one batch, scored and published."""
    root = new_run_dir(spark, "score_landed_csv")
    csv_records(delivered_files(spark, data_dir), "landing_id", RAW_FIELDS).withColumn("reason", left_out_reason()).write.parquet(f"{root}/records")
    records = spark.read.parquet(f"{root}/records")
    records.where("reason is not null").write.parquet(f"{root}/quarantine")
    batch = records.where("reason is null and line_no > 1")
    left_out = spark.read.parquet(f"{root}/quarantine").where("line_no > 1").count()
    rows = batch.count()
    log.info("CSV records: %d read, %d left out", rows + left_out, left_out)
    scored = score_raw(batch, model(spark, data_dir, PRODUCTION_MODEL))
    return run_scoring(scored, run_sinks(spark, "score_landed_csv"), dt.datetime.now(dt.timezone.utc), rows_read=rows + left_out)


def csv_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file the fields its header lacks, its records, and how many of them
    have more or fewer values than the header, to ask the producer for it again."""
    return csv_records(delivered_files(spark, data_dir), "landing_id", RAW_FIELDS).groupBy(F.col("landing_id").alias("file_id"), F.col("source_file").alias("path")).agg(
        F.first("missing").alias("missing_fields"), F.count_if(F.col("line_no") > 1).alias("n_records"), F.count_if(~F.col("aligned")).alias("n_misaligned"))

def load_delivered_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records of all delivered files into one raw table, each with the line on
    which it begins. Files and records left out go to a quarantine table with the reason,
    and a third table says how many were loaded and left out of each file."""
    root = new_run_dir(spark, "load_delivered_csv")
    records = csv_records(delivered_files(spark, data_dir), "landing_id", [*RAW_FIELDS, NOTE])
    records = records.withColumn("missing", F.array_remove("missing", NOTE)).withColumn("reason", left_out_reason())
    records.withColumn("part", F.when(F.col("reason").isNotNull(), "quarantine").when(F.col("line_no") == 1, "headers").otherwise("loaded")).write.partitionBy(
        "part").parquet(f"{root}/records")
    stored = spark.read.schema(records.schema.add("part", "string")).parquet(f"{root}/records")
    stored.where("line_no > 1").groupBy("landing_id", "source_file").agg(
        F.count_if(F.col("reason").isNull()).alias("loaded"), F.count_if(F.col("reason").isNotNull()).alias("left_out")).write.parquet(f"{root}/report")
    totals = spark.read.parquet(f"{root}/report").agg(F.sum("loaded").alias("loaded"), F.sum("left_out").alias("left_out")).first()
    log.info("CSV records: %s loaded, %s left out; tables under %s", totals["loaded"], totals["left_out"], root)
    return stored.where("part = 'loaded'").select(F.col("landing_id").alias("file_id"), "line_no", "source_file", "landed_at", *RAW_FIELDS, NOTE)


_WHOLE = r"\A-?(0|[1-9][0-9]*)\z"
_DECIMAL = r"\A-?(0|[1-9][0-9]*)\.[0-9]+\z"
#: Digits that a 64-bit floating point number always keeps.
_EXACT_DIGITS = 15


def infer_types(records: DataFrame, key: str) -> DataFrame:
    """Per file and column of ``csv_records`` (without declared fields) the narrowest type
    that keeps every value: ``int``, ``bigint``, ``double`` or ``string``, with the number
    of values and of those that are no plain numbers.

    Zeros in front, plus signs, spaces and exponents make text, so keys keep their form;
    so do columns without any value. One aggregate covers all columns."""
    values = records.where("aligned").select(F.col(f"`{key}`"), F.explode(F.arrays_zip(
        "names", F.coalesce("values", F.array_repeat(F.lit(None).cast("string"), F.size("names"))).alias("values"))).alias("cell")).select(
        key, F.col("cell.names").alias("column_name"), F.col("cell.values").alias("value"))
    value = F.col("value")
    whole, decimal = value.rlike(_WHOLE), value.rlike(_DECIMAL)
    number = F.when(whole & (F.length(value) <= 20), value).try_cast("decimal(20,0)")
    digits = F.length(F.regexp_replace(value, "[-.]", ""))

    def fits(bits: int) -> Column:
        return F.coalesce(number.between(F.lit(-2**(bits - 1)).cast("decimal(20,0)"), F.lit(2**(bits - 1) - 1).cast("decimal(20,0)")), F.lit(False))

    def every(test: Column) -> Column:
        return F.bool_and(F.when(value.isNotNull(), test))

    kind = F.when(every(fits(32)), "int").when(every(fits(64)), "bigint").when(
        every((whole | decimal) & (digits <= _EXACT_DIGITS)), "double").otherwise("string")
    return values.groupBy(key, "column_name").agg(
        kind.alias("inferred_type"), F.count("value").alias("n_values"), F.count_if(~whole & ~decimal).alias("n_text"))


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The narrowest safe type of every column of every delivered file."""
    return infer_types(csv_records(delivered_files(spark, data_dir), "landing_id"), "landing_id").withColumnRenamed("landing_id", "file_id")
