"""Jobs over the landing manifest (landed_files) and the lines each landing
delivered. The manifest has one row per landing; raw lines are reduced to one row per
landing (or per day and customer) before they meet it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.functions.time import utc_date
from tabscore.session import read_table

KEY = "customerID"


def landing_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC landing day: landings, bytes, raw lines delivered and distinct
    customers among them (0 when a day's landings delivered no lines)."""
    files = read_table(spark, data_dir, "landed_files").select(
        "landing_id", "size_bytes", utc_date("landed_at").alias("landing_day"))
    per_day = files.groupBy("landing_day").agg(
        F.count(F.lit(1)).alias("n_landings"), F.sum("size_bytes").alias("total_bytes"))
    raw = read_table(spark, data_dir, "churn_raw").select("landing_id", KEY)
    # Lines first reduced to (landing, customer) counts, then placed on their day.
    per_landing_cust = raw.groupBy("landing_id", KEY).agg(F.count(F.lit(1)).alias("n"))
    placed = per_landing_cust.join(files.select("landing_id", "landing_day"), "landing_id")
    lines = placed.groupBy("landing_day").agg(
        F.sum("n").alias("n_rows"), F.count_distinct(KEY).alias("n_customers"))
    out = per_day.join(lines, "landing_day", "left")
    return out.select(
        "landing_day", "n_landings", F.col("total_bytes").cast("long").alias("total_bytes"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.col("n_customers"), F.lit(0)).cast("long").alias("n_customers"),
    )


LANDING_VOLUME_BY_DAY_SQL = """WITH f AS (SELECT *, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landing_day FROM landed_files),
d AS (SELECT landing_day, count(*) AS n_landings, CAST(sum(size_bytes) AS BIGINT) AS total_bytes FROM f GROUP BY ALL),
r AS (SELECT f.landing_day, count(*) AS n_rows, count(DISTINCT r.customerID) AS n_customers
      FROM churn_raw r JOIN f USING (landing_id) GROUP BY ALL)
SELECT landing_day, n_landings, total_bytes, coalesce(n_rows, 0) AS n_rows, coalesce(n_customers, 0) AS n_customers
FROM d LEFT JOIN r USING (landing_day)"""


def reconcile_landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manifest row: declared rows against lines actually received (rows and
    distinct line numbers) and a status of no_manifest, match or mismatch."""
    files = read_table(spark, data_dir, "landed_files")
    raw = read_table(spark, data_dir, "churn_raw")
    per_line = raw.groupBy("landing_id", "line_no").agg(F.count(F.lit(1)).alias("c"))
    got = per_line.groupBy("landing_id").agg(
        F.sum("c").alias("actual_rows"), F.count(F.lit(1)).alias("distinct_lines"))
    out = files.join(got, "landing_id", "left").select(
        "landing_id", "object_key", "declared_rows",
        F.coalesce(F.col("actual_rows"), F.lit(0)).cast("long").alias("actual_rows"),
        F.coalesce(F.col("distinct_lines"), F.lit(0)).cast("long").alias("distinct_lines"),
    )
    status = (F.when(F.col("declared_rows").isNull(), "no_manifest")
              .when(F.col("declared_rows") == F.col("distinct_lines"), "match").otherwise("mismatch"))
    return out.withColumn("status", status)


RECONCILE_LANDING_MANIFEST_SQL = """WITH g AS (SELECT landing_id, count(*) AS actual_rows, count(DISTINCT line_no) AS distinct_lines
           FROM churn_raw GROUP BY landing_id)
SELECT landing_id, object_key, declared_rows, coalesce(actual_rows, 0) AS actual_rows,
       coalesce(distinct_lines, 0) AS distinct_lines,
       CASE WHEN declared_rows IS NULL THEN 'no_manifest'
            WHEN declared_rows = coalesce(distinct_lines, 0) THEN 'match' ELSE 'mismatch' END AS status
FROM landed_files LEFT JOIN g USING (landing_id)"""


def overwritten_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object keys that landed more than once: landings, the first landing (earliest,
    ties by smaller id) and the first and last landing times."""
    files = read_table(spark, data_dir, "landed_files")
    agg = files.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("n_landings"),
        F.min_by("landing_id", F.struct("landed_at", "landing_id")).alias("first_landing_id"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return agg.filter(F.col("n_landings") > 1)


OVERWRITTEN_OBJECTS_SQL = """SELECT object_key, count(*) AS n_landings, arg_min(landing_id, (landed_at, landing_id)) AS first_landing_id,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM landed_files GROUP BY object_key HAVING count(*) > 1"""
