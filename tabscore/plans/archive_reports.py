"""Jobs over the history of archived prediction runs (the prediction_archive table,
which is also what the SQL predictions table holds).

A run is identified by its archive_key; its run time is the UTC stamp written in the
key. Per-customer results use aggregations (max_by over a run-time ordering) rather
than windows over a customer, so no customer's history has to sit in one task.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscore.functions.time import run_stamp, run_time_from_key
from tabscore.operators.history import latest_per_key_by, merge_latest
from tabscore.operators.metrics import histogram_bins, psi_against_baseline
from tabscore.operators import model as scoring_ops
from tabscore.session import new_run_dir, read_table
from tabscore.sinks.keyed import KeyedTable

log = logging.getLogger(__name__)

KEY = "customerID"
PRED_COLS = ["archive_key", "customerID", "prediction", "churn_probability"]


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_archive")


def with_run_time(archive: DataFrame) -> DataFrame:
    return archive.withColumn("run_at", run_time_from_key("archive_key"))


RUN_AT_SQL = ("make_timestamptz(CAST(substr(regexp_extract(archive_key, 'predictions_([0-9]{8}_[0-9]{6})', 1), 1, 4) AS INT), "
              "CAST(substr(regexp_extract(archive_key, 'predictions_([0-9]{8}_[0-9]{6})', 1), 5, 2) AS INT), "
              "CAST(substr(regexp_extract(archive_key, 'predictions_([0-9]{8}_[0-9]{6})', 1), 7, 2) AS INT), "
              "CAST(substr(regexp_extract(archive_key, 'predictions_([0-9]{8}_[0-9]{6})', 1), 10, 2) AS INT), "
              "CAST(substr(regexp_extract(archive_key, 'predictions_([0-9]{8}_[0-9]{6})', 1), 12, 2) AS INT), "
              "CAST(substr(regexp_extract(archive_key, 'predictions_([0-9]{8}_[0-9]{6})', 1), 14, 2) AS DOUBLE), 'UTC')")

# The latest prediction per customer: latest run, then larger probability (NULL
# lowest), then larger prediction.
LATEST_PRED_CTE = f"""arch AS (SELECT *, {RUN_AT_SQL} AS run_at FROM prediction_archive),
latest AS (
  SELECT customerID, run_at, prediction, churn_probability FROM arch WHERE customerID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customerID
                             ORDER BY run_at DESC, churn_probability DESC NULLS LAST, prediction DESC) = 1
)"""

# The latest outcome per customer (greatest observed_at).
LATEST_OUTCOME_CTE = """outc AS (
  SELECT * FROM churn_outcomes
  QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY observed_at DESC, churned DESC) = 1
)"""


# --- run summaries ------------------------------------------------------------------

def archive_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archived run: rows, distinct customers, positives, missing scores and the
    mean probability (NULL for a label-only run)."""
    runs = _archive(spark, data_dir).groupBy("archive_key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(KEY).alias("n_customers"),
        F.count_if(F.col("prediction") == 1).alias("n_positive"),
        F.count_if(F.col("churn_probability").isNull()).alias("n_null_probability"),
        F.avg("churn_probability").alias("mean_probability"),
    )
    # The run time is parsed once per run, after aggregation.
    return runs.select("archive_key", run_time_from_key("archive_key").alias("run_at"),
                       "n_rows", "n_customers", "n_positive", "n_null_probability",
                       "mean_probability")


ARCHIVE_RUN_SUMMARY_SQL = f"""SELECT archive_key, any_value({RUN_AT_SQL}) AS run_at, count(*) AS n_rows,
       count(DISTINCT customerID) AS n_customers, count(*) FILTER (WHERE prediction = 1) AS n_positive,
       count(*) FILTER (WHERE churn_probability IS NULL) AS n_null_probability,
       avg(churn_probability) AS mean_probability
FROM prediction_archive GROUP BY archive_key"""


def score_distribution_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and probability bin (ten equal bins, 1.0 in the last): rows and their
    share of the run's scored rows."""
    return histogram_bins(_archive(spark, data_dir), "archive_key", "churn_probability")


BIN_SQL = "CAST(least(floor(10 * churn_probability), 9) AS INTEGER)"

SCORE_DISTRIBUTION_BY_RUN_SQL = f"""WITH b AS (
  SELECT archive_key, {BIN_SQL} AS bin, count(*) AS n_rows FROM prediction_archive
  WHERE churn_probability IS NOT NULL GROUP BY ALL)
SELECT archive_key, bin, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY archive_key) AS share FROM b"""


def probability_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of each run's score histogram against the earliest
    scored run (absent bins count 0.0001)."""
    return psi_against_baseline(_archive(spark, data_dir), "archive_key", "run_at",
                                "churn_probability", run_time_from_key)


PROBABILITY_DRIFT_PSI_SQL = f"""WITH b AS (
  SELECT archive_key, {RUN_AT_SQL} AS run_at, {BIN_SQL} AS bin, count(*) AS n FROM prediction_archive
  WHERE churn_probability IS NOT NULL GROUP BY ALL),
runs AS (SELECT archive_key, any_value(run_at) AS run_at, sum(n) AS total FROM b GROUP BY archive_key),
base AS (SELECT archive_key FROM runs ORDER BY run_at, archive_key LIMIT 1),
bins AS (SELECT range AS bin FROM range(10)),
sh AS (
  SELECT r.archive_key, r.run_at, r.total, bins.bin,
         coalesce((SELECT n FROM b WHERE b.archive_key = r.archive_key AND b.bin = bins.bin) / r.total, 0.0001) AS a
  FROM runs r CROSS JOIN bins),
bs AS (SELECT bin, a AS b FROM sh WHERE archive_key = (SELECT archive_key FROM base))
SELECT archive_key, any_value(run_at) AS run_at, CAST(any_value(total) AS BIGINT) AS n_scored,
       sum((a - b) * ln(a / b)) AS psi
FROM sh JOIN bs USING (bin) WHERE archive_key <> (SELECT archive_key FROM base)
GROUP BY archive_key"""


def approx_probability_quantiles_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of the probabilities of each run
    (Greenwald-Khanna sketch, rank error within 0.1% of the run's count)."""
    arch = _archive(spark, data_dir).filter(F.col("churn_probability").isNotNull())
    q = F.percentile_approx("churn_probability", [0.1, 0.5, 0.9], 1000)
    return arch.groupBy("archive_key").agg(q.alias("q")).select(
        "archive_key", F.col("q")[0].alias("q10"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q90")
    )


def threshold_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archived row with a 0/1 label: probability strictly above 0.5; NULL or
    NaN probability gives 0."""
    arch = _archive(spark, data_dir)
    return arch.select("archive_key", KEY, "churn_probability",
                       scoring_ops.threshold_label("churn_probability", 0.5).alias("label"))


THRESHOLD_LABEL_SQL = """SELECT archive_key, customerID, churn_probability,
       CAST(CASE WHEN churn_probability > 0.5 AND NOT isnan(churn_probability) THEN 1 ELSE 0 END AS INTEGER) AS label
FROM prediction_archive"""


def rescore_archived_run(spark: SparkSession, data_dir: str, threshold: float = 0.4) -> DataFrame:
    """Per run (distinct rows): how many customers a new threshold would flag and how
    many labels would change."""
    arch = _archive(spark, data_dir).distinct()
    new = scoring_ops.threshold_label("churn_probability", threshold)
    return arch.groupBy("archive_key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("churn_probability").alias("n_scored"),
        F.count_if(F.col("prediction") == 1).alias("n_positive_stored"),
        F.count_if(F.col("churn_probability") > F.lit(threshold)).alias("n_positive_new"),
        F.count_if(~new.eqNullSafe(F.col("prediction"))).alias("n_changed"),
    )


RESCORE_ARCHIVED_RUN_SQL = """WITH d AS (SELECT DISTINCT * FROM prediction_archive)
SELECT archive_key, count(*) AS n_rows, count(churn_probability) AS n_scored,
       count(*) FILTER (WHERE prediction = 1) AS n_positive_stored,
       count(*) FILTER (WHERE churn_probability > 0.4) AS n_positive_new,
       count(*) FILTER (WHERE (CASE WHEN churn_probability > 0.4 THEN 1 ELSE 0 END) IS DISTINCT FROM prediction) AS n_changed
FROM d GROUP BY archive_key"""


# --- compaction, latest and current tables -----------------------------------------

def dedupe_prediction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prediction history without exact duplicate rows, rewritten as a compacted
    table in the shared folder."""
    compact = _archive(spark, data_dir).distinct()
    path = f"{new_run_dir(spark, 'prediction_history')}/compacted"
    compact.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*PRED_COLS)


DEDUPE_PREDICTION_HISTORY_SQL = "SELECT DISTINCT * FROM prediction_archive"


def latest_predictions(archive: DataFrame) -> DataFrame:
    """Each non-NULL customer's row in its latest run (ties: larger probability, NULL
    lowest, then larger prediction): customerID, run_at, prediction, probability."""
    arch = archive.filter(F.col(KEY).isNotNull())
    # Runs are ordered by the stamp text (it sorts in time order); the run time is
    # parsed only for the kept rows.
    latest = latest_per_key_by(
        arch, [KEY],
        order=[run_stamp("archive_key"), F.col("churn_probability").isNotNull(),
               F.col("churn_probability"), F.col("prediction")],
        values=["archive_key", "prediction", "churn_probability"],
    )
    return latest.select(KEY, run_time_from_key("archive_key").alias("run_at"),
                         "prediction", "churn_probability")


def latest_prediction_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most recent prediction over the whole run history."""
    return latest_predictions(_archive(spark, data_dir))


LATEST_PREDICTION_PER_CUSTOMER_SQL = f"WITH {LATEST_PRED_CTE} SELECT * FROM latest"


CURRENT_SCHEMA = T.StructType([
    T.StructField(KEY, T.StringType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("churn_probability", T.DoubleType()),
    T.StructField("first_run_at", T.TimestampType()),
    T.StructField("last_run_at", T.TimestampType()),
    T.StructField("n_runs", T.LongType()),
])


def current_predictions(spark: SparkSession, path: str) -> KeyedTable:
    """The stored table of every customer's current prediction."""
    return KeyedTable(spark, path, [KEY], CURRENT_SCHEMA)


def merge_runs(table: KeyedTable, archive: DataFrame) -> None:
    """Merge archived runs into the current predictions in run order, those of a calendar
    month together. A run that a customer's row has seen already doesn't change it; rows
    without a customer are skipped."""
    month = F.substring(run_stamp("archive_key"), 1, 6)
    runs = with_run_time(archive).filter(F.col(KEY).isNotNull())
    for (value,) in runs.select(month.alias("month")).distinct().orderBy("month").collect():
        table.merge(runs.filter(month.eqNullSafe(F.lit(value))), merge_latest)


def upsert_current_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-prediction table after merging every run in run order: latest
    values per customer, first and last run times and the number of runs holding it."""
    table = current_predictions(spark, new_run_dir(spark, "current-predictions"))
    merge_runs(table, _archive(spark, data_dir))
    return table.read()


UPSERT_CURRENT_PREDICTIONS_SQL = f"""WITH {LATEST_PRED_CTE},
agg AS (SELECT customerID, min(run_at) AS first_run_at, count(DISTINCT archive_key) AS n_runs
        FROM arch WHERE customerID IS NOT NULL GROUP BY customerID)
SELECT customerID, prediction, churn_probability, first_run_at, run_at AS last_run_at, n_runs
FROM latest JOIN agg USING (customerID)"""


def top_risk_customers(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` customers with the highest latest probability (ties by customerID in
    code-point order), ranked. Each task keeps its own top ``n`` before merging."""
    latest = latest_predictions(_archive(spark, data_dir)).filter(F.col("churn_probability").isNotNull())
    top = latest.orderBy(F.col("churn_probability").desc(), F.col(KEY).cast("binary").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("churn_probability").desc(), F.col(KEY).cast("binary")))
    return top.select(rank.cast("int").alias("rank"), KEY, "churn_probability", "run_at")


TOP_RISK_CUSTOMERS_SQL = f"""WITH {LATEST_PRED_CTE}
SELECT CAST(row_number() OVER (ORDER BY churn_probability DESC, encode(customerID)) AS INTEGER) AS rank,
       customerID, churn_probability, run_at
FROM latest WHERE churn_probability IS NOT NULL
ORDER BY churn_probability DESC, encode(customerID) LIMIT 100"""


def review_sample_by_label(spark: SparkSession, data_dir: str, seed: int = 20260101,
                           fraction: float = 0.01) -> DataFrame:
    """A reproducible sample of customers' latest predictions: each customer kept
    independently with probability ``fraction``, decided by a hash of the seed and the
    key, so the same seed gives the same sample however the data is partitioned."""
    latest = latest_predictions(_archive(spark, data_dir))
    u = (F.xxhash64(F.lit(seed), F.col(KEY)).bitwiseAND(F.lit((1 << 53) - 1))
         .cast("double") / F.lit(float(1 << 53)))
    return latest.filter(u < F.lit(fraction)).select(KEY, "run_at", "prediction", "churn_probability")


def rerun_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose distinct rows equal those of an earlier run: the earliest such run
    and the number of distinct rows. Runs are compared by a fingerprint of their
    distinct rows (row count plus two independent order-free hash sums); runs with
    equal fingerprints are then checked row for row."""
    arch = _archive(spark, data_dir).select(
        "archive_key", KEY, "prediction", "churn_probability").distinct()
    row_h1 = F.xxhash64(KEY, "prediction", "churn_probability")
    row_h2 = F.hash(KEY, "prediction", "churn_probability")
    fp = arch.groupBy("archive_key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(row_h1.cast("decimal(38,0)")).alias("h1"),
        F.sum(row_h2.cast("decimal(38,0)")).alias("h2"),
    ).withColumn("run_at", run_time_from_key("archive_key"))
    # Each copy is compared with the earliest run of its fingerprint, never with all.
    same = ["n_rows", "h1", "h2"]
    originals = fp.groupBy(*same).agg(F.min(F.struct("run_at", "archive_key")).alias("o"))
    cand = (fp.join(originals, same).where(F.col("run_at") > F.col("o.run_at"))
            .select("archive_key", F.col("o.archive_key").alias("original_key"), "n_rows"))
    # Equal counts make the sets equal if no row of the copy is missing from the original.
    copies = arch.join(cand.select("archive_key", "original_key"), "archive_key")
    rows = arch.withColumnRenamed("archive_key", "original_key")
    missing = copies.alias("p").join(
        rows.alias("o"),
        (F.col("p.original_key") == F.col("o.original_key"))
        & F.col(f"p.{KEY}").eqNullSafe(F.col(f"o.{KEY}"))
        & F.col("p.prediction").eqNullSafe(F.col("o.prediction"))
        & F.col("p.churn_probability").eqNullSafe(F.col("o.churn_probability")),
        "left_anti",
    )
    first = cand.join(missing.select("archive_key").distinct(), "archive_key", "left_anti")
    return first.select("archive_key", "original_key", "n_rows")


RERUN_DETECTION_SQL = f"""WITH d AS (SELECT DISTINCT archive_key, customerID, prediction, churn_probability FROM prediction_archive),
r AS (SELECT archive_key, {RUN_AT_SQL} AS run_at, count(*) AS n FROM d GROUP BY archive_key),
c AS (SELECT archive_key, list(struct_pack(k := customerID, p := prediction, q := churn_probability)
        ORDER BY customerID NULLS FIRST, prediction NULLS FIRST, churn_probability NULLS FIRST) AS content
      FROM d GROUP BY archive_key),
rc AS (SELECT * FROM r JOIN c USING (archive_key)),
m AS (SELECT x.archive_key, y.archive_key AS original_key, x.n AS n_rows,
             row_number() OVER (PARTITION BY x.archive_key ORDER BY y.run_at, y.archive_key) AS rn
      FROM rc x JOIN rc y ON x.n = y.n AND x.content = y.content
       AND (y.run_at < x.run_at OR (y.run_at = x.run_at AND y.archive_key < x.archive_key)))
SELECT archive_key, original_key, n_rows FROM m WHERE rn = 1"""


def trace_prediction_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archived prediction with the raw line it was scored from: the customer's
    latest line landed by the time of the run, NULL where there was none.

    Lines are first reduced to one per customer and landing time. Lines and runs of a
    customer then pass in order of time, each run taking the largest line so far, so
    runs and lines are never paired."""
    place = ["landed_at", "landing_id", "line_no", "source_file"]
    lines = (read_table(spark, data_dir, "churn_raw").where("landed_at is not null")
             .groupBy(KEY, F.col("landed_at").alias("at")).agg(F.max(F.struct(*place)).alias("line"))
             .withColumn("archive_key", F.lit(None).cast("string")).withColumn("is_run", F.lit(False)))
    runs = with_run_time(_archive(spark, data_dir).select("archive_key", KEY).distinct()).withColumnRenamed("run_at", "at")
    events = lines.unionByName(runs.withColumn("is_run", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy(KEY).orderBy("at", "is_run").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (events.withColumn("line", F.max("line").over(so_far)).where("is_run")
            .select("archive_key", KEY, F.col("at").alias("run_at"), "line.landing_id", "line.line_no", "line.source_file", "line.landed_at"))


TRACE_PREDICTION_INPUTS_SQL = f"""WITH a AS (SELECT DISTINCT archive_key, customerID, {RUN_AT_SQL} AS run_at FROM prediction_archive),
l AS (SELECT DISTINCT customerID, landing_id, line_no, source_file, landed_at FROM churn_raw)
SELECT a.archive_key, a.customerID, a.run_at, l.landing_id, l.line_no, l.source_file, l.landed_at
FROM a LEFT JOIN l ON a.customerID IS NOT DISTINCT FROM l.customerID AND l.landed_at <= a.run_at
QUALIFY row_number() OVER (PARTITION BY a.archive_key, a.customerID
                           ORDER BY l.landed_at DESC NULLS LAST, l.landing_id DESC, l.line_no DESC) = 1"""


def prediction_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose label changed between consecutive runs: runs, flips, first
    and last label. A customer's label in a run is its largest prediction there."""
    arch = _archive(spark, data_dir).filter(F.col(KEY).isNotNull())
    per_run = arch.groupBy(KEY, "archive_key").agg(F.max("prediction").alias("label")) \
        .withColumn("run_at", run_time_from_key("archive_key"))
    w = Window.partitionBy(KEY).orderBy("run_at", "archive_key")
    flagged = per_run.withColumn("prev", F.lag("label").over(w))
    out = flagged.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(F.col("prev").isNotNull() & (F.col("prev") != F.col("label"))).alias("n_flips"),
        F.min_by("label", F.struct("run_at", "archive_key")).alias("first_label"),
        F.max_by("label", F.struct("run_at", "archive_key")).alias("last_label"),
    )
    return out.filter(F.col("n_flips") > 0)


PREDICTION_FLIPS_SQL = f"""WITH pr AS (
  SELECT customerID, archive_key, any_value({RUN_AT_SQL}) AS run_at, max(prediction) AS label
  FROM prediction_archive WHERE customerID IS NOT NULL GROUP BY customerID, archive_key),
l AS (SELECT *, lag(label) OVER (PARTITION BY customerID ORDER BY run_at, archive_key) AS prev FROM pr)
SELECT customerID, count(*) AS n_runs, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> label) AS n_flips,
       arg_min(label, (run_at, archive_key)) AS first_label, arg_max(label, (run_at, archive_key)) AS last_label
FROM l GROUP BY customerID HAVING count(*) FILTER (WHERE prev IS NOT NULL AND prev <> label) > 0"""


def unscored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw customers that never received a prediction: first landing time and their
    number of distinct lines. Raw lines are reduced to one row per customer before
    the anti join, so a hot key costs one row."""
    raw = read_table(spark, data_dir, "churn_raw").filter(F.col(KEY).isNotNull())
    per_cust = raw.groupBy(KEY).agg(
        F.min("landed_at").alias("first_landed_at"),
        F.count_distinct(F.struct("landing_id", "line_no")).alias("n_lines"),
    )
    scored = _archive(spark, data_dir).filter(F.col(KEY).isNotNull()).select(KEY).distinct()
    return per_cust.join(scored, KEY, "left_anti")


UNSCORED_CUSTOMERS_SQL = """SELECT customerID, min(landed_at) AS first_landed_at, count(DISTINCT (landing_id, line_no)) AS n_lines
FROM churn_raw WHERE customerID IS NOT NULL
  AND customerID NOT IN (SELECT customerID FROM prediction_archive WHERE customerID IS NOT NULL)
GROUP BY customerID"""
