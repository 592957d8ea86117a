"""Scoring jobs: featurize a raw batch, score it with a stored model, publish.

Each public job takes ``(spark, data_dir)``: ``data_dir`` holds the input tables as
``<name>.parquet`` (churn_raw, model_coefficients, feature_spec, ...). Jobs that write
put their files in a fresh run folder under the session's shared folder.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscore.functions.time import utc_date
from tabscore.operators.fit import load_spec
from tabscore.operators.model import (
    LinearModel,
    linear_score,
    load_linear_model,
    predict_batch,
    score_linear,
    threshold_label,
    top_contributions,
)
from tabscore.operators.vector import split_features
from tabscore.plans import sqltext as S
from tabscore.plans.churn import KEY, feature_columns, featurize, latest_lines
from tabscore.plans.validation import VALIDATION_CTES, quarantine
from tabscore.session import new_run_dir, read_table, shared_dir
from tabscore.sinks.files import Sinks, archive, publish, write_csv
from tabscore.sources.stage import read_stage

log = logging.getLogger(__name__)

PRODUCTION_MODEL = "m2025.12-prob"
CLASSIFIER_MODEL = "m2026.02-clf"
LABEL_MODEL = "m2026.03-label"
CURRENT_SPEC = "fit-2026-04"
PREDICTIONS_TABLE = "churn_predictions"

PREDICTION_SCHEMA = T.StructType([
    T.StructField("customerID", T.StringType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("churn_probability", T.DoubleType()),
])


def raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "churn_raw")


def model(spark: SparkSession, data_dir: str, version: str) -> LinearModel:
    return load_linear_model(read_table(spark, data_dir, "model_coefficients"), version)


def score_raw(raw: DataFrame, mdl: LinearModel, spec=None) -> DataFrame:
    """Featurize a raw batch and score every kept customer (the NULL key included).
    When bounds are fitted, the cleaned latest lines are materialized once so the fit
    and the scoring do not each deduplicate the raw input."""
    return score_linear(featurize(raw, spec, materialize=spec is None), mdl)


def score_with_python_model(
    raw: DataFrame,
    load_model,
    spec=None,
    with_probability: bool = True,
    threshold: float = 0.5,
) -> DataFrame:
    """Featurize a raw batch and score it with any Python model object (``predict``,
    optionally ``predict_proba``) returned by ``load_model``, on Arrow batches in the
    executors: the feature vector is the 26 features in table order."""
    feats = featurize(raw, spec, materialize=spec is None)
    return predict_batch(split_features(feats, key=KEY), load_model, key=KEY,
                         with_probability=with_probability, threshold=threshold)


def run_scoring(
    scored: DataFrame,
    sinks: Sinks,
    run_time: dt.datetime | None = None,
    rows_read: int | None = None,
) -> DataFrame:
    """Publish one run's predictions to every sink (the rows are computed once and
    kept while the sinks write), log the rows read, scored and loaded, and return the
    predictions as read back from the export."""
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = publish(scored, sinks, run_time)
        log.info("run published: export %s, archive %s; rows: %s read, %d scored, %s loaded",
                 report.export_path, report.archive_key, rows_read, scored.count(), report.rows_loaded)
    finally:
        scored.unpersist()
    spark = scored.sparkSession
    return read_stage(spark, sinks.export_path, PREDICTION_SCHEMA, "csv", required=[KEY])


def run_sinks(spark: SparkSession, name: str) -> Sinks:
    root = new_run_dir(spark, name)
    return Sinks(
        export_path=f"{root}/export/predictions.csv",
        archive_location=f"{root}/archive",
        table=PREDICTIONS_TABLE,
        table_location=f"{shared_dir(spark).rstrip('/')}/{PREDICTIONS_TABLE}",
    )


# --- churn_featurize ----------------------------------------------------------------

def churn_featurize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table of the whole raw batch: latest line per customer, cleaned,
    documented levels one-hot encoded, tenure and charges min-max scaled."""
    return featurize(raw_table(spark, data_dir), materialize=True)


CHURN_FEATURIZE_SQL = f"""WITH {S.KEPT_CTE},
{S.features_ctes()}
SELECT * FROM feat"""


# --- predict with the three stored model kinds --------------------------------------

def _predict(spark: SparkSession, data_dir: str, version: str) -> DataFrame:
    return score_raw(raw_table(spark, data_dir), model(spark, data_dir, version))


def predict_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feature row with the probability model; label p > 0.5."""
    return _predict(spark, data_dir, PRODUCTION_MODEL)


def predict_classifier_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with the classifier: its own label (p above its threshold) and p."""
    return _predict(spark, data_dir, CLASSIFIER_MODEL)


def predict_label_only_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with the label-only model: customerID and prediction only."""
    return _predict(spark, data_dir, LABEL_MODEL)


def _predict_sql(version: str, kind: str) -> str:
    base = f"""WITH {S.KEPT_CTE},
{S.features_ctes()},
{S.score_ctes(version)}
"""
    if kind == "label":
        return base + "SELECT customerID, CAST(CASE WHEN z > 0 THEN 1 ELSE 0 END AS INTEGER) AS prediction FROM scored"
    return base + ("SELECT customerID, CAST(CASE WHEN p > thr THEN 1 ELSE 0 END AS INTEGER) AS prediction, "
                   "p AS churn_probability FROM scored")


PREDICT_PROBABILITY_MODEL_SQL = _predict_sql(PRODUCTION_MODEL, "probability")
PREDICT_CLASSIFIER_MODEL_SQL = _predict_sql(CLASSIFIER_MODEL, "classifier")
PREDICT_LABEL_ONLY_MODEL_SQL = _predict_sql(LABEL_MODEL, "label")


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of the labels of the three stored model versions on the same
    feature rows, one row per pair of versions."""
    feats = featurize(raw_table(spark, data_dir), materialize=True)
    versions = sorted([PRODUCTION_MODEL, CLASSIFIER_MODEL, LABEL_MODEL], key=lambda v: v.encode())
    # The three labels are projections of the same feature rows, side by side.
    exprs = []
    for i, v in enumerate(versions):
        m = model(spark, data_dir, v)
        z = linear_score(m)
        if m.output_kind == "label":
            lab = threshold_label(z, 0.0)
        else:
            lab = threshold_label(F.lit(1.0) / (F.lit(1.0) + F.exp(-z)), m.threshold)
        exprs.append(lab.alias(f"l{i}"))
    side = feats.select(*exprs)
    aggs, rows = [], []
    for i in range(len(versions)):
        for j in range(i + 1, len(versions)):
            a, b = F.col(f"l{i}"), F.col(f"l{j}")
            aggs += [F.count_if(a == b).alias(f"agree_{i}_{j}"),
                     F.count_if((a == 1) & (b == 0)).alias(f"a_{i}_{j}"),
                     F.count_if((a == 0) & (b == 1)).alias(f"b_{i}_{j}")]
            rows.append((i, j))
    totals = side.agg(F.count(F.lit(1)).alias("n"), *aggs)
    structs = [
        F.struct(
            F.lit(versions[i]).alias("version_a"), F.lit(versions[j]).alias("version_b"),
            F.col("n").alias("n_rows"), F.col(f"agree_{i}_{j}").alias("n_agree"),
            F.col(f"a_{i}_{j}").alias("n_a_only"), F.col(f"b_{i}_{j}").alias("n_b_only"),
            F.try_divide(F.col(f"agree_{i}_{j}"), F.col("n")).cast("double").alias("agree_share"),
        )
        for i, j in rows
    ]
    return totals.select(F.inline(F.array(*structs)))


def _comparison_sql() -> str:
    names = feature_columns()
    case = " ".join(f"WHEN {S.lit(n)} THEN CAST(f.{S.q(n)} AS DOUBLE)" for n in names)
    versions = ", ".join(S.lit(v) for v in (PRODUCTION_MODEL, CLASSIFIER_MODEL, LABEL_MODEL))
    return f"""WITH {S.KEPT_CTE},
{S.features_ctes()},
numbered AS (SELECT row_number() OVER () AS rid, * FROM feat),
terms AS (
  SELECT f.rid, c.model_version, c.weight, c.output_kind, c.label_threshold,
         CASE WHEN c.feature = '(intercept)' THEN 1.0 ELSE (CASE c.feature {case} END) END AS v
  FROM numbered f CROSS JOIN (SELECT * FROM model_coefficients WHERE model_version IN ({versions})) c
),
zs AS (SELECT rid, model_version, any_value(output_kind) AS kind, any_value(label_threshold) AS thr,
              CASE WHEN bool_or(v IS NULL) THEN NULL ELSE sum(weight * v) END AS z
       FROM terms GROUP BY rid, model_version),
lab AS (SELECT rid, model_version,
               CASE WHEN kind = 'label' THEN (CASE WHEN z > 0 THEN 1 ELSE 0 END)
                    ELSE (CASE WHEN 1.0 / (1.0 + exp(-z)) > thr THEN 1 ELSE 0 END) END AS l FROM zs),
pairs AS (SELECT a.model_version AS version_a, b.model_version AS version_b, a.l AS la, b.l AS lb
          FROM lab a JOIN lab b ON a.rid = b.rid AND a.model_version < b.model_version)
SELECT version_a, version_b, count(*) AS n_rows, count(*) FILTER (WHERE la = lb) AS n_agree,
       count(*) FILTER (WHERE la = 1 AND lb = 0) AS n_a_only, count(*) FILTER (WHERE la = 0 AND lb = 1) AS n_b_only,
       count(*) FILTER (WHERE la = lb) / count(*) AS agree_share
FROM pairs GROUP BY ALL"""


MODEL_VERSION_COMPARISON_SQL = _comparison_sql()


def churn_score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three features that raised each flagged customer's score most, for the
    people who call them."""
    features = featurize(raw_table(spark, data_dir), materialize=True)
    return top_contributions(features, model(spark, data_dir, PRODUCTION_MODEL), key=KEY)


def _reasons_sql() -> str:
    case = " ".join(f"WHEN {S.lit(n)} THEN CAST(f.{S.q(n)} AS DOUBLE)" for n in feature_columns())
    return f"""WITH {S.KEPT_CTE},
{S.features_ctes()},
numbered AS (SELECT row_number() OVER () AS rid, * FROM feat),
terms AS (
  SELECT f.rid, f.customerID, c.feature, c.label_threshold AS thr,
         c.weight * CASE WHEN c.feature = '(intercept)' THEN 1.0 ELSE (CASE c.feature {case} END) END AS part
  FROM numbered f CROSS JOIN (SELECT * FROM model_coefficients WHERE model_version = {S.lit(PRODUCTION_MODEL)}) c),
flagged AS (SELECT rid FROM terms GROUP BY rid
            HAVING count(part) = count(*) AND 1.0 / (1.0 + exp(-sum(part))) > any_value(thr))
SELECT customerID, CAST(row_number() OVER (PARTITION BY rid ORDER BY part DESC, encode(feature)) AS INTEGER) AS rank,
       feature, part AS contribution
FROM terms WHERE rid IN (SELECT rid FROM flagged) AND feature <> '(intercept)' AND part > 0
QUALIFY rank <= 3"""


CHURN_SCORE_REASONS_SQL = _reasons_sql()


# --- the daily job ---------------------------------------------------------------

def churn_score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job: featurize all of churn_raw as one batch, score with the
    production model, publish to the CSV export, a timestamped archive and the SQL
    table, and return the published predictions."""
    raw = raw_table(spark, data_dir)
    scored = score_raw(raw, model(spark, data_dir, PRODUCTION_MODEL))
    return run_scoring(scored, run_sinks(spark, "churn_score_batch"),
                       dt.datetime.now(dt.timezone.utc), rows_read=raw.count())


CHURN_SCORE_BATCH_SQL = PREDICT_PROBABILITY_MODEL_SQL


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns at each stage of one scoring run (read, deduplicated,
    featurized, scored, loaded), logged with the run."""
    raw = raw_table(spark, data_dir)
    sinks = run_sinks(spark, "run_counts")
    kept = latest_lines(raw)
    feats = featurize(raw, materialize=True)
    scored = score_linear(feats, model(spark, data_dir, PRODUCTION_MODEL))
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_read = raw.count()
        n_kept, n_features, n_scored = kept.count(), feats.count(), scored.count()
        report = publish(scored, sinks, dt.datetime.now(dt.timezone.utc))
    finally:
        scored.unpersist()
    stages = [
        ("read", n_read, len(raw.columns)),
        ("deduplicated", n_kept, len(kept.columns)),
        ("featurized", n_features, len(feats.columns)),
        ("scored", n_scored, len(scored.columns)),
        ("loaded", int(report.rows_loaded or 0), len(scored.columns)),
    ]
    for s in stages:
        log.info("run stage %s: %d rows, %d columns", *s)
    schema = "stage string, n_rows bigint, n_columns int"
    return spark.createDataFrame(stages, schema)


RUN_COUNTS_SQL = f"""WITH {S.KEPT_CTE}
SELECT * FROM (VALUES
  ('read', (SELECT count(*) FROM churn_raw), 25),
  ('deduplicated', (SELECT count(*) FROM kept), 25),
  ('featurized', (SELECT count(*) FROM kept), 27),
  ('scored', (SELECT count(*) FROM kept), 3),
  ('loaded', (SELECT count(*) FROM kept), 3)
) t(stage, n_rows, n_columns)"""


def _latest_landing(raw: DataFrame) -> dt.datetime:
    """Run time of a batch scored right after its last landing, to the second."""
    micros = raw.agg(F.max(F.unix_micros("landed_at"))).first()[0]
    if micros is None:
        return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    return dt.datetime.fromtimestamp(micros // 1_000_000, tz=dt.timezone.utc)


def archive_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive one run's predictions once under predictions/predictions_<stamp>.csv
    (the run time is the batch's last landing, UTC) and read the archive back with
    its key."""
    raw = raw_table(spark, data_dir)
    scored = score_raw(raw, model(spark, data_dir, PRODUCTION_MODEL))
    location = new_run_dir(spark, "archive_predictions")
    run_time = _latest_landing(raw)
    key = archive(scored, location, run_time)
    back = read_stage(spark, f"{location}/{key}", PREDICTION_SCHEMA, "csv", required=[KEY])
    return back.select(F.lit(key).alias("archive_key"), "*")


ARCHIVE_PREDICTIONS_SQL = (
    PREDICT_PROBABILITY_MODEL_SQL.replace(
        "SELECT customerID, CAST(CASE",
        "SELECT 'predictions/predictions_' || strftime((SELECT max(landed_at) FROM churn_raw) "
        "AT TIME ZONE 'UTC', '%Y%m%d_%H%M%S') || '.csv' AS archive_key, customerID, CAST(CASE",
    )
)


def read_stage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a run's predictions, then read the export back as a stage table with
    its declared schema; a missing path or key column fails."""
    raw = raw_table(spark, data_dir)
    scored = score_raw(raw, model(spark, data_dir, PRODUCTION_MODEL))
    path = f"{new_run_dir(spark, 'read_stage_table')}/predictions.csv"
    write_csv(scored, path)
    return read_stage(spark, path, PREDICTION_SCHEMA, "csv", required=[KEY])


READ_STAGE_TABLE_SQL = PREDICT_PROBABILITY_MODEL_SQL


# --- scoring variants -------------------------------------------------------------

def score_with_saved_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job with the saved feature spec: its levels and bounds are applied
    as stored (one pass over the raw batch), then scored and published."""
    production = model(spark, data_dir, PRODUCTION_MODEL)
    spec = load_spec(read_table(spark, data_dir, "feature_spec"), CURRENT_SPEC, production.features)
    raw = raw_table(spark, data_dir)
    scored = score_raw(raw, production, spec)
    return run_scoring(scored, run_sinks(spark, "score_with_saved_spec"),
                       dt.datetime.now(dt.timezone.utc), rows_read=raw.count())


def _saved_spec_sql() -> str:
    spec_levels = {
        "InternetService": ["DSL", "Fiber optic", "No"],
        "Contract": ["Month-to-month", "One year", "Two year"],
        "PaymentMethod": ["Bank transfer", "Credit card", "Digital wallet", "Electronic check", "Mailed check"],
    }
    bounds = """sb AS (
  SELECT max(CASE WHEN column_name = 'tenure' THEN min_value END) AS tmin,
         max(CASE WHEN column_name = 'tenure' THEN max_value END) AS tmax,
         max(CASE WHEN column_name = 'MonthlyCharges' THEN min_value END) AS mmin,
         max(CASE WHEN column_name = 'MonthlyCharges' THEN max_value END) AS mmax,
         max(CASE WHEN column_name = 'TotalCharges' THEN min_value END) AS cmin,
         max(CASE WHEN column_name = 'TotalCharges' THEN max_value END) AS cmax
  FROM feature_spec WHERE spec_id = 'fit-2026-04' AND kind = 'bound'
)"""
    return f"""WITH {S.KEPT_CTE},
{bounds},
{S.features_ctes(levels=spec_levels, bounds_cte="sb")},
{S.score_ctes(PRODUCTION_MODEL, levels=spec_levels)}
SELECT customerID, CAST(CASE WHEN p > thr THEN 1 ELSE 0 END AS INTEGER) AS prediction,
       p AS churn_probability FROM scored"""


SCORE_WITH_SAVED_SPEC_SQL = _saved_spec_sql()


def churn_score_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines failing validation (written with reasons), score only the
    passing lines as one batch, and publish the scores."""
    raw = raw_table(spark, data_dir)
    root = new_run_dir(spark, "churn_score_validated")
    clean = quarantine(raw, f"{root}/quarantine")
    scored = score_raw(clean, model(spark, data_dir, PRODUCTION_MODEL))
    return run_scoring(scored, run_sinks(spark, "churn_score_validated"),
                       dt.datetime.now(dt.timezone.utc))


CHURN_SCORE_VALIDATED_SQL = PREDICT_PROBABILITY_MODEL_SQL.replace(
    f"WITH {S.KEPT_CTE}",
    f"""WITH {VALIDATION_CTES},
bad AS (SELECT landing_id, line_no FROM checked WHERE len(reasons) > 0),
kept AS (
  SELECT * FROM churn_raw r
  WHERE NOT EXISTS (SELECT 1 FROM bad WHERE bad.landing_id = r.landing_id AND bad.line_no = r.line_no)
  QUALIFY row_number() OVER (PARTITION BY customerID
                             ORDER BY landed_at DESC, landing_id DESC, line_no DESC) = 1
)""",
)


def daily_backfill_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore churn_raw landing day by landing day, each day its own batch
    (deduplication and bounds per day), writing one output partition per day; only
    the days being backfilled are replaced."""
    raw = raw_table(spark, data_dir).withColumn("landing_day", utc_date("landed_at"))
    feats = featurize(raw, batch=["landing_day"], materialize=True)
    scored = score_linear(feats, model(spark, data_dir, PRODUCTION_MODEL),
                          key=["landing_day", KEY])
    out = f"{new_run_dir(spark, 'daily_backfill_scores')}/scores"
    write_day_partitions(scored, out)
    return spark.read.parquet(out).select("landing_day", KEY, "prediction", "churn_probability")


def write_day_partitions(df: DataFrame, path: str, day_col: str = "landing_day") -> None:
    """Write ``df`` partitioned by day, replacing only the days present in ``df``.
    Rows of a day are brought together first, so a day has as many files as its size
    needs and not one per task."""
    (df.hint("rebalance", day_col).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(day_col)
       .parquet(path))


def _backfill_sql() -> str:
    kept = """kept AS (
  SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landing_day, * FROM churn_raw
  QUALIFY row_number() OVER (PARTITION BY CAST(landed_at AT TIME ZONE 'UTC' AS DATE), customerID
                             ORDER BY landed_at DESC, landing_id DESC, line_no DESC) = 1
)"""
    return f"""WITH {kept},
{S.features_ctes(batch=["landing_day"])},
{S.score_ctes(PRODUCTION_MODEL, keys=["landing_day", "customerID"])}
SELECT landing_day, customerID, CAST(CASE WHEN p > thr THEN 1 ELSE 0 END AS INTEGER) AS prediction,
       p AS churn_probability FROM scored"""


DAILY_BACKFILL_SCORES_SQL = _backfill_sql()
