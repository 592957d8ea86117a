"""Jobs over the landed raw lines: ingest, deduplication, cleaning, fitting and
data-quality reports.

Every job takes ``(spark, data_dir)`` with the tables stored as
``<data_dir>/<name>.parquet``. Aggregations are written so that a hot key (a
placeholder account holding a large share of the lines) is reduced map-side before
any shuffle, and no report gathers a whole group into one task.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.functions.text import is_blank, values_digest
from tabscore.functions.time import MICROS_PER_DAY, utc_date, utc_week_start
from tabscore.operators.dedup import any_per_key
from tabscore.operators.encode import min_max_scale, one_hot
from tabscore.operators.fit import (
    DEFAULT_MAX_LEVELS,
    SPEC_SCHEMA,
    bounds_table,
    fit_levels,
    level_counts,
    lazy_bounds,
)
from tabscore.operators.rank import rank_within
from tabscore.operators.stats import pearson_matrix
from tabscore.operators.vector import split_features
from tabscore.plans import sqltext as S
from tabscore.plans.churn import (
    CATEGORY_FIELDS,
    KEY,
    LANDING_FIELDS,
    LINE_KEY,
    RAW_FIELDS,
    RAW_TEXT_SCHEMA,
    SCALED_FIELDS,
    clean_fields,
    distinct_lines,
    featurize,
    fit_spec_frame,
    latest_lines,
)
from tabscore.plans.validation import VALIDATION_CTES, failing_lines, repaired_lines
from tabscore.session import new_run_dir, read_table, shared_dir
from tabscore.sources.raw import read_with_fallback

log = logging.getLogger(__name__)

# Session setting naming a remote landing area (for example an s3a:// prefix); when
# absent the local copy of the raw table is read.
REMOTE_SETTING = "spark.tabscore.landing.remote"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "churn_raw")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct (landing_id, line_no); rows equal there are copies."""
    return distinct_lines(_raw(spark, data_dir))


# --- ingest -----------------------------------------------------------------------

def ingest_raw_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed raw line as text bound by name to the declared 20-field schema,
    with its landing details; the remote landing area when configured, else the
    local copy. Logs rows and columns read."""
    remote = spark.conf.get(REMOTE_SETTING, None)
    carry = [n for n, _ in LANDING_FIELDS]
    df = read_with_fallback(
        spark, remote, f"{data_dir.rstrip('/')}/churn_raw.parquet", RAW_TEXT_SCHEMA,
        fmt="parquet", carry=carry,
    )
    log.info("raw extract read: %d rows, %d columns", df.count(), len(df.columns))
    return df


INGEST_RAW_EXTRACT_SQL = "SELECT * FROM churn_raw"


# --- deduplication ----------------------------------------------------------------

def dedup_latest_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest raw line per exact customerID (NULL keys one group), all 25 columns."""
    return latest_lines(_raw(spark, data_dir))


DEDUP_LATEST_CUSTOMER_SQL = f"WITH {S.KEPT_CTE} SELECT * FROM kept"


def dedup_any_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """One arbitrary raw line per exact customerID, all columns from the same line."""
    return any_per_key(_raw(spark, data_dir), [KEY])


# --- cleaning, scaling, encoding ----------------------------------------------------

CLEAN_COLUMNS = ["landing_id", "line_no"] + RAW_FIELDS


def clean_customer_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw line with its 20 fields cast, cleaned and encoded."""
    return clean_fields(_lines(spark, data_dir)).select(*CLEAN_COLUMNS)


CLEAN_CUSTOMER_FIELDS_SQL = f"""WITH {S.LINES_CTE}
SELECT landing_id, line_no, {S.clean_select()} FROM lines"""


def min_max_scale_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """tenure and both charges of every distinct line, min-max scaled with bounds
    fitted over the same lines; copies of a line don't change them."""
    clean = clean_fields(_lines(spark, data_dir)).select("landing_id", "line_no", *SCALED_FIELDS)
    return min_max_scale(clean, lazy_bounds(clean_fields(_raw(spark, data_dir)), SCALED_FIELDS))


MIN_MAX_SCALE_CHARGES_SQL = f"""WITH {S.LINES_CTE},
clean AS (SELECT landing_id, line_no, {S.clean_select()} FROM lines),
b AS (SELECT min(tenure) a0, max(tenure) b0, min(MonthlyCharges) a1, max(MonthlyCharges) b1,
             min(TotalCharges) a2, max(TotalCharges) b2 FROM clean)
SELECT landing_id, line_no,
  CASE WHEN b0 > a0 THEN (tenure - a0) / (b0 - a0) ELSE CAST(tenure AS DOUBLE) END AS tenure,
  CASE WHEN b1 > a1 THEN (MonthlyCharges - a1) / (b1 - a1) ELSE MonthlyCharges END AS MonthlyCharges,
  CASE WHEN b2 > a2 THEN (TotalCharges - a2) / (b2 - a2) ELSE TotalCharges END AS TotalCharges
FROM clean CROSS JOIN b"""


def one_hot_fitted_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the three category fields with one column per value seen among
    the batch's latest lines (levels fitted on the batch, in code-point order), other
    fields cleaned. Stops when a field has more levels than the encoder accepts;
    names that differ only in case or spacing get a numeric suffix."""
    kept = clean_fields(latest_lines(_raw(spark, data_dir)))
    kept = kept.select(*RAW_FIELDS)
    levels = fit_levels(kept, CATEGORY_FIELDS, DEFAULT_MAX_LEVELS)
    return one_hot(kept, levels, on_collision="suffix")


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL values of each category field among the latest lines, with
    their code-point rank and the number of kept customers holding them."""
    kept = latest_lines(_raw(spark, data_dir))
    pairs = kept.select(
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level"))
            for c in CATEGORY_FIELDS
        ]))
    ).filter(F.col("level").isNotNull())
    counted = pairs.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n_customers"))
    # A column may hold very many distinct (broken) values: rank them with a
    # distributed running count rather than one window over the column.
    ranked = rank_within(counted, ["column_name"], [F.col("level").cast("binary")], "level_rank")
    return ranked.select("column_name", "level", F.col("level_rank").cast("int"), "n_customers")


CATEGORY_LEVELS_SQL = f"""WITH {S.KEPT_CTE},
pairs AS (
  SELECT 'InternetService' AS column_name, InternetService AS level FROM kept
  UNION ALL SELECT 'Contract', Contract FROM kept
  UNION ALL SELECT 'PaymentMethod', PaymentMethod FROM kept
),
c AS (SELECT column_name, level, count(*) AS n_customers FROM pairs WHERE level IS NOT NULL GROUP BY ALL)
SELECT column_name, level,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY encode(level)) AS INTEGER) AS level_rank,
       n_customers
FROM c"""


def column_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """min, max and count of cleaned tenure and charges over the latest lines."""
    kept = clean_fields(latest_lines(_raw(spark, data_dir)))
    return bounds_table(kept, SCALED_FIELDS)


def _bounds_sql(src_cte: str, src: str) -> str:
    return f"""WITH {src_cte},
clean AS (SELECT {S.clean_select()} FROM {src})
SELECT 'tenure' AS column_name, CAST(min(tenure) AS DOUBLE) AS min_value,
       CAST(max(tenure) AS DOUBLE) AS max_value, count(tenure) AS n_values FROM clean
UNION ALL SELECT 'MonthlyCharges', min(MonthlyCharges), max(MonthlyCharges), count(MonthlyCharges) FROM clean
UNION ALL SELECT 'TotalCharges', min(TotalCharges), max(TotalCharges), count(TotalCharges) FROM clean"""


COLUMN_BOUNDS_SQL = _bounds_sql(S.KEPT_CTE, "kept")

SPEC_ID = "fit-current"
# Folder under the shared folder where saved specs are kept, one partition per spec_id.
SPEC_STORE = "feature_specs"


def save_spec(spec: DataFrame, location: str) -> None:
    """Store spec rows under ``location`` partitioned by spec_id, replacing only the
    specs being saved, so later runs read them with :func:`~tabscore.operators.fit.load_spec`."""
    (spec.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("spec_id").parquet(location))


def fit_feature_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit levels and bounds of the whole raw batch, save them as spec 'fit-current'
    (fitted at the batch's last landing) in the shared spec store, and return the
    saved rows."""
    raw = _raw(spark, data_dir)
    spec = fit_spec_frame(raw, SPEC_ID, raw.agg(F.max("landed_at")).scalar())
    location = f"{shared_dir(spark).rstrip('/')}/{SPEC_STORE}"
    save_spec(spec, location)
    saved = spark.read.schema(SPEC_SCHEMA).parquet(location)
    return saved.filter(F.col("spec_id") == SPEC_ID).select(*[f.name for f in SPEC_SCHEMA.fields])


FIT_FEATURE_SPEC_SQL = f"""WITH {S.KEPT_CTE},
clean AS (SELECT {S.clean_select()} FROM kept),
t AS (SELECT max(landed_at) AS fitted_at FROM churn_raw),
lv AS (
  SELECT DISTINCT * FROM (
    SELECT 'InternetService' AS column_name, InternetService AS level FROM clean
    UNION ALL SELECT 'Contract', Contract FROM clean
    UNION ALL SELECT 'PaymentMethod', PaymentMethod FROM clean) WHERE level IS NOT NULL
),
bd AS (
  SELECT 'tenure' AS column_name, CAST(min(tenure) AS DOUBLE) AS min_value, CAST(max(tenure) AS DOUBLE) AS max_value FROM clean
  UNION ALL SELECT 'MonthlyCharges', min(MonthlyCharges), max(MonthlyCharges) FROM clean
  UNION ALL SELECT 'TotalCharges', min(TotalCharges), max(TotalCharges) FROM clean
)
SELECT 'fit-current' AS spec_id, t.fitted_at, column_name, 'level' AS kind, level,
       CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM lv CROSS JOIN t
UNION ALL
SELECT 'fit-current', t.fitted_at, column_name, 'bound', CAST(NULL AS VARCHAR), min_value, max_value FROM bd CROSS JOIN t"""


def split_feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """customerID and the 26 features, in table order, packed into one array<double>."""
    return split_features(featurize(_raw(spark, data_dir), materialize=True), key=KEY)


def _split_sql() -> str:
    from tabscore.plans.churn import feature_columns
    arr = ", ".join(f"CAST({S.q(c)} AS DOUBLE)" for c in feature_columns())
    return f"""WITH {S.KEPT_CTE},
{S.features_ctes()}
SELECT customerID, [{arr}] AS features FROM feat"""


SPLIT_FEATURE_VECTOR_SQL = _split_sql()


# --- level guard and profiles -----------------------------------------------------

def level_cardinality_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-NULL values of each category field over all raw lines
    (exact up to twice the limit), flagged when wider than the encoder accepts."""
    counts = level_counts(_raw(spark, data_dir), CATEGORY_FIELDS)
    rows = [(c, int(counts[c]), counts[c] > DEFAULT_MAX_LEVELS) for c in CATEGORY_FIELDS]
    for c, n, wide in rows:
        if wide:
            log.warning("column %s has ~%d levels; one-hot encoding it would be refused", c, n)
    return spark.createDataFrame(rows, "column_name string, est_levels bigint, too_many boolean")


LEVEL_CARDINALITY_GUARD_SQL = """
SELECT 'InternetService' AS column_name, count(DISTINCT InternetService) AS est_levels,
       count(DISTINCT InternetService) > 50 AS too_many FROM churn_raw
UNION ALL SELECT 'Contract', count(DISTINCT Contract), count(DISTINCT Contract) > 50 FROM churn_raw
UNION ALL SELECT 'PaymentMethod', count(DISTINCT PaymentMethod), count(DISTINCT PaymentMethod) > 50 FROM churn_raw"""


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw customer field over all lines: rows, NULLs, blanks, distinct values
    and the longest value. Each (field, value) is counted map-side first, so the
    shuffle carries distinct values, not lines."""
    raw = _raw(spark, data_dir)
    pairs = raw.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in RAW_FIELDS
    ])))
    per_value = pairs.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
    prof = per_value.groupBy("field").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
        F.coalesce(F.sum(F.when(is_blank("value"), F.col("n"))), F.lit(0)).alias("n_blank"),
        F.count("value").alias("n_distinct"),
        F.max(F.length("value")).cast("int").alias("max_length"),
    )
    return prof.select("field", F.col("n_rows").cast("long"), F.col("n_null").cast("long"),
                       F.col("n_blank").cast("long"), "n_distinct", "max_length")


def _profile_sql() -> str:
    parts = []
    for c in RAW_FIELDS:
        x = S.q(c)
        parts.append(
            f"SELECT {S.lit(c)} AS field, count(*) AS n_rows, count(*) - count({x}) AS n_null, "
            f"count(*) FILTER (WHERE rtrim({x}, ' ') = '') AS n_blank, count(DISTINCT {x}) AS n_distinct, "
            f"CAST(max(length({x})) AS INTEGER) AS max_length FROM churn_raw"
        )
    return "\nUNION ALL ".join(parts)


RAW_FIELD_PROFILE_SQL = _profile_sql()


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer keys with more than one distinct line: rows, lines, landings and
    distinct versions of the 20 fields, told apart by a digest,
    as the fields themselves would make up most of what is shuffled."""
    raw = _raw(spark, data_dir).select(KEY, *LINE_KEY, values_digest(RAW_FIELDS).alias("version"))
    rep = raw.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*LINE_KEY)).alias("n_lines"),
        F.count_distinct("landing_id").alias("n_landings"),
        F.count_distinct("version").alias("n_versions"),
    )
    return rep.filter(F.col("n_lines") > 1)


DUPLICATE_KEY_REPORT_SQL = f"""
SELECT customerID, count(*) AS n_rows, count(DISTINCT (landing_id, line_no)) AS n_lines,
       count(DISTINCT landing_id) AS n_landings,
       count(DISTINCT ({", ".join(S.q(c) for c in RAW_FIELDS)})) AS n_versions
FROM churn_raw GROUP BY customerID HAVING count(DISTINCT (landing_id, line_no)) > 1"""


def replayed_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landings with replayed lines: rows, distinct lines, replayed lines, extra rows."""
    per_line = _raw(spark, data_dir).groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("c"))
    rep = per_line.groupBy("landing_id").agg(
        F.sum("c").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("c") > 1).alias("n_replayed_lines"),
    )
    return rep.filter(F.col("n_replayed_lines") > 0).select(
        "landing_id", "n_rows", "n_lines", "n_replayed_lines",
        (F.col("n_rows") - F.col("n_lines")).alias("n_extra_rows"),
    )


REPLAYED_LINES_REPORT_SQL = """WITH pl AS (SELECT landing_id, line_no, count(*) AS c FROM churn_raw GROUP BY ALL)
SELECT landing_id, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_lines,
       count(*) FILTER (WHERE c > 1) AS n_replayed_lines, CAST(sum(c) - count(*) AS BIGINT) AS n_extra_rows
FROM pl GROUP BY landing_id HAVING count(*) FILTER (WHERE c > 1) > 0"""


def late_extract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC landing day: distinct lines, lines landed more than 24 h after
    extraction, lines without extraction time, and the largest late delay in hours."""
    lines = _lines(spark, data_dir)
    delay = F.unix_micros("landed_at") - F.unix_micros("extracted_at")
    late = F.col("extracted_at").isNotNull() & (delay > F.lit(MICROS_PER_DAY))
    return lines.groupBy(utc_date("landed_at").alias("landing_day")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(late).alias("n_late"),
        F.count_if(F.col("extracted_at").isNull()).alias("n_no_extract"),
        F.max(F.when(late, delay / F.lit(3_600_000_000.0))).alias("max_delay_hours"),
    )


LATE_EXTRACT_REPORT_SQL = f"""WITH {S.LINES_CTE},
d AS (SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landing_day, extracted_at,
             epoch_us(landed_at) - epoch_us(extracted_at) AS delay FROM lines)
SELECT landing_day, count(*) AS n_lines,
       count(*) FILTER (WHERE extracted_at IS NOT NULL AND delay > 86400000000) AS n_late,
       count(*) FILTER (WHERE extracted_at IS NULL) AS n_no_extract,
       max(CASE WHEN extracted_at IS NOT NULL AND delay > 86400000000 THEN delay / 3600000000.0 END) AS max_delay_hours
FROM d GROUP BY landing_day"""


def charges_consistency_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines whose total charges are below half or above 1.5 times tenure
    times monthly charges (tenure and monthly charges positive, total present). Copies
    of a line are removed last, among the few outliers."""
    clean = clean_fields(_raw(spark, data_dir))
    considered = clean.filter(
        (F.col("tenure") > 0) & (F.col("MonthlyCharges") > 0) & F.col("TotalCharges").isNotNull()
    )
    ratio = F.col("TotalCharges") / (F.col("tenure").cast("double") * F.col("MonthlyCharges"))
    out = considered.select("landing_id", "line_no", "landed_at", KEY, ratio.alias("ratio"))
    out = out.filter((F.col("ratio") < 0.5) | (F.col("ratio") > 1.5))
    return distinct_lines(out).select("landing_id", "line_no", KEY, "ratio")


CHARGES_CONSISTENCY_OUTLIERS_SQL = f"""WITH {S.LINES_CTE},
clean AS (SELECT landing_id, line_no, {S.clean_select()} FROM lines),
r AS (SELECT landing_id, line_no, customerID, TotalCharges / (CAST(tenure AS DOUBLE) * MonthlyCharges) AS ratio
      FROM clean WHERE tenure > 0 AND MonthlyCharges > 0 AND TotalCharges IS NOT NULL)
SELECT * FROM r WHERE ratio < 0.5 OR ratio > 1.5"""


def payment_level_adoption_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC week (Monday start) and exact PaymentMethod text: distinct lines and
    their share of the week's lines."""
    lines = _lines(spark, data_dir)
    counted = lines.groupBy(utc_week_start("landed_at").alias("week_start"), "PaymentMethod").agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    # Week totals: one row per week, joined back (no window over a week's values).
    totals = counted.groupBy("week_start").agg(F.sum("n_lines").alias("week_lines"))
    return counted.join(totals, "week_start").select(
        "week_start", "PaymentMethod", "n_lines", (F.col("n_lines") / F.col("week_lines")).alias("share"))


PAYMENT_LEVEL_ADOPTION_BY_WEEK_SQL = f"""WITH {S.LINES_CTE},
c AS (SELECT CAST(date_trunc('week', landed_at AT TIME ZONE 'UTC') AS DATE) AS week_start, PaymentMethod,
             count(*) AS n_lines FROM lines GROUP BY ALL)
SELECT week_start, PaymentMethod, n_lines, n_lines / sum(n_lines) OVER (PARTITION BY week_start) AS share FROM c"""


def approx_distinct_customers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers landing per UTC day (HyperLogLog, 1% relative
    standard error; fixed memory per day whatever the volume)."""
    raw = _raw(spark, data_dir)
    return raw.groupBy(utc_date("landed_at").alias("landing_day")).agg(
        F.approx_count_distinct(KEY, 0.01).alias("est_customers")
    )


APPROX_DISTINCT_CUSTOMERS_BY_DAY_SQL = """SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landing_day,
       count(DISTINCT customerID) AS est_customers FROM churn_raw GROUP BY ALL"""


# --- feature statistics -------------------------------------------------------------

def feature_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of every feature column. The
    features become (feature, value) rows, reduced in each task before the shuffle; one
    aggregate per column and measure would be too wide for generated code."""
    feats = featurize(_raw(spark, data_dir), materialize=True)
    names = [c for c in feats.columns if c != KEY]
    values = feats.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"`{c}`").cast("double").alias("x")) for c in names])))
    # A NULL for each feature counts for nothing, but lists it where there are no customers.
    listed = spark.createDataFrame([(c, None) for c in names], "feature string, x double")
    return values.unionByName(listed).groupBy("feature").agg(
        F.count("x").alias("n_non_null"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("stddev"),
        F.min("x").alias("min"), F.max("x").alias("max"))


def _summary_sql() -> str:
    from tabscore.plans.churn import feature_columns
    parts = []
    for c in feature_columns():
        x = f"CAST({S.q(c)} AS DOUBLE)"
        parts.append(f"SELECT {S.lit(c)} AS feature, count({x}) AS n_non_null, avg({x}) AS mean, "
                     f"stddev_samp({x}) AS stddev, min({x}) AS min, max({x}) AS max FROM feat")
    return f"WITH {S.KEPT_CTE},\n{S.features_ctes()}\n" + "\nUNION ALL ".join(parts)


FEATURE_SUMMARY_STATS_SQL = _summary_sql()


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of feature columns over the rows where both
    are present; NULL with fewer than two rows or a constant column. One pass: each
    task reduces its rows to co-moment matrices, Spark sums them."""
    feats = featurize(_raw(spark, data_dir), materialize=True)
    return pearson_matrix(feats, [c for c in feats.columns if c != KEY])


def _corr_sql() -> str:
    from tabscore.plans.churn import feature_columns
    names = feature_columns()
    parts = []
    for i in range(len(names)):
        for j in range(i + 1, len(names)):
            a, b = f"CAST({S.q(names[i])} AS DOUBLE)", f"CAST({S.q(names[j])} AS DOUBLE)"
            w = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            parts.append(
                f"SELECT {S.lit(names[i])} AS feature_a, {S.lit(names[j])} AS feature_b, "
                f"count(*) FILTER (WHERE {w}) AS n_pairs, "
                f"CASE WHEN count(*) FILTER (WHERE {w}) < 2 OR min({a}) FILTER (WHERE {w}) = max({a}) FILTER (WHERE {w}) "
                f"OR min({b}) FILTER (WHERE {w}) = max({b}) FILTER (WHERE {w}) THEN NULL "
                f"ELSE corr({a}, {b}) END AS correlation FROM feat"
            )
    return f"WITH {S.KEPT_CTE},\n{S.features_ctes()}\n" + "\nUNION ALL ".join(parts)


FEATURE_CORRELATION_MATRIX_SQL = _corr_sql()


# --- validation and drift ------------------------------------------------------------

def validate_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw lines failing any field-domain rule, with the sorted rule names;
    also written to a quarantine table in the shared folder."""
    failing = failing_lines(_raw(spark, data_dir))
    path = f"{new_run_dir(spark, 'validate_raw_rows')}/quarantine"
    failing.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


VALIDATE_RAW_ROWS_SQL = f"""WITH {VALIDATION_CTES}
SELECT * FROM checked WHERE len(reasons) > 0"""


def repair_quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing lines after repair of case, spacing and number format, with what was
    repaired and what is still wrong. The repaired lines are stored in the shared folder,
    those that now pass as ``state=released``, for scoring, the others as
    ``state=quarantined``."""
    path = f"{new_run_dir(spark, 'repair_quarantined_lines')}/lines"
    state = F.when(F.size("reasons") == 0, "released").otherwise("quarantined")
    lines = repaired_lines(_raw(spark, data_dir)).withColumn("state", state)
    lines.write.partitionBy("state").parquet(path)
    return spark.read.schema(lines.schema).parquet(path).select("landing_id", "line_no", KEY, "repaired_fields", "reasons")


SAVED_SPEC_FOR_DRIFT = "fit-2025-12"


def spec_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels present in only one of the current batch and the saved spec, and the
    current against the saved bounds of each scaled field."""
    raw = _raw(spark, data_dir)
    spec = read_table(spark, data_dir, "feature_spec").filter(F.col("spec_id") == SAVED_SPEC_FOR_DRIFT)
    kept = clean_fields(latest_lines(raw))
    current = kept.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in CATEGORY_FIELDS
    ]))).filter(F.col("level").isNotNull()).distinct().withColumn("cur", F.lit(True))
    saved = (spec.filter((F.col("kind") == "level") & F.col("level").isNotNull())
             .select("column_name", "level").distinct().withColumn("sav", F.lit(True)))
    levels = current.join(saved, ["column_name", "level"], "full_outer").filter(
        F.col("cur").isNull() | F.col("sav").isNull()
    ).select(
        "column_name", "level",
        F.when(F.col("sav").isNull(), F.lit("new_level")).otherwise(F.lit("missing_level")).alias("change"),
        *[F.lit(None).cast("double").alias(c) for c in ("min_value", "max_value", "saved_min", "saved_max")],
    )
    cur_b = bounds_table(kept, SCALED_FIELDS)
    sav_b = (spec.filter(F.col("kind") == "bound")
             .groupBy("column_name").agg(F.max("min_value").alias("saved_min"),
                                         F.max("max_value").alias("saved_max")))
    bounds = cur_b.join(sav_b, "column_name", "left").select(
        "column_name", F.lit(None).cast("string").alias("level"), F.lit("bounds").alias("change"),
        "min_value", "max_value", "saved_min", "saved_max",
    )
    return levels.unionByName(bounds)


SPEC_DRIFT_REPORT_SQL = f"""WITH {S.KEPT_CTE},
clean AS (SELECT {S.clean_select()} FROM kept),
cur AS (SELECT DISTINCT * FROM (
    SELECT 'InternetService' AS column_name, InternetService AS level FROM clean
    UNION ALL SELECT 'Contract', Contract FROM clean
    UNION ALL SELECT 'PaymentMethod', PaymentMethod FROM clean) WHERE level IS NOT NULL),
sav AS (SELECT DISTINCT column_name, level FROM feature_spec
        WHERE spec_id = 'fit-2025-12' AND kind = 'level' AND level IS NOT NULL),
lv AS (
  SELECT column_name, level, 'new_level' AS change FROM (SELECT * FROM cur EXCEPT SELECT * FROM sav)
  UNION ALL
  SELECT column_name, level, 'missing_level' FROM (SELECT * FROM sav EXCEPT SELECT * FROM cur)
),
cb AS (
  SELECT 'tenure' AS column_name, CAST(min(tenure) AS DOUBLE) AS min_value, CAST(max(tenure) AS DOUBLE) AS max_value FROM clean
  UNION ALL SELECT 'MonthlyCharges', min(MonthlyCharges), max(MonthlyCharges) FROM clean
  UNION ALL SELECT 'TotalCharges', min(TotalCharges), max(TotalCharges) FROM clean
),
sb AS (SELECT column_name, max(min_value) AS saved_min, max(max_value) AS saved_max
       FROM feature_spec WHERE spec_id = 'fit-2025-12' AND kind = 'bound' GROUP BY column_name)
SELECT column_name, level, change, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value,
       CAST(NULL AS DOUBLE) AS saved_min, CAST(NULL AS DOUBLE) AS saved_max FROM lv
UNION ALL
SELECT cb.column_name, NULL, 'bounds', min_value, max_value, saved_min, saved_max
FROM cb LEFT JOIN sb USING (column_name)"""
