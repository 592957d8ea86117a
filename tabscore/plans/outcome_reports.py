"""Jobs joining raw records and predictions with observed churn outcomes:
evaluation, calibration, segment churn rates, customer views and retraining.

Every join is between tables reduced to one row per customer first (latest raw line,
latest prediction, latest outcome), so join keys are unique on both sides and a hot
raw key never meets the join multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.operators.history import latest_per_key_by
from tabscore.functions.text import parse_int_trunc
from tabscore.operators import metrics
from tabscore.operators.metrics import auc_by_group, probability_bin, ratio
from tabscore.plans import sqltext as S
from tabscore.plans.archive_reports import (
    LATEST_OUTCOME_CTE,
    LATEST_PRED_CTE,
    latest_predictions,
)
from tabscore.plans.churn import ADDON_FIELDS, KEY, clean_fields, latest_lines
from tabscore.session import read_table


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """Each customer's latest observed outcome: customerID, churned, observed_at, reason."""
    return latest_per_key_by(
        outcomes, [KEY], order=[F.col("observed_at"), F.col("churned")],
        values=["churned", "observed_at", "reason"],
    )


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_outcomes(read_table(spark, data_dir, "churn_outcomes"))


def _latest_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest raw line per non-NULL customer."""
    return latest_lines(read_table(spark, data_dir, "churn_raw")).filter(F.col(KEY).isNotNull())


def _latest_preds(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_predictions(read_table(spark, data_dir, "prediction_archive"))


# --- prediction quality -------------------------------------------------------------

def evaluate_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest predictions against latest outcomes: pairs, confusion counts, customers
    on one side only, accuracy, precision and recall."""
    preds = _latest_preds(spark, data_dir).select(KEY, "prediction", F.lit(True).alias("hp"))
    outs = _outcomes(spark, data_dir).select(KEY, "churned", F.lit(True).alias("ho"))
    both = preds.join(outs, KEY, "full_outer")
    paired = F.col("hp").isNotNull() & F.col("ho").isNotNull()
    p, a = F.col("prediction"), F.col("churned")
    agg = both.agg(
        F.count_if(paired).alias("n_pairs"),
        F.count_if(paired & (p == 1) & (a == 1)).alias("tp"),
        F.count_if(paired & (p == 1) & (a == 0)).alias("fp"),
        F.count_if(paired & (p == 0) & (a == 0)).alias("tn"),
        F.count_if(paired & (p == 0) & (a == 1)).alias("fn"),
        F.count_if(F.col("ho").isNull()).alias("n_unmatched_predictions"),
        F.count_if(F.col("hp").isNull()).alias("n_unmatched_outcomes"),
    )
    return agg.select(
        "*",
        ratio(F.col("tp") + F.col("tn"), F.col("n_pairs")).alias("accuracy"),
        ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
    )


EVALUATE_LATEST_PREDICTIONS_SQL = f"""WITH {LATEST_PRED_CTE}, {LATEST_OUTCOME_CTE},
j AS (SELECT l.customerID AS pk, o.customerID AS ok, l.prediction AS p, o.churned AS a
      FROM latest l FULL OUTER JOIN outc o ON l.customerID = o.customerID),
c AS (SELECT count(*) FILTER (WHERE pk IS NOT NULL AND ok IS NOT NULL) AS n_pairs,
  count(*) FILTER (WHERE pk IS NOT NULL AND ok IS NOT NULL AND p = 1 AND a = 1) AS tp,
  count(*) FILTER (WHERE pk IS NOT NULL AND ok IS NOT NULL AND p = 1 AND a = 0) AS fp,
  count(*) FILTER (WHERE pk IS NOT NULL AND ok IS NOT NULL AND p = 0 AND a = 0) AS tn,
  count(*) FILTER (WHERE pk IS NOT NULL AND ok IS NOT NULL AND p = 0 AND a = 1) AS fn,
  count(*) FILTER (WHERE ok IS NULL) AS n_unmatched_predictions,
  count(*) FILTER (WHERE pk IS NULL) AS n_unmatched_outcomes FROM j)
SELECT *, CASE WHEN n_pairs > 0 THEN (tp + tn) / n_pairs END AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM c"""


def _scored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest predictions with a probability, paired with latest outcomes."""
    preds = _latest_preds(spark, data_dir).filter(F.col("churn_probability").isNotNull())
    return preds.join(_outcomes(spark, data_dir).select(KEY, "churned"), KEY)


def calibration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per probability decile: customers, mean predicted probability, observed churn rate."""
    pairs = _scored_pairs(spark, data_dir)
    return pairs.groupBy(probability_bin("churn_probability").alias("bin")).agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.avg("churn_probability").alias("mean_probability"),
        F.avg(F.col("churned").cast("double")).alias("churn_rate"),
    )


CALIBRATION_DECILES_SQL = f"""WITH {LATEST_PRED_CTE}, {LATEST_OUTCOME_CTE}
SELECT CAST(least(floor(10 * churn_probability), 9) AS INTEGER) AS bin, count(*) AS n_customers,
       avg(churn_probability) AS mean_probability, avg(CAST(churned AS DOUBLE)) AS churn_rate
FROM latest JOIN outc USING (customerID) WHERE churn_probability IS NOT NULL GROUP BY ALL"""

SWEEP_THRESHOLDS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the latest probabilities at thresholds 0.1 to 0.9."""
    return metrics.threshold_sweep(_scored_pairs(spark, data_dir), "churn_probability", "churned", SWEEP_THRESHOLDS)


THRESHOLD_SWEEP_SQL = f"""WITH {LATEST_PRED_CTE}, {LATEST_OUTCOME_CTE},
pairs AS (SELECT churn_probability AS p, churned AS a FROM latest JOIN outc USING (customerID)
          WHERE churn_probability IS NOT NULL),
t AS (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS threshold),
c AS (SELECT threshold, count(*) FILTER (WHERE p > threshold AND a = 1) AS tp,
             count(*) FILTER (WHERE p > threshold AND a = 0) AS fp,
             count(*) FILTER (WHERE NOT (p > threshold) AND a = 1) AS fn
      FROM t, pairs GROUP BY threshold),
r AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM c)
SELECT CAST(threshold AS DOUBLE) AS threshold, tp, fp, fn, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM r"""


def auc_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of each archived run's probabilities against customers' latest outcomes
    (a customer's score in a run is its largest probability there)."""
    arch = read_table(spark, data_dir, "prediction_archive").filter(
        F.col(KEY).isNotNull() & F.col("churn_probability").isNotNull())
    per_cust = arch.groupBy("archive_key", KEY).agg(F.max("churn_probability").alias("p"))
    labelled = per_cust.join(_outcomes(spark, data_dir).select(KEY, "churned"), KEY)
    return auc_by_group(labelled, ["archive_key"], "p", "churned")


AUC_BY_RUN_SQL = f"""WITH {LATEST_OUTCOME_CTE},
pc AS (SELECT archive_key, customerID, max(churn_probability) AS p FROM prediction_archive
       WHERE customerID IS NOT NULL AND churn_probability IS NOT NULL GROUP BY ALL),
l AS (SELECT archive_key, p, churned FROM pc JOIN outc USING (customerID)),
g AS (SELECT archive_key, count(*) FILTER (WHERE churned = 1) AS n_pos, count(*) FILTER (WHERE churned = 0) AS n_neg
      FROM l GROUP BY archive_key),
w AS (SELECT x.archive_key, sum(CASE WHEN x.p > y.p THEN 1.0 WHEN x.p = y.p THEN 0.5 ELSE 0 END) AS won
      FROM l x JOIN l y ON x.archive_key = y.archive_key AND x.churned = 1 AND y.churned = 0
      GROUP BY x.archive_key)
SELECT archive_key, n_pos, n_neg, won / (n_pos * n_neg) AS auc
FROM g JOIN w USING (archive_key) WHERE n_pos > 0 AND n_neg > 0"""


# --- churn rates by segment -----------------------------------------------------------

def _customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest raw line of each customer paired with its latest outcome."""
    return _latest_raw(spark, data_dir).join(_outcomes(spark, data_dir).select(KEY, "churned"), KEY)


def _rates(df: DataFrame, *group) -> DataFrame:
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count_if(F.col("churned") == 1).alias("n_churned"),
    ).withColumn("churn_rate", F.col("n_churned") / F.col("n_customers"))


def segment_churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed churn rate per exact (Contract, InternetService, PaymentMethod) text."""
    return _rates(_customer_pairs(spark, data_dir), "Contract", "InternetService", "PaymentMethod")


_PAIRS_CTE = f"""{S.KEPT_CTE}, {LATEST_OUTCOME_CTE},
pairs AS (SELECT kept.*, outc.churned FROM kept JOIN outc USING (customerID) WHERE kept.customerID IS NOT NULL)"""

SEGMENT_CHURN_RATES_SQL = f"""WITH {_PAIRS_CTE}
SELECT Contract, InternetService, PaymentMethod, count(*) AS n_customers,
       count(*) FILTER (WHERE churned = 1) AS n_churned,
       count(*) FILTER (WHERE churned = 1) / count(*) AS churn_rate
FROM pairs GROUP BY ALL"""


def tenure_band(t) -> F.Column:
    """Tenure band of cleaned months: unknown, invalid, 0-11, 12-23, 24-47, 48-71, 72+."""
    return (F.when(t.isNull(), "unknown").when(t < 0, "invalid").when(t < 12, "0-11")
            .when(t < 24, "12-23").when(t < 48, "24-47").when(t < 72, "48-71").otherwise("72+"))


def tenure_band_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed churn rate per tenure band of the latest raw record."""
    pairs = _customer_pairs(spark, data_dir)
    band = tenure_band(parse_int_trunc(F.col("tenure"))).alias("band")
    return _rates(pairs.select(band, "churned"), "band")


TENURE_BAND_CHURN_SQL = f"""WITH {_PAIRS_CTE},
b AS (SELECT {S.sql_int('tenure')} AS t, churned FROM pairs),
c AS (SELECT CASE WHEN t IS NULL THEN 'unknown' WHEN t < 0 THEN 'invalid' WHEN t < 12 THEN '0-11'
                  WHEN t < 24 THEN '12-23' WHEN t < 48 THEN '24-47' WHEN t < 72 THEN '48-71' ELSE '72+' END AS band,
             churned FROM b)
SELECT band, count(*) AS n_customers, count(*) FILTER (WHERE churned = 1) AS n_churned,
       count(*) FILTER (WHERE churned = 1) / count(*) AS churn_rate FROM c GROUP BY band"""


def service_bundle_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed churn rate by the number of add-on services held exactly as 'Yes'."""
    pairs = _customer_pairs(spark, data_dir)
    n = sum(F.coalesce((F.col(c) == "Yes").cast("int"), F.lit(0)) for c in ADDON_FIELDS)
    return _rates(pairs.select(n.cast("int").alias("n_addons"), "churned"), "n_addons")


SERVICE_BUNDLE_CHURN_SQL = f"""WITH {_PAIRS_CTE},
c AS (SELECT CAST({' + '.join(f"(CASE WHEN {S.q(c)} = 'Yes' THEN 1 ELSE 0 END)" for c in ADDON_FIELDS)} AS INTEGER) AS n_addons, churned FROM pairs)
SELECT n_addons, count(*) AS n_customers, count(*) FILTER (WHERE churned = 1) AS n_churned,
       count(*) FILTER (WHERE churned = 1) / count(*) AS churn_rate FROM c GROUP BY n_addons"""


def churn_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each stated reason (NULL one of them) among customers whose latest
    outcome is churned."""
    churned = _outcomes(spark, data_dir).filter(F.col("churned") == 1)
    total = churned.agg(F.count(F.lit(1))).scalar()
    return churned.groupBy("reason").agg(F.count(F.lit(1)).alias("n_customers")).select(
        "reason", "n_customers", (F.col("n_customers") / total).alias("share"))


CHURN_REASON_BREAKDOWN_SQL = f"""WITH {LATEST_OUTCOME_CTE}
SELECT reason, count(*) AS n_customers, count(*) / sum(count(*)) OVER () AS share
FROM outc WHERE churned = 1 GROUP BY reason"""


def outcome_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with both outcomes observed: observations, first and last outcome."""
    outs = read_table(spark, data_dir, "churn_outcomes")
    order = F.struct("observed_at", "churned")
    agg = outs.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_observations"),
        F.min("churned").alias("lo"), F.max("churned").alias("hi"),
        F.min_by(F.struct("churned", "observed_at"), order).alias("f"),
        F.max_by(F.struct("churned", "observed_at"), order).alias("l"),
    )
    return agg.filter(F.col("lo") != F.col("hi")).select(
        KEY, "n_observations", F.col("f.churned").alias("first_churned"),
        F.col("f.observed_at").alias("first_observed_at"),
        F.col("l.churned").alias("last_churned"), F.col("l.observed_at").alias("last_observed_at"),
    )


OUTCOME_CONFLICTS_SQL = """SELECT customerID, count(*) AS n_observations,
       arg_min(churned, (observed_at, churned)) AS first_churned, min(observed_at) AS first_observed_at,
       arg_max(churned, (observed_at, churned)) AS last_churned, max(observed_at) AS last_observed_at
FROM churn_outcomes GROUP BY customerID HAVING min(churned) <> max(churned)"""


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exact Contract text: customers, monthly revenue and expected loss
    (monthly charges times latest churn probability)."""
    raw = clean_fields(_latest_raw(spark, data_dir)).select(KEY, "Contract", "MonthlyCharges")
    preds = _latest_preds(spark, data_dir).select(KEY, "churn_probability")
    pairs = raw.join(preds, KEY).filter(
        F.col("MonthlyCharges").isNotNull() & F.col("churn_probability").isNotNull())
    return pairs.groupBy("Contract").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum("MonthlyCharges").alias("monthly_revenue"),
        F.sum(F.col("MonthlyCharges") * F.col("churn_probability")).alias("expected_loss"),
    )


REVENUE_AT_RISK_SQL = f"""WITH {S.KEPT_CTE}, {LATEST_PRED_CTE},
r AS (SELECT customerID, Contract, {S.sql_float('MonthlyCharges')} AS m FROM kept WHERE customerID IS NOT NULL)
SELECT Contract, count(*) AS n_customers, sum(m) AS monthly_revenue, sum(m * churn_probability) AS expected_loss
FROM r JOIN latest USING (customerID) WHERE m IS NOT NULL AND churn_probability IS NOT NULL GROUP BY Contract"""


def customer_360_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer: latest raw record (Contract, tenure, monthly charges,
    landing time), latest prediction and latest outcome side by side."""
    raw = clean_fields(_latest_raw(spark, data_dir)).select(
        KEY, "Contract", "tenure", "MonthlyCharges", F.col("landed_at").alias("last_landed_at"))
    preds = _latest_preds(spark, data_dir).select(KEY, "run_at", "prediction", "churn_probability")
    outs = _outcomes(spark, data_dir).select(KEY, "churned", "observed_at")
    return raw.join(preds, KEY, "left").join(outs, KEY, "left")


CUSTOMER_360_CURRENT_SQL = f"""WITH {S.KEPT_CTE}, {LATEST_PRED_CTE}, {LATEST_OUTCOME_CTE}
SELECT k.customerID, k.Contract, {S.sql_int('k.tenure')} AS tenure, {S.sql_float('k.MonthlyCharges')} AS MonthlyCharges,
       k.landed_at AS last_landed_at, l.run_at, l.prediction, l.churn_probability, o.churned, o.observed_at
FROM kept k LEFT JOIN latest l USING (customerID) LEFT JOIN outc o USING (customerID)
WHERE k.customerID IS NOT NULL"""
