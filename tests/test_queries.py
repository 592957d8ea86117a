"""Every job with an SQL statement of its result, run on the smallest tables and on
the odd tables (NULLs, repeated rows and keys), and laws for jobs without one."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from conftest import data_root
from tabscore.plans import (
    archive_reports,
    change_history,
    landing_reports,
    outcome_reports,
    raw_reports,
    scoring,
    training,
)
from tabscore.plans.churn import CATEGORY_FIELDS, KEY

WITH_SQL = {
    scoring: ["churn_featurize", "churn_score_batch", "churn_score_validated", "daily_backfill_scores",
              "score_with_saved_spec", "predict_probability_model", "predict_classifier_model",
              "predict_label_only_model", "model_version_comparison", "churn_score_reasons", "run_counts", "read_stage_table",
              "archive_predictions"],
    raw_reports: ["ingest_raw_extract", "dedup_latest_customer", "clean_customer_fields",
                  "min_max_scale_charges", "category_levels", "column_bounds", "fit_feature_spec",
                  "split_feature_vector", "level_cardinality_guard", "raw_field_profile",
                  "duplicate_key_report", "replayed_lines_report", "late_extract_report",
                  "charges_consistency_outliers", "payment_level_adoption_by_week",
                  "feature_summary_stats", "feature_correlation_matrix", "validate_raw_rows",
                  "spec_drift_report"],
    landing_reports: ["landing_volume_by_day", "reconcile_landing_manifest", "overwritten_objects"],
    change_history: ["customer_attribute_history", "payment_method_changes"],
    archive_reports: ["archive_run_summary", "score_distribution_by_run", "probability_drift_psi",
                      "threshold_label", "rescore_archived_run", "dedupe_prediction_history",
                      "latest_prediction_per_customer", "upsert_current_predictions",
                      "top_risk_customers", "rerun_detection", "trace_prediction_inputs", "prediction_flips", "unscored_customers"],
    outcome_reports: ["evaluate_latest_predictions", "calibration_deciles", "threshold_sweep",
                      "auc_by_run", "segment_churn_rates", "tenure_band_churn", "service_bundle_churn",
                      "churn_reason_breakdown", "outcome_conflicts", "revenue_at_risk",
                      "customer_360_current"],
}
CASES = [(m, n) for m, names in WITH_SQL.items() for n in names]
FOLDERS = ["sf0.001", "odd"]


def folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.mark.parametrize("where", FOLDERS)
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_sql(spark, module, name, where):
    d = folder(where)
    assert_same(getattr(module, name)(spark, d), d, getattr(module, name.upper() + "_SQL"))


@pytest.mark.parametrize("where", FOLDERS)
def test_any_row_per_key_law(spark, where):
    d = folder(where)
    out = raw_reports.dedup_any_customer(spark, d)
    raw = spark.read.parquet(os.path.join(d, "churn_raw.parquet"))
    assert out.count() == raw.select(KEY).distinct().count()
    assert out.select(KEY).distinct().count() == out.count()
    source = {tuple(r) for r in raw.collect()}
    assert all(tuple(r) in source for r in out.collect())  # every kept row is an input row


@pytest.mark.parametrize("where", FOLDERS)
def test_approximate_distinct_customers_within_tolerance(spark, where):
    d = folder(where)
    got = {r["landing_day"]: r["est_customers"] for r in raw_reports.approx_distinct_customers_by_day(spark, d).collect()}
    _, exact = duck(d, raw_reports.APPROX_DISTINCT_CUSTOMERS_BY_DAY_SQL)
    exact = dict(exact)
    assert set(got) == set(exact)
    errors = [abs(got[k] - v) / max(v, 1) for k, v in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items() if v < 100)


@pytest.mark.parametrize("where", FOLDERS)
def test_approximate_quantiles_within_rank_tolerance(spark, where):
    d = folder(where)
    got = {r["archive_key"]: r for r in archive_reports.approx_probability_quantiles_by_run(spark, d).collect()}
    _, rows = duck(d, "SELECT archive_key, list(churn_probability ORDER BY churn_probability) FROM prediction_archive "
                      "WHERE churn_probability IS NOT NULL GROUP BY archive_key")
    assert set(got) == {k for k, _ in rows}
    for key, values in rows:
        n = len(values)
        slack = math.ceil(0.01 * n)
        for q, col in ((0.1, "q10"), (0.5, "q50"), (0.9, "q90")):
            v = got[key][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= slack


def test_review_sample_is_reproducible_and_sized(spark):
    d = folder("sf0.01")
    a = archive_reports.review_sample_by_label(spark, d).collect()
    b = archive_reports.review_sample_by_label(spark, d).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    latest = archive_reports.latest_prediction_per_customer(spark, d)
    sample = {tuple(r) for r in a}
    assert all(tuple(r) in sample for r in latest.join(
        spark.createDataFrame([(r[KEY],) for r in a], f"{KEY} string"), KEY, "left_semi").collect())
    counts = dict(latest.groupBy("prediction").count().collect())
    for label, n in counts.items():
        k = sum(1 for r in a if r["prediction"] == label)
        if n < 100:
            assert k <= 1
        else:
            assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)


def test_fitted_one_hot_has_a_column_per_level(spark):
    d = folder("sf0.001")
    out = raw_reports.one_hot_fitted_levels(spark, d)
    levels = raw_reports.category_levels(spark, d).groupBy("column_name").count().collect()
    n_indicators = sum(r["count"] for r in levels)
    assert len(out.columns) == 17 + n_indicators
    row_sums = out.select(*[sum(F.col(f"`{c}`") for c in out.columns if c.startswith(f"{cat}_")).alias(cat)
                            for cat in CATEGORY_FIELDS]).distinct().collect()
    assert all(v in (0, 1) for r in row_sums for v in r)


def _newton(x, y, l2):
    a = np.hstack([np.ones((len(x), 1)), x])
    theta = np.zeros(a.shape[1])
    reg = np.eye(a.shape[1]) * 2 * l2
    reg[0, 0] = 0
    for _ in range(100):
        p = 1 / (1 + np.exp(-a @ theta))
        step = np.linalg.solve((a.T * (p * (1 - p))) @ a / len(x) + reg, a.T @ (p - y) / len(x) + reg @ theta)
        theta -= step
        if np.abs(step).max() < 1e-13:
            break
    return theta


def test_retrained_weights_are_the_optimum(spark):
    d = folder("sf0.01")
    out = {r["feature"]: r for r in training.train_churn_logistic(spark, d).collect()}
    pairs, names = training.training_pairs(spark, d)
    pdf = pairs.select(*names, "label").toPandas()
    theta = _newton(pdf[names].to_numpy(float), pdf["label"].to_numpy(float), training.L2_WEIGHT)
    assert out["(intercept)"]["weight"] == pytest.approx(theta[0], abs=1e-3)
    for name, w in zip(names, theta[1:]):
        assert out[name]["weight"] == pytest.approx(w, abs=1e-3)
        assert out[name]["model_version"] == "retrained" and out[name]["output_kind"] == "probability"


def test_holdout_evaluation_reports_ranking_quality(spark):
    d = folder("sf0.01")
    r = training.holdout_churn_model_evaluation(spark, d).first()
    assert r["n_train"] > 0 and r["n_holdout"] > 0
    assert 0.5 < r["holdout_auc"] <= 1.0


def test_level_guard_stops_wide_encoding(spark, tmp_dir):
    d = folder("sf0.001")
    raw = spark.read.parquet(os.path.join(d, "churn_raw.parquet"))
    wide = raw.withColumn("Contract", F.concat(F.lit("c"), (F.col("line_no") % 80).cast("string")))
    for name in os.listdir(d):
        if name != "churn_raw.parquet":
            os.symlink(os.path.join(d, name), os.path.join(tmp_dir, name))
    wide.write.parquet(os.path.join(tmp_dir, "churn_raw.parquet"))
    guard = {r["column_name"]: r for r in raw_reports.level_cardinality_guard(spark, tmp_dir).collect()}
    assert guard["Contract"]["too_many"] and not guard["PaymentMethod"]["too_many"]
    with pytest.raises(ValueError, match="Contract"):
        raw_reports.one_hot_fitted_levels(spark, tmp_dir)


def test_saved_spec_scores_like_the_fitted_batch(spark):
    from tabscore.plans.churn import featurize, fit_spec

    raw = spark.read.parquet(os.path.join(folder("sf0.001"), "churn_raw.parquet"))
    valid = raw.filter(F.col("InternetService").isin("DSL", "Fiber optic", "No")
                       & F.col("Contract").isin("Month-to-month", "One year", "Two year")
                       & F.col("PaymentMethod").isin("Bank transfer", "Credit card", "Electronic check", "Mailed check"))
    spec = fit_spec(valid)
    assert spec.levels["Contract"] == ["Month-to-month", "One year", "Two year"]
    fitted = sorted(map(tuple, featurize(valid).collect()), key=str)
    saved = sorted(map(tuple, featurize(valid, spec).collect()), key=str)
    assert fitted == saved
