"""Physical-plan checks: native expressions in the feature and scoring path,
filters and column pruning at the Parquet scan, per-task limits before shuffles."""

from __future__ import annotations

import glob
import os

from conftest import data_root
from tabscore.plans import archive_reports, raw_reports, scoring, training
from tabscore.plans.churn import featurize, latest_lines
from tabscore.session import read_table, shared_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _folder():
    return os.path.join(data_root(), "sf0.001")


def test_features_and_scores_stay_in_the_jvm(spark):
    plan = _plan(scoring.predict_probability_model(spark, _folder()))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"):
        assert python_node not in plan


def test_latest_line_is_limited_before_the_shuffle(spark):
    plan = _plan(latest_lines(read_table(spark, _folder(), "churn_raw")))
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    # The partial limit sits below (after, in the printed tree) the shuffle.
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines[exchange:])


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(archive_reports.unscored_customers(spark, _folder()))
    assert "PushedFilters: [IsNotNull(customerID)" in plan
    bounds = _plan(raw_reports.column_bounds(spark, _folder()))
    scan = [line for line in bounds.splitlines() if "FileScan parquet" in line or "ReadSchema" in line]
    assert scan and all("source_file" not in line and "extracted_at" not in line for line in scan)


def test_feature_table_has_the_documented_layout(spark):
    feats = featurize(read_table(spark, _folder(), "churn_raw"))
    assert len(feats.columns) == 27
    assert feats.columns[1] == "gender" and feats.columns[-1] == "PaymentMethod_Mailed_check"


def test_key_report_shuffles_no_customer_fields(spark):
    spark.conf.set("spark.sql.debug.maxToStringFields", 1000)
    try:
        plan = _plan(raw_reports.duplicate_key_report(spark, _folder()))
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    expanded = [line for line in plan.splitlines() if "Expand [" in line]
    assert expanded and all("TotalCharges" not in line for line in expanded)


def test_retraining_and_scoring_share_one_feature_table(spark):
    stored = os.path.join(shared_dir(spark).removeprefix("file:"), "latest-lines-*")
    before = len(glob.glob(stored))
    scored = training.score_with_retrained_model(spark, _folder())
    assert len(glob.glob(stored)) == before + 1
    assert scored.count() == latest_lines(read_table(spark, _folder(), "churn_raw")).count()
