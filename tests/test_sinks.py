"""Sources and sinks: round trips and failure rules, each in a fresh folder."""

from __future__ import annotations

import datetime as dt
import os
import threading

import pytest
from pyspark.sql import types as T

from tabscore.plans.churn import RAW_TEXT_SCHEMA
from tabscore.sources.raw import SourceUnavailable, read_csv_text, read_with_fallback

PRED_SCHEMA = T.StructType([
    T.StructField("customerID", T.StringType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("churn_probability", T.DoubleType()),
])
ROWS = [(" 0071-ABCDE", 1, 0.75), ("0002-XYZAB", 0, None), (None, 0, 1e-5)]


def _preds(spark):
    return spark.createDataFrame(ROWS, PRED_SCHEMA)


def test_csv_extract_binds_by_header_name(spark, tmp_dir):
    # A made-up extract with columns in another order and padded values.
    header = ",".join(reversed([f.name for f in RAW_TEXT_SCHEMA.fields]))
    values = ['" 1,5"', '" "'] + ['x'] * 17 + ["007"]
    path = os.path.join(tmp_dir, "extract.csv")
    with open(path, "w") as f:
        f.write(header + "\n" + ",".join(values) + "\n")
    row = read_csv_text(spark, path, RAW_TEXT_SCHEMA).first()
    assert row["customerID"] == "007"
    assert row["TotalCharges"] == " 1,5" and row["MonthlyCharges"] == " "
    bad = os.path.join(tmp_dir, "bad.csv")
    with open(bad, "w") as f:
        f.write("customerID,gender\n1,Male\n")
    with pytest.raises(ValueError, match="missing"):
        read_csv_text(spark, bad, RAW_TEXT_SCHEMA)


def test_source_fallback_rules(spark, tmp_dir):
    local = os.path.join(tmp_dir, "local")
    spark.createDataFrame([("a",)], "customerID string").write.parquet(local)
    schema = T.StructType([T.StructField("customerID", T.StringType())])
    assert read_with_fallback(spark, None, local, schema, fmt="parquet").count() == 1
    missing = os.path.join(tmp_dir, "remote")
    with pytest.raises(SourceUnavailable):
        read_with_fallback(spark, missing, local, schema, fmt="parquet")
    assert read_with_fallback(spark, missing, local, schema, fmt="parquet", allow_stale=True).count() == 1
    with pytest.raises(SourceUnavailable):
        read_with_fallback(spark, None, None, schema, fmt="parquet")
