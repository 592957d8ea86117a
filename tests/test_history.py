"""Version histories: merging later landings into a stored history gives the history
of all lines, and merging the same landings again changes nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import rows_of
from conftest import data_root
from tabscore.functions.text import values_digest
from tabscore.plans.change_history import (
    DIGEST,
    VERSION_COLUMNS,
    distinct_keyed_lines,
    full_history,
    merge_versions,
    short_histories,
    version_history,
)
from tabscore.plans.churn import RAW_FIELDS


def _sorted(df):
    return sorted(rows_of(df), key=str)


def test_merge_of_later_landings_equals_full_history(spark):
    raw = spark.read.parquet(os.path.join(data_root(), "odd", "churn_raw.parquet"))
    order = [r["landing_id"] for r in
             raw.groupBy("landing_id").agg(F.min("landed_at").alias("t")).orderBy("t", "landing_id").collect()]
    early, late = order[: len(order) // 2], order[len(order) // 2:]
    stored = version_history(distinct_keyed_lines(raw.filter(F.col("landing_id").isin(early))))
    late_rows = raw.filter(F.col("landing_id").isin(late))
    merged = merge_versions(stored, late_rows)
    full = version_history(distinct_keyed_lines(raw))
    assert _sorted(merged) == _sorted(full)
    again = merge_versions(merged, late_rows)
    assert _sorted(again) == _sorted(full)


def test_full_history_is_the_same_in_segments_or_not(spark):
    raw = spark.read.parquet(os.path.join(data_root(), "odd", "churn_raw.parquet"))
    want = _sorted(version_history(distinct_keyed_lines(raw)).select(*VERSION_COLUMNS))
    for long_history in (0, 2, 1000):
        assert _sorted(full_history(raw, long_history)) == want


def test_short_histories_need_one_shuffle_by_customer(spark):
    raw = spark.read.parquet(os.path.join(data_root(), "odd", "churn_raw.parquet"))
    lines = distinct_keyed_lines(raw.withColumn(DIGEST, values_digest(RAW_FIELDS)))
    plan = short_histories(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(customerID") == 1 and plan.count("Exchange ") == 2


def test_digests_tell_nulls_and_borders_of_values_apart(spark):
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), ("a1:b", "c"), ("a", "1:bc"), (None, None), ("-", None), ("ab", ""), ("a", "b")]
    found = spark.createDataFrame(rows + rows, "x string, y string").groupBy(values_digest(["x", "y"]).alias("digest")).count().collect()
    assert len(found) == len(rows) and {r["count"] for r in found} == {2}
