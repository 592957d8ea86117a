"""The stored table with one row per key: merges, replays, stops halfway and old files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from compare import rows_of
from conftest import data_root
from tabscore.operators.history import latest_per_key_by, merge_latest
from tabscore.plans.archive_reports import current_predictions, merge_runs, with_run_time
from tabscore.sinks.keyed import KeyedTable

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("t", T.LongType()), T.StructField("v", T.StringType())])


def newest(current, changes):
    return latest_per_key_by(current.unionByName(changes), ["k"], [F.col("t")], ["t", "v"])


def _rows(df):
    return sorted(rows_of(df), key=str)


@pytest.fixture()
def table(spark, tmp_dir):
    return KeyedTable(spark, os.path.join(tmp_dir, "table"), ["k"], SCHEMA, buckets=4)


def _merge(table, *rows):
    table.merge(table.spark.createDataFrame(rows, SCHEMA), newest)


def test_merges_update_insert_and_repeat_without_effect(table):
    assert table.read().count() == 0
    _merge(table, ("a", 1, "old"), (None, 1, "no key"), ("b", 5, "b"), ("", 1, "empty"))
    later = [("a", 2, "new"), ("b", 4, "late"), ("c", 1, "c"), (None, 2, "no key either"), ("a", 1, "old")]
    want = [("a", 2, "new"), ("b", 5, "b"), ("c", 1, "c"), ("", 1, "empty"), (None, 2, "no key either")]
    for _ in range(2):
        _merge(table, *later)
        assert _rows(table.read()) == _rows(table.spark.createDataFrame(want, SCHEMA))
    _merge(table)
    assert table.read().count() == 5


def test_a_merge_rewrites_only_the_buckets_it_touches(table):
    _merge(table, *[(str(i), 1, "x") for i in range(50)])
    before = table.read().select(F.input_file_name()).distinct().count()
    _merge(table, ("7", 2, "y"))
    files = [r[0] for r in table.read().select(F.input_file_name()).distinct().collect()]
    assert before == len(files) == 4
    assert sum("merge_id=000000002" in f for f in files) == 1
    assert table.read().where("v = 'y'").count() == 1 and table.read().count() == 50


def test_a_merge_that_stops_halfway_changes_nothing(spark, table):
    _merge(table, ("a", 1, "x"))

    def broken(current, changes):
        return newest(current, changes).withColumn("v", F.raise_error(F.lit("stopped")).cast("string"))

    with pytest.raises(Exception, match="stopped"):
        table.merge(spark.createDataFrame([("a", 2, "y")], SCHEMA), broken)
    # Rows written whole, but not yet recorded, as after a stop just before the switch.
    spark.createDataFrame([("a", 3, "z")], SCHEMA).write.parquet(f"{table.path}/rows/merge_id=unrecorded/key_bucket=0")
    again = KeyedTable(spark, table.path, ["k"], SCHEMA, buckets=9)  # the stored number of buckets holds
    assert [tuple(r) for r in again.read().collect()] == [("a", 1, "x")]
    _merge(again, ("a", 2, "y"))
    assert [tuple(r) for r in table.read().collect()] == [("a", 2, "y")]


def test_old_files_go_after_one_merge_more(table):
    _merge(table, ("a", 1, "1"))
    before = table.read()
    _merge(table, ("a", 2, "2"))
    assert before.first()["v"] == "1"
    _merge(table, ("a", 3, "3"))
    assert len([d for d in os.listdir(f"{table.path}/rows") if d.startswith("merge_id=")]) == 2
    assert table.read().first()["v"] == "3"


def test_current_predictions_merged_month_by_month_and_again(spark, tmp_dir):
    archive = spark.read.parquet(os.path.join(data_root(), "odd", "prediction_archive.parquet"))
    table = current_predictions(spark, os.path.join(tmp_dir, "current"))
    want = _rows(merge_latest(None, with_run_time(archive).where("customerID is not null")))
    merge_runs(table, archive)
    assert _rows(table.read()) == want
    merge_runs(table, archive.where("archive_key like '%predictions_202603%'"))  # runs merged before change nothing
    assert _rows(table.read()) == want
