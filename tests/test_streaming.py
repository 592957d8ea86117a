"""Streaming jobs on landed files built here: results equal the batch jobs over the
same lines, and a stop and restart neither skips nor repeats a landing."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from tabscore.operators.model import LinearModel
from tabscore.plans.churn import KEY, RAW_FIELDS, RAW_SCHEMA, featurize, latest_lines
from tabscore.plans.training import training_pairs
from tabscore.streaming import intake

T0 = dt.datetime(2026, 2, 1, 6, 0, tzinfo=dt.timezone.utc)


def _line(cid, landing, line, landed_days, extracted_days=None, **fields):
    # Made-up raw lines: a valid customer unless fields say otherwise.
    base = dict(gender="Female", SeniorCitizen="0", Partner="Yes", Dependents="No", tenure="12",
                PhoneService="Yes", MultipleLines="No", InternetService="DSL", OnlineSecurity="No",
                OnlineBackup="Yes", DeviceProtection="No", TechSupport="No", StreamingTV="No",
                StreamingMovies="No", Contract="One year", PaperlessBilling="Yes",
                PaymentMethod="Mailed check", MonthlyCharges="50.5", TotalCharges="606.0")
    base.update(fields)
    landed = T0 + dt.timedelta(days=landed_days)
    extracted = None if extracted_days is None else T0 + dt.timedelta(days=extracted_days)
    values = [cid] + [base[c] for c in RAW_FIELDS[1:]]
    path = f"s3a://bucket/raw/{landing if landing != 4 else 1}.csv"
    return tuple(values) + (landing, path, line, extracted, landed)


LANDINGS = {
    1: [_line("0001-AAAAA", 1, 2, 0, -0.1), _line("0002-BBBBB", 1, 3, 0, -0.2, MonthlyCharges="70.1"),
        _line(None, 1, 4, 0, None), _line("0003-CCCCC", 1, 5, 0, -1, gender="male")],
    2: [_line("0001-AAAAA", 2, 2, 1, 0.9, tenure="24", MonthlyCharges="55"),
        _line("0001-AAAAA", 2, 2, 1, 0.9, tenure="24", MonthlyCharges="55"),  # replayed copy
        _line("0004-DDDDD", 2, 3, 1, -9, PaymentMethod="Digital wallet")],
    3: [_line("0002-BBBBB", 3, 2, 2, 1.5, Contract="Two year"), _line("0005-EEEEE", 3, 3, 2, 1.9),
        _line("0006-FFFFF", 3, 4, 2, -6)],
    4: [_line("0007-GGGGG", 4, 2, 3, 2.5)],  # same path as landing 1: overwritten in place
    5: [_line("0008-HHHHH", 5, 2, 9, 8.9), _line("0009-IIIII", 5, 3, 9, 1.0), _line(None, 5, 4, 9, 8.0)],
}


def _stage(spark, root, landings):
    stage = os.path.join(root, "landed")
    for i, lid in enumerate(landings):
        path = os.path.join(stage, f"landing_id={lid}")
        spark.createDataFrame(LANDINGS[lid], RAW_SCHEMA).drop("landing_id").coalesce(1).write.parquet(path)
        for f in glob.glob(os.path.join(path, "*.parquet")):
            os.utime(f, (1_700_000_000 + lid, 1_700_000_000 + lid))
    return stage


def _all_rows(spark, landings):
    return spark.createDataFrame([r for lid in landings for r in LANDINGS[lid]], RAW_SCHEMA)


def _as_set(df):
    return sorted(rows_of(df), key=str)


@pytest.fixture()
def stage_root(tmp_dir):
    return tmp_dir


def test_latest_state_equals_batch_dedup_across_restart(spark, stage_root):
    stage = _stage(spark, stage_root, [1, 2])
    ckpt, out = os.path.join(stage_root, "ckpt"), os.path.join(stage_root, "out")
    intake.latest_customer_state(spark, stage, ckpt, out)
    _stage(spark, stage_root, [3, 4, 5])  # more files land after a stop
    got = intake.latest_customer_state(spark, stage, ckpt, out)
    again = intake.latest_customer_state(spark, stage, ckpt, out)  # nothing new: unchanged
    want = latest_lines(_all_rows(spark, [1, 2, 3, 4, 5])).select(
        KEY, "landing_id", "line_no", "landed_at", F.col("MonthlyCharges").try_cast("double"))
    assert _as_set(got) == _as_set(want) == _as_set(again)


def micro_batches(checkpoint):
    return len(glob.glob(f"{checkpoint}/commits/[0-9]*"))


def test_a_backlog_is_merged_into_the_latest_state_at_once(spark, stage_root):
    stage = _stage(spark, stage_root, [1, 2, 3, 4, 5])
    got = intake.latest_customer_state(spark, stage, f"{stage_root}/ckpt", f"{stage_root}/out")
    one_by_one = intake.latest_customer_state(spark, stage, f"{stage_root}/ckpt1", f"{stage_root}/out1", files_per_trigger=1)
    assert _as_set(got) == _as_set(one_by_one) and got.count() == 10
    assert micro_batches(f"{stage_root}/ckpt") == 1 and micro_batches(f"{stage_root}/ckpt1") == 5


def test_the_watermark_survives_a_restart_by_the_day_counts_alone(spark, stage_root):
    stage = _stage(spark, stage_root, [1, 2])
    intake.extract_day_counts(spark, stage, f"{stage_root}/ckpt", f"{stage_root}/out")
    _stage(spark, stage_root, [3, 4, 5])
    got = intake.extract_day_counts(spark, stage, f"{stage_root}/ckpt", f"{stage_root}/out")
    at_once = intake.extract_day_counts(spark, stage, f"{stage_root}/ckpt1", f"{stage_root}/out1")
    assert _as_set(got) == _as_set(at_once) and os.listdir(f"{stage_root}/out") == ["counts"]


def test_a_replayed_micro_batch_replaces_its_rows_even_by_none(spark, stage_root):
    rows = spark.createDataFrame([(1, 2, "0001-AAAAA", ["flag"])], intake.QUARANTINE_SCHEMA)
    for batch_id in (0, 1):
        intake.write_batch_partition(rows, f"{stage_root}/out", batch_id)
    intake.write_batch_partition(rows.where("line_no > 2"), f"{stage_root}/out", 1)
    assert [r[intake.BATCH] for r in intake.read_batches(spark, f"{stage_root}/out", intake.QUARANTINE_SCHEMA).collect()] == [0]


def test_first_seen_keys_survive_a_restart(spark, stage_root):
    stage = _stage(spark, stage_root, [1, 2])
    ckpt, out = os.path.join(stage_root, "ckpt"), os.path.join(stage_root, "out")
    assert intake.first_seen_customers(spark, stage, ckpt, out).count() == 4
    _stage(spark, stage_root, [3, 4, 5])
    got = {r[KEY]: (r["landing_id"], r["line_no"]) for r in intake.first_seen_customers(spark, stage, ckpt, out).collect()}
    assert len(got) == 9 and got["0002-BBBBB"] == (1, 3) and got["0005-EEEEE"] == (3, 3)
    assert intake.first_seen_customers(spark, stage, ckpt, out).count() == 9


def test_first_seen_keys_of_a_backlog_are_emitted_at_once(spark, stage_root):
    stage = _stage(spark, stage_root, [1, 2])
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    for name, files in (("all", None), ("single", 1)):
        assert intake.first_seen_customers(spark, stage, f"{stage_root}/c{name}", f"{stage_root}/{name}", files_per_trigger=files).count() == 4
    assert spark.conf.get(provider) == before
    _stage(spark, stage_root, [3, 4, 5])
    at_once = intake.first_seen_customers(spark, stage, f"{stage_root}/call", f"{stage_root}/all")
    single = intake.first_seen_customers(spark, stage, f"{stage_root}/csingle", f"{stage_root}/single", files_per_trigger=1)
    assert _as_set(at_once) == _as_set(single) and at_once.count() == 9
    assert micro_batches(f"{stage_root}/call") == 2 and micro_batches(f"{stage_root}/csingle") == 5


def test_day_counts_and_watermark(spark, stage_root):
    stage = _stage(spark, stage_root, [1, 2, 3, 4, 5])
    days = intake.landing_day_counts(spark, stage, os.path.join(stage_root, "c1"), os.path.join(stage_root, "o1"))
    got = {r["window_start"].date(): (r["n_rows"], r["n_null_keys"], r["n_landings"]) for r in days.collect()}
    assert got[dt.date(2026, 2, 1)] == (4, 1, 1) and got[dt.date(2026, 2, 10)] == (3, 1, 1)
    counts = intake.extract_day_counts(spark, stage, os.path.join(stage_root, "c2"), os.path.join(stage_root, "o2"))
    got = {r["window_start"].date(): r["n_rows"] for r in counts.collect()}
    # Simulated by hand: watermark = largest extraction time of earlier landings - 3 days.
    want: dict[dt.date, int] = {}
    seen_max = None
    for lid in [1, 2, 3, 4, 5]:
        wm = None if seen_max is None else seen_max - dt.timedelta(days=3)
        for r in LANDINGS[lid]:
            ext = r[-2]
            if ext is None:
                continue
            day = ext.date()
            day_end = dt.datetime.combine(day, dt.time(), dt.timezone.utc) + dt.timedelta(days=1)
            if wm is None or day_end > wm:
                want[day] = want.get(day, 0) + 1
        times = [r[-2] for r in LANDINGS[lid] if r[-2] is not None]
        if times:
            seen_max = max([seen_max] + times) if seen_max else max(times)
    assert got == want
    assert dt.date(2026, 1, 26) not in got  # landing 3's six-day-old line is too late


def test_day_counts_keep_their_small_state_in_few_parts(spark, stage_root):
    stage = _stage(spark, stage_root, [1, 2])
    intake.landing_day_counts(spark, stage, f"{stage_root}/ckpt", f"{stage_root}/out")
    assert len(glob.glob(f"{stage_root}/ckpt/state/0/[0-9]*")) == 2


MODEL = LinearModel("t", "probability", 0.5, -0.5, (("tenure", -2.0), ("MonthlyCharges", 1.25)))


def published(spark, sinks):
    rows = [sorted(map(str, spark.read.option("header", True).csv(path).drop("landing_id").collect()))
            for path in (sinks.export_path, f"{sinks.archive_location}/predictions")]
    return [*rows, _as_set(spark.table(sinks.table))]


def test_stored_latest_lines_are_read_by_column_and_give_the_same_features(spark):
    rows = _all_rows(spark, [1, 2, 3, 5])
    features = featurize(rows, materialize=True)
    assert features.inputFiles() and _as_set(features) == _as_set(featurize(rows))


def test_training_pairs_are_joined_once(spark, stage_root):
    _all_rows(spark, [1, 2, 3]).write.parquet(f"{stage_root}/churn_raw.parquet")
    outcomes = [("0001-AAAAA", T0, 1, None), ("0002-BBBBB", T0, 0, None), ("0009-IIIII", T0, 1, None)]  # made up
    spark.createDataFrame(outcomes, "customerID string, observed_at timestamp, churned int, reason string").write.parquet(
        f"{stage_root}/churn_outcomes.parquet")
    pairs, names = training_pairs(spark, stage_root)
    assert {(r[KEY], r["label"]) for r in pairs.collect()} == {("0001-AAAAA", 1.0), ("0002-BBBBB", 0.0)} and len(names) == 26
    assert "Join" not in pairs._jdf.queryExecution().executedPlan().toString()
