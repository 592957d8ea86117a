"""Operators on small tables built here, checked against brute-force Python."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabscore.operators.dedup import any_per_key, latest_per_key
from tabscore.operators.encode import min_max_scale, one_hot
from tabscore.operators.fit import (
    FeatureSpec,
    bounds_table,
    fit_levels,
    lazy_bounds,
    load_spec,
    with_batch_bounds,
)
from tabscore.operators.history import merge_latest, segmented_previous, segmented_running_count
from tabscore.operators.metrics import auc_by_group, threshold_sweep
from tabscore.operators.model import LinearModel, predict_batch, score_linear, threshold_label
from tabscore.operators.stats import pearson_matrix
from tabscore.operators.vector import split_features


def test_latest_per_key_groups_null_keys_and_keeps_latest(spark):
    rows = [(None, 1, "a"), (None, 2, "b"), ("k", 1, "c"), ("k", 3, "d"), ("K", 2, "e"), (" k", 0, "f")]
    df = spark.createDataFrame(rows, "key string, t int, v string")
    got = {r["key"]: r["v"] for r in latest_per_key(df, ["key"], ["t"]).collect()}
    assert got == {None: "b", "k": "d", "K": "e", " k": "f"}


def test_any_per_key_keeps_whole_rows(spark):
    rows = [(k, i, f"{k}{i}") for k in ("a", "b", None) for i in range(5)]
    df = spark.createDataFrame(rows, "key string, i int, v string")
    out = any_per_key(df, ["key"]).collect()
    assert sorted((r["key"] or "") for r in out) == ["", "a", "b"]
    source = {tuple(r) for r in rows}
    assert all(tuple(r) in source for r in out)


def test_one_hot_levels_nulls_and_names(spark):
    df = spark.createDataFrame([("b",), ("A",), (None,), ("v1.2 (old)",)], "c string")
    out = one_hot(df, {"c": ["A", "b", "v1.2 (old)"]})
    assert out.columns == ["c_A", "c_b", "c_v1.2_(old)"]
    assert [tuple(r) for r in out.collect()] == [(0, 1, 0), (1, 0, 0), (0, 0, 0), (0, 0, 1)]


def test_one_hot_name_collisions(spark):
    df = spark.createDataFrame([("a b",), ("a_b",)], "c string")
    with pytest.raises(ValueError, match="collides"):
        one_hot(df, {"c": ["a b", "a_b"]})
    df2 = spark.createDataFrame([("A",), ("a",)], "c string")
    with pytest.raises(ValueError, match="collides"):
        one_hot(df2, {"c": ["A", "a"]})
    out = one_hot(df2, {"c": ["A", "a"]}, on_collision="suffix")
    assert out.columns == ["c_A", "c_a__2"]
    assert [tuple(r) for r in out.collect()] == [(1, 0), (0, 1)]


def test_min_max_scale_constant_null_and_nan(spark):
    df = spark.createDataFrame(
        [(7.0, None, 1.0), (7.0, None, float("nan")), (7.0, None, 3.0)],
        "k double, n double, x double")
    scaled = min_max_scale(df, lazy_bounds(df, ["k", "n", "x"])).collect()
    assert [r["k"] for r in scaled] == [7.0, 7.0, 7.0]
    assert [r["n"] for r in scaled] == [None, None, None]
    assert scaled[0]["x"] == 0.0 and scaled[2]["x"] == 1.0


def test_saved_bounds_are_not_clipped(spark):
    df = spark.createDataFrame([(15.0,), (5.0,)], "x double")
    got = [r["x"] for r in min_max_scale(df, {"x": (0.0, 10.0)}).collect()]
    assert got == [1.5, 0.5]


def test_batch_bounds_match_per_batch_fit(spark):
    rnd = random.Random(3)
    rows = [(b, rnd.choice([None, rnd.uniform(-5, 5)])) for b in range(4) for _ in range(30)]
    df = spark.createDataFrame(rows, "b int, x double")
    out = min_max_scale(*with_batch_bounds(df, ["x"], ["b"])).collect()
    for b in range(4):
        xs = [x for bb, x in rows if bb == b and x is not None]
        lo, hi = min(xs), max(xs)
        want = sorted((x - lo) / (hi - lo) for bb, x in rows if bb == b and x is not None)
        got = sorted(r["x"] for r in out if r["b"] == b and r["x"] is not None)
        assert got == pytest.approx(want)


def test_bounds_table_empty_column(spark):
    df = spark.createDataFrame([(None, 1.0)], "a double, b double")
    rows = {r["column_name"]: r for r in bounds_table(df, ["a", "b"]).collect()}
    assert (rows["a"]["min_value"], rows["a"]["max_value"], rows["a"]["n_values"]) == (None, None, 0)
    assert rows["b"]["n_values"] == 1


def test_fit_levels_sorted_by_code_point_and_guarded(spark):
    df = spark.createDataFrame([("b",), ("B",), ("a",), (None,), ("é",)], "c string")
    assert fit_levels(df, ["c"]) == {"c": ["B", "a", "b", "é"]}
    wide = spark.createDataFrame([(str(i),) for i in range(60)], "c string")
    with pytest.raises(ValueError, match="too many levels"):
        fit_levels(wide, ["c"], max_levels=50)


def test_spec_round_trip_and_missing_id(spark):
    import datetime as dt

    spec = FeatureSpec(levels={"c": ["x", "y"]}, bounds={"t": (0.0, 10.0)})
    rows = spec.to_frame(spark, "s1", dt.datetime(2026, 1, 1))
    back = load_spec(rows, "s1")
    assert back.levels == {"c": ["x", "y"]} and back.bounds == {"t": (0.0, 10.0)}
    with pytest.raises(ValueError, match="not found"):
        load_spec(rows, "nope")


def test_split_features_checks_before_running(spark):
    df = spark.createDataFrame([("k", 1, 2.5, None)], "id string, a int, b double, c double")
    out = split_features(df, "id").collect()[0]
    assert out["features"] == [1.0, 2.5, None]
    with pytest.raises(ValueError, match="key column"):
        split_features(df, "nope")
    bad = spark.createDataFrame([("k", "x")], "id string, s string")
    with pytest.raises(ValueError, match="not numeric"):
        split_features(bad, "id")


def test_threshold_label_is_strict_and_nan_safe(spark):
    df = spark.createDataFrame([(0.5,), (0.500001,), (float("nan"),), (None,)], "p double")
    assert [r[0] for r in df.select(threshold_label("p", 0.5)).collect()] == [0, 1, 0, 0]


# Stand-in models for the scoring interface (made up for the tests).
W = np.array([0.5, -1.0, 2.0])
B = -0.25


def _p(x):
    return 1.0 / (1.0 + np.exp(-(x @ W + B)))


class ScoreModel:
    def predict(self, x):
        return _p(x).reshape(-1, 1)


class Float32Model:
    def predict(self, x):
        return _p(x).astype("float32")


class Classifier:
    def predict(self, x):
        return (_p(x) > 0.6).astype("int64")

    def predict_proba(self, x):
        p = _p(x)
        return np.stack([1 - p, p], axis=1)


class LabelOnly:
    def predict(self, x):
        return (_p(x) > 0.5).astype("int64")


class Wide:
    def predict(self, x):
        return np.zeros((len(x), 3))


def _features(spark):
    rnd = random.Random(7)
    rows = [(f"c{i}", rnd.random(), rnd.random(), None if i % 17 == 0 else rnd.random()) for i in range(200)]
    return spark.createDataFrame(rows, "customerID string, a double, b double, c double")


def test_linear_model_matches_python_models(spark):
    df = _features(spark)
    lin = LinearModel("t", "probability", 0.5, B, (("a", 0.5), ("b", -1.0), ("c", 2.0)))
    native = {r["customerID"]: r for r in score_linear(df, lin).collect()}
    vec = split_features(df, "customerID")
    for loader, has_p in ((ScoreModel, True), (Float32Model, True)):
        out = predict_batch(vec, loader).collect()
        for r in out:
            n = native[r["customerID"]]
            if n["churn_probability"] is None:
                assert r["churn_probability"] is None and r["prediction"] == 0
            else:
                assert r["churn_probability"] == pytest.approx(n["churn_probability"], rel=1e-6)
                if abs(n["churn_probability"] - 0.5) > 1e-6:
                    assert r["prediction"] == n["prediction"]
    clf = {r["customerID"]: r for r in predict_batch(vec, Classifier).collect()}
    for cid, n in native.items():
        if n["churn_probability"] is not None:
            assert clf[cid]["prediction"] == int(n["churn_probability"] > 0.6)
    label = predict_batch(vec, LabelOnly, with_probability=False)
    assert label.columns == ["customerID", "prediction"]
    with pytest.raises(Exception, match="shape"):
        predict_batch(vec, Wide).collect()


def test_missing_model_feature_fails_before_running(spark):
    df = _features(spark)
    lin = LinearModel("t", "probability", 0.5, 0.0, (("zz", 1.0),))
    with pytest.raises(ValueError, match="zz"):
        score_linear(df, lin)


def test_correlation_of_large_close_values(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=4000)
    rows = np.stack([1e9 + x, -3e9 + 2 * x + rng.normal(size=4000)], 1)
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["a", "b"])).repartition(6)
    got = pearson_matrix(df, ["a", "b"]).first()
    assert got["n_pairs"] == 4000
    assert got["correlation"] == pytest.approx(np.corrcoef(*(rows - rows[0]).T)[0, 1], abs=1e-9)


def test_pearson_matrix_matches_numpy(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(300):
        a = rnd.random()
        rows.append((a, 2 * a + rnd.random() * 0.1, None if i % 7 == 0 else rnd.random(), 1.0, i % 2))
    cols = ["a", "b", "c", "k", "i"]
    df = spark.createDataFrame(rows, "a double, b double, c double, k double, i int")
    got = {(r["feature_a"], r["feature_b"]): r for r in pearson_matrix(df, cols).collect()}
    assert len(got) == 10
    for x, y in itertools.combinations(range(5), 2):
        pairs = [(r[x], r[y]) for r in rows if r[x] is not None and r[y] is not None]
        r = got[(cols[x], cols[y])]
        assert r["n_pairs"] == len(pairs)
        xs, ys = np.array(pairs).T
        if xs.min() == xs.max() or ys.min() == ys.max():
            assert r["correlation"] is None
        else:
            assert r["correlation"] == pytest.approx(np.corrcoef(xs, ys)[0, 1], abs=1e-9)


def test_auc_matches_all_pairs(spark):
    rnd = random.Random(5)
    rows = [(g, round(rnd.random(), 1), rnd.randint(0, 1)) for g in ("x", "y") for _ in range(80)]
    rows.append(("z", 0.5, 1))  # no negatives: not reported
    df = spark.createDataFrame(rows, "g string, p double, y int")
    got = {r["g"]: r["auc"] for r in auc_by_group(df, ["g"], "p", "y").collect()}
    assert set(got) == {"x", "y"}
    for g in ("x", "y"):
        pos = [p for gg, p, y in rows if gg == g and y == 1]
        neg = [p for gg, p, y in rows if gg == g and y == 0]
        won = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
        assert got[g] == pytest.approx(won / (len(pos) * len(neg)))


def test_threshold_sweep_undefined_ratios(spark):
    df = spark.createDataFrame([(0.05, 1), (0.95, 1)], "p double, y int")
    rows = {r["threshold"]: r for r in threshold_sweep(df, "p", "y", [0.1, 0.99]).collect()}
    assert rows[0.1]["precision"] == 1.0 and rows[0.1]["recall"] == 0.5
    assert rows[0.99]["precision"] is None and rows[0.99]["f1"] is None


def test_segmented_previous_matches_plain_window(spark):
    rnd = random.Random(2)
    rows = []
    for i in range(400):
        key = "hot" if i % 3 else f"k{i % 11}"
        rows.append((key, rnd.randint(0, 5), i, rnd.choice(["a", "b", None])))
    df = spark.createDataFrame(rows, "key string, seg int, n int, v string")
    order = [F.col("seg"), F.col("n")]
    got = segmented_previous(df, "key", order, [F.col("seg"), F.floor(F.col("n") / 50)], F.col("v"))
    w = Window.partitionBy("key").orderBy("seg", "n")
    want = df.select("*", F.lag("v").over(w).alias("prev"), (F.row_number().over(w) == 1).alias("is_first"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    counted = segmented_running_count(df, "key", order, [F.col("seg"), F.floor(F.col("n") / 50)])
    want_n = df.select("*", F.row_number().over(w).alias("running"))
    assert sorted(map(tuple, counted.collect()), key=str) == sorted(map(tuple, want_n.collect()), key=str)


def test_merge_latest_is_idempotent_and_matches_one_pass(spark):
    import datetime as dt

    def run(i):
        return dt.datetime(2026, 1, 1 + i)

    rows = [(f"predictions/predictions_2026010{1 + i}_000000.csv", run(i), f"c{j}", (i + j) % 2, 0.1 * ((i * j) % 10))
            for i in range(4) for j in range(6) if (i + j) % 3]
    schema = "archive_key string, run_at timestamp, customerID string, prediction int, churn_probability double"
    df = spark.createDataFrame(rows, schema)
    one_pass = merge_latest(None, df)
    step = None
    for i in range(4):
        part = df.filter(F.col("run_at") == F.lit(run(i)))
        step = merge_latest(step, part)
        step = merge_latest(step, part)  # merging the same run again changes nothing
    assert sorted(map(tuple, step.collect()), key=str) == sorted(map(tuple, one_pass.collect()), key=str)
    assert all(math.isfinite(r["n_runs"]) for r in one_pass.collect())


def test_running_sum_spans_slices(spark):
    from tabscore.operators.rank import rank_within, running_sum

    rnd = random.Random(9)
    rows = [("hot" if i % 5 else f"g{i % 3}", i, rnd.randint(0, 9)) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, o int, v int")
    got = running_sum(df, ["g"], [F.col("o")], F.col("v"), "s", inclusive=False, slices=8).collect()
    ranks = {(r["g"], r["o"]): r["r"] for r in rank_within(df, ["g"], [F.col("o")], "r").collect()}
    for r in got:
        before = [v for g, o, v in rows if g == r["g"] and o < r["o"]]
        assert r["s"] == sum(before)
        assert ranks[(r["g"], r["o"])] == len(before) + 1


def test_python_model_scores_the_feature_table_like_the_native_path(spark):
    import os

    from conftest import data_root
    from tabscore.plans.scoring import score_raw, score_with_python_model

    raw = spark.read.parquet(os.path.join(data_root(), "sf0.001", "churn_raw.parquet"))
    weights = (("tenure", -2.0), ("MonthlyCharges", 1.25), ("Contract_Month-to-month", 1.0))
    lin = LinearModel("t", "probability", 0.5, -0.5, weights)
    native = {r["customerID"]: r["churn_probability"] for r in score_raw(raw, lin).collect()}
    got = {r["customerID"]: r["churn_probability"]
           for r in score_with_python_model(raw, LinearStandIn).collect()}
    assert got.keys() == native.keys()
    for k, p in native.items():
        assert (p is None and got[k] is None) or got[k] == pytest.approx(p, rel=1e-9)


# Column positions of tenure, MonthlyCharges and Contract_Month-to-month in the vector.
STAND_IN_COLUMNS = (4, 14, 19)


class LinearStandIn:
    """Made-up model over the 26-feature vector, same weights as the native check."""

    def predict(self, x):
        z = -0.5 - 2.0 * x[:, STAND_IN_COLUMNS[0]] + 1.25 * x[:, STAND_IN_COLUMNS[1]] + x[:, STAND_IN_COLUMNS[2]]
        return 1.0 / (1.0 + np.exp(-z))
