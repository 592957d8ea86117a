"""Column functions: number parsing, encoding and UTC calendar maths."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabscore.functions import (
    encode_mapping,
    is_blank,
    parse_float32,
    parse_int_trunc,
    parse_numeric_text,
    run_time_from_key,
    utc_date,
    utc_week_start,
)


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_int_truncates_toward_zero_and_rejects_junk(spark):
    got = _one_col(spark, ["12.7", "-12.7", "x", "1e20", " 7", "\t12.0\n", "-1", "", None,
                           "2147483647", "2147483648", "1d", "Infinity", "+5", ".5", "1."],
                   parse_int_trunc)
    assert got == [12, -12, None, None, 7, 12, -1, None, None,
                   2147483647, None, None, None, 5, 0, 1]


def test_float_has_32_bit_precision(spark):
    got = _one_col(spark, ["70.35", "$70.35", "70,35", " 70.35 ", "n/a", None, "1e3"], parse_float32)
    assert got[0] == pytest.approx(70.3499984741211, abs=0)
    assert got[1:3] == [None, None]
    assert got[3] == got[0]
    assert got[4:6] == [None, None]
    assert got[6] == 1000.0


def test_amount_text_drops_spaces_only(spark):
    nbsp = "1 397.47"
    got = _one_col(spark, ["4 200", " ", "", "1,000", "1 397.47", nbsp, "#VALUE!", None], parse_numeric_text)
    assert got[0] == 4200.0
    assert got[1:4] == [None, None, None]
    assert got[4] == pytest.approx(1397.47, rel=1e-7)
    assert got[5:] == [None, None, None]


def test_flag_encoding_is_case_sensitive_and_keeps_integers(spark):
    got = _one_col(spark, ["Yes", "No", "1", "yes", None, "+3", "-2", " 1", "Y"],
                   lambda c: encode_mapping(c, {"Yes": 1, "No": 0}))
    assert got == [1, 0, 1, None, None, 3, -2, None, None]


def test_blank_means_empty_or_spaces(spark):
    got = _one_col(spark, ["", " ", "  ", "\t", "a", None], is_blank)
    assert got == [True, True, True, False, False, False]


def test_utc_days_do_not_depend_on_session_time_zone(spark):
    ts = dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            r = df.select(utc_date("t").alias("d"), utc_week_start("t").alias("w")).first()
            assert r["d"] == dt.date(2026, 3, 1)
            assert r["w"] == dt.date(2026, 2, 23)  # the Monday before
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_run_time_from_archive_key(spark):
    keys = ["predictions/predictions_20260105_031500.csv", "predictions/predictions_20261399_000000.csv",
            "other.csv", None]
    got = _one_col(spark, keys, run_time_from_key)
    assert got[0] == dt.datetime(2026, 1, 5, 3, 15, 0)
    assert got[1:] == [None, None, None]


def test_unknown_values_can_be_kept_or_rejected(spark):
    keep = _one_col(spark, ["Yes", "yes", None, "2"],
                    lambda c: encode_mapping(c, {"Yes": 1, "No": 0}, on_unknown="keep"))
    assert keep == ["1", "yes", None, "2"]
    ok = _one_col(spark, ["Yes", None], lambda c: encode_mapping(c, {"Yes": 1}, on_unknown="error"))
    assert ok == [1, None]
    with pytest.raises(Exception, match="unmapped value: maybe"):
        _one_col(spark, ["maybe"], lambda c: encode_mapping(c, {"Yes": 1}, on_unknown="error"))
