"""Properties over generated raw lines (made-up customers with dirty values)."""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tabscore.__main__ import main
from tabscore.operators.model import LinearModel, score_linear
from tabscore.plans.churn import CATEGORY_LEVELS, KEY, RAW_SCHEMA, featurize, feature_columns

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
TEXT = {
    "gender": ["Male", "Female", "male", "", None],
    "SeniorCitizen": ["0", "1", "1.0", "yes", None],
    "tenure": ["0", "12", "72", " 7", "12.9", "-1", "1e20", "", None],
    "MonthlyCharges": ["18.25", "70.35", "$70.35", " 99.9 ", "n/a", None],
    "TotalCharges": ["1 397.47", " ", "", "150.5", "#VALUE!", None],
    "InternetService": CATEGORY_LEVELS["InternetService"] + ["Fiber Optic", None],
    "Contract": CATEGORY_LEVELS["Contract"] + ["1 year", None],
    "PaymentMethod": CATEGORY_LEVELS["PaymentMethod"] + ["Digital wallet", None],
}
FLAG = ["Yes", "No", "yes", "1", None]

line = st.fixed_dictionaries({
    "key": st.sampled_from(["0001-AAAAA", "0002-BBBBB", "0000-DUMMY", " 0001-AAAAA", None]),
    "landing": st.integers(1, 4),
    **{c: st.sampled_from(v) for c, v in TEXT.items()},
    "flag": st.sampled_from(FLAG),
})


def _rows(lines):
    fields = [f.name for f in RAW_SCHEMA.fields]
    out = []
    for i, d in enumerate(lines):
        row = {c: d.get(c, d["flag"]) for c in fields[:20]}
        row["customerID"] = d["key"]
        row.update(landing_id=d["landing"], source_file=f"s3a://b/raw/{d['landing']}.csv", line_no=i + 2,
                   extracted_at=None, landed_at=T0 + dt.timedelta(days=d["landing"]))
        out.append(tuple(row[c] for c in fields))
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, min_size=1, max_size=40))
def test_feature_laws(spark, lines):
    raw = spark.createDataFrame(_rows(lines), RAW_SCHEMA)
    feats = featurize(raw)
    rows = feats.collect()
    keys = [r[KEY] for r in rows]
    assert len(keys) == len(set(keys)) == len({d["key"] for d in lines})
    for col, levels in CATEGORY_LEVELS.items():
        names = [n for n in feature_columns() if n.startswith(col + "_")]
        assert all(sum(r[n] for n in names) in (0, 1) for r in rows)
    for c in ("tenure", "MonthlyCharges", "TotalCharges"):
        values = [r[c] for r in rows if r[c] is not None]
        if len(set(values)) > 1:
            assert min(values) == 0.0 and max(values) == 1.0
    model = LinearModel("t", "probability", 0.5, 0.1, (("tenure", -1.0), ("gender", 0.5)))
    one = sorted(map(tuple, score_linear(feats, model).collect()), key=str)
    many = sorted(map(tuple, score_linear(featurize(raw.repartition(7)), model).collect()), key=str)
    assert one == many


def test_command_line_scores_and_archives(spark, tmp_dir):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    export = os.path.join(tmp_dir, "export")
    code = main(["score", "--tables", tables, "--export", export, "--archive", tmp_dir,
                 "--run-time", "2026-07-03T06:00:00"])
    assert code == 0
    assert os.path.isdir(os.path.join(tmp_dir, "predictions", "predictions_20260703_060000.csv"))
    assert spark.read.option("header", True).csv(export).count() > 0
