"""Delivered CSV files, exact text rules, and stored models. The values are made up for
the tests; expected results are stated here."""

import csv
import os
import random

import pytest
from pyspark.sql import types as T

from tabscore.functions.text import encode_mapping, parse_float32, parse_int_trunc
from tabscore.plans import csv_intake, model_objects, scoring, training
from tabscore.plans.churn import RAW_FIELDS, RAW_TEXT_SCHEMA, featurize, fit_spec_frame
from tabscore.operators.fit import load_spec
from tabscore.operators.model import LinearModel, score_linear
from tabscore.sources.csv_files import csv_records, file_blocks, table_blocks
from tabscore.sources.raw import SourceUnavailable, read_csv_text, read_with_fallback

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_files_are_read_by_their_own_headers(spark, tmp_dir):
    usual, turned = RAW_FIELDS, RAW_FIELDS[::-1]
    for name, header in (("a", usual), ("b", turned)):
        with open(os.path.join(tmp_dir, f"{name}.csv"), "w", newline="") as f:
            f.write(",".join(header) + "\r\n" + ",".join(f"{name}-{c}" for c in header) + "\r\n")
    rows = {r.customerID: r for r in read_csv_text(spark, tmp_dir, RAW_TEXT_SCHEMA, ["source_file", "line_no"]).collect()}
    assert set(rows) == {"a-customerID", "b-customerID"}
    assert rows["b-customerID"].gender == "b-gender" and rows["b-customerID"].line_no == 2
    with open(os.path.join(tmp_dir, "c.csv"), "w") as f:
        f.write(",".join(c for c in usual if c != "gender") + "\n")
    with pytest.raises(ValueError, match="c.csv.*gender"):
        read_csv_text(spark, tmp_dir, RAW_TEXT_SCHEMA)


def test_csv_records_keep_odd_values(spark):
    text = '\ufeffa,note,b\r\n 1 ,"x, ""y""\nz",\\\r\n"",,3,4\r\n5\r\n'
    files = spark.createDataFrame([(1, text), (2, "b\n7"), (3, None), (4, "")], "id long, content string")
    got = sorted((r.id, r.line_no, list(r.missing), r.aligned, r.a, r.b) for r in csv_records(table_blocks(files), "id", ["a", "b"]).collect())
    assert got == [
        (1, 1, [], True, None, None), (1, 2, [], True, " 1 ", "\\"), (1, 4, [], False, None, "3"), (1, 5, [], False, "5", None),
        (2, 1, ["a"], True, None, None), (2, 2, ["a"], True, None, "7"), (3, 1, ["a", "b"], True, None, None), (4, 1, ["a", "b"], True, None, None)]


def plain_records(text):
    """All records of a CSV text, character by character."""
    records, values, value, quoted, line, begin, i = [], [], "", False, 1, 1, 0
    while i < len(text):
        c = text[i]
        if quoted and text[i:i + 2] == '""':
            value, i = value + '"', i + 1
        elif c == '"':
            quoted = not quoted
        elif not quoted and c == ",":
            values, value = [*values, value], ""
        elif not quoted and (c == "\n" or text[i:i + 2] == "\r\n"):
            i += c == "\r"
            records.append((begin, [*values, value]))
            values, value, begin = [], "", line + 1
        else:
            value += c
        line += text[i] == "\n"
        i += 1
    return records + ([(begin, [*values, value])] if text and text[-1] != "\n" or quoted else [])


@pytest.mark.parametrize("size", [3, 11, 64, 10**6])
def test_records_do_not_depend_on_where_files_are_cut(spark, size):
    rng = random.Random(4)
    texts = [None]
    for _ in range(30):
        end = rng.choice(["\n", "\r\n"])
        cells = ["", "plain", "é\U0001F600", " 7 ", "lone\rreturn", "\0", "back\\slash", '"a, ""b"""', '"two\nlines"', '"\r\n\n"', '""""', '""']
        rows = [",".join(rng.choice(cells) for _ in range(rng.choice([3, 3, 3, 2, 4]))) for _ in range(rng.randrange(12))]
        texts.append(end.join(['a,"two\nlines",c', *rows]) + rng.choice([end, "", '\n1,"never closed\n2,3']))
    files = spark.createDataFrame(list(enumerate(texts)), "id long, content string")
    found = csv_records(table_blocks(files, block_bytes=size), "id").where("line_no > 1").collect()
    want = [(i, line, ["a", "two\nlines", "c"], len(values) == 3, [*[v or None for v in values], None, None][:3])
            for i, text in enumerate(texts) for line, values in plain_records(text or "") if line > 1]
    assert sorted((r.id, r.line_no, r.names, r.aligned, r["values"]) for r in found) == sorted(want, key=lambda r: r[:2])


def test_one_file_is_read_by_many_tasks(spark, tmp_dir):
    rows = [(f"{i:05}", 'a "quoted"\nvalue' if i % 7 == 0 else "x") for i in range(5000)]
    with open(f"{tmp_dir}/large.csv", "w", newline="") as f:
        csv.writer(f, lineterminator="\n").writerows([("k", "v"), *rows])
    own = spark.newSession()
    own.conf.set("spark.sql.files.maxPartitionBytes", "9k")
    blocks = file_blocks(own, tmp_dir, block_bytes=1000)
    assert blocks.rdd.getNumPartitions() > 5
    found = csv_records(blocks, "source_file", ["k", "v"]).where("line_no > 1").orderBy("line_no").collect()
    assert [(r.k, r.v) for r in found] == rows and found[-1].line_no == 5001 + sum("\n" in v for _, v in rows[:-1])


def test_types_of_columns_are_safe(spark):
    cells = {"key": ["007", "12"], "small": ["-2147483648", "0"], "large": ["2147483648", "1"], "huge": ["9223372036854775808", "1"],
             "price": ["-1.50", "12"], "exact": ["1234567890.123456", "1"], "odd": [" 7", "1e3"], "empty": ["", ""], "sign": ["+7", "1\n"]}
    text = "\n".join(",".join(f'"{v}"' for v in row) for row in [list(cells), *zip(*cells.values(), strict=True)]) + "\nonly,two\n"
    files = spark.createDataFrame([(5, text), (6, "lonely")], "id long, content string")
    found = {(r.id, r.column_name): (r.inferred_type, r.n_values, r.n_text) for r in csv_intake.infer_types(csv_records(table_blocks(files), "id"), "id").collect()}
    assert found == {(5, "key"): ("string", 2, 1), (5, "small"): ("int", 2, 0), (5, "large"): ("bigint", 2, 0), (5, "huge"): ("string", 2, 0),
                     (5, "price"): ("double", 2, 0), (5, "exact"): ("string", 2, 0), (5, "odd"): ("string", 2, 2), (5, "empty"): ("string", 0, 0),
                     (5, "sign"): ("string", 2, 2), (6, "lonely"): ("string", 0, 0)}


@pytest.mark.parametrize("remote", ["nosuch://bucket/raw", "/nowhere/at/all"])
def test_a_failing_remote_gives_way_to_the_local_copy(spark, tmp_dir, remote):
    with open(f"{tmp_dir}/a.csv", "w") as f:
        f.write("a,b\n1,2\n")
    schema = T.StructType([T.StructField("a", T.StringType())])
    assert [r.a for r in read_with_fallback(spark, remote, tmp_dir, schema, allow_stale=True).collect()] == ["1"]
    with pytest.raises(SourceUnavailable):
        read_with_fallback(spark, remote, tmp_dir, schema)


def test_text_ends_where_it_ends(spark):
    df = spark.createDataFrame([("1\n",), ("1",), ("1e39",), ("-1e39",), ("70.35",)], "t string")
    rows = df.select(encode_mapping("t", {"Yes": 1}).alias("code"), parse_float32("t").alias("x"), parse_int_trunc("t").alias("n")).collect()
    assert [r.code for r in rows] == [None, 1, None, None, None]
    assert [r.x for r in rows] == [1.0, 1.0, None, None, pytest.approx(70.35, rel=1e-6)]
    assert [r.n for r in rows] == [1, 1, None, None, 70]


def same_scores(a, b, tolerance=1e-9):
    a, b = ({r.customerID: (r.prediction, r.churn_probability) for r in df.collect()} for df in (a, b))
    assert a.keys() == b.keys() and len(a) > 100
    for key, (label, p) in a.items():
        assert label == b[key][0] and (p == b[key][1] if p is None else p == pytest.approx(b[key][1], rel=tolerance))


def test_stored_artefacts_give_the_daily_scores(spark):
    daily = scoring.predict_probability_model(spark, TABLES)
    same_scores(model_objects.score_feature_export(spark, TABLES), daily)
    objects = model_objects.score_with_model_objects(spark, TABLES)
    same_scores(objects.where(f"model_version = '{scoring.PRODUCTION_MODEL}'"), daily)
    label = objects.where(f"model_version = '{scoring.LABEL_MODEL}'")
    assert label.where("churn_probability is not null").isEmpty() and not label.isEmpty()
    both = training.score_with_retrained_model(spark, TABLES)
    same_scores(both.selectExpr("customerID", "production_prediction prediction", "production_probability churn_probability"), daily)


def test_a_spec_fitted_on_dirty_levels_scores_as_the_batch_itself(spark):
    raw, production = scoring.raw_table(spark, TABLES), scoring.model(spark, TABLES, scoring.PRODUCTION_MODEL)
    rows = fit_spec_frame(raw, "now", raw.agg({"landed_at": "max"}).scalar())
    same_scores(score_linear(featurize(raw, load_spec(rows, "now", production.features)), production), scoring.predict_probability_model(spark, TABLES))


def test_delivered_files_are_checked_and_scored(spark):
    checks = csv_intake.csv_delivery_check(spark, TABLES).collect()
    assert len(checks) == scoring.read_table(spark, TABLES, "landed_csv").count() == len({r.file_id for r in checks})
    sound = sum(r.n_records - r.n_misaligned for r in checks if not r.missing_fields)
    scored = csv_intake.score_landed_csv(spark, TABLES)
    assert 0 < scored.count() == scored.select("customerID").distinct().count() <= sound


def test_delivered_records_are_loaded_with_their_lines(spark):
    want = []
    for file in scoring.read_table(spark, TABLES, "landed_csv").collect():
        (_, header), *records = plain_records(file.content.removeprefix("\ufeff"))
        if set(RAW_FIELDS) <= set(header):
            for line, values in records:
                row = dict(zip(header, values, strict=False))
                if len(values) == len(header):
                    want.append((file.file_id, line, file.path, *[row.get(c) or None for c in [*RAW_FIELDS, csv_intake.NOTE]]))
    found = csv_intake.load_delivered_csv(spark, TABLES).drop("landed_at").collect()
    assert len(want) > 100 and sorted(map(tuple, found), key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])


def test_runs_append_to_one_predictions_table(spark):
    before = spark.table(scoring.PREDICTIONS_TABLE).count() if spark.catalog.tableExists(scoring.PREDICTIONS_TABLE) else 0
    rows = scoring.churn_score_batch(spark, TABLES).count() + scoring.churn_score_batch(spark, TABLES).count()
    assert spark.table(scoring.PREDICTIONS_TABLE).count() == before + rows


# A made-up extract with a repeated line, a charge with a space in it, a blank charge, and
# a missing contract; 20 fields in the order of the schema.
EXTRACT = """\
A1,Female,0,Yes,No,10,No,No phone service,DSL,No,Yes,No,No,No,No,Month-to-month,Yes,Electronic check,20,200
A1,Female,0,Yes,No,10,No,No phone service,DSL,No,Yes,No,No,No,No,Month-to-month,Yes,Electronic check,20,200
A2,Male,1,No,No,40,Yes,Yes,Fiber optic,Yes,No,Yes,Yes,Yes,Yes,One year,No,Mailed check,100,4 200
A3,Male,0,Yes,Yes,0,Yes,No,No,{none},{none},{none},{none},{none},{none},Two year,No,Bank transfer,40," "
A4,Female,0,No,No,20,Yes,No,DSL,Yes,No,No,Yes,No,No,,Yes,Credit card,60,1200
""".format(none="No internet service")


def test_an_extract_from_file_to_scores(spark, tmp_dir):
    with open(os.path.join(tmp_dir, "extract.csv"), "w") as f:
        f.write(",".join(RAW_FIELDS) + "\n" + EXTRACT)
    raw = read_csv_text(spark, tmp_dir, RAW_TEXT_SCHEMA, ["landing_id", "line_no", "landed_at"])
    features = featurize(raw)
    contract = [f"Contract_{level}" for level in ("Month-to-month", "One_year", "Two_year")]
    columns = ["gender", "MultipleLines", "TechSupport", "tenure", "MonthlyCharges", "TotalCharges", *contract]
    assert {r.customerID: tuple(r[c] for c in columns) for r in features.collect()} == {
        "A1": (1, 0, 0, 0.25, 0.0, 0.0, 1, 0, 0), "A2": (0, 1, 1, 1.0, 1.0, 1.0, 0, 1, 0),
        "A3": (0, 0, 0, 0.0, 0.25, None, 0, 0, 1), "A4": (1, 0, 1, 0.5, 0.5, 0.25, 0, 0, 0)}
    weights = {"tenure": -2, "MonthlyCharges": 1.25, "TotalCharges": -0.5, "SeniorCitizen": 0.25, "TechSupport": -0.5,
               "InternetService_Fiber_optic": 0.75, "Contract_Month-to-month": 1, "Contract_Two_year": -0.75, "PaymentMethod_Electronic_check": 0.5}
    scored = score_linear(features, LinearModel("made-up", "probability", 0.5, -0.5, tuple(weights.items())))
    assert {r.customerID: (r.prediction, r.churn_probability and round(r.churn_probability, 6)) for r in scored.collect()} == {
        "A1": (1, 0.622459), "A2": (0, 0.2227), "A3": (0, None), "A4": (0, 0.182426)}
