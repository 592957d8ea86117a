"""Exact duplicates of streamed documents. All texts are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tabscore.llm import exact_dedup
from tabscore.llm.workspace import Workspace

DOCS = "doc_id long, text string, lang string, digest string, copies long"


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def brute_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lowered(text)].append(doc_id)
    found = []
    for doc_id, text in rows:
        ids = groups[lowered(text)]
        keep = max((i for i in ids if i is not None), default=None)
        found.append((doc_id, keep, len(ids), hashlib.sha256(lowered(text).encode()).hexdigest()))
    return sorted(found, key=str)


def found_groups(df):
    return sorted(((r.doc_id, r.keep_id, r.group_size, bytes(r.digest).hex()) for r in df.collect()), key=str)


def made_rows(rng, n):
    texts = ["", None, "one", "One", "ONE ", "É", "é", "a\nb", "same text " * 3000]
    return [(i, rng.choice(texts) if rng.random() < 0.7 else f"text {rng.randrange(9 * n)}") for i in range(n)]


def write(spark, rows, path):
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'en' lang", "'x' digest", "7L copies")
    df.repartition(3).write.mode("append").parquet(path)


def test_groups_of_files_that_land_one_after_another(spark, tmp_dir):
    rng = random.Random(2)
    rows = made_rows(rng, 300) + [(None, "one"), (None, "only here"), (7, "repeated id"), (7, "repeated id")]
    source, state = f"{tmp_dir}/docs", f"{tmp_dir}/state"
    write(spark, rows[:200], source)
    first = exact_dedup.exact_groups(spark, source, Workspace(spark, "t"), state, batch_bytes=1)
    assert found_groups(first) == brute_groups(rows[:200])
    write(spark, rows[200:], source)
    second = exact_dedup.exact_groups(spark, source, Workspace(spark, "t"), state, batch_bytes=1)
    assert found_groups(second) == brute_groups(rows)
    kept = second.where("kept").groupBy("digest").count()
    assert kept.where("count <> 1").isEmpty() and kept.count() == len({lowered(t) for _, t in rows})
    again = exact_dedup.exact_groups(spark, source, Workspace(spark, "t"), state)
    assert found_groups(again) == brute_groups(rows)


def test_different_texts_with_one_digest_stay_apart(spark, tmp_dir):
    rows = made_rows(random.Random(3), 200)
    write(spark, rows, f"{tmp_dir}/docs")
    found = exact_dedup.exact_groups(spark, f"{tmp_dir}/docs", Workspace(spark, "t"),
                                     digest=lambda text: (F.length(text) % 5).cast("string").cast("binary"))
    assert [r[:3] for r in found_groups(found)] == [r[:3] for r in brute_groups(rows)]
    assert found.where("kept").count() == len({lowered(t) for _, t in rows})


def test_entries_of_few_documents_are_not_sent_to_every_task(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_MANY", 20)
    rows = [(i, f"pair {i // 2}") for i in range(300)] + [(i, f"often {i % 3}") for i in range(300, 400)]
    write(spark, rows, f"{tmp_dir}/docs")
    found = exact_dedup.exact_groups(spark, f"{tmp_dir}/docs", Workspace(spark, "t"))
    assert found_groups(found) == brute_groups(rows)
    assert found.where("kept").count() == 153
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [digest" in plan


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_tables_of_a_single_file(spark, tmp_dir, rows):
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.parquet(f"{tmp_dir}/documents.parquet")
    found = exact_dedup.exact_duplicate_documents(spark, tmp_dir)
    assert [tuple(r) for r in found.collect()] == [(i, i, 1, True, hashlib.sha256(b"").hexdigest()) for i, _ in rows]
