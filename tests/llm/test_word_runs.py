"""Periodic runs against their definition. All texts are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from tabscore.llm import word_runs


def brute_runs(words):
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        i = 0
        while i < n - period:
            end = i
            while end < n - period and words[end] == words[end + period]:
                end += 1
            length = end + period - i
            if end > i and length >= max(6, 4 * period):
                piece = words[i:i + length]
                if not any(piece[q:] == piece[:-q] for q in range(1, period)):
                    found.append((i, length, period))
            i = max(end, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_text(rng):
    words = []
    while len(words) < rng.randrange(1, 90):
        unit = [rng.choice("abcde") for _ in range(rng.choice([1, 1, 2, 3, 5, 6, 7, 9, 12]))]
        words += (unit * 9)[:rng.randrange(1, 6 * len(unit) + 2)] if rng.random() < 0.6 else unit
    return words


def test_runs_are_those_of_the_definition():
    rng = random.Random(1)
    for _ in range(150):
        texts = [made_text(rng) for _ in range(8)] + [[]]
        words = np.array([ord(w) for t in texts for w in t], np.int64)
        first, want = 0, []
        for t in texts:
            want += [(first + s, n, p) for s, n, p in brute_runs(t)]
            first += len(t)
        found = word_runs.word_runs(words, np.array([len(t) for t in texts]))
        assert [tuple(map(int, r)) for r in found] == want


def test_next_value_of_a_slice():
    rng = np.random.default_rng(4)
    values = rng.permutation(200)
    tree = word_runs.WaveletTree(values)
    low, bound = rng.integers(0, 200, 500), rng.integers(0, 300, 500)
    high = np.minimum(200, low + rng.integers(0, 60, 500))
    want = [min((v for v in values[a:b] if v >= x), default=-1) for a, b, x in zip(low, high, bound, strict=True)]
    assert tree.successor(low, high, bound).tolist() == want


def collapsed(words, runs):
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_of_a_table(spark):
    rng = random.Random(5)
    texts = [None, "", " \t\n", "one", "É é É é É é É é", "x " * 6, "x " * 5, "a b " * 9, "word " * 200_000,
             "\x0b".join(made_text(rng)), *[" ".join(made_text(rng)) for _ in range(40)]]
    rows = [(i, t, "clash", 3) for i, t in enumerate(texts)] + [(None, "y y y y y y", None, None), (3, "one", "clash", 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed int")
    summary = word_runs.run_summary(word_runs.find_runs(df)).collect()
    assert len(summary) == len(rows)
    texts = {None: "y y y y y y", **dict(enumerate(texts))}
    for row in summary:
        words = [w for w in (texts[row.doc_id] or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
        runs = brute_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=None)
        assert row.n_runs == len(runs)
        assert (row.start, row.length, row.period) == (best or (None,) * 3)
        assert row.exponent_milli == (1000 * best[1] // best[2] if best else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(collapsed(words, runs).encode()).hexdigest()


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_tables_without_words(spark, rows):
    assert [r.n_runs for r in word_runs.run_summary(word_runs.find_runs(spark.createDataFrame(rows, "doc_id long, text string"))).collect()] == [0] * len(rows)
