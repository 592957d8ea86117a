"""Phrases counted and ranked against their definition. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tabscore.llm import collocations
from tabscore.llm.workspace import Workspace


def brute_phrases(rows, most, min_count, top):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for n in range(1, most + 1):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        kept = []
        for p, a in phrases.items():
            longer = [b for q, b in phrases.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= 50 * a for b in longer):
                score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(found)


def made_texts(rng, n):
    vocabulary = ["the", "of", "Café", "ü", "a-b", "x", "Tree", *[f"w{i}" for i in range(30)]]
    common = ["new york city", "out of", "by the way , then", "A b c d"]
    for _ in range(n):
        yield "".join(rng.choice(common if rng.random() < 0.2 else vocabulary) + rng.choice([" "] * 12 + ["  ", "\t", ". ", "\n", "\x0b", ",", "\xa0"])
                      for _ in range(rng.randrange(60)))


@pytest.mark.parametrize("most", [2, 3, 4])
def test_phrases_are_those_of_the_definition(spark, most):
    rng = random.Random(most)
    texts = list(made_texts(rng, 150))
    rows = [(t, rng.choice(["en", "en", "de", None, "und"])) for t in texts] + [(texts[0], "en")] * 12 + [(None, "en"), ("", None), ("...", "fr"), ("one", "es")]
    df = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 as n", "'x' as phrase", "2 as chunk")
    found = collocations.collocations(df, Workspace(spark, "t"), max_words=most, top=40)
    assert sorted(map(tuple, found.collect())) == brute_phrases(rows, most, 10, 40)


def test_very_long_texts_are_cut_into_chunks(spark):
    text = "some words " * 100_000
    chunks, _ = collocations.parse([text.encode()])
    assert max(map(len, chunks)) < 20_000 and b"".join(c.split(b"\r")[0] for c in chunks) == text.strip().encode()
    assert max(map(len, chunks)) > 5000  # no word of it begins a chunk
    found = collocations.collocations(spark.createDataFrame([(text, "en")], "text string, lang string"), Workspace(spark, "t"), max_words=2).collect()
    assert [(r.phrase, r.a, r.l, r.r, r.n) for r in found] == [("some words", 100_000, 100_000, 100_000, 200_000), ("words some", 99_999, 100_000, 100_000, 200_000)]


def test_exact_scores_of_large_counts(spark):
    df = spark.sql("select cast(1000000 as decimal(7,0)) * cast(900000000000001 as decimal(15,0)) * cast(900000000000001 as decimal(15,0)) x, "
                   "cast(900000000000007 as decimal(18,0)) * cast(900000000000009 as decimal(18,0)) y")
    assert df.selectExpr("x div y as s").first().s == 10**6 * 900000000000001**2 // (900000000000007 * 900000000000009)


def test_no_texts_give_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string"), Workspace(spark, "t")).count() == 0
