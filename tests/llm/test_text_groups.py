"""SimHash groups, components, languages, personal data and the corpus pipeline.

All texts, names and identifiers here are made up for the tests."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tabscore.llm import language_id, pii, simhash
from tabscore.llm.components import connected_components
from tabscore.llm.workspace import Workspace

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "one two", "A b\x0bC  d ", "É É x y z", "word " * 70000])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert simhash.fingerprint(text) == brute_fingerprint(text)


def brute_components(ids, links):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_repeated_links(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(5, i) for i in range(200, 260)]
    links = chain + star + [(b, a) for a, b in chain] + [(7, 7)]
    found = connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long"), Workspace(spark, "t"))
    want = brute_components({i for link in chain + star for i in link}, chain + star)
    assert {r.node: r.component for r in found.collect()} == want


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), Workspace(spark, "t")).count() == 0


@pytest.mark.parametrize("part_rows", [16384, 20])
def test_fingerprints_link_at_three_bits(spark, part_rows):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    prints = {centre} | {rng.getrandbits(64) for _ in range(60)}
    for _ in range(150):
        near = rng.choice(sorted(prints))
        for bit in rng.sample(range(64), rng.choice([1, 3, 4, 5])):
            near ^= 1 << bit
        prints.add(near)
    prints |= {centre ^ 1 << b for b in range(50)}  # an anchor with many members
    values = sorted(prints)
    rows = [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)]
    space = Workspace(spark, "t")
    links = simhash.close_fingerprints(spark.createDataFrame(rows, "node long, fingerprint long"), space, part_rows=part_rows)
    found = {r.node: r.component for r in connected_components(links, space).collect()}
    close = [(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= 3]
    assert {i: found.get(i, i) for i in range(len(values))} == brute_components(range(len(values)), close)


def test_simhash_groups_of_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(4, text), (2, text), (2, text), (9, None), (8, ""), (None, text), (None, "something else entirely here")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as component_id", "2 as fingerprint", "3 as node")
    found = sorted((r.doc_id or -1, r.component_id) for r in simhash.simhash_groups(df, Workspace(spark, "t")).collect() if r.doc_id)
    assert found == [(2, 2), (2, 2), (4, 2), (8, 8), (9, 8)]
    assert simhash.simhash_groups(df.limit(0), Workspace(spark, "t")).count() == 0


WORDS = {"en": "the and of with that this which from", "de": "und der nicht mit auch eine werden schon", "fr": "le et dans pour avec une être cette"}


def made_text(rng, lang, n=40):
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(n))


def labelled(spark, n=240):
    rng = random.Random(5)
    rows = [(i, made_text(rng, lang), lang, f"s{i % 4}", 1) for i in range(n) for lang in [sorted(WORDS)[i % 3]]]
    return rows, spark.createDataFrame(rows, DOCS)


def test_languages_of_texts_not_trained_on(spark):
    rng = random.Random(6)
    _, docs = labelled(spark)
    model = language_id.fit_language_model(docs)
    tests = [(made_text(rng, lang, n), lang) for lang in WORDS for n in (3, 30, 300)]
    assert [model.predict(t)[0] for t, _ in tests] == [lang for _, lang in tests]
    assert all(0 <= model.predict(t)[1] <= 1 and not model.predict(t)[2] for t, _ in tests)
    for empty in (None, "", "12 34 !?", "²"):
        assert model.predict(empty) == ("und", 0.0, True)
    assert model.predict("the and of " * 200_000)[0] == "en"
    nothing = language_id.fit_language_model(docs.where("false"))
    assert nothing.predict("the") == ("und", 0.0, False) and nothing.predict("12") == ("und", 0.0, True)


@pytest.mark.parametrize("known", [["en"], ["de", "en"]])
def test_texts_in_no_labelled_language_are_rejected(spark, known):
    rng = random.Random(7)
    model = language_id.fit_language_model(labelled(spark)[1].where(F.col("lang").isin(known)))
    for n in (10, 30, 300):
        assert model.predict(made_text(rng, "fr", n))[2]
        assert model.predict(" ".join("".join(rng.choices("bcdfgjkqxz", k=6)) for _ in range(n)))[2]
        assert [model.predict(made_text(rng, lang, n))[::2] for lang in known] == [(lang, False) for lang in known]


def test_exact_identifiers():
    # The card number passes its check digit; none belongs to anyone.
    text = "a.b@c.example.org, 10.0.0.255 and 10.0.0.256; 4539 1488 0343 6467 or 4539 1488 0343 6468; +1 (269) 555-3211 x@y"
    found = [(kind, text[a:b]) for kind, a, b in pii.exact_spans(text)]
    assert found == [("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("card", "4539 1488 0343 6467"), ("phone", "+1 (269) 555-3211")]
    assert pii.exact_spans("") == [] and pii.exact_spans("a@b.c_d@e.f@g.h") == [("email", 0, 5), ("email", 5, 11)]
    assert pii.exact_spans("1" * 5000 + ".1.1.1") == []


def test_addresses_are_those_of_one_pattern():
    whole = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
    rng = random.Random(9)
    for _ in range(3000):
        text = "".join(rng.choice("ab@@.._- é") for _ in range(rng.randrange(30)))
        assert [s[1:] for s in pii.exact_spans(text)] == [m.span() for m in whole.finditer(text)]
    assert pii.exact_spans("a" * 500_000 + "@b") == []


def test_contexts_reveal_other_writings_of_identifiers(spark):
    known = [(i, f"In case of doubt please call +1 269 555 {1000 + i} today") for i in range(12)]
    other = [(50, "Well, please call (269) 555-7777 now"), (51, "It weighs about 269 555 7777 grams"), (52, None), (53, "")]
    df = spark.createDataFrame(known + other, "doc_id long, text string").selectExpr("*", "1 as spans", "2 as text_key")
    spans = {r.doc_id: [other_text[s.start:s.end] for s in r.spans] for r in pii.personal_data(df, Workspace(spark, "t")).collect()
             for other_text in [dict(known + other)[r.doc_id]]}
    assert spans[50] == ["(269) 555-7777"] and spans[52] == spans[53] == []
    assert spans[0] == ["+1 269 555 1000"]
    texts = {r.doc_id: r.text for r in pii.redact(df, Workspace(spark, "t")).collect()}
    assert texts[50] == "Well, please call [PHONE] now" and texts[52] is None and texts[3].endswith("please call [PHONE] today")


def test_trusted_identifiers_are_found_without_words_before_them(spark):
    rows = [(i, f"In case of doubt please call +1 269 555 {1000 + i} today") for i in range(12)]
    rows += [(50, "Well, please call (269) 555-7777 now"), (51, "Call (269) 555-7777"), (52, "(269) 555-7777 is mine"), (53, "Call (269) 555-8888")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    texts = {r.doc_id: r.text for r in pii.redact(df, Workspace(spark, "t")).collect()}
    assert [texts[i] for i in (51, 52, 53)] == ["Call [PHONE]", "[PHONE] is mine", "Call (269) 555-8888"]


def test_trusted_identifiers_support_further_contexts(spark):
    def calls(before, numbers, form):
        return [f"Well, {before} {form.format(n)} now" for n in numbers]

    texts = calls("please call", range(1000, 1040), "+1 269 555 {}") + calls("please call", range(2000, 2006), "(269) 555-{}")
    texts += calls("my mobile", range(2000, 2007), "(269) 555-{}")  # six of them trusted, one new
    texts += calls("ring me", range(2001, 2008), "(269) 555-{}")  # at least five of them trusted by now, one new
    texts += calls("it weighs", range(3000, 3009), "269 555 {}")
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.text for r in pii.redact(df, Workspace(spark, "t")).collect()}
    assert found == {f"Well, {before} [PHONE] now" for before in ("please call", "my mobile", "ring me")} | set(texts[-9:])


def test_pipeline_keeps_clean_documents_and_bears_odd_rows(spark):
    rows, _ = labelled(spark, 60)
    rng = random.Random(8)
    rows = [(i, " ".join(f"{w}{rng.randrange(9) or ''}" for w in t.split()), lang, s, n) for i, t, lang, s, n in rows]
    odd = [(100, rows[0][1], None, None, None), (101, None, "en", "s1", 0), (102, "", "en", None, 0), (None, made_text(rng, "de", 50), None, "s2", None),
           (3, rows[3][1], "en", "s3", 1)]
    docs = spark.createDataFrame(rows + odd, DOCS)
    space, kept = Workspace(spark, "t"), {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = space.store(stage(spark, docs, ""), name.replace(" ", "-"))
        kept[name] = sorted(r.doc_id if r.doc_id is not None else -1 for r in docs.select("doc_id").collect())
        assert name == "packing" or docs.columns == columns
    assert kept["language"] == sorted([*range(60), 100, -1, 3])
    assert kept["near duplicates"] == sorted([*range(60), -1]) == kept["personal data"]
    assert set(kept["packing"]) == set(kept["source mix"])


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_of_an_empty_table(spark, stage):
    assert stage(spark, spark.createDataFrame([], DOCS), "").count() == 0


def test_a_corpus_without_labels_keeps_its_texts(spark):
    docs = spark.createDataFrame([(1, "some text", None, "s", 9), (2, "12 3", None, "s", 4), (3, None, None, "s", 0)], DOCS)
    assert [r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()] == [1]


def test_rows_that_repeat_an_id_are_told_apart_by_their_texts(spark):
    a, b, c, d = (" ".join(f"{w}{i}" for i in range(60)) for w in "abcd")
    rows = [(0, a), (1, a), (1, b), (2, c), (2, c), (3, c), (None, d), (None, d), (None, a), (4, d)]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], DOCS)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(0, a), (1, b), (2, c), (4, d)]
