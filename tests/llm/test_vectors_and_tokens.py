"""Vector search and groups, packing, token counts, mixing, archives and tool calls.

All rows here are made up for the tests."""

import gzip
import hashlib
import json
import math
import os
import zlib

import numpy as np
import pytest
import tokenizers

from tabscore.llm import ann, embedding_dedup, mixing, packing, token_counts, tokens, tool_calls, warc
from tabscore.llm.hnsw import Graph
from tabscore.llm.vector_shards import in_blocks
from tabscore.llm.workspace import Workspace

VECTORS = "vec_id long, embedding array<float>, label int"


def made_vectors():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    vectors = centres[rng.integers(0, 40, 900)] + rng.normal(scale=0.25, size=(900, 16))
    vectors[700:760] = vectors[700]  # copies
    return [(i, [float(np.float32(x)) for x in v], i % 2) for i, v in enumerate(vectors)]


ODD_VECTORS = [(2000, None, 0), (2001, [0.0] * 16, 0), (2002, [float("nan")] * 16, 0), (2003, [None] * 16, 0), (2004, [], 0), (2005, [1.0, 2.0], 0)]


def test_nearest_neighbours_agree_with_a_full_search(spark):
    rows = made_vectors()
    df = spark.createDataFrame(rows + ODD_VECTORS, VECTORS).selectExpr("*", "1 as part", "2 as rank")
    found = ann.nearest_neighbours(df, df.where("vec_id % 20 = 0"), 10, Workspace(spark, "t"), rows_per_shard=300).collect()
    matrix = np.array([r[1] for r in rows])
    hits = 0
    for query in range(0, 900, 20):
        far = np.sqrt(((matrix - matrix[query]) ** 2).sum(1))
        far[query] = np.inf
        want = np.lexsort((np.arange(900), far))[:10]
        got = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in got] == list(range(1, 11))
        assert np.allclose([r.score for r in got], far[[r.vec_id for r in got]], atol=1e-12)
        hits += len({r.vec_id for r in got} & set(want.tolist()))
    assert hits >= 0.98 * 450
    assert [r.vec_id for r in sorted((r for r in found if r.query_id == 700), key=lambda r: r["rank"])] == list(range(701, 711))
    assert {r.query_id for r in found} == set(range(0, 900, 20))


def test_searches_cut_off_from_most_of_a_graph_find_all_neighbours():
    vectors = np.random.default_rng(2).normal(size=(400, 8))
    graph = Graph(vectors)
    graph.layers[0][:] = -1  # no node leads to another
    found = ann.nearest_nodes(graph, vectors[:5], 256)
    far = ((vectors - vectors[:5, None]) ** 2).sum(2)
    assert (graph.search(vectors[:5], 256) < 0).any()
    assert found[:, :20].tolist() == np.argsort(far, 1)[:, :20].tolist() and (found >= 0).all()


@pytest.mark.parametrize("rows_per_shard", [10_000, 150])
def test_embedding_groups_agree_with_a_full_comparison(spark, rows_per_shard):
    rows = made_vectors() + [(3000, made_vectors()[0][1], None)]
    df = spark.createDataFrame(rows + ODD_VECTORS, VECTORS).selectExpr("*", "1 as part", "2 as links")
    found = {r.vec_id: r for r in embedding_dedup.embedding_groups(df, Workspace(spark, "t"), rows_per_shard=rows_per_shard).collect()}
    unit = np.array([r[1] for r in rows[:900]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.array([r[2] for r in rows[:900]])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label[None])
    assert len(found) == len(rows) + len(ODD_VECTORS)
    assert [found[i].n_links for i in range(900)] == (linked.sum(1) - 1).tolist()
    component = np.arange(900)
    for _ in range(900):
        new = np.array([component[row].min() for row in linked])
        if (new == component).all():
            break
        component = new
    assert [found[i].component_id for i in range(900)] == component.tolist()
    for i in (3000, *[r[0] for r in ODD_VECTORS]):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)


def test_packing_places_every_piece_once(spark):
    texts = {0: None, 1: "", 2: "one two three", 3: "many words " * 3000, 4: "x<|endoftext|>y", 5: "a  b\n\n c"}
    texts |= {i: "some words here " * (i % 90) for i in range(6, 300)}
    df = spark.createDataFrame([*texts.items(), (2, "again")], "doc_id long, text string").selectExpr("*", "1 as piece", "2 as row")
    rows = packing.pack_documents(df, Workspace(spark, "t"), size=512).collect()
    tokenizer = tokens.encoding()
    for doc, text in texts.items():
        if doc == 2:
            continue
        ids = np.array([*tokenizer.encode(text or "", allowed_special="all"), 0], "<u4")
        own = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.piece)
        assert [r.start for r in own] == np.cumsum([0, *[r.length for r in own]])[:-1].tolist() and sum(r.length for r in own) == len(ids)
        assert all(r.length == 512 for r in own[1:])
        assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in own)
    by = {}
    for r in rows:
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in by.values():
        placed.sort()
        assert [o for o, _ in placed] == np.cumsum([0, *[n for _, n in placed]])[:-1].tolist() and sum(n for _, n in placed) <= 512
    assert len(by) <= math.ceil(sum(r.length for r in rows) / 512) + 1


def test_long_texts_have_the_same_ids_in_blocks(monkeypatch):
    text = "It's  a test,\n with 12 words  and\tmore... " * 50
    tokenizer = tokens.encoding()
    monkeypatch.setattr(tokens, "_BLOCK", 37)
    assert tokens.id_bytes(tokenizer, text) == np.array(tokenizer.encode_ordinary(text), "<u4").tobytes()


@pytest.mark.parametrize("space", [" ", "\n", "\t \n", "\u2003"])
def test_ids_of_long_white_space(space):
    run = space * (1_000_000 // len(space))
    whole = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer = tokens.encoding()
    for text in (run, f"a{run}b", f"a {run[:5000]}\n{run[:3000]}<|endoftext|>{run[:2000]}, c", f"{run[:1500]} d {run[:999]}e"):
        assert tokens.id_bytes(tokenizer, text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_empty_documents_are_mixed_at_most_twice(spark):
    rows = [(i, "" if i % 3 else "two words", f"s{i % 4}") for i in range(200)] + [(None, "", "s1"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert mixing.document_mix(docs, Workspace(spark, "t")).where("times > 2").isEmpty()


def test_context_limits_from_the_histogram(spark):
    lengths = [0, 0, 3, 3, 3, 8, 20]
    histogram = spark.createDataFrame([(n, lengths.count(n)) for n in set(lengths)], "tokens long, documents long")
    rows = {r.context_limit: r for r in token_counts.context_limits(histogram, Workspace(spark, "t")).collect()}
    for limit, r in rows.items():
        assert r.kept_tokens == sum(min(n, limit) for n in lengths) and r.total_tokens == sum(lengths)
        assert r.documents_within == sum(n <= limit for n in lengths) and r.documents_cut == sum(n > limit for n in lengths)
    assert token_counts.context_limits(histogram.limit(0), Workspace(spark, "t")).count() == 0


def test_mix_meets_its_targets(spark):
    docs = [(i, "word " * (1 + i % 7), None if i % 5 == 4 else f"s{i % 5}") for i in range(2000)]
    docs += [(2000, None, "s0"), (2001, "", "empty"), (None, "a b", "s1"), (5, "word", "s1")]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string").selectExpr("*", "1 as hash", "2 as times")
    rows = mixing.document_mix(df, Workspace(spark, "t")).collect()
    assert len(rows) == len(docs)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert abs(sum(r["size"] * r.times for r in own) - own[0].target) <= 8
        assert max(r.times for r in own) <= 2
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert mixing.mixed(df, Workspace(spark, "t")).count() == sum(r.times for r in rows)


def test_archives_round_trip(spark):
    body = "<p>same page of more than a hundred bytes</p>" * 4
    pages = [(1, "u", "é" * 3000), (2, "u\r\nX: y", body), (3, None, body), (4, "u", None), (5, "u", ""), (6, "u", "short"), (7, "u", "short"),
             (8, "u", "WARC/1.1\r\nContent-Length: 5\r\n\r\n" * 9), (9, "u", "\r\n\r\n")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 as payload", "2 as chunk")
    space = Workspace(spark, "t")
    rows = {r.page_id: r for r in warc.record_digests(warc.read_archives(spark, warc.write_archives(df, space, chunk_bytes=1000))).collect()}
    assert len(rows) == len(pages)
    for page, _, html in pages:
        data = (html or "").encode()
        assert (rows[page].payload_bytes, rows[page].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (rows[page].record_type, rows[page].refers_to) == (("revisit", 2) if page == 3 else ("response", None))
    assert warc.record_digests(warc.read_archives(spark, warc.write_archives(df.limit(0), Workspace(spark, "t")))).count() == 0


def test_repeated_pages_have_a_record_each(spark):
    long, other = "x" * 2500, "y" * 2500
    pages = [(1, long), (1, long), (1, other), (2, long), (2, long), (None, other), (None, "z" * 2500), (None, None)]
    df = spark.createDataFrame([(i, "u", html) for i, html in pages], "page_id long, url string, html string")
    found = warc.record_digests(warc.read_archives(spark, warc.write_archives(df, Workspace(spark, "t"), chunk_bytes=1000))).collect()
    want = [(i, len(html or ""), hashlib.sha256((html or "").encode()).hexdigest(), 1 if i == 2 else None) for i, html in pages]
    assert sorted(map(str, want)) == sorted(str((r.page_id, r.payload_bytes, r.payload_digest, r.refers_to)) for r in found)


def test_archives_of_other_writers(spark, tmp_dir):
    """Made-up records as crawlers write them: a gzip member each, other spellings of the
    names, no digests or other kinds, binary blocks, and one far longer than a chunk."""
    blocks = {"a": b"HTTP/1.1 200 OK\r\n\r\n<p>\xff\x00 caf\xc3\xa9</p>", "b": b"", "c": bytes(range(256)) * 500, "d": b"\n" * 5000, "e": b"x" * 5000}
    with open(f"{tmp_dir}/crawl.warc.gz", "wb") as f:
        for name, block in blocks.items():
            head = (f"WARC/1.0\r\nwarc-type:response\r\nWARC-Record-ID: <urn:uuid:{name}>\r\nX-Note: one\r\n  two\r\n"
                    f"WARC-Payload-Digest: sha1:ABC\r\nCONTENT-LENGTH: {len(block)}\r\n\r\n")
            f.write(gzip.compress(head.encode() + block + b"\r\n\r\n"))
        f.write(gzip.compress(b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <urn:uuid:f>\r\n"
                              b"WARC-Refers-To: <urn:uuid:a>\r\nContent-Length: 0\r\n\r\n\r\n\r\n"))
    chunks = warc.read_archives(spark, tmp_dir, chunk_bytes=1000)
    assert chunks.where("length(payload) > 1000").isEmpty() and chunks.where("record_id = 'urn:uuid:c'").count() == 128
    found = {r.record_id: r for r in warc.record_digests(chunks).collect()}
    for name, block in blocks.items():
        r = found.pop(f"urn:uuid:{name}")
        assert (r.payload_bytes, r.payload_digest, r.record_type, r.page_id) == (len(block), hashlib.sha256(block).hexdigest(), "response", None)
    (revisit,) = found.values()
    assert (revisit.record_type, revisit.refers_to_record, revisit.payload_digest) == ("revisit", "urn:uuid:a", None)


def test_queries_are_measured_in_blocks():
    """No block is longer than asked, and no query is lost or moved."""
    vectors = np.random.default_rng(1).normal(size=(50, 4))
    blocks = list(in_blocks(iter([(np.arange(50), vectors), (np.arange(3), vectors[:3])]), 20))
    assert [len(ids) for ids, _ in blocks] == [20, 20, 10, 3]
    assert (np.concatenate([v for _, v in blocks]) == np.concatenate([vectors, vectors[:3]])).all()


def test_links_are_audited_without_self_matches_and_found_in_dense_groups():
    rng = np.random.default_rng(3)
    loose = rng.normal(size=(2500, 16))
    pairs = loose[:40] + 0.02 * rng.normal(size=(40, 16))
    dense = rng.normal(size=16) + 0.03 * rng.normal(size=(400, 16))
    units = np.concatenate([loose, pairs, dense])
    units /= np.linalg.norm(units, axis=1)[:, None]
    shard = embedding_dedup.LinkedShard(units, 0.93)
    nodes = np.arange(3)
    assert shard._to_others(nodes, (np.array([0, 1, 1]), np.array([0, 1, 7]))) == 1
    query, node = shard.links(units)
    true = np.argwhere(units @ units.T >= 0.93)
    found = set(zip(query.tolist(), node.tolist(), strict=True))
    assert found <= set(map(tuple, true.tolist())) and len(found) >= 0.995 * len(true)
    assert all((i, 2500 + i) in found for i in range(40))


def longest_steps(needs):
    """Steps by settling one layer after another; calls on circles have none."""
    steps = {}
    while ready := {c: 1 + max((steps[n] for n in own if n in needs), default=-1) for c, own in needs.items()
                    if c not in steps and all(n in steps for n in own if n in needs)}:
        steps |= ready
    return steps


def test_steps_of_chains_circles_and_ladders(spark):
    rng = np.random.default_rng(2)
    needs = {(0, f"c{i}"): [f"c{i - 1}"] for i in range(70)}  # a chain that begins with an unknown call
    needs |= {(1, f"c{i}"): [f"c{(i + 1) % 3}"] for i in range(3)} | {(1, "after"): ["c0"], (1, "free"): [], (1, "self"): ["self"]}
    needs |= {(2, f"c{i}"): [f"c{i - 1}", f"c{i - 2}", "c0"] for i in range(1, 9)} | {(2, "c0"): None}
    needs |= {(3, f"c{i}"): [f"c{j}" for j in range(5) if j != i] for i in range(5)} | {(3, "x"): ["y"], (3, "y"): ["c1"]}
    for conv in range(4, 24):
        needs |= {(conv, f"c{i}"): [f"c{j}" for j in rng.integers(0, 14 if conv % 4 == 0 else max(i, 1), rng.integers(0, 3))] for i in range(1, 14)}
    calls = spark.createDataFrame([(*key, own) for key, own in needs.items()], "conv_id long, call_id string, needs array<string>")
    found = {(r.conv_id, r.call_id): r.step for r in tool_calls.call_steps(calls, Workspace(spark, "t")).collect()}
    assert found == longest_steps({key: [(key[0], n) for n in own or []] for key, own in needs.items()})


def test_tool_calls_are_linked_ordered_and_checked(spark):
    calls = [
        (1, "b", 2, "read", '{"path": "x", "depth": 1.50}', ["a"]), (1, "a", 5, "read", '{"path":"y"}', []), (1, "c", 1, "read", '{"depth":"deep","more":1}', ["b", "z"]),
        (1, "d", 1, "read", "{oops", []), (1, "e", 1, "fly", '{"to":"x"}', []), (2, "p", 1, "read", '{"path":"x"}', ["q"]), (2, "q", 1, "read", '{"path":"x"}', ["p"]),
        (1, "a", 6, "read", '{"path":"late copy"}', []), (None, "a", 1, "read", "{}", []), (3, "n", None, None, None, None)]
    results = [(c, i, 9, f'text of "{i}"') for c, i in ((1, "a"), (1, "b"), (1, "c"), (1, "e"), (2, "p"), (2, "q"), (4, "none"))]
    schemas = [("read", "path", "string", True), ("read", "depth", "number", False)]
    found = {(r.conv_id, r.call_id): r for r in tool_calls.linked_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, turn int, name string, arguments string, needs array<string>"),
        spark.createDataFrame(results, "conv_id long, call_id string, turn int, content string"),
        spark.createDataFrame(schemas, "name string, field string, type string, required boolean"), Workspace(spark, "t")).collect()}
    assert {k: r.step for k, r in found.items()} == {
        (1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (1, "d"): 0, (1, "e"): 0, (2, "p"): None, (2, "q"): None, (3, "n"): 0}
    assert found[1, "b"].message == '{"arguments":{"depth":1.5,"path":"x"},"id":"b","name":"read","result":"text of \\"b\\""}'
    assert json.loads(found[1, "a"].message)["arguments"] == {"path": "y"}
    errors = {k: list(r.errors) for k, r in found.items()}
    assert errors[1, "a"] == errors[1, "b"] == []
    assert errors[1, "c"] == ["unknown call: z", "missing argument: path", "unknown argument: more", "wrong type: depth"]
    assert errors[1, "d"] == ["no result", "arguments are no object"] and errors[1, "e"] == ["unknown tool"] and errors[2, "p"] == ["circle of calls"]
