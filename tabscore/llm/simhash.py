"""Near-duplicate documents by SimHash fingerprints and a covering code.

A fingerprint holds the majority bit of the hashes of a text's word shingles, so texts
that share most shingles differ in few bits. To find all pairs within a few bits
without comparing everything, fingerprints meet at *anchors*, the words of a covering
code: each word of the space lies within the code's radius R of an anchor, so of two
fingerprints at most t bits apart, one has an anchor within R and the other is within
R + t of the same anchor. Each fingerprint is copied to all anchors within R + t and
compared there.

Two fingerprints at most 3 bits apart differ in at most one bit of their lower or of
their upper 32 bits, so each half has its own anchors: the 2^26 words of the perfect
Hamming code of length 31 (R = 1) over the half's lower 31 bits, with t = 1. That makes at most 16
copies of a fingerprint per half, however many fingerprints there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.llm.components import connected_components
from tabscore.llm.workspace import Workspace
from tabscore.session import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3

_HASH_SEED = 42
_BLOCK = 1 << 16
_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
#: Members of an anchor that one task compares; larger anchors are split into pairs of parts.
_PART_ROWS = 16384


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a text.

    Lower-cases A-Z, splits at ASCII white space and hashes each run of
    ``shingle_words`` words (all words, if fewer) with XXH64. A bit is 1 if over half
    of the hashes have it. NULL and texts without words give 0. Memory beyond the text
    itself is a small multiple of it; hashes are counted in blocks."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().translate(_SPACES).strip(b" ")
    while b"  " in words:
        words = words.replace(b"  ", b" ")
    if not words:
        return 0
    gaps = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    n = max(1, len(gaps) + 2 - shingle_words)
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, _BLOCK):
        upto = min(n, at + _BLOCK)
        starts = [0] * (at == 0) + (gaps[max(at - 1, 0):upto - 1] + 1).tolist()
        ends = gaps[at + shingle_words - 1:upto + shingle_words - 1].tolist()
        ends += [len(words)] * (upto - at - len(ends))
        hashes = np.array([digest(words[s:e], _HASH_SEED) for s, e in zip(starts, ends, strict=True)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def _flips() -> np.ndarray:
    """For each syndrome of the Hamming code of length 31, the masks that lead from a
    word to the code words within 2 bits: first the nearest, then those that flip two
    positions whose exclusive-or is the syndrome. 0 repeats where there are fewer."""
    bit = np.array([0] + [1 << (i - 1) for i in range(1, 32)], np.int64)
    return np.array([[bit[i] ^ bit[i ^ s] for i in range(32) if i <= i ^ s][:16] for s in range(32)])


_FLIPS = _flips()
_PARITY = np.array([sum(1 << (i - 1) for i in range(1, 32) if i >> k & 1) for k in range(5)], np.int64)


def anchors(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchors of 31-bit words, a row of 16 each, nearest first, and which of them count
    (a code word has no other anchor within 2 bits)."""
    syndrome = sum(((np.bitwise_count(half & m) & 1).astype(np.int64) << k) for k, m in enumerate(_PARITY))
    real = np.ones((len(half), 16), bool)
    real[syndrome == 0, 1:] = False
    return half[:, None] ^ _FLIPS[syndrome], real


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        node, print_ = (np.asarray(batch.column(c)) for c in ("node", "fingerprint"))
        for side, shift in enumerate((0, 32)):
            found, real = anchors(print_ >> shift & 0x7FFFFFFF)
            row, place = np.nonzero(real)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[row, place] | side << 31), pa.array(place == 0), pa.array(node[row]), pa.array(print_[row])],
                ["anchor", "home", "node", "fingerprint"])


def _close_groups(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each group of rows, which arrive sorted by ``cell`` and ``anchor``."""
    columns = ("anchor", "cell", "part", "home", "node", "fingerprint")
    rest = None
    for batch in _and_end(batches):
        if batch is not None:
            now = [batch.column(c).to_numpy(zero_copy_only=False) for c in columns]
            rest = now if rest is None else [np.concatenate(x) for x in zip(rest, now, strict=True)]
        if rest is None or not len(rest[0]):
            continue
        new = np.flatnonzero((rest[0][1:] != rest[0][:-1]) | (rest[1][1:] != rest[1][:-1])) + 1
        cut = len(rest[0]) if batch is None else (new[-1] if len(new) else 0)
        if not cut:
            continue
        starts = np.concatenate([[0], new[new < cut], [cut]])
        a, b = _links([x[:cut] for x in rest], starts, max_bits)
        rest = [x[cut:] for x in rest]
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _links(rows: list[np.ndarray], starts: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    _, _, part, home, node, prints = rows
    prints = prints.view(np.uint64)  # bits of signed numbers would be counted without the sign
    size = np.diff(starts)
    group = np.repeat(np.arange(len(size)), size)
    small = np.repeat(size <= 32, size)
    found_a, found_b = [], []
    for step in range(1, min(32, int(size.max(initial=0)))):
        at = np.flatnonzero((group[step:] == group[:-step]) & small[step:] & (home[step:] | home[:-step]))
        at = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
        found_a.append(node[at])
        found_b.append(node[at + step])
    for g in np.flatnonzero(size > 32):
        own = slice(starts[g], starts[g + 1])
        ids, values, parts, homes = node[own], prints[own], part[own], home[own]
        label, mixed = np.arange(len(ids)), (parts != parts[0]).any()
        for i in np.flatnonzero(homes):
            near = np.bitwise_count(values ^ values[i]) <= max_bits
            if mixed:  # a part is compared with itself elsewhere
                near &= parts != parts[i]
                near[i] = True
            near = np.flatnonzero(near)
            apart = np.unique(label[near])
            if len(apart) > 1:
                found_a.append(np.full(len(apart) - 1, ids[apart[0]]))
                found_b.append(ids[apart[1:]])
                label[np.isin(label, apart[1:])] = apart[0]
    none = np.empty(0, np.int64)
    return np.concatenate([none, *found_a]), np.concatenate([none, *found_b])


def close_fingerprints(prints: DataFrame, space: Workspace, max_bits: int = MAX_BITS,
                       part_rows: int = _PART_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``node`` whose distinct ``fingerprint`` are at
    most ``max_bits`` (0 to 3) apart. Links within an anchor are a spanning forest, so
    their number is linear in the fingerprints even where all are close.

    An anchor with more than ``part_rows`` members is split into parts, and each pair
    of parts is compared on its own: no task holds more than two parts."""
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be between 0 and 3")
    copies = prints.mapInArrow(_anchored, "anchor long, home boolean, node long, fingerprint long")
    parts = space.store(
        copies.groupBy("anchor").count().where(F.col("count") > part_rows)
        .select("anchor", F.ceil(F.col("count") / part_rows).cast("int").alias("parts")), "large-anchors")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: F.least(F.col("part"), other) * F.col("parts") + F.greatest(F.col("part"), other))
    split = (copies.join(parts, "anchor", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", own)
             .select("anchor", F.explode(cells).alias("cell"), "part", "home", "node", "fingerprint"))
    return (split.repartition("anchor", "cell").sortWithinPartitions("anchor", "cell")
            .mapInArrow(lambda batches: _close_groups(batches, max_bits), "a long, b long"))


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a signed number."""

    @F.pandas_udf("long")
    def of_text(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="uint64").astype("int64")

    return of_text(text.cast("string"))


def simhash_groups(docs: DataFrame, space: Workspace, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long), ``group`` (the smallest fingerprint reachable
    over others at most ``max_bits`` apart) and ``component_id`` (the smallest id in the
    group) for every row of ``docs``.

    Rows repeat as they do in ``docs``. NULL, empty and blank texts have fingerprint 0
    and link like any other, as do rows without id or with a repeated one; a group
    without any id has ``component_id`` NULL."""
    prints = space.store(
        docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), fingerprints(F.col(f"`{text_col}`"), shingle_words).alias("fingerprint")),
        "fingerprints")
    nodes = space.store(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    links = close_fingerprints(nodes.select(F.col("fingerprint").alias("node"), "fingerprint"), space, max_bits)
    found = connected_components(links, space)
    grouped = nodes.join(found, F.col("fingerprint") == F.col("node"), "left").withColumn("group", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    groups = space.store(grouped.join(smallest, "group").select("fingerprint", "group", "component_id"), "groups")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "group", "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint (16 hex digits) and near-duplicate
    group, so that one document of each group can be kept."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"), Workspace(spark, "simhash"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
