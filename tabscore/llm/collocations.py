"""Phrase collocations: short word sequences that occur together more than by chance.

A text is parsed where its own words say so: a word whose last letters hash to zero ends
one chunk and begins the next, which shares a few words with it. Passages that documents
have in common are therefore cut alike wherever they stand, and become one entry of a
dictionary with a frequency. Phrases are counted once per distinct chunk and weighted by
that frequency. A phrase belongs to the chunk in which it begins; the shared words only
complete it.

Longer phrases are counted only where both phrases one word shorter may be frequent
enough. A filter of bounded size tells so: it errs only towards counting too much.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabscore.llm.workspace import Workspace
from tabscore.session import read_table

MIN_COUNT = 10
MAX_WORDS = 3
TOP = 2000
#: A phrase is dropped if a longer one has at least this share of its occurrences.
COVERED_PERCENT = 50
UNKNOWN_LANGUAGE = "und"

#: One word kind in so many begins a chunk; without any, a chunk ends after _MOST words.
_TRIGGER = 16
_MOST = 1024
_FILTER_BITS = 27
_BLOCK_BYTES = 1 << 20

#: Bytes that end a piece of text, a text or chunk among others, and a chunk's own words.
_PIECE_END, _END, _SHARED = 10, 11, 13
#: Texts in lower case (A to Z only) with a line feed for every character that ends a piece.
_NORMAL = bytes(_PIECE_END if chr(b) in ".,;:!?\n\x0b\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _before(x: np.ndarray, kinds: tuple[int, ...], places: np.ndarray) -> np.ndarray:
    """How many bytes of these kinds stand before each place."""
    return np.searchsorted(np.flatnonzero(np.isin(x, kinds)), places)


def _word_places(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes as numbers, and where words begin and end."""
    x = np.frombuffer(data, np.uint8)
    edge = np.flatnonzero(np.diff(np.concatenate([[True], _IS_SPACE[x], [True]]).view(np.int8)))
    return x, edge[::2], edge[1::2]


def parse(texts: list[bytes], overlap: int = MAX_WORDS - 1) -> tuple[list[bytes], np.ndarray]:
    """The chunks of all texts, and the number of the text that each is from. A carriage
    return parts a chunk's own words from the ``overlap`` words shared with the next one."""
    data = bytes([_END]).join([text.translate(_NORMAL) for text in texts])
    x, begin, end = _word_places(data)
    if not len(begin):
        return [], begin
    padded = np.concatenate([np.zeros(3, np.uint8), x])
    last = np.zeros(len(begin), np.uint32)
    for back in range(4):  # the last four bytes, or all of a shorter word
        last |= np.where(end - back > begin, padded[end + 2 - back], 0).astype(np.uint32) << np.uint32(8 * back)
    text = _before(x, (_END,), begin)
    starts = (last * np.uint32(2654435761)) >> np.uint32(16) & np.uint32(_TRIGGER - 1) == 0
    starts |= np.diff(text, prepend=-1) > 0
    first = np.flatnonzero(starts)
    gaps = np.diff(np.append(first, len(begin)))
    if gaps.max() > _MOST:
        first = np.concatenate([np.arange(a, a + n, _MOST) for a, n in zip(first, gaps, strict=True)])
    following = np.append(first[1:], len(begin))
    goes_on = np.append(text[first[1:]] == text[first[:-1]], False)
    own_end = np.where(goes_on, np.append(begin, 0)[following], end[following - 1])
    words_end = np.searchsorted(text, text[first], "right")
    shared_end = np.where(goes_on, end[np.minimum(following + overlap, words_end) - 1], own_end)
    return [data[a:b] + b"\r" + data[b:c] for a, b, c in zip(
        begin[first].tolist(), own_end.tolist(), shared_end.tolist(), strict=True)], text[first]


def _blocks(values: pa.Array) -> Iterator[np.ndarray]:
    """The places of texts or chunks in groups of about equal size."""
    sizes = np.cumsum(pc.binary_length(values).to_numpy(zero_copy_only=False))
    return (part for part in np.split(np.arange(len(values)), np.flatnonzero(np.diff(sizes // _BLOCK_BYTES)) + 1) if len(part))


def chunk_dictionary(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", overlap: int = MAX_WORDS - 1) -> DataFrame:
    """The different chunks of all texts per language: ``lang``, ``chunk`` and ``times``."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _blocks(batch.column("text")):
                found, text = parse(batch.column("text").take(pa.array(part)).to_pylist(), overlap)
                yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(part[text])), pa.array(found, pa.binary())], ["lang", "chunk"])

    lang = F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    return (docs.select(lang.alias("lang"), F.col(f"`{text_col}`").cast("string").cast("binary").alias("text")).where("text is not null")
            .mapInArrow(chunks, "lang string, chunk binary").groupBy("lang", "chunk").agg(F.count("*").alias("times")))


# A phrase's slot in the filter comes from the hash of its language and words, each taken
# times 31 before the next is added, in 32 bits. Spark and NumPy compute it alike.

def phrase_filter(phrases: DataFrame) -> np.ndarray:
    """A bit for the slot of each ``phrase`` of a ``lang``: 16 MB, however many there are."""
    hashed = F.aggregate(F.split("phrase", " "), F.crc32(F.col("lang").cast("binary")),
                         lambda h, word: (h * 31 + F.crc32(word.cast("binary"))).bitwiseAND((1 << 32) - 1))
    slots = phrases.select((hashed.bitwiseAND((1 << _FILTER_BITS) - 1) + 1).alias("slot"))  # Spark's bitmaps count from 1
    parts = slots.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    found = np.zeros(1 << _FILTER_BITS - 3, np.uint8)
    for row in parts.collect():
        part = np.frombuffer(row["bits"], np.uint8)
        found[(row["part"] - 1) * len(part):][:len(part)] = part
    return found


def _weighted_counts(lang: str, chunks: list[bytes], times: np.ndarray, length: int, usual: np.ndarray | None) -> tuple[pa.Array, pa.Array]:
    """The phrases of ``length`` words in different chunks of a language, and how often all
    texts hold them."""
    data = bytes([_END]).join(chunks)
    x, begin, _ = _word_places(data)
    words = pa.array(data.split(), pa.binary()).dictionary_encode()
    number, kinds = words.indices.to_numpy().astype(np.int64), words.dictionary
    chunk = _before(x, (_END,), begin)
    own = _before(x, (_SHARED,), begin) == chunk
    if length > 1:
        piece = _before(x, (_PIECE_END, _END), begin)
        at = np.flatnonzero(own[:len(own) - length + 1] & (piece[length - 1:] == piece[:len(piece) - length + 1]))
        word = np.array([zlib.crc32(w) for w in kinds.to_pylist()], np.uint32)[number]
        for shift in (0, 1):  # both phrases that are one word shorter
            slot = np.full(len(at), zlib.crc32(lang.encode()), np.uint32)
            for j in range(length - 1):
                slot = slot * np.uint32(31) + word[at + shift + j]
            slot &= np.uint32((1 << _FILTER_BITS) - 1)
            at = at[usual[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 == 1]
    else:
        at = np.flatnonzero(own)
    code = number[at]
    for j in range(1, length):
        code = pd.factorize(code * len(kinds) + number[at + j])[0]
    n = np.bincount(code, times[chunk[at]]).astype(np.int64)
    place = np.zeros(len(n), np.int64)
    place[code] = at
    some = np.flatnonzero(n)
    parts = [kinds.take(pa.array(number[place[some] + j])) for j in range(length)]
    return pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.binary())) if length > 1 else parts[0], pa.array(n[some])


def phrase_counts(dictionary: DataFrame, length: int, usual: np.ndarray | None = None) -> DataFrame:
    """How often each phrase of ``length`` words occurs in all texts: ``lang``, ``phrase``
    and ``n``. Phrases with a part that the filter ``usual`` lacks are left out."""
    shared = dictionary.sparkSession.sparkContext.broadcast(usual)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                mine = batch.filter(pc.equal(batch.column("lang"), lang))
                times = mine.column("times").to_numpy()
                for part in _blocks(mine.column("chunk")):
                    rows = mine.column("chunk").slice(part[0], len(part)).to_pylist()
                    phrases, n = _weighted_counts(lang, rows, times[part], length, shared.value)
                    yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang), len(n)), phrases, n], ["lang", "phrase", "n"])

    return (dictionary.mapInArrow(count, "lang string, phrase binary, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
            .withColumn("phrase", F.col("phrase").cast("string")))


def _part(first: Column | int, words: Column) -> Column:
    return F.array_join(F.slice("words", first, words), " ")


def collocations(docs: DataFrame, space: Workspace, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT,
                 max_words: int = MAX_WORDS, covered_percent: int = COVERED_PERCENT, top: int = TOP) -> DataFrame:
    """The strongest phrases of each language, ``top`` of them by ``rank``.

    A phrase is two to ``max_words`` words within a piece of text that no punctuation or
    line break divides; it occurs ``a`` times, at least ``min_count``. Cut in two, its parts
    occur ``l`` and ``r`` times, which makes its ``score`` the whole part of 1,000,000 a a /
    (l r); the cut with the lowest score counts, the first of equals. ``n`` is the number of
    words in the language. A phrase goes if a longer one around it has at least
    ``covered_percent`` of its occurrences.

    Texts without language are in ``und``; NULL and empty texts have no phrases, and
    repeated rows count each time."""
    dictionary = space.store(chunk_dictionary(docs, text_col, lang_col, max_words - 1), "chunks")
    words = space.store(phrase_counts(dictionary, 1), "words-1")
    counts = words.where(F.col("n") >= min_count)
    for length in range(2, max_words + 1):
        counts = space.store(phrase_counts(dictionary, length, phrase_filter(counts)).where(F.col("n") >= min_count), f"words-{length}")
    frequent = space.spark.read.schema(words.schema).parquet(*[f"{space.root}/words-{i}" for i in range(1, max_words + 1)]).where(F.col("n") >= min_count)

    phrases = frequent.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1).withColumnRenamed("n", "a")
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1))
    whole = {name: F.col(name).cast("decimal(18,0)") for name in ("l", "r")} | {"a": F.col("a").cast("decimal(15,0)")}
    cuts = (phrases.withColumn("k", cut)
            .select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
            .join(frequent.toDF("lang", "left", "l"), ["lang", "left"]).join(frequent.toDF("lang", "right", "r"), ["lang", "right"])
            .withColumns({"above": F.lit(1_000_000).cast("decimal(7,0)") * whole["a"] * whole["a"], "below": whole["l"] * whole["r"]})
            .withColumn("score", F.expr("above div below")))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda first: _part(first, size)))))
    around = (phrases.where(F.size("words") > 2).select("lang", inner.alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (scored.join(around, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True))))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return (kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(sizes, "lang")
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two and three words in each language of all documents."""
    return collocations(read_table(spark, data_dir, "documents"), Workspace(spark, "collocations"))
