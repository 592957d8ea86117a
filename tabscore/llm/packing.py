"""Packing documents into training sequences, by patterns of document lengths.

Only the histogram of lengths reaches Spark's driver, at most one count per length up to the
sequence length. Patterns of a few lengths that fill a sequence well get repeat counts
by non-negative least squares against the histogram; the counts are rounded down, and
what remains is packed largest fit first. Each piece then finds its place from its
length and its rank among the pieces of that length, so the texts never move.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.llm.tokens import id_bytes, shared_encoding
from tabscore.llm.workspace import Workspace
from tabscore.operators.rank import rank_within
from tabscore.session import read_table

SEQUENCE_TOKENS = 2048
#: Ends each document in its sequence.
SEPARATOR_ID = 0

_STEPS = 400


def _patterns(lengths: np.ndarray, size: int) -> np.ndarray:
    """Patterns of two or three lengths, each completed by the largest that fits: rows of
    indices into ``lengths`` (ascending), -1 where a pattern is shorter."""
    n = len(lengths)
    first = np.repeat(np.arange(n), min(n, 9))
    second = np.concatenate([np.unique(np.linspace(0, n - 1, min(n, 9)).astype(int))] * n)
    third = np.searchsorted(lengths, size - lengths[first] - lengths[second], "right") - 1
    triples = np.stack([first, second, third], 1)[third >= 0]
    one = np.arange(n)
    two = np.searchsorted(lengths, size - lengths, "right") - 1
    pairs = np.stack([one, two, np.full(n, -1)], 1)
    return np.unique(np.sort(np.concatenate([triples, pairs]), 1), axis=0)


def _fit(patterns: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Repeat counts x >= 0 that bring the lengths used near ``counts`` in the sense of
    least squares, by projected gradient steps with momentum."""
    used = patterns >= 0
    at = np.where(used, patterns, 0)
    weight = 1 / np.sqrt(counts)

    def made(x):
        return np.bincount(at.ravel(), (used * x[:, None]).ravel(), len(counts))

    # The largest row sum times the largest column sum bounds the step.
    bound = 3 * (made(np.ones(len(patterns))) * weight ** 2).max()
    x = ahead = np.zeros(len(patterns))
    for step in range(_STEPS):
        gap = (made(ahead) - counts) * weight ** 2
        new = np.maximum(0, ahead - (gap[at] * used).sum(1) / bound)
        ahead = new + step / (step + 3) * (new - x)
        x = new
    return x


def pack_lengths(histogram: dict[int, int], size: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Sequences for a histogram of lengths from 1 to ``size``: (repeats, [(length, how
    often in the sequence)]). Every piece is placed once and no sequence is too long."""
    lengths = np.array(sorted(k for k, v in histogram.items() if v), np.int64)
    left = np.array([histogram[k] for k in lengths.tolist()], np.int64)
    packed: list[tuple[int, list[tuple[int, int]]]] = []

    def use(members: dict[int, int], repeats: int) -> None:
        for i, often in members.items():
            left[i] -= often * repeats
        packed.append((repeats, [(int(lengths[i]), often) for i, often in members.items()]))

    if len(lengths):
        patterns = _patterns(lengths, size)
        fill = np.where(patterns >= 0, lengths[patterns], 0).sum(1)
        patterns = patterns[fill >= 0.98 * size]
        repeats = _fit(patterns, left.astype(float), lengths) if len(patterns) else np.empty(0)
        for row in np.argsort(-repeats, kind="stable"):
            members: dict[int, int] = {}
            for i in patterns[row][patterns[row] >= 0].tolist():
                members[i] = members.get(i, 0) + 1
            often = min([int(repeats[row]), *(int(left[i]) // m for i, m in members.items())])
            if often > 0:
                use(members, often)
    while left.any():
        members, room = {}, size
        while True:
            fits = int(np.searchsorted(lengths, room, "right"))
            free = left[:fits].copy()
            for i, m in members.items():
                if i < fits:
                    free[i] -= m
            there = np.flatnonzero(free > 0)
            if not len(there):
                break
            i = int(there[-1])
            often = int(min(free[i], room // lengths[i]))
            members[i] = members.get(i, 0) + often
            room -= often * int(lengths[i])
        use(members, min(int(left[i]) // m for i, m in members.items()))
    return packed


class Places:
    """Where the r-th piece of each length goes: runs of ranks with their first sequence,
    the pieces of that length per sequence, and the offset."""

    def __init__(self, histogram: dict[int, int], size: int):
        begin, total = {}, 0
        for length in sorted(histogram):
            begin[length], total = total, total + histogram[length]
        self.begin = np.zeros(size + 1, np.int64)
        for length, at in begin.items():
            self.begin[length] = at
        runs, sequence = [], 0
        for repeats, members in pack_lengths(histogram, size):
            offset = 0
            for length, often in members:
                runs.append((begin[length], sequence, often, offset))
                begin[length] += repeats * often
                offset += length * often
            sequence += repeats
        self.sequences = sequence
        self.first, self.sequence, self.often, self.offset = np.array(sorted(runs), np.int64).reshape(-1, 4).T

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces by length and rank from 0."""
        at = self.begin[length] + rank
        run = np.searchsorted(self.first, at, "right") - 1
        within = at - self.first[run]
        return self.sequence[run] + within // self.often[run], self.offset[run] + within % self.often[run] * length


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE_TOKENS,
                 tokenizer_path: str | None = None) -> DataFrame:
    """The pieces of every document, with its separator: ``doc_id``, ``piece``, ``start``,
    ``length`` and ``ids_crc32``. Only documents longer than ``size`` are cut, and their
    first piece takes what remains. NULL and empty texts are a lone separator."""
    tokenizer = shared_encoding(docs.sparkSession, tokenizer_path)
    end = np.array([SEPARATOR_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = id_bytes(tokenizer.value, text.as_py()) + end
                n = len(ids) // 4
                starts = [0, *range(n % size or size, n, size)]
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], n], strict=True)):
                    rows.append((doc, piece, start, stop - start, zlib.crc32(memoryview(ids)[4 * start:4 * stop])))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                    zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, space: Workspace, id_col: str = "doc_id", text_col: str = "text",
                   size: int = SEQUENCE_TOKENS, tokenizer_path: str | None = None) -> DataFrame:
    """``token_pieces`` with the ``sequence_id`` and ``offset`` of each piece; sequences
    hold at most ``size`` tokens without gaps. Documents that repeat an id, or have none,
    are packed each on its own."""
    pieces = space.store(token_pieces(docs, id_col, text_col, size, tokenizer_path)
                         .withColumn("row", F.monotonically_increasing_id()), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = Places(counts, size)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = places.find(length.to_numpy(), rank.to_numpy() - 1)
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    ranked = rank_within(pieces, ["length"], [F.col("row")], "rank")
    return (ranked.withColumn("place", place("length", "rank"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), Workspace(spark, "packing"))
