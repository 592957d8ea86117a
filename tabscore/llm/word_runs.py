"""Periodic runs of words: stretches that repeat themselves at least four times.

The documents of a batch are one sequence of numbered words. A run of period q holds a
block of the next power of two words whose next occurrence begins exactly q words later.
So for every power of two, blocks ask for their next occurrence within a window as long
as themselves: a suffix array groups the occurrences of equal blocks, and a wavelet tree
over it answers with the nearest one to the right. Occurrences in such a window form an
arithmetic progression, whose difference is the only candidate for the period; it is then
extended to both sides as far as it holds.

Before that, stretches that can't hold a run are left out: inside a run of period q every
word comes again within q words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least this many words, and repeats its period at least so often.
MIN_WORDS = 6
MIN_REPEATS = 4

#: Bytes of text that are searched together; a longer text is searched alone.
_BLOCK_BYTES = 1 << 20
_RUNS = "array<struct<start: long, length: long, period: long>>"


class WaveletTree:
    """Answers which of the values in a slice of ``values`` is the smallest from a bound on."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(values.max(initial=0)).bit_length())
        self.zeros, self.below = [], []
        for bit in range(self.bits - 1, -1, -1):
            is_zero = values >> bit & 1 == 0
            self.below.append(np.concatenate([[0], np.cumsum(is_zero)]).astype(np.int32))
            self.zeros.append(int(self.below[-1][-1]))
            values = np.concatenate([values[is_zero], values[~is_zero]])

    def _smaller(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values in each slice are less than its bound."""
        count = np.zeros(len(low), np.int64)
        for level, below in enumerate(self.below):
            a, b = below[low], below[high]
            one = bound >> (self.bits - 1 - level) & 1 == 1
            count += np.where(one, b - a, 0)
            low, high = np.where(one, low - a + self.zeros[level], a), np.where(one, high - b + self.zeros[level], b)
        return count

    def successor(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The smallest value of each slice that is not below its bound, -1 where none is."""
        rank = np.where(bound >> self.bits > 0, high - low, self._smaller(low, high, bound))
        none = rank >= high - low
        rank, value = np.where(none, 0, rank), np.zeros(len(low), np.int64)
        for level, below in enumerate(self.below):
            a, b = below[low], below[high]
            one = rank >= b - a
            rank = np.where(one, rank - (b - a), rank)
            value = value << 1 | one
            low, high = np.where(one, low - a + self.zeros[level], a), np.where(one, high - b + self.zeros[level], b)
        return np.where(none, -1, value)


def _longest_needed(words: int) -> int:
    """The number of doublings up to the longest block that a run of so many words asks for."""
    return max(0, int(np.ceil(np.log2(max(1, words // MIN_REPEATS)))))


def _stretches(marked: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the unbroken stretches of True with at least so many places."""
    edge = np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]]).view(np.int8)))
    begin, end = edge[::2], edge[1::2]
    long = end - begin >= least
    return begin[long], end[long]


def _likely(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Marks the places that a run can cover. ``ends`` holds the end of each place's text."""
    order = np.argsort(words, kind="stable")
    again = np.full(len(words), len(words), np.int64)
    again[order[:-1]] = np.where(words[order[1:]] == words[order[:-1]], order[1:] - order[:-1], len(words))
    place = np.arange(len(words))
    again[place + again >= ends] = len(words)
    cover = np.zeros(len(words) + 1, np.int64)
    longest = int((ends - np.concatenate([[0], ends[:-1]])).max(initial=0))
    for k in range(_longest_needed(longest) + 1):
        block = 1 << k
        period = block // 2 + 1 if k else 1  # the smallest that this block serves
        begin, end = _stretches(again <= block, max(MIN_WORDS - block, (MIN_REPEATS - 1) * period))
        np.add.at(cover, begin, 1)
        np.add.at(cover, np.minimum(end + block, ends[end - 1]), -1)
    return np.cumsum(cover[:-1]) > 0


def _candidates(words: np.ndarray, longest: int) -> np.ndarray:
    """Pairs of a place and a period that holds for at least one block from there on."""
    n, found = len(words), []
    # Equal numbers mean equal blocks; a block's number is its place in the suffix array.
    number = np.searchsorted(np.sort(words), words)
    asked = []
    for k in range(_longest_needed(longest) + 1):
        block = 1 << k
        if k:
            half = block // 2
            second = np.full(n, -1, np.int64)
            second[:-half] = number[half:]
            key = number * (n + 1) + second + 1
            number = np.searchsorted(np.sort(key), key)
        start = np.arange(0, n - block, max(1, block // 2))
        size = np.bincount(number, minlength=n)[number[start]]
        start, size = start[size > 1], size[size > 1]
        asked.append((block, start, number[start], size))
    suffixes = np.argsort(number, kind="stable")
    tree = WaveletTree(suffixes)
    for block, start, low, size in asked:
        following = tree.successor(low, low + size, start + 1)
        near = (following > 0) & (following - start <= block)
        found.append(np.stack([start[near], following[near] - start[near]], 1))
    return np.concatenate(found)


def _agree(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many places from ``at`` on, forward or backward, equal the one a period later."""
    total, width = 0, 64
    while True:
        if step > 0:
            a, b = words[at + total:at + total + width], words[at + total + period:at + total + period + width]
            a = a[:len(b)]
        else:
            end = at + 1 - total
            a, b = words[max(0, end - width):max(0, end)][::-1], words[max(0, end - width) + period:max(0, end) + period][::-1]
        other = np.flatnonzero(a != b)
        if len(other):
            return total + int(other[0])
        total += len(a)
        if len(a) < width:
            return total
        width *= 2


def word_runs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All runs in texts of numbered words, of ``lengths`` words each: rows of begin,
    length and smallest period, by begin, then period. Runs never reach over texts."""
    ends = np.repeat(np.cumsum(lengths), lengths)
    places = np.flatnonzero(_likely(words, ends))
    if not len(places):
        return np.zeros((0, 3), np.int64)
    # The stretches kept are put together with a word of its own between any two.
    cut = np.flatnonzero((np.diff(places) > 1) | (ends[places[1:]] != ends[places[:-1]])) + 1
    own = np.arange(len(places)) + np.searchsorted(cut, np.arange(len(places)), "right")
    text = np.full(len(places) + len(cut), -1, np.int64)
    text[own] = words[places]
    gaps = np.flatnonzero(text < 0)
    text[gaps] = int(words.max()) + 1 + np.arange(len(gaps))
    longest = int(np.diff(np.concatenate([[-1], gaps, [len(text)]])).max()) - 1
    back = np.zeros(len(text), np.int64)
    back[own] = places
    found, last = [], {}
    for at, period in np.unique(_candidates(text, longest), axis=0):
        if at < last.get(period, -1):
            continue
        begin = at - _agree(text, at - 1, period, -1) if at else 0
        end = at + _agree(text, at, period, 1) + period
        last[period] = end - period
        if end - begin >= max(MIN_WORDS, MIN_REPEATS * period):
            found.append((back[begin], end - begin, period))
    runs = np.unique(np.array(found, np.int64).reshape(-1, 3), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _searched(texts: list[str | None]) -> Iterator[tuple[np.ndarray, str]]:
    """Per text its runs and what is left of it without repetitions."""
    split = [(t or "").encode("utf-8", "surrogatepass").split() for t in texts]  # at ASCII white space
    lengths = np.array([len(words) for words in split], np.int64)
    every = np.empty(int(lengths.sum()), object)
    every[:] = [w for words in split for w in words]
    runs = word_runs(pd.factorize(every)[0].astype(np.int64), lengths)
    first = np.cumsum(lengths) - lengths
    bounds = np.searchsorted(runs[:, 0], np.append(first, lengths.sum()))
    for i, words in enumerate(split):
        own = runs[bounds[i]:bounds[i + 1]] - [first[i], 0, 0]
        if len(own):
            repeated = np.zeros(len(words) + 1, np.int64)
            np.add.at(repeated, own[:, 0] + own[:, 2], 1)
            np.add.at(repeated, own[:, 0] + own[:, 1], -1)
            words = [words[j] for j in np.flatnonzero(np.cumsum(repeated[:-1]) == 0)]
        yield own, b" ".join(words).decode("utf-8", "surrogatepass")


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs`` its id as ``doc_id``, its ``runs`` and the ``collapsed`` text.

    Words lie between ASCII white space and count from 0. A run is a stretch of at least
    six words that its smallest ``period`` covers four times or more, and that no word
    beside it extends. ``runs`` are ordered by ``start``, then ``period``. In the collapsed
    text each run keeps its first period only, with single spaces between words. NULL and
    empty texts have no words; repeated rows are searched each."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in batch.column("text")])
            for part in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(sizes // _BLOCK_BYTES)) + 1):
                if not len(part):
                    continue
                rows = batch.slice(int(part[0]), len(part))
                runs, collapsed = zip(*_searched(rows.column("text").to_pylist()), strict=True)
                every = np.concatenate(runs)
                fields = pa.StructArray.from_arrays([pa.array(column) for column in every.T.copy()], ["start", "length", "period"])
                offsets = np.concatenate([[0], np.cumsum([len(r) for r in runs])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), fields),
                                                  pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text")).mapInArrow(
        search, f"doc_id long, runs {_RUNS}, collapsed string")


def run_summary(found: DataFrame) -> DataFrame:
    """Of each document of ``find_runs`` the number of runs, its longest one (the first of
    equals) with its exponent in thousandths, and digests of all runs and of the text
    without repetitions."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    rows = found.withColumn("longest", longest)
    return rows.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.shorter")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.shorter")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
