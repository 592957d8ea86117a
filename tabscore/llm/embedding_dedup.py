"""Near-duplicate embeddings: links by cosine, found in a small-world graph per shard.

Each vector asks every shard of its label for the vectors within the threshold. A shard
first audits itself: for a spread of its own vectors, enough to have many links to others,
it compares the links that a search finds with those of a full comparison, and widens the
beam until nearly all are found. A vector whose beam ends in links searches again with a
wider one; one that fills this too is compared with the full shard, so dense groups lose
nothing. Found links are verified in double precision, counted, and united
into components; the links themselves are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.llm.components import connected_components
from tabscore.llm.hnsw import Graph
from tabscore.llm.vector_shards import distinct_vectors, is_usable, sharded, shards
from tabscore.llm.workspace import Workspace
from tabscore.session import read_table

MIN_COSINE = 0.93
ROWS_PER_SHARD = 16384

#: Links between different vectors that an audit gathers, if the shard has as many.
_AUDITED_LINKS = 1000
_AUDIT_RECALL = 0.995
#: A search with a wider beam takes longer than comparing a shard's vectors.
_WIDEST_BEAM = 256
_BLOCK = 256


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors ** 2).sum(1, keepdims=True))


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked nodes one label, the smallest of their component."""
    while len(a):
        x, y = label[a], label[b]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label[:] = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]


class LinkedShard:
    """The distinct unit vectors of a shard, searched for links."""

    def __init__(self, units: np.ndarray, min_cosine: float):
        self.units, self.min_cosine = units, min_cosine
        self.graph = Graph(units)
        self.beam = self._audited_beam()

    def _audited_beam(self) -> int:
        n = len(self.units)
        order, audited, true = np.random.default_rng(11).permutation(n), [], 0
        for at in range(0, n, _BLOCK):
            nodes = order[at:at + _BLOCK]
            links = self._to_others(nodes, self._compare(self.units[nodes]))
            if links:
                audited.append(nodes)
                true += links
            if true >= _AUDITED_LINKS:
                break
        beam = 32
        while beam < n and self._found(audited, beam) < _AUDIT_RECALL * true:
            beam *= 2
        return beam

    def _found(self, audited: list[np.ndarray], beam: int) -> int:
        return sum(self._to_others(nodes, self.links(self.units[nodes], beam)) for nodes in audited)

    @staticmethod
    def _to_others(nodes: np.ndarray, links: tuple[np.ndarray, np.ndarray]) -> int:
        """How many links of ``nodes`` lead to another vector than their own."""
        query, node = links
        return int((nodes[query] != node).sum())

    def _compare(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.nonzero(asked @ self.units.T >= self.min_cosine)

    def links(self, asked: np.ndarray, beam: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of query and vector of each link found."""
        beam = beam or self.beam
        if beam >= len(self.units) or not len(asked):
            return self._compare(asked)
        found = self.graph.search(asked, beam)
        cosine = np.einsum("ij,ikj->ik", asked, self.units[found])
        near = (cosine >= self.min_cosine) & (found >= 0)
        # Links at the beam's end may go on beyond it; a search cut off from the others has gaps.
        full = near[:, -max(1, beam // 8):].any(1) | (found < 0).any(1)
        near[full] = False
        query, place = np.nonzero(near)
        dense = np.flatnonzero(full)
        wider = 4 * beam if 4 * beam <= _WIDEST_BEAM else len(self.units)
        more, node = self.links(asked[dense], wider)
        return np.concatenate([query, dense[more]]), np.concatenate([found[query, place], node])


def _shard_links(batches: Iterator[pa.RecordBatch], min_cosine: float) -> Iterator[pa.RecordBatch]:
    """Per query its number of links in the shard and one linked id, then links that
    join the shard's own vectors as far as queries have shown them connected."""
    def rows(ids, links, other):
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(links, pa.int64()), pa.array(other, pa.int64())], ["vec_id", "links", "other"])

    for ids, vectors, questions in shards(batches):
        units, sorted_ids, starts, number = distinct_vectors(ids, _unit(vectors))
        shard, copies, label = LinkedShard(units, min_cosine), np.diff(starts), np.arange(len(units))
        by_id = np.argsort(sorted_ids, kind="stable")
        for all_ids, all_asked in questions:
            for at in range(0, len(all_ids), _BLOCK):
                query_ids, asked = all_ids[at:at + _BLOCK], _unit(all_asked[at:at + _BLOCK])
                query, node = shard.links(asked)
                place = np.searchsorted(sorted_ids[by_id], query_ids)
                place = by_id[np.minimum(place, len(by_id) - 1)]
                own = np.flatnonzero(sorted_ids[place] == query_ids)
                pairs = np.unique(np.stack([np.concatenate([query, own]), np.concatenate([node, number[place[own]]])], 1), axis=0)
                query, node = pairs[:, 0], pairs[:, 1]
                count = np.bincount(query, weights=copies[node], minlength=len(query_ids)).astype(np.int64)
                count[own] -= 1
                together = query[1:] == query[:-1]
                _merge(label, *np.unique(np.stack([node[:-1][together], node[1:][together]]), axis=1))
                some, first = np.unique(query, return_index=True)
                other = np.array(query_ids, np.int64)
                other[some] = sorted_ids[starts[node[first]]]
                yield rows(query_ids, count, other)
        yield rows(sorted_ids, np.zeros(len(sorted_ids), np.int64), sorted_ids[starts[label[number]]])


def embedding_groups(vectors: DataFrame, space: Workspace, id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label", min_cosine: float = MIN_COSINE, rows_per_shard: int = ROWS_PER_SHARD) -> DataFrame:
    """Per row of ``vectors``: ``vec_id``, ``n_links`` (other vectors of the same label
    with at least ``min_cosine``), ``component_id`` (smallest id reachable by links) and
    ``kept`` (whether it is that one).

    Rows without label or id, and vectors that are NULL, zero or hold NULL or non-finite
    components, link with nothing; so do vectors of different lengths. Rows that repeat
    an id are one node and are returned as often as they occur, with the sum of their links."""
    ids = vectors.select(F.col(f"`{id_col}`").cast("long").alias("vec_id"))
    rows = (vectors.select(F.col(f"`{label_col}`").cast("string").alias("part"), F.col(f"`{id_col}`").cast("long").alias("id"),
                           F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
            .where(F.col("part").isNotNull() & F.col("id").isNotNull() & is_usable(F.col("vector"))))
    found = space.store(sharded(rows, rows, rows_per_shard, space).mapInArrow(
        lambda batches: _shard_links(batches, min_cosine), "vec_id long, links long, other long"), "links")
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("other").alias("b")), space)
    counts = space.store(found.groupBy("vec_id").agg(F.sum("links").alias("n_links")), "counts")
    component = F.coalesce("component", "vec_id")
    return (ids.join(counts, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    (component == F.col("vec_id")).alias("kept")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups among all embeddings of a label, and the one to keep of each."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"), Workspace(spark, "embedding-groups"))
