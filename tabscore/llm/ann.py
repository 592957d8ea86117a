"""Approximate nearest neighbours: a small-world graph per shard, results merged.

Every row is indexed, each in the graph of its shard; every query asks all shards, and
the nearest of all answers are kept. Answers are ordered by the distance between the
original vectors in double precision; the graphs only choose which to measure.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabscore.llm.hnsw import Graph
from tabscore.llm.vector_shards import distinct_vectors, in_blocks, is_usable, sharded, shards
from tabscore.llm.workspace import Workspace
from tabscore.session import read_table

ROWS_PER_SHARD = 16384
#: Nodes a search keeps on its way; more find more of the true neighbours.
BEAM = 256
#: Numbers in the found vectors of a block of queries, which are measured together.
_BLOCK_NUMBERS = 1 << 22


def nearest_nodes(graph: Graph, asked: np.ndarray, count: int) -> np.ndarray:
    """Numbers of the ``count`` nearest vectors found for each query, of at least as many.
    A search that ends with fewer was cut off from the others, so it compares them all."""
    found = graph.search(asked, count)
    for i in np.flatnonzero((found < 0).any(1)):
        found[i] = graph.search(asked[i:i + 1], len(graph.vectors))[0, :count]
    return found


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int, space: Workspace, id_col: str = "vec_id",
                       vector_col: str = "embedding", rows_per_shard: int = ROWS_PER_SHARD, beam: int = BEAM) -> DataFrame:
    """Per row of ``queries`` the ``k`` nearest rows of ``vectors`` found: ``query_id``,
    ``rank`` from 1, ``vec_id`` and the Euclidean distance ``score``, nearest first and
    ties by the smaller id.

    Rows with the query's own id are no answers. Rows without id, and vectors that are
    NULL, zero or hold NULL or non-finite components, take no part; vectors of another
    length than the query's are no candidates. With fewer candidates than ``k`` all are
    returned. Copies of one vector are one node of a graph, so any number of them is
    found together."""

    def tidy(df: DataFrame) -> DataFrame:
        return (df.select(F.lit("").alias("part"), F.col(f"`{id_col}`").cast("long").alias("id"),
                          F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
                .where(F.col("id").isNotNull() & is_usable(F.col("vector"))))

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, own, questions in shards(batches):
            different, sorted_ids, starts, _ = distinct_vectors(ids, own)
            graph = Graph(different)
            width = min(max(beam, 2 * k), len(different))
            block = max(1, _BLOCK_NUMBERS // (width * different.shape[1]))
            for query_ids, asked in in_blocks(questions, block):
                found = nearest_nodes(graph, asked, width)
                gap = np.sqrt(((different[found] - asked[:, None]) ** 2).sum(2))
                rows = []
                for query, nodes, far in zip(query_ids, found, gap, strict=True):
                    nearest = np.lexsort((sorted_ids[starts[nodes]], far))[:k + 1]
                    near = [(far[i], other) for i in nearest
                            for other in sorted_ids[starts[nodes[i]]:starts[nodes[i] + 1]][:k + 1] if other != query]
                    rows += [(query, other, score) for score, other in sorted(near)[:k]]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in zip(*rows, strict=True)], ["query_id", "vec_id", "score"])

    near = sharded(tidy(vectors), tidy(queries), rows_per_shard, space).mapInArrow(
        answers, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one, searched among all."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), 10, Workspace(spark, "nearest"))
