"""Vectors dealt to shards, with the queries each shard has to answer.

A shard is as many vectors as one task searches in memory. Every query is sent to every
shard of its part, and streams past the shard's graph, so that a task holds one shard
and one batch of queries however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscore.llm.workspace import Workspace


def is_usable(vector: Column) -> Column:
    """Whether an array of numbers is a direction: not NULL, not all zero, and without
    NULL or non-finite components."""
    infinite = F.lit(float("inf"))
    return F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite)) & F.exists(vector, lambda x: x != 0),
        F.lit(False))


def sharded(vectors: DataFrame, queries: DataFrame, rows_per_shard: int, space: Workspace) -> DataFrame:
    """Rows ``part``, ``shard``, ``is_query``, ``id``, ``vector`` of both tables (``part``,
    ``id``, ``vector``), partitioned by shard and sorted with each shard's vectors first.
    Vectors of other parts or lengths never share a shard; a query without a shard goes."""
    part = F.concat_ws("/", F.size("vector").cast("string"), F.col("part").cast("string"))
    vectors, queries = vectors.withColumn("part", part), queries.withColumn("part", part)
    sizes = space.store(vectors.groupBy("part").agg(F.ceil(F.count("*") / rows_per_shard).cast("int").alias("shards")), "shards")
    total = sizes.agg(F.sum("shards")).first()[0] or 1
    rows = (vectors.join(sizes, "part")
            .select("part", F.pmod(F.xxhash64("id"), "shards").cast("int").alias("shard"), F.lit(False).alias("is_query"), "id", "vector")
            .unionByName(queries.join(sizes, "part").select(
                "part", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"), F.lit(True).alias("is_query"), "id", "vector")))
    return rows.repartitionByRange(int(total), "part", "shard").sortWithinPartitions("part", "shard", "is_query")


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], bool, np.ndarray, np.ndarray]]:
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = list(zip(*(batch.column(c).to_pylist() for c in ("part", "shard", "is_query")), strict=True))
        at = 0
        for key, same in groupby(keys):
            n = sum(1 for _ in same)
            rows = batch.slice(at, n)
            yield key[:2], key[2], np.asarray(rows.column("id")), _matrix(rows.column("vector"))
            at += n


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]]:
    """The ids and vectors of each shard in turn, with its queries in blocks."""
    for _, runs in groupby(_runs(batches), key=lambda run: run[0]):
        ids, vectors, first = [], [], None
        for _, is_query, own_ids, own in runs:
            if is_query:
                first = (own_ids, own)
                break
            ids.append(own_ids)
            vectors.append(own)
        if first is None:
            continue

        def questions(first=first, runs=runs):
            yield first
            for _, _, own_ids, own in runs:
                yield own_ids, own

        yield np.concatenate(ids), np.concatenate(vectors), questions()


def in_blocks(questions: Iterator[tuple[np.ndarray, np.ndarray]], rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same queries, at most ``rows`` at a time."""
    for ids, vectors in questions:
        for at in range(0, len(ids), rows):
            yield ids[at:at + rows], vectors[at:at + rows]


def distinct_vectors(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The different vectors; the ids sorted by vector, then id; where each vector's ids
    begin (with the end); and the number of the vector of each sorted id."""
    different, number = np.unique(vectors + 0.0, axis=0, return_inverse=True)
    number = number.ravel()
    order = np.lexsort((ids, number))
    return different, ids[order], np.searchsorted(number[order], np.arange(len(different) + 1)), number[order]
