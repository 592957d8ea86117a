"""A stored table with one row per key, kept current by merges.

Rows lie in buckets by a hash of their key. A merge reads and rewrites only the buckets
that its changes fall into, next to the old ones, and then records in one small file which
merge holds each bucket. Until that file is there, readers see the table as it was, so a
job stopped halfway has changed nothing and merges again after its restart.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MERGE, _BUCKET = "merge_id", "key_bucket"


class KeyedTable:
    """The table under ``path``, created by its first merge. One job merges at a time; any
    number may read.

    ``buckets`` is the number of files a merge of all keys writes. It is fixed by the first
    merge: choose it so that the finished table has about 100 MB in each. ``keys`` may be
    NULL; rows with equal keys, NULLs alike, are one row."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType, buckets: int = 16):
        self.spark, self.path, self.keys, self.schema, self.buckets = spark, path.rstrip("/"), list(keys), schema, buckets
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._own: set[str] = set()
        self._known: tuple[str, dict] = ("", {})

    def _state(self) -> dict:
        """The latest recorded state: its ``version``, the number of ``buckets``, and the
        merge that ``holds`` each bucket."""
        found = self._fs.globStatus(self._hadoop_path(f"{self.path}/versions/*/part-*")) or []
        if not len(found):
            return {"version": 0, "buckets": self.buckets, "holds": {}}
        latest = max((f.getPath() for f in found), key=lambda p: p.getParent().getName())
        name = latest.getParent().getName()
        if name != self._known[0]:
            self._known = name, json.loads(self.spark.read.text(latest.toString()).first()[0])
        return self._known[1]

    def _rows(self, holds: dict[str, str]) -> DataFrame:
        if not holds:
            return self.spark.createDataFrame([], self.schema)
        stored = T.StructType([*self.schema.fields, T.StructField(_MERGE, T.StringType()), T.StructField(_BUCKET, T.IntegerType())])
        place = F.concat_ws("/", F.col(_MERGE), F.col(_BUCKET).cast("string"))
        return (self.spark.read.schema(stored).parquet(f"{self.path}/rows")
                .where(place.isin([f"{merge}/{bucket}" for bucket, merge in holds.items()])).drop(_MERGE, _BUCKET))

    def read(self) -> DataFrame:
        """The current rows. Files are kept for one merge more; read again after that."""
        return self._rows(self._state()["holds"])

    def merge(self, changes: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Put ``combine(current, changes)`` in place of the rows of every bucket that
        ``changes`` falls into; ``current`` holds all rows of these buckets.

        ``changes`` has the key columns and is read twice, so store it first when it is
        expensive. Where ``combine`` takes only what is newer, merging again changes nothing."""
        state = self._state()

        def bucket() -> Column:
            return F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in self.keys]), F.lit(state["buckets"])).cast("int").alias(_BUCKET)

        touched = {str(row[0]) for row in changes.select(bucket()).distinct().collect()}
        if not touched:
            return
        current = self._rows({b: merge for b, merge in state["holds"].items() if b in touched})
        version = state["version"] + 1
        merge_id = f"{version:09d}-{uuid.uuid4().hex}"
        rows = combine(current, changes).select(*[F.col(f"`{f.name}`").cast(f.dataType) for f in self.schema], bucket())
        rows.repartition(len(touched), _BUCKET).write.partitionBy(_BUCKET).parquet(f"{self.path}/rows/{_MERGE}={merge_id}")
        holds = state["holds"] | dict.fromkeys(touched, merge_id)
        after = {"version": version, "buckets": state["buckets"], "holds": holds}
        self.spark.range(0, 1, 1, 1).select(F.lit(json.dumps(after)).alias("value")).write.text(f"{self.path}/versions/{merge_id}")
        self._known = merge_id, after
        self._drop_replaced(merge_id, set(state["holds"].values()) | set(holds.values()))

    def _drop_replaced(self, merge_id: str, in_use: set[str]) -> None:
        """Delete the rows of this object's own merges that neither the current state nor
        the one before uses."""
        self._own.add(merge_id)
        for old in self._own - in_use:
            self._fs.delete(self._hadoop_path(f"{self.path}/rows/{_MERGE}={old}"), True)
        self._own &= in_use
