"""Intermediate tables of one job, kept in the cluster's shared folder.

A table written here cuts the lineage: an executor lost later costs only the tasks
that read it. Unlike ``checkpoint()`` it is computed once, and Spark knows its size,
so small tables join by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabscore.session import new_run_dir


class Workspace:
    """A fresh folder for one run of a job. Its tables live until ``drop`` or until
    the Spark driver ends, since a returned DataFrame may still read them."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_run_dir(spark, name)
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._fs.mkdirs(self._path(self.root))
        self._fs.deleteOnExit(self._path(self.root))

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` of this run and read it back."""
        df.write.parquet(f"{self.root}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables that this run has written and no longer reads."""
        for name in names:
            self._fs.delete(self._path(f"{self.root}/{name}"), True)
