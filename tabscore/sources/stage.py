"""Reading stored stage tables (features, predictions) with a declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Reading an unquoted empty field as this marks it NULL; a quoted one stays empty text.
NO_VALUE = "\x00"


class StageMissing(FileNotFoundError):
    """A stage table or one of its required columns does not exist."""


def read_stage(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "csv",
    required: Sequence[str] = (),
) -> DataFrame:
    """Read a stage table and return exactly the declared columns with their types.

    The file's own columns are matched by name: a missing path or a missing
    ``required`` column raises :class:`StageMissing` naming it, before rows are read.
    Declared columns that are absent and not required come back as NULL."""
    try:
        if fmt == "csv":
            raw = (spark.read.option("header", True).option("inferSchema", False).option("escape", '"')
                   .option("multiLine", True).option("nullValue", NO_VALUE).csv(path))
        else:
            raw = spark.read.format(fmt).load(path)
    except AnalysisException as err:
        raise StageMissing(f"stage table {path!r} does not exist: {err}") from err
    have = set(raw.columns)
    missing = [c for c in required if c not in have]
    if missing:
        raise StageMissing(f"stage table {path!r} lacks required columns {missing}")
    cols = []
    for f in schema.fields:
        if f.name in have:
            src = F.col(f"`{f.name}`")
            cols.append((src.try_cast(f.dataType) if fmt == "csv" else src.cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return raw.select(*cols)
