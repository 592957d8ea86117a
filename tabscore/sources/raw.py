"""Reading landed raw extracts.

Raw customer fields are always read as text, bound by header name, never inferred:
a key such as ``0071-ABCDE`` keeps its zeros and a blank amount stays blank. Which
location is read follows one rule: a configured remote landing area is read and
must be readable; without one, the local fallback copy is read; having neither is an
error.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscore.sources.csv_files import csv_records, file_blocks

log = logging.getLogger(__name__)


#: What Spark raises where a path is missing, access fails, or no file system serves it.
UNREADABLE = (PySparkException, Py4JJavaError)


class SourceUnavailable(RuntimeError):
    """Neither the configured nor the fallback source could be read."""


def bind_by_name(df: DataFrame, schema: T.StructType, carry: Sequence[str] = ()) -> DataFrame:
    """Select the declared fields by name (case-sensitive) with their declared types,
    followed by the ``carry`` columns unchanged. Fails naming the missing fields."""
    have = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in have]
    missing += [c for c in carry if c not in have]
    if missing:
        raise ValueError(f"declared fields missing from the source: {missing}")
    return df.select(
        *[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields],
        *[F.col(f"`{c}`") for c in carry],
    )


def read_csv_text(
    spark: SparkSession, path: str | Sequence[str], schema: T.StructType, carry: Sequence[str] = ()
) -> DataFrame:
    """Read CSV files, each by its own header, and bind the declared fields by name.

    ``carry`` may name ``source_file``, ``line_no`` (where the record begins; the header
    is on line 1), ``landing_id``, ``landed_at`` and ``extracted_at`` (unknown: NULL). Fails
    naming the fields and file where a header lacks any; quoted values are kept whole."""
    records = (csv_records(file_blocks(spark, path), "source_file", [f.name for f in schema.fields], complete=True)
               .where("line_no > 1").withColumn("extracted_at", F.lit(None).cast("timestamp")))
    return bind_by_name(records, schema, carry)


def _read(spark: SparkSession, path: str, fmt: str, schema: T.StructType, carry: Sequence[str]) -> DataFrame:
    if fmt == "csv":
        return read_csv_text(spark, path, schema, carry)
    return bind_by_name(spark.read.format(fmt).load(path), schema, carry)


def read_with_fallback(
    spark: SparkSession,
    remote: str | None,
    fallback: str | None,
    schema: T.StructType,
    fmt: str = "csv",
    carry: Sequence[str] = (),
    allow_stale: bool = False,
) -> DataFrame:
    """Read the remote landing area when one is configured, else the local fallback.

    A configured remote that cannot be read raises :class:`SourceUnavailable` unless
    ``allow_stale`` is set, in which case the fallback is read with a warning. With
    no remote and no readable fallback it raises as well."""
    if remote:
        try:
            return _read(spark, remote, fmt, schema, carry)
        except UNREADABLE as err:
            if not allow_stale:
                raise SourceUnavailable(f"configured source {remote!r} is unreadable: {err}") from err
            log.warning("source %s unreadable, reading stale fallback %s", remote, fallback)
    if not fallback:
        raise SourceUnavailable("no source configured and no fallback given")
    try:
        return _read(spark, fallback, fmt, schema, carry)
    except UNREADABLE as err:
        raise SourceUnavailable(f"fallback source {fallback!r} is unreadable: {err}") from err
