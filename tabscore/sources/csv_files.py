"""CSV files read by many tasks each, every file by its own header.

Commas separate values; quotes may enclose commas, line breaks and doubled quotes; a
backslash and a lone carriage return are ordinary text. Records end in LF or CR LF.

A file is divided into blocks wherever its bytes happen to fall. Whether a line break ends
a record depends on the number of quotes before it, so each block counts its quotes and,
for both possible states at its start, its record ends. Sums over this small table settle
the states and line numbers. Then every block's whole records are parsed where they lie,
and only the records that cross a border are put together first.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from tabscore.session import new_run_dir

BLOCK_BYTES = 1 << 20
_ROWS = 10_000
_LONGEST_VALUE = 2**31 - 1
_MARK = "\N{BYTE ORDER MARK}".encode()


def table_blocks(files: DataFrame, content: str = "content", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """A table of CSV texts, one row a file, as its other columns with ``block`` and ``text``."""
    data = F.coalesce(F.col(f"`{content}`").cast("binary"), F.lit(b""))
    last = F.floor(F.greatest(F.octet_length(data) - 1, F.lit(0)) / block_bytes)
    slices = F.transform(F.sequence(F.lit(0).cast("long"), last), lambda i: F.substring(data, (i * block_bytes + 1).cast("int"), F.lit(block_bytes)))
    return files.select(*[F.col(f"`{c}`") for c in files.columns if c != content], F.posexplode(slices).alias("block", "text")).withColumn(
        "block", F.col("block").cast("long"))


def file_lines(reader: DataFrameReader | DataStreamReader, path: str | Sequence[str]) -> DataFrame:
    """The lines of the files under ``path``, read in a batch or as a stream, for
    ``line_blocks``. Spark divides large files between tasks at line breaks."""
    return reader.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("start"), F.col("value").cast("binary").alias("text"))


def line_blocks(lines: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Lines of files put together to blocks: ``source_file``, ``landed_at`` (when it was last
    written), ``landing_id`` (a hash of both), ``block`` and ``text``."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, kept, size, written = None, [], 0, 0

        def block():
            columns = [pa.array([x], t) for x, t in zip((*key[:2], key[2] + written, b"\n".join([*kept, b""])), types, strict=True)]
            return pa.RecordBatch.from_arrays(columns, ["source_file", "landed_at", "block", "text"])

        for batch in batches:
            types = [batch.schema.field("source_file").type, batch.schema.field("landed_at").type, pa.int64(), pa.binary()]
            keys = zip(*[batch.column(c).to_pylist() for c in ("source_file", "landed_at", "start")], strict=True)
            for own, line in zip(keys, batch.column("text").to_pylist(), strict=True):
                if kept and (own != key or size > block_bytes):
                    yield block()
                    kept, size, written = [], 0, written + size
                if own != key:
                    key, written = own, 0
                kept.append(line)
                size += len(line) + 1
        if kept:
            yield block()

    return (lines.mapInArrow(join, "source_file string, landed_at timestamp, block long, text binary")
            .withColumn("landing_id", F.xxhash64("source_file", "landed_at")))


def file_blocks(spark: SparkSession, path: str | Sequence[str], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The files under ``path`` in blocks."""
    return line_blocks(file_lines(spark.read, path), block_bytes)


def _line_breaks(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places of all line feeds, and whether an odd number of quotes stands before each."""
    x = np.frombuffer(text, np.uint8)
    breaks = np.flatnonzero(x == 10)
    return breaks, np.searchsorted(np.flatnonzero(x == 34), breaks) % 2 == 1


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for text in batch.column("text").to_pylist():
            _, odd = _line_breaks(text)
            found.append((text.count(b'"'), len(odd), int((~odd).sum()), int(odd.sum())))
        columns = [pa.array(c, pa.int64()) for c in zip(*found, strict=True)] if found else [pa.array([], pa.int64())] * 4
        yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("block"), *columns], ["key", "block", "quotes", "lines", "ends", "odd_ends"])


def _border_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts of records that a block's borders cut, with the block where each begins."""
    for batch in batches:
        rows = []
        for key, block, odd, opened, line, text in zip(*[batch.column(c).to_pylist() for c in ("key", "block", "odd", "opened", "line", "text")], strict=True):
            breaks, quoted = _line_breaks(text)
            ends = breaks[quoted == odd]
            rows.append((key, opened, block, line, text[:ends[0] + 1] if len(ends) else text))
            if len(ends) and ends[-1] + 1 < len(text):
                rows.append((key, block, block, line + int(np.searchsorted(breaks, ends[-1], "right")), text[ends[-1] + 1:]))
        if rows:
            types = [batch.schema.field("key").type, pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["key", "opened", "block", "line", "piece"])


def _records(text: bytes, line: int) -> Iterator[tuple[int, list[str]]]:
    """The line and the values of each record of a text that begins and ends with whole ones."""
    if not text:
        return
    breaks, quoted = _line_breaks(text)
    ends = breaks[~quoted]
    if not len(ends) or ends[-1] + 1 < len(text):
        ends = np.append(ends, len(text))
    starts = np.concatenate([[0], ends[:-1] + 1]).astype(int)
    lines = line + np.searchsorted(breaks, starts)
    records = [text[a:b].removesuffix(b"\r").decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
    # The parser knows carriage returns as line ends only, so others pass it in disguise.
    stray = b"\r" in text and any("\r" in r for r in records)
    letter = next(c for c in map(chr, range(0xE000, 0xF900)) if not any(c in r for r in records)) if stray else ""
    csv.field_size_limit(_LONGEST_VALUE)
    for at, values in zip(lines.tolist(), csv.reader(r.replace("\r", letter) if stray else r for r in records), strict=False):
        yield at, [v.replace(letter, "\r") for v in values] if stray else values or [""]


def _parsed(batches: Iterator[pa.RecordBatch], fields: Sequence[str] | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {c: batch.column(c)[i].as_py() for c in ("names", "line", "odd", "pieces", "whole")}
            text, line, names = b"".join(row["pieces"]), row["line"], row["names"]
            if not row["whole"]:  # a block: the records between its first and last record end
                breaks, quoted = _line_breaks(text)
                ends = breaks[quoted == row["odd"]]
                if not len(ends):
                    continue
                line += int(np.searchsorted(breaks, ends[0], "right"))
                text = text[ends[0] + 1:ends[-1] + 1]
            places = [names.index(f) if f in names else len(names) for f in fields] if fields is not None else range(len(names))
            found = []

            def out(found, i=i, batch=batch):
                lines, aligned, values = zip(*found, strict=True)
                return pa.RecordBatch.from_arrays(
                    [batch.column("file").take(pa.array([i] * len(found))), pa.array(lines, pa.int64()), pa.array(aligned),
                     pa.array(values, pa.list_(pa.string()))], ["file", "line_no", "aligned", "values"])

            for at, values in _records(text, line):
                found.append((at, len(values) == len(names), [(values[p] or None) if p < len(values) else None for p in places]))
                if len(found) == _ROWS:
                    yield out(found)
                    found = []
            if found:
                yield out(found)


def _header(pieces: Sequence[bytes]) -> list[str]:
    return next((values for _, values in _records(b"".join(pieces).removeprefix(_MARK), 1)), [])


def csv_records(blocks: DataFrame, key: str, fields: Sequence[str] | None = None, complete: bool = False) -> DataFrame:
    """The records of CSV files given in blocks, each file named by its ``key`` column: the
    other columns of ``blocks``, ``line_no`` (where the record begins; 1 for the header,
    whose values are NULL), ``missing`` (declared fields the header lacks), ``aligned`` (as
    many values as the header has names) and ``fields`` as text. Without ``fields``, all
    ``names`` and ``values`` instead.

    With ``complete``, a header that lacks a declared field is an error naming both.
    Empty values are NULL and spaces are kept; a leading byte order mark is ignored. Records
    that are not aligned keep the values up to their end. A quote that is never closed makes
    the rest of its file one record. The result does not depend on where files are cut."""
    spark, root = blocks.sparkSession, new_run_dir(blocks.sparkSession, "csv-blocks")

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    carried = [c for c in blocks.columns if c not in ("block", "text")]
    blocks = store(blocks.select(F.col(f"`{key}`").alias("key"), F.struct(*[F.col(f"`{c}`") for c in carried]).alias("file"), "block", "text"), "blocks")
    key_type = blocks.schema["key"].dataType.simpleString()
    counts = store(blocks.select("key", "block", "text").mapInArrow(
        _counts, f"key {key_type}, block long, quotes long, lines long, ends long, odd_ends long"), "counts")
    before = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    states = (counts.withColumns({"odd": F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1,
                                  "line": F.coalesce(F.sum("lines").over(before), F.lit(0)) + 1})
              .withColumn("own_ends", F.when(F.col("odd"), F.col("odd_ends")).otherwise(F.col("ends")))
              .withColumn("opened", F.coalesce(F.max(F.when(F.col("own_ends") > 0, F.col("block"))).over(before), F.lit(-1)))
              .select("key", "block", "odd", "opened", "line"))
    states = store(states, "states")
    pieces = blocks.select("key", "block", "text").join(states, ["key", "block"]).mapInArrow(
        _border_pieces, f"key {key_type}, opened long, block long, line long, piece binary")
    borders = store(pieces.groupBy("key", "opened").agg(
        F.min("line").alias("line"), F.sort_array(F.collect_list(F.struct("block", "line", "piece"))).getField("piece").alias("pieces")), "borders")

    @F.pandas_udf("array<string>")
    def header(pieces: pd.Series) -> pd.Series:
        return pieces.map(_header)

    headers = store(borders.where("opened = -1").select("key", header("pieces").alias("names")), "headers")
    if complete and (lacking := headers.withColumn("missing", F.array_except(F.array(*map(F.lit, fields)), "names")).where(F.size("missing") > 0).first()):
        raise ValueError(f"declared fields missing from {lacking['key']}: {lacking['missing']}")
    files = blocks.where("block = 0").select("key", "file")
    whole = borders.where("opened >= 0").join(headers, "key").join(files, "key").select(
        "file", "names", "line", F.lit(False).alias("odd"), "pieces", F.lit(True).alias("whole"))
    inner = blocks.join(states.join(headers, "key"), ["key", "block"]).select(
        "file", "names", "line", "odd", F.array("text").alias("pieces"), F.lit(False).alias("whole"))
    schema = T.StructType([blocks.schema["file"]]).add("line_no", "long").add("aligned", "boolean").add("values", T.ArrayType(T.StringType()))
    parsed = whole.unionByName(inner).mapInArrow(lambda batches: _parsed(batches, fields), schema)
    first = files.select("file", F.lit(1).cast("long").alias("line_no"), F.lit(True).alias("aligned"), F.lit(None).cast("array<string>").alias("values"))
    rows = first.unionByName(parsed).withColumn("key", F.col(f"file.`{key}`")).join(headers, "key")
    if fields is None:
        return rows.select("file.*", "line_no", "aligned", "names", "values")
    missing = F.array_sort(F.array_except(F.array(*map(F.lit, fields)), "names"))
    return rows.select("file.*", "line_no", missing.alias("missing"), "aligned", *[F.get("values", F.lit(i)).alias(f) for i, f in enumerate(fields)])
