"""Web pages to WARC archives and back, as a table of records and chunks.

A payload longer than a chunk is written as a WARC segment series: a first record and
continuations, each a row of its own, so no task needs a whole large record. Spark writes the
archives with its text writer, whose rows end in the line break that closes a record,
and so to any file system it knows. Reading takes the lines of an archive as they come,
finds the records by their stated lengths and returns a table of chunks, so neither a file
nor a record is in memory as a whole; digests of series are taken chunk by chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.llm.workspace import Workspace
from tabscore.session import read_table

#: Payloads below this many bytes are never replaced by a reference.
MIN_REVISIT_BYTES = 100
CHUNK_BYTES = 1 << 20
#: Payload bytes in an archive file, on average.
FILE_BYTES = 32 << 20

_HEAD_END = b"\r\n\r\n"


def _record(fields: dict[str, Column], payload: Column) -> Column:
    """A record as text, without the last of the two line breaks that end it."""
    lines = [F.lit("WARC/1.1"), *[F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), payload, F.lit("\r\n"))


def _urn(page_id: Column, *more: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.concat_ws(":", F.coalesce(page_id.cast("string"), F.lit("none")), *more), F.lit(">"))


def _one_line(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x00-\x1F\x7F]+", " ")


def revisits(pages: DataFrame, space: Workspace) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of the pages whose payload an earlier one
    (by id) has."""
    digests = space.store(
        pages.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).select("page_id", F.sha2("payload", 256).alias("digest")), "digests")
    first = space.store(digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
                        .where("n > 1").drop("n"), "first-pages")
    return digests.join(first, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, space: Workspace, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
                   chunk_bytes: int = CHUNK_BYTES) -> str:
    """Write a record per page to gzipped archives in the run's folder, which is returned.

    Equal payloads are stored once, with the smallest id; the others refer to it. NULL
    bodies are empty payloads. Control characters in URLs become spaces. Rows that repeat
    an id have a record each. Pages without id are stored whole, and none refers to them."""
    pages = pages.select(F.col(f"`{id_col}`").cast("long").alias("page_id"), F.col(f"`{url_col}`").cast("string").alias("url"),
                         F.encode(F.coalesce(F.col(f"`{body_col}`").cast("string"), F.lit("")), "UTF-8").alias("payload"))
    earlier = space.store(revisits(pages, space), "revisits")
    size = pages.agg(F.sum(F.octet_length("payload"))).first()[0] or 0
    length = F.octet_length("payload")
    chunks = F.greatest(F.lit(1), F.ceil(length / chunk_bytes)).cast("int")
    rows = (pages.withColumn("digest", F.sha2("payload", 256)).join(earlier, ["page_id", "digest"], "left").withColumn("bytes", length)
            .withColumn("chunks", F.when(F.col("refers_to").isNull(), chunks).otherwise(1))
            .withColumn("chunk", F.explode(F.sequence(F.lit(1), "chunks")))
            .withColumn("payload", F.when(F.col("refers_to").isNotNull(), F.lit(b""))
                        .when(F.col("chunks") == 1, F.col("payload"))
                        .otherwise(F.expr(f"substring(payload, (chunk - 1) * {chunk_bytes} + 1, {chunk_bytes})"))))
    kind = F.when(F.col("refers_to").isNotNull(), "revisit").when(F.col("chunk") > 1, "continuation").otherwise("response")
    series = F.col("chunks") > 1
    # Fields whose value is NULL are left out.
    record = _record({
        "WARC-Type": kind,
        "WARC-Record-ID": F.when(F.col("chunk") == 1, _urn(F.col("page_id"))).otherwise(_urn(F.col("page_id"), F.col("chunk").cast("string"))),
        "WARC-Date": F.lit("1970-01-01T00:00:00Z"),
        "WARC-Target-URI": _one_line(F.col("url")),
        "Content-Type": F.lit("text/html"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.col("digest")),
        "WARC-Refers-To": F.when(F.col("refers_to").isNotNull(), _urn(F.col("refers_to"))),
        "WARC-Profile": F.when(F.col("refers_to").isNotNull(), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "X-Payload-Length": F.when(F.col("refers_to").isNotNull(), F.col("bytes").cast("string")),
        "WARC-Segment-Number": F.when(series, F.col("chunk").cast("string")),
        "WARC-Segment-Origin-ID": F.when(series & (F.col("chunk") > 1), _urn(F.col("page_id"))),
        "WARC-Segment-Total-Length": F.when(series & (F.col("chunk") == F.col("chunks")), F.col("bytes").cast("string")),
        "Content-Length": F.octet_length("payload").cast("string"),
    }, F.col("payload").cast("string"))
    (rows.select(record.alias("value"), "page_id", "chunk").repartition(int(size // FILE_BYTES + 1), "page_id", "chunk").select("value")
     .write.option("lineSep", "\r\n").option("compression", "gzip").text(f"{space.root}/archives"))
    return f"{space.root}/archives"


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    for batch in batches:
        for at in range(0, batch.num_rows, 64):
            yield b"\n".join([*batch.column(0).slice(at, 64).to_pylist(), b""])


def _head(lines: list[str]) -> dict[str, str]:
    """The named fields by lower-case name; a line that begins with white space goes on
    with the field before."""
    fields, name = {}, ""
    for line in lines:
        if line[:1] in (" ", "\t") and name:
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def _record_chunks(pieces: Iterator[bytes], chunk_bytes: int) -> Iterator[tuple[dict[str, str], int, bool, bytes]]:
    """Head, chunk number from 1, whether it is the only one, and bytes of every record."""
    buffer = bytearray()

    def fill(size: int) -> None:
        while len(buffer) < size:
            piece = next(pieces, None)
            if piece is None:
                raise ValueError("an archive ends within a record")
            buffer.extend(piece)

    for piece in pieces:
        buffer.extend(piece)
        while buffer:
            seen = 0
            while (end := buffer.find(_HEAD_END, seen)) < 0:
                seen = max(0, len(buffer) - len(_HEAD_END))
                fill(len(buffer) + 1)
            head = _head(buffer[:end].decode("utf-8", "replace").split("\r\n")[1:])
            del buffer[:end + len(_HEAD_END)]
            left, chunk = int(head["content-length"]), 1
            while left or chunk == 1:
                size = min(left, chunk_bytes)
                fill(size)
                yield head, chunk, chunk == 1 and size == left, bytes(buffer[:size])
                del buffer[:size]
                left, chunk = left - size, chunk + 1
            fill(len(_HEAD_END))
            del buffer[:len(_HEAD_END)]


def _page(record_id: str | None) -> int | None:
    """The page behind a record id that ``write_archives`` has given."""
    number = record_id.removeprefix("urn:page:") if record_id else ""
    return int(number) if number.removeprefix("-").isdecimal() else None


def _sha256(stated: str | None) -> str | None:
    """A stated digest as bare hexadecimal digits, if it is a SHA-256 written so."""
    kind, _, digits = (stated or "").lower().partition(":")
    return digits if kind in ("sha256", "sha-256") and len(digits) == 64 else None


_CHUNKS = pa.schema([
    ("record_id", pa.string()), ("page_id", pa.int64()), ("segment", pa.int32()), ("chunk", pa.int32()), ("whole", pa.bool_()),
    ("record_type", pa.string()), ("refers_to_record", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
    ("referred_bytes", pa.int64()), ("stated_digest", pa.string())])


def read_archives(spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The records of all gzipped archives under ``path``, whoever wrote them, as chunks of
    at most ``chunk_bytes``.

    ``record_id`` (of a segment series: its first record's), ``segment`` and ``chunk`` from
    1, ``whole`` (whether the chunk is all of its record), ``record_type``, the
    ``refers_to_record`` of a revisit, ``payload`` (the record's block, with the HTTP head
    where an archive keeps one) and the ``stated_digest``, NULL unless it is a SHA-256. Archives
    of ``write_archives`` also give ``page_id``, ``refers_to`` (a page) and, for revisits, the
    ``referred_bytes`` they stand for; these are NULL for others. An archive that ends
    within a record fails."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows):
            return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), _CHUNKS, strict=True)], schema=_CHUNKS)

        rows, size = [], 0
        for head, chunk, only, payload in _record_chunks(_pieces(batches), chunk_bytes):
            record, other = (i and i.strip("<>") for i in (head.get("warc-segment-origin-id") or head.get("warc-record-id"), head.get("warc-refers-to")))
            length = head.get("x-payload-length")
            rows.append((
                record, _page(record), int(head.get("warc-segment-number", 1)), chunk, only and "warc-segment-number" not in head, head.get("warc-type"),
                other, _page(other), payload, int(length) if length else None, _sha256(head.get("warc-payload-digest"))))
            size += len(payload)
            if size > 4 << 20 or len(rows) >= 4096:
                yield batch(rows)
                rows, size = [], 0
        if rows:
            yield batch(rows)

    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary")).mapInArrow(
        read, "record_id string, page_id long, segment int, chunk int, whole boolean, record_type string, refers_to_record string, refers_to long, "
              "payload binary, referred_bytes long, stated_digest string")


def record_digests(chunks: DataFrame) -> DataFrame:
    """Per record ``record_id``, ``page_id``, ``payload_bytes``, ``payload_digest``
    (SHA-256), ``record_type``, ``refers_to_record`` and ``refers_to``. A revisit has the size and
    digest of the payload it stands for, NULL where its archive does not state them.

    The chunks of a long record or a series meet in order and update one digest, so only one
    of them is in memory. Of series that repeat an id and a payload one is read, and its
    row repeated."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        series, kind, last, copies, size, state = None, None, None, 0, 0, hashlib.sha256()

        def row():
            values = (series[0], series[1], size, state.hexdigest(), kind)
            return pa.RecordBatch.from_arrays(
                [pa.array([v] * copies, t) for v, t in zip(values, (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)],
                ["record_id", "page_id", "payload_bytes", "payload_digest", "record_type"])

        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("record_id", "page_id", "stated_digest", "segment", "chunk", "record_type"))
            for *own, segment, chunk, record_type, payload in zip(*columns, batch.column("payload"), strict=True):
                if own != series:
                    if series is not None:
                        yield row()
                    series, kind, last, copies, size, state = own, record_type, None, 0, 0, hashlib.sha256()
                copies += (segment, chunk) == (1, 1)
                if (segment, chunk) != last:
                    state.update(payload.as_buffer())
                    size += len(payload.as_buffer())
                last = segment, chunk
        if series is not None:
            yield row()

    revisit = F.col("record_type") == "revisit"
    whole = chunks.where("whole").select(
        "record_id", "page_id", F.when(revisit, F.col("referred_bytes")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.col("stated_digest")).otherwise(F.sha2("payload", 256)).alias("payload_digest"), "record_type", "refers_to_record", "refers_to")
    key = ["record_id", "page_id", "stated_digest"]
    series = (chunks.where("not whole").select(*key, "segment", "chunk", "record_type", "payload")
              .repartition(*key).sortWithinPartitions(*key, "segment", "chunk")
              .mapInArrow(digest, "record_id string, page_id long, payload_bytes long, payload_digest string, record_type string"))
    return whole.unionByName(series, allowMissingColumns=True)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read these back, and list the records found."""
    space = Workspace(spark, "warc")
    archives = write_archives(read_table(spark, data_dir, "pages"), space)
    records = record_digests(read_archives(spark, archives))
    return space.store(records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"), "records")
