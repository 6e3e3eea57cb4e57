"""Write web pages as WARC archives that store every distinct payload once, and read them back.

Payloads are grouped by their SHA-1 digest. The page with the largest id keeps its
payload in a response record, and every other page with the same payload becomes a
revisit record that refers to it. Only digests and ids are shuffled for that; each
page then joins the original of its digest, and Spark splits a digest that many pages
share.

Spark's text writer makes the archives. A WARC record ends with two line breaks, which
is the writer's record separator, so its files are gzipped WARC files. A task writes one
file, and Spark sizes the tasks. Reading follows each record's Content-Length, so
payloads may hold anything, and unpacks one record at a time.

Defined cases: a null page is an empty payload; a null url is written as ``urn:unknown``
and line breaks in urls are escaped; payloads under ``min_bytes`` are always responses;
repeated rows of the page that keeps a payload are all responses; a null page_id never
keeps a payload that another page has; an empty table gives an empty archive.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 digest in upper-case base32, as WARC headers give it."""
    hexadecimal = F.sha1(payload)
    # Five bytes are eight base32 digits; conv counts 0-9A-V where base32 has A-Z2-7.
    groups = [F.lpad(F.conv(F.substring(hexadecimal, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """page_id, url, payload, payload_bytes, payload_digest and ``refers_to``, the page that keeps the payload."""
    payload = F.coalesce("html", F.lit(""))
    hashed = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        sha1_base32(payload.cast("binary")).alias("payload_digest"),
    )
    originals = (
        hashed.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("original"))
        .withColumnRenamed("payload_digest", "digest")
    )
    same_page = F.col("original").eqNullSafe(F.col("page_id"))
    return hashed.join(originals, F.col("payload_digest") == F.col("digest"), "left").select(
        "page_id", "url", "payload", "payload_bytes", "payload_digest", F.when(~same_page, F.col("original")).alias("refers_to")
    )


def _record(date: str) -> Column:
    """The page's WARC record without its end: fresh headers, then the response's own headers and the payload."""
    identifier = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(">"))
    url = F.coalesce(F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A"), F.lit("urn:unknown"))
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes"), F.lit("\r\n\r\n"),
    )
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    refers = F.concat(
        F.lit(f"WARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: "), identifier(F.col("refers_to")), F.lit("\r\n")
    )
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: "), identifier(F.col("page_id")),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), url,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("payload_digest"), F.lit("\r\n"),
        F.when(revisit, refers).otherwise(F.lit("")),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block),
        F.lit("\r\n\r\n"), block,
    )


def write_archives(resolved: DataFrame, path: str, date: str) -> None:
    """Write the resolved pages as gzipped WARC files into a new folder; ``date`` is the capture time in ISO 8601."""
    writer = resolved.select(_record(date).alias("value")).write.mode("errorifexists")
    writer.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an uncompressed WARC stream, one at a time."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:80]!r}")
        headers = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(stream.readline, b"\r\n"))
        block = stream.read(int(headers["Content-Length"]))
        stream.read(len(RECORD_END))
        yield headers, block


def _page_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = lambda name: None if name is None or name == "<urn:page:none>" else int(name[len("<urn:page:") : -1])
    for batch in batches:
        for file in batch.column(0):
            rows = []
            for headers, block in parse_records(gzip.open(pa.BufferReader(file.as_buffer()))):
                http, body = block.split(b"\r\n\r\n", 1)
                length = int(http.rsplit(b"Content-Length: ", 1)[1])
                kind = headers["WARC-Type"]
                payload = body.decode() if kind == "response" else None
                rows.append(
                    (number(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], length,
                     headers["WARC-Payload-Digest"].removeprefix("sha1:"), kind, number(headers.get("WARC-Refers-To")), payload)
                )
                if len(rows) == 1000:
                    yield _batch(rows)
                    rows = []
            yield _batch(rows)


PAGE_FIELDS = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
     ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.string())]
)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in PAGE_FIELDS]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PAGE_FIELDS)], schema=PAGE_FIELDS)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record; ``payload`` is null for revisits, whose payload is that of the page in ``refers_to``."""
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(
        _page_rows,
        "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload string",
    )
