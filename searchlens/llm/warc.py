"""Web archives (WARC 1.1) in which repeated payloads are stored once."""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import saved

_END = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, record_type string, record_id string, refers_to_id string, refers_to long, payload_digest string, payload binary"


def payload_digest(payload: Column) -> Column:
    """Hexadecimal SHA-1 of the payload."""
    return F.sha1(payload)


def resolve_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Decide which pages store their payload and which point to an equal one.

    ``pages`` has page_id, url and payload (binary). Of equal payloads of at least
    ``min_bytes`` bytes, the one with the largest page id stays a response; the others get
    its id as ``refers_to``. Adds ``payload_digest`` too.

    Only page ids and digests are shuffled to find the repeats, reduced to one row per
    digest and task first. Payloads are then joined by page id, so a payload that a third
    of the pages share is spread over all tasks.

    NULL payloads are empty. Pages without an id are responses. Rows that repeat the page
    id and payload of a response are responses themselves.
    """
    pages = pages.select("page_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload")).withColumn(
        "payload_digest", payload_digest(F.col("payload"))
    )
    headers = pages.where(F.octet_length("payload") >= min_bytes).select("page_id", "payload_digest")
    repeated = (
        headers.groupBy("payload_digest")
        .agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("first"))
        .where("first < refers_to")
        .drop("first")
    )
    # Written first, so that the pages of a very common payload can be split over tasks.
    revisits = headers.join(saved(repeated, "repeated-payloads"), "payload_digest").where("page_id < refers_to").distinct()
    return pages.join(revisits, ["page_id", "payload_digest"], "left")


def _record_id(page_id: Column, digest: Column) -> Column:
    name = F.md5(F.concat_ws("/", page_id.cast("string"), digest))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for NULL; line breaks in the value are percent-encoded."""
    safe = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit("\r\n")), F.lit(""))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record as a gzip member of its own, without its last byte, which is 0.

    That byte ends the record's size in four bytes. Behind a record of 16 MB or more stands
    an empty member, so that it is 0 there too.
    """
    for batch in batches:
        for record in batch["record"].to_pylist():
            member = gzip.compress(record, 6, mtime=0)
            if member[-1]:
                member += gzip.compress(b"", mtime=0)
            yield pa.RecordBatch.from_arrays([pa.array([member[:-1]], pa.binary())], ["member"])


def write_archives(resolved: DataFrame, path: str) -> None:
    """Write a record per row of ``resolve_revisits`` to gzipped archives in the folder ``path``.

    Responses hold an HTTP header and the payload; revisits hold only their headers. Every
    record is a gzip member of its own, as readers that jump to single records expect. The
    members are written as lines of text that end with their last byte, so that Spark
    commits the files as a whole on any file system. Dates are in UTC.
    """
    is_revisit = F.col("refers_to").isNotNull()
    payload = F.when(is_revisit, F.lit("")).otherwise(F.col("payload").cast("string"))
    n_bytes = F.octet_length("payload").cast("string")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), n_bytes, F.lit(_END))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", _record_id(F.col("page_id"), F.col("payload_digest"))),
        _header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        _header("WARC-Profile", F.when(is_revisit, _REVISIT_PROFILE)),
        _header("WARC-Refers-To", F.when(is_revisit, _record_id(F.col("refers_to"), F.col("payload_digest")))),
        _header("X-Page-ID", F.col("page_id").cast("string")),
        _header("X-Refers-To-Page", F.col("refers_to").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(http) + F.octet_length(payload)).cast("string"),
        F.lit(_END),
    )
    records = resolved.select(F.concat(head, http, payload, F.lit(_END)).cast("binary").alias("record"))
    members = records.mapInArrow(_pack, "member binary").select(F.col("member").cast("string"))
    members.write.option("lineSep", "\0").text(path)


def parse_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, by lower-case name, and block of each record of an unpacked archive."""
    while line := archive.readline():
        if line.strip():  # the version; blank lines stand between records
            headers = {}
            while line := archive.readline().strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                headers[name.lower()] = value.strip()
            yield headers, archive.read(int(headers["content-length"]))


def _row(head: dict[str, str], block: bytes) -> tuple:
    page, target, kind = head.get("x-page-id"), head.get("x-refers-to-page"), head["warc-type"]
    # Responses start with the headers of the web server.
    payload = None if kind == "revisit" else block.partition(b"\r\n\r\n")[2] if kind == "response" else block
    return (
        page and int(page),
        head.get("warc-target-uri"),
        kind,
        head.get("warc-record-id"),
        head.get("warc-refers-to"),
        target and int(target),
        head.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        payload,
    )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "url", "record_type", "record_id", "refers_to_id", "refers_to", "payload_digest", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for batch in batches:
        for content in batch["content"]:
            rows, size = [], 0
            file = pa.BufferReader(content.as_buffer())
            is_packed = file.read(2) == b"\x1f\x8b"
            file.seek(0)
            for head, block in parse_records(io.BufferedReader(gzip.GzipFile(fileobj=file) if is_packed else file)):
                rows.append(_row(head, block))
                size += len(block)
                if size > 8 << 20:
                    yield packed(rows)
                    rows, size = [], 0
            if rows:
                yield packed(rows)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives in a folder, one row each; revisits have a NULL payload.

    Reads archives of other writers too, packed or not; their records have no page ids.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(_read, RECORDS)


def follow_revisits(records: DataFrame) -> DataFrame:
    """Give revisits the ``payload_bytes`` of the response they refer to.

    Returns page_id, url, record_type, refers_to, payload_digest (computed from the stored
    payload) and payload_bytes. The archives are read once, and no payload is shuffled.
    """
    stored = records.select(
        "page_id", "url", "record_type", "record_id", "refers_to_id", "refers_to",
        F.octet_length("payload").cast("long").alias("bytes"),
        payload_digest(F.col("payload")).alias("digest"),
    )
    stored = saved(stored, "archived-headers")
    originals = (
        stored.where("record_type = 'response'").groupBy("record_id").agg(F.first("bytes").alias("of_bytes"), F.first("digest").alias("of_digest"))
    )
    # Written first, so that the revisits of a very common payload can be split over tasks.
    originals = saved(originals.withColumnRenamed("record_id", "original_id"), "responses")
    return stored.join(originals, F.col("refers_to_id") == F.col("original_id"), "left").select(
        "page_id", "url", "record_type", "refers_to",
        F.coalesce("digest", "of_digest").alias("payload_digest"),
        F.coalesce("bytes", "of_bytes").alias("payload_bytes"),
    )
