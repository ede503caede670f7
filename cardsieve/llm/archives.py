"""Web archives: conversion of legacy ARC files to WARC, and reading WARC files back.

An ARC file opens with a version block that says which header fields its records have: five in
version 1, ten in version 2. Each record is a header line followed by as many bytes as the line
declares. The converter gives every record what WARC asks for and ARC lacks: an identifier, an
ISO timestamp, a record type and SHA-1 digests. Records whose payload appeared before become
``revisit`` records that name the full one.

Identifiers derive from the archive's path and the record's offset, so a repeated task makes the
same ones, and every record can be traced to where it came from.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Records per WARC file at most, so that a reader can hold a file.
RECORDS_PER_FILE = 4_096
_ROWS_BYTES = 8 << 20
_CONVERTED = (
    "record_id string, sequence long, target_uri string, ip string, date string, record_type string, content_type string, "
    "http_header binary, payload binary, payload_digest string, payload_bytes long"
)


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def arc_records(path: str, content: bytes) -> Iterator[tuple]:
    """The records of one ARC file as WARC fields, without its version block.

    The declared length alone says where a record ends. The URL may be empty. A line that isn't a header of the
    declared version, or a record that ends early, raises ValueError with path and offset.
    """
    at, version = 0, None
    while True:
        while content[at : at + 1] in (b"\n", b"\r"):
            at += 1
        if at >= len(content):
            return
        end = content.find(b"\n", at)
        fields = content[at : end if end >= 0 else None].decode("utf-8", "replace").rstrip().split(" ")
        block = fields[0].startswith("filedesc:") and version is None
        if end < 0 or (len(fields) != (10 if version == "2" else 5) and not block) or not fields[-1].isdigit():
            raise ValueError(f"no ARC record header: {path}, byte {at}")
        body = content[end + 1 : end + 1 + int(fields[-1])]
        if len(body) < int(fields[-1]):
            raise ValueError(f"truncated ARC record: {path}, byte {at}")
        if block:
            version = body[:1].decode("ascii", "replace")
            if version not in ("1", "2"):
                raise ValueError(f"unknown ARC version: {path}")
        else:
            yield _converted(path, at, fields, body)
        at = end + 1 + len(body)


def _converted(path: str, at: int, fields: list[str], body: bytes) -> tuple:
    uri, ip, stamp, content_type = fields[:4]
    stamp = stamp.ljust(14, "0")
    date = f"{stamp[:4]}-{stamp[4:6]}-{stamp[6:8]}T{stamp[8:10]}:{stamp[10:12]}:{stamp[12:14]}Z"
    header, kind = b"", "resource"
    if body.startswith(b"HTTP/"):
        kind, content_type = "response", "application/http; msgtype=response"
        split = min((i + n for i, n in ((body.find(b"\r\n\r\n"), 4), (body.find(b"\n\n"), 2)) if i >= 0), default=len(body))
        header, body = body[:split], body[split:]
    return f"<urn:arc:{quote(path, safe='')}:{at}>", uri, ip, date, kind, content_type, header, body, payload_digest(body), len(body)


def _rows(records: Iterator[tuple], schema: pa.Schema, size) -> Iterator[pa.RecordBatch]:
    """Batches of some megabytes each."""
    rows, held = [], 0
    for record in records:
        rows.append(record)
        held += size(record)
        if held > _ROWS_BYTES or len(rows) >= 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows, held = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _fields(payload: bool) -> pa.Schema:
    kinds = {"record_id": pa.string(), "sequence": pa.int64()} | {n: pa.string() for n in ("target_uri", "ip", "date", "record_type", "content_type")}
    kinds |= {"http_header": pa.binary(), "payload": pa.binary()} if payload else {}
    return pa.schema(list((kinds | {"payload_digest": pa.string(), "payload_bytes": pa.int64()}).items()))


def converted_records(archives: DataFrame, payload: bool = True) -> DataFrame:
    """The records of ARC files as WARC fields, one row each.

    ``archives`` has path, content (the file's bytes, as Spark's binaryFile source reads them)
    and sequence, the order in which archives were taken. Rows with a NULL path or content are
    skipped. ``payload=False`` leaves header and payload out where only digests are needed.
    """
    schema = _fields(payload)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for batch in batches:
                for path, content, sequence in zip(*batch.columns):
                    if path.is_valid and content.is_valid:
                        for record in arc_records(path.as_py(), content.as_py()):
                            row = (record[0], sequence.as_py(), *record[1:])
                            yield row if payload else row[:7] + row[9:]

        yield from _rows(found(), schema, lambda row: len(row[8]) if payload else 200)

    kinds = _CONVERTED if payload else _CONVERTED.replace("http_header binary, payload binary, ", "")
    return archives.select("path", "content", F.col("sequence").cast("long")).mapInArrow(convert, kinds)


def with_revisits(archives: DataFrame, at_least: int = 0) -> DataFrame:
    """The converted records; of equal payloads the one last taken stays full and the others revisit it.

    Payloads under ``at_least`` bytes all stay full. ``refers_to`` has the full record's id where
    ``record_type`` is revisit. Records equal in payload, sequence and id all stay full.
    """
    digests = converted_records(archives, payload=False).where(F.col("payload_bytes") >= at_least)
    last = digests.groupBy("payload_digest").agg(F.max(F.struct("sequence", "record_id")).alias("last"), F.count(F.lit(1)).alias("n"))
    last = last.where("n > 1").select("payload_digest", F.col("last.record_id").alias("refers_to"))
    revisits = F.col("refers_to").isNotNull() & (F.col("refers_to") != F.col("record_id"))
    records = converted_records(archives).join(last, "payload_digest", "left")
    return records.withColumn("record_type", F.when(revisits, "revisit").otherwise(F.col("record_type"))).withColumn(
        "refers_to", F.when(revisits, F.col("refers_to"))
    )


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is NULL."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def write_warc(records: DataFrame, path: str) -> None:
    """Write converted records as gzip-compressed WARC 1.1 files into the new folder ``path``.

    Spark's text writer puts each record's bytes into the file as they are, so any store that
    Spark can write to will do. A revisit keeps its headers and drops the payload.
    """
    revisit = F.col("record_type") == "revisit"
    body = F.when(revisit, F.col("http_header")).otherwise(F.concat("http_header", "payload"))
    profile = F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.col("record_type")),
        _header("WARC-Record-ID", F.col("record_id")),
        _header("WARC-Date", F.col("date")),
        _header("WARC-Target-URI", F.col("target_uri")),
        _header("WARC-IP-Address", F.col("ip")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        _header("WARC-Profile", profile),
        _header("WARC-Refers-To", F.col("refers_to")),
        _header("X-Payload-Length", F.col("payload_bytes").cast("string")),
        _header("Content-Type", F.col("content_type")),
        _header("Content-Length", F.octet_length(body).cast("string")),
        F.lit("\r\n"),
    )
    # The writer ends each value with a line feed, the last byte of a record's closing blank lines.
    record = F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r"), "UTF-8")).cast("string")
    writer = records.select(record.alias("value")).write.option("lineSep", "\n").option("compression", "gzip")
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record of one WARC file, compressed or not; header names are lower-case."""
    file = gzip.open(io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("no WARC record where one should start")
        headers = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            headers[name.lower()] = value.strip()
        yield headers, file.read(int(headers["content-length"]))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """(record_id, record_type, target_uri, payload_digest, payload_bytes, refers_to) of every record in a folder of WARC files.

    Digest and size are computed from the payload of full records; revisits have those their
    headers state.
    """
    schema = pa.schema([(n, pa.string()) for n in ("record_id", "record_type", "target_uri", "payload_digest")] + [("payload_bytes", pa.int64()), ("refers_to", pa.string())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for batch in batches:
                for content in batch.column(0):
                    for headers, block in warc_records(content.as_py()):
                        digest, size = headers["warc-payload-digest"].removeprefix("sha1:"), int(headers["x-payload-length"])
                        if headers["warc-type"] != "revisit":
                            payload = block[len(block) - size :]
                            digest, size = payload_digest(payload), len(payload)
                        yield headers["warc-record-id"], headers["warc-type"], headers.get("warc-target-uri"), digest, size, headers.get("warc-refers-to")

        yield from _rows(found(), schema, lambda row: 500)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, "record_id string, record_type string, target_uri string, payload_digest string, payload_bytes long, refers_to string")
