"""Convert legacy ARC archives to WARC, and read WARC archives back."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Fields of a record's header line, by the version that the file's first record states.
ARC_FIELDS = {
    b"1": ["url", "ip", "date", "mime", "length"],
    b"2": ["url", "ip", "date", "mime", "result", "checksum", "location", "offset", "filename", "length"],
}
RECORD_END = "\r\n\r\n"
# Archives are read whole by one task each, so a file gets at most so many records.
FILE_RECORDS = 20_000
GZIP_MAGIC = b"\x1f\x8b"
# Payloads that travel to Spark together.
PART_BYTES = 16 << 20

ARC_SCHEMA = "record_id string, url string, ip string, date string, mime string, http_headers binary, payload binary, digest string"
WARC_SCHEMA = "record_type string, headers map<string, string>, http_headers binary, payload binary"


def open_archive(content: bytes) -> BinaryIO:
    """An archive's records as one stream, whether it is plain, compressed whole, or has each record compressed alone."""
    stream = io.BytesIO(content)
    return gzip.open(stream) if content[:2] == GZIP_MAGIC else stream


def _body(stream: BinaryIO, length: bytes | str, name: object) -> bytes:
    body = stream.read(int(length))
    if len(body) < int(length):
        raise ValueError(f"the file ends inside the record {name!r}")
    return body


def arc_records(stream: BinaryIO) -> Iterator[dict]:
    """The records of one ARC file after its version block.

    A header line is cut at spaces from the right, as old crawlers left spaces
    in URLs. A record's body has exactly the declared length; a file that ends
    earlier, or a line that doesn't fit the version, raises ``ValueError``.
    """
    fields = None
    while line := stream.readline():
        if line == b"\n":
            continue
        at, known = stream.tell(), fields or ARC_FIELDS[b"1"]
        values = line.rstrip(b"\n").rsplit(b" ", len(known) - 1)
        if not fields and line.startswith(b"filedesc:"):
            values = [line.split(b" ")[0], b"", b"", b"", line.split(b" ")[-1]]
        if not line.endswith(b"\n") or len(values) != len(known) or not values[-1].strip().isdigit():
            raise ValueError(f"not an ARC header line: {line[:80]!r}")
        body = _body(stream, values[-1], line[:80])
        if fields is None:
            fields = ARC_FIELDS.get(body[:1])
            if fields is None:
                raise ValueError(f"unknown ARC version {body[:20]!r}")
            continue
        yield dict(zip(known, values)) | {"body": body, "at": at}


def _sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def read_arc(files: DataFrame) -> DataFrame:
    """Captures of ARC files (``path, content``) with the identifiers that WARC asks for.

    The record id is a name-based UUID of the file, the place in it, the URL
    and the date, so a rerun gives the same one. The 14-digit date becomes ISO 8601. An HTTP
    capture's headers are parted from its payload, and the digest is the
    payload's base32 SHA-1. Files may be compressed. A null content has no captures.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split(" ")[0] for field in ARC_SCHEMA.split(", ")]
        kinds = [pa.binary() if field.endswith("binary") else pa.string() for field in ARC_SCHEMA.split(", ")]
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows = []
                for record in arc_records(open_archive(content.as_py() or b"")):
                    body, url, date = record["body"], record["url"].decode(errors="replace"), record["date"].decode()
                    split = body.find(b"\r\n\r\n") + 4 if body.startswith(b"HTTP/") else 0
                    digits = date.ljust(14, "0")
                    iso = f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:14]}Z"
                    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{record['at']} {date} {url}")
                    payload = body[split:]
                    rows.append((f"<urn:uuid:{name}>", url, record["ip"].decode(), iso, record["mime"].decode(), body[:split], payload, _sha1(payload)))
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * len(names), kinds)], names=names)

    return files.select("path", "content").mapInArrow(run, ARC_SCHEMA)


def to_warc(captures: DataFrame, rank: Column) -> DataFrame:
    """One WARC record for each capture, as text in the column ``record``.

    Of captures with equal payloads, the one with the largest ``rank`` (then
    record id; a null rank is the lowest) becomes a response. The others
    become revisits that keep their HTTP headers, name the response and repeat
    its rank. ``rank`` is a long worked out from the captures' columns.
    """
    ranked = captures.withColumn("rank", rank)
    responses = ranked.groupBy(F.col("digest").alias("same")).agg(F.max(F.struct("rank", "record_id")).alias("first"))
    joined = ranked.join(responses, F.col("digest") == F.col("same"))
    response = F.col("record_id") == F.col("first.record_id")
    headers = F.coalesce("http_headers", F.lit(b""))
    length = lambda data: F.octet_length(data).cast("string")
    http = F.when(F.octet_length(headers) > 0, F.lit("application/http;msgtype=response")).otherwise(F.col("mime"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(response, "response").otherwise("revisit")),
        F.concat(F.lit("WARC-Record-ID: "), "record_id"),
        F.concat(F.lit("WARC-Date: "), "date"),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.when(F.col("ip") != "", F.concat(F.lit("WARC-IP-Address: "), "ip")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.concat(F.lit("X-Payload-Length: "), length("payload")),
        F.concat(F.lit("X-Rank: "), F.col("rank").cast("string")),
        F.when(~response, F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        F.when(~response, F.concat(F.lit("WARC-Refers-To: "), "first.record_id")),
        F.when(~response, F.concat(F.lit("X-Refers-To-Rank: "), F.col("first.rank").cast("string"))),
        F.concat(F.lit("Content-Type: "), http),
        F.concat(F.lit("Content-Length: "), F.when(response, (F.octet_length(headers) + F.octet_length("payload")).cast("string")).otherwise(length(headers))),
    ]
    head = F.concat(F.concat_ws("\r\n", *lines), F.lit(RECORD_END))
    return joined.select(F.concat(head, headers.cast("string"), F.when(response, F.col("payload").cast("string")).otherwise("")).alias("record"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzip-compressed WARC files of at most ``FILE_RECORDS`` records."""
    writer = records.write.option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS)
    writer.text(path)


def warc_records(stream: BinaryIO) -> Iterator[tuple[str, dict, bytes, bytes]]:
    """Type, named fields, HTTP headers and payload of each record, by declared lengths."""
    while line := stream.readline():
        if not re.fullmatch(rb"WARC/\d\.\d\r\n", line):
            raise ValueError(f"not a WARC record: {line[:80]!r}")
        fields = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        body = _body(stream, fields["Content-Length"], fields.get("WARC-Record-ID"))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"a record's length is wrong: {fields.get('WARC-Record-ID')}")
        split = body.find(b"\r\n\r\n") + 4 if body.startswith(b"HTTP/") else 0
        yield fields["WARC-Type"], fields, body[:split], body[split:]


def _in_parts(records: Iterator[tuple[str, dict, bytes, bytes]]) -> Iterator[list]:
    """The records in lists of bounded size, or one larger record."""
    part, size = [], 0
    for record in records:
        part.append(record)
        size += len(record[2]) + len(record[3])
        if len(part) == 1000 or size > PART_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def read_warc(spark: SparkSession, path: str, names: str = "part-*") -> DataFrame:
    """The records of all WARC files in a folder whose names match ``names``.

    Only the file as stored and a few records are in memory at once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                for part in _in_parts(warc_records(open_archive(content.as_py()))):
                    kinds, fields, headers, payloads = zip(*part)
                    yield pa.record_batch({
                        "record_type": pa.array(kinds),
                        "headers": pa.array([list(f.items()) for f in fields], pa.map_(pa.string(), pa.string())),
                        "http_headers": pa.array(headers, pa.binary()),
                        "payload": pa.array(payloads, pa.binary()),
                    })

    files = spark.read.format("binaryFile").option("pathGlobFilter", names).load(path).select("content")
    return files.mapInArrow(run, WARC_SCHEMA)
