"""Conversion of legacy ARC web archives to WARC, and reading WARC archives.

An ARC file opens with a version block whose last line names the fields of every
record header; version 1 has five, version 2 ten. Each record is one header line and
as many bytes as its last field declares. The converter makes what WARC asks for and
ARC lacks: record ids (from the file's name and the record's offset, so that a repeated
run makes the same ones), ISO dates, record types and digests.

Records with equal payloads of at least ``REVISIT_BYTES`` are stored once: the one with
the smallest capture key is the ``response``, the others are ``revisit`` records that
refer to it and keep their HTTP headers. The capture key is an HTTP header of the
archived response that holds an integer; without one, records are all responses.

An ARC without records gives no WARC records. A file that ends inside a record is an
error, as are unknown versions: nothing is skipped.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm.files import gzip_member, write_file
from pitchlake.llm.tables import stored

REVISIT_BYTES = 100
ARC_FIELDS = {b"1": 5, b"2": 10}
END = b"\r\n\r\n"


class ArchiveError(ValueError):
    """A file breaks the rules of its format."""


@dataclass
class ArcRecord:
    url: str
    ip: str
    date: str
    kind: str
    offset: int
    block: bytes

    @property
    def headers(self) -> bytes:
        """The HTTP headers with the empty line after them; none if the block is not an HTTP response."""
        end = self.block.find(END)
        return self.block[: end + len(END)] if self.block.startswith(b"HTTP/") and end >= 0 else b""

    @property
    def payload(self) -> bytes:
        return self.block[len(self.headers) :]

    def key(self, header: str) -> int | None:
        value = http_header(self.headers, header)
        return int(value) if value else None


def http_header(headers: bytes, name: str) -> str | None:
    start = f"{name.lower()}:".encode()
    return next((line[len(start) :].strip().decode() for line in headers.split(b"\r\n") if line.lower().startswith(start)), None)


def whole(content: bytes) -> bytes:
    """The content, unpacked if it is gzipped. It is read as a stream: ``gzip.decompress`` copies all
    that follows a member after each one."""
    return gzip.GzipFile(fileobj=io.BytesIO(content)).read() if content[:2] == b"\x1f\x8b" else content


def arc_records(content: bytes) -> Iterator[ArcRecord]:
    """The records of an ARC file's content, without the version block."""
    data, at, n_fields = whole(content), 0, 0
    while at < len(data):
        if data[at : at + 1] == b"\n":
            at += 1
            continue
        line_end = data.find(b"\n", at)
        fields = data[at:line_end].rstrip(b"\r").split(b" ")
        if line_end < 0 or not fields[-1].isdigit() or n_fields and len(fields) != n_fields:
            raise ArchiveError(f"no record header at byte {at}")
        block = data[line_end + 1 : line_end + 1 + int(fields[-1])]
        if len(block) < int(fields[-1]):
            raise ArchiveError(f"the record at byte {at} ends early")
        if not n_fields:
            version = block.split(b" ", 1)[0]
            if not fields[0].startswith(b"filedesc:") or version not in ARC_FIELDS:
                raise ArchiveError("no version block of a known version")
            n_fields = ARC_FIELDS[version]
        else:
            url, ip, date, kind = (f.decode("utf-8", "replace") for f in fields[:4])
            yield ArcRecord(url, ip, date, kind, at, block)
        at = line_end + 1 + len(block)


def record_id(path: str, offset: int) -> str:
    name = path.rsplit("/", 1)[-1]
    return f"<urn:uuid:{uuid.UUID(bytes=hashlib.sha256(f'{name}@{offset}'.encode()).digest()[:16], version=5)}>"


def warc_record(record: ArcRecord, path: str, refers_to: str | None) -> bytes:
    """The record as WARC, without the two line ends after its block."""
    date = record.date.ljust(14, "0")
    block = record.block if refers_to is None else record.headers
    http = record.block.startswith(b"HTTP/")
    headers = {
        "WARC-Type": "revisit" if refers_to else "response" if http else "resource",
        "WARC-Record-ID": record_id(path, record.offset),
        "WARC-Date": f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
        "WARC-Target-URI": record.url,
        "WARC-IP-Address": record.ip,
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(record.payload).hexdigest()}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Refers-To": refers_to,
        "WARC-Profile": refers_to and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response" if http else record.kind,
        "Content-Length": str(len(block)),
    }
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items() if v), "", ""]
    return "\r\n".join(lines).encode() + block


def binary_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("path", "content")


def convert_arcs(spark: SparkSession, arc_path: str, warc_path: str, key_header: str) -> None:
    """Writes each ARC file in ``arc_path`` as a WARC file in the new folder ``warc_path``.
    Every record is a gzip member of its own, so readers can start at any record."""

    def captures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                rows = [
                    (path, r.offset, record_id(path, r.offset), r.key(key_header), hashlib.sha256(r.payload).digest())
                    for r in arc_records(content)
                    if len(r.payload) >= REVISIT_BYTES and r.key(key_header) is not None
                ]
                yield pd.DataFrame(rows, columns=["path", "offset", "id", "key", "digest"])

    arcs = binary_files(spark, arc_path)
    found = stored(arcs.mapInPandas(captures, "path string, offset long, id string, key long, digest binary"), "captures")
    first = found.groupBy("digest").agg(F.min(F.struct("key", "id")).alias("first"), F.count("*").alias("n")).where("n > 1")
    repeats = found.join(first, "digest").where("id <> first.id").select("path", "offset", F.col("first.id").alias("refers_to"))
    # One row for each file with at most its own records; its stored size decides how Spark joins it.
    repeats = repeats.groupBy("path").agg(F.collect_list("offset").alias("offsets"), F.collect_list("refers_to").alias("refers_to"))
    repeats = stored(repeats, "repeats")

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                known = row.offsets is not None
                refers_to = dict(zip(row.offsets, row.refers_to, strict=True)) if known else {}
                name = row.path.rsplit("/", 1)[-1].removesuffix(".gz").removesuffix(".arc")
                records = (warc_record(r, row.path, refers_to.get(r.offset)) + END for r in arc_records(row.content))
                write_file(f"{warc_path}/{name}.warc.gz", map(gzip_member, records))
                yield pd.DataFrame({"path": [row.path]})

    arcs.join(repeats, "path", "left").mapInPandas(convert, "path string").count()


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Each record's headers (names in lower case) and block."""
    data, at = whole(content), 0
    while at < len(data):
        end = data.find(END, at)
        first, *lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        if end < 0 or not first.startswith("WARC/"):
            raise ArchiveError(f"no record header at byte {at}")
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        at = end + len(END)
        block = data[at : at + int(headers["content-length"])]
        at += len(block) + len(END)
        if at > len(data):
            raise ArchiveError("the last record ends early")
        yield headers, block


def read_warcs(spark: SparkSession, warc_path: str, key_header: str, payloads: bool = True) -> DataFrame:
    """One row for each record. Digests of stored payloads are checked; a revisit's size and digest are
    those of the payload that it stands for. Without ``payloads`` that column is NULL."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for headers, block in warc_records(content):
                    end = block.find(END) + len(END) if block.startswith(b"HTTP/") else 0
                    http, payload = block[:end], block[end:]
                    digest, revisit = headers["warc-payload-digest"].partition(":")[2], headers["warc-type"] == "revisit"
                    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
                        raise ArchiveError(f"{headers['warc-record-id']} has another digest than it states")
                    size = int(http_header(http, "Content-Length") or 0) if revisit else len(payload)
                    key = http_header(http, key_header)
                    rows.append(
                        (headers["warc-record-id"], headers["warc-type"], key and int(key), headers["warc-target-uri"],
                         headers["warc-date"], size, digest, headers.get("warc-refers-to"), payload if payloads and not revisit else None)
                    )
                yield pd.DataFrame(rows, columns=columns).astype({"capture_key": "Int64"})

    schema = (
        "record_id string, record_type string, capture_key long, url string, date string,"
        " payload_bytes long, payload_digest string, refers_to string, payload binary"
    )
    columns = [c.split()[0] for c in schema.split(",")]
    return binary_files(spark, warc_path).mapInPandas(parse, schema)
