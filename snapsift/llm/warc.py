"""Web archives (WARC): a Spark data source that reads and writes them.

``spark.read.format("warc")`` plans one partition per file.  Filters on record type, target
address, date, digest and record id are pushed down: headers are parsed first, and the body
of a record that fails is passed over without being decoded.  ``option("payload", "false")``
passes over all bodies.  Writing compresses each record on its own, as archives do, and
moves files into place only when the whole write succeeds.

Paths go to Arrow's file systems, so they may be local, s3, gs or hdfs ones.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, WriterCommitMessage,
)
from pyspark.sql.types import StructType

from snapsift.functions.dates import iso_second_z

#: Columns and the headers that they come from.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "payload_length": "X-Payload-Length",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload binary"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 20
#: A file is closed once it holds so many compressed bytes.
FILE_BYTES = 1 << 30
ROWS = 500


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


class _Stream:
    """The bytes of an archive, plain or as a series of gzip members, read forwards."""

    def __init__(self, raw: BinaryIO, packed: bool) -> None:
        self.raw, self.packed = raw, packed
        self.held, self.member = b"", None

    def _more(self) -> bool:
        if not self.packed:
            self.held += (part := self.raw.read(CHUNK))
            return bool(part)
        data = self.member.unused_data if self.member and self.member.eof else self.member.unconsumed_tail if self.member else b""
        data = data or self.raw.read(CHUNK)
        if not data:
            return False
        if self.member is None or self.member.eof:
            self.member = zlib.decompressobj(31)
        self.held += self.member.decompress(data, CHUNK)
        return True

    def until(self, mark: bytes) -> bytes | None:
        """What comes before the next ``mark``, which is passed over; None at the end."""
        while (at := self.held.find(mark)) < 0:
            if not self._more():
                return None
        found, self.held = self.held[:at], self.held[at + len(mark) :]
        return found

    def take(self, n: int) -> bytes:
        parts, size = [self.held], len(self.held)
        while size < n:
            self.held = b""
            if not self._more():
                raise EOFError("the archive ends inside a record")
            parts.append(self.held)
            size += len(self.held)
        whole = b"".join(parts)
        self.held = whole[n:]
        return whole[:n]

    def skip(self, n: int) -> None:
        while n > len(self.held):
            n -= len(self.held)
            self.held = b""
            if not self.packed and n > CHUNK:
                self.raw.seek(n, 1)
                return
            if not self._more():
                raise EOFError("the archive ends inside a record")
        self.held = self.held[n:]


def read_records(raw: BinaryIO, packed: bool, wanted: list[Filter] = (), payloads: bool = True) -> Iterator[dict]:
    """The records of an archive whose headers pass all of ``wanted``."""
    stream = _Stream(raw, packed)
    while (head := stream.until(b"\r\n\r\n")) is not None:
        if not (head := head.lstrip(b"\r\n")):  # what ends the record before
            continue
        fields = {}
        for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
            name, _, value = line.partition(":")
            fields[name.strip().lower()] = value.strip()
        length = int(fields["content-length"])
        record = {column: fields.get(header.lower()) for column, header in HEADERS.items()}
        if not all(_passes(record, f) for f in wanted):
            stream.skip(length)
            continue
        record["payload"] = None
        if payloads and record["record_type"] != "revisit":
            body = stream.take(length)
            if fields.get("content-type", "").startswith("application/http"):
                body = body.partition(b"\r\n\r\n")[2]
            record["payload"] = body
        else:
            stream.skip(length)
        yield record


def _pushable(f: Filter) -> bool:
    return isinstance(f, (EqualTo, In, IsNotNull)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS


def _passes(record: dict, f: Filter) -> bool:
    value = record[f.attribute[0]]
    if isinstance(f, IsNotNull):
        return value is not None
    return value is not None and (value == f.value if isinstance(f, EqualTo) else value in f.value)


def record_bytes(record: dict) -> bytes:
    """One record: a response with its HTTP header, or a revisit without a body."""
    payload = record["payload"] or b""
    revisit = record["record_type"] == "revisit"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    body = http if revisit else http + payload
    lines = ["WARC/1.1", *(f"{header}: {_one_line(record[c])}" for c, header in HEADERS.items() if record.get(c) is not None)]
    lines += [f"WARC-Profile: {PROFILE}"] * revisit
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _one_line(value: str) -> str:
    return " ".join(str(value).split())


@dataclass
class _File(InputPartition):
    path: str


@dataclass
class _Written(WriterCommitMessage):
    files: list[str]


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder; write with mode append")
        return _Writer(self.options["path"])


class _Reader(DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.path, self.payloads = options["path"], options.get("payload", "true").lower() != "false"
        self.wanted: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if _pushable(f):
                self.wanted.append(f)
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        system, path = _located(self.path)
        found = system.get_file_info(path)
        files = [found] if found.type == fs.FileType.File else system.get_file_info(fs.FileSelector(path))
        return [_File(f.path) for f in files if f.path.endswith((".warc", ".warc.gz"))]

    def read(self, partition: _File | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # a folder without archives
            return
        system, _ = _located(self.path)
        kinds = pa.schema([*((c, pa.string()) for c in HEADERS), ("payload", pa.binary())])
        rows, size = [], 0
        with system.open_input_file(partition.path) as raw:
            for record in read_records(raw, partition.path.endswith(".gz"), self.wanted, self.payloads):
                rows.append(record)
                size += len(record["payload"] or b"")
                if len(rows) == ROWS or size > 16 * CHUNK:
                    yield pa.RecordBatch.from_pylist(rows, kinds)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, kinds)


class _Writer(DataSourceArrowWriter):
    """Tasks write under a name of their own; files of failed attempts never get an archive's name."""

    def __init__(self, path: str) -> None:
        self.path = path

    def write(self, batches: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        system, folder = _located(self.path)
        system.create_dir(folder, recursive=True)
        files, out = [], None
        try:
            for batch in batches:
                for row in batch.to_pylist():
                    if out is None:
                        files.append(f"{folder}/{uuid.uuid4().hex}.warc.gz")
                        out = system.open_output_stream(f"{files[-1]}.part", compression=None)
                    pack = zlib.compressobj(3, wbits=31)
                    out.write(pack.compress(record_bytes(row)) + pack.flush())
                if out and out.tell() > FILE_BYTES:
                    out.close()
                    out = None
        finally:
            if out:
                out.close()
        return _Written(files)

    def commit(self, messages: list[_Written | None]) -> None:
        system, _ = _located(self.path)
        for file in (f for m in messages if m for f in m.files):
            system.move(f"{file}.part", file)

    def abort(self, messages: list[_Written | None]) -> None:
        system, _ = _located(self.path)
        for file in (f for m in messages if m for f in m.files):
            system.delete_file(f"{file}.part")


def register(spark: SparkSession) -> None:
    """Make the format known to the session, with its filters pushed down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archive_pages(pages: DataFrame, path: str, least: int = 0) -> None:
    """Add a record for every row of ``pages`` (page_id, url, html) to the archives in ``path``.

    Of pages with equal html of at least ``least`` bytes, the one with the largest page_id is
    stored as a response and the others as revisits of it.  Null html is an empty payload.
    Rows that repeat the largest page_id, and rows without an id whose html no row with an id
    has, are responses too.
    """
    register(pages.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"), F.length(payload).alias("size"))
    last = rows.groupBy("sha1").agg(F.max("page_id").alias("last"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(last, "sha1", "left")
    revisits = (F.col("size") >= least) & F.col("last").isNotNull() & ~F.col("last").eqNullSafe(F.col("page_id"))
    urn = lambda key: F.concat(F.lit("<urn:page:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(">"))

    @F.pandas_udf("string")
    def base32(digests):
        return digests.map(lambda d: "sha1:" + base64.b32encode(bytes.fromhex(d)).decode())

    records = rows.select(
        urn(F.col("page_id")).alias("record_id"),
        F.when(revisits, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        iso_second_z(F.current_timestamp()).alias("date"),
        F.when(revisits, urn(F.col("last"))).alias("refers_to"),
        base32("sha1").alias("payload_digest"),
        F.col("size").cast("string").alias("payload_length"),
        F.when(~revisits, F.col("payload")).alias("payload"),
    )
    records.write.format("warc").mode("append").save(path)


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of all archives in a folder, or of one archive."""
    register(spark)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def payload_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()
