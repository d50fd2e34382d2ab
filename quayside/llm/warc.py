"""Read and write WARC archives as a Spark data source.

``register(spark)`` makes the format ``warc`` known. Every record is a gzip member
of its own whose header carries the member's length (the extra field ``sl`` of the
WARC specification), so a reader that has parsed a record's headers can step over a
payload that no filter lets through, without decompressing it. Archives of other
writers lack that field; their unwanted payloads are decompressed but not kept.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, WriterCommitMessage)

SCHEMA = ("record_type string, record_id string, target_uri string, refers_to string, date string, "
          "payload_digest string, payload_bytes long, payload binary")
#: Columns that a filter can be checked against before the payload is decoded.
HEADERS = ("record_type", "record_id", "target_uri", "refers_to", "date", "payload_digest")
MAGIC = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def register(spark: SparkSession) -> None:
    """Make ``spark.read.format("warc")`` and ``df.write.format("warc")`` available.

    Also lets Spark hand filters to Python data sources, which it does not do by default.
    """
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)


class WarcSource(DataSource):
    """Options: ``path``, a folder of archives, and ``splitBytes``, the size of a read task."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options["path"], int(self.options.get("splitbytes", 64 << 20)))

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only added; use mode('append')")
        return WarcWriter(self.options["path"])


@dataclass
class Written(WriterCommitMessage):
    """The finished but still hidden file of a write task."""

    name: str | None


class WarcWriter(DataSourceArrowWriter):
    """Writes one archive per task, which appears under its name when the job commits.

    Needs the columns of ``SCHEMA`` apart from ``payload_bytes``, which it derives.
    A null payload is stored as an empty one; records of type ``revisit`` store only
    the HTTP headers of what they refer to.
    """

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = open_store(self.path)
        store.create_dir(folder, recursive=True)
        name, out = f"part-{uuid.uuid4().hex}.warc.gz", None
        for batch in iterator:
            for row in batch.to_pylist():
                # No compression: the members are compressed already.
                out = out or store.open_output_stream(f"{folder}/.{name}", compression=None)
                out.write(record(row))
        if out:
            out.close()
        return Written(name if out else None)

    def commit(self, messages: list) -> None:
        store, folder = open_store(self.path)
        store.create_dir(folder, recursive=True)
        for message in messages:
            if message and message.name:
                store.move(f"{folder}/.{message.name}", f"{folder}/{message.name}")

    def abort(self, messages: list) -> None:
        store, folder = open_store(self.path)
        for message in messages:
            if message and message.name:
                store.delete_file(f"{folder}/.{message.name}")


def record(row: dict) -> bytes:
    """A WARC record as one gzip member with its length in the header."""
    payload = row["payload"] or b""
    revisit = row["record_type"] == "revisit"
    size = row["payload_bytes"] if revisit and row.get("payload_bytes") is not None else len(payload)
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
             .encode() + (b"" if revisit else payload))
    digest = row["payload_digest"] or hashlib.sha1(payload).hexdigest()
    head = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: {row['record_id']}",
            f"WARC-Date: {row['date']}", "Content-Type: application/http; msgtype=response",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"]
    if row["target_uri"] is not None:
        # A line break inside a value would start another header.
        head.append("WARC-Target-URI: " + row["target_uri"].replace("\r", "%0D").replace("\n", "%0A"))
    if row["refers_to"] is not None:
        head += [f"WARC-Refers-To: {row['refers_to']}", f"WARC-Profile: {REVISIT_PROFILE}"]
    head.append(f"Content-Length: {len(block)}")
    return member("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def member(data: bytes) -> bytes:
    """Compress ``data`` as a gzip member that states both its lengths, up to 4 GB each."""
    packer = zlib.compressobj(4, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    tail = struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)
    total = 24 + len(body) + 8
    if max(total, len(data)) > 0xFFFFFFFF:
        return MAGIC + b"\0\0\0\0\0\0\xff" + body + tail
    extra = b"sl" + struct.pack("<HII", 8, total, len(data))
    return MAGIC + b"\x04\0\0\0\0\0\xff" + struct.pack("<H", len(extra)) + extra + body + tail


@dataclass
class Piece(InputPartition):
    """The records that begin within a byte range of an archive."""

    file: str
    start: int
    end: int


class WarcReader(DataSourceReader):
    """Plans byte ranges of archives and yields the records that pass the pushed filters."""

    def __init__(self, path: str, split_bytes: int):
        self.path, self.split_bytes = path, split_bytes
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list):
        """Take over equality and membership tests on headers; Spark applies the others."""
        for item in filters:
            column = item.attribute[0] if isinstance(item, (EqualTo, In)) else None
            if column not in HEADERS:
                yield item
                continue
            values = set(item.value if isinstance(item, In) else [item.value])
            self.wanted[column] = self.wanted.get(column, values) & values

    def partitions(self) -> list[Piece]:
        store, folder = open_store(self.path)
        found = store.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        pieces = [Piece(info.path, start, min(start + self.split_bytes, info.size))
                  for info in sorted(found, key=lambda i: i.path)
                  if info.is_file and info.base_name.endswith(".warc.gz") and not info.base_name.startswith(".")
                  for start in range(0, info.size, self.split_bytes)]
        return pieces or [Piece("", 0, 0)]

    def read(self, partition: Piece) -> Iterator[tuple]:
        if not partition.file:
            return
        store, _ = open_store(self.path)
        with store.open_input_file(partition.file) as file:
            at = first_record(file, partition.start, partition.end)
            while at is not None and at < partition.end:
                head, payload, at = read_record(file, at, self.passes)
                if head is not None:
                    yield (*(head[name] for name in HEADERS), head["payload_bytes"], payload)

    def passes(self, head: dict) -> bool:
        return all(head[column] in values for column, values in self.wanted.items())


class Member:
    """Decompresses one gzip member of a file step by step."""

    STEP = 16 << 10

    def __init__(self, file, at: int):
        self.file, self.at = file, at
        self.packer = zlib.decompressobj(31)
        self.raw, self.data, self.used = b"", bytearray(), 0

    def more(self) -> bool:
        """Decompress another step; False at the end of the member or file."""
        if self.packer.eof:
            return False
        if not self.raw:
            self.raw = self.file.read_at(self.STEP, self.at + self.used)
            self.used += len(self.raw)
            if not self.raw:
                return False
        self.data += self.packer.decompress(self.raw)
        self.raw = b""
        return True

    def end(self) -> int:
        """Where the next member begins, once this one is read to its end."""
        return self.at + self.used - len(self.packer.unused_data)


def first_record(file, start: int, end: int) -> int | None:
    """The first position from ``start`` on, before ``end``, at which a record begins."""
    at, overlap = start, len(MAGIC) - 1
    while at < end:
        block = file.read_at(min(1 << 20, end - at + overlap), at)
        found = block.find(MAGIC)
        while found >= 0 and at + found < end:
            trial = Member(file, at + found)
            try:
                while len(trial.data) < 5 and trial.more():
                    pass
                if trial.data.startswith(b"WARC/"):
                    return at + found
            except zlib.error:
                pass  # the same three bytes inside compressed data
            found = block.find(MAGIC, found + 1)
        if len(block) <= overlap:
            return None
        at += len(block) - overlap
    return None


def read_record(file, at: int, passes) -> tuple[dict | None, bytes | None, int | None]:
    """Headers and payload of the record at ``at``, and where the next one begins.

    Headers are None for a record that ``passes`` rejects, whose payload is then skipped.
    """
    one = Member(file, at)
    while (cut := one.data.find(b"\r\n\r\n")) < 0:
        if not one.more():
            return None, None, None
    lines = bytes(one.data[:cut]).decode("utf-8", "replace").split("\r\n")[1:]
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    head = {"record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"),
            "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
            "date": fields.get("warc-date"),
            "payload_digest": base64.b32decode(digest).hex() if len(digest) == 32 else digest.lower() or None}
    if not passes(head):
        known = file.read_at(24, at)
        if known[3:4] == b"\x04" and known[12:14] == b"sl":
            return None, None, at + struct.unpack("<I", known[16:20])[0]
        while one.more():
            one.data.clear()
        return None, None, one.end()
    while one.more():
        pass
    begin = cut + 4
    block = bytes(one.data[begin:begin + int(fields.get("content-length", 0))])
    if "application/http" not in fields.get("content-type", ""):
        return head | {"payload_bytes": len(block)}, block, one.end()
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = next((int(line.partition(b":")[2]) for line in http.split(b"\r\n")
                   if line.lower().startswith(b"content-length:")), len(payload))
    revisit = head["record_type"] == "revisit"
    return head | {"payload_bytes": stated if revisit else len(payload)}, None if revisit else payload, one.end()
