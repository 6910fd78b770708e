"""Web pages as WARC records in seekable Zstandard bundles.

A bundle is one file. Its records are grouped into frames that are compressed by
themselves, so a reader can start at any frame. Behind them stand two frames that
decompressors skip: a map from record identifiers to (frame, offset in the unpacked frame,
length), and the seek table of the public seekable format, which tells where each frame
starts. To fetch one record, a reader takes the end of the file, looks the record up and
unpacks a single frame. ``zstd -d`` turns a bundle into a plain WARC file.

Of records with the same payload only one carries it; the others are ``revisit`` records
that refer to it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import json
import struct
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadline.sources.checkpoints import ScratchTables

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 16 << 20
LEAST_REVISIT_BYTES = 1000
ID_PREFIX = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: First bytes of a skippable frame with the record map, and of one with the seek table.
MAP_MAGIC, TABLE_MAGIC = 0x184D2A50, 0x184D2A5E
#: Last bytes of every seekable file.
SEEKABLE = struct.pack("<I", 0x8F92EAB1)
RECORD_SCHEMA = ("record_id string, record_type string, refers_to string, url string, payload_digest string, "
                 "payload_bytes long, payload binary")


# Bundles ---------------------------------------------------------------------------------
def warc_record(record_id: str, url: str | None, payload: bytes | None, size: int, sha1: bytes,
                refers_to: str | None, date: str) -> bytes:
    """One response record, or a revisit record without payload if ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = http + (b"" if refers_to else payload)
    head = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{ID_PREFIX}{record_id}>",
            "WARC-Date": date, "WARC-Target-URI": "".join((url or "about:blank").split()),
            "WARC-Payload-Digest": "sha1:" + base64.b32encode(sha1).decode()}
    if refers_to:
        head |= {"WARC-Refers-To": f"<{ID_PREFIX}{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    head |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(body))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n"


def skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


class BundleWriter:
    """Collects records into frames of at least ``frame_bytes`` and frames into a bundle."""

    def __init__(self, frame_bytes: int):
        import zstandard

        self.frame_bytes, self.compressor = frame_bytes, zstandard.ZstdCompressor()
        self.clear()

    def clear(self) -> None:
        self.frames, self.sizes, self.places, self.open, self.open_bytes, self.packed_bytes = [], [], [], [], 0, 0

    def add(self, record_id: str, record: bytes) -> None:
        self.places.append((record_id, len(self.frames), self.open_bytes, len(record)))
        self.open.append(record)
        self.open_bytes += len(record)
        if self.open_bytes >= self.frame_bytes:
            self.close_frame()

    def close_frame(self) -> None:
        if self.open:
            self.frames.append(self.compressor.compress(b"".join(self.open)))
            self.sizes.append((len(self.frames[-1]), self.open_bytes))
            self.packed_bytes += len(self.frames[-1])
            self.open, self.open_bytes = [], 0

    def finish(self) -> bytes:
        """The whole bundle; the writer is empty afterwards."""
        self.close_frame()
        record_map = skippable(MAP_MAGIC, self.compressor.compress(json.dumps(self.places).encode()))
        sizes = [*self.sizes, (len(record_map), 0)]
        table = b"".join(struct.pack("<II", *s) for s in sizes) + struct.pack("<IB", len(sizes), 0) + SEEKABLE
        bundle = b"".join([*self.frames, record_map, skippable(TABLE_MAGIC, table)])
        self.clear()
        return bundle


class Bundle:
    """Random access to the records of a bundle, given as a seekable binary file."""

    def __init__(self, file: BinaryIO):
        import zstandard

        self.file, self.decompressor = file, zstandard.ZstdDecompressor()
        file.seek(-9, 2)
        count, _, magic = struct.unpack("<IB4s", file.read(9))
        if magic != SEEKABLE:
            raise ValueError("not a seekable Zstandard file")
        file.seek(-9 - 8 * count, 2)
        self.starts, at = [], 0
        for size, _ in struct.iter_unpack("<II", file.read(8 * count)):
            self.starts.append((at, size))
            at += size

    def _read(self, frame: int) -> bytes:
        start, size = self.starts[frame]
        self.file.seek(start)
        return self.file.read(size)

    def places(self) -> list[tuple[str, int, int, int]]:
        """(record id, frame, offset, length) of every record."""
        return [tuple(p) for p in json.loads(self.decompressor.decompress(self._read(-1)[8:]))]

    def frame(self, number: int) -> bytes:
        return self.decompressor.decompress(self._read(number))

    def record(self, record_id: str) -> bytes:
        """One record; only its frame is read and unpacked."""
        for name, frame, offset, length in self.places():
            if name == record_id:
                return self.frame(frame)[offset:offset + length]
        raise KeyError(record_id)


def parse_record(record: bytes) -> dict:
    """The fields of ``RECORD_SCHEMA``; a payload that does not match its digest is an error."""
    head, body = record[:-4].split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = body.split(b"\r\n\r\n", 1)
    size = int(http.rsplit(b": ", 1)[1])
    sha1 = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    name, revisit = (fields[f].strip("<>").removeprefix(ID_PREFIX) if f in fields else None
                     for f in ("WARC-Record-ID", "WARC-Refers-To"))
    if revisit is None and (len(payload) != size or hashlib.sha1(payload).digest() != sha1):
        raise ValueError(f"record {name} is damaged")
    return {"record_id": name, "record_type": fields["WARC-Type"], "refers_to": revisit,
            "url": fields["WARC-Target-URI"], "payload_digest": sha1.hex(), "payload_bytes": size,
            "payload": None if revisit else payload}


# On Spark ------------------------------------------------------------------------------
def with_revisits(pages: DataFrame, id_col: str, payload_col: str) -> DataFrame:
    """Adds ``refers_to``: the largest id with the same payload, for all others that have it.

    Pages are compared by digest and size without moving the payloads. Payloads under
    ``LEAST_REVISIT_BYTES`` are kept each time.
    """
    payload = F.coalesce(payload_col, F.lit("")).cast("binary")
    slim = pages.select(F.col(id_col).alias("id"), F.sha1(payload).alias("sha1"), F.length(payload).alias("size")).where(
        F.col("size") >= LEAST_REVISIT_BYTES)
    shared = slim.groupBy("sha1", "size").agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = slim.join(shared, ["sha1", "size"]).where("id != refers_to").select(F.col("id").alias(id_col), "refers_to")
    # A stored table has a known size, by which Spark decides whether the pages need a shuffle at all.
    return pages.join(ScratchTables(pages.sparkSession, "archive").write(revisits, "revisits"), id_col, "left")


def write_archive(pages: DataFrame, path: str, written_at: dt.datetime, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html", frame_bytes: int = FRAME_BYTES, bundle_bytes: int = BUNDLE_BYTES) -> None:
    """Writes one record per page into bundles below the new folder ``path``.

    ``frame_bytes`` is what a reader unpacks to fetch one record; a bundle is closed once it
    holds ``bundle_bytes`` of packed frames.
    A null payload is empty, a missing address becomes ``about:blank``. Ids must be unique
    and not null. Further columns are ignored; an empty table gives a folder without bundles.
    """
    date = written_at.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result() -> pa.RecordBatch:
            return pa.record_batch([pa.array([writer.finish()[:-len(SEEKABLE)]], pa.binary())], ["bundle"])

        writer = BundleWriter(frame_bytes)
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                name, url, payload, refers_to, size, sha1 = row
                writer.add(name, warc_record(name, url, payload, size, bytes.fromhex(sha1), refers_to, date))
                if writer.packed_bytes >= bundle_bytes:
                    yield result()
        if writer.places:
            yield result()

    page = pages.select(F.col(id_col), F.col(url_col), F.col(payload_col))
    payload = F.coalesce(payload_col, F.lit("")).cast("binary")
    rows = with_revisits(page, id_col, payload_col).select(
        F.col(id_col).cast("string").alias("name"), F.col(url_col).cast("string").alias("url"),
        F.when(F.col("refers_to").isNull(), payload).alias("payload"), F.col("refers_to").cast("string"),
        F.length(payload).alias("size"), F.sha1(payload).alias("sha1"))
    # The text writer puts a row's bytes and the separator into a file as they are. With one row per file and the
    # format's last four bytes as separator, Spark's own commit protocol writes whole bundles to any store.
    (rows.mapInArrow(bundle, "bundle binary").select(F.col("bundle").cast("string")).write
     .option("encoding", "ISO-8859-1").option("lineSep", SEEKABLE.decode("latin-1"))
     .option("maxRecordsPerFile", 1).text(path))


def _bundles(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records below ``path`` with the columns of ``RECORD_SCHEMA``.

    Payloads are checked against their digests even if they aren't returned.
    """
    import io

    columns = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]
    types = [pa.binary() if c == "payload" else pa.int64() if c == "payload_bytes" else pa.string() for c in columns]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                bundle = Bundle(io.BytesIO(content.as_buffer()))
                frame, number, rows = b"", -1, []
                for _, at, offset, length in [*bundle.places(), (None, -1, 0, 0)]:
                    if at != number:
                        yield pa.record_batch([pa.array([r[c] for r in rows], t) for c, t in zip(columns, types)], columns)
                        frame, number, rows = (bundle.frame(at) if at >= 0 else b""), at, []
                    if at >= 0:
                        row = parse_record(frame[offset:offset + length])
                        rows.append(row if payloads else row | {"payload": None})

    return _bundles(spark, path).select("content").mapInArrow(records, RECORD_SCHEMA)


def archive_index(spark: SparkSession, path: str) -> DataFrame:
    """(record_id, file, frame, offset, length) of every record, from the record maps of the bundles."""
    import io

    @F.udf("array<struct<record_id:string,frame:int,offset:long,length:long>>")
    def places(content):
        return Bundle(io.BytesIO(content)).places()

    return _bundles(spark, path).select(F.col("path").alias("file"), F.explode(places("content")).alias("p")).select(
        "p.record_id", "file", "p.frame", "p.offset", "p.length")
