"""Web archives as seekable Zstandard bundles.

Records are compressed in independent frames, and a bundle ends with a seek table that lists
the frames, so one record can be read without the rest.  Bundles are whole files written by
Spark's own committed writer: a row holds all of a file but its last four bytes, the seek
table's magic number, which the writer appends as the line separator.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestream import storage
from cinestream.sources.tables import read_table

SEEK_MAGIC = struct.pack("<I", 0x8F92EAB1)
SKIPPABLE = 0x184D2A5E
FRAME_BYTES = 1 << 18
BUNDLE_BYTES = 1 << 25
HEADER_END = b"\r\n\r\n"

BUNDLE_SCHEMA = "bundle binary"
RECORD_SCHEMA = (
    "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
    "refers_to long, payload binary, file string, frame int, frame_offset long"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(page_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=page_id % (1 << 64))}>"


def _page_id(name: str) -> int:
    value = uuid.UUID(name.strip("<>").removeprefix("urn:uuid:")).int
    return value - (1 << 64) if value >> 63 else value


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit names the response and leaves the payload out."""
    revisit = refers_to is not None
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", _name(page_id)),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Target-URI", "".join((url or "about:blank").split())),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "text/html; charset=utf-8"),
    ]
    if revisit:
        fields += [
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            ("WARC-Refers-To", _name(refers_to)),
            ("X-Payload-Length", str(len(payload))),
        ]
        payload = b""
    fields.append(("Content-Length", str(len(payload))))
    head = "WARC/1.1\r\n" + "\r\n".join(f"{k}: {v}" for k, v in fields)
    return head.encode() + HEADER_END + payload + HEADER_END


def bundle(records: Iterable[bytes], frame_bytes: int = FRAME_BYTES) -> bytes:
    """A whole bundle: frames of about ``frame_bytes`` and the seek table over them."""
    packer = zstandard.ZstdCompressor(level=3)
    out, sizes, frame = [], [], bytearray()

    def close() -> None:
        out.append(packer.compress(bytes(frame)))
        sizes.append((len(out[-1]), len(frame)))
        frame.clear()

    for item in records:
        frame += item
        if len(frame) >= frame_bytes:
            close()
    if frame:
        close()
    table = b"".join(struct.pack("<II", *s) for s in sizes) + struct.pack("<IB", len(sizes), 0)
    head = struct.pack("<II", SKIPPABLE, len(table) + len(SEEK_MAGIC))
    return b"".join(out) + head + table + SEEK_MAGIC


def frames(content: bytes) -> list[tuple[int, int]]:
    """(offset, length) of every compressed frame, from the seek table at the end."""
    if content[-4:] != SEEK_MAGIC:
        raise ValueError("the bundle does not end with a seek table")
    (count,) = struct.unpack_from("<I", content, len(content) - 9)
    found, offset = [], 0
    for i in range(count):
        (size,) = struct.unpack_from("<I", content, len(content) - 9 - 8 * (count - i))
        found.append((offset, size))
        offset += size
    return found


def record_at(content: bytes, frame: int, offset: int) -> tuple[dict[str, str], bytes, int]:
    """Fields, payload and end of the record at ``offset`` of a frame, reading only that frame."""
    at, size = frames(content)[frame]
    return _parsed(zstandard.ZstdDecompressor().decompress(content[at : at + size]), offset)


def _parsed(data: bytes, offset: int) -> tuple[dict[str, str], bytes, int]:
    body = data.index(HEADER_END, offset) + 4
    lines = data[offset : body - 4].decode().split("\r\n")[1:]
    fields = dict(line.split(": ", 1) for line in lines)
    end = body + int(fields["Content-Length"])
    return fields, data[body:end], end + 4


def write_archives(pages: DataFrame, path: str, bundle_bytes: int = BUNDLE_BYTES) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) into bundles below ``path``.

    Of pages with equal payloads, the one with the smallest page_id is the response and the
    others revisit it.  A NULL html is an empty payload, a NULL url is ``about:blank``.  Rows
    without a page_id cannot be named and raise an error; rows that repeat a page_id are
    records of their own.  The payload itself is never shuffled: only its digest decides.
    """
    body = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", body.alias("payload"), F.sha1(body).alias("digest"))
    firsts = keyed.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    revisited = firsts.filter("n > 1").select("digest", "first")
    records = keyed.join(revisited, "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to")
    )

    def bundled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for batch in batches:
            for page_id, url, payload, refers_to in batch.itertuples(index=False, name=None):
                if pd.isna(page_id):
                    raise ValueError("a page without page_id cannot be archived")
                target = None if pd.isna(refers_to) else int(refers_to)
                payload = bytes(payload)
                waiting.append(record(int(page_id), url, payload, payload_digest(payload), target))
                size += len(waiting[-1])
                if size >= bundle_bytes:
                    yield pd.DataFrame({"bundle": [bundle(waiting)[:-4]]})
                    waiting, size = [], 0
        if waiting:
            yield pd.DataFrame({"bundle": [bundle(waiting)[:-4]]})

    # Spark passes the bytes of a string through unchanged, so the file is exactly the bundle.
    (
        records.mapInPandas(bundled, BUNDLE_SCHEMA)
        .select(F.col("bundle").cast("string").alias("value"))
        .write.option("encoding", "ISO-8859-1")
        .option("lineSep", SEEK_MAGIC.decode("latin-1"))
        .option("maxRecordsPerFile", 1)
        .text(path)
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the bundles below ``path``, with its file, frame and offset in the frame.

    Those three columns are the index by which :func:`record_at` reads a single record.
    """

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            for file, content in batch.itertuples(index=False, name=None):
                for number, (at, size) in enumerate(frames(content)):
                    data = unpack.decompress(content[at : at + size])
                    rows, offset = [], 0
                    while offset < len(data):
                        fields, payload, end = _parsed(data, offset)
                        refers_to = fields.get("WARC-Refers-To")
                        rows.append(
                            (
                                _page_id(fields["WARC-Record-ID"]),
                                fields["WARC-Target-URI"],
                                int(fields.get("X-Payload-Length", len(payload))),
                                fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                                fields["WARC-Type"],
                                _page_id(refers_to) if refers_to else None,
                                payload,
                                file,
                                number,
                                offset,
                            )
                        )
                        offset = end
                    table = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD_SCHEMA.split(", ")])
                    yield table.astype({"refers_to": "Int64"})

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(parsed, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe every record found there."""
    path = storage.run_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).drop("payload", "url")
