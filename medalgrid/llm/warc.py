"""Write pages into dictionary-compressed WARC archives and read them back.

Every archive starts with a skippable frame that holds a Zstandard dictionary
built from the archive's own records; each record follows as a frame of its
own, so one record can be read without the others. Pages with equal payloads
are stored once: the one with the largest id is the response, the others are
'revisit' records that name it.

Archives go to a folder that all machines share, through Arrow's file systems
(file, HDFS, S3, GCS). An attempt writes files under new names, and only files of
successful attempts are listed, so a lost executor leaves no half archive in
the result.

Defined results for odd input: a null payload reads as an empty one; a null id
or address stays null, and such a page never stands for others; control
characters in addresses are written in percent form; an empty table gives no
archives. Columns besides ``page_id``, ``url`` and ``html`` are left out.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalgrid.session import cut_lineage

SKIPPABLE = (0x184D2A5D).to_bytes(4, "little")
DICTIONARY_BYTES = 64 << 10
#: Record bytes that a dictionary is built from, spread over the archive.
SAMPLE_BYTES = 4 << 20
#: Payload bytes in one archive, which a task holds in memory.
ARCHIVE_BYTES = 24 << 20
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


class Page(NamedTuple):
    """One record as it is written or read; ``payload`` is None for revisits."""

    page_id: int | None
    url: str | None
    payload: bytes | None
    payload_bytes: int
    payload_digest: str
    refers_to: int | None


def _name(page_id: int | None) -> str:
    return f"<urn:page:{page_id if page_id is not None else uuid.uuid4()}>"


def _id(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def to_record(page: Page, date: str) -> bytes:
    """A page as WARC/1.1 text."""
    revisit = page.refers_to is not None
    block = HTTP_HEAD if revisit else HTTP_HEAD + page.payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _name(page.page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{page.payload_digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if page.url is not None:
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", page.url)
    if revisit:
        head |= {
            "WARC-Refers-To": _name(page.refers_to),
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "X-Payload-Length": str(page.payload_bytes),
        }
    lines = "".join(f"{key}: {value}\r\n" for key, value in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def from_record(record: bytes) -> Page:
    """Read one WARC record; a response's size and digest come from its payload."""
    top, rest = record.split(b"\r\n\r\n", 1)
    head = dict(line.split(": ", 1) for line in top.decode().split("\r\n")[1:])
    block = rest[: int(head["Content-Length"])]
    own = {"page_id": _id(head["WARC-Record-ID"]), "url": head.get("WARC-Target-URI")}
    if head["WARC-Type"] == "revisit":
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        return Page(**own, payload=None, payload_bytes=int(head["X-Payload-Length"]), payload_digest=digest, refers_to=_id(head["WARC-Refers-To"]))
    payload = block.split(b"\r\n\r\n", 1)[1]
    return Page(**own, payload=payload, payload_bytes=len(payload), payload_digest=payload_digest(payload), refers_to=None)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()


def compress_records(records: list[bytes]) -> bytes:
    """An archive: the dictionary in a skippable frame, then a frame for each record."""
    step = max(1, -(-sum(map(len, records)) // SAMPLE_BYTES))
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, records[::step], k=256, d=8)
        dictionary.precompute_compress(level=3)
    except zstandard.ZstdError:  # too few records to learn from
        dictionary = None
    data = dictionary.as_bytes() if dictionary else b""
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
    return b"".join([SKIPPABLE, len(data).to_bytes(4, "little"), data, *map(compressor.compress, records)])


def read_records(archive: pa.NativeFile) -> Iterator[bytes]:
    """Records of an archive, one at a time."""
    if archive.read(4) != SKIPPABLE:
        raise ValueError("the archive doesn't start with a dictionary frame")
    data = archive.read(int.from_bytes(archive.read(4), "little"))
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data) if data else None)
    waiting = b""
    frame, parts = decompressor.decompressobj(), []
    while waiting or (waiting := archive.read(1 << 20)):
        parts.append(frame.decompress(waiting))
        waiting = frame.unused_data if frame.eof else b""
        if frame.eof:
            yield b"".join(parts)
            frame, parts = decompressor.decompressobj(), []


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)

    def archive(records: list[bytes]) -> pa.RecordBatch:
        name = f"{uuid.uuid4().hex}.warc.zst"
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            out.write(compress_records(records))
        return pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "n_records": pa.array([len(records)], pa.int64())})

    records, held = [], 0
    for batch in batches:
        for page_id, url, html, refers_to in zip(*(batch.column(name) for name in ("page_id", "url", "html", "refers_to"))):
            payload = html.as_buffer().to_pybytes() if html.is_valid else b""
            page = Page(page_id.as_py(), url.as_py(), payload, len(payload), payload_digest(payload), refers_to.as_py())
            records.append(to_record(page, date))
            held += len(records[-1])
            if held >= ARCHIVE_BYTES:
                yield archive(records)
                records, held = [], 0
    if records:
        yield archive(records)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write all pages into archives under ``folder``; return each archive's path and number of records."""
    pages = pages.select("page_id", "url", "html")
    payload = F.coalesce("html", F.lit(""))
    prints = pages.where(F.col("page_id").isNotNull()).select("page_id", F.sha1(payload).alias("print"), F.octet_length(payload).alias("size"))
    same = prints.groupBy("print", "size").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = prints.join(same, ["print", "size"]).where(F.col("page_id") < F.col("refers_to")).select("page_id", "refers_to").distinct()
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    written = pages.join(revisits, "page_id", "left").mapInArrow(lambda batches: _write(batches, folder, date), "archive string, n_records long")
    return cut_lineage(written)


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives that the column ``archive`` names."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                store, inside = fs.FileSystem.from_uri(path)
                pages, held = [], 0
                with store.open_input_stream(inside, compression=None) as archive:
                    for record in read_records(archive):
                        pages.append(from_record(record)._asdict())
                        held += len(record)
                        if held >= ARCHIVE_BYTES // 4:
                            yield pa.RecordBatch.from_pylist(pages, schema=_PAGES)
                            pages, held = [], 0
                yield pa.RecordBatch.from_pylist(pages, schema=_PAGES)

    schema = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, refers_to long"
    record_type = F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")
    return archives.select("archive").mapInArrow(run, schema).withColumn("record_type", record_type)


_PAGES = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("refers_to", pa.int64()),
    ]
)
