"""WARC archives of pages in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own.  A seek table
behind the last frame tells how long each is, so a reader that knows a
record's frame and its offset there reads no other part of the archive.  An
index table holds both for every record.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.textblocks import blocks

#: Bytes of records that are put into a frame, before compression.
FRAME = 1_000_000
#: Smallest payload that later copies refer to instead of repeating it.
REVISIT = 100
#: Compression level.
LEVEL = 3

# Marks of the seekable Zstandard format: a skippable frame with the seek table, and its last bytes.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_ID = "urn:x-page:"

INDEX = "page_id bigint, archive string, frame int, offset bigint, length bigint"
RECORDS = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"


def write_archives(pages: DataFrame, folder: str, revisit: int = REVISIT, frame: int = FRAME) -> DataFrame:
    """Write a record for every page and return the index of all records.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored, and a null ``html`` is an empty payload.  Of pages with equal
    payloads of at least ``revisit`` bytes the one with the smallest
    ``page_id`` is a response; the others are revisits that refer to it.  Rows
    without ``page_id`` have no record.  Repeated rows get a record each, all
    of the same type.  ``folder`` must be new, and one that every executor can
    reach through Arrow's file systems; the index is kept there too, as a
    table named ``index``.  Returns ``page_id``, ``archive``, the number of its
    ``frame``, and the record's ``offset`` and ``length`` in that frame.
    """
    spark = pages.sparkSession
    rows = pages.filter("page_id is not null").select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                                                      F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    digests = rows.filter(F.octet_length("html") >= revisit).select("page_id", "digest")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).filter("last > refers_to")
    later = digests.join(first, "digest").filter("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()
    (rows.join(later, ["page_id", "digest"], "left").mapInArrow(lambda batches: _write(batches, folder, frame), INDEX)
     .write.parquet(f"{folder}/index"))
    return spark.read.parquet(f"{folder}/index")


def read_archives(index: DataFrame) -> DataFrame:
    """Read the records of an index, or of any part of it, from their archives.

    Only the frames that hold them are read.  Returns what the records tell:
    ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest``
    and ``payload_bytes`` of the full payload, and the ``payload`` itself, null
    for revisits.  A payload that doesn't match its digest raises an error.
    """
    frames = index.groupBy("archive", "frame").agg(F.collect_list("offset").alias("offsets"))
    return frames.mapInArrow(_read, RECORDS)


def _record(page: int, url: str | None, html: bytes, refers_to: int | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + html
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{_ID}{page}>",
            "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response",
            f"WARC-Payload-Digest: sha256:{hashlib.sha256(html).hexdigest()}", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="%/:?#[]@!$&'()*+,;=~"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_ID}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _write(batches: Iterator[pa.RecordBatch], folder: str, size: int) -> Iterator[pa.RecordBatch]:
    """One archive for each task.  A repeated attempt puts an equal archive in the same place."""
    import zstandard

    task = TaskContext.get()
    system, path = FileSystem.from_uri(folder)
    name, packer = f"part-{task.partitionId():06d}.warc.zst", zstandard.ZstdCompressor(level=LEVEL)
    system.create_dir(path)
    draft = f"{path}/_{name}.{task.taskAttemptId()}"
    table, frame, index, held = [], [], [], 0

    def close() -> pa.RecordBatch:
        nonlocal frame, index, held
        packed = packer.compress(b"".join(frame))
        out.write(packed)
        rows = pa.record_batch({
            "page_id": [i[0] for i in index], "archive": [f"{folder}/{name}"] * len(index),
            "frame": pa.array([len(table)] * len(index), pa.int32()), "offset": [i[1] for i in index], "length": [i[2] for i in index]})
        table.append((len(packed), held))
        frame, index, held = [], [], 0
        return rows

    done = []
    with system.open_output_stream(draft, compression=None) as out:
        for batch in blocks(batches, "html"):
            for page, url, html, refers_to in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                record = _record(page, url, html.encode(), refers_to)
                index.append((page, held, len(record)))
                frame.append(record)
                held += len(record)
                if held >= size:
                    done.append(close())
        if frame:
            done.append(close())
        entries = b"".join(struct.pack("<II", *t) for t in table)
        out.write(struct.pack("<II", SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(table), 0, SEEKABLE))
    system.move(draft, f"{path}/{name}")
    yield from done


def seek_table(file: pa.NativeFile) -> list[tuple[int, int, int]]:
    """Where each frame of an archive begins, and its length packed and unpacked."""
    end = file.size()
    file.seek(end - 9)
    count, _, mark = struct.unpack("<IBI", file.read(9))
    if mark != SEEKABLE:
        raise ValueError("the archive has no seek table")
    file.seek(end - 9 - 8 * count)
    at, frames = 0, []
    for packed, unpacked in struct.iter_unpack("<II", file.read(8 * count)):
        frames.append((at, packed, unpacked))
        at += packed
    return frames


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import zstandard

    unpacker = zstandard.ZstdDecompressor()
    for batch in batches:
        for archive, frame, offsets in zip(*(c.to_pylist() for c in batch.columns)):
            system, path = FileSystem.from_uri(archive)
            with system.open_input_file(path) as file:
                at, packed, unpacked = seek_table(file)[frame]
                file.seek(at)
                data = unpacker.decompress(file.read(packed), max_output_size=unpacked)
            rows = [_parse(data, o) for o in offsets]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"])


_TYPES = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())


def _parse(data: bytes, at: int) -> tuple:
    end = data.index(b"\r\n\r\n", at)
    head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
    block = data[end + 4:end + 4 + int(head["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
    page, kind = int(head["WARC-Record-ID"].strip("<>").removeprefix(_ID)), head["WARC-Type"]
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of page {page} is damaged")
    refers_to = int(head["WARC-Refers-To"].strip("<>").removeprefix(_ID)) if kind == "revisit" else None
    return (page, head.get("WARC-Target-URI"), kind, refers_to, digest, int(re.search(rb"Content-Length: (\d+)", http)[1]), payload if kind == "response" else None)
