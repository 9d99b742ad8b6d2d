"""Web archives (WARC): a writer, and a reader that splits large files.

Each record is a gzip member of its own. A reading task gets a range of bytes,
looks for the gzip magic in it, and tries each find: it is a record when the
member decodes to a WARC header. The task owns the records that start inside its
range and reads past its end to finish the last one.

Files are opened with pyarrow's file systems, which reach local and shared
folders, HDFS and object stores.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.llm.common import broadcast_if_small, saved

MAGIC = b"\x1f\x8b\x08"
FILE_BYTES = 1 << 30
RANGE_BYTES = 16 << 20
#: Ranges are dealt over at most so many tasks; a task reads its ranges one after another.
READ_TASKS = 50_000
READ_BYTES = 1 << 20
#: Equal payloads from this size on are stored once.
REVISIT_BYTES = 100
BROADCAST_ROWS = 200_000
RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload binary"


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def _member(record: dict) -> bytes:
    """One gzip member; a record with ``refers_to`` is a revisit without payload."""
    revisit, payload = record["refers_to"] is not None, record["payload"] or b""
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <{record['record_id']}>", "WARC-Date: 1970-01-01T00:00:00Z"]
    if record["target_uri"] is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", "", record["target_uri"]))
    if revisit:
        head += [f"WARC-Refers-To: <{record['refers_to']}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n".encode()
    block = http if revisit else http + payload
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write records (record_id, target_uri, refers_to, payload) and return the files: path, bytes, records.

    A task that runs again writes files of new names, and only those of its
    finished run are listed, so read the listed files and not the folder.
    """
    fields = records.select("record_id", "target_uri", "refers_to", "payload")
    run = uuid.uuid4().hex

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = _opened(folder)
        store.create_dir(top, recursive=True)
        task, out, done = TaskContext.get(), None, []
        for batch in batches:
            for record in batch.to_pylist():
                if out is None or done[-1][1] >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    name = f"{run}-{task.partitionId():06d}-{task.taskAttemptId()}-{len(done):04d}.warc.gz"
                    out = store.open_output_stream(f"{top}/{name}", compression=None)
                    done.append([f"{folder}/{name}", 0, 0])
                member = _member(record)
                out.write(member)
                done[-1][1] += len(member)
                done[-1][2] += 1
        if out is not None:
            out.close()
            yield pa.record_batch([pa.array(c) for c in zip(*done)], ["path", "bytes", "records"])

    return saved(fields.mapInArrow(write, "path string, bytes long, records long"))


def _inflate(source, at: int) -> tuple[bytes, int] | None:
    """(content, end) of the gzip member at ``at`` if it is a WARC record."""
    unpacker, parts, size = zlib.decompressobj(31), [], 0
    while not unpacker.eof:
        data = source.read_at(READ_BYTES if size else 4096, at)
        if not data:
            return None
        try:
            parts.append(unpacker.decompress(data))
        except zlib.error:
            return None
        at += len(data) - len(unpacker.unused_data)
        size += len(parts[-1])
        if size >= 5 and parts and not b"".join(parts[:5])[:5] == b"WARC/":
            return None
    return (b"".join(parts), at) if size >= 5 else None


def records_between(source, start: int, end: int) -> Iterator[bytes]:
    """The records whose first byte lies in [start, end)."""
    at = start
    while at < end:
        window = source.read_at(min(READ_BYTES, end - at) + len(MAGIC) - 1, at)
        found = window.find(MAGIC)
        if found < 0:
            at += max(len(window) - len(MAGIC) + 1, 1)
            continue
        at += found
        member = _inflate(source, at) if at < end else None
        if member:
            yield member[0]
        at = member[1] if member else at + 1


def _parsed(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    named = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    named = {k.lower(): v for k, v in named.items()}
    block = block[:int(named.get("content-length", len(block)))]
    if named.get("content-type", "").startswith("application/http"):
        block = block.partition(b"\r\n\r\n")[2]
    bare = lambda key: named[key].strip("<>") if key in named else None
    return {"record_id": bare("warc-record-id"), "record_type": named.get("warc-type"),
            "target_uri": named.get("warc-target-uri"), "refers_to": bare("warc-refers-to"),
            "payload": None if named.get("warc-type") == "revisit" else block}


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Records of the files (path, bytes): record_id, record_type, target_uri, refers_to, payload."""
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long")))
    ranges = files.filter("bytes > 0").select("path", start.alias("start"))
    # A set number of tasks, as Spark would merge these small rows into a single one.
    ranges = ranges.repartition(max(1, min(ranges.count(), READ_TASKS)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                            ("refers_to", pa.string()), ("payload", pa.binary())])
        for row in (r for b in batches for r in b.to_pylist()):
            store, path = _opened(row["path"])
            with store.open_input_file(path) as source:
                held, size = [], 0
                for record in records_between(source, row["start"], min(row["start"] + range_bytes, source.size())):
                    held.append(_parsed(record))
                    size += len(record)
                    if size >= 4 * READ_BYTES:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    return ranges.mapInArrow(read, RECORD)


def page_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                 revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Records for web pages; equal payloads of at least ``revisit_bytes`` refer to that of the smallest id.

    Null html is an empty payload. Ids must be unique.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("target_uri"), payload.alias("payload"))
    digest = F.when(F.octet_length("payload") >= revisit_bytes, F.sha2("payload", 256)).alias("digest")
    repeated = saved(rows.select("id", digest).dropna().groupBy("digest")
                     .agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    named = lambda c: F.concat(F.lit("urn:x-page:"), F.col(c).cast("string"))
    return (rows.select("*", digest).join(broadcast_if_small(repeated, BROADCAST_ROWS), "digest", "left")
            .select(named("id").alias("record_id"), "target_uri",
                    F.when(F.col("first") != F.col("id"), named("first")).alias("refers_to"), "payload"))
