"""Web pages as WARC archives with a two-level capture index.

Pages are written as gzip-compressed WARC records, one archive file for each
task.  The index lists all captures in order of their reversed-host URL key, in
compressed blocks; each index file ends with a sparse directory of its blocks.
A lookup finds the index file, the block and the capture by binary search, and
reads only those byte ranges and the record's own.

Archives live in a folder that all executors share, on any file system that
Arrow can open (local mounts, HDFS, S3, GCS).  Archive files of failed task
attempts may stay behind; no index refers to them.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import json
import math
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageworth.session import stored

BLOCK_CAPTURES = 3000
#: Captures read by one task.
TASK_LOOKUPS = 5000
RECORD_ID = "<urn:page:{}>"
CAPTURES = "page_id long, url string, record_type string, payload binary, payload_digest string, refers_to long"
GZIP = 31  # zlib's window setting for gzip members


def shared_folder(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def url_key(url: Column) -> Column:
    """Sort key that keeps a site's pages together: ``https://a.example.com/x`` becomes ``com,example,a)/x``."""
    site = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(url, site, 1)), r"\.")), ",")
    return F.translate(F.concat(host, F.lit(")"), F.regexp_replace(url, site, "")), "\t\r\n", "   ")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the response with the same payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    body = http if refers_to is not None else http + payload
    header = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": RECORD_ID.format("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": "".join(c if c.isprintable() else f"%{ord(c):02X}" for c in url),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    if refers_to is not None:
        header |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To": RECORD_ID.format(refers_to)}
    lines = [f"{k}: {v}" for k, v in (header | {"Content-Length": str(len(body))}).items()]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[int | None, str, str, bytes | None, str, int | None]:
    """The columns of ``CAPTURES``; a revisit has no payload of its own."""
    head, _, rest = record.partition(b"\r\n\r\n")
    header = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = {k: header[k].removeprefix("<urn:page:").removesuffix(">")
              for k in ("WARC-Record-ID", "WARC-Refers-To") if k in header}
    page_id = int(number["WARC-Record-ID"]) if number["WARC-Record-ID"] else None
    kind, digest = header["WARC-Type"], header["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "revisit":
        return page_id, header["WARC-Target-URI"], kind, None, digest, int(number["WARC-Refers-To"])
    payload = rest[: int(header["Content-Length"])].partition(b"\r\n\r\n")[2]
    return page_id, header["WARC-Target-URI"], kind, payload, payload_digest(payload), None


def first_captures(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Pages whose payload another page already has: page_id and refers_to, the largest page_id of the group."""
    payloads = pages.select("page_id", F.sha2(F.col("_payload"), 256).alias("_same"),
                            F.octet_length("_payload").alias("_bytes")).where(F.col("_bytes") >= least_bytes)
    groups = stored(payloads.groupBy("_same").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("_n"))
                    .where("_n > 1").drop("_n"), "equal-payloads")
    return payloads.join(groups, "_same").where("page_id <> refers_to").select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a WARC record for every page and an index over all of them.

    Reads ``page_id``, ``url`` and ``html``; other columns are ignored; a null
    html is an empty payload, a null url an empty one.  Of pages with equal
    payloads of at least ``least_bytes`` bytes, the one with the largest
    ``page_id`` is written as response and the others as revisits of it; pages
    without an id are always responses.  Returns the index: one row for each
    index file with its first capture.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"),
                        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("_payload"))
    revisits = stored(first_captures(rows, least_bytes), "revisits")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = shared_folder(folder)
        files.create_dir(root, recursive=True)
        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                entries = []
                for row in batch.to_pylist():
                    packer = zlib.compressobj(wbits=GZIP)
                    record = packer.compress(warc_record(row["page_id"], row["url"], row["_payload"],
                                                         row["refers_to"], date)) + packer.flush()
                    out.write(record)
                    entries.append((row["key"], row["page_id"], name, offset, len(record)))
                    offset += len(record)
                if entries:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                        zip(*entries), (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()))],
                        ["key", "page_id", "file", "offset", "length"])

    written = (rows.join(revisits, "page_id", "left").withColumn("key", url_key(F.col("url")))
               .mapInArrow(write, "key string, page_id long, file string, offset long, length long"))
    return write_index(stored(written, "captures"), folder)


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the sorted, compressed capture lists; returns key, page_id and path of each file's start."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = shared_folder(folder)
        path, directory, offset, waiting = f"{root}/{uuid.uuid4().hex}.cdx", [], 0, []
        with files.open_output_stream(path, compression=None) as out:

            def flush() -> None:
                nonlocal offset
                block = zlib.compress(json.dumps(waiting).encode())
                out.write(block)
                directory.append([*waiting[0][:2], offset, len(block)])
                offset += len(block)
                waiting.clear()

            for batch in batches:
                for row in batch.to_pylist():
                    waiting.append(list(row.values()))
                    if len(waiting) == BLOCK_CAPTURES:
                        flush()
            if waiting:
                flush()
            footer = zlib.compress(json.dumps(directory).encode())
            out.write(footer + len(footer).to_bytes(8, "little"))
        if directory:
            yield pa.RecordBatch.from_arrays([pa.array([directory[0][0]]), pa.array([directory[0][1]], pa.int64()),
                                              pa.array([path])], ["key", "page_id", "path"])

    ordered = (captures.withColumn("page_id", F.coalesce("page_id", F.lit(-1)))
               .repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id"))
    return stored(ordered.mapInArrow(write, "key string, page_id long, path string"), "capture-index")


def from_first(ranges: list, wanted: list) -> Iterator[int]:
    """Numbers of the sorted ranges that can hold ``wanted``; each begins with its first entry."""
    at = max(0, bisect_left(ranges, wanted, key=lambda r: r[:2]) - 1)
    while at < len(ranges) and ranges[at][:2] <= wanted:
        yield at
        at += 1


def look_up(wanted: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """Read the captures of the given (url, page_id) rows from the archives.

    Rows that repeat are looked up once; rows without a capture give none.
    """
    parts = sorted([r["key"], r["page_id"], r["path"]] for r in index.collect())  # one for each index file
    tasks = max(1, math.ceil(wanted.count() / TASK_LOOKUPS))  # the keys are few bytes, the archives behind them are not

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = shared_folder(folder)
        opened: dict[str, pa.NativeFile] = {}
        loaded: dict[str, tuple[tuple, list]] = {}  # the directory and the block in use: lookups come in order

        def at(path: str, offset: int, length: int) -> bytes:
            if path not in opened:
                if len(opened) >= 32:
                    opened.pop(next(iter(opened))).close()
                opened[path] = files.open_input_file(path)
            return opened[path].read_at(length, offset)

        def listing(level: str, path: str, offset: int, length: int) -> list:
            if loaded.get(level, (None,))[0] != (path, offset):
                loaded[level] = ((path, offset), json.loads(zlib.decompress(at(path, offset, length))))
            return loaded[level][1]

        def directory(path: str) -> list:
            if loaded.get("size", (None,))[0] != path:
                end = files.get_file_info(path).size - 8
                length = int.from_bytes(at(path, end, 8), "little")
                loaded["size"] = (path, [end - length, length])
            return listing("directory", path, *loaded["size"][1])

        for batch in batches:
            found = []
            for key, page_id in zip(*(c.to_pylist() for c in batch.columns)):
                for part in from_first(parts, [key, page_id]):
                    blocks = directory(parts[part][2])
                    for b in from_first(blocks, [key, page_id]):
                        captures = listing("block", parts[part][2], *blocks[b][2:])
                        i = bisect_left(captures, [key, page_id])
                        while i < len(captures) and captures[i][:2] == [key, page_id]:
                            name, offset, length = captures[i][2:]
                            found.append(parse_record(zlib.decompress(at(f"{root}/{name}", offset, length), wbits=GZIP)))
                            i += 1
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (
                    pa.int64(), pa.string(), pa.string(), pa.binary(), pa.string(), pa.int64()))],
                    ["page_id", "url", "record_type", "payload", "payload_digest", "refers_to"])

    keys = (wanted.select(url_key(F.col("url")).alias("key"), F.coalesce("page_id", F.lit(-1)).cast("long").alias("page_id"))
            .distinct().repartitionByRange(tasks, "key", "page_id").sortWithinPartitions("key", "page_id"))
    return keys.mapInArrow(read, CAPTURES)


def archived_pages(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write all pages to archives and read every one back through the index.

    Reads ``page_id``, ``url`` and ``html``.  A null html is an empty payload, a null or odd url is a key
    like any other.  Rows that repeat a ``page_id`` are records of their own.
    Returns page_id, payload_bytes, payload_digest, record_type, refers_to.
    """
    index = write_archives(pages, folder, least_bytes)
    read = stored(look_up(pages, index, folder)
                  .select("page_id", F.octet_length("payload").cast("long").alias("_bytes"), "payload_digest",
                          "record_type", "refers_to"), "read-captures")
    responses = (read.where("record_type = 'response'").dropDuplicates(["page_id"])
                 .select(F.col("page_id").alias("refers_to"), F.col("_bytes").alias("_referred")))
    return (read.join(responses, "refers_to", "left")
            .select("page_id", F.coalesce("_bytes", "_referred").alias("payload_bytes"), "payload_digest",
                    "record_type", "refers_to"))
