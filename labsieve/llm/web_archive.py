"""Web pages in WARC archives, found through a two-level capture index.

Every record is a gzip member of its own, so it can be read by itself.  The
index lists all records by key, the address with its host's parts reversed, so
that a site's pages stand together.  Its lines are cut into compressed blocks; a
sparse directory names the first key of each block.  A lookup searches
the directory and then the block by bisection, and only then reads the
record's bytes.
"""

from __future__ import annotations

import base64
import bisect
import functools
import gzip
import hashlib
import itertools
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labsieve.llm.tables import batch_rows, row_batches, saved, shuffle_parts
from labsieve.sources.files import filesystem

# An archive is closed once it has so many bytes.
ARCHIVE_BYTES = 1 << 30
# Records that one index block lists.
BLOCK_LINES = 2000
# Bytes of records that are read at once when they stand next to each other.
READ_BYTES = 4 << 20
# Bytes of an archive whose records one task reads in a row.
STRETCH = 16 << 20
RECORD_ID = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

Line = tuple[str, str, int, int]


def address_key(url: str | None) -> str:
    """``https://www.Example.com:80/a?b`` becomes ``com,example,www:80)/a?b``.  Null is an empty key."""
    rest = (url or "").split("://", 1)[-1]
    host, slash, path = rest.partition("/")
    name, colon, port = host.lower().partition(":")
    key = ",".join(reversed(name.split("."))) + colon + port + ")" + slash + path if rest else ""
    return quote(key, safe="/:?#[]@!$&'()*+,;=%~")


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One WARC record; ``first`` is the page whose record holds an equal payload, if another does."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    headers = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <{RECORD_ID}{'' if page_id is None else page_id}>",
               f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        headers.append("WARC-Target-URI: " + quote(url, safe="/:?#[]@!$&'()*+,;=%~"))
    if first is not None:
        headers += [f"WARC-Refers-To: <{RECORD_ID}{first}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join([*headers, "", ""]).encode() + block + b"\r\n\r\n"


def _parsed(record: bytes) -> tuple:
    """``page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload`` of a record; a payload that doesn't match its digest is an error."""
    head, block = record.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = block[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    page = lambda name: int(fields[name].removeprefix(f"<{RECORD_ID}").rstrip(">") or -1) if name in fields else None
    page_id = None if fields["WARC-Record-ID"] == f"<{RECORD_ID}>" else page("WARC-Record-ID")
    whole = fields["WARC-Type"] == "response"
    if whole and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"record of page {page_id}: the payload doesn't match its digest")
    return page_id, fields.get("WARC-Target-URI"), fields["WARC-Type"], page("WARC-Refers-To"), digest, size, payload.decode() if whole else None


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Archives all ``pages`` in the new folder ``folder`` and indexes them.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the record of
    the largest id holds the payload and those of other ids refer to it
    (revisits).  Null payloads count as empty; a null id only holds its payload itself.
    Rows that repeat an id each get their record.  ``date`` is the time of capture.
    """
    folder = folder.rstrip("/")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.coalesce(payload_col, F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    repeated = (rows.where(F.octet_length("payload") >= least_bytes).groupBy(F.col("digest").alias("_digest"))
                .agg(F.max("id").alias("first"), F.min("id").alias("_least")).where("_least < first").drop("_least"))
    rows = rows.join(repeated, F.col("digest") == F.col("_digest"), "left").withColumn("first", F.when(F.col("id") != F.col("first"), F.col("first")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = filesystem(f"{folder}/archives")
        fs.create_dir(root, recursive=True)

        def lines() -> Iterator[Line]:
            out, at = None, 0
            for page_id, url, payload, digest, first in batch_rows(batches):
                if out is None or at >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = fs.open_output_stream(f"{root}/{name}", compression=None)
                member = gzip.compress(_record(page_id, url, payload.encode(), base64.b32encode(digest).decode(), first, date), 6, mtime=0)
                out.write(member)
                yield address_key(url), name, at, len(member)
                at += len(member)
            if out:
                out.close()
        return row_batches(lines(), LINES)

    captures = saved(rows.select("id", "url", "payload", "digest", "first").mapInArrow(write, "key string, file string, at long, size long"), "archived-pages")
    _write_index(captures, folder)


LINES = pa.schema([("key", pa.string()), ("file", pa.string()), ("at", pa.int64()), ("size", pa.int64())])


def _packed(lines: list[Line]) -> bytes:
    return gzip.compress("\n".join("\t".join(map(str, line)) for line in lines).encode(), 6, mtime=0)


def _unpacked(data: bytes) -> list[Line]:
    return [(key, file, int(at), int(size)) for key, file, at, size in (line.split("\t") for line in gzip.decompress(data).decode().split("\n"))]


def _write_index(captures: DataFrame, folder: str) -> None:
    """Each range of keys becomes one file: blocks of lines, then their directory."""
    order = ["key", "file", "at"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, directory, at, last = batch_rows(batches), [], 0, None
        block = list(itertools.islice(rows, BLOCK_LINES))
        if not block:
            return
        fs, root = filesystem(f"{folder}/index")
        fs.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.gz"
        with fs.open_output_stream(f"{root}/{name}", compression=None) as out:
            while block:
                data, last = _packed(block), block[-1][0]
                out.write(data)
                directory.append((block[0][0], name, at, len(data)))
                at, block = at + len(data), list(itertools.islice(rows, BLOCK_LINES))
            data = _packed(directory)
            out.write(data)
        yield from row_batches([(directory[0][0], last, name, at, len(data))], schema)

    schema = pa.schema([("first", pa.string()), ("last", pa.string()), ("file", pa.string()), ("at", pa.int64()), ("size", pa.int64())])
    ordered = captures.repartitionByRange(shuffle_parts(captures.sparkSession), *order).sortWithinPartitions(*order)
    ordered.mapInArrow(write, "first string, last string, file string, at long, size long").write.parquet(f"{folder}/directories")


def _read(folder: str, file: str, at: int, size: int) -> bytes:
    fs, path = filesystem(f"{folder}/{file}")
    with fs.open_input_file(path) as f:
        return f.read_at(size, at)


def _blocks_with(key: str, directory: list[Line]) -> list[Line]:
    """The blocks that can list ``key``: from the last that starts before it to the last that starts with it."""
    begin = bisect.bisect_left(directory, key, key=lambda b: b[0])
    return directory[max(begin - 1, 0):bisect.bisect_right(directory, key, key=lambda b: b[0])]


def find_captures(spark: SparkSession, folder: str, urls: DataFrame) -> DataFrame:
    """Every record of an address in the first column of ``urls``, once, read from the archives.

    Rows ``page_id, url, record_type, refers_to, payload_digest, payload_bytes,
    payload``; revisits have no payload of their own.  Scheme and the host's case
    don't matter; null finds the records without an address.

    The index files' key ranges, one for each partition that wrote the index, go
    to all tasks; directories, blocks and records are read where they are needed.
    """
    folder = folder.rstrip("/")
    files = sorted(map(tuple, spark.read.parquet(f"{folder}/directories").collect()))
    lasts = [f[1] for f in files]
    keys = urls.select(F.col(urls.columns[0]).alias("url")).distinct()

    def find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directory = functools.lru_cache(4)(lambda file, at, size: _unpacked(_read(f"{folder}/index", file, at, size)))

        def found() -> Iterator[Line]:
            for key in sorted({address_key(url) for url, in batch_rows(batches)}):
                for first, _, *place in files[bisect.bisect_left(lasts, key):]:
                    if first > key:
                        break
                    for _, file, at, size in _blocks_with(key, directory(*place)):
                        yield key, file, at, size
        return row_batches(found(), LINES)

    def find_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[Line]:
            for place, wanted in itertools.groupby(batch_rows(batches), lambda r: r[1:]):
                lines = _unpacked(_read(f"{folder}/index", *place))
                for key, in dict.fromkeys(w[:1] for w in wanted):
                    yield from lines[bisect.bisect_left(lines, key, key=lambda x: x[0]):bisect.bisect_right(lines, key, key=lambda x: x[0])]
        return row_batches(found(), LINES)

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            held, file, begin = b"", None, 0
            for _, its, at, size in batch_rows(batches):
                if its != file or at + size > begin + len(held):
                    held, file, begin = _read(f"{folder}/archives", its, at, max(size, READ_BYTES)), its, at
                yield _parsed(gzip.decompress(held[at - begin:at - begin + size]))
        return row_batches(found(), pages, 1000)

    pages = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                       ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.string())])
    line = "key string, file string, at long, size long"
    blocks = keys.mapInArrow(find_blocks, line).repartition("file", "at").sortWithinPartitions("file", "at", "key")
    records = blocks.mapInArrow(find_records, line).repartition("file", F.floor(F.col("at") / STRETCH)).sortWithinPartitions("file", "at")
    return records.mapInArrow(read_records, "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload string")
