"""WARC archives of web pages with a two-level capture index.

Pages are written in the order of their keys, the url with its host reversed.  The index
holds a line for each record, in compressed blocks of some thousand lines, and a sparse
directory holds the first key of each block.  A lookup searches the list of archives, the
archive's directory and one block by bisection, and then reads only the record's bytes.

Of records with the same payload of at least ``SHARED_BYTES``, the page with the smallest id
holds it and the others are revisits that refer to it.

A null html is an empty payload and a null url an empty one.  Pages with a null id hold
their own payload.  Repeated rows each get a record.
"""

from __future__ import annotations

import gzip
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.reputation import url_host
from tickflow.session import new_work_dir, ship_package

SHARED_BYTES = 100
BLOCK_LINES = 3000
#: Bytes read at once from an archive; lookups in key order find their next records there.
READ_AHEAD = 1 << 20
ARCHIVES = "first string, last string, name string, records long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload binary"


def capture_key(url: Column, page_id: Column) -> Column:
    """Sorting key of a capture: reversed host, rest of the url and page id, without white space inside."""
    url = F.coalesce(url, F.lit(""))
    host = F.array_join(F.reverse(F.split(url_host(url), r"\.")), ",")
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)", 1)
    return F.concat(F.regexp_replace(F.concat(host, F.lit(")"), rest), r"[\x00-\x20]", "_"), F.lit(" "),
                    F.coalesce(page_id.cast("string"), F.lit("-")))


def first_holders(pages: DataFrame) -> DataFrame:
    """For every payload of several pages: its digest and the smallest page id (digest, holder)."""
    return (pages.where(F.octet_length("html") >= SHARED_BYTES).select("page_id", F.sha2("html", 256).alias("digest"))
            .groupBy("digest").agg(F.count("*").alias("n"), F.min("page_id").alias("holder"))
            .where("n > 1").select("digest", "holder"))


def warc_record(page_id: int | None, url: str | None, html: str | None, digest: str, holder: int | None) -> bytes:
    """One compressed record, without the payload if another page holds it."""
    body = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    revisit = holder is not None and page_id is not None and holder != page_id
    block = http if revisit else http + body
    address = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Target-URI: {address}",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha256:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{holder}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 5)


def parse_record(data: bytes) -> tuple[dict[str, str], bytes | None]:
    """Headers of a compressed record, and its payload unless it is a revisit."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(headers["Content-Length"])]
    return headers, None if headers["WARC-Type"] == "revisit" else block.partition(b"\r\n\r\n")[2]


def write_archives(pages: DataFrame, root: str, archives: int | None = None) -> None:
    """Write ``pages`` (page_id, url, html) as archives with their index under ``root``.

    Each task writes an archive, its index blocks and their directory under new names.
    The table of archives lists those of the tasks that succeeded, so files that a lost
    executor left behind are never read.
    """
    spark = pages.sparkSession
    ship_package(spark)
    archives = archives or int(spark.conf.get("spark.sql.shuffle.partitions"))
    first_holders(pages).write.parquet(f"{root}/holders")  # stored, so that its size decides how it is joined
    holders = spark.read.schema("digest string, holder long").parquet(f"{root}/holders")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(root)
        name, at, index_at, lines, directory, first, last, n = uuid.uuid4().hex, 0, 0, [], [], None, None, 0
        store.create_dir(f"{folder}/files", recursive=True)
        with (store.open_output_stream(f"{folder}/files/{name}.warc.gz", compression=None) as records,
              store.open_output_stream(f"{folder}/files/{name}.index") as index):
            def close_block() -> None:
                nonlocal index_at
                if lines:
                    block = gzip.compress("\n".join(lines).encode(), 5)
                    directory.append((lines[0].rpartition(" ")[0].rpartition(" ")[0], index_at, len(block)))
                    index.write(block)
                    index_at += len(block)
                    lines.clear()

            for batch in batches:
                for key, *page in zip(*(batch.column(c).to_pylist() for c in (
                        "key", "page_id", "url", "html", "digest", "holder"))):
                    record = warc_record(*page)
                    records.write(record)
                    lines.append(f"{key} {at} {len(record)}")
                    at, first, last, n = at + len(record), key if first is None else first, key, n + 1
                    if len(lines) == BLOCK_LINES:
                        close_block()
            close_block()
        with store.open_output_stream(f"{folder}/files/{name}.directory") as out:
            out.write(json.dumps(directory).encode())
        if n:
            yield pa.RecordBatch.from_pydict({"first": [first], "last": [last], "name": [name], "records": [n]})

    page = pages.select("page_id", "url", "html", F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"))
    (page.join(holders, "digest", "left").withColumn("key", capture_key(F.col("url"), F.col("page_id")))
     .repartitionByRange(archives, "key").sortWithinPartitions("key")
     .mapInArrow(write, ARCHIVES).write.parquet(f"{root}/archives"))


class CaptureIndex:
    """Finds and reads records by key; one for each task."""

    def __init__(self, root: str, archives: list[tuple[str, str, str]]):
        self.store, self.folder = fs.FileSystem.from_uri(root)
        self.archives = sorted((first.encode(), last.encode(), name) for first, last, name in archives)
        self.lasts = [last for _, last, _ in self.archives]
        self.directory = lru_cache(maxsize=2)(self._directory)
        self.block = lru_cache(maxsize=2)(self._block)
        self.name, self.start, self.data = "", 0, b""

    def _read(self, name: str, start: int, size: int) -> bytes:
        with self.store.open_input_file(f"{self.folder}/files/{name}") as source:
            return source.read_at(min(size, source.size() - start), start)

    def _directory(self, name: str) -> tuple[list[bytes], list]:
        with self.store.open_input_stream(f"{self.folder}/files/{name}.directory") as source:
            blocks = json.loads(source.read())
        return [first.encode() for first, _, _ in blocks], blocks

    def _block(self, name: str, start: int, size: int) -> list[bytes]:
        return gzip.decompress(self._read(f"{name}.index", start, size)).split(b"\n")

    def _record(self, name: str, start: int, size: int) -> bytes:
        if name != self.name or start < self.start or start + size > self.start + len(self.data):
            self.name, self.start = name, start
            self.data = self._read(f"{name}.warc.gz", start, max(size, READ_AHEAD))
        return self.data[start - self.start:start - self.start + size]

    def find(self, key: str) -> Iterator[bytes]:
        """All records with a key, still compressed."""
        wanted = key.encode()
        for first, _, name in self.archives[bisect_left(self.lasts, wanted):]:
            if first > wanted:
                return
            firsts, blocks = self.directory(name)
            for _, start, size in blocks[max(0, bisect_left(firsts, wanted) - 1):bisect_right(firsts, wanted)]:
                lines = self.block(name, start, size)
                for line in lines[bisect_left(lines, wanted + b" "):]:
                    if not line.startswith(wanted + b" "):
                        break
                    yield self._record(name, *map(int, line.split(b" ")[-2:]))


def look_up(keys: DataFrame, root: str) -> DataFrame:
    """Read the records of ``keys`` (one column, see :func:`capture_key`): see ``RECORDS``.

    Keys are looked up in order, so neighbours share index blocks and reads.  Every task
    holds the list of archives, which has one row for each task that wrote them.
    """
    spark = keys.sparkSession
    ship_package(spark)
    archives = [tuple(r) for r in spark.read.schema(ARCHIVES).parquet(f"{root}/archives")
                .select("first", "last", "name").collect()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, rows, size = CaptureIndex(root, archives), [], 0
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for key in batch.column(0).to_pylist():
                for headers, payload in map(parse_record, index.find(key)):
                    ids = [headers.get(h, "")[10:-1] for h in ("WARC-Record-ID", "WARC-Refers-To")]
                    page_id, refers_to = (int(i) if i else None for i in ids)
                    rows.append((page_id, headers["WARC-Target-URI"], headers["WARC-Type"], refers_to, payload))
                    size += len(payload or b"")
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    key = F.col(f"`{keys.columns[0]}`")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (keys.select(key.alias("key")).distinct().repartitionByRange(parts, "key").sortWithinPartitions("key")
            .mapInArrow(read, RECORDS))


def archive_digest(pages: DataFrame) -> DataFrame:
    """Archive ``pages``, read every page back through the index and measure its payload.

    A revisit has the size and digest of the payload it refers to.
    """
    spark = pages.sparkSession
    root = new_work_dir(spark, "captures")
    write_archives(pages, root)
    keys = pages.select(capture_key(F.col("url"), F.col("page_id")))
    look_up(keys, root).select("page_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"),
                               F.sha2("payload", 256).alias("payload_digest")).write.parquet(f"{root}/read")
    rows = spark.read.parquet(f"{root}/read")
    wanted = rows.where("refers_to is not null").select(F.col("refers_to").alias("held")).distinct()
    held = (rows.where("refers_to is null").join(wanted, F.col("page_id") == F.col("held"))
            .groupBy("held").agg(F.first("payload_bytes").alias("b"), F.first("payload_digest").alias("d")))
    return rows.join(held, F.col("refers_to") == F.col("held"), "left").select(
        "page_id", F.coalesce("payload_bytes", "b").alias("payload_bytes"),
        F.coalesce("payload_digest", "d").alias("payload_digest"), "record_type", "refers_to")
