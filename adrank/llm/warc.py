"""WARC archives of web pages: writing with deduplicated payloads, and sequential reading.

Every record is a gzip member of its own. Pages with a payload that an earlier page has become
revisit records, which name that page and hold no payload. The reader goes through an archive from
start to end with bounded memory: it inflates a little at a time, takes each record's length from
its header, and compares the payload with its digest.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.llm.batches import record, stored, table
from adrank.llm.rowstore import PART, ROW, RowStore
from adrank.session import fresh_path

ARCHIVE_BYTES = 64 * 2**20  # an archive is closed once it is larger
CHUNK = 2**16
RECORD_ID = "urn:page:"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes | None, digest: str, size: int, refers_to: int | None, date: str) -> bytes:
    """One record; without ``payload`` a revisit of the page ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if payload is None else 'response'}", f"WARC-Record-ID: <{RECORD_ID}{'' if page_id is None else page_id}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
            "Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha1:{digest}"]
    if payload is None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <{RECORD_ID}{'' if refers_to is None else refers_to}>"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


class Inflated:
    """Reads the joint content of a file's gzip members in order, a chunk at a time."""

    def __init__(self, file):
        self.file, self.buffer, self.member, self.rest, self.ended = file, bytearray(), None, b"", False

    def fill(self) -> bool:
        """Inflate one more chunk; False at the end of the file."""
        data = self.rest or self.file.read(CHUNK)
        if not data:
            if self.member is not None:
                raise EOFError("the archive ends inside a record")
            return False
        if self.member is None:
            self.member = zlib.decompressobj(31)
        self.buffer += self.member.decompress(data, CHUNK * 16)
        self.rest = self.member.unconsumed_tail
        if self.member.eof:
            self.rest, self.member = self.member.unused_data, None
        return True

    def line(self) -> bytes:
        """The next line without its end; empty at the end of the file."""
        start = 0
        while (end := self.buffer.find(b"\r\n", start)) < 0:
            start = max(0, len(self.buffer) - 1)
            if not self.fill():
                return b""
        line = bytes(self.buffer[:end])
        del self.buffer[:end + 2]
        return line

    def take(self, n: int) -> bytes:
        while len(self.buffer) < n:
            if not self.fill():
                raise EOFError("the archive ends inside a record")
        data = bytes(self.buffer[:n])
        del self.buffer[:n]
        return data

    def more(self) -> bool:
        while not self.buffer:
            if not self.fill():
                return False
        return True


def records_of(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers with lower-case names, block) of every record of an open archive, in order."""
    stream = Inflated(file)
    while stream.more():
        version = stream.line()
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {version[:40]!r}")
        headers = {}
        while line := stream.line():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.take(int(headers["content-length"]))
        if stream.take(4) != b"\r\n\r\n":
            raise ValueError("a record is longer than its content length")


def write_archives(records: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write (page_id, url, payload, digest, payload_bytes, refers_to) as archives into ``folder``.

    Returns a stored table of the archives written (path, records). A repeated task writes archives of
    its own, and only those of the attempt that counts are in the table. ``folder`` may lie in any
    store that pyarrow opens and all executors share.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out = name = None
        size = n = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                for r in batch.slice(at, 64).to_pylist():
                    if out is None:
                        name, size, n = f"pages-{uuid4().hex}.warc.gz", 0, 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    size += out.write(gzip_member(record_bytes(
                        r["page_id"], r["url"], r["payload"], r["digest"], r["payload_bytes"], r["refers_to"], date)))
                    n += 1
                    if size > archive_bytes:
                        out.close()
                        out = None
                        yield record({"path": [f"{folder}/{name}"], "records": pa.array([n], pa.int64())})
        if out is not None:
            out.close()
            yield record({"path": [f"{folder}/{name}"], "records": pa.array([n], pa.int64())})

    columns = ("page_id", "url", "payload", "digest", "payload_bytes", "refers_to")
    return stored(records.select(*columns).mapInArrow(run, "path string, records bigint"), "archives")


READ = ("page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, record_type string, "
        "refers_to bigint, intact boolean")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of ``archives`` (path), each archive read in one go by one task.

    ``intact``: the payload has the digest that its record names; null for revisits, which have none.
    Without ``payloads`` that column is null.
    """
    def number(value: str | None) -> int | None:
        text = (value or "").strip("<>").removeprefix(RECORD_ID)
        return int(text) if text else None

    def rows(path: str) -> Iterator[tuple]:
        store, name = FileSystem.from_uri(path)
        with store.open_input_stream(name, compression=None) as file:
            for headers, block in records_of(file):
                http, _, payload = block.partition(b"\r\n\r\n")
                kind, digest = headers["warc-type"], headers["warc-payload-digest"].removeprefix("sha1:")
                whole = kind == "response"
                size = len(payload) if whole else int(http.lower().rpartition(b"content-length:")[2])
                yield (number(headers["warc-record-id"]), headers["warc-target-uri"], payload if payloads and whole else None, size, digest, kind,
                       number(headers.get("warc-refers-to")), payload_digest(payload) == digest if whole else None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.bool_())
        names = [c.split()[0] for c in READ.split(", ")]
        make = lambda held: record(dict(zip(names, map(pa.array, zip(*held), kinds))))
        held: list[tuple] = []
        for batch in batches:
            for path in batch.column(0).to_pylist():
                for row in rows(path):
                    held.append(row)
                    if len(held) == 256:
                        yield make(held)
                        held = []
        if held:
            yield make(held)

    paths = archives.select("path")
    return paths.repartition(max(1, paths.count())).mapInArrow(run, READ)


def archive_pages(pages: DataFrame, folder: str, revisit_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) in ``folder``; returns the table of archives.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, that with the smallest page_id is
    stored whole (null after all others, of equal ones the first stored); the others are revisits.
    Null html counts as empty.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    store = RowStore(pages.select("page_id", "url", "html"), _sha1=F.sha1(payload), payload_bytes=F.octet_length(payload).cast("bigint"))
    rows = store.rows().select(PART, ROW, "page_id", "url", "_sha1", "payload_bytes")
    order = F.struct(F.col("page_id").isNull().alias("unknown"), "page_id", ROW)
    groups = rows.where(F.col("payload_bytes") >= revisit_bytes).groupBy("_sha1").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n"))
    again = rows.join(groups.where("n > 1"), "_sha1").where(F.col(ROW) != F.col(f"first.{ROW}"))
    again = stored(again.select(PART, ROW, "page_id", "url", "_sha1", "payload_bytes", F.col("first.page_id").alias("refers_to")), "revisits")
    whole = store.matching(again, ROW, "left_anti")
    columns = ["page_id", "url", "_sha1", "payload_bytes"]
    records = whole.select(*columns, F.lit(None).cast("bigint").alias("refers_to"), F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    records = records.unionByName(again.select(*columns, "refers_to", F.lit(None).cast("binary").alias("payload")))
    with store.co_located():
        archives = write_archives(records.withColumn("digest", base32("_sha1")), folder)
    store.forget()
    return archives


def base32(hexadecimal: str):
    """Upper-case base32 of a column with 40 hexadecimal digits (160 bits: 32 letters without padding)."""
    digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    bits = F.concat(*[F.lpad(F.conv(F.substring(hexadecimal, i, 10), 16, 2), 40, "0") for i in (1, 11, 21, 31)])
    return F.concat(*[F.substring(F.lit(digits), F.conv(F.substring(bits, i, 5), 2, 10).cast("int") + 1, F.lit(1)) for i in range(1, 161, 5)])


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and tell per page how it was stored."""
    archives = archive_pages(table(spark, tables_dir, "pages", "page_id", "url", "html"), fresh_path(spark, "warc"))
    return read_archives(archives, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")
