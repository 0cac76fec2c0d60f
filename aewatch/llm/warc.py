"""WARC archives: written with one gzip member per record, read back sequentially.

A page whose payload equals that of an earlier page is stored as a ``revisit``
record, which has the HTTP headers but not the payload. The reader unpacks each
member piece by piece, takes as many bytes as the record's length header says, and
checks both digests on the way.

Archives go to a folder that all machines share (any address that
``pyarrow.fs`` opens). Every writing task makes new files, and only files of tasks
that ended are listed in the result, so a lost executor leaves no half archive in use.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aewatch.session import ensure_checkpoint_dir

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 16
BATCH_BYTES = 8 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "2024-01-01T00:00:00Z"
RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, "
           "payload_bytes long, payload_digest string, payload binary")


def record_bytes(record_id: str, url: str | None, payload: bytes, refers_to: str | None = None,
                 date: str = DATE) -> bytes:
    """One record as a gzip member; a revisit if ``refers_to`` is given."""
    digest = hashlib.sha256(payload).hexdigest()
    block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
             % len(payload)) + (b"" if refers_to else payload)
    head = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>",
            "WARC-Date": date, "Content-Type": "application/http;msgtype=response",
            "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
            "WARC-Payload-Digest": f"sha256:{digest}", "Content-Length": str(len(block))}
    if url:
        head["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    if refers_to:
        head |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": PROFILE}
    lines = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
    pack = zlib.compressobj(wbits=31)
    return pack.compress(lines.encode() + block + b"\r\n\r\n") + pack.flush()


class _Members:
    """Bytes of one gzip member after the other, unpacked as they are asked for."""

    def __init__(self, raw):
        self.raw, self.packed, self.ready, self.unpack = raw, b"", bytearray(), None

    def next_member(self) -> bool:
        """Go to the next member; False at the end of the file."""
        self.packed = self.packed or self.raw.read(READ_BYTES)
        self.unpack = zlib.decompressobj(wbits=31)
        return bool(self.packed)

    def _more(self) -> bool:
        if self.unpack.eof:
            return False
        self.packed = self.packed or self.raw.read(READ_BYTES)
        if not self.packed:
            raise ValueError("the archive ends inside a record")
        self.ready += self.unpack.decompress(self.packed, READ_BYTES)
        self.packed = self.unpack.unused_data if self.unpack.eof else self.unpack.unconsumed_tail
        return True

    def line(self) -> bytes:
        while (end := self.ready.find(b"\r\n")) < 0:
            if not self._more():
                raise ValueError("a header line has no end")
        line = bytes(self.ready[:end])
        del self.ready[:end + 2]
        return line

    def take(self, size: int) -> Iterator[bytes]:
        """Exactly ``size`` bytes, in pieces."""
        while size:
            if not self.ready and not self._more():
                raise ValueError("a record is shorter than its length header says")
            piece = bytes(self.ready[:size])
            del self.ready[:size]
            size -= len(piece)
            yield piece

    def finish(self) -> None:
        while self._more():
            pass
        if self.ready != b"\r\n\r\n":
            raise ValueError("a record is longer than its length header says")
        self.ready.clear()


@dataclass
class Record:
    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def _headers(line) -> dict[str, str]:
    found = {}
    while text := line().decode():
        name, _, value = text.partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def read_records(raw) -> Iterator[Record]:
    """Records of a ``.warc.gz`` stream in order; raises ValueError where one is damaged."""
    source = _Members(raw)
    while source.next_member():
        if not source.line().startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        headers = _headers(source.line)
        digest, block = hashlib.sha256(), bytearray()
        for piece in source.take(int(headers["content-length"])):
            digest.update(piece)
            block += piece
        source.finish()
        if headers["warc-block-digest"] != f"sha256:{digest.hexdigest()}":
            raise ValueError(f"block digest differs in {headers['warc-record-id']}")
        head, _, payload = bytes(block).partition(b"\r\n\r\n")
        http = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
        if headers["warc-type"] == "response" and (
                headers["warc-payload-digest"] != f"sha256:{hashlib.sha256(payload).hexdigest()}"):
            raise ValueError(f"payload digest differs in {headers['warc-record-id']}")
        yield Record(headers, http, payload)


def mark_revisits(pages: DataFrame, key: str = "page_id", html: str = "html",
                  min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """(``key``, url, html, refers_to) with the first page of each repeated payload.

    Only the digests are grouped and joined; pages whose payload occurs once
    are not looked up at all.
    """
    slim = pages.select(key, F.sha2(F.col(html).cast("binary"), 256).alias("digest")).where(
        F.octet_length(html) >= min_bytes)
    first = slim.groupBy("digest").agg(F.min(key).alias("refers_to"), F.count("*").alias("n")).where(
        F.col("n") > 1).drop("n")
    later = slim.join(first, "digest").where(F.col(key) > F.col("refers_to")).select(
        key, "refers_to").distinct()
    return pages.select(key, "url", html).join(later, key, "left")


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", html: str = "html",
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write one record per row of ``pages``; return the (archive, records) that hold them.

    A null payload is empty. Of equal payloads of at least 100 bytes, the row with the
    smallest key becomes a response and the others revisit it; rows that repeat the
    smallest key are all responses. Record ids are ``urn:page:<key>``.
    """
    def write(batches):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, names, counts = None, [], []
        for batch in batches:
            for page, url, payload, first in zip(*(c for c in batch.columns)):
                if out is None or out.tell() >= archive_bytes:
                    if out is not None:
                        out.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    counts.append(0)
                    out = store.open_output_stream(f"{root}/{names[-1]}", compression=None)
                first = first.as_py()
                out.write(record_bytes(f"urn:page:{page.as_py()}", url.as_py(),
                                       (payload.as_py() or "").encode(),
                                       None if first is None else f"urn:page:{first}"))
                counts[-1] += 1
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(counts, pa.int64())],
                                         names=["archive", "records"])

    ensure_checkpoint_dir(pages.sparkSession)
    rows = mark_revisits(pages, key, html)
    return rows.mapInArrow(write, "archive string, records long").checkpoint()


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """All records of the listed archives: ids, type, address, payload, size and digest.

    Size and digest are those of the full payload, for revisits as well.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORDS))

    def read(batches):
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                with store.open_input_stream(f"{root}/{name}", compression=None) as raw:
                    for r in read_records(raw):
                        h = r.headers
                        rows.append((h["warc-record-id"][1:-1], h["warc-type"], h.get("warc-target-uri"),
                                     h["warc-refers-to"][1:-1] if "warc-refers-to" in h else None,
                                     int(r.http["Content-Length"]), h["warc-payload-digest"][7:], r.payload))
                        held += len(r.payload)
                        if held > BATCH_BYTES:
                            yield packed(rows)
                            rows, held = [], 0
                if rows:
                    yield packed(rows)

    def packed(rows):
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return archives.select("archive").repartition(max(1, archives.count())).mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and list what they hold per page."""
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/warc-{uuid.uuid4().hex}"
    folder = folder if "://" in folder else "file://" + folder.removeprefix("file:")
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    number = lambda c: F.substring_index(c, ":", -1).cast("long")
    return read_archives(write_archives(pages, folder), folder).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))
