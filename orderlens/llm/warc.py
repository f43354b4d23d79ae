"""Web archives: writing pages as WARC records and reading archives back record by record.

An archive is a series of gzip members with one record each. The reader holds one record at a time: it
inflates a member piece by piece, takes the record's length from its Content-Length header and checks
both digests. Archives lie in a folder that all executors reach through ``pyarrow.fs``.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.corpus import read_table, text_or_empty, written
from orderlens.sources.store import TableStore

PAGE_URN = "urn:page:"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 20
GZIP_WINDOW = 16 + zlib.MAX_WBITS


class ArchiveError(ValueError):
    """An archive that is cut off or whose framing or digests do not hold."""


def sha1_base32(data: bytes) -> str:
    return b32encode(hashlib.sha1(data).digest()).decode("ascii")


def _headers(lines: list[tuple[str, object]], first: str) -> bytes:
    return "".join([f"{first}\r\n", *(f"{name}: {value}\r\n" for name, value in lines), "\r\n"]).encode("utf-8")


def record_bytes(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member: a response, or a revisit of the page ``refers_to``.

    A revisit keeps the HTTP headers, which state the payload's length, and leaves the payload out.
    """
    http = _headers([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))], "HTTP/1.1 200 OK")
    block = http if refers_to is not None else http + payload
    lines = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{PAGE_URN}{page_id}>"),
             ("WARC-Date", date)]
    if url:
        lines.append(("WARC-Target-URI", quote(url, safe="%/:=&?~#+!$,;'@()*[]")))
    if refers_to is not None:
        lines += [("WARC-Profile", IDENTICAL_PAYLOAD), ("WARC-Refers-To", f"<{PAGE_URN}{refers_to}>")]
    lines += [("WARC-Payload-Digest", f"sha1:{sha1_base32(payload)}"), ("WARC-Block-Digest", f"sha1:{sha1_base32(block)}"),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    member = zlib.compressobj(6, zlib.DEFLATED, GZIP_WINDOW)
    return member.compress(_headers(lines, "WARC/1.1")) + member.compress(block + b"\r\n\r\n") + member.flush()


def _members(stream: BinaryIO) -> Iterator[bytes]:
    """The content of each gzip member, inflated from pieces of the stream."""
    data = stream.read(READ_BYTES)
    while data:
        inflate, content = zlib.decompressobj(GZIP_WINDOW), bytearray()
        while not inflate.eof:
            if not data:
                raise ArchiveError("the archive ends within a record")
            try:
                content += inflate.decompress(data)
            except zlib.error as error:
                raise ArchiveError(f"damaged gzip member: {error}") from error
            data = inflate.unused_data if inflate.eof else stream.read(READ_BYTES)
        yield bytes(content)
        data = data or stream.read(READ_BYTES)


def _parse_headers(text: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = text.decode("utf-8").split("\r\n")
    return first, {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _page(urn: str | None) -> int | None:
    return int(urn.strip("<>").removeprefix(PAGE_URN)) if urn else None


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Each record of an archive: page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload.

    ``payload`` is None for revisits; their length and digest are those of the full payload.
    """
    for content in _members(stream):
        head, found, rest = content.partition(b"\r\n\r\n")
        first, headers = _parse_headers(head)
        length = int(headers.get("content-length", -1))
        block = rest[:length]
        if not found or not first.startswith("WARC/") or length < 0 or rest[length:] != b"\r\n\r\n":
            raise ArchiveError("a record's framing does not match its Content-Length")
        if headers["warc-block-digest"] != f"sha1:{sha1_base32(block)}":
            raise ArchiveError("a record's block does not match its digest")
        http, _, payload = block.partition(b"\r\n\r\n")
        digest = headers["warc-payload-digest"].removeprefix("sha1:")
        response = headers["warc-type"] == "response"
        if response and digest != sha1_base32(payload):
            raise ArchiveError("a payload does not match its digest")
        yield {
            "page_id": _page(headers["warc-record-id"]),
            "url": headers.get("warc-target-uri"),
            "record_type": headers["warc-type"],
            "refers_to": _page(headers.get("warc-refers-to")),
            "payload_bytes": int(_parse_headers(http)[1]["content-length"]),
            "payload_digest": digest,
            "payload": payload if response else None,
        }


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page as a record and return (path, records) for each archive.

    Of pages with equal html the one with the smallest page_id is a response, and the others revisit it;
    null html counts as empty. Only narrow keys are grouped and joined, so a page copied a million times
    loads no task more than another. Each task writes an archive under a new name; one left by a failed
    attempt is in no list. ``date`` stands in every record, as pages carry no time.
    """
    keys = pages.select("page_id", F.sha2(text_or_empty("html"), 256).alias("content"))
    first = keys.groupBy("content").agg(F.min("page_id").alias("first_id"))
    revisits = keys.join(first, "content").filter("page_id > first_id").select("page_id", F.col("first_id").alias("refers_to"))
    rows = pages.select("page_id", "url", text_or_empty("html").alias("html")).join(revisits, "page_id", "left")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        out, path, records = None, f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        for batch in batches:
            out = out or system.open_output_stream(path, compression=None)
            for page in batch.itertuples(index=False):
                refers_to = None if pd.isna(page.refers_to) else int(page.refers_to)
                out.write(record_bytes(page.page_id, page.url, page.html.encode("utf-8"), refers_to, date))
                records += 1
        if out:
            out.close()
            yield pd.DataFrame({"path": [path], "records": [records]})

    return written(rows.mapInPandas(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of the archives listed in ``archives`` (column path), each archive read by one task.

    The stated number of partitions keeps Spark from merging the tasks, whose input is only a short path.
    """
    tasks = max(1, archives.count())
    payload = ["payload"] if with_payload else []
    columns = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", *payload]
    batch_rows = 256

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, _ = fs.FileSystem.from_uri(folder)
        for path in (p for batch in batches for p in batch["path"]):
            with system.open_input_stream(path, compression=None) as stream:
                rows = []
                for record in read_records(stream):
                    rows.append([record[c] for c in columns])
                    if len(rows) == batch_rows:
                        yield _frame(rows, columns)
                        rows = []
                if rows:
                    yield _frame(rows, columns)

    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
    return archives.select("path").repartitionByRange(tasks, "path").mapInPandas(read, schema + ", payload binary" * with_payload)


def _frame(rows: list[list], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=columns).astype({"refers_to": "Int64"})


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives in the session's shared folder and read their records back."""
    target = TableStore.for_session(spark).workspace("archives").root
    archives = write_archives(read_table(spark, folder, "pages"), target)
    return read_archives(archives, target, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
