"""WARC archives of web pages: writing with revisit records, and sequential reading.

Every record is a gzip member of its own. The reader inflates a file piece by piece, frames
each record by its content length and verifies its digests, so an archive is read once from
front to back and never held whole. Each writing task fills files of its own under fresh
names; the returned table lists the files of the tasks that succeeded, so files left by a
lost or repeated task are never read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemwise.operators.joins import checkpointed, join_measured

MIN_REVISIT_BYTES = 1000
MAX_FILE_BYTES = 1 << 30
READ_BYTES = 1 << 18

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Names of object stores in Hadoop and in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_ID = re.compile(r"<urn:page:(-?\d+)>")


class Record(NamedTuple):
    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _headers(lines: list[str]) -> dict[str, str]:
    return {name.strip().lower(): value.strip()
            for name, _, value in (line.partition(":") for line in lines[1:])}


def build_record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None,
                 date: str) -> bytes:
    """One gzip member. A revisit keeps the response's HTTP headers but not its payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
             f"WARC-Date: {date}"]
    if url:
        safe = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
        lines.append(f"WARC-Target-URI: {safe}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response",
              f"WARC-Block-Digest: {_sha1(block)}", f"WARC-Payload-Digest: {_sha1(payload)}",
              f"Content-Length: {len(block)}"]
    whole = "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(whole) + packer.flush()


def _members(stream: BinaryIO) -> Iterator[bytes]:
    """The inflated content of each gzip member."""
    inflate, parts, data = zlib.decompressobj(31), [], stream.read(READ_BYTES)
    while data:
        parts.append(inflate.decompress(data))
        if inflate.eof:
            yield b"".join(parts)
            data, inflate, parts = inflate.unused_data, zlib.decompressobj(31), []
            data = data or stream.read(READ_BYTES)
        else:
            data = stream.read(READ_BYTES)
    if any(parts):
        raise ValueError("the archive ends inside a record")


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Records in file order; a wrong length or digest raises ``ValueError``."""
    for member in _members(stream):
        head, _, rest = member.partition(b"\r\n\r\n")
        headers = _headers(head.decode("utf-8", "replace").split("\r\n"))
        length = int(headers["content-length"])
        block = rest[:length]
        if len(block) != length or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"wrong content length in record {headers.get('warc-record-id')}")
        if _sha1(block) != headers["warc-block-digest"]:
            raise ValueError(f"wrong block digest in record {headers.get('warc-record-id')}")
        http, _, payload = block.partition(b"\r\n\r\n")
        if (headers["warc-type"] == "response"
                and _sha1(payload) != headers["warc-payload-digest"]):
            raise ValueError(f"wrong payload digest in record {headers.get('warc-record-id')}")
        yield Record(headers, _headers(http.decode("utf-8", "replace").split("\r\n")), payload)


def arrow_uri(folder: str) -> str:
    """The address by which Arrow knows a folder that Spark names by a Hadoop scheme."""
    scheme, found, rest = folder.partition("://")
    return f"{_ARROW_SCHEMES.get(scheme.lower(), scheme)}{found}{rest}"


def _open_folder(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(arrow_uri(folder))


def with_originals(pages: DataFrame) -> DataFrame:
    """``page_id, url, payload, refers_to``, the ids as text; the last names the page that holds the payload.

    Of equal payloads of ``MIN_REVISIT_BYTES`` or more the largest page id keeps it. Only
    payloads found more than once are joined back, so most data meets a short list.
    """
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8")
                        .alias("payload"))
    large = rows.where(F.length("payload") >= MIN_REVISIT_BYTES)
    repeated = (large.groupBy(F.sha1("payload").alias("_digest"))
                .agg(F.max("page_id").alias("_holder"), F.count(F.lit(1)).alias("_n"))
                .where("_n > 1").drop("_n"))
    keyed = rows.withColumn("_digest", F.when(F.length("payload") >= MIN_REVISIT_BYTES,
                                              F.sha1("payload")))
    return join_measured(keyed, repeated, "_digest", "left").select(
        F.col("page_id").cast("string"), "url", "payload",
        F.when(~F.col("page_id").eqNullSafe(F.col("_holder")), F.col("_holder").cast("string"))
        .alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write one record per row of ``pages`` below ``folder``; return ``path, records``.

    Null pages have an empty payload and repeated rows a record each; without rows no file is
    written. ``folder`` may lie on local disks that all tasks share, HDFS, S3, Google or Azure storage.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = _open_folder(folder)
        filesystem.create_dir(root, recursive=True)
        out, name, size, records = None, "", 0, 0
        for batch in batches:
            for page_id, url, payload, refers_to in batch.itertuples(index=False):
                if out is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out, size, records = filesystem.open_output_stream(
                        f"{root}/{name}", compression=None), 0, 0
                record = build_record(page_id, url, payload, refers_to, date)
                out.write(record)
                size, records = size + len(record), records + 1
                if size >= MAX_FILE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [name], "records": [records]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [name], "records": [records]})

    return checkpointed(with_originals(pages).mapInPandas(write, "path string, records long"))


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """One row per record of the listed ``files``, one file after the other in each task.

    ``payload`` is null for revisits; ``payload_bytes`` and ``payload_digest`` (hexadecimal
    SHA-1) describe the full payload of either kind.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = _open_folder(folder)
        for path in (p for batch in batches for p in batch["path"]):
            with filesystem.open_input_stream(f"{root}/{path}", compression=None) as stream:
                rows, held = [], 0
                for record in read_records(stream):
                    rows.append(_row(record))
                    held += len(record.payload)
                    if held > 32 * READ_BYTES or len(rows) >= 5000:
                        yield pd.DataFrame(rows, columns=_COLUMNS)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=_COLUMNS)

    return files.select("path").mapInPandas(
        read, "page_id string, url string, payload binary, payload_bytes long, "
              "payload_digest string, record_type string, refers_to string").withColumns(
        {c: F.col(c).cast("long") for c in ("page_id", "refers_to")})


_COLUMNS = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type",
            "refers_to"]


def _row(record: Record) -> tuple:
    found = [_ID.search(record.headers.get(name, "")) for name in
             ("warc-record-id", "warc-refers-to")]
    page_id, refers_to = (m[1] if m else None for m in found)
    kind = record.headers["warc-type"]
    digest = base64.b32decode(record.headers["warc-payload-digest"].removeprefix("sha1:")).hex()
    return (page_id, record.headers.get("warc-target-uri"),
            record.payload if kind == "response" else None,
            int(record.http["content-length"]), digest, kind, refers_to)
