"""Web pages as WARC archives: write, normalise, read back.

Writers that compress a whole archive as one gzip stream leave files that can
only be read from the start. :func:`normalise` inflates such a stream once,
writes every record as a gzip member of its own and keeps a sidecar index with
one line per record: offset, length and record id. Readers then fetch any
record by its place. Records are streamed, never held whole by the normaliser.

A page whose payload another page holds too becomes a ``revisit`` record that
names the page kept in full. A page without a payload gives an empty response.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vicinity.operators.joins import splittable_join
from vicinity.sources.storage import checkpointed, new_dir

MIN_SHARED_BYTES = 1000
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 20
GZIP = 16 + zlib.MAX_WBITS
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One uncompressed WARC record. A revisit keeps the HTTP header, not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page_id}")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Target-URI": target,
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def parse_fields(head: bytes) -> dict[str, str]:
    """The named fields of a record header, names in lower case."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}


def _inflated(source: BinaryIO) -> Iterator[bytes]:
    """The content of a gzip file of one or more members."""
    stream = zlib.decompressobj(GZIP)
    while data := source.read(READ_BYTES):
        while data:
            yield stream.decompress(data, READ_BYTES)
            data = stream.unconsumed_tail
            if stream.eof:
                data, stream = stream.unused_data, zlib.decompressobj(GZIP)
    yield stream.flush()


def normalise(source: BinaryIO, target: BinaryIO, index: BinaryIO) -> int:
    """Rewrite each record of ``source`` as its own gzip member of ``target``.

    ``index`` gets a line ``offset length record-id`` per record. Returns the number of records.
    """
    chunks, held = _inflated(source), b""
    at = records = 0
    while True:
        while b"\r\n\r\n" not in held and (more := next(chunks, None)) is not None:
            held += more
        if not held.strip():
            return records
        head, found, held = held.partition(b"\r\n\r\n")
        if not found:
            raise ValueError("the archive ends inside a record header")
        fields = parse_fields(head)
        left = int(fields["content-length"]) + 4
        member = zlib.compressobj(6, zlib.DEFLATED, GZIP)
        size = target.write(member.compress(head + found))
        while left:
            if not held:
                held = next(chunks, None)
                if held is None:
                    raise ValueError("the archive ends inside a record")
            part, held = held[:left], held[left:]
            left -= len(part)
            size += target.write(member.compress(part))
        size += target.write(member.flush())
        index.write(f"{at} {size} {fields['warc-record-id']}\n".encode())
        at += size
        records += 1


def with_originals(pages: DataFrame, min_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """``(page_id, url, html, digest, refers_to)``. Of pages with equal payloads of
    at least ``min_bytes`` bytes, all but the one with the largest id refer to that one."""
    pages = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html"), F.lit("")).alias("html"),
    ).withColumn("digest", F.sha1("html"))
    large = pages.where(F.octet_length("html") >= min_bytes).select("page_id", "digest")
    shared = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("_least"))
    copies = splittable_join(large, shared.where("_least < refers_to"), ["digest"])
    copies = copies.where("page_id < refers_to").select("page_id", "refers_to").distinct()
    return pages.join(copies, "page_id", "left")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write normalised archives of ``pages`` below ``folder``; returns their paths.

    Every attempt of a task writes files with names of their own, so a repeated task
    leaves at most files that no returned row names.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pafs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)

        def finish(name: str) -> pa.RecordBatch:
            with files.open_input_stream(f"{root}/{name}.whole.gz", compression=None) as source:
                with files.open_output_stream(f"{root}/{name}.warc.gz", compression=None) as target:
                    with files.open_output_stream(f"{root}/{name}.idx", compression=None) as index:
                        records = normalise(source, target, index)
            files.delete_file(f"{root}/{name}.whole.gz")
            return pa.RecordBatch.from_pylist([{"archive": name, "records": records}])

        name = target = stream = None
        size = 0
        for batch in batches:
            for page, url, html, digest, refers_to in zip(*batch.columns, strict=True):
                if target is None:
                    name, size = uuid.uuid4().hex, 0
                    target = files.open_output_stream(f"{root}/{name}.whole.gz", compression=None)
                    stream = zlib.compressobj(1, zlib.DEFLATED, GZIP)
                payload = html.as_buffer().to_pybytes()
                data = record(page.as_py(), url.as_py(), payload, digest.as_py(), refers_to.as_py(), date)
                size += len(data)
                target.write(stream.compress(data))
                if size >= ARCHIVE_BYTES:
                    target.write(stream.flush())
                    target.close()
                    yield finish(name)
                    target = None
        if target is not None:
            target.write(stream.flush())
            target.close()
            yield finish(name)

    rows = pages.where("page_id is not null").select("page_id", "url", "html", "digest", "refers_to")
    return checkpointed(rows.mapInArrow(run, "archive string, records bigint"))


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record, found through the sidecar index of each archive:
    ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.

    Size and digest of a response are those of the payload read; a revisit states them for the payload it refers to.
    """
    schema = pa.schema(
        [
            ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ]
    )

    def page_of(urn: str) -> int:
        return int(urn.strip("<>").rpartition(":")[2])

    def parsed(data: bytes) -> dict[str, object]:
        head, _, block = data.partition(b"\r\n\r\n")
        fields = parse_fields(head)
        http, _, payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")
        revisit = fields["warc-type"] == "revisit"
        stated = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
        return {
            "page_id": page_of(fields["warc-record-id"]),
            "url": fields["warc-target-uri"],
            "payload_bytes": int(parse_fields(http)["content-length"]) if revisit else len(payload),
            "payload_digest": stated if revisit else hashlib.sha1(payload).hexdigest(),
            "record_type": fields["warc-type"],
            "refers_to": page_of(fields["warc-refers-to"]) if revisit else None,
        }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                rows = []
                with files.open_input_file(f"{root}/{name}.warc.gz") as archive:
                    with files.open_input_stream(f"{root}/{name}.idx", compression=None) as index:
                        places = index.read().decode().splitlines()
                    for place in places:
                        offset, length, _ = place.split(" ", 2)
                        archive.seek(int(offset))
                        rows.append(parsed(zlib.decompress(archive.read(int(length)), GZIP)))
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    ddl = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    return archives.mapInArrow(run, ddl)


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages`` to archives in ``folder`` (by default a new one in the
    shared folder) and return what reading them back gives."""
    folder = folder or new_dir(pages.sparkSession, "warc")
    return read_archives(write_archives(with_originals(pages), folder), folder)
