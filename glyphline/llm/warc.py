"""Chunked reading and writing of WARC 1.1 archives.

Reading produces the *chunk table*: one row per record id and chunk number, with the running SHA-1 of the payload.
A task buffers only a few chunks at a time, so a payload may exceed executor memory or Spark's maximum value size.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import itertools
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from glyphline.llm.storage import publish_folder
from glyphline.llm.tables import deduplicate_by_key, working_space
from glyphline.session import broadcast_if_small, materialize
from glyphline.sources.task_files import create_file, open_file

CHUNK_BYTES = 64 << 10
ARCHIVE_BYTES = 1 << 30

CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to_id": pa.string(),
        "declared_digest": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "data": pa.binary(),
    }
)

_BATCH_BYTES = 4 << 20
_MAX_HEADER_BYTES = 64 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class _Page(NamedTuple):
    page_id: int
    url: str | None
    original: int | None
    payload: memoryview


def write_archives(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write ``page_id, url, html`` to a new folder of ``.warc.gz`` files, with one gzip member per record.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes the response
    record and the rest become revisit records. Only digests are aggregated to find duplicates. Archives roll over
    after ``archive_bytes``.

    Null html becomes an empty payload and a null url becomes ``about:blank``; whitespace in a url is percent-encoded.
    Rows with a null id are dropped, and for duplicate ids the row with the greatest html is kept. Other columns are
    ignored. Empty input produces an empty folder.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    pages = deduplicate_by_key(pages, "page_id", "html", "url").select(
        "page_id", "url", payload
    )

    def write(folder: str) -> None:
        records = pages.join(
            broadcast_if_small(_find_revisits(pages, min_revisit_bytes)),
            "page_id",
            "left",
        )
        writer = partial(
            _write_partition, folder=folder, date=date, archive_bytes=archive_bytes
        )
        records.sortWithinPartitions("page_id").mapInArrow(
            writer, "archive string"
        ).count()

    with working_space(pages.sparkSession):
        publish_folder(pages.sparkSession, location, write)


def read_chunks(
    spark: SparkSession, location: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Recursively read the ``.warc`` and ``.warc.gz`` files at ``location`` into a chunk table (``CHUNK_SCHEMA``).

    The payload is the HTTP body, or the whole content block for non-HTTP records. Every record produces at least one
    row. Digests are base32 with no algorithm prefix. A malformed or truncated archive fails the job with an error
    that names the file.
    """
    file_reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    chunk_reader = partial(_read_archives, chunk_bytes=chunk_bytes)
    return (
        file_reader.load(location)
        .select("path")
        .mapInArrow(chunk_reader, from_arrow_schema(CHUNK_SCHEMA))
    )


def record_summaries(chunks: DataFrame) -> DataFrame:
    """Return ``page_id, payload_bytes, payload_digest, record_type, refers_to, record_id, intact`` for each record.

    Size and digest are the values computed while reading. A revisit takes these and ``refers_to`` from the record it
    references, or has nulls if that record is missing. ``intact`` is true if the declared and computed digests match.
    """
    records = materialize(chunks.where("is_last").drop("data", "archive", "url"))
    header_cols = ["page_id", "record_type", "record_id", "declared_digest"]
    payload_cols = [
        F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"),
    ]
    non_revisits = records.where("record_type IS DISTINCT FROM 'revisit'")
    originals = non_revisits.select(
        F.col("record_id").alias("refers_to_id"),
        F.col("page_id").alias("refers_to"),
        *payload_cols,
    )
    revisits = records.where("record_type = 'revisit'").select(
        *header_cols, "refers_to_id"
    )
    resolved_revisits = revisits.join(originals, "refers_to_id", "left")
    return (
        non_revisits.select(*header_cols, *payload_cols)
        .unionByName(resolved_revisits, allowMissingColumns=True)
        .withColumn("intact", F.col("declared_digest") == F.col("payload_digest"))
        .select(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
            "record_id",
            "intact",
        )
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``page_id, original`` for pages that duplicate the payload of a page with a lower id.

    Uses SHA-256 because SHA-1 is not collision-resistant.
    """
    digest = F.unhex(F.sha2("payload", 256)).alias("digest")
    digests = materialize(
        pages.where(F.length("payload") >= min_bytes).select("page_id", digest)
    )
    originals = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")
    )
    duplicate_digests = broadcast_if_small(originals.where("copies > 1"))
    return (
        digests.join(duplicate_digests, "digest")
        .where("page_id != original")
        .select("page_id", "original")
    )


def _write_partition(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    pages = (
        _Page(**row, payload=memoryview(payload.as_buffer()))
        for batch in batches
        for row, payload in zip(
            batch.drop_columns("payload").to_pylist(), batch["payload"]
        )
    )
    for file_index, first_page in enumerate(pages):
        name = f"pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
        with create_file(f"{folder}/{name}") as archive:
            for page in itertools.chain([first_page], pages):
                compressor = zlib.compressobj(level=3, wbits=31)
                for chunk in _serialize_record(page, date):
                    archive.write(compressor.compress(chunk))
                archive.write(compressor.flush())
                if archive.tell() >= archive_bytes:
                    break
        yield pa.record_batch({"archive": [name]})


def _serialize_record(page: _Page, date: str) -> Iterator[bytes | memoryview]:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page.payload)}\r\n\r\n"
    is_revisit = page.original is not None
    body = b"" if is_revisit else page.payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page.page_id, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page.url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{_base32(hashlib.sha1(page.payload).digest())}",
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + len(body),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page.original, date),
        }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    yield f"WARC/1.1\r\n{header}\r\n{http}".encode()
    yield from (
        body[start : start + CHUNK_BYTES] for start in range(0, len(body), CHUNK_BYTES)
    )
    yield b"\r\n\r\n"


def _record_id(page_id: int, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}@{date}').urn}>"


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _read_archives(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for row in _archive_chunks(path, chunk_bytes):
            rows.append(row)
            buffered_bytes += len(row[-1]) + 512
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema=CHUNK_SCHEMA)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=CHUNK_SCHEMA)


def _archive_chunks(path: str, chunk_bytes: int) -> Iterator[tuple]:
    with open_file(path) as file:
        stream = (
            gzip.GzipFile(fileobj=file)
            if path.endswith(".gz")
            else io.BufferedReader(file)
        )
        try:
            while line := stream.readline(64):
                if line.startswith(b"WARC/"):
                    yield from (
                        (path, *row) for row in _record_chunks(stream, chunk_bytes)
                    )
                elif line.strip():
                    raise ValueError(f"a record starts with {line!r}")
        except (EOFError, KeyError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{path} is not a whole WARC file: {error}") from error


def _record_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    fields, _ = _read_header_fields(stream, _MAX_HEADER_BYTES)
    payload_bytes = int(fields["content-length"])
    if fields.get("content-type", "").startswith("application/http"):
        payload_bytes -= _read_header_fields(
            stream, min(payload_bytes, _MAX_HEADER_BYTES)
        )[1]
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    metadata = (
        fields.get("warc-record-id"),
        fields.get("warc-type"),
        fields.get("warc-target-uri"),
        int(fields["page-id"]) if "page-id" in fields else None,
        fields.get("warc-refers-to"),
        declared_digest.upper() if algorithm.lower() == "sha1" else None,
    )
    hasher = hashlib.sha1()
    for chunk_no, start in enumerate(range(0, max(payload_bytes, 1), chunk_bytes)):
        end = min(start + chunk_bytes, payload_bytes)
        data = stream.read(max(end - start, 0))
        if len(data) != end - start:
            raise EOFError("a payload does not have its declared length")
        hasher.update(data)
        yield *metadata, chunk_no, end == payload_bytes, end, _base32(
            hasher.digest()
        ), data


def _read_header_fields(stream: BinaryIO, limit: int) -> tuple[dict[str, str], int]:
    """Parse headers up to a blank line. Return the fields, keyed by lowercase name, and the number of bytes read."""
    fields, bytes_read = {}, 0
    while line := stream.readline(max(limit - bytes_read, 0)):
        bytes_read += len(line)
        if not line.strip():
            break
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields, bytes_read
