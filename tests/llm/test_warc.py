"""Test WARC write/read round trips. The pages and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from glyphline.llm import queries, warc
from glyphline.session import create_local_df
from tests.brute_force import read_rows
from tests.helpers import write_files
from tests.llm.corpus import make_dirty_input, collect_by_id, random_text

RESULT_COLUMNS = ("payload_bytes", "payload_digest", "record_type", "refers_to")


def create_pages_df(spark, rows):
    return create_local_df(
        spark, rows, "page_id bigint, url string, html string"
    ).repartition(3)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected_records(rows, min_revisit_bytes: int = 0) -> dict:
    first_id_by_payload, records = {}, {}
    for page_id, _, html in sorted(rows):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= min_revisit_bytes
            else page_id
        )
        type_and_reference = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        records[page_id] = (len(payload), digest(payload), *type_and_reference)
    return records


@pytest.mark.parametrize("min_revisit_bytes", [0, 3])
def test_edge_case_and_duplicate_pages_round_trip(spark, tmp_path, min_revisit_bytes):
    bodies = [
        None,
        "",
        "é",
        "é",
        "é.",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
        *["é."] * 50,
    ]
    urls = [None, "http://a.example/x y\r\nPage-ID: 1"]
    rows = [(5 - index, urls[index % 2], html) for index, html in enumerate(bodies)]
    output_path = f"{tmp_path}/with space"
    warc.write_archives(
        make_dirty_input(create_pages_df(spark, rows)),
        output_path,
        min_revisit_bytes,
        archive_bytes=2000,
    )
    summaries_df = warc.record_summaries(warc.read_chunks(spark, output_path))
    assert collect_by_id(
        summaries_df.filter("intact"), *RESULT_COLUMNS
    ) == expected_records(rows, min_revisit_bytes)
    assert len(list(Path(output_path).glob("*.warc.gz"))) > 5
    with pytest.raises(FileExistsError):
        warc.write_archives(create_pages_df(spark, rows), output_path)


def test_long_payload_is_read_in_numbered_chunks_with_running_digests(spark, tmp_path):
    payload = random_text(200_000, 1).encode()[:1_000_000]
    warc.write_archives(
        create_pages_df(spark, [(1, "http://a.example/", payload.decode())]),
        f"{tmp_path}/out",
    )
    chunks = (
        warc.read_chunks(spark, f"{tmp_path}/out", chunk_bytes=250_000)
        .orderBy("chunk_no")
        .collect()
    )
    assert b"".join(chunk.data for chunk in chunks) == payload
    assert [
        (chunk.chunk_no, chunk.is_last, chunk.digest_so_far) for chunk in chunks
    ] == [
        (chunk_no, chunk_no == 3, digest(payload[: 250_000 * (chunk_no + 1)]))
        for chunk_no in range(4)
    ]
    [archive] = Path(tmp_path, "out").glob("*.gz")
    header, _, block = gzip.decompress(archive.read_bytes()).partition(b"\r\n\r\n")
    assert (
        header.startswith(b"WARC/1.1\r\n")
        and f"Content-Length: {len(block) - 4}".encode() in header
    )


def test_reading_large_record_uses_bounded_memory(tmp_path):
    with gzip.open(tmp_path / "huge.warc.gz", "wb", compresslevel=1) as archive:
        archive.write(
            f"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: {200 << 20}\r\n\r\n".encode()
        )
        archive.writelines([bytes(1 << 20)] * 200)
    path_batches = [pa.record_batch({"path": [f"{tmp_path}/huge.warc.gz"]})]
    tracemalloc.start()
    try:
        bytes_read = max(
            batch["bytes_so_far"][-1].as_py()
            for batch in warc._read_archives(path_batches, warc.CHUNK_BYTES)
        )
        assert bytes_read == 200 << 20 and tracemalloc.get_traced_memory()[1] < 16 << 20
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    "content", [b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort", b"not an archive"]
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, content):
    with pytest.raises(PythonException, match="damaged.warc is not a whole WARC file"):
        warc.read_chunks(
            spark, write_files(tmp_path, {"damaged.warc": content})
        ).collect()


def test_empty_input_writes_no_records(spark, tmp_path):
    warc.write_archives(create_pages_df(spark, []), f"{tmp_path}/out")
    assert (
        warc.record_summaries(warc.read_chunks(spark, f"{tmp_path}/out")).collect()
        == []
    )


def test_archived_pages_matches_source_pages(spark, sample_dir):
    rows = [
        (row["page_id"], row["url"], row["html"])
        for row in read_rows(sample_dir, "pages")
    ]
    assert collect_by_id(
        queries.archived_pages(spark, sample_dir), *RESULT_COLUMNS
    ) == expected_records(rows)
