"""Reader for ``.npz`` archives, where ``x_<split>`` holds a split's images and ``y_<split>`` holds its labels."""

from __future__ import annotations

import io
import lzma
import math
import tokenize
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from glyphline.functions.matrices import to_list_array
from glyphline.session import create_local_df

_IMAGE_SCHEMA = pa.schema(
    {
        "archive_path": pa.string(),
        "split_name": pa.string(),
        "verdict": pa.string(),
        "item_index": pa.int32(),
        "label": pa.float64(),
        "shape": pa.list_(pa.int32()),
        "pixels": pa.list_(pa.float64()),
    }
)
_VALUES_PER_BATCH = 1 << 21

# Exceptions that the zip reader and NumPy's header parser raise on corrupt input.
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)
_ARRAY_ERRORS = (ValueError, TypeError, SyntaxError, OverflowError, tokenize.TokenError)


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """Recursively read all non-hidden files as archives, regardless of extension; see ``expand_archives``."""
    files_df = spark.read.load(location, "binaryFile", recursiveFileLookup=True)
    # Spark lists empty files but returns no rows for them.
    paths_df = create_local_df(
        spark, zip(files_df.inputFiles()), "file_path string"
    ).select(_normalize_archive_path("file_path"))
    empty_files_df = paths_df.join(
        files_df.select(_normalize_archive_path("_metadata.file_path")),
        "archive_path",
        "left_anti",
    )
    expanded_df = expand_archives(
        files_df.select(
            _normalize_archive_path("_metadata.file_path"),
            F.expr("content AS archive_bytes"),
        )
    )
    return expanded_df.unionByName(
        empty_files_df.withColumn("verdict", F.lit("unreadable_archive")),
        allowMissingColumns=True,
    )


def expand_archives(archives_df: DataFrame) -> DataFrame:
    """Return one row per image with its label, shape, row-major pixels and a ``verdict`` of ``ok``.

    Invalid input produces a single row with the rejection reason: ``unreadable_archive`` for an archive, or
    ``missing_labels``, ``not_numeric`` or ``bad_shape`` for a split. Extra labels and other members are ignored.
    """

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                yield from _read_archive_batches(path.as_py(), content.as_py() or b"")

    return archives_df.select("archive_path", "archive_bytes").mapInArrow(
        expand_partition, from_arrow_schema(_IMAGE_SCHEMA)
    )


class _NpyMember(NamedTuple):
    """A numeric ``.npy`` archive member whose data starts at byte ``offset``."""

    archive: zipfile.ZipFile
    name: str
    shape: tuple[int, ...]
    column_major: bool
    dtype: np.dtype
    offset: int

    def pieces(self, step: int) -> Iterator[np.ndarray]:
        """Yield chunks of up to ``step`` items along the first axis, decompressing one chunk at a time."""
        n_items = self.shape[0]
        values_per_item = math.prod(self.shape[1:])
        bytes_per_value = self.dtype.itemsize
        with self.archive.open(self.name) as stream:
            for start in range(0, n_items, step):
                count = min(step, n_items - start)
                is_strided = self.column_major and count < n_items
                buffer = bytearray()
                for value_index in (
                    range(start, n_items * values_per_item, n_items)
                    if is_strided
                    else [start * values_per_item]
                ):
                    stream.seek(self.offset + value_index * bytes_per_value)
                    buffer += stream.read(
                        count * bytes_per_value * (1 if is_strided else values_per_item)
                    )
                chunk = np.frombuffer(buffer, self.dtype).astype(np.float64)
                yield chunk.reshape(
                    (count, *self.shape[1:]), order="F" if self.column_major else "C"
                )


def _normalize_archive_path(uri_column: str) -> Column:
    """Normalize local file URIs, which Spark reports as either ``file:/`` or ``file:///``."""
    return F.regexp_replace(uri_column, "^file:/+", "file:/").alias("archive_path")


def _read_archive_batches(path: str, content: bytes) -> Iterator[pa.RecordBatch]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        member_names = (
            name for name in archive.namelist() if name.startswith(("x_", "y_"))
        )
        members = {
            name.removesuffix(".npy"): _inspect_member(archive, name)
            for name in member_names
        }
    except _ZIP_ERRORS:
        yield _build_rejection_batch(path, None, "unreadable_archive")
        return

    for split in (name.removeprefix("x_") for name in members if name.startswith("x_")):
        images = members[f"x_{split}"]
        labels = members.get(f"y_{split}")
        if f"y_{split}" not in members:
            yield _build_rejection_batch(path, split, "missing_labels")
        elif images is None or labels is None:
            yield _build_rejection_batch(path, split, "not_numeric")
        elif (
            not images.shape
            or len(labels.shape) != 1
            or labels.shape[0] < images.shape[0]
        ):
            yield _build_rejection_batch(path, split, "bad_shape")
        else:
            yield from _read_split_batches(path, split, images, labels)


def _inspect_member(archive: zipfile.ZipFile, name: str) -> _NpyMember | None:
    """Return the member's metadata, or None if it is not a complete numeric array.

    The member is read to the end so that corruption is detected before any images are emitted.
    """
    npy = np.lib.format
    with archive.open(name) as stream:
        header_buffer = io.BytesIO(stream.read(1 << 16))
        while stream.read(1 << 20):
            pass
        member_size = stream.tell()
    try:
        read_header = (
            npy.read_array_header_1_0
            if npy.read_magic(header_buffer) == (1, 0)
            else npy.read_array_header_2_0
        )
        shape, column_major, dtype = read_header(header_buffer)
    except _ARRAY_ERRORS:
        return None
    is_complete = (
        min(shape, default=0) >= 0
        and header_buffer.tell() + math.prod(shape) * dtype.itemsize <= member_size
    )
    return (
        _NpyMember(archive, name, shape, column_major, dtype, header_buffer.tell())
        if dtype.kind in "iuf" and is_complete
        else None
    )


def _read_split_batches(
    path: str, split: str, images: _NpyMember, labels: _NpyMember
) -> Iterator[pa.RecordBatch]:
    shape = np.array(images.shape[1:], dtype=np.int32)
    n_pixels = math.prod(images.shape[1:])
    batch_size = max(1, _VALUES_PER_BATCH // max(1, n_pixels))
    for batch_index, (pixels, batch_labels) in enumerate(
        zip(images.pieces(batch_size), labels.pieces(batch_size))
    ):
        count = len(pixels)
        constant_columns = [pa.repeat(value, count) for value in (path, split, "ok")]
        item_indices = np.arange(count, dtype=np.int32) + batch_index * batch_size
        list_columns = [
            to_list_array(np.tile(shape, (count, 1))),
            to_list_array(pixels.reshape(count, n_pixels)),
        ]
        yield pa.record_batch(
            [*constant_columns, item_indices, batch_labels[:count], *list_columns],
            schema=_IMAGE_SCHEMA,
        )


def _build_rejection_batch(
    path: str, split: str | None, verdict: str
) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [{"archive_path": path, "split_name": split, "verdict": verdict}], _IMAGE_SCHEMA
    )
