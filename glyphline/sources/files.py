"""Read, write and validate text and CSV files.

Files are read as DataFrames of ``(file_path, line_id, line_text)``, which Spark splits across
tasks. The ``validate_*`` functions add a ``verdict`` to each line so that jobs can quarantine
invalid lines. They also work on lines that are already stored in a table.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glyphline.defaults import IMAGE_WIDTH
from glyphline.functions.numbers import (
    NUMBER,
    SMALL_NUMBER,
    is_number,
    all_finite_as_float32,
)
from glyphline.functions.records import (
    EXAMPLE_RECORD,
    RecordSchema,
    has_valid_quoting,
    split_fields,
    undouble_quotes,
)
from glyphline.session import (
    BROADCAST_ROWS,
    broadcast_if_small,
    has_at_most_rows,
    transfer_to_session,
    materialize,
    get_shuffle_partitions,
    create_child_session,
)
from glyphline.sources.catalog import create_file_stream_reader, to_stream_path
from glyphline.sources.folders import Folder
from glyphline.sources.task_files import open_file, read_files, tasks_can_open

# Missing-value markers in wide files, in addition to the empty string.
MISSING_CELLS = ("NaN", "nan", "NA", "NULL")

# File extensions that Spark's text reader decompresses.
_COMPRESSED_SUFFIX_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|lzo|snappy|zst|zstd)\z"
_GLOB_METACHAR_PATTERN = r"[\\*?\[\]{}]"

SMALL_FILE_BYTES = 1 << 20
_MAX_BUFFER_BYTES = 2 << 20
# Spark's default of 4 MB limits each task to 32 files, no matter how small they are.
_OPEN_COST_BYTES = 16 << 10
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_ORIGIN_COLUMNS = ["file_path", "modified_at"]


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Recursively read the files at a location, one row per line. Lines end at LF, CRLF or CR.

    ``line_id`` orders lines within a file and consists of the split offset and the position in that split.
    Split boundaries depend on the cluster, so ids are only comparable within a single scan.
    """
    return _as_lines(spark.read.text(location, recursiveFileLookup=True))


def stream_file_paths(spark: SparkSession, location: str) -> DataFrame:
    """Stream one row per file at or below a location, for ``read_numbered_lines``. No files are opened."""
    files_df = create_file_stream_reader(_create_reader_session(spark)).load(
        to_stream_path(spark, location), "binaryFile", _FILE_SCHEMA
    )
    is_direct = _is_directly_readable(spark, location) & (
        F.col("length") <= SMALL_FILE_BYTES
    )
    modified_at = F.col("_metadata.file_modification_time").alias("modified_at")
    return transfer_to_session(
        spark,
        files_df.select(
            "path", "_metadata.file_path", modified_at, is_direct.alias("is_direct")
        ),
    )


def read_numbered_lines(batch_df: DataFrame) -> DataFrame:
    """Read a ``stream_file_paths`` batch as ``(file_path, modified_at, line_no, line_text)``, numbered from 1 per file.

    Spark's text reader spends far longer opening a small file than reading it, so tasks read those directly in one pass.
    The text reader handles the rest: large files (which it splits), compressed files and storage that tasks cannot open.
    """
    direct_files_df = batch_df.filter("is_direct")
    fallback_files_df = batch_df.filter("NOT is_direct")
    direct_lines_df = (
        direct_files_df.mapInArrow(
            _read_small_files,
            "file_path string, modified_at timestamp, lines array<binary>",
        )
        .selectExpr(*_ORIGIN_COLUMNS, "posexplode(lines) AS (place, line)")
        .selectExpr(
            *_ORIGIN_COLUMNS, "place + 1L AS line_no", "string(line) AS line_text"
        )
    )
    escaped_paths = [
        re.sub(_GLOB_METACHAR_PATTERN, r"\\\g<0>", path)
        for (path,) in fallback_files_df.select("path").collect()
    ]
    if not escaped_paths:
        return direct_lines_df
    fallback_lines_df = _number_lines_by_split(batch_df.sparkSession, escaped_paths)
    return (
        fallback_lines_df
        if direct_files_df.isEmpty()
        else fallback_lines_df.union(direct_lines_df)
    )


def read_headers(spark: SparkSession, location: str) -> DataFrame:
    """Return ``(file_path, header)`` for each file at or below a location, reading only its first bytes.

    Files that tasks cannot read directly (compressed or on unsupported storage) fall back to a full scan.
    """

    def read_first_lines(paths: pa.Array) -> pa.Array:
        return pa.array(map(_read_first_line, paths.to_pylist()), pa.binary())

    is_direct = _is_directly_readable(spark, location)
    direct_files_df = spark.read.load(
        location, "binaryFile", recursiveFileLookup=True
    ).filter(is_direct)
    header = (
        F.arrow_udf(read_first_lines, "binary")("path").cast("string").alias("header")
    )
    fallback_df = spark.read.text(location, recursiveFileLookup=True).filter(~is_direct)
    return direct_files_df.select("_metadata.file_path", header).union(
        _extract_headers(_as_lines(fallback_df))
    )


def read_typed_csv(
    spark: SparkSession,
    location: str,
    record_schema: RecordSchema = EXAMPLE_RECORD,
    strict: bool = True,
) -> DataFrame:
    """Read headerless CSV with a declared schema. Corrupt lines raise an error if ``strict`` and are flagged otherwise."""
    return record_schema.decode(read_lines(spark, location), "line_text", strict)


def read_headed_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read CSV files that each have their own header row; see ``validate_headed_lines``."""
    return validate_headed_lines(
        read_lines(spark, location), read_headers(spark, location)
    )


def write_csv(
    df: DataFrame, location: str, header: bool, partition_by: Sequence[str] = ()
) -> None:
    """Write new CSV files in the dialect that this module's readers expect, preserving whitespace."""
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.csv(
        location,
        header=header,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with the rejection reason."""
    return validated_df.filter("verdict != 'ok'").selectExpr(
        "file_path", "verdict AS reason", "line_text"
    )


def validate_wide_lines(lines_df: DataFrame, width: int = IMAGE_WIDTH) -> DataFrame:
    """Validate lines that contain a label followed by one cell per pixel. Empty lines are skipped.

    The verdict is ``ok``, ``bad_quoting``, ``too_many_cells`` or ``bad_cell``; a line with too few cells is ``ok``.
    For valid lines, ``cells`` holds the text of each cell, with an empty string for missing values.
    """
    line = F.col("line_text")
    missing_pattern = "|".join(MISSING_CELLS)
    cleaned_line = F.when(line.rlike(r"\A(?>[0-9,.]*)\z"), line).otherwise(
        F.regexp_replace(line, f'"|{missing_pattern}', "")
    )
    cells = F.split(cleaned_line, ",")

    def all_cells_match(number_pattern: str) -> Column:
        cell_pattern = f'(?:{number_pattern}|{missing_pattern}|"(?:{number_pattern}|{missing_pattern})?")?'
        return line.rlike(
            rf"\A(?:0,|[0-9]{{1,9}}+,|{cell_pattern},){{0,{width}}}+{cell_pattern}\z"
        )

    verdict = (
        F.when(
            all_cells_match(SMALL_NUMBER)
            | (all_cells_match(NUMBER) & all_finite_as_float32(cells)),
            "ok",
        )
        .when(~has_valid_quoting(line), "bad_quoting")
        .when(F.size(split_fields(line)) > width + 1, "too_many_cells")
        .otherwise("bad_cell")
    )
    return lines_df.filter(line != "").withColumns({"verdict": verdict, "cells": cells})


def validate_headed_lines(
    lines_df: DataFrame, headers_df: DataFrame | None = None
) -> DataFrame:
    """Validate lines against each file's header row and extract ``label`` and ``img`` as strings.

    If a header omits or duplicates either column, every line in the file is marked ``bad_header``. Otherwise the
    header and any repeats of it are skipped, and each line is ``ok``, ``bad_quoting``, ``field_count`` or
    ``bad_label``. Pass ``headers_df`` from ``read_headers`` to avoid scanning the lines for headers.
    """
    line, fields = F.col("line_text"), F.col("fields")
    parsed_df = (
        _with_layout(
            lines_df, _extract_headers(lines_df) if headers_df is None else headers_df
        ).filter("NOT header_ok OR md5(line_text) != header_digest")
        # Use a generator to split each line only once; a projection would be inlined into every filter on a field.
        .withColumn("fields", F.explode(F.array(split_fields(line))))
    )
    label, img = (
        F.nullif(F.try_element_at(fields, position_column), F.lit(""))
        for position_column in ("label_at", "img_at")
    )
    verdict = (
        F.when(~F.col("header_ok"), "bad_header")
        .when(~has_valid_quoting(line), "bad_quoting")
        .when(F.size(fields) != F.col("n_fields"), "field_count")
        .when(~is_number(label), "bad_label")
        .otherwise("ok")
    )
    new_columns = {"verdict": verdict, "label": label, "img": undouble_quotes(img)}
    return parsed_df.withColumns(new_columns).select(*lines_df.columns, *new_columns)


def _as_lines(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path",
        "struct(_metadata.file_block_start AS split, monotonically_increasing_id() AS place) AS line_id",
        "value AS line_text",
    )


def _create_reader_session(spark: SparkSession) -> SparkSession:
    """Create a session that lists and reads many small files per task and splits files consistently across scans.

    A file scan is planned with the config of the session that created its DataFrame, regardless of where or when it runs.
    """
    settings = {
        "spark.sql.files.openCostInBytes": str(_OPEN_COST_BYTES),
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            4 * get_shuffle_partitions(spark)
        ),
    }
    return create_child_session(spark, settings)


def _is_directly_readable(spark: SparkSession, location: str) -> Column:
    return ~F.col("_metadata.file_name").rlike(
        _COMPRESSED_SUFFIX_PATTERN
    ) & tasks_can_open(Folder(spark, location).uri)


def _read_small_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each file's path, modification time and lines, flushing when the buffer reaches ``_MAX_BUFFER_BYTES``."""
    for batch in batches:
        buffer, n_bytes = [], 0
        for end, content in enumerate(read_files(batch["path"].to_pylist()), 1):
            buffer.append(content.removeprefix(codecs.BOM_UTF8).splitlines())
            n_bytes += len(content)
            if n_bytes >= _MAX_BUFFER_BYTES or end == len(batch):
                file_metadata = batch.select(_ORIGIN_COLUMNS)[end - len(buffer) : end]
                yield file_metadata.append_column(
                    "lines", pa.array(buffer, pa.list_(pa.binary()))
                )
                buffer, n_bytes = [], 0


def _number_lines_by_split(spark: SparkSession, escaped_paths: list[str]) -> DataFrame:
    """Assign line numbers from per-split counts computed in a first pass, without sorting or shuffling the lines."""
    text_df = _create_reader_session(spark).read.text(
        escaped_paths, recursiveFileLookup=True
    )
    metadata_exprs = (
        "_metadata.file_path",
        "_metadata.file_modification_time AS modified_at",
    )
    lines_df = transfer_to_session(
        spark,
        text_df.selectExpr(
            *metadata_exprs, "_metadata.file_block_start AS split", "value AS line_text"
        ),
    )
    lines_df = lines_df.withColumn("place", F.monotonically_increasing_id())
    splits_df = lines_df.groupBy("file_path", "split").agg(
        F.count("*").alias("n_lines"), F.max("place").alias("last_place")
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("split")
    )
    offsets_df = broadcast_if_small(
        splits_df.select(
            "file_path", "split", (last_line_no - F.col("last_place")).alias("shift")
        )
    )
    return lines_df.join(offsets_df, ["file_path", "split"]).selectExpr(
        *_ORIGIN_COLUMNS, "place + shift AS line_no", "line_text"
    )


def _extract_headers(lines_df: DataFrame) -> DataFrame:
    return lines_df.groupBy("file_path").agg(
        F.min_by("line_text", "line_id").alias("header")
    )


def _read_first_line(path: str) -> bytes:
    buffer = bytearray()
    with open_file(path) as file:
        while (chunk := file.read(4096)) and not (
            newline_match := re.search(rb"[\r\n]", chunk)
        ):
            buffer += chunk
    return bytes(
        buffer + chunk[: newline_match.start()] if chunk else buffer
    ).removeprefix(codecs.BOM_UTF8)


def _with_layout(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Join each file's header layout to its lines, keeping each split's lines together and ordered even after a shuffle."""
    layouts_df = materialize(_parse_header_layouts(headers_df))
    if has_at_most_rows(layouts_df, BROADCAST_ROWS):
        return lines_df.join(F.broadcast(layouts_df), "file_path")
    return lines_df.join(layouts_df.hint("merge"), "file_path").sortWithinPartitions(
        "file_path", "line_id"
    )


def _parse_header_layouts(headers_df: DataFrame) -> DataFrame:
    """Return one fixed-size row per file with the positions of ``label`` and ``img`` in its header."""
    header = F.col("header")
    return headers_df.withColumns(
        {"names": split_fields(header), "sound": has_valid_quoting(header)}
    ).selectExpr(
        "file_path",
        "md5(header) AS header_digest",
        "sound AND array_sort(filter(names, name -> name IN ('label', 'img'))) = array('img', 'label') AS header_ok",
        "size(names) AS n_fields",
        "int(nullif(array_position(names, 'label'), 0)) AS label_at",
        "int(nullif(array_position(names, 'img'), 0)) AS img_at",
    )
