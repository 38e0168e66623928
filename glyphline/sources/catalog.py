"""Schemas and readers for the tables in a data directory, each stored as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from glyphline.session import create_local_df
from glyphline.sources.folders import Folder

ENVELOPE_SCHEMA = (
    "event_id bigint, scope_name string, sent_at timestamp_ntz, stored_at timestamp_ntz"
)
_EXAMPLES_SCHEMA = "row_id bigint, scope_name string, collected_at timestamp_ntz, label bigint, img string"
_LINES_SCHEMA = "line_id bigint, file_path string, line_text string"
_VERSION_KEY_SCHEMA = "model_name string, model_version bigint"

SCHEMAS = {
    "example_events": f"{ENVELOPE_SCHEMA}, payload string",
    "text_events": f"{ENVELOPE_SCHEMA}, message string",
    "reader_commits": (
        "commit_id bigint, scope_name string, group_name string, last_event_id bigint, committed_at timestamp_ntz"
    ),
    "train_examples": _EXAMPLES_SCHEMA,
    "validation_examples": _EXAMPLES_SCHEMA,
    "wide_lines": _LINES_SCHEMA,
    "packed_lines": _LINES_SCHEMA,
    "array_archives": "archive_id bigint, archive_path string, archive_bytes binary",
    "model_versions": f"{_VERSION_KEY_SCHEMA}, model_path string, c_value double, saved_at timestamp_ntz",
    "model_weights": f"{_VERSION_KEY_SCHEMA}, class_label bigint, intercept double, weights array<double>",
    "stage_log": f"log_id bigint, {_VERSION_KEY_SCHEMA}, stage string, logged_at timestamp_ntz",
    "report_lines": "line_id bigint, model_name string, line_text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "documents": "doc_id bigint, text string",
}

# Cap the micro-batch size so that a failure during a large backlog requires little reprocessing.
_BATCH_BYTES_PER_CORE = 512 << 20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return read_parquet(spark, SCHEMAS[table_name], f"{data_dir}/{table_name}.parquet")


def read_table_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a table's existing rows, followed by the rows of any files added later."""
    return (
        create_file_stream_reader(spark)
        .schema(SCHEMAS[table_name])
        .parquet(to_stream_path(spark, f"{data_dir}/{table_name}.parquet"))
    )


def read_parquet(spark: SparkSession, schema: str, *locations: str) -> DataFrame:
    """Recursively read all non-hidden Parquet files. Return an empty DataFrame if no locations are given."""
    if not locations:
        return create_local_df(spark, [], schema)
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(*locations)
    )


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that reads non-hidden files recursively in size-limited micro-batches."""
    max_batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    # A file renamed into place keeps its modification time, so files must never be skipped based on age.
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=max_batch_bytes,
        maxFileAge="36500d",
    )


def to_stream_path(spark: SparkSession, location: str) -> str:
    """Convert a single-file path to a glob that the file stream source accepts. Directory paths are unchanged."""
    parent, separator, name = location.rpartition("/")
    return (
        f"{parent}{separator}{{{name}}}"
        if Folder(spark, location).is_file()
        else location
    )
