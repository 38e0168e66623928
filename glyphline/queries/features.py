"""Queries on raw lines, records and datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphline.functions.images import pack_values, unpack_values
from glyphline.functions.records import EXAMPLE_RECORD, RecordSchema
from glyphline.operators.features import (
    build_load_report,
    parse_imgs,
    check_training_readiness,
    select_label_and_img,
    profile_wide_columns,
)
from glyphline.operators.folds import assign_folds
from glyphline.session import create_scratch_dir
from glyphline.sources.archives import expand_archives
from glyphline.sources.catalog import read_table
from glyphline.sources.files import validate_wide_lines, read_typed_csv, write_csv


def scan_array_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the labelled images from the archives in ``array_archives``."""
    return (
        expand_archives(read_table(spark, data_dir, "array_archives"))
        .filter("verdict = 'ok'")
        .drop("verdict")
    )


def select_label_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ``label`` and ``img`` columns used for training."""
    return select_label_and_img(read_table(spark, data_dir, "train_examples"))


def infer_wide_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the wide files: inferred type, value range and missing value count."""
    return profile_wide_columns(
        validate_wide_lines(read_table(spark, data_dir, "wide_lines"))
    )


def csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each packed file that ingestion would accept, and those it would reject by reason."""
    return build_load_report(read_table(spark, data_dir, "packed_lines"))


def pack_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each embedding as packed text and return it with the round-tripped values."""
    packed = read_table(spark, data_dir, "embeddings").withColumn(
        "img", pack_values(F.col("embedding"))
    )
    return packed.select(
        "vec_id", "label", "img", unpack_values(F.col("img"), "float").alias("features")
    )


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the embeddings as headerless ``label,img`` CSV and read the files back."""
    location = f"{create_scratch_dir(spark, 'export')}/csv"
    write_csv(
        select_label_and_img(pack_features(spark, data_dir)), location, header=False
    )
    return read_typed_csv(spark, location).select(
        "label", unpack_values(F.col("img"), "float").alias("features")
    )


def parse_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each training row's ``img`` into pixels, or report why it is invalid."""
    return parse_imgs(read_table(spark, data_dir, "train_examples")).select(
        "row_id", "verdict", "n_tokens", "pixels"
    )


def decode_csv_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each example event into ``label`` and ``img``, or report why its payload is corrupt."""
    decoded = EXAMPLE_RECORD.decode(read_table(spark, data_dir, "example_events"))
    return decoded.select("event_id", "verdict", "label", "img")


def encode_csv_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each text event as a CSV record and return it with the round-tripped fields."""
    schema = RecordSchema(
        {"event_id": "bigint", "scope_name": "string", "message": "string"}
    )
    encoded = read_table(spark, data_dir, "text_events").select(
        schema.encode().alias("payload")
    )
    return encoded.withColumns(schema.fields(F.col("payload"))).select(
        *schema.types, "payload"
    )


def dataset_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each scope has enough training and validation data for stratified 5-fold cross-validation."""
    training, validation = (
        read_table(spark, data_dir, f"{name}_examples").withColumn(
            "dataset_name", F.lit(name)
        )
        for name in ("train", "validation")
    )
    return check_training_readiness(
        training.unionByName(validation), ["dataset_name", "scope_name"]
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid row of the validation set to one of five stratified folds."""
    return assign_folds(read_table(spark, data_dir, "validation_examples"))
