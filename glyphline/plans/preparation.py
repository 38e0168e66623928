"""Data preparation jobs that convert uploaded files into datasets.

Each job reads its input once and returns the path ``<output>/current``. A rerun overwrites that entire directory,
and a failed run leaves it unchanged.
"""

from __future__ import annotations

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphline.defaults import IMAGE_WIDTH
from glyphline.functions.images import parse_pixels, unpack_values
from glyphline.operators.features import wide_to_packed
from glyphline.sources.archives import read_archives
from glyphline.sources.catalog import read_parquet
from glyphline.sources.files import (
    validate_wide_lines,
    read_headed_csv,
    read_lines,
    write_csv,
)
from glyphline.sources.folders import Folder

EXAMPLES_SCHEMA = "row_id bigint, source_kind string, file_path string, label double, pixels array<double>"

_ORIGINS_SCHEMA = "archive_path string, split_name string, item_index int, shape array<int>, digest string"
_REJECTED_LINES_SCHEMA = "file_path string, reason string, line_text string"
_REJECTED_SPLITS_SCHEMA = "archive_path string, split_name string, reason string"


def pack_wide_files(
    spark: SparkSession, source: str, output: str, width: int = IMAGE_WIDTH
) -> str:
    """Convert headerless wide CSV files to CSV with a ``label,img`` header in ``packed/``, plus ``rejected/``."""
    rejection = _side_table_struct(
        "rejected", "file_path", "verdict AS reason", "line_text"
    )
    output_df = wide_to_packed(
        validate_wide_lines(read_lines(spark, source), width)
    ).select(
        F.inline(
            F.array(
                F.when(F.col("verdict") == "ok", _record_struct("packed")).otherwise(
                    rejection
                )
            )
        )
    )
    return _write_outputs(
        output_df, output, "packed", {"rejected": _REJECTED_LINES_SCHEMA}, header=True
    )


def convert_archives(spark: SparkSession, source: str, output: str) -> str:
    """Convert a directory of archives to headerless ``label,img`` CSV under ``csv/split_name=<split>``.

    Also writes two side tables: ``origins/`` holds each record's lineage and image shape, and ``rejected/`` lists
    the files and splits that produced no records.
    """
    origin = _side_table_struct(
        "origins",
        "archive_path",
        "split_name",
        "item_index",
        "shape",
        "md5(label || img) AS digest",
    )
    rejection = _side_table_struct(
        "rejected", "archive_path", "split_name", "verdict AS reason"
    )
    output_structs = F.when(
        F.col("verdict") == "ok", F.array(_record_struct("csv"), origin)
    ).otherwise(F.array(rejection))
    output_df = (
        read_archives(spark, source)
        .withColumns(
            {
                "label": _format_numbers(F.array("label")),
                "img": _format_numbers(F.col("pixels")),
            }
        )
        .select(F.inline(output_structs), "split_name")
    )
    return _write_outputs(
        output_df,
        output,
        "csv",
        {"origins": _ORIGINS_SCHEMA, "rejected": _REJECTED_SPLITS_SCHEMA},
        header=False,
    )


def read_converted(spark: SparkSession, output: str) -> DataFrame:
    """Read the images written by ``convert_archives``, joined with their lineage and shape."""
    csv_df = spark.read.csv(
        f"{output}/current/csv", "label string, img string", recursiveFileLookup=True
    )
    records = (
        csv_df.fillna({"img": ""})
        .distinct()
        .withColumn("digest", F.expr("md5(label || img)"))
    )
    images = records.select(
        "digest",
        F.col("label").cast("double"),
        unpack_values(F.col("img")).alias("pixels"),
    )
    return (
        read_parquet(spark, _ORIGINS_SCHEMA, f"{output}/current/origins")
        .join(images, "digest")
        .drop("digest")
    )


def build_examples(
    spark: SparkSession,
    wide: str,
    packed: str,
    archives: str,
    output: str,
    width: int = IMAGE_WIDTH,
) -> str:
    """Load wide files, packed files with headers and archives into one table, scanning each source once.

    Rows with a finite label and exactly ``width`` finite pixels go to the ``verdict=ok`` partition, which
    ``read_examples`` reads. Invalid rows are partitioned by rejection reason and retain their source lines.
    """
    wide_df = validate_wide_lines(read_lines(spark, wide), width).withColumns(
        {
            "label": F.expr("nullif(cells[0], '')"),
            "pixels": F.expr(
                f"try_cast(array_remove(slice(cells, 2, {width}), '') AS array<double>)"
            ),
        }
    )
    sources = {
        "wide": wide_df,
        "packed": read_headed_csv(spark, packed).withColumn(
            "pixels", parse_pixels(F.col("img"))
        ),
        "archive": read_archives(spark, archives).selectExpr(
            "*", "archive_path AS file_path", "NULL AS line_text"
        ),
    }
    columns = [
        "file_path",
        "line_text",
        "verdict",
        "try_cast(label AS double) AS label",
        "pixels",
    ]
    source_dfs = [
        df.selectExpr(f"'{kind}' AS source_kind", *columns)
        for kind, df in sources.items()
    ]
    combined_df = reduce(DataFrame.union, source_dfs)
    verdict_expr = f"""CASE WHEN verdict != 'ok' THEN verdict
                       WHEN (abs(label) < double('inf')) IS NOT TRUE THEN 'missing_label'
                       WHEN pixels IS NULL OR size(pixels) != {width} THEN 'bad_img'
                       WHEN array_min(pixels) > double('-inf') AND array_max(pixels) < double('inf') THEN 'ok'
                       ELSE 'bad_img' END"""
    output_df = combined_df.withColumn("verdict", F.expr(verdict_expr)).withColumns(
        {
            "row_id": F.monotonically_increasing_id(),
            "line_text": F.expr("if(verdict = 'ok', NULL, line_text)"),
        }
    )
    return (
        Folder(spark, output)
        .replace(output_df.write.partitionBy("verdict").parquet)
        .location
    )


def read_examples(spark: SparkSession, output: str) -> DataFrame:
    """Read the valid examples from the latest ``build_examples`` output."""
    valid_dir = Folder(spark, f"{output}/current/verdict=ok")
    return read_parquet(
        spark, EXAMPLES_SCHEMA, *([valid_dir.location] if valid_dir.exists() else [])
    )


def compute_reconciliation_totals(examples: DataFrame) -> DataFrame:
    """Compute row counts and pixel sums by source and label, to reconcile with the totals reported by uploaders."""
    return examples.groupBy("source_kind", "label").agg(
        F.expr("count(*) AS n_rows"),
        F.expr(
            "sum(aggregate(pixels, 0d, (total, pixel) -> total + pixel)) AS pixel_sum"
        ),
    )


def _format_numbers(numbers: Column) -> Column:
    """Format an array of doubles as a space-separated string, omitting decimals if all values are integers."""
    integers = numbers.try_cast("array<bigint>")
    all_integers = integers.cast("array<double>") == numbers
    return F.when(all_integers, F.array_join(integers, " ")).otherwise(
        F.array_join(numbers, " ")
    )


def _record_struct(folder: str) -> Column:
    return F.expr(f"struct('{folder}' AS folder, label, img)")


def _side_table_struct(folder: str, *fields: str) -> Column:
    """Build a struct for a side table row, with its fields serialized as JSON in ``img``."""
    return F.expr(
        f"struct('{folder}' AS folder, 'note' AS label, to_json(struct({', '.join(fields)})) AS img)"
    )


def _write_outputs(
    df: DataFrame,
    output: str,
    dataset_name: str,
    side_tables: dict[str, str],
    header: bool,
) -> str:
    """Stage all rows in one pass, then move the dataset into place and convert the side tables to Parquet."""
    spark = df.sparkSession

    def write(location: str) -> None:
        with ExitStack() as stack:
            staging_dir = (
                Folder(spark, location).temporary_child("pass", stack) / "rows"
            )
            write_csv(
                df,
                staging_dir.location,
                header,
                partition_by=df.drop("label", "img").columns,
            )
            (staging_dir / f"folder={dataset_name}").create().move_to(
                Folder(spark, f"{location}/{dataset_name}")
            )
            for name, schema in side_tables.items():
                staged_path = (staging_dir / f"folder={name}").create().location
                staged_df = spark.read.csv(
                    staged_path, "label string, img string", header=header, escape='"'
                )
                staged_df.select(
                    F.inline(F.array(F.from_json("img", schema)))
                ).write.parquet(f"{location}/{name}")

    return Folder(spark, output).replace(write).location
