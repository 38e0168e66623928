"""Convert raw columns and lines to labelled examples, and report on their data quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphline.defaults import FOLDS, IMAGE_WIDTH
from glyphline.functions.images import (
    img_validation_status,
    is_valid_img,
    parse_pixels,
    token_count,
)
from glyphline.functions.records import EXAMPLE_RECORD, RecordSchema


def select_label_and_img(
    df: DataFrame, label: str | int = "label", img: str | int = "img"
) -> DataFrame:
    """Select two columns, by name or by position, as ``label`` and ``img``."""
    return df.select(df[label].alias("label"), df[img].alias("img"))


def is_valid_example(width: int = IMAGE_WIDTH) -> Column:
    """Return whether a row has a label and a valid img, as required for training and evaluation."""
    return F.col("label").isNotNull() & is_valid_img(F.col("img"), width)


def parse_imgs(
    df: DataFrame, width: int = IMAGE_WIDTH, strict: bool = False
) -> DataFrame:
    """Add each img's ``verdict``, ``n_tokens`` and ``pixels``. If ``strict``, a malformed token raises an error."""
    img = F.col("img")
    return df.withColumns(
        {
            "verdict": img_validation_status(img, width),
            "n_tokens": token_count(img),
            "pixels": parse_pixels(img, strict),
        }
    )


def wide_to_packed(validated_lines: DataFrame) -> DataFrame:
    """Add ``label`` and ``img`` to validated wide lines, preserving number formatting and skipping missing cells."""
    return validated_lines.withColumns(
        {
            "label": F.expr("nullif(cells[0], '')"),
            "img": F.expr(
                "concat_ws(' ', array_remove(slice(cells, 2, size(cells)), ''))"
            ),
        }
    )


def wide_to_positional(
    validated_lines: DataFrame, width: int = IMAGE_WIDTH
) -> DataFrame:
    """Convert valid wide lines to arrays of ``width`` cells, preserving pixel positions. Missing cells are null."""
    values = validated_lines.filter("verdict = 'ok'").selectExpr(
        "file_path", "try_cast(cells AS array<double>) AS values"
    )
    padded_sql = f"if(size(values) > {width}, values, values || array_repeat(double(NULL), {width}))"
    positional = values.selectExpr(
        "file_path", "values[0] AS label", f"slice({padded_sql}, 2, {width}) AS cells"
    )
    return positional.withColumn(
        "n_missing", F.expr("size(cells) - size(array_compact(cells))")
    )


def profile_wide_columns(
    validated_lines: DataFrame, width: int = IMAGE_WIDTH
) -> DataFrame:
    """Compute each wide column's range, missing count and narrowest type over the valid lines."""
    padded_sql = f"if(size(cells) > {width}, cells, cells || array_repeat('', {width + 1} - size(cells)))"
    cells = validated_lines.filter("verdict = 'ok'").selectExpr(
        f"posexplode({padded_sql}) AS (column_index, cell)"
    )
    # A null placeholder row per column keeps every column in the report, even when no line is valid.
    positions = validated_lines.sparkSession.range(width + 1, numPartitions=1)
    placeholders = positions.selectExpr(
        "int(id) AS column_index", "string(NULL) AS cell"
    )
    return (
        cells.unionByName(placeholders)
        .withColumn(
            "value",
            F.expr(
                "CASE cell WHEN '0' THEN 0d WHEN '' THEN NULL ELSE double(cell) END"
            ),
        )
        .groupBy("column_index")
        .agg(
            F.expr("count(value) AS n_present"),
            F.expr("count(cell) - count(value) AS n_missing"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr(
                "count_if(contains(cell, '.') OR contains(cell, 'e') OR contains(cell, 'E')) AS n_fractional"
            ),
        )
        .withColumn(
            "column_type", F.expr("if(n_missing + n_fractional = 0, 'long', 'double')")
        )
        .drop("n_fractional")
    )


def build_load_report(
    lines: DataFrame, schema: RecordSchema = EXAMPLE_RECORD
) -> DataFrame:
    """Validate lines against a schema and count them by file and validation status."""
    return lines.groupBy(
        "file_path", schema.verdict(F.col("line_text")).alias("verdict")
    ).agg(F.count("*").alias("n_lines"), F.min("line_id").alias("first_line_id"))


def check_training_readiness(
    examples: DataFrame, keys: list[str], folds: int = FOLDS, width: int = IMAGE_WIDTH
) -> DataFrame:
    """Report whether each group has at least two classes, each with at least one valid example per fold."""
    label_counts = (
        examples.withColumn("valid", is_valid_img(F.col("img"), width).cast("int"))
        .groupBy(*keys, "label")
        .agg(F.count("*").alias("n"), F.sum("valid").alias("n_valid"))
        .withColumn(
            "usable", F.expr("if(label IS NOT NULL AND n_valid > 0, n_valid, NULL)")
        )
    )
    return (
        label_counts.groupBy(*keys)
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(if(label IS NULL, n, 0)) AS n_unlabelled"),
            F.expr("sum(n - n_valid) AS n_bad_img"),
            F.expr("coalesce(sum(usable), 0) AS n_usable"),
            F.expr("int(count(usable)) AS n_classes"),
            F.expr("coalesce(min(usable), 0) AS smallest_class"),
        )
        .withColumn("ready", F.expr(f"n_classes >= 2 AND smallest_class >= {folds}"))
    )
