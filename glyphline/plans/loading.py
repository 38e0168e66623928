"""Single-pass CSV loading. Invalid rows are written to ``<rejected>/current`` with the rejection reason."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphline.defaults import IMAGE_WIDTH
from glyphline.functions.images import img_validation_status
from glyphline.functions.matrices import (
    iter_feature_slices,
    parsed_images,
    row_groups,
    scatter_with_nulls,
)
from glyphline.operators.features import wide_to_positional
from glyphline.session import materialize
from glyphline.sources.files import (
    validate_wide_lines,
    read_headed_csv,
    read_lines,
    rejected_lines,
)
from glyphline.sources.folders import Folder


def load_wide_csv(
    spark: SparkSession, location: str, rejected: str, width: int = IMAGE_WIDTH
) -> DataFrame:
    """Load ``(file_path, label, cells, n_missing)`` from headerless CSV files with one column per pixel."""
    return wide_to_positional(
        _filter_and_log_rejects(
            validate_wide_lines(read_lines(spark, location), width), rejected
        ),
        width,
    )


def load_headed_csv(spark: SparkSession, location: str, rejected: str) -> DataFrame:
    """Load ``(file_path, label, img)`` from CSV files with ``label`` and ``img`` header columns, in any order."""
    valid_df = _filter_and_log_rejects(read_headed_csv(spark, location), rejected)
    return valid_df.selectExpr("file_path", "try_cast(label AS double) AS label", "img")


def load_examples(
    spark: SparkSession, location: str, rejected: str, width: int = IMAGE_WIDTH
) -> DataFrame:
    """Load rows with an integer ``label`` and a valid ``img`` (stored in parsed form) from CSV files with headers.

    ``file_path``, ``split`` and ``place`` define the row order. ``place_in_label`` is the zero-based row index
    within each split and label.
    """
    label = F.expr("try_cast(try_cast(label AS decimal(38, 18)) AS bigint)")
    line_or_label_error = (
        F.when(F.col("verdict") != "ok", F.col("verdict"))
        .when(F.col("label").isNull(), "missing_label")
        .when(
            ~label.cast("double").eqNullSafe(F.col("label").try_cast("double")),
            "bad_label",
        )
    )
    # Compute the rejection reason only for the few images that fail to parse.
    img_error = F.when(
        F.col("parsed.img").isNull(),
        img_validation_status(F.col("img"), width, missing="missing_img"),
    )
    validated_df = (
        read_headed_csv(spark, location)
        .withColumns({"verdict": line_or_label_error, "label": label})
        .withColumn("parsed", _parse_in_order(width))
        .withColumn("verdict", F.coalesce("verdict", img_error, F.lit("ok")))
        .select("file_path", "line_id.*", "label", "parsed.*", "verdict", "line_text")
    )
    return _filter_and_log_rejects(validated_df, rejected).drop("verdict")


def _parse_in_order(width: int) -> Column:
    """Parse ``img`` and assign ``place_in_label`` where ``verdict`` is null. Assumes tasks read splits in order."""

    def parse_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        counts = Counter()
        for splits, labels, imgs in batches:
            chunks, masks = zip(
                *(
                    (parsed_images(features), valid)
                    for features, valid in iter_feature_slices(imgs, width)
                )
            )
            parsed, valid = pa.concat_arrays(chunks), np.concatenate(masks)
            keys, ordinals = pa.table({"split": splits, "label": labels}).filter(
                valid
            ), np.empty(len(parsed), np.int64)
            for key, row_indices in row_groups(keys, keys.column_names):
                ordinals[row_indices] = counts[key] + np.arange(len(row_indices))
                counts[key] += len(row_indices)
            fields = [
                scatter_with_nulls(values, valid)
                for values in (parsed, pa.array(ordinals))
            ]
            yield pa.StructArray.from_arrays(fields, ["img", "place_in_label"])

    parse_udf = F.arrow_udf(
        parse_batches, "img binary, place_in_label bigint"
    ).asNondeterministic()
    return parse_udf(
        F.xxhash64("file_path", "line_id.split"),
        "label",
        F.expr("if(verdict IS NULL, img, NULL)"),
    )


def _filter_and_log_rejects(validated_df: DataFrame, rejected: str) -> DataFrame:
    """Materialize the validated lines, write the invalid ones to ``rejected`` and return the valid ones."""
    materialized_df = materialize(
        validated_df.withColumn(
            "line_text", F.expr("if(verdict = 'ok', NULL, line_text)")
        )
    )
    Folder(validated_df.sparkSession, rejected).replace(
        rejected_lines(materialized_df).write.parquet
    )
    return materialized_df.filter("verdict = 'ok'").drop("line_text")
