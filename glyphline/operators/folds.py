"""Stratified k-fold assignment without random shuffling.

Each label's rows are assigned to folds in order, in contiguous ranges. Fold sizes differ by at most one, overall and
within a label: taking labels in order of first appearance, remainder rows are distributed round-robin, continuing from
where the previous label stopped.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glyphline.defaults import FOLDS, IMAGE_WIDTH
from glyphline.operators.features import is_valid_example
from glyphline.operators.ordered import PrecedingSum, with_preceding_aggregates
from glyphline.session import broadcast_if_small, materialize


def assign_folds(
    examples: DataFrame,
    folds: int = FOLDS,
    width: int = IMAGE_WIDTH,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the keys, ``row_id``, ``label`` and ``fold`` of valid examples, assigned in ``row_id`` order per key."""
    valid_ids = materialize(
        examples.filter(is_valid_example(width)).select(*keys, "row_id", "label")
    )
    class_stats = _class_sizes_and_offsets(
        valid_ids.selectExpr("*", "1 AS n_rows", "row_id AS first"), keys
    )
    return (
        with_preceding_aggregates(
            valid_ids, [*keys, "label"], ["row_id"], place=PrecedingSum(F.lit(1))
        )
        .join(class_stats, [*keys, "label"])
        .select(*keys, "row_id", "label", _fold_at("place", folds))
    )


def with_fold(
    examples: DataFrame,
    folds: int = FOLDS,
    width: int = IMAGE_WIDTH,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add each valid example's ``fold``. Invalid rows may remain, but their fold is meaningless.

    The images are joined only to the fold boundaries (starting row ids), which take one row per class.
    """
    first_ids = (
        F.expr(f"min(row_id) FILTER (WHERE fold >= {fold})") for fold in range(1, folds)
    )
    boundaries = (
        assign_folds(examples, folds, width, keys)
        .groupBy(*keys, "label")
        .agg(F.array(*first_ids).alias("starts"))
    )
    fold = F.expr("size(filter(starts, start -> start <= row_id)) AS fold")
    return examples.join(broadcast_if_small(boundaries), [*keys, "label"]).select(
        *examples.columns, fold
    )


def with_fold_in_file_order(examples: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Add ``fold`` to the output of ``load_examples``, in file path order. Only per-split counts are sorted."""
    split_keys = ["label", "file_path", "split"]
    counts = examples.groupBy(*split_keys).agg(
        F.count("*").alias("n_rows"), F.min("place").alias("place")
    )
    counts = counts.withColumn("first", F.struct("file_path", "split", "place"))
    offsets = counts.withColumn("n_before", _preceding_row_count(["label"])).join(
        _class_sizes_and_offsets(counts, []), "label"
    )
    offsets = broadcast_if_small(offsets.drop("n_rows", "place", "first"))
    return examples.join(offsets, split_keys).select(
        *examples.columns, _fold_at("n_before + place_in_label", folds)
    )


def _preceding_row_count(keys: Sequence[str]) -> Column:
    return F.sum("n_rows").over(Window.partitionBy(*keys).orderBy("first")) - F.col(
        "n_rows"
    )


def _class_sizes_and_offsets(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each label's ``class_size`` and ``n_earlier``, the row count of the labels that appear before it."""
    class_counts = counts.groupBy(*keys, "label").agg(
        F.sum("n_rows").alias("n_rows"), F.min("first").alias("first")
    )
    return class_counts.select(
        *keys,
        "label",
        F.col("n_rows").alias("class_size"),
        _preceding_row_count(keys).alias("n_earlier"),
    )


def _fold_at(position_sql: str, folds: int) -> Column:
    """Return a row's fold, given a SQL expression for its zero-based position within its label."""
    extra_row_exprs = (
        f"int(pmod({fold} - n_earlier, {folds}) < class_size % {folds})"
        for fold in range(folds)
    )
    fold_ends = accumulate(
        F.expr(f"class_size div {folds} + {extra}") for extra in extra_row_exprs
    )
    return sum(
        (fold_end <= F.expr(position_sql)).cast("int") for fold_end in fold_ends
    ).alias("fold")
