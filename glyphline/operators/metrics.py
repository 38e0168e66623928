"""Classification metrics, computed from confusion counts so that only counts are shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def confusion_counts(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count rows by the keys, ``label`` and ``prediction``, ignoring rows with a null label or prediction."""
    return (
        predictions.filter("label IS NOT NULL AND prediction IS NOT NULL")
        .groupBy(*keys, "label", "prediction")
        .agg(F.count("*").alias("n_rows"))
    )


def with_label_fractions(confusion: DataFrame) -> DataFrame:
    """Add ``label_share``, each confusion matrix cell's count as a fraction of its label's total."""
    return confusion.withColumn(
        "label_share",
        F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("label")),
    )


def class_metrics(confusion: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall and F1 for every true or predicted class. A zero denominator gives 0."""
    class_labels = F.expr(
        "if(label = prediction, array(label), array(label, prediction))"
    )
    return (
        confusion.withColumn("class_label", F.explode(class_labels))
        .groupBy(*keys, "class_label")
        .agg(
            F.expr("sum(if(label = class_label, n_rows, 0)) AS n_true"),
            F.expr("sum(if(prediction = class_label, n_rows, 0)) AS n_predicted"),
            F.expr("sum(if(label = prediction, n_rows, 0)) AS n_correct"),
        )
        .selectExpr(
            "*",
            "n_correct / greatest(n_predicted, 1) AS class_precision",
            "n_correct / greatest(n_true, 1) AS class_recall",
            "2 * n_correct / (n_true + n_predicted) AS f1",
        )
    )


def macro_precision(confusion: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, ``n_classes`` and ``score`` (the unweighted mean of per-class precision) per key."""
    return (
        class_metrics(confusion, keys)
        .groupBy(*keys)
        .agg(
            F.sum("n_true").alias("n_rows"),
            F.expr("int(count(*)) AS n_classes"),
            F.avg("class_precision").alias("score"),
        )
    )


def approximate_quantiles(
    df: DataFrame, key_col: str, value_col: str, probabilities: Sequence[float]
) -> DataFrame:
    """Return one row per key and quantile ``q``, using mergeable sketches with a rank error of at most 0.05%."""
    probabilities_sql = (
        f"array({', '.join(f'{probability}d' for probability in probabilities)})"
    )
    return (
        df.groupBy(key_col)
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(
                f"percentile_approx({value_col}, {probabilities_sql}, 2000) AS values"
            ),
        )
        .selectExpr(
            key_col,
            "n_rows",
            f"inline(arrays_zip({probabilities_sql}, values)) AS (q, value)",
        )
        .select(key_col, "q", "n_rows", "value")
    )
