"""Single-model scoring. All transformations are shuffle-free and support streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphline.defaults import IMAGE_WIDTH
from glyphline.functions.images import img_validation_status
from glyphline.functions.linear import (
    LinearModel,
    make_class_scores_udf,
    label_array,
    make_predict_udf,
)
from glyphline.functions.numbers import is_number_list
from glyphline.functions.records import EXAMPLE_RECORD


def with_example_fields(events: DataFrame) -> DataFrame:
    """Add ``label`` and ``img`` from each event's payload. ``img`` is valid if and only if the event is scorable.

    Extra fields and malformed quotes are left in ``img``, which invalidates it without a separate check.
    """
    payload = F.col("payload")
    img = EXAMPLE_RECORD.unchecked_last_field(payload)
    return events.withColumns(
        {"label": EXAMPLE_RECORD.field(payload, "label"), "img": img}
    )


def scoring_status(payload: Column, width: int = IMAGE_WIDTH) -> Column:
    """Return ``ok`` if an event can be scored, otherwise the validation error for its record or image."""
    img_status = img_validation_status(
        EXAMPLE_RECORD.field(payload, "img"), width, missing="missing_img"
    )
    return (
        F.when(
            is_number_list(EXAMPLE_RECORD.unchecked_last_field(payload), width), "ok"
        )
        .when(EXAMPLE_RECORD.accepts(payload), img_status)
        .otherwise(EXAMPLE_RECORD.verdict(payload))
    )


def with_prediction(rows: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``prediction``: the label of the highest-scoring class, or null if ``img`` is invalid."""
    return rows.withColumn("prediction", make_predict_udf(model)("img"))


def with_class_scores(rows: DataFrame, model: LinearModel) -> DataFrame:
    """Filter to rows with a valid ``img`` and add ``classes``, ``scores``, ``top_score`` and ``prediction``."""
    return (
        rows.withColumn("scores", make_class_scores_udf(model)("img"))
        .filter("scores IS NOT NULL")
        .withColumns(
            {"classes": label_array(model), "top_score": F.array_max("scores")}
        )
        .withColumn(
            "prediction", F.expr("classes[int(array_position(scores, top_score)) - 1]")
        )
    )


def softmax_denominator() -> Column:
    """Return the softmax denominator for ``with_class_scores`` rows, subtracting the top score to avoid overflow."""
    return F.expr(
        "aggregate(scores, 0d, (total, score) -> total + exp(score - top_score))"
    )


def runner_up_score() -> Column:
    """Return the second-highest score for ``with_class_scores`` rows, or the top score if there is only one class."""
    return F.expr("coalesce(get(sort_array(scores, false), 1), top_score)")


def top_classes(rows: DataFrame, model: LinearModel, count: int = 3) -> DataFrame:
    """Return one row for each of an image's top ``count`` classes, with its rank and softmax probability."""
    ranking = "sort_array(zip_with(scores, classes, (score, class) -> struct(-score AS cost, class)))"
    return (
        with_class_scores(rows, model)
        .withColumn("total", softmax_denominator())
        .selectExpr(
            *rows.columns,
            "top_score",
            "total",
            f"posexplode(slice({ranking}, 1, {count})) AS (place, ranked)",
        )
        .selectExpr(
            *rows.columns,
            "place + 1 AS class_rank",
            "ranked.class AS class_label",
            "exp(-ranked.cost - top_score) / total AS probability",
        )
    )


def register_sql_function(spark: SparkSession, name: str, model: LinearModel) -> None:
    """Register the model as the temporary SQL function ``name(label FLOAT, img STRING) RETURNS FLOAT``.

    The label is accepted so that callers can pass a whole example record. It never affects the result.
    """
    if not name.isidentifier():
        raise ValueError(f"{name!r} cannot name a SQL function.")
    spark.udf.register(f"{name}_of_img", make_predict_udf(model))
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(label FLOAT, img STRING) RETURNS FLOAT "
        f"RETURN float({name}_of_img(img))"
    )
