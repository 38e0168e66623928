"""Batch scoring queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphline.functions.linear import LinearModel
from glyphline.operators.metrics import approximate_quantiles
from glyphline.operators.scoring import (
    register_sql_function,
    runner_up_score,
    top_classes,
    with_class_scores,
    with_example_fields,
    with_prediction,
)
from glyphline.plans.replay import score_point_in_time
from glyphline.queries.shared import report_with_deployed_model
from glyphline.sources.catalog import read_table


def predict_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed model's prediction for each validation row, or null where ``img`` is invalid."""
    scored_df = report_with_deployed_model(
        spark, data_dir, "validation_examples", with_prediction
    )
    return scored_df.selectExpr("row_id", "label", "float(prediction) AS prediction")


def predict_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the deployed model as ``predict_digit`` and call it from SQL on the training set."""

    def predict_with_sql(examples: DataFrame, model: LinearModel) -> DataFrame:
        register_sql_function(spark, "predict_digit", model)
        return spark.sql(
            "SELECT row_id, predict_digit(label, img) AS prediction FROM {examples}",
            examples=examples,
        )

    return report_with_deployed_model(
        spark, data_dir, "train_examples", predict_with_sql
    )


def predict_top_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most likely classes for each validation row with a valid ``img``."""
    ranked_df = report_with_deployed_model(
        spark, data_dir, "validation_examples", top_classes
    )
    return ranked_df.select("row_id", "class_rank", "class_label", "probability")


def score_as_of_deployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each historical event with the version of its scope's model deployed as of ``stored_at``."""
    events = read_table(spark, data_dir, "example_events").withColumnRenamed(
        "scope_name", "model_name"
    )
    stage_log, weights = (
        read_table(spark, data_dir, name) for name in ("stage_log", "model_weights")
    )
    return score_point_in_time(events, stage_log, weights)


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the top-two score margin per predicted class, to select predictions for manual review."""

    def compute_margin_quantiles(events: DataFrame, model: LinearModel) -> DataFrame:
        margins = with_class_scores(with_example_fields(events), model).select(
            F.col("prediction").cast("float"),
            (F.col("top_score") - runner_up_score()).alias("margin"),
        )
        return approximate_quantiles(
            margins, "prediction", "margin", [0.01, 0.1, 0.5, 0.9]
        )

    return report_with_deployed_model(
        spark, data_dir, "example_events", compute_margin_quantiles
    )
