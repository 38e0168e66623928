"""Queries that evaluate stored models on labelled data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphline.defaults import GATE_MARGIN, SHARED_MODEL
from glyphline.operators import calibration, diagnostics, gate, metrics
from glyphline.operators.bootstrap import bootstrap_gain
from glyphline.operators.pixels import blanking_effects
from glyphline.operators.scoring import with_prediction
from glyphline.queries.shared import (
    PLACEHOLDER_MODEL,
    load_deployed_and_candidate,
    report_with_deployed_model,
)
from glyphline.sources.catalog import read_table

_VALIDATION_TABLE = "validation_examples"


def macro_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's macro precision on each scope's validation rows."""
    scored = report_with_deployed_model(
        spark, data_dir, _VALIDATION_TABLE, with_prediction
    )
    return metrics.macro_precision(
        metrics.confusion_counts(scored, ["scope_name"]), ["scope_name"]
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's confusion matrix as counts and fractions of each true label."""
    scored = report_with_deployed_model(
        spark, data_dir, _VALIDATION_TABLE, with_prediction
    )
    return metrics.with_label_fractions(
        metrics.confusion_counts(scored)
    ).withColumnRenamed("prediction", "predicted_label")


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's precision, recall and F1 for each class."""
    scored = report_with_deployed_model(
        spark, data_dir, _VALIDATION_TABLE, with_prediction
    )
    return metrics.class_metrics(metrics.confusion_counts(scored))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the deployed model's mean confidence with its accuracy in ten confidence bins."""
    return report_with_deployed_model(
        spark, data_dir, _VALIDATION_TABLE, calibration.confidence_bins
    )


def fit_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the temperature that best calibrates the deployed model's probabilities."""
    return report_with_deployed_model(
        spark, data_dir, _VALIDATION_TABLE, calibration.best_temperature
    )


def class_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest AUC for each of the deployed model's classes."""
    return report_with_deployed_model(
        spark, data_dir, _VALIDATION_TABLE, diagnostics.one_against_rest_auc
    )


def confident_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed model's 20 most confident misclassifications for each label."""
    return report_with_deployed_model(
        spark, data_dir, _VALIDATION_TABLE, diagnostics.worst_errors
    )


def pixel_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of the deployed model's predictions change when each pixel is set to zero."""
    return report_with_deployed_model(
        spark, data_dir, _VALIDATION_TABLE, blanking_effects
    )


def bootstrap_score_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for the shared model's candidate score minus its deployed score."""
    examples = read_table(spark, data_dir, _VALIDATION_TABLE)
    models = load_deployed_and_candidate(spark, data_dir)
    return (
        bootstrap_gain(examples, *models)
        if models
        else bootstrap_gain(examples.limit(0), PLACEHOLDER_MODEL, PLACEHOLDER_MODEL)
    )


def training_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each stored version of the shared model on the current training set, to decide whether to retrain."""
    versions, weights = (
        read_table(spark, data_dir, name).filter(F.col("model_name") == SHARED_MODEL)
        for name in ("model_versions", "model_weights")
    )
    examples = read_table(spark, data_dir, "train_examples").withColumn(
        "model_name", F.lit(SHARED_MODEL)
    )
    return diagnostics.check_optimality(examples, versions, weights).drop("model_name")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's candidate with its deployed version and include the promotion gate's decision."""
    stage_log, weights = (
        read_table(spark, data_dir, name) for name in ("stage_log", "model_weights")
    )
    return gate.compare_candidate_to_deployed(
        read_table(spark, data_dir, _VALIDATION_TABLE), stage_log, weights
    )


def version_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each model's stored versions by their score on the current validation set."""
    return gate.build_leaderboard(
        _version_scores(spark, data_dir), read_table(spark, data_dir, "stage_log")
    )


def replay_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each model's promotion outcome under the default gate margin and two stricter margins."""
    return gate.replay_gate(_version_scores(spark, data_dir), [GATE_MARGIN, 0.05, 0.0])


def _version_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return gate.score_versions(
        read_table(spark, data_dir, _VALIDATION_TABLE),
        read_table(spark, data_dir, "model_weights"),
    )
