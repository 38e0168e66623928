"""Model training queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glyphline.defaults import C_VALUE, SHARED_MODEL
from glyphline.operators.cross_validation import (
    FOLD_SCORE_SCHEMA,
    compare_penalties,
    cross_validate,
)
from glyphline.plans.retraining import retrain_weekly
from glyphline.plans.training import (
    fit_model,
    refit_with_warm_start,
    train_scope_models,
)
from glyphline.queries.shared import (
    RUN_ID,
    create_scratch_registry,
    create_scratch_scope,
    report_with_deployed_model,
)
from glyphline.session import create_local_df, create_scratch_dir
from glyphline.sources.catalog import read_table_stream, read_table
from glyphline.sources.registry import Registry
from glyphline.streaming.archive import archive_examples, example_archive
from glyphline.streaming.learning import retrain_with_archive

_TRAINING_TABLE = "train_examples"


def train_l1_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier on 64-dimensional embeddings, with weak regularization as their scale is far below pixels'."""
    embeddings = read_table(spark, data_dir, "embeddings")
    coefficients = fit_model(
        embeddings, "embeddings", c_value=10.0, features="embedding", width=64
    )
    return coefficients.select(
        "class_label", "n_rows", "intercept", "weights", "objective"
    )


def cross_val_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stratified five-fold cross-validation on the validation set and return each fold's score."""
    fold_scores = cross_validate(
        read_table(spark, data_dir, "validation_examples"), [C_VALUE]
    )
    return create_local_df(spark, fold_scores, FOLD_SCORE_SCHEMA).select(
        "fold", "n_train", "n_test", "objective", "score"
    )


def select_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cross-validation score and sparsity across three regularization strengths."""
    return compare_penalties(
        read_table(spark, data_dir, _TRAINING_TABLE), [0.001, 0.01, 0.1]
    )


def train_per_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register a new version of each scope's model."""
    coefficients = train_scope_models(
        create_scratch_registry(spark, data_dir),
        read_table(spark, data_dir, _TRAINING_TABLE),
        RUN_ID,
    )
    return coefficients.select(
        "model_name",
        "class_label",
        "model_version",
        "n_rows",
        "intercept",
        "weights",
        "objective",
    )


def warm_start_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on the training set, warm-starting from the deployed version and checkpointing progress."""
    checkpoint_dir = create_scratch_dir(spark, "progress")
    coefficients = report_with_deployed_model(
        spark,
        data_dir,
        _TRAINING_TABLE,
        lambda df, model: refit_with_warm_start(model, df, checkpoint_dir),
    )
    return coefficients.select(
        "class_label", "n_rows", "intercept", "weights", "start_objective", "objective"
    )


def periodic_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty registry with one version of the shared model per week of training examples."""
    registry = Registry(spark, create_scratch_dir(spark, "registry"))
    train_df, validation_df = (
        read_table(spark, data_dir, name)
        for name in (_TRAINING_TABLE, "validation_examples")
    )
    weekly_results = retrain_weekly(registry, train_df, validation_df, SHARED_MODEL)
    return weekly_results.select(
        "week_start", "model_version", "n_train", "objective", "score", "final_stage"
    )


def retrain_from_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stream's examples, then train and register the shared model on them and the training set."""
    scope = create_scratch_scope(spark)
    archive = example_archive(spark, create_scratch_dir(spark, "archive"))
    events = read_table_stream(spark, data_dir, "example_events")
    archive_examples(
        events, archive, scope.stream("rejected"), scope.group("archive")
    ).awaitTermination()
    registry = create_scratch_registry(spark, data_dir)
    train_df = read_table(spark, data_dir, _TRAINING_TABLE)
    coefficients = retrain_with_archive(
        registry, train_df, archive.read(), SHARED_MODEL, RUN_ID
    )
    return coefficients.select(
        "class_label",
        "model_version",
        "n_file_rows",
        "n_stream_rows",
        "intercept",
        "weights",
        "objective",
    )
