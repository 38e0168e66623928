"""Train models on labelled events, by full retraining or by online updates."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from glyphline.defaults import C_VALUE, IMAGE_WIDTH
from glyphline.functions.linear import LinearModel, models_from_rows, softmax_loss
from glyphline.functions.matrices import feature_matrix
from glyphline.operators.features import is_valid_example
from glyphline.operators.scoring import with_example_fields
from glyphline.operators.training import FitSpec, TrainingSet
from glyphline.session import broadcast_if_small, create_local_df
from glyphline.sources.registry import FIT_SCHEMA, Registry, make_model_run_id
from glyphline.sources.streams import ReaderGroup
from glyphline.sources.tables import AppendTable

_SOURCE_COUNTS_SCHEMA = "n_file_rows bigint, n_stream_rows bigint"
_UPDATE_SCHEMA = (
    "update_no bigint, model_name string, base_version bigint, class_label bigint, intercept double, "
    "weights array<double>, n_rows bigint, loss_before double, accuracy_before double"
)
_MINI_BATCH_SIZE = 32
# Fraction of gradient noise variance assumed to remain after each step, since later steps correct earlier noise.
_NOISE_DECAY = 0.995


@dataclass(frozen=True)
class OnlineUpdateConfig:
    """Hyperparameters for online weight updates.

    ``penalty_per_row`` is the L1 penalty; the default is equivalent to C = 0.01 on 10,000 rows. That is far below a
    batch's gradient noise, so weights smaller than ``min_evidence`` standard deviations of the noise are also set to 0.
    ``full_scale`` bounds the step size: the effective row norm is at least that of one pixel at this intensity.
    """

    learning_rate: float = 0.5
    penalty_per_row: float = 0.01
    min_evidence: float = 3.0
    full_scale: float = 255.0


def retrain_with_archive(
    registry: Registry,
    training: DataFrame,
    archived: DataFrame,
    model_name: str,
    run_id: str,
    c_value: float = C_VALUE,
    width: int = IMAGE_WIDTH,
) -> DataFrame:
    """Train and register a model version on the union of the training set and archived stream examples.

    Events are included only if their label appears in the valid training rows, so unexpected labels cannot
    create new classes. Returns the registered version with per-class row counts for each source.
    """

    def train() -> DataFrame:
        classes = broadcast_if_small(
            training.filter(is_valid_example(width)).select("label").distinct()
        )
        streamed = archived.selectExpr("double(label) AS value", "img").join(
            classes, F.expr("value = double(label)")
        )
        examples = training.selectExpr("label", "img", "0 AS source").union(
            streamed.selectExpr("label", "img", "1")
        )
        with TrainingSet(examples, F.col("source"), width=width) as dataset:
            [fitted] = dataset.fit([FitSpec(c_value)])
            file_counts = dataset.class_sizes({0})
            stream_counts = dataset.class_sizes({1})
        rows = [
            (*row, file_counts[row[1]], stream_counts[row[1]])
            for row in (fitted.rows(model_name) if fitted else [])
        ]
        return create_local_df(
            registry.spark, rows, f"{FIT_SCHEMA}, {_SOURCE_COUNTS_SCHEMA}"
        )

    return registry.register(
        make_model_run_id(run_id, model_name), train, also=_SOURCE_COUNTS_SCHEMA
    )


def updates_table(spark: SparkSession, location: str) -> AppendTable:
    """Return the table of coefficients after each online update, with one row per class.

    ``loss_before`` and ``accuracy_before`` are evaluated on the update's rows before the model is trained on them.
    """
    return AppendTable(spark, location, _UPDATE_SCHEMA)


def train_online(
    events: DataFrame,
    initial_model: LinearModel,
    updates: AppendTable,
    group: ReaderGroup,
    config: OnlineUpdateConfig = OnlineUpdateConfig(),
) -> StreamingQuery:
    """Train a model in a single pass over labelled events, saving an update after each micro-batch.

    On restart, training resumes from the last saved update and ``initial_model`` is ignored.
    """
    model, update_no = initial_model, 0

    def load_update(saved_update: DataFrame) -> None:
        nonlocal model, update_no
        if len(
            rows := saved_update.withColumnRenamed(
                "base_version", "model_version"
            ).toArrow()
        ):
            model, update_no = models_from_rows(rows)[0], rows["update_no"][0].as_py()

    def train_batch(batch: DataFrame, batch_name: str) -> None:
        load_update(
            updates.append(
                batch_name,
                lambda: _compute_online_update(batch, model, update_no + 1, config),
            )
        )

    load_update(_get_latest_update(updates, initial_model.name))
    labelled = with_example_fields(events).filter(
        F.col("label").cast("double").isin(model.labels.tolist())
    )
    return group.consume(labelled.select("label", "img"), train_batch)


def register_last_update(
    registry: Registry, updates: AppendTable, model_name: str, run_id: str
) -> DataFrame:
    """Register a model's latest online update as a generated version, subject to the usual promotion checks.

    The version inherits the C value of its base version. Nothing is registered if there are no updates.
    """

    def build_fit_df() -> DataFrame:
        base_versions = registry.versions.read().selectExpr(
            "model_name", "model_version AS base_version", "c_value"
        )
        latest = _get_latest_update(updates, model_name).join(
            base_versions, ["model_name", "base_version"], "left"
        )
        fit = latest.select(
            "model_name", "class_label", "intercept", "weights", "c_value", "update_no"
        )
        return fit.fillna({"c_value": C_VALUE})

    return registry.register(
        make_model_run_id(run_id, model_name), build_fit_df, also="update_no bigint"
    )


def _get_latest_update(updates: AppendTable, model_name: str) -> DataFrame:
    model_updates = updates.read().filter(F.col("model_name") == model_name)
    return model_updates.filter(
        F.col("update_no") == model_updates.agg(F.max("update_no")).first()[0]
    )


def _compute_online_update(
    examples: DataFrame, model: LinearModel, update_no: int, config: OnlineUpdateConfig
) -> DataFrame:
    """Run SGD on each partition and average the results, weighted by row count (Zinkevich et al., 2010).

    Averaging does not preserve sparsity, so the accumulated L1 penalty is applied after averaging.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = model
        totals = np.zeros(3)
        shrinkage = 0.0
        variance = np.zeros_like(model.weights)
        for batch in batches:
            features, is_valid = feature_matrix(batch["img"], model.width)
            classes = np.searchsorted(model.labels, batch["label"].to_numpy()[is_valid])
            scores = model.scores(features)
            totals += (
                len(classes),
                softmax_loss(scores, classes)[0],
                np.sum(scores.argmax(axis=1) == classes),
            )
            for start in range(0, len(classes), _MINI_BATCH_SIZE):
                mini_batch = slice(start, start + _MINI_BATCH_SIZE)
                local_model, step_size, step_variance = _step(
                    local_model, features[mini_batch], classes[mini_batch], config
                )
                shrinkage += (
                    step_size * config.penalty_per_row * len(classes[mini_batch])
                )
                variance = _NOISE_DECAY * variance + step_variance
        state = np.concatenate(
            [
                [shrinkage],
                local_model.intercepts,
                local_model.weights.ravel(),
                totals[0] * variance.ravel(),
            ]
        )
        values = np.concatenate([totals, totals[0] * state])
        yield pa.record_batch({"position": np.arange(len(values)), "value": values})

    sums = (
        examples.mapInArrow(train_partition, "position bigint, value double")
        .groupBy("position")
        .agg(F.sum("value"))
    )
    (n_rows, loss, n_correct), weighted_sums = np.split(
        sums.toArrow().sort_by("position")[1].to_numpy(), [3]
    )
    rows = []
    if n_rows:
        (shrinkage,), intercepts, matrices = np.split(
            weighted_sums / n_rows, [1, 1 + len(model.labels)]
        )
        weights, variance = matrices.reshape(2, *model.weights.shape)
        weights = weights - np.clip(weights, -shrinkage, shrinkage)
        weights[np.abs(weights) < config.min_evidence * np.sqrt(variance / n_rows)] = 0
        metrics = (int(n_rows), loss / n_rows, n_correct / n_rows)
        class_coefficients = zip(
            model.labels.tolist(), intercepts.tolist(), weights.tolist()
        )
        rows = [
            (update_no, model.name, model.version, *coefficients, *metrics)
            for coefficients in class_coefficients
        ]
    return create_local_df(examples.sparkSession, rows, _UPDATE_SCHEMA)


def _step(
    model: LinearModel,
    features: np.ndarray,
    classes: np.ndarray,
    config: OnlineUpdateConfig,
) -> tuple[LinearModel, float, np.ndarray]:
    """Take one gradient step and return the updated model, step size and per-weight variance of the step.

    The step size is normalised using the mean squared norm of the rows.
    """
    residuals = softmax_loss(model.scores(features), classes)[1]
    squared_features = features**2
    step_size = config.learning_rate / (
        squared_features.sum() / len(features) + config.full_scale**2
    )
    intercepts = model.intercepts - config.learning_rate / model.width * residuals.sum(
        axis=0
    )
    updated_model = replace(
        model,
        intercepts=intercepts,
        weights=model.weights - step_size * residuals.T @ features,
    )
    return updated_model, step_size, step_size**2 * (residuals**2).T @ squared_features
