"""A linear classifier and vectorized Arrow UDFs that apply it to packed images."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from glyphline.functions.matrices import (
    iter_feature_slices,
    to_list_array,
    row_groups,
    scatter_with_nulls,
)


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A linear classifier with one intercept and one weight vector per class, in ascending label order."""

    labels: np.ndarray
    intercepts: np.ndarray
    weights: np.ndarray
    name: str | None = None
    version: int | None = None

    @property
    def width(self) -> int:
        return self.weights.shape[1]

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Compute the class scores for each row."""
        # Unlike a BLAS product, einsum sums every row in the same order, so identical images get
        # identical scores regardless of their position in a batch.
        return np.einsum("rp,cp->rc", features, self.weights) + self.intercepts

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the highest-scoring label for each row, breaking ties by the smallest label."""
        return self.labels[self.scores(features).argmax(axis=1)]


def models_from_rows(weights: pa.Table) -> list[LinearModel]:
    """Build a ``LinearModel`` for each model version in the weights table."""
    return models_by_key(weights, []).get((), [])


def models_by_key(
    weights: pa.Table, keys: Sequence[str]
) -> dict[tuple, list[LinearModel]]:
    """Build a ``LinearModel`` for each model version in the weights table, grouped by the ``keys`` columns."""
    grouped_models: dict[tuple, list[LinearModel]] = {}
    if not len(weights):
        return grouped_models
    weights = weights.sort_by("class_label")
    labels = weights["class_label"].to_numpy()
    intercepts = weights["intercept"].to_numpy()
    names = weights["model_name"]
    versions = weights["model_version"]
    matrix = pc.list_flatten(weights["weights"]).to_numpy().reshape(len(weights), -1)
    for key, indices in row_groups(
        weights, list(dict.fromkeys([*keys, "model_name", "model_version"]))
    ):
        name_and_version = names[indices[0]].as_py(), versions[indices[0]].as_py()
        model = LinearModel(
            labels[indices], intercepts[indices], matrix[indices], *name_and_version
        )
        grouped_models.setdefault(key[: len(keys)], []).append(model)
    return grouped_models


def softmax_loss(
    scores: np.ndarray, class_indices: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the summed cross-entropy loss for the true class indices and its gradient with respect to the scores."""
    row_indices = np.arange(len(class_indices))
    shifted = scores - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(shifted)
    exp_sums = exp_scores.sum(axis=1)
    gradient = exp_scores / exp_sums[:, None]
    gradient[row_indices, class_indices] -= 1
    return (
        float(np.sum(np.log(exp_sums) - shifted[row_indices, class_indices])),
        gradient,
    )


def confusion_cells(
    model: LinearModel, features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the label, prediction and row count for each nonzero cell of a batch's confusion matrix."""
    unique_labels, label_indices = np.unique(labels, return_inverse=True)
    n_classes = len(model.labels)
    cells, counts = np.unique(
        label_indices * n_classes + model.scores(features).argmax(axis=1),
        return_counts=True,
    )
    return unique_labels[cells // n_classes], model.labels[cells % n_classes], counts


def make_predict_udf(model: LinearModel) -> Callable[[Column | str], Column]:
    """Create a UDF that maps ``img`` to the predicted label, or null if the image is invalid."""
    return _make_image_udf(
        lambda features: pa.array(model.predict(features)), model.width, "bigint"
    )


def make_multi_predict_udf(
    models: Sequence[LinearModel],
) -> Callable[[Column | str], Column]:
    """Create a UDF that parses ``img`` once and returns an array with one prediction per model."""

    def predict(features: np.ndarray) -> pa.Array:
        return to_list_array(
            np.column_stack([model.predict(features) for model in models])
        )

    return _make_image_udf(predict, models[0].width, "array<bigint>")


def make_class_scores_udf(model: LinearModel) -> Callable[[Column | str], Column]:
    """Create a UDF that maps ``img`` to an array of class scores, or null if the image is invalid."""
    return _make_image_udf(
        lambda features: to_list_array(model.scores(features)),
        model.width,
        "array<double>",
    )


def label_array(model: LinearModel) -> Column:
    """Return the model's labels as an array literal, in the same order as its class scores."""
    return F.expr(f"array({', '.join(f'{label}L' for label in model.labels)})")


def _make_image_udf(
    score_fn: Callable[[np.ndarray], pa.Array], width: int, return_type: str
):
    def score_images(imgs: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                scatter_with_nulls(score_fn(features), mask)
                for features, mask in iter_feature_slices(imgs, width)
            ]
        )

    # Mark the UDF as nondeterministic so Catalyst does not duplicate the call in every filter on its result.
    return F.arrow_udf(score_images, return_type).asNondeterministic()
