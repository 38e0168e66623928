"""Simple, unoptimised reference implementations to test the library against."""

from __future__ import annotations

import io
import re
import zipfile
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def is_number(text: str) -> bool:
    numeric_match = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
    )
    with np.errstate(over="ignore"):
        return bool(numeric_match and np.isfinite(np.float32(text)))


def pixels(img: str | None, width: int = 196) -> list[float] | None:
    tokens = (img or "").split(" ")
    return (
        [float(token) for token in tokens]
        if len(tokens) == width and all(map(is_number, tokens))
        else None
    )


def parse_csv_fields(line: str) -> list[str] | None:
    """Parse a CSV record into fields, one character at a time. Return None if its quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else "quoted"
            fields[-1] += character if state == "quoted" else ""
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character in '"\r\n' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + character, "bare"
    return None if state == "quoted" else fields


def extract_valid_examples(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Return the pixels and labels of the valid rows, ordered by ``row_id``."""
    valid_rows = [
        row
        for row in sorted(rows, key=lambda row: row["row_id"])
        if row["label"] is not None and pixels(row["img"])
    ]
    return np.array([pixels(row["img"]) for row in valid_rows]).reshape(
        -1, 196
    ), np.array([row["label"] for row in valid_rows])


def archive_images(content: bytes | None) -> list[tuple]:
    """Return (split, index, label, shape, pixels) for each image in the valid splits of an NPZ archive."""
    if not zipfile.is_zipfile(io.BytesIO(content or b"")):
        return []
    members = np.load(io.BytesIO(content), allow_pickle=True)
    images = []
    for split in (
        name[2:]
        for name in members
        if name.startswith("x_") and f"y_{name[2:]}" in members
    ):
        x = members[f"x_{split}"]
        y = members[f"y_{split}"]
        if (
            x.dtype.kind in "iuf"
            and y.dtype.kind in "iuf"
            and y.ndim == 1
            and len(y) >= len(x)
        ):
            for index, image in enumerate(x):
                images.append(
                    (
                        split,
                        index,
                        float(y[index]),
                        list(image.shape),
                        [float(v) for v in image.flatten()],
                    )
                )
    return images


def assign_stratified_folds(labels: np.ndarray, n_folds: int = 5) -> np.ndarray:
    """Allocate fold sizes round-robin, class by class, then assign each class's rows to its folds in order."""
    fold_ids = np.zeros(len(labels), dtype=int)
    offset = 0
    for label, class_size in Counter(labels.tolist()).items():
        fold_ids[labels == label] = np.sort(
            np.arange(offset, offset + class_size) % n_folds
        )
        offset += class_size
    return fold_ids


def macro_precision(labels: np.ndarray, predictions: np.ndarray) -> float:
    classes = np.union1d(labels, predictions)
    return float(
        np.mean(
            [
                np.mean(labels[predictions == c] == c) if c in predictions else 0
                for c in classes
            ]
        )
    )


def log_softmax(scores: np.ndarray) -> np.ndarray:
    shifted = scores - scores.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


class Classifier:
    """A reference linear classifier, loaded from result rows or fitted by ``Classifier.minimiser``."""

    def __init__(self, labels, intercepts, weights):
        self.labels = np.array(labels)
        self.intercepts = np.array(intercepts)
        self.weights = np.array(weights)

    @classmethod
    def from_rows(cls, rows) -> Classifier:
        return cls(
            *zip(
                *sorted(
                    (row["class_label"], row["intercept"], row["weights"])
                    for row in rows
                )
            )
        )

    @classmethod
    def minimiser(
        cls, features: np.ndarray, labels: np.ndarray, c_value: float, steps: int = 3000
    ) -> Classifier:
        """Fit by accelerated proximal gradient descent (FISTA), without second-order information."""
        classes = np.unique(labels)
        feature_means = features.mean(axis=0)
        varying_cols = np.flatnonzero(features.std(axis=0))
        scale = np.abs(features - feature_means).max() or 1.0
        design = np.column_stack(
            [
                (features - feature_means)[:, varying_cols] / scale,
                np.ones(len(features)),
            ]
        )
        step_size = 2 / np.linalg.norm(design, 2) ** 2
        threshold = np.append(
            np.full(len(varying_cols), step_size / (c_value * scale)), 0
        )
        coefs = lookahead = np.zeros((len(classes), design.shape[1]))
        for iteration in range(steps):
            updated = (
                lookahead
                - step_size
                * (
                    np.exp(log_softmax(design @ lookahead.T))
                    - (labels[:, None] == classes)
                ).T
                @ design
            )
            thresholded = np.sign(updated) * np.maximum(np.abs(updated) - threshold, 0)
            lookahead = thresholded + iteration / (iteration + 3) * (
                thresholded - coefs
            )
            coefs = thresholded
        weights = np.zeros((len(classes), features.shape[1]))
        weights[:, varying_cols] = coefs[:, :-1] / scale
        return cls(classes, coefs[:, -1] - weights @ feature_means, weights)

    def predict(self, features: np.ndarray) -> np.ndarray:
        return self.labels[
            np.argmax(features @ self.weights.T + self.intercepts, axis=1)
        ]

    def objective(
        self, features: np.ndarray, labels: np.ndarray, c_value: float
    ) -> float:
        losses = -log_softmax(features @ self.weights.T + self.intercepts)[
            labels[:, None] == self.labels
        ]
        return float(c_value * losses.sum() + np.abs(self.weights).sum())


def objective_lower_bound(
    features: np.ndarray, labels: np.ndarray, c_value: float, size_limit: float
) -> float:
    """Return a lower bound on the objective when some row norms are too large for ``Classifier.minimiser``.

    Fitting with norms clipped to ``size_limit`` gives a tangent plane to each row's loss. The true loss of an
    outlier row is bounded below by the plane with the same slope through the origin.
    """
    norms = np.linalg.norm(features, axis=1)
    clipped = features * (size_limit / np.maximum(norms, size_limit))[:, None]
    is_outlier = norms > size_limit
    model = Classifier.minimiser(clipped, labels, c_value, steps=20_000)
    dot_products = clipped[is_outlier] @ model.weights.T
    one_hot = labels[is_outlier, None] == model.labels
    outlier_bound = np.sum(
        (np.exp(log_softmax(dot_products + model.intercepts)) - one_hot) * dot_products
    )
    return (
        model.objective(features[~is_outlier], labels[~is_outlier], c_value)
        + c_value * outlier_bound
    )


def assert_is_minimiser(
    rows, features: np.ndarray, labels: np.ndarray, c_value: float
) -> None:
    """Assert that the reported objective matches the coefficients and is at most 1% above the reference minimum."""
    objective = Classifier.from_rows(rows).objective(features, labels, c_value)
    np.testing.assert_allclose([row["objective"] for row in rows], objective, rtol=1e-9)
    assert objective <= 1.01 * Classifier.minimiser(
        features, labels, c_value
    ).objective(features, labels, c_value)
