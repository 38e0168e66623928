"""Per-pixel statistics. Each task pre-aggregates its rows, so only per-pixel partial aggregates are shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphline.defaults import IMAGE_WIDTH
from glyphline.functions.linear import LinearModel
from glyphline.functions.matrices import feature_matrix, row_groups


def pixel_moments(df: DataFrame, key: str, width: int = IMAGE_WIDTH) -> DataFrame:
    """Compute ``n_rows``, ``mean`` and population ``std`` per key and pixel over valid images. Supports streaming."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, valid = feature_matrix(batch["img"], width)
            keys = batch.select([key]).filter(valid)
            for _, row_indices in row_groups(pa.table(keys), [key]):
                group_features = features[row_indices]
                yield pa.record_batch(
                    {
                        key: pa.repeat(keys[key][row_indices[0]], width),
                        "pixel_index": np.arange(width, dtype=np.int32),
                        "n": np.full(width, len(group_features)),
                        "total": group_features.sum(axis=0),
                        "squares": np.einsum(
                            "rp,rp->p", group_features, group_features
                        ),
                        "low": group_features.min(axis=0),
                        "high": group_features.max(axis=0),
                    }
                )

    stats_schema = ", ".join(
        f"{name} double" for name in ("total", "squares", "low", "high")
    )
    variance = "greatest(sum(squares) / sum(n) - pow(sum(total) / sum(n), 2), 0)"
    # Clamp using the observed range to bound rounding error, so a constant pixel has an exact mean and zero std.
    return (
        df.select(key, "img")
        .mapInArrow(
            aggregate_batches,
            f"{key} {dict(df.dtypes)[key]}, pixel_index int, n bigint, {stats_schema}",
        )
        .groupBy(key, "pixel_index")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("least(greatest(sum(total) / sum(n), min(low)), max(high)) AS mean"),
            F.expr(f"least(sqrt({variance}), (max(high) - min(low)) / 2) AS std"),
        )
    )


def blanking_effects(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Count the labelled rows whose prediction changes, becomes wrong or becomes correct when each pixel is zeroed."""
    count_cols = ["n_changed", "n_broken", "n_mended"]

    def count_prediction_changes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(count_cols), model.width), dtype=np.int64)
        for batch in batches:
            features, valid = feature_matrix(batch["img"], model.width)
            labels = batch["label"].to_numpy()[valid]
            scores = model.scores(features)
            predictions = model.labels[scores.argmax(axis=1)]
            for pixel in np.flatnonzero(model.weights.any(axis=0)):
                nonzero_rows = np.flatnonzero(features[:, pixel])
                baseline = predictions[nonzero_rows]
                ablated = _predict_without_pixel(
                    model, features, scores, nonzero_rows, pixel
                )
                changed = baseline != ablated
                regressed = changed & (baseline == labels[nonzero_rows])
                corrected = changed & (ablated == labels[nonzero_rows])
                totals[:, pixel] += changed.sum(), regressed.sum(), corrected.sum()
        yield pa.record_batch(
            [np.arange(model.width, dtype=np.int32), *totals],
            ["pixel_index", *count_cols],
        )

    schema = "pixel_index int, " + ", ".join(f"{name} bigint" for name in count_cols)
    partials = (
        examples.filter("label IS NOT NULL")
        .select("label", "img")
        .mapInArrow(count_prediction_changes, schema)
    )
    zero_counts = examples.sparkSession.range(model.width, numPartitions=1).selectExpr(
        "int(id)", "0L", "0L", "0L"
    )
    return (
        partials.union(zero_counts)
        .groupBy("pixel_index")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )


def _predict_without_pixel(
    model: LinearModel,
    features: np.ndarray,
    scores: np.ndarray,
    row_indices: np.ndarray,
    pixel: int,
) -> np.ndarray:
    """Predict with one pixel's contribution subtracted. Near ties are rescored, as rounding error could flip them."""
    ablated_scores = scores[row_indices] - np.outer(
        features[row_indices, pixel], model.weights[:, pixel]
    )
    tolerance = 1e-9 * np.abs(scores[row_indices]).max(axis=1, keepdims=True)
    is_near_tie = (
        np.sum(
            ablated_scores >= ablated_scores.max(axis=1, keepdims=True) - tolerance,
            axis=1,
        )
        > 1
    )
    ablated_features = features[row_indices[is_near_tie]]
    ablated_features[:, pixel] = 0
    ablated_scores[is_near_tie] = model.scores(ablated_features)
    return model.labels[ablated_scores.argmax(axis=1)]
