"""Bootstrap confidence interval for the difference in macro precision between two models.

Sampling rows with replacement gives multinomial counts over the contingency table *cells* (label, deployed prediction,
candidate prediction), so the examples are read once and the cost of a resample is independent of the row count.
Unknown labels make the number of cells unbounded, so cells are hashed into buckets (the ``lot`` column). Each resample
first draws the row count per bucket, then the cell counts within each bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphline.functions.linear import LinearModel, make_multi_predict_udf
from glyphline.functions.matrices import to_list_array
from glyphline.session import materialize, get_shuffle_partitions

_RESAMPLES_PER_SEED = 250
# Sentinel seed that selects the observed counts, without resampling.
_OBSERVED = -1


def bootstrap_gain(
    examples: DataFrame,
    deployed: LinearModel,
    candidate: LinearModel,
    resamples: int = 20_000,
    lot_cells: int = 20_000,
) -> DataFrame:
    """Compute both models' macro precision and a 95% confidence interval for the candidate's gain. Seeds are fixed."""
    classes = np.union1d(deployed.labels, candidate.labels)
    cells = materialize(
        examples.filter("label IS NOT NULL")
        .select(
            "label",
            make_multi_predict_udf([deployed, candidate])("img").alias("predictions"),
        )
        .filter("predictions IS NOT NULL")
        .groupBy(
            "label",
            F.expr("predictions[0] AS deployed"),
            F.expr("predictions[1] AS candidate"),
        )
        .count()
    )
    cells = cells.withColumn(
        "lot", F.expr(f"pmod(xxhash64(label), {cells.count() // lot_cells + 1})")
    )
    rows_per_bucket = dict(sorted(cells.groupBy("lot").sum("count").collect()))
    n_rows = sum(rows_per_bucket.values())

    def resample_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by(
            [(name, "ascending") for name in ("label", "deployed", "candidate")]
        )
        seed = bucket["seed"][0].as_py()
        bucket_id = bucket["lot"][0].as_py()
        counts = bucket["count"].to_numpy()
        draws = counts[None]
        if seed != _OBSERVED:
            bucket_probs = np.array(list(rows_per_bucket.values())) / n_rows
            sample_sizes = np.random.default_rng(seed).multinomial(
                n_rows, bucket_probs, _RESAMPLES_PER_SEED
            )
            rng = np.random.default_rng([seed, bucket_id + 1])
            draws = rng.multinomial(
                sample_sizes[:, list(rows_per_bucket).index(bucket_id)],
                counts / counts.sum(),
            )
        return pa.table(
            {
                "seed": [seed],
                "tallies": to_list_array(
                    _aggregate_confusion_counts(bucket, draws, classes).reshape(1, -1)
                ),
            }
        )

    def score_resamples(buckets: pa.Table) -> pa.Table:
        counts = sum(bucket.values.to_numpy() for bucket in buckets["tallies"]).reshape(
            5 * len(classes) + 1, -1
        )
        scores = dict(zip(("deployed", "candidate"), _macro_precisions(counts)))
        return pa.table(
            {
                "observed": np.full(
                    counts.shape[1], buckets["seed"][0].as_py() == _OBSERVED
                ),
                **scores,
            }
        )

    gain_template = (
        "percentile(candidate - deployed, {}) FILTER (WHERE NOT observed) AS {}"
    )
    return (
        cells.withColumn(
            "seed",
            F.expr(
                f"explode(sequence({_OBSERVED}L, {resamples - 1} div {_RESAMPLES_PER_SEED}))"
            ),
        )
        .repartition(get_shuffle_partitions(examples.sparkSession), "seed", "lot")
        .groupBy("seed", "lot")
        .applyInArrow(resample_bucket, "seed bigint, tallies array<bigint>")
        .groupBy("seed")
        .applyInArrow(
            score_resamples, "observed boolean, deployed double, candidate double"
        )
        .selectExpr(
            f"{n_rows}L AS n_rows",
            "max(deployed) FILTER (WHERE observed) AS deployed_score",
            "max(candidate) FILTER (WHERE observed) AS candidate_score",
            gain_template.format(0.025, "gain_low"),
            gain_template.format(0.975, "gain_high"),
        )
        .filter("n_rows > 0")
    )


def _aggregate_confusion_counts(
    cells: pa.Table, draws: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Aggregate cells into confusion counts, with one column per draw. ``cells`` must be sorted by label.

    The rows hold the per-class support, each model's predicted positives, each model's true positives, and finally
    the number of distinct unknown labels in the draw.
    """
    labels = cells["label"].to_numpy()
    is_actual = labels == classes[:, None]
    is_predicted = [
        cells[name].to_numpy() == classes[:, None] for name in ("deployed", "candidate")
    ]
    masks = np.vstack(
        [is_actual, *is_predicted, *(mask & is_actual for mask in is_predicted)]
    )
    unique_labels, label_offsets = np.unique(labels, return_index=True)
    unknown_counts = np.add.reduceat(draws, label_offsets, axis=1)[
        :, ~np.isin(unique_labels, classes)
    ]
    return np.vstack(
        [
            *(draws[:, mask].sum(axis=1) for mask in masks),
            np.count_nonzero(unknown_counts, axis=1),
        ]
    )


def _macro_precisions(counts: np.ndarray) -> np.ndarray:
    support, predicted, correct = np.split(
        counts[:-1].reshape(5, -1, counts.shape[1]), [1, 3]
    )
    return np.sum(correct / np.maximum(predicted, 1), axis=1) / (
        np.sum(support + predicted > 0, axis=1) + counts[-1]
    )
