"""Stratified k-fold cross-validation of the regularisation parameter C. All fits share their passes over the data."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from statistics import fmean
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphline.defaults import FOLDS, IMAGE_WIDTH
from glyphline.operators.folds import with_fold
from glyphline.operators.training import FitSpec, TrainingSet
from glyphline.session import create_local_df

FOLD_SCORE_SCHEMA = "c_value double, fold int, n_train bigint, n_test bigint, objective double, score double, n_nonzero int"
PENALTY_SCHEMA = "c_value double, mean_objective double, mean_nonzero double, mean_score double, chosen boolean"


class FoldScore(NamedTuple):
    """Fit statistics and macro precision for one held-out fold. Metrics are None if it could not be fitted or scored."""

    c_value: float
    fold: int
    n_train: int
    n_test: int
    objective: float | None = None
    score: float | None = None
    n_nonzero: int | None = None


def cross_validate(
    examples: DataFrame,
    c_values: Sequence[float],
    folds: int = FOLDS,
    width: int = IMAGE_WIDTH,
) -> list[FoldScore]:
    """Fit and score each C on every fold, assigning folds in ``row_id`` order."""
    return score_folds(
        with_fold(examples, folds, width), c_values, range(folds), folds, width
    )


def score_folds(
    examples: DataFrame,
    c_values: Sequence[float],
    held_out: Sequence[int],
    folds: int = FOLDS,
    width: int = IMAGE_WIDTH,
) -> list[FoldScore]:
    """Fit and score each C, holding out each fold in ``held_out`` in turn. ``examples`` must have a ``fold`` column."""
    with TrainingSet(examples, F.col("fold"), width=width) as training_set:
        fold_sizes = [training_set.class_sizes({fold}).total() for fold in range(folds)]
        results = {
            (c_value, fold): FoldScore(
                c_value, fold, sum(fold_sizes) - fold_sizes[fold], fold_sizes[fold]
            )
            for c_value, fold in product(c_values, held_out)
        }
        keys_to_fit = [(c_value, fold) for c_value, fold in results if fold_sizes[fold]]
        fits = training_set.fit(
            [
                FitSpec(c_value, set(range(folds)) - {fold})
                for c_value, fold in keys_to_fit
            ]
        )
        successful_fits = {
            key: fitted for key, fitted in zip(keys_to_fit, fits) if fitted
        }
        scores = training_set.macro_precisions(
            [(fitted.model, fold) for (_, fold), fitted in successful_fits.items()]
        )

    for (key, fitted), score in zip(successful_fits.items(), scores):
        n_nonzero = int(np.count_nonzero(fitted.model.weights))
        results[key] = results[key]._replace(
            objective=fitted.objective, score=score, n_nonzero=n_nonzero
        )
    return list(results.values())


def compare_penalties(
    examples: DataFrame,
    c_values: Sequence[float],
    folds: int = FOLDS,
    width: int = IMAGE_WIDTH,
) -> DataFrame:
    """Average each C's metrics across folds and flag the best-scoring C as ``chosen``, taking the smallest on ties.

    Returns an empty DataFrame if any fold could not be fitted or scored.
    """
    results = cross_validate(examples, c_values, folds=folds, width=width)
    rows = []
    if all(result.score is not None for result in results):
        mean_metrics = {
            c_value: [
                fmean(
                    getattr(result, metric)
                    for result in results
                    if result.c_value == c_value
                )
                for metric in ("objective", "n_nonzero", "score")
            ]
            for c_value in sorted(c_values)
        }
        best_c = max(mean_metrics, key=lambda c_value: mean_metrics[c_value][-1])
        rows = [
            (c_value, *metrics, c_value == best_c)
            for c_value, metrics in mean_metrics.items()
        ]
    return create_local_df(examples.sparkSession, rows, PENALTY_SCHEMA)
