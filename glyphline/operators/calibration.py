"""Probability calibration: reliability bins and temperature scaling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from glyphline.functions.linear import LinearModel
from glyphline.operators.diagnostics import with_label_score
from glyphline.operators.scoring import softmax_denominator, with_class_scores
from glyphline.session import create_local_df, materialize

TEMPERATURE_SCHEMA = (
    "n_rows bigint, temperature double, loss_before double, loss_after double"
)


def confidence_bins(
    examples: DataFrame, model: LinearModel, bins: int = 10
) -> DataFrame:
    """Compute mean confidence and accuracy in equal-width bins of the predicted class probability."""
    return (
        with_class_scores(examples.filter("label IS NOT NULL"), model)
        .withColumn("confidence", 1 / softmax_denominator())
        .groupBy(
            F.expr(
                f"int(least(floor(confidence * {bins} + 1e-9), {bins - 1})) AS confidence_bin"
            )
        )
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("avg(confidence) AS mean_confidence"),
            F.expr("avg(int(prediction = label)) AS accuracy"),
        )
    )


def best_temperature(
    examples: DataFrame,
    model: LinearModel,
    coldest: float = 0.05,
    hottest: float = 20.0,
) -> DataFrame:
    """Return the temperature in ``[coldest, hottest]`` that minimises mean log loss, with the loss before and after.

    The loss is convex in the inverse temperature (``sharpness``), so a bracketed Newton search finds the minimum.
    Images are scored once; each iteration is an aggregation over the materialized scores.
    """
    spark = examples.sparkSession
    shifted_logits = materialize(
        with_label_score(examples, model).selectExpr(
            "transform(scores, score -> score - top_score) AS gaps",
            "label_score - top_score AS label_gap",
        )
    )
    low, high = 1 / hottest, 1 / coldest
    points = _loss_curve(shifted_logits, [1.0, low, high])
    if not points:
        return create_local_df(spark, [], TEMPERATURE_SCHEMA)

    baseline = best = points[1.0]
    if baseline.all_tied:
        return create_local_df(
            spark,
            [(baseline.n_rows, 1.0, baseline.loss, baseline.loss)],
            TEMPERATURE_SCHEMA,
        )
    if points[high].slope <= 0 or points[low].slope >= 0:
        best = points[high if points[high].slope <= 0 else low]
    else:
        while (
            abs(best.slope) > 1e-8 * best.bend * best.sharpness
            and high - low > 1e-8 * low
        ):
            low, high = (
                (low, best.sharpness) if best.slope > 0 else (best.sharpness, high)
            )
            newton_guess = (
                best.sharpness - best.slope / best.bend if best.bend > 0 else math.inf
            )
            guess = newton_guess if low < newton_guess < high else math.sqrt(low * high)
            best = _loss_curve(shifted_logits, [guess])[guess]
    return create_local_df(
        spark,
        [(baseline.n_rows, 1 / best.sharpness, baseline.loss, best.loss)],
        TEMPERATURE_SCHEMA,
    )


def _loss_curve(
    shifted_logits: DataFrame, inverse_temperatures: Sequence[float]
) -> dict[float, Row]:
    """Compute mean loss and its first two derivatives (``slope``, ``bend``) at each inverse temperature in one pass."""
    moments = (
        f"aggregate(gaps, 0d, (total, gap) -> total + {factor} * exp(sharpness * gap)) AS m{power}"
        for power, factor in enumerate(["1", "gap", "gap * gap"])
    )
    curve = (
        shifted_logits.withColumn(
            "sharpness", F.explode(F.lit(sorted(set(inverse_temperatures))))
        )
        .selectExpr("*", *moments)
        .groupBy("sharpness")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("bool_and(array_min(gaps) = 0) AS all_tied"),
            F.expr("avg(ln(m0) - sharpness * label_gap) AS loss"),
            F.expr("avg(m1 / m0 - label_gap) AS slope"),
            F.expr("avg(m2 / m0 - pow(m1 / m0, 2)) AS bend"),
        )
    )
    return {point.sharpness: point for point in curve.collect()}
