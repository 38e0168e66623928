"""Model diagnostics on labelled examples: ROC AUC, worst misclassifications and optimality checks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from glyphline.defaults import IMAGE_WIDTH
from glyphline.functions.linear import LinearModel, softmax_loss
from glyphline.functions.matrices import to_list_array
from glyphline.operators.history import VERSION_KEYS
from glyphline.operators.model_sets import ModelSet
from glyphline.operators.ordered import PrecedingSum, with_preceding_aggregates
from glyphline.operators.scoring import runner_up_score, with_class_scores
from glyphline.session import create_local_df, materialize


def one_against_rest_auc(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC per class, ranking rows by the class's margin over the best other class.

    Avoids a pairwise join by using a running count of the negatives ranked below each positive.
    """
    margin_counts = materialize(
        with_class_scores(examples.filter("label IS NOT NULL"), model)
        .withColumn("runner_up", runner_up_score())
        .selectExpr(
            "label",
            "top_score",
            "runner_up",
            "inline(arrays_zip(classes, scores)) AS (class_label, score)",
        )
        .groupBy(
            "class_label",
            F.expr("score - if(score = top_score, runner_up, top_score) AS margin"),
        )
        .agg(
            F.expr("count_if(label = class_label) AS positives"),
            F.expr("count_if(label != class_label) AS negatives"),
        )
    )
    ranked = with_preceding_aggregates(
        margin_counts,
        ["class_label"],
        ["margin"],
        below=PrecedingSum(F.col("negatives")),
    )
    all_classes = create_local_df(
        examples.sparkSession, zip(model.labels.tolist()), "class_label bigint"
    )
    return (
        ranked.unionByName(all_classes, allowMissingColumns=True)
        .groupBy("class_label")
        .agg(
            F.expr("coalesce(sum(positives), 0) AS n_positive"),
            F.expr("coalesce(sum(negatives), 0) AS n_negative"),
            F.expr("sum(positives * (below + negatives / 2)) AS pairs_won"),
        )
        .withColumn(
            "auc", F.expr("try_divide(pairs_won, double(n_positive) * n_negative)")
        )
        .drop("pairs_won")
    )


def worst_errors(
    examples: DataFrame, model: LinearModel, per_label: int = 20
) -> DataFrame:
    """Return the top misclassifications for each model class, ranked by predicted score minus true-label score."""
    # Spark applies the per-label limit within each task before the shuffle for this window.
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(F.desc("score_gap"), "row_id")
    )
    return (
        with_label_score(examples, model)
        .filter("label != prediction")
        .withColumn("score_gap", F.expr("top_score - label_score"))
        .select(
            "label",
            rank.alias("place"),
            "row_id",
            F.col("prediction").alias("predicted_label"),
            "score_gap",
        )
        .filter(f"place <= {per_label}")
    )


def with_label_score(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Filter to rows whose label is a model class, apply ``with_class_scores`` and add the true label's score."""
    known_label_df = examples.filter(F.col("label").isin(model.labels.tolist()))
    label_score = F.expr("scores[int(array_position(classes, label)) - 1]")
    return with_class_scores(known_label_df, model).withColumn(
        "label_score", label_score
    )


def check_optimality(
    examples: DataFrame,
    versions: DataFrame,
    weights: DataFrame,
    width: int = IMAGE_WIDTH,
) -> DataFrame:
    """Compute each version's training objective and optimality violation on the examples for its ``model_name``.

    ``max_violation`` is the largest violation of the L1 optimality (KKT) conditions across all weights.
    """

    def compute_gradients(
        batch: pa.Table, features: np.ndarray, models: Sequence[LinearModel]
    ) -> Iterator[Sequence]:
        labels = batch["label"].to_numpy()
        for model in models:
            is_known = np.isin(labels, model.labels)
            loss, residuals = softmax_loss(
                model.scores(features[is_known]),
                np.searchsorted(model.labels, labels[is_known]),
            )
            model_cols = (
                [value] * len(model.labels)
                for value in (model.name, model.version, int(is_known.sum()), loss)
            )
            yield *model_cols, model.labels, to_list_array(
                residuals.T @ features[is_known]
            )

    schema = "model_name string, model_version bigint, n bigint, loss double, class_label bigint, slopes array<double>"
    labelled_df = examples.filter("label IS NOT NULL").select(
        "model_name", "row_id", "label", "img"
    )
    partial_sums = ModelSet(weights, ["model_name"], width).apply(
        labelled_df, compute_gradients, StructType.fromDDL(schema)
    )
    weight_keys = [*VERSION_KEYS, "class_label", "pixel"]
    gradients = partial_sums.select(
        *VERSION_KEYS,
        "class_label",
        "n",
        "loss",
        F.posexplode("slopes").alias("pixel", "slope"),
    )
    exploded_weights = weights.select(
        *VERSION_KEYS, "class_label", F.posexplode("weights").alias("pixel", "weight")
    )
    violation_expr = "if(weight != 0, abs(c_value * slope + sign(weight)), greatest(abs(c_value * slope) - 1, 0))"
    return (
        gradients.unionByName(exploded_weights, allowMissingColumns=True)
        .groupBy(*weight_keys)
        .agg(
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("n", "loss", "slope", "weight")
            )
        )
        .join(versions, VERSION_KEYS)
        .groupBy(*VERSION_KEYS)
        .agg(
            F.expr("max(n) AS n_rows"),
            F.expr("max(loss) AS log_loss"),
            F.expr("max(c_value * loss) + sum(abs(weight)) AS objective"),
            F.expr(f"max({violation_expr}) AS max_violation"),
        )
    )
