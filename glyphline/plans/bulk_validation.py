"""Validate all candidates by refitting, in one job whose step count is independent of the number of models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphline.defaults import C_VALUE, GATE_MARGIN, IMAGE_WIDTH
from glyphline.functions.images import img_validation_status
from glyphline.operators.folds import with_fold
from glyphline.operators.gate import passes_gate, with_model_name
from glyphline.operators.group_training import fit_per_model
from glyphline.operators.history import VERSION_KEYS, get_version_roles
from glyphline.operators.metrics import macro_precision
from glyphline.operators.model_sets import ModelSet
from glyphline.operators.reports import with_report_fields
from glyphline.plans.validation import apply_decisions
from glyphline.session import broadcast_if_small, materialize
from glyphline.sources.folders import Folder
from glyphline.sources.registry import Registry


def validate_by_refits(
    registry: Registry,
    examples: DataFrame,
    run_id: str,
    margin: float = GATE_MARGIN,
    width: int = IMAGE_WIDTH,
) -> DataFrame:
    """Run the equivalent of ``validate_and_promote`` for every model, using a table of examples.

    The shared model is evaluated on all examples, and each other model on those in its scope. A model that cannot
    be refitted is reported without scores and rejected. Returns one row per version involved, with its original
    ``role``, refit results, ``report_line`` and ``final_stage``.
    """
    refits = registry.refits.append(
        run_id, lambda: _refit_candidate_and_deployed(registry, examples, run_id, width)
    )
    apply_decisions(registry, run_id, lambda: _build_decisions(refits, margin))
    lines = with_report_fields(registry.reported_by(run_id)).selectExpr(
        *VERSION_KEYS, "line_text AS report_line"
    )
    return refits.join(lines, VERSION_KEYS, "left").join(
        registry.final_stages(), VERSION_KEYS
    )


def _refit_candidate_and_deployed(
    registry: Registry, examples: DataFrame, run_id: str, width: int
) -> DataFrame:
    """Refit the candidate and deployed versions, each with its own C, and score them on held-out fold 0."""
    unpivot_expr = "stack(2, 'deployed', deployed_version, 'generated', candidate_version) AS (role, model_version)"
    roles = materialize(
        get_version_roles(registry.stage_log.read())
        .filter("candidate_version IS NOT NULL")
        .selectExpr(
            "model_name", "deployed_version IS NOT NULL AS is_compared", unpivot_expr
        )
        .filter("model_version IS NOT NULL")
        .join(
            registry.versions.read().select(*VERSION_KEYS, "c_value"),
            VERSION_KEYS,
            "left",
        )
        .fillna({"c_value": C_VALUE})
    )
    compared_versions = roles.filter("is_compared")
    c_values = broadcast_if_small(
        compared_versions.select("model_name", "c_value").distinct()
    )
    valid_examples = _filter_valid_examples(
        examples, registry.set_aside_location(run_id, "validation"), width
    )
    model_examples = with_model_name(valid_examples).join(
        c_values, "model_name", "left_semi"
    )
    folds_df = with_fold(model_examples, width=width, keys=["model_name"])

    train_df = folds_df.filter("fold > 0").join(c_values, "model_name")
    test_df = folds_df.filter("fold = 0")
    fits = fit_per_model(train_df, F.col("c_value"), width).filter(
        "weights IS NOT NULL"
    )
    weights = materialize(fits.join(compared_versions, ["model_name", "c_value"]))
    scores = macro_precision(
        ModelSet(weights, ["model_name"], width).confusion(test_df), VERSION_KEYS
    )
    refits = weights.groupBy(*VERSION_KEYS).agg(
        F.expr(
            "flatten(sort_array(collect_list(struct(class_label, array(intercept) || weights AS own))).own)"
        ),
        F.max("objective"),
    )
    return (
        roles.join(test_df.groupBy("model_name").count(), "model_name", "left")
        .withColumn("n_test", F.expr("if(is_compared, zeroifnull(count), NULL)"))
        .join(
            refits.toDF(*VERSION_KEYS, "coefficients", "objective"),
            VERSION_KEYS,
            "left",
        )
        .join(scores, VERSION_KEYS, "left")
        .select(*VERSION_KEYS, "role", "n_test", "coefficients", "objective", "score")
    )


def _filter_valid_examples(
    examples: DataFrame, rejected_path: str, width: int
) -> DataFrame:
    reason = F.when(F.col("label").isNull(), "missing_label").otherwise(
        img_validation_status(F.col("img"), width, "missing_img")
    )
    validated_df = materialize(examples.withColumn("reason", reason))
    Folder(examples.sparkSession, rejected_path).replace(
        validated_df.filter("reason != 'ok'").write.parquet
    )
    return validated_df.filter("reason = 'ok'")


def _build_decisions(refits: DataFrame, margin: float) -> DataFrame:
    pivot_exprs = (
        F.expr(
            f"max({column}) FILTER (WHERE role = '{role}') AS {prefix}_{column.removeprefix('model_')}"
        )
        for column in ("model_version", "score", "objective")
        for prefix, role in (("deployed", "deployed"), ("candidate", "generated"))
    )
    comparisons = refits.groupBy("model_name").agg(
        F.max("n_test").alias("n_rows"), *pivot_exprs
    )
    return comparisons.withColumn(
        "accepted", F.col("deployed_version").isNull() | passes_gate(margin)
    )
