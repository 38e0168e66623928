"""Validation jobs: compare a candidate with the deployed version, report both scores, and promote it if it passes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphline.defaults import GATE_MARGIN, IMAGE_WIDTH
from glyphline.functions.linear import LinearModel, make_multi_predict_udf
from glyphline.operators.cross_validation import score_folds
from glyphline.operators.folds import with_fold_in_file_order
from glyphline.operators.gate import compare_candidate_to_deployed, passes_gate
from glyphline.operators.history import (
    VERSION_KEYS,
    plan_promotions,
    plan_missing_registrations,
    plan_promotion_repairs,
)
from glyphline.operators.metrics import confusion_counts, macro_precision
from glyphline.operators.reports import report_lines
from glyphline.plans.loading import load_examples
from glyphline.session import create_local_df
from glyphline.sources.registry import (
    DECISION_SCHEMA,
    Registry,
    VersionRoles,
    make_model_run_id,
)


class ValidationMetrics(NamedTuple):
    """Metrics for one version: evaluated row count, macro precision and, for refits, the training objective."""

    n_rows: int | None = None
    score: float | None = None
    objective: float | None = None


def validate_and_promote(
    registry: Registry,
    data_location: str,
    model_name: str,
    run_id: str,
    candidate: int | None = None,
    method: Literal["refit", "holdout"] = "refit",
    margin: float = GATE_MARGIN,
    width: int = IMAGE_WIDTH,
) -> DataFrame:
    """Validate a model's candidate on CSV files with a header, and promote it if it passes.

    If no version is deployed, the candidate is deployed without scoring. Otherwise ``refit`` compares the two
    versions' hyperparameters: each is retrained with its own C on all folds but the first (assigned in file order)
    and scored on the held-out fold. ``holdout`` evaluates their stored weights on all rows.

    Returns the decision, or an empty DataFrame if there is no candidate.
    """
    spark, run_id = registry.spark, make_model_run_id(run_id, model_name)

    def compute_metrics(roles: VersionRoles) -> Sequence[ValidationMetrics]:
        if None in roles:
            return [ValidationMetrics(), ValidationMetrics()]
        examples = load_examples(
            spark,
            data_location,
            registry.set_aside_location(run_id, "validation"),
            width,
        )
        if method == "holdout":
            return holdout_measures(examples, registry.load(model_name, roles))
        return compute_refit_metrics(
            with_fold_in_file_order(examples),
            registry.c_values(model_name, roles),
            width,
        )

    def make_decision() -> DataFrame:
        roles = registry.roles(model_name)
        roles = roles if candidate is None else roles._replace(candidate=candidate)
        return decide_promotion(
            spark, model_name, roles, *compute_metrics(roles), margin
        )

    return apply_decisions(registry, run_id, make_decision)


def validate_by_stored_weights(
    registry: Registry,
    examples: DataFrame,
    run_id: str,
    margin: float = GATE_MARGIN,
    width: int = IMAGE_WIDTH,
) -> DataFrame:
    """Evaluate all candidates' stored weights in one job, report, and promote those that pass. Returns the decisions."""
    stage_log = registry.stage_log.read()
    weights = registry.weights.read()
    return apply_decisions(
        registry,
        run_id,
        lambda: compare_candidate_to_deployed(
            examples, stage_log, weights, margin, width
        ),
    )


def repair(registry: Registry, run_id: str) -> None:
    """Log saved versions that are missing from the stage log, and complete interrupted promotions."""
    missing_registrations = plan_missing_registrations(
        registry.versions.read(), registry.weights.read(), registry.stage_log.read()
    )
    registry.log_stages(f"{run_id}-registered", missing_registrations)
    registry.log_stages(
        f"{run_id}-repaired", plan_promotion_repairs(registry.stage_log.read())
    )


def promote_without_validation(
    registry: Registry, model_name: str, run_id: str
) -> None:
    """Make a model's candidate its only deployed version, bypassing the promotion gate. No-op if it has no weights."""
    [candidate] = registry.load(model_name, [registry.roles(model_name).candidate])
    if candidate:
        decision = decide_promotion(
            registry.spark,
            model_name,
            VersionRoles(None, candidate.version),
            ValidationMetrics(),
            ValidationMetrics(),
        )
        transitions = plan_promotions(decision, registry.stage_log.read())
        registry.log_stages(
            f"{make_model_run_id(run_id, model_name)}-takeover", transitions
        )


def compute_refit_metrics(
    examples: DataFrame, c_values: Sequence[float], width: int = IMAGE_WIDTH
) -> list[ValidationMetrics]:
    """Refit for each C with the first fold held out, and score on that fold. Duplicate C values share one refit."""
    refits = {
        refit.c_value: refit
        for refit in score_folds(examples, c_values, held_out=[0], width=width)
    }
    return [
        ValidationMetrics(
            refits[c_value].n_test, refits[c_value].score, refits[c_value].objective
        )
        for c_value in c_values
    ]


def holdout_measures(
    examples: DataFrame, models: Sequence[LinearModel | None]
) -> list[ValidationMetrics]:
    """Evaluate each model on all valid examples in one pass. Missing models get empty metrics."""
    available_models = [model for model in models if model]
    if not available_models:
        return [ValidationMetrics()] * len(models)
    scored = examples.filter("label IS NOT NULL").select(
        "label", make_multi_predict_udf(available_models)("img").alias("predictions")
    )
    predictions = scored.select(
        "label", F.posexplode("predictions").alias("model", "prediction")
    )
    scores = macro_precision(confusion_counts(predictions, ["model"]), ["model"])
    metrics_by_model = {
        available_models[row.model]: ValidationMetrics(row.n_rows, row.score)
        for row in scores.collect()
    }
    return [metrics_by_model.get(model, ValidationMetrics()) for model in models]


def decide_promotion(
    spark: SparkSession,
    model_name: str,
    roles: VersionRoles,
    deployed: ValidationMetrics,
    candidate: ValidationMetrics,
    margin: float = GATE_MARGIN,
) -> DataFrame:
    """Build the promotion decision for a candidate: accepted if no version is deployed or it passes the gate."""
    metrics = (
        candidate.n_rows,
        deployed.score,
        candidate.score,
        deployed.objective,
        candidate.objective,
    )
    rows = (
        []
        if roles.candidate is None
        else [(model_name, *roles, *metrics, roles.deployed is None)]
    )
    return create_local_df(spark, rows, DECISION_SCHEMA).withColumn(
        "accepted", F.col("accepted") | passes_gate(margin)
    )


def apply_decisions(
    registry: Registry, run_id: str, make_decisions: Callable[[], DataFrame]
) -> DataFrame:
    """Save a run's decisions, append their report lines, then log all their stage transitions in a single write."""
    decisions = registry.decisions.append(run_id, make_decisions)
    registry.add_report_lines(run_id, report_lines(decisions))
    registry.log_stages(
        f"{run_id}-promoted", plan_promotions(decisions, registry.stage_log.read())
    )
    return decisions


def outcome(registry: Registry, decisions: DataFrame) -> DataFrame:
    """Return one row per version in each decision, with its previous role, metrics and current stage."""
    versions = decisions.selectExpr(
        "model_name",
        "n_rows",
        """stack(2, 'deployed', deployed_version, deployed_objective, deployed_score,
                    'generated', candidate_version, candidate_objective, candidate_score)
           AS (role, model_version, objective, score)""",
    )
    return versions.join(registry.final_stages(), VERSION_KEYS)
