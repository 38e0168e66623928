"""Model registry queries. Queries that write use a scratch registry and return the appended rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glyphline.operators import history
from glyphline.operators.gate import compare_candidate_to_deployed
from glyphline.operators.reports import (
    parse_comparisons,
    report_lines,
    with_report_fields,
)
from glyphline.operators.sparsity import compute_sparsity_stats
from glyphline.plans.bulk_validation import validate_by_refits
from glyphline.queries.shared import RUN_ID, create_scratch_registry
from glyphline.sources.catalog import read_table
from glyphline.sources.registry import Registry

_STEP_COLUMNS = ("model_name", "int(step) AS step", "model_version", "stage")


def latest_generated_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's latest version still in the GENERATED stage, and the number of versions in that stage."""
    roles = history.get_version_roles(read_table(spark, data_dir, "stage_log"))
    return roles.selectExpr(
        "model_name", "candidate_version AS model_version", "n_generated"
    )


def deployed_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of each model's deployed version."""
    stage_log, weights = (
        read_table(spark, data_dir, name) for name in ("stage_log", "model_weights")
    )
    return history.get_deployed_weights(stage_log, weights)


def deployment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployment periods of each model version."""
    return history.get_deployment_periods(read_table(spark, data_dir, "stage_log"))


def audit_stage_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stage transitions that violate the promotion rules."""
    return history.audit_stage_transitions(read_table(spark, data_dir, "stage_log"))


def model_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's sparsity and its weight change from the previous version."""
    return compute_sparsity_stats(read_table(spark, data_dir, "model_weights"))


def parse_validation_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse model comparisons from the text reports and add the validation gate's decision to each."""
    return parse_comparisons(read_table(spark, data_dir, "report_lines"))


def register_unlogged_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill stage log entries for versions that an interrupted training run saved but never logged."""
    registry = create_scratch_registry(spark, data_dir)
    versions = registry.versions.read()
    steps = history.plan_missing_registrations(
        versions, registry.weights.read(), registry.stage_log.read()
    )
    entries = registry.log_stages(RUN_ID, steps)
    return entries.join(versions, history.VERSION_KEYS).select(
        *history.VERSION_KEYS, "stage", "model_path", "log_id"
    )


def promote_first_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy the candidate, without evaluation, for each model that has no deployed version."""
    registry = create_scratch_registry(spark, data_dir)
    return registry.log_stages(
        RUN_ID, history.plan_initial_promotions(registry.stage_log.read())
    ).selectExpr(*_STEP_COLUMNS)


def promote_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the deployed version of every model whose candidate passes the validation gate."""
    registry = create_scratch_registry(spark, data_dir)
    steps = history.plan_promotions(
        _record_decisions(registry, data_dir), registry.stage_log.read()
    )
    return history.add_step_numbers(registry.log_stages(RUN_ID, steps)).selectExpr(
        *_STEP_COLUMNS
    )


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every model's comparison to its report, whether or not the candidate passes."""
    registry = create_scratch_registry(spark, data_dir, text_reports=True)
    registry.add_report_lines(
        RUN_ID, report_lines(_record_decisions(registry, data_dir))
    )
    lines = with_report_fields(registry.reported_by(RUN_ID))
    line_no_expr = "if(role = 'deployed', 1, 2) AS line_no"
    return lines.selectExpr(
        "model_name", line_no_expr, "role", "model_version", "score", "line_text"
    )


def validate_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit, score and report every model's candidate and deployed version, and promote the candidates that pass."""
    registry = create_scratch_registry(spark, data_dir, text_reports=True)
    versions = validate_by_refits(
        registry, read_table(spark, data_dir, "validation_examples"), RUN_ID
    )
    return versions.select(
        "model_name", "role", *versions.drop("model_name", "role").columns
    )


def finish_interrupted_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete interrupted promotions so that each affected model has exactly one deployed version."""
    registry = create_scratch_registry(spark, data_dir)
    entries = registry.log_stages(
        RUN_ID, history.plan_promotion_repairs(registry.stage_log.read())
    )
    return entries.select(*history.VERSION_KEYS, "stage")


def _record_decisions(registry: Registry, data_dir: str) -> DataFrame:
    examples = read_table(registry.spark, data_dir, "validation_examples")
    stage_log = registry.stage_log.read()
    weights = registry.weights.read()
    return registry.decisions.append(
        RUN_ID, lambda: compare_candidate_to_deployed(examples, stage_log, weights)
    )
