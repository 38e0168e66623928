"""Query the stage log and plan stage transitions for all models at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphline.defaults import DEPLOYED, DEPRECATED, GENERATED, STAGES, VALIDATED
from glyphline.operators.ordered import (
    LastNonNull,
    PrecedingSum,
    with_preceding_aggregates,
)
from glyphline.session import materialize

VERSION_KEYS = ["model_name", "model_version"]


def get_latest_stages(stage_log: DataFrame) -> DataFrame:
    """Return each version's latest entry by ``log_id`` and its entry count. Also supports streaming input."""
    return stage_log.groupBy(*VERSION_KEYS).agg(
        F.max_by("stage", "log_id").alias("stage"),
        F.max("log_id").alias("log_id"),
        F.max_by("logged_at", "log_id").alias("logged_at"),
        F.count("*").alias("n_entries"),
    )


def get_version_roles(stage_log: DataFrame) -> DataFrame:
    """Return each model's highest deployed version, highest generated version and count of generated versions."""
    return (
        get_latest_stages(stage_log)
        .groupBy("model_name")
        .agg(
            F.expr(
                f"max(model_version) FILTER (WHERE stage = '{DEPLOYED}') AS deployed_version"
            ),
            F.expr(
                f"max(model_version) FILTER (WHERE stage = '{GENERATED}') AS candidate_version"
            ),
            F.expr(f"count_if(stage = '{GENERATED}') AS n_generated"),
        )
    )


def get_deployed_weights(stage_log: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the weights of each model's deployed version, with no fallback to an older one if they are missing."""
    return weights.join(
        get_version_roles(stage_log).selectExpr(
            "model_name", "deployed_version AS model_version"
        ),
        VERSION_KEYS,
    )


def get_deployments(stage_log: DataFrame) -> DataFrame:
    """Return the version deployed for each model at each ``logged_at``."""
    return (
        stage_log.filter(f"stage = '{DEPLOYED}'")
        .groupBy("model_name", "logged_at")
        .agg(F.max_by("model_version", "log_id").alias("model_version"))
    )


def get_deployment_periods(stage_log: DataFrame) -> DataFrame:
    """Return one row per run of consecutive DEPLOYED entries of a version, with the entry that ended it, if any."""
    end_entry = F.expr(
        f"if(stage != '{DEPLOYED}', struct(log_id, logged_at, stage), NULL)"
    )
    return (
        with_preceding_aggregates(
            stage_log,
            VERSION_KEYS,
            ["log_id"],
            descending=True,
            ending=LastNonNull(end_entry),
        )
        .filter(f"stage = '{DEPLOYED}'")
        .groupBy(*VERSION_KEYS, "ending")
        .agg(
            F.min("log_id").alias("log_id"),
            F.min_by("logged_at", "log_id").alias("deployed_at"),
        )
        .selectExpr(
            "log_id",
            *VERSION_KEYS,
            "deployed_at",
            "ending.logged_at AS ended_at",
            "ending.stage AS end_stage",
        )
    )


def audit_stage_transitions(stage_log: DataFrame) -> DataFrame:
    """Return the log entries that violate the stage lifecycle.

    ``finding`` is ``repeat`` for a repeated stage, ``bad_move`` for an invalid transition, or ``double_deploy`` if
    the model already has a deployed version.
    """
    transitions = materialize(
        with_preceding_aggregates(
            stage_log,
            VERSION_KEYS,
            ["log_id"],
            previous_stage=LastNonNull(F.col("stage")),
        )
    )
    deployed_delta = F.expr(
        f"int(stage = '{DEPLOYED}') - int(previous_stage <=> '{DEPLOYED}')"
    )
    valid_transition_sql = " OR ".join(
        f"previous_stage <=> {from_stage} AND stage = '{to_stage}'"
        for from_stage, to_stage in zip(["NULL", *map(repr, STAGES)], STAGES)
    )
    finding_sql = f"""CASE WHEN stage = previous_stage THEN 'repeat'
                       WHEN NOT ({valid_transition_sql}) THEN 'bad_move'
                       WHEN stage = '{DEPLOYED}' AND n_deployed > 0 THEN 'double_deploy' END"""
    return (
        with_preceding_aggregates(
            transitions,
            ["model_name"],
            ["log_id"],
            n_deployed=PrecedingSum(deployed_delta),
        )
        .selectExpr(
            "log_id",
            *VERSION_KEYS,
            "previous_stage",
            "stage",
            f"{finding_sql} AS finding",
        )
        .filter("finding IS NOT NULL")
    )


def plan_promotions(decisions: DataFrame, stage_log: DataFrame) -> DataFrame:
    """Plan the transitions that make each accepted ``candidate_version`` its model's only deployed version.

    The deployed versions are deprecated, highest first, and then the candidate is validated and deployed.
    """
    max_step = 2**63 - 1
    steps_sql = f"""CASE WHEN model_version = candidate_version THEN map({max_step - 1}, '{VALIDATED}', {max_step}, '{DEPLOYED}')
                      WHEN stage = '{DEPLOYED}' THEN map(~model_version, '{DEPRECATED}') END"""
    accepted = decisions.filter("accepted").select("model_name", "candidate_version")
    return (
        get_latest_stages(stage_log)
        .join(accepted, "model_name")
        .selectExpr(*VERSION_KEYS, f"explode({steps_sql}) AS (step, stage)")
    )


def plan_initial_promotions(stage_log: DataFrame) -> DataFrame:
    """Plan the transitions that deploy the candidate of every model with no deployed version."""
    undeployed_models = get_version_roles(stage_log).filter(
        "deployed_version IS NULL AND candidate_version IS NOT NULL"
    )
    steps_sql = f"stack(2, 1, '{VALIDATED}', 2, '{DEPLOYED}') AS (step, stage)"
    return undeployed_models.selectExpr(
        "model_name", "candidate_version AS model_version", steps_sql
    )


def add_step_numbers(entries: DataFrame) -> DataFrame:
    """Add ``step``, numbering the given stored log entries from 1 per model in ``log_id`` order."""
    numbered = with_preceding_aggregates(
        entries, ["model_name"], ["log_id"], n_earlier=PrecedingSum(F.lit(1))
    )
    return numbered.withColumn("step", F.col("n_earlier") + 1).drop("n_earlier")


def plan_promotion_repairs(stage_log: DataFrame) -> DataFrame:
    """Plan the transitions that make each model's highest validated or deployed version its only deployed one."""
    active_versions = get_latest_stages(stage_log).filter(
        F.col("stage").isin(VALIDATED, DEPLOYED)
    )
    targets = active_versions.groupBy("model_name").agg(
        F.max("model_version").alias("target")
    )
    return (
        active_versions.join(targets, "model_name")
        .filter(f"(model_version = target) = (stage = '{VALIDATED}')")
        .withColumn(
            "stage", F.expr(f"if(model_version = target, '{DEPLOYED}', '{DEPRECATED}')")
        )
        .selectExpr(*VERSION_KEYS, "model_version AS step", "stage")
    )


def plan_missing_registrations(
    versions: DataFrame, weights: DataFrame, stage_log: DataFrame
) -> DataFrame:
    """Plan a GENERATED entry for every version that was saved with its weights but never logged."""
    return (
        versions.join(
            stage_log.select(*VERSION_KEYS).distinct(), VERSION_KEYS, "left_anti"
        )
        .join(weights.select(*VERSION_KEYS).distinct(), VERSION_KEYS, "left_semi")
        .selectExpr(*VERSION_KEYS, "model_version AS step", f"'{GENERATED}' AS stage")
    )
