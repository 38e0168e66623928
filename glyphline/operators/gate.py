"""Score stored model versions on validation data and apply the promotion gate to decide which to deploy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glyphline.defaults import GATE_MARGIN, IMAGE_WIDTH, SHARED_MODEL
from glyphline.operators.history import (
    VERSION_KEYS,
    get_latest_stages,
    get_version_roles,
)
from glyphline.operators.metrics import macro_precision
from glyphline.operators.model_sets import ModelSet
from glyphline.operators.ordered import (
    PrecedingSum,
    with_preceding_aggregates,
    with_range_bucket,
)
from glyphline.session import materialize

# Scores within this tolerance count as equal, so floating-point summation order cannot affect a promotion.
_SCORE_TOLERANCE = 1e-9


def passes_gate(margin: float = GATE_MARGIN) -> Column:
    """Return whether ``candidate_score`` is at most ``margin`` below ``deployed_score``. A null or NaN score fails."""
    score_diff = F.col("candidate_score") - F.col("deployed_score")
    return (
        ~F.isnan(score_diff) & (score_diff >= -margin - _SCORE_TOLERANCE)
    ).eqNullSafe(True)


def with_model_name(examples: DataFrame) -> DataFrame:
    """Explode each example into one row per model evaluated on it: the shared model and its scope's model."""
    model_name = F.explode(F.array_distinct(F.array("scope_name", F.lit(SHARED_MODEL))))
    return examples.select(model_name.alias("model_name"), "row_id", "label", "img")


def score_versions(
    examples: DataFrame, weights: DataFrame, width: int = IMAGE_WIDTH
) -> DataFrame:
    """Compute each version's macro precision: on all examples for the shared model, otherwise on its own scope."""
    model_examples = with_model_name(examples)
    return macro_precision(
        ModelSet(weights, ["model_name"], width).confusion(model_examples), VERSION_KEYS
    ).drop("n_classes")


def compare_candidate_to_deployed(
    examples: DataFrame,
    stage_log: DataFrame,
    weights: DataFrame,
    margin: float = GATE_MARGIN,
    width: int = IMAGE_WIDTH,
) -> DataFrame:
    """Apply the gate to every model whose candidate and deployed version both have weights and rows to score."""
    roles = materialize(
        get_version_roles(stage_log)
        .dropna()
        .selectExpr(
            "model_name",
            "stack(2, 'deployed', deployed_version, 'candidate', candidate_version)",
        )
        .toDF("model_name", "role", "model_version")
    )
    scores = score_versions(
        examples, weights.join(roles, VERSION_KEYS, "left_semi"), width
    ).join(roles, VERSION_KEYS)
    return (
        scores.groupBy("model_name")
        .agg(
            F.expr(
                "max(model_version) FILTER (WHERE role = 'deployed') AS deployed_version"
            ),
            F.expr(
                "max(model_version) FILTER (WHERE role = 'candidate') AS candidate_version"
            ),
            F.expr("max(n_rows) AS n_rows"),
            F.expr("max(score) FILTER (WHERE role = 'deployed') AS deployed_score"),
            F.expr("max(score) FILTER (WHERE role = 'candidate') AS candidate_score"),
        )
        .dropna()
        .withColumn("accepted", passes_gate(margin))
    )


def build_leaderboard(scores: DataFrame, stage_log: DataFrame) -> DataFrame:
    """Rank each model's versions by score, breaking ties by newest version, and add their latest stages."""
    rounded_scores = materialize(scores.withColumn("grade", F.round("score", 9)))
    tie_keys = ["model_name", "grade"]
    # Any number of versions may tie, so ties are ranked separately using their own range buckets.
    score_counts = rounded_scores.groupBy(*tie_keys).count()
    score_counts = with_preceding_aggregates(
        score_counts,
        ["model_name"],
        ["grade"],
        descending=True,
        n_better=PrecedingSum(F.col("count")),
    )
    ranked = with_preceding_aggregates(
        rounded_scores,
        tie_keys,
        ["model_version"],
        descending=True,
        n_newer=PrecedingSum(F.lit(1)),
    ).join(score_counts, tie_keys)
    return ranked.join(get_latest_stages(stage_log), VERSION_KEYS, "left").selectExpr(
        *VERSION_KEYS,
        "stage AS last_stage",
        "n_rows",
        "score",
        "int(n_better + n_newer + 1) AS place",
    )


def replay_gate(scores: DataFrame, margins: Sequence[float]) -> DataFrame:
    """Simulate deployments by applying the gate to each model's versions in order, for each non-negative margin.

    The replay is sequential, but no task needs all of a model's versions. The first version in a range bucket
    to pass the gate outscores all earlier ones in that bucket, so the bucket's final version is independent of
    what was deployed before, provided that its best score passes. Scanning the best and final scores of the
    preceding buckets therefore gives each bucket its initial deployed score.
    """
    keys = ["model_name", "gate_margin"]

    def passes_gate_sql(score: str, deployed_score: str) -> str:
        return f"{score} - {deployed_score} >= -gate_margin - {_SCORE_TOLERANCE}"

    def replay_from(deployed_score: str) -> Column:
        return F.expr(
            f"""aggregate(
            versions, struct(0 AS n, bigint(NULL) AS version, {deployed_score} AS score),
            (now, next) -> if({passes_gate_sql("next.score", "now.score")},
                              struct(now.n + 1 AS n, next.version, next.score), now))"""
        )

    buckets = (
        with_range_bucket(materialize(scores), "model_version")
        .groupBy("model_name", "slice")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(model_version AS version, score))) AS versions"
            )
        )
        .withColumn(
            "gate_margin", F.explode(F.lit([float(margin) for margin in margins]))
        )
    )
    last_score = replay_from("double('-inf')")["score"]
    bucket_summary = F.struct(
        F.array_max("versions.score").alias("best"), last_score.alias("last")
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_scores = buckets.select(
        *keys,
        "slice",
        F.collect_list(bucket_summary).over(preceding_window).alias("earlier"),
    ).selectExpr(
        *keys,
        "slice",
        f"aggregate(earlier, double('-inf'), (now, next) -> if({passes_gate_sql('next.best', 'now')}, next.last, now)) AS entry",
    )
    return (
        buckets.join(initial_scores, [*keys, "slice"])
        .withColumn("replay", replay_from("entry"))
        .groupBy(*keys)
        .agg(
            F.expr("int(sum(replay.n)) AS n_deployed"),
            F.expr("int(sum(size(versions) - replay.n)) AS n_rejected"),
            F.expr("max(replay.version) AS final_version"),
            F.expr("max_by(replay.score, replay.version) AS final_score"),
        )
    )
