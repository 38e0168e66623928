"""Weekly retraining on an expanding window, with each new version checked by the promotion gate."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphline.defaults import C_VALUE, GATE_MARGIN, IMAGE_WIDTH
from glyphline.functions.linear import LinearModel, models_from_rows
from glyphline.functions.times import week_start
from glyphline.operators.history import VERSION_KEYS
from glyphline.operators.training import FitSpec, TrainingSet
from glyphline.plans.validation import (
    apply_decisions,
    decide_promotion,
    holdout_measures,
)
from glyphline.session import create_local_df
from glyphline.sources.registry import (
    FIT_SCHEMA,
    Registry,
    VersionRoles,
    make_model_run_id,
)

_WEEK_SCHEMA = "week_start date, model_name string, model_version bigint, n_train bigint, objective double, score double"
_EPOCH = date(1970, 1, 1)
_UNDATED_WEEK = -(2**40)


def retrain_weekly(
    registry: Registry,
    training: DataFrame,
    validation: DataFrame,
    model_name: str,
    run_id: str = "weekly",
    c_value: float = C_VALUE,
    margin: float = GATE_MARGIN,
    width: int = IMAGE_WIDTH,
) -> DataFrame:
    """Train, register and validate one version for each week in which valid examples were collected.

    Each version is trained on all examples collected through the end of its week plus the undated examples,
    warm-starting from the previous version. Completed weeks are skipped, so the job can be restarted, or rerun as
    weeks are added, with the same ``run_id``. Returns one row per week with its version's final stage.
    """
    spark = registry.spark
    run_id = make_model_run_id(run_id, model_name)
    week_key = F.coalesce(
        F.unix_date(week_start(F.col("collected_at"))), F.lit(_UNDATED_WEEK)
    )

    def train(fit_spec: FitSpec) -> DataFrame:
        return create_local_df(
            spark, training_set.fit([fit_spec])[0].rows(model_name), FIT_SCHEMA
        )

    def validate(candidate: LinearModel) -> DataFrame:
        roles = VersionRoles(registry.roles(model_name).deployed, candidate.version)
        metrics = holdout_measures(
            validation, [*registry.load(model_name, [roles.deployed]), candidate]
        )
        return decide_promotion(spark, model_name, roles, *metrics, margin)

    weekly_rows, latest_model = [], None
    with TrainingSet(training, week_key, width=width) as training_set:
        for n_weeks, epoch_day in enumerate(training_set.parts, start=1):
            fit_spec = FitSpec(c_value, set(training_set.parts[:n_weeks]), latest_model)
            class_sizes = training_set.class_sizes(fit_spec.parts)
            if epoch_day == _UNDATED_WEEK or len(class_sizes) < 2:
                continue
            monday = _EPOCH + timedelta(days=epoch_day)
            registered = registry.register(
                f"{run_id}-{monday}", partial(train, fit_spec)
            ).toArrow()
            [latest_model] = models_from_rows(registered)
            decision = apply_decisions(
                registry, f"{run_id}-{monday}", partial(validate, latest_model)
            ).first()
            n_train, objective = (
                sum(registered["n_rows"].to_pylist()),
                registered["objective"][0].as_py(),
            )
            weekly_rows.append(
                (
                    monday,
                    model_name,
                    latest_model.version,
                    n_train,
                    objective,
                    decision.candidate_score,
                )
            )

    return create_local_df(spark, weekly_rows, _WEEK_SCHEMA).join(
        registry.final_stages(), VERSION_KEYS
    )
