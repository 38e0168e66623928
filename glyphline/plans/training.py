"""Training jobs: fit a model, save it and register it as a new version in the ``generated`` stage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphline.defaults import C_VALUE, IMAGE_WIDTH
from glyphline.functions.linear import LinearModel, models_from_rows
from glyphline.operators.group_training import fit_per_model
from glyphline.operators.training import FitSpec, FitResult, TrainingSet
from glyphline.plans.loading import load_examples
from glyphline.session import create_local_df
from glyphline.sources.registry import FIT_SCHEMA, Registry, make_model_run_id
from glyphline.sources.tables import AppendTable

PROGRESS_SCHEMA = (
    f"{FIT_SCHEMA}, model_version bigint, start_objective double, finished boolean"
)


def fit_model(
    examples: DataFrame,
    model_name: str,
    c_value: float = C_VALUE,
    features: str = "img",
    width: int = IMAGE_WIDTH,
) -> DataFrame:
    """Fit one model on all valid examples. Returns ``FIT_SCHEMA`` rows, or no rows with fewer than two classes."""
    with TrainingSet(examples, features=features, width=width) as training_set:
        [result] = training_set.fit([FitSpec(c_value)])
    return create_local_df(
        examples.sparkSession, result.rows(model_name) if result else [], FIT_SCHEMA
    )


def train_and_register(
    registry: Registry,
    data_location: str,
    model_name: str,
    run_id: str,
    c_value: float = C_VALUE,
    width: int = IMAGE_WIDTH,
) -> DataFrame:
    """Fit a model on CSV files with a header and register it. Returns the saved version, one row per class."""
    run_id = make_model_run_id(run_id, model_name)

    def train() -> DataFrame:
        examples = load_examples(
            registry.spark,
            data_location,
            registry.set_aside_location(run_id, "training"),
            width,
        )
        return fit_model(examples, model_name, c_value, width=width)

    return registry.register(run_id, train)


def train_scope_models(
    registry: Registry,
    examples: DataFrame,
    run_id: str,
    c_value: float = C_VALUE,
    width: int = IMAGE_WIDTH,
) -> DataFrame:
    """Fit and register a new model version for each scope."""
    return registry.register(
        run_id,
        lambda: fit_per_model(
            examples.withColumn("model_name", F.col("scope_name")), c_value, width
        ),
    )


def refit_with_warm_start(
    initial_model: LinearModel,
    examples: DataFrame,
    checkpoint_location: str,
    c_value: float = C_VALUE,
    save_every: int = 3,
) -> DataFrame:
    """Warm-start a fit from a saved version's coefficients, using examples of its classes. The registry is unchanged.

    The best coefficients so far are checkpointed every ``save_every`` passes. Calling again with the same location
    resumes from the latest checkpoint, or returns that checkpoint if the fit already finished.
    """
    spark = examples.sparkSession
    checkpoint_table = AppendTable(spark, checkpoint_location, PROGRESS_SCHEMA)
    checkpoint = checkpoint_table.last_append().toArrow()
    if len(checkpoint) and checkpoint["finished"][0].as_py():
        return checkpoint_table.last_append()

    def save_checkpoint(result: FitResult, finished: bool = False) -> None:
        if finished or result.passes % save_every == 0:
            start_objective = (
                checkpoint["start_objective"][0].as_py()
                if len(checkpoint)
                else result.start_objective
            )
            rows = [
                (*row, initial_model.version, start_objective, finished)
                for row in result.rows(initial_model.name)
            ]
            checkpoint_name = f"save-{len(checkpoint_table.folder.names()):06d}"
            checkpoint_table.append(
                checkpoint_name, lambda: create_local_df(spark, rows, PROGRESS_SCHEMA)
            )

    with TrainingSet(
        examples.filter(F.col("label").isin(initial_model.labels.tolist())),
        width=initial_model.width,
    ) as training_set:
        [result] = training_set.fit(
            [
                FitSpec(
                    c_value,
                    start=(
                        models_from_rows(checkpoint)[0]
                        if len(checkpoint)
                        else initial_model
                    ),
                )
            ],
            on_pass=save_checkpoint,
        )
    if result:
        save_checkpoint(result, finished=True)
    return checkpoint_table.last_append()
