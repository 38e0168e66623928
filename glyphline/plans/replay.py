"""Historical event scoring: point-in-time replay, and backfills after a promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from glyphline.defaults import IMAGE_WIDTH
from glyphline.functions.linear import LinearModel
from glyphline.operators.history import VERSION_KEYS, get_deployments
from glyphline.operators.model_sets import ModelSet
from glyphline.operators.ordered import as_of_join
from glyphline.operators.scoring import with_example_fields, with_prediction
from glyphline.session import materialize
from glyphline.sources.streams import ReaderGroup
from glyphline.sources.tables import UpsertTable


def score_point_in_time(
    events: DataFrame,
    stage_log: DataFrame,
    weights: DataFrame,
    width: int = IMAGE_WIDTH,
) -> DataFrame:
    """Score each distinct scorable event with the latest version of its ``model_name`` deployed as of ``stored_at``.

    ``model_version`` and ``prediction`` are null before the first deployment. ``prediction`` is also null if the
    version's weights are missing.
    """
    deployments = materialize(
        get_deployments(stage_log).withColumnRenamed("logged_at", "stored_at")
    )
    # Deduplicate redelivered events after scoring, when rows are narrow. Assigning row IDs at read time
    # spreads the duplicates of one event across tasks, which avoids skew.
    examples = with_example_fields(events).withColumn(
        "row_id", F.monotonically_increasing_id()
    )
    versioned = as_of_join(
        examples, deployments, "model_name", "stored_at", "model_version"
    )
    models = ModelSet(
        weights.join(deployments, VERSION_KEYS, "left_semi"), VERSION_KEYS, width
    )
    scored = models.predict(
        versioned.select(*VERSION_KEYS, "row_id", "event_id", "img")
    )
    return scored.selectExpr(
        "event_id", "model_version", "float(prediction) AS prediction"
    ).distinct()


def predictions_table(spark: SparkSession, location: str) -> UpsertTable:
    """Return the table that stores each event's prediction and the model version that produced it."""
    return UpsertTable(
        spark,
        location,
        "event_id bigint, model_version bigint, prediction float",
        ["event_id"],
    )


def backfill(
    events: DataFrame,
    model: LinearModel,
    predictions: UpsertTable,
    reader_group: ReaderGroup,
) -> StreamingQuery:
    """Rescore a stream from the reader group's offset and upsert the results by ``event_id``.

    The backlog is committed in micro-batches, so the table stays readable throughout and an interrupted backfill
    resumes from its checkpoint. Use a new reader group for each model version.
    """
    scored = (
        with_prediction(with_example_fields(events), model)
        .filter("prediction IS NOT NULL")
        .selectExpr(
            "event_id",
            f"{model.version}L AS model_version",
            "float(prediction) AS prediction",
        )
    )
    return reader_group.consume(
        scored, lambda batch, _: predictions.upsert(batch.distinct())
    )


def diff_predictions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ``after`` snapshot of a predictions table with each row's previous prediction and change type."""
    previous = before.selectExpr(
        "event_id", "model_version AS old_version", "prediction AS old_prediction"
    )
    change_kind = """CASE WHEN old_version IS NULL THEN 'inserted'
                   WHEN old_version = model_version THEN 'kept'
                   ELSE 'updated' END AS change_kind"""
    return after.join(previous, "event_id", "left").selectExpr(
        *after.columns, "old_prediction", change_kind
    )
