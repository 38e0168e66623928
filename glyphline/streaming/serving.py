"""Score a stream of example events and publish the predictions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from glyphline.defaults import IMAGE_WIDTH, SHARED_MODEL
from glyphline.functions.linear import LinearModel
from glyphline.functions.records import RecordSchema
from glyphline.operators.history import VERSION_KEYS, get_deployed_weights
from glyphline.operators.lookups import LookupTable
from glyphline.operators.model_sets import ModelSet, ModelSetLimits
from glyphline.operators.scoring import (
    scoring_status,
    with_example_fields,
    with_prediction,
)
from glyphline.session import materialize
from glyphline.sources.registry import Registry
from glyphline.sources.streams import ReaderGroup, Scope, Stream
from glyphline.streaming.dead_letters import append_or_dead_letter

PREDICTION_FIELDS = {
    "prediction": "float",
    "label": "float",
    "model_name": "string",
    "model_version": "bigint",
}


@dataclass(frozen=True)
class PredictionSink:
    """A sink that publishes predictions to one stream and unscorable events to ``<stream>-rejected``.

    Each prediction retains its source event's envelope. ``fields`` selects payload fields from ``PREDICTION_FIELDS``.
    """

    scope: Scope
    stream_name: str
    fields: tuple[str, ...] = ("prediction",)

    @property
    def record(self) -> RecordSchema:
        return RecordSchema({name: PREDICTION_FIELDS[name] for name in self.fields})

    @property
    def rejected(self) -> Stream:
        return self.scope.stream(f"{self.stream_name}-rejected")

    def append(self, scored: DataFrame, batch_name: str) -> None:
        """Publish scored events. Every row needs a ``verdict``, and ``ok`` rows also need the payload fields."""
        payload = F.when(F.col("verdict") == "ok", self.record.encode()).otherwise(
            F.col("payload")
        )
        events = scored.withColumn(
            "prediction", F.col("prediction").cast("float")
        ).withColumn("payload", payload)
        append_or_dead_letter(
            events, self.scope.stream(self.stream_name), self.rejected, batch_name
        )

    def read(self) -> DataFrame:
        """Return the predictions published so far."""
        return self.scope.stream(self.stream_name).read(self.record)


def serve_deployed(
    events: DataFrame,
    registry: Registry,
    model_name: str,
    sink: PredictionSink,
    group: ReaderGroup,
) -> StreamingQuery | None:
    """Score events with the model version deployed at startup. Later promotions take effect on restart.

    Returns None without starting a query or consuming events if no version with weights is deployed.
    """
    model = registry.deployed(model_name)
    return group.consume(_score_events(events, model), sink.append) if model else None


def serve_latest(
    events: DataFrame,
    registry: Registry,
    model_name: str,
    sink: PredictionSink,
    group: ReaderGroup,
) -> StreamingQuery | None:
    """Like ``serve_deployed``, but score each micro-batch with the version deployed when that batch starts."""
    model = registry.deployed(model_name)

    def score_batch(batch: DataFrame, batch_name: str) -> None:
        nonlocal model
        if (version := registry.roles(model_name).deployed) != model.version:
            model = registry.load(model_name, [version])[0] or model
        sink.append(_score_events(batch, model), batch_name)

    return group.consume(events, score_batch) if model else None


def serve_per_scope(
    events: DataFrame,
    registry: Registry,
    sink: PredictionSink,
    group: ReaderGroup,
    width: int = IMAGE_WIDTH,
    limits: ModelSetLimits = ModelSetLimits(),
) -> StreamingQuery:
    """Score each event with its scope's deployed model, falling back to the shared model.

    Versions are pinned at startup. If neither model exists, scorable events are published with a null model and
    prediction.
    """
    weights = materialize(
        get_deployed_weights(registry.stage_log.read(), registry.weights.read())
    )
    models = ModelSet(weights, VERSION_KEYS, width, limits)
    scope_versions = LookupTable(
        weights.select(*VERSION_KEYS).distinct().toDF("scope_name", "own_version"),
        ["scope_name"],
    )
    shared_name, shared_version = scope_versions.rows.filter(
        F.col("scope_name") == SHARED_MODEL
    ).first() or (None, None)
    has_scope_model = F.col("own_version").isNotNull()
    model_columns = {
        "model_name": F.when(has_scope_model, F.col("scope_name")).otherwise(
            shared_name
        ),
        "model_version": F.when(has_scope_model, F.col("own_version")).otherwise(
            shared_version
        ),
    }

    def score_batch(batch: DataFrame, batch_name: str) -> None:
        # Assign row IDs before any shuffle so they are deterministic across task retries.
        examples = (
            with_example_fields(batch)
            .drop("payload")
            .withColumn("row_id", F.monotonically_increasing_id())
        )
        scored = models.predict(
            scope_versions.attach(examples).withColumns(model_columns)
        )
        invalid = batch.withColumn(
            "verdict", scoring_status(F.col("payload"), width)
        ).filter("verdict != 'ok'")
        sink.append(
            scored.withColumn("verdict", F.lit("ok")).unionByName(
                invalid, allowMissingColumns=True
            ),
            batch_name,
        )

    return group.consume(events, score_batch)


def _score_events(events: DataFrame, model: LinearModel) -> DataFrame:
    """Score events first, then compute a rejection reason only for the few with a null prediction."""
    rejection_reason = scoring_status(F.col("payload"), model.width)
    return with_prediction(with_example_fields(events), model).withColumns(
        {
            "verdict": F.when(F.col("prediction").isNotNull(), "ok").otherwise(
                rejection_reason
            ),
            "model_name": F.lit(model.name),
            "model_version": F.lit(model.version),
        }
    )
