"""The end-to-end model lifecycle in one application: train, validate, promote and serve."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from glyphline.defaults import C_VALUE, GATE_MARGIN, IMAGE_WIDTH, RETRAIN_INTERVAL
from glyphline.plans.training import train_and_register
from glyphline.plans.validation import validate_and_promote
from glyphline.sources.registry import Registry
from glyphline.sources.streams import ReaderGroup
from glyphline.streaming.serving import PredictionSink, serve_deployed


@dataclass(frozen=True)
class Workflow:
    """Lifecycle workflow for one model, configured with its registry and training and validation CSV directories."""

    registry: Registry
    model_name: str
    training_location: str
    validation_location: str
    c_value: float = C_VALUE
    margin: float = GATE_MARGIN
    width: int = IMAGE_WIDTH

    def retrain(self, run_id: str) -> None:
        """Train a new version and deploy it if it passes validation. Skips steps already completed for ``run_id``."""
        registered = train_and_register(
            self.registry,
            self.training_location,
            self.model_name,
            run_id,
            self.c_value,
            self.width,
        )
        if version_row := registered.select("model_version").first():
            validate_and_promote(
                self.registry,
                self.validation_location,
                self.model_name,
                run_id,
                candidate=version_row.model_version,
                margin=self.margin,
                width=self.width,
            )

    def run(
        self,
        run_id: str,
        events: DataFrame,
        sink: PredictionSink,
        reader_group: ReaderGroup,
    ) -> StreamingQuery | None:
        """Retrain, then score the stream with the deployed version, if there is one."""
        self.retrain(run_id)
        return serve_deployed(
            events, self.registry, self.model_name, sink, reader_group
        )

    def keep_retraining(
        self, reader_group: ReaderGroup, interval: str = RETRAIN_INTERVAL
    ) -> StreamingQuery:
        """Retrain at each interval on the files available at that time. Run this alongside ``serve_latest``.

        A rate stream emitting one row per trigger acts as the scheduler, so its checkpoint provides the run IDs and
        an interrupted run is completed after a restart. A non-continuous reader group triggers a single run.
        """
        ticks = self.registry.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        return replace(reader_group, poll_interval=interval).consume(
            ticks, lambda _, run_id: self.retrain(run_id)
        )
