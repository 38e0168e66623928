"""Queries that run a streaming monitor over all available input and return its result table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from glyphline.defaults import SHARED_MODEL
from glyphline.functions.linear import LinearModel
from glyphline.queries.shared import PLACEHOLDER_MODEL, load_deployed_and_candidate
from glyphline.session import create_scratch_dir
from glyphline.sources.catalog import read_table_stream, read_table
from glyphline.sources.registry import Registry
from glyphline.sources.streams import ReaderGroup
from glyphline.streaming import monitors
from glyphline.streaming.monitors import Monitor


def stream_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume, redelivery and late event counts for each scope's stream."""
    return _run_monitor(
        monitors.traffic(read_table_stream(spark, data_dir, "text_events"))
    )


def approx_distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct message count per scope, to detect scopes that republish the same file."""
    return _run_monitor(
        monitors.distinct_messages(read_table_stream(spark, data_dir, "text_events"))
    )


def stream_registry_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current stage of each model version, merged incrementally from the stage log."""
    return _run_monitor(
        monitors.current_stages(read_table_stream(spark, data_dir, "stage_log"))
    )


def stream_shadow_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate and deployed predictions on the stream, counting how often each is correct."""
    events = read_table_stream(spark, data_dir, "example_events")
    models = load_deployed_and_candidate(spark, data_dir)
    return _run_monitor(
        monitors.shadow_comparison(
            events, *(models or [PLACEHOLDER_MODEL, PLACEHOLDER_MODEL])
        ),
        run=bool(models),
    )


def stream_live_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's running macro precision per scope."""
    return _monitor_deployed_model(spark, data_dir, monitors.live_precision)


def stream_hourly_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's accuracy per event-time hour, counting late events in their original hour."""
    return _monitor_deployed_model(spark, data_dir, monitors.hourly_accuracy)


def stream_prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each day's prediction distribution from the training label distribution."""
    train_df = read_table(spark, data_dir, "train_examples")
    return _monitor_deployed_model(
        spark,
        data_dir,
        lambda events, model: monitors.prediction_drift(events, model, train_df),
    )


def stream_pixel_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pixel's weekly mean on the stream with its training set mean."""
    events = read_table_stream(spark, data_dir, "example_events")
    train_df = read_table(spark, data_dir, "train_examples")
    return _run_monitor(monitors.pixel_drift(events, train_df))


def _monitor_deployed_model(
    spark: SparkSession,
    data_dir: str,
    watch: Callable[[DataFrame, LinearModel], Monitor],
) -> DataFrame:
    model = Registry(spark, data_dir).deployed(SHARED_MODEL)
    return _run_monitor(
        watch(
            read_table_stream(spark, data_dir, "example_events"),
            model or PLACEHOLDER_MODEL,
        ),
        run=bool(model),
    )


def _run_monitor(monitor: Monitor, run: bool = True) -> DataFrame:
    """Run the monitor and return its result table. If ``run`` is false, skip it and return an empty table."""
    scratch_dir = create_scratch_dir(monitor.rows.sparkSession, "monitor")
    if run:
        monitor.start(
            f"{scratch_dir}/table", ReaderGroup("monitor", f"{scratch_dir}/position")
        ).awaitTermination()
    return monitor.table(f"{scratch_dir}/table").read()
