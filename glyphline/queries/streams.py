"""Queries that run a streaming job over all available input, and batch reports on streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphline.defaults import SHARED_MODEL
from glyphline.functions.records import TEXT_RECORD
from glyphline.functions.times import seconds_between
from glyphline.operators.metrics import approximate_quantiles
from glyphline.operators.positions import compute_consumer_lag
from glyphline.queries.shared import create_scratch_scope
from glyphline.session import create_scratch_dir
from glyphline.sources.catalog import read_table_stream, read_table
from glyphline.sources.registry import Registry
from glyphline.streaming.archive import archive_examples, example_archive
from glyphline.streaming.consumers import deliver_from_commits, positions_table
from glyphline.streaming.dead_letters import DEAD_LETTER_SCHEMA, route_by_scorability
from glyphline.streaming.repeats import first_deliveries
from glyphline.streaming.serving import PredictionSink, serve_deployed, serve_per_scope
from glyphline.streaming.transport import publish


def stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the text events to a named stream and read them back."""
    events = read_table_stream(spark, data_dir, "text_events")
    return _publish_and_read(events).select(events.columns)


def relay_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and publish the text events, regardless of how late duplicates arrive."""
    events = first_deliveries(read_table_stream(spark, data_dir, "text_events"))
    return _publish_and_read(events).select("event_id", "scope_name", "message")


def stream_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the example events with the deployed model and publish the predictions."""
    scope = create_scratch_scope(spark)
    sink = PredictionSink(scope, "predictions")
    events = read_table_stream(spark, data_dir, "example_events")
    if query := serve_deployed(
        events, Registry(spark, data_dir), SHARED_MODEL, sink, scope.group("predict")
    ):
        query.awaitTermination()
    return sink.read().select("event_id", "prediction")


def stream_predict_per_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each example event with its scope's deployed model, falling back to the shared model."""
    scope = create_scratch_scope(spark)
    sink = PredictionSink(
        scope, "predictions", ("model_name", "model_version", "prediction")
    )
    events = read_table_stream(spark, data_dir, "example_events")
    serve_per_scope(
        events, Registry(spark, data_dir), sink, scope.group("predict")
    ).awaitTermination()
    return sink.read().select("event_id", *sink.fields)


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each example event to the clean or dead-letter stream, and return the dead-letter records."""
    scope = create_scratch_scope(spark)
    events = read_table_stream(spark, data_dir, "example_events")
    dead_letters = scope.stream("dead-letters")
    route_by_scorability(
        events, scope.stream("clean"), dead_letters, scope.group("divert")
    ).awaitTermination()
    return dead_letters.read(DEAD_LETTER_SCHEMA).selectExpr(
        "event_id", "reason", "original AS payload"
    )


def archive_stream_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the example events into a deduplicated table partitioned by day."""
    scope = create_scratch_scope(spark)
    archive = example_archive(spark, create_scratch_dir(spark, "archive"))
    events = read_table_stream(spark, data_dir, "example_events")
    archive_examples(
        events, archive, scope.stream("rejected"), scope.group("archive")
    ).awaitTermination()
    return archive.read().select("event_id", "stored_day", "scope_name", "label", "img")


def named_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the text events from committed offsets in two concurrent consumer groups, and return their end offsets."""
    scope = create_scratch_scope(spark)
    offsets_dir = create_scratch_dir(spark, "positions")
    group_names = ("group1", "group2")
    events = (
        read_table_stream(spark, data_dir, "text_events")
        .withColumn("payload", TEXT_RECORD.encode())
        .drop("message")
    )
    commits = read_table(spark, data_dir, "reader_commits")
    queries = [
        deliver_from_commits(
            events, commits, scope.stream(name), offsets_dir, scope.group(name)
        )
        for name in group_names
    ]
    for query in queries:
        query.awaitTermination()
    group1_offsets, group2_offsets = (
        positions_table(spark, offsets_dir, name).read() for name in group_names
    )
    return group1_offsets.union(group2_offsets).drop("batch_name")


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag per scope."""
    return compute_consumer_lag(
        read_table(spark, data_dir, "text_events"),
        read_table(spark, data_dir, "reader_commits"),
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each scope's p50, p95 and p99 latency from ``sent_at`` to ``stored_at``, in seconds."""
    events = read_table(spark, data_dir, "example_events").filter("sent_at IS NOT NULL")
    delays = events.withColumn(
        "delay", seconds_between(F.col("sent_at"), F.col("stored_at"))
    )
    return approximate_quantiles(delays, "scope_name", "delay", [0.5, 0.95, 0.99])


def _publish_and_read(messages: DataFrame) -> DataFrame:
    scope = create_scratch_scope(messages.sparkSession)
    stream = scope.stream("output")
    publish(messages, TEXT_RECORD, stream, scope.group("publish")).awaitTermination()
    return stream.read(TEXT_RECORD)
