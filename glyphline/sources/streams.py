"""Named streams of CSV events, and the reader groups that consume them.

A stream is a folder of Parquet files. Every event has a CSV ``payload`` inside an envelope of
``event_id``, ``scope_name``, ``sent_at``, ``stored_at`` and, if it was read from a file, ``file_path`` and
``line_no``. An event's id is assigned when it is first published, and its envelope is preserved across jobs.

Spark's file sink supports only one writer per folder, so each batch is committed as a subfolder named after its writer.
Any number of jobs can append concurrently and start in any order, and replaying a batch creates no duplicates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from glyphline.defaults import POLL_INTERVAL
from glyphline.functions.records import RecordSchema
from glyphline.functions.times import utc_now
from glyphline.session import brief_scratch, lend_settings, get_shuffle_partitions
from glyphline.sources.catalog import (
    ENVELOPE_SCHEMA,
    create_file_stream_reader,
    read_parquet,
)
from glyphline.sources.folders import Folder, validate_name

EVENT_SCHEMA = f"{ENVELOPE_SCHEMA}, file_path string, line_no bigint, payload string"

# Use RocksDB so that state that grows with the event count is stored on disk instead of the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# The defaults for these settings create 200 state stores per job and one listing task per file.
_PARALLELISM_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)


class Scope:
    """A namespace of streams and reader groups at ``<root>/<name>``."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark, self.name = spark, validate_name(name)
        self.folder = Folder(spark, f"{root}/{name}")

    def stream(self, name: str) -> Stream:
        """Return the named stream, creating an empty one if it does not exist."""
        return Stream(
            (self.folder / f"streams/{validate_name(name)}").create(), self.name
        )

    def group(
        self, name: str, keep_running: bool = False, **job_params: object
    ) -> ReaderGroup:
        """Return the named reader group, which resumes from this job's checkpoint if one exists.

        ``job_params`` identifies the job, for example by source, target and model. Jobs with different parameters
        never share a checkpoint, even if they use the same group name.
        """
        job_id = hashlib.sha256(repr(sorted(job_params.items())).encode()).hexdigest()[
            :16
        ]
        return ReaderGroup(
            name,
            f"{self.folder.location}/groups/{validate_name(name)}/{job_id}",
            keep_running,
        )


@dataclass(frozen=True)
class Stream:
    """An append-only event stream with no ordering guarantee."""

    folder: Folder
    scope_name: str

    def follow(self, record_schema: RecordSchema | None = None) -> DataFrame:
        """Return a streaming DataFrame of events. With ``record_schema``, add its fields and fail on corrupt events."""
        events_df = (
            create_file_stream_reader(self.folder.spark)
            .schema(EVENT_SCHEMA)
            .parquet(self.folder.location)
        )
        return _decode_events(events_df, record_schema)

    def read(self, record_schema: RecordSchema | None = None) -> DataFrame:
        """Return the events published so far as a batch DataFrame."""
        return _decode_events(
            read_parquet(self.folder.spark, EVENT_SCHEMA, self.folder.location),
            record_schema,
        )

    def append(self, events_df: DataFrame, batch_name: str) -> None:
        """Publish a batch DataFrame with a ``payload`` column, unless ``batch_name`` has already been committed."""
        if (self.folder / validate_name(batch_name)).exists():
            # A stateful query commits state as the batch is evaluated, so a replayed batch must still be evaluated.
            events_df.write.format("noop").mode("append").save()
        else:
            self.folder.commit(
                batch_name,
                events_df.select(
                    *self._event_columns(events_df, batch_name)
                ).write.parquet,
            )

    def _event_columns(
        self, events_df: DataFrame, batch_name: str
    ) -> list[Column | str]:
        """Build the output columns, preserving existing envelope columns and generating any missing event ids."""
        input_columns = events_df.columns
        generated_id = make_event_id(
            F.lit(f"{self.folder.uri}/{batch_name}"), F.monotonically_increasing_id()
        )
        defaults = {
            "scope_name": F.lit(self.scope_name),
            "sent_at": F.expr("CAST(NULL AS timestamp_ntz)"),
            "stored_at": utc_now(),
            "file_path": F.expr("string(NULL)"),
            "line_no": F.expr("bigint(NULL)"),
        }
        envelope_columns = (
            name if name in input_columns else value.alias(name)
            for name, value in defaults.items()
        )
        event_id = (
            F.coalesce("event_id", generated_id)
            if "event_id" in input_columns
            else generated_id
        )
        return [event_id.alias("event_id"), *envelope_columns, "payload"]


def make_event_id(source: Column, sequence_number: Column) -> Column:
    """Build a deterministic event id from a source and sequence number, with no coordination between writers.

    Each source gets an id range starting at its 63-bit hash. There are far fewer ranges than events, so collisions are
    much rarer than with per-event hashes: about 1 in 9 million for a billion lines across a thousand files.
    """
    return F.shiftright(F.xxhash64(source), 1) + sequence_number


def append_routed(
    events_df: DataFrame, streams: Mapping[str, Stream], batch_name: str
) -> None:
    """Publish each event to the stream named in its ``route`` column, evaluating the input only once."""
    first_stream = next(iter(streams.values()))
    routed_df = events_df.select(
        *first_stream._event_columns(events_df, batch_name), "route"
    )
    first_stream.folder.commit_by(
        routed_df, "route", lambda route: streams[route].folder / batch_name
    )


@dataclass(frozen=True)
class ReaderGroup:
    """A named consumer that tracks a job's input offsets in a Structured Streaming checkpoint.

    With ``keep_running``, the job polls until it is stopped. Otherwise it terminates after processing
    the data that was available when it started.
    """

    name: str
    checkpoint: str
    keep_running: bool = False
    poll_interval: str = POLL_INTERVAL

    def consume(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, str], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``batch_handler`` with each micro-batch and a batch name that is stable across replays.

        Temporary tables are cleaned up after each call so that they do not accumulate in long-running jobs.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query id is stored in the checkpoint, so a group with a new checkpoint never reuses a batch name.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with brief_scratch():
                batch_handler(batch_df, f"{self.name}-{query_id}-{batch_id:012d}")

        trigger = (
            {"processingTime": self.poll_interval}
            if self.keep_running
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(output_mode).option(
            "checkpointLocation", self.checkpoint
        )
        spark = stream_df.sparkSession
        # A query copies the session config at startup, so a temporary override is enough.
        with lend_settings(
            spark,
            _STATE_SETTINGS
            | dict.fromkeys(_PARALLELISM_SETTINGS, str(get_shuffle_partitions(spark))),
        ):
            return writer.trigger(**trigger).foreachBatch(process_batch).start()


def _decode_events(
    events_df: DataFrame, record_schema: RecordSchema | None
) -> DataFrame:
    return (
        record_schema.decode(events_df, strict=True).drop("verdict")
        if record_schema
        else events_df
    )
