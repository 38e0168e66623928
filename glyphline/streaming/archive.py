"""Archive streamed examples to a deduplicated table for later training and replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from glyphline.functions.records import EXAMPLE_RECORD
from glyphline.sources.streams import ReaderGroup, Stream
from glyphline.sources.tables import DailyEventTable
from glyphline.streaming.dead_letters import as_dead_letters

_ARCHIVE_COLUMNS = (
    "event_id",
    "scope_name",
    "label",
    "img",
    "date(stored_at) AS stored_day",
)


def example_archive(spark: SparkSession, location: str) -> DailyEventTable:
    """Return the table of archived examples."""
    return DailyEventTable(
        spark, location, "event_id bigint, scope_name string, label float, img string"
    )


def archive_examples(
    events: DataFrame, table: DailyEventTable, dead_letters: Stream, group: ReaderGroup
) -> StreamingQuery:
    """Merge example records into the table by ``event_id`` and send corrupt events to ``dead_letters``.

    Events are deduplicated against the table itself, so replaying the stream under a new group adds no rows to it.
    """

    def merge_batch(batch: DataFrame, batch_name: str) -> None:
        batch.persist()
        try:
            dead_letters.append(as_dead_letters(batch), batch_name)
            records = batch.filter("verdict = 'ok'").withColumns(
                EXAMPLE_RECORD.fields(F.col("payload"))
            )
            table.merge(records.selectExpr(*_ARCHIVE_COLUMNS), batch_name)
        finally:
            batch.unpersist()

    return group.consume(
        events.withColumn("verdict", EXAMPLE_RECORD.verdict(F.col("payload"))),
        merge_batch,
    )
