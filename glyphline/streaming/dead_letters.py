"""Route invalid events to a dead-letter stream so that a bad record never fails a job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from glyphline.defaults import IMAGE_WIDTH
from glyphline.functions.records import RecordSchema
from glyphline.operators.scoring import scoring_status
from glyphline.sources.streams import ReaderGroup, Stream, append_routed

# The rejection reason, source file path (if any) and original payload.
DEAD_LETTER_SCHEMA = RecordSchema(
    {"reason": "string", "file_path": "string", "original": "string"}
)


def append_or_dead_letter(
    events: DataFrame, target: Stream, dead_letters: Stream, batch_name: str
) -> None:
    """Publish events whose ``verdict`` is ``ok`` to ``target`` and the rest to ``dead_letters``."""
    routed = _wrap_invalid_events(events).withColumn(
        "route", F.expr("if(verdict = 'ok', 'target', 'dead')")
    )
    append_routed(routed, {"target": target, "dead": dead_letters}, batch_name)


def as_dead_letters(events: DataFrame) -> DataFrame:
    """Return the events whose ``verdict`` is not ``ok``, formatted for a dead-letter stream."""
    return _wrap_invalid_events(events.filter("verdict != 'ok'"))


def route_by_scorability(
    events: DataFrame,
    target: Stream,
    dead_letters: Stream,
    group: ReaderGroup,
    width: int = IMAGE_WIDTH,
) -> StreamingQuery:
    """Route scorable events to ``target`` and all others to ``dead_letters``."""
    validated = events.withColumn("verdict", scoring_status(F.col("payload"), width))
    return group.consume(
        validated,
        lambda batch, name: append_or_dead_letter(batch, target, dead_letters, name),
    )


def _wrap_invalid_events(events: DataFrame) -> DataFrame:
    file_path = F.col("file_path") if "file_path" in events.columns else F.lit(None)
    enriched = events.withColumns(
        {
            "reason": F.col("verdict"),
            "file_path": file_path,
            "original": F.col("payload"),
        }
    )
    payload = F.when(F.col("verdict") == "ok", F.col("payload")).otherwise(
        DEAD_LETTER_SCHEMA.encode()
    )
    return enriched.withColumn("payload", payload)
