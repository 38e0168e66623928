"""Consumers that resume from a reader group's externally committed offsets in each scope."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from glyphline.operators.lookups import LookupTable
from glyphline.operators.positions import get_committed_positions
from glyphline.sources.streams import ReaderGroup, Stream
from glyphline.sources.tables import AppendTable, UpsertTable

_START_POSITIONS_SCHEMA = "scope_name string, start_position bigint"
_POSITIONS_SCHEMA = f"group_name string, {_START_POSITIONS_SCHEMA}, n_delivered bigint, end_position bigint, batch_name string"


def positions_table(spark: SparkSession, location: str, group_name: str) -> UpsertTable:
    """Return a group's progress table, with one row per scope seen. ``batch_name`` is the row's last applied batch."""
    return UpsertTable(
        spark,
        f"{location}/{group_name}/progress",
        _POSITIONS_SCHEMA,
        ["group_name", "scope_name"],
    )


def deliver_from_commits(
    events: DataFrame,
    commits: DataFrame,
    output: Stream,
    positions_location: str,
    group: ReaderGroup,
) -> StreamingQuery:
    """Deliver events after the group's latest committed offset in each scope and save its new offsets.

    Commits are read only on the group's first start. After that the checkpoint tracks progress, so an
    out-of-order event (one arriving after a higher ID) is still delivered exactly once.
    """
    spark = events.sparkSession
    positions = positions_table(spark, positions_location, group.name)
    committed = get_committed_positions(
        commits.filter(F.col("group_name") == group.name)
    )
    start_positions = AppendTable(
        spark, f"{positions_location}/{group.name}/starts", _START_POSITIONS_SCHEMA
    ).append(
        "first-start",
        lambda: committed.selectExpr("scope_name", "last_event_id AS start_position"),
    )
    start_positions = LookupTable(start_positions, ["scope_name"])

    def deliver_batch(batch: DataFrame, batch_name: str) -> None:
        should_deliver = F.expr("(event_id <= start_position) IS NOT TRUE")
        flagged_events = start_positions.attach(batch).withColumn("due", should_deliver)
        output.append(flagged_events.filter("due"), batch_name)
        batch_stats = flagged_events.groupBy("scope_name", "start_position").agg(
            F.expr("count_if(due) AS n_new"),
            F.expr("max(event_id) FILTER (WHERE due) AS highest"),
        )
        positions.upsert(
            batch_stats.join(
                positions.read().drop("start_position"), "scope_name", "left"
            )
            .filter(~F.col("batch_name").eqNullSafe(batch_name))
            .select(
                F.lit(group.name).alias("group_name"),
                "scope_name",
                "start_position",
                F.expr("coalesce(n_delivered, 0) + n_new AS n_delivered"),
                F.expr(
                    "greatest(start_position, end_position, highest) AS end_position"
                ),
                F.lit(batch_name).alias("batch_name"),
            )
        )

    return group.consume(events, deliver_batch)
