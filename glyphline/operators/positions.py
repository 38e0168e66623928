"""Committed positions and lag of consumer groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphline.operators.ordered import (
    PrecedingMin,
    PrecedingSum,
    with_preceding_aggregates,
)


def get_committed_positions(commits: DataFrame) -> DataFrame:
    """Return the ``last_event_id`` of the latest commit per scope and group, even if an earlier one was higher."""
    position = F.max_by("last_event_id", "commit_id")
    return commits.groupBy("scope_name", "group_name").agg(
        position.alias("last_event_id")
    )


def compute_consumer_lag(events: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the number of distinct events after each committed position and their earliest ``stored_at``.

    Positions are unioned with their scope's events and sorted newest first, so the events are counted
    once regardless of how many consumer groups read the scope.
    """
    distinct_events = (
        events.select("scope_name", "event_id", "stored_at")
        .distinct()
        .withColumn("kind", F.lit(1))
    )
    # A position sorts before the event with the same id, which is already consumed. A null position sorts last.
    positions = get_committed_positions(commits).selectExpr(
        "*",
        f"coalesce(last_event_id, {-(2**63)}L) AS event_id",
        "if(last_event_id IS NULL, 0, 2) AS kind",
    )
    return (
        with_preceding_aggregates(
            distinct_events.unionByName(positions, allowMissingColumns=True),
            ["scope_name"],
            ["event_id", "kind"],
            descending=True,
            n_pending=PrecedingSum(F.expr("int(kind = 1)")),
            oldest_pending_at=PrecedingMin(F.col("stored_at")),
        )
        .filter("kind != 1")
        .select(
            "scope_name",
            "group_name",
            "last_event_id",
            "n_pending",
            "oldest_pending_at",
        )
    )
