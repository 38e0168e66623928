"""Tests for streams under restarts, replays and concurrent jobs. The corrupt events are synthetic."""

import gzip
import json
import os
from datetime import date, datetime
from pathlib import Path

import pytest
from glyphline.session import create_local_df
from glyphline.sources.catalog import SCHEMAS
from glyphline.streaming.archive import archive_examples, example_archive
from glyphline.streaming.consumers import deliver_from_commits, positions_table
from glyphline.streaming.dead_letters import DEAD_LETTER_SCHEMA, route_by_scorability
from tests.comparing import assert_same_rows
from tests.helpers import delete_last_commit, publish_events, write_files


def read_payloads(stream) -> list[str]:
    return sorted(row.payload for row in stream.read().collect())


def test_events_are_routed_once_to_clean_or_dead_letter_stream_after_replay(scope):
    source, clean_stream, dead_letter_stream = (
        scope.stream(name) for name in ("input", "clean", "dead")
    )
    for events in ({1: "7,1 2", 2: "7,1", 3: None}, {4: ',"3 4"', 5: "7,"}):
        publish_events(source, events)
        route_by_scorability(
            source.follow(),
            clean_stream,
            dead_letter_stream,
            scope.group("divert"),
            width=2,
        ).awaitTermination()
        delete_last_commit(scope.group("divert"))
    assert read_payloads(clean_stream) == [',"3 4"', "7,1 2"]
    dead_letters_df = dead_letter_stream.read(DEAD_LETTER_SCHEMA).select(
        "event_id", "reason", "original"
    )
    assert_same_rows(
        dead_letters_df.collect(),
        [(2, "wrong_width", "7,1"), (3, "empty", None), (5, "missing_img", "7,")],
    )


@pytest.mark.parametrize("small_batch", [0, 100])
def test_archive_deduplicates_events_and_partitions_by_day(
    spark, scope, tmp_path, monkeypatch, small_batch
):
    monkeypatch.setattr("glyphline.sources.tables.BROADCAST_ROWS", small_batch)
    source = scope.stream("input")
    table = example_archive(spark, str(tmp_path / "archive"))

    def run_archiver(group: str) -> None:
        rejected_stream = scope.stream(f"{group}-rejected")
        archive_examples(
            source.follow(), table, rejected_stream, scope.group(group)
        ).awaitTermination()

    assert table.read().count() == 0
    publish_events(source, {1: "7,a", 2: "corrupt"}, datetime(2025, 3, 3, 23, 59))
    publish_events(source, {3: ",b"}, datetime(2025, 3, 9))
    run_archiver("archive")
    delete_last_commit(scope.group("archive"))
    publish_events(source, {1: "7,a", 4: "7,a"}, datetime(2025, 3, 3, 23, 59))
    run_archiver("archive")
    run_archiver("from-the-start")

    expected = [
        (1, 7.0, date(2025, 3, 3)),
        (3, None, date(2025, 3, 9)),
        (4, 7.0, date(2025, 3, 3)),
    ]
    assert_same_rows(
        table.read().select("event_id", "label", "stored_day").collect(), expected
    )
    partition_dirs = sorted(path.name for path in Path(tmp_path, "archive").iterdir())
    assert partition_dirs == ["stored_day=2025-03-03", "stored_day=2025-03-09"]
    assert read_payloads(scope.stream("archive-rejected")) == ["field_count,,corrupt"]


def test_consumer_starts_from_committed_offset_and_receives_out_of_order_events(
    spark, scope, tmp_path
):
    source = scope.stream("input")
    output = scope.stream("output")
    now = datetime(2025, 3, 3)
    commits = [
        (1, "site", "readers", 90, now),
        (2, "site", "readers", 10, now),
        (3, "site", "others", 99, now),
    ]

    def run_consumer() -> None:
        commits_df = create_local_df(spark, commits, SCHEMAS["reader_commits"])
        deliver_from_commits(
            source.follow(), commits_df, output, str(tmp_path), scope.group("readers")
        ).awaitTermination()

    publish_events(source, {10: "read before", 50: "a"})
    run_consumer()
    delete_last_commit(scope.group("readers"))
    commits.append((4, "site", "readers", 50, now))
    publish_events(source, {5: "read before", 20: "b", 50: "a"})
    run_consumer()
    run_consumer()
    assert read_payloads(output) == ["a", "a", "b"]
    positions_df = (
        positions_table(spark, str(tmp_path), "readers").read().drop("batch_name")
    )
    assert positions_df.collect() == [("readers", "site", 10, 3, 50)]
