"""Test streaming monitors on two input batches, with a simulated crash and replay between them."""

import pytest

from glyphline.queries import monitors_sql
from glyphline.sources.catalog import read_table_stream, read_table
from glyphline.sources.registry import Registry
from glyphline.sources.streams import ReaderGroup
from glyphline.streaming import monitors
from tests import odd_tables
from tests.comparing import assert_matches_sql
from tests.helpers import delete_last_commit, publish_events

CASES = {
    "traffic": ("text_events", monitors_sql.STREAM_TRAFFIC, []),
    "distinct_messages": ("text_events", monitors_sql.EXACT_DISTINCT_MESSAGES, []),
    "current_stages": ("stage_log", monitors_sql.STREAM_REGISTRY_STATE, []),
    "live_precision": ("example_events", monitors_sql.STREAM_LIVE_PRECISION, ["model"]),
    "hourly_accuracy": (
        "example_events",
        monitors_sql.STREAM_HOURLY_ACCURACY,
        ["model"],
    ),
    "prediction_drift": (
        "example_events",
        monitors_sql.STREAM_PREDICTION_DRIFT,
        ["model", "training"],
    ),
    "pixel_drift": ("example_events", monitors_sql.STREAM_PIXEL_DRIFT, ["training"]),
}


@pytest.mark.parametrize("name", CASES)
def test_rows_are_counted_exactly_once_after_replay(spark, odd_dir, tmp_path, name):
    table, reference_sql, input_names = CASES[name]
    input_loaders = {
        "model": lambda: Registry(spark, odd_dir).deployed("main"),
        "training": lambda: read_table(spark, odd_dir, "train_examples"),
    }
    rows = odd_tables.build_tables()[table]
    group = ReaderGroup("monitor", f"{tmp_path}/position")
    (tmp_path / f"{table}.parquet").mkdir()
    monitor = getattr(monitors, name)(
        read_table_stream(spark, str(tmp_path), table),
        *(input_loaders[input_name]() for input_name in input_names),
    )
    for part in range(2):
        odd_tables.write_rows(
            tmp_path / f"{table}.parquet/{part}.parquet", table, rows[part::2]
        )
        monitor.start(f"{tmp_path}/result", group).awaitTermination()
        delete_last_commit(group)
    assert assert_matches_sql(
        monitor.table(f"{tmp_path}/result").read(), reference_sql, odd_dir
    )


def test_approx_distinct_count_is_within_tolerance_at_high_cardinality(spark, tmp_path):
    messages_df = spark.range(200_000).selectExpr(
        "if(id = 0, 'silent', 'busy') AS scope_name",
        "string(nullif(id, 0) div 2) AS message",
    )
    messages_df.write.parquet(f"{tmp_path}/text_events.parquet")
    monitor = monitors.distinct_messages(
        read_table_stream(spark, str(tmp_path), "text_events")
    )
    monitor.start(
        f"{tmp_path}/result", ReaderGroup("monitor", f"{tmp_path}/position")
    ).awaitTermination()
    busy_row, silent_row = sorted(monitor.table(f"{tmp_path}/result").read().collect())
    assert (busy_row.n_rows, busy_row.n_distinct) == (
        199_999,
        pytest.approx(100_000, rel=0.02),
    )
    assert silent_row == ("silent", 0, 0)


def test_identical_images_with_fractional_pixels_report_no_drift(
    spark, scope, tmp_path
):
    training_df = spark.range(77).selectExpr("1L AS label", "'254.3 0.1' AS img")
    publish_events(scope.stream("input"), dict.fromkeys(range(13), "1,254.3 0.1"))
    monitor = monitors.pixel_drift(scope.stream("input").follow(), training_df, width=2)
    monitor.start(f"{tmp_path}/result", scope.group("monitor")).awaitTermination()
    rows = monitor.table(f"{tmp_path}/result").read().drop("week_start").collect()
    assert sorted(rows) == [
        (0, 13, 254.3, 254.3, 0.0, False),
        (1, 13, 0.1, 0.1, 0.0, False),
    ]
