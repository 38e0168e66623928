"""Tests for stream scoring across model changes and for training from streams. The corrupt events are synthetic."""

from collections import Counter

import numpy as np
import pytest

from glyphline.functions.linear import LinearModel
from glyphline.operators.model_sets import ModelSetLimits
from glyphline.plans import replay
from glyphline.queries import streams_sql
from glyphline.queries import training as training_queries
from glyphline.queries.shared_sql import SCORABLE_EVENTS
from glyphline.sources.catalog import read_table_stream
from glyphline.sources.registry import Registry
from glyphline.streaming.dead_letters import DEAD_LETTER_SCHEMA
from glyphline.streaming.learning import (
    OnlineUpdateConfig,
    register_last_update,
    train_online,
    updates_table,
)
from glyphline.streaming.serving import (
    PredictionSink,
    serve_deployed,
    serve_latest,
    serve_per_scope,
)
from tests import brute_force
from tests.brute_force import Classifier
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql
from tests.helpers import (
    make_blobs,
    delete_last_commit,
    packed,
    save_version,
    publish_events,
)

IDENTITY_WEIGHTS = {0: [1.0, 0.0], 1: [0.0, 1.0]}
SWAPPED_WEIGHTS = {0: [0.0, 1.0], 1: [1.0, 0.0]}


@pytest.mark.parametrize(
    ("serve", "second_result"), [(serve_deployed, (1, 0.0)), (serve_latest, (2, 1.0))]
)
def test_promotion_takes_effect_on_restart_or_next_micro_batch(
    scope, registry, serve, second_result
):
    source = scope.stream("input")
    sink = PredictionSink(scope, "output", ("model_version", "prediction"))
    publish_events(source, {1: "1,9 0", 2: "1,9"})
    assert (
        serve(source.follow(), registry, "main", sink, scope.group("predict")) is None
    )

    save_version(registry, "first", IDENTITY_WEIGHTS, deploy=True)
    query = serve(
        source.follow(),
        registry,
        "main",
        sink,
        scope.group("predict", keep_running=True),
    )
    try:
        query.processAllAvailable()
        save_version(registry, "second", SWAPPED_WEIGHTS, deploy=True)
        publish_events(source, {3: ",9 0"})
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    delete_last_commit(scope.group("predict"))
    publish_events(source, {4: '0,"9 0"'})
    serve(
        source.follow(), registry, "main", sink, scope.group("predict")
    ).awaitTermination()

    predictions = sink.read().select("event_id", *sink.fields)
    assert_same_rows(
        predictions.collect(), [(1, 1, 0.0), (3, *second_result), (4, 2, 1.0)]
    )
    rejected_df = sink.rejected.read(DEAD_LETTER_SCHEMA).select(
        "event_id", "reason", "original"
    )
    assert rejected_df.collect() == [(2, "wrong_width", "1,9")]


def test_scopes_are_served_when_weights_exceed_broadcast_limit(spark, odd_dir, scope):
    sink = PredictionSink(
        scope, "output", ("model_name", "model_version", "prediction")
    )
    events = read_table_stream(spark, odd_dir, "example_events")
    limits = ModelSetLimits(broadcast_bytes=0, tile_rows=20)
    serve_per_scope(
        events, Registry(spark, odd_dir), sink, scope.group("predict"), limits=limits
    ).awaitTermination()
    assert_matches_sql(
        sink.read().select("event_id", *sink.fields),
        streams_sql.STREAM_PREDICT_PER_SCOPE,
        odd_dir,
    )
    rejected_df = sink.rejected.read(DEAD_LETTER_SCHEMA).selectExpr(
        "event_id", "reason", "original AS payload"
    )
    assert_matches_sql(rejected_df, streams_sql.STREAM_DEAD_LETTERS, odd_dir)


def test_backfill_rescores_all_events_and_is_idempotent(spark, scope, tmp_path):
    source = scope.stream("input")
    table = replay.predictions_table(spark, str(tmp_path / "predictions"))

    def backfill(version: int, weights: dict, consumer_group: str):
        model = LinearModel(
            np.array([0, 1]),
            np.zeros(2),
            np.array(list(weights.values())),
            "main",
            version,
        )
        before_df = table.read()
        replay.backfill(
            source.follow(), model, table, scope.group(consumer_group)
        ).awaitTermination()
        return sorted(replay.diff_predictions(before_df, table.read()).collect())

    publish_events(source, {1: "1,9 0", 2: "corrupt"})
    assert backfill(1, IDENTITY_WEIGHTS, "first") == [(1, 1, 0.0, None, "inserted")]
    publish_events(source, {1: "1,9 0", 3: "1,0 9"})
    assert backfill(2, SWAPPED_WEIGHTS, "second") == [
        (1, 2, 1.0, 0.0, "updated"),
        (3, 2, 0.0, None, "inserted"),
    ]
    assert backfill(2, SWAPPED_WEIGHTS, "again") == [
        (1, 2, 1.0, 1.0, "kept"),
        (3, 2, 0.0, 0.0, "kept"),
    ]


def test_retraining_adds_deduplicated_events_with_known_labels(spark, odd_dir):
    features, labels = brute_force.extract_valid_examples(
        brute_force.read_rows(odd_dir, "train_examples")
    )
    events = run_sql(
        f"SELECT DISTINCT event_id, label, pixels FROM ({SCORABLE_EVENTS})", odd_dir
    ).fetchall()
    event_labels, event_features = zip(
        *((int(label), pixels) for _, label, pixels in events if label in set(labels))
    )

    rows = training_queries.retrain_from_stream(spark, odd_dir).collect()
    file_label_counts = Counter(labels.tolist())
    event_label_counts = Counter(event_labels)
    assert sorted(row[:4] for row in rows) == [
        (label, 5, file_label_counts[label], event_label_counts[label])
        for label in sorted(file_label_counts)
    ]
    brute_force.assert_is_minimiser(
        rows,
        np.vstack([features, event_features]),
        np.append(labels, event_labels),
        0.01,
    )


def test_online_training_adapts_to_drift_and_processes_events_exactly_once(
    spark, scope, registry, tmp_path
):
    stale_model = LinearModel(
        np.array([0, 2, 5]), np.zeros(3), np.eye(3, 4)[[1, 0, 2]] / 50, "main", 1
    )
    source = scope.stream("input")
    updates = updates_table(spark, str(tmp_path / "updates"))
    for seed, n_rows in enumerate([1500, 0, 1500]):
        events = {
            index: f"{label},{packed(row)}"
            for index, (row, label) in enumerate(zip(*make_blobs(n_rows, seed)))
        }
        publish_events(
            source,
            events | {-1: "corrupt", -2: ",1 2 3 4", -3: "2.5,1 2 3 4", -4: "2,1 2"},
        )
        train_online(
            source.follow(), stale_model, updates, scope.group("learn")
        ).awaitTermination()
        delete_last_commit(scope.group("learn"))

    rows = updates.read().collect()
    first_update, second_update = sorted(
        {(row.update_no, row.n_rows, row.accuracy_before) for row in rows}
    )
    assert (first_update[:2], second_update[:2]) == ((1, 1500), (2, 1500))
    assert first_update[2] < 0.4 and second_update[2] > 0.8
    test_features, test_labels = make_blobs(1000, seed=9)
    reference_accuracy = np.mean(
        Classifier.minimiser(*make_blobs(1500), 0.01, steps=300).predict(test_features)
        == test_labels
    )
    updated_model = Classifier.from_rows(row for row in rows if row.update_no == 2)
    assert (
        np.mean(updated_model.predict(test_features) == test_labels)
        > reference_accuracy - 0.03
    )

    register_last_update(registry, updates, "main", "run")
    assert registry.roles("main") == (None, 1)
    np.testing.assert_array_equal(
        registry.load("main", [1])[0].weights, updated_model.weights
    )


@pytest.mark.parametrize(("penalty_per_row", "share_left"), [(0.01, 1), (10_000, 0)])
def test_blank_image_shrinks_weights_only_by_configured_penalty(
    spark, scope, tmp_path, penalty_per_row, share_left
):
    initial_model = LinearModel(
        np.array([0, 1]), np.zeros(2), np.eye(2) / 50, "main", 1
    )
    source = scope.stream("input")
    updates = updates_table(spark, str(tmp_path / "updates"))
    publish_events(source, {1: "1,0 0"})
    config = OnlineUpdateConfig(penalty_per_row=penalty_per_row)
    train_online(
        source.follow(), initial_model, updates, scope.group("learn"), config
    ).awaitTermination()
    updated_model = Classifier.from_rows(updates.read().collect())
    np.testing.assert_allclose(
        updated_model.weights, share_left * initial_model.weights, rtol=1e-4
    )
