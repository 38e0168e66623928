"""Test running aggregates across range buckets, and the operators built on them, against sequential references."""

import random
from contextlib import contextmanager
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from glyphline.operators.folds import assign_folds, with_fold
from glyphline.operators.gate import replay_gate
from glyphline.operators.ordered import (
    PrecedingMin,
    LastNonNull,
    PrecedingSum,
    as_of_join,
    with_preceding_aggregates,
    with_range_bucket,
)
from glyphline.session import create_local_df
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.helpers import make_examples_df


@contextmanager
def slices(spark, count: int):
    original_count = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", count)
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_count)


def generate_skewed_rows() -> list[tuple]:
    rng = random.Random(1)
    positions = [
        *range(300),
        *(2**63 - 1 - step for step in range(5)),
        *(-(2**step) for step in range(64)),
    ]
    return [
        (rng.choice("aaaabcd"), position, rng.choice([None, None, rng.randrange(99)]))
        for position in positions
    ]


@pytest.mark.parametrize("descending", [False, True])
def test_aggregates_cover_exactly_the_preceding_rows_per_key(spark, descending):
    rows = sorted(generate_skewed_rows(), reverse=descending)
    value_col = F.col("value")
    expected = []
    for index, row in enumerate(rows):
        preceding = [
            value
            for key, _, value in rows[:index]
            if key == row[0] and value is not None
        ]
        expected.append(
            (
                *row,
                sum(preceding),
                min(preceding, default=None),
                preceding[-1] if preceding else None,
            )
        )

    df = create_local_df(spark, rows, "key string, position bigint, value int")
    aggregates = {
        "total": PrecedingSum(value_col),
        "least": PrecedingMin(value_col),
        "nearest": LastNonNull(value_col),
    }
    with slices(spark, 50):
        assert_same_rows(
            with_preceding_aggregates(
                df, ["key"], ["position"], descending, **aggregates
            ).collect(),
            expected,
        )


def test_range_buckets_are_balanced_on_skewed_data(spark):
    df = create_local_df(
        spark, generate_skewed_rows(), "key string, position bigint, value int"
    )
    with slices(spark, 20):
        assert (
            with_range_bucket(df, "position")
            .groupBy("slice")
            .count()
            .agg(F.max("count"))
            .first()[0]
            <= 1.3 * 369 / 20
        )


@pytest.mark.parametrize("max_periods", [1, 1000])
def test_as_of_join_matches_latest_change_at_or_before_fact_time(spark, max_periods):
    rng = random.Random(5)
    timestamps = [
        datetime(2025, 3, 9, 2) + timedelta(microseconds=step**5)
        for step in range(-20, 90)
    ]
    changes = [
        (key, time, rng.randrange(99))
        for key in "ab"
        for time in rng.sample(timestamps[5:], 30)
    ]
    facts = [(rng.choice("aabc"), rng.choice(timestamps)) for _ in range(400)]

    def get_value_as_of(key: str, time: datetime) -> int | None:
        return max(
            (change for change in changes if change[0] == key and change[1] <= time),
            default=[None],
        )[-1]

    facts_df = create_local_df(spark, facts, "key string, time timestamp_ntz")
    changes_df = create_local_df(
        spark, changes, "key string, time timestamp_ntz, value int"
    )
    joined_df = as_of_join(facts_df, changes_df, "key", "time", "value", max_periods)
    assert_same_rows(
        joined_df.collect(), [(*fact, get_value_as_of(*fact)) for fact in facts]
    )


@pytest.mark.parametrize("count", [1, 3, 30])
def test_partitioned_gate_replay_matches_sequential_replay(spark, count):
    rng, margins = random.Random(2), [0.0, 0.05, 0.2]
    scores = {
        name: [round(rng.random() * 0.5 + step / 400, 2) for step in range(size)]
        for name, size in [("a", 200), ("b", 9)]
    }
    expected = []
    for name, history in scores.items():
        for margin in margins:
            deployed = [0]
            for version in range(1, len(history)):
                if history[version] >= history[deployed[-1]] - margin - 1e-9:
                    deployed.append(version)
            expected.append(
                (
                    name,
                    margin,
                    len(deployed),
                    len(history) - len(deployed),
                    deployed[-1],
                    history[deployed[-1]],
                )
            )

    rows = [
        (name, version, score)
        for name, history in scores.items()
        for version, score in enumerate(history)
    ]
    with slices(spark, count):
        replayed_df = replay_gate(
            create_local_df(
                spark, rows, "model_name string, model_version bigint, score double"
            ),
            margins,
        )
        assert_same_rows(replayed_df.collect(), expected)


def test_remainder_rows_are_assigned_to_folds_round_robin_across_classes(spark):
    examples_df = make_examples_df(
        spark, np.zeros((12, 1)), np.array([1, 0, 1, 1, 0, 0, 1, 0, 1, 1, 0, 1])
    )
    folds = [
        row.fold
        for row in sorted(assign_folds(examples_df, folds=3, width=1).collect())
    ]
    assert folds == [0, 0, 0, 0, 1, 1, 1, 2, 1, 2, 2, 2]


def test_with_fold_handles_classes_smaller_than_fold_count(spark):
    labels = np.random.default_rng(3).permutation(
        [4] * 61 + [-1] * 13 + [9] * 3 + [2, 7, 7]
    )
    rows = sorted(
        with_fold(make_examples_df(spark, np.zeros((80, 1)), labels), width=1).collect()
    )
    assert [row.fold for row in rows] == brute_force.assign_stratified_folds(
        labels
    ).tolist()
