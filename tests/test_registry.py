"""Tests for model version registration, validation and promotion, including retries after partial failures."""

import math
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from glyphline.operators import history
from glyphline.operators.reports import parse_comparisons
from glyphline.plans import bulk_validation, retraining, validation
from glyphline.plans.validation import ValidationMetrics
from glyphline.queries import evaluation_sql, registry_sql
from glyphline.queries import registry as queries
from glyphline.session import create_local_df
from glyphline.sources.catalog import read_table
from glyphline.sources.registry import Registry, VersionRoles, make_model_run_id
from tests import brute_force
from tests.brute_force import Classifier
from tests.comparing import assert_matches_sql, run_sql
from tests.helpers import (
    SimulatedCrash,
    make_blobs,
    make_examples_csv,
    make_examples_df,
    interrupt,
    get_logged_stages,
    save_version,
    write_files,
)

ACCURATE_WEIGHTS = {0: [1.0, 0, 0, 0], 2: [0, 1.0, 0, 0], 5: [0, 0, 1.0, 0]}
INACCURATE_WEIGHTS = {0: [-1.0, 0, 0, 0], 2: [0, -1.0, 0, 0], 5: [0, 0, -1.0, 0]}
FIRST_DEPLOYMENT_EVENTS = [(1, "GENERATED"), (1, "VALIDATED"), (1, "DEPLOYED")]


def read_report_lines(registry: Registry) -> list[str]:
    return [row.line_text for row in sorted(registry.reports.read().collect())]


def read_text_report(location: Path) -> list[str]:
    return "".join(
        path.read_text() for path in sorted(location.glob("*/model_name=main/*.txt"))
    ).splitlines()


@pytest.mark.parametrize(
    ("deployed", "candidate", "accepted"),
    [
        (0.8, 0.9, True),
        (0.75, 0.25, True),
        (0.8, 0.3, True),
        (0.75, 0.125, False),
        (0.75, math.nan, False),
        (None, 1.0, False),
    ],
)
def test_promotion_requires_valid_scores_within_tolerance(
    spark, deployed, candidate, accepted
):
    decision = validation.decide_promotion(
        spark,
        "main",
        VersionRoles(1, 2),
        ValidationMetrics(9, deployed),
        ValidationMetrics(9, candidate),
    )
    assert decision.first().accepted is accepted


def test_version_is_logged_exactly_once_after_it_is_saved(registry, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(registry.weights, "append", interrupt)
        save_version(registry, "first", ACCURATE_WEIGHTS)
    assert get_logged_stages(registry) == []

    for _ in range(2):
        registry.register("first", interrupt)
    save_version(registry, "second", INACCURATE_WEIGHTS)
    assert get_logged_stages(registry) == [(1, "GENERATED"), (2, "GENERATED")]
    first, second, third = registry.load("main", [1, 2, 3])
    assert (first.weights.tolist(), second.weights.tolist(), third) == (
        list(ACCURATE_WEIGHTS.values()),
        list(INACCURATE_WEIGHTS.values()),
        None,
    )


def test_first_version_deploys_unscored_and_poor_candidate_is_reported_not_promoted(
    spark, tmp_path
):
    registry = Registry(
        spark, f"{tmp_path}/registry", report_location=f"{tmp_path}/reports"
    )
    assert (
        validation.validate_and_promote(
            registry, f"{tmp_path}/never-read", "main", "early"
        ).count()
        == 0
    )
    save_version(registry, "first", ACCURATE_WEIGHTS)
    validation.validate_and_promote(registry, f"{tmp_path}/never-read", "main", "first")
    assert (get_logged_stages(registry), read_report_lines(registry)) == (
        FIRST_DEPLOYMENT_EVENTS,
        [],
    )

    features, labels = make_blobs(60)
    save_version(registry, "second", INACCURATE_WEIGHTS)
    data_dir = write_files(
        tmp_path / "data", {"a.csv": make_examples_csv(features, labels)}
    )
    validation.validate_and_promote(
        registry, data_dir, "main", "second", method="holdout", width=4
    )
    assert get_logged_stages(registry) == [*FIRST_DEPLOYMENT_EVENTS, (2, "GENERATED")]
    [comparison] = parse_comparisons(registry.reports.read()).collect()
    assert read_text_report(tmp_path / "reports") == read_report_lines(registry)
    expected_scores = [
        brute_force.macro_precision(
            labels, Classifier(list(w), 0, list(w.values())).predict(features)
        )
        for w in (ACCURATE_WEIGHTS, INACCURATE_WEIGHTS)
    ]
    assert comparison[2:] == pytest.approx(
        (1, expected_scores[0], 2, expected_scores[1], False)
    )


def test_validation_refits_and_retry_reuses_saved_decision(
    registry, tmp_path, monkeypatch
):
    features, labels = make_blobs(100)
    data_dir = write_files(
        tmp_path / "data",
        {
            "b.csv": make_examples_csv(features[9:], labels[9:]),
            "a.csv": make_examples_csv(features[:9], labels[:9]),
        },
    )
    save_version(registry, "first", ACCURATE_WEIGHTS, deploy=True)
    save_version(registry, "second", INACCURATE_WEIGHTS)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(registry, "log_stages", interrupt)
        validation.validate_and_promote(registry, data_dir, "main", "second", width=4)
    assert registry.roles("main") == (1, 2)

    for _ in range(2):
        [decision] = validation.validate_and_promote(
            registry, f"{tmp_path}/never-read", "main", "second"
        ).collect()
    assert get_logged_stages(registry) == [
        *FIRST_DEPLOYMENT_EVENTS,
        (2, "GENERATED"),
        (1, "DEPRECATED"),
        (2, "VALIDATED"),
        (2, "DEPLOYED"),
    ]

    is_test = brute_force.assign_stratified_folds(labels) == 0
    reference = Classifier.minimiser(features[~is_test], labels[~is_test], 0.01)
    assert decision.candidate_objective == pytest.approx(
        reference.objective(features[~is_test], labels[~is_test], 0.01), rel=0.01
    )
    assert decision.candidate_score == pytest.approx(
        brute_force.macro_precision(
            labels[is_test], reference.predict(features[is_test])
        )
    )
    assert read_report_lines(registry) == [
        f"deployed model version: 1 scores: {decision.deployed_score}",
        f"generated model version: 2 scores: {decision.candidate_score}",
    ]


def test_different_models_can_share_a_run_id(registry, tmp_path):
    for name in ("a/b", "A/b"):
        save_version(
            registry, make_model_run_id("monday", name), ACCURATE_WEIGHTS, name
        )
        validation.validate_and_promote(
            registry, f"{tmp_path}/never-read", name, "monday"
        )
        assert registry.roles(name) == (1, None)


def test_unscorable_candidate_is_reported_as_nan_and_rejected(registry, tmp_path):
    save_version(registry, "first", ACCURATE_WEIGHTS, deploy=True)
    save_version(registry, "second", ACCURATE_WEIGHTS)
    validation.validate_and_promote(
        registry,
        write_files(tmp_path / "data", {"a.csv": "label,img\n"}),
        "main",
        "second",
    )
    assert registry.roles("main") == (1, 2)
    assert read_report_lines(registry) == [
        "deployed model version: 1 scores: nan",
        "generated model version: 2 scores: nan",
    ]


def test_all_models_are_validated_in_one_job(spark, odd_dir, tmp_path):
    registry = Registry(spark, str(tmp_path), history=odd_dir)
    n_entries = registry.stage_log.read().count()
    n_lines = registry.reports.read().count()
    for _ in range(2):
        decisions = validation.validate_by_stored_weights(
            registry, read_table(spark, odd_dir, "validation_examples"), "nightly"
        )
    rows = assert_matches_sql(
        decisions.drop("deployed_objective", "candidate_objective"),
        evaluation_sql.COMPARE_MODELS,
        odd_dir,
    )
    n_changes = len(run_sql(registry_sql.PROMOTE_REPLACEMENT, odd_dir).fetchall())
    assert (
        registry.stage_log.read().count() - n_entries
        == n_changes
        >= 3 * sum(row.accepted for row in rows)
    )
    assert registry.reports.read().count() == n_lines + 2 * len(rows)


def test_all_models_are_refitted_reported_and_promoted_once(
    spark, odd_dir, tmp_path, monkeypatch
):
    registry = Registry(spark, str(tmp_path), odd_dir, f"{tmp_path}/reports")
    examples = read_table(spark, odd_dir, "validation_examples")
    prior_lines = registry.reports.read().collect()
    pending_models = (
        history.get_version_roles(registry.stage_log.read())
        .dropna(subset="candidate_version")
        .collect()
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(registry, "log_stages", interrupt)
        bulk_validation.validate_by_refits(registry, examples, "nightly")
    results = [
        sorted(
            bulk_validation.validate_by_refits(registry, examples, "nightly").collect()
        )
        for _ in range(2)
    ]
    by_version = {(row.model_name, row.model_version): row for row in results[0]}
    assert results[0] == results[1] and len(by_version) == sum(
        2 - (row.deployed_version is None) for row in pending_models
    )

    c_values = {row[:2]: row.c_value for row in registry.versions.read().collect()}
    all_rows = brute_force.read_rows(odd_dir, "validation_examples")
    for name, deployed, candidate, _ in pending_models:
        if deployed is None:
            assert by_version[name, candidate][2:] == (
                "generated",
                None,
                None,
                None,
                None,
                None,
                "DEPLOYED",
            )
            continue
        features, labels = brute_force.extract_valid_examples(
            [row for row in all_rows if name in ("main", row["scope_name"])]
        )
        is_test, (deployed_row, candidate_row) = brute_force.assign_stratified_folds(
            labels
        ) == 0, (by_version[name, deployed], by_version[name, candidate])
        for row in (deployed_row, candidate_row):
            assert row.n_test == is_test.sum() and (row.coefficients is None) == (
                len(set(labels[~is_test])) < 2
            )
            if row.coefficients:
                matrix = np.reshape(row.coefficients, (-1, 197))
                refit = Classifier(
                    np.unique(labels[~is_test]), matrix[:, 0], matrix[:, 1:]
                )
                fit_args = (
                    features[~is_test],
                    labels[~is_test],
                    c_values.get(row[:2], 0.01),
                )
                assert row.objective == pytest.approx(refit.objective(*fit_args))
                assert row.objective <= 1.01 * Classifier.minimiser(
                    *fit_args
                ).objective(*fit_args)
                predictions = refit.predict(features[is_test])
                assert row.score == pytest.approx(
                    brute_force.macro_precision(labels[is_test], predictions)
                )
            score = "nan" if row.score is None else row.score
            assert (
                row.report_line
                == f"{row.role} model version: {row.model_version} scores: {score}"
            )
        should_promote = (
            candidate_row.score is not None
            and candidate_row.score >= deployed_row.score - 0.5
        )
        expected_stages = (
            ("DEPRECATED", "DEPLOYED") if should_promote else ("DEPLOYED", "GENERATED")
        )
        assert (deployed_row.final_stage, candidate_row.final_stage) == expected_stages

    prior_main_lines = [
        row.line_text for row in sorted(prior_lines) if row.model_name == "main"
    ]
    new_main_lines = sorted(
        row.report_line for row in results[0] if row.model_name == "main"
    )
    assert read_text_report(tmp_path / "reports") == prior_main_lines + new_main_lines


def test_arbitrary_model_names_get_separate_text_reports(spark, tmp_path):
    names = [
        "",
        "~",
        "a/b",
        "A b+c",
        "50%25",
        "é*=.",
        "é" * 300,
        "__HIVE_DEFAULT_PARTITION__",
    ]
    registry = Registry(spark, str(tmp_path), report_location=f"{tmp_path}/reports")
    lines = [(name, 1, f"on {name}") for name in names]
    registry.add_report_lines(
        "run",
        create_local_df(spark, lines, "model_name string, step int, line_text string"),
    )
    assert sorted(registry.reported_by("run").collect()) == sorted(
        (name, f"on {name}") for name in names
    )


def test_new_version_does_not_reuse_number_found_only_in_stage_log(spark, registry):
    schema = "model_name string, step int, model_version bigint, stage string"
    registry.log_stages(
        "dangling", create_local_df(spark, [("main", 1, 7, "DEPRECATED")], schema)
    )
    save_version(registry, "first", ACCURATE_WEIGHTS)
    assert registry.roles("main") == (None, 8)


def test_scores_round_trip_through_report_lines(spark, odd_dir):
    report_df = queries.validation_report(spark, odd_dir)
    assert assert_matches_sql(
        report_df.drop("line_text"), registry_sql.REPORTED_SCORES, odd_dir
    )
    for line in report_df.collect():
        prefix, _, score = line.line_text.rpartition(" ")
        assert (prefix, float(score)) == (
            f"{line.role} model version: {line.model_version} scores:",
            line.score,
        )


def test_unlogged_versions_get_increasing_log_ids_above_existing_max(spark, odd_dir):
    entries = queries.register_unlogged_versions(spark, odd_dir)
    assert assert_matches_sql(
        entries.drop("log_id"), registry_sql.UNLOGGED_VERSIONS, odd_dir
    )
    log_ids = [
        max(row["log_id"] for row in brute_force.read_rows(odd_dir, "stage_log"))
    ]
    log_ids += [row.log_id for row in sorted(entries.collect())]
    assert log_ids == sorted(set(log_ids))


def test_promotion_repair_is_idempotent(spark, odd_dir, tmp_path):
    registry = Registry(spark, str(tmp_path), history=odd_dir)
    assert (
        registry.log_stages(
            "first", history.plan_promotion_repairs(registry.stage_log.read())
        ).count()
        > 0
    )
    assert (
        registry.log_stages(
            "second", history.plan_promotion_repairs(registry.stage_log.read())
        ).count()
        == 0
    )
    deployed = [
        row.model_name
        for row in registry.final_stages().filter("final_stage = 'DEPLOYED'").collect()
    ]
    assert len(deployed) == len(set(deployed))


def test_weekly_retraining_resumes_from_first_incomplete_week(
    spark, registry, monkeypatch
):
    features, labels = make_blobs(200)
    labels[:10] = 0
    # Deliberately mislabel the last week's rows, which outnumber the correctly labelled ones.
    labels[50:] = np.array([2, 0, 5, 0, 0, 0])[labels[50:]]
    timestamps = [None] * 5 + [datetime(2025, 3, 2, 23, 59)] * 5
    timestamps += [datetime(2025, 3, 3)] * 40 + [datetime(2025, 3, 23)] * 150
    collected_at = F.lit([ts and str(ts) for ts in timestamps])[F.col("row_id")].cast(
        "timestamp_ntz"
    )
    train_df = make_examples_df(spark, features, labels).withColumn(
        "collected_at", collected_at
    )

    def retrain():
        return retraining.retrain_weekly(
            registry,
            train_df,
            make_examples_df(spark, *make_blobs(80, seed=1)),
            "main",
            width=4,
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(retraining, "holdout_measures", interrupt)
        retrain()
    weeks = sorted(retrain().collect())
    assert [
        (week.week_start, week.model_version, week.n_train, week.final_stage)
        for week in weeks
    ] == [
        (date(2025, 3, 3), 1, 50, "DEPLOYED"),
        (date(2025, 3, 17), 2, 200, "GENERATED"),
    ]
    for week in weeks:
        train_slice, (test_features, test_labels) = slice(week.n_train), make_blobs(
            80, seed=1
        )
        reference = Classifier.minimiser(
            features[train_slice], labels[train_slice], 0.01
        )
        assert week.objective == pytest.approx(
            reference.objective(features[train_slice], labels[train_slice], 0.01),
            rel=0.01,
        )
        assert week.score == pytest.approx(
            brute_force.macro_precision(test_labels, reference.predict(test_features)),
            abs=0.05,
        )
    assert (
        get_logged_stages(registry) == [*FIRST_DEPLOYMENT_EVENTS, (2, "GENERATED")]
        and len(read_report_lines(registry)) == 2
    )
