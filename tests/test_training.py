"""Tests for the solver against independent reference minimisers, and for the multi-model training operators."""

from collections import Counter
from datetime import datetime, time, timedelta

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from glyphline.functions import newton
from glyphline.functions.linear import LinearModel
from glyphline.operators import group_training, training
from glyphline.operators.cross_validation import compare_penalties, cross_validate
from glyphline.operators.training import (
    FitSpec,
    ConvergenceError,
    TrainingSet,
    fit_in_memory,
)
from glyphline.plans.training import (
    fit_model,
    refit_with_warm_start,
    train_scope_models,
)
from glyphline.queries import training as queries
from glyphline.sources.catalog import read_table
from tests import brute_force
from tests.brute_force import Classifier, assert_is_minimiser
from tests.helpers import SimulatedCrash, make_blobs, make_examples_df

FIT_COLUMNS = (
    "model_name",
    "class_label",
    "n_rows",
    "intercept",
    "weights",
    "objective",
)
FEATURE_TRANSFORMS = {
    "as they are": lambda features: features,
    "far from zero": lambda features: features + 1e5,
    "tiny": lambda features: features / 200,
    "repeated columns": lambda features: np.tile(features, 3),
    "all alike": lambda features: features * 0 + 7,
    "mostly zero": lambda features: features * (features > 150),
}


@pytest.mark.parametrize("distortion", FEATURE_TRANSFORMS)
@pytest.mark.parametrize(
    ("n_rows", "c_value"), [(4, 0.01), (25, 0.1), (400, 0.001), (400, 1.0)]
)
def test_solver_converges_to_minimum(distortion, n_rows, c_value):
    features, labels = make_blobs(n_rows, width=12)
    features = FEATURE_TRANSFORMS[distortion](features)
    fitted = fit_in_memory(features, labels, c_value)
    assert_is_minimiser(
        [dict(zip(FIT_COLUMNS, row)) for row in fitted.rows("main")],
        features,
        labels,
        c_value,
    )
    assert not fitted.model.weights[:, -1].any()
    assert fitted.passes < 40


def make_data_with_outliers(
    scale: float, n_outliers: int, mislabelled: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return blob features and labels plus outliers of magnitude `scale`, each brightest in one class's pixel."""
    features, labels = make_blobs(400, width=6)
    classes = np.arange(n_outliers) % 3
    outliers = (
        np.random.default_rng(n_outliers).random((n_outliers, 6))
        + np.eye(3, 6)[classes]
    ) * scale
    return np.vstack([features, outliers]), np.append(
        labels, np.array([0, 2, 5])[(classes + mislabelled) % 3]
    )


def assert_objective_near_bound(rows, features: np.ndarray, labels: np.ndarray) -> None:
    objective = Classifier.from_rows(rows).objective(features, labels, 0.01)
    assert rows[0]["objective"] == pytest.approx(objective)
    assert objective <= 1.02 * brute_force.objective_lower_bound(
        features, labels, 0.01, size_limit=20_000
    )


@pytest.mark.parametrize("size", [1e6, 1e12, 1e30])
@pytest.mark.parametrize(
    ("count", "mislabelled"), [(1, False), (1, True), (4, False), (4, True)]
)
def test_solver_converges_with_extreme_outliers(size, count, mislabelled):
    features, labels = make_data_with_outliers(size, count, mislabelled)
    fitted = fit_in_memory(features, labels, 0.01)
    assert fitted.converged
    assert_objective_near_bound(
        [dict(zip(FIT_COLUMNS, row)) for row in fitted.rows("main")], features, labels
    )


@pytest.mark.parametrize("size", [1e6, 1e12])
def test_solver_handles_identical_outliers_with_conflicting_labels(size):
    features, labels = make_blobs(400, width=6)
    features, labels = np.vstack([features, np.full((2, 6), size)]), np.append(
        labels, [0, 5]
    )
    rows = [
        dict(zip(FIT_COLUMNS, row))
        for row in fit_in_memory(features, labels, 0.01).rows("main")
    ]
    assert_objective_near_bound(rows, features, labels)


def test_large_constant_feature_does_not_change_objective():
    features, labels = make_blobs(400)
    fitted = fit_in_memory(features + [0, 0, 0, 1e30], labels, 0.01)
    assert fitted.objective == pytest.approx(
        fit_in_memory(features, labels, 0.01).objective, rel=1e-3
    )


def test_digit_model_is_robust_to_single_outlier(sample_dir):
    features, labels = brute_force.extract_valid_examples(
        brute_force.read_rows(sample_dir, "train_examples")
    )
    baseline = fit_in_memory(features, labels, 0.01)
    outlier = np.full((1, 196), 1e6)
    fitted = fit_in_memory(
        np.vstack([features, outlier]),
        np.append(labels, baseline.model.predict(outlier)),
        0.01,
    )
    assert baseline.passes < 25 and fitted.objective == pytest.approx(
        baseline.objective, rel=0.01
    )
    val_features = brute_force.extract_valid_examples(
        brute_force.read_rows(sample_dir, "validation_examples")
    )[0]
    assert (
        np.mean(
            fitted.model.predict(val_features) == baseline.model.predict(val_features)
        )
        >= 0.9
    )


@pytest.mark.parametrize("sharded", [False, True])
def test_distributed_fit_converges_with_extreme_outliers(spark, sharded):
    examples_df = make_examples_df(
        spark, *make_data_with_outliers(1e30, 1, mislabelled=True)
    )
    features = np.array(
        [brute_force.pixels(row.img, 6) for row in examples_df.collect()]
    )
    labels = np.array([row.label for row in examples_df.collect()])
    if sharded:
        fits_df = group_training.fit_per_model(
            examples_df.withColumn("model_name", F.lit("a")), width=6, max_task_rows=150
        )
    else:
        fits_df = fit_model(examples_df, "a", width=6)
    assert_objective_near_bound(fits_df.collect(), features, labels)


def test_unconverged_fit_is_not_registered_and_does_not_block_others(
    spark, registry, monkeypatch
):
    monkeypatch.setattr(newton, "MAX_PASSES", 3)
    features, labels = make_blobs(120)
    features[60:] = 7
    examples_df = make_examples_df(spark, features, labels).selectExpr(
        "*", "if(row_id < 60, 'slow', 'blank') AS scope_name"
    )
    with pytest.raises(ConvergenceError):
        fit_model(examples_df, "main", width=4)
    assert {
        row.model_name
        for row in train_scope_models(registry, examples_df, "run", width=4).collect()
    } == {"blank"}
    assert registry.fits.read().filter("weights IS NULL").first().model_name == "slow"


def test_fits_are_correct_when_combined_aggregates_exceed_pass_byte_limit(
    spark, monkeypatch
):
    features, labels = make_blobs(100)
    monkeypatch.setattr(training, "_MAX_PASS_BYTES", 300)
    with TrainingSet(
        make_examples_df(spark, features, labels), width=4
    ) as training_set:
        for fitted in training_set.fit([FitSpec(0.01), FitSpec(0.001)]):
            assert fitted.objective == pytest.approx(
                fit_in_memory(features, labels, fitted.c_value).objective
            )


def test_merged_block_terms_match_full_dataset_terms():
    features = make_blobs(200)[0]
    classes = np.arange(200) % 3
    coefficients = np.random.default_rng(0).normal(0, 0.01, (3, 5))
    full_terms = newton.measure(coefficients, features, classes, True)
    merged_terms = newton.combine(
        *(
            newton.measure(coefficients, features[block], classes[block], True)
            for block in (slice(1), slice(1, 200))
        )
    )
    for actual, expected in zip(
        [*merged_terms[:-1], *merged_terms.curvature],
        [*full_terms[:-1], *full_terms.curvature],
    ):
        np.testing.assert_allclose(actual, expected, rtol=1e-4, atol=1e-5)


def test_fit_on_real_digits_matches_mllib(spark, sample_dir):
    features, labels = brute_force.extract_valid_examples(
        brute_force.read_rows(sample_dir, "train_examples")
    )
    vectors_df = make_examples_df(spark, features, labels).withColumn(
        "features", array_to_vector(F.split("img", " ").cast("array<double>"))
    )
    params = {
        "regParam": 1 / (0.01 * len(labels)),
        "elasticNetParam": 1.0,
        "standardization": False,
        "maxIter": 80,
    }
    mllib_model = LogisticRegression(**params).fit(vectors_df)
    mllib_model = Classifier(
        range(10), mllib_model.interceptVector, mllib_model.coefficientMatrix.toArray()
    )

    model = Classifier.from_rows(
        fit_model(read_table(spark, sample_dir, "train_examples"), "main").collect()
    )
    assert model.objective(features, labels, 0.01) == pytest.approx(
        mllib_model.objective(features, labels, 0.01), rel=0.01
    )
    val_features = brute_force.extract_valid_examples(
        brute_force.read_rows(sample_dir, "validation_examples")
    )[0]
    assert (
        np.mean(model.predict(val_features) == mllib_model.predict(val_features)) >= 0.9
    )


def test_tree_aggregation_matches_in_memory_fit(spark, monkeypatch):
    features, labels = make_blobs(9000)
    monkeypatch.setattr(training, "_COLLECTED_BYTES", 0)
    monkeypatch.setattr(training, "MERGE_FAN_IN", 2)
    with TrainingSet(
        make_examples_df(spark, features, labels), F.col("row_id") % 2, width=4
    ) as training_set:
        full_fit, odd_rows_fit, empty_fit = training_set.fit(
            [FitSpec(), FitSpec(parts={1}), FitSpec(parts={2})]
        )
    assert full_fit.objective == pytest.approx(
        fit_in_memory(features, labels, 0.01).objective
    )
    assert odd_rows_fit.objective == pytest.approx(
        fit_in_memory(features[1::2], labels[1::2], 0.01).objective
    )
    assert empty_fit is None


def test_fit_recovers_from_cache_eviction(spark):
    features, labels = make_blobs(300)
    with TrainingSet(
        make_examples_df(spark, features, labels).repartition(16), width=4
    ) as training_set:
        [fitted] = training_set.fit(
            [FitSpec()],
            on_pass=lambda progress: progress.passes == 5
            and spark.catalog.clearCache(),
        )
    assert fitted.objective == pytest.approx(
        fit_in_memory(features, labels, 0.01).objective
    )


def test_training_skips_invalid_embeddings(spark, odd_dir):
    valid_rows = [
        row
        for row in brute_force.read_rows(odd_dir, "embeddings")
        if row["vec_id"] <= 60
    ]
    features = np.array([row["embedding"] for row in valid_rows])
    labels = np.array([row["label"] for row in valid_rows])
    class_rows = queries.train_l1_logistic(spark, odd_dir).collect()
    assert {row.class_label: row.n_rows for row in class_rows} == Counter(
        labels.tolist()
    )
    assert_is_minimiser(class_rows, features, labels, 10.0)


def test_small_and_large_groups_are_fitted_independently(spark, monkeypatch):
    features, labels = make_blobs(500)
    names = np.array(
        ["large"] * 270
        + ["Large"] * 65
        + ["small"] * 60
        + ["tiny"] * 39
        + ["alone"]
        + ["same"] * 65
    )
    labels[names == "same"] = 2
    examples_df = make_examples_df(spark, features, labels).withColumn(
        "model_name", F.lit(names.tolist())[F.col("row_id")]
    )
    monkeypatch.setattr(group_training, "MERGE_FAN_IN", 2)
    rows = group_training.fit_per_model(
        examples_df, width=4, max_task_rows=60
    ).collect()
    assert Counter(row.model_name for row in rows) == {
        "large": 3,
        "Large": 3,
        "small": 3,
        "tiny": 3,
    }
    for name in {row.model_name for row in rows}:
        mask = names == name
        assert_is_minimiser(
            [row for row in rows if row.model_name == name],
            features[mask],
            labels[mask],
            0.01,
        )


def test_each_scope_with_multiple_labels_gets_next_model_version(spark, odd_dir):
    examples, existing_versions = (
        brute_force.read_rows(odd_dir, table)
        for table in ("train_examples", "model_versions")
    )
    saved_rows = queries.train_per_scope(spark, odd_dir).collect()
    for name in {row["scope_name"] for row in examples}:
        features, labels = brute_force.extract_valid_examples(
            [row for row in examples if row["scope_name"] == name]
        )
        rows = [row for row in saved_rows if row.model_name == name]
        latest_version = max(
            (
                row["model_version"]
                for row in existing_versions
                if row["model_name"] == name
            ),
            default=0,
        )
        assert {row.model_version for row in rows} == {latest_version + 1}
        assert {row.class_label: row.n_rows for row in rows} == Counter(labels.tolist())
        assert_is_minimiser(rows, features, labels, 0.01)


def test_cross_validation_matches_brute_force_refits(spark, odd_dir):
    features, labels = brute_force.extract_valid_examples(
        brute_force.read_rows(odd_dir, "validation_examples")
    )
    rows = queries.cross_val_scores(spark, odd_dir).collect()
    assert [row.fold for row in rows] == [0, 1, 2, 3, 4]
    for row in rows:
        test_mask = brute_force.assign_stratified_folds(labels) == row.fold
        reference = Classifier.minimiser(features[~test_mask], labels[~test_mask], 0.01)
        assert (row.n_train, row.n_test) == ((~test_mask).sum(), test_mask.sum())
        assert row.objective == pytest.approx(
            reference.objective(features[~test_mask], labels[~test_mask], 0.01),
            rel=0.01,
        )
        assert row.score == pytest.approx(
            brute_force.macro_precision(
                labels[test_mask], reference.predict(features[test_mask])
            ),
            abs=0.1,
        )


def test_folds_with_no_test_rows_or_single_training_label_have_no_score(spark):
    examples_df = make_examples_df(
        spark, np.array([[0.0], [1], [250]]), np.array([4, 4, 9])
    )
    results = cross_validate(examples_df, [0.01], width=1)
    metrics = [(result.n_test, result.score) for result in results]
    assert metrics == [(1, 1.0), (1, 1.0), (1, None), (0, None), (0, None)]
    assert compare_penalties(examples_df.limit(1), [0.01], width=1).count() == 0


def test_penalty_selection_breaks_ties_by_smallest_c_value(spark):
    labels = np.arange(40) % 2
    report_df = compare_penalties(
        make_examples_df(spark, 250.0 * labels[:, None], labels),
        [0.1, 1e-6, 0.01],
        folds=2,
        width=1,
    )
    summary = [
        (row.c_value, row.mean_nonzero > 0, row.mean_score, row.chosen)
        for row in report_df.collect()
    ]
    assert summary == [
        (1e-6, False, 0.25, False),
        (0.01, True, 1.0, True),
        (0.1, True, 1.0, False),
    ]


def test_warm_start_uses_only_classes_of_deployed_version(spark, odd_dir):
    weights = brute_force.read_rows(odd_dir, "model_weights")
    initial_model = Classifier.from_rows(
        row
        for row in weights
        if (row["model_name"], row["model_version"]) == ("main", 4)
    )
    features, labels = brute_force.extract_valid_examples(
        brute_force.read_rows(odd_dir, "train_examples")
    )
    has_known_label = np.isin(labels, initial_model.labels)
    rows = queries.warm_start_retrain(spark, odd_dir).collect()
    assert (
        rows[0].objective
        < rows[0].start_objective
        == pytest.approx(
            initial_model.objective(
                features[has_known_label], labels[has_known_label], 0.01
            )
        )
    )
    assert_is_minimiser(rows, features[has_known_label], labels[has_known_label], 0.01)


def test_interrupted_fit_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    features, labels = make_blobs(300)
    initial_model = LinearModel(
        np.array([0, 2, 5, 8]), np.zeros(4), np.eye(4) / 200, "main", 3
    )
    original_advance = newton.NewtonSolver.advance
    iterates = []

    def crash_on_fourth_advance(solver, terms):
        iterates.append(solver.best)
        if len(iterates) == 4:
            raise SimulatedCrash
        original_advance(solver, terms)

    def refit() -> list:
        return refit_with_warm_start(
            initial_model,
            make_examples_df(spark, features, labels),
            str(tmp_path),
            save_every=3,
        ).collect()

    monkeypatch.setattr(newton.NewtonSolver, "advance", crash_on_fourth_advance)
    with pytest.raises(SimulatedCrash):
        refit()
    rows = refit()
    np.testing.assert_array_equal(iterates[4], iterates[3])
    assert_is_minimiser(rows, features, labels, 0.01)
    assert rows[-1].n_rows == 0
    assert rows[0].start_objective == pytest.approx(
        Classifier([0, 2, 5, 8], 0, initial_model.weights).objective(
            features, labels, 0.01
        )
    )
    n_passes = len(iterates)
    assert refit() == rows and len(iterates) == n_passes


def test_penalty_report_matches_brute_force_refits(spark, odd_dir):
    features, labels = brute_force.extract_valid_examples(
        brute_force.read_rows(odd_dir, "train_examples")
    )
    rows = queries.select_penalty(spark, odd_dir).collect()
    folds = brute_force.assign_stratified_folds(labels)
    assert [row.c_value for row in rows] == [0.001, 0.01, 0.1] and sum(
        row.chosen for row in rows
    ) == 1
    for row in rows:
        objectives, scores = [], []
        for test_mask in (folds == fold for fold in range(5)):
            reference = Classifier.minimiser(
                features[~test_mask], labels[~test_mask], row.c_value
            )
            objectives.append(
                reference.objective(
                    features[~test_mask], labels[~test_mask], row.c_value
                )
            )
            scores.append(
                brute_force.macro_precision(
                    labels[test_mask], reference.predict(features[test_mask])
                )
            )
        assert row.mean_objective == pytest.approx(np.mean(objectives), rel=0.01)
        assert row.mean_score == pytest.approx(np.mean(scores), abs=0.05)


def test_each_weekly_version_matches_brute_force_fit(spark, odd_dir):
    examples = brute_force.read_rows(odd_dir, "train_examples")
    val_features, val_labels = brute_force.extract_valid_examples(
        brute_force.read_rows(odd_dir, "validation_examples")
    )
    weeks = sorted(queries.periodic_retrain(spark, odd_dir).collect())
    assert len(weeks) > 1 and [week.model_version for week in weeks] == list(
        range(1, len(weeks) + 1)
    )
    for week in weeks:
        week_end = datetime.combine(week.week_start, time()) + timedelta(days=7)
        features, labels = brute_force.extract_valid_examples(
            [
                row
                for row in examples
                if (row["collected_at"] or datetime.min) < week_end
            ]
        )
        reference = Classifier.minimiser(features, labels, 0.01)
        assert week.n_train == len(labels)
        assert week.objective == pytest.approx(
            reference.objective(features, labels, 0.01), rel=0.01
        )
        assert week.score == pytest.approx(
            brute_force.macro_precision(val_labels, reference.predict(val_features)),
            abs=0.05,
        )
