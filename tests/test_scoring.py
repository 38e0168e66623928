"""Tests for single- and multi-model scoring, and for metrics that have no exact SQL equivalent."""

import subprocess
import sys
from collections import defaultdict

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from glyphline.functions.linear import LinearModel
from glyphline.operators.bootstrap import bootstrap_gain
from glyphline.operators.calibration import best_temperature
from glyphline.operators.diagnostics import one_against_rest_auc
from glyphline.operators.history import VERSION_KEYS
from glyphline.operators.metrics import confusion_counts, macro_precision
from glyphline.operators.model_sets import ModelSet, ModelSetLimits
from glyphline.operators.pixels import blanking_effects
from glyphline.operators.scoring import top_classes, with_prediction
from glyphline.queries import (
    evaluation,
    evaluation_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from glyphline.queries.shared import load_deployed_and_candidate
from glyphline.session import create_local_df
from glyphline.sources.catalog import read_table
from tests import brute_force
from tests.comparing import assert_same_rows, run_sql
from tests.helpers import make_blobs, make_examples_df

MODEL = LinearModel(
    np.array([0, 1, 7]), np.array([0, 0, 0.5]), np.array([[1.0, 0], [0, 1], [-1, -1]])
)


def test_ties_resolve_to_smallest_label_and_invalid_images_predict_null(spark):
    expected = {
        "2 1": 0,
        "1 2": 1,
        "1 1.0": 0,
        "-1 -1": 7,
        "0 0": 7,
        "1": None,
        "1 2 3": None,
        "1 x": None,
        None: None,
    }
    assert (
        dict(
            with_prediction(
                create_local_df(spark, zip(expected), "img string"), MODEL
            ).collect()
        )
        == expected
    )


def test_pickled_model_predicts_when_package_is_not_importable(tmp_path):
    script = (
        "import pickle, sys; print(pickle.load(sys.stdin.buffer).predict([[1, 2]]))"
    )
    options = {"input": cloudpickle.dumps(MODEL), "cwd": tmp_path, "timeout": 60}
    assert (
        subprocess.check_output([sys.executable, "-I", "-c", script], **options).strip()
        == b"[1]"
    )


def test_probabilities_stay_finite_for_huge_scores(spark):
    ranked_df = top_classes(
        create_local_df(spark, [("3e38 3e38",)], "img string"), MODEL, count=5
    )
    assert [row[1:] for row in ranked_df.collect()] == [
        (1, 0, 0.5),
        (2, 1, 0.5),
        (3, 7, 0.0),
    ]


def test_single_model_scoring_prunes_columns_and_runs_one_udf_without_shuffle(
    spark, sample_dir
):
    scored_df = scoring.predict_label(spark, sample_dir).filter(
        "prediction IS NOT NULL"
    )
    plan = scored_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert "struct<row_id:bigint,label:bigint,img:string>" in plan


def test_classes_missing_from_predictions_or_labels_have_zero_precision(spark):
    scored_df = create_local_df(
        spark,
        zip([0] * 6, [0, 0, 1, 1, 2, 2], [0, 1, 1, 1, 0, 3]),
        "key int, label int, prediction int",
    )
    assert_same_rows(
        macro_precision(confusion_counts(scored_df, ["key"]), ["key"]).collect(),
        [(0, 6, 4, (1 / 2 + 2 / 3) / 4)],
    )


@pytest.mark.parametrize("share_to_broadcast", [0, 0.9])
def test_tiled_shuffle_scoring_matches_broadcast_scoring(
    spark, odd_dir, share_to_broadcast
):
    weights = read_table(spark, odd_dir, "model_weights")
    examples = read_table(spark, odd_dir, "validation_examples").selectExpr(
        "scope_name AS model_name", "row_id", "label", "img"
    )
    versioned_df = examples.withColumn(
        "model_version", F.expr("nullif(pmod(row_id, 4), 0)")
    )

    def run_scoring(limits: ModelSetLimits) -> tuple[list, list]:
        confusion = ModelSet(weights, ["model_name"], limits=limits).confusion(examples)
        totals = confusion.groupBy(*VERSION_KEYS, "label", "prediction").sum("n_rows")
        return (
            totals.collect(),
            ModelSet(weights, VERSION_KEYS, limits=limits)
            .predict(versioned_df)
            .collect(),
        )

    low_limits = ModelSetLimits(
        int(share_to_broadcast * weights.count() * 196 * 8),
        tile_rows=7,
        tile_versions=3,
    )
    for tiled_rows, broadcast_rows in zip(
        run_scoring(low_limits), run_scoring(ModelSetLimits())
    ):
        assert broadcast_rows
        assert_same_rows(tiled_rows, broadcast_rows)


def test_only_hottest_keys_are_broadcast_when_weights_exceed_limit(
    spark, odd_dir, monkeypatch
):
    examples = spark.range(100).selectExpr(
        "if(id < 95, 'main', 'hot') AS model_name",
        "id AS row_id",
        "0L AS label",
        "'' AS img",
    )
    limits = ModelSetLimits(broadcast_bytes=15 * 196 * 8)
    models = ModelSet(
        read_table(spark, odd_dir, "model_weights"), ["model_name"], limits=limits
    )
    broadcast_keys = []
    monkeypatch.setattr(
        models,
        "_broadcast",
        lambda weights: broadcast_keys.extend(
            row.model_name for row in weights.collect()
        ),
    )
    models.confusion(examples)
    assert broadcast_keys == ["main"] * 12


def test_hot_key_is_tiled_by_both_rows_and_versions(spark, odd_dir):
    examples = spark.range(700).selectExpr(
        "'hot' AS model_name", "id AS row_id", "repeat('0 ', 195) || '0' AS img"
    )

    def get_tile_size(valid, features, models):
        yield [len(valid)], [len(models)]

    weights = read_table(spark, odd_dir, "model_weights").filter("model_name = 'hot'")
    models = ModelSet(
        weights,
        ["model_name"],
        limits=ModelSetLimits(broadcast_bytes=0, tile_rows=70, tile_versions=4),
    )
    tile_sizes = np.array(
        models.apply(
            examples,
            get_tile_size,
            StructType.fromDDL("n_rows bigint, n_versions bigint"),
        ).collect()
    )
    n_versions = weights.select("model_version").distinct().count()
    assert tile_sizes.prod(axis=1).sum() == 700 * n_versions
    assert tile_sizes[:, 0].max() < 140 and tile_sizes[:, 1].max() <= n_versions / 2


def test_auc_equals_fraction_of_correctly_ranked_pairs(spark):
    features, labels = make_blobs(90, width=3)
    features = features[:, :2] // 40
    labels = np.where(labels == 2, 1, labels)
    scores, expected = MODEL.scores(features), []
    for index, label in enumerate(MODEL.labels.tolist()):
        margins = scores[:, index] - np.delete(scores, index, axis=1).max(axis=1)
        pair_signs = np.sign(
            margins[labels == label][:, None] - margins[labels != label]
        )
        expected.append(
            (
                label,
                *pair_signs.shape,
                float(pair_signs.mean() + 1) / 2 if pair_signs.size else None,
            )
        )
    assert_same_rows(
        one_against_rest_auc(
            make_examples_df(spark, features, labels), MODEL
        ).collect(),
        expected,
    )


def test_pixel_ablation_handles_exact_ties(spark):
    model = LinearModel(
        np.array([0, 1]), np.array([0.1, 0.1]), np.array([[0.0, 0], [0.2, 0]])
    )
    effects = blanking_effects(
        make_examples_df(
            spark, np.array([[1, 5], [1, 0], [0, 0]]), np.array([1, 0, 1])
        ),
        model,
    )
    assert_same_rows(effects.collect(), [(0, 2, 1, 1), (1, 0, 0, 0)])


def test_fitted_temperature_is_no_worse_than_grid_search(spark, odd_dir):
    scores, targets = map(
        np.array, zip(*run_sql(evaluation_sql.LABEL_SCORES, odd_dir).fetchall())
    )

    def loss(temperature: float) -> float:
        return -brute_force.log_softmax(scores / temperature)[
            np.arange(len(targets)), targets
        ].mean()

    [fit] = evaluation.fit_temperature(spark, odd_dir).collect()
    assert (fit.n_rows, fit.loss_before, fit.loss_after) == pytest.approx(
        (len(targets), loss(1), loss(fit.temperature))
    )
    assert fit.loss_after <= min(map(loss, np.geomspace(0.05, 20, 5000))) + 1e-12


@pytest.mark.parametrize(
    ("pixels", "label", "temperature"),
    [([900, 0], 0, 0.05), ([900, 0], 1, 20), ([0, 0], 0, 1)],
)
def test_temperature_is_bounded_and_defaults_to_one_for_constant_loss(
    spark, pixels, label, temperature
):
    model = LinearModel(np.array([0, 1]), np.zeros(2), np.eye(2))
    fit = best_temperature(
        make_examples_df(spark, np.array([pixels]), np.array([label])), model
    ).first()
    assert fit.temperature == pytest.approx(temperature)


def test_bootstrap_matches_row_level_resampling(spark, odd_dir):
    rows = np.array(run_sql(evaluation_sql.PAIRED_PREDICTIONS, odd_dir).fetchall())

    def compute_scores(sample: np.ndarray) -> list[float]:
        return [
            brute_force.macro_precision(sample[:, 0], sample[:, column])
            for column in (1, 2)
        ]

    rng = np.random.default_rng(4)
    low, high = np.percentile(
        [np.diff(compute_scores(rng.choice(rows, len(rows)))) for _ in range(3000)],
        [2.5, 97.5],
    )
    [result] = evaluation.bootstrap_score_difference(spark, odd_dir).collect()
    assert result[:3] == pytest.approx((len(rows), *compute_scores(rows)))
    assert result[3:] == pytest.approx((low, high), abs=(high - low) / 10)
    assert evaluation.bootstrap_score_difference(spark, odd_dir).collect() == [result]
    examples = read_table(spark, odd_dir, "validation_examples")
    models = load_deployed_and_candidate(spark, odd_dir)
    [batched] = bootstrap_gain(examples, *models, resamples=3000, lot_cells=4).collect()
    assert batched[:3] == result[:3] and batched[3:] == pytest.approx(
        (low, high), abs=(high - low) / 10
    )


@pytest.mark.parametrize(
    ("query", "exact_values"),
    [
        pytest.param(
            scoring.approx_margin_quantiles, scoring_sql.WINNING_MARGINS, id="margins"
        ),
        pytest.param(
            streams.approx_delay_quantiles, streams_sql.DELIVERY_DELAYS, id="delays"
        ),
    ],
)
def test_approx_quantiles_have_expected_rank(spark, odd_dir, query, exact_values):
    values_by_key = defaultdict(list)
    for key, value in run_sql(exact_values, odd_dir).fetchall():
        values_by_key[key].append(value)
    rows = query(spark, odd_dir).collect()
    assert len(rows) == len(values_by_key) * len({row.q for row in rows}) > 0
    for key, q, n_rows, value in rows:
        values = np.array(values_by_key[key])
        assert n_rows == len(values) and value in values
        assert np.sum(values < value) <= q * n_rows <= np.sum(values <= value) + 1e-9
