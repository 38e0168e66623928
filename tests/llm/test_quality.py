"""Test the pairwise ranker against known weights and held-out labels. The low-quality texts are synthetic."""

import zlib

import numpy as np
import pytest

from glyphline.llm import queries
from glyphline.llm.quality import classify_quality, fit_preferences
from glyphline.session import create_local_df
from tests.brute_force import read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dirty_input,
    collect_by_id,
    documents,
    replace_words,
    random_text,
    with_conflicting_columns,
)

HIGH_QUALITY_TEXTS = [random_text(40 + seed, seed) for seed in range(30)]
LOW_QUALITY_TEXTS = [
    text.replace(" ", "### ") if seed % 2 else f"{text[:30]} " * 9
    for seed, text in enumerate(HIGH_QUALITY_TEXTS)
]
QUALITY_LABELS = [(doc_id, int(doc_id < 30)) for doc_id in range(60) if doc_id % 3]


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, quality int")


def test_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    feature_diffs = rng.normal(size=(50_000, 3))
    first_preferred = rng.random(50_000) < 1 / (
        1 + np.exp(-feature_diffs @ true_weights)
    )
    fitted_weights = fit_preferences(
        np.where(first_preferred[:, None], feature_diffs, -feature_diffs)
    )
    np.testing.assert_allclose(fitted_weights, true_weights, atol=0.06)


def test_scores_unlabelled_edge_case_and_long_texts(spark):
    texts = [
        *HIGH_QUALITY_TEXTS,
        *LOW_QUALITY_TEXTS,
        random_text(30_000, 99),
        random_text(100, 99) + " buy### now###" * 100_000,
        *EDGE_CASE_TEXTS,
    ]
    label_rows = [*QUALITY_LABELS, (31, 1), (0, None), (3, 7), (None, 0), (999, 1)]
    scores_df = classify_quality(
        make_dirty_input(documents(spark, texts)),
        with_conflicting_columns(labels(spark, label_rows)),
        threshold=0.3,
    )
    rows = scores_df.collect()
    assert len(rows) == 3 * len(texts)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    actual = collect_by_id(scores_df.dropna().distinct(), "predicted", "score")
    assert [actual[doc_id][0] for doc_id in range(62)] == [1] * 30 + [0] * 30 + [1, 0]
    assert actual[62] == actual[63] == actual[64]


def test_reject_share_uses_quantile_cutoff_without_splitting_ties(spark):
    noisy_texts = [
        replace_words(random_text(100, 0), range(count), "#%")
        for count in range(2, 80, 2)
    ]
    docs_df = documents(
        spark, [*HIGH_QUALITY_TEXTS, *LOW_QUALITY_TEXTS, *noisy_texts, noisy_texts[5]]
    )
    rows = sorted(
        classify_quality(
            docs_df, labels(spark, QUALITY_LABELS), reject_share=0.6
        ).collect()
    )
    assert (
        sum(row.predicted for row in rows) == pytest.approx(40, abs=1)
        and rows[65][1:] == rows[-1][1:]
    )
    assert min(row.strength for row in rows if row.predicted) > max(
        row.strength for row in rows if not row.predicted
    )


@pytest.mark.parametrize(
    ("verdicts", "predicted"), [([], 1), ([(0, 1)], 1), ([(0, 0)], 0)]
)
def test_prediction_is_constant_without_training_pairs(spark, verdicts, predicted):
    scores_df = classify_quality(documents(spark, ["a", None]), labels(spark, verdicts))
    assert collect_by_id(scores_df, "predicted") == {0: (predicted,), 1: (predicted,)}


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_quality(documents(spark, []), labels(spark, QUALITY_LABELS)).collect()
        == []
    )


def test_report_has_high_per_class_recall_on_held_out_labels(spark, larger_dir):
    actual = collect_by_id(
        queries.quality_scores(spark, larger_dir), "held_out", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, (held_out, _) in actual.items()
    )
    held_out_labels = [
        row for row in read_rows(larger_dir, "labels") if actual[row["doc_id"]][0]
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    actual[row["doc_id"]][1] == label
                    for row in held_out_labels
                    if row["quality"] == label
                ]
            )
            >= 0.9
        )
