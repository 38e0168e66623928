"""Test the Pitman-Yor model against exact token counts, exact table-count posteriors and held-out text."""

import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from glyphline.llm import queries
from glyphline.llm.pitman_yor import PitmanYor, score_documents
from glyphline.llm.seating import (
    Franchise,
    Level,
    StirlingRatios,
    sample_root_table_counts,
)
from tests.brute_force import read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dirty_input,
    collect_by_id,
    documents,
    random_text,
    split_words,
)

REPORT_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")


def unigram_report(texts: dict, is_train) -> dict:
    tokens = {
        doc_id: [*split_words(text, lower=True), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for doc_id, doc_tokens in tokens.items()
        if is_train(doc_id)
        for token in doc_tokens
    )
    total = counts.total()

    def build_expected_row(doc_tokens: list) -> tuple:
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        return pytest.approx(
            (
                len(doc_tokens),
                sum(token in counts for token in doc_tokens),
                total,
                base_score,
            ),
            rel=1e-9,
        )

    return {
        doc_id: build_expected_row(doc_tokens) for doc_id, doc_tokens in tokens.items()
    }


def log_stirling(n_customers: int, discount: float) -> np.ndarray:
    """Return the log generalized Stirling numbers (total weight of all seatings), indexed by table count."""
    log_weights = np.array([-np.inf, 0.0])
    for n_seated in range(1, n_customers):
        log_existing_table = log_weights + np.log(
            n_seated - discount * np.arange(n_seated + 1)
        )
        log_weights = np.logaddexp(
            [*log_existing_table, -np.inf], [-np.inf, *log_weights]
        )
    return log_weights


def exact_mean_tables(
    customers: list[int], discount: float, strength: float, base_probs: list[float]
) -> np.ndarray:
    """Compute the posterior mean of one restaurant's table counts by exhaustive enumeration."""
    table_counts = np.array(
        list(itertools.product(*(range(1, count + 1) for count in customers)))
    )
    log_weights = np.cumsum(np.log(strength + discount * np.arange(sum(customers))))[
        table_counts.sum(axis=1) - 1
    ]
    for count, tables, base_prob in zip(customers, table_counts.T, base_probs):
        log_weights = (
            log_weights
            + log_stirling(count, discount)[tables]
            + tables * np.log(base_prob)
        )
    return np.average(
        table_counts, axis=0, weights=np.exp(log_weights - log_weights.max())
    )


def test_sampler_converges_to_exact_posterior():
    customers = np.array([40, 7, 2])
    rng = np.random.default_rng(0)
    root = Level(0.5, 1.0, np.zeros(3, int), np.zeros(3, int))
    child = Level(0.6, 2.0, np.zeros(3, int), np.arange(3))
    # Very large external customer counts keep the parent's probabilities effectively constant.
    root.guests = np.array([5, 3, 2]) * 10**7
    franchise = Franchise([root, child], customers, base=0.25)
    samples = []
    for _ in range(1500):
        franchise.sweep(rng)
        samples.append(child.tables)
        assert (root.customers == root.guests + child.tables).all()
    np.testing.assert_allclose(
        np.mean(samples, 0),
        exact_mean_tables([40, 7, 2], 0.6, 2.0, [0.5, 0.3, 0.2]),
        rtol=0.08,
    )


def test_root_table_counts_match_exact_posterior():
    samples = sample_root_table_counts(
        np.tile([30, 5, 1], (3000, 1)), 0.7, 1.0, 1, 5, np.random.default_rng(0)
    )
    np.testing.assert_allclose(
        samples.mean(axis=0),
        exact_mean_tables([30, 5, 1], 0.7, 1.0, [0.25] * 3),
        rtol=0.06,
    )


def test_stirling_ratios_approximate_exact_values_for_large_counts():
    tables = np.array([1, 10, 100, 500, 1500])
    exact = np.exp(np.diff(log_stirling(2000, 0.8))[tables])
    np.testing.assert_allclose(
        StirlingRatios(0.8)(np.full(5, 2000), tables)[2:], exact[2:], rtol=0.03
    )
    small_count_ratio = StirlingRatios(0.8)(np.array([9]), np.array([4]))
    np.testing.assert_allclose(
        small_count_ratio, np.exp(np.diff(log_stirling(9, 0.8))[4])
    )


def test_token_counts_are_exact_across_shards_for_edge_case_and_long_texts(spark):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_text(150_000, 1),
                "hot pair " * 30_000,
                random_text(300, 2),
                random_text(300, 2),
            ],
            -3,
        )
    )
    is_train = F.when(F.col("doc_id") != 2, F.col("doc_id") % 4 != 0)
    scores_df = score_documents(
        make_dirty_input(documents(spark, texts)),
        is_train,
        shard_tokens=40_000,
        block_bytes=2000,
    )
    assert collect_by_id(scores_df, *REPORT_COLUMNS) == unigram_report(
        texts, lambda doc_id: doc_id != 2 and doc_id % 4
    )
    actual = collect_by_id(scores_df, "score", "perplexity")
    assert (
        actual[-3] == actual[-2] == actual[-1]
        and actual[0] == actual[1]
        and actual[7] == actual[8]
    )
    assert all(
        score < 0 and 1 < perplexity < math.inf for score, perplexity in actual.values()
    )


@pytest.mark.parametrize(
    "model", [PitmanYor(), PitmanYor((0.5, 0.6, 0.7), (1.0, 1.0, 1.0), exchanges=3)]
)
def test_held_out_perplexity_is_consistent_with_markov_chain_entropy(spark, model):
    rng = np.random.default_rng(0)
    transitions = np.array([rng.choice(30, 2, replace=False) for _ in range(30)])
    walks = [
        itertools.accumulate(
            rng.integers(2, size=400), lambda state, choice: transitions[state, choice]
        )
        for _ in range(60)
    ]
    docs_df = documents(
        spark, (" ".join(f"w{word}" for word in walk) for walk in walks)
    )
    held_out = (
        score_documents(docs_df, F.col("doc_id") >= 10, model, shard_tokens=3000)
        .filter("doc_id < 10")
        .collect()
    )
    assert all(
        2 < row.perplexity < 2.15 and row.score > row.base_score / 3 for row in held_out
    )


def test_text_probabilities_sum_to_one(spark):
    train_texts = ["", "", "", "a", "", "b", "a b", "", "a", "b a", ""] * 5
    possible_texts = [
        " ".join(words)
        for length in range(8)
        for words in itertools.product("ab?", repeat=length)
    ]
    is_train = F.col("doc_id") < len(train_texts)
    scores_df = score_documents(
        documents(spark, train_texts + possible_texts), is_train, shard_tokens=5000
    ).filter(~is_train)
    assert scores_df.selectExpr("sum(pow(10, score))").first()[0] == pytest.approx(
        1, abs=2e-3
    )


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_df = score_documents(documents(spark, ["a b", None]), F.lit(False))
    assert collect_by_id(untrained_df, *REPORT_COLUMNS, "score") == {
        0: (3, 0, 0, 0, 0),
        1: (1, 0, 0, 0, 0),
    }
    assert score_documents(documents(spark, [])).collect() == []


def test_report_outperforms_unigram_baseline_on_held_out_split(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    report_df = queries.language_model_scores(spark, sample_dir)
    assert collect_by_id(report_df, *REPORT_COLUMNS) == unigram_report(
        texts, lambda doc_id: doc_id not in held_out_ids
    )
    held_out_scores = collect_by_id(report_df.filter("held_out"), "score", "base_score")
    assert (
        set(held_out_scores) == held_out_ids
        and sum(score - base_score for score, base_score in held_out_scores.values())
        > 0
    )
