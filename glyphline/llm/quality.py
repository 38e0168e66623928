"""A Bradley-Terry quality ranker.

A document's strength is linear in its text features, and one document is preferred to another with probability
``sigmoid(difference of strengths)``. Pairwise comparisons identify strengths only up to an additive constant, so the
cutoff is set by a quantile.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphline.llm.arrays import lengths_to_segment_ids, run_bounds, window_hashes
from glyphline.llm.tables import stores_result
from glyphline.llm.texts import pieces, split_words
from glyphline.session import materialize

# Word-shape patterns. The fraction of a text's words matching each pattern is a feature.
WORD_SHAPES = {
    "plain": r"^\pL\p{Ll}*[.,;:!?]?$",
    "capitalised": r"^\p{Lu}",
    "shouted": r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$",
    "without letters": r"^\PL+$",
    "with digits": r"\pN",
    "with symbols": r"[^\pL\pM\pN.,;:!?'\"()-]",
    "with a run of marks": r"[^\pL\pM\pN]{2}",
    "ending a clause": r"\pL[.,;:!?]$",
    "short": r"^.{1,3}$",
    "overlong": r"^.{25}",
}
# Word n-gram sizes used to measure repetition.
REPEAT_WIDTHS = (1, 3, 8)
N_FEATURES = 2 * (len(WORD_SHAPES) + len(REPEAT_WIDTHS) + 2)

_BINS_PER_UNIT = 128


@stores_result
def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    threshold: float = 0.5,
    reject_share: float | None = None,
    max_examples: int = 20_000,
    n_pairs: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Train on ``doc_id, quality`` labels and return ``doc_id, score, predicted, strength`` per ``doc_id, text`` row.

    Training uses ``n_pairs`` random pairs of a positive (1) and a negative (0) document, drawn from a hash-based
    sample of at most ``max_examples`` per class. The cutoff is the ``reject_share`` quantile of all strengths; by
    default it rejects as many labelled documents as have a negative label. ``score`` increases with strength from
    0 to 1 and equals ``threshold`` at the cutoff. ``predicted`` is 1 at or above the cutoff.

    Tied documents get the same prediction. Null text is scored as empty; duplicate rows and rows with a null id are
    also scored. Labels other than 0 and 1 are ignored, and conflicting labels for an id resolve to the minimum.
    With no labels, every document is accepted; with only one class, every document is assigned that class.
    Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    features = materialize(
        texts.mapInArrow(_feature_rows, "doc_id bigint, features array<float>")
    )
    deduped_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    labelled = materialize(features.join(deduped_labels, "doc_id"))

    positives, negatives = (
        _sample_features(labelled.filter(F.col("quality") == label), max_examples, seed)
        for label in (1, 0)
    )
    weights = fit_preferences(_pair_differences(positives, negatives, n_pairs, seed))
    strength = sum(
        F.col("features")[index] * weight
        for index, weight in enumerate(weights.tolist())
    )
    if reject_share is None:
        cutoff = _quantile_threshold(labelled, strength, 1 - F.col("quality"))
    else:
        cutoff = _quantile_threshold(features, strength, F.lit(reject_share))

    score = 1 / (
        1 + F.exp(cutoff - F.col("strength") - math.log(threshold / (1 - threshold)))
    )
    return features.select("doc_id", strength.alias("strength")).select(
        "doc_id",
        score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"),
        "strength",
    )


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: inverse word count, word-shape and repetition ratios, and their square roots."""
    words = split_words(texts)
    n_texts = len(texts)
    n_words = np.maximum(words.lengths, 1)
    doc_indices = lengths_to_segment_ids(words.lengths)
    ratios = [1 / n_words]
    for pattern in WORD_SHAPES.values():
        matches = pc.match_substring_regex(words.vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )
        ratios.append(
            np.bincount(doc_indices[matches[words.codes]], minlength=n_texts) / n_words
        )
    is_adjacent_repeat = (words.codes[1:] == words.codes[:-1]) & (
        doc_indices[1:] == doc_indices[:-1]
    )
    ratios.append(
        np.bincount(doc_indices[1:][is_adjacent_repeat], minlength=n_texts) / n_words
    )

    hashes = words.hashes()
    for width in REPEAT_WIDTHS:
        starts, counts = words.windows(width)
        keys = np.sort(
            lengths_to_segment_ids(counts).astype(np.uint64) << 40
            | window_hashes(hashes, width)[starts] >> 24
        )
        n_distinct = np.bincount(
            (keys[run_bounds(keys)[:-1]] >> 40).astype(np.int64), minlength=n_texts
        )
        ratios.append((counts - n_distinct) / np.maximum(counts, 1))
    return np.column_stack([*ratios, *np.sqrt(ratios)]).astype(np.float32)


def fit_preferences(differences: np.ndarray, l2_penalty: float = 1e-4) -> np.ndarray:
    """Fit weights by Newton's method, minimising L2-regularised mean logistic loss on ``winner - loser`` rows."""
    n_pairs, n_features = differences.shape
    weights = np.zeros(n_features)

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ candidate).mean()
            + l2_penalty / 2 * candidate @ candidate
        )

    while n_pairs:
        error_probs = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = l2_penalty * weights - error_probs @ differences / n_pairs
        hessian = (
            differences.T * (error_probs * (1 - error_probs))
        ) @ differences / n_pairs + l2_penalty * np.eye(n_features)
        step = np.linalg.solve(hessian, gradient)
        if step @ gradient < 1e-12:
            break
        current_loss = loss(weights)
        while loss(weights - step) > current_loss - 0.1 * step @ gradient:
            step /= 2
        weights -= step
    return weights


def _feature_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        features = pa.FixedSizeListArray.from_arrays(
            text_features(batch["text"]).ravel(), N_FEATURES
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "features": features.cast(pa.list_(pa.float32())),
            }
        )


def _sample_features(labelled: DataFrame, sample_size: int, seed: int) -> np.ndarray:
    sample = (
        labelled.orderBy(F.xxhash64("doc_id", F.lit(seed)), "features")
        .limit(sample_size)
        .select("features")
        .toArrow()
    )
    return (
        pc.list_flatten(sample["features"])
        .to_numpy()
        .reshape(-1, N_FEATURES)
        .astype(float)
    )


def _pair_differences(
    positives: np.ndarray, negatives: np.ndarray, n_pairs: int, seed: int
) -> np.ndarray:
    if not (len(positives) and len(negatives)):
        return np.empty((0, N_FEATURES))
    rng = np.random.default_rng(seed)
    return rng.choice(positives, n_pairs) - rng.choice(negatives, n_pairs)


def _quantile_threshold(
    df: DataFrame, strength: Column, reject_weight: Column
) -> float:
    """Return the cutoff, midway between occupied bins, with as close as possible to ``sum(reject_weight)`` rows below it.

    The cutoff is computed from a histogram of all rows. Features lie between 0 and 1 and the L2 penalty bounds the
    weights, so the number of bins does not grow with the data.
    """
    histogram = df.groupBy(F.round(strength * _BINS_PER_UNIT).alias("bin")).agg(
        F.count("*"), F.sum(reject_weight)
    )
    bins, counts, rejections = np.array(
        sorted(histogram.collect()) or [(0, 1, 0)], float
    ).T
    centres = bins / _BINS_PER_UNIT
    cutoffs = [centres[0] - 1, *(centres[1:] + centres[:-1]) / 2, centres[-1] + 1]
    cumulative_counts = np.concatenate([[0], np.cumsum(counts)])
    return float(cutoffs[np.abs(cumulative_counts - rejections.sum()).argmin()])
