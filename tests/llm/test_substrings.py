"""Test seed-and-extend substring deduplication against a brute-force count of all word n-grams."""

from collections import Counter

import numpy as np
import pytest

from glyphline.llm import queries, queries_sql
from glyphline.llm.substrings import remove_repeats, repeated_spans
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dirty_input,
    collect_by_id,
    documents,
    random_text,
    random_words,
    split_words,
)


def repeated_word_masks(texts: list, width: int) -> list[np.ndarray]:
    """Return a boolean mask per text marking the words in any window that occurs more than once in the corpus."""
    word_lists = [split_words(text) for text in texts]
    windows = [
        [
            hash(tuple(words[start : start + width]))
            for start in range(len(words) - width + 1)
        ]
        for words in word_lists
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    masks = [np.zeros(len(w), bool) for w in word_lists]
    for doc_windows, is_repeated in zip(windows, masks):
        for start in (
            start for start, window in enumerate(doc_windows) if counts[window] > 1
        ):
            is_repeated[start : start + width] = True
    return masks


def test_remove_repeats_handles_edge_cases_threshold_lengths_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(35, 1),
        f"x\n{random_text(35, 1)}  y",
        random_text(34, 2),
        f"x {random_text(34, 2)} y",
    ]
    texts += [
        random_text(50, 3),
        random_text(50, 3).upper(),
        "la " * 35,
        "ha " * 36,
        f"{random_text(40, 4)} and {random_text(40, 4)}",
    ]
    texts += [
        f"{random_text(200_000, 5)} {random_text(60, 6)} end",
        random_text(60, 6),
        "tick tock " * 20_000,
    ]
    expected = {
        doc_id: (
            len(mask),
            mask.sum(),
            " ".join(
                word
                for word, is_repeated in zip(split_words(text), mask)
                if not is_repeated
            ),
        )
        for doc_id, (text, mask) in enumerate(
            zip(texts, repeated_word_masks(texts, 35))
        )
    }
    assert (
        collect_by_id(
            remove_repeats(make_dirty_input(documents(spark, texts)), 35),
            "n_words",
            "n_removed",
            "text",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("width", "vocabulary", "max_together"),
    [(1, 9000, 1024), (8, 3, 1024), (14, 2, 4), (14, 2, 48)],
)
def test_spans_are_maximal_with_many_random_repeats(
    spark, width, vocabulary, max_together
):
    texts = [" ".join(random_words(150, seed, vocabulary)) for seed in range(30)]
    texts += [
        f"{random_text(5, seed)} {random_text(20, 0)} {random_text(5, seed % 70 + 500)}"
        for seed in range(100, 200)
    ]
    expected = [
        (doc_id, *span)
        for doc_id, mask in enumerate(repeated_word_masks(texts, width))
        for span in np.flatnonzero(np.diff(mask, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    ]
    assert (
        sorted(repeated_spans(documents(spark, texts), width, max_together).collect())
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_documents_without_repeats_matches_reference_sql(spark, sample_dir):
    report_df = queries.documents_without_repeats(spark, sample_dir)
    assert any(
        row.n_removed
        for row in assert_matches_sql(
            report_df, queries_sql.WORDS_OUTSIDE_REPEATS, sample_dir
        )
    )
