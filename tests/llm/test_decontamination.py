"""Test detection of injected benchmark items, and multi-index search against brute-force Hamming distances."""

from collections import Counter

import numpy as np
import pytest

from glyphline.llm import queries
from glyphline.llm.decontamination import (
    MatchConfig,
    benchmark_matches,
    contamination_report,
    find_pairs_within_radius,
)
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


def make_benchmark_df(spark, rows):
    return create_local_df(spark, rows, "item_id bigint, text string")


def weighted_similarity(left_words: list[str], right_words: list[str]) -> float:
    left, right = (
        Counter(zip(words, words[1:], words[2:])) for words in (left_words, right_words)
    )
    intersection, union = (
        sum(n * len("".join(words)) for words, n in counts.items())
        for counts in (left & right, left | right)
    )
    return intersection / union


def weighted_containment(window: list[str], item: list[str]) -> float:
    window_trigrams, item_trigrams = (
        Counter(zip(words, words[1:], words[2:])) for words in (window, item)
    )
    intersection, total = (
        sum(n * len("".join(words)) for words, n in counts.items())
        for counts in (window_trigrams & item_trigrams, item_trigrams)
    )
    return intersection / total


def all_windows(text: str, item: str) -> list[list[str]]:
    words = text.split()
    return [words[start:][: len(item.split())] for start in range(len(words) - 2)]


@pytest.mark.parametrize(("radius", "n_blocks"), [(3, 4), (14, 5)])
def test_multi_index_search_matches_brute_force(spark, radius, n_blocks):
    rng = np.random.default_rng(0)
    items = rng.integers(-(2**63), 2**63, 10)
    flip_masks = [
        (1 << rng.choice(64, rng.integers(radius - 1, radius + 2), replace=False)).sum()
        for _ in range(2000)
    ]
    windows = np.resize(items, 2000) ^ flip_masks

    def make_fingerprints_df(values: np.ndarray):
        rows = [(index, 9, value) for index, value in enumerate(values.tolist())]
        return create_local_df(spark, rows, "passage int, size int, fingerprint bigint")

    distances = np.bitwise_count((windows[:, None] ^ items).view(np.uint64))
    expected = [
        (*pair, distances[*pair]) for pair in np.argwhere(distances <= radius).tolist()
    ]
    assert (
        sorted(
            find_pairs_within_radius(
                make_fingerprints_df(windows),
                make_fingerprints_df(items),
                radius,
                n_blocks,
            ).collect()
        )
        == expected
    )


def test_detects_injected_items_among_edge_case_and_long_texts(spark):
    first_item = random_text(30, 1)
    second_item = random_text(15, 2)
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, first_item),
            (1, first_item),
            (2, second_item),
            (3, second_item),
            (4, None),
            (5, "one"),
            (None, "x y z"),
        ],
    )
    texts = [
        first_item,
        f"{random_text(7, 3)} «{first_item.upper().replace(' ', ',\n')}» {first_item}",
        f"{random_text(200_000, 4)} {second_item}",
        "x, y, z",
        " ".join(reversed(first_item.split())),
        f"{random_text(8, 1)} {random_text(50, 5)}",
        *EDGE_CASE_TEXTS,
    ]
    matches_df = benchmark_matches(
        make_dirty_input(documents(spark, texts)),
        with_conflicting_columns(benchmark_df),
    )
    expected_spans = {
        (0, 1, 0, 30),
        (1, 1, 7, 30),
        (2, 2, 200_000, 15),
        (2, 3, 200_000, 15),
        (3, None, 0, 3),
    }
    assert (
        set(
            matches_df.filter("similarity = 1 AND distance = 0")
            .drop("similarity", "distance")
            .collect()
        )
        == expected_spans
    )
    report_df = contamination_report(
        with_conflicting_columns(documents(spark, texts)), matches_df
    )
    expected = dict.fromkeys(range(len(texts)), (False, []))
    expected |= {0: (True, [1]), 1: (True, [1]), 2: (True, [2, 3]), 3: (True, [])}
    assert collect_by_id(report_df, "contaminated", "item_ids") == expected


def test_detects_edited_items_and_reports_exact_similarity(spark):
    items = [random_text(50, seed) for seed in range(40)]
    texts = [
        f"{random_text(20, 99)} {replace_words(item, [seed])} {random_text(20, 98)}"
        for seed, item in enumerate(items)
    ]
    matches = benchmark_matches(
        documents(spark, texts), make_benchmark_df(spark, enumerate(items))
    ).collect()
    assert len(matches) == 40
    for match in matches:
        window = texts[match.doc_id].split()[match.start_word :][: match.n_words]
        assert match.similarity == pytest.approx(
            weighted_similarity(window, items[match.item_id].split())
        )


def test_finds_all_matches_meeting_threshold_regardless_of_hamming_distance(spark):
    # Synthetic items and edits. The last item has one very long word; replacing it changes the fingerprint the most.
    items = [random_text(12 + seed, seed) for seed in range(48)] + [
        f"{random_text(30, 50)} {'q' * 90} {random_text(30, 51)}"
    ]
    rng = np.random.default_rng(0)
    edits = [
        (n, rng.choice(12 + n, count, replace=False))
        for n in range(48)
        for count in (1, 2, 3) * 4
    ]
    edits.append((48, [30]))
    texts = [
        f"{random_text(5, 99)} {replace_words(items[n], positions)} {random_text(n % 3, 98)}"
        for n, positions in edits
    ]
    expected = {}
    for doc_id, (n, _) in enumerate(edits):
        scores = [
            weighted_similarity(window, items[n].split())
            for window in all_windows(texts[doc_id], items[n])
        ]
        if max(scores) >= 0.7:
            expected[doc_id, n] = (max(scores), scores.index(max(scores)))

    input_dfs = documents(spark, texts), make_benchmark_df(spark, enumerate(items))
    matches = benchmark_matches(*input_dfs).collect()
    actual = {
        (row.doc_id, row.item_id): (row.similarity, row.start_word)
        for row in matches
        if row.similarity >= 0.7
    }
    assert len(actual) == len(expected) and actual == expected
    radius_matches = benchmark_matches(*input_dfs, MatchConfig(radius=14)).collect()
    assert {row for row in matches if row.distance <= 14} <= set(
        radius_matches
    ) and max(row.distance for row in radius_matches) == 14


def test_detects_partially_quoted_items_by_containment(spark):
    # Synthetic items. Each document quotes the start, middle or end of one item.
    items = [random_text(15 + 2 * seed, seed) for seed in range(20)]
    texts, expected = [], {}
    for n, words in enumerate(map(str.split, items)):
        for length in (len(words) * tenths // 10 for tenths in (3, 7, 8, 9)):
            for start in (0, (len(words) - length) // 2, len(words) - length):
                text = f"{random_text(20, 99)} {' '.join(words[start:][:length])} {random_text(20, 98)}"
                matching_windows = [
                    window
                    for window in all_windows(text, items[n])
                    if weighted_containment(window, words) >= 0.7
                ]
                if matching_windows:
                    expected[len(texts), n] = max(
                        weighted_similarity(window, words)
                        for window in matching_windows
                    )
                texts.append(text)
    matches = benchmark_matches(
        documents(spark, texts), make_benchmark_df(spark, enumerate(items))
    ).collect()
    assert len(matches) == len(expected)
    assert {(row.doc_id, row.item_id): row.similarity for row in matches} == expected


def test_window_matches_all_items_dominated_by_shared_template(spark):
    items = [
        f"{random_text(40, 1)} {random_text(suffix_len, 10 + suffix_len)}"
        for suffix_len in (3, 4, 30)
    ] + [f"{random_text(40, 1)} {random_text(3, 2)}"]
    matches_df = benchmark_matches(
        documents(spark, items[:1]), make_benchmark_df(spark, enumerate(items))
    )
    assert sorted(match.item_id for match in matches_df.collect()) == [0, 1, 3]


def test_empty_input_returns_no_matches(spark):
    assert (
        benchmark_matches(
            documents(spark, []), make_benchmark_df(spark, [(1, "a b c")])
        ).collect()
        == []
    )
    assert (
        benchmark_matches(
            documents(spark, ["a b c"]), make_benchmark_df(spark, [])
        ).collect()
        == []
    )


def test_report_lists_items_quoted_by_each_document(spark, larger_dir):
    items = {
        row["item_id"]: row["text"].lower()
        for row in read_rows(larger_dir, "benchmark")
    }
    expected = {
        row["doc_id"]: (
            sorted(
                item_id
                for item_id, text in items.items()
                if text in row["text"].lower()
            ),
        )
        for row in read_rows(larger_dir, "documents")
    }
    assert (
        collect_by_id(queries.contaminated_documents(spark, larger_dir), "item_ids")
        == expected
    )
