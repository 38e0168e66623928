"""Test MinHash near-duplicate grouping against brute-force pairwise Jaccard similarity."""

import itertools

import numpy as np
import pyarrow as pa
import pytest

from glyphline.llm import queries, queries_sql
from glyphline.llm.minhash import MinHashConfig, near_duplicate_groups
from glyphline.llm.sketches import shingle_sets, minhash_signatures
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dirty_input,
    collect_by_id,
    documents,
    replace_words,
    random_text,
    reference_connected_components,
    split_words,
)

RESULT_COLUMNS = ("n_shingles", "component_id", "kept")


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = split_words(text, lower=True)
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def brute_force_dedup(texts: list, shingle_size: int) -> dict:
    doc_shingles = [shingles(text, shingle_size) for text in texts]
    pairs = itertools.combinations(enumerate(doc_shingles), 2)
    edges = [
        (i, j)
        for (i, left), (j, right) in pairs
        if (n := len(left & right)) and 100 * n >= 80 * len(left | right)
    ]
    return {
        i: (len(doc_shingles[i]), root, root == i)
        for i, root in reference_connected_components(
            range(len(doc_shingles)), edges
        ).items()
    }


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_signatures_estimate_jaccard_similarity_across_set_sizes(size):
    pairs = [
        (random_text(2 * size, seed), random_text(3 * size, seed))
        for seed in range(200)
    ]
    signatures = minhash_signatures(
        shingle_sets(pa.array(itertools.chain(*pairs)), 1), 160
    )
    similarities = [
        len(set(prefix.split())) / len(set(text.split())) for prefix, text in pairs
    ]
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(
        np.mean(similarities), abs=0.02
    )


def test_matches_brute_force_on_edge_case_short_and_long_texts(spark):
    long_text = random_text(200_000, 1)
    same_prefix_text = f"{random_text(100_000, 1)} {random_text(100_000, 2)}"
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c",
        "A  b\nc",
        "a b",
        "a b c d",
        long_text,
        replace_words(long_text, [199_990]),
        same_prefix_text,
    ]
    assert collect_by_id(
        near_duplicate_groups(make_dirty_input(documents(spark, texts))),
        *RESULT_COLUMNS,
    ) == brute_force_dedup(texts, 5)


def test_handles_threshold_boundary_transitive_matches_and_skewed_groups(spark):
    boundary_texts = [
        random_text(83, 1),
        random_text(103, 1),
        random_text(83, 2),
        random_text(104, 2),
    ]
    chained_texts = [
        replace_words(random_text(100, 3), range(5, 5 + 6 * count, 6))
        for count in (14, 0, 8, 2, 12, 4, 10, 6)
    ]
    skewed_texts = [random_text(60, 4)] * 150 + [
        replace_words(random_text(120, 5), [i % 120], f"v{i}") for i in range(150)
    ]
    texts = boundary_texts + chained_texts + skewed_texts
    actual = collect_by_id(
        near_duplicate_groups(documents(spark, texts), MinHashConfig(shingle_words=4)),
        *RESULT_COLUMNS,
    )
    assert actual == brute_force_dedup(texts, 4)
    assert [doc_id for doc_id in sorted(actual) if actual[doc_id][-1]] == [
        0,
        2,
        3,
        4,
        12,
        162,
    ]


def test_finds_duplicates_in_bucket_when_first_member_matches_neither(spark):
    same_prefix_texts = [
        f"{random_text(150, 1)} {random_text(30, seed)}" for seed in range(2, 62)
    ]
    texts = (
        same_prefix_texts
        + [f"{text} more" for text in same_prefix_texts[40:]]
        + [f"{random_text(150, 1)} {random_text(9, s)}" for s in (90, 91)]
    )
    # With only three single-row LSH bands, most pairs collide only in buckets shared with all the other documents.
    groups_df = near_duplicate_groups(
        documents(spark, texts), MinHashConfig(bands=3, band_rows=1)
    )
    assert collect_by_id(groups_df, *RESULT_COLUMNS) == brute_force_dedup(texts, 5)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, sample_dir):
    report_df = queries.near_duplicate_documents(spark, sample_dir)
    assert not all(
        row.kept
        for row in assert_matches_sql(
            report_df, queries_sql.NEAR_DUPLICATE_GROUPS, sample_dir
        )
    )
