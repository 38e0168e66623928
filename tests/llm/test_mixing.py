"""Test Poisson resampling against the expected distribution and target source weights."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from glyphline.llm import queries
from glyphline.llm.mixing import mix_sources, source_rates, with_shuffle_keys
from glyphline.session import create_local_df
from tests.brute_force import read_rows
from tests.llm.corpus import random_text, with_conflicting_columns

SCHEMA = "doc_id bigint, text string, source string"


def make_rates_df(spark, rates_by_source: dict):
    return create_local_df(spark, rates_by_source.items(), "source string, rate double")


@pytest.mark.parametrize("rate", [0.3, 2.5, 20.0])
def test_copy_counts_follow_poisson_distribution(spark, rate):
    corpus_df = spark.range(20_000).selectExpr("id AS doc_id", "'web' AS source")
    copy_counts_df = (
        mix_sources(corpus_df, make_rates_df(spark, {"web": rate}))
        .groupBy("doc_id")
        .agg(F.count("*").alias("n"))
    )
    histogram = dict(copy_counts_df.groupBy("n").count().collect())
    for count in range(1, 60):
        expected = 20_000 * math.exp(-rate) * rate**count / math.factorial(count)
        assert histogram.get(count, 0) == pytest.approx(
            expected, abs=4 * expected**0.5 + 1
        )


def test_mix_matches_target_weights_and_shuffle_is_independent_of_partitioning(spark):
    source_expr = "CASE WHEN id < 500 THEN 'rare' WHEN id < 600 THEN 'unwanted' WHEN id >= 2000 THEN 'hot' END AS source"
    corpus_df = spark.range(12_000).selectExpr(
        "id AS doc_id", "repeat('x', if(id < 500, 30, 10)) AS text", source_expr
    )
    rates_df = source_rates(
        corpus_df, {"rare": 2, "hot": 1, None: 1, "absent": 5}, epochs=2
    )
    mixed_df = mix_sources(corpus_df, rates_df)
    rows = mixed_df.collect()
    chars_by_source = Counter()
    for row in rows:
        chars_by_source[row.source] += len(row.text)
    assert chars_by_source == pytest.approx(
        {"rare": 130_000, "hot": 65_000, None: 65_000}, rel=0.05
    )
    ids = np.array([row.doc_id for row in rows])
    assert abs(np.corrcoef(ids[1:], ids[:-1])[0, 1]) < 0.03
    assert (
        rows
        == mix_sources(corpus_df.repartition(7), rates_df).collect()
        != mix_sources(corpus_df, rates_df, seed=1).collect()
    )
    assert (
        with_shuffle_keys(mixed_df.select(corpus_df.columns))
        .orderBy("shuffle_key")
        .collect()
        == rows
    )


def test_small_source_with_high_rate_is_fully_upsampled(spark):
    corpus_df = create_local_df(spark, [(1, "x", "tiny"), (2, "y", "web")], SCHEMA)
    mixed_df = mix_sources(
        corpus_df, make_rates_df(spark, {"tiny": 5000.0, "web": 9.0})
    )
    rows = mixed_df.collect()
    copy_numbers = sorted(row.copy_no for row in rows if row.doc_id == 1)
    assert copy_numbers == list(range(len(copy_numbers))) and len(rows) > len(
        copy_numbers
    ) == pytest.approx(5000, rel=0.05)
    assert (
        with_shuffle_keys(mixed_df.select(corpus_df.columns))
        .orderBy("shuffle_key")
        .collect()
        == rows
    )


def test_edge_case_rows_are_replicated_intact(spark):
    rows = [(1, None, None), (2, "", "a"), (2, "", "a"), (None, "no id", "a")]
    rows += [(3, random_text(100_000, 1), "a"), (4, "x", "b")]
    corpus_df = with_conflicting_columns(create_local_df(spark, rows, SCHEMA))
    mixed_df = mix_sources(
        corpus_df, make_rates_df(spark, {None: 9.0, "a": 9.0, "b": 0.0})
    )
    assert sorted(mixed_df.columns) == sorted(corpus_df.columns)
    copy_counts = Counter(
        mixed_df.select("doc_id", "text", "source", "rate", "row").collect()
    )
    assert set(copy_counts) == {(*row, "unrelated", "unrelated") for row in rows[:-1]}
    assert copy_counts[2, "", "a", "unrelated", "unrelated"] % 2 == 0
    assert {row.source: row.rate > 0 for row in source_rates(corpus_df).collect()} == {
        None: False,
        "a": True,
        "b": True,
    }


def test_empty_input_returns_no_rows_and_invalid_weights_raise(spark):
    corpus_df = create_local_df(spark, [], SCHEMA)
    assert mix_sources(corpus_df, source_rates(corpus_df)).collect() == []
    with pytest.raises(ValueError):
        source_rates(corpus_df, {"a": math.nan})


def test_report_contains_sequentially_numbered_document_copies(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    rows = queries.mixed_documents(spark, sample_dir).collect()
    counts = Counter(row.doc_id for row in rows if row.text == texts[row.doc_id])
    expected = [
        (doc_id, copy_no)
        for doc_id in sorted(counts)
        for copy_no in range(counts[doc_id])
    ]
    assert sorted((row.doc_id, row.copy_no) for row in rows) == expected
    assert len(rows) == pytest.approx(len(texts), rel=0.3)
