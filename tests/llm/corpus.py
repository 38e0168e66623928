"""Shared test data and reference implementations for the corpus tests. All texts are synthetic."""

from __future__ import annotations

import re
import string
from collections.abc import Hashable, Iterable, Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphline.session import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One",
    "É é é x",
    "a\x00b 😀 c",
    "  padded   words \n",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "anchor bucket component_id copies copy_no count digest features hub kept key_0 learns name node original parts "
    "payload position quality rate root row score shard shuffle_key size spans start weight words"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def random_words(count: int, seed: int, vocab_size: int = 50_000) -> list[str]:
    """Generate random words of two to six letters. Different seeds share almost no n-grams."""
    word_ids = np.random.default_rng(seed).integers(10, vocab_size + 10, count)
    return [
        str(word_id).translate(str.maketrans(string.digits, "aeioubdlmr"))
        for word_id in word_ids
    ]


def random_text(count: int, seed: int) -> str:
    return " ".join(random_words(count, seed))


def replace_words(text: str, positions: Iterable[int], prefix: str = "zz") -> str:
    """Replace the words at the given positions with new placeholder tokens."""
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[str | None]
) -> DataFrame:
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("unrelated")
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def make_dirty_input(df: DataFrame) -> DataFrame:
    """Add an exact duplicate and a null-ID copy of every row, plus columns with conflicting names."""
    return with_conflicting_columns(
        df.union(df).union(df.withColumn(df.columns[0], F.lit(None)))
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    """Collect the given columns into a dict keyed by the DataFrame's first column, asserting that keys are unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[name] for name in columns) for row in rows}


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
