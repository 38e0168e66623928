"""Convert raw documents to shuffled token files: ``python corpus_pipeline.py DATA_DIR OUTPUT``.

The data directory contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage reads the full output
of the previous stage, and its result is materialized before the next stage starts.

Every stage reads texts of any length without truncation, drops all columns outside the ``documents`` schema,
preserves null ``lang``, ``source`` and ``n_chars`` values, and returns an empty result for empty input.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from glyphline.llm.decontamination import benchmark_matches
from glyphline.llm.minhash import near_duplicate_groups
from glyphline.llm.mixing import mix_sources, source_rates, with_shuffle_keys
from glyphline.llm.quality import classify_quality
from glyphline.llm.queries import QUALITY_THRESHOLD, write_tokenized_documents
from glyphline.llm.tables import deduplicate_by_key, read_corpus_table
from glyphline.llm.token_files import read_token_documents
from glyphline.session import (
    brief_scratch,
    broadcast_if_small,
    build_session,
    create_scratch_dir,
)
from glyphline.sources.folders import Folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality ranker trained on ``labels``. Without labels, none are rejected.

    Like the other filters, this drops rows with a null id and deduplicates by id, keeping the row with the max text.
    Null and empty texts are scored like any other.
    """
    scores = classify_quality(
        _deduplicate_documents(docs),
        read_corpus_table(spark, sf_dir, "labels"),
        QUALITY_THRESHOLD,
    )
    return _exclude_documents(docs, scores.filter("predicted = 0"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% 5-word shingle overlap). Texts with no words are kept."""
    return _exclude_documents(docs, near_duplicate_groups(docs).filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a ``benchmark`` item. Texts with no words are kept; an empty benchmark drops none."""
    return _exclude_documents(
        docs, benchmark_matches(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source (including null) by the square root of its size.

    Upsampled copies keep their id, and rows with the same id (or a null id) share the same random draw. A source
    with only null or empty texts has zero size and is excluded.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return mix_sources(docs, source_rates(docs)).select(*DOCUMENT_COLUMNS)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, location: str | None = None
) -> DataFrame:
    """Write each document copy as token ids in shuffle order, and return its position in the token files.

    A null or empty text yields only the end token. Duplicate rows are all written; rows with a null id are dropped.
    """
    if location and Folder(spark, location).exists():
        return read_token_documents(spark, location, with_ids=False)
    return write_tokenized_documents(
        with_shuffle_keys(docs.select("doc_id", "text")), ["shuffle_key"], location
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the output of the final stage.

    Writes one Parquet table per stage and a ``tokens`` directory to ``output``. Rerunning with the same ``output``
    resumes after the last completed stage. Without ``output``, results are temporary and last until the application exits.
    """
    output_dir = Folder(spark, output or create_scratch_dir(spark, "pipeline"))
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if stage is write_tokens:
            stage = partial(stage, location=(output_dir / "tokens").location)
        if not (output_dir / name).exists():
            with brief_scratch():
                output_dir.commit(name, stage(spark, docs, sf_dir).write.parquet)
        docs = spark.read.parquet((output_dir / name).location)
    return docs


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_key(docs, *DOCUMENT_COLUMNS)


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    return _deduplicate_documents(docs).join(
        broadcast_if_small(excluded_docs.select("doc_id")), "doc_id", "left_anti"
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    options = parser.parse_args()
    print(
        run(build_session("corpus pipeline"), options.data_dir, options.output).count(),
        "documents written",
    )
