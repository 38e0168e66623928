"""Report queries that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphline.llm.decontamination import benchmark_matches, contamination_report
from glyphline.llm.embedding_dedup import near_duplicate_vectors
from glyphline.llm.minhash import MinHashConfig, near_duplicate_groups
from glyphline.llm.mixing import mix_sources, source_rates
from glyphline.llm.pitman_yor import score_documents
from glyphline.llm.quality import classify_quality
from glyphline.llm.substrings import remove_repeats
from glyphline.llm.tables import read_corpus_table
from glyphline.llm.text_density import extract_main_text
from glyphline.llm.token_files import read_token_documents, write_token_files
from glyphline.llm.warc import read_chunks, record_summaries, write_archives
from glyphline.session import create_scratch_dir

QUALITY_THRESHOLD = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a Pitman-Yor model, holding out one seventh of them from training."""
    held_out = _id_hash_bucket(7) == 2
    scores = score_documents(
        read_corpus_table(spark, data_dir, "documents"), training=~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 4-word shingle sets have a Jaccard similarity of at least 0.8."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), MinHashConfig(shingle_words=4)
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label, linking pairs with a cosine similarity of at least 0.93."""
    return near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, then read them back and summarize each record."""
    location = f"{create_scratch_dir(spark, 'crawl')}/archives"
    write_archives(read_corpus_table(spark, data_dir, "pages"), location)
    return record_summaries(read_chunks(spark, location)).drop("record_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with the quality ranker, holding out the labels of one fifth of them from training."""
    held_out = _id_hash_bucket(5) == 0
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scores = classify_quality(
        read_corpus_table(spark, data_dir, "documents"), labels, QUALITY_THRESHOLD
    )
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document contains."""
    documents = read_corpus_table(spark, data_dir, "documents")
    matches = benchmark_matches(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination_report(documents, matches)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one epoch of documents in random order, weighting each source by the square root of its size."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(documents, source_rates(documents))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to token files ordered by id, then read them back and summarize each document."""
    return write_tokenized_documents(
        read_corpus_table(spark, data_dir, "documents"), ["doc_id"]
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 35-word span that occurs more than once and return a digest of each document's remaining text."""
    cleaned = remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), min_words=35
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def write_tokenized_documents(
    documents: DataFrame, order_by: Sequence[str], location: str | None = None
) -> DataFrame:
    """Write token files using the production vocabulary in ``TOKENIZER_DIR``, to a scratch directory by default."""
    spark = documents.sparkSession
    location = location or f"{create_scratch_dir(spark, 'corpus')}/tokens"
    write_token_files(
        documents,
        location,
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        END_ID,
        order_by,
    )
    return read_token_documents(spark, location, with_ids=False)


def _id_hash_bucket(n_buckets: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_buckets
