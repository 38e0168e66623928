"""Mix data sources to target weights by Poisson resampling, using only native DataFrame operations."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphline.session import (
    broadcast_if_small,
    create_local_df,
    materialize,
    get_shuffle_partitions,
)

# Larger means are sampled as a sum of equal-mean Poisson draws, so exp(-mean) never underflows. Beyond
# _MAX_PART_COPIES, the tail probability of one draw is below the resolution of the uniform variates.
_MAX_PART_MEAN = 8
_MAX_PART_COPIES = 44
# Maximum copies of a document made by the task that reads it. Larger counts are repartitioned in chunks of this size.
_COPIES_PER_CHUNK = 256


def source_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return ``source, size, target_share, rate``, where ``rate`` is the expected number of copies per document.

    ``size`` measures each document and defaults to its text length in bytes. The mix is ``epochs`` times the size of
    the corpus. ``weights`` are relative: unlisted and empty sources get zero weight, and the rest are normalized. If
    omitted, each source's weight is its size to the power ``1 / temperature``. Null is treated as a separate source.
    """
    if (
        not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values()))
        or temperature <= 0
    ):
        raise ValueError(
            "Weights and epochs must be finite and not negative, and the temperature positive."
        )
    size = F.greatest(F.octet_length("text") if size is None else size, F.lit(0))
    sources = documents.groupBy("source").agg(F.sum(size).cast("double").alias("size"))
    if weights is None:
        sources = sources.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        rows = [(name, float(weight)) for name, weight in weights.items()]
        source_weights = create_local_df(
            documents.sparkSession, rows, "name string, weight double"
        )
        sources = sources.join(source_weights, F.expr("source <=> name"), "left")
    sources = materialize(
        sources.withColumn("weight", F.expr("if(size > 0, zeroifnull(weight), 0)"))
    )

    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = F.zeroifnull(F.try_divide(share * epochs * (total_size or 0.0), "size"))
    return sources.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each document by a Poisson-distributed count with its source's ``rate`` as the mean, then shuffle.

    Counts are drawn by inverse transform sampling on a hash of ``doc_id`` and ``seed``, so they are deterministic
    across runs and partitionings. The output has the input columns plus a zero-based ``copy_no`` and ``shuffle_key``,
    and is sorted by ``shuffle_key``. Input columns with either name are overwritten.

    Sources without a rate are dropped. Rows with the same source and id, including a null id, get the same count.
    Null and empty texts are replicated like any other, and an empty input returns an empty result.
    """
    cdf_tables = (
        rates.filter("rate > 0")
        .selectExpr(
            "source", f"ceil(rate / {_MAX_PART_MEAN}) AS parts", "rate / parts AS mean"
        )
        .select("source", "parts", _poisson_cdf(F.col("mean")).alias("cumulative"))
    )

    def sample_poisson(part: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(
                F.xxhash64(F.lit(seed), F.lit("count"), "row.doc_id", part), 11
            )
            / 2.0**53
        )
        return F.size(
            F.filter("cumulative", lambda probability: probability <= uniform)
        )

    may_be_skewed = not rates.filter(f"rate > {_COPIES_PER_CHUNK}").isEmpty()
    n_copies = F.aggregate(
        F.expr("sequence(1L, parts)"),
        F.lit(0),
        lambda acc, part: acc + sample_poisson(part),
    )
    return (
        documents.drop("copy_no", "shuffle_key")
        .select("source", F.struct("*").alias("row"))
        .join(
            broadcast_if_small(cdf_tables.withColumnRenamed("source", "name")),
            F.expr("source <=> name"),
        )
        .select("row", n_copies.alias("copies"))
        .transform(
            lambda copy_counts: _explode_copies(copy_counts, seed, may_be_skewed)
        )
        .orderBy("shuffle_key", "doc_id", "copy_no")
    )


def with_shuffle_keys(mixed: DataFrame, seed: int = 0) -> DataFrame:
    """Recompute ``copy_no`` and ``shuffle_key`` for a mix stored without them, so that its order can be restored."""
    copy_counts = (
        mixed.select(F.struct("*").alias("row"))
        .groupBy("row")
        .agg(F.count("*").cast("int").alias("copies"))
    )
    may_be_skewed = (
        not mixed.groupBy("doc_id")
        .count()
        .filter(f"count > {_COPIES_PER_CHUNK}")
        .isEmpty()
    )
    return _explode_copies(copy_counts, seed, may_be_skewed)


def _explode_copies(
    copy_counts: DataFrame, seed: int, may_be_skewed: bool
) -> DataFrame:
    """Explode each row into its copies, adding ``copy_no`` and ``shuffle_key``.

    If ``may_be_skewed`` is set, large counts are split into chunks and repartitioned. Otherwise the few tasks that
    read a small, heavily weighted source would have to write a large fraction of the output.
    """
    chunks = copy_counts.filter("copies > 0").selectExpr(
        "row", "0 AS first", "copies AS end"
    )
    if may_be_skewed:
        repartitioned_chunks = (
            chunks.filter(f"end > {_COPIES_PER_CHUNK}")
            .withColumn(
                "first", F.expr(f"explode(sequence(0, end - 1, {_COPIES_PER_CHUNK}))")
            )
            .withColumn("end", F.expr(f"least(end, first + {_COPIES_PER_CHUNK})"))
            .repartition(
                get_shuffle_partitions(copy_counts.sparkSession), "row.doc_id", "first"
            )
        )
        chunks = chunks.filter(f"end <= {_COPIES_PER_CHUNK}").union(
            repartitioned_chunks
        )
    key = F.xxhash64(F.lit(seed), F.lit("order"), "row.doc_id", "copy_no").alias(
        "shuffle_key"
    )
    return chunks.selectExpr(
        "row", "explode(sequence(first, end - 1)) AS copy_no"
    ).select("row.*", "copy_no", key)


def _poisson_cdf(mean: Column) -> Column:
    """Return the Poisson CDF as an array of P(X <= k) for k from 0 to ``_MAX_PART_COPIES - 1``."""
    log_factorials = F.lit(
        [math.lgamma(count + 1) for count in range(_MAX_PART_COPIES)]
    )
    pmf = F.transform(
        log_factorials,
        lambda log_factorial, count: F.exp(count * F.ln(mean) - mean - log_factorial),
    )
    return F.aggregate(
        pmf,
        F.array().cast("array<double>"),
        lambda acc, mass: F.array_append(
            acc, F.coalesce(F.get(acc, F.size(acc) - 1), F.lit(0.0)) + mass
        ),
    )
