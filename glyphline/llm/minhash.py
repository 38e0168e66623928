"""Near-duplicate document detection using one-permutation MinHash, LSH banding and star-shaped candidate edges.

1. Deduplicate documents with identical shingle sets, keeping the smallest id.
2. Compare each bucket member only with the bucket's hub, so the edge count is linear in the bucket size. The hub is
   the member with the largest total bucket size, a proxy for being closest to the text the others derive from.
3. Step 2 misses members that are similar to each other but not to the hub. In buckets that still span multiple
   components, use members outside the largest component as additional hubs, skipping any that cannot match.

Every link is verified by exact Jaccard similarity on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glyphline.llm.arrays import lengths_to_segment_ids
from glyphline.llm.components import connected_components
from glyphline.llm.sketches import band_keys, overlap, shingle_sets, minhash_signatures
from glyphline.llm.tables import deduplicate_by_key, stores_result
from glyphline.llm.texts import pieces
from glyphline.session import broadcast_if_small, materialize

_HUB_GROWTH = 32
_PARITY_WORDS = 8


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for shingling, the Jaccard similarity threshold and LSH candidate generation.

    With the default bands, a pair at exactly 80% similarity shares no bucket with a probability of about 3e-6.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_rows: int = 5

    def holds(self, n_shared: Column, size: Column, other_size: Column) -> Column:
        return 100 * n_shared >= self.min_percent * (size + other_size - n_shared)


@stores_result
def near_duplicate_groups(
    documents: DataFrame, rule: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Takes ``doc_id, text`` and returns ``doc_id, n_shingles, component_id, kept`` for each document.
    ``component_id`` is the smallest id in the component, and ``kept`` flags the document with that id.

    A text shorter than one shingle is treated as a single shingle. Null and blank texts have no shingles and are never
    linked. Long texts are not truncated. Rows with a null id are dropped, and duplicate ids are resolved by keeping
    the maximum text. Other columns are ignored, and an empty input returns an empty result.
    """
    texts = deduplicate_by_key(documents, "doc_id", "text")
    sketches = materialize(_compute_sketches(texts, rule))
    duplicates = broadcast_if_small(_find_exact_duplicates(sketches))
    members = (
        sketches.filter("n_shingles > 0")
        .join(duplicates, "doc_id", "left_anti")
        .select("doc_id", F.explode("buckets").alias("bucket"))
    )
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    hub_score = F.sum("size").over(Window.partitionBy("doc_id")).alias("fullness")
    members = materialize(
        members.join(broadcast_if_small(sizes), "bucket").select(
            "doc_id", "bucket", hub_score
        )
    )
    hubs = members.groupBy("bucket").agg(
        F.expr("min(struct(-fullness AS emptiness, doc_id)).doc_id AS hub")
    )
    candidates = materialize(
        members.drop("fullness").join(hubs, "bucket").filter("doc_id != hub")
    )
    texts = materialize(
        texts.join(
            broadcast_if_small(members.select("doc_id").distinct()),
            "doc_id",
            "left_semi",
        )
    )

    components = connected_components(_verify_candidates(candidates, texts, rule))
    components = _merge_bucket_components(
        candidates.drop("hub"), components, texts, rule
    )
    return (
        sketches.select("doc_id", "n_shingles")
        .join(duplicates, "doc_id", "left")
        .withColumn("node", F.coalesce("original", "doc_id"))
        .join(components, "node", "left")
        .select(
            "doc_id", "n_shingles", F.coalesce("root", "node").alias("component_id")
        )
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def _compute_sketches(texts: DataFrame, rule: MinHashConfig) -> DataFrame:
    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sets = shingle_sets(batch["text"], rule.shingle_words)
            keys = band_keys(
                minhash_signatures(sets, rule.bands * rule.band_rows), rule.bands
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sets.sizes,
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in sets.split()
                    ],
                    "buckets": pa.FixedSizeListArray.from_arrays(
                        keys.ravel(), rule.bands
                    ).cast(pa.list_(pa.int64())),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>",
    )


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return ``doc_id, original``, mapping each duplicate to the smallest id with the same shingle set."""
    digests = sketches.filter("n_shingles > 0").select("doc_id", "digest")
    originals = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("size")
    )
    duplicate_groups = broadcast_if_small(originals.filter("size > 1"))
    return (
        digests.join(duplicate_groups, "digest")
        .filter("doc_id != original")
        .select("doc_id", "original")
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, rule: MinHashConfig
) -> DataFrame:
    """Return the ``doc_id, hub`` pairs whose exact Jaccard similarity meets the threshold."""

    def compute_overlaps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", "hub_text"):
            encoded_texts = pa.concat_arrays(
                [batch["text"], batch["hub_text"]]
            ).dictionary_encode()
            sets = shingle_sets(encoded_texts.dictionary, rule.shingle_words)
            shingles, (doc_indices, hub_indices) = (
                sets.split(),
                encoded_texts.indices.to_numpy().reshape(2, -1),
            )
            n_shared = [
                overlap(shingles[i], shingles[j])
                for i, j in zip(doc_indices, hub_indices)
            ]
            sizes = {
                "shared": n_shared,
                "size": sets.sizes[doc_indices],
                "hub_size": sets.sizes[hub_indices],
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "hub": batch["hub"], **sizes}
            )

    return (
        candidates.select("doc_id", "hub")
        .distinct()
        .join(texts, "doc_id")
        .join(texts.toDF("hub", "hub_text"), "hub")
        .mapInArrow(
            compute_overlaps,
            "doc_id bigint, hub bigint, shared bigint, size bigint, hub_size bigint",
        )
        .filter(rule.holds(F.col("shared"), F.col("size"), F.col("hub_size")))
        .select("doc_id", "hub")
    )


def _merge_bucket_components(
    members: DataFrame, components: DataFrame, texts: DataFrame, rule: MinHashConfig
) -> DataFrame:
    """Merge components until no bucket contains a matching pair from different components.

    Members outside a bucket's largest component become hubs in a pseudorandom order shared by all buckets. The number
    of hubs per pass grows geometrically, so the number of passes is logarithmic in the number of such members. Hubs
    are dropped after their pass, as all their comparisons are done. Pairs are pruned by an upper bound on their
    overlap before verification.
    """
    members = materialize(_filter_multi_component_buckets(members, components))
    if members.isEmpty():
        return components
    linkable = _filter_linkable_documents(
        members.select("doc_id", "component").distinct().join(texts, "doc_id"), rule
    )
    members = members.select("doc_id", "bucket").join(
        broadcast_if_small(linkable), "doc_id"
    )
    rand = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53

    n_hubs = _HUB_GROWTH
    while not (
        members := materialize(_filter_multi_component_buckets(members, components))
    ).isEmpty():
        members = members.withColumn(
            "is_hub",
            F.expr("component != largest") & (rand * F.col("n_outside") < n_hubs),
        )
        hubs = members.filter("is_hub").select("bucket", F.struct("*").alias("hub"))
        candidates = (
            members.join(hubs, "bucket")
            .filter(
                "component != hub.component AND (NOT is_hub OR doc_id > hub.doc_id)"
            )
            .filter(
                rule.holds(
                    _overlap_upper_bound(), F.col("n_shingles"), F.col("hub.n_shingles")
                )
            )
            .select("doc_id", F.col("hub.doc_id").alias("hub"))
        )
        links = materialize(_verify_candidates(candidates, texts, rule))
        if not links.isEmpty():
            components = connected_components(components.union(links))
        members = members.filter("NOT is_hub").drop(
            "component", "largest", "n_outside", "is_hub"
        )
        n_hubs *= _HUB_GROWTH
    return components


def _overlap_upper_bound() -> Column:
    """Return an upper bound on member-hub overlap, given that each differing parity bit implies an unshared shingle."""
    hamming_sql = " + ".join(
        f"bit_count(parities[{word}] ^ hub.parities[{word}])"
        for word in range(_PARITY_WORDS)
    )
    return F.expr(
        f"least(n_foreign, hub.n_foreign, (n_foreign + hub.n_foreign - ({hamming_sql})) div 2)"
    )


def _filter_multi_component_buckets(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Keep the members of buckets that span multiple components.

    Adds each member's ``component``, the bucket's ``largest`` component and ``n_outside``, the member count outside it.
    """
    labelled = members.join(components.toDF("doc_id", "component"), "doc_id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "doc_id"))
    bucket_stats = (
        labelled.groupBy("bucket", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("bucket")
        .agg(
            F.expr("max(struct(n, component)).component AS largest"),
            F.expr("sum(n) - max(n) AS n_outside"),
        )
    )
    return labelled.join(
        broadcast_if_small(bucket_stats.filter("n_outside > 0")), "bucket"
    )


def _filter_linkable_documents(texts: DataFrame, rule: MinHashConfig) -> DataFrame:
    """Keep documents that share enough shingles with other components to possibly match.

    This prunes dissimilar documents that collide in buckets only because they quote a common passage. Returns
    ``doc_id, n_shingles, n_foreign, parities``, where ``n_foreign`` counts the shingles that also occur in another
    component. Each of those shingles flips one bit of ``parities``.
    """

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sets = shingle_sets(batch["text"], rule.shingle_words)
            docs = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(sets.sizes)
            )
            yield docs.take(lengths_to_segment_ids(sets.sizes)).append_column(
                "shingle", pa.array(sets.values.view(np.int64))
            )

    shingles = texts.mapInArrow(
        explode_shingles,
        "doc_id bigint, component bigint, n_shingles bigint, shingle bigint",
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_foreign")
    )
    parity_exprs = (
        f"bit_xor(shiftleft(bigint(pmod(shingle >> 6, {_PARITY_WORDS}) = {word}), int(shingle & 63)))"
        for word in range(_PARITY_WORDS)
    )
    return (
        shingles.join(
            broadcast_if_small(shingle_flags.filter("is_foreign").select("shingle")),
            "shingle",
        )
        .groupBy("doc_id", "n_shingles")
        .agg(
            F.count("*").alias("n_foreign"),
            F.array(*map(F.expr, parity_exprs)).alias("parities"),
        )
        .filter(rule.holds(F.col("n_foreign"), F.col("n_shingles"), F.col("n_foreign")))
    )
