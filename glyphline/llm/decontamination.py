"""Benchmark contamination detection with SimHash distances, using only native DataFrame operations.

Texts are lowercased and tokenized on non-alphanumeric characters. A *shingle* is a word n-gram weighted by its byte
length, which down-weights short, common words. A *window* is a document slice with as many shingles as some item.

1. Prefilter: skip windows with too little shingle weight in common with the benchmark. This causes no false
   negatives and avoids fingerprinting nearly all windows.
2. Generate candidates by prefix filtering: pair a window with an item of the same size if it contains one of the
   item's rarest shingles. The remaining shingles weigh too little to match on their own, so this causes no false
   negatives either (Chaudhuri, Ganti and Kaushik, 2006).
3. Verify: compare the shingle multisets by weighted Jaccard similarity and by containment (``share``), the fraction
   of the item's weight found in the window. Containment detects partial quotes regardless of the surrounding text.

A pair's *distance* is the Hamming distance between the 64-bit SimHash fingerprints of its weighted shingles. If a
``radius`` is set, step 2 uses multi-index hashing instead. Two fingerprints within the radius differ by at most
``radius // blocks`` bits in some block, so indexing those variants of the items' blocks finds every such pair
(Norouzi, Punjani and Fleet, 2012).
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glyphline.llm.tables import broadcast_if_short, deduplicate_by_key, stores_result
from glyphline.session import broadcast_if_small, create_local_df, materialize

_BITS = 64


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching a document window to a benchmark item.

    Similarity does not bound the Hamming distance between fingerprints, so setting a ``radius`` reduces recall.
    """

    shingle_words: int = 3
    min_similarity: float = 0.7
    radius: int | None = None
    blocks: int = 5
    min_share: float = 0.7

    @property
    def least_share(self) -> float:
        """Lower bound on the containment of any match, since containment is never below Jaccard similarity."""
        return min(self.min_similarity, self.min_share)


@stores_result
def benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, rule: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best matching window for each document and benchmark item.

    The output columns are ``doc_id, item_id, similarity, distance, start_word, n_words``.

    A window matches if it reaches ``min_similarity`` or ``min_share``, at any distance unless ``rule.radius`` is set.
    The best match has the highest similarity, which may be below ``min_similarity`` for a partial quote. Ties go to
    the earliest window. A window may be truncated at the end of its document.

    Null or blank texts never match, nor do texts or items shorter than one shingle. Long texts are searched in full.
    Documents with a null id are dropped, and duplicate ids are resolved by keeping the maximum text. Items may be
    duplicated or have a null id. Other columns are ignored, and an empty input returns no matches.
    """
    texts = deduplicate_by_key(documents, "doc_id", "text")
    items = benchmark.select("item_id", _words().alias("words"))
    items = materialize(
        items.withColumn("size", F.size("words") - rule.shingle_words + 1).filter(
            "size > 0"
        )
    )
    items = items.withColumn("passage", _passage_key())
    item_shingles = materialize(_shingle_weights(items, rule))

    windows = materialize(
        _candidate_windows(texts, item_shingles, rule).withColumn(
            "passage", _passage_key()
        )
    )
    window_shingles = materialize(_shingle_weights(windows, rule))
    pairs = _candidate_pairs(window_shingles, item_shingles, rule)
    is_match = (F.col("similarity") >= rule.min_similarity) | (
        F.col("share") >= rule.min_share
    )
    verified_pairs = _with_similarity(pairs, window_shingles, item_shingles).filter(
        is_match
    )

    match = F.struct(
        "similarity", (-F.col("start")).alias("earliness"), "distance", "n_words"
    )
    return (
        windows.select("doc_id", "start", "passage", F.size("words").alias("n_words"))
        .join(verified_pairs, "passage")
        .join(items.select("item_id", F.col("passage").alias("item")), "item")
        .groupBy("doc_id", "item_id")
        .agg(F.max(match).alias("best"))
        .selectExpr(
            "doc_id",
            "item_id",
            "best.similarity",
            "best.distance",
            "-best.earliness AS start_word",
            "best.n_words",
        )
    )


def contamination_report(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``doc_id, contaminated, item_ids, similarity`` per document row, with null similarity for clean rows."""
    matches_by_doc = matches.groupBy("doc_id").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )
    return (
        documents.select("doc_id")
        .join(matches_by_doc, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "similarity IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "similarity",
        )
    )


def find_pairs_within_radius(
    windows: DataFrame, items: DataFrame, radius: int, n_blocks: int
) -> DataFrame:
    """Return ``passage, item, distance`` for all equal-size window-item pairs within the Hamming radius.

    Both inputs have the columns ``passage, size, fingerprint``.
    """
    blocks = [
        [1 << bit for bit in range(offset, _BITS, n_blocks)]
        for offset in range(n_blocks)
    ]
    variants = [
        (block, _to_signed_int64(sum(flipped)))
        for block, bits in enumerate(blocks)
        for n_flips in range(radius // n_blocks + 1)
        for flipped in itertools.combinations(bits, n_flips)
    ]
    flip_masks = create_local_df(items.sparkSession, variants, "block int, flip bigint")
    masked_blocks = (
        F.col("fingerprint").bitwiseAND(_to_signed_int64(sum(bits))) for bits in blocks
    )
    exploded_blocks = F.posexplode(F.array(*masked_blocks)).alias("block", "bits")
    index = (
        items.select("*", exploded_blocks)
        .join(F.broadcast(flip_masks), "block")
        .selectExpr(
            "size",
            "block",
            "bits ^ flip AS bits",
            "passage AS item",
            "fingerprint AS item_fingerprint",
        )
    )
    return (
        windows.select("*", exploded_blocks)
        .join(broadcast_if_small(index), ["size", "block", "bits"])
        .selectExpr(
            "passage", "item", "bit_count(fingerprint ^ item_fingerprint) AS distance"
        )
        .filter(F.col("distance") <= radius)
        .distinct()
    )


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> (_BITS - 1) << _BITS)


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _passage_key() -> Column:
    """Return a content hash, so that a passage quoted by many documents is scored only once."""
    return F.unhex(F.md5(F.concat_ws(" ", F.col("size").cast("string"), "words")))


def _shingles(df: DataFrame, rule: MatchConfig, *keep_cols: str) -> DataFrame:
    """Explode ``words`` into one ``position, shingle, weight`` row per shingle, retaining ``keep_cols``."""
    # An outer explode stops the optimiser from tokenizing each text again just to filter out empty arrays.
    tokens = df.select(
        *keep_cols, "words", F.posexplode_outer("words").alias("position", "word")
    )
    words = [
        F.col("word"),
        *(
            F.get("words", F.col("position") + offset)
            for offset in range(1, rule.shingle_words)
        ),
    ]
    weight = sum(map(F.octet_length, words)).alias("weight")
    shingle_starts = tokens.filter(
        F.col("position") + rule.shingle_words <= F.size("words")
    )
    return shingle_starts.select(
        *keep_cols, "position", F.xxhash64(*words).alias("shingle"), weight
    )


def _shingle_weights(passages: DataFrame, rule: MatchConfig) -> DataFrame:
    """Return ``passage, size, shingle, weight``, summing each shingle's weight within each distinct passage."""
    # Rows are partitioned by passage from here on, so neither this sum nor any later one needs a shuffle.
    deduplicated = passages.groupBy("passage").agg(
        F.first("size").alias("size"), F.first("words").alias("words")
    )
    shingles = _shingles(deduplicated, rule, "passage", "size")
    return shingles.groupBy("passage", "size", "shingle").agg(
        F.sum("weight").alias("weight")
    )


def _compute_simhashes(shingles: DataFrame) -> DataFrame:
    """Return ``passage, size, fingerprint``, setting each bit by a weighted majority vote of the shingle hashes."""
    bit_exprs = (
        f"shiftleft(bigint(2 * sum(weight * (shiftright(shingle, {bit}) & 1)) > sum(weight)), {bit})"
        for bit in range(_BITS)
    )
    return shingles.groupBy("passage", "size").agg(
        F.expr(" | ".join(bit_exprs)).alias("fingerprint")
    )


def _candidate_windows(
    texts: DataFrame, item_shingles: DataFrame, rule: MatchConfig
) -> DataFrame:
    """Return ``doc_id, size, start, words`` for windows sharing enough weight with same-size items to possibly match.

    Hits are first aggregated over overlapping spans of twice the window size. Each span fully contains every window
    that starts in its first half. This caps each group at twice the item size, regardless of document length.
    """
    item_totals = item_shingles.groupBy("passage").agg(F.sum("weight").alias("total"))
    thresholds = item_shingles.join(item_totals, "passage").groupBy("shingle", "size")
    thresholds = broadcast_if_small(
        thresholds.agg(F.floor(F.min("total") * rule.least_share).alias("needed"))
    )
    hits = _shingles(
        texts.select("doc_id", _words().alias("words")), rule, "doc_id"
    ).join(thresholds, "shingle")

    def meets_threshold(start: Column) -> Column:
        window_hits = F.filter(
            "hits", lambda hit: hit.position.between(start, start + F.col("size") - 1)
        )
        return F.aggregate(
            window_hits, F.lit(0), lambda acc, hit: acc + hit.weight
        ) >= F.col("needed")

    starts = F.filter(
        F.expr("sequence(span * size, span * size + size - 1)"), meets_threshold
    )
    window_positions = (
        hits.withColumn(
            "span",
            F.expr(
                "explode(array(int(position div size) - 1, int(position div size)))"
            ),
        )
        .filter("span >= 0")
        .groupBy("doc_id", "size", "span")
        .agg(
            F.sum("weight").alias("weight"),
            F.min("needed").alias("needed"),
            F.collect_list(F.struct("position", "weight")).alias("hits"),
        )
        .filter("weight >= needed")
        .select("doc_id", "size", F.explode(starts).alias("start"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("size", "start")).alias("places"))
    )
    window_words = F.slice(
        "words", F.col("start") + 1, F.col("size") + rule.shingle_words - 1
    )
    return (
        texts.join(broadcast_if_short(window_positions, "places"), "doc_id")
        .select("doc_id", "places", _words().alias("words"))
        .select("doc_id", "words", F.inline("places"))
        .select("doc_id", "size", "start", window_words.alias("words"))
    )


def _candidate_pairs(
    window_shingles: DataFrame, item_shingles: DataFrame, rule: MatchConfig
) -> DataFrame:
    """Return ``passage, item, distance`` for equal-size window-item pairs that could match under ``rule``."""
    windows = _compute_simhashes(window_shingles)
    items = _compute_simhashes(item_shingles)
    if rule.radius is not None:
        return find_pairs_within_radius(windows, items, rule.radius, rule.blocks)
    prefix_hits = window_shingles.join(
        broadcast_if_small(_rarest_shingles(item_shingles, rule)), ["size", "shingle"]
    )
    return (
        prefix_hits.select("passage", "item")
        .distinct()
        .join(windows, "passage")
        .join(
            broadcast_if_small(
                items.selectExpr("passage AS item", "fingerprint AS item_fingerprint")
            ),
            "item",
        )
        .selectExpr(
            "passage", "item", "bit_count(fingerprint ^ item_fingerprint) AS distance"
        )
    )


def _rarest_shingles(item_shingles: DataFrame, rule: MatchConfig) -> DataFrame:
    """Return ``item, size, shingle`` for each item's prefix filter: any match contains at least one of these shingles.

    Choosing the rarest shingles prevents a phrase common to many items from pairing a window with all of them.
    """
    frequencies = item_shingles.groupBy("size", "shingle").agg(
        F.count("*").alias("n_items")
    )
    by_item = Window.partitionBy("passage")
    by_frequency_desc = by_item.orderBy(F.desc("n_items"), "shingle")
    return (
        item_shingles.join(frequencies, ["size", "shingle"])
        .withColumn("needed", F.floor(F.sum("weight").over(by_item) * rule.least_share))
        .withColumn("reached", F.sum("weight").over(by_frequency_desc))
        .filter("reached >= needed")
        .selectExpr("passage AS item", "size", "shingle")
    )


def _with_similarity(
    pairs: DataFrame, window_shingles: DataFrame, item_shingles: DataFrame
) -> DataFrame:
    """Add ``similarity`` (weighted Jaccard) and ``share`` (weighted containment of the item in the window)."""
    item_weights = item_shingles.selectExpr(
        "passage AS item", "shingle", "weight AS item_weight"
    )
    item_totals = item_weights.groupBy("item").agg(
        F.sum("item_weight").alias("item_total")
    )
    return (
        window_shingles.join(broadcast_if_small(pairs), "passage")
        .join(broadcast_if_small(item_weights), ["item", "shingle"], "left")
        .groupBy("passage", "item", "distance")
        .agg(
            F.sum("weight").alias("total"),
            F.sum(F.least("weight", F.zeroifnull("item_weight"))).alias("shared"),
        )
        .join(item_totals, "item")
        .withColumn("share", F.col("shared") / F.col("item_total"))
        .selectExpr(
            "passage",
            "item",
            "distance",
            "share",
            "shared / (total + item_total - shared) AS similarity",
        )
    )
