"""Exact substring deduplication using seed-and-extend matching.

A *window* is a sequence of ``min_words`` words, and its *anchor* is the shorter n-gram within it that has the minimum
hash (winnowing: Schleimer, Wilkerson and Aiken, 2003). Identical windows have the same anchor at the same offset, and
adjacent windows usually share an anchor, so about a tenth of all positions are enough to represent every window.

1. Count the anchors. Each occurrence of a repeated anchor is a *seed*; extract its flanking words.
2. Group seeds by anchor. Compare each with the first in its group, extending the match word by word in both
   directions. Keep matches of at least ``min_words`` words.
3. Count the unmatched windows by fingerprint, because two seeds may share a window that the first seed lacks.
   This also finds matches across the salt buckets (``piece``) of a frequent anchor.
4. Merge overlapping matches into maximal spans.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glyphline.llm.arrays import (
    combine_hashes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_bounds,
    window_hashes,
)
from glyphline.llm.tables import broadcast_if_short, deduplicate_by_key, stores_result
from glyphline.llm.texts import Words, join_words, pieces, split_words
from glyphline.session import broadcast_if_small, materialize, get_shuffle_partitions

MAX_SEEDS_PER_GROUP = 1024

# Approximate number of seeds sampled per full salt bucket when detecting frequent anchors.
_SAMPLED_PER_PIECE = 16
_ANCHOR_SCHEMA = (
    "anchor bigint, doc_id bigint, position int, n_left smallint, n_right smallint"
)
_SEED_SCHEMA = "anchor bigint, piece int, doc_id bigint, position int, n_left smallint, flanks string"
_MATCH_SCHEMA = "doc_id bigint, start int, end int, anchor bigint, fingerprint bigint"


def remove_repeats(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove the spans found by ``repeated_spans`` and return ``doc_id, n_words, n_removed, text``.

    Every occurrence of a repeat is removed, and the remaining words are joined by single spaces. Null or blank text
    becomes an empty string. Null and duplicate ids are handled as in ``repeated_spans``.
    """
    texts = deduplicate_by_key(documents, "doc_id", "text")
    spans = _repeated_spans(texts, min_words, MAX_SEEDS_PER_GROUP)
    with_spans = texts.join(broadcast_if_short(spans, "spans"), "doc_id", "left")
    return with_spans.mapInArrow(
        _remove_spans, "doc_id bigint, n_words bigint, n_removed bigint, text string"
    )


def repeated_spans(
    documents: DataFrame, min_words: int = 50, max_together: int = MAX_SEEDS_PER_GROUP
) -> DataFrame:
    """Return ``doc_id, start, end`` for each maximal span covered by windows that occur more than once.

    Words are compared without normalisation and indexed from 0, and ``end`` is exclusive. Occurrences may be in the
    same document and may overlap. ``max_together`` sets the target salt bucket size and does not affect the result.
    Null texts and texts shorter than a window have no spans, and long texts are never truncated. Rows with a null id
    are dropped. Duplicate ids are deduplicated first, keeping the lexicographically greatest text, so they do not
    count as repeats. Other columns are ignored.
    """
    spans = _repeated_spans(
        deduplicate_by_key(documents, "doc_id", "text"), min_words, max_together
    )
    return spans.select("doc_id", F.inline("spans"))


class _Widths(NamedTuple):
    """Window and anchor lengths, in words."""

    window: int
    anchor: int

    @property
    def flank(self) -> int:
        return self.window - self.anchor


@stores_result
def _repeated_spans(texts: DataFrame, min_words: int, max_together: int) -> DataFrame:
    """Return ``doc_id, spans`` for documents with at least one repeated span."""
    if not 1 <= min_words < 1 << 16:
        raise ValueError("A window must have between 1 and 65,535 words.")
    widths = _Widths(min_words, (min_words + 1) // 2)
    candidates = materialize(
        _build_seeds(texts, widths, max_together)
        .repartition(get_shuffle_partitions(texts.sparkSession), "anchor", "piece")
        .sortWithinPartitions("anchor", "piece", "doc_id", "position")
        .mapInArrow(partial(_extend_seeds, widths=widths), _MATCH_SCHEMA)
    )
    unmatched = candidates.filter("fingerprint IS NOT NULL")
    duplicate_keys = (
        unmatched.groupBy("anchor", "fingerprint")
        .count()
        .filter("count > 1")
        .drop("count")
    )
    fingerprint_matches = unmatched.join(
        broadcast_if_small(duplicate_keys), ["anchor", "fingerprint"], "left_semi"
    )
    matches = candidates.filter("fingerprint IS NULL").unionByName(fingerprint_matches)
    spans_by_doc = matches.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    return spans_by_doc.mapInArrow(
        _merge_spans, "doc_id bigint, spans array<struct<start: int, end: int>>"
    )


def _build_seeds(texts: DataFrame, widths: _Widths, max_together: int) -> DataFrame:
    """Return each occurrence of a repeated anchor with its flanking words. ``piece`` is 0 for unsalted anchors."""
    positions = _find_seed_positions(texts, widths, max_together)
    seed_texts = texts.join(
        broadcast_if_small(positions.select("doc_id")), "doc_id", "left_semi"
    )
    return seed_texts.join(positions, "doc_id").mapInArrow(
        partial(_extract_seed_context, widths=widths), _SEED_SCHEMA
    )


@stores_result
def _find_seed_positions(
    texts: DataFrame, widths: _Widths, max_together: int
) -> DataFrame:
    """Find the positions of repeated anchors in each document.

    Anchors are counted exactly, in one shuffle. Sampling is only used to detect the hot keys that need salting.
    """
    anchors = materialize(
        texts.mapInArrow(partial(_winnow, widths=widths), _ANCHOR_SCHEMA)
    )
    stride = max(max_together // _SAMPLED_PER_PIECE, 1)
    sample = anchors.filter(f"pmod(xxhash64(position, doc_id), {stride}) = 0")
    salt_counts = sample.groupBy("anchor").agg(
        F.expr(f"ceil(count(*) * {stride} / {max_together}) AS n_pieces")
    )
    return (
        anchors.join(
            broadcast_if_small(salt_counts.filter("n_pieces > 1")), "anchor", "left"
        )
        .withColumn(
            "piece",
            F.expr("int(zeroifnull(1 + pmod(xxhash64(doc_id, position), n_pieces)))"),
        )
        .withColumn(
            "n_together", F.count("*").over(Window.partitionBy("anchor", "piece"))
        )
        .filter("piece > 0 OR n_together > 1")
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.struct("position", "n_left", "n_right", "piece")).alias(
                "places"
            )
        )
    )


def _winnow(
    batches: Iterable[pa.RecordBatch], widths: _Widths
) -> Iterator[pa.RecordBatch]:
    """Yield each anchor with the left and right extent of the windows that selected it."""
    for batch in pieces(batches, "text"):
        words = split_words(batch["text"])
        ngram_hashes = window_hashes(words.hashes(), widths.anchor)
        starts, counts = words.windows(widths.window)
        window_anchors = _sliding_argmin(ngram_hashes, widths.flank + 1)[starts]
        bounds = run_bounds(window_anchors)
        first_window = bounds[:-1]
        last_window = bounds[1:] - 1
        anchor_starts = window_anchors[first_window]
        row_idx = lengths_to_segment_ids(counts)[first_window]
        yield pa.record_batch(
            {
                "anchor": ngram_hashes[anchor_starts].view(np.int64),
                "doc_id": batch["doc_id"].take(row_idx),
                "position": (anchor_starts - words.offsets[row_idx]).astype(np.int32),
                "n_left": (anchor_starts - starts[first_window]).astype(np.int16),
                "n_right": (starts[last_window] + widths.flank - anchor_starts).astype(
                    np.int16
                ),
            }
        )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` hashes, comparing their upper 32 bits."""
    keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered = covered + step
    return (keys & 0xFFFFFFFF).astype(np.int64)


def _extract_seed_context(
    batches: Iterable[pa.RecordBatch], widths: _Widths
) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        words = split_words(batch["text"])
        row_idx, (position, n_left, n_right, salt) = _unnest(batch["places"])
        anchor_starts, hashes = words.offsets[row_idx] + position, words.hashes()
        flank_starts = np.column_stack(
            [anchor_starts - n_left, anchor_starts + widths.anchor]
        ).ravel()
        flank_codes = words.codes[
            concat_ranges(flank_starts, np.column_stack([n_left, n_right]).ravel())
        ]
        yield pa.record_batch(
            {
                "anchor": combine_hashes(
                    *(hashes[anchor_starts + shift] for shift in range(widths.anchor))
                ).view(np.int64),
                "piece": salt,
                "doc_id": batch["doc_id"].take(row_idx),
                "position": position,
                "n_left": n_left,
                "flanks": join_words(
                    words.vocabulary, flank_codes, n_left.astype(np.int64) + n_right
                ),
            }
        )


def _extend_seeds(
    batches: Iterable[pa.RecordBatch], widths: _Widths
) -> Iterator[pa.RecordBatch]:
    """Extend seeds into matches. The input must be sorted by ``anchor`` and ``piece``.

    Yields confirmed matches with a null fingerprint, and fingerprinted windows that still need to be counted.
    """
    for batch in pieces(batches, "flanks"):
        anchor, salt, position, n_left = (
            batch[name].to_numpy() for name in ("anchor", "piece", "position", "n_left")
        )
        flanks = split_words(batch["flanks"])
        right_starts = flanks.offsets[:-1] + n_left
        n_right = flanks.lengths - n_left
        bounds = run_bounds(anchor, salt)
        group_starts = bounds[:-1]
        ref_idx = np.repeat(group_starts, np.diff(bounds))

        left = _match_lengths(flanks.codes, right_starts - 1, ref_idx, n_left, step=-1)
        right = _match_lengths(flanks.codes, right_starts, ref_idx, n_right, step=1)
        is_match = (left + right >= widths.flank) & (ref_idx != np.arange(len(batch)))
        for lengths in (left, right):
            lengths *= is_match
            lengths[group_starts] = np.maximum.reduceat(lengths, group_starts)
        is_match[group_starts] = np.logical_or.reduceat(is_match, group_starts)
        matched = np.flatnonzero(is_match)
        yield _build_match_batch(
            batch,
            matched,
            (position - left)[matched],
            (position + widths.anchor + right)[matched],
        )

        # If the anchor may have seeds in another salt bucket or batch, the group's first seed represents its matches.
        is_representative = np.zeros(len(batch), bool)
        is_representative[group_starts] = salt[group_starts] > 0
        is_representative[group_starts[[0, -1]]] = True
        starts, counts = flanks.windows(widths.flank)
        seeds = lengths_to_segment_ids(counts)
        n_before = right_starts[seeds] - starts
        is_covered = (
            (is_match & ~is_representative)[seeds]
            & (n_before <= left[seeds])
            & (widths.flank - n_before <= right[seeds])
        )
        seeds = seeds[~is_covered]
        starts = starts[~is_covered]
        n_before = n_before[~is_covered]
        start = position[seeds] - n_before
        yield _build_match_batch(
            batch,
            seeds,
            start,
            start + widths.window,
            _window_fingerprints(flanks, starts, n_before, widths.flank),
        )


def _match_lengths(
    codes: np.ndarray,
    starts: np.ndarray,
    ref_idx: np.ndarray,
    max_lengths: np.ndarray,
    step: int,
) -> np.ndarray:
    """Count the consecutive words each seed shares with its reference seed, from ``starts`` in direction ``step``."""
    lengths = np.zeros(len(starts), np.int64)
    limit = np.minimum(max_lengths, max_lengths[ref_idx])
    active = np.flatnonzero(limit > 0)
    while len(active):
        shift = step * lengths[active]
        active = active[
            codes[starts[active] + shift] == codes[starts[ref_idx[active]] + shift]
        ]
        lengths[active] += 1
        active = active[lengths[active] < limit[active]]
    return lengths


def _window_fingerprints(
    flanks: Words, starts: np.ndarray, n_before: np.ndarray, width: int
) -> np.ndarray:
    """Hash each window's flanking words and anchor offset to distinguish windows that share an anchor."""
    hashes = flanks.hashes()
    return combine_hashes(
        n_before, *(hashes[starts + shift] for shift in range(width))
    ).view(np.int64)


def _build_match_batch(
    batch: pa.RecordBatch,
    seeds: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    fingerprint: np.ndarray | None = None,
) -> pa.RecordBatch:
    nulls = pa.nulls(len(seeds), pa.int64())
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(seeds),
            "start": start.astype(np.int32),
            "end": end.astype(np.int32),
            "anchor": nulls if fingerprint is None else batch["anchor"].take(seeds),
            "fingerprint": nulls if fingerprint is None else fingerprint,
        }
    )


def _merge_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge overlapping or adjacent spans within each document."""
    for batch in batches:
        row_idx, (start, end) = _unnest(batch["spans"])
        row_offset = row_idx.astype(np.int64) << 32
        start = np.sort(row_offset + start)
        end = np.sort(row_offset + end)
        is_gap = start[1:] > end[:-1]
        is_start = np.r_[True, is_gap]
        is_end = np.r_[is_gap, True]
        endpoints = [
            (start - row_offset)[is_start].astype(np.int32),
            (end - row_offset)[is_end].astype(np.int32),
        ]
        offsets = lengths_to_offsets(
            np.bincount(row_idx[is_start], minlength=len(batch))
        ).astype(np.int32)
        spans = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(endpoints, ["start", "end"])
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        words = split_words(batch["text"])
        row_idx, (start, end) = _unnest(batch["spans"])
        n_removed = np.bincount(row_idx, end - start, len(batch)).astype(np.int64)
        remaining_codes = np.delete(
            words.codes, concat_ranges(words.offsets[row_idx] + start, end - start)
        )
        text = join_words(words.vocabulary, remaining_codes, words.lengths - n_removed)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.lengths,
                "n_removed": n_removed,
                "text": text,
            }
        )


def _unnest(lists: pa.ListArray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten lists of structs into parent row indices and one array per field. Null lists are treated as empty."""
    row_idx = lengths_to_segment_ids(lists.value_lengths().fill_null(0).to_numpy())
    return row_idx, [field.to_numpy() for field in lists.flatten().flatten()]
