"""Shingling and densified one-permutation MinHash signatures for batches of texts."""

from __future__ import annotations

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from glyphline.llm.arrays import (
    combine_hashes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_bounds,
    splitmix64,
    window_hashes,
)
from glyphline.llm.texts import split_words

_EMPTY = np.iinfo(np.uint64).max


class ShingleSets(NamedTuple):
    """The sorted, distinct shingle hashes of each text, concatenated into one flat array."""

    values: np.ndarray
    sizes: np.ndarray

    def split(self) -> list[np.ndarray]:
        return [
            self.values[start:end]
            for start, end in itertools.pairwise(
                lengths_to_offsets(self.sizes).tolist()
            )
        ]


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return the distinct hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text shorter than ``width`` produces one shingle, and a text with no words produces none.
    """
    words = split_words(texts, lower=True)
    # Zero-pad each text so that a short text's shingle does not include words from the next one.
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width), 0)
    counts = np.minimum(np.maximum(words.lengths - width + 1, 1), words.lengths)
    starts = concat_ranges(words.offsets[:-1] + width * np.arange(len(texts)), counts)
    shingles = ShingleSets(window_hashes(padded, width)[starts], counts)
    for text_shingles in shingles.split():
        text_shingles.sort()
    row_idx = lengths_to_segment_ids(counts)
    unique_idx = run_bounds(row_idx, shingles.values)[:-1]
    return ShingleSets(
        shingles.values[unique_idx],
        np.bincount(row_idx[unique_idx], minlength=len(texts)),
    )


def minhash_signatures(shingles: ShingleSets, n_bins: int) -> np.ndarray:
    """Compute a MinHash signature of ``n_bins`` values for each shingle set.

    Two signatures match in each bin with probability equal to the sets' Jaccard similarity. The shingle hash serves
    as the single permutation: it determines the bin, and each bin keeps its minimum hash. An empty bin probes the
    others in its own pseudorandom order, shared by all sets, and copies the first non-empty one
    (optimal densification, Shrivastava 2017).
    """
    minima = np.full((len(shingles.sizes), n_bins), _EMPTY)
    bins = ((shingles.values >> 32) * np.uint64(n_bins) >> 32).astype(np.int32)
    row_idx = lengths_to_segment_ids(shingles.sizes)
    bin_starts = run_bounds(row_idx, bins)[:-1]
    minima[row_idx[bin_starts], bins[bin_starts]] = shingles.values[bin_starts]

    signatures = minima.copy()
    rows, empty_bins = np.nonzero((minima == _EMPTY) & (shingles.sizes > 0)[:, None])
    for probe_bins in np.argsort(
        splitmix64(np.arange(n_bins**2)).reshape(n_bins, n_bins), axis=0
    ):
        candidates = minima[rows, probe_bins[empty_bins]]
        signatures[rows, empty_bins] = candidates
        rows = rows[candidates == _EMPTY]
        empty_bins = empty_bins[candidates == _EMPTY]
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute the LSH bucket key for each band of each signature."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    return combine_hashes(
        *np.moveaxis(bands, 2, 0), np.arange(n_bands, dtype=np.uint64)
    ).view(np.int64)


def overlap(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two sorted sets."""
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    return np.count_nonzero(merged[1:] == merged[:-1])
