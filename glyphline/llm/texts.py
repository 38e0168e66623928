"""Vectorised word tokenisation of Arrow text batches, with no Python loop over word occurrences.

A *word* is a run of characters other than ASCII whitespace (space, and tab through carriage return). A null text has
no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from glyphline.llm.arrays import lengths_to_offsets, concat_ranges, reuse_freed_memory

CHUNK_BYTES = 2 << 20
_ROW_BYTES = 256


class Words(NamedTuple):
    """Dictionary-encoded words of a batch: text ``i`` is ``vocabulary[codes[offsets[i] : offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that is stable across tasks."""
        return hash_strings(self.vocabulary)[self.codes]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets of the ``width``-word windows within each text, and the window count per text."""
        counts = np.maximum(self.lengths - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts into words. ``lower`` lowercases ASCII letters only."""
    texts = texts.fill_null("")
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words = word_lists.values
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(words).to_numpy() > 0
    if not is_word.all():
        words = words.filter(is_word)
        offsets = offsets - np.searchsorted(np.flatnonzero(~is_word), offsets)
    encoded = words.dictionary_encode()
    return Words(
        encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), offsets
    )


def join_words(
    vocabulary: pa.Array, codes: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Decode ``codes`` into space-separated texts, with ``lengths`` giving the word count of each."""
    return pc.binary_join(
        pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), vocabulary.take(codes)
        ),
        " ",
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def pieces(
    batches: Iterable[pa.RecordBatch], *columns: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, emitting a batch as soon as its text columns reach ``max_bytes``. Texts are never split.

    Output batch boundaries depend only on the rows, not on how the input was batched.
    """
    reuse_freed_memory()
    buffer, remaining_bytes = [], max_bytes
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy().astype(np.int64)
            for name in columns
        )
        offsets = lengths_to_offsets(sizes + _ROW_BYTES)
        start = 0
        while start < len(batch):
            end = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            buffer.append(batch[start:end])
            remaining_bytes = remaining_bytes - (offsets[end] - offsets[start])
            start = end
            if remaining_bytes <= 0:
                yield buffer[0] if len(buffer) == 1 else pa.concat_batches(buffer)
                buffer, remaining_bytes = [], max_bytes
    if buffer:
        yield pa.concat_batches(buffer)
