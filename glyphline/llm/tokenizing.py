"""Batch text encoding using a tokenizer definition from the ``tokenizers`` library."""

from __future__ import annotations

import itertools
import os
import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from glyphline.llm.arrays import lengths_to_offsets, concat_ranges
from glyphline.llm.texts import split_words

MAX_REMEMBERED_WORDS = 1 << 21

_WORDS_PER_CALL = 4096
# A *plain* word consists of ASCII and Latin-1 letters, optionally followed by one of these punctuation marks.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_MARKS = ".,;:!?"
# Probe inputs used to check that the per-word and plain-word fast paths match the tokenizer's own output.
_PROBE_TEXT = " It's 12  o'clock,\tÉté\n\u0301x ΟΔΟΣ \x0b(a)\x0c-b\r\nend "
_PLAIN_PROBE_WORDS = [
    f"{letter}ur{letter}{mark}" for letter in _LETTERS for mark in ("", *_MARKS)
]


class TextEncoder:
    """Encodes full texts without adding special tokens.

    A tokenizer that discards whitespace encodes each word independently of its context. Most words in a corpus are
    repeats, so for such tokenizers the ids are cached per word and only cache misses are encoded. If the tokenizer
    also normalises plain words character by character, they are passed directly to its model, bypassing its regular
    expressions. Neither fast path changes the output.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.by_word = np.array_equal(
            self._encode_each([_PROBE_TEXT])[0],
            self._encode_each(_PROBE_TEXT.split())[0],
        )
        self._spellings = {
            ord(letter): self._as_the_model_sees(letter) for letter in _LETTERS
        } | {ord(" "): " "}
        self._spellings |= dict.fromkeys(map(ord, _MARKS))
        self._mark_ids = {
            mark: self._encode_each([mark])[0].tolist() for mark in _MARKS
        }
        self.by_letter = all(
            map(
                np.array_equal,
                self._encode_plain(_PLAIN_PROBE_WORDS),
                self._encode_each(_PLAIN_PROBE_WORDS),
            )
        )
        self._words = pa.array([], pa.string())
        self._ids = np.empty(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. Null texts have no tokens."""
        if not self.by_word:
            return self._encode_each(texts.fill_null("").to_pylist())
        words = split_words(texts)
        cache_indices = self._entries_of(words.vocabulary)
        starts = self._offsets[cache_indices]
        lengths = self._offsets[cache_indices + 1] - self._offsets[cache_indices]
        vocab_tokens = pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), self._ids[concat_ranges(starts, lengths)]
        )
        word_tokens = vocab_tokens.take(words.codes)
        return word_tokens.values.to_numpy(), np.diff(
            word_tokens.offsets.to_numpy()[words.offsets]
        )

    def _entries_of(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses."""
        if len(self._words) > MAX_REMEMBERED_WORDS:
            # Frequent words tend to be cached first, so evict the newer half.
            n_retained = MAX_REMEMBERED_WORDS // 2
            self._words, self._offsets = (
                self._words[:n_retained],
                self._offsets[: n_retained + 1],
            )
            self._ids = self._ids[: self._offsets[-1]]
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        hits = np.flatnonzero(vocab_indices >= 0)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            vocabulary.take(misses), f"^[{_LETTERS}]+[{_MARKS}]?$"
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False) & self.by_letter
        misses_by_encoder = {
            self._encode_plain: misses[is_plain],
            self._encode_each: misses[~is_plain],
        }
        encoded = [
            encode(
                vocabulary.take(indices[start : start + _WORDS_PER_CALL])
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            for encode, indices in misses_by_encoder.items()
            for start in range(0, len(indices), _WORDS_PER_CALL)
        ]
        if encoded:
            misses, (ids, lengths) = np.concatenate(
                list(misses_by_encoder.values())
            ), map(np.concatenate, zip(*encoded))
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._words = pa.concat_arrays([self._words, vocabulary.take(misses)])
            self._offsets = np.concatenate(
                [self._offsets, len(self._ids) + np.cumsum(lengths)]
            )
            self._ids = np.concatenate([self._ids, ids])
        return cache_indices

    def _as_the_model_sees(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))
            if pre_tokenizer
            else letter
        )

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        tokenize = self._tokenizer.model.tokenize
        normalized = " ".join(words).translate(self._spellings).split(" ")
        punct_ids = (self._mark_ids.get(word[-1], []) for word in words)
        return _flatten_id_lists(
            [token.id for token in tokenize(word)] + suffix
            for word, suffix in zip(normalized, punct_ids)
        )

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_id_lists(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        )


def _flatten_id_lists(id_lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    lists = list(id_lists)
    return np.fromiter(itertools.chain.from_iterable(lists), np.uint32), np.fromiter(
        map(len, lists), np.int64
    )
