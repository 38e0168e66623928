"""A token file format based on directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Token ids are replaced by their frequency ranks, and ranks are split into bytes. Level 0 stores every token's lowest
byte, level 1 the next byte of those that need one, and so on. A bitmap flags the entries that continue, and the
number of set bits before an entry is its index in the next level. A rank directory makes that lookup constant-time.

Files are little-endian, with each section padded to a multiple of 8 bytes::

    magic, then the document count, symbol count and entry count of each of 4 levels (uint64)
    document ids (int64), then document end offsets (int64)
    symbols: the token id of each rank (uint32)
    per level: chunks (uint8); and if a next level exists, the bitmap (8 uint64 per block) and its directory (uint32)
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from glyphline.llm.arrays import lengths_to_offsets

MAGIC = b"TOKDAC01"
_N_LEVELS = 4
_BLOCK_BITS = 512
_BLOCK_WORDS = _BLOCK_BITS // 64
# Above this many lookups, reading the whole section is cheaper than one read per lookup.
_MAX_SINGLE_READS = 64


def encode_file(
    doc_ids: np.ndarray, lengths: np.ndarray, tokens: np.ndarray
) -> Iterator[bytes]:
    """Yield the bytes of a token file, given document ids, their token counts and their concatenated tokens."""
    counts = np.bincount(tokens)
    symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    ranks = np.zeros(len(counts), np.uint32)
    ranks[symbols] = np.arange(len(symbols))

    values, sizes, levels = ranks[tokens], [], []
    for _ in range(_N_LEVELS):
        has_next_byte = values > 0xFF
        sizes.append(len(values))
        levels.append(values.astype(np.uint8))
        values = np.compress(has_next_byte, values) >> 8
        if len(values):
            bitmap = np.packbits(
                np.pad(has_next_byte, (0, -len(has_next_byte) % _BLOCK_BITS)),
                bitorder="little",
            ).view("<u8")
            popcounts = (
                np.bitwise_count(bitmap)
                .reshape(-1, _BLOCK_WORDS)
                .sum(axis=1, dtype=np.int64)
            )
            levels += [bitmap, lengths_to_offsets(popcounts)[:-1].astype("<u4")]

    header = np.array([len(doc_ids), len(symbols), *sizes], "<u8")
    yield MAGIC
    for section in (
        header,
        doc_ids.astype("<i8"),
        np.cumsum(lengths, dtype="<i8"),
        symbols.astype("<u4"),
        *levels,
    ):
        yield section.tobytes() + bytes(-section.nbytes % 8)


class _Section(NamedTuple):
    file: pa.NativeFile
    start: int
    dtype: np.dtype
    size: int

    def read(self, offset: int = 0, count: int | None = None) -> np.ndarray:
        itemsize = self.dtype.itemsize
        self.file.seek(self.start + offset * itemsize)
        return np.frombuffer(
            self.file.read_buffer((self.size if count is None else count) * itemsize),
            self.dtype,
        )

    def take(self, indices: np.ndarray) -> np.ndarray:
        if 0 < len(indices) <= _MAX_SINGLE_READS:
            return np.concatenate([self.read(index, 1) for index in indices.tolist()])
        return self.read()[indices]


class TokenFileReader:
    """Reader for an open token file, supporting random access and full scans."""

    def __init__(self, file: pa.NativeFile):
        if file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("Not a file of directly addressable token codes.")
        self._file, self._end = file, len(MAGIC)
        n_documents, n_symbols, *sizes = (
            self._next("<u8", 2 + _N_LEVELS).read().tolist()
        )
        self.n_tokens = sizes[0]
        self._doc_ids, self._doc_ends = self._next("<i8", n_documents), self._next(
            "<i8", n_documents
        )
        self._symbols = self._next("<u4", n_symbols)
        self._levels = []
        for size, next_size in zip(sizes, [*sizes[1:], 0]):
            n_blocks = -(-size // _BLOCK_BITS) if next_size else 0
            chunks = self._next("u1", size)
            bitmap = self._next(("<u8", _BLOCK_WORDS), n_blocks)
            self._levels.append((chunks, bitmap, self._next("<u4", n_blocks)))
        if self._end != file.size():
            raise ValueError(
                f"A token file should have {self._end} bytes, but has {file.size()}."
            )

    def documents(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the document ids and their token offsets."""
        return self._doc_ids.read().copy(), np.concatenate([[0], self._doc_ends.read()])

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at ``positions``. Each costs a byte, a bitmap block and a directory entry per level reached."""
        if (
            len(positions)
            and not 0 <= positions.min() <= positions.max() < self.n_tokens
        ):
            raise IndexError(f"The file has {self.n_tokens} tokens.")
        ranks = np.zeros(len(positions), np.int64)
        pending = np.arange(len(positions))
        for level, (chunks, bitmap, directory) in enumerate(self._levels):
            ranks[pending] |= chunks.take(positions).astype(np.int64) << 8 * level
            if not bitmap.size:
                break
            block, bit = np.divmod(positions, _BLOCK_BITS)
            words = bitmap.take(block)
            word = words[np.arange(len(bit)), bit // 64]
            bit_mask = np.uint64(1) << (bit % 64).astype(np.uint64)
            is_preceding_word = np.arange(_BLOCK_WORDS) < (bit // 64)[:, None]
            next_positions = (np.bitwise_count(words) * is_preceding_word).sum(
                axis=1, dtype=np.int64
            )
            next_positions += directory.take(block) + np.bitwise_count(
                word & (bit_mask - 1)
            )
            has_next_byte = word & bit_mask > 0
            if not has_next_byte.any():
                break
            positions = next_positions[has_next_byte]
            pending = pending[has_next_byte]
        return self._symbols.take(ranks)

    def tokens(self) -> np.ndarray:
        """Decode all tokens in order, without using the rank directory."""
        high_bytes = np.empty(0, np.uint32)
        for chunks, bitmap, _ in reversed(self._levels):
            values = chunks.read().astype(np.uint32)
            has_next_byte = np.unpackbits(
                bitmap.read().ravel().view(np.uint8), bitorder="little"
            ).view(bool)
            values[np.flatnonzero(has_next_byte)] |= high_bytes << 8
            high_bytes = values
        return self._symbols.read()[high_bytes]

    def _next(self, dtype: str | tuple, size: int) -> _Section:
        section = _Section(self._file, self._end, np.dtype(dtype), size)
        self._end += -(-size * section.dtype.itemsize // 8) * 8
        return section
