"""NumPy helpers for ragged arrays and 64-bit fingerprints, used inside tasks."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# For glibc's mallopt: M_TRIM_THRESHOLD and M_MMAP_THRESHOLD, with the values to give them.
_ALLOCATOR_OPTIONS = {-1: 256 << 20, -3: 32 << 20}


def reuse_freed_memory() -> None:
    """Have this worker keep what it frees for its next arrays, which would otherwise be paged in afresh each time."""
    if platform.libc_ver()[0] == "glibc":
        for option in _ALLOCATOR_OPTIONS.items():
            ctypes.CDLL(None).mallopt(*option)
        pa.set_memory_pool(pa.system_memory_pool())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of a row of adjacent pieces starts, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of a row of adjacent pieces, the number of its piece."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + length``, one after the other."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of rows that are equal in all columns."""
    is_bound = np.zeros(len(columns[0]) + 1, bool)
    is_bound[[0, -1]] = True
    for column in columns:
        is_bound[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_bound)


def group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct key with its positions, both ascending."""
    order = np.argsort(keys, kind="stable")
    bounds = run_bounds(keys[order])
    for start, end in zip(bounds[:-1], bounds[1:]):
        yield int(keys[order[start]]), order[start:end]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 bijection, which makes related 64-bit values look independent."""
    values = values.astype(np.uint64) + _MULTIPLIER
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def combine_hashes(*columns: np.ndarray) -> np.ndarray:
    """One fingerprint per row of several columns of fingerprints. Their order matters."""
    combined = columns[0].astype(np.uint64)
    for column in columns[1:]:
        combined *= _MULTIPLIER
        combined += column
    return splitmix64(combined)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A fingerprint of the ``width`` values from each position on, with zeros beyond the end."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    return combine_hashes(
        *(padded[shift : shift + len(hashes)] for shift in range(width))
    )


def sort_order(keys: np.ndarray) -> np.ndarray:
    """The stable order of keys taken as unsigned. Sorting them with their positions in the low bits beats argsort."""
    keys, place_bits = keys.astype(np.uint64, copy=False), len(keys).bit_length()
    lost_bits = max(int(keys.max(initial=0)).bit_length() + place_bits - 64, 0)
    packed = keys >> lost_bits
    packed <<= place_bits
    packed |= np.arange(len(keys), dtype=np.uint32)
    packed.sort()
    packed &= (1 << place_bits) - 1
    order = packed.view(np.int64)
    if lost_bits and ((ordered := keys[order])[1:] < ordered[:-1]).any():
        return order[np.argsort(ordered, kind="stable")]
    return order


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rank of each key among the distinct ones, and for each rank the first position that has it."""
    order = sort_order(keys)
    bounds = run_bounds(keys[order])
    codes = np.empty(len(keys), np.int32)
    codes[order] = lengths_to_segment_ids(np.diff(bounds))
    return codes, order[bounds[:-1]]


def pack_pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One key for each pair of two codes, which sorts by the first."""
    return first.astype(np.int64) * (second.max(initial=0) + 1) + second


def sum_by_code(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The total count of each of ``size`` codes."""
    sums = np.zeros(size, np.int64)
    np.add.at(sums, codes, counts)
    return sums
