"""Executor-side conversion of image batches between Arrow columns and NumPy matrices."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from glyphline.functions.numbers import NUMBER

# The smallest magnitude that overflows to infinity in float32.
_FLOAT_OVERFLOW = 2.0**128 - 2.0**103
# Rows parsed at a time. This bounds memory use, as parsing needs about 20x the size of the input text.
_SLICE_ROWS = 1_000


def feature_matrix(
    column: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Convert packed images, ``parsed_images`` output or numeric arrays to a matrix of valid rows and a validity mask."""
    matrix = np.empty((len(column), width))
    masks = []
    n_valid = 0
    for features, valid_mask in iter_feature_slices(column, width):
        matrix[n_valid : n_valid + len(features)] = features
        n_valid += len(features)
        masks.append(valid_mask)
    return matrix[:n_valid], np.concatenate(masks)


def iter_feature_slices(
    column: pa.Array | pa.ChunkedArray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a feature matrix and validity mask for each slice of rows. An empty column yields one empty slice."""
    for start in range(0, max(len(column), 1), _SLICE_ROWS):
        yield _parse_slice(column.slice(start, _SLICE_ROWS), width)


def cast_pixels_to_bytes(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the matrix cast to uint8 and a mask of the rows where the cast is lossless."""
    byte_matrix = np.clip(
        matrix, 0, 255, out=np.empty(matrix.shape, np.uint8), casting="unsafe"
    )
    return byte_matrix, (byte_matrix == matrix).all(axis=1)


def parsed_images(matrix: np.ndarray) -> pa.Array:
    """Encode each row as binary to avoid reparsing: tag 0 and uint8 pixels if lossless, else tag 1 and doubles."""
    byte_matrix, lossless_mask = cast_pixels_to_bytes(matrix)
    payloads = byte_matrix[lossless_mask], matrix[~lossless_mask].view(np.uint8)
    tagged = [
        np.insert(payload, 0, tag, axis=1) for tag, payload in enumerate(payloads)
    ]
    arrays = [
        pa.Array.from_buffers(
            pa.binary(m.shape[1]), len(m), [None, pa.py_buffer(m.ravel())]
        )
        for m in tagged
    ]
    indices = (
        np.where(
            lossless_mask,
            np.cumsum(lossless_mask),
            lossless_mask.sum() + np.cumsum(~lossless_mask),
        )
        - 1
    )
    return pa.concat_arrays([array.cast(pa.binary()) for array in arrays]).take(indices)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def scatter_with_nulls(values: pa.Array, valid_mask: np.ndarray) -> pa.Array:
    """Scatter results for valid rows back to their original positions, filling invalid rows with null."""
    return values.take(pa.array(np.cumsum(valid_mask) - 1, mask=~valid_mask))


def row_groups(
    table: pa.Table, keys: Sequence[str]
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Group a batch by ``keys`` and return each distinct key with its row indices."""
    indexed = table.select(keys).append_column(
        "position", pa.array(np.arange(len(table)))
    )
    groups = indexed.group_by(keys, use_threads=False).aggregate([("position", "list")])
    key_values = zip(*(groups[key].to_pylist() for key in keys))
    return zip(
        key_values, (indices.values.to_numpy() for indices in groups["position_list"])
    )


def _parse_slice(
    column: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    valid_mask = np.zeros(len(column), dtype=bool)
    blocks = []
    for indices, lists in _parse_number_lists(column):
        width_mask = _as_mask(pc.equal(pc.list_value_length(lists), width))
        block = (
            lists.filter(width_mask)
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, width)
        )
        finite_mask = np.abs(block).max(axis=1).astype(np.float64) < _FLOAT_OVERFLOW
        valid_mask[indices[width_mask][finite_mask]] = True
        blocks.append((indices[width_mask][finite_mask], block[finite_mask]))

    matrix = np.empty((valid_mask.sum(), width))
    output_indices = np.cumsum(valid_mask) - 1
    for indices, block in blocks:
        matrix[output_indices[indices]] = block
    return matrix, valid_mask


def _parse_number_lists(column: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield the indices and parsed values of all-numeric rows, in up to two groups by encoding."""
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        for tag, dtype in enumerate([np.uint8, np.float64]):
            if len(
                indices := np.flatnonzero(
                    _as_mask(pc.starts_with(column, bytes([tag])))
                )
            ):
                rows = column.take(indices)
                tagged = np.frombuffer(
                    rows.buffers()[2], np.uint8, len(rows) * len(rows[0].as_py())
                ).reshape(len(rows), -1)
                yield indices, to_list_array(tagged[:, 1:].copy().view(dtype))
        return
    if not (pa.types.is_string(column.type) or pa.types.is_large_string(column.type)):
        yield np.arange(len(column)), column
        return
    int_mask = _as_mask(
        pc.match_substring_regex(column, r"\A[0-9]{1,3}(?: [0-9]{1,3})*\z")
    )
    if int_mask.any():
        yield np.flatnonzero(int_mask), _parse_small_integers(column.filter(int_mask))
    remaining = column.filter(~int_mask)
    numeric_mask = _as_mask(
        pc.match_substring_regex(remaining, rf"\A{NUMBER}(?: {NUMBER})*\z")
    )
    yield np.flatnonzero(~int_mask)[numeric_mask], pc.split_pattern(
        remaining.filter(numeric_mask), " "
    ).cast(pa.list_(pa.float64()))


def _parse_small_integers(texts: pa.Array) -> pa.Array:
    """Parse lists of 1-3 digit integers (nearly all images) directly from bytes, much faster than split and cast."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    offsets = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1)
    characters = np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1])
    is_digit = characters != ord(" ")
    digits = characters & 0x0F
    values = digits.astype(np.uint16)
    values[1:] += digits[:-1] * np.uint16(10)
    values[2:] += digits[:-2] * is_digit[1:-1] * np.uint16(100)
    last_digit_indices = np.flatnonzero(~is_digit[1:])
    return pa.LargeListArray.from_arrays(
        np.searchsorted(last_digit_indices, offsets), values[last_digit_indices]
    )


def _as_mask(flags: pa.Array) -> np.ndarray:
    return flags.fill_null(False).to_numpy(zero_copy_only=False)
