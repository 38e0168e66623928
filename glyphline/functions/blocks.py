"""Pack a few thousand parsed examples into each block row, so training passes avoid parsing and per-row overhead."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from glyphline.functions.matrices import (
    cast_pixels_to_bytes,
    feature_matrix,
    row_groups,
)

BLOCK_ROWS = 2_000
BLOCK_SCHEMA = "shard int, parts array<bigint>, labels array<bigint>, dtype string, features binary"
# Cap the Arrow batch size: blocks and their sums are large rows, and by default a worker would get hundreds at once.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20)}
_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "parts": pa.list_(pa.int64()),
        "labels": pa.list_(pa.int64()),
        "dtype": pa.string(),
        "features": pa.binary(),
    }
)


class Block(NamedTuple):
    parts: np.ndarray
    labels: np.ndarray
    features: np.ndarray


def pack_blocks(table: pa.Table, width: int) -> pa.Table:
    """Parse ``(shard, part, label, features)`` rows and pack the valid ones into blocks, grouped by shard.

    Rows that cast losslessly to uint8, as pixels usually do, are stored as uint8.
    """
    matrix, valid_mask = feature_matrix(table["features"], width)
    byte_matrix, lossless_mask = cast_pixels_to_bytes(matrix)
    valid_rows = (
        table.drop_columns("features")
        .filter(valid_mask)
        .append_column("exact", [lossless_mask])
    )
    parts = valid_rows["part"].to_numpy()
    labels = valid_rows["label"].to_numpy()
    blocks = []
    for (shard, is_lossless), indices in row_groups(valid_rows, ["shard", "exact"]):
        for chunk in np.split(indices, range(BLOCK_ROWS, len(indices), BLOCK_ROWS)):
            values = (byte_matrix if is_lossless else matrix)[chunk]
            blocks.append(
                (shard, parts[chunk], labels[chunk], values.dtype.str, values.tobytes())
            )
    return pa.Table.from_pylist(
        [dict(zip(_ARROW_SCHEMA.names, block)) for block in blocks], _ARROW_SCHEMA
    )


def unpack_blocks(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[Block]:
    """Deserialize blocks, coalescing small ones with adjacent blocks."""
    buffered_blocks, n_buffered_rows = [], 0
    for batch in batches:
        for parts, labels, dtype, features in zip(
            *(batch[name] for name in _ARROW_SCHEMA.names[1:])
        ):
            matrix = np.frombuffer(features.as_buffer(), dtype.as_py()).reshape(
                -1, width
            )
            buffered_blocks.append(
                Block(parts.values.to_numpy(), labels.values.to_numpy(), matrix)
            )
            n_buffered_rows += len(matrix)
            if n_buffered_rows >= BLOCK_ROWS:
                yield _concat_blocks(buffered_blocks)
                buffered_blocks, n_buffered_rows = [], 0
    if buffered_blocks:
        yield _concat_blocks(buffered_blocks)


def _concat_blocks(blocks: Iterable[Block]) -> Block:
    parts, labels, features = zip(*blocks)
    return Block(
        np.concatenate(parts),
        np.concatenate(labels),
        np.concatenate(features, dtype=np.float64),
    )
