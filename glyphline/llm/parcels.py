"""Serialize arrays into binary messages that shuffle at a few bytes per element, versus 40 with a row per element.

Integer columns are split into byte planes before compression, so small and sorted values compress well.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from glyphline.llm.arrays import run_bounds
from glyphline.sources.task_files import create_file, open_file

MESSAGE_SCHEMA = "address bigint, sender bigint, kind string, body binary"

_ARROW_SCHEMA = pa.schema(
    {
        "address": pa.int64(),
        "sender": pa.int64(),
        "kind": pa.string(),
        "body": pa.binary(),
    }
)


def pack_messages(
    kind: str, sender: int, addresses: np.ndarray, columns: Sequence[np.ndarray]
) -> pa.Table:
    """Pack each run of consecutive rows with the same address into one compressed message."""
    planes = _to_byte_planes(columns)
    bounds = run_bounds(addresses)
    compressor = zstandard.ZstdCompressor(level=1)
    bodies = [
        compressor.compress(planes[:, start:end].tobytes())
        for start, end in itertools.pairwise(bounds.tolist())
    ]
    headers = [
        addresses[bounds[:-1]].astype(np.int64),
        [sender] * len(bodies),
        [kind] * len(bodies),
    ]
    return pa.table([*headers, bodies], schema=_ARROW_SCHEMA)


def unpack_messages(
    messages: pa.Table, kind: str, n_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode messages of one kind into per-row senders and columns, sorted by sender regardless of input order."""
    matching = messages.filter(pc.equal(messages["kind"], kind))
    decompressor = zstandard.ZstdDecompressor()
    senders = matching["sender"].to_numpy()
    bodies = matching["body"]
    payloads = [
        decompressor.decompress(bodies[index].as_buffer())
        for index in np.argsort(senders)
    ]
    planes = [
        np.frombuffer(payload, np.uint8).reshape(8 * n_columns, -1)
        for payload in [b"", *payloads]
    ]
    return np.repeat(
        np.sort(senders), [part.shape[1] for part in planes[1:]]
    ), _from_byte_planes(np.hstack(planes))


def save_arrays(uri: str, arrays: Iterable[np.ndarray]) -> None:
    """Write integer arrays to a shared file for a task in a later stage to read."""
    compressor = zstandard.ZstdCompressor(level=1)
    with create_file(uri) as file:
        for array in arrays:
            body = compressor.compress(_to_byte_planes([array]).tobytes())
            file.writelines([len(body).to_bytes(8, "little"), body])


def load_arrays(uri: str) -> list[np.ndarray]:
    """Read the arrays written by ``save_arrays`` as signed 64-bit integers."""
    decompressor = zstandard.ZstdDecompressor()
    arrays = []
    with open_file(uri) as file:
        while length_prefix := file.read(8):
            payload = decompressor.decompress(
                file.read_buffer(int.from_bytes(length_prefix, "little"))
            )
            arrays.extend(
                _from_byte_planes(np.frombuffer(payload, np.uint8).reshape(8, -1))
            )
    return arrays


def _to_byte_planes(columns: Sequence[np.ndarray]) -> np.ndarray:
    planes = np.zeros((8 * len(columns), len(columns[0])), np.uint8)
    for index, column in enumerate(columns):
        values = column.astype("<u8")
        for byte_index in range((int(values.max(initial=0)).bit_length() + 7) // 8):
            planes[8 * index + byte_index] = values.view(np.uint8)[byte_index::8]
    return planes


def _from_byte_planes(planes: np.ndarray) -> np.ndarray:
    columns = np.zeros((len(planes) // 8, planes.shape[1]), "<i8")
    for index in np.flatnonzero(planes.max(axis=1, initial=0)):
        columns[index // 8].view(np.uint8)[index % 8 :: 8] = planes[index]
    return columns
