"""Store a corpus as a single sequence of token ids, in files that support random access by token position.

A token folder contains ``.dac`` files (see ``addressable_codes``) and a Parquet table, ``manifest``, that records
each file's start offset in the sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glyphline.llm.addressable_codes import TokenFileReader, encode_file
from glyphline.llm.arrays import group_indices
from glyphline.llm.storage import publish_folder
from glyphline.llm.tables import working_space
from glyphline.llm.texts import pieces
from glyphline.llm.tokenizing import TextEncoder
from glyphline.session import broadcast_if_small, materialize, get_shuffle_partitions
from glyphline.sources.folders import Folder
from glyphline.sources.task_files import create_file, open_file

FILE_TOKENS = 1 << 22
# Larger tasks get a higher hit rate from the encoder's word cache.
TASK_TEXT_BYTES = 256 << 20

_ENCODED_BYTES = 8 << 20
_FILE_SCHEMA = "file string, part int, number int, n_documents bigint, n_tokens bigint"


def write_token_files(
    documents: DataFrame,
    location: str,
    tokenizer_path: str,
    end_id: int,
    order_by: Sequence[str] = ("doc_id",),
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Tokenize documents, append ``end_id`` to each, and write them to a new folder sorted by ``order_by``.

    Files roll over after the document that reaches ``file_tokens``, so a document is never split across files.
    Null or empty text produces only the end id. Duplicate rows are kept, and ties in ``order_by`` are broken by
    ``doc_id`` and text. Rows with a null id are dropped, other columns are ignored, and empty input produces no
    token files.
    """
    spark = documents.sparkSession
    sort_keys = [
        F.col(name).alias(f"key_{index}") for index, name in enumerate(order_by)
    ]
    valid_df = documents.select(
        *sort_keys, F.col("doc_id").cast("bigint"), "text"
    ).filter("doc_id IS NOT NULL")
    text_bytes = valid_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, -(-text_bytes // TASK_TEXT_BYTES)
    )
    sorted_df = valid_df.repartitionByRange(
        n_partitions, *valid_df.columns[:-1]
    ).sortWithinPartitions(*valid_df.columns)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def write(folder: str) -> None:
        writer = partial(
            _write_partition,
            folder=folder,
            definition=definition,
            end_id=end_id,
            limit=file_tokens,
        )
        files = materialize(
            sorted_df.select("doc_id", "text").mapInArrow(writer, _FILE_SCHEMA)
        )
        _with_start_offset(files).write.parquet(f"{folder}/manifest")

    with working_space(spark):
        publish_folder(spark, location, write)


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Return ``path, start, n_documents, n_tokens`` for each file in a token folder."""
    manifest = spark.read.schema(f"{_FILE_SCHEMA}, start bigint").parquet(
        f"{location}/manifest"
    )
    path = F.concat(F.lit(f"{Folder(spark, location).uri}/"), "file").alias("path")
    return manifest.select(path, "start", "n_documents", "n_tokens")


def read_token_documents(
    spark: SparkSession, location: str, with_ids: bool = True
) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids_crc32`` and optionally ``ids`` for each document in a token folder.

    The checksum is computed over the ids as little-endian unsigned 32-bit integers.
    """
    schema = (
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
        + ", ids array<int>" * with_ids
    )
    files = (
        read_manifest(spark, location)
        .select("path", "start")
        .repartition(get_shuffle_partitions(spark))
    )
    return files.mapInArrow(partial(_read_files, with_ids=with_ids), schema)


def lookup_tokens(positions: DataFrame, location: str) -> DataFrame:
    """Return ``position, token`` for each in-range ``position``, without decoding adjacent tokens."""
    manifest = read_manifest(positions.sparkSession, location)
    pages = F.expr(
        f"explode(sequence(start div {FILE_TOKENS}, (start + n_tokens - 1) div {FILE_TOKENS}))"
    )
    return (
        positions.selectExpr(
            "bigint(position) AS position",
            f"bigint(position) div {FILE_TOKENS} AS page",
        )
        .join(broadcast_if_small(manifest.withColumn("page", pages)), "page")
        .filter("position >= start AND position < start + n_tokens")
        .select("path", "start", "position")
        .sortWithinPartitions("position")
        .mapInArrow(_lookup_token_batches, "position bigint, token bigint")
    )


def _with_start_offset(files: DataFrame) -> DataFrame:
    """Add each file's global token offset: its partition's offset plus its offset within that partition.

    The unpartitioned window only processes one row per partition.
    """

    def exclusive_prefix_sum(window: Window):
        return F.sum("n_tokens").over(window) - F.col("n_tokens")

    partition_totals = files.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    partition_offsets = partition_totals.select(
        "part", exclusive_prefix_sum(Window.orderBy("part")).alias("start")
    )
    start = F.col("start") + exclusive_prefix_sum(
        Window.partitionBy("part").orderBy("number")
    )
    return files.join(partition_offsets, "part").withColumn("start", start)


def _write_partition(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    definition: Broadcast,
    end_id: int,
    limit: int,
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    contents = _file_contents(batches, TextEncoder(definition.value), end_id, limit)
    for file_index, (doc_ids, lengths, tokens) in enumerate(contents):
        name = f"tokens-{partition_id:06d}-{file_index:04d}.dac"
        with create_file(f"{folder}/{name}") as file:
            file.writelines(encode_file(doc_ids, lengths, tokens))
        file_key = {"part": np.int32([partition_id]), "number": np.int32([file_index])}
        yield pa.record_batch(
            {
                "file": [name],
                **file_key,
                "n_documents": [len(doc_ids)],
                "n_tokens": [len(tokens)],
            }
        )


def _file_contents(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, end_id: int, limit: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the document ids, lengths and tokens for each output file."""
    buffer, remaining = [], limit
    for batch in pieces(batches, "text", max_bytes=_ENCODED_BYTES):
        tokens, lengths = encoder.encode(batch["text"])
        tokens = np.insert(tokens, np.cumsum(lengths), end_id)
        lengths = lengths + 1
        doc_ids = batch["doc_id"].to_numpy().copy()
        while len(doc_ids):
            n_docs = np.searchsorted(np.cumsum(lengths), remaining) + 1
            size = lengths[:n_docs].sum()
            buffer.append((doc_ids[:n_docs], lengths[:n_docs], tokens[:size]))
            doc_ids = doc_ids[n_docs:]
            lengths = lengths[n_docs:]
            tokens = tokens[size:]
            remaining = remaining - size
            if remaining <= 0:
                content = tuple(map(np.concatenate, zip(*buffer)))
                buffer = []
                remaining = limit
                yield content
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _read_files(
    batches: Iterable[pa.RecordBatch], with_ids: bool
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with open_file(entry["path"]) as file:
            reader = TokenFileReader(file)
            (doc_ids, offsets), tokens = reader.documents(), reader.tokens()
        columns = {
            "doc_id": doc_ids,
            "start": entry["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids_crc32": [zlib.crc32(ids) for ids in np.split(tokens, offsets[1:-1])],
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(
                offsets.astype(np.int32), tokens.astype(np.int32)
            )
        yield pa.record_batch(columns)


def _lookup_token_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, row_indices in group_indices(batch["start"].to_numpy()):
            positions = batch["position"].to_numpy()[row_indices]
            with open_file(batch["path"][row_indices[0]].as_py()) as file:
                tokens = TokenFileReader(file).take(positions - start).astype(np.int64)
            yield pa.record_batch({"position": positions, "token": tokens})
