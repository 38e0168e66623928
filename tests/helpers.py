"""Shared test data builders and fault injection helpers."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from glyphline.plans.validation import promote_without_validation
from glyphline.session import create_local_df
from glyphline.sources.catalog import ENVELOPE_SCHEMA
from glyphline.sources.registry import FIT_SCHEMA, Registry
from glyphline.sources.streams import ReaderGroup, Stream


class SimulatedCrash(Exception):
    """Raised to simulate an application crashing mid-run."""


def interrupt(*arguments, **options):
    raise SimulatedCrash


def write_files(folder: Path, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(folder)


def make_blobs(
    n_rows: int, seed: int = 0, width: int = 4
) -> tuple[np.ndarray, np.ndarray]:
    """Generate three overlapping classes (0, 2, 5), each with a different bright pixel. The last pixel is always 0."""
    rng = np.random.default_rng(seed)
    classes = rng.integers(3, size=n_rows)
    features = (
        rng.integers(160, size=(n_rows, width))
        + 95 * np.eye(3, width, dtype=int)[classes]
    )
    features[:, -1] = 0
    return features.astype(float), np.array([0, 2, 5])[classes]


def packed(values) -> str:
    return " ".join(f"{value:g}" for value in values)


def make_examples_df(
    spark: SparkSession, features: np.ndarray, labels: np.ndarray
) -> DataFrame:
    rows = [
        (row_id, label, packed(row))
        for row_id, (label, row) in enumerate(zip(labels.tolist(), features))
    ]
    return create_local_df(spark, rows, "row_id bigint, label bigint, img string")


def make_examples_csv(features: np.ndarray, labels: np.ndarray) -> str:
    return "label,img\n" + "".join(
        f"{label},{packed(row)}\n" for label, row in zip(labels, features)
    )


def publish_events(
    stream: Stream,
    payloads: dict[int | None, str | None],
    stored_at: datetime = datetime(2025, 3, 3),
) -> None:
    """Append the payloads, keyed by event ID, to the stream as a single batch."""
    rows = [
        (event_id, stream.scope_name, None, stored_at, payload)
        for event_id, payload in payloads.items()
    ]
    schema = f"{ENVELOPE_SCHEMA}, payload string"
    stream.append(
        create_local_df(stream.folder.spark, rows, schema),
        f"sent-{len(stream.folder.names())}",
    )


def save_version(
    registry: Registry,
    run_id: str,
    weights: dict[int, list[float]],
    name="main",
    deploy=False,
) -> None:
    """Register a model version with the given per-label weights and zero intercepts."""
    rows = [(name, label, 1, 0.0, row, 0.0, 0.01) for label, row in weights.items()]
    registry.register(run_id, lambda: create_local_df(registry.spark, rows, FIT_SCHEMA))
    if deploy:
        promote_without_validation(registry, name, run_id)


def get_logged_stages(registry: Registry) -> list[tuple[int, str]]:
    return [
        (row.model_version, row.stage)
        for row in sorted(registry.stage_log.read().collect())
    ]


def delete_last_commit(group: ReaderGroup) -> None:
    """Delete the last checkpoint commit of the group's only job, simulating a post-write crash that replays the batch."""
    [commits_dir] = Path(group.checkpoint).parent.glob("*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
