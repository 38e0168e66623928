"""Partition unit vectors into overlapping shards of bounded size with hierarchical k-means."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glyphline.llm.arrays import combine_hashes
from glyphline.llm.tables import bind_group_function
from glyphline.llm.vamana import normalize_rows
from glyphline.session import broadcast_if_small, materialize

TILE_ROWS = 2048

_MAX_CHILDREN = 256
_TARGET_FILL = 0.4
_LLOYD_STEPS = 6


def assign_overlapping_shards(
    vectors: DataFrame, shard_size: int, overlap: int, reach: float, sample_size: int
) -> DataFrame:
    """Return ``vec_id, embedding, shard, rank, is_member`` assignments for vectors that start in one ``shard`` each.

    A shard with more than ``shard_size`` members is split around centroids fitted on about ``sample_size`` of them,
    until none is oversized. A vector is a *member* of its ``overlap`` nearest shards, ranked from 1. It is also
    assigned as a non-member to any other shard whose centroid is within the squared distance ``reach``, so a dense
    cluster that spans several shards is searched in full.
    """
    assignments = materialize(
        vectors.selectExpr(
            "vec_id",
            "embedding",
            "shard",
            "0D AS distance",
            "true AS is_member",
            "1 AS rank",
        )
    )
    rank_window = Window.partitionBy("vec_id").orderBy(
        F.desc("is_member"), "distance", "shard"
    )
    while not (
        oversized := broadcast_if_small(
            shard_sizes(assignments).filter(F.col("n_members") > shard_size)
        )
    ).isEmpty():
        assignments = assignments.drop("rank")
        to_reassign = assignments.join(oversized, "shard")
        sample = to_reassign.filter(
            f"is_member AND pmod(xxhash64(vec_id, shard), n_members) < {sample_size}"
        )
        fit = bind_group_function(_fit_centroids, overlap, shard_size)
        centroids = sample.groupBy("shard").applyInArrow(
            fit, "shard bigint, n_tiles bigint, centroids binary"
        )
        child_assignments = (
            to_reassign.withColumn("tile", F.expr("pmod(xxhash64(vec_id), n_tiles)"))
            .groupBy("shard", "tile")
            .cogroup(explode_tiles(centroids).groupBy("shard", "tile"))
            .applyInArrow(
                partial(_assign_child_shards, overlap, reach), assignments.schema
            )
        )
        assignments = materialize(
            child_assignments.unionByName(
                assignments.join(oversized, "shard", "left_anti")
            )
            .withColumn("rank", F.row_number().over(rank_window))
            .withColumn("is_member", F.col("is_member") & (F.col("rank") <= overlap))
            .filter(F.col("is_member") | (F.col("distance") <= reach))
        )
    return assignments.drop("distance")


def shard_sizes(assignments: DataFrame) -> DataFrame:
    """Return each shard's ``n_members`` and ``n_tiles``, the number of tasks needed for its members and non-members."""
    n_tiles = F.ceil(F.count("*") / TILE_ROWS).alias("n_tiles")
    return assignments.groupBy("shard").agg(
        F.count_if("is_member").alias("n_members"), n_tiles
    )


def explode_tiles(rows: DataFrame) -> DataFrame:
    return rows.withColumn("tile", F.expr("explode(sequence(0L, n_tiles - 1))"))


def unit_embeddings(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return ``embedding`` as a matrix of unit vectors. Requires at least one row and equal-length embeddings."""
    return normalize_rows(
        pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(rows), -1)
    )


def _fit_centroids(overlap: int, shard_size: int, sample: pa.Table) -> pa.Table:
    points = unit_embeddings(sample.sort_by("vec_id"))
    target_clusters = math.ceil(
        sample["n_members"][0].as_py() * overlap / (_TARGET_FILL * shard_size)
    )
    centroids = np.random.default_rng(0).choice(
        points, min(target_clusters, _MAX_CHILDREN, len(points)), replace=False
    )
    for _ in range(_LLOYD_STEPS):
        membership = (
            _squared_distances(points, centroids).argmin(axis=1)
            == np.arange(len(centroids))[:, None]
        )
        cluster_sizes = membership.sum(axis=1, keepdims=True)
        centroids = np.where(
            cluster_sizes > 0,
            membership @ points / np.maximum(cluster_sizes, 1),
            centroids,
        )
    return sample.select(["shard", "n_tiles"])[:1].append_column(
        "centroids", pa.array([centroids.tobytes()])
    )


def _assign_child_shards(
    overlap: int, reach: float, rows: pa.Table, split: pa.Table
) -> pa.Table:
    """Return each vector's candidate child shards: the ``overlap`` nearest, plus any within ``reach``."""
    assignments = rows.select(["vec_id", "embedding", "shard", "distance", "is_member"])
    if not len(rows):
        return assignments
    points = unit_embeddings(rows)
    centroids = np.frombuffer(split["centroids"][0].as_py()).reshape(
        -1, points.shape[1]
    )
    child_ids = combine_hashes(
        np.full(len(centroids), split["shard"][0].as_py()),
        np.arange(len(centroids), dtype=np.uint64),
    )
    # Break ties with a tiny hash of the vector and child ids, so even indistinguishable points spread across shards.
    jitter = combine_hashes(
        np.add.outer(rows["vec_id"].to_numpy().view(np.uint64), child_ids)
    ) * (1e-12 / 2.0**64)
    distances = _squared_distances(points, centroids) + jitter
    is_nearest = distances <= np.sort(distances, axis=1)[:, :overlap][:, -1:]
    row_indices, child_indices = np.nonzero(is_nearest | (distances <= reach))
    assignments = assignments.take(row_indices)
    return pa.table(
        {
            "vec_id": assignments["vec_id"],
            "embedding": assignments["embedding"],
            "shard": child_ids[child_indices].view(np.int64),
            "distance": distances[row_indices, child_indices],
            "is_member": pc.and_(
                assignments["is_member"], is_nearest[row_indices, child_indices]
            ),
        }
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return 1 - 2 * points @ centroids.T + (centroids**2).sum(axis=1)
