"""Near-duplicate embedding detection using range search on a Vamana graph.

1. Deduplicate identical vectors, keeping their count as a weight.
2. Partition the distinct vectors into overlapping cluster shards and build a graph per shard.
3. Merge each vector's adjacency lists across its shards.
4. In each shard, run a greedy search of the merged graph from the medoid for every member and visitor (a vector
   that queries the shard without being indexed in it), then expand all nodes in range.
5. Verify candidates in double precision and count the links. Each task emits only a spanning forest.
6. Audit recall against brute force. If it is too low, retry with more overlap and a wider beam.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphline.llm import vamana
from glyphline.llm.arrays import group_indices
from glyphline.llm.cluster_shards import (
    explode_tiles,
    assign_overlapping_shards,
    shard_sizes,
    unit_embeddings,
)
from glyphline.llm.components import connected_components
from glyphline.llm.tables import deduplicate_by_key, bind_group_function, stores_result
from glyphline.session import (
    broadcast_if_small,
    has_at_most_rows,
    create_local_df,
    materialize,
    get_shuffle_partitions,
)

_MAX_WIDENINGS = 3
# Range search expands nodes within this multiple of the squared-distance threshold for a link.
_RANGE_SLACK = 1.5
_AUDIT_BLOCK_ROWS = 1024
# The audit sample doubles each pass but is broadcast, so cap it at this multiple of its initial size.
# The number of passes is unbounded.
_MAX_AUDIT_GROWTH = 8
_SEARCH_RESULT_SCHEMA = "vec_id bigint, n_links bigint, root bigint"


@dataclass(frozen=True)
class GraphIndexConfig:
    """Settings for the graph index and for the hash-based samples used in clustering and the recall audit.

    A shard's centroids are fitted on ``centroid_sample`` vectors. The audit searches about ``audit_size`` vectors by
    brute force, then keeps sampling until ``audit_linked`` of them have links or all vectors have been searched.
    """

    shard_size: int = 1024
    overlap: int = 3
    degree: int = 16
    beam: int = 24
    alpha: float = 1.2
    centroid_sample: int = 8192
    audit_size: int = 2048
    min_recall: float = 0.9
    audit_linked: int = 256

    def __post_init__(self):
        if not 1 <= self.overlap <= min(self.shard_size // 4, 64):
            raise ValueError(
                "The overlap must be at least 1, and at most 64 and a quarter of the shard size."
            )
        if min(self.audit_size, self.audit_linked) < 1:
            raise ValueError(
                "The audit must ask for at least one vector, and for one that has links."
            )


@stores_result
def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float,
    index: GraphIndexConfig = GraphIndexConfig(),
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Takes ``vec_id, embedding, label`` and returns ``vec_id, n_links, component_id, kept, recall`` for each vector.

    Vectors with the same label and dimension are linked if the search finds them with a cosine similarity of at least
    ``min_cosine``; identical ones are always linked. ``component_id`` is the smallest id in the component, and
    ``kept`` flags the vector with that id. ``recall`` is the lower of the audit's micro- and macro-averaged link
    recall. It is null if brute force over all vectors found no link between distinct vectors. Raises ``RuntimeError``
    if ``min_recall`` cannot be reached.

    A vector is never linked if it has a null label, is null, empty or zero, or contains a null or non-finite value.
    Rows with a null id are dropped, and duplicate ids are resolved by keeping the maximum vector. Other columns are
    ignored, and an empty input returns an empty result.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("The least cosine must be above 0 and at most 1.")
    records = deduplicate_by_key(embeddings, "vec_id", "embedding", "label")
    vectors, duplicates = _deduplicate_vectors(records)
    exact_counts = _sample_exact_link_counts(vectors, min_cosine, index)
    for _ in range(_MAX_WIDENINGS + 1):
        search_results = materialize(_search_shards(vectors, min_cosine, index))
        # A vector found only by other vectors' queries still has at least one link.
        counts = search_results.groupBy("vec_id").agg(
            F.greatest(F.sum("n_links"), F.lit(1)).alias("n_links")
        )
        recall = _recall(counts, exact_counts)
        if recall is None or recall >= index.min_recall:
            break
        index = replace(
            index,
            shard_size=index.shard_size * 5 // 4 + 8,
            overlap=index.overlap + 2,
            beam=2 * index.beam,
        )
    else:
        raise RuntimeError(f"Recall is only {recall:.3f} even with a widened index.")

    components = connected_components(search_results.select("vec_id", "root"))
    return (
        records.select("vec_id")
        .join(duplicates, "vec_id", "left")
        .withColumn("node", F.coalesce("original", "vec_id"))
        .join(
            broadcast_if_small(
                counts.toDF("node", "n_links").join(components, "node", "left")
            ),
            "node",
            "left",
        )
        .selectExpr(
            "vec_id",
            "nvl(n_links, 0) + nvl(weight, 1) - 1 AS n_links",
            "nvl(root, node) AS component_id",
        )
        .withColumns(
            {
                "kept": F.col("vec_id") == F.col("component_id"),
                "recall": F.lit(recall).cast("double"),
            }
        )
    )


def _deduplicate_vectors(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct valid vectors and a mapping from exact duplicates to their canonical id.

    The columns are ``vec_id, embedding, shard, weight`` and ``vec_id, original, weight`` respectively.
    """
    valid_vectors = df.filter(
        "label IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    ).selectExpr("vec_id", "embedding", "xxhash64(label, size(embedding)) AS shard")
    vectors = materialize(
        valid_vectors.groupBy("shard", "embedding").agg(
            F.min("vec_id").alias("vec_id"), F.count("*").alias("weight")
        )
    )
    duplicate_groups = vectors.filter("weight > 1").withColumnRenamed(
        "vec_id", "original"
    )
    return vectors, valid_vectors.join(duplicate_groups, ["shard", "embedding"]).select(
        "vec_id", "original", "weight"
    )


def _search_shards(
    vectors: DataFrame, min_cosine: float, index: GraphIndexConfig
) -> DataFrame:
    """Build and search the index, returning each linked vector's weighted link count and local root id per shard."""
    n_partitions = get_shuffle_partitions(vectors.sparkSession)
    sharded = assign_overlapping_shards(
        vectors,
        index.shard_size,
        index.overlap,
        2 * (1 - min_cosine),
        index.centroid_sample,
    )
    edges = (
        sharded.filter("is_member")
        .repartition(n_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(
            bind_group_function(_build_shard_graph, index),
            "vec_id bigint, shard bigint, rank int, neighbours array<bigint>",
        )
    )
    merged_graph = edges.groupBy("vec_id").agg(
        F.expr(
            "array_sort(array_distinct(flatten(collect_list(neighbours)))) AS neighbours"
        ),
        F.expr("array_sort(collect_list(struct(rank, shard))).shard AS shards"),
    )
    nodes = materialize(merged_graph.join(vectors.select("vec_id", "weight"), "vec_id"))

    # Drop shards whose members were all assigned to nearer shards, since their visitors have nothing to search.
    sharded = sharded.join(nodes, "vec_id").join(
        broadcast_if_small(shard_sizes(sharded).filter("n_members > 0")), "shard"
    )
    members = explode_tiles(sharded.filter("is_member"))
    visitors = sharded.filter("NOT is_member").withColumn(
        "tile", F.expr("pmod(xxhash64(vec_id), n_tiles)")
    )
    # Re-alias the columns: Spark cannot cogroup two DataFrames from the same source if their columns are ambiguous.
    sides = (
        side.toDF(*side.columns).repartition(n_partitions, "shard", "tile")
        for side in (members, visitors)
    )
    members, visitors = (side.groupBy("shard", "tile") for side in sides)
    return members.cogroup(visitors).applyInArrow(
        partial(_search_tile, min_cosine, index), _SEARCH_RESULT_SCHEMA
    )


def _build_shard_graph(index: GraphIndexConfig, members: pa.Table) -> pa.Table:
    members = members.sort_by("vec_id")
    points = unit_embeddings(members).astype(np.float32)
    rng = np.random.default_rng(abs(members["shard"][0].as_py()))
    graph = vamana.build_graph(points, index.degree, index.beam, index.alpha, rng)
    ids = members["vec_id"].to_numpy()
    neighbours = pa.array([ids[row[row >= 0]] for row in graph], pa.list_(pa.int64()))
    return members.select(["vec_id", "shard", "rank"]).append_column(
        "neighbours", neighbours
    )


def _search_tile(
    min_cosine: float, index: GraphIndexConfig, members: pa.Table, visitors: pa.Table
) -> pa.Table:
    """Run range search on one tile of a shard. The queries are its visitors plus, in the first tile, the members."""
    n_members = len(members)
    shard = members["shard"][0].as_py()
    table = pa.concat_tables(
        [members.sort_by("vec_id"), visitors], promote_options="default"
    )
    ids = table["vec_id"].to_numpy()
    vectors = unit_embeddings(table)
    query_start = 0 if members["tile"][0].as_py() == 0 else n_members
    points = vectors[:n_members].astype(np.float32)
    queries = vectors[query_start:].astype(np.float32)

    graph = _induced_subgraph(ids[:n_members], table["neighbours"][:n_members])
    entry_points = np.full((len(queries), 1), vamana.medoid(points))
    nearest = vamana.greedy_search(points, graph, entry_points, queries, index.beam)
    self_nodes = np.where(
        np.arange(query_start, len(table)) < n_members,
        np.arange(query_start, len(table)),
        -1,
    )
    expansion_threshold = 1 - _RANGE_SLACK * (1 - min_cosine) - 1e-5
    in_range = vamana.expand_range(
        points,
        graph,
        np.column_stack([nearest, self_nodes]),
        queries,
        expansion_threshold,
    )
    if not query_start:
        in_range[:n_members] |= in_range[:n_members].T.copy()

    sources, targets = np.nonzero(in_range)
    sources += query_start
    is_owned = (sources != targets) & (
        _assign_links_to_shards(table["shards"], sources, targets) == shard
    )
    sources = sources[is_owned]
    targets = targets[is_owned]
    is_link = vamana.pair_similarities(vectors, sources, vectors, targets) >= min_cosine
    sources = sources[is_link]
    targets = targets[is_link]

    n_links = np.bincount(
        sources, table["weight"].to_numpy()[targets], len(table)
    ).astype(np.int64)
    linked = np.flatnonzero(n_links + np.bincount(targets, minlength=len(table)))
    roots = _local_roots(sources, targets, len(table))
    min_ids = np.full(len(table), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, roots, ids)
    return pa.table(
        {
            "vec_id": ids[linked],
            "n_links": n_links[linked],
            "root": min_ids[roots[linked]],
        }
    )


def _induced_subgraph(ids: np.ndarray, neighbours: pa.ChunkedArray) -> np.ndarray:
    """Return the adjacency array of the merged graph restricted to the nodes in ``ids``."""
    targets = (
        pc.index_in(pc.list_flatten(neighbours), pa.array(ids)).fill_null(-1).to_numpy()
    )
    sources = np.repeat(
        np.arange(len(ids)), pc.list_value_length(neighbours).to_numpy()
    )
    return vamana.build_adjacency(
        sources[targets >= 0], targets[targets >= 0], len(ids)
    )


def _assign_links_to_shards(
    shards: pa.ChunkedArray, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Assign each link to exactly one shard to avoid double counting.

    The owner is the smallest shard id common to both endpoints, falling back to the target's nearest shard.
    """
    shard_lists = shards.to_pylist()
    max_length = max(map(len, shard_lists))
    padded = np.array(
        [
            shard_ids + shard_ids[:1] * (max_length - len(shard_ids))
            for shard_ids in shard_lists
        ]
    ).T
    sentinel = np.iinfo(np.int64).max
    min_common_shard = np.full(len(sources), sentinel)
    for target_shards in (column[targets] for column in padded):
        is_common = np.logical_or.reduce(
            [column[sources] == target_shards for column in padded]
        )
        np.minimum(
            min_common_shard, target_shards, out=min_common_shard, where=is_common
        )
    return np.where(min_common_shard < sentinel, min_common_shard, padded[0, targets])


def _local_roots(sources: np.ndarray, targets: np.ndarray, size: int) -> np.ndarray:
    """Return the smallest node index in each node's task-local connected component."""
    roots = np.arange(size)
    while len(sources):
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        is_unmerged = roots[sources] != roots[targets]
        sources = roots[sources[is_unmerged]]
        targets = roots[targets[is_unmerged]]
    return roots


def _sample_exact_link_counts(
    vectors: DataFrame, min_cosine: float, index: GraphIndexConfig
) -> DataFrame:
    """Return ``vec_id, expected`` for at least ``audit_linked`` linked vectors, or for all of them if there are fewer.

    Vectors are hashed into as many buckets as there are vectors, and each pass samples the next range of buckets.
    """
    n_vectors = vectors.count()
    bucket = F.pmod(F.xxhash64("vec_id"), F.lit(n_vectors))
    exact_counts = create_local_df(
        vectors.sparkSession, [], "vec_id bigint, expected bigint"
    )
    start, size = 0, index.audit_size
    while start < n_vectors and has_at_most_rows(exact_counts, index.audit_linked - 1):
        sample = vectors.filter(bucket.between(start, start + size - 1)).toArrow()
        exact_counts = materialize(
            exact_counts.union(_count_links_brute_force(vectors, sample, min_cosine))
        )
        start = start + size
        size = min(2 * size, _MAX_AUDIT_GROWTH * index.audit_size)
    return exact_counts


def _count_links_brute_force(
    vectors: DataFrame, sample: pa.Table, min_cosine: float
) -> DataFrame:
    """Compare the sample against all vectors and return ``vec_id, expected`` for sampled vectors that have links."""
    queries_by_shard = {
        shard: [
            (block["vec_id"].to_numpy(), unit_embeddings(block))
            for block in _blocks(sample, indices)
        ]
        for shard, indices in group_indices(sample["shard"].to_numpy())
    }
    broadcast_queries = vectors.sparkSession.sparkContext.broadcast(queries_by_shard)

    def count_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, indices in group_indices(batch["shard"].to_numpy()):
                for block, (ids, queries) in product(
                    _blocks(batch, indices), broadcast_queries.value.get(shard, [])
                ):
                    is_link = queries @ unit_embeddings(block).T >= min_cosine
                    is_link &= ids[:, None] != block["vec_id"].to_numpy()
                    has_links = is_link.any(axis=1)
                    n_links = is_link[has_links] @ block["weight"].to_numpy()
                    yield pa.record_batch({"vec_id": ids[has_links], "links": n_links})

    partial_counts = vectors.mapInArrow(count_links, "vec_id bigint, links bigint")
    exact_counts = materialize(
        partial_counts.groupBy("vec_id").agg(F.sum("links").alias("expected"))
    )
    broadcast_queries.destroy()
    return exact_counts


def _blocks(
    table: pa.Table | pa.RecordBatch, indices: np.ndarray
) -> Iterator[pa.Table | pa.RecordBatch]:
    for start in range(0, len(indices), _AUDIT_BLOCK_ROWS):
        yield table.take(indices[start : start + _AUDIT_BLOCK_ROWS])


def _recall(counts: DataFrame, exact_counts: DataFrame) -> float | None:
    audited = exact_counts.join(counts, "vec_id", "left").fillna(0)
    recall = audited.selectExpr(
        "least(sum(n_links) / sum(expected), avg(n_links / expected))"
    ).first()[0]
    return None if recall is None else min(recall, 1.0)
