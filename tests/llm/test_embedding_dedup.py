"""Test graph-based near-duplicate vector search against brute-force cosine similarity."""

import math

import numpy as np
import pytest

from glyphline.llm import cluster_shards, embedding_dedup, queries, vamana
from glyphline.llm.embedding_dedup import GraphIndexConfig, near_duplicate_vectors
from glyphline.session import create_local_df
from tests.brute_force import read_rows
from tests.llm.corpus import (
    make_dirty_input,
    collect_by_id,
    reference_connected_components,
)

RESULT_COLUMNS = ("n_links", "component_id", "kept")


def make_embeddings_df(spark, rows):
    return create_local_df(
        spark, rows, "vec_id bigint, embedding array<float>, label int"
    ).repartition(3)


def brute_force_dedup(rows, min_cosine: float) -> dict:
    ids, vectors, labels = map(np.array, zip(*rows))
    vectors = vectors.astype(np.float32).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= min_cosine)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    roots = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return {
        vec_id: (n, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, n in zip(ids.tolist(), adjacency.sum(1))
    }


def make_clusters(sizes, cluster_std: float, seed: int, dim: int = 24) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = np.repeat(rng.normal(size=(len(sizes), dim)), sizes, axis=0)
    return centroids + cluster_std * rng.normal(size=centroids.shape)


def test_pruning_keeps_one_neighbour_per_direction():
    angles = np.array([0, 0.1, 0.11, 0.12, -0.3])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbours = vamana.robust_prune(
        points, np.array([0]), np.array([[3, 2, 1, 4, 0, -1, 1]]), degree=4, alpha=1.2
    )
    assert neighbours.tolist() == [[1, 4, -1, -1]]


def test_greedy_search_from_medoid_finds_nearest_neighbours():
    points, query_vectors = (
        vamana.normalize_rows(make_clusters([1] * n, 0, n)).astype(np.float32)
        for n in (800, 100)
    )
    graph = vamana.build_graph(points, 16, 24, 1.2, np.random.default_rng(0))
    neighbours = vamana.greedy_search(
        points, graph, np.full((100, 1), vamana.medoid(points)), query_vectors, 24
    )
    assert (
        np.mean(neighbours[:, 0] == (query_vectors @ points.T).argmax(axis=1)) >= 0.95
    )


def test_finds_duplicates_across_shards_and_in_cluster_larger_than_shard(
    spark, monkeypatch
):
    monkeypatch.setattr(cluster_shards, "TILE_ROWS", 300)
    vectors = np.vstack(
        [
            make_clusters([1] * 300 + [3] * 150, 0.24, 0),
            make_clusters([400], 0.05, 1),
            make_clusters([200], 0, 2),
        ]
    )
    rows = [
        (7 * index - 50, vector, int(index % 9 == 0))
        for index, vector in enumerate(vectors.tolist())
    ]
    result_df = near_duplicate_vectors(
        make_embeddings_df(spark, rows), 0.93, GraphIndexConfig(shard_size=256)
    )
    actual = collect_by_id(result_df, *RESULT_COLUMNS)
    exact = brute_force_dedup(rows, 0.93)
    assert all(
        actual[vec_id][0] <= n and exact[actual[vec_id][1]][1] == root
        for vec_id, (n, root, _) in exact.items()
    )
    recall = np.mean(
        [actual[vec_id][0] / n for vec_id, (n, _, _) in exact.items() if n]
    )
    assert recall >= 0.95 and result_df.first().recall == pytest.approx(
        recall, abs=0.02
    )


def test_invalid_vectors_are_unmatched_and_duplicates_group_transitively(spark):
    unit_vectors = [[math.cos(angle), math.sin(angle)] for angle in (0, 0.3, 0.6, 1.0)]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (index, vector, 1)
        for index, vector in enumerate(
            [*unit_vectors, [3e38, 0.0], *invalid_vectors, *invalid_vectors]
        )
    ]
    rows += [
        (20, unit_vectors[0], None),
        (21, unit_vectors[0], None),
        (22, unit_vectors[0], 2),
    ]
    rows += [(23, [1.0] * 5000, 1), (24, [1.0] * 5000, 1)]
    expected = {row[0]: (0, row[0], True) for row in rows}
    expected |= {0: (2, 0, True), 1: (3, 0, False), 2: (1, 0, False), 4: (2, 0, False)}
    expected |= {23: (1, 23, True), 24: (1, 23, False)}
    assert (
        collect_by_id(
            near_duplicate_vectors(
                make_dirty_input(make_embeddings_df(spark, rows)), 0.93
            ),
            *RESULT_COLUMNS
        )
        == expected
    )


def test_audit_sample_grows_until_it_detects_rare_missed_duplicates(spark, monkeypatch):
    rows = [
        (index, vector, 0)
        for index, vector in enumerate(
            make_clusters([1] * 400 + [2] * 2, 0.05, 0).tolist()
        )
    ]
    initial_config = GraphIndexConfig(audit_size=32)
    original_search = embedding_dedup._search_shards

    def fake_search_shards(vectors, min_cosine, index):
        if index == initial_config:
            return create_local_df(spark, [], embedding_dedup._SEARCH_RESULT_SCHEMA)
        return original_search(vectors, min_cosine, index)

    monkeypatch.setattr(embedding_dedup, "_search_shards", fake_search_shards)
    result_df = near_duplicate_vectors(
        make_embeddings_df(spark, rows), 0.93, initial_config
    )
    assert (result_df.filter("n_links > 0").count(), result_df.first().recall) == (
        4,
        1.0,
    )
    assert collect_by_id(result_df, *RESULT_COLUMNS) == brute_force_dedup(rows, 0.93)


def test_recall_is_null_without_duplicates(spark):
    rows = [(index, vector, 0) for index, vector in enumerate(np.eye(4).tolist())]
    result_df = near_duplicate_vectors(
        make_embeddings_df(spark, rows), 0.93, GraphIndexConfig(audit_size=1)
    )
    assert [row.recall for row in result_df.collect()] == [None] * 4 and dict(
        result_df.dtypes
    )["recall"] == "double"


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(make_embeddings_df(spark, []), 0.93).collect() == []


def test_report_matches_brute_force(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_rows(sample_dir, "embeddings")
    ]
    assert collect_by_id(
        queries.near_duplicate_embeddings(spark, sample_dir), *RESULT_COLUMNS
    ) == brute_force_dedup(rows, 0.93)
