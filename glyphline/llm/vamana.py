"""Vamana proximity graph over one shard of unit vectors (Subramanya et al., 2019).

A graph is stored as a matrix with one row of neighbours per node, padded with -1. Search is vectorised across queries.
"""

from __future__ import annotations

import numpy as np

from glyphline.llm.arrays import concat_ranges

# Edges on random Hamiltonian cycles are never pruned, so a dense cluster cannot become disconnected.
_N_CYCLES = 3
_BUILD_BATCHES = 6


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision, rescaling first to avoid overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def medoid(points: np.ndarray) -> int:
    """Return the index of the point that minimises the sum of squared distances to all points."""
    return int((points @ points.mean(axis=0)).argmax())


def build_graph(
    points: np.ndarray,
    degree: int,
    beam_width: int,
    alpha: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Initialise a random graph, then search for each point, prune its candidate neighbours and add reverse edges."""
    n_nodes = len(points)
    graph = np.empty((n_nodes, degree + _N_CYCLES), np.int64)
    for column in graph.T:
        cycle = rng.permutation(n_nodes)
        column[cycle] = np.roll(cycle, 1)
    entry_point = medoid(points)
    for nodes in np.array_split(rng.permutation(n_nodes), min(_BUILD_BATCHES, n_nodes)):
        search_results = greedy_search(
            points,
            graph,
            np.full((len(nodes), 1), entry_point),
            points[nodes],
            beam_width,
        )
        neighbors = robust_prune(
            points,
            nodes,
            np.hstack([search_results, graph[nodes, :degree]]),
            degree,
            alpha,
        )
        graph[nodes, :degree] = neighbors
        rows, columns = np.nonzero(neighbors >= 0)
        targets = neighbors[rows, columns]
        sources = nodes[rows]
        nearest_first = np.argsort(
            -pair_similarities(points, targets, points, sources), kind="stable"
        )
        reverse_edges = build_adjacency(
            targets[nearest_first], sources[nearest_first], n_nodes
        )[:, :degree]
        affected_nodes = np.unique(targets)
        candidates = np.hstack(
            [graph[affected_nodes, :degree], reverse_edges[affected_nodes]]
        )
        graph[affected_nodes, :degree] = robust_prune(
            points, affected_nodes, candidates, degree, alpha
        )
    return graph


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours for each node.

    Repeatedly pick the nearest candidate and prune the candidates at least ``alpha`` times closer to it than to the node.
    """
    rows = np.arange(len(nodes))
    candidate_vectors = points[candidates]
    distances = 1 - (candidate_vectors @ points[nodes, :, None])[:, :, 0]
    distances[(candidates < 0) | (candidates == nodes[:, None])] = np.inf
    prune_thresholds = alpha**2 * (
        1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
    )
    neighbors = np.full((len(nodes), degree), -1)
    for column in neighbors.T:
        nearest = distances.argmin(axis=1)
        column[:] = np.where(
            distances[rows, nearest] < np.inf, candidates[rows, nearest], -1
        )
        distances[
            (prune_thresholds[rows, nearest] <= distances)
            | (candidates == column[:, None])
        ] = np.inf
    return neighbors


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return the ``beam_width`` nearest nodes found for each query by best-first beam search."""
    beam = np.full((len(queries), beam_width), -1)
    scores = np.full(beam.shape, -np.inf, np.float32)
    # The extra last column is a sentinel for the -1 padding, which is treated as visited and expanded.
    visited, expanded = np.zeros((2, len(queries), len(points) + 1), bool)
    visited[:, -1] = expanded[:, -1] = True
    active = np.arange(len(queries))
    candidates = entry_points
    while len(active):
        rows, columns = np.nonzero(~visited[active[:, None], candidates])
        visited[active[rows], candidates[rows, columns]] = True
        new_scores = np.full(candidates.shape, -np.inf, np.float32)
        new_scores[rows, columns] = pair_similarities(
            queries, active[rows], points, candidates[rows, columns]
        )

        merged = np.hstack(
            [beam[active], np.where(new_scores > -np.inf, candidates, -1)]
        )
        merged_scores = np.hstack([scores[active], new_scores])
        top_k = (
            np.arange(len(active))[:, None],
            np.argsort(-merged_scores, axis=1)[:, :beam_width],
        )
        beam[active], scores[active] = merged[top_k], merged_scores[top_k]

        is_unexpanded = ~expanded[active[:, None], beam[active]]
        has_unexpanded = is_unexpanded.any(axis=1)
        active = active[has_unexpanded]
        nearest = beam[active, is_unexpanded[has_unexpanded].argmax(axis=1)]
        expanded[active, nearest] = True
        candidates = graph[nearest]
    return beam


def expand_range(
    points: np.ndarray,
    graph: np.ndarray,
    search_results: np.ndarray,
    queries: np.ndarray,
    min_similarity: float,
) -> np.ndarray:
    """Run a range search from ``search_results`` and return a query-by-node mask of the matches.

    Nodes that meet ``min_similarity`` are expanded, with no beam limit, until no new ones are found.
    """
    n_nodes = len(points)
    adjacency = np.zeros((n_nodes, n_nodes + 1), np.float32)
    np.put_along_axis(adjacency, graph, 1, axis=1)
    visited = np.zeros((len(queries), n_nodes + 1), bool)
    np.put_along_axis(visited, search_results, True, axis=1)
    in_range, (rows, nodes) = np.zeros((len(queries), n_nodes), bool), np.nonzero(
        visited[:, :n_nodes]
    )
    visited[:, -1] = True
    while len(rows):
        visited[rows, nodes] = True
        is_match = pair_similarities(queries, rows, points, nodes) >= min_similarity
        in_range[rows[is_match], nodes[is_match]] = True
        active = np.unique(rows[is_match])
        rows, nodes = np.nonzero(
            (in_range[active].astype(np.float32) @ adjacency > 0) & ~visited[active]
        )
        rows = active[rows]
    return in_range


def pair_similarities(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each pair of rows, in batches to bound memory use."""
    products = np.empty(len(left_rows), left.dtype)
    batch_size = max(1, (1 << 17) // left.shape[1])
    for start in range(0, len(products), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", left.take(left_rows[batch], 0), right.take(right_rows[batch], 0)
        )
    return products


def build_adjacency(
    sources: np.ndarray, targets: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Convert an edge list to padded adjacency lists, preserving the order of each node's neighbours."""
    order = np.argsort(sources, kind="stable")
    degrees = np.bincount(sources, minlength=n_nodes)
    graph = np.full((n_nodes, max(degrees.max(), 1)), -1)
    graph[sources[order], concat_ranges(np.zeros(n_nodes, np.int64), degrees)] = (
        targets[order]
    )
    return graph
