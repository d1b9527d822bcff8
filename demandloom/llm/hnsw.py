"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) for inner products.

Nodes are numbered in random order and each layer holds a prefix of them, so the graph is just one
adjacency table per layer, padded with -1. Queries and insertions traverse it in batches, so the
loops over nodes are vectorized with NumPy.
"""

from __future__ import annotations

import numpy as np

from demandloom.llm.arrays import concat_ranges, find_runs

# Queries per batch, and nodes expanded per query before its beam is pruned again.
BATCH_SIZE = 256
_EXPANSIONS = 4
_DESCENT_BEAM = 4


def empty_layers(n_nodes: int, degree: int) -> list[np.ndarray]:
    """Allocate the adjacency tables bottom-up. The bottom layer has all nodes and twice the degree."""
    layers = [np.full((n_nodes, 2 * degree), -1, np.int32)]
    while (n_nodes := n_nodes // degree) > 1:
        layers.append(np.full((n_nodes, degree), -1, np.int32))
    return layers


def unflatten_layers(
    neighbours: np.ndarray, n_nodes: int, degree: int
) -> list[np.ndarray]:
    """Restore the per-layer adjacency tables from a flat array."""
    layers = empty_layers(n_nodes, degree)
    parts = np.split(neighbours, np.cumsum([layer.size for layer in layers]))
    return [part.reshape(layer.shape) for part, layer in zip(parts, layers)]


def build_layers(vectors: np.ndarray, degree: int, beam_width: int) -> list[np.ndarray]:
    """Build the graph by inserting vectors in order, in batches small relative to its current size."""
    layers, start = empty_layers(len(vectors), degree), 1
    while start < len(vectors):
        top_size = min(len(layer) for layer in layers if len(layer) > start)
        new_nodes = np.arange(
            start, min(start + min(start // 4 + 1, BATCH_SIZE), top_size)
        )
        nodes = np.zeros((len(new_nodes), 1), np.int32)
        for layer in reversed(layers):
            in_layer = start < len(layer)
            nodes = _beam_search(
                vectors,
                layer,
                vectors[new_nodes],
                nodes,
                beam_width if in_layer else _DESCENT_BEAM,
            )
            if in_layer:
                neighbours = _select_neighbours(vectors, new_nodes, nodes, degree)
                layer[new_nodes, : neighbours.shape[1]] = neighbours
                _add_reverse_edges(vectors, layer, new_nodes, neighbours)
        start += len(new_nodes)
    return layers


def search_layers(
    vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the ``beam_width`` nearest nodes found for each query, unordered and padded with -1."""
    nodes = np.zeros((len(queries), 1), np.int32)
    for layer in layers[:0:-1]:
        nodes = _beam_search(vectors, layer, queries, nodes, _DESCENT_BEAM)
    return _beam_search(vectors, layers[0], queries, nodes, beam_width)


def _beam_search(
    vectors: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Search one layer, expanding each query's best open node until its beam is fully expanded."""
    query_idx = np.arange(len(queries))
    # Padding (-1) indexes the extra column, which is always marked as visited.
    visited = np.zeros((len(queries), len(layer) + 1), bool)
    visited[:, -1] = True

    def visit(candidates: np.ndarray) -> np.ndarray:
        unvisited = np.where(visited[query_idx[:, None], candidates], -1, candidates)
        visited[query_idx[:, None], unvisited] = True
        return unvisited

    nodes = np.full((len(queries), beam_width), -1, np.int32)
    scores = open_scores = np.full(nodes.shape, -np.inf, np.float32)
    discovered = [visit(entry_points)]
    while discovered:
        new_nodes = np.hstack(discovered)
        new_scores = _inner_products(vectors, queries, new_nodes)
        scores = np.hstack([scores, new_scores])
        top_idx = (
            np.argpartition(-scores, beam_width - 1)[:, :beam_width]
            + query_idx[:, None] * scores.shape[1]
        )
        nodes = np.hstack([nodes, new_nodes]).take(top_idx)
        scores = scores.take(top_idx)
        open_scores = np.hstack([open_scores, new_scores]).take(top_idx)
        discovered = []
        for _ in range(_EXPANSIONS):
            best_idx = open_scores.argmax(axis=1)
            is_open = open_scores[query_idx, best_idx] > -np.inf
            if is_open.any():
                open_scores[query_idx, best_idx] = -np.inf
                discovered.append(
                    visit(
                        np.where(
                            is_open[:, None], layer[nodes[query_idx, best_idx]], -1
                        )
                    )
                )
    return nodes


def _inner_products(
    vectors: np.ndarray, queries: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Compute each query's inner product with the nodes in its row, using -inf for padding."""
    scores = np.full(nodes.shape, -np.inf, np.float32)
    is_node = nodes >= 0
    repeated_queries = np.repeat(queries, is_node.sum(axis=1), axis=0)
    scores[is_node] = np.einsum(
        "ij,ij->i", vectors.take(nodes[is_node], axis=0), repeated_queries
    )
    return scores


def _select_neighbours(
    vectors: np.ndarray, base_nodes: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Select each base node's neighbours, nearest first, using the HNSW diversity heuristic.

    A candidate closer to a selected neighbour than to the base node is pruned, and only used to fill
    spare slots. This preserves edges between clusters, which a dense cluster would otherwise displace.
    """
    scores = _inner_products(vectors, vectors[base_nodes], candidates)
    order = np.argsort(-scores, axis=1)[:, : (candidates >= 0).sum(axis=1).max()]
    candidates, scores = (
        np.take_along_axis(table, order, 1) for table in (candidates, scores)
    )
    candidate_vectors = vectors[candidates]
    dominates = (
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1) > scores[:, None, :]
    )
    is_pruned = candidates < 0
    for rank in range(candidates.shape[1]):
        is_pruned[:, rank + 1 :] |= (
            dominates[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
        )
    return np.take_along_axis(
        candidates, np.argsort(is_pruned, kind="stable")[:, :degree], 1
    )


def _add_reverse_edges(
    vectors: np.ndarray,
    layer: np.ndarray,
    new_nodes: np.ndarray,
    neighbours: np.ndarray,
) -> None:
    """Add edges back to each new node, reselecting neighbours for nodes over the degree limit."""
    degree = layer.shape[1]
    is_edge = neighbours.T >= 0
    order = np.argsort(neighbours.T[is_edge], kind="stable")
    targets = neighbours.T[is_edge][order]
    sources = np.broadcast_to(new_nodes, is_edge.shape)[is_edge][order]
    starts, n_new_edges = find_runs(targets)
    targets = targets[starts]
    n_new_edges = np.minimum(n_new_edges, degree)
    n_edges = (layer[targets] >= 0).sum(axis=1)
    merged = np.hstack([layer[targets], np.full((len(targets), degree), -1, np.int32)])
    rows = np.repeat(np.arange(len(targets)), n_new_edges)
    merged[rows, concat_ranges(n_edges, n_new_edges)] = sources[
        concat_ranges(starts, n_new_edges)
    ]
    layer[targets] = merged[:, :degree]
    overflow_rows = np.flatnonzero(n_edges + n_new_edges > degree)
    for start in range(0, len(overflow_rows), BATCH_SIZE):
        rows = overflow_rows[start : start + BATCH_SIZE]
        layer[targets[rows]] = _select_neighbours(
            vectors, targets[rows], merged[rows], degree
        )
