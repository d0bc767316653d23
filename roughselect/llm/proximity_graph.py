"""Single-layer Vamana proximity graph over one task's unit vectors (Subramanya et al., 2019).

The graph is stored as a matrix with one row of neighbour indices per node, padded with
``NO_NODE``. All functions are vectorized over batches of nodes or queries.
"""

from __future__ import annotations

import numpy as np

from roughselect.llm.batches import run_start_mask, explode_indices

NO_NODE = -1
QUERIES_PER_BATCH = 512

_MAX_GATHERED_VALUES = 1 << 21
_N_MEDOIDS = 16


def find_medoids(points: np.ndarray) -> np.ndarray:
    """Return the search entry points: the point nearest to the centroid of each cluster.

    The first few points serve as cluster seeds. A single medoid would fall in the largest group of
    near-duplicates, where searches tend to get stuck.
    """
    cluster_ids = (points @ points[:_N_MEDOIDS].T).argmax(1)
    membership = np.unique(cluster_ids)[:, None] == cluster_ids
    return np.where(membership, membership @ points @ points.T, -np.inf).argmax(1)


def build_graph(points: np.ndarray, degree: int, beam: int, alpha: float) -> np.ndarray:
    """Build the graph by inserting points in order, in batches that double up to a size limit.

    For each new node, search the current graph from the medoids, prune the visited nodes and add
    bidirectional edges to those that remain. Nodes that exceed ``degree`` are pruned again.
    """
    entry_points = find_medoids(points)
    graph = np.full((len(points), degree), NO_NODE)
    other_medoids = np.where(np.eye(len(entry_points)), NO_NODE, entry_points)
    graph[entry_points] = robust_prune(
        points, entry_points, other_medoids, degree, alpha
    )
    pending = np.delete(np.arange(len(points)), entry_points)
    while len(pending):
        batch_size = min(len(points) - len(pending), QUERIES_PER_BATCH)
        batch = pending[:batch_size]
        pending = pending[batch_size:]
        candidates = greedy_search(
            points, graph, points[batch], np.tile(entry_points, (len(batch), 1)), beam
        )
        # Nodes in this batch are not reachable yet, so add in-batch neighbours as candidates.
        batch_neighbours = batch[
            np.argsort(points[batch] @ points[batch].T, axis=1)[:, -degree // 4 - 1 :]
        ]
        candidates = np.hstack(
            [
                candidates,
                np.where(batch_neighbours == batch[:, None], NO_NODE, batch_neighbours),
            ]
        )
        graph[batch] = robust_prune(points, batch, candidates, degree, alpha)

        new_rows, new_cols = np.nonzero(graph[batch] != NO_NODE)
        targets, target_idx = np.unique(
            graph[batch][new_rows, new_cols], return_inverse=True
        )
        old_rows, old_cols = np.nonzero(graph[targets] != NO_NODE)
        neighbours = np.append(batch[new_rows], graph[targets[old_rows], old_cols])
        adjacency = build_adjacency_lists(
            np.append(target_idx, old_rows), neighbours, len(targets), degree + 1
        )
        graph[targets] = adjacency[:, :degree]
        overflow = adjacency[:, degree] != NO_NODE
        graph[targets[overflow]] = robust_prune(
            points, targets[overflow], adjacency[overflow], degree, alpha
        )
    return graph


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours for each node using RobustPrune.

    Repeatedly select the nearest candidate and discard those at least ``alpha`` times closer to it
    than to the node. The resulting edges cover diverse directions and include long-range links,
    so searches need few hops.
    """
    distances = _cosine_distances(points, points[nodes], candidates)
    nearest = np.argsort(distances, axis=1)[:, : 3 * degree]
    candidates, distances = (
        np.take_along_axis(x, nearest, 1) for x in (candidates, distances)
    )
    neighbours = np.full((len(nodes), degree), NO_NODE)
    chunk_size = max(1, _MAX_GATHERED_VALUES // (candidates.shape[1] * points.shape[1]))
    for start in range(0, len(nodes), chunk_size):
        chunk = slice(start, start + chunk_size)
        vectors = points[candidates[chunk]]
        active_dists = distances[chunk]
        pairwise_dists = np.maximum(1 - vectors @ vectors.transpose(0, 2, 1), 0)
        rows = np.arange(len(vectors))
        for slot in range(degree):
            best = active_dists.argmin(1)
            has_candidate = np.isfinite(active_dists[rows, best])
            if not has_candidate.any():
                break
            neighbours[chunk, slot] = np.where(
                has_candidate, candidates[chunk][rows, best], NO_NODE
            )
            active_dists[alpha**2 * pairwise_dists[rows, best] <= active_dists] = (
                active_dists[rows, best]
            ) = np.inf
    return neighbours


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Run a beam search and return the nodes expanded for each query.

    Each step expands the nearest unexpanded node among the ``beam`` closest seen so far.
    """
    rows = np.arange(len(queries))
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, NO_NODE] = True
    beam_nodes = np.full((len(queries), beam), NO_NODE)
    distances = np.full(beam_nodes.shape, np.inf, np.float32)
    candidates, expanded = entry_points, []
    while True:
        candidates = np.where(seen[rows[:, None], candidates], NO_NODE, candidates)
        seen[rows[:, None], candidates] = True
        distances = np.hstack(
            [distances, _cosine_distances(points, queries, candidates)]
        )
        nearest = rows[:, None], np.argpartition(distances, beam - 1, axis=1)[:, :beam]
        beam_nodes = np.hstack([beam_nodes, candidates])[nearest]
        distances = distances[nearest]
        # Expanded nodes keep their beam slot and distance, but their index is set to NO_NODE.
        slot = np.where(beam_nodes == NO_NODE, np.inf, distances).argmin(1)
        node = beam_nodes[rows, slot]
        if (node == NO_NODE).all():
            return np.stack(expanded, 1)
        beam_nodes[rows, slot] = NO_NODE
        expanded.append(node)
        candidates = np.where(node[:, None] == NO_NODE, NO_NODE, graph[node])


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
    radius: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, node) index pairs for the nodes found within cosine distance ``radius``.

    Run a greedy search, then expand breadth-first from the nodes in range, treating edges as
    undirected. The number of results is therefore not limited by the beam width.
    """
    visited = greedy_search(points, graph, queries, entry_points, beam)
    query_idx, slot = np.nonzero(_cosine_distances(points, queries, visited) <= radius)
    in_range = np.zeros((len(queries), len(points)), bool)
    in_range[query_idx, visited[query_idx, slot]] = True

    adjacency = np.zeros((len(points), len(points) + 1), bool)
    adjacency[np.arange(len(points))[:, None], graph] = True
    neighbour_bits = np.packbits(adjacency[:, :-1] | adjacency[:, :-1].T, axis=1)
    for row in np.unique(query_idx):
        frontier = np.flatnonzero(in_range[row])
        seen_bits = np.packbits(in_range[row])
        while len(frontier):
            new_bits = np.bitwise_or.reduce(neighbour_bits[frontier]) & ~seen_bits
            seen_bits |= new_bits
            nodes = np.flatnonzero(np.unpackbits(new_bits).view(bool))
            frontier = nodes[1 - points[nodes] @ queries[row] <= radius]
            in_range[row, frontier] = True
    return np.nonzero(in_range)


def build_adjacency_lists(
    sources: np.ndarray, targets: np.ndarray, n_nodes: int, min_width: int = 1
) -> np.ndarray:
    """Deduplicate edges into ``n_nodes`` rows, padded to at least ``min_width`` columns."""
    order = np.lexsort([targets, sources])
    sources, targets = sources[order], targets[order]
    distinct_mask = run_start_mask(sources, targets)
    degrees = np.bincount(sources[distinct_mask], minlength=n_nodes)
    matrix = np.full((n_nodes, degrees.max(initial=min_width)), NO_NODE)
    matrix[explode_indices(degrees)] = targets[distinct_mask]
    return matrix


def _cosine_distances(
    points: np.ndarray, queries: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Return the cosine distance from each query to its row of ``nodes``, with inf for padding."""
    distances = np.full(nodes.shape, np.inf, np.float32)
    rows, columns = np.nonzero(nodes != NO_NODE)
    chunk_size = max(1, _MAX_GATHERED_VALUES // 32 // points.shape[1])
    for start in range(0, len(rows), chunk_size):
        chunk = rows[start : start + chunk_size], columns[start : start + chunk_size]
        pairs = points.take(nodes[chunk], 0), queries.take(chunk[0], 0)
        distances[chunk] = 1 - np.einsum("ij,ij->i", *pairs)
    return distances
