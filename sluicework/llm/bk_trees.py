"""Batched BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973).

A node has at most one child per Hamming distance, and that child's entire subtree is at that distance from the node.
By the triangle inequality, a query at distance ``d`` from a node can have neighbours within a radius only in the
subtrees at distances ``d - radius`` to ``d + radius``.

The trees are concatenated in one array, delimited by ``offsets``, and each tree's first node is its root.
"""

from collections.abc import Iterator

import numpy as np

from sluicework.llm.batches import offsets_to_parent_indices, concat_ranges

_NUM_DISTANCES = 65
_VISITS_PER_STEP = 1 << 15


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_trees(fingerprints: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build all trees level by level and return each node's root-relative parent index. A root is its own parent."""
    roots = offsets[offsets_to_parent_indices(offsets)]
    parent = roots.copy()
    pending = np.flatnonzero(roots != np.arange(len(roots)))
    while len(pending):
        edge = parent[pending] * _NUM_DISTANCES + _hamming_distance(
            fingerprints[pending], fingerprints[parent[pending]]
        )
        _, first_idx, inverse_idx = np.unique(
            edge, return_index=True, return_inverse=True
        )
        child = pending[first_idx[inverse_idx]]
        pending, child = pending[pending != child], child[pending != child]
        parent[pending] = child
    return (parent - roots).astype(np.int32)


def search(
    fingerprints: np.ndarray,
    parents: np.ndarray,
    offsets: np.ndarray,
    queries: np.ndarray,
    tree_indices: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search each query's tree for nodes within ``radius``, yielding bounded batches of query and node indices."""
    parent = parents + offsets[offsets_to_parent_indices(offsets)]
    children = np.flatnonzero(parent != np.arange(len(parent)))
    edges = parent[children] * _NUM_DISTANCES + _hamming_distance(
        fingerprints[children], fingerprints[parent[children]]
    )
    order = np.argsort(edges)
    children, edges = children[order], edges[order]
    has_children = np.bincount(parent[children], minlength=len(parent)) > 0

    stack = [(np.arange(len(queries)), offsets[tree_indices])]
    while stack:
        query_idx, node_idx = stack.pop()
        if len(query_idx) > _VISITS_PER_STEP:
            stack.append((query_idx[_VISITS_PER_STEP:], node_idx[_VISITS_PER_STEP:]))
            query_idx = query_idx[:_VISITS_PER_STEP]
            node_idx = node_idx[:_VISITS_PER_STEP]
        distance = _hamming_distance(queries[query_idx], fingerprints[node_idx])
        yield query_idx[distance <= radius], node_idx[distance <= radius]

        is_internal = has_children[node_idx]
        query_idx = query_idx[is_internal]
        node_idx = node_idx[is_internal]
        distance = distance[is_internal]
        start = np.searchsorted(
            edges, node_idx * _NUM_DISTANCES + np.maximum(distance - radius, 0)
        )
        end = np.searchsorted(
            edges,
            node_idx * _NUM_DISTANCES
            + np.minimum(distance + radius + 1, _NUM_DISTANCES),
        )
        if (end > start).any():
            stack.append(
                (
                    np.repeat(query_idx, end - start),
                    children[concat_ranges(start, end - start)],
                )
            )
