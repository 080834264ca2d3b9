"""Vectorized BK-trees over 64-bit values (Burkhard and Keller, 1973), batched in flat arrays.

A node's children are keyed by their Hamming distance to it, and a child's whole subtree is at
that same distance. By the triangle inequality, a value within ``radius`` of a query that is ``d``
away from the node lies under one of the edges ``d - radius`` to ``d + radius``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from idweave.llm import ragged

# Edge keys are encoded as parent * _NUM_DISTANCES + distance.
_NUM_DISTANCES = 65

# Maximum number of (query, node) pairs processed per batch; bounds memory use during a search.
_VISIT_BATCH_SIZE = 1 << 15


def hamming(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between signed 64-bit values."""
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def build(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one tree per list of distinct values, rooted at the list's first value.

    Returns each value's parent index within its own list, or -1 for a root. All values descend
    one level per iteration, and the first value to reach an edge becomes that edge's child node.
    """
    roots = offsets[ragged.parent_indices(offsets)]
    parents = np.full(len(values), -1, np.int32)
    pending = np.flatnonzero(np.arange(len(values)) != roots)
    nodes = roots[pending]
    while len(pending):
        edges = nodes * _NUM_DISTANCES + hamming(values[pending], values[nodes])
        _, first_indices, edge_indices = np.unique(
            edges, return_index=True, return_inverse=True
        )
        children = pending[first_indices]
        parents[children] = nodes[first_indices] - roots[children]
        still_pending = pending != children[edge_indices]
        pending = pending[still_pending]
        nodes = children[edge_indices][still_pending]
    return parents


def search(
    values: np.ndarray,
    parents: np.ndarray,
    offsets: np.ndarray,
    queries: np.ndarray,
    tree_indices: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search tree ``tree_indices[i]`` for values within ``radius`` of ``queries[i]``.

    Yields batches of matches as parallel arrays of query indices and value indices.
    """
    children = np.flatnonzero(parents >= 0)
    parent_nodes = (offsets[ragged.parent_indices(offsets)] + parents)[children]
    edges = parent_nodes * _NUM_DISTANCES + hamming(
        values[children], values[parent_nodes]
    )
    sort_order = np.argsort(edges)
    edges = edges[sort_order]
    children = children[sort_order]

    stack = [(np.arange(len(queries)), offsets[tree_indices])]
    while stack:
        query_indices, nodes = stack.pop()
        if len(query_indices) > _VISIT_BATCH_SIZE:
            stack.append((query_indices[_VISIT_BATCH_SIZE:], nodes[_VISIT_BATCH_SIZE:]))
            query_indices = query_indices[:_VISIT_BATCH_SIZE]
            nodes = nodes[:_VISIT_BATCH_SIZE]
        distance = hamming(queries[query_indices], values[nodes])
        yield query_indices[distance <= radius], nodes[distance <= radius]

        min_edge = nodes * _NUM_DISTANCES + np.maximum(distance - radius, 0)
        max_edge = nodes * _NUM_DISTANCES + np.minimum(
            distance + radius, _NUM_DISTANCES - 1
        )
        starts = np.searchsorted(edges, min_edge)
        counts = np.searchsorted(edges, max_edge, side="right") - starts
        if counts.any():
            stack.append(
                (
                    np.repeat(query_indices, counts),
                    children[ragged.concat_ranges(starts, counts)],
                )
            )
