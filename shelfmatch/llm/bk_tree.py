"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), vectorized across many trees.

A node has at most one child per Hamming distance, and that child's entire subtree lies at exactly that
distance from the node. By the triangle inequality, a query at distance d from the node can have
matches within radius r only under the edges from d - r to d + r.

A tree is stored as two parallel arrays: ``nodes``, with the root first, and ``edges``, which encodes for
each node the index of its parent times ``NUM_DISTANCES`` plus the distance to that parent.
"""

import numpy as np

from shelfmatch.llm.arrays import ranges

NUM_DISTANCES = 65
ROOT = -1


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_trees(nodes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the edges of the trees delimited by ``offsets``. Each iteration adds one level to every tree."""
    roots = np.repeat(offsets[:-1], np.diff(offsets))
    edges = np.full(len(nodes), ROOT, np.int32)
    pending = np.flatnonzero(roots != np.arange(len(nodes)))
    parents = roots[pending]
    while len(pending):
        candidate_edges = parents * NUM_DISTANCES + hamming_distance(
            nodes[pending], nodes[parents]
        )
        unique_edges, first_idx, inverse_idx = np.unique(
            candidate_edges, return_index=True, return_inverse=True
        )
        children = pending[first_idx]
        edges[children] = unique_edges - roots[children] * NUM_DISTANCES
        still_pending = children[inverse_idx] != pending
        pending = pending[still_pending]
        parents = children[inverse_idx][still_pending]
    return edges


class Forest:
    """A collection of BK-trees indexed for radius search."""

    def __init__(
        self, nodes: np.ndarray, edges: np.ndarray, offsets: np.ndarray
    ) -> None:
        self.nodes = nodes
        labels = np.where(
            edges == ROOT,
            ROOT,
            edges + np.repeat(offsets[:-1], np.diff(offsets)) * NUM_DISTANCES,
        )
        self._children = np.argsort(labels)
        self._labels = labels[self._children]

    def within(
        self, queries: np.ndarray, roots: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each query with every node within Hamming distance ``radius`` in the tree under its root."""
        matched_queries = [queries[:0]]
        matched_nodes = [queries[:0]]
        frontier = roots
        while len(frontier):
            distances = hamming_distance(queries, self.nodes[frontier])
            matched_queries.append(queries[distances <= radius])
            matched_nodes.append(self.nodes[frontier[distances <= radius]])
            min_dist = np.maximum(distances - radius, 0)
            max_dist = np.minimum(distances + radius, NUM_DISTANCES - 1)
            starts = np.searchsorted(self._labels, frontier * NUM_DISTANCES + min_dist)
            counts = (
                np.searchsorted(
                    self._labels, frontier * NUM_DISTANCES + max_dist, "right"
                )
                - starts
            )
            queries = np.repeat(queries, counts)
            frontier = self._children[ranges(starts, counts)]
        return np.concatenate(matched_queries), np.concatenate(matched_nodes)
