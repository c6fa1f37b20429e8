"""Hierarchical k-means tree for maximum inner product search using best-bin-first (Muja and Lowe, 2009)."""

import heapq
from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfmatch.llm.arrays import find_run_boundaries

LLOYD_ITERATIONS = 10

# Branches are ranked by the estimated score of their best members: this many standard deviations above the mean.
EXPLORATION_FACTOR = 2.0


@dataclass(frozen=True)
class TreeSettings:
    """Tree configuration. ``sample_size`` caps the vectors used to fit the top; ``leaf_size`` counts sampled vectors.

    Fitting runs in a single process and uses about 32 bytes per component: 130 MB by default at 64 dimensions.
    A leaf assigned over ``leaf_limit`` distinct vectors is split further, using about ``graft_sample_size`` of them.
    """

    sample_size: int = 65_536
    branching: int = 32
    leaf_size: int = 48
    shard_size: int = 8192
    seed: int = 0
    leaf_limit: int = 512
    graft_sample_size: int = 8192

    def __post_init__(self) -> None:
        sizes = (
            self.sample_size,
            self.leaf_size,
            self.shard_size,
            self.leaf_limit,
            self.graft_sample_size,
        )
        if min(sizes) < 1 or self.branching < 2:
            raise ValueError(
                f"a tree needs sizes from 1 and at least 2 branches: {self}"
            )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to rows of a float64 matrix, zero-padded or truncated to ``width``."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _group_by_label(
    members: np.ndarray, labels: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(labels, kind="stable")
    boundaries = find_run_boundaries(labels[order])
    return zip(
        labels[order][boundaries[:-1]].tolist(),
        np.split(members[order], boundaries[1:-1]),
    )


def _run_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Cluster points with Lloyd's algorithm, dropping empty clusters."""
    centroids = points[rng.choice(len(points), num_clusters, replace=False)]
    for _ in range(LLOYD_ITERATIONS):
        clusters = [
            cluster
            for _, cluster in _group_by_label(
                points, _nearest_centroids(points, centroids)
            )
        ]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree in breadth-first order. The children of node n are ``children[n]`` up to ``children[n + 1]``.

    ``spreads`` holds the standard deviation of each node's members along a typical direction.
    """

    centers: np.ndarray
    spreads: np.ndarray
    children: list[int]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_size: int, seed: int
    ) -> "KMeansTree":
        """Deduplicate the sample and split it until no leaf has more than ``leaf_size`` vectors."""
        rng = np.random.default_rng(seed)
        centroids, spreads, children = [], [], [1]
        queue = deque([(np.unique(sample, axis=0), 0.0)])
        while queue:
            points, parent_spread = queue.popleft()
            centroids.append(points.mean(axis=0))
            # Small samples give unreliable estimates, so smooth with the parent's spread as one extra observation.
            spreads.append(
                np.sqrt(points.var(axis=0).mean() + parent_spread**2 / len(points))
            )
            num_clusters = min(branching, -(-len(points) // leaf_size))
            clusters = (
                _run_kmeans(points, num_clusters, rng) if num_clusters > 1 else []
            )
            if len(clusters) > 1:
                queue.extend((cluster, spreads[-1]) for cluster in clusters)
            children.append(len(centroids) + len(queue))
        return cls(np.array(centroids), np.array(spreads), children)

    @classmethod
    def from_arrays(cls, arrays: Mapping[str, np.ndarray]) -> "KMeansTree":
        return cls(arrays["centers"], arrays["spreads"], arrays["children"].tolist())

    @property
    def leaf_count(self) -> int:
        return int(np.count_nonzero(np.diff(self.children) == 0))

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, members = stack.pop()
            start, end = self.children[node : node + 2]
            if start == end:
                leaves[members] = node
            else:
                stack.extend(
                    _group_by_label(
                        members,
                        start
                        + _nearest_centroids(vectors[members], self.centers[start:end]),
                    )
                )
        return leaves

    def promises(self, query: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the priority scores that ``best_bins`` uses to rank these nodes."""
        return (
            self.centers[nodes] @ query
            + EXPLORATION_FACTOR * np.linalg.norm(query) * self.spreads[nodes]
        )

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, keeping unexplored branches in a single priority queue."""
        exploration_weight = EXPLORATION_FACTOR * np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            node = heapq.heappop(queue)[1]
            start = self.children[node]
            end = self.children[node + 1]
            if start == end:
                yield node
            else:
                priorities = (
                    self.centers[start:end] @ query
                    + exploration_weight * self.spreads[start:end]
                )
                for branch in zip((-priorities).tolist(), range(start, end)):
                    heapq.heappush(queue, branch)
