"""Hierarchical k-means tree for assigning vectors to leaves and probing leaves in best-bin-first order."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log, sqrt

import numpy as np

_KMEANS_ITERATIONS = 12


def _assign_clusters(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (vectors @ centres.T - 0.5 * (centres**2).sum(axis=1)).argmax(axis=1)


def _run_kmeans(
    vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run Lloyd's algorithm from distinct initial vectors and return the row indices of each non-empty cluster."""
    _, unique_rows = np.unique(
        vectors @ rng.normal(size=vectors.shape[1]), return_index=True
    )
    centres = vectors[
        rng.choice(unique_rows, min(num_clusters, len(unique_rows)), replace=False)
    ]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _assign_clusters(vectors, centres)
        clusters = [
            np.flatnonzero(assignments == cluster_id)
            for cluster_id in np.unique(assignments)
        ]
        centres = np.array([vectors[rows].mean(axis=0) for rows in clusters])
    return clusters


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree rooted at node 0. ``children[n]`` holds the child ids of node n and is empty for a leaf.

    ``reach`` is the expected margin by which a node's best vector outscores its centre, for a unit-norm query.
    """

    centres: np.ndarray
    reach: np.ndarray
    children: list[range]

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_rows: float) -> "KMeansTree":
        """Recursively split the sample until each leaf has at most ``leaf_rows`` rows or only identical vectors."""
        rng = np.random.default_rng(0)
        node_rows = [np.arange(len(sample))]
        centres = []
        reach = []
        children = []
        for rows in node_rows:
            vectors = sample[rows]
            centres.append(vectors.mean(axis=0))
            reach.append(sqrt(2 * log(len(rows)) * vectors.var(axis=0).mean()))
            num_clusters = min(branching, ceil(len(rows) / leaf_rows))
            clusters = (
                _run_kmeans(vectors, num_clusters, rng) if num_clusters > 1 else []
            )
            clusters = clusters if len(clusters) > 1 else []
            children.append(range(len(node_rows), len(node_rows) + len(clusters)))
            node_rows.extend(rows[cluster] for cluster in clusters)
        return cls(np.array(centres), np.array(reach), children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int64)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if children := self.children[node]:
                assignments = _assign_clusters(
                    vectors[rows], self.centres[children.start : children.stop]
                )
                stack += [
                    (children[child], rows[assignments == child])
                    for child in np.unique(assignments)
                ]
            else:
                leaves[rows] = node
        return leaves

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield leaves best bin first, using a priority queue of unexplored branches ordered by expected best score."""
        query_norm = float(np.linalg.norm(query))
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if children := self.children[node]:
                rows = slice(children.start, children.stop)
                for score, child in zip(
                    (
                        self.centres[rows] @ query + query_norm * self.reach[rows]
                    ).tolist(),
                    children,
                ):
                    heapq.heappush(queue, (-score, child))
            else:
                yield node
