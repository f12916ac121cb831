"""A hierarchical k-means tree with best-bin-first search (Muja and Lowe, 2009)."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from riskframe.llm.arrays import group_indices_by_key

_ITERATIONS = 12


@dataclass(frozen=True, eq=False)
class Branch:
    """An internal node. Each child is a `Branch` or a leaf id, and has an entry in `centres` and `reach`.

    `reach` estimates how much higher a child's best leaf scores than its centroid for a unit-norm query. This makes
    nodes at different depths comparable in a single priority queue.
    """

    centres: np.ndarray
    reach: np.ndarray
    children: list["Branch | int"]


class KMeansTree:
    """Recursively clusters `sample` with k-means into leaves of at most `leaf_size` vectors.

    Each node has up to `branching` children. Identical vectors cannot be split, so their leaf may exceed `leaf_size`.
    """

    def __init__(self, sample: np.ndarray, branching: int, leaf_size: int, seed: int):
        if branching < 2 or leaf_size < 1:
            raise ValueError("branching must be at least 2, and leaf_size at least 1")
        rng, leaves = np.random.default_rng(seed), []

        def build_subtree(vectors: np.ndarray) -> Branch | int:
            k = min(branching, math.ceil(len(vectors) / leaf_size))
            centroids, clusters = (
                _fit_kmeans(vectors, k, rng) if k > 1 else (None, [vectors])
            )
            if len(clusters) == 1:
                leaves.append(vectors.mean(axis=0))
                return len(leaves) - 1
            children, margins = [], []
            for centroid, cluster in zip(centroids, clusters):
                start = len(leaves)
                children.append(build_subtree(cluster))
                margins.append(
                    math.sqrt(
                        2
                        * math.log(len(leaves) - start)
                        * np.mean((leaves[start:] - centroid) ** 2)
                    )
                )
            return Branch(centroids, np.array(margins), children)

        self.root = build_subtree(sample)
        self.leaf_count = len(leaves)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id, found by descending to the nearest centroid at every level."""
        leaf_ids = np.zeros(len(vectors), np.int32)
        stack = [(self.root, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if isinstance(node, Branch):
                nearest = _nearest_centroids(vectors[rows], node.centres)
                stack += [
                    (node.children[child], rows[indices])
                    for child, indices in group_indices_by_key(nearest)
                ]
            else:
                leaf_ids[rows] = node
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield leaf ids in best-bin-first order, prioritised by estimated inner product with `query`."""
        query_norm = np.linalg.norm(query)
        heap = [(0.0, 0, self.root)]
        tiebreaker = 0
        while heap:
            *_, node = heapq.heappop(heap)
            if not isinstance(node, Branch):
                yield node
                continue
            for score, child in zip(
                (node.centres @ query + query_norm * node.reach).tolist(), node.children
            ):
                tiebreaker += 1
                heapq.heappush(heap, (-score, tiebreaker, child))


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)


def _fit_kmeans(
    vectors: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Run Lloyd's algorithm with k-means++ seeding, returning the centroids and vectors of the non-empty clusters."""
    seeds = [vectors[rng.integers(len(vectors))]]
    sq_distances = ((vectors - seeds[0]) ** 2).sum(axis=1)
    while len(seeds) < k and sq_distances.any():
        seeds.append(
            vectors[rng.choice(len(vectors), p=sq_distances / sq_distances.sum())]
        )
        sq_distances = np.minimum(
            sq_distances, ((vectors - seeds[-1]) ** 2).sum(axis=1)
        )
    centroids = np.array(seeds)
    for _ in range(_ITERATIONS):
        clusters = [
            vectors[indices]
            for _, indices in group_indices_by_key(
                _nearest_centroids(vectors, centroids)
            )
        ]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return centroids, clusters
