"""Branch-and-bound maximum inner product search over a ball tree of integer vectors.

For a query q, <q, centre> + |q| radius is an upper bound on the score of any vector within
``radius`` of ``centre`` (Ram and Gray, 2012). A node is pruned for every query whose kth best score
already exceeds that bound.
"""

from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

NO_SCORE = np.iinfo(np.int64).min

# Relative tolerance added to the bounds, well above any floating-point rounding error.
_EPSILON = 1e-9
# Below this limit, doubles represent every integer partial sum exactly, and multiply much faster.
_EXACT_DOUBLE_LIMIT = 2.0**52


@dataclass(frozen=True)
class Ball:
    """A tree node covering ``vectors[start:stop]``, with two children unless it is a leaf."""

    start: int
    stop: int
    centre: np.ndarray
    radius: float
    longest: float
    halves: tuple["Ball", ...]


class BallTree:
    """A vector index built by recursive median splits along the axis between two distant points."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int):
        self.ids = ids.copy()
        self.vectors = vectors.astype(np.float64)
        self._leaf_size = leaf_size
        self.root = self._grow(0, len(ids))

    def _grow(self, start: int, stop: int) -> Ball:
        vectors = self.vectors[start:stop]
        centre = vectors.mean(axis=0)
        distances = _lengths(vectors - centre)
        children = ()
        if stop - start > self._leaf_size:
            pivot = vectors[distances.argmax()]
            order = np.argsort(
                vectors @ (vectors[_lengths(vectors - pivot).argmax()] - pivot)
            )
            vectors[:], self.ids[start:stop] = (
                vectors[order],
                self.ids[start:stop][order],
            )
            middle = (start + stop) // 2
            children = self._grow(start, middle), self._grow(middle, stop)
        return Ball(
            start, stop, centre, distances.max(), _lengths(vectors).max(), children
        )


class TreeSearch:
    """Top-k search of a ball tree for a batch of queries, excluding each query's own id.

    Attributes:
        scores: per-query scores, descending with ties broken by smaller id, padded with `NO_SCORE`.
        ids: the vector ids corresponding to those scores.
        scored: the number of inner products computed against the tree's vectors.
    """

    def __init__(
        self,
        tree: BallTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray,
    ):
        """Search for scores of at least ``min_scores``, the kth best scores from other trees."""
        self._tree = tree
        self._query_ids = query_ids
        self._floors = min_scores.copy()
        self._queries = queries.astype(np.float64)
        self._lengths = _lengths(self._queries)
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scored = 0
        self._first_leaf = np.zeros(len(queries), np.int64)
        self._dive(tree.root, np.arange(len(queries)))
        self._best_first()

    def _dive(self, node: Ball, query_idx: np.ndarray) -> None:
        """Descend greedily by upper bound to one leaf per query, for an early pruning threshold."""
        if not node.halves:
            self._first_leaf[query_idx] = node.start
            self._scan(
                node, self._within_reach(query_idx, self._bounds(node, query_idx))
            )
        elif len(query_idx):
            left, right = node.halves
            left_mask = self._bounds(left, query_idx) >= self._bounds(right, query_idx)
            self._dive(left, query_idx[left_mask])
            self._dive(right, query_idx[~left_mask])

    def _best_first(self) -> None:
        """Visit nodes highest upper bound first, each for the queries it may still improve."""
        all_idx = np.arange(len(self._queries))
        heap = [
            (0.0, 0, self._tree.root, all_idx, self._bounds(self._tree.root, all_idx))
        ]
        while heap:
            _, _, node, query_idx, bounds = heappop(heap)
            query_idx = self._within_reach(query_idx, bounds)
            if not node.halves:
                self._scan(node, query_idx[self._first_leaf[query_idx] != node.start])
            elif len(query_idx):
                for child in node.halves:
                    bounds = self._bounds(child, query_idx)
                    heappush(
                        heap, (-bounds.max(), child.start, child, query_idx, bounds)
                    )

    def _bounds(self, node: Ball, query_idx: np.ndarray) -> np.ndarray:
        norms = self._lengths[query_idx]
        upper_bounds = self._queries[query_idx] @ node.centre + norms * node.radius
        return upper_bounds + _EPSILON * norms * node.longest

    def _within_reach(self, query_idx: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return query_idx[bounds >= self._floors[query_idx]]

    def _scan(self, leaf: Ball, query_idx: np.ndarray) -> None:
        leaf_slice = slice(leaf.start, leaf.stop)
        ids = self._tree.ids[leaf_slice]
        vectors = self._tree.vectors[leaf_slice]
        queries = self._queries[query_idx]
        if (
            self._lengths[query_idx].max(initial=0) * leaf.longest
            >= _EXACT_DOUBLE_LIMIT
        ):
            queries = queries.astype(np.int64)
            vectors = vectors.astype(np.int64)
        scores = (queries @ vectors.T).astype(np.int64)
        self.scored += scores.size
        is_candidate = (scores >= self._floors[query_idx, None]) & (
            ids != self._query_ids[query_idx, None]
        )
        has_candidate = is_candidate.any(axis=1)
        query_idx = query_idx[has_candidate]
        scores = np.where(is_candidate[has_candidate], scores[has_candidate], NO_SCORE)

        ids = np.hstack([self.ids[query_idx], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_idx], scores])
        top_k_idx = np.lexsort((ids, ~scores))[:, : self.scores.shape[1]]
        self.ids[query_idx] = np.take_along_axis(ids, top_k_idx, axis=1)
        self.scores[query_idx] = np.take_along_axis(scores, top_k_idx, axis=1)
        self._floors[query_idx] = np.maximum(
            self._floors[query_idx], self.scores[query_idx, -1]
        )


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
