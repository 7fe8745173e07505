"""Maximum inner-product search in one shard (Ram and Gray, "Maximum inner-product search using cone trees").

The score of any vector in a node is at most `dot(query, centre) + radius * norm(query)`. Queries
traverse the tree as a batch. Each query visits the child with the higher upper bound first and
prunes any node whose bound is below its current kth-best score.
"""

from __future__ import annotations

import numpy as np

LEAF_SIZE = 128
NO_SCORE = np.iinfo(np.int64).min

# Pad bounds by this fraction of the largest possible score to absorb floating-point rounding error.
_EPSILON = 1e-9
_MAX_SCORE = 2**63 - 2**40


class BallTreeNode:
    """A node of integer vectors and ids, split in half along the axis of greatest spread down to `LEAF_SIZE`."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.centre = vectors.mean(0)
        distances = np.linalg.norm(vectors - self.centre, axis=1)
        self.radius = distances.max() + _EPSILON * (
            distances.max() + np.linalg.norm(self.centre)
        )
        self.children: list[BallTreeNode] = []
        if len(ids) <= LEAF_SIZE:
            self.ids, self.vectors = ids, vectors
            return
        pivot_offsets = vectors - vectors[distances.argmax()].astype(float)
        split_axis = pivot_offsets[np.linalg.norm(pivot_offsets, axis=1).argmax()]
        halves = np.array_split(np.argsort(pivot_offsets @ split_axis), 2)
        self.children = [BallTreeNode(ids[half], vectors[half]) for half in halves]


class TopKSearch:
    """Tracks the running top-k `scores` and their `ids` for each query; ties go to the smaller id.

    `thresholds` are previously known kth-best scores; candidates scoring below them are pruned.
    """

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, thresholds: np.ndarray, k: int
    ):
        self.query_ids = query_ids
        self.queries = queries
        self.floors = np.maximum(thresholds, NO_SCORE + 1)
        self.lengths = np.linalg.norm(queries, axis=1)
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.products = 0

    def visit(self, node: BallTreeNode, active: np.ndarray | None = None) -> None:
        active = np.arange(len(self.queries)) if active is None else active
        active = active[self._bounds(node, active) >= self.floors[active]]
        if not len(active):
            return
        if not node.children:
            return self._scan(node, active)
        left, right = node.children
        left_first = self._bounds(left, active) >= self._bounds(right, active)
        self.visit(left, active[left_first])
        self.visit(right, active)
        self.visit(left, active[~left_first])

    def _bounds(self, node: BallTreeNode, active: np.ndarray) -> np.ndarray:
        return np.maximum(
            self.queries[active] @ node.centre + node.radius * self.lengths[active],
            -_MAX_SCORE,
        )

    def _scan(self, leaf: BallTreeNode, active: np.ndarray) -> None:
        scores = _inner_products(self.queries[active], leaf.vectors)
        self.products += scores.size
        scores[
            (self.query_ids[active, None] == leaf.ids)
            | (scores < self.floors[active, None])
        ] = NO_SCORE
        has_candidates = scores.max(1) > NO_SCORE
        active, scores = active[has_candidates], scores[has_candidates]
        ids = np.hstack([self.ids[active], np.broadcast_to(leaf.ids, scores.shape)])
        scores = np.hstack([self.scores[active], scores])
        top_k = np.lexsort([ids, ~scores])[:, : self.scores.shape[1]]
        self.scores[active], self.ids[active] = (
            np.take_along_axis(values, top_k, 1) for values in (scores, ids)
        )
        self.floors[active] = np.maximum(self.floors[active], self.scores[active, -1])


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, clamped near ±2**63, using floats if lossless and integers otherwise."""
    left = queries.astype(float)
    right = vectors.astype(float).T
    scores = left @ right
    if np.abs(left).max(initial=0) * np.abs(right).sum(0).max() < 2**53:
        return scores.astype(np.int64)
    clamped = np.sign(scores).astype(np.int64) * _MAX_SCORE
    return np.where(np.abs(scores) < _MAX_SCORE, queries @ vectors.T, clamped)
