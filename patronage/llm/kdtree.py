"""A KD-tree for maximum inner product search over the integer vectors of one shard."""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np

LEAF_ROWS = 128
NO_SCORE = np.iinfo(np.int64).min
NO_ID = np.iinfo(np.int64).max


class Node(NamedTuple):
    """A range of the tree's rows, their minimum bounding box, and zero or two children."""

    start: int
    end: int
    low: np.ndarray
    high: np.ndarray
    children: tuple[Node, ...]


class TopKHits:
    """The running top ``k`` hits per query, and the threshold that a new hit must beat.

    The threshold (``bar_scores``, ``bar_ids``) is the score and id of the k-th hit. It can be
    initialised from hits found in other shards.
    """

    def __init__(self, k: int, threshold_scores: np.ndarray, threshold_ids: np.ndarray):
        self.k = k
        self.bar_scores = threshold_scores.copy()
        self.bar_ids = threshold_ids.copy()
        self._hits = [np.zeros((3, 0), np.int64)]
        self._unranked = 0

    def offer(
        self,
        query_idx: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        allowed: np.ndarray,
    ) -> None:
        """Add the allowed entries of a query-by-id score matrix that beat the threshold."""
        threshold = self.bar_scores[query_idx, None]
        threshold_ids = self.bar_ids[query_idx, None]
        row, column = np.nonzero(
            allowed
            & ((scores > threshold) | (scores == threshold) & (ids < threshold_ids))
        )
        self._hits.append(np.stack([query_idx[row], ids[column], scores[row, column]]))
        self._unranked += len(row)
        if 2 * self._unranked >= self.k * len(self.bar_ids):
            self.ranked()

    def ranked(self) -> np.ndarray:
        """Return the query indices, ids and scores of the top hits, and update the thresholds."""
        hits = np.concatenate(self._hits, axis=1)
        hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
        ranks = np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0]) + 1
        query_idx, ids, scores = hits[:, ranks == self.k]
        self.bar_scores[query_idx], self.bar_ids[query_idx] = scores, ids
        self._hits, self._unranked = [hits[:, ranks <= self.k]], 0
        return self._hits[0]


def _inner_products(
    queries: np.ndarray, points: np.ndarray, max_abs_score: float
) -> np.ndarray:
    """Compute exact inner products, using faster floating point when it cannot lose precision."""
    if max_abs_score < 2.0**52:
        return (queries.astype(float) @ points.astype(float).T).astype(np.int64)
    return queries @ points.astype(np.int64).T


@dataclass(frozen=True)
class KdTree:
    """A KD-tree that stores its vectors and their ids in tree order."""

    ids: np.ndarray
    points: np.ndarray
    root: Node

    @classmethod
    def build(
        cls, ids: np.ndarray, points: np.ndarray, leaf_rows: int = LEAF_ROWS
    ) -> KdTree:
        """Split at the median of the widest dimension until no leaf exceeds ``leaf_rows``."""
        order = np.arange(len(ids))

        def build_node(start: int, end: int) -> Node:
            node_points = points[order[start:end]]
            low = node_points.min(axis=0).astype(float)
            high = node_points.max(axis=0).astype(float)
            if end - start <= leaf_rows:
                return Node(start, end, low, high, ())
            middle = (start + end) // 2
            split_order = np.argpartition(
                node_points[:, np.argmax(high - low)], middle - start
            )
            order[start:end] = order[start:end][split_order]
            return Node(
                start,
                end,
                low,
                high,
                (build_node(start, middle), build_node(middle, end)),
            )

        root = build_node(0, len(ids))
        compact_dtype = np.min_scalar_type(-1 - np.abs(points).max())
        return cls(ids[order], points[order].astype(compact_dtype), root)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, top_k: TopKHits
    ) -> int:
        """Update ``top_k`` with hits from this tree and return the number of pairs scored.

        Queries traverse the tree as a batch, visiting the node with the highest upper bound first.
        Each query prunes nodes whose bound is below its threshold and never matches its own id.
        """
        positive = np.maximum(queries, 0.0)
        negative = np.minimum(queries, 0.0)
        max_abs_score = (
            (positive - negative) @ np.maximum(self.root.high, -self.root.low)
        ).max()
        tolerance = max_abs_score * 1e-12
        num_scored = 0
        frontier = [
            (0.0, 0, self.root, np.arange(len(queries)), np.full(len(queries), np.inf))
        ]
        while frontier:
            *_, node, active, bounds = heappop(frontier)
            active = active[bounds + tolerance >= top_k.bar_scores[active]]
            if not len(active):
                continue
            for child in node.children:
                bounds = positive[active] @ child.high + negative[active] @ child.low
                heappush(frontier, (-bounds.max(), child.start, child, active, bounds))
            if not node.children:
                ids = self.ids[node.start : node.end]
                points = self.points[node.start : node.end]
                scores = _inner_products(queries[active], points, max_abs_score)
                top_k.offer(active, ids, scores, ids != query_ids[active, None])
                num_scored += scores.size
        return num_scored
