"""Exact search for the largest inner products with sparse integer vectors.

A ball tree parts the vectors in two again and again.  Each node keeps the centroid of its
vectors and the radius around it that holds them all, so for any query q

    q * x  <=  q * centroid + |q| * radius

holds for each x in the node.  Values are never negative, so where the centroid is zero all
vectors are, and |q| needs only the columns of the centroid.  Nodes are visited from the highest bound down, until
the bound falls below the k-th best score found so far.  Bounds are rounded up by more
than doubles can be off; scores are exact integers.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np

LEAF_ROWS = 32
#: Relative error allowed for in squared distances and bounds; doubles stay far below it.
SLACK = 1e-9


@dataclass(frozen=True)
class SparseRows:
    """Rows of values >= 0 at some columns; ``bounds`` tells where each row begins (with the end of the last)."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> SparseRows:
        sizes = np.diff(self.bounds)[rows]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(bounds[-1]) + np.repeat(self.bounds[rows] - bounds[:-1], sizes)
        return SparseRows(bounds, self.columns[at], self.values[at])

    def dot(self, vector: np.ndarray, start: int, end: int) -> np.ndarray:
        """Inner products of rows ``start`` to ``end`` with a dense vector; rows may not be empty."""
        first = self.bounds[start]
        part = slice(first, self.bounds[end])
        return np.add.reduceat(self.values[part] * vector[self.columns[part]], self.bounds[start:end] - first)


@dataclass(frozen=True)
class Node:
    start: int
    end: int
    columns: np.ndarray = field(repr=False)   # of the centroid
    values: np.ndarray = field(repr=False)
    radius: float
    halves: tuple[Node, Node] | None

    def bound(self, query: np.ndarray) -> float:
        """No vector in the node has a larger inner product with ``query``."""
        part = query[self.columns]
        return (float(self.values @ part) + float(np.sqrt(part @ part)) * self.radius) * (1 + SLACK) + 1


class BallTree:
    """``ids`` break ties between equal scores; ``width`` is the number of columns.  Rows may not be empty."""

    def __init__(self, rows: SparseRows, ids: np.ndarray, width: int):
        order = np.arange(len(ids))
        self.rows, self.ids = rows, ids
        self._squares = np.add.reduceat(rows.values.astype(float) ** 2, rows.bounds[:-1]) if len(ids) else np.zeros(0)
        # Rows are put in the order of the leaves, so each node is one stretch of them.
        self.root = self._node(order, 0, width) if len(ids) else None
        self.rows, self.ids = rows.take(order), ids[order]

    def _node(self, order: np.ndarray, start: int, width: int) -> Node:
        """Node of the rows in ``order``, a view that is put in the order of the leaves below."""
        part, n = self.rows.take(order), len(order)
        squares = self._squares[order]
        centre = np.bincount(part.columns, part.values, width) / n
        square = centre @ centre
        apart = np.maximum(squares - 2 * part.dot(centre, 0, n) + square, 0)
        radius = float(np.sqrt(apart.max() + SLACK * (squares.max() + square)))
        halves = None
        if n > LEAF_ROWS and apart.max() > SLACK * squares.max():
            # Between the row farthest from the centre and the one farthest from that row.
            one = self._dense(part, int(apart.argmax()), width)
            other = self._dense(part, int((squares - 2 * part.dot(one, 0, n)).argmax()), width)
            along = part.dot(other - one, 0, n)
            ranked = np.argsort(along, kind="stable")
            order[:] = order[ranked]
            # Each row goes to the nearer of the two, but neither half gets less than an eighth.
            half = int(np.searchsorted(along[ranked], (other @ other - one @ one) / 2))
            half = min(max(half, n // 8), n - n // 8)
            halves = (self._node(order[:half], start, width), self._node(order[half:], start + half, width))
        columns = np.flatnonzero(centre)
        return Node(start, start + n, columns, centre[columns], radius, halves)

    @staticmethod
    def _dense(rows: SparseRows, row: int, width: int) -> np.ndarray:
        vector = np.zeros(width)
        part = slice(rows.bounds[row], rows.bounds[row + 1])
        vector[rows.columns[part]] = rows.values[part]
        return vector

    def search(self, query: np.ndarray, best: list[tuple[int, int]], k: int) -> int:
        """Merge this tree's rows into ``best``, a heap of at most k (score, -id) with score above 0.

        ``query`` is a dense integer vector.  Returns how many rows were scored.
        """
        if self.root is None:
            return 0
        weights = query.astype(float)
        waiting, scored = [(-self.root.bound(weights), 0, self.root)], 0
        while waiting:
            bound, _, node = heapq.heappop(waiting)
            if len(best) == k and -bound < best[0][0]:
                break
            if node.halves:
                for half in node.halves:
                    heapq.heappush(waiting, (-half.bound(weights), half.start, half))
                continue
            scores = self.rows.dot(query, node.start, node.end)
            scored += len(scores)
            least = best[0][0] if len(best) == k else 1
            for i in np.flatnonzero(scores >= least).tolist():
                found = (int(scores[i]), -int(self.ids[node.start + i]))
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
        return scored
