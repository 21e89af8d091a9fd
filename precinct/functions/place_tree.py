"""A search tree over places, for finding the nearest one to many points at once.

The tree is balanced: each level halves the places of every node, by x and y in turn, so
nodes need no pointers and a block of points goes down the levels together. A point
follows only nodes whose box begins no farther away than the farthest corner of the best
box, which keeps every nearest place and every tie.
"""

from __future__ import annotations

import numpy as np

LEAF = 16  # places in a leaf
_BLOCK = 20_000  # points that go down together


def halved(x: np.ndarray, y: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """The places listed in ``order`` as ``2^depth`` rows of near ones; its length is a multiple of that."""
    for level in range(depth):
        rows = order.reshape(1 << level, -1)
        order = np.take_along_axis(rows, np.argsort((y if level % 2 else x)[rows], 1, kind="stable"), 1)
    return order.reshape(1 << depth, -1)


class PlaceTree:
    def __init__(self, x: np.ndarray, y: np.ndarray, area: np.ndarray):
        """Takes at least one place; coordinates are finite."""
        depth = max(0, int(np.ceil(np.log2(len(x) / LEAF))))
        order = np.resize(np.arange(len(x)), LEAF << depth)  # repeated places fill the last leaves
        leaves = halved(x, y, order, depth)
        self._x, self._y, self._area = x[leaves], y[leaves], area[leaves]
        boxes = np.stack([self._x.min(1), self._x.max(1), self._y.min(1), self._y.max(1)])
        self._boxes = [boxes]  # from the leaves up to the root's children
        while boxes.shape[1] > 2:
            pairs = boxes.reshape(4, -1, 2)
            boxes = np.stack([pairs[0].min(1), pairs[1].max(1), pairs[2].min(1), pairs[3].max(1)])
            self._boxes.append(boxes)

    def nearest(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Area of the nearest place and the squared distance to it; of equally near ones the smallest area."""
        area, square = np.empty(len(x), self._area.dtype), np.empty(len(x))
        for a in range(0, len(x), _BLOCK):
            area[a:a + _BLOCK], square[a:a + _BLOCK] = self._search(x[a:a + _BLOCK], y[a:a + _BLOCK])
        return area, square

    def _search(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        point, node = np.arange(len(x)), np.zeros(len(x), np.int64)
        if self._boxes[0].shape[1] > 1:
            for boxes in reversed(self._boxes):
                point, node = np.repeat(point, 2), np.repeat(2 * node, 2)
                node[1::2] += 1
                x0, x1, y0, y1 = boxes[:, node]
                px, py = x[point], y[point]
                near = np.maximum(np.maximum(x0 - px, px - x1), 0) ** 2 + np.maximum(np.maximum(y0 - py, py - y1), 0) ** 2
                far = np.maximum(px - x0, x1 - px) ** 2 + np.maximum(py - y0, y1 - py) ** 2
                start = np.flatnonzero(np.diff(point, prepend=-1))
                kept = near <= np.minimum.reduceat(far, start)[point]
                point, node = point[kept], node[kept]
        square = (x[point, None] - self._x[node]) ** 2 + (y[point, None] - self._y[node]) ** 2
        start = np.flatnonzero(np.diff(point, prepend=-1))
        best = np.minimum.reduceat(square.min(1), start)
        tied = np.where(square == best[point, None], self._area[node], np.iinfo(self._area.dtype).max)
        return np.minimum.reduceat(tied.min(1), start), best
