"""Regression forests for bounded samples, grown and applied with NumPy inside Spark tasks.

All trees of one call grow level by level together, so that small samples don't pay
for each tree on its own.  Trees have no depth limit: a node is split until its
values are equal or its rows can't be told apart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Nodes of all trees in one table.

    An inner node sends a row to ``left`` if its ``feature`` is at most ``number``, else to the node
    after ``left``.  A leaf has the feature -1 and its prediction as ``number``.
    """

    roots: np.ndarray
    feature: np.ndarray
    number: np.ndarray
    left: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Mean of the trees' predictions for each row."""
        node, row = np.repeat(self.roots, len(x)), np.tile(np.arange(len(x)), len(self.roots))
        moving = np.arange(len(node))
        while len(moving):
            at = node[moving]
            inner = self.feature[at] >= 0
            moving, at = moving[inner], at[inner]
            node[moving] = self.left[at] + (x[row[moving], self.feature[at]] > self.number[at])
        return np.bincount(row, self.number[node], len(x)) / len(self.roots)  # adds tree by tree, however many rows there are


def join_forests(forests: list[Forest]) -> Forest:
    """One forest with the trees of all."""
    shifts = np.cumsum([0] + [len(f.feature) for f in forests[:-1]])
    return Forest(
        np.concatenate([f.roots + s for f, s in zip(forests, shifts)]), np.concatenate([f.feature for f in forests]),
        np.concatenate([f.number for f in forests]), np.concatenate([f.left + np.int32(s) for f, s in zip(forests, shifts)]),
    )


class _Draws:
    """The draws of all trees in the order of each feature's values, node by node.

    They are sorted once.  A split puts the draws of all left children before those of
    all right ones and keeps their order, so that no level has to sort again.
    """

    def __init__(self, x: np.ndarray, rows: np.ndarray):
        self.values = [np.unique(c) for c in x.T]
        self.size, shape = rows.size, (x.shape[1], rows.size)
        self.order, self.rank = np.empty(shape, np.intp), np.empty(shape, np.min_scalar_type(len(x)))
        self.spare = np.empty_like(self.order), np.empty_like(self.rank)
        first = rows.shape[1] * np.arange(len(rows))[:, None]
        for f, values in enumerate(self.values):
            rank = np.searchsorted(values, x[:, f]).astype(self.rank.dtype)[rows]
            self.order[f] = (np.argsort(rank, axis=1, kind="stable") + first).ravel()
            self.rank[f] = rank.ravel()[self.order[f]]

    def best_splits(self, error: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each node the feature and the last place on the left of its best split, and the fall of the squared error.

        ``error`` is each draw's distance from the mean of its node.
        """
        ends = np.cumsum(sizes)
        starts, of = ends - sizes, np.repeat(np.arange(len(sizes)), sizes)
        left = np.arange(1, self.size + 1) - starts[of]
        share = 1 / left + 1 / np.maximum(sizes[of] - left, 1)
        share[ends - 1] = 0
        fall, most, best = np.empty(self.size), np.zeros(self.size), np.zeros(self.size, np.int16)
        better, next_differs = np.empty(self.size, bool), np.zeros(self.size, bool)
        for f in range(len(self.order)):
            order, rank = self.order[f, : self.size], self.rank[f, : self.size]
            error.take(order, out=fall, mode="clip")
            np.add.accumulate(fall, out=fall)
            np.multiply(fall, fall, out=fall)
            np.multiply(fall, share, out=fall)
            np.not_equal(rank[1:], rank[:-1], out=next_differs[:-1])
            np.multiply(fall, next_differs, out=fall)
            np.multiply(share, 1 - 1e-9, out=share)  # of equal splits the one by the first feature counts
            np.greater(fall, most, out=better)
            np.copyto(best, f, where=better)
            np.maximum(fall, most, out=most)
        top = np.maximum.reduceat(most, starts)
        found = np.flatnonzero(most == top[of])[::-1]
        last = np.empty(len(sizes), np.intp)
        last[of[found]] = found  # of equal places the first
        return best[last], last, top

    def halfway(self, feature: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The numbers halfway from a feature's values at these places to its next larger ones."""
        at = np.cumsum([0] + [len(v) for v in self.values])[feature] + self.rank[feature, last]
        values = np.concatenate(self.values)
        return (values[at] + values[at + 1]) / 2

    def keep(self, side: np.ndarray) -> None:
        """Keep the draws whose ``side`` is 1 or 2, those with 1 first."""
        size = np.count_nonzero(side)
        for f in range(len(self.order)):
            to = side.take(self.order[f, : self.size])
            kept = np.concatenate([(to == 1).nonzero()[0], (to == 2).nonzero()[0]])
            for old, new in zip((self.order, self.rank), self.spare):
                old[f].take(kept, out=new[f, :size], mode="clip")
        (self.order, self.rank), self.spare, self.size = self.spare, (self.order, self.rank), size


def grow_forest(x: np.ndarray, y: np.ndarray, seeds: list[list[int]], draws: int) -> Forest:
    """One tree for each seed, on ``draws`` rows drawn with replacement; all features compete at every node."""
    rows = np.array([np.random.default_rng(s).integers(0, len(x), draws) for s in seeds])
    drawn, centre = _Draws(x, rows), float(y.mean())
    value = y[rows.ravel()] - centre
    feature, number, left = np.full(2 * rows.size, -1, np.int16), np.empty(2 * rows.size), np.zeros(2 * rows.size, np.int32)
    number[: len(seeds)] = value.reshape(rows.shape).mean(axis=1)
    nodes, sizes, used = np.arange(len(seeds)), np.full(len(seeds), draws), len(seeds)  # of this level, their draws, nodes so far
    error, side = np.empty(rows.size), np.zeros(rows.size, np.int8)
    while x.shape[1] and len(nodes):
        draw, of = drawn.order[0, : drawn.size], np.repeat(np.arange(len(nodes)), sizes)
        starts = np.cumsum(sizes) - sizes
        error[draw] = value[draw] - number[nodes][of]
        best, last, fall = drawn.best_splits(error, sizes)
        split = fall > 1e-10 * np.add.reduceat(error[draw] ** 2, starts)
        best, last = np.where(split, best, 0), np.where(split, last, starts)

        draw = drawn.order[best[of], np.arange(drawn.size)]
        parts, inside = np.column_stack([starts, last + 1]).ravel(), value[draw]
        least, largest, total = (f.reduceat(inside, parts).reshape(-1, 2) for f in (np.minimum, np.maximum, np.add))
        size = np.column_stack([last + 1 - starts, starts + sizes - last - 1])
        children = used + 2 * (np.cumsum(split) - split)[:, None] + np.arange(2)
        at, below = nodes[split], children[split]
        feature[at], number[at], left[at] = best[split], drawn.halfway(best[split], last[split]) - centre, below[:, 0]
        number[below] = (total / size)[split]
        used += below.size

        grows = split[:, None] & (least < largest)  # a child whose values are all equal is a leaf
        right = (np.arange(drawn.size) > last[of]).astype(np.int8)
        side[:] = 0
        side[draw] = grows[of, right] * (1 + right)
        drawn.keep(side)
        nodes, sizes = (np.concatenate([t[grows[:, s], s] for s in (0, 1)]) for t in (children, size))
    return Forest(np.arange(len(seeds)), feature[:used].copy(), number[:used] + centre, left[:used].copy())
