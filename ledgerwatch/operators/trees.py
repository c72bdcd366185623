"""The array arithmetic of isolation trees (Liu, Ting and Zhou, 2008), as it runs inside a task.

The nodes of all n trees share one heap: the roots are the slots n to 2n - 1, and the children of
slot i are 2i and 2i + 1. Points are a matrix with a row per feature and a column per transaction.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# The code travels with each task, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sums this close, relative to their size, differ only by the order in which they were taken.
_EPSILON = 1e-10
# Path lengths are multiples of this, so that they add up to the same score in any order.
_PATH_LENGTH_RESOLUTION = 2.0**-38
# Points times trees handled at a time, so that the work arrays stay in the processor's cache.
_CELLS_PER_CHUNK = 12_000


def average_path_length(n_rows: np.ndarray) -> np.ndarray:
    """c(n): the splits that it takes, on average, to isolate one of n rows."""
    n = np.maximum(n_rows, 3)
    general = 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
    return np.where(n_rows > 2, general, n_rows == 2)


def to_feature_matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Arrow columns of features as a matrix of doubles."""
    return np.stack([np.asarray(column) for column in columns], dtype=np.float64)


class ForestArrays:
    """A forest as three arrays over the slots of its heap.

    Attributes:
        n_rows: training rows that reached the node; 0 where the slot holds no node.
        feature: number of the feature on which the node splits.
        threshold: points with a value up to this one go left; infinite unless the node splits.
    """

    def __init__(self, n_trees: int, depth: int) -> None:
        self.n_trees, self.depth = n_trees, depth
        n_slots = n_trees << (depth + 1)
        self.n_rows = np.zeros(n_slots, np.int32)
        self.feature = np.zeros(n_slots, np.int8)
        self.threshold = np.full(n_slots, np.inf)

    @classmethod
    def from_nodes(cls, nodes: pa.Table) -> ForestArrays:
        """Put a forest together from the :meth:`nodes` of all its trees."""
        tree, node, depth = (
            np.asarray(nodes[name]) for name in ("tree_id", "node_id", "depth")
        )
        trees = cls(int(tree.max(initial=-1)) + 1, int(depth.max(initial=0)))
        slots = ((trees.n_trees + tree - 1) << depth) + node + 1
        trees.n_rows[slots] = nodes["n_rows"]
        trees.feature[slots] = nodes["feature_no"]
        trees.threshold[slots] = nodes["cut"]
        return trees

    def nodes(self, which: slice = slice(None)) -> pa.Table:
        """One row per node of some trees. Within a tree, node i has children 2i + 1 and 2i + 2."""
        slots = np.union1d(self.level(0)[which], np.flatnonzero(self.n_rows)).astype(
            np.int32
        )
        depth = np.log2(slots // max(self.n_trees, 1)).astype(np.int32)
        columns = {
            "tree_id": (slots >> depth) - self.n_trees,
            "node_id": slots % (1 << depth) + (1 << depth) - 1,
            "depth": depth,
            "n_rows": self.n_rows[slots],
            "feature_no": self.feature[slots],
            "cut": self.threshold[slots],
        }
        return pa.table(columns)

    def level(self, depth: int) -> np.ndarray:
        """The slots at one depth, tree by tree."""
        return np.arange(self.n_trees << depth, self.n_trees << (depth + 1))

    @cached_property
    def usual_path(self) -> float:
        """The path length to be expected of a point about which nothing is known."""
        return float(average_path_length(self.n_rows[self.level(0)]).sum()) / max(
            self.n_trees, 1
        )

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Raw scores between -1 and 0; the lower, the fewer splits isolate the point."""
        if self.usual_path == 0:
            return np.full(points.shape[1], -0.5)
        total = np.zeros(points.shape[1])
        for *_, leaves in self._routes(points):
            total += self._paths.take(leaves).sum(axis=0)
        return -np.exp2(-total / self.n_trees / self.usual_path)

    def contributions(self, points: np.ndarray) -> np.ndarray:
        """How much each feature lengthens or shortens each point's mean path.

        A split changes the path to be expected, and its feature is credited with the change. A
        point's contributions therefore add up to its mean path minus :attr:`usual_path`.
        """
        credits = np.zeros(points.size)
        n_points = points.shape[1]
        for route in self._routes(points):
            for parent, child in pairwise(route):
                cells = self.feature.take(parent).astype(
                    np.intp
                ) * n_points + np.arange(n_points)
                change = self._paths.take(child) - self._paths.take(parent)
                np.add.at(credits, cells.ravel(), change.ravel())
        return credits.reshape(points.shape) / max(self.n_trees, 1)

    @cached_property
    def _paths(self) -> np.ndarray:
        """The path length to be expected at each slot. Slots below a leaf repeat the leaf's."""
        paths = np.zeros(len(self.n_rows))
        still_to_go = average_path_length(np.arange(self.n_rows.max() + 1))
        for depth in range(self.depth + 1):
            slots = self.level(depth)
            n_rows = self.n_rows[slots]
            paths[slots] = np.where(
                n_rows > 0, depth + still_to_go[n_rows], paths[slots >> 1]
            )
        return np.rint(paths / _PATH_LENGTH_RESOLUTION) * _PATH_LENGTH_RESOLUTION

    def _routes(self, points: np.ndarray) -> Iterator[list[np.ndarray]]:
        """For a few trees at a time, the slot of each (tree, point) at every depth."""
        n_points = points.shape[1]
        feature_start = self.feature.astype(np.intp) * n_points
        place = np.arange(n_points)
        step = max(_CELLS_PER_CHUNK // max(n_points, 1), 1)
        for first in range(0, self.n_trees, step):
            route = [self.level(0)[first : first + step, None]]
            for _ in range(self.depth):
                slot = route[-1]
                value = points.take(
                    feature_start.take(slot, mode="wrap") + place, mode="wrap"
                )
                route.append(
                    slot + slot + (value > self.threshold.take(slot, mode="wrap"))
                )
            yield route


class ForestBuilder:
    """Grows forests for one seed.

    The random choices belong to the slots and are made before any data is seen. Equal input thus
    gives equal trees in every task, and a slightly different input gives slightly different trees.

    Args:
        summed: the features that derive from sums, whose rounding errors must not cause a split.
            All others are compared exactly.
    """

    def __init__(
        self,
        seed: int,
        n_trees: int,
        sample_size: int,
        n_features: int,
        summed: Sequence[int] = (),
    ) -> None:
        self._seed, self._n_trees = seed, n_trees
        self._sample_size = sample_size
        self._n_features = n_features
        self._noise = _EPSILON * np.isin(np.arange(n_features), summed)

    def grow(
        self,
        pool: np.ndarray,
        n_total: int,
        which: slice = slice(None),
        usable: np.ndarray | None = None,
    ) -> ForestArrays:
        """Grow each tree from its own uniform sample of a table of ``n_total`` rows.

        Args:
            pool: the table's first rows in a random order, as many as the trees can draw together.
            which: the trees to grow, if other tasks grow the rest.
            usable: which pool rows may be used; a tree that drew another one goes without it.
        """
        trees = ForestArrays(
            self._n_trees, depth=math.ceil(math.log2(min(n_total, self._sample_size)))
        )
        slots = trees.level(0)[which]
        samples = self._samples(n_total, len(slots))
        kept = np.ones(samples.shape, bool) if usable is None else usable[samples]
        # The nodes of one level are `slots`; `members` lists the points of one after the other.
        members = samples[kept]
        trees.n_rows[slots] = sizes = kept.sum(axis=1)
        for _ in range(trees.depth):
            self._choose_splits(trees, pool, slots, members)
            splits = np.isfinite(trees.threshold[slots])
            members = members[splits.repeat(sizes)]
            slots = slots[splits]
            sizes = sizes[splits]
            values = _gather_split_values(pool, trees.feature[slots], sizes, members)
            right = values > trees.threshold[slots].repeat(sizes)
            n_right = np.add.reduceat(right, sizes.cumsum() - sizes, dtype=np.intp)
            members = np.concatenate(
                [members.compress(~right), members.compress(right)]
            )
            slots = np.concatenate([2 * slots, 2 * slots + 1])
            trees.n_rows[slots] = sizes = np.concatenate([sizes - n_right, n_right])
        return trees

    def _samples(self, n_total: int, n_trees: int) -> np.ndarray:
        """The pool rows of each tree.

        The trees draw row numbers from the whole table. Rows are interchangeable under a random
        order, so the distinct numbers drawn may stand for the first rows of such an order.
        """
        size = self._sample_size
        if n_total <= size:
            return np.tile(np.arange(n_total), (n_trees, 1))
        draw = np.random.default_rng([self._seed, 1]).choice
        drawn = [
            draw(n_total, size, replace=False, shuffle=False) for _ in range(n_trees)
        ]
        if n_total <= n_trees * size:
            return np.array(drawn)
        return np.unique(drawn, return_inverse=True)[1].reshape(n_trees, size)

    def _choose_splits(
        self,
        trees: ForestArrays,
        pool: np.ndarray,
        slots: np.ndarray,
        members: np.ndarray,
    ) -> None:
        """Split each node on the first feature, in its own random order, that varies within it."""
        feature_order, fraction = self._choices
        sizes = trees.n_rows[slots]
        undecided = sizes > 1
        for candidates in feature_order:
            members = members[undecided.repeat(sizes)]
            slots, sizes = slots[undecided], sizes[undecided]
            if len(slots) == 0:
                return
            values = _gather_split_values(pool, candidates[slots], sizes, members)
            starts = sizes.cumsum() - sizes
            low = np.minimum.reduceat(values, starts)
            high = np.maximum.reduceat(values, starts)
            undecided = high - low <= self._noise[candidates[slots]] * np.maximum(
                np.abs(high), 1
            )
            between = np.minimum(
                low + fraction[slots] * (high - low), np.nextafter(high, low)
            )
            trees.feature[slots] = candidates[slots]
            trees.threshold[slots] = np.where(undecided, np.inf, between)

    @cached_property
    def _choices(self) -> tuple[np.ndarray, np.ndarray]:
        """Per slot, the order in which it tries the features and how far into the range it cuts.

        Each tree's choices are uniform and independent. Across the trees, those for the same
        position are spread evenly (a Latin hypercube), so that no feature is neglected by chance.
        """
        random = np.random.default_rng([self._seed, 0])
        n_trees = self._n_trees
        by_level = [np.zeros(n_trees)]
        for depth in range(math.ceil(math.log2(self._sample_size))):
            by_level.append(
                random.random((n_trees, 1 << depth)).argsort(axis=0).ravel()
            )
        strata = np.concatenate(by_level)
        uniform = (strata + random.random(len(strata))) / n_trees
        first, fraction = np.divmod(uniform * self._n_features, 1)
        order = random.random((len(strata), self._n_features)).argsort().T
        return (order - order[0] + first.astype(int)) % self._n_features, fraction


def _gather_split_values(
    pool: np.ndarray, features: np.ndarray, sizes: np.ndarray, members: np.ndarray
) -> np.ndarray:
    """Each member's value of the feature that its node looks at."""
    return pool.take((features.astype(np.intp) * pool.shape[1]).repeat(sizes) + members)
