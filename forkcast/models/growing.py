"""Growing one regression tree on binned rows inside a task.

Forests and boosting need rules that MLlib's trees do not have: a least number of rows to split, a least gain in
summed loss, and a share of the features per tree. A row has a ``target`` and a ``weight``. A leaf's value is
``sum(target) / (sum(weight) + penalty)``, which is a weighted mean for a forest and a Newton step for boosting.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

NO_FEATURE, ALL_BINS = -1, 255
_EPSILON = 1e-9


class TraversalTable(NamedTuple):
    """A tree laid out for walking. Adding a row's bin to its node's ``step`` carries over into the right child."""

    step: np.ndarray
    offset: np.ndarray
    """How far the bin that a node tests lies from the row's first bin."""
    depth: int

    def leaves(self, cells: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The leaf of each row whose first bin is at one of ``starts`` in ``cells``."""
        node = np.zeros_like(starts)
        for _ in range(self.depth):
            places = _take_unchecked(self.offset, node)
            node = _take_unchecked(self.step, node)
            places += starts
            node += _take_unchecked(cells, places)
            node >>= 8
        return node


class Tree(NamedTuple):
    """Nodes level by level. A row goes left if its bin of ``feature`` is at most ``last_bin``."""

    feature: np.ndarray
    last_bin: np.ndarray
    value: np.ndarray
    gains: np.ndarray
    """The loss that the splits on each feature removed."""

    def routes(self, stride: int = 1) -> TraversalTable:
        """For cells in which a row's bins lie ``stride`` apart. A leaf leads to itself."""
        splits = self.feature != NO_FEATURE
        left = np.where(splits, 2 * np.cumsum(splits) - 1, np.arange(len(splits)))
        parents = np.flatnonzero(splits)
        deepest = len(splits) - 1
        depth = 0
        while deepest:
            deepest = parents[(deepest - 1) // 2]
            depth = depth + 1
        return TraversalTable(
            (left << 8) + (ALL_BINS - self.last_bin),
            splits * self.feature.astype(np.intp) * stride,
            depth,
        )

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """The leaf of each row. ``bins`` has a line per feature and a column per row."""
        return self.routes(bins.shape[1]).leaves(bins.ravel(), np.arange(bins.shape[1]))

    def predict(self, bins: np.ndarray) -> np.ndarray:
        return self.value.take(self.leaves(bins))


TREE_DTYPES = Tree(np.int16, np.uint8, np.float32, np.float64)


@dataclass(frozen=True)
class SplitRules:
    max_depth: int
    min_split_rows: int = 2
    min_leaf_rows: int = 1
    min_split_gain: float = 0.0
    """In loss summed over the node's rows."""
    features_per_split: int | None = None
    """How many of the tree's features are drawn as candidates at each node; by default all are."""
    penalty: float = 0.0

    def grow(
        self,
        bins: np.ndarray,
        target: np.ndarray,
        weight: np.ndarray,
        features: np.ndarray,
        draws: np.random.Generator,
    ) -> Tree:
        """The tree over ``features`` for the rows of positive weight."""
        rows = np.flatnonzero(weight)
        node = np.zeros_like(rows)
        gains = np.zeros(len(bins))
        levels = []
        least_rows = max(self.min_split_rows, 2 * self.min_leaf_rows)
        summed = [target, weight, None][: 3 if least_rows > 2 else 2]
        totals = np.array([[target[rows].sum()], [weight.sum()], [len(rows)]])[
            : len(summed)
        ]
        drawn = min(self.features_per_split or len(features), len(features))
        widths = bins.max(axis=1, initial=0).astype(np.intp) + 1
        above = None
        for depth in range(self.max_depth + 1):
            nodes = totals.shape[1]
            feature = np.full(nodes, NO_FEATURE)
            last_bin = np.full(nodes, ALL_BINS, np.uint8)
            levels.append(
                (feature, last_bin, totals[0] / (totals[1] + self.penalty + _EPSILON))
            )
            tried = np.flatnonzero((totals[2:] >= least_rows).all(axis=0))
            if depth == self.max_depth or not len(tried):
                break

            if drawn < len(features) or len(tried) < nodes:
                rows, node = _within(rows, node, tried, nodes)
                above = None
            if drawn < len(features):
                candidates = features[
                    np.argsort(draws.random((len(tried), len(features))))[:, :drawn].T
                ]
                left = _cumulative_histograms(
                    bins, widths, summed, rows, node, candidates, len(tried)
                )
            else:
                candidates = np.broadcast_to(features[:, None], (drawn, len(tried)))
                left = _child_cumulative_histograms(
                    bins, widths, summed, rows, node, features, len(tried), above
                )
            gain, candidate, cut, going_left = self._best_splits(left)

            split = np.flatnonzero(gain >= max(self.min_split_gain, _EPSILON))
            chosen = candidates[candidate[split], split]
            cut = cut[split]
            feature[tried[split]], last_bin[tried[split]] = chosen, cut
            gains += np.bincount(chosen, gain[split], len(gains))
            sides = np.stack((going_left, left[0][:, -1] - going_left), axis=2)
            totals = sides.take(split, axis=1).reshape(len(summed), -1)
            above = (
                [sums.take(split, axis=2) for sums in left]
                if drawn == len(features)
                else None
            )
            rows, node = _within(rows, node, split, len(tried))
            node = 2 * node + (
                _bins_by_node(bins, chosen, rows, node)
                > _take_unchecked(cut.astype(np.uint8), node)
            )
        parts = *(np.concatenate(part) for part in zip(*levels)), gains
        return Tree(*(part.astype(kind) for part, kind in zip(parts, TREE_DTYPES)))

    def _merit(self, sums: np.ndarray) -> np.ndarray:
        return np.square(sums[0]) / (sums[1] + (self.penalty + _EPSILON))

    def _best_splits(self, left: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """For each node, the gain, candidate, last left bin and left sums of its best split."""
        whole = left[0][:, -1]
        best = np.zeros(whole.shape[1])
        going_left = np.zeros_like(whole)
        candidate, cut = np.zeros((2, len(best)), np.intp)
        for place, sums in enumerate(left):
            right = sums[:, -1:] - sums
            merit = self._merit(sums) + self._merit(right)
            if len(sums) > 2:
                merit *= np.minimum(sums[2], right[2]) >= self.min_leaf_rows
            better = np.flatnonzero(merit.max(axis=0) > best)
            cuts = merit.take(better, axis=1).argmax(axis=0)
            best[better], going_left[:, better] = (
                merit[cuts, better],
                sums[:, cuts, better],
            )
            candidate[better], cut[better] = place, cuts
        return (best - self._merit(whole)) / 2, candidate, cut, going_left


def _take_unchecked(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``values[places]`` for places known to be in range, where wrapping is much faster than checking."""
    return values.take(places, mode="wrap")


def _bins_by_node(
    bins: np.ndarray, features: np.ndarray, rows: np.ndarray, node: np.ndarray
) -> np.ndarray:
    """Each row's bin of the feature that its node has in ``features``."""
    places = _take_unchecked(features * bins.shape[1], node)
    places += rows
    return _take_unchecked(bins.ravel(), places)


def _within(
    rows: np.ndarray, node: np.ndarray, kept: np.ndarray, nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """The rows in the ``kept`` nodes, with those nodes numbered anew."""
    if len(kept) == nodes:
        return rows, node
    numbers = np.full(nodes, -1)
    numbers[kept] = np.arange(len(kept))
    node = _take_unchecked(numbers, node)
    inside = np.flatnonzero(node >= 0)
    return _take_unchecked(rows, inside), _take_unchecked(node, inside)


def _cumulative_histograms(
    bins: np.ndarray,
    widths: np.ndarray,
    summed: list,
    rows: np.ndarray,
    node: np.ndarray,
    candidates: np.ndarray,
    nodes: int,
) -> list[np.ndarray]:
    """For each candidate: each of ``summed``, or the row count for None, up to and including each bin, by node.

    A candidate is one feature for all nodes, or a feature for each. ``widths`` has each feature's number of bins.
    """
    values = [
        None if column is None else _take_unchecked(column, rows) for column in summed
    ]
    found = []
    cell = np.empty_like(node)
    for feature in candidates:
        own_bins = (
            _bins_by_node(bins, feature, rows, node)
            if feature.ndim
            else _take_unchecked(bins[feature], rows)
        )
        np.multiply(own_bins, np.intp(nodes), out=cell)
        cell += node
        sums = np.empty((len(summed), widths[feature].max(), nodes))
        for column, out in zip(values, sums):
            np.bincount(cell, column, out.size).reshape(out.shape).cumsum(
                axis=0, out=out
            )
        found.append(sums)
    return found


def _child_cumulative_histograms(
    bins: np.ndarray,
    widths: np.ndarray,
    summed: list,
    rows: np.ndarray,
    node: np.ndarray,
    features: np.ndarray,
    nodes: int,
    parents: list[np.ndarray] | None,
) -> list[np.ndarray]:
    """Given the sums of the ``parents``, only the smaller child of each is counted. The other is the difference."""
    if parents is None:
        return _cumulative_histograms(bins, widths, summed, rows, node, features, nodes)
    smaller = np.arange(0, nodes, 2) + np.bincount(node, minlength=nodes).reshape(
        -1, 2
    ).argmin(axis=1)
    counted = _cumulative_histograms(
        bins,
        widths,
        summed,
        *_within(rows, node, smaller, nodes),
        features,
        len(smaller)
    )
    in_order = np.argsort(np.concatenate((smaller, smaller ^ 1)))
    return [
        np.dstack((own, both - own)).take(in_order, axis=2)
        for own, both in zip(counted, parents)
    ]
