"""NumPy routines for a classification tree whose subtrees are grown in separate tasks.

Examples are stored as a byte matrix with one row of bin indices per feature and a final row of labels. Nodes are the
rows of a matrix with ``NODE_COLUMNS``. The root is node 1 and the children of node ``n`` are ``2n`` and ``2n + 1``, so
subtrees can be merged regardless of which task grew them. Binning, splitting and pruning follow the same rules as for
small datasets.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from forkcast.models.growing import ALL_BINS, NO_FEATURE, Tree

NODE_COLUMNS = ("number", "feature", "last_bin", "zeros", "ones")
NUMBER = 0
FEATURE = 1
LAST_BIN = 2
COUNTS = slice(3, 5)


def equal_frequency_cuts(column: np.ndarray, max_bins: int) -> np.ndarray:
    """Return cut points between distinct values, each as close as possible to the next evenly spaced quantile."""
    distinct, counts = np.unique(column, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= max_bins:
        return midpoints
    cumulative_counts = np.cumsum(counts)
    cut_indices = []
    for i, mid_count in enumerate((cumulative_counts[:-1] + cumulative_counts[1:]) / 2):
        if mid_count > (len(cut_indices) + 1) * len(column) / max_bins:
            cut_indices.append(i)
    return midpoints[cut_indices]


def make_leaf_nodes(node_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            node_ids,
            np.full(len(node_ids), NO_FEATURE),
            np.full(len(node_ids), ALL_BINS),
            counts,
        ]
    )


@dataclass(frozen=True)
class BranchRules:
    impurity: str
    max_depth: int
    min_split_rows: int
    min_leaf_rows: int
    widths: tuple[int, ...]
    """Number of bins per feature."""

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        counts = nodes[:, COUNTS]
        within_depth_limit = nodes[:, NUMBER] < 1 << self.max_depth
        return (
            within_depth_limit
            & counts.all(axis=1)
            & (counts.sum(axis=1) >= 2 * self.min_leaf_rows)
        )

    def histograms(
        self, examples: np.ndarray, node_idx: np.ndarray, num_nodes: int
    ) -> Iterator[np.ndarray]:
        """Yield one histogram per feature, counting examples by bin, node and label."""
        node_label_idx = 2 * node_idx + examples[-1]
        for bins, num_bins in zip(examples, self.widths):
            yield np.bincount(
                bins * np.intp(2 * num_nodes) + node_label_idx,
                minlength=num_bins * 2 * num_nodes,
            ).reshape(num_bins, num_nodes, 2)

    def split(
        self, nodes: np.ndarray, histograms: Iterable[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes updated with their best splits, and the resulting children. Ties go to the first split."""
        nodes, parent_counts = nodes.copy(), nodes[:, COUNTS]
        best_gain = np.zeros(len(nodes))
        best_left_counts = np.zeros_like(parent_counts)
        parent_size = parent_counts.sum(axis=1)
        for feature, histogram in enumerate(histograms):
            left_counts = histogram.cumsum(axis=0)
            gain = self._impurity(parent_counts)
            for child_counts in (left_counts, parent_counts - left_counts):
                child_size = child_counts[..., 0] + child_counts[..., 1]
                gain = np.where(
                    child_size >= self.min_leaf_rows,
                    gain - child_size / parent_size * self._impurity(child_counts),
                    -np.inf,
                )
            improved = np.flatnonzero(gain.max(axis=0) > best_gain)
            split_bins = gain[:, improved].argmax(axis=0)
            best_gain[improved], best_left_counts[improved] = (
                gain[split_bins, improved],
                left_counts[split_bins, improved],
            )
            nodes[improved, FEATURE], nodes[improved, LAST_BIN] = feature, split_bins
        child_ids = 2 * nodes[best_gain > 0, NUMBER, None] + np.arange(2)
        return nodes, make_leaf_nodes(
            child_ids.ravel(),
            np.hstack([best_left_counts, parent_counts - best_left_counts])[
                best_gain > 0
            ].reshape(-1, 2),
        )

    def grow(self, examples: np.ndarray, root_id: int) -> np.ndarray:
        """Grow the subtree rooted at ``root_id`` from the examples that reach it, and return all its nodes."""
        level = make_leaf_nodes(
            np.array([root_id]), np.bincount(examples[-1], minlength=2)[None]
        )
        node_idx, finished_nodes = np.zeros(examples.shape[1], np.intp), []
        while (splittable := self.may_split(level)).any():
            examples, node_idx = filter_by_nodes(examples, node_idx, splittable)
            evaluated_nodes, children = self.split(
                level[splittable], self.histograms(examples, node_idx, splittable.sum())
            )
            finished_nodes += [level[~splittable], evaluated_nodes]
            is_split = evaluated_nodes[:, FEATURE] != NO_FEATURE
            examples, node_idx = filter_by_nodes(examples, node_idx, is_split)
            feature, last_bin = (
                evaluated_nodes[is_split, column].take(node_idx)
                for column in (FEATURE, LAST_BIN)
            )
            level, node_idx = children, 2 * node_idx + (
                examples[feature, np.arange(len(node_idx))] > last_bin
            )
        return np.concatenate([*finished_nodes, level])

    def prune(self, nodes: np.ndarray) -> np.ndarray:
        """Remove splits with fewer than ``min_split_rows`` rows, and those whose leaves all predict the same label."""
        nodes = sort_nodes(nodes)
        counts = nodes[:, COUNTS]
        split_idx = np.flatnonzero(nodes[:, FEATURE] != NO_FEATURE)
        leaf_label_bits = 1 << counts.argmax(axis=1)
        for _ in range(self.max_depth):
            leaf_label_bits[split_idx] = leaf_label_bits[1::2] | leaf_label_bits[2::2]
        keep_split = (leaf_label_bits == 0b11) & (
            counts.sum(axis=1) >= self.min_split_rows
        )
        nodes[~keep_split, FEATURE], nodes[~keep_split, LAST_BIN] = NO_FEATURE, ALL_BINS
        return nodes[np.append(True, keep_split[split_idx].repeat(2))]

    def tree(self, nodes: np.ndarray) -> Tree:
        """Build a ``Tree`` from nodes ordered by ``sort_nodes``. Each node's value is its fraction of label 1."""
        counts = nodes[:, COUNTS]
        is_split = nodes[:, FEATURE] != NO_FEATURE
        sizes = counts.sum(axis=1)
        loss = sizes * self._impurity(counts)
        gains = np.bincount(
            nodes[is_split, FEATURE],
            loss[is_split] - loss[1::2] - loss[2::2],
            len(self.widths),
        )
        feature = nodes[:, FEATURE].astype(np.int16)
        last_bin = nodes[:, LAST_BIN].astype(np.uint8)
        return Tree(feature, last_bin, counts[:, 1] / sizes, gains)

    def _impurity(self, counts: np.ndarray) -> np.ndarray:
        size = np.maximum(counts[..., 0] + counts[..., 1], 1)
        class_probs = counts[..., 0] / size, counts[..., 1] / size
        if self.impurity == "gini":
            return 1 - class_probs[0] ** 2 - class_probs[1] ** 2
        return -sum(
            p * (np.log(np.where(p > 0, p, 1)) / np.log(2)) for p in class_probs
        )


def sort_nodes(nodes: np.ndarray) -> np.ndarray:
    return nodes[np.argsort(nodes[:, NUMBER])]


def filter_by_nodes(
    examples: np.ndarray, node_idx: np.ndarray, node_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the examples in the nodes selected by ``node_mask``, along with their renumbered node indices."""
    if node_mask.all():
        return examples, node_idx
    example_idx = np.flatnonzero(node_mask.take(node_idx))
    return examples.take(example_idx, axis=1), (np.cumsum(node_mask) - 1).take(
        node_idx.take(example_idx)
    )
