"""Tests for the tree split rules, verified against the rows in each node."""

from dataclasses import replace

import numpy as np
import pytest

from forkcast.models import catalog
from forkcast.models.boosting import Boosting
from forkcast.models.ensembles import bin_edges, logistic, to_bins
from forkcast.models.growing import SplitRules

RNG = np.random.default_rng(0)
VALUES = RNG.normal(size=(600, 5))
LABELS = (2 * VALUES[:, 0] + VALUES[:, 1] + RNG.logistic(size=600) > 0).astype(np.int32)
BINS = to_bins(VALUES, bin_edges(VALUES, 16))


def rows_by_node(tree, rows):
    node_rows = [rows]
    for feature, last_bin, parent_rows in zip(tree.feature, tree.last_bin, node_rows):
        if feature >= 0:
            node_rows += [
                parent_rows[BINS[feature, parent_rows] <= last_bin],
                parent_rows[BINS[feature, parent_rows] > last_bin],
            ]
    return node_rows


@pytest.mark.parametrize(
    "rules",
    [SplitRules(30, min_split_gain=0.2, penalty=1.0), SplitRules(30, 10, 4, 1e-6)],
)
def test_each_node_uses_best_allowed_split(rules):
    rng = np.random.default_rng(1)
    target = LABELS - rng.random(600)
    weight = rng.random(600) * (rng.random(600) < 0.8)
    tree = rules.grow(BINS, target, weight, np.arange(5), rng)

    def loss(rows):
        return -(target[rows].sum() ** 2) / (weight[rows].sum() + rules.penalty) / 2

    def split_gain(rows, feature, last_bin):
        children = (
            rows[BINS[feature, rows] <= last_bin],
            rows[BINS[feature, rows] > last_bin],
        )
        is_allowed = (
            len(rows) >= rules.min_split_rows
            and min(map(len, children)) >= rules.min_leaf_rows
        )
        return loss(rows) - sum(map(loss, children)) if is_allowed else 0.0

    total_gain = 0.0
    for node, rows in enumerate(rows_by_node(tree, np.flatnonzero(weight))):
        best_gain = max(
            split_gain(rows, feature, last_bin)
            for feature in range(5)
            for last_bin in range(15)
        )
        assert (tree.feature[node] >= 0) == (best_gain >= rules.min_split_gain)
        if tree.feature[node] >= 0:
            assert split_gain(
                rows, tree.feature[node], tree.last_bin[node]
            ) == pytest.approx(best_gain)
            total_gain += best_gain
        else:
            leaf_value = target[rows].sum() / (weight[rows].sum() + rules.penalty)
            assert tree.predict(BINS)[rows] == pytest.approx(leaf_value, rel=1e-5)
    assert tree.gains.sum() == pytest.approx(total_gain)


def test_second_tree_fits_residuals_of_first():
    first, second = Boosting(
        2, 0.5, SplitRules(max_depth=2), row_share=1.0, feature_share=1.0
    ).boost(BINS, LABELS)
    base_log_odds = np.log((LABELS.sum() + 0.5) / (600 - LABELS.sum() + 0.5))
    probs = logistic(base_log_odds + first.predict(BINS))
    leaves = second.leaves(BINS)
    for leaf in np.unique(leaves):
        newton_step = (LABELS - probs)[leaves == leaf].sum() / (probs * (1 - probs))[
            leaves == leaf
        ].sum()
        assert second.value[leaf] == pytest.approx(0.5 * newton_step, rel=1e-5)


def test_boosting_subsamples_features_per_tree():
    trees = replace(catalog.DEEP_BOOSTING, rounds=60, feature_share=0.4).boost(
        BINS, LABELS
    )
    feature_sets = [frozenset(np.flatnonzero(tree.gains)) for tree in trees]
    assert {len(features) for features in feature_sets} == {2} and len(
        set(feature_sets)
    ) == 10


def test_random_forest_respects_min_leaf_and_min_split_rows():
    tree = catalog.RANDOM_FOREST.rules.grow(
        BINS, 1.0 * LABELS, np.ones(600), np.arange(5), np.random.default_rng(0)
    )
    node_sizes = np.array([len(rows) for rows in rows_by_node(tree, np.arange(600))])
    assert (
        node_sizes[tree.feature < 0].min() == 4
        and node_sizes[tree.feature >= 0].min() >= 10
    )


def test_low_cardinality_feature_gets_one_bin_per_value_and_constant_is_not_split():
    values = np.array([[1.0, 7.0], [2.0, 7.0], [2.0, 7.0], [9.0, 7.0]])
    bins = to_bins(values, bin_edges(values, 4))
    assert bins.tolist() == [[0, 1, 1, 2], [0, 0, 0, 0]]
    tree = SplitRules(3).grow(bins, np.arange(4.0), np.ones(4), np.array([1]), RNG)
    assert tree.predict(bins).tolist() == [1.5] * 4


@pytest.mark.parametrize("depth", [0, 1, 12])
def test_tree_routes_are_reusable_across_batch_sizes(depth):
    tree = SplitRules(depth).grow(
        BINS, 1.0 * LABELS, np.ones(600), np.arange(5), np.random.default_rng(0)
    )
    expected = np.zeros(600, int)
    routes = tree.routes()
    for node, rows in enumerate(rows_by_node(tree, np.arange(600))):
        expected[rows] = node
    for batch_size in (0, 7, 600):
        assert (
            routes.leaves(
                BINS[:, :batch_size].T.ravel(), 5 * np.arange(batch_size)
            ).tolist()
            == expected[:batch_size].tolist()
        )
