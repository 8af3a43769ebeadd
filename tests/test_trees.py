"""Tests for the forest's vectorized routines, including a comparison with exhaustive split search."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowwarden.models import gini, trees
from flowwarden.models.gini import SplitRules
from flowwarden.models.trees import VOTES_PER_TREE, Tree


def make_random_rows(seed, n_rows, n_features=4, n_classes=3):
    rng = np.random.default_rng(seed)
    bins = rng.choice([0, 1, 7, 100, 254, 255], (n_rows, n_features)).astype(np.uint8)
    classes = rng.integers(n_classes, size=n_rows).astype(np.int16)
    return bins, classes, rng.integers(1, 5, n_rows).astype(np.uint8)


def make_uniform_bin_centres(n_features):
    return np.tile(np.arange(256.0), (n_features, 1))


def weighted_gini_impurity(weights, classes):
    totals = np.bincount(classes, weights)
    return totals.sum() - (totals**2).sum() / totals.sum()


@settings(deadline=None, max_examples=40)
@given(
    seed=st.integers(0, 2**32), n_rows=st.integers(1, 80), min_leaf=st.integers(1, 6)
)
def test_every_node_selects_best_valid_split(seed, n_rows, min_leaf):
    bins, classes, bootstrap_counts = make_random_rows(seed, n_rows)
    rules = SplitRules(
        np.array([0.5, 1.0, 7.0]), make_uniform_bin_centres(4), 4, min_leaf
    )
    weights = bootstrap_counts * rules.class_weights[classes]
    subtree = trees.grow_subtree(rules, seed, bins, classes, bootstrap_counts)
    tree = Tree.from_bytes(subtree.snapshot().to_bytes())
    expected_gains = np.zeros(4)

    def evaluate_split(rows, feature, threshold):
        children = (
            rows[bins[rows, feature] <= threshold],
            rows[bins[rows, feature] > threshold],
        )
        if min(map(len, children)) < min_leaf:
            return -np.inf, children
        child_impurity = sum(
            weighted_gini_impurity(weights[child], classes[child]) for child in children
        )
        return (
            weighted_gini_impurity(weights[rows], classes[rows]) - child_impurity,
            children,
        )

    stack = [(0, np.arange(n_rows))]
    while stack:
        node, rows = stack.pop()
        best_gain = max(
            evaluate_split(rows, f, threshold)[0]
            for f in range(4)
            for threshold in np.unique(bins[rows, f])
        )
        if tree.left[node] == node:
            assert best_gain == -np.inf or len(set(classes[rows])) == 1
            assert set(tree.end_nodes(bins, rows)) == {node}
            _, voted_classes, votes = tree.cast_votes(bins, rows[:1])
            expected_probs = (
                np.bincount(classes[rows], weights[rows], 3) / weights[rows].sum()
            )
            assert np.bincount(
                voted_classes, votes, 3
            ) / VOTES_PER_TREE == pytest.approx(expected_probs, abs=1e-7)
        else:
            split_gain, children = evaluate_split(
                rows, tree.feature[node], tree.threshold[node]
            )
            assert split_gain == pytest.approx(
                best_gain, abs=2e-7 * weights[rows].sum()
            )
            expected_gains[tree.feature[node]] += split_gain
            stack += zip([tree.left[node], tree.left[node] + 1], children)
    assert subtree.gains == pytest.approx(expected_gains, abs=1e-6)


def test_count_based_histogram_matches_sort_based_histogram():
    bins, classes, bootstrap_counts = make_random_rows(3, 5000, n_classes=2)
    bins[:, 2], classes = 7, np.sort(2 * classes)
    rules = SplitRules(np.ones(3), make_uniform_bin_centres(4), 4, 1)
    node_histogram = gini.build_node_histogram(
        rules, bins.T, 5, classes, bootstrap_counts
    )
    assert np.array_equal(
        node_histogram,
        gini.build_histogram(
            rules, bins.T, np.full(5000, 5), classes, bootstrap_counts
        ),
    )


def test_tree_votes_are_independent_of_node_batching(monkeypatch):
    bins, classes, bootstrap_counts = make_random_rows(4, 3000, n_features=9)
    bins[:, :4] = 1
    rules = SplitRules(np.array([0.5, 1.0, 7.0]), make_uniform_bin_centres(9), 2, 5)
    results = []
    for small_node_rows, batch_rows in ((3000, 3000), (0, 1), (100, 250)):
        monkeypatch.setattr(trees, "_SMALL_NODE_ROWS", small_node_rows)
        monkeypatch.setattr(trees, "_BATCH_ROWS", batch_rows)
        tree = trees.grow_subtree(
            rules, 1, bins, classes, bootstrap_counts - 1
        ).snapshot()
        results.append(np.stack(tree.cast_votes(bins, np.arange(3000))).tolist())
    assert results[0] == results[1] == results[2]


def test_node_tries_more_features_when_candidates_are_constant():
    bins = np.zeros((20, 30), np.uint8)
    bins[10:, 17] = 9
    classes = (bins[:, 17] > 0).astype(np.int16)
    rules = SplitRules(np.ones(2), make_uniform_bin_centres(30), 4, 5)
    for seed in range(10):
        tree = trees.grow_subtree(
            rules, seed, bins, classes, np.ones(20, np.uint8)
        ).snapshot()
        assert (len(tree.left), tree.feature[0], tree.threshold[0]) == (3, 17, 4)


def test_threshold_is_midpoint_of_values_not_bin_indices():
    bins = np.array([[0], [9]], np.uint8)
    classes = np.array([0, 1], np.int16)
    centres = make_uniform_bin_centres(1) + 1000 * (np.arange(256) > 1)
    rules = SplitRules(np.ones(2), centres, 1, 1)
    assert (
        trees.grow_subtree(rules, 0, bins, classes, np.ones(2, np.uint8))
        .snapshot()
        .threshold[0]
        == 1
    )


def test_histogram_cell_indices_do_not_overflow_with_many_open_nodes():
    bins, classes, bootstrap_counts = make_random_rows(0, 50)
    rules = SplitRules(np.ones(3), make_uniform_bin_centres(4), 4, 1)
    slot = 3_000_000
    base_hist, offset_hist = (
        gini.build_histogram(rules, bins.T, np.full(50, s), classes, bootstrap_counts)
        for s in (0, slot)
    )
    assert np.array_equal(
        offset_hist.cell, base_hist.cell + ((4 * slot) << rules.segment_shift)
    )
    assert (
        np.array_equal(offset_hist.n_draws, base_hist.n_draws)
        and offset_hist.n_draws.sum() == 4 * bootstrap_counts.sum()
    )


def test_bootstrap_counts_are_poisson_and_independent_between_trees():
    counts_a, counts_b = (
        trees.compute_bootstrap_counts(np.arange(200_000), seed)
        for seed in (2**63 + 5, 2**40)
    )
    assert (counts_a.mean(), counts_a.var()) == pytest.approx((1, 1), abs=0.02)
    assert (counts_a == 0).mean() == pytest.approx(np.exp(-1), abs=0.005)
    assert abs(np.corrcoef(counts_a, counts_b)[0, 1]) < 0.01
