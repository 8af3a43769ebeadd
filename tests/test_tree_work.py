"""Tests that tree training skips unnecessary histogram computation, using synthetic data."""

import numpy as np
import pytest

from flowwarden.models import trees
from flowwarden.models.gini import SplitRules


def grow(monkeypatch, bins, classes):
    """Grow a tree and return it with the total histogram count for each round of splits."""
    histogram_counts = []
    original_best_splits = trees.best_splits

    def best_splits_spy(rules, histogram):
        histogram_counts.append(histogram.n_rows.sum())
        return original_best_splits(rules, histogram)

    rules = SplitRules(
        np.ones(2), np.tile(np.arange(256.0), (bins.shape[1], 1)), bins.shape[1], 1
    )
    with monkeypatch.context() as patch:
        patch.setattr(trees, "best_splits", best_splits_spy)
        subtree = trees.grow_subtree(
            rules, 0, bins, classes.astype(np.int16), np.ones(len(bins), np.uint8)
        )
    return subtree.snapshot(), histogram_counts


@pytest.mark.parametrize("n_rows", [200, 20_000])
def test_pure_node_becomes_leaf_without_building_histogram(monkeypatch, n_rows):
    bins = (np.arange(n_rows) % 2).astype(np.uint8)[:, None]
    tree, histogram_counts = grow(monkeypatch, bins, bins[:, 0])
    assert histogram_counts == [n_rows]
    _, voted_classes, votes = tree.cast_votes(bins, np.arange(n_rows))
    assert np.array_equal(voted_classes, bins[:, 0]) and set(votes) == {
        trees.VOTES_PER_TREE
    }


@pytest.mark.parametrize("n_rows", [200, 20_000])
def test_unsplittable_features_are_excluded_from_descendant_histograms(
    monkeypatch, n_rows
):
    bins = (np.arange(n_rows) % 8).astype(np.uint8)[:, None]
    baseline_tree, baseline_counts = grow(monkeypatch, bins, bins[:, 0] % 2)
    padded_tree, padded_counts = grow(
        monkeypatch, np.pad(bins, ((0, 0), (0, 3))), bins[:, 0] % 2
    )
    assert padded_tree.to_bytes() == baseline_tree.to_bytes()
    assert padded_counts == [4 * n_rows, *baseline_counts[1:]]
