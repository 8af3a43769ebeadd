"""Tests for shuffle size and correctness in forest training, using synthetic data."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from flowwarden.models import forest_tasks, forest_training
from flowwarden.models.classifiers import FlatClassifier
from flowwarden.models.forest_training import RandomForest
from flowwarden.models.gini import SplitRules
from flowwarden.models.trees import TreeBuilder
from tests.support import collect_sorted_rows


def test_shuffled_flags_compress_to_under_one_bit_per_feature():
    rng = np.random.default_rng(0)
    bins = rng.integers(2, size=(100, 48), dtype=np.uint8)[
        rng.integers(100, size=20_000)
    ]
    columns = [np.arange(20_000), forest_tasks.bins_to_binary(bins), [[0]] * 20_000]
    batch = pa.record_batch(columns, ["row_key", "bins", "codes"])
    builder = TreeBuilder(SplitRules(np.ones(1), np.zeros((48, 256)), 6, 5), 1)
    top_subtrees = SimpleNamespace(
        value={0: (builder.snapshot().to_bytes(), builder.node_keys, np.zeros(1, int))}
    )
    (bundle_batch,) = forest_tasks.replicate_rows_to_bundles([batch], [0], 1)
    assert bundle_batch["bins"].nbytes < bins.size / 8
    (subtree_batch,) = forest_tasks.route_training_rows(
        [batch], [forest_tasks.TreePlan(0, 0, 1)], top_subtrees
    )
    assert subtree_batch.nbytes < bins.size / 16


def test_multi_shuffle_subtree_training_matches_whole_tree_training(spark, monkeypatch):
    train_df = spark.range(600, numPartitions=2).selectExpr(
        "id AS flow_id",
        "sin(id) AS x",
        "cos(3 * id) AS y",
        "string(sin(id) + cos(3 * id) > 0) AS label",
    )
    monkeypatch.setattr(forest_training, "_PACKED_ROWS_PER_TASK", 3)
    whole_tree_model, subtree_model = (
        FlatClassifier.fit(
            train_df, RandomForest(n_trees=3, branch_rows=n_rows), ["x", "y"]
        )
        for n_rows in (600, 200)
    )
    assert collect_sorted_rows(subtree_model.predict(train_df)) == collect_sorted_rows(
        whole_tree_model.predict(train_df)
    )
