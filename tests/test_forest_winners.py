"""Tests for early-exit scoring once a row's predicted class cannot change, using synthetic data."""

import numpy as np
import pyarrow as pa
import pytest

from flowwarden.models.classifiers import FlatClassifier, StagedClassifier
from flowwarden.models.forest_tasks import TOP_SUBTREE, RoutePlan, TreePlan, score_rows
from flowwarden.models.forest_training import RandomForest
from flowwarden.models.trees import VOTES_PER_TREE, Tree
from flowwarden.schema import BENIGN
from flowwarden.taxonomy import Taxonomy
from tests.support import collect_sorted_rows


def compute_vote_shares(votes, route, n_rows=1, out_of_bag=False):
    """Score rows using one single-leaf tree for each class index in ``votes``."""
    leaves = (
        Tree(*map(np.array, ([0], [0, 1], [VOTES_PER_TREE], [class_index], [0], [255])))
        for class_index in votes
    )
    parts = [
        (tree_no, TOP_SUBTREE, leaf.to_bytes()) for tree_no, leaf in enumerate(leaves)
    ]
    plans = [TreePlan(0, 0, tree_no << 32) for tree_no in range(len(votes))]
    rows = pa.array(
        [
            {"values": [0.0], "choice": 0, **({"row_key": n} if out_of_bag else {})}
            for n in range(n_rows)
        ]
    )
    return np.array(
        pa.concat_arrays(
            score_rows([rows], lambda: parts, [[]], plans, [2], route, n_rows)
        ).to_pylist()
    )


def test_early_exit_skips_remaining_trees_once_majority_is_reached(monkeypatch):
    scored_row_counts = []
    cast_votes = Tree.cast_votes
    monkeypatch.setattr(
        Tree,
        "cast_votes",
        lambda *args: scored_row_counts.append(len(args[2])) or cast_votes(*args),
    )
    assert compute_vote_shares([1] * 200, RoutePlan(winners_only=True)).tolist() == [
        [0, 1]
    ]
    assert sum(scored_row_counts) < 110


@pytest.mark.parametrize("n_first", [11, 12, 13, 19, 20, 21, 27, 28, 29])
def test_later_trees_can_still_change_top_class_or_gate_decision(n_first):
    gate_route = RoutePlan(
        gate=slice(0, 2), gate_class=1, threshold=0.3, winners_only=True
    )
    for first_class in (0, 1):
        votes = [first_class] * n_first + [1 - first_class] * (40 - n_first)
        assert (compute_vote_shares(votes, gate_route)[0, 1] >= 0.3) == (
            compute_vote_shares(votes, RoutePlan())[0, 1] >= 0.3
        )
        for out_of_bag in (False, True):
            early_scores, full_scores = (
                compute_vote_shares(
                    votes, RoutePlan(winners_only=early_exit), 500, out_of_bag
                )
                for early_exit in (True, False)
            )
            assert np.array_equal(
                early_scores.argmax(axis=1), full_scores.argmax(axis=1)
            )


@pytest.mark.parametrize(
    "families", [None, {"all": ["a", "b", "c"]}, {"first": ["a", "b"], "second": ["c"]}]
)
def test_decide_matches_full_scoring_predictions(spark, families):
    label_expr = f"array('a', '{BENIGN}', 'b', 'c')[int(2 + sin(id) + 0.9 * sin(id * id))] AS label"
    train_df = spark.range(800, numPartitions=2).selectExpr(
        "id AS flow_id", "sin(id) AS x", "cos(3 * id) AS y", label_expr
    )
    forest = RandomForest(n_trees=40)
    feature_cols = ["x", "y"]
    if families is None:
        model = FlatClassifier.fit(train_df, forest, feature_cols)
    else:
        model = StagedClassifier.fit(
            train_df, forest, Taxonomy.from_families(families), 0.1, feature_cols
        )
    predictions_df = model.decide(train_df)
    assert predictions_df.columns == [*train_df.columns, "prediction"]
    assert collect_sorted_rows(predictions_df) == collect_sorted_rows(
        model.predict(train_df).select(*predictions_df.columns)
    )
