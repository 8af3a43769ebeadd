"""Run every model query concurrently on the smallest dataset. See test_model_quality for quality checks."""

from functools import partial

import pytest

from flowwarden.queries import ingest, streams, training
from flowwarden.schema import BENIGN, FEATURES
from flowwarden.session import run_concurrently
from flowwarden.taxonomy import DEFAULT_TAXONOMY
from tests.support import read_arrow, collect_sorted_rows

# Output grain of each query: the entity that one row represents.
ROW_GRAIN_BY_QUERY = {
    training.select_model: "candidate",
    training.model_roundtrip: "model and split",
    training.train_logistic_regression: "held-out flow",
    training.train_random_forest: "held-out flow",
    training.train_forest_on_subsample: "held-out flow",
    training.train_two_stage: "held-out flow",
    training.train_three_stage: "held-out flow",
    training.train_gate: "held-out flow",
    training.train_family_classifier: "held-out attack",
    training.train_per_family: "held-out attack",
    training.out_of_bag_accuracy: "forest",
    training.forest_feature_importance: "feature",
    training.permutation_importance: "feature",
    training.logistic_coefficients: "class and term",
    training.most_missed_classes: "class",
    training.score_requests: "record",
    streams.stream_score_requests: "record",
    training.score_flows: "live flow",
    streams.stream_detect_attacks: "live flow",
    ingest.capture_header_report: "file",
    ingest.capture_cell_quality: "feature",
    streams.stream_validate_requests: "request",
}


@pytest.fixture(scope="module")
def results(spark, small_dir):
    def run_query(query):
        return query(spark, small_dir).toArrow()

    return dict(
        zip(
            ROW_GRAIN_BY_QUERY,
            run_concurrently(
                spark, (partial(run_query, query) for query in ROW_GRAIN_BY_QUERY)
            ),
        )
    )


def test_each_query_returns_expected_row_count(spark, small_dir, results):
    labels = read_arrow(small_dir, "holdout_flows")["label"].to_pylist()
    expected_counts = {
        "candidate": 4,
        "model and split": 6,
        "forest": 10,
        "phase and bin": 120,
        "feature": len(FEATURES),
        "class": 34,
        "class and term": 34 * (len(FEATURES) + 1),
        "held-out flow": len(labels),
        "held-out attack": sum(
            (label or "").strip() in DEFAULT_TAXONOMY.attack_labels for label in labels
        ),
        "live flow": len(read_arrow(small_dir, "live_flows")),
        "file": len(read_arrow(small_dir, "capture_lines")["file_path"].unique()),
        "request": len(
            read_arrow(small_dir, "predict_requests")["request_id"].unique()
        ),
        "record": ingest.parse_request_records(spark, small_dir).count(),
    }
    assert {query: len(rows) for query, rows in results.items()} == {
        q: expected_counts[grain] for q, grain in ROW_GRAIN_BY_QUERY.items()
    }


def test_separately_trained_models_produce_consistent_predictions(results):
    assert collect_sorted_rows(
        results[streams.stream_score_requests]
    ) == collect_sorted_rows(results[training.score_requests])
    three_stage = results[training.train_three_stage]
    gate = results[training.train_gate]
    assert collect_sorted_rows(
        three_stage.select(["flow_id", "p_attack"])
    ) == collect_sorted_rows(gate.select(["flow_id", "p_attack"]))
    for row in three_stage.to_pylist():
        assert (row["prediction"] == BENIGN) == (row["p_attack"] < 0.3)
        assert DEFAULT_TAXONOMY.family_by_label[row["prediction"]] == (
            row["family"] or "Benign"
        )


def test_only_best_candidate_is_evaluated_on_test_split(results):
    rows = {row["candidate"]: row for row in results[training.select_model].to_pylist()}
    best_candidate = max(sorted(rows), key=lambda name: rows[name]["val_macro_f1"])
    for name, row in rows.items():
        assert (
            row["selected"]
            == (row["test_macro_f1"] is not None)
            == (name == best_candidate)
        )
        assert (row["oob_accuracy"] is None) == name.startswith("linear")
    assert rows["linear_alt"]["n_skewed"] < rows["linear"]["n_skewed"]
    assert rows["forest_alt"]["rate_fill"] > rows["forest"]["rate_fill"]
    (flat_row,) = (
        row
        for row in results[training.out_of_bag_accuracy].to_pylist()
        if row["forest"] == "flat"
    )
    assert rows["forest"]["oob_accuracy"] == flat_row["oob_accuracy"]
