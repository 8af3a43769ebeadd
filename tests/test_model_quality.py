"""Quality tests for the model queries at full-size settings, evaluated on holdout flows.

These take several minutes, so they run only on request: ``pytest -m full_size``.
"""

import numpy as np
import pytest

from flowwarden.operators.preprocessing import Preprocessor
from flowwarden.queries import quality, streams, training
from flowwarden.schema import ATTACK, BENIGN, FEATURES
from flowwarden.taxonomy import DEFAULT_TAXONOMY
from tests import plain
from tests.support import assert_rows, read_arrow, collect_sorted_rows

pytestmark = pytest.mark.full_size

FAMILY_BY_LABEL = DEFAULT_TAXONOMY.family_by_label


@pytest.fixture
def run(spark, medium_dir):
    return lambda query: query(spark, medium_dir).toArrow().to_pandas()


@pytest.fixture
def judge(run, medium_dir):
    """Return a function that runs a query and joins its result to the known holdout labels."""
    holdout = read_arrow(medium_dir, "holdout_flows").to_pandas()
    ground_truth = holdout[["flow_id"]].assign(label=holdout.label.str.strip())
    ground_truth = ground_truth[ground_truth.label.isin(FAMILY_BY_LABEL)]

    def run_and_join_labels(query, attacks_only=False):
        result = run(query)
        expected_flows = (
            ground_truth[ground_truth.label != BENIGN] if attacks_only else holdout
        )
        assert sorted(result.flow_id) == sorted(expected_flows.flow_id)
        return result.merge(ground_truth, on="flow_id")

    return run_and_join_labels


def assert_min_metrics(labels, predictions, min_accuracy, min_macro_f1=0.0):
    metrics = plain.accuracy_and_macro_f1(list(zip(labels, predictions)))
    print(f"accuracy {metrics[0]:.4f}, macro F1 {metrics[1]:.4f}")
    assert metrics[0] >= min_accuracy and metrics[1] >= min_macro_f1


@pytest.mark.parametrize(
    ("query", "floors"),
    [
        (training.train_logistic_regression, (0.72, 0.57)),
        (training.train_random_forest, (0.83, 0.64)),
        (training.train_forest_on_subsample, (0.76,)),
        (training.train_two_stage, (0.82, 0.62)),
        (training.train_three_stage, (0.82, 0.62)),
    ],
)
def test_end_to_end_models_meet_min_metrics(judge, query, floors):
    result = judge(query)
    assert_min_metrics(result.label, result.prediction, *floors)


def test_gate_recall_and_false_positive_rate(judge):
    result = judge(training.train_gate)
    alert_rates = (result.prediction == ATTACK).groupby(result.label != BENIGN).mean()
    assert alert_rates[True] >= 0.95 and alert_rates[False] <= 0.2


def test_family_classifier_meets_min_metrics(judge):
    result = judge(training.train_family_classifier, attacks_only=True)
    assert result.true_family.equals(result.label.map(FAMILY_BY_LABEL))
    assert_min_metrics(result.true_family, result.predicted_family, 0.86, 0.74)


def test_per_family_classifiers_meet_min_accuracy(judge):
    result = judge(training.train_per_family, attacks_only=True)
    assert result.family.equals(result.prediction.map(FAMILY_BY_LABEL))
    assert_min_metrics(result.label, result.prediction, 0.91)


def test_out_of_bag_accuracy_approximates_holdout_accuracy(run):
    report = run(training.out_of_bag_accuracy)
    assert len(report) == 10 and report.oob_rows.equals(report.train_rows)
    large_stages = report[report.train_rows >= 5000]
    assert large_stages.oob_accuracy.min() >= 0.75
    assert (
        large_stages.oob_accuracy - large_stages.holdout_accuracy
    ).abs().max() <= 0.035


def test_gini_importance(run):
    importances = run(training.forest_feature_importance).set_index("feature")
    assert (
        importances.importance.sum() == pytest.approx(1)
        and importances.importance["igmp"] == 0
    )
    assert importances.importance_rank["iat"] <= 10
    assert importances.importance[["smtp", "dhcp", "cwr_flag_number"]].max() < 0.002


def test_permutation_importance(run):
    importances = run(training.permutation_importance).set_index("feature")
    assert sorted(importances.index) == sorted(FEATURES)
    assert (
        importances.importance_rank["iat"] <= 3
        and importances.macro_f1_drop["igmp"] == 0
    )


def test_most_missed_classes(run):
    report = run(training.most_missed_classes).sort_values("worst_rank")
    assert report.f1.is_monotonic_increasing
    assert report.hits.sum() >= 0.81 * report.support.sum()


def test_logistic_coefficients_minimize_objective(spark, medium_dir, run):
    coefficients = (
        run(training.logistic_coefficients)
        .pivot(index="term", columns="label")
        .coefficient
    )
    cleaned_df = quality.clean_known_flows(spark, medium_dir)
    train_pdf = Preprocessor.fit(cleaned_df).transform(cleaned_df).toArrow().to_pandas()
    design_matrix = np.column_stack(
        [np.ones(len(train_pdf)), train_pdf[list(FEATURES)]]
    )
    weights = coefficients.loc[["intercept", *FEATURES]].to_numpy()
    label_indices = coefficients.columns.get_indexer(train_pdf.label)
    loss = plain.softmax_objective(weights, design_matrix, label_indices)[0]
    loss_ratio = loss / plain.minimize_softmax_objective(
        weights, design_matrix, label_indices
    )
    print(f"objective {loss_ratio:.5f} times its minimum")
    assert loss_ratio <= 1.005


def test_loaded_models_reproduce_saved_metrics(run):
    report = run(training.model_roundtrip)
    assert len(report) == 6 and set(report.n_classes) == {34}
    np.testing.assert_allclose(report.accuracy, report.saved_accuracy, rtol=1e-12)
    np.testing.assert_allclose(report.macro_f1, report.saved_macro_f1, rtol=1e-12)


def test_separately_trained_batch_and_streaming_models_agree(spark, medium_dir):
    batch_predictions = collect_sorted_rows(training.score_requests(spark, medium_dir))
    assert 0.53 <= np.mean([row[2] == BENIGN for row in batch_predictions]) <= 0.73
    assert_rows(streams.stream_score_requests(spark, medium_dir), batch_predictions)


def test_streaming_detection_is_accurate_and_matches_backfill(run):
    detections = run(streams.stream_detect_attacks)
    columns = ["flow_id", "prediction", "confidence"]
    labelled = detections[detections.label.isin(FAMILY_BY_LABEL)]
    assert_min_metrics(labelled.label, labelled.prediction, 0.88)
    assert sorted(detections[columns].values.tolist()) == sorted(
        run(training.score_flows)[columns].values.tolist()
    )
