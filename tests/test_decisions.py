"""Tests for decision rules and evaluation metrics against hand-computed results."""

import pytest

from flowwarden.operators import decisions, diagnostics, evaluation
from flowwarden.operators.reshape import create_small_dataframe
from flowwarden.schema import BENIGN
from tests.support import INF, NAN, assert_rows

PROBS_TYPE = "array<struct<label: string, p: double>>"
TWO_FAMILIES = [("X", 0.75, [("x1", 0.8), ("x2", 0.2)]), ("Y", 0.25, [("y", 1.0)])]
STAGE_SCORES = {
    "rules differ": (0.4, TWO_FAMILIES),
    "at threshold": (0.3, TWO_FAMILIES),
    "no gate": (NAN, TWO_FAMILIES),
    "no families": (1.0, None),
    "no model": (
        1.0,
        [None, (None, 1.0, [("z", 1.0)]), ("X", 0.5, None), ("Y", 0.5, [("y", 1.0)])],
    ),
    "shared label": (
        1.0,
        [("X", 0.5, [("x1", 0.6), ("y", 0.4)]), ("Y", 0.5, [("y", 0.5), None])],
    ),
    "tie": (1.0, [("X", 1.0, [("a", 0.25), ("x1", 0.25), ("x2", 0.25), ("b", INF)])]),
}


@pytest.fixture(scope="module")
def stage_scores(spark):
    families_type = f"array<struct<family: string, p: double, classes: {PROBS_TYPE}>>"
    rows = ((name, *scores) for name, scores in STAGE_SCORES.items())
    return create_small_dataframe(
        spark, rows, f"name string, p_attack double, families {families_type}"
    )


def make_scores_df(spark, class_probs):
    return create_small_dataframe(
        spark, enumerate(class_probs), f"id int, probs {PROBS_TYPE}"
    )


def make_confusion_counts(spark, labels, predictions):
    predictions_df = create_small_dataframe(
        spark, zip(labels, predictions), "label string, prediction string"
    )
    return evaluation.confusion_counts(predictions_df)


def test_top_class_ignores_invalid_entries_and_picks_first_on_ties(spark):
    class_probs = [
        [("z", 0.4), ("a", 0.4)],
        [("a", NAN), (None, 0.9), None, ("b", INF), ("c", 0.1)],
    ]
    predictions_df = decisions.with_top_class(
        make_scores_df(spark, [*class_probs, [("a", None)], [], None])
    )
    null_predictions = [(row_id, None, None) for row_id in (2, 3, 4)]
    assert_rows(
        predictions_df.drop("probs"), [(0, "z", 0.4), (1, "c", 0.1), *null_predictions]
    )


@pytest.mark.parametrize(("margin", "expected"), [(0.2, "a"), (0.25, BENIGN)])
def test_predicts_benign_within_margin(spark, margin, expected):
    scores_df = make_scores_df(
        spark, [[(BENIGN, NAN), ("a", 0.5), (BENIGN, 0.25)], None]
    )
    predictions_df = decisions.with_margin_prediction(scores_df, margin)
    assert_rows(predictions_df.drop("probs"), [(0, "a", 0.25, expected)])


def test_routed_prediction_uses_top_family_without_fallback(stage_scores):
    assert_rows(
        decisions.with_routed_prediction(stage_scores).drop("p_attack", "families"),
        [
            ("rules differ", True, "X", "x1"),
            ("at threshold", True, "X", "x1"),
            ("no gate", None, None, None),
            ("no families", True, None, None),
            ("no model", True, "X", None),
            ("shared label", True, "X", "x1"),
            ("tie", True, "X", "a"),
        ],
    )


def test_marginal_prediction_sums_path_probabilities_and_breaks_ties_by_class_order(
    stage_scores,
):
    predictions_df = decisions.with_marginal_prediction(
        stage_scores, [BENIGN, "x2", "x1", "y"]
    )
    assert_rows(
        predictions_df.select("name", "prediction", "confidence"),
        [
            ("rules differ", BENIGN, 0.6),
            ("at threshold", BENIGN, 0.7),
            ("no families", BENIGN, 0.0),
            ("no model", "y", 0.5),
            ("shared label", "y", 0.45),
            ("tie", "x2", 0.25),
        ],
    )


def test_macro_f1_includes_only_observed_classes(spark):
    counts_df = make_confusion_counts(
        spark, [*"AAAABBC", None, "A"], [*"AAABBBD", "A", None]
    )
    metrics_df = evaluation.overall_metrics(counts_df).select(
        *evaluation.SUMMARY_METRICS
    )
    assert_rows(metrics_df, [(7, 0.714286, 0.414286, 0.718367)], tolerance=1e-6)
    ranked_df = evaluation.with_f1_rank(
        evaluation.known_class_metrics(counts_df, "ABCE")
    )
    assert_rows(
        ranked_df,
        [
            ("A", 4, 3, 3, 1.0, 0.75, 6 / 7, 4),
            ("B", 2, 3, 2, 2 / 3, 1.0, 0.8, 3),
            ("C", 1, 0, 0, 0.0, 0.0, 0.0, 1),
            ("E", 0, 0, 0, 0.0, 0.0, 0.0, 2),
        ],
    )


def test_empty_input_yields_null_metrics(spark):
    metrics_df = evaluation.overall_metrics(make_confusion_counts(spark, [], []))
    assert_rows(metrics_df.select(*evaluation.SUMMARY_METRICS), [(0, None, None, None)])


def test_metrics_support_integer_labels(spark):
    predictions_df = create_small_dataframe(
        spark, [(0, 0), (1, 0)], "label int, prediction int"
    )
    metrics_df = evaluation.overall_metrics(evaluation.confusion_counts(predictions_df))
    assert_rows(metrics_df.select("accuracy", "macro_f1"), [(0.5, 1 / 3)])


def test_confusion_matrix_is_dense_and_excludes_unknown_classes(spark):
    assert_rows(
        evaluation.dense_confusion_matrix(
            make_confusion_counts(spark, "AAAZB", "AABAZ"), "AB"
        ),
        [
            ("A", "A", 2, 2 / 3, 1.0, 2 / 3),
            ("A", "B", 1, 1 / 3, 1.0, 1 / 3),
            ("B", "A", 0, 0.0, 0.0, 0.0),
            ("B", "B", 0, 0.0, 0.0, 0.0),
        ],
    )


def test_best_margins_picks_smallest_margin_on_ties(spark):
    rows = [(BENIGN, [("a", 0.5625), (BENIGN, 0.4375)]), ("a", [("a", 1.0)])]
    sweep_df = diagnostics.sweep_margins(
        create_small_dataframe(spark, rows, f"label string, probs {PROBS_TYPE}")
    )
    assert_rows(
        diagnostics.best_margins(sweep_df), [(3, 3 * 0.05, 1.0, 1.0, 1 / 3, 0.0)]
    )
