"""Tests for reports on logged scores and raw flows, using small synthetic tables and hand-computed results."""

from datetime import UTC, datetime

import pytest

from flowwarden.operators import drift, score_quality
from flowwarden.operators.reshape import create_small_dataframe
from flowwarden.queries import evaluation, quality, streams
from flowwarden.schema import BENIGN, SCORE_LOG_SCHEMA
from tests.support import INF, NAN, assert_rows, make_flows_df

NINE, TEN = (datetime(2025, 3, 3, hour) for hour in (9, 10))
PROBS_TYPE = "array<struct<label: string, p: double>>"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    ts_0959, ts_1059 = (
        hour_start.replace(minute=59, tzinfo=UTC) for hour_start in (NINE, TEN)
    )
    scores = [
        (1, ts_1059, "forest_r08", "val", "a", [("b", 0.5), ("a", 0.5)]),
        (2, ts_0959, "forest_r08", "val", "a", [("a", 0.75), (BENIGN, 0.25)]),
        (3, ts_1059, "forest_r08", "val", BENIGN, [("a", NAN), (BENIGN, 1.0)]),
        (4, None, "forest_r08", "val", None, [(BENIGN, 1.0)]),
        (5, ts_1059, "forest_r08", "val", "a", None),
        (6, ts_1059, "staged_r09", "val", "a", [("a", 1.0)]),
    ]
    tied_families = [("A", 0.5, [("a", 1.0)]), ("B", 0.5, [("b", 1.0)])]
    gate_scores = [("a", 0.3), ("b", 0.5), (BENIGN, 0.29), ("a", NAN), (None, 0.9)]
    flows = [{"label": "a", "rate": rate} for rate in (None, NAN, -INF)] + [
        {"label": BENIGN},
        {"label": "b"},
        {},
    ]
    tables = {
        "score_log": create_small_dataframe(spark, scores, SCORE_LOG_SCHEMA),
        "stage_log": create_small_dataframe(
            spark,
            [
                (score_id, "val", *gate_score, tied_families)
                for score_id, gate_score in enumerate(gate_scores)
            ],
            "score_id bigint, split string, label string, p_attack double, "
            f"families array<struct<family: string, p: double, classes: {PROBS_TYPE}>>",
        ),
        "label_taxonomy": create_small_dataframe(
            spark,
            [(BENIGN, "Benign", 0), ("a", "A", 1), ("b", "B", 2)],
            "label string, family string, family_order int",
        ),
        "sample_flows": make_flows_df(spark, flows),
        "live_flows": make_flows_df(spark, flows),
    }
    path = tmp_path_factory.mktemp("tables")
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return str(path)


CASES = [
    (
        evaluation.gate_report,
        "entry = 'Attack'",
        "support precision recall",
        [(2, 1.0, 0.5)],
    ),
    (
        evaluation.family_report,
        "entry IN ('A', 'B')",
        "entry support recall",
        [("A", 2, 1.0), ("B", 1, 0.0)],
    ),
    (
        evaluation.gate_threshold_sweep,
        "step_no IN (5, 6, 7, 10, 11)",
        "step_no missed_attacks false_alerts",
        [(5, 0, 1), (6, 0, 0), (7, 1, 0), (10, 1, 0), (11, 2, 0)],
    ),
    (
        evaluation.stage_error_breakdown,
        "true",
        "label correct gate_errors family_errors",
        [("a", 1, 0, 0), ("b", 0, 0, 1), (BENIGN, 1, 0, 0)],
    ),
    (
        evaluation.decision_rule_comparison,
        "true",
        "decision_rule accuracy disagreements",
        [("routed", 2 / 3, 2), ("marginal", 1 / 3, 2)],
    ),
    (
        evaluation.hierarchy_class_lift,
        "true",
        "label lift",
        [("a", 1 / 3), ("b", 0.0), (BENIGN, -1.0)],
    ),
    (
        evaluation.top_confusions,
        "true",
        "true_label predicted_label n_rows",
        [("a", "b", 1)],
    ),
    (
        evaluation.confidence_calibration,
        "model_name = 'forest_r08' AND bin_no IN (5, 6, 9)",
        "bin_no accuracy calibration_error alerts_kept missed_attacks",
        [(5, 0.0, 0.25, 2, 0), (6, None, 0.25, 1, 1), (9, 1.0, 0.25, 0, 2)],
    ),
    (
        quality.class_distribution,
        "true",
        "label share size_rank",
        [("a", 0.6, 1), (BENIGN, 0.2, 2), ("b", 0.2, 3)],
    ),
    (
        quality.null_inf_counts,
        "feature = 'rate'",
        "missing_cells infinite_cells",
        [(2, 1)],
    ),
    (
        quality.stage_class_weights,
        "stage_model = 'gate'",
        "target class_weight",
        [("Attack", 2 / 3), (BENIGN, 2.0)],
    ),
    (
        streams.stream_alerts,
        "score_id < 6",
        "score_id is_alert misclassified",
        [(1, True, True), (2, True, False), (3, False, False), (4, False, None)],
    ),
    (
        streams.stream_top_attacks,
        "model_name = 'forest_r08'",
        "attack_rank prediction",
        [(1, "b"), (2, "a")],
    ),
    (
        streams.stream_hourly_alerts,
        "model_name = 'forest_r08'",
        "hour_start alert_rate",
        [(NINE, 1.0), (TEN, 0.5)],
    ),
    (
        streams.stream_class_report,
        "model_name = 'forest_r08'",
        "label f1",
        [("a", 2 / 3), ("b", 0.0), (BENIGN, 1.0)],
    ),
    (
        streams.stream_feed_quality,
        "imputed_share > 0",
        "feature imputed_share",
        [("rate", 0.5)],
    ),
]


@pytest.mark.parametrize(
    ("query", "condition", "columns", "expected"),
    CASES,
    ids=[case[0].__name__ for case in CASES],
)
def test_reports_handle_ties_nulls_and_thresholds(
    spark, folder, query, condition, columns, expected
):
    assert_rows(
        query(spark, folder).filter(condition).select(*columns.split()), expected
    )


def test_auc_gives_ties_half_credit_across_range_partitions(spark):
    rows = [
        (label, [("a", p)])
        for label, p in [("a", 0.9), ("a", 0.5), ("x", 0.5), ("x", 0.1)]
    ]
    scores_df = create_small_dataframe(spark, rows, f"label string, probs {PROBS_TYPE}")
    report_df = score_quality.compute_class_auc(scores_df, ["a", "b"], rows_per_task=2)
    assert_rows(report_df, [("a", 2, 2, 0.875, 5 / 6), ("b", 0, 4, None, None)])


def test_feature_drift_across_range_partitions(spark):
    train_df = create_small_dataframe(
        spark, [(x, None) for x in (1.0, 2.0, 2.0, 3.0)], "x double, y double"
    )
    live_df = create_small_dataframe(
        spark, [(x, 1.0) for x in (2.0, 4.0, INF, NAN)], "x double, y double"
    )
    report_df = drift.compute_feature_drift(
        train_df, live_df, features=["x", "y"], rows_per_task=3
    )
    assert_rows(
        report_df,
        [("x", 4, 2, 0.0, 0.5, 0.5, 1, True), ("y", 0, 4, 1.0, 0.0, None, None, None)],
    )
