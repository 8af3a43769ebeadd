"""Queries that evaluate models from their logged scores and compare saved runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.operators import diagnostics, evaluation, score_quality
from flowwarden.operators.decisions import with_top_class
from flowwarden.sources import metric_files
from flowwarden.sources.tables import read_table, read_taxonomy

_EVALUATION_KEYS = ("model_name", "split")


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, macro F1 and weighted F1 per model and split."""
    metrics = evaluation.overall_metrics(
        _load_confusion_counts(spark, data_dir), _EVALUATION_KEYS
    )
    return metrics.select(*_EVALUATION_KEYS, *evaluation.SUMMARY_METRICS)


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 of each known class per model and split, ranked by ascending F1."""
    classes = read_taxonomy(spark, data_dir).labels
    per_class = evaluation.known_class_metrics(
        _load_confusion_counts(spark, data_dir), classes, _EVALUATION_KEYS
    )
    return evaluation.with_f1_rank(per_class, _EVALUATION_KEYS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dense confusion matrix per model and split, with raw and normalised counts."""
    classes = read_taxonomy(spark, data_dir).labels
    return evaluation.dense_confusion_matrix(
        _load_confusion_counts(spark, data_dir), classes, _EVALUATION_KEYS
    )


def top_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest off-diagonal cells of each row-normalised confusion matrix."""
    classes = read_taxonomy(spark, data_dir).labels
    return evaluation.top_misclassifications(
        _load_confusion_counts(spark, data_dir), classes, _EVALUATION_KEYS
    )


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logged confidence with observed accuracy in ten bins, and report alerts retained per threshold."""
    return score_quality.compute_calibration(
        read_table(spark, data_dir, "score_log"), _EVALUATION_KEYS
    )


def class_auc_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-vs-rest AUC of each known class per model and split."""
    classes = read_taxonomy(spark, data_dir).labels
    return score_quality.compute_class_auc(
        read_table(spark, data_dir, "score_log"), classes, _EVALUATION_KEYS
    )


def margin_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's validation macro F1 and benign F1 at 13 benign margins."""
    validation = read_table(spark, data_dir, "score_log").filter(
        F.col("split") == "val"
    )
    sweep = diagnostics.sweep_margins(validation, ["model_name"])
    return sweep.select("model_name", "step_no", "margin", "macro_f1", "benign_f1")


def best_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the margin with the highest validation macro F1 per model, and its effect on benign F1."""
    return diagnostics.best_margins(margin_sweep(spark, data_dir), ["model_name"])


def hierarchy_class_lift(
    spark: SparkSession,
    data_dir: str,
    flat: str = "forest_r08",
    staged: str = "staged_r09",
) -> DataFrame:
    """Compare per-class F1 between the hierarchical and flat models."""
    predictions = with_top_class(read_table(spark, data_dir, "score_log"))
    return diagnostics.compare_class_f1(
        predictions, flat, staged, read_taxonomy(spark, data_dir), ["split"]
    )


def gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the gate stage on its own as a benign/attack classifier, per split."""
    return diagnostics.evaluate_gate_stage(
        read_table(spark, data_dir, "stage_log"), ["split"]
    )


def family_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the family stage on flows labelled as attacks, per split."""
    stage_log = read_table(spark, data_dir, "stage_log")
    return diagnostics.evaluate_family_stage(
        stage_log, read_taxonomy(spark, data_dir), ["split"]
    )


def gate_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missed attacks and false alerts on validation data at 19 gate thresholds."""
    validation = read_table(spark, data_dir, "stage_log").filter(
        F.col("split") == "val"
    )
    return diagnostics.sweep_gate_thresholds(validation).selectExpr(
        "step_no + 1 AS step_no",
        "threshold",
        "n_rows",
        "missed_attacks",
        "false_alerts",
        "macro_f1",
    )


def stage_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors per split and class, attributing each to the first stage that misclassified the flow."""
    stage_log = read_table(spark, data_dir, "stage_log")
    return diagnostics.count_errors_by_stage(
        stage_log, read_taxonomy(spark, data_dir), ["split"]
    )


def decision_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the routed (evaluation) and marginal (serving) decision rules on the same flows."""
    stage_log = read_table(spark, data_dir, "stage_log")
    class_order = read_taxonomy(spark, data_dir).class_order
    comparison = diagnostics.compare_decision_rules(stage_log, class_order, ["split"])
    return comparison.drop("weighted_f1", "benign_f1")


def generalization_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each saved model's macro F1 from validation to test."""
    metrics = metric_files.parse_saved_metrics(
        read_table(spark, data_dir, "metric_files")
    )
    return metric_files.generalization_gaps(metrics)


def saved_worst_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved per-class metrics of all past runs, ranked by ascending F1."""
    per_class = metric_files.parse_saved_class_metrics(
        read_table(spark, data_dir, "metric_files")
    )
    return evaluation.with_f1_rank(per_class, _EVALUATION_KEYS)


def _load_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_counts(
        with_top_class(read_table(spark, data_dir, "score_log")), _EVALUATION_KEYS
    )
