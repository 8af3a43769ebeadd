"""Decision rule diagnostics: threshold sweeps, per-stage metrics and model comparison."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.literals import double_array
from flowwarden.functions.numeric import is_finite
from flowwarden.operators import decisions, evaluation
from flowwarden.operators.decisions import DEFAULT_GATE_THRESHOLD
from flowwarden.operators.labels import gate_label
from flowwarden.schema import ATTACK, BENIGN
from flowwarden.session import checkpoint_dataframe
from flowwarden.taxonomy import Taxonomy

MARGINS = tuple(step * 0.05 for step in range(13))
GATE_THRESHOLDS = tuple(step / 20 for step in range(1, 20))


def sweep_margins(
    scores: DataFrame, by: Sequence[str] = (), margins: Sequence[float] = MARGINS
) -> DataFrame:
    """Compute overall metrics for flat model scores at each benign ``margin``. ``step_no`` is 0-based."""
    gaps = decisions.with_benign_gap(scores.filter(F.col("label").isNotNull()))
    return _sweep_decision_rule(
        gaps, by, "top_class", "margin", margins, lambda margin: F.col("gap") > margin
    )


def best_margins(sweep: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the :func:`sweep_margins` step with the best macro F1, with the first step as a baseline.

    Scores are rounded to 12 decimal places for comparison, and ties are broken by the smallest margin.
    """
    step_metrics = F.struct("step_no", "margin", "macro_f1", "benign_f1")
    return (
        sweep.groupBy(*by)
        .agg(
            F.min_by(step_metrics, F.struct(-F.round("macro_f1", 12), "step_no")).alias(
                "best"
            ),
            F.min_by("macro_f1", "step_no").alias("base_macro_f1"),
            F.min_by("benign_f1", "step_no").alias("base_benign_f1"),
        )
        .select(*by, "best.*", "base_macro_f1", "base_benign_f1")
    )


def sweep_gate_thresholds(
    stage_scores: DataFrame,
    by: Sequence[str] = (),
    thresholds: Sequence[float] = GATE_THRESHOLDS,
) -> DataFrame:
    """Compute overall metrics for routed predictions at each gate ``threshold``. ``step_no`` is 0-based."""
    p_attack = F.col("p_attack")
    valid_scores = stage_scores.filter(F.col("label").isNotNull() & is_finite(p_attack))
    routable = decisions.with_best_attack(valid_scores).filter(
        F.col("best_class").isNotNull()
    )
    return _sweep_decision_rule(
        routable,
        by,
        "best_class",
        "threshold",
        thresholds,
        lambda cutoff: p_attack >= cutoff,
    )


def _sweep_decision_rule(
    df: DataFrame,
    by: Sequence[str],
    candidate_col: str,
    threshold_col: str,
    thresholds: Sequence[float],
    passes_threshold: Callable[[Column], Column],
) -> DataFrame:
    """Evaluate a rule that predicts ``candidate_col`` up to some threshold and benign above it.

    Rows are pre-aggregated by the step at which their prediction becomes benign, so only the
    counts, not the input rows, are exploded across the steps.
    """
    sorted_thresholds = double_array(sorted(thresholds))
    first_benign_step = F.size(F.filter(sorted_thresholds, passes_threshold)).alias(
        "turning_step"
    )
    prediction = F.when(
        F.col("step_no") < F.col("turning_step"), F.col(candidate_col)
    ).otherwise(BENIGN)
    counts = (
        df.groupBy(*by, "label", candidate_col, first_benign_step)
        .agg(F.count("*").alias("n_rows"))
        .select("*", F.posexplode(sorted_thresholds).alias("step_no", threshold_col))
        .withColumn("prediction", prediction)
    )
    return evaluation.overall_metrics(counts, [*by, "step_no", threshold_col])


def gate_prediction(p_attack: Column) -> Column:
    """Return the gate's binary prediction at a fixed threshold of 0.5, not the routing threshold."""
    return F.when(p_attack >= 0.5, ATTACK).otherwise(BENIGN)


def evaluate_gate_stage(stage_scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the benign vs. attack classification report for the gate stage alone."""
    predictions = stage_scores.filter(
        F.col("label").isNotNull() & is_finite(F.col("p_attack"))
    ).select(
        *by,
        gate_label(F.col("label")).alias("label"),
        gate_prediction(F.col("p_attack")).alias("prediction"),
    )
    return evaluation.build_classification_report(
        evaluation.confusion_counts(predictions, by), by
    )


def evaluate_family_stage(
    stage_scores: DataFrame, taxonomy: Taxonomy, by: Sequence[str] = ()
) -> DataFrame:
    """Build the family stage's classification report on true attacks, ignoring the gate prediction."""
    attacks = stage_scores.withColumn("label", taxonomy.attack_family(F.col("label")))
    predictions = decisions.with_best_attack(attacks).withColumn(
        "prediction", F.col("best_family")
    )
    return evaluation.build_classification_report(
        evaluation.confusion_counts(predictions, by), by
    )


def count_errors_by_stage(
    stage_scores: DataFrame,
    taxonomy: Taxonomy,
    by: Sequence[str] = (),
    threshold: float = DEFAULT_GATE_THRESHOLD,
) -> DataFrame:
    """Count correct predictions and errors per known class, attributing errors to the first incorrect stage."""
    label = F.col("label")
    valid_scores = stage_scores.filter(
        is_finite(F.col("p_attack")) & taxonomy.contains(label)
    )
    outcomes = ("correct", "gate_errors", "family_errors", "class_errors")
    outcome = (
        F.when(F.col("prediction") == label, "correct")
        .when(F.col("is_attack") == (label == BENIGN), "gate_errors")
        .when(~F.col("family").eqNullSafe(taxonomy.family(label)), "family_errors")
        .otherwise("class_errors")
    )
    return (
        decisions.with_routed_prediction(valid_scores, threshold)
        .withColumn("outcome", outcome)
        .groupBy(*by, "label")
        .agg(
            F.count("*").alias("n_rows"),
            *(F.count_if(F.col("outcome") == name).alias(name) for name in outcomes),
        )
    )


def compare_decision_rules(
    stage_scores: DataFrame,
    class_order: Sequence[str],
    by: Sequence[str] = (),
    threshold: float = DEFAULT_GATE_THRESHOLD,
) -> DataFrame:
    """Compute overall metrics for the 'routed' and 'marginal' rules on rows where both give a prediction."""
    labelled = stage_scores.filter(F.col("label").isNotNull())
    routed = decisions.with_routed_prediction(labelled, threshold)
    routed = routed.withColumnRenamed("prediction", "routed").filter(
        F.col("routed").isNotNull()
    )
    pair_counts = checkpoint_dataframe(
        decisions.with_marginal_prediction(routed, class_order)
        .groupBy(*by, "label", "routed", F.col("prediction").alias("marginal"))
        .agg(F.count("*").alias("n_rows"))
    )
    unpivot_expr = F.expr("stack(2, 'routed', routed, 'marginal', marginal)")
    counts = pair_counts.select("*", unpivot_expr.alias("decision_rule", "prediction"))
    group_cols = [*by, "decision_rule"]
    disagreements = counts.groupBy(*group_cols).agg(
        F.expr("sum(IF(routed = marginal, 0, n_rows)) AS disagreements")
    )
    return evaluation.overall_metrics(counts, group_cols).join(
        disagreements, group_cols
    )


def compare_class_f1(
    predictions: DataFrame,
    flat_model: str,
    staged_model: str,
    taxonomy: Taxonomy,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the F1 lift per known class: the F1 of ``staged_model`` minus that of ``flat_model``."""
    group_cols = [*by, "model_name"]
    counts = evaluation.confusion_counts(
        predictions.filter(F.col("model_name").isin(flat_model, staged_model)),
        group_cols,
    )
    metric_exprs = (
        F.max(F.when(F.col("model_name") == model, F.col(metric))).alias(
            f"{prefix}_{metric}"
        )
        for metric in ("support", "f1")
        for prefix, model in (("flat", flat_model), ("staged", staged_model))
    )
    return (
        evaluation.known_class_metrics(counts, taxonomy.labels, group_cols)
        .groupBy(*by, "label", taxonomy.family(F.col("label")).alias("family"))
        .agg(*metric_exprs)
        .withColumn("lift", F.col("staged_f1") - F.col("flat_f1"))
        .filter(F.col("lift").isNotNull())
    )
