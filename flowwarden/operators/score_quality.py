"""Ranking and calibration metrics for logged prediction probabilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowwarden.functions.literals import string_array
from flowwarden.functions.numeric import deterministic_sum
from flowwarden.functions.scores import filter_valid_entries
from flowwarden.operators.decisions import with_top_class
from flowwarden.operators.ranking import ROWS_PER_SORT_TASK, with_running_total
from flowwarden.operators.reshape import with_pushdown_barrier
from flowwarden.schema import BENIGN
from flowwarden.session import checkpoint_dataframe


def compute_calibration(
    scores: DataFrame, by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compute accuracy per confidence bin, plus alert and missed-attack counts at each bin's threshold.

    Every group includes all bins, even empty ones. ``calibration_error`` is the expected calibration
    error: the row-weighted mean absolute difference between accuracy and confidence. Rows are
    pre-aggregated before the shuffle; all later steps operate on the bins.
    """
    predictions_df = with_top_class(scores.filter(F.col("label").isNotNull())).filter(
        F.col("prediction").isNotNull()
    )
    bin_no = F.floor(
        F.least(F.greatest(F.col("confidence") * n_bins, F.lit(0)), F.lit(n_bins - 1))
    )
    is_alert = F.col("prediction") != BENIGN
    is_attack = F.col("label") != BENIGN
    agg_exprs = {
        "n_rows": F.count("*"),
        "confidence": F.sum("confidence"),
        "hits": F.count_if(F.col("prediction") == F.col("label")),
        "alerts": F.count_if(is_alert),
        "true_alerts": F.count_if(is_alert & is_attack),
        "attacks": F.count_if(is_attack),
    }
    in_bin = F.col("bin_no") == F.col("own_bin")
    bins_df = (
        predictions_df.groupBy(*by, bin_no.alias("own_bin"))
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumn("bin_no", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))))
        .groupBy(*by, "bin_no")
        .agg(
            *(
                F.sum(F.when(in_bin, F.col(name)).otherwise(0)).alias(name)
                for name in agg_exprs
            )
        )
    )
    group_window = Window.partitionBy(*by)
    alerts, true_alerts = (
        F.sum(name).over(group_window.orderBy(F.desc("bin_no")))
        for name in ("alerts", "true_alerts")
    )
    abs_error = F.abs(F.col("hits") - F.col("confidence"))
    return bins_df.select(
        *by,
        "bin_no",
        "n_rows",
        F.try_divide("confidence", "n_rows").alias("mean_confidence"),
        F.try_divide("hits", "n_rows").alias("accuracy"),
        (
            F.sum(abs_error).over(group_window) / F.sum("n_rows").over(group_window)
        ).alias("calibration_error"),
        alerts.alias("alerts_kept"),
        (alerts - true_alerts).alias("false_alerts"),
        (F.sum("attacks").over(group_window) - true_alerts).alias("missed_attacks"),
    )


def compute_class_auc(
    scores: DataFrame,
    classes: Sequence[str],
    by: Sequence[str] = (),
    rows_per_task: int = ROWS_PER_SORT_TASK,
) -> DataFrame:
    """Compute exact one-vs-rest ``roc_auc`` and ``average_precision`` for each class.

    A class with no valid entry in a row gets a score of 0 for that row. Rows are counted per distinct
    score, and running totals are range-partitioned by score to avoid sorting a large class in one task.
    """
    entries = F.col("entries")
    position = F.array_position(entries["label"], F.col("class")).cast("int")
    score = F.coalesce(F.get(entries["p"], position - 1), F.lit(0.0))
    is_positive = F.col("label") == F.col("class")
    counts_df = checkpoint_dataframe(
        scores.filter(F.col("label").isNotNull())
        .select(
            *by,
            "label",
            with_pushdown_barrier(filter_valid_entries(F.col("probs"))).alias(
                "entries"
            ),
        )
        .filter(F.size(entries) > 0)
        .withColumn("class", F.explode(string_array(classes)))
        .groupBy(*by, "class", score.alias("score"))
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
        )
    )
    window_kwargs = {
        "order_by": [F.desc("score")],
        "within": [*by, "class"],
        "n_rows": counts_df.count(),
    }
    for name in ("positives", "negatives"):
        counts_df = with_running_total(
            counts_df,
            f"{name}_so_far",
            F.col(name),
            rows_per_task=rows_per_task,
            **window_kwargs,
        )

    positives = F.sum("positives")
    negatives = F.sum("negatives")
    twice_trapezoid_area = F.col("negatives").cast("decimal(19)") * (
        2 * F.col("positives_so_far") - F.col("positives")
    )
    precision = F.col("positives_so_far") / (
        F.col("positives_so_far") + F.col("negatives_so_far")
    )
    return counts_df.groupBy(*by, F.col("class").alias("label")).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        F.try_divide(
            F.sum(twice_trapezoid_area).cast("double"), 2.0 * positives * negatives
        ).alias("roc_auc"),
        F.try_divide(
            deterministic_sum(F.col("positives") * precision), positives
        ).alias("average_precision"),
    )
