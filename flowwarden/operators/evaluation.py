"""Classification metrics.

:func:`confusion_counts` is the only step that scans the scored rows, and it aggregates before the
shuffle. All metrics are derived from those counts. ``by`` lists the grouping columns that identify
an evaluation, such as model and split, so any number of evaluations can share one scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowwarden.functions.literals import string_array
from flowwarden.functions.numeric import safe_divide, deterministic_sum
from flowwarden.schema import BENIGN
from flowwarden.session import checkpoint_dataframe

SUMMARY_METRICS = ("n_rows", "accuracy", "macro_f1", "weighted_f1")
_COUNT_COLUMNS = ("support", "predicted", "hits")
_METRIC_COLUMNS = ("precision", "recall", "f1")


def confusion_counts(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, label, prediction, n_rows)``, excluding rows with a null label or prediction."""
    valid_df = predictions.filter(
        F.col("label").isNotNull() & F.col("prediction").isNotNull()
    )
    return valid_df.groupBy(*by, "label", "prediction").agg(
        F.count("*").alias("n_rows")
    )


def per_class_metrics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute counts, precision, recall and F1 for each class that occurs as a label or a prediction."""
    unpivot_expr = F.expr(
        "stack(2, label, n_rows, 0L, IF(label = prediction, n_rows, 0L), prediction, 0L, n_rows, 0L)"
    )
    class_totals = (
        counts.select(*by, unpivot_expr.alias("label", *_COUNT_COLUMNS))
        .groupBy(*by, "label")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
    return _with_class_metrics(class_totals)


def overall_metrics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute summary metrics for each evaluation, plus benign F1, missed attacks and false alerts.

    Macro F1 averages only over the classes that occur as a label or a prediction.
    """

    def get_benign_metric(metric: Column) -> Column:
        is_benign = F.col("label").cast("string") == BENIGN
        return F.coalesce(F.max(F.when(is_benign, metric)), F.lit(0))

    return (
        per_class_metrics(counts, by)
        .groupBy(*by)
        .agg(
            F.coalesce(F.sum("support"), F.lit(0)).alias("n_rows"),
            (F.sum("hits") / F.sum("support")).alias("accuracy"),
            (deterministic_sum(F.col("f1")) / F.count("*")).alias("macro_f1"),
            (
                deterministic_sum(F.col("f1") * F.col("support")) / F.sum("support")
            ).alias("weighted_f1"),
            get_benign_metric(F.col("f1")).alias("benign_f1"),
            get_benign_metric(F.col("predicted") - F.col("hits")).alias(
                "missed_attacks"
            ),
            get_benign_metric(F.col("support") - F.col("hits")).alias("false_alerts"),
        )
    )


def known_class_metrics(
    counts: DataFrame, classes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return :func:`per_class_metrics` for exactly the given classes, with zeros for those that never occur."""
    known_classes = string_array(classes)
    map_entry = F.when(
        F.array_contains(known_classes, F.col("label")),
        F.struct("label", F.struct(*_COUNT_COLUMNS)),
    )
    label_counts = F.try_element_at("tallies", F.col("label"))
    class_totals = (
        per_class_metrics(counts, by)
        .groupBy(*by)
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("tallies"))
        .withColumn("label", F.explode(known_classes))
        .select(
            *by,
            "label",
            *(
                F.coalesce(label_counts[name], F.lit(0)).alias(name)
                for name in _COUNT_COLUMNS
            ),
        )
    )
    return _with_class_metrics(class_totals)


def with_f1_rank(class_metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``worst_rank``, ranking the known classes of each evaluation by ascending F1, nulls last."""
    rank_window = Window.partitionBy(*by).orderBy(F.asc_nulls_last("f1"), "label")
    return class_metrics.withColumn("worst_rank", F.row_number().over(rank_window))


def build_classification_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a report with one ``entry`` per class plus 'macro avg' and 'weighted avg', each with overall accuracy."""
    evaluation_window = Window.partitionBy(*by)
    accuracy = F.sum("hits").over(evaluation_window) / F.sum("support").over(
        evaluation_window
    )
    entries = F.expr(
        "stack(3, false, label, 1L, true, 'macro avg', 1L, true, 'weighted avg', support)"
    )
    weight = F.col("entry_weight")
    return (
        per_class_metrics(counts, by)
        .withColumn("accuracy", accuracy)
        .select("*", entries.alias("is_average", "entry", "entry_weight"))
        .groupBy(*by, "is_average", "entry")
        .agg(
            F.sum("support").alias("support"),
            *(
                (F.sum(F.col(name) * weight) / F.sum(weight)).alias(name)
                for name in _METRIC_COLUMNS
            ),
            F.max("accuracy").alias("accuracy"),
        )
        .drop("is_average")
    )


def dense_confusion_matrix(
    counts: DataFrame, classes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the zero-filled confusion matrix over ``classes``, raw and normalised by row, column and total.

    Rows with a label or a prediction outside ``classes`` are excluded from all cells and totals.
    """
    counts = checkpoint_dataframe(counts)
    known_classes = string_array(classes)
    is_known = F.array_contains(known_classes, F.col("label")) & F.array_contains(
        known_classes, F.col("prediction")
    )
    empty_cells = (
        counts.groupBy(*by)
        .agg(F.lit(0).alias("n_rows"))
        .withColumn("label", F.explode(known_classes))
        .withColumn("prediction", F.explode(known_classes))
    )
    cells = (
        counts.filter(is_known)
        .unionByName(empty_cells)
        .groupBy(
            *by,
            F.col("label").alias("true_label"),
            F.col("prediction").alias("predicted_label"),
        )
        .agg(F.sum("n_rows").alias("n_rows"))
    )

    def normalise_by(*partition_cols: str) -> Column:
        return safe_divide(
            "n_rows", F.sum("n_rows").over(Window.partitionBy(*by, *partition_cols))
        )

    normalised_cols = {
        "share_of_true": normalise_by("true_label"),
        "share_of_predicted": normalise_by("predicted_label"),
        "share_of_all": normalise_by(),
    }
    return cells.withColumns(normalised_cols)


def top_misclassifications(
    counts: DataFrame, classes: Sequence[str], by: Sequence[str] = (), top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` off-diagonal cells of each evaluation, ranked by share of the true class."""
    rank_window = Window.partitionBy(*by).orderBy(
        F.desc("share_of_true"), "true_label", "predicted_label"
    )
    return (
        dense_confusion_matrix(counts, classes, by)
        .filter(
            (F.col("true_label") != F.col("predicted_label")) & (F.col("n_rows") > 0)
        )
        .withColumn("mistake_rank", F.row_number().over(rank_window))
        .filter(F.col("mistake_rank") <= top_n)
        .select(
            *by,
            "mistake_rank",
            "true_label",
            "predicted_label",
            "n_rows",
            "share_of_true",
        )
    )


def _with_class_metrics(class_totals: DataFrame) -> DataFrame:
    metrics = {
        "precision": safe_divide("hits", "predicted"),
        "recall": safe_divide("hits", "support"),
        "f1": safe_divide(2 * F.col("hits"), F.col("support") + F.col("predicted")),
    }
    return class_totals.withColumns(metrics)
