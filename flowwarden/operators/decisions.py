"""Decision rules that convert class probabilities into predictions.

All rules are row-wise, so they require no shuffle and also work on streaming DataFrames.

Flat scores are a column ``probs: array<struct<label, p>>``. Stage scores are ``p_attack`` and
``families: array<struct<family, p, classes: array<struct<label, p>>>>``, where a family's ``p`` is
conditional on an attack and a class's ``p`` on its family.

Hierarchical models have two decision rules, which can disagree. :func:`with_routed_prediction`
greedily follows the most probable branch at each stage and is used for evaluation.
:func:`with_marginal_prediction` selects the class with the highest marginal probability and is
used for serving.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.literals import string_array
from flowwarden.functions.numeric import is_finite
from flowwarden.functions.scores import (
    get_top_entry,
    get_label_probability,
    filter_valid_entries,
)
from flowwarden.operators.reshape import with_pushdown_barrier
from flowwarden.schema import BENIGN

# Below 0.5 because a missed attack costs more than a false alert.
DEFAULT_GATE_THRESHOLD = 0.3


def with_top_class(scores_df: DataFrame) -> DataFrame:
    """Add the most probable class as ``prediction`` and its probability as ``confidence``."""
    top_entry_df = scores_df.withColumn(
        "_best", with_pushdown_barrier(get_top_entry(F.col("probs")))
    )
    prediction_cols = {
        "prediction": F.col("_best.label"),
        "confidence": F.col("_best.p"),
    }
    return top_entry_df.withColumns(prediction_cols).drop("_best")


def with_benign_gap(scores_df: DataFrame) -> DataFrame:
    """Add ``top_class`` and ``gap``, its probability margin over benign. Drop rows with no top class."""
    predictions_df = with_top_class(scores_df).filter(F.col("prediction").isNotNull())
    gap = F.col("confidence") - get_label_probability(F.col("probs"), BENIGN)
    return predictions_df.select(
        *scores_df.columns, F.col("prediction").alias("top_class"), gap.alias("gap")
    )


def with_margin_prediction(scores_df: DataFrame, margin: float) -> DataFrame:
    """Predict benign unless the top class's probability exceeds the benign one by more than ``margin``."""
    prediction = F.when(F.col("gap") <= margin, BENIGN).otherwise(F.col("top_class"))
    return with_benign_gap(scores_df).withColumn("prediction", prediction)


def with_best_attack(stage_scores_df: DataFrame) -> DataFrame:
    """Add ``best_family`` and that family's ``best_class``, regardless of ``p_attack``."""
    family = with_pushdown_barrier(get_top_entry(F.col("families"), "family"))
    return (
        stage_scores_df.withColumn("_family", family)
        .withColumn("best_family", F.col("_family.family"))
        .withColumn(
            "best_class",
            with_pushdown_barrier(get_top_entry(F.col("_family.classes"))["label"]),
        )
        .drop("_family")
    )


def with_routed_prediction(
    stage_scores_df: DataFrame, threshold: float = DEFAULT_GATE_THRESHOLD
) -> DataFrame:
    """Add ``is_attack``, ``family`` and ``prediction`` by applying the stages in order.

    A stage with no valid score yields null for it and all later stages; there is no fallback to another family.
    """
    p_attack = F.col("p_attack")
    is_attack = F.when(is_finite(p_attack), p_attack >= threshold)
    prediction_cols = {
        "is_attack": is_attack,
        "family": F.when(is_attack, F.col("best_family")),
        "prediction": F.when(is_attack, F.col("best_class")).when(~is_attack, BENIGN),
    }
    return (
        with_best_attack(stage_scores_df)
        .withColumns(prediction_cols)
        .drop("best_family", "best_class")
    )


def with_marginal_probabilities(stage_scores_df: DataFrame) -> DataFrame:
    """Keep rows with a finite ``p_attack`` and add the positive marginal probabilities as flat ``probs``.

    An attack class's marginal is the product of its three stage probabilities, summed over the families that
    contain it. The result is not renormalised, so the probability mass of a family with no classes is dropped.
    """
    p_attack = F.col("p_attack")

    def compute_path_probs(family: Column) -> Column:
        return F.transform(
            filter_valid_entries(family["classes"]),
            lambda entry: _probability_struct(
                entry["label"], p_attack * family["p"] * entry["p"]
            ),
        )

    attack_paths = F.flatten(F.transform(_scored_families(), compute_path_probs))
    paths = F.concat(
        F.array(_probability_struct(F.lit(BENIGN), 1 - p_attack)),
        F.coalesce(attack_paths, F.array()),
    )

    def sum_label_probs(label: Column) -> Column:
        label_paths = F.filter("_paths", lambda path: path["label"] == label)
        return _probability_struct(
            label, F.aggregate(label_paths["p"], F.lit(0.0), lambda acc, p: acc + p)
        )

    labels = F.array_distinct("_paths.label")
    has_duplicates = F.size(labels) < F.size("_paths")
    marginals = F.when(has_duplicates, F.transform(labels, sum_label_probs)).otherwise(
        F.col("_paths")
    )
    return (
        stage_scores_df.filter(is_finite(p_attack))
        .withColumn("_paths", paths)
        .withColumn(
            "probs",
            with_pushdown_barrier(F.filter(marginals, lambda entry: entry["p"] > 0)),
        )
        .drop("_paths")
    )


def with_marginal_prediction(
    stage_scores_df: DataFrame, class_order: Sequence[str]
) -> DataFrame:
    """Add ``prediction`` and ``confidence`` for the class with the highest marginal probability.

    Ties are broken by ``class_order``; unlisted labels sort last, by code point.
    """
    order = string_array(class_order)

    def build_sort_key(label: Column) -> Column:
        position = F.array_position(order, label)
        return F.struct(
            (position == 0).alias("unknown"), position.alias("at"), label.alias("label")
        )

    tied_labels = F.filter("probs", lambda entry: entry["p"] == F.col("confidence"))[
        "label"
    ]
    top_label = F.array_min(F.transform(tied_labels, build_sort_key))["label"]
    return (
        with_marginal_probabilities(stage_scores_df)
        .withColumn(
            "confidence",
            with_pushdown_barrier(F.coalesce(F.array_max("probs.p"), F.lit(0.0))),
        )
        .withColumn("prediction", F.coalesce(top_label, F.lit(BENIGN)))
        .drop("probs")
    )


def with_alert_flags(predictions_df: DataFrame) -> DataFrame:
    """Add ``is_alert`` and ``misclassified``. The latter is null for unlabelled flows."""
    prediction = F.col("prediction")
    flags = {
        "is_alert": prediction != BENIGN,
        "misclassified": prediction != F.col("label"),
    }
    return predictions_df.withColumns(flags)


def _probability_struct(label: Column, probability: Column) -> Column:
    return F.struct(label.alias("label"), probability.alias("p"))


def _scored_families() -> Column:
    valid_families = filter_valid_entries(F.col("families"), "family")
    return F.filter(valid_families, lambda family: family["classes"].isNotNull())
