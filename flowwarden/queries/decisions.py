"""Queries that turn logged probabilities into predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.operators import decisions
from flowwarden.sources.tables import read_table, read_taxonomy


def top_class_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most probable class and its probability for each logged score."""
    predictions = decisions.with_top_class(read_table(spark, data_dir, "score_log"))
    return predictions.select("score_id", "model_name", "prediction", "confidence")


def benign_margin_predictions(
    spark: SparkSession, data_dir: str, margin: float = 0.25
) -> DataFrame:
    """Predict benign unless the top class exceeds the benign probability by more than ``margin``."""
    predictions = decisions.with_margin_prediction(
        read_table(spark, data_dir, "score_log"), margin
    )
    return predictions.select(
        "score_id", "model_name", "top_class", "gap", "prediction"
    )


def routed_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each flow through the gate, family and class stages, as when evaluating a hierarchical model."""
    predictions = decisions.with_routed_prediction(
        read_table(spark, data_dir, "stage_log")
    )
    return predictions.select("score_id", "is_attack", "family", "prediction")


def marginal_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the three stages' scores into one marginal probability per flow and class."""
    marginals = decisions.with_marginal_probabilities(
        read_table(spark, data_dir, "stage_log")
    )
    return marginals.select("score_id", F.inline("probs").alias("label", "probability"))


def marginal_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the class with the highest marginal probability, as when serving a hierarchical model."""
    class_order = read_taxonomy(spark, data_dir).class_order
    predictions = decisions.with_marginal_prediction(
        read_table(spark, data_dir, "stage_log"), class_order
    )
    return predictions.select("score_id", "prediction", "confidence")
