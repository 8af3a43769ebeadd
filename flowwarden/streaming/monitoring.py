"""Streaming aggregations over flows and predictions.

Each job keeps only a few rows of state per model. Partial aggregation handles skew from a dominant
model or class, and no watermark is needed, so late rows are never dropped.

Prediction streams contain ``model_name``, ``label`` and a non-null ``prediction``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowwarden.operators import evaluation
from flowwarden.operators.decisions import with_alert_flags, with_top_class
from flowwarden.operators.profiling import count_missing_and_infinite
from flowwarden.schema import BENIGN, FEATURES
from flowwarden.streaming.runtime import StreamJob
from flowwarden.taxonomy import Taxonomy

ALERTS_TABLE = "alerts"
SUMMARY_TABLE = "summary"
TOP_ATTACKS_TABLE = "top_attacks"
HOURLY_TABLE = "hourly_alerts"
CLASS_REPORT_TABLE = "class_report"
FEED_QUALITY_TABLE = "feed_quality"


def logged_predictions(score_log: DataFrame) -> DataFrame:
    """Add each score log row's top class as ``prediction``, dropping rows without one."""
    return with_top_class(score_log).filter(F.col("prediction").isNotNull())


def append_alerts(predictions: DataFrame, job: StreamJob) -> StreamingQuery:
    """Append every logged prediction to ``alerts`` with its alert and misclassification flags."""
    flagged = with_alert_flags(predictions).select(
        "score_id",
        "sent_at",
        "model_name",
        "prediction",
        "confidence",
        "is_alert",
        "misclassified",
    )
    return job.append(ALERTS_TABLE, flagged)


def track_summary(predictions: DataFrame, job: StreamJob) -> StreamingQuery:
    """Maintain each model's row count, alert rate and accuracy on labelled rows in ``summary``."""
    totals = predictions.groupBy("model_name").agg(
        *_alert_aggregates(),
        F.count("label").alias("n_labelled"),
        F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"),
    )
    accuracy = F.try_divide("n_correct", "n_labelled")
    return job.keep_current(SUMMARY_TABLE, totals.withColumn("accuracy", accuracy))


def track_top_attacks(
    predictions: DataFrame, job: StreamJob, id_column: str = "score_id", top_n: int = 3
) -> StreamingQuery:
    """Maintain each model's most frequently predicted attacks in ``top_attacks``.

    Ties are broken by the lowest ``id_column`` value, which increases in arrival order.
    """
    first_id_column = f"first_{id_column}"
    totals = (
        predictions.filter(F.col("prediction") != BENIGN)
        .groupBy("model_name", "prediction")
        .agg(F.count("*").alias("n_rows"), F.min(id_column).alias(first_id_column))
    )
    rank_window = Window.partitionBy("model_name").orderBy(
        F.desc("n_rows"), first_id_column, "prediction"
    )

    def select_top_attacks(state: DataFrame) -> DataFrame:
        rank = F.row_number().over(rank_window).alias("attack_rank")
        ranked = state.select(
            "model_name", rank, "prediction", "n_rows", first_id_column
        )
        return ranked.filter(F.col("attack_rank") <= top_n)

    return job.keep_current(TOP_ATTACKS_TABLE, totals, select_top_attacks)


def track_hourly_alerts(predictions: DataFrame, job: StreamJob) -> StreamingQuery:
    """Maintain each model's alert rate per UTC hour of ``sent_at``; late rows update their event-time window."""
    totals = (
        predictions.groupBy("model_name", F.window("sent_at", "1 hour"))
        .agg(*_alert_aggregates())
        .selectExpr(
            "model_name",
            "window.start AS hour_start",
            "n_rows",
            "n_alerts",
            "alert_rate",
        )
    )
    return job.keep_current(HOURLY_TABLE, totals)


def track_class_report(
    predictions: DataFrame, job: StreamJob, taxonomy: Taxonomy
) -> StreamingQuery:
    """Maintain each model's precision, recall and F1 for every known class in ``class_report``."""
    # Map unknown labels to a single null key so that invalid labels cannot grow the state.
    label_cols = (
        F.when(taxonomy.contains(F.col(c)), F.col(c)).alias(c)
        for c in ("label", "prediction")
    )
    counts = (
        predictions.filter(F.col("label").isNotNull())
        .groupBy("model_name", *label_cols)
        .agg(F.count("*").alias("n_rows"))
    )
    return job.keep_current(
        CLASS_REPORT_TABLE,
        counts,
        lambda state: evaluation.known_class_metrics(
            state, taxonomy.labels, ["model_name"]
        ),
    )


def track_feed_quality(
    flows: DataFrame, job: StreamJob, features: Sequence[str] = FEATURES
) -> StreamingQuery:
    """Maintain per-feature counts of raw values that need imputation in ``feed_quality``."""
    imputed_share = F.try_divide(
        F.col("missing_cells") + F.col("infinite_cells"), "n_rows"
    )
    totals = count_missing_and_infinite(flows, features).filter(F.col("n_rows") > 0)
    return job.keep_current(
        FEED_QUALITY_TABLE, totals.withColumn("imputed_share", imputed_share)
    )


def _alert_aggregates() -> list[Column]:
    n_rows = F.count("*")
    n_alerts = F.count_if(F.col("prediction") != BENIGN)
    return [
        n_rows.alias("n_rows"),
        n_alerts.alias("n_alerts"),
        (n_alerts / n_rows).alias("alert_rate"),
    ]
