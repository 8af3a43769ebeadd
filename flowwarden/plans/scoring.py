"""Score requests in batch and refresh metrics from logged scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.models.store import SavedModel
from flowwarden.operators.decisions import with_top_class
from flowwarden.operators.evaluation import confusion_counts
from flowwarden.schema import HELD_OUT_SPLITS
from flowwarden.session import materialize, spread
from flowwarden.sources import metric_files
from flowwarden.sources.requests import (
    accepted_records,
    check_requests,
    rejected_requests,
)
from flowwarden.storage import VersionedOutput, Version
from flowwarden.taxonomy import DEFAULT_TAXONOMY, Taxonomy

RESPONSES_TABLE = "responses"
REJECTS_TABLE = "rejects"


def build_responses(validated_requests: DataFrame, model: SavedModel) -> DataFrame:
    """Return the prediction and class probabilities for each record in the accepted requests."""
    features = model.preprocessor.features
    return model.serve(spread(accepted_records(validated_requests, features))).drop(
        *features
    )


def answer_requests(
    requests: DataFrame, model: SavedModel, output: VersionedOutput
) -> Version:
    """Validate and score raw requests, then publish the ``responses`` and ``rejects`` tables."""
    validated_requests = materialize(
        check_requests(requests, model.preprocessor.features), "requests"
    )
    draft = output.draft()
    draft.write_table(REJECTS_TABLE, rejected_requests(validated_requests))
    draft.write_table(RESPONSES_TABLE, build_responses(validated_requests, model))
    return draft.publish(_model_metadata(model))


def classify_flows(
    raw_flows: DataFrame, model: SavedModel, output: VersionedOutput
) -> Version:
    """Score every raw flow and publish the results as ``responses``, dropping the feature columns."""
    draft = output.draft()
    predictions = model.serve(spread(raw_flows)).drop(*model.preprocessor.features)
    draft.write_table(RESPONSES_TABLE, predictions)
    return draft.publish(_model_metadata(model))


def refresh_metrics(
    score_log: DataFrame, metrics_folder: str, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Overwrite the metrics file of every model that has labelled val or test scores in the log.

    Returns all saved metrics in the folder after the update, with those models flagged as ``refreshed``.
    """
    spark = score_log.sparkSession
    held_out = score_log.filter(F.col("split").isin(*HELD_OUT_SPLITS))
    counts = confusion_counts(with_top_class(held_out), ["model_name", "split"])
    metrics_by_model = dict(metric_files.iter_metric_entries(counts, taxonomy.labels))
    metric_files.write_metric_files(spark, metrics_folder, metrics_by_model)
    saved_metrics = metric_files.parse_saved_metrics(
        metric_files.read_metric_folder(spark, metrics_folder)
    )
    return saved_metrics.withColumn(
        "refreshed", F.col("model_name").isin(list(metrics_by_model))
    )


def _model_metadata(model: SavedModel) -> dict:
    return {"model": model.name, "model_version": model.version.name}
