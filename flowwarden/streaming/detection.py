"""Preprocessing and classifying a live feed of raw flows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowwarden.models.store import SavedModel
from flowwarden.operators.decisions import with_alert_flags
from flowwarden.operators.preprocessing import Preprocessor
from flowwarden.session import spread
from flowwarden.streaming import monitoring
from flowwarden.streaming.runtime import StreamJob

FEATURES_TABLE = "features"
DETECTIONS_TABLE = "detections"


def append_features(
    feed: DataFrame, preprocessor: Preprocessor, job: StreamJob
) -> StreamingQuery:
    """Preprocess incoming flows and append them to ``features``."""
    return job.append(FEATURES_TABLE, preprocessor.transform(feed))


def build_detections(raw_flows: DataFrame, model: SavedModel) -> DataFrame:
    """Score batch or streaming flows, replacing their features with predictions and alert flags."""
    predictions = model.serve(raw_flows).drop(
        *model.preprocessor.features, "p_benign", "probabilities"
    )
    return with_alert_flags(predictions).withColumn("model_name", F.lit(model.name))


def detect_attacks(
    feed: DataFrame, model: SavedModel, job: StreamJob
) -> list[StreamingQuery]:
    """Append scored flows to ``detections`` and maintain ``summary`` and ``top_attacks``.

    The aggregations read from ``detections`` instead of the feed, so each flow is scored once.
    """
    scoring_query, detections = job.relay(
        DETECTIONS_TABLE, build_detections(spread(feed), model)
    )
    return [
        scoring_query,
        monitoring.track_summary(detections, job),
        monitoring.track_top_attacks(detections, job, id_column="flow_id"),
    ]
