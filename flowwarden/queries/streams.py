"""Queries that run a streaming job over all available data in a table and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowwarden.plans.scoring import RESPONSES_TABLE
from flowwarden.queries.features import saved_preprocessor
from flowwarden.queries.training import served_model
from flowwarden.schema import (
    FEATURES,
    LIVE_FLOW_SCHEMA,
    REQUEST_SCHEMA,
    SCORE_LOG_SCHEMA,
)
from flowwarden.session import scratch_folder
from flowwarden.sources.requests import VALIDATION_COLUMNS
from flowwarden.sources.tables import read_taxonomy, table_path
from flowwarden.streaming import detection, monitoring, requests
from flowwarden.streaming.runtime import StreamJob, read_parquet_stream, await_queries


def stream_detect_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incoming live flow with the saved hierarchical model."""
    job = _create_stream_job(spark)
    await_queries(
        *detection.detect_attacks(
            _read_flow_stream(spark, data_dir), served_model(spark, data_dir), job
        )
    )
    return job.appended(detection.DETECTIONS_TABLE).drop("model_name")


def stream_transform_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved preprocessor to each incoming live flow."""
    job = _create_stream_job(spark)
    preprocessor = saved_preprocessor(spark, data_dir)
    await_queries(
        detection.append_features(_read_flow_stream(spark, data_dir), preprocessor, job)
    )
    return job.appended(detection.FEATURES_TABLE).selectExpr("flow_id", *FEATURES)


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and infinite values per feature in the live feed."""
    job = _create_stream_job(spark)
    await_queries(
        monitoring.track_feed_quality(_read_flow_stream(spark, data_dir), job)
    )
    return job.current(monitoring.FEED_QUALITY_TABLE)


def stream_validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each incoming request, with retries deduplicated."""
    job = _create_stream_job(spark)
    await_queries(*requests.route_requests(_read_request_stream(spark, data_dir), job))
    return job.appended(requests.INTAKE_TABLE).select(*VALIDATION_COLUMNS)


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each record of the accepted incoming requests with the saved hierarchical model."""
    job = _create_stream_job(spark)
    await_queries(
        *requests.serve_requests(
            _read_request_stream(spark, data_dir), served_model(spark, data_dir), job
        )
    )
    return job.appended(RESPONSES_TABLE).drop("probabilities")


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged prediction with alert and misclassification flags."""
    job = _create_stream_job(spark)
    await_queries(
        monitoring.append_alerts(_read_prediction_stream(spark, data_dir), job)
    )
    return job.appended(monitoring.ALERTS_TABLE)


def stream_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running prediction count, alert rate and accuracy per model."""
    job = _create_stream_job(spark)
    await_queries(
        monitoring.track_summary(_read_prediction_stream(spark, data_dir), job)
    )
    return job.current(monitoring.SUMMARY_TABLE)


def stream_top_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequently predicted attacks per model."""
    job = _create_stream_job(spark)
    await_queries(
        monitoring.track_top_attacks(_read_prediction_stream(spark, data_dir), job)
    )
    return job.current(monitoring.TOP_ATTACKS_TABLE)


def stream_hourly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly alert rate per model, based on ``sent_at``."""
    job = _create_stream_job(spark)
    await_queries(
        monitoring.track_hourly_alerts(_read_prediction_stream(spark, data_dir), job)
    )
    return job.current(monitoring.HOURLY_TABLE)


def stream_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running precision, recall and F1 per model and known class."""
    job = _create_stream_job(spark)
    taxonomy = read_taxonomy(spark, data_dir)
    await_queries(
        monitoring.track_class_report(
            _read_prediction_stream(spark, data_dir), job, taxonomy
        )
    )
    return job.current(monitoring.CLASS_REPORT_TABLE)


def _create_stream_job(spark: SparkSession) -> StreamJob:
    return StreamJob(spark, scratch_folder(spark, "stream"))


def _read_flow_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, "live_flows"), LIVE_FLOW_SCHEMA
    )


def _read_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, "predict_requests"), REQUEST_SCHEMA
    )


def _read_prediction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    scores_df = read_parquet_stream(
        spark, table_path(data_dir, "score_log"), SCORE_LOG_SCHEMA
    )
    return monitoring.logged_predictions(scores_df)
