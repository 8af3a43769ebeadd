"""Queries on raw captures, scoring requests and stored splits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from flowwarden.operators.cleaning import clean_labels, coerce_features
from flowwarden.plans.workspace import Workspace
from flowwarden.schema import SAMPLE_COLUMNS
from flowwarden.session import materialize, scratch_folder
from flowwarden.sources import captures, requests
from flowwarden.sources.splits import StoredSplits
from flowwarden.sources.tables import read_table, read_taxonomy


def capture_header_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which raw files will be loaded and how each header differs from the schema."""
    return captures.header_report(read_table(spark, data_dir, "capture_lines"))


def capture_cell_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of casting each feature's raw CSV values to numbers."""
    return captures.Captures.from_lines(
        read_table(spark, data_dir, "capture_lines")
    ).cell_quality()


def validate_requests(
    spark: SparkSession, data_dir: str, rejects_path: str | None = None
) -> DataFrame:
    """Return each request's validation result and write rejected requests to a new rejects table."""
    validated_requests = requests.check_requests(
        read_table(spark, data_dir, "predict_requests")
    )
    validation_results = materialize(validated_requests.drop("records"), "verdicts")
    requests.rejected_requests(validation_results).write.parquet(
        rejects_path or scratch_folder(spark, "rejects")
    )
    return validation_results.select(*requests.VALIDATION_COLUMNS)


def request_field_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation errors by record and field, so clients can fix invalid requests."""
    return requests.field_errors(read_table(spark, data_dir, "predict_requests"))


def parse_request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records of accepted requests into typed rows."""
    validated_requests = requests.check_requests(
        read_table(spark, data_dir, "predict_requests")
    )
    return requests.accepted_records(validated_requests)


def store_and_load_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the held-out flows of known classes with encoded labels, then reload and union the splits."""
    labels = read_taxonomy(spark, data_dir).labels
    flows = read_table(spark, data_dir, "holdout_flows").select(
        "flow_id", "split", *SAMPLE_COLUMNS
    )
    known_flows = coerce_features(clean_labels(flows, labels))
    stored_splits = StoredSplits.save(
        known_flows, Workspace.scratch(spark).holdout, labels
    )
    if not stored_splits.sizes:
        return stored_splits.all_rows()
    return reduce(DataFrame.union, map(stored_splits.load, stored_splits.sizes))
