"""Validation and scoring of a stream of raw JSON requests.

Requests are parsed once into the ``intake`` table, which feeds the queries for accepted and rejected
requests. Retries must be deduplicated however late they arrive, so the intake query keeps every
request id in state. For a long-running stream, use the RocksDB state store, which keeps it on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flowwarden.models.store import SavedModel
from flowwarden.plans.scoring import REJECTS_TABLE, RESPONSES_TABLE, build_responses
from flowwarden.sources.requests import (
    accepted_records,
    check_requests,
    rejected_requests,
)
from flowwarden.streaming.runtime import StreamJob

INTAKE_TABLE = "intake"
RECORDS_TABLE = "records"


def route_requests(feed: DataFrame, job: StreamJob) -> list[StreamingQuery]:
    """Append accepted requests to ``records`` as typed rows, and rejected requests to ``rejects``."""
    intake_query, validated = job.relay(INTAKE_TABLE, check_requests(feed))
    return [
        intake_query,
        job.append(RECORDS_TABLE, accepted_records(validated)),
        job.append(REJECTS_TABLE, rejected_requests(validated)),
    ]


def serve_requests(
    feed: DataFrame, model: SavedModel, job: StreamJob
) -> list[StreamingQuery]:
    """Append predictions for accepted requests to ``responses``, and rejected requests to ``rejects``."""
    intake_query, validated = job.relay(
        INTAKE_TABLE, check_requests(feed, model.preprocessor.features)
    )
    return [
        intake_query,
        job.append(RESPONSES_TABLE, build_responses(validated, model)),
        job.append(REJECTS_TABLE, rejected_requests(validated)),
    ]
