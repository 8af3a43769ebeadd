"""Validation and parsing of raw JSON scoring requests, in batch or streaming mode.

A request's ``body`` is one record or a list of records. A record is valid if every feature is a
top-level field containing a number, a boolean or a numeric string. If any record is invalid, the
whole request is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.literals import sql_name
from flowwarden.functions.numeric import nan_as_null_sql
from flowwarden.functions.text import (
    parse_json_objects,
    parse_number_sql,
    build_variant_schema,
)
from flowwarden.operators.reshape import with_pushdown_barrier, feature_name_column
from flowwarden.schema import FEATURES
from flowwarden.session import spread

ACCEPTED = "accepted"
VALIDATION_COLUMNS = ("request_id", "status", "n_records", "n_invalid")

_FIELD_VALUE_SQL = (
    f"IF(schema_of_variant(field) = 'STRING', {parse_number_sql('CAST(field AS string)')}, "
    "try_cast(field AS double))"
)


def check_requests(
    requests: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Validate requests and deduplicate retries, returning one row per ``request_id``.

    ``status`` is 'malformed', 'empty', 'invalid' or 'accepted'. Accepted requests keep their
    ``records`` as numeric arrays and rejected requests keep their ``body``. Deduplication runs
    after parsing, so the shuffle moves numbers instead of JSON text.
    """
    is_accepted = F.col("status") == ACCEPTED
    validated = _parse_and_validate(requests, features).select(
        *VALIDATION_COLUMNS,
        F.when(is_accepted, F.col("records")).alias("records"),
        F.when(~is_accepted, F.col("body")).alias("body"),
    )
    return validated.dropDuplicates(["request_id"])


def accepted_records(
    validated: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Explode accepted requests into ``(request_id, record_no, *features)``, converting NaN to null."""
    feature_exprs = (
        f"{nan_as_null_sql(f'record[{position}]')} AS {sql_name(name)}"
        for position, name in enumerate(features)
    )
    records = validated.select(
        "request_id", F.posexplode("records").alias("record_no", "record")
    )
    return records.selectExpr("request_id", "record_no", *feature_exprs)


def rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the validation result and body of each rejected request."""
    return validated.filter(F.col("status") != ACCEPTED).select(
        *VALIDATION_COLUMNS, "body"
    )


def field_errors(requests: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return ``(request_id, record_no, feature, problem)`` for each 'missing' or 'not_numeric' field."""
    is_present = F.map_contains_key("fields", F.col("feature"))
    return (
        _parse_and_validate(requests, features)
        .filter(F.col("n_invalid") > 0)
        .withColumn("objects", parse_json_objects(F.col("body"), "map<string, string>"))
        .select(
            "request_id",
            F.posexplode(F.arrays_zip("records", "objects")).alias(
                "record_no", "record"
            ),
        )
        .selectExpr(
            "request_id",
            "record_no",
            "record.objects AS fields",
            "record.records AS numbers",
        )
        .select("*", F.posexplode("numbers").alias("position", "number"))
        .filter(F.col("number").isNull())
        .select("request_id", "record_no", feature_name_column(features), "fields")
        .withColumn("problem", F.when(is_present, "not_numeric").otherwise("missing"))
        .drop("fields")
        .distinct()
    )


def _parse_and_validate(requests: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the validation columns and ``records``: each record's values in feature order, null if invalid."""
    fields_sql = ", ".join(f"item.{sql_name(name)}" for name in features)
    records = F.expr(
        f"transform(objects, item -> transform(array({fields_sql}), field -> {_FIELD_VALUE_SQL}))"
    )
    n_invalid = F.array_size(
        F.filter("records", lambda record: F.exists(record, F.isnull))
    )
    status = (
        F.when(F.col("records").isNull(), "malformed")
        .when(F.col("n_records") == 0, "empty")
        .when(F.col("n_invalid") > 0, "invalid")
        .otherwise(ACCEPTED)
    )
    requests = requests.select("request_id", "body")
    return (
        spread(
            _deduplicate_within_batch(requests) if requests.isStreaming else requests
        )
        .withColumn(
            "objects", parse_json_objects(F.col("body"), build_variant_schema(features))
        )
        .withColumn("records", with_pushdown_barrier(records))
        .withColumn("n_records", F.coalesce(F.array_size("records"), F.lit(0)))
        .withColumn("n_invalid", F.coalesce(n_invalid, F.lit(0)))
        .withColumn("status", status)
    )


def _deduplicate_within_batch(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id`` within each Arrow batch.

    Streaming ``dropDuplicates`` does no map-side deduplication before its shuffle, so a retry storm
    would otherwise skew a single task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["request_id"], return_index=True)[1])

    return requests.mapInArrow(deduplicate_batches, requests.schema)
