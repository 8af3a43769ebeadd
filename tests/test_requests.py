"""Tests for JSON request validation and parsing, using Python's JSON parser as the reference."""

from flowwarden.operators.reshape import create_small_dataframe
from flowwarden.queries import ingest
from flowwarden.sources import requests
from tests import plain
from tests.support import assert_rows, read_arrow

# Synthetic request bodies, most of them deliberately invalid.
FIELD_VALUES = (
    '1 -2.5e3 1e999 true false null [1] {} {"k":1,"k":2} "7" "\\u00207.5\\u0020" "+.5" "NaN" '
    '"-nan" "-INF" "Infinity" "" "true" "1d" "0x10" "1_0" "1\\n" "1,5" NaN 01'
).split()
VALID_BODY = '{"a": 1, "b": 2}'
REQUEST_BODIES = [
    *(f'{{"b": 0, "a": {value}}}' for value in FIELD_VALUES),
    *(
        f"[{VALID_BODY}, {element}]"
        for element in (VALID_BODY, "{}", "7", "null", '""', "[]", f"[{VALID_BODY}]")
    ),
    *(
        VALID_BODY + suffix
        for suffix in (" \n", " x", f",{VALID_BODY}", VALID_BODY, "]", "],[]]}")
    ),
    *(f"[{VALID_BODY}]{suffix}" for suffix in (",[]", ",[]]}", "]")),
    '{"a": "junk", "a": 3, "b": 4, "extra": {"a": null}}',
    '{"a": 3, "a": null, "b": 4}',
    '{"A": 1, "nested": {"a": 1}, "b": 2}',
    '\n{\n"a": 1,\n"b": 2\n}',
    "{'a': 1, 'b': 2}",
    *(
        None,
        "",
        " ",
        "null",
        "42",
        '"text"',
        "[]",
        "[ ]",
        "{}",
        "<html>",
        VALID_BODY[:-1],
    ),
]


def test_edge_case_bodies_match_reference_parser(spark):
    bodies = dict(enumerate(REQUEST_BODIES))
    features = ["a", "b"]
    duplicated_df = create_small_dataframe(
        spark, [*bodies.items()] * 2, "request_id bigint, body string"
    )
    expected_results, expected_errors, expected_records = plain.validate_requests(
        bodies, features
    )
    validated_df = requests.check_requests(duplicated_df, features)
    assert_rows(validated_df.select(*requests.VALIDATION_COLUMNS), expected_results)
    assert_rows(requests.field_errors(duplicated_df, features), expected_errors)
    assert_rows(requests.accepted_records(validated_df, features), expected_records)
    expected_rejects = [
        (*result, bodies[result[0]])
        for result in expected_results
        if result[1] != "accepted"
    ]
    assert_rows(requests.rejected_requests(validated_df), expected_rejects)


def test_request_queries_match_reference_parser(spark, medium_dir, tmp_path):
    table = read_arrow(medium_dir, "predict_requests").to_pydict()
    expected_results, expected_errors, expected_records = plain.validate_requests(
        dict(zip(table["request_id"], table["body"]))
    )
    rejects_path = str(tmp_path / "rejects")
    assert_rows(
        ingest.validate_requests(spark, medium_dir, rejects_path), expected_results
    )
    assert spark.read.parquet(rejects_path).count() == sum(
        row[1] != "accepted" for row in expected_results
    )
    assert_rows(ingest.request_field_errors(spark, medium_dir), expected_errors)
    assert_rows(
        ingest.parse_request_records(spark, medium_dir), expected_records, tolerance=0
    )
