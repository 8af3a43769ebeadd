"""Shared test data builders and assertion helpers."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from flowwarden.operators.reshape import create_small_dataframe
from flowwarden.schema import FEATURES

NAN, INF = math.nan, math.inf
FEATURE_FIELDS = ", ".join(f"`{name}` double" for name in FEATURES)


def make_flows_df(spark: SparkSession, flows: Sequence[dict]) -> DataFrame:
    """Build a flows DataFrame. Features default to 0 and ``flow_id`` to the 1-based row number."""
    rows = (
        (
            flow.get("flow_id", row_number),
            *(flow.get(name, 0.0) for name in FEATURES),
            flow.get("label"),
        )
        for row_number, flow in enumerate(flows, start=1)
    )
    return create_small_dataframe(
        spark, rows, f"flow_id bigint, {FEATURE_FIELDS}, label string"
    )


def make_labelled_ids_df(
    spark: SparkSession, class_counts: dict[str | None, int]
) -> DataFrame:
    """Build a ``(flow_id, label)`` DataFrame with consecutive IDs within each class."""
    labels = [label for label, count in class_counts.items() for _ in range(count)]
    return create_small_dataframe(
        spark, enumerate(labels), "flow_id bigint, label string"
    )


def write_files(base_dir: Path, files: dict[str, Sequence[str]]) -> str:
    """Write text files from a mapping of relative path to lines and return the base directory."""
    for name, lines in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(base_dir)


def read_arrow(data_dir: str, name: str) -> pa.Table:
    """Read a Parquet table from the data directory with PyArrow, bypassing Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet")


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic, engine-independent order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` has exactly the expected rows in any order, comparing doubles within ``tolerance``."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected), (actual[:5], expected[:5])
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        assert actual_row == expected_row or all(
            _values_match(a, b, tolerance) for a, b in pairs
        ), (actual_row, expected_row)


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` matches DuckDB's result for ``query`` over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = pa.table(connection.sql(query))
    assert df.columns == expected.column_names
    assert_rows(df, collect_sorted_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a session config for the ``with`` block, then unset it. Any previous value is not restored."""
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def to_naive_utc(value: object) -> object:
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value

    def sort_key(row: tuple) -> tuple:
        non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
        return non_float_keys, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted((tuple(map(to_naive_utc, row)) for row in rows), key=sort_key)


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
