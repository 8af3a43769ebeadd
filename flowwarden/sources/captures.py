"""Read raw CSV exports whose headers differ between files.

Spark's CSV reader maps columns by position across all files, which silently swaps reordered columns.
This module reads each header first, then reads all files as string cells in one scan and maps them
using per-file column positions. The query plan is the same for any number of header layouts.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.errors import InvalidInputError, MissingInputError
from flowwarden.functions.literals import sql_name, string_array
from flowwarden.functions.numeric import is_finite, nan_as_null_sql
from flowwarden.functions.text import normalize_column_name, parse_number_sql, strip_bom
from flowwarden.operators.lookup import join_lookup
from flowwarden.operators.reshape import (
    with_pushdown_barrier,
    every_position,
    feature_name_column,
)
from flowwarden.schema import FEATURES
from flowwarden.session import apply_wide_plan_settings, checkpoint_dataframe, spread
from flowwarden.sources.files import RANGE_BYTES, FileSet

logger = logging.getLogger(__name__)

CAPTURE_SUFFIX = ".csv"
_CSV_DIALECT = {"quote": '"', "escape": '"'}


@dataclass(frozen=True)
class Captures:
    """A set of capture files, split into headers and data lines.

    ``headers`` has columns ``(file_path, header_no, names)`` and ``lines`` has ``(file_path, line_no,
    line_text)``. ``width`` is the maximum number of columns in any header.
    """

    headers: DataFrame
    lines: DataFrame
    width: int

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Captures:
        """Recursively load all ``*.csv`` files in a folder, regardless of name. Raise if there are none."""
        return cls.from_files(find_capture_files(spark, folder))

    @classmethod
    def from_files(cls, files: FileSet, range_bytes: int = RANGE_BYTES) -> Captures:
        """Load the given files, with each task reading ``range_bytes`` at a time."""
        headers_df, width = _parse_headers(
            files.first_lines().toDF("file_path", "header_no", "header")
        )
        return cls(
            headers_df,
            files.lines(range_bytes).withColumnRenamed("offset", "line_no"),
            width,
        )

    @classmethod
    def from_lines(cls, lines_df: DataFrame) -> Captures:
        """Load the ``*.csv`` files from a DataFrame of ``(file_path, line_no, line_text)``."""
        lines_df = lines_df.filter(_is_capture_file())
        headers_df, width = _parse_headers(_extract_header_lines(lines_df))
        return cls(headers_df, spread(lines_df), width)

    def flows(self, features: Sequence[str] = FEATURES) -> DataFrame:
        """Parse each data line into ``(file_path, *features, label)``.

        Features missing from a header are filled with 0, with one warning per file. Empty or non-numeric
        cells become null. Raises ``InvalidInputError`` with the file path if a header has no label column.
        """
        self._check_headers(features)
        feature_positions_sql = f"slice(positions, 2, {len(features)})"
        raw_values_sql = f"transform({feature_positions_sql}, cell_no -> IF(cell_no < 0, '0', get(cells, cell_no)))"
        parsed_values_sql = f"transform({raw_values_sql}, text -> {nan_as_null_sql(parse_number_sql('text'))})"
        feature_exprs = (
            f"numbers[{index}] AS {sql_name(name)}"
            for index, name in enumerate(features)
        )
        return (
            self._with_positions(["label", *features])
            .selectExpr(
                "file_path",
                f"{parsed_values_sql} AS numbers",
                "get(cells, positions[0]) AS label",
            )
            .selectExpr("file_path", *feature_exprs, "label")
        )

    def cell_quality(self, features: Sequence[str] = FEATURES) -> DataFrame:
        """Count the absent, empty, non-numeric, infinite and finite cells per feature."""
        categories = ("absent", "empty", "non_numeric", "infinite", "finite")
        category_code = (
            F.when(F.col("cell_no") < 0, categories.index("absent"))
            .when(F.col("cell").isNull(), categories.index("empty"))
            .when(F.col("value").isNull(), categories.index("non_numeric"))
            .when(is_finite(F.col("value")), categories.index("finite"))
            .otherwise(categories.index("infinite"))
        )
        cells_df = (
            self._with_positions(features)
            .select("cells", F.posexplode("positions").alias("position", "cell_no"))
            .withColumn("cell", F.get("cells", F.col("cell_no")))
            .withColumn("value", F.expr(nan_as_null_sql(parse_number_sql("cell"))))
            .select("position", category_code.alias("kind"))
        )
        count_exprs = [
            F.count_if(F.col("kind") == code).alias(f"{name}_cells")
            for code, name in enumerate(categories)
        ]
        return (
            cells_df.unionByName(
                every_position(cells_df.sparkSession, features),
                allowMissingColumns=True,
            )
            .groupBy("position")
            .agg(feature_name_column(features), *count_exprs)
            .drop("position")
        )

    def _with_positions(self, columns: Sequence[str]) -> DataFrame:
        """Return the parsed data lines with each column's index in the file's header, or -1 if absent."""
        positions = F.transform(
            string_array(columns),
            lambda name: (F.array_position("names", name) - 1).cast("int"),
        )
        apply_wide_plan_settings(self.lines.sparkSession)
        layouts_df = self.headers.select(
            "file_path", "header_no", positions.alias("positions")
        )
        lines_df = join_lookup(self.lines, layouts_df, "file_path")
        data_lines_df = lines_df.filter(
            _is_non_blank_line() & (F.col("line_no") > F.col("header_no"))
        )
        return _parse_csv_cells(data_lines_df, "line_text", self.width)

    def _check_headers(self, features: Sequence[str]) -> None:
        report_df = _describe_headers(
            self.headers.filter(F.size("names") > 0), features
        )
        incomplete_headers_df = report_df.filter(
            ~F.col("has_label") | (F.col("missing_features") != "")
        )
        for row in incomplete_headers_df.toLocalIterator():
            if not row.has_label:
                raise InvalidInputError(
                    f"The header of {row.file_path} has no label column"
                )
            logger.warning(
                "%s lacks %s; filled with 0", row.file_path, row.missing_features
            )


def find_capture_files(spark: SparkSession, folder: str) -> FileSet:
    """List the capture files under ``folder``. Raise ``MissingInputError`` if there are none."""
    files = FileSet.find(spark, folder, CAPTURE_SUFFIX)
    if files.listing.isEmpty():
        raise MissingInputError(f"No {CAPTURE_SUFFIX} file in {folder}")
    return files


def header_report(lines_df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Report whether each file in ``lines_df`` is ingested and how its header differs from the schema."""
    headers_df, _ = _parse_headers(_extract_header_lines(lines_df))
    return _describe_headers(headers_df, features, "data_rows")


def _describe_headers(
    headers_df: DataFrame, features: Sequence[str], *passthrough_columns: str
) -> DataFrame:
    expected_columns = string_array([*features, "label"])
    extra_columns = F.filter(
        "names", lambda name: ~F.array_contains(expected_columns, name)
    )
    return headers_df.select(
        "file_path",
        _is_capture_file().alias("is_read"),
        F.array_contains("names", "label").alias("has_label"),
        F.array_join(F.array_except(string_array(features), "names"), ",").alias(
            "missing_features"
        ),
        F.array_join(extra_columns, ",").alias("extra_columns"),
        *passthrough_columns,
    )


def _extract_header_lines(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``header`` (first non-blank line), its ``header_no`` and the ``data_rows`` count."""
    non_blank_line_no = F.when(_is_non_blank_line(), F.col("line_no"))
    return lines_df.groupBy("file_path").agg(
        F.min(non_blank_line_no).alias("header_no"),
        F.min_by("line_text", non_blank_line_no).alias("header"),
        F.greatest(F.count(non_blank_line_no) - 1, F.lit(0)).alias("data_rows"),
    )


def _parse_headers(header_lines_df: DataFrame) -> tuple[DataFrame, int]:
    """Parse each ``header`` into normalized ``names``. Return the result and the maximum column count."""
    header_lines_df = checkpoint_dataframe(
        header_lines_df.withColumn("header", strip_bom(F.col("header")))
    )
    n_columns = (
        F.regexp_count(F.regexp_replace("header", '"[^"]*"', ""), F.lit(",")) + 1
    )
    width = header_lines_df.agg(F.max(n_columns)).first()[0] or 1
    column_names = F.transform(
        F.slice("cells", 1, F.coalesce(n_columns, F.lit(0))),
        lambda cell: normalize_column_name(F.coalesce(cell, F.lit(""))),
    )
    headers_df = _parse_csv_cells(header_lines_df, "header", width).withColumn(
        "names", with_pushdown_barrier(column_names)
    )
    return headers_df.drop("header", "cells"), width


def _parse_csv_cells(lines_df: DataFrame, text_column: str, width: int) -> DataFrame:
    parsed_df = lines_df.withColumn(
        "parsed", F.from_csv(text_column, _cell_schema(width), _CSV_DIALECT)
    )
    return parsed_df.selectExpr(*lines_df.columns, "array(parsed.*) AS cells")


def _cell_schema(width: int) -> str:
    return ", ".join(f"cell_{index} string" for index in range(width))


def _is_non_blank_line() -> Column:
    """Check for a non-blank line using the same rule as Spark's CSV reader."""
    return F.col("line_text").rlike(r"[^\x00-\x20]")


def _is_capture_file() -> Column:
    return F.col("file_path").endswith(CAPTURE_SUFFIX)
