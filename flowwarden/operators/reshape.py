"""Helpers for reshaping features between wide and long format and for controlling query plans."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowwarden.functions.literals import sql_name, string_array
from flowwarden.session import apply_wide_plan_settings


def feature_array(features: Sequence[str]) -> Column:
    """Combine the feature columns into one ``array<double>``."""
    return F.expr(
        f"array({', '.join(f'double({sql_name(name)})' for name in features)})"
    )


def feature_name_column(features: Sequence[str]) -> Column:
    """Look up the ``feature`` name for the index in the ``position`` column."""
    return F.get(string_array(features), F.col("position")).alias("feature")


def melt(
    flows: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the features into one ``(position, value)`` row per input row and feature."""
    return flows.select(
        *keep, F.posexplode(feature_array(features)).alias("position", "value")
    )


def every_position(spark: SparkSession, features: Sequence[str]) -> DataFrame:
    """Return one ``position`` row per feature, so aggregations can retain features with no input rows."""
    return spark.range(len(features), numPartitions=1).selectExpr("int(id) AS position")


def aggregate_features(
    flows: DataFrame, features: Sequence[str], agg_templates: Mapping[str, str]
) -> DataFrame:
    """Aggregate every feature in one scan, returning ``(position, feature, *aggregates)`` rows.

    ``agg_templates`` maps output names to SQL aggregates, with ``{0}`` as the feature placeholder.
    """

    def build_agg_struct(name: str) -> str:
        fields = (
            f"{template.format(sql_name(name))} AS {alias}"
            for alias, template in agg_templates.items()
        )
        return f"struct({', '.join(fields)})"

    apply_wide_plan_settings(flows.sparkSession)
    agg_array = F.expr(f"array({', '.join(map(build_agg_struct, features))})")
    return (
        flows.agg(agg_array.alias("measures"))
        .select(F.posexplode("measures").alias("position", "measure"))
        .select("position", feature_name_column(features), "measure.*")
    )


def replace_columns(df: DataFrame, sql_by_name: Mapping[str, str]) -> DataFrame:
    """Replace existing columns with SQL expressions in one projection, preserving column order."""
    apply_wide_plan_settings(df.sparkSession)
    aliased_exprs = {
        name: f"{sql} AS {sql_name(name)}" for name, sql in sql_by_name.items()
    }
    return df.selectExpr(
        *(aliased_exprs.get(name, sql_name(name)) for name in df.columns)
    )


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so downstream filters do not re-evaluate an expensive expression."""
    return F.explode(F.array(value))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as fitted values per feature or class."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    )
