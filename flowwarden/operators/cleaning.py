"""Label cleaning and deduplication."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.errors import InvalidInputError
from flowwarden.functions.literals import sql_name, string_array
from flowwarden.functions.numeric import nan_as_null_sql
from flowwarden.functions.text import WHITESPACE, strip
from flowwarden.operators.reshape import replace_columns
from flowwarden.schema import FEATURES


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``InvalidInputError`` listing any required columns that are missing."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise InvalidInputError(f"Required columns are missing: {', '.join(missing)}")


def coerce_features(
    flows_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Cast every feature to double. NaN and non-numeric values become null."""
    require_columns(flows_df, features)
    cast_exprs = {
        name: nan_as_null_sql(f"try_cast({sql_name(name)} AS double)")
        for name in features
    }
    return replace_columns(flows_df, cast_exprs)


def clean_labels(
    flows_df: DataFrame, allowed_labels: Collection[str] | None = None
) -> DataFrame:
    """Trim whitespace from labels and keep rows whose trimmed label is non-empty and allowed.

    ``None`` allows every label and an empty collection allows none.
    """
    label = _stripped_label()
    if allowed_labels is not None:
        # Fast path: most labels are already clean, and a lookup is much cheaper than trimming.
        raw_label = F.col("label").cast("string")
        canonical_labels = [
            name for name in allowed_labels if name == name.strip(WHITESPACE)
        ]
        label = F.when(_is_allowed(raw_label, canonical_labels), raw_label).otherwise(
            label
        )
    return flows_df.withColumn("label", label).filter(
        _is_allowed(F.col("label"), allowed_labels)
    )


def drop_duplicate_flows(
    flows_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Deduplicate rows on every column except ``flow_id``, keeping the smallest ``flow_id``.

    Null is treated as equal to NaN, and 0 to -0. Partial aggregation removes duplicates before the
    shuffle, so heavily repeated flows do not cause skew.
    """
    flows_df = coerce_features(flows_df, features)
    if "flow_id" not in flows_df.columns:
        return flows_df.distinct()
    dedup_keys = [sql_name(name) for name in flows_df.columns if name != "flow_id"]
    deduplicated_df = flows_df.groupBy(*dedup_keys).agg(
        F.min("flow_id").alias("flow_id")
    )
    return deduplicated_df.selectExpr(*map(sql_name, flows_df.columns))


def clean(
    flows_df: DataFrame,
    allowed_labels: Collection[str] | None = None,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Trim and filter the labels, then deduplicate. This operation is idempotent."""
    return drop_duplicate_flows(clean_labels(flows_df, allowed_labels), features)


def audit_cleaning(
    raw_df: DataFrame,
    cleaned_df: DataFrame,
    allowed_labels: Collection[str] | None = None,
) -> DataFrame:
    """Return a one-row summary that counts each row :func:`clean` removed under its first matching reason."""
    label, is_raw = F.col("label"), F.col("is_raw")
    is_allowed = _is_allowed(label, allowed_labels)
    label_counts_df = (
        raw_df.select(_stripped_label().alias("label"), F.lit(True).alias("is_raw"))
        .union(cleaned_df.select(label, F.lit(False)))
        .groupBy(label)
        .agg(F.count_if(is_raw).alias("before"), F.count_if(~is_raw).alias("after"))
    )

    def sum_or_zero(column: Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    removed = F.col("before") - F.col("after")
    return label_counts_df.agg(
        sum_or_zero(F.col("before")).alias("raw_rows"),
        sum_or_zero(F.when(label.isNull(), removed)).alias("null_label_rows"),
        sum_or_zero(F.when(label == "", removed)).alias("blank_label_rows"),
        sum_or_zero(F.when((label != "") & ~is_allowed, removed)).alias(
            "unknown_label_rows"
        ),
        sum_or_zero(F.when(is_allowed, removed)).alias("duplicate_rows"),
        sum_or_zero(removed).alias("removed_rows"),
        sum_or_zero(F.col("after")).alias("clean_rows"),
        F.count_if(F.col("after") > 0).alias("n_classes"),
    )


def _stripped_label() -> Column:
    return strip(F.col("label").cast("string"))


def _is_allowed(label: Column, allowed_labels: Collection[str] | None) -> Column:
    if allowed_labels is None:
        return label != ""
    return F.array_contains(string_array(sorted(set(allowed_labels) - {""})), label)
