"""Running totals and row numbers over groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowwarden.session import checkpoint_dataframe

ROWS_PER_SORT_TASK = 2_000_000


def with_running_total(
    df: DataFrame,
    name: str,
    value: Column,
    order_by: Sequence[Column | str],
    *,
    n_rows: int,
    within: Sequence[str] = (),
    rows_per_task: int = ROWS_PER_SORT_TASK,
) -> DataFrame:
    """Add the cumulative sum of ``value``, including the current row, per ``within`` group.

    A plain window sorts each group in a single task, so it is used only if ``n_rows`` is at most
    ``rows_per_task``. Larger inputs are range-partitioned; each partition is summed independently and
    offset by the total of the preceding ones. Intended for a few large groups; ``order_by`` must have no ties.
    """

    def cumulative_sum(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0))

    if n_rows <= rows_per_task:
        return df.withColumn(name, cumulative_sum(*within))

    # Range boundaries are randomly sampled, so checkpoint to give both reads the same partitioning.
    n_partitions = -(-n_rows // rows_per_task)
    partitioned_df = df.repartitionByRange(n_partitions, *within, *order_by)
    partitioned_df = checkpoint_dataframe(
        partitioned_df.withColumn("_range", F.spark_partition_id())
    )
    range_keys = [*within, "_range"]
    cumulative_range_total = F.sum("_amount").over(
        Window.partitionBy(*within).orderBy("_range")
    )
    offsets_df = (
        partitioned_df.groupBy(*range_keys)
        .agg(F.sum(value).alias("_amount"))
        .select(
            *range_keys, (cumulative_range_total - F.col("_amount")).alias("_offset")
        )
    )
    joined_df = partitioned_df.join(offsets_df.hint("shuffle_hash"), range_keys)
    return joined_df.select(
        *df.columns, (F.col("_offset") + cumulative_sum(*range_keys)).alias(name)
    )


def with_row_number(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    rows_per_task: int = ROWS_PER_SORT_TASK,
) -> DataFrame:
    """Add a global 1-based row number in the given order, distributing the sort for large inputs."""
    df = checkpoint_dataframe(df)
    return with_running_total(
        df, name, F.lit(1), order_by, n_rows=df.count(), rows_per_task=rows_per_task
    )
