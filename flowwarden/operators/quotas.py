"""Split each class at exact row counts without sorting or shuffling the rows.

Every row has a uniformly random key (the ``draw`` column). The first k rows of a class are those with
the k smallest keys. With high probability, the k-th smallest lies in a narrow interval around the
k / n quantile (Meng, "Scalable Simple Random Sampling and Stratified Sampling", ICML 2013). Rows outside
the interval are only counted, so about 10 * sqrt(n) keys are ranked for a class of n rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowwarden.functions.literals import sql_name
from flowwarden.operators.lookup import join_lookup

# In units of 1 / sqrt(n). By Hoeffding's inequality, the interval misses the cutoff with probability below 2 * e^-50.
_BAND_HALF_WIDTH = 5.0


def allocate_quotas(class_sizes: Mapping[str, int], total_quota: int) -> dict[str, int]:
    """Allocate ``total_quota`` in proportion to class size, using the largest remainder method.

    Ties are broken by ascending label.
    """
    total_rows = sum(class_sizes.values())
    if total_rows == 0:
        return dict.fromkeys(class_sizes, 0)
    quotas = {
        label: total_quota * size // total_rows for label, size in class_sizes.items()
    }
    labels_by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(total_quota * class_sizes[label] % total_rows), label),
    )
    for label in labels_by_remainder[: total_quota - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def with_part_number(
    flows: DataFrame, boundaries_df: DataFrame, random_key: Column
) -> DataFrame:
    """Add ``part_no``: 0 for a class's rows up to its first boundary, 1 up to its second, and so on.

    ``boundaries_df`` has ``label``, ``n_rows`` and one column per boundary holding the cumulative row
    count at that boundary. All rows of unlisted classes are assigned to part 0. ``random_key`` must be
    unique within each class.
    """
    boundary_cols = [
        name for name in boundaries_df.columns if name not in ("label", "n_rows")
    ]
    boundary_arrays_df = boundaries_df.select(
        "label", "n_rows", F.array(*boundary_cols).alias("cuts")
    )
    cutoffs_df = _find_cutoff_values(
        flows.select("label", random_key.alias("draw")), boundary_arrays_df
    )
    above_cutoff_exprs = (
        f"int(coalesce(_draw > _limits[{i}], _limits IS NOT NULL))"
        for i in range(len(boundary_cols))
    )
    joined_df = join_lookup(
        flows.withColumn("_draw", random_key), cutoffs_df, "label", "left"
    )
    return joined_df.selectExpr(
        *map(sql_name, flows.columns), f"{' + '.join(above_cutoff_exprs)} AS part_no"
    )


def _find_cutoff_values(
    random_keys_df: DataFrame, boundaries_df: DataFrame
) -> DataFrame:
    """Return ``(label, _limits)`` with the k-th smallest key for each boundary k, or null if k is 0."""

    def interval_bound(boundary: Column, sign: int) -> Column:
        """Return the lower (-1) or upper (1) interval bound, or null if it is outside the key range."""
        quantile = boundary / F.col("n_rows") + sign * _BAND_HALF_WIDTH / F.sqrt(
            "n_rows"
        )
        return ((quantile - 0.5) * float(2**64)).try_cast("bigint")

    intervals = F.transform(
        "cuts",
        lambda boundary, index: F.struct(
            index.alias("cut_no"),
            boundary.alias("cut"),
            interval_bound(boundary, -1).alias("low"),
            interval_bound(boundary, 1).alias("high"),
        ),
    )
    clamped_key = F.least(F.greatest("draw", "low"), "high")
    key_counts_df = (
        join_lookup(
            random_keys_df,
            boundaries_df.select("label", intervals.alias("bands")),
            "label",
        )
        .select("label", "draw", F.inline("bands"))
        .groupBy("label", "cut_no", "cut", clamped_key.alias("draw"))
        .agg(F.count("*").alias("n_rows"))
    )
    rank = F.sum("n_rows").over(Window.partitionBy("label", "cut_no").orderBy("draw"))
    duplicate_key_error = F.raise_error(
        F.concat(
            F.lit("Rows need unique identities to be sampled exactly: "), F.col("label")
        )
    )
    cutoff = F.max(F.when(F.col("rank") == F.col("cut"), F.col("draw")))
    return (
        key_counts_df.withColumn("rank", rank)
        .groupBy("label", "cut_no", "cut")
        .agg(
            F.when(F.col("cut") > 0, F.coalesce(cutoff, duplicate_key_error)).alias(
                "limit"
            )
        )
        .groupBy("label")
        .agg(F.collect_list(F.struct("limit"))["limit"].alias("_limits"))
    )
