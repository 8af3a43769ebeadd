"""Exact statistics for many features from a single scan of the flows.

Medians, moments, distinct counts and power-transform likelihoods all depend only on each feature's
value counts. Computing these once aggregates repeated values before the shuffle, and every later
pass reads the counts instead of the flows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.literals import double_array
from flowwarden.functions.numeric import is_finite, nan_as_null_sql, sample_skewness
from flowwarden.operators.cleaning import require_columns
from flowwarden.operators.ranking import ROWS_PER_SORT_TASK, with_running_total
from flowwarden.operators.reshape import melt
from flowwarden.schema import FEATURES
from flowwarden.session import cached, estimate_input_bytes

_CELLS_PER_LOG_UNIT = 1024
_INPUT_BYTES_PER_TASK = 32 * 2**20
_MAX_TASKS = 2**31 - 1


@dataclass(frozen=True)
class FeatureSummary:
    """Counts and value range of one feature. The defaults describe a feature with no rows."""

    n_rows: int = 0
    n_finite: int = 0
    n_zero: int = 0
    distinct_finite: int = 0
    distinct_with_missing: int = 0
    minimum: float = 0.0
    maximum: float = 0.0
    rough_mean: float = 0.0

    @property
    def is_constant(self) -> bool:
        """Whether there is at most one distinct value, counting missing and each infinity as values."""
        return self.distinct_with_missing <= 1

    @property
    def nonzero_share(self) -> float | None:
        """The fraction of rows that are nonzero, counting missing values as nonzero."""
        return (self.n_rows - self.n_zero) / self.n_rows if self.n_rows else None


@dataclass(frozen=True)
class Moments:
    """Mean, population standard deviation and bias-corrected skewness of the finite values."""

    mean: float = 0.0
    deviation: float = 0.0
    skewness: float | None = None


@dataclass(frozen=True)
class Bins:
    """The minimum and maximum value in each bin of a feature, in ascending order."""

    extents: Sequence[Sequence[float]]

    @property
    def centres(self) -> list[float]:
        """The midpoint of each bin."""
        return [bin_min / 2 + bin_max / 2 for bin_min, bin_max in self.extents]

    @property
    def edges(self) -> list[float]:
        """The bin edges, set just above each gap's midpoint so rounding cannot change a midpoint value's bin."""
        return [
            lower_bin[1] * 0.4999 + upper_bin[0] * 0.5001
            for lower_bin, upper_bin in pairwise(self.extents)
        ]


def per_feature(values: Iterable[float]) -> Column:
    """Look up the element of ``values`` at the row's feature ``position``."""
    return F.get(double_array(values), F.col("position"))


@dataclass(frozen=True)
class Distributions:
    """Value counts as a ``(position, value, n_rows)`` table. Results are lists in ``features`` order."""

    table: DataFrame
    features: Sequence[str]

    @cached_property
    def summaries(self) -> list[FeatureSummary]:
        """The :class:`FeatureSummary` of every feature."""
        value, n_rows = F.col("value"), F.col("n_rows")
        finite_value = F.when(is_finite(value), value)
        n_finite = F.sum(F.when(is_finite(value), n_rows))
        mean = F.sum(finite_value * n_rows) / n_finite
        summary_df = self.table.groupBy("position").agg(
            F.sum(n_rows).alias("n_rows"),
            n_finite.alias("n_finite"),
            F.sum(F.when(value == 0, n_rows)).alias("n_zero"),
            F.count(finite_value).alias("distinct_finite"),
            F.count("*").alias("distinct_with_missing"),
            F.min(finite_value).alias("minimum"),
            F.max(finite_value).alias("maximum"),
            F.when(is_finite(mean), mean).alias("rough_mean"),
        )
        return [FeatureSummary(**fields) for fields in self._fetch(summary_df)]

    @cached_property
    def moments(self) -> list[Moments]:
        """The :class:`Moments` of every feature."""
        # Centring on the approximate mean avoids catastrophic cancellation. Dividing by a power of two
        # near the largest magnitude is exact and prevents overflow when outliers are cubed.
        magnitudes = (
            max(abs(summary.minimum), abs(summary.maximum))
            for summary in self.summaries
        )
        scale = per_feature(
            math.ldexp(0.5, math.frexp(magnitude)[1]) for magnitude in magnitudes
        )
        approx_mean = per_feature(summary.rough_mean for summary in self.summaries)
        raw_moments = (
            self._finite()
            .withColumn("z", F.col("value") / scale - approx_mean / scale)
            .groupBy("position")
            .agg(
                F.expr("sum(n_rows) AS n"),
                F.expr("min(value) < max(value) AS varies"),
                F.expr("min(value) AS minimum"),
                F.expr("sum(n_rows * z) / sum(n_rows) AS z1"),
                F.expr("sum(n_rows * z * z) / sum(n_rows) AS z2"),
                F.expr("sum(n_rows * z * z * z) / sum(n_rows) AS z3"),
            )
        )
        has_variance = F.col("varies")
        variance = F.expr("z2 - z1 * z1")
        skewness = F.try_divide(
            F.expr("z3 - 3 * z1 * z2 + 2 * z1 * z1 * z1"), F.pow(variance, 1.5)
        )
        moments_df = raw_moments.select(
            "position",
            F.when(has_variance, approx_mean + F.col("z1") * scale)
            .otherwise(F.col("minimum"))
            .alias("mean"),
            F.when(has_variance, F.sqrt(variance) * scale).alias("deviation"),
            sample_skewness(skewness, F.col("n"), has_variance).alias("skewness"),
        )
        return [Moments(**fields) for fields in self._fetch(moments_df)]

    def medians(self, rows_per_task: int = ROWS_PER_SORT_TASK) -> list[float]:
        """Return the exact median of each feature's finite values, or 0 if there are none.

        For an even count, the two middle values are averaged.
        """
        candidates = self
        if self._n_distinct > rows_per_task:
            # Find the median's buckets on a coarse log scale, then rank only the values in those buckets.
            bucket = F.expr(
                f"double(floor(signum(value) * log1p(abs(value)) * {_CELLS_PER_LOG_UNIT}))"
            )
            low, high = map(
                per_feature, zip(*self._merged(bucket)._middle_values(rows_per_task))
            )
            candidates = self._merged(
                F.when(
                    bucket < low,
                    per_feature(summary.minimum for summary in self.summaries),
                )
                .when(
                    bucket > high,
                    per_feature(summary.maximum for summary in self.summaries),
                )
                .otherwise(F.col("value"))
            )
        return [
            low / 2 + high / 2 for low, high in candidates._middle_values(rows_per_task)
        ]

    def modes(self) -> list[float]:
        """Return each feature's most frequent finite value (the smallest on ties), or 0 if there are none."""
        mode = F.expr("min_by(value, struct(-n_rows, value)) AS mode")
        modes_df = self._finite().groupBy("position").agg(mode)
        return [fields.get("mode", 0.0) for fields in self._fetch(modes_df)]

    def bins(
        self, max_bins: int, rows_per_task: int = ROWS_PER_SORT_TASK
    ) -> list[Bins]:
        """Split each feature's finite values into at most ``max_bins`` bins.

        Half of the bins are allocated by row count and half by distinct value count, so neither a
        very frequent value nor a long, sparse tail reduces the resolution of the remaining range.
        """
        bins_per_row = per_feature(
            max_bins / 2 / max(summary.n_finite, 1) for summary in self.summaries
        )
        bins_per_value = per_feature(
            max_bins / 2 / max(summary.distinct_finite, 1) for summary in self.summaries
        )
        # Use fixed-point widths so the running total does not depend on summation order.
        units_per_bin = 2**48
        width = F.floor(
            (F.col("n_rows") * bins_per_row + bins_per_value) * units_per_bin
        )
        bin_index = F.least(
            F.floor((F.col("through") - width / 2) / units_per_bin), F.lit(max_bins - 1)
        )
        bin_ranges = (
            self._accumulate(width, rows_per_task)
            .groupBy("position", bin_index)
            .agg(F.array(F.min("value"), F.max("value")).alias("extent"))
            .groupBy("position")
            .agg(F.sort_array(F.collect_list("extent")).alias("bins"))
        )
        return [Bins(fields.get("bins", [])) for fields in self._fetch(bin_ranges)]

    def imputed(self, fill_values: Sequence[float]) -> Distributions:
        """Return the distributions with null, NaN and infinite values replaced by ``fill_values``."""
        value = F.col("value")
        return self.mapped(
            F.when(is_finite(value), value).otherwise(per_feature(fill_values))
        )

    def mapped(self, value_expr: Column) -> Distributions:
        """Return the distributions with the ``value`` column replaced by ``value_expr``.

        Values that become equal are not re-aggregated. This affects only the distinct counts,
        which are no longer exact.
        """
        return Distributions(self.table.withColumn("value", value_expr), self.features)

    def recounted(self) -> AbstractContextManager[Distributions]:
        """Re-aggregate the counts of equal values and cache the result for the ``with`` block."""
        return _cached_distributions(self.table, F.sum("n_rows"), self.features)

    @property
    def _n_distinct(self) -> int:
        return sum(summary.distinct_finite for summary in self.summaries)

    def _merged(self, value_expr: Column) -> Distributions:
        grouped = self._finite().groupBy("position", value_expr.alias("value"))
        return Distributions(
            grouped.agg(F.sum("n_rows").alias("n_rows")), self.features
        )

    def _middle_values(self, rows_per_task: int) -> list[Sequence[float]]:
        median_rank = per_feature(summary.n_finite / 2 for summary in self.summaries)
        ranked = self._accumulate(F.col("n_rows"), rows_per_task)
        median_rows = ranked.filter(
            median_rank.between(F.col("through") - F.col("n_rows"), F.col("through"))
        )
        median_bounds = median_rows.groupBy("position").agg(
            F.expr("array(min(value), max(value)) AS middle")
        )
        return [
            fields.get("middle", (0.0, 0.0)) for fields in self._fetch(median_bounds)
        ]

    def _finite(self) -> DataFrame:
        return self.table.filter(is_finite(F.col("value")))

    def _accumulate(self, weight: Column, rows_per_task: int) -> DataFrame:
        return with_running_total(
            self._finite(),
            "through",
            weight,
            ["value"],
            within=["position"],
            n_rows=self._n_distinct,
            rows_per_task=rows_per_task,
        )

    def _fetch(self, feature_stats: DataFrame) -> list[dict]:
        """Collect one row per feature as a dict of its non-null fields."""
        fields: list[dict] = [{} for _ in self.features]
        for row in feature_stats.collect():
            non_null_fields = {
                name: value for name, value in row.asDict().items() if value is not None
            }
            fields[non_null_fields.pop("position")] = non_null_fields
        return fields


def feature_distributions(
    flows: DataFrame, features: Sequence[str] = FEATURES
) -> AbstractContextManager[Distributions]:
    """Compute the value counts of every feature and cache them for the ``with`` block."""
    require_columns(flows, features)
    return _cached_distributions(melt(flows, features), F.count("*"), features)


@contextmanager
def _cached_distributions(
    cells: DataFrame, n_rows: Column, features: Sequence[str]
) -> Iterator[Distributions]:
    counts = cells.groupBy(
        "position", F.expr(nan_as_null_sql("value")).alias("value")
    ).agg(n_rows.alias("n_rows"))
    # Spark does not coalesce the small partitions of a cached result, which would add overhead to every pass.
    n_tasks = max(
        cells.sparkSession.sparkContext.defaultParallelism,
        estimate_input_bytes(cells) // _INPUT_BYTES_PER_TASK,
    )
    with cached(counts.coalesce(min(n_tasks, _MAX_TASKS))) as table:
        yield Distributions(table, features)
