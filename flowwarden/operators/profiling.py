"""Data-quality and distribution reports over raw flows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.hashing import content_hash
from flowwarden.functions.literals import sql_name
from flowwarden.functions.numeric import finite_or_null_sql, is_finite, sample_skewness
from flowwarden.operators.cleaning import clean_labels, coerce_features
from flowwarden.operators.distributions import (
    Distributions,
    feature_distributions,
    per_feature,
)
from flowwarden.operators.labels import NULL_LABEL_TEXT
from flowwarden.operators.reshape import (
    aggregate_features,
    every_position,
    feature_name_column,
    melt,
    create_small_dataframe,
)
from flowwarden.schema import FEATURES
from flowwarden.taxonomy import Taxonomy

_FINITE_OR_NULL_SQL = finite_or_null_sql("{0}")

# Round skewness before ranking: later digits depend on summation order and would break ties at random.
_RANKED_DECIMALS = 9

# Sketch sizes that stay well inside the documented error bounds.
_MEDIAN_SKETCH_SIZE = 8192
_VALUE_SKETCH_BITS = 14
_FLOW_SKETCH_BITS = 19
# Sketches are merged in two stages: within groups of this many scan tasks, then across groups.
TASKS_PER_MERGE = 1024


@dataclass(frozen=True)
class SkewThresholds:
    """Thresholds for classifying a feature as long-tailed and continuous.

    Flags and other sparse indicators are also highly skewed but do not benefit from a power
    transform; the distinct-count and non-zero thresholds exclude them.
    """

    skewness_above: float = 1.0
    min_distinct: int = 50
    min_nonzero_share: float = 0.05
    excluded: Sequence[str] = ()

    def select(self, distributions: Distributions) -> list[str]:
        """Return the features that meet the thresholds, most skewed first, with ties in feature order."""
        skewness_by_feature = {
            name: round(abs(moments.skewness), _RANKED_DECIMALS)
            for name, summary, moments in zip(
                distributions.features, distributions.summaries, distributions.moments
            )
            if name not in self.excluded
            and moments.skewness is not None
            and abs(moments.skewness) > self.skewness_above
            and summary.distinct_finite >= max(self.min_distinct, 2)
            and summary.nonzero_share >= self.min_nonzero_share
        }
        return sorted(skewness_by_feature, key=skewness_by_feature.get, reverse=True)


def count_missing_and_infinite(
    flows: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return ``(feature, n_rows, missing_cells, infinite_cells)`` for a batch or streaming DataFrame."""
    agg_templates = {
        "n_rows": "count(*)",
        "missing_cells": "count_if({0} IS NULL OR isnan({0}))",
        "infinite_cells": "count_if(abs({0}) = double('inf'))",
    }
    return aggregate_features(flows, features, agg_templates).drop("position")


def flag_constant_features(
    flows: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return ``(feature, is_constant)`` without a distinct count, treating missing as its own value."""
    value_sql = "coalesce({0}, double('nan'))"
    agg_templates = {"is_constant": f"min({value_sql}) <=> max({value_sql})"}
    return aggregate_features(flows, features, agg_templates).drop("position")


def summarize_quality(
    flows: DataFrame, taxonomy: Taxonomy, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return a one-row summary of invalid values, duplicates, class imbalance and label drift.

    Scans the raw flows once. Duplicates are detected with a 128-bit hash of the features to avoid
    shuffling the feature columns.
    """
    quoted_names = [sql_name(name) for name in features]
    missing_count_sql = " + ".join(f"int({name} IS NULL)" for name in quoted_names)
    infinite_count_sql = " + ".join(
        f"int(abs({name}) <=> double('inf'))" for name in quoted_names
    )
    label_stats_df = (
        coerce_features(flows, features)
        .select(
            "label",
            content_hash(features).alias("forwards"),
            content_hash([*reversed(features), *features[:1]]).alias("backwards"),
            F.expr(f"{missing_count_sql} AS n_missing"),
            F.expr(f"{infinite_count_sql} AS n_infinite"),
        )
        .groupBy("label", "forwards", "backwards", "n_missing", "n_infinite")
        .agg(F.count("*").alias("copies"))
        .groupBy("label")
        .agg(
            F.expr("sum(copies) AS n_rows"),
            F.expr("sum(copies * n_missing) AS missing_cells"),
            F.expr("sum(copies * n_infinite) AS infinite_cells"),
            F.expr("sum(copies - 1) AS duplicate_rows"),
        )
    )

    def sum_or_zero(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).alias(name)

    def count_distinct_labels(condition: Column) -> Column:
        """Count matching labels, treating null and its placeholder text as the same label."""
        is_null_text = label_text == NULL_LABEL_TEXT
        null_label_count = F.least(F.count_if(condition & is_null_text), F.lit(1))
        return F.count_if(condition & ~is_null_text) + null_label_count

    label_text = F.coalesce("label", F.lit(NULL_LABEL_TEXT))
    is_known = taxonomy.contains(label_text)
    class_size = F.when(F.col("label").isNotNull(), F.col("n_rows"))
    return label_stats_df.agg(
        sum_or_zero("n_rows"),
        F.lit(len(features)).alias("feature_count"),
        sum_or_zero("missing_cells"),
        sum_or_zero("infinite_cells"),
        sum_or_zero("duplicate_rows"),
        F.count("label").alias("label_count"),
        F.max(class_size).alias("largest_class_rows"),
        F.min(class_size).alias("smallest_class_rows"),
        count_distinct_labels(~is_known).alias("labels_outside_taxonomy"),
        (len(taxonomy.labels) - count_distinct_labels(is_known)).alias(
            "labels_missing_from_data"
        ),
    )


def skew_profile(
    flows: DataFrame,
    thresholds: SkewThresholds = SkewThresholds(),
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Return each feature's exact skew-selection statistics, ``selected`` flag and ``skew_rank``."""
    with feature_distributions(flows, features) as distributions:
        ranks = {
            name: rank
            for rank, name in enumerate(thresholds.select(distributions), start=1)
        }
        rows = [
            (name, moments.skewness, summary.distinct_finite, summary.nonzero_share)
            + (name in ranks, ranks.get(name))
            for name, summary, moments in zip(
                features, distributions.summaries, distributions.moments
            )
        ]
    schema = (
        "feature string, skewness double, distinct_values bigint, nonzero_share double, "
        "selected boolean, skew_rank int"
    )
    return create_small_dataframe(flows.sparkSession, rows, schema)


def compute_histograms(
    flows: DataFrame, features: Sequence[str] = FEATURES, bins: int = 60
) -> DataFrame:
    """Count each feature's finite values in equal-width bins, including empty bins.

    The last bin includes its upper bound. A constant feature gets a range of width 1 centred on its value.
    """
    agg_templates = {
        "low": f"min({_FINITE_OR_NULL_SQL})",
        "high": f"max({_FINITE_OR_NULL_SQL})",
    }
    lower_bounds = [0.0] * len(features)
    upper_bounds = [1.0] * len(features)
    for row in aggregate_features(flows, features, agg_templates).dropna().collect():
        padding = 0.5 if row.low == row.high else 0.0
        lower_bounds[row.position], upper_bounds[row.position] = (
            row.low - padding,
            row.high + padding,
        )

    range_min = per_feature(lower_bounds)
    range_max = per_feature(upper_bounds)
    scaled_value = F.coalesce(
        F.try_divide(F.col("value") - range_min, range_max - range_min), F.lit(0.5)
    )
    bin_no = F.least(F.floor(scaled_value * bins), F.lit(bins - 1)).cast("int")
    return (
        melt(flows, features)
        .filter(is_finite(F.col("value")))
        .groupBy("position", bin_no.alias("bin_no"))
        .count()
        .groupBy("position")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "count"))).alias(
                "counts"
            )
        )
        .withColumn("bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .select(
            feature_name_column(features),
            "bin_no",
            range_min.alias("range_min"),
            range_max.alias("range_max"),
            F.coalesce(F.try_element_at("counts", F.col("bin_no")), F.lit(0)).alias(
                "n_rows"
            ),
        )
    )


def estimate_medians(
    flows: DataFrame,
    features: Sequence[str] = FEATURES,
    tasks_per_merge: int = TASKS_PER_MERGE,
) -> DataFrame:
    """Estimate medians of finite values within 0.1% rank error, in one scan without shuffling values."""
    medians_df = (
        melt(flows, features)
        .filter(is_finite(F.col("value")))
        .groupBy("position", _merge_group_id(tasks_per_merge))
        .agg(
            F.count("*").alias("n_values"),
            F.kll_sketch_agg_double("value", _MEDIAN_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("position")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.kll_merge_agg_double("sketch", _MEDIAN_SKETCH_SIZE).alias("sketch"),
        )
        .withColumn(
            "median_estimate", F.kll_sketch_get_quantile_double("sketch", F.lit(0.5))
        )
    )
    all_features_df = every_position(flows.sparkSession, features).join(
        medians_df.drop("sketch"), "position", "left"
    )
    return all_features_df.select(
        feature_name_column(features), "n_values", "median_estimate"
    ).fillna(0)


def estimate_skew_profile(
    flows: DataFrame,
    thresholds: SkewThresholds = SkewThresholds(),
    features: Sequence[str] = FEATURES,
    tasks_per_merge: int = TASKS_PER_MERGE,
) -> DataFrame:
    """Approximate :func:`skew_profile` in one scan without shuffling values. Distinct counts are within 5%."""
    finite_value = F.col("finite")
    sketch = F.hll_sketch_agg(
        F.when(finite_value.isNotNull(), F.xxhash64(finite_value)), _VALUE_SKETCH_BITS
    )
    moments = F.struct(
        F.count(finite_value).alias("n"),
        F.avg(finite_value).alias("mean"),
        F.var_pop(finite_value).alias("second"),
        (
            F.coalesce(F.skewness(finite_value), F.lit(0.0))
            * F.pow(F.var_pop(finite_value), 1.5)
        ).alias("third"),
    )
    stats_df = (
        melt(flows, features)
        .selectExpr(
            "position", f"{finite_or_null_sql('value')} AS finite", "true AS is_cell"
        )
        .unionByName(
            every_position(flows.sparkSession, features), allowMissingColumns=True
        )
        .groupBy("position", _merge_group_id(tasks_per_merge))
        .agg(
            F.count("is_cell").alias("n_rows"),
            F.count_if(finite_value == 0).alias("n_zero"),
            moments.alias("part"),
            sketch.alias("sketch"),
        )
        .groupBy("position")
        .agg(
            feature_name_column(features),
            F.sum("part.n").alias("n_finite"),
            F.collect_list(F.when(F.col("part.n") > 0, F.col("part"))).alias("parts"),
            F.expr("try_divide(sum(n_rows - n_zero), sum(n_rows)) AS nonzero_share"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )
    distinct_estimate = F.col("distinct_estimate")
    skewness = sample_skewness(
        F.col("population_skewness"), F.col("n_finite"), distinct_estimate > 1
    )
    is_selected = (
        (F.abs(skewness) > thresholds.skewness_above)
        & (distinct_estimate >= thresholds.min_distinct)
        & (F.col("nonzero_share") >= thresholds.min_nonzero_share)
        & ~F.col("feature").isin(list(thresholds.excluded))
    )
    return _with_pooled_skewness(stats_df).select(
        "feature",
        skewness.alias("skewness"),
        "nonzero_share",
        distinct_estimate,
        F.coalesce(is_selected, F.lit(False)).alias("selected"),
    )


def estimate_distinct_flows(
    flows: DataFrame,
    features: Sequence[str] = FEATURES,
    tasks_per_merge: int = TASKS_PER_MERGE,
) -> DataFrame:
    """Estimate each class's deduplicated row count to within 1%, without shuffling the flows."""
    distinct_estimate = F.least(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.sum("n_rows")
    )
    return (
        clean_labels(flows)
        .select("label", content_hash(features).alias("content"))
        .groupBy("label", _merge_group_id(tasks_per_merge))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("content", _FLOW_SKETCH_BITS).alias("sketch"),
        )
        .groupBy("label")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            distinct_estimate.alias("distinct_estimate"),
        )
        .withColumn("duplicate_estimate", F.col("n_rows") - F.col("distinct_estimate"))
    )


def _with_pooled_skewness(stats_df: DataFrame) -> DataFrame:
    """Add ``population_skewness`` over ``n_finite`` values by merging the partial central moments in ``parts``."""

    def weighted_mean(term_sql: str) -> Column:
        return F.expr(
            f"aggregate(parts, 0D, (total, part) -> total + part.n / n_finite * ({term_sql}))"
        )

    delta_sql = "(part.mean - pooled_mean)"
    second_moment = weighted_mean(f"part.second + pow({delta_sql}, 2)")
    third_moment = weighted_mean(
        f"part.third + 3 * {delta_sql} * part.second + pow({delta_sql}, 3)"
    )
    with_mean_df = stats_df.withColumn("pooled_mean", weighted_mean("part.mean"))
    return with_mean_df.withColumn(
        "population_skewness", F.try_divide(third_moment, F.pow(second_moment, 1.5))
    )


def _merge_group_id(tasks_per_merge: int) -> Column:
    return F.floor(F.spark_partition_id() / tasks_per_merge).alias("merge_group")
