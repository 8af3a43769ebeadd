"""Feature preprocessing: impute, power-transform the skewed features, standardise."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.errors import InvalidInputError
from flowwarden.functions.literals import sql_double, sql_name
from flowwarden.functions.numeric import is_finite_sql
from flowwarden.functions.power import yeo_johnson_sql
from flowwarden.operators.cleaning import require_columns
from flowwarden.operators.distributions import (
    Distributions,
    feature_distributions,
    per_feature,
)
from flowwarden.operators.power_fit import fit_exponents
from flowwarden.operators.profiling import SkewThresholds, compute_histograms
from flowwarden.operators.reshape import melt, replace_columns, create_small_dataframe
from flowwarden.schema import FEATURES
from flowwarden.session import run_concurrently

FILL_STRATEGIES: dict[str, Callable[[Distributions], list[float]]] = {
    "median": Distributions.medians,
    "mean": lambda distributions: [moments.mean for moments in distributions.moments],
    "most_frequent": Distributions.modes,
}


@dataclass(frozen=True)
class FeatureParameters:
    """Fitted parameters for one feature. ``power_lambda`` is None unless the feature is skewed."""

    feature: str
    is_constant: bool
    is_skewed: bool
    fill_value: float
    power_lambda: float | None
    center: float
    spread: float


@dataclass(frozen=True)
class Preprocessor:
    """A fitted preprocessor. Its transform is a projection, so it also supports streaming DataFrames."""

    parameters: tuple[FeatureParameters, ...]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str] = FEATURES,
        *,
        gates: SkewThresholds | None = SkewThresholds(),
        fill: str = "median",
    ) -> Preprocessor:
        """Fit all parameters in a single scan of ``train_df``.

        Null, NaN and infinite values are treated as missing. Constant and skewed features are detected
        before imputation, and constant features are retained. ``gates=None`` disables the power transform.
        """
        with feature_distributions(train_df, features) as distributions:
            return cls.from_distributions(distributions, gates=gates, fill=fill)

    @classmethod
    def from_distributions(
        cls,
        distributions: Distributions,
        *,
        gates: SkewThresholds | None = SkewThresholds(),
        fill: str = "median",
    ) -> Preprocessor:
        """Like :meth:`fit`, but from precomputed value counts that can be reused with different settings."""
        if fill not in FILL_STRATEGIES:
            raise InvalidInputError(
                f"Unknown fill {fill!r}; use one of {list(FILL_STRATEGIES)}"
            )
        # Compute the summaries first, because both concurrent steps depend on them.
        summaries = distributions.summaries
        fill_values, skewed_features = run_concurrently(
            distributions.table.sparkSession,
            [
                lambda: FILL_STRATEGIES[fill](distributions),
                lambda: gates.select(distributions) if gates else [],
            ],
        )
        power_fits = fit_exponents(distributions, fill_values, skewed_features)
        exponents = {name: fit.exponent for name, fit in power_fits.items()}
        transformed = _apply_power_transform(
            distributions.imputed(fill_values), exponents
        )
        parameters = tuple(
            FeatureParameters(
                feature=name,
                is_constant=summaries[position].is_constant,
                is_skewed=name in exponents,
                fill_value=fill_values[position],
                power_lambda=exponents.get(name),
                center=transformed.moments[position].mean,
                spread=transformed.moments[position].deviation or 1.0,
            )
            for position, name in enumerate(distributions.features)
        )
        return cls(parameters)

    @classmethod
    def from_dict(cls, data: dict) -> Preprocessor:
        """Deserialise a preprocessor from the output of :meth:`to_dict`."""
        return cls(tuple(FeatureParameters(**fields) for fields in data["parameters"]))

    def to_dict(self) -> dict:
        """Return the feature lists and all parameters as a JSON-serialisable dict."""
        return {
            "feature_columns": self.features,
            "skewed_features": [
                params.feature for params in self.parameters if params.is_skewed
            ],
            "constant_features": [
                params.feature for params in self.parameters if params.is_constant
            ],
            "parameters": [asdict(params) for params in self.parameters],
        }

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the parameters as a DataFrame with one row per feature."""
        schema = (
            "feature string, is_constant boolean, is_skewed boolean, fill_value double, "
            "power_lambda double, center double, spread double"
        )
        return create_small_dataframe(spark, map(astuple, self.parameters), schema)

    @property
    def features(self) -> list[str]:
        """The feature names, in the order they were fitted."""
        return [params.feature for params in self.parameters]

    def transform(self, flows: DataFrame) -> DataFrame:
        """Apply the fitted imputation, power transform and scaling. Other columns pass through."""
        imputed_df = impute(
            flows, {params.feature: params.fill_value for params in self.parameters}
        )
        return replace_columns(
            imputed_df,
            {params.feature: _scaling_sql(params) for params in self.parameters},
        )

    def transform_distributions(
        self, distributions: Distributions
    ) -> AbstractContextManager[Distributions]:
        """Derive the transformed value counts from the raw ones. Use as a context manager."""
        params_by_name = {params.feature: params for params in self.parameters}
        ordered_params = [params_by_name[name] for name in distributions.features]
        exponents = {
            params.feature: params.power_lambda
            for params in ordered_params
            if params.is_skewed
        }
        transformed = _apply_yeo_johnson(
            distributions.imputed([params.fill_value for params in ordered_params]),
            exponents,
        )
        center = per_feature(params.center for params in ordered_params)
        scale = per_feature(params.spread for params in ordered_params)
        return transformed.mapped((F.col("value") - center) / scale).recounted()


def impute(flows: DataFrame, fill_values: dict[str, float]) -> DataFrame:
    """Replace null, NaN and infinite values in each given feature with its fill value."""
    require_columns(flows, list(fill_values))
    impute_exprs = {
        name: f"IF({is_finite_sql(sql_name(name))}, {sql_name(name)}, {sql_double(fill)})"
        for name, fill in fill_values.items()
    }
    return replace_columns(flows, impute_exprs)


def scaling_summary(
    scaled_df: DataFrame, by: Sequence[str] = (), features: Sequence[str] = FEATURES
) -> DataFrame:
    """Average the per-feature means and sample standard deviations, which should be near 0 and 1."""
    return (
        melt(scaled_df, features, keep=by)
        .groupBy(*by, "position")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("deviation"),
        )
        .groupBy(*by)
        .agg(
            F.max("n_rows").alias("n_rows"),
            F.round(F.avg("mean"), 3).alias("mean_of_means"),
            F.round(F.avg("deviation"), 3).alias("mean_of_stds"),
        )
    )


def most_skewed_histograms(
    train_df: DataFrame,
    gates: SkewThresholds = SkewThresholds(),
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compute the most skewed feature's histogram for each ``phase``: 'before' and 'after' preprocessing."""
    with feature_distributions(train_df, features) as distributions:
        most_skewed = gates.select(distributions)[:1]
    if not most_skewed:
        train_df = train_df.limit(0)
        most_skewed = features[:1]
    transformed_df = Preprocessor.fit(train_df, most_skewed, gates=gates).transform(
        train_df
    )
    before_df = compute_histograms(train_df, most_skewed).withColumn(
        "phase", F.lit("before")
    )
    after_df = compute_histograms(transformed_df, most_skewed).withColumn(
        "phase", F.lit("after")
    )
    return before_df.union(after_df).select(
        "phase", "bin_no", "feature", "range_min", "range_max", "n_rows"
    )


def _scaling_sql(params: FeatureParameters) -> str:
    value_sql = sql_name(params.feature)
    if params.is_skewed:
        value_sql = yeo_johnson_sql(value_sql, sql_double(params.power_lambda))
    return f"({value_sql} - {sql_double(params.center)}) / {sql_double(params.spread)}"


def _apply_yeo_johnson(
    imputed: Distributions, exponents: dict[str, float]
) -> Distributions:
    exponent = per_feature(exponents.get(name, math.nan) for name in imputed.features)
    with_exponent = Distributions(
        imputed.table.withColumn("exponent", exponent), imputed.features
    )
    return with_exponent.mapped(
        F.expr(f"IF(isnan(exponent), value, {yeo_johnson_sql('value', 'exponent')})")
    )


def _apply_power_transform(
    imputed: Distributions, exponents: dict[str, float]
) -> Distributions:
    transformed = _apply_yeo_johnson(imputed, exponents)
    overflowing_features = [
        name
        for name, summary in zip(transformed.features, transformed.summaries)
        if summary.n_finite < summary.n_rows
    ]
    if overflowing_features:
        raise InvalidInputError(
            f"The power transform overflows for {overflowing_features}; exclude them"
        )
    return transformed
