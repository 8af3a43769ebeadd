"""Numeric expressions that safely handle missing values, infinities and division by zero."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite, propagating null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def is_finite_sql(value: str) -> str:
    """Return the SQL equivalent of :func:`is_finite`."""
    return f"abs({value}) < double('inf')"


def finite_or_null_sql(value: str) -> str:
    """Return SQL that replaces NaN and infinities with null."""
    return f"CASE WHEN {is_finite_sql(value)} THEN {value} END"


def nan_as_null_sql(value: str) -> str:
    """Return SQL that replaces NaN with null, so missing values have a single representation."""
    return f"nanvl({value}, NULL)"


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def deterministic_sum(value: Column) -> Column:
    """Sum to 18 decimal places. Unlike a floating-point sum, the result is independent of row order."""
    return F.sum(value.cast("decimal(38, 18)")).cast("double")


def sample_skewness(
    population_skewness: Column, n_values: Column, has_variance: Column
) -> Column:
    """Compute bias-corrected skewness: null for fewer than three values, 0 when all values are equal."""
    n = n_values.cast("double")
    corrected = population_skewness * F.sqrt(n * (n - 1)) / (n - 2)
    return F.when(n >= 3, F.when(has_variance, corrected).otherwise(0.0))
