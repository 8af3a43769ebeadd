"""Maximum-likelihood estimation of Yeo-Johnson exponents for many features at once.

Each Spark pass scores a small grid of exponents for every feature that has not converged. The
log-likelihood is concave in the exponent, so the grid can be shifted towards the maximum and then
refined. Convergence takes about four passes, regardless of the number of features.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.errors import InvalidInputError
from flowwarden.functions.power import scaled_expm1_sql
from flowwarden.operators.distributions import Distributions, per_feature

_GRID = np.arange(-4, 5)
_GRID_EXPANSION_FACTOR = 4
# Grid step sizes in units of 1 / (the feature's range on the log scale). Parabolic interpolation
# through the best three points has an error of about the step size squared.
_FIRST_STEP, _LAST_STEP = 8.0, 1.5e-3
_MAX_PASSES = 60


@dataclass(frozen=True)
class PowerFit:
    """A feature's fitted exponent and its log-likelihood."""

    exponent: float
    log_likelihood: float


@dataclass
class _GridSearch:
    """Grid search state for one feature."""

    log_range: float
    step: float
    centre: float = 0.0

    def advance(self, log_likelihoods: np.ndarray) -> PowerFit | None:
        """Update the grid from the log-likelihood at each point. Return the fit if converged, else None."""
        best_index = int(np.argmax(log_likelihoods))
        self.centre += float(_GRID[best_index]) * self.step
        if best_index in (0, len(_GRID) - 1):
            self.step *= _GRID_EXPANSION_FACTOR
            return None
        left, peak, right = log_likelihoods[best_index - 1 : best_index + 2].tolist()
        if math.isinf(left + right):
            self.step /= _GRID_EXPANSION_FACTOR
            return None
        curvature = 2 * peak - left - right
        shift = (right - left) / (2 * curvature) if curvature > 0 else 0.0
        self.centre += shift * self.step
        scaled_step = self.step * self.log_range
        if scaled_step <= _LAST_STEP * min(1.0, math.sqrt(self.log_range)):
            return PowerFit(self.centre, peak + shift * (right - left) / 4)
        self.step *= min(max(scaled_step / 25, 1 / 100), 1 / 8)
        return None


def fit_exponents(
    distributions: Distributions, fill_values: Sequence[float], features: Sequence[str]
) -> dict[str, PowerFit]:
    """Fit exponents for ``features`` after imputation. Each needs at least two distinct finite values."""
    searches = {}
    for position in map(distributions.features.index, features):
        summary = distributions.summaries[position]
        log_range = _signed_log(summary.maximum) - _signed_log(summary.minimum)
        if log_range <= 0:
            raise InvalidInputError(
                f"{distributions.features[position]} varies too little for a power fit"
            )
        searches[position] = _GridSearch(log_range, _FIRST_STEP / log_range)

    # A mostly negative feature is negated before fitting; its exponent is 2 minus the fitted one.
    signs = [-1.0 if fill_value < 0 else 1.0 for fill_value in fill_values]
    log_values = distributions.imputed(fill_values).table.select(
        "position",
        "n_rows",
        (per_feature(signs) * F.expr("signum(value) * log1p(abs(value))")).alias(
            "log_value"
        ),
        per_feature(math.log1p(abs(fill_value)) for fill_value in fill_values).alias(
            "log_typical"
        ),
    )

    fits = {}
    for _ in range(_MAX_PASSES):
        if not searches:
            return {name: fits[name] for name in features}
        for position, log_likelihoods in _score_grids(
            log_values, searches, len(distributions.features)
        ).items():
            fit = searches[position].advance(log_likelihoods)
            if fit is not None:
                exponent = fit.exponent if signs[position] > 0 else 2 - fit.exponent
                fits[distributions.features[position]] = PowerFit(
                    exponent, fit.log_likelihood
                )
                del searches[position]
    unconverged = [distributions.features[position] for position in searches]
    raise InvalidInputError(
        f"No finite power transform fits {unconverged}; exclude them from it"
    )


def _score_grids(
    log_values: DataFrame, searches: dict[int, _GridSearch], n_features: int
) -> dict[int, np.ndarray]:
    """Compute the log-likelihood at every grid point, or ``-inf`` where the variance overflows."""
    inactive_grid = _GridSearch(0.0, 0.0)
    grids = [searches.get(position, inactive_grid) for position in range(n_features)]
    steps = F.explode(F.sequence(F.lit(int(_GRID[0])), F.lit(int(_GRID[-1]))))
    exponent = per_feature(grid.centre for grid in grids) + F.col(
        "step_no"
    ) * per_feature(grid.step for grid in grids)
    # Subtract a typical transformed value and divide by exp(exponent * log_typical). Otherwise the
    # values can share so many leading digits that their variance is lost to catastrophic cancellation.
    positive_term = scaled_expm1_sql(
        "(greatest(log_value, 0) - log_typical)", "exponent"
    )
    negative_term = scaled_expm1_sql("(-log_value)", "(2 - exponent)")
    offset = f"{positive_term} - IF(log_value < 0, {negative_term} * exp(-exponent * log_typical), 0)"
    log_variance = "2 * exponent * log_typical + ln(squares / n - pow(total / n, 2))"
    grid_scores = (
        log_values.filter(per_feature(grid.step for grid in grids) > 0)
        .withColumn("step_no", steps)
        .withColumn("exponent", exponent)
        .withColumn("offset", F.expr(offset))
        .groupBy("position", "step_no")
        .agg(
            F.expr("first(exponent) AS exponent"),
            F.expr("first(log_typical) AS log_typical"),
            F.expr("sum(n_rows) AS n"),
            F.expr("sum(n_rows * log_value) AS log_total"),
            F.expr("sum(n_rows * offset) AS total"),
            F.expr("sum(n_rows * offset * offset) AS squares"),
        )
        .selectExpr(
            "position",
            "step_no",
            f"(exponent - 1) * log_total - n / 2 * ({log_variance})",
        )
    )
    log_likelihoods = {position: np.full(len(_GRID), -np.inf) for position in searches}
    for position, step_no, log_likelihood in grid_scores.collect():
        if log_likelihood is not None and math.isfinite(log_likelihood):
            log_likelihoods[position][step_no - _GRID[0]] = log_likelihood
    return log_likelihoods


def _signed_log(value: float) -> float:
    return math.copysign(math.log1p(abs(value)), value)
