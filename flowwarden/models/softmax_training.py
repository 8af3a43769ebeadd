"""Distributed softmax regression training that needs few passes over the data.

Flow features are strongly correlated and many classes are nearly separable, so first-order methods need
hundreds of passes. Here each pass also aggregates the Hessian of the loss, and the optimiser takes damped
Newton steps. The loss and gradient are exact sums over all rows. The Hessian is approximate, which affects
the optimisation path but not the minimum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from flowwarden.models.batches import coalesce_batches
from flowwarden.session import ship_package

# The Hessian is a square matrix with one row per coefficient, and the Newton system is solved on the driver.
MAX_COEFFICIENTS = 3000

_BLOCK_SCHEMA = "design binary, codes binary, weights binary"
_BLOCK_CELLS = 1_500_000
_NEGLIGIBLE_INFLUENCE = 0.02
_INITIAL_DAMPING = 0.03
_MAX_REJECTED_STEPS = 20
_CONVERGENCE_STEPS = 3
# Once a step improves the objective by less than this fraction, part of the previous Hessian is blended in.
# This prevents oscillation in coefficients that are determined by only a few rows.
_NEAR_MINIMUM, _KEPT_CURVATURE = 0.02, 0.3


class LossAggregates(NamedTuple):
    """Weighted log loss, per-class gradient and per-class-pair Hessian blocks, summed over a set of rows."""

    loss: float
    gradient: np.ndarray
    curvature: np.ndarray

    def plus(self, other: LossAggregates) -> LossAggregates:
        """Merge two partial aggregates by element-wise addition."""
        return LossAggregates(*map(np.add, self, other))


class _FeatureScaleStats(NamedTuple):
    squares: np.ndarray
    largest: np.ndarray

    @classmethod
    def of(cls, block: bytes, n_terms: int) -> _FeatureScaleStats:
        design = np.frombuffer(block).reshape(-1, n_terms)
        return cls(np.einsum("ij,ij->j", design, design), np.abs(design).max(axis=0))

    def plus(self, other: _FeatureScaleStats) -> _FeatureScaleStats:
        return _FeatureScaleStats(
            self.squares + other.squares, np.maximum(self.largest, other.largest)
        )

    def scales(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each term's RMS and maximum absolute value. The intercept's sum of squares is the row count."""
        return (
            np.where(self.squares > 0, np.sqrt(self.squares / self.squares[0]), 1.0),
            self.largest,
        )


def fit_softmax(
    train_df: DataFrame,
    n_classes: int,
    n_features: int,
    l2_penalty: float,
    max_iterations: int,
    tolerance: float,
) -> np.ndarray:
    """Fit per-class intercepts and coefficients from the ``values``, ``code`` and ``class_weight`` columns.

    Minimises the total weighted log loss plus ``l2_penalty`` times half the sum of squared coefficients.
    """
    ship_package(train_df.sparkSession)
    block_rows = _BLOCK_CELLS // max(n_classes, n_features + 1)
    blocks = train_df.mapInArrow(
        partial(_pack_blocks, block_rows=block_rows), _BLOCK_SCHEMA
    ).rdd.map(tuple)
    blocks.persist(StorageLevel.MEMORY_AND_DISK)

    def compute_loss(coefs: np.ndarray) -> LossAggregates:
        return blocks.mapPartitions(
            lambda partition: [aggregate_loss(partition, coefs)]
        ).treeReduce(LossAggregates.plus)

    try:
        scales = (
            blocks.map(lambda block: _FeatureScaleStats.of(block[0], n_features + 1))
            .treeReduce(_FeatureScaleStats.plus)
            .scales()
        )
        return minimise(
            compute_loss,
            np.zeros((n_classes, n_features + 1)),
            l2_penalty,
            max_iterations,
            tolerance,
            *scales,
        )
    finally:
        blocks.unpersist()


def minimise(
    loss_fn: Callable[[np.ndarray], LossAggregates],
    coefs: np.ndarray,
    l2_penalty: float,
    max_iterations: int,
    tolerance: float,
    rms: np.ndarray | float = 1.0,
    max_abs: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Take damped Newton steps until the relative improvement stays within ``tolerance`` for several steps.

    Damping decreases with the gradient norm. It is strongest for terms whose ``max_abs`` far exceeds their
    ``rms``, since a small step in those terms causes a large change in some rows' logits.
    """
    penalty = np.full(coefs.shape, l2_penalty)
    penalty[:, 0] = 0

    def compute_objective(coefs: np.ndarray) -> LossAggregates:
        return loss_fn(coefs).plus(
            LossAggregates(np.vdot(penalty * coefs, coefs) / 2, penalty * coefs, 0)
        )

    current = compute_objective(coefs)
    damping = _INITIAL_DAMPING
    stalled_steps = 0
    for _ in range(max_iterations):
        step = _newton_step(
            current,
            penalty + damping * np.linalg.norm(current.gradient / rms) * rms * max_abs,
        )
        for _ in range(_MAX_REJECTED_STEPS):
            trial = compute_objective(coefs + step)
            if trial.loss <= current.loss * (1 + 1e-12):
                break
            step, damping = 0.3 * step, 3 * damping
        else:
            break
        improvement = current.loss - trial.loss
        smoothing = (
            _KEPT_CURVATURE if improvement < _NEAR_MINIMUM * current.loss else 0.0
        )
        current = trial._replace(
            curvature=smoothing * current.curvature + (1 - smoothing) * trial.curvature
        )
        coefs, damping = coefs + step, damping / 2
        stalled_steps = (
            stalled_steps + 1 if improvement <= tolerance * current.loss else 0
        )
        if stalled_steps == _CONVERGENCE_STEPS:
            break
    return coefs


def aggregate_loss(
    blocks: Iterable[Sequence[bytes]], coefs: np.ndarray
) -> LossAggregates:
    """Sum the loss, gradient and Hessian over one partition for the given intercepts and coefficients."""
    n_classes, n_terms = coefs.shape
    loss, gradient = 0.0, np.zeros(coefs.shape)
    hessian = np.zeros((n_classes * (n_classes - 1) // 2, n_terms, n_terms))
    for design, label_codes, weights in blocks:
        design = np.frombuffer(design).reshape(-1, n_terms)
        weights = np.frombuffer(weights)
        target_indices = np.frombuffer(label_codes, np.int32), np.arange(len(design))
        logits = coefs @ design.T
        top_class = logits.argmax(axis=0)
        logits -= logits.max(axis=0)
        probs = np.exp(logits)
        sum_exp = probs.sum(axis=0)
        loss += weights @ (np.log(sum_exp) - logits[target_indices])
        probs /= sum_exp
        residuals = probs * weights
        _accumulate_hessian(hessian, design, residuals * (1 - probs), top_class)
        residuals[target_indices] -= weights
        gradient += residuals @ design
    return LossAggregates(loss, gradient, hessian[:, *np.triu_indices(n_terms)])


def _accumulate_hessian(
    hessian: np.ndarray,
    design: np.ndarray,
    variances: np.ndarray,
    top_class: np.ndarray,
) -> None:
    """Update ``hessian`` in place, pairing each row's top class with every other and skipping negligible pairs."""
    n_classes, n_rows = variances.shape
    influence = variances * np.einsum("ij,ij->i", design, design)
    min_influence = _NEGLIGIBLE_INFLUENCE * influence.mean(axis=1)
    influence[top_class, np.arange(n_rows)] = 0
    entries = np.flatnonzero(
        (influence > min_influence[:, None])
        | (influence > min_influence.take(top_class))
    )
    other_class, rows = np.divmod(entries, n_rows)
    low = np.minimum(other_class, top_class.take(rows))
    high = np.maximum(other_class, top_class.take(rows))
    pair_ids = (high * (high - 1) // 2 + low).astype(np.min_scalar_type(n_classes**2))
    order = pair_ids.argsort(kind="stable")
    rows = rows.take(order)
    std_devs = np.sqrt(variances.take(entries.take(order)))
    pair_counts = np.bincount(pair_ids)
    for pair_id, end in zip(
        np.flatnonzero(pair_counts), pair_counts.cumsum()[pair_counts > 0]
    ):
        pair_slice = slice(end - pair_counts[pair_id], end)
        scaled = design.take(rows[pair_slice], axis=0)
        scaled *= std_devs[pair_slice, None]
        hessian[pair_id] += scaled.T @ scaled


def _newton_step(objective: LossAggregates, regularisation: np.ndarray) -> np.ndarray:
    """Solve for the Newton step, with ``regularisation`` added to the Hessian diagonal."""
    n_classes, n_terms = regularisation.shape
    (high, low), (triu_rows, triu_cols) = np.tril_indices(
        n_classes, -1
    ), np.triu_indices(n_terms)
    pair_blocks = np.empty((len(high), n_terms, n_terms))
    pair_blocks[:, triu_rows, triu_cols] = pair_blocks[:, triu_cols, triu_rows] = (
        -objective.curvature
    )
    hessian = np.zeros((n_classes, n_terms, n_classes, n_terms))
    hessian[high, :, low] = hessian[low, :, high] = pair_blocks
    hessian[np.arange(n_classes), :, np.arange(n_classes)] = -hessian.sum(axis=2)
    hessian = hessian.reshape(regularisation.size, -1)
    # Softmax is invariant to shifting all classes equally, so add diagonal jitter to keep the Hessian invertible.
    np.fill_diagonal(
        hessian, hessian.diagonal() * (1 + 1e-10) + regularisation.ravel() + 1e-10
    )
    direction = np.linalg.solve(hessian, -objective.gradient.ravel()).reshape(
        regularisation.shape
    )
    return direction - direction.mean(axis=0)


def _pack_blocks(
    batches: Iterable[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    for table in coalesce_batches(batches, block_rows):
        values = (
            table["values"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )
        arrays = (
            np.insert(values, 0, 1.0, axis=1),
            table["code"].to_numpy(),
            table["class_weight"].to_numpy(),
        )
        yield pa.record_batch(
            [pa.array([array.tobytes()]) for array in arrays],
            ["design", "codes", "weights"],
        )
