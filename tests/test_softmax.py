"""Tests for the softmax regression solver, using synthetic data with strongly correlated features."""

import numpy as np
import pytest

from flowwarden.models import mllib, softmax_training
from flowwarden.models.classifiers import FlatClassifier
from flowwarden.models.mllib import SoftmaxRegression
from flowwarden.operators.reshape import create_small_dataframe
from tests import plain

FEATURE_NAMES = [f"x{i}" for i in range(6)]


def make_correlated_rows():
    rng = np.random.default_rng(0)
    class_ids = rng.choice(4, 1500, p=[0.6, 0.3, 0.08, 0.02])
    latent = rng.normal(2 * np.eye(4, 6)[class_ids])
    return (
        np.column_stack([np.ones(1500), 0.05 * latent + rng.normal(size=(1500, 1))]),
        class_ids,
    )


def compute_optimality_gap(spark, learner):
    design, class_ids = make_correlated_rows()
    rows = [
        (*values, str(class_id))
        for values, class_id in zip(design[:, 1:].tolist(), class_ids)
    ]
    train_df = create_small_dataframe(
        spark,
        rows,
        "".join(f"{name} double, " for name in FEATURE_NAMES) + "label string",
    )
    coefficients_df = FlatClassifier.fit(
        train_df, learner, FEATURE_NAMES
    ).stages.models.coefficients()
    coefficients = {row[1:3]: row.coefficient for row in coefficients_df.collect()}
    weights = np.array(
        [
            [coefficients[label, term] for label in "0123"]
            for term in ["intercept", *FEATURE_NAMES]
        ]
    )
    return (
        plain.softmax_objective(weights, design, class_ids)[0]
        / plain.minimize_softmax_objective(weights, design, class_ids)
        - 1
    )


def test_solver_converges_within_twelve_iterations(spark):
    assert compute_optimality_gap(spark, SoftmaxRegression(max_iterations=12)) < 1e-4


def test_wide_model_fallback_minimizes_same_objective_as_newton_solver(
    spark, monkeypatch
):
    monkeypatch.setattr(mllib, "MAX_COEFFICIENTS", 10)
    assert compute_optimality_gap(spark, SoftmaxRegression(tolerance=1e-7)) < 1e-3


def test_loss_and_gradient_summed_over_blocks_match_reference():
    design, class_ids = make_correlated_rows()
    coefficients = np.random.default_rng(1).normal(size=(4, 7))
    expected_loss, expected_gradient, _, sample_weights = plain.softmax_objective(
        coefficients.T, design, class_ids
    )
    arrays = design, class_ids.astype(np.int32), sample_weights
    blocks = [
        [array[start : start + 400].tobytes() for array in arrays]
        for start in range(0, 1500, 400)
    ]
    sums = softmax_training.aggregate_loss(blocks, coefficients).plus(
        softmax_training.aggregate_loss([], coefficients)
    )
    slopes = coefficients * (np.arange(7) > 0)
    assert sums.loss + (slopes**2).sum() / 2 == pytest.approx(expected_loss)
    assert sums.gradient + slopes == pytest.approx(expected_gradient.T)


def test_single_class_yields_zero_coefficients():
    blocks = [
        (
            make_correlated_rows()[0].tobytes(),
            np.zeros(1500, np.int32).tobytes(),
            np.ones(1500).tobytes(),
        )
    ]
    initial_point = np.zeros((1, 7))
    coefficients = softmax_training.minimise(
        lambda point: softmax_training.aggregate_loss(blocks, point),
        initial_point,
        0.5,
        9,
        1e-4,
    )
    assert not coefficients.any()
