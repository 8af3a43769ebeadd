"""Unoptimised single-node reference implementations used to verify the library's results."""

from __future__ import annotations

import csv
import json
import math
import re
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from flowwarden.schema import FEATURES

_NUMBER = re.compile(
    r" *([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan) *", re.I | re.A
)


def parse_number(text: str | None) -> float | None:
    return float(text) if text is not None and _NUMBER.fullmatch(text) else None


def nan_to_none(value: float | None) -> float | None:
    return None if value is None or math.isnan(value) else value


def parse_capture_cells(lines: Sequence[str]) -> tuple[list[str], list[list[str]]]:
    """Parse CSV lines into normalised column names and data rows."""
    rows = [
        next(csv.reader([line.removeprefix("\N{BOM}")]))
        for line in lines
        if line.strip()
    ]
    columns = [
        re.sub("[ -]", "_", name.strip().lower()) for name in (rows[0] if rows else [])
    ]
    return columns, rows[1:]


def parse_capture_flows(lines: Sequence[str]) -> list[tuple]:
    columns, rows = parse_capture_cells(lines)

    def get_cell(row: list[str], name: str) -> str | None:
        return (
            (row + [""] * len(columns))[columns.index(name)] or None
            if name in columns
            else "0"
        )

    return [
        (
            *(nan_to_none(parse_number(get_cell(row, name))) for name in FEATURES),
            get_cell(row, "label"),
        )
        for row in rows
    ]


def parse_json_objects(text: str | None) -> list[dict] | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        parsed = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None
    objects = [parsed] if isinstance(parsed, dict) else parsed
    is_object_list = isinstance(objects, list) and all(
        isinstance(item, dict) for item in objects
    )
    return objects if is_object_list else None


def parse_field_value(value: object) -> float | None:
    if isinstance(value, str):
        return parse_number(value)
    return float(value) if isinstance(value, (int, float)) else None


def validate_requests(
    bodies: dict[int, str | None], features: Sequence[str] = FEATURES
) -> tuple:
    """Return validation results, field errors and accepted records for request bodies keyed by ID."""
    results, errors, accepted = [], [], []
    for request_id, body in bodies.items():
        records = parse_json_objects(body)
        field_errors = [
            (
                request_id,
                record_index,
                name,
                "not_numeric" if name in record else "missing",
            )
            for record_index, record in enumerate(records or [])
            for name in features
            if parse_field_value(record.get(name)) is None
        ]
        status = "invalid" if field_errors else "accepted" if records else "empty"
        status = "malformed" if records is None else status
        results.append(
            (
                request_id,
                status,
                len(records or []),
                len({error[1] for error in field_errors}),
            )
        )
        errors += field_errors
        accepted += [
            (
                request_id,
                record_index,
                *(nan_to_none(parse_field_value(record[name])) for name in features),
            )
            for record_index, record in enumerate(
                records if status == "accepted" else []
            )
        ]
    return results, errors, accepted


def parse_metric_entries(files: dict[str, str | None]) -> dict[tuple[str, str], dict]:
    """Return the last metrics entry for each ``(model, split)`` in the given files."""
    return {
        (name.removesuffix("_metrics.json"), entry["split"]): entry
        for name, content in files.items()
        if name.endswith("_metrics.json")
        for entry in parse_json_objects(content) or []
        if isinstance(entry.get("split"), str)
    }


def get_numeric_metric(
    metrics: object, key: str, dtype: type = float
) -> float | int | None:
    value = metrics.get(key) if isinstance(metrics, dict) else None
    return dtype(value) if type(value) in (int, float) else None


def allocate_largest_remainder(
    class_counts: dict[str, int], total: int
) -> dict[str, int]:
    quotas = {
        label: Fraction(total * count, sum(class_counts.values()))
        for label, count in class_counts.items()
    }
    allocation = {label: math.floor(quota) for label, quota in quotas.items()}
    while sum(allocation.values()) < total:
        allocation[
            min(
                sorted(class_counts),
                key=lambda label: allocation[label] - quotas[label],
            )
        ] += 1
    return allocation


def compute_split_sizes(class_counts: dict[str, int]) -> list[tuple]:
    """Return ``(label, train, val, test)`` row counts for a stratified 70/15/15 split."""
    total = sum(class_counts.values())
    n_train_val = total - math.ceil(0.15 * total)
    train_val = allocate_largest_remainder(class_counts, n_train_val)
    train = allocate_largest_remainder(
        train_val, n_train_val - math.ceil(0.15 / 0.85 * n_train_val)
    )
    return [
        (c, train[c], train_val[c] - train[c], class_counts[c] - train_val[c])
        for c in class_counts
    ]


def yeo_johnson(values: np.ndarray, exponent: float) -> np.ndarray:
    values = values.astype(np.longdouble)
    power = np.where(values >= 0, exponent, 2 - exponent)
    return np.sign(values) * ((1 + abs(values)) ** power - 1) / power


def log_likelihood(values: np.ndarray, exponent: float) -> float:
    signed_log_sum = (
        np.sign(values) * np.log1p(abs(values.astype(np.longdouble)))
    ).sum()
    return (exponent - 1) * signed_log_sum - len(values) / 2 * np.log(
        yeo_johnson(values, exponent).var()
    )


def fit_yeo_johnson_exponent(values: np.ndarray) -> float:
    """Maximise the log-likelihood by hill climbing from near 0 with a decreasing step size."""
    exponent = math.pi / 1000
    for step in 0.25 ** np.arange(1, 13):
        for delta in (step, -step):
            while log_likelihood(values, exponent + delta) > log_likelihood(
                values, exponent
            ):
                exponent += delta
    return float(exponent)


def accuracy_and_macro_f1(pairs: Sequence[tuple]) -> tuple[float, float]:
    """Compute accuracy and macro F1 from ``(label, prediction)`` pairs."""
    occurrences = Counter(name for pair in pairs for name in pair)
    true_positives = Counter(
        label for label, prediction in pairs if label == prediction
    )
    macro_f1 = sum(
        2 * true_positives[name] / count for name, count in occurrences.items()
    ) / len(occurrences)
    return true_positives.total() / len(pairs), macro_f1


def softmax_objective(
    weights: np.ndarray, design: np.ndarray, labels: np.ndarray
) -> tuple:
    """Return the class-balanced, L2-regularised loss, its gradient, probabilities and sample weights."""
    class_counts = np.bincount(labels)
    sample_weights = 2 * len(labels) / (len(class_counts) * class_counts[labels])
    logits = design @ weights
    logits -= logits.max(axis=1, keepdims=True)
    log_p = logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))
    coefficients = np.vstack([np.zeros(len(class_counts)), weights[1:]])
    loss = (
        -sample_weights @ log_p[np.arange(len(labels)), labels]
        + (coefficients**2).sum() / 2
    )
    residuals = (np.exp(log_p) - np.eye(len(class_counts))[labels]) * sample_weights[
        :, None
    ]
    return loss, design.T @ residuals + coefficients, np.exp(log_p), sample_weights


def minimize_softmax_objective(
    initial_weights: np.ndarray, design: np.ndarray, labels: np.ndarray
) -> float:
    """Return the minimum of :func:`softmax_objective`, found with Newton's method."""
    weights, (n_terms, n_classes) = initial_weights, initial_weights.shape
    while True:
        loss, gradient, p, sample_weights = softmax_objective(weights, design, labels)
        weighted_design = (
            np.sqrt(sample_weights)[:, None, None] * p[:, :, None] * design[:, None, :]
        )
        weighted_design = weighted_design.reshape(len(labels), -1)
        hessian = (
            np.diag(np.tile([1e-6] + [1.0] * (n_terms - 1), n_classes))
            - weighted_design.T @ weighted_design
        )
        for k in range(n_classes):
            block = slice(k * n_terms, (k + 1) * n_terms)
            hessian[block, block] += design.T @ (
                design * (sample_weights * p[:, k])[:, None]
            )
        step = (
            np.linalg.solve(hessian, gradient.T.ravel()).reshape(n_classes, n_terms).T
        )
        if (step * gradient).sum() < 1e-6 * loss:
            return loss
        while softmax_objective(weights - step, design, labels)[0] > loss:
            step /= 2
        weights = weights - step
