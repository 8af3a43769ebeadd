"""Tests for the memory usage of forest scoring tasks, using synthetic data."""

import numpy as np
import pyarrow as pa

from flowwarden.models import trees
from flowwarden.models.forest_tasks import TOP_SUBTREE, RoutePlan, TreePlan, score_rows
from flowwarden.models.gini import SplitRules


def test_scoring_buffers_bins_instead_of_raw_values_and_yields_small_batches():
    rules = SplitRules(np.ones(2), np.tile(np.arange(256.0), (40, 1)), 6, 1)
    bins = np.repeat(np.array([[0], [1]], np.uint8), 40, axis=1)
    tree = trees.grow_subtree(
        rules, 0, bins, np.array([0, 1], np.int16), np.ones(2, np.uint8)
    )
    parts = [(0, TOP_SUBTREE, tree.snapshot().to_bytes())]
    allocated_bytes = []
    baseline_bytes = pa.total_allocated_bytes()

    def generate_batches():
        for batch_index in range(30):
            allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
            yield pa.array(
                [{"values": [float(batch_index % 2)] * 40, "choice": 0}] * 1000
            )

    output_batches = list(
        score_rows(
            generate_batches(),
            lambda: parts,
            [[0.5]] * 40,
            [TreePlan(0, 0, 0)],
            [2],
            RoutePlan(),
            30_000,
        )
    )
    assert (
        pa.concat_arrays(output_batches).to_pylist()
        == ([[1.0, 0.0]] * 1000 + [[0.0, 1.0]] * 1000) * 15
    )
    assert max(allocated_bytes) < 30_000 * 40 * 8 / 4
    assert max(map(len, output_batches)) <= 10_000
