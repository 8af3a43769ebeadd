"""Histogram-based split finding for decision trees.

Histograms from different partitions can be summed cell by cell, which lets Spark split a node whose
rows span several tasks. A *slot* is the index of a node being split, and a *segment* is a (slot,
candidate feature) pair. A histogram cell key packs ``segment | class | bin`` into one integer.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

BIN_BITS = 8
MAX_BINS = 1 << BIN_BITS
LAST_BIN = MAX_BINS - 1

_DRAW_BITS = 4
MAX_DRAWS = (1 << _DRAW_BITS) - 1

# Up to this many rows, a cell's row count (high bits) and bootstrap count (low bits) fit exactly in one double.
MAX_NODE_ROWS = 1 << 24
_COUNT_BITS = (MAX_NODE_ROWS * MAX_DRAWS).bit_length()

# Gains within this tolerance are tied, so that floating-point error never decides between two splits.
TIE_TOLERANCE = 1e-7


class SplitRules(NamedTuple):
    """Split parameters shared by all trees in a forest. ``bin_centres`` has one row per feature."""

    class_weights: np.ndarray
    bin_centres: np.ndarray
    n_candidates: int
    min_leaf_rows: int

    @property
    def n_features(self) -> int:
        return len(self.bin_centres)

    @property
    def segment_shift(self) -> int:
        """The number of bits used by the class and bin in a cell key."""
        return (len(self.class_weights) - 1).bit_length() + BIN_BITS


class Histogram(NamedTuple):
    """A sparse histogram of row counts and bootstrap counts, sorted by ascending cell key."""

    cell: np.ndarray
    n_rows: np.ndarray
    n_draws: np.ndarray


class Splits(NamedTuple):
    """The best split for each slot. ``candidate`` is -1 if there is no valid split.

    ``has_cut`` indicates whether each (slot, candidate) pair has any valid split.
    """

    candidate: np.ndarray
    last_left_bin: np.ndarray
    first_right_bin: np.ndarray
    gain: np.ndarray
    left_rows: np.ndarray
    n_rows: np.ndarray
    class_shares: np.ndarray
    has_cut: np.ndarray


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` for indices known to be in range. Wrapping is much cheaper than a bounds check."""
    return values.take(indices, mode="wrap")


class Runs:
    """Start offsets and lengths of the runs of equal keys in a sorted array."""

    def __init__(self, keys: np.ndarray) -> None:
        is_boundary = np.empty(len(keys) + 1, bool)
        is_boundary[0] = is_boundary[-1] = True
        np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
        (boundaries,) = is_boundary.nonzero()
        self.starts = boundaries[:-1]
        self.lengths = boundaries[1:] - boundaries[:-1]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of each run."""
        return np.add.reduceat(values, self.starts)

    def running_sums(self, values: np.ndarray) -> np.ndarray:
        """Return the inclusive cumulative sum within each run."""
        cumsum = values.cumsum()
        cumsum -= (
            take_unchecked(cumsum, self.starts) - take_unchecked(values, self.starts)
        ).repeat(self.lengths)
        return cumsum


def build_node_histogram(
    rules: SplitRules,
    bins: Sequence[np.ndarray],
    slot: int,
    classes: np.ndarray,
    bootstrap_counts: np.ndarray,
) -> Histogram:
    """Build one large node's histogram from rows sorted by class. ``bins`` has one array per active candidate."""
    class_runs = Runs(classes)
    packed_counts = bootstrap_counts + float(1 << _COUNT_BITS)
    class_totals = class_runs.sums(packed_counts)
    n_classes = len(class_totals)
    dense_counts = np.zeros((len(bins), n_classes * MAX_BINS))
    cell_indices = (
        (np.arange(n_classes) << BIN_BITS).astype("<i8").repeat(class_runs.lengths)
    )
    bin_view = cell_indices.view(np.uint8)[:: cell_indices.itemsize]
    for counts, values in zip(dense_counts, bins):
        if np.count_nonzero(values != values[0]):
            bin_view[:] = values
            counts[:] = np.bincount(cell_indices, packed_counts, len(counts))
        else:
            counts[values[0] :: MAX_BINS] = class_totals
    nonzero = np.flatnonzero(dense_counts > 0)
    totals = dense_counts.take(nonzero).astype(np.int64)
    segments = (slot * rules.n_candidates + np.arange(len(bins))) << rules.segment_shift
    prefixes = segments[:, None] | (
        classes.take(class_runs.starts).astype(np.int64) << BIN_BITS
    )
    cell_keys = prefixes.take(nonzero >> BIN_BITS) | (nonzero & LAST_BIN)
    return Histogram(
        cell_keys, totals >> _COUNT_BITS, totals & ((1 << _COUNT_BITS) - 1)
    )


def build_histogram(
    rules: SplitRules,
    bins: Sequence[np.ndarray],
    slots: np.ndarray,
    classes: np.ndarray,
    bootstrap_counts: np.ndarray,
) -> Histogram:
    """Build a histogram. ``bins`` has one array per candidate, which may omit trailing slots that lack it."""
    # Pack each row's bootstrap count into the low bits of its cell keys, so that a single sort groups everything.
    shift = rules.segment_shift + _DRAW_BITS
    n_segments = (int(slots.max()) + 1) * rules.n_candidates
    dtype = np.int32 if (n_segments << shift) < 2**31 else np.int64
    row_bits = ((slots * rules.n_candidates) << shift).astype(dtype)
    row_bits |= (classes.astype(dtype) << (BIN_BITS + _DRAW_BITS)) | bootstrap_counts
    packed = np.empty(sum(map(len, bins)), dtype)
    offset = 0
    for values in bins:
        chunk = packed[offset : offset + len(values)]
        chunk[:] = values
        chunk <<= _DRAW_BITS
        chunk += row_bits[: len(values)]
        row_bits += 1 << shift
        offset += len(values)
    packed.sort()

    cell_keys = packed >> _DRAW_BITS
    cell_runs = Runs(cell_keys)
    packed &= MAX_DRAWS
    n_draws = np.add.reduceat(packed, cell_runs.starts, dtype=dtype)
    return Histogram(
        take_unchecked(cell_keys, cell_runs.starts).astype(np.int64),
        cell_runs.lengths,
        n_draws,
    )


def best_splits(rules: SplitRules, histogram: Histogram) -> Splits:
    """Find the valid split with the largest weighted decrease in Gini impurity for each slot.

    The histogram must contain at least one candidate's cells for every slot.
    """
    cell_keys = histogram.cell
    n_candidates = rules.n_candidates
    segment_and_class = cell_keys >> BIN_BITS
    label = segment_and_class & ((1 << (rules.segment_shift - BIN_BITS)) - 1)
    segment_runs = Runs(cell_keys >> rules.segment_shift)
    class_runs = Runs(segment_and_class)
    slot, candidate = np.divmod(
        cell_keys.take(segment_runs.starts) >> rules.segment_shift, n_candidates
    )
    segment = np.arange(len(slot)).repeat(segment_runs.lengths)
    weight = histogram.n_draws * take_unchecked(rules.class_weights, label)
    node_weight = segment_runs.sums(weight)
    node_rows = segment_runs.sums(histogram.n_rows)
    fraction = weight / take_unchecked(node_weight, segment)
    class_fraction = class_runs.sums(fraction)

    # A child's purity is its sum of squared class fractions divided by its weight fraction. Moving a cell from
    # right to left changes one squared term per child, so cumulative sums give the purity of every split.
    left_increase = fraction * (2 * class_runs.running_sums(fraction) - fraction)
    right_decrease = (
        fraction * (2 * class_fraction).repeat(class_runs.lengths) - left_increase
    )

    # Scan each segment in bin order. A valid split point follows a bin and leaves enough rows in both children.
    bin_keys = (segment << BIN_BITS) | (cell_keys & LAST_BIN)
    order = bin_keys.argsort(kind="stable")
    bin_keys = take_unchecked(bin_keys, order)
    left_rows = segment_runs.running_sums(take_unchecked(histogram.n_rows, order))
    has_min_rows = (left_rows >= rules.min_leaf_rows) & (
        left_rows <= take_unchecked(node_rows - rules.min_leaf_rows, segment)
    )
    split_points = np.flatnonzero(has_min_rows[:-1] & (bin_keys[:-1] != bin_keys[1:]))
    split_segment = take_unchecked(segment, split_points)

    def sum_left_of_splits(values: np.ndarray) -> np.ndarray:
        values = take_unchecked(values, order)
        cumsum = values.cumsum()
        return take_unchecked(cumsum, split_points) - take_unchecked(
            take_unchecked(cumsum, segment_runs.starts)
            - take_unchecked(values, segment_runs.starts),
            split_segment,
        )

    left_fraction, left_squares, removed_squares = map(
        sum_left_of_splits, (fraction, left_increase, right_decrease)
    )
    parent_squares = take_unchecked(segment_runs.sums(right_decrease), split_segment)
    gain = (
        _purity(left_squares, left_fraction)
        + _purity(parent_squares - removed_squares, 1 - left_fraction)
        - parent_squares
    )

    slot_starts = Runs(slot).starts
    best_points, best_gain = _select_best_splits(
        split_points, gain, take_unchecked(slot, split_segment), len(slot_starts)
    )
    class_shares = np.zeros((len(slot_starts), len(rules.class_weights)))
    class_shares[slot[segment[class_runs.starts]], label[class_runs.starts]] = (
        class_fraction
    )
    has_valid_split = np.zeros((len(slot_starts), n_candidates), bool)
    has_valid_split[slot, candidate] = (
        np.bincount(split_segment, minlength=len(slot)) > 0
    )
    return Splits(
        candidate=np.where(best_points >= 0, candidate[segment[best_points]], -1),
        last_left_bin=(bin_keys[best_points] & LAST_BIN).astype(np.uint8),
        first_right_bin=bin_keys[best_points + 1] & LAST_BIN,
        gain=np.maximum(best_gain, 0) * node_weight[slot_starts],
        left_rows=left_rows[best_points],
        n_rows=node_rows[slot_starts],
        class_shares=class_shares,
        has_cut=has_valid_split,
    )


def _purity(sum_squares: np.ndarray, fraction: np.ndarray) -> np.ndarray:
    """Compute purity, clipped to its upper bound ``fraction`` because a tiny child amplifies rounding error."""
    return np.minimum(sum_squares / np.maximum(fraction, 1e-300), fraction)


def _select_best_splits(
    split_points: np.ndarray, gain: np.ndarray, slot: np.ndarray, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each slot's best split point (-1 if none) and its gain. Ties go to the first split point."""
    best_gain = np.full(n_slots, -np.inf)
    starts = Runs(slot).starts
    best_gain[slot[starts]] = np.maximum.reduceat(gain, starts)
    tied_indices = np.flatnonzero(
        gain >= take_unchecked(best_gain - TIE_TOLERANCE, slot)
    )
    best_indices = tied_indices[Runs(slot[tied_indices]).starts]
    best_points = np.full(n_slots, -1)
    best_points[slot[best_indices]] = split_points[best_indices]
    return best_points, best_gain
