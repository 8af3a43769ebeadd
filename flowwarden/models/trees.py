"""Decision trees over binned features: serialisation, traversal and level-wise growth."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from flowwarden.models.gini import (
    BIN_BITS,
    LAST_BIN,
    MAX_DRAWS,
    Histogram,
    SplitRules,
    Splits,
    best_splits,
    build_histogram,
    build_node_histogram,
    take_unchecked,
)

# Each leaf divides this many integer votes among its classes, so totals are exact in any summation order.
VOTES_PER_TREE = 1 << 24

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(MAX_DRAWS)])
POISSON_LOOKUP_TABLE = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)
_STEPS_PER_CHECK = 6

# Large nodes justify the overhead of per-node NumPy calls. Small nodes are batched to fit the CPU cache.
_SMALL_NODE_ROWS = 1500
_BATCH_ROWS = 24_000
_BATCH_NODES = 24


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit keys with SplitMix64."""
    keys = keys + 0x9E3779B97F4A7C15
    keys = (keys ^ (keys >> 30)) * 0xBF58476D1CE4E5B9
    keys = (keys ^ (keys >> 27)) * 0x94D049BB133111EB
    return keys ^ (keys >> 31)


def compute_bootstrap_counts(row_keys: np.ndarray, tree_key: int) -> np.ndarray:
    """Return each row's Poisson(1) bootstrap count for a tree. Deterministic, so any task can recompute it."""
    counts = np.empty(len(row_keys), np.uint8)
    for start in range(0, len(row_keys), _BATCH_ROWS):
        hashes = (
            splitmix64(row_keys[start : start + _BATCH_ROWS].view(np.uint64) ^ tree_key)
            >> 48
        )
        counts[start : start + _BATCH_ROWS] = POISSON_LOOKUP_TABLE.take(
            hashes.view(np.int64)
        )
    return counts


class Tree(NamedTuple):
    """A decision tree stored as flat arrays; node 0 is the root.

    A row is routed to ``left``, or to ``left + 1`` if its bin for ``feature`` exceeds ``threshold``.
    A terminal node points to itself. A leaf's entries in ``votes`` and ``vote_class`` span from its
    ``first_vote`` offset to that of the next node.
    """

    left: np.ndarray
    first_vote: np.ndarray
    votes: np.ndarray
    vote_class: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray

    _TYPES = ("<i4", "<i4", "<i4", "<i2", "<i2", "u1")

    def to_bytes(self) -> bytes:
        """Serialise the tree as a header of array lengths followed by the array data."""
        sizes = np.array([len(array) for array in self], "<i4")
        arrays = (
            array.astype(dtype).tobytes() for array, dtype in zip(self, self._TYPES)
        )
        return b"".join([sizes.tobytes(), *arrays])

    @classmethod
    def from_bytes(cls, data: bytes) -> Tree:
        """Deserialise the output of :meth:`to_bytes` as a zero-copy view."""
        sizes = np.frombuffer(data, "<i4", len(cls._fields))
        arrays, offset = [], sizes.nbytes
        for dtype, size in zip(cls._TYPES, sizes):
            arrays.append(np.frombuffer(data, dtype, size, offset))
            offset += arrays[-1].nbytes
        return cls(*arrays)

    def grafted(self, nodes: Sequence[int], subtrees: Sequence[Tree]) -> Tree:
        """Return a new tree with each given terminal node pointing to the root of its subtree."""
        trees = [self, *subtrees]
        node_offsets = np.cumsum([0] + [len(tree.left) for tree in trees])
        vote_offsets = np.cumsum([0] + [len(tree.votes) for tree in trees])
        left = np.concatenate(
            [tree.left + offset for tree, offset in zip(trees, node_offsets)]
        )
        left[list(nodes)] = node_offsets[1:-1]
        vote_starts = [
            tree.first_vote[:-1] + offset for tree, offset in zip(trees, vote_offsets)
        ]
        merged = Tree(*map(np.concatenate, zip(*trees)))
        return merged._replace(
            left=left, first_vote=np.concatenate([*vote_starts, vote_offsets[-1:]])
        )

    def arrivals(
        self, bins: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(node, rows)`` for each terminal node reached by the given rows, preserving row order."""
        stack = [(0, rows)] if len(rows) else []
        while stack:
            node, rows = stack.pop()
            left = int(self.left[node])
            if left == node:
                yield node, rows
                continue
            partitions = _split_row_indices(
                take_unchecked(bins[:, self.feature[node]], rows) > self.threshold[node]
            )
            stack += [
                (child, take_unchecked(rows, indices))
                for child, indices in enumerate(partitions, left)
                if len(indices)
            ]

    def end_nodes(self, bins: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the terminal node reached by each of the given rows of ``bins``."""
        terminal_nodes = np.zeros(len(rows), np.int64)
        if len(self.left) == 1:
            return terminal_nodes
        # Adding a bin to a packed transition carries into the node index only if the bin exceeds the threshold.
        transitions = (self.left.astype(np.int64) << BIN_BITS) | (
            LAST_BIN - self.threshold
        )
        flat_bins = bins.ravel()
        features = self.feature.astype(np.int64)
        for start in range(0, len(rows), _BATCH_ROWS):
            active = np.arange(start, min(start + _BATCH_ROWS, len(rows)))
            row_offsets, node = rows.take(active) * bins.shape[1], np.zeros(
                len(active), np.int64
            )
            while len(active):
                # Terminal nodes point to themselves, so finished rows only need filtering out every few steps.
                for _ in range(_STEPS_PER_CHECK):
                    flat_indices = features.take(node, mode="wrap")
                    flat_indices += row_offsets
                    previous, node = node, transitions.take(node, mode="wrap")
                    node += flat_bins.take(flat_indices, mode="wrap")
                    node >>= BIN_BITS
                terminal_nodes[active] = node
                still_active = np.flatnonzero(node != previous)
                active, row_offsets, node = (
                    take_unchecked(array, still_active)
                    for array in (active, row_offsets, node)
                )
        return terminal_nodes

    def cast_votes(self, bins: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return ``(row, class, votes)`` arrays with one entry per class in the leaf that each row reaches."""
        leaves = self.end_nodes(bins, rows)
        starts = self.first_vote.take(leaves)
        counts = self.first_vote.take(leaves + 1) - starts
        entries = np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
            counts.sum()
        )
        return (
            np.repeat(rows, counts),
            self.vote_class.take(entries),
            self.votes.take(entries),
        )


class BootstrapSample(NamedTuple):
    """Row indices of a bootstrap sample, sorted by class, with their classes and bootstrap counts."""

    rows: np.ndarray
    classes: np.ndarray
    draws: np.ndarray

    def take(self, indices: np.ndarray) -> BootstrapSample:
        """Return the subsample at the given indices."""
        return BootstrapSample(
            take_unchecked(self.rows, indices),
            take_unchecked(self.classes, indices),
            take_unchecked(self.draws, indices),
        )


class TreeBuilder:
    """Builds a tree by splitting its open nodes. A node's slot is its index in ``open_nodes``.

    Each node samples its candidate features using a key derived only from its path, so the result
    does not depend on which task grows it. New nodes with at most ``hand_off_rows`` rows are left as
    placeholders for subtrees to be attached later; ``handed_off`` maps them to their row counts.
    ``gains`` accumulates the Gini decrease per feature.

    A feature with no valid split at a node has none in its descendants, so it is marked as exhausted in
    ``_spent``. It is still sampled like any other candidate, but its histogram need not be rebuilt.
    """

    def __init__(
        self, rules: SplitRules, root_key: int, hand_off_rows: int = 0
    ) -> None:
        self.rules = rules
        self.hand_off_rows = hand_off_rows
        self.gains = np.zeros(rules.n_features)
        self.handed_off: dict[int, int] = {}
        self._keys = np.array([root_key], np.uint64)
        self._n_nodes = 1
        self._attempts = np.zeros(1, np.int64)
        self._spent = np.zeros((1, rules.n_features), bool)
        self._inner_nodes = [np.zeros((4, 0), np.int64)]
        self._leaf_votes = [np.zeros((3, 0), np.int64)]
        self.open(np.zeros(1, np.int64))

    @property
    def node_keys(self) -> np.ndarray:
        """The feature-sampling key of every node."""
        return self._keys[: self._n_nodes]

    def open(self, nodes: np.ndarray) -> None:
        """Set the open nodes and take each one's next candidates from its random feature permutation.

        Only the first ``n_useful`` candidates of a node need histograms. Exhausted features are sorted last.
        """
        n_features = self.rules.n_features
        n_candidates = self.rules.n_candidates
        sort_keys = splitmix64(
            self._keys[nodes, None] + np.arange(n_features, dtype=np.uint64)
        )
        ranks = (
            self._attempts[nodes] * n_candidates + np.arange(n_candidates)[:, None]
        ) % n_features
        sampled = np.argsort(sort_keys, axis=1)[np.arange(len(nodes)), ranks]
        is_exhausted = self._spent.take(nodes * n_features + sampled)
        self.candidates = np.take_along_axis(
            sampled, is_exhausted.argsort(axis=0, kind="stable"), axis=0
        )
        self.n_useful = np.maximum(n_candidates - is_exhausted.sum(axis=0), 1)
        self.open_nodes = nodes

    def settle(self, splits: Splits) -> np.ndarray:
        """Apply ``splits`` to the open nodes. Return each slot's left and right successors, or -1 for a leaf."""
        rules, nodes = self.rules, self.open_nodes
        is_impure = np.count_nonzero(splits.class_shares, axis=1) > 1
        is_split = is_impure & (splits.candidate >= 0)
        # If no candidate gives a valid split, retry the node with other features before making it a leaf.
        self._attempts[nodes] += 1
        self._spent[nodes, self.candidates] = ~splits.has_cut.T
        has_untried = self._attempts[nodes] * rules.n_candidates < rules.n_features
        should_retry = (
            is_impure
            & ~is_split
            & has_untried
            & (splits.n_rows >= 2 * rules.min_leaf_rows)
        )
        is_leaf = ~(is_split | should_retry)

        self.add_leaves(nodes[is_leaf], splits.class_shares[is_leaf])
        successors = np.where(should_retry, nodes, -1).repeat(2).reshape(-1, 2)
        successors[is_split] = self._add_children(np.flatnonzero(is_split), splits)
        return successors

    def advance(self, splits: Splits) -> None:
        """Apply ``splits`` and open the successors, deferring children with at most ``hand_off_rows`` rows."""
        successors = self.settle(splits)
        is_split = successors[:, 0] != successors[:, 1]
        children = successors[is_split]
        retry_nodes = successors[~is_split & (successors[:, 0] >= 0), 0]
        child_sizes = np.stack(
            [splits.left_rows, splits.n_rows - splits.left_rows], axis=1
        )[is_split]
        is_small = child_sizes <= self.hand_off_rows
        self.handed_off.update(
            zip(children[is_small].tolist(), child_sizes[is_small].tolist())
        )
        self.open(np.append(retry_nodes, children[~is_small]))

    def slots(self) -> np.ndarray:
        """Return the slot of every node, or -1 if it is not open."""
        slots = np.full(len(self.node_keys), -1)
        slots[self.open_nodes] = np.arange(len(self.open_nodes))
        return slots

    def useful_candidates(self) -> np.ndarray:
        """Return one row of candidate features per slot, with -1 for those that need no histogram."""
        return np.where(
            np.arange(self.rules.n_candidates) < self.n_useful[:, None],
            self.candidates.T,
            -1,
        )

    def snapshot(self) -> Tree:
        """Return the tree built so far."""
        n_nodes = len(self.node_keys)
        left = np.arange(n_nodes)
        feature = np.zeros(n_nodes, int)
        threshold = np.full(n_nodes, LAST_BIN)
        inner, *split_fields = np.concatenate(self._inner_nodes, axis=1)
        left[inner], feature[inner], threshold[inner] = split_fields
        entries = np.concatenate(self._leaf_votes, axis=1)
        leaf, vote_class, votes = entries[:, np.argsort(entries[0], kind="stable")]
        first_vote = np.searchsorted(leaf, np.arange(n_nodes + 1))
        return Tree(left, first_vote, votes, vote_class, feature, threshold)

    def add_leaves(self, nodes: np.ndarray, class_shares: np.ndarray) -> None:
        """Record ``nodes`` as leaves, converting each one's row of ``class_shares`` to integer votes."""
        leaf, vote_class = np.divmod(
            np.flatnonzero(class_shares > 0), class_shares.shape[1]
        )
        votes = np.rint(class_shares[leaf, vote_class] * VOTES_PER_TREE).astype(
            np.int64
        )
        self._leaf_votes.append(np.stack([nodes[leaf], vote_class, votes]))

    def _add_children(self, slots: np.ndarray, splits: Splits) -> np.ndarray:
        parents = self.open_nodes[slots]
        features = self.candidates[splits.candidate[slots], slots]
        boundary_bins = splits.last_left_bin[slots], splits.first_right_bin[slots]
        thresholds = _midpoint_bin_thresholds(
            self.rules.bin_centres, features, *boundary_bins
        )
        children = self._n_nodes + np.arange(2 * len(slots)).reshape(-1, 2)
        self._n_nodes += children.size
        if self._n_nodes > len(self._keys):
            self._keys, self._attempts = (
                np.pad(array, (0, self._n_nodes))
                for array in (self._keys, self._attempts)
            )
            self._spent = np.pad(self._spent, ((0, self._n_nodes), (0, 0)))
        self._spent[children] = self._spent[parents, None]
        self._keys[children] = splitmix64(
            self._keys[parents, None] - np.array([1, 2], np.uint64)
        )
        self.gains += np.bincount(features, splits.gain[slots], self.rules.n_features)
        self._inner_nodes.append(
            np.stack([parents, children[:, 0], features, thresholds])
        )
        return children


def grow_subtree(
    rules: SplitRules,
    root_key: int,
    bins: np.ndarray,
    classes: np.ndarray,
    bootstrap_counts: np.ndarray,
    row_major_bins: np.ndarray | None = None,
) -> TreeBuilder:
    """Grow a node's full subtree from all of its rows, ignoring rows with a bootstrap count of zero.

    Large nodes read the bins in column-major order. The rows of small nodes are scattered, so those nodes
    read a row-major copy. Trees trained on the same rows can share that copy via ``row_major_bins``.
    """
    row_major_bins = (
        np.ascontiguousarray(bins) if row_major_bins is None else row_major_bins
    )
    builder = TreeBuilder(rules, root_key)
    bins = np.asfortranarray(bins)
    rows = np.flatnonzero(bootstrap_counts > 0)
    rows = rows.take(classes.take(rows).argsort(kind="stable"))
    small_nodes = _split_large_nodes(
        builder,
        bins,
        BootstrapSample(rows, classes.take(rows), bootstrap_counts.take(rows)),
    )
    _grow_small_nodes(builder, row_major_bins, small_nodes)
    return builder


def _split_large_nodes(
    builder: TreeBuilder, bins: np.ndarray, root_sample: BootstrapSample
) -> list[tuple[int, BootstrapSample]]:
    """Split large nodes using per-node histograms. Return the remaining small nodes with their samples."""
    rules, columns = builder.rules, list(bins.T)
    large_nodes, small_nodes = [], []

    def dispatch_node(node: int, sample: BootstrapSample) -> None:
        if sample.classes[0] == sample.classes[-1]:
            builder.add_leaves(
                np.array([node]), np.eye(1, len(rules.class_weights), sample.classes[0])
            )
        else:
            (
                large_nodes if len(sample.rows) > _SMALL_NODE_ROWS else small_nodes
            ).append((node, sample))

    dispatch_node(0, root_sample)
    while large_nodes:
        nodes, samples = zip(*large_nodes[-_BATCH_NODES:])
        del large_nodes[-_BATCH_NODES:]
        builder.open(np.array(nodes))
        values, histograms = [], []
        for slot, (sample, features) in enumerate(
            zip(samples, builder.candidates.T.tolist())
        ):
            values.append(
                [
                    take_unchecked(columns[feature], sample.rows)
                    for feature in features[: builder.n_useful[slot]]
                ]
            )
            histograms.append(
                build_node_histogram(
                    rules, values[slot], slot, sample.classes, sample.draws
                )
            )
        splits = best_splits(rules, Histogram(*map(np.concatenate, zip(*histograms))))
        for slot, (left, right) in enumerate(builder.settle(splits).tolist()):
            if left != right:
                goes_right = (
                    values[slot][splits.candidate[slot]] > splits.last_left_bin[slot]
                )
                for child, indices in zip(
                    (left, right), _split_row_indices(goes_right)
                ):
                    dispatch_node(child, samples[slot].take(indices))
            elif left >= 0:
                dispatch_node(left, samples[slot])
    return small_nodes


def _grow_small_nodes(
    builder: TreeBuilder, bins: np.ndarray, pending: list[tuple[int, BootstrapSample]]
) -> None:
    """Fully grow small nodes in batches using sort-based histograms, refilling the batch from ``pending``."""
    rules, flat_bins = builder.rules, bins.ravel()
    nodes = slots = np.zeros(0, np.int64)
    batch = BootstrapSample(slots, np.zeros(0, np.int16), np.zeros(0, np.uint8))
    while pending or len(nodes):
        incoming = []
        n_rows = np.count_nonzero(slots >= 0)
        while pending and n_rows < _BATCH_ROWS:
            incoming.append(pending.pop())
            n_rows += len(incoming[-1][1].rows)
        if incoming:
            new_nodes, samples = zip(*incoming)
            new_slots = len(nodes) + np.arange(len(samples)).repeat(
                [len(sample.rows) for sample in samples]
            )
            nodes, slots = np.append(nodes, new_nodes), np.append(slots, new_slots)
            batch = BootstrapSample(*map(np.concatenate, zip(batch, *samples)))

        builder.open(nodes)
        # Sort rows by exhausted candidate count so each candidate covers a prefix. Rows in leaves are dropped.
        n_exhausted = (rules.n_candidates - np.append(builder.n_useful, 0)).astype(
            np.min_scalar_type(rules.n_candidates)
        )
        n_exhausted = take_unchecked(n_exhausted, slots)
        order = n_exhausted.argsort(kind="stable")
        prefix_ends = n_exhausted.searchsorted(
            np.arange(rules.n_candidates, 0, -1).astype(n_exhausted.dtype), sorter=order
        )
        batch, slots = batch.take(order[:n_rows]), take_unchecked(slots, order[:n_rows])
        row_offsets = batch.rows * rules.n_features
        values = [
            take_unchecked(
                flat_bins, take_unchecked(features, slots[:end]) + row_offsets[:end]
            )
            for features, end in zip(builder.candidates, prefix_ends)
        ]
        splits = best_splits(
            rules, build_histogram(rules, values, slots, batch.classes, batch.draws)
        )
        split_features = builder.candidates[splits.candidate, np.arange(len(nodes))]
        goes_right = take_unchecked(
            flat_bins, take_unchecked(split_features, slots) + row_offsets
        ) > take_unchecked(splits.last_left_bin, slots)

        successors = builder.settle(splits).ravel()
        successor_indices = 2 * slots + goes_right
        is_open = _finalize_leaves(builder, successors, successor_indices, batch)
        successors[~is_open] = -1
        nodes, successors[is_open] = np.unique(successors[is_open], return_inverse=True)
        slots = take_unchecked(successors, successor_indices)


def _finalize_leaves(
    builder: TreeBuilder,
    successors: np.ndarray,
    successor_indices: np.ndarray,
    batch: BootstrapSample,
) -> np.ndarray:
    """Convert new nodes that are pure or too small to split into leaves. Return a mask of open successors."""
    rules = builder.rules
    n_classes = len(builder.rules.class_weights)
    class_counts = np.bincount(
        successor_indices * n_classes + batch.classes,
        batch.draws,
        len(successors) * n_classes,
    )
    class_counts = class_counts.reshape(-1, n_classes)
    is_new = (successors[::2] != successors[1::2]).repeat(2)
    is_too_small = (
        np.bincount(successor_indices, minlength=len(successors))
        < 2 * rules.min_leaf_rows
    )
    is_leaf = is_new & (is_too_small | (np.count_nonzero(class_counts, axis=1) == 1))
    weights = class_counts[is_leaf] * rules.class_weights
    builder.add_leaves(
        successors[is_leaf], weights / weights.sum(axis=1, keepdims=True)
    )
    return (successors >= 0) & ~is_leaf


def _split_row_indices(goes_right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (~goes_right).nonzero()[0], goes_right.nonzero()[0]


def _midpoint_bin_thresholds(
    bin_centres: np.ndarray,
    features: np.ndarray,
    last_left: np.ndarray,
    first_right: np.ndarray,
) -> np.ndarray:
    """Return thresholds that assign each empty bin between the two sides of a split to the side nearer in value."""
    # Bias the midpoint slightly right, so a bin exactly halfway goes left regardless of rounding error.
    midpoints = (
        bin_centres[features, last_left] * 0.4999
        + bin_centres[features, first_right] * 0.5001
    )
    is_above = bin_centres.take(features, axis=0) > midpoints[:, None]
    is_above[:, LAST_BIN] = True
    return np.clip(is_above.argmax(axis=1) - 1, last_left, first_right - 1)
