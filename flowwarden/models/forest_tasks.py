"""Arrow functions that Spark runs on each partition or group to train and score forests."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast

from flowwarden.models.batches import coalesce_batches
from flowwarden.models.gini import (
    Histogram,
    Runs,
    SplitRules,
    best_splits,
    build_node_histogram,
)
from flowwarden.models.trees import (
    VOTES_PER_TREE,
    TreeBuilder,
    Tree,
    compute_bootstrap_counts,
    grow_subtree,
)
from flowwarden.sources.files import Folder

# Sentinel ``node`` value for a tree's top subtree. Branches are keyed by the terminal node they attach to.
TOP_SUBTREE = -1

PART_SCHEMA = "tree_no bigint, node bigint, part binary, gains array<double>"
HISTOGRAM_SCHEMA = "tree_no bigint, slot bigint, histogram binary"
SPLIT_SCHEMA = (
    "tree_no bigint, slot bigint, candidate bigint, last_left_bin bigint, first_right_bin bigint, "
    "gain double, left_rows bigint, n_rows bigint, class_shares array<double>, has_cut array<boolean>"
)
TRAINING_BLOCK_SCHEMA = "task_no bigint, tree_no bigint, node bigint, node_key bigint, bins binary, classes binary, draws binary"
BUNDLE_BLOCK_SCHEMA = "bundle_no bigint, row_keys binary, bins binary, codes binary"

_CHUNK_ROWS = 250_000
_OUTPUT_BATCH_ROWS = 10_000
_TREES_PER_HISTOGRAM_PASS = 8
_PARTIALS_PER_MERGE = 16
_MAX_OPEN_FILES = 64


class TreePlan(NamedTuple):
    """Metadata for one tree. ``first_class`` is its stage's offset in the combined probability array."""

    stage_no: int
    first_class: int
    key: int


class RoutePlan(NamedTuple):
    """A route encoded as indices. A row with choice i is scored by the i-th of the alternative ``stages``.

    The choice is either supplied or the argmax over the ``chooser`` classes. If ``gate`` is set, the
    vote fraction of ``gate_class`` among the gate's classes must also be at least ``threshold``.
    """

    stages: Sequence[int] = ()
    chooser: slice | None = None
    gate: slice | None = None
    gate_class: int = 0
    threshold: float = 0.0
    winners_only: bool = False

    def rows_for(
        self, stage_no: int, votes: np.ndarray, choices: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the rows routed to a stage, given the votes from earlier stages."""
        if stage_no not in self.stages:
            return np.arange(len(votes))
        choices = (
            choices if self.chooser is None else votes[:, self.chooser].argmax(axis=1)
        )
        is_routed = choices == self.stages.index(stage_no)
        if self.gate is not None:
            gate_votes = votes[:, self.gate]
            is_routed &= (
                gate_votes[:, self.gate_class] / np.maximum(gate_votes.sum(axis=1), 1)
                >= self.threshold
            )
        return np.flatnonzero(is_routed)

    def undecided(
        self, class_slice: slice, votes: np.ndarray, remaining_trees: np.ndarray
    ) -> np.ndarray:
        """Return a mask of rows whose prediction the remaining trees could change, given a stage's current votes."""
        # Add one extra tree to allow for rounding error in the leaf votes.
        remaining_votes = (remaining_trees + 1.0) * VOTES_PER_TREE
        if class_slice == self.gate:
            votes_needed = (
                self.threshold * (votes.sum(axis=1) + remaining_votes)
                - votes[:, self.gate_class]
            )
            return (votes_needed >= 0) & (votes_needed <= remaining_votes)
        return (
            np.count_nonzero(
                votes >= (votes.max(axis=1) - remaining_votes)[:, None], axis=1
            )
            > 1
        )


def bin_features(values: pa.Array, edges: Sequence[Sequence[float]]) -> np.ndarray:
    """Convert a column of feature arrays to a matrix of bin indices."""
    matrix = (
        values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), len(edges))
    )
    bins = np.empty(matrix.shape, np.uint8)
    for feature_no, feature_edges in enumerate(edges):
        bins[:, feature_no] = np.searchsorted(feature_edges, matrix[:, feature_no])
    return bins


def bins_to_binary(bins: np.ndarray) -> pa.Array:
    """Convert a bin matrix to a binary column with one byte string per row."""
    rows = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(bins.shape[1]), len(bins), [None, pa.py_buffer(bins)]
    )
    return rows.cast(pa.binary())


def tally_open_nodes(
    batches: Iterable[pa.RecordBatch],
    plans: Sequence[TreePlan],
    rules: Sequence[SplitRules],
    top_subtrees: Broadcast,
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's partial histograms for the open nodes of the top subtrees."""
    for tree_no, stage, bootstrap_counts in _iter_bootstrap_samples(
        batches, plans, top_subtrees.value
    ):
        subtree_bytes, slot_by_node, candidates = top_subtrees.value[tree_no]
        stage_rules = rules[plans[tree_no].stage_no]
        partials = []
        for node, rows in Tree.from_bytes(subtree_bytes).arrivals(
            stage.bins, np.flatnonzero(bootstrap_counts > 0)
        ):
            if (slot := int(slot_by_node[node])) >= 0:
                values = [
                    stage.bins[:, feature].take(rows)
                    for feature in candidates[slot]
                    if feature >= 0
                ]
                histogram = build_node_histogram(
                    stage_rules,
                    values,
                    0,
                    stage.classes.take(rows),
                    bootstrap_counts.take(rows),
                )
                partials.append((tree_no, slot, _pack_histogram(histogram)))
        if partials:
            yield _build_record_batch(HISTOGRAM_SCHEMA, zip(*partials))


def choose_split(
    batches: Iterable[pa.RecordBatch],
    plans: Sequence[TreePlan],
    rules: Sequence[SplitRules],
) -> Iterator[pa.RecordBatch]:
    """Incrementally merge the partial histograms of one open node and yield its best split."""
    merged = np.zeros((len(Histogram._fields), 0), np.int64)
    for batch in batches:
        tree_no = batch["tree_no"][0].as_py()
        slot = batch["slot"][0].as_py()
        for start in range(0, len(batch), _PARTIALS_PER_MERGE):
            partials = map(
                _unpack_histogram, batch["histogram"].slice(start, _PARTIALS_PER_MERGE)
            )
            concatenated = np.concatenate([merged, *partials], axis=1)
            cell_ids, *counts = concatenated.take(
                concatenated[0].argsort(kind="stable"), axis=1
            )
            cell_runs = Runs(cell_ids)
            merged = np.stack(
                [cell_ids.take(cell_runs.starts), *map(cell_runs.sums, counts)]
            )
    split = best_splits(rules[plans[tree_no].stage_no], Histogram(*merged))
    yield _build_record_batch(
        SPLIT_SCHEMA, [[tree_no], [slot], *(array.tolist() for array in split)]
    )


def route_training_rows(
    batches: Iterable[pa.RecordBatch],
    plans: Sequence[TreePlan],
    top_subtrees: Broadcast,
) -> Iterator[pa.RecordBatch]:
    """Group a partition's bootstrap rows into blocks by branch, skipping branches with no assigned task."""
    for tree_no, stage, bootstrap_counts in _iter_bootstrap_samples(
        batches, plans, top_subtrees.value
    ):
        subtree_bytes, node_keys, task_by_node = top_subtrees.value[tree_no]
        blocks = []
        for node, rows in Tree.from_bytes(subtree_bytes).arrivals(
            stage.bins, np.flatnonzero(bootstrap_counts > 0)
        ):
            if task_by_node[node] >= 0:
                payload = (
                    _pack(array.take(rows, axis=-1))
                    for array in (stage.bins.T, stage.classes, bootstrap_counts)
                )
                blocks.append(
                    (
                        int(task_by_node[node]),
                        tree_no,
                        node,
                        int(node_keys.view(np.int64)[node]),
                        *payload,
                    )
                )
        if blocks:
            yield _build_record_batch(TRAINING_BLOCK_SCHEMA, zip(*blocks))


def build_branches(
    batches: Iterable[pa.RecordBatch],
    plans: Sequence[TreePlan],
    rules: Sequence[SplitRules],
) -> Iterator[pa.RecordBatch]:
    """Grow each of a task's branches from its routed blocks, decompressing one branch at a time."""
    blocks_by_branch: dict[tuple, list[tuple]] = {}
    for batch in batches:
        keys = zip(
            *(batch[name].to_pylist() for name in ("tree_no", "node", "node_key"))
        )
        for key, block in zip(
            keys, zip(batch["bins"], batch["classes"], batch["draws"])
        ):
            blocks_by_branch.setdefault(key, []).append(block)

    def grow_branch(
        stage_rules: SplitRules,
        node_key: int,
        bins: Sequence,
        classes: Sequence,
        counts: Sequence,
    ) -> TreeBuilder:
        classes = _unpack_all(classes, np.int16)
        counts = _unpack_all(counts, np.uint8)
        bin_chunks = (
            _unpack(block, np.uint8).reshape(stage_rules.n_features, -1)
            for block in bins
        )
        return grow_subtree(
            stage_rules,
            node_key % 2**64,
            _stack_bins(bin_chunks, len(counts), stage_rules.n_features),
            classes,
            counts,
        )

    for (tree_no, node, node_key), blocks in blocks_by_branch.items():
        yield _build_part_batch(
            tree_no,
            node,
            grow_branch(rules[plans[tree_no].stage_no], node_key, *zip(*blocks)),
        )


def replicate_rows_to_bundles(
    batches: Iterable[pa.RecordBatch], stage_nos: Sequence[int], n_bundles: int
) -> Iterator[pa.RecordBatch]:
    """Pack a partition's rows for the given stages into blocks, and emit one copy per tree bundle."""
    for chunk in _iter_training_chunks(batches):
        rows = np.flatnonzero((chunk.codes[stage_nos] >= 0).any(axis=0))
        payload = [_pack(array.take(rows, axis=-1)) for array in chunk]
        for bundle_no in range(n_bundles if len(rows) else 0):
            yield _build_record_batch(BUNDLE_BLOCK_SCHEMA, zip((bundle_no, *payload)))


def build_bundle(
    batches: Iterable[pa.RecordBatch],
    bundles: Sequence[Sequence[int]],
    plans: Sequence[TreePlan],
    rules: Sequence[SplitRules],
) -> Iterator[pa.RecordBatch]:
    """Grow a bundle's complete trees from its blocks. Bootstrap samples are derived here from the row keys."""
    if not (batches := list(batches)):
        return
    blocks = pa.Table.from_batches(batches)

    def grow_stage_trees(
        stage_no: int, tree_nos: Iterable[int]
    ) -> Iterator[pa.RecordBatch]:
        stage = _unpack_stage(blocks, stage_no, len(rules), rules[stage_no].n_features)
        row_major_bins = np.ascontiguousarray(stage.bins)
        for tree_no in tree_nos:
            key = plans[tree_no].key
            if (counts := compute_bootstrap_counts(stage.row_keys, key)).any():
                yield _build_part_batch(
                    tree_no,
                    0,
                    grow_subtree(
                        rules[stage_no],
                        key,
                        stage.bins,
                        stage.classes,
                        counts,
                        row_major_bins,
                    ),
                )

    for stage_no, tree_nos in groupby(
        bundles[blocks["bundle_no"][0].as_py()], key=lambda n: plans[n].stage_no
    ):
        yield from grow_stage_trees(stage_no, tree_nos)


def read_parts(
    folder: Folder, places: Iterable[tuple[int, int, str, int]]
) -> Iterator[tuple[int, int, bytes]]:
    """Lazily read ``(tree_no, node, part)`` for each ``(tree_no, node, file name, row group)`` in ``places``."""
    filesystem, root = folder.locate()

    @lru_cache(_MAX_OPEN_FILES)
    def open_parquet_file(file_name: str) -> pq.ParquetFile:
        return pq.ParquetFile(filesystem.open_input_file(f"{root}/{file_name}"))

    for tree_no, node, file_name, row_group in places:
        (part,) = open_parquet_file(file_name).read_row_group(
            row_group, ["part"], use_threads=False
        )["part"]
        yield tree_no, node, part.as_py()


def score_rows(
    batches: Iterable[pa.StructArray],
    parts: Callable[[], Iterable[tuple[int, int, bytes]]],
    edges: Sequence[Sequence[float]],
    plans: Sequence[TreePlan],
    stage_sizes: Sequence[int],
    route: RoutePlan,
    chunk_rows: int,
) -> Iterator[pa.Array]:
    """Yield class probabilities for rows of ``values`` and ``choice``, scored out-of-bag if ``row_key`` is present.

    Each chunk holds only its bins and a vote accumulator in memory while tree parts are streamed, each
    top subtree before its branches. If the route sets ``winners_only``, a stage stops scoring a row early
    once the remaining trees cannot change its prediction, even with a unanimous vote.
    """

    def bin_batch(rows: pa.StructArray) -> pa.RecordBatch:
        batch = pa.RecordBatch.from_struct_array(rows)
        bins = pa.FixedSizeListArray.from_arrays(
            bin_features(batch["values"], edges).ravel(), len(edges)
        )
        # Copy these columns, because a view would keep the batch's raw values in memory.
        other_columns = {
            name: np.array(batch[name])
            for name in batch.schema.names
            if name != "values"
        }
        return pa.RecordBatch.from_pydict({"bins": bins, **other_columns})

    def score_chunk(table: pa.Table) -> Iterator[pa.Array]:
        bins = (
            table["bins"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        )
        column_major_bins = np.asfortranarray(bins)
        row_keys = (
            table["row_key"].to_numpy() if "row_key" in table.column_names else None
        )
        vote_totals = np.zeros((len(bins), sum(stage_sizes)))
        for stage_no, stage_parts in groupby(
            parts(), key=lambda part: plans[part[0]].stage_no
        ):
            rows = route.rows_for(stage_no, vote_totals, table["choice"].to_numpy())
            tree_keys = [plan.key for plan in plans if plan.stage_no == stage_no]
            remaining_trees = None
            trees = groupby(stage_parts if len(rows) else (), key=lambda part: part[0])
            for n_done, (tree_no, tree_parts) in enumerate(trees, 1):
                plan = plans[tree_no]
                eligible_rows = (
                    rows
                    if row_keys is None
                    else rows[compute_bootstrap_counts(row_keys[rows], plan.key) == 0]
                )
                for scored_rows, classes, votes in _iter_tree_votes(
                    tree_parts, bins, column_major_bins, eligible_rows
                ):
                    flat_indices = (
                        scored_rows * vote_totals.shape[1] + plan.first_class + classes
                    )
                    np.add.at(vote_totals.ravel(), flat_indices, votes.astype(float))
                if remaining_trees is not None:
                    remaining_trees[eligible_rows] -= 1
                if (
                    route.winners_only
                    and 2 * n_done > len(tree_keys)
                    and n_done % _TREES_PER_HISTOGRAM_PASS == 0
                ):
                    if remaining_trees is None:
                        remaining_trees = np.full(len(bins), len(tree_keys) - n_done)
                        if row_keys is not None:
                            remaining_trees[rows] = sum(
                                compute_bootstrap_counts(row_keys[rows], key) == 0
                                for key in tree_keys[n_done:]
                            )
                    class_slice = slice(
                        plan.first_class, plan.first_class + stage_sizes[stage_no]
                    )
                    stage_votes = vote_totals[rows, class_slice]
                    rows = rows[
                        route.undecided(class_slice, stage_votes, remaining_trees[rows])
                        | ~stage_votes.any(axis=1)
                    ]
        for start in range(0, len(vote_totals), _OUTPUT_BATCH_ROWS):
            yield votes_to_probabilities(
                vote_totals[start : start + _OUTPUT_BATCH_ROWS], stage_sizes
            )

    for table in coalesce_batches(map(bin_batch, batches), chunk_rows):
        yield from score_chunk(table)


def _iter_tree_votes(
    parts: Iterator[tuple],
    bins: np.ndarray,
    column_major_bins: np.ndarray,
    rows: np.ndarray,
) -> Iterator[tuple]:
    top_subtree = Tree.from_bytes(next(parts)[2])
    rows_by_node = None
    for _, node, branch_bytes in parts:
        if rows_by_node is None:
            rows_by_node = dict(top_subtree.arrivals(column_major_bins, rows))
        if node in rows_by_node:
            yield Tree.from_bytes(branch_bytes).cast_votes(bins, rows_by_node.pop(node))
    for leaf_rows in [rows] if rows_by_node is None else rows_by_node.values():
        yield top_subtree.cast_votes(bins, leaf_rows)


def votes_to_probabilities(votes: np.ndarray, stage_sizes: Sequence[int]) -> pa.Array:
    """Normalize votes into a column of probabilities that sum to 1 per stage, or to 0 if no tree voted."""
    stage_totals = np.add.reduceat(votes, np.cumsum([0, *stage_sizes[:-1]]), axis=1)
    probabilities = votes / np.repeat(np.maximum(stage_totals, 1), stage_sizes, axis=1)
    offsets = np.arange(len(votes) + 1, dtype=np.int32) * votes.shape[1]
    return pa.ListArray.from_arrays(offsets, probabilities.ravel())


class _StageRows(NamedTuple):
    row_keys: np.ndarray
    bins: np.ndarray
    classes: np.ndarray


class _TrainingChunk(NamedTuple):
    """Columnar training data: row keys, one bin array per feature and one class code array per stage."""

    row_keys: np.ndarray
    columns: np.ndarray
    codes: np.ndarray

    def of_stage(self, stage_no: int) -> _StageRows:
        """Return a stage's training rows, sorted by class."""
        codes = self.codes[stage_no]
        rows = _argsort_by_class(codes)
        return _StageRows(
            self.row_keys.take(rows),
            self.columns.take(rows, axis=1).T,
            codes.take(rows),
        )


def _iter_training_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[_TrainingChunk]:
    """Yield chunks with rows sorted by bin values to improve compression and memory locality."""
    for table in coalesce_batches(batches, _CHUNK_ROWS):
        codes = (
            table["codes"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
            .T.astype(np.int16)
        )
        bins = np.frombuffer(b"".join(table["bins"].to_numpy()), np.uint8)
        columns = np.ascontiguousarray(bins.reshape(len(table), -1).T)
        order = np.lexsort(sorted(columns, key=np.max, reverse=True))
        yield _TrainingChunk(
            *(
                array.take(order, axis=-1)
                for array in (table["row_key"].to_numpy(), columns, codes)
            )
        )


def _iter_bootstrap_samples(
    batches: Iterable[pa.RecordBatch],
    plans: Sequence[TreePlan],
    tree_nos: Collection[int],
) -> Iterator[tuple[int, _StageRows, np.ndarray]]:
    """For each chunk and tree, yield the tree number, its stage's rows and their bootstrap counts."""
    for chunk in _iter_training_chunks(batches):
        for stage_no, stage_trees in groupby(
            sorted(tree_nos), key=lambda n: plans[n].stage_no
        ):
            stage = chunk.of_stage(stage_no)
            for tree_no in stage_trees:
                yield tree_no, stage, compute_bootstrap_counts(
                    stage.row_keys, plans[tree_no].key
                )


def _argsort_by_class(codes: np.ndarray) -> np.ndarray:
    return codes.argsort(kind="stable")[np.count_nonzero(codes < 0) :]


def _pack(array: np.ndarray) -> bytes:
    """Compress an array, prefixed with its raw size. Bins need entropy coding, which Spark's default codec lacks."""
    return array.nbytes.to_bytes(8) + pa.compress(array.tobytes(), "zstd", asbytes=True)


def _unpack(block: pa.BinaryScalar, dtype: type) -> np.ndarray:
    data = memoryview(block.as_buffer())
    return np.frombuffer(
        pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd", asbytes=True), dtype
    )


def _unpack_all(blocks: Iterable[pa.BinaryScalar], dtype: type) -> np.ndarray:
    return np.concatenate([_unpack(block, dtype) for block in blocks])


def _pack_histogram(histogram: Histogram) -> bytes:
    return _pack(
        np.stack(
            [np.diff(histogram.cell, prepend=0), histogram.n_rows, histogram.n_draws]
        ).astype(np.int32)
    )


def _unpack_histogram(block: pa.BinaryScalar) -> np.ndarray:
    cell_deltas, *counts = _unpack(block, np.int32).reshape(len(Histogram._fields), -1)
    return np.stack([cell_deltas.cumsum(), *counts])


def _unpack_stage(
    blocks: pa.Table, stage_no: int, n_stages: int, n_features: int
) -> _StageRows:
    row_indices, classes = [], []
    for block in blocks["codes"]:
        codes = _unpack(block, np.int16).reshape(n_stages, -1)[stage_no]
        row_indices.append(_argsort_by_class(codes))
        classes.append(codes.take(row_indices[-1]))
    row_keys = np.concatenate(
        [
            _unpack(block, np.int64).take(rows)
            for block, rows in zip(blocks["row_keys"], row_indices)
        ]
    )
    unpacked_bins = (
        _unpack(block, np.uint8).reshape(n_features, -1) for block in blocks["bins"]
    )
    bin_chunks = (
        chunk.take(rows, axis=1) for chunk, rows in zip(unpacked_bins, row_indices)
    )
    return _StageRows(
        row_keys,
        _stack_bins(bin_chunks, len(row_keys), n_features),
        np.concatenate(classes),
    )


def _stack_bins(
    bin_chunks: Iterable[np.ndarray], n_rows: int, n_features: int
) -> np.ndarray:
    """Concatenate chunks, each with one array per feature, into a column-major bin matrix."""
    columns = np.empty((n_features, n_rows), np.uint8)
    offset = 0
    for chunk in bin_chunks:
        columns[:, offset : offset + chunk.shape[1]] = chunk
        offset += chunk.shape[1]
    return columns.T


def _build_part_batch(tree_no: int, node: int, tree: TreeBuilder) -> pa.RecordBatch:
    return _build_record_batch(
        PART_SCHEMA,
        zip((tree_no, node, tree.snapshot().to_bytes(), tree.gains.tolist())),
    )


def _build_record_batch(schema: str, columns: Iterable[Sequence]) -> pa.RecordBatch:
    names = [field.split()[0] for field in schema.split(", ")]
    return pa.record_batch([pa.array(column) for column in columns], names)
