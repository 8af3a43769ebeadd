"""Distributed training of deep random forests on Spark.

MLlib's forest shuffles a dense histogram for every node from every partition and assembles the whole
model in one process. That suits shallow trees, but the node count of a fully grown tree scales with
the row count, so the cost is quadratic in the data size. MLlib also does not expose its bootstrap
samples, which rules out out-of-bag scoring. This module follows Panda et al., "PLANET: Massively
Parallel Learning of Tree Ensembles with MapReduce" (VLDB 2009), and grows each tree in two parts:

1. The *top subtree* (or *crown*) holds the nodes with too many rows for one task. All top subtrees grow
   together, one level per job: partitions compute partial histograms, and a group-by merges them and
   selects the splits.
2. The subtrees below it are *branches*. Rows are shuffled to their branches in compressed blocks, and a
   task grows each branch to full depth. A top subtree node that cannot be split becomes a leaf, so no
   branch has more than ``branch_rows`` rows, regardless of data skew.

A stage whose rows all fit in one task skips the first step. Its rows are sent once per *bundle* (the
trees trained by one task) instead of once per tree, and the task draws the bootstrap samples locally.

Branches are written directly to a table. Bootstrap samples and candidate features are derived from
hashes, so task retries are deterministic and row order has no effect on the model.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.errors import InvalidInputError
from flowwarden.functions.hashing import DEFAULT_SEED
from flowwarden.models import jvm
from flowwarden.models.forest_tasks import (
    BUNDLE_BLOCK_SCHEMA,
    TOP_SUBTREE,
    HISTOGRAM_SCHEMA,
    PART_SCHEMA,
    SPLIT_SCHEMA,
    TRAINING_BLOCK_SCHEMA,
    TreePlan,
    build_branches,
    build_bundle,
    choose_split,
    replicate_rows_to_bundles,
    route_training_rows,
    tally_open_nodes,
)
from flowwarden.models.forests import ForestLayout, Forests, write_parts
from flowwarden.models.gini import MAX_BINS, MAX_NODE_ROWS, SplitRules, Splits
from flowwarden.models.learners import Target, require_training_rows
from flowwarden.models.trees import TreeBuilder
from flowwarden.operators.distributions import Bins, feature_distributions
from flowwarden.operators.reshape import create_small_dataframe
from flowwarden.session import cached, scratch_folder, ship_package, spread

# Trees are trained in sequential batches (waves) to limit the number of top subtrees held in memory.
_BRANCHES_PER_WAVE = 200_000
_MAX_TOP_SUBTREE_BYTES = 256 * 2**20
# Up to this many partitions, Spark bypasses the sort when writing a shuffle, which avoids spills.
_TASKS_PER_SHUFFLE = 200
_PACKED_ROWS_PER_TASK = 4_000_000
_TOP_SUBTREE_ROWS_PER_TASK = 200_000
_STAGES_PER_BUNDLE = 10
_MAX_BUNDLES = 32


@dataclass(frozen=True)
class RandomForest:
    """Fully grown Gini trees on bootstrap samples, with balanced class weights.

    Each split considers ``candidate_features`` random features: by default the square root of the
    feature count, rounded down. Splits fall on bin boundaries, with at most ``max_bins`` bins (2 to 256)
    per feature. ``branch_rows`` only affects how work is distributed, not the fitted model: a task
    decompresses at most that many rows, at two bytes per feature.
    """

    n_trees: int = 200
    candidate_features: int | None = None
    min_leaf_rows: int = 5
    seed: int = DEFAULT_SEED
    max_bins: int = MAX_BINS
    branch_rows: int = 2_000_000

    def __post_init__(self) -> None:
        if (
            min(
                self.n_trees,
                self.min_leaf_rows,
                self.branch_rows,
                self.candidate_features or 1,
            )
            < 1
        ):
            raise InvalidInputError(f"Forest sizes must be positive: {self}")
        if not 2 <= self.max_bins <= MAX_BINS:
            raise InvalidInputError(
                f"A feature can have 2 to {MAX_BINS} bins, not {self.max_bins}"
            )

    def settings(self) -> dict:
        """Return the hyperparameters."""
        return {"learner": "random_forest", **asdict(self)}

    def fit(
        self,
        train: DataFrame,
        targets: Mapping[str, Target],
        features: Sequence[str],
        bins: Sequence[Bins] | None = None,
    ) -> Forests:
        """Fit one forest per target, sharing every scan of ``train``. Precomputed ``bins`` save one scan."""
        require_training_rows(targets)
        spark = train.sparkSession
        ship_package(spark)
        if bins is None:
            with feature_distributions(train, features) as distributions:
                bins = distributions.bins(self.max_bins)
        edges = [feature_bins.edges for feature_bins in bins]
        classes = {stage: target.classes for stage, target in targets.items()}
        layout = ForestLayout(list(features), edges, classes, self.n_trees, self.seed)

        codes = F.array(
            *(F.coalesce(target.code, F.lit(-1)) for target in targets.values())
        )
        binned_df = spread(train).select(
            layout.row_key(train), layout.bins(), codes.alias("codes")
        )
        path = scratch_folder(spark, "forest")
        rules = self._split_rules(bins, targets.values())
        row_counts = [target.n_rows for target in targets.values()]
        with cached(binned_df) as cached_df:
            job = _ForestTrainingJob(
                cached_df,
                layout.tree_plans(),
                rules,
                row_counts,
                min(self.branch_rows, MAX_NODE_ROWS),
            )
            for tree_nos in job.waves():
                job.grow(tree_nos, path)
        return Forests(layout, spark.read.schema(PART_SCHEMA).parquet(path), path)

    def _split_rules(
        self, bins: Sequence[Bins], targets: Iterable[Target]
    ) -> list[SplitRules]:
        centres = np.full((len(bins), MAX_BINS), np.inf)
        for row, feature_bins in zip(centres, bins):
            row[: len(feature_bins.extents)] = feature_bins.centres
        n_candidates = min(self.candidate_features or math.isqrt(len(bins)), len(bins))
        return [
            SplitRules(
                np.array(target.class_weights),
                centres,
                n_candidates,
                self.min_leaf_rows,
            )
            for target in targets
        ]


@dataclass(frozen=True)
class BinnedForest:
    """A random forest learner with precomputed ``bins``, keyed by feature name."""

    forest: RandomForest
    bins: Mapping[str, Bins]

    def settings(self) -> dict:
        """Return the forest's hyperparameters."""
        return self.forest.settings()

    def fit(
        self, train: DataFrame, targets: Mapping[str, Target], features: Sequence[str]
    ) -> Forests:
        """Fit one forest per target."""
        return self.forest.fit(
            train, targets, features, [self.bins[name] for name in features]
        )


class _ForestTrainingJob:
    """Runs the Spark jobs that build tree parts from binned rows."""

    def __init__(
        self,
        binned_df: DataFrame,
        plans: Sequence[TreePlan],
        stage_rules: Sequence[SplitRules],
        stage_row_counts: Sequence[int],
        branch_rows: int,
    ) -> None:
        self.rows = binned_df
        self.plans = plans
        self.rules = stage_rules
        self.branch_rows = branch_rows
        self.tree_rows = [stage_row_counts[plan.stage_no] for plan in plans]
        self.context = binned_df.sparkSession.sparkContext
        self.uses_jvm = jvm.is_enabled(binned_df.sparkSession)

    def waves(self) -> Iterator[list[int]]:
        """Yield batches of tree numbers. Trees that fit in one task are batched separately from larger ones."""
        small_trees = [
            tree_no
            for tree_no, n_rows in enumerate(self.tree_rows)
            if n_rows <= self.branch_rows
        ]
        for _, tree_nos in groupby(
            small_trees,
            key=lambda tree_no: self.plans[tree_no].stage_no // _STAGES_PER_BUNDLE,
        ):
            yield list(tree_nos)
        large_trees = [
            tree_no
            for tree_no, n_rows in enumerate(self.tree_rows)
            if n_rows > self.branch_rows
        ]
        batch_size = max(
            1, _BRANCHES_PER_WAVE * self.branch_rows // max(self.tree_rows)
        )
        yield from (
            large_trees[start : start + batch_size]
            for start in range(0, len(large_trees), batch_size)
        )

    def grow(self, tree_nos: list[int], path: str) -> None:
        """Train a batch of trees and append their top subtrees and branches to the table at ``path``."""
        builders = {
            tree_no: TreeBuilder(
                self.rules[self.plans[tree_no].stage_no],
                self.plans[tree_no].key,
                self.branch_rows,
            )
            for tree_no in tree_nos
        }
        if self.tree_rows[tree_nos[0]] <= self.branch_rows:
            write_parts(
                self._bundled_trees(tree_nos).union(self._crown_parts(builders)), path
            )
            return
        # Each level waits for its slowest task, so partition by row count instead of input file to avoid stragglers.
        n_partitions = math.ceil(
            max(self.tree_rows[tree_no] for tree_no in tree_nos)
            / _TOP_SUBTREE_ROWS_PER_TASK
        )
        with cached(
            self._blocks(tree_nos, 1).repartition(
                max(n_partitions, self.context.defaultParallelism)
            )
        ) as blocks_df:
            active_builders = builders
            while active_builders:
                active_builders = self._add_level(active_builders, blocks_df)
            write_parts(self._crown_parts(builders), path)
            for assignments in self._shuffles(builders):
                n_tasks = 1 + int(
                    max(task_by_node.max() for task_by_node in assignments.values())
                )
                routes = {
                    n: (
                        builders[n].snapshot().to_bytes(),
                        builders[n].node_keys,
                        assignments[n],
                    )
                    for n in assignments
                }
                with self._shared(routes) as broadcast_routes:
                    write_parts(
                        self._branches(
                            n_tasks, self._routed(broadcast_routes, blocks_df)
                        ),
                        path,
                    )

    def _crown_parts(self, crowns: Mapping[int, TreeBuilder]) -> DataFrame:
        parts = (
            (n, TOP_SUBTREE, builder.snapshot().to_bytes(), builder.gains.tolist())
            for n, builder in crowns.items()
        )
        return create_small_dataframe(
            self.rows.sparkSession, parts, PART_SCHEMA
        ).coalesce(1)

    def _shuffles(
        self, crowns: Mapping[int, TreeBuilder]
    ) -> list[dict[int, np.ndarray]]:
        """Return each node's target partition (-1 if unassigned), per shuffle and top subtree.

        Branches are compute-heavy relative to their byte size, so partitions are balanced by row count instead.
        """
        n_rows = sum(sum(builder.handed_off.values()) for builder in crowns.values())
        n_tasks = max(
            4 * self.context.defaultParallelism,
            math.ceil(n_rows / _PACKED_ROWS_PER_TASK),
        )
        n_shuffles = math.ceil(
            n_tasks / max(_TASKS_PER_SHUFFLE, 4 * self.context.defaultParallelism)
        )
        shuffles = [{} for _ in range(n_shuffles)]
        n_assigned_rows = 0
        for tree_no, builder in crowns.items():
            for node, n_node_rows in builder.handed_off.items():
                shuffle_no, task_no = divmod(
                    n_assigned_rows * n_tasks // n_rows, math.ceil(n_tasks / n_shuffles)
                )
                shuffles[shuffle_no].setdefault(
                    tree_no, np.full(len(builder.node_keys), -1)
                )[node] = task_no
                n_assigned_rows += n_node_rows
        return [assignments for assignments in shuffles if assignments]

    @contextmanager
    def _shared(self, crowns: Mapping[int, tuple]) -> Iterator[Broadcast]:
        """Broadcast the top subtree arrays after checking their size, and destroy the broadcast on exit."""
        n_bytes = sum(
            memoryview(array).nbytes for arrays in crowns.values() for array in arrays
        )
        if n_bytes > _MAX_TOP_SUBTREE_BYTES:
            raise InvalidInputError(
                f"The tree tops take {n_bytes} bytes; raise branch_rows or lower max_train_rows"
            )
        broadcast_subtrees = self.context.broadcast(crowns)
        try:
            yield broadcast_subtrees
        finally:
            broadcast_subtrees.destroy()

    def _add_level(
        self, crowns: Mapping[int, TreeBuilder], blocks_df: DataFrame
    ) -> dict[int, TreeBuilder]:
        """Split the open nodes of each top subtree, and return the builders that still have open nodes."""
        plans, rules = self.plans, self.rules

        def choose_node_split(
            partials: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return choose_split(partials, plans, rules)

        snapshots = {
            n: (
                builder.snapshot().to_bytes(),
                builder.slots(),
                builder.useful_candidates(),
            )
            for n, builder in crowns.items()
        }
        with self._shared(snapshots) as broadcast_subtrees:
            histograms_by_node = self._histograms(
                broadcast_subtrees, blocks_df
            ).groupBy("tree_no", "slot")
            splits = histograms_by_node.applyInArrow(
                choose_node_split, SPLIT_SCHEMA
            ).collect()
        active_builders = {}
        for tree_no, rows in groupby(sorted(splits), key=lambda row: row.tree_no):
            _, _, *columns = zip(*rows)
            crowns[tree_no].advance(Splits(*map(np.array, columns)))
            if len(crowns[tree_no].open_nodes):
                active_builders[tree_no] = crowns[tree_no]
        return active_builders

    def _histograms(self, crowns: Broadcast, blocks_df: DataFrame) -> DataFrame:
        plans, rules = self.plans, self.rules
        if not self.uses_jvm:
            return self.rows.mapInArrow(
                lambda batches: tally_open_nodes(batches, plans, rules, crowns),
                HISTOGRAM_SCHEMA,
            )
        trees, slots, candidates = zip(*crowns.value.values())
        fields = {"treeNos": list(crowns.value), "crowns": trees, "targetOfNode": slots}
        candidates_by_slot = [
            [features[features >= 0] for features in tree_candidates]
            for tree_candidates in candidates
        ]
        return self._in_jvm(
            blocks_df,
            "TallyOpenNodes",
            HISTOGRAM_SCHEMA,
            **fields,
            candidatesOfSlot=candidates_by_slot,
        )

    def _routed(self, crowns: Broadcast, blocks_df: DataFrame) -> DataFrame:
        plans = self.plans
        if not self.uses_jvm:
            return self.rows.mapInArrow(
                lambda batches: route_training_rows(batches, plans, crowns),
                TRAINING_BLOCK_SCHEMA,
            )
        trees, node_keys, assignments = zip(*crowns.value.values())
        fields = {
            "treeNos": list(crowns.value),
            "crowns": trees,
            "targetOfNode": assignments,
        }
        return self._in_jvm(
            blocks_df,
            "RouteTrainingRows",
            TRAINING_BLOCK_SCHEMA,
            **fields,
            nodeKeys=node_keys,
        )

    def _branches(self, n_tasks: int, routed_df: DataFrame) -> DataFrame:
        plans, rules = self.plans, self.rules
        routed_df = routed_df.repartitionById(n_tasks, F.col("task_no").cast("int"))
        if self.uses_jvm:
            return self._in_jvm(routed_df, "BuildBranches", PART_SCHEMA)
        return routed_df.mapInArrow(
            lambda batches: build_branches(batches, plans, rules), PART_SCHEMA
        )

    def _bundled_trees(self, tree_nos: list[int]) -> DataFrame:
        plans, rules = self.plans, self.rules
        n_bundles = min(
            len(tree_nos), 2 * self.context.defaultParallelism, _MAX_BUNDLES
        )
        bundles = [tree_nos[start::n_bundles] for start in range(n_bundles)]
        replicated_df = self._blocks(tree_nos, n_bundles).repartitionById(
            n_bundles, F.col("bundle_no").cast("int")
        )
        if self.uses_jvm:
            return self._in_jvm(
                replicated_df, "BuildBundle", PART_SCHEMA, bundles=bundles
            )
        return replicated_df.mapInArrow(
            lambda batches: build_bundle(batches, bundles, plans, rules), PART_SCHEMA
        )

    def _blocks(self, tree_nos: list[int], n_copies: int) -> DataFrame:
        """Return the training rows for the given trees as compressed blocks, replicated ``n_copies`` times."""
        stage_nos = sorted({self.plans[tree_no].stage_no for tree_no in tree_nos})
        return self.rows.mapInArrow(
            lambda batches: replicate_rows_to_bundles(batches, stage_nos, n_copies),
            BUNDLE_BLOCK_SCHEMA,
        )

    def _in_jvm(
        self, blocks_df: DataFrame, task_name: str, schema: str, **fields: object
    ) -> DataFrame:
        return jvm.map_partitions(
            blocks_df,
            task_name,
            {**jvm.build_training_fields(self.plans, self.rules), **fields},
            schema,
        )
