"""Fitted random forests, stored as a table of subtrees (parts), and their scoring logic.

Scoring is always a single narrow transformation, so it also works on streaming DataFrames. Unpruned
forests grow with their training data, so their size is checked first. Forests within the limit are
broadcast. Larger ones stay in shared storage, and each task streams the subtrees once per large chunk
of rows, so neither a forest nor even a single tree has to fit in memory.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from itertools import accumulate, groupby
from typing import ClassVar
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from flowwarden.functions.hashing import flow_key, deterministic_random_long
from flowwarden.functions.literals import string_array
from flowwarden.models import jvm
from flowwarden.models.forest_tasks import (
    TOP_SUBTREE,
    PART_SCHEMA,
    RoutePlan,
    TreePlan,
    bins_to_binary,
    bin_features,
    read_parts,
    score_rows,
)
from flowwarden.models.learners import STAGE_PROBABILITIES, Route
from flowwarden.models.trees import Tree
from flowwarden.operators.reshape import (
    with_pushdown_barrier,
    feature_array,
    feature_name_column,
)
from flowwarden.session import (
    apply_wide_plan_settings,
    estimate_input_bytes,
    scratch_folder,
    get_shared_folder,
    ship_package,
)
from flowwarden.sources.files import Folder
from flowwarden.storage import DraftVersion, StoragePath, Version, escape_glob_path

# Every Python worker holds a copy of a broadcast forest. Raise the limit if executors have the memory.
BROADCAST_LIMIT_SETTING = "spark.flowwarden.forest.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

# Rows scored per pass over the trees. Larger chunks amortise the cost of reading trees from storage.
_CHUNK_ROWS_IF_BROADCAST = 10_000
_CHUNK_ROWS_IF_STORED = 250_000
_CHUNK_BYTES_IN_JVM = 512 * 2**20


@dataclass(frozen=True)
class ForestLayout:
    """Feature binning, classes and tree numbering for a set of forests. Trees are numbered in stage order."""

    features: list[str]
    bin_edges: list[list[float]]
    classes: dict[str, list[str]]
    n_trees: int
    seed: int

    @property
    def stage_sizes(self) -> list[int]:
        """The number of classes in each stage."""
        return [len(classes) for classes in self.classes.values()]

    def tree_plans(self) -> list[TreePlan]:
        """Return a plan for each tree. Keys use the stage name, so they are independent of the other stages."""
        class_offsets = list(accumulate(self.stage_sizes, initial=0))
        return [
            TreePlan(
                stage_no,
                class_offsets[stage_no],
                _key(f"{self.seed}:{stage}:{tree_index}"),
            )
            for stage_no, stage in enumerate(self.classes)
            for tree_index in range(self.n_trees)
        ]

    def route_plan(self, route: Route | None) -> tuple[RoutePlan, Column]:
        """Convert a route to an index-based plan and a per-row choice column. Missing stages filter no rows."""
        offsets = accumulate(self.stage_sizes, initial=0)
        slices = {
            stage: slice(start, start + size)
            for stage, start, size in zip(self.classes, offsets, self.stage_sizes)
        }
        route = route or Route()
        plan = RoutePlan(winners_only=route.winners_only)
        if route.gate and route.gate[0] in slices:
            stage, label, threshold = route.gate
            plan = plan._replace(
                gate=slices[stage],
                gate_class=self.classes[stage].index(label),
                threshold=threshold,
            )
        if route.chooser is None or (
            isinstance(route.chooser, str) and route.chooser not in slices
        ):
            return plan, F.lit(0)
        stage_indices = {stage: index for index, stage in enumerate(self.classes)}
        plan = plan._replace(
            stages=[stage_indices.get(stage, -1) for stage in route.alternatives]
        )
        if isinstance(route.chooser, str):
            return plan._replace(chooser=slices[route.chooser]), F.lit(0)
        return (
            plan,
            F.coalesce(
                F.array_position(string_array(route.alternatives), route.chooser),
                F.lit(0),
            )
            - 1,
        )

    def row_key(self, train: DataFrame) -> Column:
        """Return the key from which each tree derives a training row's bootstrap count."""
        flow_id = flow_key(train, self.features)
        return deterministic_random_long(flow_id, "bootstrap", self.seed).alias(
            "row_key"
        )

    def bins(self) -> Column:
        """Return a binary column of bin indices, one byte per feature."""
        edges = self.bin_edges

        @F.arrow_udf("binary")
        def feature_bins(values: pa.Array) -> pa.Array:
            return bins_to_binary(bin_features(values, edges))

        return feature_bins(feature_array(self.features)).alias("bins")


@dataclass(frozen=True)
class Forests:
    """One fitted forest per stage. ``parts`` has one row per top or lower subtree.

    ``folder`` is the output path of :func:`write_parts`, set only if executors can read it.
    """

    kind: ClassVar[str] = "forests"

    layout: ForestLayout
    parts: DataFrame
    folder: str | None = None

    @property
    def classes(self) -> dict[str, list[str]]:
        """The classes of each stage."""
        return self.layout.classes

    def with_probabilities(
        self, flows: DataFrame, route: Route | None = None
    ) -> DataFrame:
        """Add ``stage_probabilities``: each row's leaf class probabilities, averaged over the trees."""
        return self._score(flows, [], route)

    def with_out_of_bag_probabilities(
        self, train: DataFrame, route: Route | None = None
    ) -> DataFrame:
        """Add ``stage_probabilities`` to training rows, using only the trees for which a row is out-of-bag.

        A stage's probabilities are all 0 if it has no such tree.
        """
        return self._score(train, [self.layout.row_key(train)], route)

    def feature_importances(self) -> DataFrame:
        """Return each feature's normalised Gini decrease, averaged over the trees with at least one split."""
        stage_no = F.floor(F.col("tree_no") / self.layout.n_trees).cast("int")
        gain_fraction = F.try_divide(
            "gain", F.sum("gain").over(Window.partitionBy("tree_no"))
        )
        rank_window = Window.partitionBy("stage").orderBy(
            F.desc("importance"), "position"
        )
        return (
            self.parts.select(
                "tree_no", F.posexplode("gains").alias("position", "gain")
            )
            .groupBy("tree_no", "position")
            .agg(F.sum("gain").alias("gain"))
            .withColumn("share", gain_fraction)
            .groupBy(
                F.get(string_array(self.classes), stage_no).alias("stage"), "position"
            )
            .agg(F.coalesce(F.avg("share"), F.lit(0.0)).alias("importance"))
            .withColumn("importance_rank", F.row_number().over(rank_window))
            .select(
                "stage",
                feature_name_column(self.layout.features),
                "importance",
                "importance_rank",
            )
        )

    def explanations(self) -> dict[str, DataFrame]:
        """Return the feature importances table, keyed by name."""
        return {"feature_importances": self.feature_importances()}

    def save(self, draft: DraftVersion) -> dict:
        """Write the subtrees to ``draft`` and return the layout metadata."""
        write_parts(self.parts, f"{draft.path}/trees")
        return {**asdict(self.layout), "row_group_per_part": True}

    @classmethod
    def load(cls, version: Version, saved: dict) -> Forests:
        """Load saved forests. Tasks read them in place if they are on the shared folder's file system."""
        spark = version.spark
        path = f"{version.path}/trees"
        layout = dict(saved)
        model_fs, shared_fs = (
            urlsplit(StoragePath(spark, location).uri())[:2]
            for location in (path, get_shared_folder(spark))
        )
        read_in_place = (
            layout.pop("row_group_per_part", False) and model_fs == shared_fs
        )
        return cls(
            ForestLayout(**layout),
            version.table("trees"),
            path if read_in_place else None,
        )

    def _score(
        self, flows: DataFrame, row_key: list[Column], route: Route | None = None
    ) -> DataFrame:
        ship_package(flows.sparkSession)
        use_broadcast = self._fits_broadcast()
        route_plan, choice = self.layout.route_plan(route)
        inputs = F.struct(
            feature_array(self.layout.features).alias("values"),
            choice.alias("choice"),
            *row_key,
        )
        if not use_broadcast and jvm.is_enabled(flows.sparkSession):
            return self._score_in_jvm(
                flows, inputs, route_plan, out_of_bag=bool(row_key)
            )
        score_batches = partial(
            score_rows,
            parts=self._broadcast_trees if use_broadcast else self._stored_parts,
            edges=self.layout.bin_edges,
            plans=self.layout.tree_plans(),
            stage_sizes=self.layout.stage_sizes,
            route=route_plan,
            chunk_rows=(
                _CHUNK_ROWS_IF_BROADCAST if use_broadcast else _CHUNK_ROWS_IF_STORED
            ),
        )

        @F.arrow_udf("array<double>")
        def forest_probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return score_batches(batches)

        return flows.withColumn(
            STAGE_PROBABILITIES, with_pushdown_barrier(forest_probabilities(inputs))
        )

    def _score_in_jvm(
        self, flows: DataFrame, inputs: Column, route: RoutePlan, out_of_bag: bool
    ) -> DataFrame:
        apply_wide_plan_settings(flows.sparkSession)
        flows = flows.drop(STAGE_PROBABILITIES)
        plans = self.layout.tree_plans()
        fields = {
            **jvm.build_forest_fields(plans),
            **jvm.build_route_fields(route, plans),
            **jvm.build_storage_fields(flows.sparkSession, *self._places),
            "binEdges": self.layout.bin_edges,
            "stageSizes": self.layout.stage_sizes,
            "mostChunkBytes": _CHUNK_BYTES_IN_JVM,
            "outOfBag": out_of_bag,
        }
        schema = StructType(list(flows.schema)).add(
            STAGE_PROBABILITIES, ArrayType(DoubleType())
        )
        return jvm.map_partitions(
            flows.withColumn(STAGE_PROBABILITIES, inputs), "ScoreRows", fields, schema
        )

    def _fits_broadcast(self) -> bool:
        setting = self.parts.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, None)
        limit = DEFAULT_BROADCAST_LIMIT if setting is None else int(setting)
        # Computing the exact size takes a full scan, so skip it if even the compressed files are far too large.
        if self.folder is not None and estimate_input_bytes(self.parts) > 2 * limit:
            return False
        return self._n_bytes <= limit

    @cached_property
    def _n_bytes(self) -> int:
        return self.parts.agg(F.sum(F.octet_length("part"))).first()[0]

    @cached_property
    def _broadcast_trees(self) -> Callable[[], Iterable[tuple]]:
        """A callable that returns the broadcast trees, each reassembled from its subtrees."""
        parts = sorted(self.parts.select("tree_no", "node", "part").collect())
        full_trees = []
        for tree_no, (top_row, *subtree_rows) in groupby(
            parts, key=lambda row: row.tree_no
        ):
            subtrees = [Tree.from_bytes(row.part) for row in subtree_rows]
            tree = Tree.from_bytes(top_row.part).grafted(
                [row.node for row in subtree_rows], subtrees
            )
            full_trees.append((tree_no, TOP_SUBTREE, tree.to_bytes()))
        broadcast = self.parts.sparkSession.sparkContext.broadcast(full_trees)
        return lambda: broadcast.value

    @cached_property
    def _stored_parts(self) -> Callable[[], Iterable[tuple]]:
        """A callable that reads the subtrees from storage, in order."""
        path, locations = self._places
        return partial(read_parts, Folder.at(self.parts.sparkSession, path), locations)

    @cached_property
    def _places(self) -> tuple[str, list[tuple[int, int, str, int]]]:
        """The storage path and the sorted ``(tree_no, node, file name, row group)`` locations of the subtrees."""
        spark, path = self.parts.sparkSession, self.folder
        if path is None:
            path = scratch_folder(spark, "forest")
            write_parts(self.parts, path)
        parts_df = spark.read.schema(PART_SCHEMA).parquet(escape_glob_path(path))
        locations = parts_df.select(
            "tree_no", "node", "_metadata.file_name", "_metadata.row_index"
        ).collect()
        return path, sorted(
            (tree_no, node, sys.intern(name), row_index)
            for tree_no, node, name, row_index in locations
        )


def write_parts(parts: DataFrame, path: str) -> None:
    """Append subtrees to a Parquet table, one per row group, so that tasks can read them individually."""
    options = {"parquet.block.row.count.limit": 1, "parquet.enable.dictionary": False}
    parts.write.mode("append").options(**options).parquet(path)


def _key(text: str) -> int:
    return int.from_bytes(hashlib.sha256(text.encode()).digest()[:8])
