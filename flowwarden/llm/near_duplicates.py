"""Near-duplicate document detection using a multi-index Hamming join on MinHash signatures.

1. Documents with identical shingle sets are linked directly and reduced to one representative.
2. The multi-index puts any two signatures within the maximum distance into a common candidate group.
3. Each task processes a *tile*, a bounded subset of a group. It compares the signatures, verifies
   candidate pairs on the full shingle sets and returns one edge per document, so pairs are never
   materialized as rows. Most groups fit in one tile. An *oversized* group is split into tiles that
   each also contain the group's *hub*, its most central member.
4. Splitting an oversized group can miss edges between different components. Prefix filtering
   (Bayardo et al., 2007) finds the documents that may have such an edge, excluding those that only share
   a passage. They are compared tile by tile, skipping pairs within their group's largest component.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowwarden.llm.batches import map_texts
from flowwarden.llm.components import connected_components
from flowwarden.llm.hamming_index import MultiIndex, group_by_shared_keys
from flowwarden.llm.minhash import MinHasher
from flowwarden.operators.lookup import join_lookup
from flowwarden.session import materialize, temporary_tables

SHINGLES_PER_BLOCK = 2**20
# Every text counts as at least this many shingles, which also limits the number of documents per tile.
_MIN_DOCUMENT_COST = 2**10
_MAX_BROADCAST_BYTES = 32 * 2**20


def find_near_duplicates(
    documents: DataFrame,
    hasher: MinHasher = MinHasher(),
    *,
    shingles_per_block: int = SHINGLES_PER_BLOCK,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept``.

    Texts that are null or have no words match nothing. Rows with a null id also match nothing and get a
    null component. Rows that share an id are treated as one document that can match on any of its texts.
    Other columns are ignored. ``shingles_per_block`` limits memory per task and does not affect the result.
    """
    texts = documents.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(text_column).cast("string").alias("text"),
    )
    sketch = map_texts(
        hasher.sketch,
        "text",
        "struct<n_shingles: bigint, digest: binary, signature: binary>",
    )
    with temporary_tables(documents.sparkSession, "near-duplicates") as store_table:
        sketches = store_table(
            texts.select("id", sketch.alias("sketch")).select("id", "sketch.*")
        )
        components = _EdgeBuilder(hasher, shingles_per_block, store_table).components(
            texts, sketches
        )
        result = sketches.join(components, "id", "left").select(
            F.col("id").alias(id_column),
            "n_shingles",
            F.coalesce("component", "id").alias("component_id"),
            F.col("component").isNull().alias("kept"),
        )
        return materialize(result, "components")


def drop_near_duplicates(
    documents: DataFrame,
    hasher: MinHasher = MinHasher(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each group, with all its columns. Repeated rows are deduplicated."""
    components = find_near_duplicates(
        documents, hasher, id_column=id_column, text_column=text_column
    )
    # Wrap the id in an array to make the join null-safe.
    join_key = F.array(F.col(id_column).cast("bigint")).alias("key")
    duplicate_keys = (
        components.groupBy(join_key)
        .agg(F.bool_and("kept").alias("kept"), F.count("*").alias("n_rows"))
        .filter(~F.col("kept") | (F.col("n_rows") > 1))
        .drop("n_rows")
    )
    rows = documents.select(join_key, F.struct("*").alias("row"))
    rows = join_lookup(
        rows, duplicate_keys, "key", "left", max_broadcast_bytes=_MAX_BROADCAST_BYTES
    )
    deduplicated = rows.filter(F.col("kept").isNull()).select("row")
    if not duplicate_keys.filter("kept").isEmpty():
        duplicate_groups = rows.filter("kept").groupBy(
            "key", F.xxhash64(F.col("row")[text_column])
        )
        deduplicated = deduplicated.union(
            duplicate_groups.agg(F.first("row").alias("row")).select("row")
        )
    return deduplicated.select("row.*")


@dataclass(frozen=True)
class _EdgeBuilder:
    hasher: MinHasher
    shingles_per_block: int
    stored: Callable[[DataFrame], DataFrame]

    def components(self, texts: DataFrame, sketches: DataFrame) -> DataFrame:
        """Return ``(id, component)`` for each document that is connected to a smaller id."""
        sketches = sketches.filter(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
        distinct_sketches = self.stored(
            sketches.groupBy("digest", "n_shingles", "signature").agg(
                F.min("id").alias("id"), F.count("*").alias("n_copies")
            )
        )
        duplicate_digests = distinct_sketches.filter(F.col("n_copies") > 1).selectExpr(
            "digest", "id AS other"
        )
        exact_match_edges = sketches.join(duplicate_digests, "digest").select(
            "id", "other"
        )

        members = self._group_members(distinct_sketches)
        texts = self._texts_of(members, texts)
        edges = self._links_in_tiles(
            self._tiles_around_hubs(members), texts.withColumn("label", F.col("id"))
        )
        components = connected_components(exact_match_edges.union(edges), self.stored)

        oversized_group_members = members.filter(F.col("n_blocks") > 1).select("id")
        if oversized_group_members.isEmpty():
            return components
        texts = texts.join(oversized_group_members.distinct(), "id").join(
            components, "id", "left"
        )
        texts = self.stored(
            texts.select("id", "text", F.coalesce("component", "id").alias("label"))
        )
        edges = self.stored(
            self._links_in_tiles(self._tiles_across_components(texts), texts)
        )
        return (
            components
            if edges.isEmpty()
            else connected_components(edges.union(components), self.stored)
        )

    def _group_members(self, sketches: DataFrame) -> DataFrame:
        """Return the Hamming join's ``(group, id)`` rows, with each group's ``n_blocks`` and ``hub``."""
        index = MultiIndex(self.hasher.n_symbols, self.hasher.max_distance)
        members = self.stored(
            group_by_shared_keys(index.keys(sketches), sketches.count())
            .join(sketches.select("id", "n_shingles"), "id")
            .withColumn("centrality", F.sum("n_keys").over(Window.partitionBy("id")))
        )
        groups = members.groupBy("group").agg(
            self._n_blocks(F.sum(_document_cost())).alias("n_blocks"),
            F.max(F.struct("centrality", "id"))["id"].alias("hub"),
        )
        return self.stored(
            members.select("group", "id").join(self.stored(groups), "group")
        )

    def _texts_of(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the distinct texts of candidate group members. Most documents are not in any group."""
        member_texts = join_lookup(
            texts,
            members.select("id").distinct(),
            "id",
            max_broadcast_bytes=_MAX_BROADCAST_BYTES,
        )
        distinct_texts = member_texts.withColumn(
            "version", F.xxhash64("text")
        ).dropDuplicates(["id", "version"])
        return self.stored(distinct_texts.drop("version"))

    def _tiles_around_hubs(self, members: DataFrame) -> DataFrame:
        assigned_tile = F.array(_assign_block(F.col("n_blocks")))
        tiles = F.when(
            F.col("id") == F.col("hub"), _index_range(F.col("n_blocks"))
        ).otherwise(assigned_tile)
        return members.select("group", "id", F.explode(tiles).alias("tile"))

    def _tiles_across_components(self, texts: DataFrame) -> DataFrame:
        """Assign ``(id, text, label)`` rows to tiles so every candidate pair with different labels shares one."""
        keys = self.stored(self._prefix_keys(texts))
        doc_costs = self.stored(
            keys.groupBy("id", "label").agg(F.max(_document_cost()).alias("load"))
        )
        members = self.stored(
            group_by_shared_keys(keys.select("id", "key"), doc_costs.count()).join(
                doc_costs, "id"
            )
        )
        groups = self.stored(
            members.groupBy("group", "label")
            .agg(F.sum("load").alias("load"))
            .groupBy("group")
            .agg(
                F.max(F.struct("load", "label"))["label"].alias("core"),
                self._n_blocks(F.max("load")).alias("n_core"),
                self._n_blocks(F.sum("load") - F.max("load")).alias("n_rest"),
            )
            .filter(F.col("n_rest") > 0)
        )
        # Blocks of the core (the group's largest component) are numbered last and need no comparison with each other.
        in_core = F.col("label") == F.col("core")
        n_core = F.col("n_core")
        n_rest = F.col("n_rest")
        block = F.when(in_core, n_rest + _assign_block(n_core)).otherwise(
            _assign_block(n_rest)
        )
        paired_blocks = _index_range(F.when(in_core, n_rest).otherwise(n_rest + n_core))
        return (
            members.join(groups, "group")
            .select(
                "group",
                "id",
                block.alias("block"),
                F.explode(paired_blocks).alias("partner"),
            )
            .filter(F.col("block") != F.col("partner"))
            .selectExpr(
                "group",
                "id",
                "shiftleft(least(block, partner), 32) + greatest(block, partner) AS tile",
            )
        )

    def _prefix_keys(self, texts: DataFrame) -> DataFrame:
        """Return each text's prefix-filter shingles. Matching texts with different labels share at least one.

        A match requires k shared shingles, so at least one remains after dropping a text's k - 1 most
        frequent. Shingles that occur under only one label cannot be shared and are excluded.
        """
        shingle_sets = map_texts(
            self.hasher.shingle_sets, "text", "array<bigint>"
        ).alias("shingles")
        shingles = texts.select(
            "id", "label", F.xxhash64("text").alias("version"), shingle_sets
        ).select(
            "id",
            "label",
            "version",
            F.size("shingles").alias("n_shingles"),
            F.explode_outer("shingles").alias("key"),
        )
        shared_shingles = self.stored(
            shingles.groupBy("key")
            .agg(
                F.count("*").alias("n_texts"),
                (F.min("label") < F.max("label")).alias("is_shared"),
            )
            .filter("is_shared")
        )
        frequency_window = Window.partitionBy("id", "version").orderBy(
            F.desc("n_texts"), "key"
        )
        return (
            shingles.join(shared_shingles, "key")
            .withColumn("rank", F.row_number().over(frequency_window).cast("bigint"))
            .filter(
                100 * F.col("rank")
                >= F.col("n_shingles").cast("bigint") * self.hasher.min_percent
            )
            .select("id", "label", "n_shingles", "key")
        )

    def _links_in_tiles(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        merge_linked = self.hasher.merge_linked

        def find_tile_edges(tile: pa.Table) -> pa.Table:
            labels = tile["label"].to_numpy()
            merged_labels = merge_linked(tile["text"], labels)
            return pa.table({"id": labels, "other": merged_labels}).filter(
                merged_labels != labels
            )

        # A hub belongs to many tiles, so join its text once and replicate it after the join.
        tile_assignments = tiles.groupBy("id").agg(
            F.collect_set(F.struct("group", "tile")).alias("places")
        )
        return (
            texts.join(tile_assignments, "id")
            .select("label", "text", F.inline("places"))
            .groupBy("group", "tile")
            .applyInArrow(find_tile_edges, "id bigint, other bigint")
        )

    def _n_blocks(self, total_cost: Column) -> Column:
        return F.ceil(total_cost / self.shingles_per_block)


def _document_cost() -> Column:
    return F.greatest("n_shingles", F.lit(_MIN_DOCUMENT_COST))


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("group", "id"), n_blocks)


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)
