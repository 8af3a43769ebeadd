"""Parity tests for the JVM and Python random forest tasks, using synthetic data."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowwarden.models import forest_training, forests, jvm
from flowwarden.models.classifiers import Stages
from flowwarden.models.forest_tasks import TOP_SUBTREE
from flowwarden.models.forest_training import RandomForest
from flowwarden.models.learners import Route
from flowwarden.models.trees import Tree
from flowwarden.streaming.runtime import StreamJob, read_parquet_stream, await_queries
from tests.support import collect_sorted_rows, setting

FEATURES = ["x", "y", "flag", "constant", "steps", "noise"]


@pytest.fixture(scope="module")
def train(spark):
    return spark.range(40_000, numPartitions=2).selectExpr(
        "id AS flow_id",
        "sin(id) AS x",
        "cos(3 * id) AS y",
        "double(id % 7 = 0) AS flag",
        "1D AS constant",
        "pow(3, id % 9) AS steps",
        "IF(id % 50 = 0, NULL, sin(id * id)) AS noise",
        "array('a', 'b', 'c', 'd', 'e')[int(2 + sin(id) + 0.5 * cos(id * id) + 0.9 * double(id % 7 = 0))] AS label",
    )


def fit(train, n_trees=3, **forest_params):
    label = F.col("label")
    targets = {"flat": label, "late": F.when(label > "b", label)}
    return Stages.fit(
        train, targets, RandomForest(n_trees, **forest_params), FEATURES
    ).models


def disable_jvm_tasks(spark):
    return setting(spark, "spark.flowwarden.forest.jvmTasks", "false")


def fail_on_call(monkeypatch, module, func_name):
    monkeypatch.setattr(module, func_name, lambda *args, **kwargs: 1 / 0)


def get_scores_and_importances(models, train):
    """Return scores for a perturbed subset of the training rows, and the feature importances."""
    perturbed_df = train.filter("flow_id % 5 = 0").withColumn("x", F.col("x") * 0.99)
    importances = {
        (row.stage, row.feature): row.importance
        for row in models.feature_importances().collect()
    }
    return collect_sorted_rows(models.with_probabilities(perturbed_df)), importances


@pytest.fixture(scope="module")
def expected(spark, train):
    with disable_jvm_tasks(spark):
        scores, importances = get_scores_and_importances(fit(train), train)
    return scores, pytest.approx(importances)


def test_jvm_subtree_training_matches_python(monkeypatch, train, expected):
    fail_on_call(monkeypatch, forest_training, "build_branches")
    assert get_scores_and_importances(fit(train, branch_rows=20_000), train) == expected


def test_jvm_tree_bundle_training_matches_python(monkeypatch, train, expected):
    fail_on_call(monkeypatch, forest_training, "build_bundle")
    assert get_scores_and_importances(fit(train), train) == expected


def test_jvm_top_subtree_histograms_match_python(monkeypatch, train, expected):
    fail_on_call(monkeypatch, forest_training, "tally_open_nodes")
    assert get_scores_and_importances(fit(train, branch_rows=12_000), train) == expected


def test_jvm_training_row_routing_matches_python(monkeypatch, train, expected):
    fail_on_call(monkeypatch, forest_training, "route_training_rows")
    assert get_scores_and_importances(fit(train, branch_rows=30_000), train) == expected


@pytest.fixture(scope="module")
def hierarchy_forests(train):
    label = F.col("label")
    targets = {
        "gate": F.when(label == "a", "stop").otherwise("pass"),
        "family": F.when(label > "c", "late").when(label > "a", "early"),
        "early": F.when(label.isin("b", "c"), label),
        "late": F.when(label > "c", label),
    }
    return Stages.fit(
        train.filter("flow_id < 3000"),
        targets,
        RandomForest(20, branch_rows=1500),
        FEATURES,
    ).models


@pytest.mark.parametrize("winners_only", [False, True])
def test_chunked_jvm_scoring_matches_broadcast_scoring(
    monkeypatch, train, hierarchy_forests, winners_only
):
    models = hierarchy_forests
    families = ["early", "late"]
    flows_df = train.filter("flow_id < 2000").withColumn(
        "y", F.expr("array(y, 'NaN', 'inf', '-inf')[int(flow_id % 4)]")
    )
    flows_df = flows_df.withColumn(
        "details",
        F.expr("struct(array(x, noise) AS pair, IF(x > 0, label, NULL) AS name)"),
    )

    def collect_scores():
        model_route = Route(families, "family", ("gate", "pass", 0.6), winners_only)
        column_route = Route(
            families,
            F.expr("array('early', 'late', NULL)[int(flow_id % 3)]"),
            winners_only=winners_only,
        )
        scored_dfs = models.with_probabilities(
            flows_df, model_route
        ), models.with_out_of_bag_probabilities(flows_df, column_route)
        return [sorted(df.drop("y").collect()) for df in scored_dfs]

    broadcast_scores = collect_scores()
    fail_on_call(monkeypatch, forests, "score_rows")
    monkeypatch.setattr(forests, "_CHUNK_BYTES_IN_JVM", 400_000)
    with setting(train.sparkSession, forests.BROADCAST_LIMIT_SETTING, "100"):
        assert collect_scores() == broadcast_scores


def test_streaming_scoring_reads_only_visited_subtrees(
    spark, tmp_path, train, hierarchy_forests
):
    models = replace(hierarchy_forests)
    flow_df = train.filter("flow_id = 7")
    bins = np.frombuffer(flow_df.select(models.layout.bins()).first().bins, np.uint8)[
        None
    ]
    top_subtrees = models.parts.filter(F.col("node") == TOP_SUBTREE).collect()
    visited = {
        row.tree_no: Tree.from_bytes(row.part).end_nodes(bins, np.arange(1))[0]
        for row in top_subtrees
    }
    _, locations = models._places
    locations[:] = [
        (n, node, name if node in (TOP_SUBTREE, visited[n]) else "absent", pos)
        for n, node, name, pos in locations
    ]
    assert "absent" in {location[2] for location in locations}

    flow_df.write.parquet(str(tmp_path / "feed"))
    stream_df = read_parquet_stream(
        spark, str(tmp_path / "feed"), flow_df.schema.toDDL()
    )
    job = StreamJob(spark, str(tmp_path / "job"))
    with setting(spark, forests.BROADCAST_LIMIT_SETTING, "100"):
        await_queries(job.append("scores", models.with_probabilities(stream_df)))
    assert collect_sorted_rows(job.appended("scores")) == collect_sorted_rows(
        hierarchy_forests.with_probabilities(flow_df)
    )


def test_constant_feature_is_excluded_from_split_candidates_below_root(
    monkeypatch, train
):
    candidates_by_level = []
    map_partitions = jvm.map_partitions

    def spy_map_partitions(df, task, fields, schema):
        if task == "TallyOpenNodes":
            candidates_by_level.append(
                {
                    FEATURES[i]
                    for subtree in fields["candidatesOfSlot"]
                    for slot in subtree
                    for i in slot
                }
            )
        return map_partitions(df, task, fields, schema)

    monkeypatch.setattr(jvm, "map_partitions", spy_map_partitions)
    fit(
        train.filter("flow_id < 1000"),
        n_trees=1,
        candidate_features=len(FEATURES),
        branch_rows=280,
    )
    assert len(candidates_by_level) > 1 and candidates_by_level[0] == set(FEATURES)
    assert not any("constant" in candidates for candidates in candidates_by_level[1:])
