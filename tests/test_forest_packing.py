"""Tests for forest training on synthetic data with many binary features and a rare class."""

import pytest
from pyspark.sql import functions as F

from flowwarden.models import forests, jvm
from flowwarden.models.classifiers import Stages
from flowwarden.models.forest_training import RandomForest
from tests.support import collect_sorted_rows, setting

FLAGS = [f"flag_{i}" for i in range(11)]
FEATURES = [*FLAGS[:5], "x", "steps", *FLAGS[5:]]


@pytest.fixture(scope="module")
def train(spark):
    flag_exprs = (
        f"double(pmod(hash(id, {n}), {2 + n * n}) = 0) AS {name}"
        for n, name in enumerate(FLAGS)
    )
    df = spark.range(12_001, numPartitions=2).selectExpr(
        "id flow_id", "sin(id) x", "double(id % 3) steps", *flag_exprs
    )
    label_expr = "CASE WHEN flow_id % 97 = 0 OR x < -0.999 THEN 'rare' WHEN x + flag_9 > steps / 2 THEN 'a' ELSE 'b' END"
    return df.withColumn("label", F.expr(label_expr))


def fit(train, **forest_params):
    return Stages.fit(
        train, {"flat": F.col("label")}, RandomForest(3, **forest_params), FEATURES
    ).models


@pytest.fixture(scope="module")
def branched(train):
    """Return a forest trained as subtrees, the row blocks routed to them, and the routing task counts."""
    blocks = []
    task_counts = []
    map_partitions = jvm.map_partitions

    def spy_map_partitions(df, task, fields, schema):
        output_df = map_partitions(df, task, fields, schema)
        if task == "RouteTrainingRows":
            blocks.extend(output_df.collect())
            task_counts.append(output_df.rdd.getNumPartitions())
        return output_df

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(jvm, "map_partitions", spy_map_partitions)
        return fit(train, branch_rows=5000), blocks, task_counts


def test_shuffled_flags_are_bit_packed_eight_per_byte(branched):
    _, blocks, _ = branched
    assert {
        int.from_bytes(block.bins[:8]) / int.from_bytes(block.draws[:8])
        for block in blocks
    } == {4}


def test_routing_uses_default_parallelism_instead_of_input_partition_count(
    spark, branched
):
    _, _, task_counts = branched
    assert task_counts == [spark.sparkContext.defaultParallelism]


def test_jvm_forest_matches_python_with_packed_flags_and_skewed_splits(
    spark, train, branched
):
    models = branched[0]
    perturbed_df = train.filter("flow_id % 4 = 0").withColumn("x", F.col("x") * 0.99)
    with setting(spark, jvm.JVM_TASKS_SETTING, "false"):
        expected = collect_sorted_rows(fit(train).with_probabilities(perturbed_df))
    with setting(spark, forests.BROADCAST_LIMIT_SETTING, "100"):
        assert collect_sorted_rows(models.with_probabilities(perturbed_df)) == expected
