"""Tests for physical plans and for code paths that only run on large or skewed data."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from flowwarden.operators.cleaning import clean
from flowwarden.operators.labels import class_counts
from flowwarden.operators.lookup import join_lookup
from flowwarden.operators.profiling import estimate_skew_profile, skew_profile
from flowwarden.operators.ranking import with_row_number, with_running_total
from flowwarden.operators.sampling import split_by_hash
from flowwarden.queries import decisions, quality, sampling
from flowwarden.sources.tables import read_sample
from tests.support import assert_rows, get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_over_broadcast_limit_salts_hot_key(spark, how):
    skewed_df = spark.range(3000).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id % 500, 7)) AS key"
    )
    lookup_df = spark.range(400).selectExpr("id AS key", "id * 2 AS value")
    joined_df = join_lookup(
        skewed_df, lookup_df, "key", how, max_broadcast_bytes=10, hot_key_rows=100
    )
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_salted_lookup_spreads_duplicate_rows_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(4000, numPartitions=40).selectExpr("0L AS key")
    lookup_df = session.range(9).selectExpr("id AS key")
    joined_df = join_lookup(
        skewed_df, lookup_df, "key", max_broadcast_bytes=10, hot_key_rows=100
    )
    partition_sizes = [
        n_rows
        for _, n_rows in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) <= 2000


@pytest.mark.parametrize("tasks_per_merge", [1, 3])
def test_two_level_moment_aggregation_matches_exact_skewness(spark, tasks_per_merge):
    columns = {
        "tail": "exp(id / 100)",
        "far_off": "1e6 + pow(id / 300, 3)",
        "steps": "double(id >= 600)",
        "late": "IF(id < 400, NULL, sqrt(id))",
        "flat": "0.1D",
    }
    flows_df = spark.range(800, numPartitions=8).selectExpr(
        *(f"{sql} AS {name}" for name, sql in columns.items())
    )
    exact = {
        row.feature: row
        for row in skew_profile(flows_df, features=list(columns)).collect()
    }
    estimated = estimate_skew_profile(
        flows_df, features=list(columns), tasks_per_merge=tasks_per_merge
    ).collect()
    assert len(estimated) == len(exact)
    for row in estimated:
        expected = exact[row.feature]
        assert row.skewness == pytest.approx(expected.skewness, abs=1e-8)
        assert (row.nonzero_share, row.selected) == (
            expected.nonzero_share,
            expected.selected,
        )
        assert row.distinct_estimate == pytest.approx(
            expected.distinct_values, rel=0.05
        )


def test_running_totals_match_reference_across_range_partitions(spark):
    df = spark.range(900).selectExpr("id", "IF(id % 10 = 0, 'small', 'hot') AS part")
    totals_df = with_running_total(
        df,
        "total",
        F.col("id"),
        [F.desc("id")],
        n_rows=900,
        within=["part"],
        rows_per_task=70,
    )
    expected = []
    for part in ("small", "hot"):
        ids = [n for n in reversed(range(900)) if (n % 10 == 0) == (part == "small")]
        expected += [(n, part, total) for n, total in zip(ids, accumulate(ids))]
    assert_rows(totals_df, expected)


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    numbered_df = with_row_number(
        spark.range(500), "number", [F.desc("id")], rows_per_task=64
    )
    assert_rows(numbered_df, [(n, 500 - n) for n in range(500)])


@pytest.mark.parametrize(
    "query",
    [
        decisions.top_class_predictions,
        decisions.benign_margin_predictions,
        decisions.routed_predictions,
        decisions.marginal_probabilities,
        decisions.marginal_predictions,
        quality.stage_training_sets,
    ],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(spark, small_dir, query):
    plan = get_physical_plan(query(spark, small_dir))
    assert "Exchange" not in plan and "Python" not in plan


def test_filter_on_all_cleaned_features_can_be_planned(spark, small_dir):
    flows_df = clean(read_sample(spark, small_dir).drop("flow_id"))
    train_df = split_by_hash(flows_df).filter(F.col("split") == "train")
    assert (
        0.6
        < train_df.join(class_counts(flows_df), "label").count() / flows_df.count()
        < 0.8
    )


def test_exact_sampling_prunes_columns_and_avoids_shuffle(spark, small_dir):
    plan = get_physical_plan(sampling.downsample_classes(spark, small_dir))
    assert "ReadSchema: struct<flow_id:bigint,label:string>" in plan
    assert "hashpartitioning" not in plan and "Window" not in plan
