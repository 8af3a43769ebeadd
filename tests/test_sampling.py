"""Tests that samples have exact sizes, are random, and do not depend on row order."""

import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flowwarden.errors import InvalidInputError
from flowwarden.functions.hashing import deterministic_random_long
from flowwarden.operators import sampling
from flowwarden.operators.labels import class_counts
from flowwarden.operators.quotas import allocate_quotas, with_part_number
from flowwarden.operators.reshape import create_small_dataframe
from flowwarden.schema import BENIGN
from tests import plain
from tests.support import assert_rows, make_labelled_ids_df, collect_sorted_rows

CLASS_SIZES = {"a": 100, "b": 11, "": 4, "d": 1, None: 5}


def repartition_and_sort(flows_df):
    return flows_df.repartition(5).sortWithinPartitions(F.desc("flow_id"))


@given(
    st.dictionaries(st.text(max_size=3), st.integers(1, 10**12), min_size=1),
    st.floats(0, 1),
)
def test_allocate_quotas_uses_largest_remainder_method(sizes, fraction):
    sample_size = int(fraction * sum(sizes.values()))
    assert allocate_quotas(sizes, sample_size) == plain.allocate_largest_remainder(
        sizes, sample_size
    )


def test_part_numbers_match_full_sort_on_skewed_classes(spark):
    flows_df = spark.range(60_000).selectExpr(
        "id AS flow_id", "IF(id < 50, 'rare', 'hot') AS label"
    )
    cutoff_rows = [("hot", 59_950, 0, 17, 30_000, 59_950), ("rare", 50, 1, 20, 20, 49)]
    cutoffs_df = create_small_dataframe(
        spark, cutoff_rows, "label string, n_rows long, a long, b long, c long, d long"
    )
    sort_key = deterministic_random_long(F.col("flow_id"), "test", 1)
    assignments = (
        with_part_number(flows_df, cutoffs_df, sort_key)
        .select("label", sort_key, "part_no")
        .collect()
    )
    for label, size, *cutoffs in cutoff_rows:
        part_numbers = [
            part_no
            for row_label, _, part_no in sorted(assignments)
            if row_label == label
        ]
        assert part_numbers == [
            sum(rank >= cutoff for cutoff in cutoffs) for rank in range(size)
        ]


def test_downsample_rejects_duplicate_ids(spark):
    flows_df = make_labelled_ids_df(spark, {"a": 10}).withColumn("flow_id", F.lit(1))
    with pytest.raises(PySparkException, match="unique identities"):
        sampling.downsample(flows_df, cap=3).collect()


def test_default_cap_is_median_class_size(spark):
    targets_df = sampling.compute_class_targets(
        class_counts(make_labelled_ids_df(spark, CLASS_SIZES))
    )
    expected = [("a", 100, 7, 7), ("b", 11, 7, 7), ("", 4, 7, 4), ("d", 1, 7, 1)]
    assert_rows(targets_df.drop("keep_fraction"), expected)


def test_downsample_is_exact_and_depends_only_on_seed(spark):
    flows_df = make_labelled_ids_df(spark, CLASS_SIZES)
    sampled_rows = collect_sorted_rows(sampling.downsample(flows_df))
    assert Counter(label for _, label in sampled_rows) == {
        "a": 7,
        "b": 7,
        "": 4,
        "d": 1,
    }
    assert (
        collect_sorted_rows(sampling.downsample(repartition_and_sort(flows_df)))
        == sampled_rows
    )
    assert collect_sorted_rows(sampling.downsample(flows_df, seed=7)) != sampled_rows


def test_approx_downsample_is_close_to_cap(spark):
    sampled_df = sampling.downsample_approx(
        make_labelled_ids_df(spark, {"big": 9000, "mid": 900, "rare": 9, None: 9})
    )
    sizes = Counter(label for _, label in collect_sorted_rows(sampled_df))
    assert abs(sizes.pop("big") - 900) <= 5 * math.sqrt(900)
    assert sizes == {"mid": 900, "rare": 9}


def test_stratified_split_meets_quotas_regardless_of_row_order(spark):
    sizes = {"a": 61, "b": 17, "c": 17, "d": 3, "e": 2}
    flows_df = make_labelled_ids_df(spark, sizes)
    split_df = sampling.split_stratified(flows_df)
    assert Counter(row[2] for row in collect_sorted_rows(split_df)) == {
        "train": 69,
        "val": 16,
        "test": 15,
    }
    assert_rows(sampling.summarize_splits(split_df), plain.compute_split_sizes(sizes))
    assert collect_sorted_rows(
        sampling.split_stratified(repartition_and_sort(flows_df))
    ) == collect_sorted_rows(split_df)


def test_split_rejects_invalid_fractions_and_singleton_classes(spark):
    with pytest.raises(InvalidInputError, match="below 1"):
        sampling.SplitFractions(val=0.5, test=0.5)
    with pytest.raises(InvalidInputError, match="lonely"):
        sampling.split_stratified(make_labelled_ids_df(spark, {"a": 9, "lonely": 1}))


def test_empty_input_returns_empty_samples(spark):
    empty_df = make_labelled_ids_df(spark, {})
    assert sampling.split_stratified(empty_df).isEmpty()
    assert sampling.downsample(empty_df).isEmpty()


def test_hash_split_is_stable_when_rows_are_added(spark):
    initial_rows = collect_sorted_rows(
        sampling.split_by_hash(make_labelled_ids_df(spark, {"a": 1000}))
    )
    extended_rows = collect_sorted_rows(
        sampling.split_by_hash(make_labelled_ids_df(spark, {"a": 10_000}))
    )
    assert set(initial_rows) < set(extended_rows)
    sizes = Counter(split for *_, split in extended_rows)
    for split, expected in {"train": 7000, "val": 1500, "test": 1500}.items():
        assert abs(sizes[split] - expected) <= 5 * math.sqrt(expected)


def test_subsample_is_stratified_and_uniform_over_ids(spark):
    sizes = {"a": 2000, "b": 50, "c": 1}
    flows_df = make_labelled_ids_df(spark, sizes)
    sampled_rows = collect_sorted_rows(sampling.subsample(flows_df, 0.15))
    assert Counter(label for _, label in sampled_rows) == +Counter(
        plain.allocate_largest_remainder(sizes, 307)
    )
    assert 110 < sum(flow_id < 1000 for flow_id, _ in sampled_rows) < 190
    assert sampling.subsample(flows_df, 1.0) is flows_df


@pytest.mark.parametrize(("available", "attacks"), [(40, 2), (1, 1)])
def test_attack_ratio_sample_rounds_half_to_even_without_padding(
    spark, available, attacks
):
    flows_df = make_labelled_ids_df(spark, {BENIGN: 40, "XSS": available})
    sampled_rows = sampling.sample_by_attack_ratio(
        flows_df, size=10, attack_share=0.25
    ).collect()
    assert Counter(row.is_attack for row in sampled_rows) == {True: attacks, False: 8}
    assert sorted(row.draw_no for row in sampled_rows) == list(
        range(1, len(sampled_rows) + 1)
    )


def test_copies_are_numbered_consecutively_across_tasks(spark):
    counts_df = create_small_dataframe(
        spark, [("x", 1), ("y", 4), ("z", 9)], "row string, copies bigint"
    )
    expected = [
        (row, n + 1) for row, copies in counts_df.collect() for n in range(copies)
    ]
    assert_rows(sampling.expand_copies(counts_df, copies_per_task=4), expected)
