"""Tests for sampling and preprocessing queries whose expected output cannot be expressed in SQL."""

import math
import statistics
from collections import Counter

import numpy as np
import pytest

from flowwarden.queries import quality, sampling
from tests import plain
from tests.support import assert_rows, read_arrow, collect_sorted_rows


@pytest.fixture(scope="module")
def cleaned(spark, small_dir):
    return dict(
        collect_sorted_rows(
            quality.clean_known_flows(spark, small_dir).select("flow_id", "label")
        )
    )


def test_exact_and_approx_downsampling_cap_at_median_class_size(spark, small_dir):
    sizes = Counter(
        read_arrow(small_dir, "sample_flows")["label"].drop_null().to_pylist()
    )
    cap = int(statistics.median(sizes.values()))
    target_sizes = {label: min(size, cap) for label, size in sizes.items()}
    assert (
        Counter(
            dict(
                collect_sorted_rows(sampling.downsample_classes(spark, small_dir))
            ).values()
        )
        == target_sizes
    )
    approx_sizes = Counter(
        dict(collect_sorted_rows(sampling.approx_downsample(spark, small_dir))).values()
    )
    assert approx_sizes == pytest.approx(target_sizes, abs=5 * math.sqrt(cap))


def test_pool_matches_test_rows_of_stratified_split(spark, small_dir, cleaned):
    split_rows = collect_sorted_rows(sampling.stratified_split(spark, small_dir))
    assert sorted(row[:2] for row in split_rows) == sorted(cleaned.items())
    assert_rows(
        sampling.split_summary(spark, small_dir),
        plain.compute_split_sizes(Counter(cleaned.values())),
    )
    pool_df = sampling.build_test_pool(spark, small_dir).select("flow_id", "label")
    assert_rows(pool_df, [row[:2] for row in split_rows if row[2] == "test"])


def test_hash_split_covers_all_cleaned_flows(spark, small_dir, cleaned):
    split_rows = collect_sorted_rows(sampling.approx_stratified_split(spark, small_dir))
    assert sorted(row[:2] for row in split_rows) == sorted(cleaned.items())
    fractions = {
        name: n / len(split_rows)
        for name, n in Counter(row[2] for row in split_rows).items()
    }
    assert fractions == pytest.approx(
        {"train": 0.7, "val": 0.15, "test": 0.15}, abs=0.06
    )


def test_subsample_and_attack_ratio_sample_meet_quotas(spark, small_dir, cleaned):
    subsample = dict(
        collect_sorted_rows(sampling.stratified_subsample(spark, small_dir))
    )
    quotas = plain.allocate_largest_remainder(
        Counter(cleaned.values()), int(0.15 * len(cleaned))
    )
    assert subsample.items() < cleaned.items() and Counter(
        subsample.values()
    ) == +Counter(quotas)
    ratio_sample = sorted(sampling.attack_ratio_sample(spark, small_dir).collect())
    attack_flags = [row.is_attack for row in ratio_sample]
    assert (
        Counter(attack_flags) == {True: 21, False: 39}
        and len(set(attack_flags[:21])) == 2
    )
