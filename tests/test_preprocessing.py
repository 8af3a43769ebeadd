"""Tests for feature statistics and preprocessing against hand-computed and brute-force values."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowwarden.operators import preprocessing, profiling
from flowwarden.operators.distributions import feature_distributions
from flowwarden.operators.power_fit import fit_exponents
from flowwarden.operators.preprocessing import Preprocessor
from flowwarden.operators.reshape import create_small_dataframe
from flowwarden.queries import quality
from flowwarden.schema import FEATURES
from flowwarden.taxonomy import Taxonomy
from tests import plain
from tests.support import INF, NAN, assert_rows, read_arrow

EDGE_CASE_COLUMNS = {
    "plain": [1.0, 2.0, 3.0, 10.0, None, NAN, INF],
    "constant": [0.1] * 7,
    "zeros": [0.0, -0.0, 0.0, 0.0, 0.0, 0.0, None],
    "missing": [None, NAN, None, None, None, None, None],
    "sparse": [5.0, 7.0, -INF, None, None, None, None],
    "huge": [1.7e308, -1.7e308, 1.7e308, 0.0, 0.0, 0.0, 0.0],
}


def make_df_from_columns(spark, columns):
    schema = ", ".join(f"{name} double" for name in columns)
    return create_small_dataframe(spark, zip(*columns.values()), schema)


def read_finite_sample(data_dir):
    sample_pdf = read_arrow(data_dir, "sample_flows").to_pandas()
    return sample_pdf[list(FEATURES)].replace([INF, -INF], NAN)


@pytest.fixture(scope="module")
def odd(spark):
    return make_df_from_columns(spark, EDGE_CASE_COLUMNS)


@pytest.fixture(scope="module")
def tails():
    rng = np.random.default_rng(1)
    return {
        "right": rng.lognormal(3, 2, 400),
        "left": -rng.lognormal(0, 1, 400),
        "both_signs": rng.lognormal(1, 1, 400) - 4,
        "mostly_zero": rng.exponential(0.2, 400) * (rng.random(400) < 0.2),
        "far_from_zero": 64 + rng.exponential(30, 400),
        "symmetric": rng.normal(size=400),
    }


def test_statistics_on_edge_case_columns(odd):
    with feature_distributions(odd, list(EDGE_CASE_COLUMNS)) as distributions:
        assert [summary.is_constant for summary in distributions.summaries] == [
            0,
            1,
            0,
            1,
            0,
            0,
        ]
        assert [summary.distinct_finite for summary in distributions.summaries] == [
            4,
            1,
            1,
            0,
            2,
            3,
        ]
        assert distributions.summaries[2].nonzero_share == 1 / 7
        assert (
            distributions.medians()
            == distributions.medians(rows_per_task=2)
            == [2.5, 0.1, 0.0, 0.0, 6.0, 0.0]
        )
        assert distributions.modes() == [1.0, 0.1, 0.0, 0.0, 5.0, 0.0]
        skewness = [moments.skewness for moments in distributions.moments]
    expected_huge_skewness = pd.Series([1, -1, 1, 0, 0, 0, 0]).skew()
    assert skewness == [
        pytest.approx(1.763633),
        0.0,
        0.0,
        None,
        None,
        pytest.approx(expected_huge_skewness),
    ]


def test_constant_flags_count_missing_as_a_value(odd):
    flags = dict(
        profiling.flag_constant_features(odd, list(EDGE_CASE_COLUMNS)).collect()
    )
    assert [name for name in EDGE_CASE_COLUMNS if flags[name]] == [
        "constant",
        "missing",
    ]
    assert all(
        flag
        for _, flag in profiling.flag_constant_features(
            odd.limit(0), list(EDGE_CASE_COLUMNS)
        ).collect()
    )


def test_scaling_uses_population_stddev_and_leaves_constants_unscaled(spark):
    train_df = make_df_from_columns(
        spark, {"x": [1.0, 2.0, 3.0, 10.0], "c": [0.1] * 4, "m": [None] * 4}
    )
    scaler = Preprocessor.fit(train_df, ["x", "c", "m"], gates=None)
    test_df = make_df_from_columns(
        spark, {"x": [NAN, -INF, 4.0], "c": [0.1, None, 1.1], "m": [2.0] * 3}
    )
    scaled_median = (2.5 - 4) / 3.5355339059327378
    assert_rows(
        scaler.transform(test_df), [(scaled_median, 0.0, 2.0)] * 2 + [(0.0, 1.0, 2.0)]
    )


def test_fit_on_empty_input_returns_identity_scaling(odd):
    (params,) = Preprocessor.fit(odd.limit(0), ["plain"]).parameters
    assert (params.fill_value, params.center, params.spread) == (0.0, 0.0, 1.0)


def test_yeo_johnson_exponents_maximize_likelihood(spark, tails):
    with feature_distributions(
        make_df_from_columns(spark, tails), list(tails)
    ) as distributions:
        fits = fit_exponents(distributions, distributions.medians(), list(tails))
    for name, values in tails.items():
        expected_exponent = plain.fit_yeo_johnson_exponent(values)
        assert fits[name].exponent == pytest.approx(expected_exponent, abs=2e-6), name
        assert fits[name].log_likelihood == pytest.approx(
            float(plain.log_likelihood(values, expected_exponent))
        )


def test_most_skewed_histograms_before_and_after_transform(spark, tails):
    train_df = make_df_from_columns(spark, tails)
    rows = sorted(
        preprocessing.most_skewed_histograms(train_df, features=list(tails)).collect()
    )
    assert {row.feature for row in rows} == {"right"}
    before = tails["right"]
    after = plain.yeo_johnson(before, plain.fit_yeo_johnson_exponent(before)).astype(
        float
    )
    expected = [*np.histogram(after, 60)[0], *np.histogram(before, 60)[0]]
    assert [row.n_rows for row in rows] == expected
    assert preprocessing.most_skewed_histograms(
        train_df, features=["symmetric"]
    ).isEmpty()


def test_histograms_include_max_in_last_bin_and_pad_constant_range(odd):
    assert_rows(
        profiling.compute_histograms(odd, ["plain", "zeros", "missing"], bins=2),
        [
            ("plain", 0, 1.0, 10.0, 3),
            ("plain", 1, 1.0, 10.0, 1),
            ("zeros", 0, -0.5, 0.5, 0),
            ("zeros", 1, -0.5, 0.5, 6),
        ],
    )


def test_bin_edges_separate_rare_values_and_do_not_depend_on_task_size(spark):
    df = spark.range(5000).selectExpr(
        "double(id = 0) AS rare", "exp(id / 500) AS tail", "1D AS one"
    )
    with feature_distributions(df, df.columns) as distributions:
        bins = distributions.bins(64)
        assert distributions.bins(64, rows_per_task=700) == bins
    assert [len(feature_bins.edges) for feature_bins in bins] == [1, 63, 0]


def test_quality_summary_on_edge_case_rows(spark):
    rows = [
        (0.0, "a"),
        (-0.0, "a"),
        (NAN, None),
        (None, None),
        (-INF, "None"),
        (1.0, ""),
    ]
    flows_df = create_small_dataframe(spark, rows, "x double, label string")
    taxonomy = Taxonomy({"a": "F", "b": "F"})
    summary_df = profiling.summarize_quality(flows_df, taxonomy, ["x"])
    assert_rows(summary_df, [(6, 1, 2, 1, 2, 3, 2, 1, 2, 1)])
    summary_df = profiling.summarize_quality(flows_df.limit(0), taxonomy, ["x"])
    assert_rows(summary_df, [(0, 1, 0, 0, 0, 0, None, None, 0, 2)])


def test_approx_statistics_on_edge_case_columns(odd):
    features = ["constant", "zeros", "missing"]
    expected_medians = [("constant", 7, 0.1), ("zeros", 6, 0.0), ("missing", 0, 0.0)]
    assert_rows(profiling.estimate_medians(odd, features), expected_medians)
    assert_rows(
        profiling.estimate_skew_profile(odd, features=features),
        [("constant", 0.0, 1.0, 1, False), ("zeros", 0.0, 1 / 7, 1, False)]
        + [("missing", None, 1.0, 0, False)],
    )
    assert_rows(
        profiling.estimate_skew_profile(odd.limit(0), features=["plain"]),
        [("plain", None, None, 0, False)],
    )


def test_approx_distinct_flows_are_close_to_deduplicated_counts(spark, medium_dir):
    exact_counts = dict(
        quality.clean_flows(spark, medium_dir)
        .groupBy("label")
        .agg(F.count("*"))
        .collect()
    )
    estimates = quality.approx_distinct_flows(spark, medium_dir).collect()
    assert {row.label: row.distinct_estimate for row in estimates} == pytest.approx(
        exact_counts, rel=0.01
    )
