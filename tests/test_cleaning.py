"""Tests for data cleaning, label handling and the taxonomy."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flowwarden.errors import InvalidInputError
from flowwarden.operators import cleaning, labels
from flowwarden.operators.reshape import create_small_dataframe
from flowwarden.schema import BENIGN
from flowwarden.sources.tables import read_taxonomy
from flowwarden.taxonomy import DEFAULT_TAXONOMY, Taxonomy
from tests.support import INF, NAN, assert_rows, make_labelled_ids_df

FEATURE_NAMES = ("a", "b")
TAXONOMY = Taxonomy.from_families({"Web": ["XSS", "Sql"], "Flood": ["Udp"]})


@pytest.fixture(scope="module")
def dirty(spark):
    rows = [
        (9, 0.0, None, "XSS"),
        (3, -0.0, NAN, " XSS\t"),
        (4, 0.0, None, "\N{NO-BREAK SPACE}XSS\N{EM SPACE}"),
        (5, 0.0, None, "xss"),
        (6, 5e-324, None, "XSS"),
        (7, None, 0.0, "XSS"),
        (8, INF, -INF, "Udp"),
        (10, 1.0, 1.0, None),
        (11, 1.0, 1.0, ""),
        (12, 1.0, 1.0, " \n"),
    ]
    return create_small_dataframe(
        spark, rows, "flow_id bigint, a double, b double, label string"
    )


def test_clean_deduplicates_keeping_lowest_id_and_is_idempotent(dirty):
    expected = [
        (3, 0.0, None, "XSS"),
        (5, 0.0, None, "xss"),
        (6, 5e-324, None, "XSS"),
        (7, None, 0.0, "XSS"),
        (8, INF, -INF, "Udp"),
    ]
    cleaned_df = cleaning.clean(dirty, features=FEATURE_NAMES)
    assert_rows(cleaned_df, expected, tolerance=0)
    assert_rows(
        cleaning.clean(cleaned_df, features=FEATURE_NAMES), expected, tolerance=0
    )
    assert cleaning.clean(dirty.drop("flow_id"), features=FEATURE_NAMES).count() == len(
        expected
    )


def test_empty_allowlist_drops_all_rows(dirty):
    assert cleaning.clean(dirty, [], FEATURE_NAMES).isEmpty()


def test_audit_counts_each_removed_row_once(dirty):
    cleaned_df = cleaning.clean(dirty, TAXONOMY.labels, FEATURE_NAMES)
    assert_rows(
        cleaning.audit_cleaning(dirty, cleaned_df, TAXONOMY.labels),
        [(10, 1, 2, 1, 2, 6, 4, 2)],
    )
    assert_rows(cleaning.audit_cleaning(dirty.limit(0), dirty.limit(0)), [(0,) * 8])


def test_non_numeric_strings_are_coerced_to_null(spark):
    raw_df = create_small_dataframe(
        spark, [("1.5", 2), ("fast", None), ("NaN", 0)], "a string, b int"
    )
    assert_rows(
        cleaning.coerce_features(raw_df, FEATURE_NAMES),
        [(1.5, 2.0), (None, None), (None, 0.0)],
    )


def test_require_columns_reports_missing_columns(dirty):
    with pytest.raises(InvalidInputError, match="rate, iat"):
        cleaning.require_columns(dirty, ["a", "rate", "iat"])


def test_balanced_weights_use_inverse_class_frequency():
    weights = labels.balanced_weights({"a": 6, "b": 3, "c": 1})
    assert weights == pytest.approx(
        {"a": 0.555556, "b": 1.111111, "c": 3.333333}, abs=1e-6
    )


def test_drift_and_coverage_report_unknown_and_missing_labels(spark):
    flows_df = make_labelled_ids_df(
        spark, {"XSS": 2, " Udp": 1, "New": 3, None: 1, "None": 1, BENIGN: 1}
    )
    unknown_label_counts = [(" Udp", 1), ("New", 3), ("None", 2)]
    assert_rows(
        labels.label_drift(flows_df, TAXONOMY),
        [(label, "outside_taxonomy", n) for label, n in unknown_label_counts]
        + [(label, "missing_from_data", 0) for label in ("Sql", "Udp")],
    )
    assert_rows(
        labels.family_map_coverage(flows_df, TAXONOMY),
        [
            ("XSS", "Web", "mapped", 2),
            ("Udp", "Flood", "mapped", 1),
            ("New", None, "missing", 3),
            ("None", None, "missing", 1),
            ("Sql", "Web", "extra", 0),
        ],
    )


def test_attack_flows_can_be_filtered_by_family(spark):
    flows_df = make_labelled_ids_df(spark, {"XSS": 1, "Udp": 1, BENIGN: 1, "New": 1})
    assert_rows(
        labels.filter_attack_flows(flows_df, TAXONOMY),
        [(0, "XSS", "Web"), (1, "Udp", "Flood")],
    )
    assert_rows(
        labels.filter_attack_flows(flows_df, TAXONOMY, "Flood"), [(1, "Udp", "Flood")]
    )


def test_label_encoder_uses_code_point_order_and_rejects_unseen_labels(spark, tmp_path):
    flows_df = make_labelled_ids_df(
        spark, {"DoS-SYN_Flood": 1, "DNS_Spoofing": 1, "DictionaryBruteForce": 1}
    )
    labels.LabelEncoder.fit(flows_df).save(str(tmp_path / "codes"))
    encoder = labels.LabelEncoder.load(spark, str(tmp_path / "codes"))
    encoded_df = encoder.encode(flows_df).drop("label")
    assert_rows(encoded_df, [(0, 2), (1, 0), (2, 1)])
    assert_rows(encoder.decode(encoded_df).drop("label_encoded"), flows_df.collect())
    unseen_df = make_labelled_ids_df(spark, {"Novel": 1})
    with pytest.raises(PySparkException, match="unseen label Novel"):
        encoder.encode(unseen_df).collect()
    with pytest.raises(PySparkException, match="unseen label Novel"):
        unseen_df.select(labels.encode_label(F.col("label"), ["XSS"])).collect()


def test_default_taxonomy_matches_taxonomy_table(spark, small_dir):
    loaded = read_taxonomy(spark, small_dir)
    assert loaded == DEFAULT_TAXONOMY
    assert loaded.class_order == DEFAULT_TAXONOMY.class_order


def test_require_coverage_rejects_mismatched_labels():
    TAXONOMY.require_coverage([BENIGN, "XSS", "Sql", "Udp"])
    with pytest.raises(InvalidInputError, match=r"\['New'\].*\['Sql'\]"):
        TAXONOMY.require_coverage(["XSS", "Udp", "New"])


def test_labels_are_trimmed_before_allowlist_check(spark):
    flows_df = spark.createDataFrame(
        [("a",), (" a",), ("b ",), ("b",), (None,)], "label string"
    )
    assert [
        row.label
        for row in cleaning.clean_labels(flows_df, ["a", " a", "b "]).collect()
    ] == ["a", "a"]
