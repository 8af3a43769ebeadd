"""Tests for reading and refreshing metrics files, and for model name validation."""

import json

import pytest

from flowwarden.errors import InvalidInputError
from flowwarden.models.store import require_model_name
from flowwarden.operators.reshape import create_small_dataframe
from flowwarden.plans.scoring import refresh_metrics
from flowwarden.queries import evaluation
from flowwarden.sources import metric_files
from flowwarden.taxonomy import Taxonomy
from tests import plain
from tests.support import assert_rows, read_arrow, write_files

# Synthetic metrics files, some deliberately malformed.
METRIC_FILES = {
    "one b+_metrics.json": [
        '{"split": "val", "n_rows": 9.0, "accuracy": "0.5", "macro_f1": true, "weighted_f1": 1,',
        ' "per_class": {"a.b": {"f1-score": 0.5, "support": 4.9}, "c": 7}}',
    ],
    "twice_metrics.json": [
        '[{"split": "val", "n_rows": 1}, {"split": 3}, {}, {"split": "val", "per_class": [1]}]'
    ],
    "cut_metrics.json": ['[{"split": "val", "n_ro'],
    "mixed_metrics.json": ['[{"split": "val"}, 3]'],
    "twice_metrics.json.bak": ['{"split": "test"}'],
}


def test_malformed_metrics_files_yield_nulls_or_no_rows(spark, tmp_path):
    files_df = metric_files.read_metric_folder(
        spark, write_files(tmp_path, METRIC_FILES)
    )
    deduplicated_row = ("twice", "val", None, None, None, None)
    assert_rows(
        metric_files.parse_saved_metrics(files_df),
        [("one b+", "val", 9, None, None, 1.0), deduplicated_row],
    )
    assert_rows(
        metric_files.parse_saved_metrics(files_df, ["twice", "absent"]),
        [deduplicated_row],
    )
    assert_rows(
        metric_files.parse_saved_class_metrics(files_df).drop("model_name", "split"),
        [("a.b", None, None, 0.5, 4), ("c", None, None, None, None)],
    )
    missing_folder_df = metric_files.read_metric_folder(spark, f"{tmp_path}/absent")
    assert metric_files.parse_saved_metrics(missing_folder_df).isEmpty()


def test_saved_metrics_reports_match_reference(spark, small_dir):
    table = read_arrow(small_dir, "metric_files").to_pydict()
    entries = plain.parse_metric_entries(
        dict(zip(table["file_name"], table["content"]))
    )
    scores = {
        key: plain.get_numeric_metric(entry, "macro_f1")
        for key, entry in entries.items()
    }
    val_test_scores = {
        model: (scores.get((model, "val")), scores.get((model, "test")))
        for model, _ in scores
    }
    expected_gaps = [
        (model, *pair, pair[1] - pair[0])
        for model, pair in val_test_scores.items()
        if None not in pair
    ]
    assert_rows(evaluation.generalization_gap(spark, small_dir), expected_gaps)

    expected_ranking = []
    for key, entry in entries.items():
        class_rows = [
            (
                label,
                *(
                    plain.get_numeric_metric(metrics, name)
                    for name in ("precision", "recall", "f1-score")
                ),
            )
            + (plain.get_numeric_metric(metrics, "support", int),)
            for label, metrics in (entry.get("per_class") or {}).items()
        ]
        class_rows.sort(key=lambda row: (row[3] is None, row[3], row[0]))
        expected_ranking += [
            (*key, *row, rank) for rank, row in enumerate(class_rows, start=1)
        ]
    assert_rows(evaluation.saved_worst_classes(spark, small_dir), expected_ranking)


def test_refresh_overwrites_only_files_of_logged_models(spark, tmp_path):
    folder = write_files(tmp_path, METRIC_FILES)
    rows = [
        ("twice", "test", "a", [("a", 1.0)]),
        ("live only", "live", "a", [("a", 1.0)]),
    ]
    schema = "model_name string, split string, label string, probs array<struct<label:string,p:double>>"
    score_log_df = create_small_dataframe(spark, rows, schema)
    taxonomy = Taxonomy({"a": "F"})
    expected = [
        ("one b+", "val", 9, None, None, 1.0, False),
        ("twice", "test", 1, 1.0, 1.0, 1.0, True),
    ]
    for _ in range(2):
        assert_rows(refresh_metrics(score_log_df, folder, taxonomy), expected)

    contents = {
        path.name: path.read_text().splitlines() for path in tmp_path.glob("[!.]*")
    }
    (entry,) = json.loads("".join(contents.pop("twice_metrics.json")))
    assert entry["per_class"] == {
        "a": {"precision": 1, "recall": 1, "f1-score": 1, "support": 1}
    }
    assert contents == {
        k: v for k, v in METRIC_FILES.items() if k != "twice_metrics.json"
    }


def test_refresh_handles_special_file_names_and_validates_before_writing(
    spark, tmp_path
):
    def make_score_log(*model_names):
        rows = [(name, "val", "a", [("a", 1.0)]) for name in model_names]
        schema = "model_name string, split string, label string, probs array<struct<label:string,p:double>>"
        return create_small_dataframe(spark, rows, schema)

    folder = write_files(
        tmp_path,
        {name: ['{"split": "val"}'] for name in ("_b_metrics.json", ".c_metrics.json")},
    )
    with pytest.raises(InvalidInputError, match="m/n"):
        refresh_metrics(make_score_log("a", "m/n", "z"), folder)
    assert len(list(tmp_path.iterdir())) == 2
    refreshed_df = refresh_metrics(make_score_log("forest:v8", "_b"), folder).select(
        "model_name", "refreshed"
    )
    assert_rows(refreshed_df, [("forest:v8", True), ("_b", True), (".c", False)])


@pytest.mark.parametrize("name", ["", "../up", "a/b", "_hidden", "c:d"])
def test_rejects_path_unsafe_or_hidden_model_names(name):
    with pytest.raises(InvalidInputError):
        require_model_name(name)
