"""Tests for raw CSV capture ingestion and its data quality reports."""

import json
import re

import pytest
from flowwarden.operators.reshape import create_small_dataframe
from flowwarden.sources.captures import Captures, find_capture_files, header_report
from tests import plain
from tests.support import assert_rows, collect_sorted_rows, write_files

# Synthetic exports with deliberately inconsistent headers and malformed rows.
CAPTURE_FILES = {
    "a.csv": [
        "rate,Tot sum,label",
        "1,2,XSS",
        "",
        " 3 ,1E+2,XSS ",
        "rate,Tot sum,label",
        "4",
    ],
    "night run/b+[1]%20.csv": [
        '\N{BOM}"LABEL",note,TOT-SUM, Rate ,rate,',
        '"a, ""b""","x,y",-Infinity,inf,9',
        "XSS,,nan,1d,9,,surplus,cells",
        '"",,0x1p3, ,9',
    ],
    "deep/er/late.csv": ["", "  ", "label,rate", "XSS,.5"],
    "deep/header only.csv": ["label"],
    "blank.csv": [""],
    "ignored.CSV": ["rate,label", "1,XSS"],
    "notes.txt": ["no header here"],
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        (path, n, text)
        for path, file_lines in CAPTURE_FILES.items()
        for n, text in enumerate(file_lines, start=1)
    ]
    return create_small_dataframe(
        spark, reversed(rows), "file_path string, line_no bigint, line_text string"
    )


def test_each_file_is_parsed_with_its_own_header(spark, lines, tmp_path, caplog):
    expected = [
        (path, *flow)
        for path, file_lines in CAPTURE_FILES.items()
        if path.endswith(".csv")
        for flow in plain.parse_capture_flows(file_lines)
    ]
    assert len(expected) == 8
    input_dir = write_files(tmp_path / "raw [x]", CAPTURE_FILES)
    assert_rows(Captures.from_folder(spark, input_dir).flows(), expected)
    assert sum("late.csv lacks" in message for message in caplog.messages) == 1
    assert_rows(Captures.from_lines(lines).flows(), expected)


@pytest.mark.parametrize(
    ("line_end", "range_bytes"), [("\n", 4096), ("\r\n", 7), ("\r", 10)]
)
def test_byte_range_splits_drop_only_the_header(spark, tmp_path, line_end, range_bytes):
    (tmp_path / "big.csv").write_bytes(
        line_end.join(["label,rate", *(f"XSS,{n}" for n in range(3000))]).encode()
    )
    (tmp_path / "empty.csv").touch()
    flows_df = Captures.from_files(
        find_capture_files(spark, str(tmp_path)), range_bytes
    ).flows(["rate"])
    assert_rows(flows_df, [("big.csv", float(n), "XSS") for n in range(3000)])


def test_reads_hidden_files_and_paths_with_special_characters(spark, tmp_path):
    paths = ["a.csv", "_b.csv", "_old/c.csv", ".d.csv", "cap 12:30.csv"]
    flows_df = Captures.from_folder(
        spark, write_files(tmp_path, dict.fromkeys(paths, ["label", "XSS"]))
    ).flows([])
    assert_rows(flows_df, [(path, "XSS") for path in paths])
    rows = [(path, 1, "label") for path in paths]
    report_df = header_report(
        create_small_dataframe(
            spark, rows, "file_path string, line_no bigint, line_text string"
        )
    )
    assert collect_sorted_rows(
        report_df.filter("is_read").select("file_path")
    ) == collect_sorted_rows(flows_df.select("file_path"))


def test_header_report_includes_every_file(lines):
    assert_rows(
        header_report(lines, ["rate", "tot_sum"]),
        [
            ("a.csv", True, True, "", "", 4),
            ("night run/b+[1]%20.csv", True, True, "", "note,", 3),
            ("deep/er/late.csv", True, True, "tot_sum", "", 1),
            ("deep/header only.csv", True, True, "rate,tot_sum", "", 0),
            ("blank.csv", True, False, "rate,tot_sum", "", 0),
            ("ignored.CSV", False, True, "tot_sum", "", 1),
            ("notes.txt", False, False, "rate,tot_sum", "no_header_here", 0),
        ],
    )


def test_cell_quality_counts_each_cell_in_one_category(lines):
    quality_df = Captures.from_lines(lines).cell_quality(["rate", "tot_sum"])
    assert_rows(quality_df, [("rate", 0, 0, 3, 1, 4), ("tot_sum", 1, 1, 3, 1, 2)])
    assert_rows(
        Captures.from_lines(lines.limit(0)).cell_quality(["rate"]),
        [("rate", 0, 0, 0, 0, 0)],
    )
