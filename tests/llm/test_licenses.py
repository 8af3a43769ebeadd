"""Tests for license text normalisation and detection of notices embedded in documents."""

import hashlib
import re
import textwrap
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from flowwarden.llm import queries
from flowwarden.llm.license_texts import FULL_TEXTS, LONG_TEXT_DIGESTS
from flowwarden.llm.licenses import load_builtin_licenses, read_licenses, scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df
from tests.support import assert_rows, get_physical_plan, read_arrow, write_files

MIT = FULL_TEXTS["MIT"][0]
BSD = FULL_TEXTS["BSD-3-Clause"][0]
SYSTEM_LICENSES = Path("/usr/share/common-licenses")
END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def run_license_scan(spark, texts, licenses_df=None):
    rows = scan_licenses(
        make_documents_df(spark, enumerate(texts)), licenses_df
    ).collect()
    return [(row.license_id, row.licenses_found) for row in sorted(rows)]


def test_matching_ignores_formatting_but_not_wording(spark):
    # The copyright holders are fictitious.
    bsd_comment = (
        " * Copyright 2019-2021 Example Ltd.\r\n * All rights reserved.\r\n"
        + textwrap.indent(BSD, " * ")
    )
    texts = [
        "The MIT Licence (MIT)\n\nCopyright (c) A. Person\n\n"
        + MIT.replace("sublicense", "sub-licence"),
        "© 2020 Someone\n"
        + textwrap.fill(MIT.upper().replace('"', "“").replace(" AND ", " & "), 18),
        re.sub(r"(\d)\. ", r"(\1) ", bsd_comment).replace("HOLDER", "OWNER"),
        MIT.replace("free of charge", "for a fee"),
        MIT + "The Software shall be used for good.",
    ]
    assert [license_id for license_id, _ in run_license_scan(spark, texts)] == [
        "MIT",
        "MIT",
        "BSD-3-Clause",
        None,
        None,
    ]


def test_copyright_holder_placeholder_matches_names_but_not_extra_clauses(spark):
    # The copyright holder and the extra clause are fictitious.
    bsd_with_holder = re.sub("(?i)the copyright holders?", "Example Widgets, Inc.", BSD)
    extra_clause = "anyone, except for the licensee, who must also pay a yearly fee to the holder of the rights,"
    texts = [
        f"Copyright (c) 2009, Example Widgets and contributors. All\nrights reserved.\n{bsd_with_holder}",
        MIT.replace("THE AUTHORS OR COPYRIGHT HOLDERS", "EXAMPLE WIDGETS"),
        FULL_TEXTS["ISC"][0].replace("THE AUTHOR", "EXAMPLE WIDGETS"),
        MIT.replace("THE AUTHORS OR COPYRIGHT HOLDERS", extra_clause),
    ]
    assert [license_id for license_id, _ in run_license_scan(spark, texts)] == [
        "BSD-3-Clause",
        "MIT",
        "ISC",
        None,
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(),
    reason="needs the licence texts of a Debian-based system",
)
def test_long_license_digests_match_published_texts(spark):
    published_texts = []
    for license_id in dict(LONG_TEXT_DIGESTS):
        path = SYSTEM_LICENSES / (
            license_id.removesuffix(".0") if "GPL" in license_id else license_id
        )
        terms, end_marker, appendix = path.read_text().partition(END_OF_TERMS)
        published_texts += (
            [terms + end_marker + appendix, terms + end_marker] if appendix else [terms]
        )
    rows = sorted(
        scan_licenses(make_documents_df(spark, enumerate(published_texts))).collect()
    )
    assert (
        tuple((row.license_id, row.canonical_sha256) for row in rows)
        == LONG_TEXT_DIGESTS
    )
    altered_texts = [text.replace(" not ", " ") for text in published_texts]
    assert {license_id for license_id, _ in run_license_scan(spark, altered_texts)} == {
        None
    }


def test_detects_full_line_and_paragraph_notices_but_not_inline_mentions(spark):
    texts = [
        "A text.\nlicenced under CC BY-NC 4.0\n// SPDX-License-Identifier: MIT\nAll rights reserved.",
        textwrap.indent(FULL_TEXTS["Apache-2.0"][0].replace("http", "https"), "# ")
        + "\nimport os",
        "It was not released under the MIT License.",
    ]
    expected_ids = ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved", "MIT"]
    assert run_license_scan(spark, texts) == [
        (None, expected_ids),
        (None, ["Apache-2.0"]),
        (None, []),
    ]


def test_builtin_licenses_have_no_digest_collisions(spark):
    by_digest = load_builtin_licenses(spark).groupBy("digest")
    assert (
        by_digest.agg(F.count_distinct("license_id").alias("n"))
        .where("n > 1")
        .isEmpty()
    )


def test_reads_custom_licenses_from_files(spark, tmp_path):
    files = {
        "Own-1.0.txt": ["Do as", "you please."],
        "Same.txt": ["do as you please"],
        "Blank.txt": ["---"],
    }
    licenses_df = read_licenses(spark, write_files(tmp_path, files))
    assert run_license_scan(spark, ["DO AS YOU PLEASE!", ""], licenses_df) == [
        ("Own-1.0", ["Own-1.0"]),
        (None, []),
    ]


def test_returns_one_result_per_edge_case_row(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "A-b"), (3, "one"), (3, "one")]
    result_df = scan_licenses(make_documents_df(spark, rows))
    digests = [
        hashlib.sha256(re.sub(r"[\W_]", "", (text or "").lower()).encode()).hexdigest()
        for _, text in rows
    ]
    assert_rows(
        result_df,
        [(doc_id, digest, None, []) for (doc_id, _), digest in zip(rows, digests)],
    )
    assert run_license_scan(spark, []) == []


def test_report_detects_notices_without_python_udfs(spark, medium_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    expected = [
        (
            row["doc_id"],
            [
                license_id
                for notice, license_id in notices.items()
                if notice in row["text"].split("\n")
            ],
        )
        for row in read_arrow(medium_dir, "documents").to_pylist()
    ]
    report_df = queries.license_findings(spark, medium_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(report_df))
    assert_rows(report_df.select("doc_id", "licenses_found"), expected)
