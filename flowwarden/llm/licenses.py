"""Licence detection by hashing canonicalized text, implemented entirely with Spark SQL expressions.

Canonicalization follows the SPDX matching guidelines: it ignores case, whitespace, punctuation, list
numbers, copyright lines, spelling variants and the copyright holder's name in short licences. Any other
change alters the digest, so a licence with an added or modified clause does not match the original.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.functions.literals import string_array
from flowwarden.llm.license_texts import LONG_TEXT_DIGESTS, iter_builtin_license_texts
from flowwarden.operators.lookup import join_lookup
from flowwarden.operators.reshape import with_pushdown_barrier
from flowwarden.storage import escape_glob_path

# Equivalent spellings from the SPDX guidelines, stored as stems without spaces or hyphens.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "willful": "wilful",
}

# Comment markers and bullets that may precede the first word of a line.
_LINE_PREFIX = r"[^\p{L}\p{N}©\n]*+"
# A wrapped licence line may start with "copyright notice", so require a copyright symbol, year or placeholder.
_COPYRIGHT_LINE = (
    r"(?:copyright(?:[ \t:]*+(?:©|\(c\)|[<\[{]|yyyy)|(?=.*\b(?:19|20)\d\d\b))|©|c\) *\d{4}).*"
    rf"(?:\n{_LINE_PREFIX}(?:all )?rights reserved)?"
)
_LIST_NUMBER = r"(?:\d{1,2}|[a-h]|[ivx]{1,4}(?=\)))[.)][ \t]"

# Canonical text before and after the copyright holder's name in BSD, MIT and ISC licences.
_LIABILITY_CLAUSE = "innoeventshall"
_HOLDER_NAME_DELIMITERS = {
    "neitherthenameof": "northenamesof",
    "thissoftwareisprovidedby": "asis",
    "thesoftwareisprovidedasisand": "disclaimsall",
    _LIABILITY_CLAUSE: "beliable",
}
_MAX_HOLDER_NAME_LENGTH = 60
_HOLDER_NAME = "|".join(
    f"(?<={prefix}).{{1,{_MAX_HOLDER_NAME_LENGTH}}}?(?={suffix})"
    for prefix, suffix in _HOLDER_NAME_DELIMITERS.items()
)


def canonicalize_lines(text: Column) -> Column:
    """Strip copyright lines and list numbers, and reduce each line to lowercase letters and digits."""
    text = F.replace(F.lower(text), F.lit("\r\n"), F.lit("\n"))
    text = F.regexp_replace(
        text, rf"(?m)^{_LINE_PREFIX}(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})", ""
    )
    text = F.replace(F.replace(text, F.lit("&"), F.lit("and")), F.lit(" "), F.lit(""))
    return F.regexp_replace(text, r"[^a-z\n\p{L}\p{N}]+", "")


def _hash_canonical_lines(lines: Column) -> Column:
    """Concatenate canonical lines, normalize spellings, strip holder names and return the SHA-256."""
    spellings = F.arrays_zip(
        string_array(EQUIVALENT_SPELLINGS).alias("variant"),
        string_array(EQUIVALENT_SPELLINGS.values()).alias("usual"),
    )

    def normalize_spelling(text: Column, spelling: Column) -> Column:
        normalized = F.replace(text, spelling["variant"], spelling["usual"])
        return F.when(text.contains(spelling["variant"]), normalized).otherwise(text)

    def strip_holder_names(text: Column) -> Column:
        return F.when(
            text.contains(_LIABILITY_CLAUSE), F.regexp_replace(text, _HOLDER_NAME, "")
        ).otherwise(text)

    return F.sha2(
        F.aggregate(
            spellings,
            F.replace(lines, F.lit("\n"), F.lit("")),
            normalize_spelling,
            strip_holder_names,
        ),
        256,
    )


def canonical_digest(text: Column) -> Column:
    """Return the hex SHA-256 of the canonicalized text, treating null as an empty string."""
    return _hash_canonical_lines(canonicalize_lines(F.coalesce(text, F.lit(""))))


def compute_license_digests(texts: DataFrame) -> DataFrame:
    """Map ``(license_id, text)`` rows to ``(license_id, digest)``, dropping texts with an empty canonical form."""
    non_empty_df = texts.filter(canonicalize_lines(F.col("text")).rlike(r"[^\n]"))
    return non_empty_df.select(
        "license_id", canonical_digest(F.col("text")).alias("digest")
    )


def load_builtin_licenses(spark: SparkSession) -> DataFrame:
    """Return ``(license_id, digest)`` for the full texts, file headers and one-line notices of common licences."""

    def create_license_df(
        pairs: Iterable[tuple[str, str]], value_column: str
    ) -> DataFrame:
        rows = F.arrays_zip(*map(string_array, zip(*pairs)))
        return (
            spark.range(1, numPartitions=1)
            .select(F.inline(rows))
            .toDF("license_id", value_column)
        )

    return compute_license_digests(
        create_license_df(iter_builtin_license_texts(), "text")
    ).union(create_license_df(LONG_TEXT_DIGESTS, "digest"))


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Return ``(license_id, digest)`` for each file in a directory; the id is the file name without ``.txt``."""
    files_df = spark.read.text(escape_glob_path(directory), wholetext=True)
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return compute_license_digests(
        files_df.select(license_id.alias("license_id"), F.col("value").alias("text"))
    )


def scan_licenses(
    documents: DataFrame,
    known_licenses: DataFrame | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Match each document's full text, whole paragraphs and whole lines against the known licences.

    Returns one row per input row: the id, the text's ``canonical_sha256``, the ``license_id`` matching
    the full text (or null), and the sorted ``licenses_found`` at any level. ``known_licenses`` defaults
    to :func:`load_builtin_licenses`; if several share a digest, the smallest id is reported. Null text is
    treated as empty and matches nothing. Null and duplicate ids are kept, and other columns are ignored.

    No text is shuffled: the digest lookup runs in the scan stage, and only its results are aggregated.
    """
    known_licenses = (
        load_builtin_licenses(documents.sparkSession)
        if known_licenses is None
        else known_licenses
    )
    lookup_df = known_licenses.groupBy("digest").agg(
        F.min("license_id").alias("license_id")
    )
    lines = canonicalize_lines(F.coalesce(F.col(text_column).cast("string"), F.lit("")))
    paragraphs = F.when(
        F.col("lines").contains("\n\n"), F.split("lines", r"\n\n+")
    ).otherwise(F.array())
    segments = F.array_remove(F.concat(F.split("lines", "\n"), paragraphs), "")
    candidates_df = (
        documents.select(
            F.col(id_column).alias("id"), with_pushdown_barrier(lines).alias("lines")
        )
        .select(
            "id",
            "lines",
            with_pushdown_barrier(_hash_canonical_lines(F.col("lines"))).alias(
                "canonical_sha256"
            ),
        )
        .select(
            "id",
            "canonical_sha256",
            F.posexplode(
                F.concat(
                    F.array("canonical_sha256"),
                    F.transform(segments, _hash_canonical_lines),
                )
            ).alias("part", "digest"),
        )
    )
    is_full_text = F.col("part") == 0
    return (
        join_lookup(candidates_df, lookup_df, "digest", "left")
        .filter(is_full_text | F.col("license_id").isNotNull())
        # Duplicate rows are counted, then restored with explode. Grouping by partition bounds the group size.
        .withColumn("partition", F.spark_partition_id())
        .groupBy("partition", "id", "canonical_sha256")
        .agg(
            F.min(F.when(is_full_text, F.col("license_id"))).alias("license_id"),
            F.sort_array(F.collect_set("license_id")).alias("licenses_found"),
            F.count_if(is_full_text).alias("n_rows"),
        )
        .withColumn("n_rows", F.explode(F.sequence(F.lit(1), "n_rows")))
        .select(
            F.col("id").alias(id_column),
            "canonical_sha256",
            "license_id",
            "licenses_found",
        )
    )
