"""Extract the main text of web pages by removing boilerplate shared across a site.

The first pass hashes each page's block-level subtrees, and Spark counts the hashes per host. The second
pass removes recurring subtrees. Boilerplate that varies between pages, such as adverts and reader
comments, does not recur and is detected from its markup instead (see :mod:`flowwarden.llm.html_tree`).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from flowwarden.functions.literals import sql_name
from flowwarden.llm.batches import map_texts, iter_text_blocks
from flowwarden.llm.html_tree import Page
from flowwarden.operators.lookup import join_lookup
from flowwarden.session import temporary_tables

_PAGE_HASHES_TYPE = pa.struct({"content": pa.int64(), "subtrees": pa.list_(pa.int64())})
# Sentinel added to every page, so its count is the host's page count. Real subtree hashes are never negative.
_WHOLE_PAGE = -1


@dataclass(frozen=True)
class RecurrenceThreshold:
    """A subtree is recurring if it appears on at least ``min_pages`` and ``min_share`` of a host's pages.

    This also limits a host's template size to the average number of subtrees per page divided by ``min_share``.
    """

    min_pages: int
    min_share: float

    def holds(self) -> Column:
        """Return the threshold predicate on the ``n_pages`` and ``host_pages`` columns."""
        return F.col("n_pages") >= F.greatest(
            F.lit(self.min_pages), self.min_share * F.col("host_pages")
        )


FREQUENT = RecurrenceThreshold(min_pages=3, min_share=0.3)
# Articles may quote the same lines, so content marked up as an article needs a stricter threshold.
UBIQUITOUS = RecurrenceThreshold(min_pages=5, min_share=0.8)


def extract_host(url: Column) -> Column:
    """Extract a URL's lowercase host without user info, port or ``www.``. Return null if there is no host."""
    host = F.regexp_extract(
        F.lower(url),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?([^/?#:\s]+)",
        1,
    )
    return F.nullif(host, F.lit(""))


def find_templates(
    pages: DataFrame,
    frequent: RecurrenceThreshold = FREQUENT,
    ubiquitous: RecurrenceThreshold = UBIQUITOUS,
) -> DataFrame:
    """Return the ``frequent`` and ``ubiquitous`` subtree hashes for each ``host`` that has a template.

    All pages are scanned, but pages on the same host with identical main text are counted once. Otherwise
    an article served under many URLs would be mistaken for the template. Only hashes are shuffled, and
    they are pre-aggregated before the shuffle, so a dominant host does not cause skew.
    """
    hashes = map_texts(
        _compute_page_hashes, "html", "struct<content: bigint, subtrees: array<bigint>>"
    )
    subtree_counts = (
        pages.select(extract_host(F.col("url")).alias("host"), "html")
        .filter(F.col("host").isNotNull())
        .select("host", hashes.alias("page"))
        .select(
            "host", "page.content", F.explode_outer("page.subtrees").alias("subtree")
        )
        .groupBy("host", "subtree")
        .agg(F.count_distinct("content").alias("n_pages"))
        .filter(F.col("n_pages") >= min(frequent.min_pages, ubiquitous.min_pages))
    )
    with temporary_tables(pages.sparkSession, "subtrees") as store_table:
        subtree_counts = store_table(subtree_counts)
        page_counts = subtree_counts.filter(F.col("subtree") == _WHOLE_PAGE).selectExpr(
            "host", "n_pages AS host_pages"
        )
        return (
            subtree_counts.filter(F.col("subtree") != _WHOLE_PAGE)
            .join(page_counts, "host")
            .filter(frequent.holds() | ubiquitous.holds())
            .groupBy("host")
            .agg(
                F.collect_list("subtree").alias("frequent"),
                F.collect_list(F.when(ubiquitous.holds(), F.col("subtree"))).alias(
                    "ubiquitous"
                ),
            )
            .checkpoint()
        )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Replace the ``html`` column with ``text``: the main content, one block per line, with normalized whitespace.

    By default, ``templates`` is computed from ``pages`` using the hosts in the ``url`` column. Every row is
    returned, including duplicates. HTML that is null or has no text produces an empty string. Pages without
    a host are cleaned using only their markup. Other columns are preserved, except an existing ``text``.
    """
    templates = find_templates(pages) if templates is None else templates
    pages_with_host = pages.select(
        F.struct(*map(sql_name, pages.drop("html", "text").columns)).alias("others"),
        extract_host(F.col("url")).alias("host"),
        F.col("html").cast("string").alias("html"),
    )
    return (
        join_lookup(pages_with_host, templates, "host", "left")
        .mapInArrow(
            _extract_text_batches,
            pages_with_host.select("others").schema.add("text", "string"),
        )
        .select("others.*", "text")
    )


def _parse_pages(block: pa.LargeBinaryArray) -> Iterator[Page]:
    return (
        Page(html.decode("utf-8-sig", errors="replace")) for html in block.to_pylist()
    )


def _compute_page_hashes(block: pa.LargeBinaryArray) -> pa.StructArray:
    rows = [
        (
            xxh3_64_intdigest(page.main_text().encode()) >> 1,
            [_WHOLE_PAGE, *page.subtree_hashes()],
        )
        for page in _parse_pages(block)
    ]
    return pa.array(rows, _PAGE_HASHES_TYPE)


def _extract_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, block in iter_text_blocks(batch["html"]):
            templates = zip(batch["frequent"][rows], batch["ubiquitous"][rows])
            texts = [
                page.main_text(*(set(hashes.as_py() or ()) for hashes in template))
                for page, template in zip(_parse_pages(block), templates)
            ]
            yield pa.record_batch(
                {"others": batch["others"][rows], "text": pa.array(texts, pa.string())}
            )
