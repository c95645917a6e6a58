"""Links to budget documents found on stored portal pages.

Reading anchors needs a tolerant HTML parser (unclosed tags, either quote
style, character references, comments) and relative URLs need resolving;
Spark has neither, so a small Arrow-batched Python step emits every anchor
of a page with its resolved URL. Filtering, numbering and de-duplication are
Spark operations on that anchor table.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DOCUMENT_SUFFIX = ".pdf"
DOCUMENT_FOLDER = "/sites/default/files/"
ANCHOR_SCHEMA = "page_id bigint, page_url string, fetched_at timestamp, idx bigint, href string, url string"


class _AnchorParser(HTMLParser):
    """Collects the href of every ``a`` start tag; comments are skipped by the parser."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            for name, value in attrs:
                if name == "href" and value is not None:
                    self.hrefs.append(value)
                    break


def anchors_of(html: str) -> list[str]:
    """Every anchor href of a page, in document order, character references decoded."""
    parser = _AnchorParser()
    parser.feed(html)
    parser.close()
    return parser.hrefs


def resolved(page_url: str, href: str) -> str | None:
    """The link's full URL, or None for a malformed one, such as an unclosed IPv6 host."""
    try:
        return urljoin(page_url, href)
    except ValueError:
        return None


def _anchor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = {k: [] for k in ("page_id", "page_url", "fetched_at", "idx", "href", "url")}
        for page_id, page_url, fetched_at, html in zip(pdf["page_id"], pdf["url"], pdf["fetched_at"], pdf["html"]):
            if html is None:
                continue
            for i, href in enumerate(anchors_of(html)):
                out["page_id"].append(page_id)
                out["page_url"].append(page_url)
                out["fetched_at"].append(fetched_at)
                out["idx"].append(i)
                out["href"].append(href)
                out["url"].append(resolved(page_url, href))
        yield pd.DataFrame(out)


def page_anchors(pages: DataFrame) -> DataFrame:
    """One row per anchor of every page with HTML: its index, raw href and resolved URL."""
    return pages.filter(F.col("html").isNotNull()).select("page_id", "url", "fetched_at", "html").mapInPandas(
        _anchor_rows, ANCHOR_SCHEMA
    )


def document_links(pages: DataFrame, suffix: str = DOCUMENT_SUFFIX, folder: str = DOCUMENT_FOLDER) -> DataFrame:
    """Per page, the distinct resolved URLs of document hrefs with their first position among kept hrefs.

    Links that cannot be resolved are skipped. An href is kept when it ends with ``suffix`` (case-sensitive) and contains
    ``folder``. The window numbering runs within one page's anchors.
    """
    kept = page_anchors(pages).filter(F.col("url").isNotNull() & F.col("href").endswith(suffix) & F.col("href").contains(folder))
    numbered = kept.withColumn("position", F.row_number().over(Window.partitionBy("page_id").orderBy("idx")))
    return numbered.groupBy("page_id", "page_url", "url").agg(
        F.min("position").cast("bigint").alias("position"), F.first("fetched_at").alias("fetched_at")
    ).select("page_id", "page_url", "url", F.substring_index("url", "/", -1).alias("filename"), "position", "fetched_at")
