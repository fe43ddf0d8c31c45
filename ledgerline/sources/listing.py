"""Landed captures of the news site's tag listing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.config import NEWS_TAGS


def read_listing_pages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.LISTING_PAGES).parquet(path)


def pages_of_tags(pages: DataFrame, tags=NEWS_TAGS) -> DataFrame:
    """Captures of the crawled tags (exact, case-sensitive names); a filter
    Spark pushes into the Parquet scan."""
    return pages.where(F.col("tag").isin(list(tags)))


def scan_listing_pages(pages: DataFrame, tags=NEWS_TAGS) -> DataFrame:
    """Captures of the crawled tags, each page id once (a capture landed
    twice is an exact copy).  NULL html is kept."""
    return pages_of_tags(pages, tags).dropDuplicates(["page_id"])


# Reference SQL (DuckDB): captures of the six crawled tags, once per page id.
CRAWLED_CAPTURES_SQL = """
SELECT DISTINCT ON (page_id) page_id, crawl_id, tag, scroll, fetched_at, html
FROM listing_pages
WHERE tag IN ('markets', 'technology', 'business', 'regulation', 'investments', 'nft')
"""
