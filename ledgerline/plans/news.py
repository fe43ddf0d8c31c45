"""News ingestion: new articles from landed tag pages, stored and published.

Steps: the store's high-water mark; the six tags' captures; cards split out
of every capture; cards an earlier capture of the same crawl already held
skipped; each crawl cut at 5,000 cards; fields extracted; cards without a
URL dropped; cards published before the mark's day dropped (undated kept);
URLs already stored dropped; one sighting per URL kept; an id derived from
the URL.  A rerun after the write yields nothing new.

Duplicate captures (a page landed twice) are not removed before parsing,
which would shuffle whole pages: their cards are exact copies, the per-capture
card counts take a ``max``, and the per-URL choice collapses copies.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.config import CARDS_PER_CRAWL_CAP, DEFAULT_AS_OF, DEFAULT_NEWS_DOMAIN, NEWS_TAGS, limit_batch_bytes
from ledgerline.operators.cards import explode_article_cards, extract_article_fields
from ledgerline.operators.news import (
    ARTICLE_FIELDS,
    add_news_provenance,
    assign_news_id,
    cap_cards_per_tag,
    count_cards_per_tag,
    filter_cards_with_url,
    filter_news_since_mark,
    last_card_date,
    news_high_water_mark,
    project_news_message,
    skip_known_articles,
    skip_seen_cards,
    encode_messages,
)
from ledgerline.plans.landing import Landing
from ledgerline.sinks.news import publish_news_messages, write_news_documents
from ledgerline.sinks.tables import read_table, table_parts
from ledgerline.sources.listing import pages_of_tags, scan_listing_pages

# Upper bound on the bytes of pages handed to one Python batch.
PAGE_BATCH_BYTES = 4 * 1024 * 1024


def limit_page_batches(spark: SparkSession, max_bytes: int = PAGE_BATCH_BYTES) -> None:
    """Cap the Arrow batches that carry pages to the parser, so a batch of
    large captures cannot exhaust a Python worker."""
    limit_batch_bytes(spark, max_bytes)


def parsed_cards(captures: DataFrame, with_markup: bool = False, reliable: bool = False) -> DataFrame:
    """Cards of the captures, parsed once and kept: the card rows feed both
    the per-capture counts and the cards themselves.  ``reliable=True``
    writes them to the checkpoint folder (lineage cut, survives lost
    executors); otherwise they are persisted in memory and on disk."""
    cards = explode_article_cards(captures, with_markup=with_markup)
    if reliable:
        return cards.checkpoint()
    return cards.persist(StorageLevel.MEMORY_AND_DISK)


def new_cards(pages: DataFrame, domain: str, tags=NEWS_TAGS, cap: int = CARDS_PER_CRAWL_CAP,
              with_markup: bool = False, reliable: bool = False) -> DataFrame:
    """Cards of the tags' captures not seen in an earlier capture, capped per
    crawl, with their fields extracted."""
    captures = pages_of_tags(pages, tags)
    cards = parsed_cards(captures, with_markup, reliable)
    fresh = cap_cards_per_tag(skip_seen_cards(captures, cards), cap)
    return extract_article_fields(fresh, domain)


def ingest_news(pages: DataFrame, store: DataFrame, as_of: datetime, domain: str = DEFAULT_NEWS_DOMAIN,
                tags=NEWS_TAGS, cap: int = CARDS_PER_CRAWL_CAP, mark=None, reliable: bool = False) -> DataFrame:
    """One row per new article URL with its stored fields.  ``mark`` defaults
    to the store's high-water mark; a stream passes the mark it started with."""
    if mark is None:
        mark = news_high_water_mark(store, as_of).scalar()
    return articles_of_cards(new_cards(pages, domain, tags, cap, reliable=reliable), store, mark, domain, tags)


def articles_of_cards(cards: DataFrame, store: DataFrame, mark, domain: str = DEFAULT_NEWS_DOMAIN,
                      tags=NEWS_TAGS) -> DataFrame:
    """The new articles among cards with extracted fields: with a URL, published since
    the mark and not stored yet, one row per URL."""
    recent = filter_news_since_mark(filter_cards_with_url(cards), mark)
    chosen = skip_known_articles(recent, store, tags)
    return assign_news_id(add_news_provenance(chosen, domain)).select(*ARTICLE_FIELDS)


def ingest_news_job(spark: SparkSession, landing_root: str, store: str, topic: str, as_of: datetime,
                    domain: str = DEFAULT_NEWS_DOMAIN, store_format: str = "json") -> dict:
    """Store new articles and publish their messages; returns the counts.

    The known articles are the landed store export plus every document an
    earlier run appended to ``store``.

    The new rows are written once to the checkpoint folder first, so both
    sinks see the same articles.  Messages are published before documents are
    stored: a retry may repeat a message with the same key, never lose one,
    and the key-checked store append never stores a URL twice.
    """
    limit_page_batches(spark)
    landing = Landing(spark, landing_root)
    stored = landing.news_store()
    if table_parts(spark, store) is not None:
        stored = stored.unionByName(scan_news_store_table(spark, store).select(*stored.columns))
    captures = pages_of_tags(landing.listing_pages())
    cards = parsed_cards(captures, reliable=True)
    fresh = cap_cards_per_tag(skip_seen_cards(captures, cards))
    mark = news_high_water_mark(stored, as_of).scalar()
    found = filter_news_since_mark(filter_cards_with_url(extract_article_fields(fresh, domain)), mark)
    articles = assign_news_id(add_news_provenance(skip_known_articles(found, stored), domain))
    articles = articles.select(*ARTICLE_FIELDS).checkpoint()
    published = publish_news_messages(articles, topic)
    added = write_news_documents(articles, store, fmt=store_format)
    handled = fresh.dropDuplicates(["page_id", "position"])
    per_tag = {r["tag"]: r["cards"] for r in count_cards_per_tag(handled).collect()}
    return {"published": published, "stored": added, "cards_per_tag": per_tag}


def scan_news_store_table(spark: SparkSession, store: str) -> DataFrame:
    """Documents of a store written by :func:`write_news_documents`."""
    return read_table(spark, store, schemas.STORED_ARTICLE, fmt="json")


# Runners over a folder of landed tables -------------------------------------------------


def _cards(spark: SparkSession, root: str, with_markup: bool = False) -> DataFrame:
    limit_page_batches(spark)
    pages = scan_listing_pages(Landing(spark, root).listing_pages())
    return explode_article_cards(pages, with_markup=with_markup)


def run_scan_listing_pages(spark: SparkSession, root: str) -> DataFrame:
    return scan_listing_pages(Landing(spark, root).listing_pages())


def run_scan_news_store(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).news_store()


def run_news_high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    return news_high_water_mark(Landing(spark, root).news_store(), DEFAULT_AS_OF)


def run_explode_article_cards(spark: SparkSession, root: str) -> DataFrame:
    return _cards(spark, root, with_markup=True).select(
        "page_id", "position", "crawl_id", "tag", "scroll", "fetched_at", "card"
    )


def run_extract_article_fields(spark: SparkSession, root: str) -> DataFrame:
    return extract_article_fields(_cards(spark, root), DEFAULT_NEWS_DOMAIN).select(
        "page_id", "position", "tag", "fetched_at", "news_url", "title", "publish_time", "author_url",
        "author_name", "source_article_description", "reach",
    )


def run_absolute_url(spark: SparkSession, root: str) -> DataFrame:
    return extract_article_fields(_cards(spark, root), DEFAULT_NEWS_DOMAIN).select(
        "page_id", "position", "href", "news_url"
    )


def run_strip_text(spark: SparkSession, root: str) -> DataFrame:
    fields = extract_article_fields(_cards(spark, root), DEFAULT_NEWS_DOMAIN)
    return fields.select("page_id", "position", F.col("title_text").alias("raw"), F.col("title").alias("stripped"))


def run_parse_iso_date(spark: SparkSession, root: str) -> DataFrame:
    fields = extract_article_fields(_cards(spark, root), DEFAULT_NEWS_DOMAIN)
    return fields.select("page_id", "position", F.col("time_datetime").alias("raw"), "publish_time")


def run_parse_reach(spark: SparkSession, root: str) -> DataFrame:
    fields = extract_article_fields(_cards(spark, root), DEFAULT_NEWS_DOMAIN)
    return fields.select("page_id", "position", F.col("stats_text").alias("raw"), "reach")


def run_last_card_date(spark: SparkSession, root: str) -> DataFrame:
    return last_card_date(extract_article_fields(_cards(spark, root), DEFAULT_NEWS_DOMAIN))


def _seen_skipped(spark: SparkSession, root: str) -> DataFrame:
    limit_page_batches(spark)
    pages = scan_listing_pages(Landing(spark, root).listing_pages())
    return skip_seen_cards(pages, parsed_cards(pages))


def run_skip_seen_cards(spark: SparkSession, root: str) -> DataFrame:
    return _seen_skipped(spark, root).select("page_id", "position", "crawl_id", "tag", "scroll")


def run_cap_cards_per_tag(spark: SparkSession, root: str) -> DataFrame:
    return cap_cards_per_tag(_seen_skipped(spark, root)).select("page_id", "position", "crawl_id", "tag", "scroll")


def run_count_cards_per_tag(spark: SparkSession, root: str) -> DataFrame:
    return count_cards_per_tag(cap_cards_per_tag(_seen_skipped(spark, root)))


def run_add_news_provenance(spark: SparkSession, root: str) -> DataFrame:
    fields = extract_article_fields(_cards(spark, root), DEFAULT_NEWS_DOMAIN)
    return add_news_provenance(fields, DEFAULT_NEWS_DOMAIN).select(
        "page_id", "position", "news_source", "page_path", "news_collection_time"
    )


def _with_url(spark: SparkSession, root: str) -> DataFrame:
    return filter_cards_with_url(extract_article_fields(cap_cards_per_tag(_seen_skipped(spark, root)),
                                                        DEFAULT_NEWS_DOMAIN))


def run_filter_cards_with_url(spark: SparkSession, root: str) -> DataFrame:
    fields = extract_article_fields(_cards(spark, root), DEFAULT_NEWS_DOMAIN)
    return filter_cards_with_url(fields).select("page_id", "position", "news_url")


def run_union_tag_feeds(spark: SparkSession, root: str) -> DataFrame:
    return _with_url(spark, root).select("page_id", "position", "tag", "news_url")


def run_filter_news_since_mark(spark: SparkSession, root: str) -> DataFrame:
    mark = news_high_water_mark(Landing(spark, root).news_store(), DEFAULT_AS_OF).scalar()
    return filter_news_since_mark(_with_url(spark, root), mark).select("page_id", "position", "news_url", "publish_time")


def run_skip_known_articles(spark: SparkSession, root: str) -> DataFrame:
    store = Landing(spark, root).news_store()
    mark = news_high_water_mark(store, DEFAULT_AS_OF).scalar()
    recent = filter_news_since_mark(_with_url(spark, root), mark)
    return skip_known_articles(recent, store).select("news_url", "page_id", "position", "tag", "fetched_at")


def run_assign_news_id(spark: SparkSession, root: str) -> DataFrame:
    fields = extract_article_fields(_cards(spark, root), DEFAULT_NEWS_DOMAIN)
    return assign_news_id(filter_cards_with_url(fields).select("news_url").distinct())


def run_ingest_news(spark: SparkSession, root: str) -> DataFrame:
    limit_page_batches(spark)
    landing = Landing(spark, root)
    return ingest_news(landing.listing_pages(), landing.news_store(), DEFAULT_AS_OF)


def run_project_news_message(spark: SparkSession, root: str) -> DataFrame:
    return project_news_message(run_ingest_news(spark, root))


def run_encode_news_message(spark: SparkSession, root: str) -> DataFrame:
    return encode_messages(run_ingest_news(spark, root))
