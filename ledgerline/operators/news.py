"""News ingestion steps: from page cards to new, deduplicated articles."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.config import CARDS_PER_CRAWL_CAP, EMPTY_STORE_LOOKBACK_DAYS, NEWS_TAGS, epoch_micros, MICROS_PER_DAY
from ledgerline.functions.dates import utc_day
from ledgerline.functions.text import encode_news_message, news_id_from_url

ARTICLE_FIELDS = (
    "news_url",
    "news_id",
    "news_source",
    "page_path",
    "news_collection_time",
    "title",
    "publish_time",
    "author_url",
    "author_name",
    "source_article_description",
    "reach",
)


def page_card_counts(pages: DataFrame, cards: DataFrame) -> DataFrame:
    """Cards per capture, 0 for captures without cards (error pages, NULL
    html).  Pages contribute only their small key columns."""
    counts = cards.groupBy("page_id").agg((F.max("position") + 1).alias("cards"))
    captures = pages.select("page_id", "crawl_id", "scroll").dropDuplicates(["page_id"])
    return captures.join(counts, "page_id", "left").select(
        "page_id", "crawl_id", "scroll", F.coalesce(F.col("cards"), F.lit(0)).cast("long").alias("cards")
    )


def skip_seen_cards(pages: DataFrame, cards: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Drop cards an earlier capture of the same growing page already held.

    Within a crawl the captures are ordered by scroll; a capture keeps its
    cards at or after the card count of the previous capture (0 for the
    first one, and 0 after an error page).  Only the per-capture counts are
    windowed, so no crawl's cards are gathered in one task.  ``cards`` is
    read twice (counts and join): pass it persisted or checkpointed so pages
    are parsed once.  ``earlier`` has the counts of captures that were handled
    before, as :func:`page_card_counts` gives them, for crawls that arrive in parts.
    """
    counts = page_card_counts(pages, cards)
    if earlier is not None:
        known = earlier.join(counts.select("crawl_id").distinct(), "crawl_id", "left_semi")
        counts = counts.unionByName(known).groupBy("crawl_id", "scroll", "page_id").agg(F.max("cards").alias("cards"))
    w = Window.partitionBy("crawl_id").orderBy("scroll", "page_id")
    previous = counts.select("page_id", F.coalesce(F.lag("cards").over(w), F.lit(0)).alias("seen_before"))
    return cards.join(previous, "page_id", "inner").where(F.col("position") >= F.col("seen_before")).drop("seen_before")


def cap_cards_per_tag(cards: DataFrame, cap: int = CARDS_PER_CRAWL_CAP) -> DataFrame:
    """Stop each crawl at ``cap`` cards: positions are 0-based."""
    return cards.where(F.col("position") < cap)


def add_news_provenance(cards: DataFrame, domain: str) -> DataFrame:
    """Source site, tag page and collection time of each card."""
    return cards.withColumns(
        {
            "news_source": F.lit(domain),
            "page_path": F.concat(F.lit(domain), F.lit("/tags/"), F.col("tag")),
            "news_collection_time": F.col("fetched_at"),
        }
    )


def filter_cards_with_url(cards: DataFrame) -> DataFrame:
    """Cards that carry an article URL."""
    return cards.where(F.col("news_url").isNotNull())


def news_high_water_mark(store: DataFrame, as_of: datetime,
                         lookback_days: int = EMPTY_STORE_LOOKBACK_DAYS) -> DataFrame:
    """One row: the newest collection time in the store, or ``as_of`` minus
    ``lookback_days`` days when the store is empty."""
    fallback = F.timestamp_micros(F.lit(epoch_micros(as_of) - lookback_days * MICROS_PER_DAY))
    return store.agg(F.coalesce(F.max("news_collection_time"), fallback).alias("mark"))


def filter_news_since_mark(cards: DataFrame, mark: Column) -> DataFrame:
    """Keep cards published on or after the mark's day, and undated cards.
    Each card is judged alone.  ``mark`` is a scalar timestamp column, such as
    ``news_high_water_mark(...).scalar()``."""
    return cards.where(F.col("publish_time").isNull() | (F.col("publish_time") >= utc_day(mark)))


def tag_order(tags=NEWS_TAGS) -> Column:
    """Crawl order of a card's tag; tags outside the list come last."""
    order = F.lit(len(tags))
    for i, tag in reversed(list(enumerate(tags))):
        order = F.when(F.col("tag") == tag, F.lit(i)).otherwise(order)
    return order


def skip_known_articles(cards: DataFrame, store: DataFrame, tags=NEWS_TAGS) -> DataFrame:
    """One sighting per article URL not already in the store.

    Of the sightings of a URL the earliest capture wins, then the tag crawled
    first, then the lower position and page id.  The choice is a ``min`` over an
    ordering struct, so an article seen in many crawls collapses on the map
    side.  Known URLs go afterwards (anti join on exact URL), when each URL has one row.
    """
    ordering = F.struct(
        F.col("fetched_at").alias("o_fetched_at"),
        tag_order(tags).alias("o_tag"),
        F.col("position").alias("o_position"),
        F.col("page_id").alias("o_page_id"),
        F.struct(*[c for c in cards.columns if c != "news_url"]).alias("card"),
    )
    best = cards.where(F.col("news_url").isNotNull()).groupBy("news_url").agg(F.min(ordering).alias("best"))
    return best.join(store.select("news_url"), "news_url", "left_anti").select("news_url", "best.card.*")


def assign_news_id(articles: DataFrame) -> DataFrame:
    """Stable article id derived from the URL."""
    return articles.withColumn("news_id", news_id_from_url(F.col("news_url")))


def union_tag_feeds(*feeds: DataFrame) -> DataFrame:
    """All tags' cards in one collection; an article seen under several tags
    keeps one row per sighting."""
    out = feeds[0]
    for feed in feeds[1:]:
        out = out.unionByName(feed, allowMissingColumns=True)
    return out


def last_card_date(cards: DataFrame) -> DataFrame:
    """Per capture with cards, the publish date of its last card."""
    return cards.groupBy("page_id", "tag", "fetched_at").agg(
        F.max_by("publish_time", "position").alias("last_date")
    )


def count_cards_per_tag(cards: DataFrame, tags=NEWS_TAGS) -> DataFrame:
    """Cards handled per tag, listing every tag of the crawl even at 0."""
    spark = cards.sparkSession
    wanted = spark.createDataFrame([(t,) for t in tags], "tag string")
    counts = cards.groupBy("tag").agg(F.count(F.lit(1)).alias("cards"))
    return wanted.join(counts, "tag", "left").select(
        "tag", F.coalesce(F.col("cards"), F.lit(0)).cast("long").alias("cards")
    )


def project_news_message(articles: DataFrame) -> DataFrame:
    """The two message fields of each article."""
    return articles.select("news_id", "news_url")


def encode_messages(articles: DataFrame) -> DataFrame:
    """Message of each article: key = id bytes, value = JSON of id and URL."""
    key, value = encode_news_message(F.col("news_id"), F.col("news_url"))
    return articles.select("news_id", key.alias("key"), value.alias("value"))


# Reference SQL (DuckDB) over the landed ``news_store`` table, evaluated at
# the dataset's evaluation time 2024-01-30 12:00:00 UTC.
HIGH_WATER_MARK_SQL = """
SELECT coalesce(max(news_collection_time), TIMESTAMPTZ '2024-01-30 12:00:00+00' - INTERVAL 730 DAY) AS mark
FROM news_store
"""
