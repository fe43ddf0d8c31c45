"""Explicit schemas of every landed table and stored dataset."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PRICE_BARS = _schema(
    ("fetch_id", LongType()),
    ("fetched_at", TimestampType()),
    ("period", StringType()),
    ("symbol", StringType()),
    ("date", TimestampType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("adjclose", DoubleType()),
    ("volume", DoubleType()),
)

SCREENER_RESPONSES = _schema(
    ("response_id", LongType()),
    ("run_id", LongType()),
    ("screen_id", StringType()),
    ("fetched_at", TimestampType()),
    ("body", StringType()),
)

PROFILE_RESPONSES = _schema(
    ("response_id", LongType()),
    ("run_id", LongType()),
    ("fetched_at", TimestampType()),
    ("body", StringType()),
)

LISTING_PAGES = _schema(
    ("page_id", LongType()),
    ("crawl_id", LongType()),
    ("tag", StringType()),
    ("scroll", IntegerType()),
    ("fetched_at", TimestampType()),
    ("html", StringType()),
)

# Stored news documents as landed; publish_time arrives as a timestamp.
NEWS_STORE = _schema(
    ("_id", StringType()),
    ("news_source", StringType()),
    ("page_path", StringType()),
    ("news_collection_time", TimestampType()),
    ("news_id", StringType()),
    ("news_url", StringType()),
    ("title", StringType()),
    ("publish_time", TimestampType()),
    ("author_url", StringType()),
    ("author_name", StringType()),
    ("source_article_description", StringType()),
    ("reach", LongType()),
)

# One trusted bar per symbol and day.
DAILY_BARS = _schema(
    ("symbol", StringType()),
    ("date", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("adjclose", DoubleType()),
    ("volume", DoubleType()),
)

UNIVERSE = _schema(
    ("ticker", StringType()),
    ("coin_full_name", StringType()),
    ("coin_name", StringType()),
    ("market_cap", LongType()),
    ("start_date", DateType()),
    ("description", StringType()),
)

# An article as stored: one document per new article URL.
ARTICLE = _schema(
    ("news_url", StringType()),
    ("news_id", StringType()),
    ("news_source", StringType()),
    ("page_path", StringType()),
    ("news_collection_time", TimestampType()),
    ("title", StringType()),
    ("publish_time", DateType()),
    ("author_url", StringType()),
    ("author_name", StringType()),
    ("source_article_description", StringType()),
    ("reach", LongType()),
)

STORED_ARTICLE = StructType([StructField("_id", StringType(), True)] + list(ARTICLE.fields))

MESSAGE = _schema(("key", BinaryType()), ("value", BinaryType()))

FRESHNESS = _schema(("latest_date", DateType()), ("cutoff", TimestampType()), ("is_fresh", BooleanType()))
