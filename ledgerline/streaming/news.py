"""Turn newly landed listing pages into stored articles and messages.

Each micro-batch of captures runs the news ingestion over the batch: cards
are split out, skipped when an earlier capture of the same crawl held them,
capped, extracted and filtered by the mark the stream
first started with, which is kept beside its store and outlasts restarts.
The card counts of all captures are kept there too, since a crawl may arrive in several batches.  URLs already in the store (the initial store or documents
this stream added) are left out, so every URL is stored once, with the
fields of its earliest capture in the batch that first held it.

Messages are published before documents are stored: a replayed batch may
repeat a message with the same key but never stores a document twice, since
the document append is key-checked on the URL.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline import schemas
from ledgerline.config import DEFAULT_NEWS_DOMAIN
from ledgerline.operators.cards import extract_article_fields
from ledgerline.operators.news import cap_cards_per_tag, news_high_water_mark, page_card_counts, skip_seen_cards
from ledgerline.plans.news import articles_of_cards, limit_page_batches, parsed_cards, scan_news_store_table
from ledgerline.sinks.news import publish_news_messages, write_news_documents
from ledgerline.sinks.tables import add_commit, read_commit
from ledgerline.sources.listing import pages_of_tags
from ledgerline.sources.store import scan_news_store

#: Number of cards on each capture.
CARD_COUNTS = StructType([*(schemas.LISTING_PAGES[n] for n in ("crawl_id", "scroll", "page_id")), StructField("cards", LongType())])


def first_mark(spark: SparkSession, store: DataFrame, as_of: datetime, folder: str) -> int:
    """The store's high-water mark in microseconds, taken once and kept in
    ``folder``: a restart with a newer store does not move it."""
    kept = read_commit(spark, folder)
    if kept is not None:
        return int(kept[0])
    mark = news_high_water_mark(store, as_of).select(F.unix_micros("mark").alias("mark")).first()["mark"]
    add_commit(spark, folder, str(mark))
    return mark


class NewsStream:
    def __init__(self, spark: SparkSession, initial_store: DataFrame, store: str, topic: str,
                 as_of: datetime, domain: str = DEFAULT_NEWS_DOMAIN):
        self.initial_store = initial_store
        self.store = store
        self.topic = topic
        self.as_of = as_of
        self.domain = domain
        self.counts = f"{store}-card-counts"
        spark.createDataFrame([], CARD_COUNTS).write.mode("append").parquet(self.counts)
        self.mark = first_mark(spark, initial_store, as_of, f"{store}-mark")

    def known(self, spark: SparkSession) -> DataFrame:
        added = scan_news_store_table(spark, self.store)
        cols = ["news_url", "news_collection_time"]
        return self.initial_store.select(*cols).unionByName(added.select(*cols))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        captures = pages_of_tags(batch)
        cards = parsed_cards(captures, reliable=True)
        earlier = spark.read.schema(CARD_COUNTS).parquet(self.counts)
        fresh = extract_article_fields(cap_cards_per_tag(skip_seen_cards(captures, cards, earlier)), self.domain)
        articles = articles_of_cards(fresh, self.known(spark), F.timestamp_micros(F.lit(self.mark)), self.domain).checkpoint()
        publish_news_messages(articles, self.topic)
        write_news_documents(articles, self.store)
        # A repeated batch adds the same counts again, of which the greatest is taken.
        page_card_counts(captures, cards).select(*CARD_COUNTS.fieldNames()).write.mode("append").parquet(self.counts)

    def added(self, spark: SparkSession) -> DataFrame:
        return scan_news_store_table(spark, self.store).select(*schemas.ARTICLE.fieldNames())


def start_news_stream(spark: SparkSession, source_dir: str, initial_store: DataFrame, work: str, as_of: datetime,
                      file_glob: str | None = None, max_files_per_trigger: int | None = None):
    """Start the stream over landed page files; returns the query and job."""
    limit_page_batches(spark)
    job = NewsStream(spark, initial_store, f"{work}/store", f"{work}/topic", as_of)
    reader = spark.readStream.schema(schemas.LISTING_PAGES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(source_dir).writeStream.foreachBatch(job.process)
        .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start()
    )
    return query, job


def run_news_stream(spark: SparkSession, pages_source: str, store_source: str, work: str,
                    as_of: datetime) -> DataFrame:
    """Run the stream until all landed pages are processed; returns the
    articles it added to the store."""
    from ledgerline.streaming.features import _split_source

    directory, glob = _split_source(spark, pages_source)
    initial = scan_news_store(spark, store_source)
    query, job = start_news_stream(spark, directory, initial, work, as_of, glob)
    query.awaitTermination()
    return job.added(spark)
