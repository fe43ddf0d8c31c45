"""The news stream over crawls that arrive in parts.  Pages are made up for the tests."""

import datetime as dt
import tempfile

import pytest

from ledgerline import schemas
from ledgerline.config import DEFAULT_AS_OF, UTC
from ledgerline.plans.news import ingest_news
from ledgerline.streaming.news import start_news_stream

START = dt.datetime(2024, 1, 20, tzinfo=UTC)


def page(number: int, crawl: int, scroll: int, articles: list[str], tag: str = "markets"):
    cards = "".join(
        f'<article class="post-card-inline"><a class="post-card-inline__title-link" href="/{a}">{a}</a><time datetime="2024-01-19"></time></article>'
        for a in articles
    )
    return (number, crawl, tag, scroll, START + dt.timedelta(minutes=number), f"<html><body>{cards}</body></html>")


@pytest.mark.parametrize("repeating", [True, False])
def test_split_crawls_give_the_articles_of_one_batch(spark, repeating):
    # The second capture of a crawl that doesn't repeat its cards holds others in their place.
    grown = ["a", "b", "c", "d"] if repeating else ["x", "y", "c", "d"]
    pages = [
        page(1, 1, 0, ["a", "b"]), page(2, 1, 1, grown), page(3, 1, 2, [*grown, "e"]),
        page(4, 2, 0, ["b", "f"], "nft"), page(5, 2, 1, ["b", "f", "g"], "nft"), page(6, 3, 0, [], "business"),
    ]
    folder, work = (tempfile.mkdtemp(prefix=f"{name}-", dir=spark.conf.get("spark.checkpoint.dir")) for name in ("pages", "news"))
    store = spark.createDataFrame([], schemas.ARTICLE)
    for batch in (pages[0:1] + pages[3:4], pages[1:2] + pages[5:], [pages[2], pages[4]]):
        spark.createDataFrame(batch, schemas.LISTING_PAGES).coalesce(1).write.mode("append").parquet(folder)
        query, job = start_news_stream(spark, folder, store, work, DEFAULT_AS_OF)
        query.awaitTermination()
    whole = ingest_news(spark.createDataFrame(pages, schemas.LISTING_PAGES), store, DEFAULT_AS_OF)
    found = sorted((r.news_url, r.news_id) for r in job.added(spark).collect())
    assert found == sorted((r.news_url, r.news_id) for r in whole.collect())
    assert [url.rsplit("/", 1)[1] for url, _ in found] == list("abcdefg")
