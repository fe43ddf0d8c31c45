"""Each day's market move beside that day's news."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import DEFAULT_AS_OF
from ledgerline.plans.backfill import _inputs, screened_returns
from ledgerline.plans.landing import Landing
from ledgerline.plans.news import run_ingest_news


def daily_moves(returns: DataFrame) -> DataFrame:
    """Per date: tickers with a return, how many rose and fell, and the exact median return."""
    change = F.col("daily_return")
    return returns.groupBy("date").agg(
        F.count("*").alias("tickers"),
        F.count_if(change > 0).alias("rising"),
        F.count_if(change < 0).alias("falling"),
        F.median(change).alias("median_return"),
    )


def daily_articles(documents: DataFrame) -> DataFrame:
    """Per publish date: distinct articles and the sum of their reach.

    ``documents`` has news_url, date and reach, any number for an article: its first
    date and its greatest reach count.  Articles without URL or date are left out."""
    articles = documents.where("news_url IS NOT NULL").groupBy("news_url").agg(
        F.min("date").alias("date"), F.coalesce(F.max("reach"), F.lit(0)).alias("reach")
    )
    return articles.where("date IS NOT NULL").groupBy("date").agg(F.count("*").alias("articles"), F.sum("reach").alias("reach"))


def market_news_daily(returns: DataFrame, documents: DataFrame) -> DataFrame:
    """One row per date with a return or an article; counts are 0 where there is none."""
    joined = daily_moves(returns).join(daily_articles(documents), "date", "full")
    return joined.fillna(0, ["tickers", "rising", "falling", "articles", "reach"])


def run_market_news_daily(spark: SparkSession, root: str) -> DataFrame:
    universe, bars = _inputs(spark, root)
    columns = ["news_url", F.col("publish_time").alias("date"), "reach"]
    documents = Landing(spark, root).news_store().select(*columns).unionByName(run_ingest_news(spark, root).select(*columns))
    return market_news_daily(screened_returns(universe, bars, DEFAULT_AS_OF), documents)
