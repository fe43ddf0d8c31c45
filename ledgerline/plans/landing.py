"""Access to a folder of landed tables (one Parquet dataset per table)."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import UTC

from ledgerline.sources.bars import clean_daily_bars, scan_price_bars
from ledgerline.sources.listing import read_listing_pages
from ledgerline.sources.responses import read_profile_responses, read_screener_responses
from ledgerline.sources.store import scan_news_store


class Landing:
    """The landed tables under ``root``: ``<root>/<table>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def price_bars(self) -> DataFrame:
        return scan_price_bars(self.spark, self.path("price_bars"))

    def daily_bars(self, tracked: DataFrame | None = None, column: str = "ticker", since: date | None = None) -> DataFrame:
        """Clean daily bars.  With ``tracked``, only of the symbols in its
        ``column``; with ``since``, only from that day on.  Both apply to the landed
        rows, so the rest is neither cleaned nor shuffled."""
        raw = self.price_bars()
        if since is not None:
            raw = raw.where(F.col("date") >= F.lit(datetime(since.year, since.month, since.day, tzinfo=UTC)))
        if tracked is not None:
            raw = raw.join(tracked.select(F.col(column).alias("symbol")).distinct(), "symbol", "left_semi")
        return clean_daily_bars(raw)

    def screener_responses(self) -> DataFrame:
        return read_screener_responses(self.spark, self.path("screener_responses"))

    def profile_responses(self) -> DataFrame:
        return read_profile_responses(self.spark, self.path("profile_responses"))

    def listing_pages(self) -> DataFrame:
        return read_listing_pages(self.spark, self.path("listing_pages"))

    def news_store(self) -> DataFrame:
        return scan_news_store(self.spark, self.path("news_store"))
