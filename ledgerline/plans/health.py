"""How much landed data holds nothing usable, and those rows set aside."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import shared_work_dir
from ledgerline.functions.dates import utc_day
from ledgerline.operators.cards import explode_article_cards
from ledgerline.plans.landing import Landing
from ledgerline.plans.news import limit_page_batches
from ledgerline.sources.bars import REQUIRED_VALUES

#: Columns in which copies of a landed row agree; responses are landed once.
COPY_KEYS = {"price_bars": ["fetch_id", "symbol", "date"], "listing_pages": ["page_id"]}


def _reason(unusable: Column, text: str) -> Column:
    return F.when(unusable, F.lit(text))


def flag_bars(bars: DataFrame) -> DataFrame:
    """Bars with a ``reason`` where a price or the volume is missing."""
    missing = [F.col(name).isNull() | F.isnan(name) for name in REQUIRED_VALUES]
    return bars.withColumn("reason", _reason(reduce(Column.__or__, missing), "no price or volume"))


def flag_quotes(responses: DataFrame) -> DataFrame:
    """Screener responses with a ``reason`` where they hold no quote of their own screen."""
    screens = F.map_entries(F.from_json("body", "map<string, string>"))
    own = F.filter(screens, lambda screen: screen["key"] == F.col("screen_id"))
    page = F.from_json(F.get(own, F.size(own) - 1)["value"], "quotes array<struct<symbol: string>>")
    return responses.withColumn("reason", _reason(F.coalesce(F.size(page["quotes"]), F.lit(0)) < 1, "no quote of its screen"))


def flag_profiles(responses: DataFrame) -> DataFrame:
    """Profile responses with a ``reason`` where they hold no symbol."""
    symbols = F.size(F.map_keys(F.from_json("body", "map<string, string>")))
    return responses.withColumn("reason", _reason(F.coalesce(symbols, F.lit(0)) < 1, "no symbol"))


def flag_pages(pages: DataFrame) -> DataFrame:
    """Listing pages with a ``reason`` where they hold no article card."""
    cards = explode_article_cards(pages.select("page_id", "html"), with_markup=False)
    held = cards.select("page_id").distinct().withColumn("held", F.lit(True))
    return pages.join(held, "page_id", "left").withColumn("reason", _reason(F.col("held").isNull(), "no article card")).drop("held")


def daily_health(source: str, flagged: DataFrame) -> DataFrame:
    """Per UTC day of ``fetched_at``: landed rows, copies among them, and unusable rows
    with each set of copies counted once."""
    rows = flagged.withColumn("day", utc_day(F.col("fetched_at")))
    if source in COPY_KEYS:
        rows = rows.groupBy(*COPY_KEYS[source]).agg(F.min("day").alias("day"), F.count("*").alias("n"), F.max("reason").alias("reason"))
    else:
        rows = rows.select("day", F.lit(1).cast("long").alias("n"), "reason")
    return rows.groupBy(F.lit(source).alias("source"), F.col("day").alias("date")).agg(
        F.sum("n").alias("landed"), F.sum(F.col("n") - 1).alias("copies"), F.count("reason").alias("unusable")
    )


def quarantined(source: str, flagged: DataFrame) -> DataFrame:
    """Each unusable row once: source, reason, fetched_at and the row as JSON."""
    unusable = flagged.where("reason IS NOT NULL")
    if source in COPY_KEYS:
        unusable = unusable.dropDuplicates(COPY_KEYS[source])
    landed = F.to_json(F.struct(*[name for name in flagged.columns if name != "reason"]))
    return unusable.select(F.lit(source).alias("source"), "reason", "fetched_at", landed.alias("landed_row"))


def landing_health(landing: Landing, quarantine: str) -> DataFrame:
    """Health of every source and day; writes the unusable rows to the new table ``quarantine``."""
    limit_page_batches(landing.spark)
    flagged = {
        "price_bars": flag_bars(landing.price_bars()),
        "screener_responses": flag_quotes(landing.screener_responses()),
        "profile_responses": flag_profiles(landing.profile_responses()),
        "listing_pages": flag_pages(landing.listing_pages()),
    }
    reduce(DataFrame.unionByName, [quarantined(*item) for item in flagged.items()]).write.parquet(quarantine)
    return reduce(DataFrame.unionByName, [daily_health(*item) for item in flagged.items()])


def run_landing_health(spark: SparkSession, root: str) -> DataFrame:
    return landing_health(Landing(spark, root), f"{shared_work_dir(spark, 'quarantine')}/rows")
