"""A market index weighted by market cap, free of survivorship bias."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.config import DEFAULT_SCREEN, shared_work_dir
from ledgerline.functions.dates import utc_day
from ledgerline.operators.indicators import rename_features, select_indicators
from ledgerline.plans.landing import Landing
from ledgerline.plans.universe import universe_of_every_run
from ledgerline.sources.responses import scan_screener_quotes


def run_days(quotes: DataFrame) -> DataFrame:
    """run_id and UTC day of each screener run; of runs on one day, the one with the largest id."""
    days = quotes.groupBy("run_id").agg(utc_day(F.min("fetched_at")).alias("day"))
    return days.groupBy("day").agg(F.max("run_id").alias("run_id"))


def market_index(returns: DataFrame, members: DataFrame, runs: DataFrame) -> DataFrame:
    """Per date: counting members, their weighted mean return in percent, and the index level.

    ``returns`` has ticker, date and daily_return, ``members`` run_id, ticker and
    market_cap, and ``runs`` run_id and day, one row per day.  The members of a date are
    those of the last run before it, so later runs never change earlier dates.  Members
    without a positive market cap or a finite return don't count.
    """
    in_order = Window.orderBy("day")  # a row per day at most
    first, after = F.date_add("day", 1), F.lead("day").over(in_order)
    valid = runs.select("run_id", first.alias("first"), F.coalesce(after, first).alias("last"))
    valid = valid.select("run_id", F.explode(F.sequence("first", "last")).alias("valid_on"))
    # The last run holds for all dates after it; they share its first day.
    newest = runs.agg(F.date_add(F.max("day"), 1)).scalar()
    finite = returns.where(F.abs("daily_return") < float("inf"))
    dated = finite.withColumn("valid_on", F.least("date", newest)).join(F.broadcast(valid), "valid_on")
    counting = dated.join(members.where("market_cap > 0"), ["run_id", "ticker"])
    cap = F.col("market_cap").cast("double")
    days = counting.groupBy("date").agg(
        F.count("*").alias("members"), (F.sum(cap * F.col("daily_return")) / F.sum(cap)).alias("index_return")
    )
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("level", 100 * F.product(1 + F.col("index_return") / 100).over(so_far))


def run_market_index(spark: SparkSession, root: str) -> DataFrame:
    landing = Landing(spark, root)
    quotes = scan_screener_quotes(landing.screener_responses(), DEFAULT_SCREEN).where("run_id IS NOT NULL")
    # Stored, as it also tells which bars to read.
    rows = f"{shared_work_dir(spark, 'universes')}/rows"
    universe_of_every_run(quotes, landing.profile_responses()).write.parquet(rows)
    members = spark.read.parquet(rows)
    returns = rename_features(select_indicators(landing.daily_bars(members), ["others_dr"]))
    return market_index(returns, members, run_days(quotes))
