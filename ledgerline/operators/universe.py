"""Ticker universe: the top screener quotes joined to usable asset profiles."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.config import MICROS_PER_DAY, MIN_AGE_DAYS, NO_FUNDAMENTALS_TEXT, epoch_micros
from ledgerline.functions.dates import parse_timestamp, utc_day

QUOTE_FIELDS = ("symbol", "longName", "shortName", "marketCap")
PROFILE_FIELDS = ("startDate", "description")


def latest_run(quotes: DataFrame) -> DataFrame:
    """One row: the largest ``run_id`` that has any quote."""
    return quotes.agg(F.max("run_id").alias("run_id"))


def quotes_of_latest_run(quotes: DataFrame) -> DataFrame:
    """Quotes of the newest screener run.  The run id is a one-row scalar
    subquery, evaluated once and pushed into the filter."""
    return quotes.where(F.col("run_id") == latest_run(quotes).scalar())


def top_n_universe(quotes: DataFrame, n: int) -> DataFrame:
    """The first ``n`` distinct symbols of the latest run in provider order.

    A symbol repeated across pages keeps its lowest rank (then the lower
    response id).  Market cap plays no part in the choice.  The result is a
    top-n, so it holds at most ``n`` rows whatever the input size.
    """
    run = quotes_of_latest_run(quotes)
    best = run.groupBy("symbol").agg(
        F.min(F.struct("rank", "response_id", "position", "longName", "shortName", "marketCap")).alias("q")
    )
    ordered = best.select(
        "symbol",
        F.col("q.rank").alias("rank"),
        F.col("q.longName").alias("longName"),
        F.col("q.shortName").alias("shortName"),
        F.col("q.marketCap").alias("marketCap"),
        F.col("q.response_id").alias("_response_id"),
        F.col("q.position").alias("_position"),
    )
    return (
        ordered.orderBy("rank", "_response_id", "_position", "symbol")
        .limit(n)
        .drop("_response_id", "_position")
    )


def top_of_every_run(quotes: DataFrame, n: int) -> DataFrame:
    """run_id, symbol and marketCap of the first ``n`` distinct symbols of each run, chosen
    as in :func:`top_n_universe`."""
    quote = F.struct("rank", "response_id", "position", *QUOTE_FIELDS[1:])
    best = quotes.groupBy("run_id", "symbol").agg(F.min(quote).alias("q"))
    order = Window.partitionBy("run_id").orderBy("q.rank", "q.response_id", "q.position", "symbol")
    first = best.withColumn("number", F.row_number().over(order)).where(F.col("number") <= n)
    return first.select("run_id", "symbol", F.col("q.marketCap").alias("marketCap"))


def unbroken_stretches(members: DataFrame, runs: DataFrame) -> DataFrame:
    """ticker, entered_run and left_run of each stretch of consecutive runs with a ticker.

    ``members`` holds one row per run_id and ticker; ``runs`` lists the run_id of all
    runs, a small table.  ``left_run`` is the first run without the ticker, NULL if
    the stretch reaches the last run."""
    in_order = Window.orderBy("run_id")
    numbered = runs.select(
        "run_id", F.row_number().over(in_order).alias("number"), F.lead("run_id").over(in_order).alias("next_run")
    )
    # Within a stretch both numbers rise by one from run to run.
    place = F.row_number().over(Window.partitionBy("ticker").orderBy("number"))
    stretches = members.join(numbered, "run_id").withColumn("stretch", F.col("number") - place).groupBy("ticker", "stretch")
    return stretches.agg(
        F.min("run_id").alias("entered_run"), F.max(F.struct("number", "next_run")).alias("last")
    ).select("ticker", "entered_run", F.col("last.next_run").alias("left_run"))


def profiles_of_run(profiles: DataFrame, run_id) -> DataFrame:
    """Profile entries of one refresh run, one per symbol: the latest response
    (then the larger response id) wins."""
    of_run = profiles.where(F.col("run_id") == run_id)
    best = of_run.groupBy("symbol").agg(
        F.max(F.struct("fetched_at", "response_id", "startDate", "description")).alias("p")
    )
    return best.select("symbol", F.col("p.startDate").alias("startDate"), F.col("p.description").alias("description"))


def project_universe_fields(top_quotes: DataFrame, run_profiles: DataFrame) -> DataFrame:
    """Quote fields of every chosen symbol with its profile's raw start date
    and description (NULL when the run has none)."""
    return top_quotes.select(*QUOTE_FIELDS).join(run_profiles, "symbol", "left").select(*QUOTE_FIELDS, *PROFILE_FIELDS)


def filter_profile_sentinel(profiles: DataFrame) -> DataFrame:
    """Drop profiles whose start date is the provider's no-fundamentals text;
    a missing start date is kept (null-safe comparison)."""
    return profiles.where(~F.col("startDate").eqNullSafe(F.lit(NO_FUNDAMENTALS_TEXT)))


def join_quotes_profiles(top_quotes: DataFrame, usable_profiles: DataFrame) -> DataFrame:
    """Inner join on exact symbol.  The quote side is a top-n result, so its
    size is bounded by ``n`` and it is broadcast."""
    return usable_profiles.join(F.broadcast(top_quotes.select(*QUOTE_FIELDS)), "symbol", "inner").select(
        *QUOTE_FIELDS, *PROFILE_FIELDS
    )


def rename_universe(joined: DataFrame) -> DataFrame:
    """Universe names and types; the start date is parsed and cut to its day."""
    return joined.select(
        F.col("symbol").alias("ticker"),
        F.col("longName").alias("coin_full_name"),
        F.col("shortName").alias("coin_name"),
        F.col("marketCap").alias("market_cap"),
        utc_day(parse_timestamp(F.col("startDate"))).alias("start_date"),
        F.col("description"),
    )


def filter_mature_coins(universe: DataFrame, as_of: datetime, days: int = MIN_AGE_DAYS) -> DataFrame:
    """Keep coins whose start date, at midnight, plus ``days`` days lies
    strictly before ``as_of``; unknown start dates drop."""
    start_micros = F.unix_date("start_date").cast("long") * F.lit(MICROS_PER_DAY)
    return universe.where(start_micros + F.lit(days * MICROS_PER_DAY) < F.lit(epoch_micros(as_of)))


def coin_age(universe: DataFrame, as_of: datetime, lookback_days: int) -> DataFrame:
    """Each coin's age at ``as_of`` (a day-time interval from its start date at
    midnight) and the look-back bound ``as_of`` minus ``lookback_days`` days."""
    as_of_micros = epoch_micros(as_of)
    age_micros = F.lit(as_of_micros) - F.unix_date("start_date").cast("long") * F.lit(MICROS_PER_DAY)
    age = F.make_dt_interval(secs=(age_micros.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)"))
    return universe.select(
        "ticker",
        "start_date",
        F.when(F.col("start_date").isNotNull(), age).alias("age"),
        F.timestamp_micros(F.lit(as_of_micros - lookback_days * MICROS_PER_DAY)).alias("lookback_start"),
    )
