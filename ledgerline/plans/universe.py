"""Universe refresh: the top screener quotes joined to usable profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import DEFAULT_SCREEN, DEFAULT_UNIVERSE_SIZE
from ledgerline.operators.universe import (
    filter_profile_sentinel,
    join_quotes_profiles,
    latest_run,
    profiles_of_run,
    project_universe_fields,
    rename_universe,
    top_n_universe,
    top_of_every_run,
    unbroken_stretches,
)
from ledgerline.plans.landing import Landing
from ledgerline.sinks.tables import overwrite_table
from ledgerline.sources.responses import scan_asset_profiles, scan_screener_quotes


def universe_inputs(screener_responses: DataFrame, profile_responses: DataFrame,
                    n: int = DEFAULT_UNIVERSE_SIZE, screen_id: str = DEFAULT_SCREEN):
    """The chosen quotes and the latest run's profile of each chosen symbol.

    Profiles are first cut to the chosen symbols with a semi join against the
    top-n quotes (at most ``n`` rows, so broadcast) and only then reduced to
    one per symbol.
    """
    quotes = scan_screener_quotes(screener_responses, screen_id)
    run = latest_run(quotes).scalar()
    top = top_n_universe(quotes, n)
    profiles = scan_asset_profiles(profile_responses.where(F.col("run_id") == run))
    chosen = profiles.join(F.broadcast(top.select("symbol")), "symbol", "left_semi")
    return top, profiles_of_run(chosen, run)


def refresh_universe(screener_responses: DataFrame, profile_responses: DataFrame,
                     n: int = DEFAULT_UNIVERSE_SIZE, screen_id: str = DEFAULT_SCREEN) -> DataFrame:
    """The ticker universe: ticker, names, market cap, start date, description."""
    top, profiles = universe_inputs(screener_responses, profile_responses, n, screen_id)
    return rename_universe(join_quotes_profiles(top, filter_profile_sentinel(profiles)))


def universe_of_every_run(quotes: DataFrame, profile_responses: DataFrame, n: int = DEFAULT_UNIVERSE_SIZE) -> DataFrame:
    """run_id, ticker and market_cap of the universe that each run's refresh wrote."""
    profiles = scan_asset_profiles(profile_responses).groupBy("run_id", "symbol").agg(
        F.max(F.struct("fetched_at", "response_id", "startDate")).alias("p")
    )
    usable = filter_profile_sentinel(profiles.select("run_id", "symbol", "p.startDate")).select("run_id", "symbol")
    members = top_of_every_run(quotes, n).join(usable, ["run_id", "symbol"])
    return members.withColumnsRenamed({"symbol": "ticker", "marketCap": "market_cap"})


def universe_history(screener_responses: DataFrame, profile_responses: DataFrame,
                     n: int = DEFAULT_UNIVERSE_SIZE, screen_id: str = DEFAULT_SCREEN) -> DataFrame:
    """When each ticker entered and left the universe, had it been refreshed after every run.

    A run is a ``run_id`` with any quote of the screen; its universe comes from its own
    quotes and profiles.  A ticker that leaves and returns has a row for each stay.
    """
    quotes = scan_screener_quotes(screener_responses, screen_id).where("run_id IS NOT NULL")
    members = universe_of_every_run(quotes, profile_responses, n)
    return unbroken_stretches(members, quotes.select("run_id").distinct())


def refresh_universe_job(spark: SparkSession, landing_root: str, universe_table: str,
                         n: int = DEFAULT_UNIVERSE_SIZE) -> int:
    """Replace the stored universe table; returns the number of rows written."""
    landing = Landing(spark, landing_root)
    universe = refresh_universe(landing.screener_responses(), landing.profile_responses(), n)
    return overwrite_table(universe, universe_table)


# Runners over a folder of landed tables -------------------------------------------------


def run_scan_screener_quotes(spark: SparkSession, root: str) -> DataFrame:
    return scan_screener_quotes(Landing(spark, root).screener_responses(), DEFAULT_SCREEN)


def run_scan_asset_profiles(spark: SparkSession, root: str) -> DataFrame:
    return scan_asset_profiles(Landing(spark, root).profile_responses())


def run_top_n_universe(spark: SparkSession, root: str) -> DataFrame:
    quotes = scan_screener_quotes(Landing(spark, root).screener_responses(), DEFAULT_SCREEN)
    return top_n_universe(quotes, DEFAULT_UNIVERSE_SIZE)


def run_project_universe_fields(spark: SparkSession, root: str) -> DataFrame:
    landing = Landing(spark, root)
    top, profiles = universe_inputs(landing.screener_responses(), landing.profile_responses())
    return project_universe_fields(top, profiles)


def run_filter_profile_sentinel(spark: SparkSession, root: str) -> DataFrame:
    return filter_profile_sentinel(scan_asset_profiles(Landing(spark, root).profile_responses()))


def run_join_quotes_profiles(spark: SparkSession, root: str) -> DataFrame:
    landing = Landing(spark, root)
    top, profiles = universe_inputs(landing.screener_responses(), landing.profile_responses())
    return join_quotes_profiles(top, filter_profile_sentinel(profiles))


def run_rename_universe(spark: SparkSession, root: str) -> DataFrame:
    return run_refresh_universe(spark, root)


def run_refresh_universe(spark: SparkSession, root: str) -> DataFrame:
    landing = Landing(spark, root)
    return refresh_universe(landing.screener_responses(), landing.profile_responses())


def run_universe_history(spark: SparkSession, root: str) -> DataFrame:
    landing = Landing(spark, root)
    return universe_history(landing.screener_responses(), landing.profile_responses())


def run_parse_timestamp(spark: SparkSession, root: str) -> DataFrame:
    from ledgerline.functions.dates import parse_timestamp

    profiles = scan_asset_profiles(Landing(spark, root).profile_responses())
    return profiles.select("response_id", "symbol", "startDate", parse_timestamp(F.col("startDate")).alias("start_ts"))


def run_date_arithmetic(spark: SparkSession, root: str) -> DataFrame:
    from ledgerline.config import DEFAULT_AS_OF, EMPTY_STORE_LOOKBACK_DAYS
    from ledgerline.operators.universe import coin_age

    return coin_age(run_refresh_universe(spark, root), DEFAULT_AS_OF, EMPTY_STORE_LOOKBACK_DAYS)
