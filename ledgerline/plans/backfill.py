"""Historical backfill: screen the universe, then compute features.

Screens, in order: age (start date more than 366 days before ``as_of``),
history (at least 365 daily bars up to ``as_of``'s day), recent gaps (at most
one missing day of the last 29).  The kept tickers' whole daily history gets
all 15 indicators; their last 30 bars form the snapshot the daily job starts
from.

The plan has two exchanges: cleaning on (symbol, day) after a map-side
partial aggregate, then one on ``symbol`` shared by both screens (window
counts), the indicator windows and the grouped pandas step.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import DEFAULT_AS_OF, MAX_MISSING_DAYS, MIN_HISTORY_BARS, RECENT_WINDOW_DAYS, SNAPSHOT_BARS, \
    shared_work_dir
from ledgerline.functions.dates import date_literal
from ledgerline.operators.correlation import pair_correlations
from ledgerline.operators.indicators import (
    DEFAULT_PARAMS,
    IndicatorParams,
    compute_indicators,
    rename_features,
    select_indicators,
)
from ledgerline.operators.screens import (
    last_n_bars,
    latest_bar,
    screen_min_history,
    screen_recent_gaps,
    semi_join_tracked_symbols,
)
from ledgerline.operators.universe import filter_mature_coins
from ledgerline.plans.landing import Landing
from ledgerline.plans.universe import refresh_universe
from ledgerline.sinks.tables import overwrite_table, read_table, write_snapshot_csv
from ledgerline.sources.bars import bars_until


@dataclass
class Screened:
    """The universe and bars after each backfill screen."""

    universe: DataFrame
    mature: DataFrame
    tracked: DataFrame
    history: DataFrame
    sound: DataFrame


def screen_universe(universe: DataFrame, bars: DataFrame, as_of: datetime) -> Screened:
    """Apply the three screens in turn."""
    mature = filter_mature_coins(universe, as_of)
    tracked = semi_join_tracked_symbols(bars_until(bars, as_of), mature, "ticker")
    history = screen_min_history(tracked)
    sound = screen_recent_gaps(history, as_of)
    return Screened(universe, mature, tracked, history, sound)


def backfill_features(universe: DataFrame, bars: DataFrame, as_of: datetime,
                      params: IndicatorParams = DEFAULT_PARAMS) -> DataFrame:
    """Feature rows of every kept ticker over its whole daily history."""
    return compute_indicators(screen_universe(universe, bars, as_of).sound, params)


def backfill_snapshot(universe: DataFrame, bars: DataFrame, as_of: datetime, n: int = SNAPSHOT_BARS) -> DataFrame:
    """The last ``n`` bars of every kept ticker, raw bar columns with symbol."""
    return last_n_bars(screen_universe(universe, bars, as_of).sound, n)


def funnel_counts(screened: Screened, features: DataFrame) -> DataFrame:
    """Tickers left after each stage: universe, age, history, gaps, written."""
    def stage(name: str, df: DataFrame, column: str) -> DataFrame:
        return df.agg(F.count_distinct(column).alias("tickers")).select(F.lit(name).alias("stage"), "tickers")

    return (
        stage("universe", screened.universe, "ticker")
        .unionByName(stage("age", screened.mature, "ticker"))
        .unionByName(stage("history", screened.history, "symbol"))
        .unionByName(stage("gaps", screened.sound, "symbol"))
        .unionByName(stage("written", features, "ticker"))
    )


def screening_funnel(universe: DataFrame, bars: DataFrame, as_of: datetime) -> DataFrame:
    """Tickers left after each stage, from one pass over the bars.

    Every bar of a kept ticker becomes a feature row, so as many tickers are written
    as pass the last screen."""
    start = F.date_sub(date_literal(as_of), RECENT_WINDOW_DAYS - 1)
    counts = bars_until(bars, as_of).groupBy(F.col("symbol").alias("ticker")).agg(
        F.count("date").alias("n"), F.count(F.when(F.col("date") >= start, F.lit(1))).alias("recent")
    )
    mature = filter_mature_coins(universe, as_of).select("ticker", F.lit(True).alias("mature"))
    stages = universe.select("ticker").distinct().join(mature.distinct(), "ticker", "left").join(counts, "ticker", "left")
    history = F.col("mature") & (F.col("n") >= MIN_HISTORY_BARS)
    sound = history & (F.lit(RECENT_WINDOW_DAYS) - F.col("recent") <= MAX_MISSING_DAYS)
    passed = {"universe": F.lit(True), "age": F.col("mature"), "history": history, "gaps": sound, "written": sound}
    totals = stages.agg(*[F.count_if(F.coalesce(flag, F.lit(False))).alias(stage) for stage, flag in passed.items()])
    return totals.unpivot([], list(passed), "stage", "tickers")


def screened_returns(universe: DataFrame, bars: DataFrame, as_of: datetime) -> DataFrame:
    """ticker, date and daily_return of every kept ticker, without undefined and infinite returns."""
    sound = screen_universe(universe, bars, as_of).sound
    returns = rename_features(select_indicators(sound, ["others_dr"]))
    return returns.where(F.col("daily_return").isNotNull() & (F.abs("daily_return") < float("inf")))


def return_correlations(universe: DataFrame, bars: DataFrame, as_of: datetime) -> DataFrame:
    """How closely each two kept tickers move together: the correlation of their daily returns."""
    pairs = pair_correlations(screened_returns(universe, bars, as_of), "ticker", "date", "daily_return")
    return pairs.withColumnsRenamed({"a": "ticker_a", "b": "ticker_b"})


def backfill_job(spark: SparkSession, landing_root: str, universe_table: str | None, feature_table: str,
                 snapshot_table: str, as_of: datetime, params: IndicatorParams = DEFAULT_PARAMS) -> dict:
    """Replace the feature table, write the snapshot and report the funnel.

    The screened bars feed three outputs, so they are written once to the
    session's checkpoint folder (lineage cut, executors lost later do not
    force a re-screen) and read back by all three.
    """
    landing = Landing(spark, landing_root)
    if universe_table is None:
        universe = refresh_universe(landing.screener_responses(), landing.profile_responses())
    else:
        from ledgerline import schemas

        universe = read_table(spark, universe_table, schemas.UNIVERSE)
    screened = screen_universe(universe, landing.daily_bars(universe), as_of)
    sound = screened.sound.checkpoint()
    features = compute_indicators(sound, params)
    written = overwrite_table(features, feature_table)
    write_snapshot_csv(last_n_bars(sound, SNAPSHOT_BARS), snapshot_table)
    stored = read_table(spark, feature_table, features.schema)
    funnel = {r["stage"]: r["tickers"] for r in funnel_counts(
        Screened(screened.universe, screened.mature, screened.tracked, screened.history, sound), stored
    ).collect()}
    return {"rows_written": written, "funnel": funnel}


# Runners over a folder of landed tables -------------------------------------------------


def _inputs(spark: SparkSession, root: str):
    """The universe, stored once since several steps use it, and the bars of its tickers."""
    landing = Landing(spark, root)
    universe = refresh_universe(landing.screener_responses(), landing.profile_responses())
    rows = f"{shared_work_dir(spark, 'universe')}/rows"
    universe.write.parquet(rows)
    universe = spark.read.schema(universe.schema).parquet(rows)
    return universe, landing.daily_bars(universe)


def run_backfill_features(spark: SparkSession, root: str) -> DataFrame:
    universe, bars = _inputs(spark, root)
    return backfill_features(universe, bars, DEFAULT_AS_OF)


def run_screening_funnel(spark: SparkSession, root: str) -> DataFrame:
    universe, bars = _inputs(spark, root)
    return screening_funnel(universe, bars, DEFAULT_AS_OF)


def run_return_correlations(spark: SparkSession, root: str) -> DataFrame:
    universe, bars = _inputs(spark, root)
    return return_correlations(universe, bars, DEFAULT_AS_OF)


def run_filter_mature_coins(spark: SparkSession, root: str) -> DataFrame:
    universe, _ = _inputs(spark, root)
    return filter_mature_coins(universe, DEFAULT_AS_OF)


def run_semi_join_tracked_symbols(spark: SparkSession, root: str) -> DataFrame:
    universe, bars = _inputs(spark, root)
    return semi_join_tracked_symbols(bars, filter_mature_coins(universe, DEFAULT_AS_OF), "ticker")


def run_screen_min_history(spark: SparkSession, root: str) -> DataFrame:
    universe, bars = _inputs(spark, root)
    return screen_universe(universe, bars, DEFAULT_AS_OF).history


def run_screen_recent_gaps(spark: SparkSession, root: str) -> DataFrame:
    universe, bars = _inputs(spark, root)
    return screen_universe(universe, bars, DEFAULT_AS_OF).sound


def run_last_n_bars(spark: SparkSession, root: str) -> DataFrame:
    universe, bars = _inputs(spark, root)
    return backfill_snapshot(universe, bars, DEFAULT_AS_OF)


def run_latest_bar(spark: SparkSession, root: str) -> DataFrame:
    universe, bars = _inputs(spark, root)
    return latest_bar(backfill_features(universe, bars, DEFAULT_AS_OF), "ticker")
