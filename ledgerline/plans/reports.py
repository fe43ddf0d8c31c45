"""Reports over the screened universe."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerline.config import DEFAULT_AS_OF
from ledgerline.operators.indicators import add_indicators
from ledgerline.operators.screens import latest_bar
from ledgerline.plans.backfill import _inputs, screen_universe


def screened_latest_vwap(universe: DataFrame, bars: DataFrame, as_of: datetime) -> DataFrame:
    """Per kept ticker: its latest bar on or before ``as_of``'s day with the
    close, the daily return and the 14-bar volume-weighted price computed
    over its whole history.  Both indicators are plain windows, so the report
    runs entirely in Spark's window operator with no Python step."""
    sound = screen_universe(universe, bars, as_of).sound
    slim = sound.select("symbol", "date", "high", "low", "close", "volume")
    latest = latest_bar(add_indicators(slim, ["volume_vwap", "others_dr"]), "symbol")
    return latest.select(
        latest["symbol"].alias("ticker"),
        "date",
        "close",
        latest["others_dr"].alias("daily_return"),
        latest["volume_vwap"].alias("volume_weighted_avg_price"),
    )


def run_screened_latest_vwap(spark: SparkSession, root: str) -> DataFrame:
    universe, bars = _inputs(spark, root)
    return screened_latest_vwap(universe, bars, DEFAULT_AS_OF)
