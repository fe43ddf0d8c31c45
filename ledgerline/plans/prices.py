"""Runners of the bar-level steps over a folder of landed tables.

Each runner reads the landed bars, cleans them to one bar per symbol and
day, and applies one step with the dataset's evaluation time as ``as_of``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import DEFAULT_AS_OF, RECENT_WINDOW_DAYS, shift_days, utc_date
from ledgerline.functions.dates import calendar_spine, freshness_cutoff, utc_day
from ledgerline.operators import indicators as ind
from ledgerline.operators.screens import (
    count_bars_per_symbol,
    count_missing_days,
    missing_calendar_days,
    order_bars_by_date,
)
from ledgerline.plans.landing import Landing
from ledgerline.sources.bars import bars_until, normalize_bar_date, scan_price_history


def run_clean_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).daily_bars()


def run_normalize_bar_date(spark: SparkSession, root: str) -> DataFrame:
    return normalize_bar_date(Landing(spark, root).price_bars())


def run_scan_price_history(spark: SparkSession, root: str) -> DataFrame:
    # No month is longer than 31 days; older landed rows are not even read.
    since = utc_date(shift_days(DEFAULT_AS_OF, -31))
    return scan_price_history(Landing(spark, root).daily_bars(since=since), DEFAULT_AS_OF, "1mo")


def run_count_bars_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    return count_bars_per_symbol(bars_until(Landing(spark, root).daily_bars(), DEFAULT_AS_OF))


def run_count_missing_days(spark: SparkSession, root: str) -> DataFrame:
    return count_missing_days(Landing(spark, root).daily_bars(), DEFAULT_AS_OF)


def run_missing_calendar_days(spark: SparkSession, root: str) -> DataFrame:
    return missing_calendar_days(Landing(spark, root).daily_bars(), DEFAULT_AS_OF)


def run_order_bars_by_date(spark: SparkSession, root: str) -> DataFrame:
    return order_bars_by_date(Landing(spark, root).daily_bars())


def run_compute_indicators(spark: SparkSession, root: str) -> DataFrame:
    return ind.compute_indicators(Landing(spark, root).daily_bars())


def run_select_indicators(spark: SparkSession, root: str) -> DataFrame:
    return ind.select_indicators(Landing(spark, root).daily_bars())


def run_rename_features(spark: SparkSession, root: str) -> DataFrame:
    return ind.rename_features(ind.select_indicators(Landing(spark, root).daily_bars()))


def run_freshness_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """For every time a fetch ran, the time a snapshot must reach to count as current then."""
    runs = Landing(spark, root).price_bars().select(F.col("fetched_at").alias("run_at")).distinct()
    return runs.select("run_at", freshness_cutoff(F.col("run_at")).alias("cutoff"))


def run_calendar_spine(spark: SparkSession, root: str) -> DataFrame:
    """For every day a fetch ran, the days the recent-gaps screen expects bars for."""
    days = Landing(spark, root).price_bars().select(utc_day(F.col("fetched_at")).alias("run_day")).distinct()
    return days.select("run_day", F.explode(calendar_spine(F.col("run_day"), RECENT_WINDOW_DAYS)).alias("date"))


def _single(name: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return ind.select_indicators(Landing(spark, root).daily_bars(), [name]).withColumnRenamed(
            name, ind.STORED_NAMES.get(name, name)
        )

    run.__name__ = f"run_{name}"
    run.__doc__ = f"Symbol, date and the {ind.STORED_NAMES.get(name, name)} indicator of every daily bar."
    return run


run_on_balance_volume = _single("volume_obv")
run_volume_weighted_price = _single("volume_vwap")
run_money_flow_index = _single("volume_mfi")
run_average_true_range = _single("volatility_atr")
run_bollinger_width = _single("volatility_bbw")
run_macd = _single("trend_macd")
run_macd_signal = _single("trend_macd_signal")
run_ema_fast = _single("trend_ema_fast")
run_ema_slow = _single("trend_ema_slow")
run_average_directional_index = _single("trend_adx")
run_relative_strength_index = _single("momentum_rsi")
run_stochastic_oscillator = _single("momentum_stoch")
run_rate_of_change = _single("momentum_roc")
run_awesome_oscillator = _single("momentum_ao")
run_daily_return = _single("others_dr")
