"""Backfill screens and per-symbol bar bookkeeping.

Each screen is a per-symbol aggregate (partially aggregated before the
shuffle) followed by a semi join of the bars on the symbols that pass.  The
aggregates hold one row per symbol, a small fraction of the bars; Spark's
adaptive execution broadcasts them when their measured size allows and falls
back to a shuffle join otherwise.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.config import MAX_MISSING_DAYS, MIN_HISTORY_BARS, RECENT_WINDOW_DAYS, SNAPSHOT_BARS
from ledgerline.sources.bars import CLEAN_DAILY_BARS_SQL
from ledgerline.functions.dates import calendar_spine, date_literal, day_start, freshness_cutoff, timestamp_literal


def semi_join_tracked_symbols(bars: DataFrame, tracked: DataFrame, column: str = "ticker") -> DataFrame:
    """Bars whose symbol is listed in ``tracked[column]``; repeats in the list
    never repeat a bar."""
    return bars.join(tracked.select(F.col(column).alias("symbol")), "symbol", "left_semi")


def count_bars_per_symbol(bars: DataFrame) -> DataFrame:
    """Number of daily bars of each symbol."""
    return bars.groupBy("symbol").agg(F.count("date").alias("n"))


def screen_min_history(bars: DataFrame, min_bars: int = MIN_HISTORY_BARS) -> DataFrame:
    """Keep every bar of symbols with at least ``min_bars`` daily bars.

    The count is a window over the symbol, not an aggregate joined back: it
    uses the same hash partitioning on ``symbol`` as the indicator windows
    that follow, so screening adds no shuffle.  A symbol holds at most one
    bar per day, which bounds the rows a task buffers for it.
    """
    n = F.count("date").over(Window.partitionBy("symbol"))
    return bars.withColumn("_n", n).where(F.col("_n") >= min_bars).drop("_n")


def _window_bounds(as_of: datetime, days: int):
    end = date_literal(as_of)
    return F.date_sub(end, days - 1), end


def count_missing_days(bars: DataFrame, as_of: datetime, days: int = RECENT_WINDOW_DAYS) -> DataFrame:
    """Per symbol, the days of the ``days``-day window ending on ``as_of``'s
    day that have no bar.  Every symbol is listed, so one with no recent bar
    scores ``days``.  Daily bars hold one row per symbol and day, so a plain
    conditional count (no distinct) counts the covered days."""
    start, end = _window_bounds(as_of, days)
    in_window = F.col("date").between(start, end)
    seen = F.count(F.when(in_window, F.lit(1)))
    return bars.groupBy("symbol").agg((F.lit(days) - seen).cast("long").alias("missing"))


def missing_calendar_days(bars: DataFrame, as_of: datetime, days: int = RECENT_WINDOW_DAYS) -> DataFrame:
    """Per symbol, each day of the recent window without a bar.

    The calendar has ``days`` entries, a fixed bound, so each symbol expands
    to at most that many candidate days before the anti join with its bars.
    """
    start, end = _window_bounds(as_of, days)
    symbols = bars.select("symbol").distinct()
    spine = symbols.select("symbol", F.explode(calendar_spine(end, days)).alias("date"))
    observed = bars.where(F.col("date").between(start, end)).select("symbol", "date")
    return spine.join(observed, ["symbol", "date"], "left_anti")


def screen_recent_gaps(bars: DataFrame, as_of: datetime, days: int = RECENT_WINDOW_DAYS,
                       max_missing: int = MAX_MISSING_DAYS) -> DataFrame:
    """Keep every bar of symbols missing at most ``max_missing`` recent days.
    Like :func:`screen_min_history` this is a window over the symbol, so it
    shares the indicator windows' partitioning."""
    start, end = _window_bounds(as_of, days)
    seen = F.count(F.when(F.col("date").between(start, end), F.lit(1))).over(Window.partitionBy("symbol"))
    return bars.withColumn("_missing", F.lit(days) - seen).where(F.col("_missing") <= max_missing).drop("_missing")


def order_bars_by_date(bars: DataFrame) -> DataFrame:
    """Number each symbol's bars 1, 2, ... in date order."""
    w = Window.partitionBy("symbol").orderBy("date")
    return bars.select("symbol", "date", F.row_number().over(w).cast("int").alias("seq"))


def last_n_bars(bars: DataFrame, n: int = SNAPSHOT_BARS, key: str = "symbol") -> DataFrame:
    """The ``n`` latest bars of each key (all of them when it has fewer).
    Spark plans this as a per-group limit before the window, so at most ``n``
    rows per key and partition cross the shuffle."""
    w = Window.partitionBy(key).orderBy(F.col("date").desc())
    return bars.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def latest_bar(df: DataFrame, key: str = "ticker") -> DataFrame:
    """Each key's newest row."""
    return last_n_bars(df, 1, key)


def max_snapshot_date(snapshot: DataFrame) -> DataFrame:
    """One row: the latest date over the whole snapshot (NULL when empty)."""
    return snapshot.agg(F.max("date").alias("latest_date"))


def distinct_symbols(snapshot: DataFrame) -> DataFrame:
    """The symbols a snapshot tracks."""
    return snapshot.select("symbol").distinct()


def snapshot_is_fresh(snapshot: DataFrame, as_of: datetime) -> DataFrame:
    """One row: the snapshot's latest date, the freshness cutoff, and whether
    midnight of that date is at or after the cutoff (then the run is skipped).
    An empty snapshot is never fresh."""
    cutoff = freshness_cutoff(timestamp_literal(as_of))
    latest = max_snapshot_date(snapshot)
    return latest.select(
        "latest_date",
        cutoff.alias("cutoff"),
        F.coalesce(day_start(F.col("latest_date")) >= cutoff, F.lit(False)).alias("is_fresh"),
    )


# Reference SQL (DuckDB) at the dataset's evaluation day, 2024-01-30.

BARS_PER_SYMBOL_SQL = f"""
SELECT symbol, count(date) AS n FROM ({CLEAN_DAILY_BARS_SQL}) bars
WHERE date <= DATE '2024-01-30' GROUP BY symbol
"""

MISSING_DAY_COUNTS_SQL = f"""
SELECT symbol,
       29 - count(CASE WHEN date BETWEEN DATE '2024-01-02' AND DATE '2024-01-30' THEN 1 END) AS missing
FROM ({CLEAN_DAILY_BARS_SQL}) bars GROUP BY symbol
"""

MISSING_CALENDAR_DAYS_SQL = f"""
WITH bars AS ({CLEAN_DAILY_BARS_SQL}),
days AS (SELECT CAST(unnest(generate_series(DATE '2024-01-02', DATE '2024-01-30', INTERVAL 1 DAY)) AS DATE) AS date)
SELECT s.symbol, d.date
FROM (SELECT DISTINCT symbol FROM bars) s CROSS JOIN days d
WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.symbol = s.symbol AND b.date = d.date)
"""

BAR_SEQUENCE_SQL = f"""
SELECT symbol, date, CAST(row_number() OVER (PARTITION BY symbol ORDER BY date) AS INTEGER) AS seq
FROM ({CLEAN_DAILY_BARS_SQL}) bars
"""
