"""Daily update: keep the feature table current from the rolling snapshot.

If the snapshot is already current (see
:func:`ledgerline.operators.screens.snapshot_is_fresh`) nothing runs.
Otherwise the snapshot's tickers are recomputed over their whole clean
history and only feature rows whose (ticker, date) is not stored yet are
appended, so stored rows plus the appended ones equal a full recompute and a
rerun appends nothing.  The snapshot then rolls forward to the last 30 bars.

``lookback="1mo"`` with ``latest_only=True`` reproduces the original daily
job instead: indicators over the last month of bars only, and only each
ticker's newest row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerline.config import SNAPSHOT_BARS
from ledgerline.functions.dates import date_literal
from ledgerline.operators.compare import table_differences
from ledgerline.operators.indicators import DEFAULT_PARAMS, IndicatorParams, compute_indicators
from ledgerline.operators.screens import distinct_symbols, last_n_bars, latest_bar, semi_join_tracked_symbols, \
    snapshot_is_fresh
from ledgerline.plans.landing import Landing
from ledgerline.sinks.tables import append_new_keys, read_snapshot_csv, write_snapshot_csv
from ledgerline.sources.bars import scan_price_history


def tracked_bars(snapshot: DataFrame, bars: DataFrame, as_of: datetime, lookback: str = "max") -> DataFrame:
    """Clean bars of the snapshot's symbols over the look-back period."""
    history = scan_price_history(bars, as_of, lookback)
    return semi_join_tracked_symbols(history, distinct_symbols(snapshot), "symbol")


def daily_update(snapshot: DataFrame, stored_features: DataFrame, bars: DataFrame, as_of: datetime,
                 lookback: str = "max", latest_only: bool = False,
                 params: IndicatorParams = DEFAULT_PARAMS) -> DataFrame:
    """Feature rows to append: empty when the snapshot is fresh, otherwise
    the recomputed rows of the snapshot's tickers not stored yet.  The
    freshness flag is a one-row scalar subquery, so the whole update stays
    one lazy plan."""
    features = compute_indicators(tracked_bars(snapshot, bars, as_of, lookback), params)
    if latest_only:
        features = latest_bar(features, "ticker")
    stale = ~snapshot_is_fresh(snapshot, as_of).select("is_fresh").scalar()
    unseen = features.join(stored_features.select("ticker", "date"), ["ticker", "date"], "left_anti")
    return unseen.where(stale)


def rolled_snapshot(snapshot: DataFrame, bars: DataFrame, as_of: datetime, n: int = SNAPSHOT_BARS) -> DataFrame:
    """The next snapshot: the last ``n`` clean bars of each tracked symbol."""
    return last_n_bars(tracked_bars(snapshot, bars, as_of), n)


def differences_from_backfill(stored: DataFrame, bars: DataFrame, as_of: datetime) -> DataFrame:
    """Where a feature table that was updated day by day differs from indicators
    computed at once, over all clean bars of its tickers up to ``as_of``'s day."""
    tracked = semi_join_tracked_symbols(scan_price_history(bars, as_of), stored.select("ticker").distinct(), "ticker")
    at_once = compute_indicators(tracked)
    return table_differences(stored.select(*at_once.columns), at_once, ["ticker", "date"])


def daily_update_job(spark: SparkSession, landing_root: str, feature_table: str, snapshot_table: str,
                     as_of: datetime, lookback: str = "max", latest_only: bool = False,
                     with_day: bool = False) -> dict:
    """Freshness check first; when stale append unseen rows, then roll the
    snapshot.  Returns the number of rows appended (None when skipped).  For a
    table that records when each row was stored, ``with_day`` adds the day of
    the run as ``written_on``."""
    snapshot = read_snapshot_csv(spark, snapshot_table)
    if snapshot_is_fresh(snapshot, as_of).first()["is_fresh"]:
        return {"skipped": True, "rows_appended": None}
    landing = Landing(spark, landing_root)
    bars = landing.daily_bars(snapshot, "symbol")
    features = compute_indicators(tracked_bars(snapshot, bars, as_of, lookback))
    if latest_only:
        features = latest_bar(features, "ticker")
    if with_day:
        features = features.withColumn("written_on", date_literal(as_of))
    appended = append_new_keys(features, feature_table, ["ticker", "date"])
    # The new snapshot is computed from the old one: write it completely
    # before the manifest switches, which write_snapshot_csv guarantees.
    write_snapshot_csv(rolled_snapshot(snapshot, bars, as_of).checkpoint(), snapshot_table)
    return {"skipped": False, "rows_appended": appended}
