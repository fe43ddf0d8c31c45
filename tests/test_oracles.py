"""Spark queries against DuckDB reference SQL over the sf0.01 tables."""

import os

import pytest

from ledgerline.operators import indicators as ind
from ledgerline.operators import news as news_ops
from ledgerline.operators import screens
from ledgerline.plans import news, prices
from ledgerline.sources import bars, listing, store
from tests.oracle import assert_same_rows

CASES = [
    ("clean_daily_bars", prices.run_clean_daily_bars, bars.CLEAN_DAILY_BARS_SQL, ["symbol", "date"]),
    ("normalize_bar_date", prices.run_normalize_bar_date, bars.NORMALIZE_BAR_DATE_SQL, None),
    ("scan_price_history", prices.run_scan_price_history, bars.PRICE_HISTORY_MONTH_SQL, ["symbol", "date"]),
    ("count_bars_per_symbol", prices.run_count_bars_per_symbol, screens.BARS_PER_SYMBOL_SQL, ["symbol"]),
    ("count_missing_days", prices.run_count_missing_days, screens.MISSING_DAY_COUNTS_SQL, ["symbol"]),
    ("missing_calendar_days", prices.run_missing_calendar_days, screens.MISSING_CALENDAR_DAYS_SQL, ["symbol", "date"]),
    ("order_bars_by_date", prices.run_order_bars_by_date, screens.BAR_SEQUENCE_SQL, ["symbol", "date"]),
    ("ind_obv", prices.run_on_balance_volume, ind.ON_BALANCE_VOLUME_SQL, ["symbol", "date"]),
    ("ind_vwap", prices.run_volume_weighted_price, ind.VOLUME_WEIGHTED_PRICE_SQL, ["symbol", "date"]),
    ("ind_mfi", prices.run_money_flow_index, ind.MONEY_FLOW_INDEX_SQL, ["symbol", "date"]),
    ("ind_bollinger_width", prices.run_bollinger_width, ind.BOLLINGER_WIDTH_SQL, ["symbol", "date"]),
    ("ind_stochastic", prices.run_stochastic_oscillator, ind.STOCHASTIC_OSCILLATOR_SQL, ["symbol", "date"]),
    ("ind_roc", prices.run_rate_of_change, ind.RATE_OF_CHANGE_SQL, ["symbol", "date"]),
    ("ind_awesome", prices.run_awesome_oscillator, ind.AWESOME_OSCILLATOR_SQL, ["symbol", "date"]),
    ("ind_daily_return", prices.run_daily_return, ind.DAILY_RETURN_SQL, ["symbol", "date"]),
    ("ind_ema_fast", prices.run_ema_fast, ind.EMA_FAST_SQL, ["symbol", "date"]),
    ("ind_ema_slow", prices.run_ema_slow, ind.EMA_SLOW_SQL, ["symbol", "date"]),
    ("ind_macd", prices.run_macd, ind.MACD_SQL, ["symbol", "date"]),
    ("ind_macd_signal", prices.run_macd_signal, ind.MACD_SIGNAL_SQL, ["symbol", "date"]),
    ("ind_rsi", prices.run_relative_strength_index, ind.RELATIVE_STRENGTH_INDEX_SQL, ["symbol", "date"]),
    ("ind_atr", prices.run_average_true_range, ind.AVERAGE_TRUE_RANGE_SQL, ["symbol", "date"]),
    ("news_high_water_mark", news.run_news_high_water_mark, news_ops.HIGH_WATER_MARK_SQL, None),
    ("scan_news_store", news.run_scan_news_store, store.NEWS_STORE_SQL, ["_id"]),
    ("scan_listing_pages", news.run_scan_listing_pages, listing.CRAWLED_CAPTURES_SQL, ["page_id"]),
]


@pytest.mark.parametrize("name,run,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, name, run, sql, key):
    data_dir = os.path.join(data_root, "sf0.01")
    assert_same_rows(run(spark, data_dir), sql, data_dir, key, rel=1e-7)
