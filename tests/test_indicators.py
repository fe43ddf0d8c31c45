"""Indicator values on hand-built series."""

import datetime as dt
import math

import numpy as np
import pytest

from ledgerline.operators.indicators import (
    ALL_INDICATORS,
    FEATURE_COLUMNS,
    compute_indicators,
    rename_features,
    select_indicators,
)

SCHEMA = "symbol string, date date, open double, high double, low double, close double, adjclose double, volume double"

# Values at row 40 of the golden series, from the published formulas.
GOLDEN_ROW_40 = {
    "volume_on_balance": (1, -12240.000000),
    "volume_weighted_avg_price": (14, 122.042536),
    "volume_money_flow_index": (14, 36.760157),
    "volatility_avg_true_range": (10, 6.447879),
    "volatility_bollinger_bands_width": (20, 15.104161),
    "trend_macd": (26, 3.304504),
    "trend_macd_signal": (34, 3.023076),
    "trend_ema_fast": (12, 122.691326),
    "trend_ema_slow": (26, 119.386822),
    "trend_avg_directional_index": (28, 9.019269),
    "relative_strength_index": (14, 54.783443),
    "momentum_stochastic_oscillator": (14, 71.875000),
    "momentum_rate_of_change": (13, 1.626016),
    "momentum_awesome_oscillator": (34, 8.600000),
    "daily_return": (2, -2.723735),
}


def golden_rows(symbol="GOLD", n=40, start=dt.date(2024, 1, 1)):
    rows = []
    for i in range(1, n + 1):
        c = 100 + (7 * i % 11) + i / 2
        rows.append((symbol, start + dt.timedelta(days=i - 1), c, c + 1 + (i % 3), c - 1 - (i % 2), c, c, 1000.0 + 10 * i))
    return rows


def by_date(df):
    return [r.asDict() for r in df.orderBy("date").collect()]


def test_golden_series(spark):
    rows = by_date(compute_indicators(spark.createDataFrame(golden_rows(), SCHEMA)))
    for column, (first, value) in GOLDEN_ROW_40.items():
        values = [r[column] for r in rows]
        assert next(i + 1 for i, v in enumerate(values) if v is not None) == first, column
        assert all(v is not None for v in values[first - 1:]), column
        assert values[-1] == pytest.approx(value, abs=5e-7), column


def test_row_order_and_partitioning_do_not_matter(spark):
    rows = golden_rows("A") + golden_rows("B", 35)
    shuffled = list(reversed(rows))
    one = spark.createDataFrame(rows, SCHEMA)
    other = spark.createDataFrame(shuffled, SCHEMA).repartition(5)
    a = sorted(compute_indicators(one).collect())
    b = sorted(compute_indicators(other).collect())
    assert a == b


def test_appending_later_bars_keeps_earlier_rows(spark):
    short = by_date(compute_indicators(spark.createDataFrame(golden_rows(n=30), SCHEMA)))
    long = by_date(compute_indicators(spark.createDataFrame(golden_rows(n=40), SCHEMA)))
    assert long[:30] == short


def test_edge_series(spark):
    # A constant price with zero volume, a zero close, and a single bar.
    flat = [("FLAT", dt.date(2024, 1, 1) + dt.timedelta(days=i), 5.0, 5.0, 5.0, 5.0, None, 0.0) for i in range(40)]
    zero = [("ZERO", dt.date(2024, 1, 1) + dt.timedelta(days=i), 1.0, 2.0, 0.0, 0.0 if i == 5 else 1.0, 1.0, 10.0)
            for i in range(20)]
    single = [("ONE", dt.date(2024, 1, 1), 1.0, 2.0, 0.5, 1.5, 1.5, 3.0)]
    out = compute_indicators(spark.createDataFrame(flat + zero + single, SCHEMA))
    rows = {(r.ticker, r.date): r for r in out.collect()}
    last_flat = rows[("FLAT", dt.date(2024, 2, 9))]
    assert last_flat.volume_weighted_avg_price is None  # volume sum is 0
    assert last_flat.volume_money_flow_index is None  # no flow either way
    assert last_flat.momentum_stochastic_oscillator is None  # high == low
    assert last_flat.relative_strength_index == 100.0  # no losses
    assert last_flat.volatility_bollinger_bands_width == 0.0
    assert last_flat.trend_avg_directional_index == 0.0
    after_zero = rows[("ZERO", dt.date(2024, 1, 7))]
    assert after_zero.daily_return is None  # previous close is 0
    one = rows[("ONE", dt.date(2024, 1, 1))]
    assert one.volume_on_balance == 3.0
    assert all(getattr(one, c) is None for c in FEATURE_COLUMNS if c != "volume_on_balance")


def test_bounded_indicators_stay_in_range(spark):
    rng = np.random.default_rng(7)
    rows = []
    for s in range(3):
        close = 50 * np.exp(np.cumsum(rng.normal(0, 0.03, 200)))
        for i, c in enumerate(close):
            hi, lo = c + abs(rng.normal(0, 1)), c - abs(rng.normal(0, 1))
            c, hi, lo = float(c), float(hi), float(lo)
            rows.append((f"S{s}", dt.date(2023, 1, 1) + dt.timedelta(days=i), c, hi, lo, c, c, float(rng.integers(0, 1000))))
    out = compute_indicators(spark.createDataFrame(rows, SCHEMA)).collect()
    for r in out:
        for col in ("volume_money_flow_index", "relative_strength_index", "momentum_stochastic_oscillator",
                    "trend_avg_directional_index"):
            v = getattr(r, col)
            assert v is None or -1e-9 <= v <= 100 + 1e-9, (col, v)
        assert r.volatility_avg_true_range is None or r.volatility_avg_true_range >= 0


def test_obv_moves_by_volume(spark):
    rows = by_date(compute_indicators(spark.createDataFrame(golden_rows(), SCHEMA)))
    for prev, cur in zip(rows, rows[1:]):
        assert math.isclose(abs(cur["volume_on_balance"] - prev["volume_on_balance"]), cur["volume"])


def test_selection_and_renaming(spark):
    df = spark.createDataFrame(golden_rows(), SCHEMA)
    chosen = select_indicators(df, ["momentum_rsi", "others_dr"])
    assert chosen.columns == ["symbol", "date", "momentum_rsi", "others_dr"]
    everything = select_indicators(df)
    assert everything.columns == ["symbol", "date", *ALL_INDICATORS]
    assert rename_features(everything).columns == ["ticker", "date", *FEATURE_COLUMNS]
