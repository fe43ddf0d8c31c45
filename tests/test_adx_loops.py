"""ADX on landed bars against plain Python loops over its definition."""

import math
import os

from ledgerline.plans import prices


def adx_loop(highs, lows, n=14):
    plus, minus = [], []
    for i in range(1, len(highs)):
        up, down = highs[i] - highs[i - 1], lows[i - 1] - lows[i]
        plus.append(up if up > down and up > 0 else 0.0)
        minus.append(down if down > up and down > 0 else 0.0)

    def wilder(xs):
        out = [None] * len(xs)
        if len(xs) < n:
            return out
        y = sum(xs[:n]) / n
        out[n - 1] = y
        for k in range(n, len(xs)):
            y = y + (xs[k] - y) / n
            out[k] = y
        return out

    p, m = wilder(plus), wilder(minus)
    dx = [None if a is None else (0.0 if a + b == 0 else 100 * abs(a - b) / (a + b)) for a, b in zip(p, m)]
    values = wilder([v for v in dx if v is not None])
    result = [None] * len(highs)
    first_dx = next((i for i, v in enumerate(dx) if v is not None), None)
    if first_dx is not None:
        for k, v in enumerate(values):
            result[first_dx + 1 + k] = v
    return result


def test_adx_matches_loops(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    bars = prices.run_clean_daily_bars(spark, data_dir).collect()
    adx = {(r.symbol, r.date): r.trend_avg_directional_index
           for r in prices.run_average_directional_index(spark, data_dir).collect()}
    series = {}
    for b in sorted(bars, key=lambda b: (b.symbol, b.date)):
        series.setdefault(b.symbol, []).append(b)
    for symbol, rows in series.items():
        expected = adx_loop([r.high for r in rows], [r.low for r in rows])
        for r, e in zip(rows, expected):
            got = adx[(symbol, r.date)]
            assert (got is None) == (e is None), (symbol, r.date)
            if e is not None:
                assert math.isclose(got, e, rel_tol=1e-9, abs_tol=1e-9), (symbol, r.date, got, e)
