"""Trades and market index against plain loops.

All tickers, prices, caps and runs are made up for the tests."""

import datetime as dt
import math
import random

import pytest

from ledgerline.plans import backtest, market_index

DAY = dt.date(2024, 1, 1)


def day(k: int) -> dt.date:
    return DAY + dt.timedelta(days=k)


def plain_trades(rows: list[tuple]) -> list[tuple]:
    """Trades of one ticker's rows: date, open, close, macd, signal."""
    def above(row: tuple) -> bool:
        values = row[2:]
        return all(v is not None and math.isfinite(v) for v in values) and row[3] - row[4] > 1e-9 * abs(row[2])

    trades, k = [], 0
    while k < len(rows):
        if not above(rows[k]):
            k += 1
            continue
        end = k
        while end < len(rows) and above(rows[end]):
            end += 1
        if k + 1 < len(rows):
            entry = rows[k + 1]
            closed = end + 1 < len(rows)
            price = rows[end + 1][1] if closed else rows[-1][2]
            trades.append((entry[0], entry[1], rows[end + 1][0] if closed else None, price,
                           100 * (price / entry[1] - 1) if entry[1] else None))
        k = end
    return trades


def test_trades_equal_plain_loops(spark):
    draw, table, expected = random.Random(5), [], {}
    for n in range(40):
        rows = []
        for k in range(draw.choice([1, 2, 3, 30])):
            macd = draw.choice([None, float("nan"), float("inf"), 1.0, 1.0, 1.0, -1.0, -1.0, 1e-12])
            rows.append((day(2 * k), draw.choice([0.0, 5.0, 7.0]), draw.choice([4.0, 6.0]), macd, 0.0))
        table += [(f"T{n}", *row) for row in rows]
        expected |= {(f"T{n}", trade[0]): trade[1:] for trade in plain_trades(rows)}
    schema = "ticker string, date date, open double, close double, trend_macd double, trend_macd_signal double"
    found = backtest.macd_trades(spark.createDataFrame(table, schema).repartition(4)).collect()
    assert len(found) == len(expected) > 40
    for row in found:
        assert tuple(row)[2:] == pytest.approx(expected[row.ticker, row.entry_date]), row


def test_index_equals_plain_loops(spark):
    draw = random.Random(6)
    runs = {3: 1, 4: 1, 2: 6, 9: 15}  # run_id: day; two runs share a day, and ids don't follow days
    caps = {(run, t): draw.choice([None, 0, 10, 500, 7000]) for run in runs for t in "ABCDE" if draw.random() < 0.8}
    returns = {(t, k): draw.choice([None, float("inf"), float("nan"), 3.5, -2.0, -50.0]) for t in "ABCDEF" for k in range(25)}
    expected, level = {}, 100.0
    for k in range(25):
        before = [(d, run) for run, d in runs.items() if d < k]
        run = max(before)[1] if before else None
        held = [(caps[run, t], returns[t, k]) for t in "ABCDEF" if caps.get((run, t))]
        held = [(cap, r) for cap, r in held if r is not None and math.isfinite(r)]
        if held:
            change = sum(cap * r for cap, r in held) / sum(cap for cap, _ in held)
            level *= 1 + change / 100
            expected[day(k)] = (len(held), change, level)
    # One row per day, as run_days leaves it.
    stamps = [(run, dt.datetime(2024, 1, 1 + d, 23, hour, tzinfo=dt.timezone.utc)) for run, d in runs.items() for hour in (5, 50)]
    days = market_index.run_days(spark.createDataFrame(stamps, "run_id long, fetched_at timestamp"))
    assert {(r.run_id, r.day) for r in days.collect()} == {(4, day(1)), (2, day(6)), (9, day(15))}
    found = market_index.market_index(
        spark.createDataFrame([(t, day(k), r) for (t, k), r in returns.items()], "ticker string, date date, daily_return double"),
        spark.createDataFrame([(run, t, cap) for (run, t), cap in caps.items()], "run_id long, ticker string, market_cap long"),
        days,
    ).collect()
    assert len(found) == len(expected) > 10
    for row in found:
        assert tuple(row)[1:] == pytest.approx(expected[row.date]), row
