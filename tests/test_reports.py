"""Universe history, correlations, funnel and comparisons against plain versions.

All tickers, prices and responses are made up for the tests, unless read from the landed tables."""

import datetime as dt
import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.config import DEFAULT_AS_OF, DEFAULT_SCREEN, NO_FUNDAMENTALS_TEXT, UTC
from ledgerline.operators.compare import table_differences
from ledgerline.operators.correlation import pair_correlations
from ledgerline.plans import backfill, universe


def test_universe_history_equals_a_refresh_after_every_run(spark):
    runs = {1: "ABCD", 2: "BACE", 4: "BCXA", 5: "", 7: "ABDC", 9: "ACEB"}
    failed = {(2, "C"), (4, "X")}
    quotes, profiles = [], []
    for run, tickers in runs.items():
        at = dt.datetime(2024, 1, run, tzinfo=UTC)
        page = {"start": 0, "quotes": [{"symbol": t, "longName": t} for t in tickers]}
        quotes.append((run, run, DEFAULT_SCREEN, at, json.dumps({DEFAULT_SCREEN: page if tickers else "busy"})))
        answers = {t: NO_FUNDAMENTALS_TEXT if (run, t) in failed else {"startDate": "2020-01-01", "description": ""} for t in tickers}
        profiles.append((run, run, at, json.dumps(answers)))
    screener = spark.createDataFrame(quotes, schemas.SCREENER_RESPONSES)
    answers = spark.createDataFrame(profiles, schemas.PROFILE_RESPONSES)
    held = {}
    for run in (r for r, tickers in runs.items() if tickers):
        until = F.col("run_id") <= run
        held[run] = {r.ticker for r in universe.refresh_universe(screener.where(until), answers.where(until), n=3).collect()}
    expected, order = set(), sorted(held)
    for ticker in set().union(*held.values()):
        start = None
        for run in [*order, None]:
            inside = run is not None and ticker in held[run]
            if inside and start is None:
                start = run
            elif not inside and start is not None:
                expected.add((ticker, start, run))
                start = None
    found = [tuple(r) for r in universe.universe_history(screener, answers, n=3).collect()]
    assert set(found) == expected and len(found) == len(expected)
    assert {("A", 1, 4), ("A", 7, None), ("C", 1, 2), ("C", 4, 7)} <= expected


def test_latest_stretches_are_the_universe(spark, small_dir):
    history = universe.run_universe_history(spark, small_dir)
    now = [r.ticker for r in universe.run_refresh_universe(spark, small_dir).collect()]
    assert sorted(r.ticker for r in history.where("left_run IS NULL").collect()) == sorted(now)


def test_correlations_equal_plain_loops(spark):
    chosen = random.Random(4)
    series = {name: {d: chosen.gauss(0, 3) for d in range(60) if chosen.random() < 0.7} for name in ("é", "Z", "a", "b")}
    series |= {"level": {d: 0.1 for d in range(40)}, "once": {3: 1.0}, "twice": {3: 1.0, 4: 2.5}, "late": {90: 1.0, 91: 2.0}, "twin": series["a"]}
    rows = [(name, dt.date(2024, 1, 1) + dt.timedelta(days=d), x) for name, days in series.items() for d, x in days.items()]
    found = pair_correlations(spark.createDataFrame(rows, "name string, day date, x double").repartition(5), "name", "day", "x")
    found = {(r.a, r.b): (r.days, r.correlation) for r in found.collect()}
    expected = {}
    for a in series:
        for b in series:
            days = sorted(series[a].keys() & series[b].keys())
            if a < b and len(days) >= 2:
                x, y = ([side[d] for d in days] for side in (series[a], series[b]))
                constant = len(set(x)) == 1 or len(set(y)) == 1
                expected[a, b] = (len(days), None if constant else np.corrcoef(x, y)[0, 1])
    assert found.keys() == expected.keys()
    for pair, (days, correlation) in expected.items():
        assert found[pair][0] == days
        assert found[pair][1] is correlation is None or found[pair][1] == pytest.approx(correlation, abs=1e-9), pair


def test_funnel_counts_each_screen(spark, small_dir):
    tickers, bars = backfill._inputs(spark, small_dir)
    screened = backfill.screen_universe(tickers, bars, DEFAULT_AS_OF)
    expected = backfill.funnel_counts(screened, backfill.backfill_features(tickers, bars, DEFAULT_AS_OF))
    found = backfill.run_screening_funnel(spark, small_dir)
    assert found.columns == expected.columns
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))


def test_differences_name_column_and_side(spark):
    schema = "k int, x double, s string"
    left = spark.createDataFrame([(1, 1.0, "a"), (2, 2.0, None), (3, 3.0, "c"), (5, None, "e")], schema)
    right = spark.createDataFrame([(1, 1.0 + 1e-12, "a"), (2, 2.5, "b"), (4, 4.0, "d"), (5, None, "e")], schema)
    found = sorted(map(tuple, table_differences(left, right, ["k"]).collect()), key=str)
    assert found == [(2, "s", None, "b", None), (2, "x", "2.0", "2.5", None), (3, None, None, None, "right"), (4, None, None, None, "left")]
    assert table_differences(left, left, ["k"]).count() == 0
