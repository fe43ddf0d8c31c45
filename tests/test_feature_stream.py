"""The feature stream with late and revised bars.  All prices are made up for the tests."""

import datetime as dt
import random
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.config import UTC
from ledgerline.operators.indicators import compute_indicators
from ledgerline.sources.bars import clean_daily_bars
from ledgerline.streaming.features import FeatureStream, start_feature_stream

FIRST_DAY = dt.datetime(2023, 6, 1, tzinfo=UTC)


def fetch(number: int, symbol: str, days, changed: dict | None = None):
    """Rows of one fetch; ``changed`` maps a day's number to other column values."""
    rows = []
    for day in days:
        price = random.Random(f"{symbol}{day}").uniform(5, 9)
        bar = {"open": price, "high": price + 1, "low": price - 1, "close": price + 0.5, "adjclose": price + 0.5, "volume": 100.0 + day}
        bar |= (changed or {}).get(day, {})
        at = FIRST_DAY + dt.timedelta(days=day)
        rows.append((number, FIRST_DAY + dt.timedelta(days=300, hours=number), "max", symbol, at, *bar.values()))
    return rows


@pytest.fixture(scope="module")
def streamed(spark):
    """Two batches with a restart between them: the job, the landed rows and the first batch's number."""
    first = fetch(1, "A", [d for d in range(120) if d != 90]) + fetch(1, "B", range(80)) + fetch(1, "SHORT", range(20))
    second = [
        *fetch(2, "A", range(122), {50: {"adjclose": None}, 100: {"close": 7.25}}),
        *fetch(2, "A", [100], {100: {"close": 7.25}}),
        *fetch(2, "B", range(40, 82)), *fetch(2, "SHORT", range(21), {3: {"volume": 7.0}}), *fetch(2, "NEW", range(60)),
        *fetch(0, "B", [10], {10: {"close": 1.0}}),
    ]
    work, landed = (tempfile.mkdtemp(prefix=f"{name}-", dir=spark.conf.get("spark.checkpoint.dir")) for name in ("stream", "landed"))
    before = None
    for rows in (first, second):
        spark.createDataFrame(rows, schemas.PRICE_BARS).write.mode("append").parquet(landed)
        before = None if before is None else job.last_batch()
        query, job = start_feature_stream(spark, landed, work)
        query.awaitTermination()
        before = job.last_batch() if before is None else before
    return job, spark.createDataFrame(first + second, schemas.PRICE_BARS), before


def assert_close(found, expected):
    found, expected = (sorted(map(tuple, rows), key=lambda r: r[:2]) for rows in (found, expected))
    assert [r[:2] for r in found] == [r[:2] for r in expected]
    for a, b in zip(found, expected, strict=True):
        for x, y in zip(a[2:], b[2:], strict=True):
            assert (x is y is None) or (None not in (x, y) and x == pytest.approx(y, rel=1e-9, abs=1e-9)), (a, b)


def test_features_equal_one_computation(streamed):
    job, landed, _ = streamed
    assert_close(job.features().collect(), compute_indicators(clean_daily_bars(landed)).collect())


def test_corrections_start_at_the_first_revised_day(streamed):
    job, landed, before = streamed
    corrected = job.corrections(before)
    everything = compute_indicators(clean_daily_bars(landed))
    start = {"A": 90, "SHORT": 3}
    day = F.datediff("date", F.lit(FIRST_DAY.date()))
    expected = everything.where(" OR ".join(f"(ticker = '{t}' AND date >= date_add(DATE '{FIRST_DAY:%Y-%m-%d}', {n}))" for t, n in start.items()))
    assert_close(corrected.drop("revised").collect(), expected.collect())
    revised = corrected.where("revised").select("ticker", day.alias("day")).collect()
    assert sorted(map(tuple, revised)) == [("A", 90), ("A", 100), ("SHORT", 3)]


def test_unchanged_rows_are_not_written_again(spark, streamed):
    job, _, before = streamed
    day = F.datediff("date", F.lit(FIRST_DAY.date()))
    written = spark.read.parquet(f"{job.root}/indicators").where(F.col("batch") > before)
    found = {r.symbol: (r.first, r.rows) for r in written.groupBy("symbol").agg(F.min(day).alias("first"), F.count("*").alias("rows")).collect()}
    assert found == {"A": (90, 32), "B": (80, 2), "SHORT": (3, 18), "NEW": (0, 60)}


def test_repeated_batch_changes_nothing(spark, streamed):
    job, landed, before = streamed
    again = landed.where((F.col("fetch_id") == 2) | (F.col("fetch_id") == 0))
    job.process(again, job.last_batch())
    assert_close(job.features().collect(), compute_indicators(clean_daily_bars(landed)).collect())
    assert job.corrections(before).where("revised").count() == 3


def test_snapshot_holds_the_last_bars(streamed):
    job, *_ = streamed
    counts = {r.symbol: (r["count"], r.last) for r in job.snapshot().groupBy("symbol").agg(F.count("*").alias("count"), F.max("date").alias("last")).collect()}
    assert counts["A"] == (30, (FIRST_DAY + dt.timedelta(days=121)).date()) and counts["SHORT"][0] == 21


def test_reading_the_table_moves_no_feature_rows(spark, capsys):
    job = FeatureStream(spark, tempfile.mkdtemp(prefix="stream-", dir=spark.conf.get("spark.checkpoint.dir")))
    job.process(spark.createDataFrame(fetch(1, "A", range(70)), schemas.PRICE_BARS), 0)
    features = job.features()
    assert features.count() == 70
    capsys.readouterr()
    features.explain("formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*?)\]", capsys.readouterr().out)
    assert {re.sub(r"#\d+L?", "", column) for columns in moved for column in columns.split(", ")} <= {"symbol", "batch", "since"}


def test_few_rows_hold_inner_smoothers(spark, streamed):
    job, *_ = streamed
    stored = spark.read.parquet(f"{job.root}/indicators").where("symbol = 'NEW'")
    assert stored.where("smoothed_gain IS NOT NULL").count() == 3 and stored.count() == 60


def test_stale_fetch_after_an_unchanged_newer_one(spark):
    """The newest fetch counts, also if it repeated the prices known before it."""
    job = FeatureStream(spark, tempfile.mkdtemp(prefix="stream-", dir=spark.conf.get("spark.checkpoint.dir")))
    batches = [fetch(1, "A", range(90)), fetch(5, "A", range(90), {7: {"adjclose": 3.0}}), fetch(3, "A", [20], {20: {"close": 1.0}}),
               fetch(6, "A", range(80, 92), {85: {"close": 6.5}})]
    for number, rows in enumerate(batches):
        job.process(spark.createDataFrame(rows, schemas.PRICE_BARS), number)
    landed = spark.createDataFrame([row for rows in batches for row in rows], schemas.PRICE_BARS)
    assert_close(job.features().collect(), compute_indicators(clean_daily_bars(landed)).collect())
    assert [r.date for r in job.corrections(1).where("revised").collect()] == [(FIRST_DAY + dt.timedelta(days=85)).date()]
