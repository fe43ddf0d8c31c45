"""Jobs over the landed tables, run day after day, and the daily market report."""

import datetime as dt
import statistics
import tempfile

from pyspark.sql import functions as F

from ledgerline.config import DEFAULT_AS_OF, UTC
from ledgerline.plans.backfill import backfill_job, run_backfill_features, run_screening_funnel
from ledgerline.plans.daily import daily_update_job, differences_from_backfill
from ledgerline.plans.landing import Landing
from ledgerline.plans.market_news import market_news_daily
from ledgerline.sinks.tables import overwrite_table, read_snapshot_csv, read_table


def test_updates_after_a_backfill_equal_one_backfill(spark, small_dir):
    work = tempfile.mkdtemp(prefix="daily-", dir=spark.conf.get("spark.checkpoint.dir"))
    table, snapshot = f"{work}/features", f"{work}/snapshot"
    start = dt.datetime(2024, 1, 27, 12, tzinfo=UTC)
    backfill_job(spark, small_dir, None, f"{work}/plain", snapshot, start)
    overwrite_table(read_table(spark, f"{work}/plain").withColumn("written_on", F.lit(start.date())), table)
    tickers = {r.ticker for r in read_table(spark, table).select("ticker").distinct().collect()}
    runs = [daily_update_job(spark, small_dir, table, snapshot, start + dt.timedelta(days=n), with_day=True) for n in (1, 2, 3)]
    stored = read_table(spark, table)
    bars = Landing(spark, small_dir).daily_bars()
    assert differences_from_backfill(stored, bars, DEFAULT_AS_OF).count() == 0
    assert {r.ticker for r in stored.select("ticker").distinct().collect()} == tickers
    # The snapshot of a Saturday is still fresh on the Sunday after it.
    assert [run["skipped"] for run in runs] == [True, False, False]
    written = {r.written_on: r["count"] for r in stored.groupBy("written_on").count().collect()}
    assert {start.date() + dt.timedelta(days=n): run["rows_appended"] for n, run in enumerate(runs, 1) if run["rows_appended"]} == {
        day: count for day, count in written.items() if day > start.date()
    }
    assert read_snapshot_csv(spark, snapshot).agg(F.max("date")).first()[0] == DEFAULT_AS_OF.date()
    changed = stored.withColumn("close", F.when(F.col("date") == F.lit(start.date()), F.col("close") + 1).otherwise(F.col("close")))
    assert {r.column for r in differences_from_backfill(changed, bars, DEFAULT_AS_OF).collect()} == {"close"}


def test_backfill_job_reports_and_replaces(spark, small_dir):
    work = tempfile.mkdtemp(prefix="backfill-", dir=spark.conf.get("spark.checkpoint.dir"))
    for _ in range(2):
        report = backfill_job(spark, small_dir, None, f"{work}/features", f"{work}/snapshot", DEFAULT_AS_OF)
    assert report["funnel"] == {r.stage: r.tickers for r in run_screening_funnel(spark, small_dir).collect()}
    stored = read_table(spark, f"{work}/features")
    assert stored.count() == report["rows_written"] == run_backfill_features(spark, small_dir).count()


def test_market_days_with_only_news_or_only_returns(spark):
    # Returns and articles are made up for the test.
    day = [dt.date(2024, 1, n) for n in range(1, 6)]
    returns = [("A", day[0], 1.0), ("B", day[0], -2.0), ("C", day[0], 0.0), ("D", day[0], 4.0), ("A", day[1], 3.0)]
    articles = [("u", day[2], None), ("u", day[0], 5), ("U", day[0], 7), ("v", None, 9), ("v", day[3], None), (None, day[3], 4), ("w", None, 3), ("x", day[3], 2)]
    found = market_news_daily(
        spark.createDataFrame(returns, "ticker string, date date, daily_return double"),
        spark.createDataFrame(articles, "news_url string, date date, reach long"),
    ).orderBy("date")
    assert list(map(tuple, found.collect())) == [
        (day[0], 4, 2, 1, statistics.median([1.0, -2.0, 0.0, 4.0]), 2, 12),
        (day[1], 1, 1, 0, 3.0, 0, 0),
        (day[3], 0, 0, 0, None, 2, 11),
    ]
