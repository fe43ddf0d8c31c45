"""End-to-end jobs over the smallest landed tables."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.config import DEFAULT_AS_OF, UTC
from ledgerline.operators.indicators import compute_indicators
from ledgerline.plans import backfill, daily, news, prices, universe
from ledgerline.plans.landing import Landing
from ledgerline.sinks.tables import append_new_keys, overwrite_table, read_snapshot_csv, read_table, write_snapshot_csv
from ledgerline.streaming.features import start_feature_stream
from ledgerline.streaming.news import start_news_stream

EARLIER = dt.datetime(2024, 1, 27, 12, tzinfo=UTC)


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect()) if cols else sorted(tuple(r) for r in df.collect())


def test_funnel_never_rises(spark, small_dir):
    funnel = {r.stage: r.tickers for r in backfill.run_screening_funnel(spark, small_dir).collect()}
    order = ["universe", "age", "history", "gaps", "written"]
    assert list(funnel) == order or set(funnel) == set(order)
    counts = [funnel[s] for s in order]
    assert counts == sorted(counts, reverse=True)


def test_clean_bars_unique_and_complete(spark, small_dir):
    bars = prices.run_clean_daily_bars(spark, small_dir)
    assert bars.count() == bars.select("symbol", "date").distinct().count()
    nulls = bars.where(F.greatest(*[F.col(c).isNull().cast("int") for c in ("open", "high", "low", "close", "volume")]) == 1)
    assert nulls.count() == 0


def test_daily_update_law(spark, small_dir):
    landing = Landing(spark, small_dir)
    uni = universe.refresh_universe(landing.screener_responses(), landing.profile_responses())
    bars = landing.daily_bars()
    stored = backfill.backfill_features(uni, bars, EARLIER)
    snapshot = backfill.backfill_snapshot(uni, bars, EARLIER)
    new_rows = daily.daily_update(snapshot, stored, bars, DEFAULT_AS_OF)
    assert new_rows.where(F.col("date") <= dt.date(2024, 1, 27)).count() == 0
    full = compute_indicators(daily.tracked_bars(snapshot, bars, DEFAULT_AS_OF))
    tracked = snapshot.select("symbol").distinct()
    kept = stored.join(tracked.withColumnRenamed("symbol", "ticker"), "ticker", "left_semi")
    assert rows(kept.unionByName(new_rows)) == rows(full)

    table = tempfile.mkdtemp(prefix="features-", dir=spark.conf.get("spark.checkpoint.dir"))
    overwrite_table(stored, table)
    first = append_new_keys(new_rows, table, ["ticker", "date"])
    again = append_new_keys(new_rows, table, ["ticker", "date"])
    assert first == new_rows.count() and again == 0
    # The rolled snapshot holds the last 30 bars and the update is then skipped.
    snap = tempfile.mkdtemp(prefix="snapshot-", dir=spark.conf.get("spark.checkpoint.dir"))
    write_snapshot_csv(daily.rolled_snapshot(snapshot, bars, DEFAULT_AS_OF), snap)
    rolled = read_snapshot_csv(spark, snap)
    assert rolled.groupBy("symbol").count().where("count > 30").count() == 0
    assert daily.daily_update(rolled, read_table(spark, table), bars, DEFAULT_AS_OF).count() == 0


def test_snapshot_csv_round_trip(spark, small_dir):
    snapshot = backfill.run_last_n_bars(spark, small_dir)
    table = tempfile.mkdtemp(prefix="snapshot-", dir=spark.conf.get("spark.checkpoint.dir"))
    write_snapshot_csv(snapshot, table)
    assert rows(read_snapshot_csv(spark, table)) == rows(snapshot)


def test_overwrite_replaces_everything(spark, small_dir):
    uni = universe.run_refresh_universe(spark, small_dir)
    table = tempfile.mkdtemp(prefix="universe-", dir=spark.conf.get("spark.checkpoint.dir"))
    overwrite_table(uni.withColumn("ticker", F.concat("ticker", F.lit("-OLD"))), table)
    overwrite_table(uni, table)
    overwrite_table(uni, table)
    assert rows(read_table(spark, table, schemas.UNIVERSE)) == rows(uni)


def _split_source(spark, table_path, column, parts):
    """Write a landed table as several files, oldest ``column`` first."""
    source = tempfile.mkdtemp(prefix="source-", dir=spark.conf.get("spark.checkpoint.dir"))
    df = spark.read.parquet(table_path)
    ranked = df.withColumn("_part", F.ntile(parts).over(__import__("pyspark.sql.window", fromlist=["Window"])
                                                       .Window.orderBy(column)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{source}/part{i}")
    return source


def test_feature_stream_equals_batch_across_restart(spark, small_dir):
    landing = Landing(spark, small_dir)
    source = _split_source(spark, landing.path("price_bars"), "fetch_id", 3)
    work = tempfile.mkdtemp(prefix="stream-", dir=spark.conf.get("spark.checkpoint.dir"))
    # Late and revised bars arrive in later files; run two files, stop, then resume.
    query, job = start_feature_stream(spark, f"{source}/part*", work, max_files_per_trigger=1)
    query.awaitTermination()
    expected = rows(compute_indicators(landing.daily_bars()))
    got = rows(job.features())
    assert len(got) == len(expected)
    for a, e in zip(got, expected):
        assert a[:2] == e[:2]
        for x, y in zip(a[2:], e[2:]):
            assert (x is None and y is None) or abs(x - y) <= 1e-9 * max(1.0, abs(y))
    query2, job2 = start_feature_stream(spark, f"{source}/part*", work, max_files_per_trigger=1)
    query2.awaitTermination()
    assert rows(job2.features()) == got
    snapshot = job2.snapshot()
    assert snapshot.groupBy("symbol").count().where("count > 30").count() == 0


def test_news_rerun_adds_nothing(spark, small_dir):
    landing = Landing(spark, small_dir)
    articles = news.run_ingest_news(spark, small_dir)
    assert articles.count() == articles.select("news_url").distinct().count()
    store = articles.withColumn("_id", F.lit("x"))
    again = news.ingest_news(landing.listing_pages(), landing.news_store().unionByName(store.select(*landing.news_store().columns)),
                             DEFAULT_AS_OF)
    assert again.count() == 0


def test_news_stream_matches_batch(spark, small_dir):
    landing = Landing(spark, small_dir)
    work = tempfile.mkdtemp(prefix="news-", dir=spark.conf.get("spark.checkpoint.dir"))
    source = os.path.dirname(landing.path("listing_pages"))
    query, job = start_news_stream(spark, source, landing.news_store(), work, DEFAULT_AS_OF,
                                   file_glob="listing_pages.parquet")
    query.awaitTermination()
    assert rows(job.added(spark)) == rows(news.run_ingest_news(spark, small_dir))
    newer = landing.news_store().withColumn("news_collection_time", F.col("news_collection_time") + F.expr("INTERVAL 9 DAYS"))
    again, restarted = start_news_stream(spark, source, newer, work, DEFAULT_AS_OF, file_glob="listing_pages.parquet")
    again.awaitTermination()
    assert restarted.mark == job.mark


def test_news_job_rerun_stores_nothing(spark, small_dir):
    work = tempfile.mkdtemp(prefix="news-job-", dir=spark.conf.get("spark.checkpoint.dir"))
    first = news.ingest_news_job(spark, small_dir, f"{work}/store", f"{work}/topic", DEFAULT_AS_OF)
    second = news.ingest_news_job(spark, small_dir, f"{work}/store", f"{work}/topic", DEFAULT_AS_OF)
    assert first["stored"] == first["published"] == news.run_ingest_news(spark, small_dir).count()
    assert second["stored"] == 0 and second["published"] == 0
