"""Date, text and id expressions."""

import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.dates import freshness_cutoff, parse_iso_date, parse_timestamp, timestamp_literal, utc_day
from ledgerline.functions.text import absolute_url, encode_news_message, news_id_from_url, parse_reach, strip_text


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_timestamp_forms(spark):
    values = ["2020-01-01", "2020-01-01 10:11:12", "2020-01-01T10:11:12Z", " 2020-01-01", "2020-02-30",
              "junk", "No fundamentals data found for any of the summaryTypes=assetProfile", None, "2020-1-1"]
    got = one_column(spark, values, parse_timestamp)
    assert got[:3] == [dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 1, 10, 11, 12), dt.datetime(2020, 1, 1, 10, 11, 12)]
    assert got[3:] == [None] * 6


def test_parse_iso_date_accepts_unpadded(spark):
    values = ["2024-1-5", "2024-01-29", "2024-13-01", "2024-02-30", "24-01-01", "2024-01-05x", "", None]
    assert one_column(spark, values, parse_iso_date) == [
        dt.date(2024, 1, 5), dt.date(2024, 1, 29), None, None, None, None, None, None]


def test_parse_reach(spark):
    values = ["1234", " 1234 ", "\n  35560 ", "1.2K", "1,234", "", None, "+7", "-3", "99999999999999999999", "١٢"]
    assert one_column(spark, values, parse_reach) == [1234, 1234, 35560, None, None, None, None, 7, -3, None, None]


def test_strip_text_unicode_space(spark):
    values = ["  Title \n", " a  b ", None, "\t\x1c x \x1f"]
    got = one_column(spark, values, strip_text)
    assert got == ["Title", "a  b", None, "x"]
    assert got == [None if v is None else v.strip() for v in values]
    assert one_column(spark, got, strip_text) == got


def test_absolute_url_and_ids(spark):
    assert one_column(spark, ["/news/1", "", None], lambda c: absolute_url("https://news.example.com", c)) == [
        "https://news.example.com/news/1", "https://news.example.com", None]
    url = "https://news.example.com/news/1"
    digest = hashlib.sha256(url.encode("utf-8")).hexdigest()[:32]
    expected = "-".join([digest[:8], digest[8:12], digest[12:16], digest[16:20], digest[20:]])
    assert one_column(spark, [url], news_id_from_url) == [expected]
    df = spark.createDataFrame([("id-1", url)], "news_id string, news_url string")
    key, value = encode_news_message(F.col("news_id"), F.col("news_url"))
    row = df.select(key.alias("k"), value.alias("v")).first()
    assert bytes(row.k) == b"id-1"
    assert json.loads(bytes(row.v).decode("utf-8")) == {"news_id": "id-1", "news_url": url}


@pytest.mark.parametrize(
    "as_of,latest,fresh",
    [
        (dt.datetime(2024, 1, 30, 12), dt.date(2024, 1, 30), True),
        (dt.datetime(2024, 1, 30, 12), dt.date(2024, 1, 29), False),
        (dt.datetime(2024, 1, 30, 23), dt.date(2024, 1, 30), True),
        (dt.datetime(2024, 1, 30, 23, 30), dt.date(2024, 1, 30), False),
        (dt.datetime(2024, 1, 28, 12), dt.date(2024, 1, 27), True),
        (dt.datetime(2024, 1, 28, 12), dt.date(2024, 1, 26), False),
        (dt.datetime(2024, 1, 28, 23, 30), dt.date(2024, 1, 27), False),
    ],
)
def test_freshness_cases(spark, as_of, latest, fresh):
    from ledgerline.operators.screens import snapshot_is_fresh

    snapshot = spark.createDataFrame([("X", latest)], "symbol string, date date")
    assert snapshot_is_fresh(snapshot, as_of).first()["is_fresh"] is fresh


def test_empty_snapshot_is_not_fresh(spark):
    from ledgerline.operators.screens import snapshot_is_fresh

    snapshot = spark.createDataFrame([], "symbol string, date date")
    row = snapshot_is_fresh(snapshot, dt.datetime(2024, 1, 30, 12)).first()
    assert row["latest_date"] is None and row["is_fresh"] is False


def test_utc_day_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.range(1).select(utc_day(timestamp_literal(dt.datetime(2024, 1, 30, 2, 0, tzinfo=dt.timezone.utc))))
        assert df.first()[0] == dt.date(2024, 1, 30)
        cutoff = spark.range(1).select(freshness_cutoff(timestamp_literal(dt.datetime(2024, 1, 30, 12)))).first()[0]
        assert cutoff.replace(tzinfo=None) == dt.datetime(2024, 1, 29, 13, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
