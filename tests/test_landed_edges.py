"""Landed inputs at their edges: repeated keys, limits of the screens, concurrent writers."""

import json
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.dates import parse_iso_date, parse_timestamp
from ledgerline.operators.cards import explode_article_cards, split_cards
from ledgerline.operators.screens import (
    distinct_symbols,
    last_n_bars,
    latest_bar,
    max_snapshot_date,
    screen_min_history,
    screen_recent_gaps,
    semi_join_tracked_symbols,
)
from ledgerline.operators.universe import filter_mature_coins
from ledgerline.sinks import tables
from ledgerline.sources.responses import scan_asset_profiles, scan_screener_quotes

AS_OF = datetime(2024, 1, 30, 12, tzinfo=timezone.utc)


def bars(spark, days: dict[str, list[date]]):
    rows = [(symbol, day, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0) for symbol, dates in days.items() for day in dates]
    return spark.createDataFrame(rows, schemas.DAILY_BARS)


def back(count: int, skip: tuple[int, ...] = ()) -> list[date]:
    return [date(2024, 1, 30) - timedelta(days=k) for k in range(count) if k not in skip]


def test_repeated_key_costs_a_profile_body_nothing_else(spark):
    body = '{"A": {"startDate": "2020-01-01"}, "B": "no data", "A": {"startDate": "2021-01-01", "description": "x\\ny"}}'
    responses = spark.createDataFrame([(1, 1, AS_OF, body), (2, 1, AS_OF, "{}")], schemas.PROFILE_RESPONSES)
    rows = {r["symbol"]: (r["startDate"], r["description"]) for r in scan_asset_profiles(responses).collect()}
    assert rows == {"A": ("2021-01-01", "x\ny"), "B": ("no data", "no data")}


def test_repeated_key_costs_a_screener_page_nothing_else(spark):
    body = '{"s": {"start": 5, "start": 100, "quotes": [{"symbol": "A", "symbol": "B", "marketCap": 12}, {"symbol": "C"}]}}'
    rows = [(1, 1, "s", AS_OF, body), (2, 1, "s", AS_OF, '{"s": "failed"}')]
    found = scan_screener_quotes(spark.createDataFrame(rows, schemas.SCREENER_RESPONSES), "s").orderBy("position").collect()
    assert [(r["rank"], r["symbol"], r["marketCap"]) for r in found] == [(100, "B", 12), (101, "C", None)]


def test_append_keeps_rows_committed_meanwhile(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "table")
    row = lambda k: spark.createDataFrame([(k,)], "k int")
    tables.append_new_keys(row(1), table, ["k"])
    publish, raced = tables.add_commit, []

    def slower(*args, **options):
        if not raced:
            raced.append(True)
            tables.append_new_keys(row(2), table, ["k"])
        publish(*args, **options)

    monkeypatch.setattr(tables, "add_commit", slower)
    assert tables.append_new_keys(row(3), table, ["k"]) == 1
    assert sorted(r["k"] for r in tables.read_table(spark, table).collect()) == [1, 2, 3]


def test_snapshot_csv_returns_text_exactly(spark, tmp_path):
    symbols = [" A ", 'q"u,o', "line\nbreak", "a"]
    tables.write_snapshot_csv(bars(spark, {s: back(1) for s in symbols}), str(tmp_path / "csv"))
    assert sorted(r["symbol"] for r in tables.read_snapshot_csv(spark, str(tmp_path / "csv")).collect()) == sorted(symbols)


@pytest.mark.parametrize("text", ["2024-01-05\n", "2024-01-05 10:00:60", "2024-01-05T10:00:60Z"])
def test_dates_reject_what_follows_and_leap_seconds(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(parse_timestamp(F.col("t")), parse_iso_date(F.col("t"))).first()
    assert tuple(row) == (None, None)


def test_screens_at_their_limits(spark):
    table = bars(spark, {"short": back(364), "exact": back(365)})
    assert {r["symbol"] for r in screen_min_history(table).collect()} == {"exact"}
    table = bars(spark, {"one": back(40, (3,)), "two": back(40, (3, 9)), "older": back(40, (29, 30))})
    assert {r["symbol"] for r in screen_recent_gaps(table, AS_OF).collect()} == {"one", "older"}


def test_coins_mature_after_366_days(spark):
    rows = [(str(k), None, None, None, date(2024, 1, 30) - timedelta(days=k), None) for k in (365, 366)]
    universe = spark.createDataFrame([*rows, ("unknown", None, None, None, None, None)], schemas.UNIVERSE)
    assert [r["ticker"] for r in filter_mature_coins(universe, AS_OF).collect()] == ["366"]


def test_latest_bars_and_symbols(spark):
    table = bars(spark, {"A": back(40), "B": back(3, (0,))})
    assert {(r["symbol"], r["n"], r["low"]) for r in last_n_bars(table, 30).groupBy("symbol").agg(
        F.count("*").alias("n"), F.min("date").alias("low")).collect()} == {
            ("A", 30, date(2024, 1, 1)), ("B", 2, date(2024, 1, 28))}
    assert {(r["symbol"], r["date"]) for r in latest_bar(table, "symbol").collect()} == {
        ("A", date(2024, 1, 30)), ("B", date(2024, 1, 29))}
    assert max_snapshot_date(table).first()[0] == date(2024, 1, 30)
    assert sorted(r[0] for r in distinct_symbols(table).collect()) == ["A", "B"]
    listed = spark.createDataFrame([("B",), ("B",), ("C",)], "ticker string")
    assert semi_join_tracked_symbols(table, listed).count() == 2


# Made-up pages for the card parser.
CARD = '<article class="post-card-inline">{}</article>'


def test_open_paragraph_ends_at_the_next_block():
    html = CARD.format('<p class="post-card-inline__text">a<div class="post-card-inline__stats">5</div>')
    card = split_cards(html)[0]
    assert (card["description"], card["stats_text"]) == ("a", "5")


def test_only_script_style_and_comments_hide_cards():
    assert len(split_cards(f"<template>{CARD.format('x')}</template><script>{CARD.format('y')}</script>")) == 1


def test_capture_times_are_copied_in_any_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = "timestamp_micros(1699162200000000) AS fetched_at"
        pages = spark.sql(f"SELECT {at}, '{CARD.format('x')}' AS html")
        assert explode_article_cards(pages).select(F.unix_micros("fetched_at")).first()[0] == 1699162200000000
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_profile_text_that_looks_like_an_object(spark):
    # Bodies are made up for the test.
    body = json.dumps({"A": "{not found}", "B": {"startDate": "2020-01-01"}, "C": '{"startDate": "no"}', "D": {}, "E": "busy"})
    responses = spark.createDataFrame([(1, 1, None, body)], schemas.PROFILE_RESPONSES)
    rows = {r["symbol"]: (r["startDate"], r["description"]) for r in scan_asset_profiles(responses).collect()}
    text = '{"startDate": "no"}'
    assert rows == {"A": ("{not found}",) * 2, "B": ("2020-01-01", None), "C": (text, text), "D": (None, None), "E": ("busy", "busy")}
