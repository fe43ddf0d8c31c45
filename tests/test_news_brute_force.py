"""News ingestion against a brute-force Python version over the landed rows."""

import datetime as dt
import hashlib
import os
import re

import pyarrow.parquet as pq

from ledgerline.config import DEFAULT_AS_OF, DEFAULT_NEWS_DOMAIN, NEWS_TAGS
from ledgerline.operators.cards import split_cards
from ledgerline.plans import news


def _iso_day(text):
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", text or "")
    if not m:
        return None
    try:
        return dt.date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None


def _reach(text):
    if text is None:
        return None
    s = text.strip()
    if re.fullmatch(r"[+-]?[0-9]+", s) and -2**63 <= int(s) < 2**63:
        return int(s)
    return None


def brute_force_ingest(data_dir):
    store = pq.read_table(os.path.join(data_dir, "news_store.parquet")).to_pylist()
    known = {r["news_url"] for r in store if r["news_url"] is not None}
    times = [r["news_collection_time"] for r in store]
    mark = max(times) if times else DEFAULT_AS_OF - dt.timedelta(days=730)
    mark_day = mark.astimezone(dt.timezone.utc).date()
    pages = {}
    for r in pq.read_table(os.path.join(data_dir, "listing_pages.parquet")).to_pylist():
        if r["tag"] in NEWS_TAGS:
            pages[r["page_id"]] = r
    cards = {pid: split_cards(p["html"]) for pid, p in pages.items()}
    crawls = {}
    for pid, p in pages.items():
        crawls.setdefault(p["crawl_id"], []).append(p)
    best = {}
    for captures in crawls.values():
        captures.sort(key=lambda p: (p["scroll"], p["page_id"]))
        before = 0
        for p in captures:
            for position, card in enumerate(cards[p["page_id"]]):
                if position < before or position >= 5000 or card["href"] is None:
                    continue
                url = DEFAULT_NEWS_DOMAIN + card["href"]
                day = _iso_day(card["time_datetime"])
                if (day is not None and day < mark_day) or url in known:
                    continue
                order = (p["fetched_at"], NEWS_TAGS.index(p["tag"]), position, p["page_id"])
                if url not in best or order < best[url][0]:
                    best[url] = (order, p, card, day)
            before = len(cards[p["page_id"]])
    out = []
    for url, (_, p, card, day) in best.items():
        h = hashlib.sha256(url.encode()).hexdigest()
        out.append((
            url, f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:32]}", DEFAULT_NEWS_DOMAIN,
            f"{DEFAULT_NEWS_DOMAIN}/tags/{p['tag']}", p["fetched_at"].astimezone(dt.timezone.utc).replace(tzinfo=None),
            None if card["title_text"] is None else card["title_text"].strip(), day,
            None if card["author_href"] is None else DEFAULT_NEWS_DOMAIN + card["author_href"],
            None if card["author_text"] is None else card["author_text"].strip(),
            card["description"], _reach(card["stats_text"]),
        ))
    return sorted(out)


def test_ingest_news_matches_brute_force(spark, data_root):
    for sf in ("sf0.001", "sf0.01", "sf0.1"):
        data_dir = os.path.join(data_root, sf)
        got = sorted(tuple(r) for r in news.run_ingest_news(spark, data_dir).collect())
        assert got == brute_force_ingest(data_dir), sf
