"""Universe refresh against a brute-force Python version over the landed rows."""

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq

from ledgerline.config import NO_FUNDAMENTALS_TEXT
from ledgerline.plans import universe

SCREEN = "all_cryptocurrencies_us"


def _parse_start(text):
    if text is None:
        return None
    for pattern, fmt in ((r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
                         (r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z", "%Y-%m-%dT%H:%M:%SZ")):
        if re.fullmatch(pattern, text):
            try:
                return dt.datetime.strptime(text, fmt).date()
            except ValueError:
                return None
    return None


def brute_force_universe(data_dir, n=250):
    quotes = []
    for r in pq.read_table(os.path.join(data_dir, "screener_responses.parquet")).to_pylist():
        try:
            page = json.loads(r["body"]).get(SCREEN)
        except ValueError:
            continue
        if not isinstance(page, dict) or not isinstance(page.get("quotes"), list):
            continue
        for pos, q in enumerate(page["quotes"]):
            quotes.append((r["run_id"], (page.get("start") or 0) + pos, r["response_id"], pos, q))
    run = max(q[0] for q in quotes)
    best = {}
    for run_id, rank, rid, pos, q in quotes:
        if run_id != run:
            continue
        key = (rank, rid, pos)
        if q.get("symbol") not in best or key < best[q.get("symbol")][0]:
            best[q.get("symbol")] = (key, q)
    top = sorted(best.items(), key=lambda kv: (kv[1][0], kv[0]))[:n]
    profiles = {}
    for r in pq.read_table(os.path.join(data_dir, "profile_responses.parquet")).to_pylist():
        if r["run_id"] != run:
            continue
        for symbol, value in json.loads(r["body"]).items():
            if isinstance(value, str):
                start, desc = value, value
            else:
                start, desc = value.get("startDate"), value.get("description")
            key = (r["fetched_at"], r["response_id"])
            if symbol not in profiles or key > profiles[symbol][0]:
                profiles[symbol] = (key, start, desc)
    out = []
    for symbol, (_, q) in top:
        if symbol not in profiles:
            continue
        _, start, desc = profiles[symbol]
        if start == NO_FUNDAMENTALS_TEXT:
            continue
        out.append((symbol, q.get("longName"), q.get("shortName"), q.get("marketCap"), _parse_start(start), desc))
    return sorted(out, key=lambda r: r[0])


def test_refresh_universe_matches_brute_force(spark, data_root):
    for sf in ("sf0.001", "sf0.01", "sf0.1"):
        data_dir = os.path.join(data_root, sf)
        got = sorted((tuple(r) for r in universe.run_refresh_universe(spark, data_dir).collect()), key=lambda r: r[0])
        assert got == brute_force_universe(data_dir), sf
