"""Counts of unusable landed rows against plain Python over the landed tables."""

import json
from collections import Counter

from pyspark.sql import functions as F

from ledgerline.operators.cards import split_cards
from ledgerline.plans import health
from ledgerline.plans.landing import Landing


def held(source: str, row) -> bool:
    """Whether a landed row holds anything usable."""
    if source == "price_bars":
        return all(row[name] is not None and row[name] == row[name] for name in ("open", "high", "low", "close", "volume"))
    if source == "listing_pages":
        return bool(split_cards(row.html))
    try:
        body = json.loads(row.body)
    except (TypeError, ValueError):
        return False
    if source == "profile_responses":
        return isinstance(body, dict) and bool(body)
    page = body.get(row.screen_id) if isinstance(body, dict) else None
    return isinstance(page, dict) and bool(page.get("quotes"))


def test_health_equals_plain_counts(spark, small_dir, tmp_path):
    landed, copies, unusable = Counter(), Counter(), Counter()
    keys = {"screener_responses": ["response_id"], "profile_responses": ["response_id"], **health.COPY_KEYS}
    for source, key in keys.items():
        seen = set()
        rows = spark.read.parquet(f"{small_dir}/{source}.parquet").withColumn("day", F.to_date("fetched_at"))
        for row in rows.toLocalIterator():
            place, name = (source, row.day), tuple(row[k] for k in key)
            landed[place] += 1
            copies[place] += name in seen
            unusable[place] += name not in seen and not held(source, row)
            seen.add(name)
    table = str(tmp_path / "quarantine")
    found = {(r.source, r.date): (r.landed, r.copies, r.unusable) for r in health.landing_health(Landing(spark, small_dir), table).collect()}
    assert found == {place: (n, copies[place], unusable[place]) for place, n in landed.items()}
    kept = Counter(r.source for r in spark.read.parquet(table).select("source").collect())
    assert kept == sum((Counter({source: n}) for (source, _), n in unusable.items()), Counter())
