"""Shared constants and small helpers used by every job."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import SparkSession

UTC = timezone.utc

# Evaluation instant of the landed dataset: the moment the jobs are run "as of".
# Every job takes ``as_of`` explicitly; this is only the default of the runners.
DEFAULT_AS_OF = datetime(2024, 1, 30, 12, 0, 0, tzinfo=UTC)

# Screener that lists every USD-quoted crypto asset, and the universe size.
DEFAULT_SCREEN = "all_cryptocurrencies_us"
DEFAULT_UNIVERSE_SIZE = 250

# Profile value the provider sends instead of a start date when it has no profile.
NO_FUNDAMENTALS_TEXT = "No fundamentals data found for any of the summaryTypes=assetProfile"

# Backfill screens: minimum age in days, minimum bar count, recent-gap window.
MIN_AGE_DAYS = 366
MIN_HISTORY_BARS = 365
RECENT_WINDOW_DAYS = 29
MAX_MISSING_DAYS = 1
SNAPSHOT_BARS = 30

# News crawl: site root, the six tag feeds in crawl order, per-crawl card cap,
# and the look-back used when the store is empty.
DEFAULT_NEWS_DOMAIN = "https://coinwire.example"
NEWS_TAGS = ("markets", "technology", "business", "regulation", "investments", "nft")
CARDS_PER_CRAWL_CAP = 5000
EMPTY_STORE_LOOKBACK_DAYS = 730
MESSAGE_PARTITIONS = 3

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def to_utc(ts: datetime) -> datetime:
    """Return ``ts`` as an aware UTC datetime; naive values are read as UTC."""
    if ts.tzinfo is None:
        return ts.replace(tzinfo=UTC)
    return ts.astimezone(UTC)


def epoch_micros(ts: datetime) -> int:
    """Microseconds since the epoch of an instant (naive values read as UTC)."""
    delta = to_utc(ts) - datetime(1970, 1, 1, tzinfo=UTC)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def utc_date(ts: datetime) -> date:
    """UTC calendar day of an instant."""
    return to_utc(ts).date()


def shift_days(ts: datetime, days: int) -> datetime:
    return to_utc(ts) + timedelta(days=days)


def limit_batch_bytes(spark: SparkSession, most: int) -> None:
    """Cap the Arrow batches that carry rows to Python workers and back.

    They hold up to 10,000 rows otherwise, and an executor and its workers keep
    several copies of a batch."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    current = spark.conf.get(key, None)
    if current is None or int(str(current).rstrip("b")) > most:
        spark.conf.set(key, str(most))


def shared_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate tables, under the session's checkpoint dir.

    On a cluster ``spark.checkpoint.dir`` names a folder every executor can
    reach, so jobs keep their written state there.  When it is unset (a local
    session, as in tests) a local folder is chosen and registered as the
    checkpoint dir; on a non-local master an unset value is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="ledgerline-")
        spark.sparkContext.setCheckpointDir(base)
    if "://" not in base:
        os.makedirs(base, exist_ok=True)
        return tempfile.mkdtemp(prefix=f"{name}-", dir=base)
    return f"{base.rstrip('/')}/{name}-{datetime.now(UTC).strftime('%Y%m%dT%H%M%S%f')}"
