"""Daily price bars: the landed history fetches and their clean daily form."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.dates import date_literal, utc_day

BAR_VALUES = ("open", "high", "low", "close", "adjclose", "volume")
REQUIRED_VALUES = ("open", "high", "low", "close", "volume")


def _nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def scan_price_bars(spark: SparkSession, path: str) -> DataFrame:
    """Landed history fetches with the declared schema; NaN prices and
    volumes are turned into NULL at the source."""
    raw = spark.read.schema(schemas.PRICE_BARS).parquet(path)
    return raw.withColumns({name: _nan_to_null(F.col(name)) for name in BAR_VALUES})


def normalize_bar_date(raw: DataFrame) -> DataFrame:
    """Each landed row with the UTC calendar day of its bar time."""
    return raw.select("fetch_id", "symbol", "date", utc_day(F.col("date")).alias("day"))


def clean_daily_bars(raw: DataFrame) -> DataFrame:
    """One trusted bar per symbol and day.

    Rows missing any of open/high/low/close/volume are dropped.  Of the rows
    left for a symbol and day, the newest fetch wins (latest ``fetched_at``,
    then larger ``fetch_id``, then the later bar time, so a live bar beats the
    midnight row of its day).  The choice is a ``max`` over a struct whose
    leading fields are that ordering, which Spark aggregates partially on the
    map side: repeated fetches of a hot symbol collapse before the shuffle.
    """
    complete = raw.where(
        F.greatest(*[(F.col(c).isNull() | F.isnan(c)).cast("int") for c in REQUIRED_VALUES]) == 0
    )
    ranked = complete.select(
        "symbol",
        utc_day(F.col("date")).alias("day"),
        F.struct(
            "fetched_at", "fetch_id", "date",
            *[F.col(c) for c in REQUIRED_VALUES],
            _nan_to_null(F.col("adjclose")).alias("adjclose"),
        ).alias("bar"),
    )
    best = ranked.groupBy("symbol", "day").agg(F.max("bar").alias("bar"))
    return best.select(
        "symbol",
        F.col("day").alias("date"),
        *[F.col(f"bar.{c}").alias(c) for c in BAR_VALUES],
    )


def bars_until(bars: DataFrame, as_of: datetime) -> DataFrame:
    """Daily bars dated on or before the UTC day of ``as_of``."""
    return bars.where(F.col("date") <= date_literal(as_of))


def scan_price_history(bars: DataFrame, as_of: datetime, period: str = "max") -> DataFrame:
    """Daily bars of a look-back period ending on ``as_of``'s day.

    ``period`` is ``"max"`` (no lower bound) or ``"<n>mo"`` / ``"<n>d"``.
    """
    end = date_literal(as_of)
    within = bars.where(F.col("date") <= end)
    if period == "max":
        return within
    if period.endswith("mo"):
        start = F.add_months(end, -int(period[:-2]))
    elif period.endswith("d"):
        start = F.date_sub(end, int(period[:-1]))
    else:
        raise ValueError(f"unknown period {period!r}")
    return within.where(F.col("date") >= start)


# Reference SQL (DuckDB, over the landed ``price_bars`` table) for the daily
# bars; the other bar-level references build on it.  NaN is recognised by
# its text form, which holds for every NaN value a Parquet file may carry.
CLEAN_DAILY_BARS_SQL = """
SELECT symbol, day AS date, open, high, low, close, adjclose, volume
FROM (
  SELECT symbol,
         CAST(timezone('UTC', date) AS DATE) AS day,
         open, high, low, close,
         CASE WHEN lower(CAST(adjclose AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE adjclose END AS adjclose,
         volume,
         row_number() OVER (
           PARTITION BY symbol, CAST(timezone('UTC', date) AS DATE)
           ORDER BY fetched_at DESC, fetch_id DESC, date DESC) AS rn
  FROM price_bars
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
    AND close IS NOT NULL AND volume IS NOT NULL
    AND lower(CAST(open AS VARCHAR)) NOT IN ('nan', '-nan')
    AND lower(CAST(high AS VARCHAR)) NOT IN ('nan', '-nan')
    AND lower(CAST(low AS VARCHAR)) NOT IN ('nan', '-nan')
    AND lower(CAST(close AS VARCHAR)) NOT IN ('nan', '-nan')
    AND lower(CAST(volume AS VARCHAR)) NOT IN ('nan', '-nan')
) ranked
WHERE rn = 1
"""

NORMALIZE_BAR_DATE_SQL = """
SELECT fetch_id, symbol, date, CAST(timezone('UTC', date) AS DATE) AS day FROM price_bars
"""

# Bars of the month up to the dataset's evaluation day, 2024-01-30.
PRICE_HISTORY_MONTH_SQL = f"""
SELECT * FROM ({CLEAN_DAILY_BARS_SQL}) bars
WHERE date BETWEEN DATE '2023-12-30' AND DATE '2024-01-30'
"""
