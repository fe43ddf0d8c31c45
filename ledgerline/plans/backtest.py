"""Replays a trading rule over the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.config import DEFAULT_AS_OF
from ledgerline.plans.backfill import _inputs, backfill_features


def macd_trades(features: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Every trade of the rule "hold a coin while its MACD is above its signal line".

    MACD counts as above if it leads by more than ``tolerance`` of the close.  A signal is
    known only after the close, so both trades happen at the next row's open.  A trade
    that is still open has no ``exit_date`` and is valued at the ticker's last close.
    There is one row per ticker and ``entry_date``; fees are left out.
    """
    in_order = Window.partitionBy("ticker").orderBy("date")
    values = [F.col(name) for name in ("trend_macd", "trend_macd_signal", "close")]
    finite = F.lit(True)
    for value in values:
        finite &= F.abs(value) < float("inf")  # not so for NaN, which Spark orders last
    macd, signal, close = values
    above = F.coalesce(finite & (macd - signal > tolerance * F.abs(close)), F.lit(False))
    days = features.select(
        "ticker",
        "date",
        above.alias("above"),
        F.lead("date").over(in_order).alias("next_date"),
        F.lead("open").over(in_order).alias("next_open"),
        F.last("close").over(in_order.rowsBetween(0, Window.unboundedFollowing)).alias("last_close"),
    )
    crossings = days.withColumn("before", F.lag("above", 1, False).over(in_order)).where("above != before")
    # Crossings up and down take turns, so the one after an entry is its exit.
    trades = crossings.withColumns(
        {"exit_date": F.lead("next_date").over(in_order), "exit_open": F.lead("next_open").over(in_order)}
    ).where("above AND next_date IS NOT NULL")
    exit_price = F.when(F.col("exit_date").isNull(), F.col("last_close")).otherwise(F.col("exit_open"))
    trades = trades.select(
        "ticker", F.col("next_date").alias("entry_date"), F.col("next_open").alias("entry_price"), "exit_date", exit_price.alias("exit_price")
    )
    return trades.withColumn("return_pct", 100 * (F.try_divide("exit_price", "entry_price") - 1))


def run_macd_trades(spark: SparkSession, root: str) -> DataFrame:
    universe, bars = _inputs(spark, root)
    return macd_trades(backfill_features(universe, bars, DEFAULT_AS_OF))
