"""Pairwise correlation of series that have gaps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SUMS = ("days", "x", "y", "xx", "yy", "xy")
_BOUNDS = ("x_least", "x_most", "y_least", "y_most")


def _pair_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums over the days of each batch, for all pairs of series at once."""
    for batch in batches:
        days = np.repeat(np.arange(len(batch)), batch["names"].map(len))
        names, place = np.unique(np.concatenate([*batch["names"], []]).astype(object), return_inverse=True)
        values = np.zeros((len(batch), len(names)))
        present = np.zeros_like(values)
        values[days, place] = np.concatenate([*batch["amounts"], []])
        present[days, place] = 1.0
        first, second = np.triu_indices(len(names), 1)
        least = np.array([np.where(present > 0, x[:, None], np.inf).min(axis=0) for x in np.where(present > 0, values, np.inf).T])
        most = -np.array([np.where(present > 0, x[:, None], np.inf).min(axis=0) for x in np.where(present > 0, -values, np.inf).T])
        totals, squares = values.T @ present, (values**2).T @ present
        found = {
            "a": names[first], "b": names[second], "days": (present.T @ present)[first, second].astype("int64"),
            "x": totals[first, second], "y": totals[second, first], "xx": squares[first, second], "yy": squares[second, first],
            "xy": (values.T @ values)[first, second], "x_least": least[first, second], "x_most": most[first, second],
            "y_least": least[second, first], "y_most": most[second, first],
        }
        pairs = pd.DataFrame(found)
        yield pairs[pairs["days"] > 0]


def pair_correlations(series: DataFrame, name: str, date: str, value: str) -> DataFrame:
    """Pearson correlation of every two series over exactly the dates that both have.

    ``series`` has one finite ``value`` per ``name`` and ``date``, for a bounded number
    of names: each task takes some dates as a matrix and adds up matrix products, so
    no pair of values becomes a row.  Columns a, b (a before b), days and correlation,
    which is NULL if either series is constant on the shared dates.  Pairs with
    fewer than two shared dates are left out.
    """
    # Sums of squares lose no digits to a common offset.
    amount = F.col(value) - F.avg(value).over(Window.partitionBy(name))
    centred = series.select(F.col(name).alias("name"), F.col(date).alias("date"), amount.alias("amount"))
    by_date = centred.groupBy("date").agg(F.collect_list(F.struct("name", "amount")).alias("entries"))
    days = by_date.select(F.col("entries.name").alias("names"), F.col("entries.amount").alias("amounts"))
    columns = ", ".join(["a string, b string, days long", *[f"{c} double" for c in (*_SUMS[1:], *_BOUNDS)]])
    merged = days.mapInPandas(_pair_sums, columns).groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for c in _SUMS],
        *[(F.min if c.endswith("least") else F.max)(c).alias(c) for c in _BOUNDS],
    )

    def spread(square: str, one: str, other: str) -> Column:
        return F.col(square) - F.col(one) * F.col(other) / F.col("days")

    varies = (F.col("x_least") < F.col("x_most")) & (F.col("y_least") < F.col("y_most"))
    scale = F.sqrt(F.greatest(spread("xx", "x", "x"), F.lit(0.0)) * F.greatest(spread("yy", "y", "y"), F.lit(0.0)))
    return merged.where("days >= 2").select(
        "a", "b", "days", F.when(varies, F.try_divide(spread("xy", "x", "y"), scale)).alias("correlation")
    )
