"""The 15 technical indicators, computed per symbol in date order.

Eight indicators are plain sliding or running windows and run as Spark window
functions over one ``partitionBy(symbol).orderBy(date)`` specification.  The
other seven (ATR, ADX, RSI, the two EMAs, MACD and its signal) are recursive
smoothers that no window frame expresses exactly; they run in one grouped
pandas step.  That step groups by the same key the windows already shuffled
on, so the plan has a single exchange on ``symbol``.  A group is one symbol's
daily series, which holds at most one row per calendar day.

Windows count rows, not calendar days.  Warm-up rows are NULL, and so are
undefined ratios (a zero divisor), except where a definition says otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerline.sources.bars import CLEAN_DAILY_BARS_SQL as _BARS


@dataclass(frozen=True)
class IndicatorParams:
    """Window lengths and spans of the indicators."""

    vwap: int = 14
    mfi: int = 14
    atr: int = 10
    bollinger: int = 20
    ema_fast: int = 12
    ema_slow: int = 26
    macd_signal: int = 9
    adx: int = 14
    rsi: int = 14
    stochastic: int = 14
    roc: int = 12
    ao_fast: int = 5
    ao_slow: int = 34


DEFAULT_PARAMS = IndicatorParams()

# Indicator names by family, in the order of the feature table.
FAMILIES = {
    "volume": ("volume_obv", "volume_vwap", "volume_mfi"),
    "volatility": ("volatility_atr", "volatility_bbw"),
    "trend": ("trend_macd", "trend_macd_signal", "trend_ema_fast", "trend_ema_slow", "trend_adx"),
    "momentum": ("momentum_rsi", "momentum_stoch", "momentum_roc", "momentum_ao"),
    "others": ("others_dr",),
}
ALL_INDICATORS = tuple(name for names in FAMILIES.values() for name in names)

# Stored column name of each indicator; the four unnamed trend columns keep theirs.
STORED_NAMES = {
    "others_dr": "daily_return",
    "volume_obv": "volume_on_balance",
    "volume_vwap": "volume_weighted_avg_price",
    "volume_mfi": "volume_money_flow_index",
    "volatility_atr": "volatility_avg_true_range",
    "volatility_bbw": "volatility_bollinger_bands_width",
    "trend_adx": "trend_avg_directional_index",
    "momentum_rsi": "relative_strength_index",
    "momentum_stoch": "momentum_stochastic_oscillator",
    "momentum_roc": "momentum_rate_of_change",
    "momentum_ao": "momentum_awesome_oscillator",
}

FEATURE_COLUMNS = tuple(STORED_NAMES.get(name, name) for name in ALL_INDICATORS)
BAR_COLUMNS = ("open", "high", "low", "close", "adjclose", "volume")

RECURSIVE = (
    "volatility_atr",
    "trend_macd",
    "trend_macd_signal",
    "trend_ema_fast",
    "trend_ema_slow",
    "trend_adx",
    "momentum_rsi",
)
WINDOWED = tuple(name for name in ALL_INDICATORS if name not in RECURSIVE)

# Running values that no indicator shows by itself: smoothed rises and falls of the
# high and low (for ADX), smoothed gains and losses of the close (for RSI).
INNER_SMOOTHERS = ("smoothed_rise", "smoothed_fall", "smoothed_gain", "smoothed_loss")
#: Inner smoothers are stored with one bar in so many.
SMOOTHERS_EVERY = 32
#: What a later run needs of an earlier bar of a symbol to go on from it.
CARRIED = ("volume_obv", "volatility_atr", "trend_macd_signal", "trend_ema_fast", "trend_ema_slow", "trend_adx",
           *INNER_SMOOTHERS)


def _window_columns(key: str, p: IndicatorParams) -> dict[str, Column]:
    w = Window.partitionBy(key).orderBy("date")

    def last(n: int) -> Window:
        return w.rowsBetween(-(n - 1), Window.currentRow)

    t = F.row_number().over(w)
    high, low, close, volume = F.col("high"), F.col("low"), F.col("close"), F.col("volume")
    prev_close = F.lag(close).over(w)
    typical = (high + low + close) / 3
    prev_typical = F.lag(typical).over(w)
    flow = typical * volume
    mid = (high + low) / 2

    positive = F.sum(F.when(typical > prev_typical, flow).otherwise(F.lit(0.0))).over(last(p.mfi))
    negative = F.sum(F.when(typical < prev_typical, flow).otherwise(F.lit(0.0))).over(last(p.mfi))
    lowest = F.min(low).over(last(p.stochastic))
    highest = F.max(high).over(last(p.stochastic))
    close_back = F.lag(close, p.roc).over(w)

    return {
        "volume_obv": F.sum(F.when(close < prev_close, -volume).otherwise(volume)).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        "volume_vwap": F.when(
            t >= p.vwap, F.try_divide(F.sum(flow).over(last(p.vwap)), F.sum(volume).over(last(p.vwap)))
        ),
        "volume_mfi": F.when(t >= p.mfi, F.try_divide(100 * positive, positive + negative)),
        "volatility_bbw": F.when(
            t >= p.bollinger,
            F.try_divide(
                100 * 4 * F.stddev_pop(close).over(last(p.bollinger)), F.avg(close).over(last(p.bollinger))
            ),
        ),
        "momentum_stoch": F.when(t >= p.stochastic, F.try_divide(100 * (close - lowest), highest - lowest)),
        "momentum_roc": F.when(t > p.roc, 100 * (F.try_divide(close, close_back) - 1)),
        "momentum_ao": F.when(
            t >= p.ao_slow, F.avg(mid).over(last(p.ao_fast)) - F.avg(mid).over(last(p.ao_slow))
        ),
        "others_dr": F.when(t >= 2, 100 * (F.try_divide(close, prev_close) - 1)),
    }


# ---------------------------------------------------------------------------
# Recursive smoothers on one symbol's series (numpy arrays in date order).


def _ema(x: np.ndarray, alpha: float) -> np.ndarray:
    """y[0] = x[0], then y = y' + alpha * (x - y')."""
    if len(x) == 0:
        return x.astype(float)
    return pd.Series(x, dtype="float64").ewm(alpha=alpha, adjust=False).mean().to_numpy()


def _wilder(x: np.ndarray, n: int) -> np.ndarray:
    """NaN for the first n-1 values, the mean of the first n at the n-th,
    then y = y' + (x - y') / n."""
    out = np.full(len(x), np.nan)
    if len(x) < n:
        return out
    seed = sum(x[:n].tolist()) / n
    out[n - 1:] = _ema(np.concatenate(([seed], x[n:])), 1.0 / n)
    return out


def _recursive_indicators(high: np.ndarray, low: np.ndarray, close: np.ndarray, p: IndicatorParams) -> dict:
    n = len(close)
    t = np.arange(1, n + 1)
    nan = np.full(n, np.nan)
    prev_close = np.concatenate(([np.nan], close[:-1]))

    fast = _ema(close, 2.0 / (p.ema_fast + 1))
    slow = _ema(close, 2.0 / (p.ema_slow + 1))
    macd = fast - slow
    signal = nan.copy()
    if n >= p.ema_slow:
        signal[p.ema_slow - 1:] = _ema(macd[p.ema_slow - 1:], 2.0 / (p.macd_signal + 1))

    true_range = np.fmax(high - low, np.fmax(np.abs(high - prev_close), np.abs(low - prev_close)))
    if n:
        true_range[0] = high[0] - low[0]

    change = np.concatenate(([0.0], close[1:] - close[:-1]))
    gains = _ema(np.maximum(change, 0.0), 1.0 / p.rsi)
    losses = _ema(np.maximum(-change, 0.0), 1.0 / p.rsi)
    with np.errstate(divide="ignore", invalid="ignore"):
        rsi = np.where(losses == 0, 100.0, 100 * gains / (gains + losses))

    adx, rise, fall = nan.copy(), nan.copy(), nan.copy()
    if n > 1:
        up = high[1:] - high[:-1]
        down = low[:-1] - low[1:]
        plus_dm = np.where((up > down) & (up > 0), up, 0.0)
        minus_dm = np.where((down > up) & (down > 0), down, 0.0)
        plus = _wilder(plus_dm, p.adx)
        minus = _wilder(minus_dm, p.adx)
        total = plus + minus
        with np.errstate(divide="ignore", invalid="ignore"):
            dx = np.where(total == 0, 0.0, 100 * np.abs(plus - minus) / total)
        dx_values = dx[p.adx - 1:]
        if len(dx_values):
            adx[1 + p.adx - 1:] = _wilder(dx_values, p.adx)
        rise[1:], fall[1:] = plus, minus

    return {
        "volatility_atr": _wilder(true_range, p.atr),
        "trend_macd": np.where(t >= p.ema_slow, macd, nan),
        "trend_macd_signal": np.where(t >= p.ema_slow + p.macd_signal - 1, signal, nan),
        "trend_ema_fast": np.where(t >= p.ema_fast, fast, nan),
        "trend_ema_slow": np.where(t >= p.ema_slow, slow, nan),
        "trend_adx": adx,
        "momentum_rsi": np.where(t >= p.rsi, rsi, nan),
        **dict(zip(INNER_SMOOTHERS, (rise, fall, gains, losses), strict=True)),
    }


def context_bars(p: IndicatorParams) -> int:
    """Bars before a new one that its windows reach, and after which every smoother has a value."""
    return max(p.vwap, p.mfi + 1, p.atr, p.bollinger, p.ema_slow + p.macd_signal, 2 * p.adx, p.rsi, p.stochastic,
               p.roc + 1, p.ao_fast, p.ao_slow)


def _continued_indicators(high: np.ndarray, low: np.ndarray, close: np.ndarray, volume: np.ndarray,
                          carried: dict, p: IndicatorParams) -> dict:
    """Running indicators of the bars after the first one, which ``carried`` belongs to."""

    def go_on(name: str, x: np.ndarray, alpha: float) -> np.ndarray:
        return _ema(np.concatenate(([carried[name]], x)), alpha)[1:]

    last_high, last_low, last_close = high[:-1], low[:-1], close[:-1]
    high, low, close, volume = high[1:], low[1:], close[1:], volume[1:]
    fast = go_on("trend_ema_fast", close, 2.0 / (p.ema_fast + 1))
    slow = go_on("trend_ema_slow", close, 2.0 / (p.ema_slow + 1))
    true_range = np.fmax(high - low, np.fmax(np.abs(high - last_close), np.abs(low - last_close)))
    change, up, down = close - last_close, high - last_high, last_low - low
    gains = go_on("smoothed_gain", np.maximum(change, 0.0), 1.0 / p.rsi)
    losses = go_on("smoothed_loss", np.maximum(-change, 0.0), 1.0 / p.rsi)
    rise = go_on("smoothed_rise", np.where((up > down) & (up > 0), up, 0.0), 1.0 / p.adx)
    fall = go_on("smoothed_fall", np.where((down > up) & (down > 0), down, 0.0), 1.0 / p.adx)
    with np.errstate(divide="ignore", invalid="ignore"):
        direction = np.where(rise + fall == 0, 0.0, 100 * np.abs(rise - fall) / (rise + fall))
        rsi = np.where(losses == 0, 100.0, 100 * gains / (gains + losses))
    return {
        "volume_obv": carried["volume_obv"] + np.cumsum(np.where(close < last_close, -volume, volume)),
        "volatility_atr": go_on("volatility_atr", true_range, 1.0 / p.atr),
        "trend_macd": fast - slow,
        "trend_macd_signal": go_on("trend_macd_signal", fast - slow, 2.0 / (p.macd_signal + 1)),
        "trend_ema_fast": fast,
        "trend_ema_slow": slow,
        "trend_adx": go_on("trend_adx", direction, 1.0 / p.adx),
        "momentum_rsi": rsi,
        **dict(zip(INNER_SMOOTHERS, (rise, fall, gains, losses), strict=True)),
    }


def _recursive_step(names: tuple[str, ...], p: IndicatorParams):
    def step(group: pd.DataFrame) -> pd.DataFrame:
        if not group["date"].is_monotonic_increasing:
            group = group.sort_values("date", kind="stable")
        values = _recursive_indicators(
            group["high"].to_numpy(dtype="float64"),
            group["low"].to_numpy(dtype="float64"),
            group["close"].to_numpy(dtype="float64"),
            p,
        )
        return group.assign(**{name: values[name] for name in names})

    return step


def add_indicators(
    bars: DataFrame,
    names: Iterable[str] = ALL_INDICATORS,
    key: str = "symbol",
    params: IndicatorParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Add the chosen indicators, under their family names, to every bar.

    ``bars`` holds one row per ``key`` and ``date`` with high, low, close and
    volume.  Every other column passes through.
    """
    chosen = tuple(names)
    unknown = [n for n in chosen if n not in ALL_INDICATORS]
    if unknown:
        raise ValueError(f"unknown indicators: {unknown}")
    windowed = {n: c for n, c in _window_columns(key, params).items() if n in chosen}
    out = bars.withColumns(windowed) if windowed else bars
    recursive = tuple(n for n in RECURSIVE if n in chosen)
    if recursive:
        schema = StructType(
            list(out.schema.fields) + [StructField(n, DoubleType(), True) for n in recursive]
        )
        out = out.groupBy(key).applyInPandas(_recursive_step(recursive, params), schema)
    base = [c for c in bars.columns]
    return out.select(*base, *[n for n in ALL_INDICATORS if n in chosen])


def earlier_bars(p: IndicatorParams = DEFAULT_PARAMS) -> int:
    """How many bars before a symbol's new ones :func:`continue_indicators` needs."""
    return context_bars(p) + SMOOTHERS_EVERY


def continue_indicators(bars: DataFrame, params: IndicatorParams = DEFAULT_PARAMS) -> DataFrame:
    """Indicators and inner smoothers of each symbol's new bars, without its whole history.

    ``bars`` has symbol, date, high, low, close, volume, ``is_new`` and the ``CARRIED``
    values stored with some earlier bars; other columns pass through.  A symbol's new bars
    are its last ones.  Before them stand the last ``earlier_bars`` earlier ones, from
    one of which the smoothers go on, or all earlier ones if there are fewer.  The inner
    smoothers are given for every ``SMOOTHERS_EVERY``-th new bar and the last one only.
    """
    names = ("volume_obv", *RECURSIVE, *INNER_SMOOTHERS)
    windowed = _window_columns("symbol", params)
    running = windowed.pop("volume_obv")
    kept = [name for name in bars.columns if name not in ("is_new", *CARRIED)] + list(windowed)
    added = [StructField(n, DoubleType(), True) for n in (*windowed, *names)]
    schema = StructType([*[f for f in bars.schema if f.name in kept], *added])
    enough = earlier_bars(params)

    def step(group: pa.Table) -> pa.Table:
        group = group.sort_by("date")
        first = int(np.argmax(group["is_new"].to_numpy()))
        series = [group[name].to_numpy().astype("float64") for name in ("high", "low", "close", "volume")]
        if first < enough:
            values = {"volume_obv": group["running_obv"].to_numpy()} | _recursive_indicators(*series[:3], params)
            values = {name: value[first:] for name, value in values.items()}
        else:
            stored = {name: group[name].to_numpy().astype("float64") for name in CARRIED}
            last = int(np.flatnonzero(~np.isnan(stored["smoothed_gain"][:first]))[-1])
            carried = {name: value[last] for name, value in stored.items()}
            values = _continued_indicators(*[x[last:] for x in series], carried, params)
            values = {name: value[first - last - 1:] for name, value in values.items()}
        shown = np.arange(len(series[0]) - first) % SMOOTHERS_EVERY == 0
        shown[-1] = True
        values |= {name: np.where(shown, values[name], np.nan) for name in INNER_SMOOTHERS}
        result = group.slice(first).select(kept)
        for name in names:
            result = result.append_column(name, pa.array(values[name], pa.float64(), from_pandas=True))
        return result

    return bars.withColumns(windowed | {"running_obv": running}).groupBy("symbol").applyInArrow(step, schema)


def select_indicators(bars: DataFrame, names: Iterable[str] = ALL_INDICATORS, key: str = "symbol",
                      params: IndicatorParams = DEFAULT_PARAMS) -> DataFrame:
    """Key, date and the chosen indicators under their family names."""
    chosen = tuple(names)
    slim = bars.select(key, "date", "high", "low", "close", "volume")
    return add_indicators(slim, chosen, key, params).select(key, "date", *[n for n in ALL_INDICATORS if n in chosen])


def rename_features(df: DataFrame, key: str = "symbol") -> DataFrame:
    """Stored names: ``symbol`` becomes ``ticker`` and indicators take their
    table names."""
    renames = {n: STORED_NAMES[n] for n in df.columns if n in STORED_NAMES}
    if key in df.columns:
        renames[key] = "ticker"
    return df.withColumnsRenamed(renames)


def compute_indicators(bars: DataFrame, params: IndicatorParams = DEFAULT_PARAMS) -> DataFrame:
    """The feature table: every daily bar with all 15 indicators, keyed by
    ``ticker`` and ``date``."""
    cols = ["symbol", "date", *BAR_COLUMNS]
    return rename_features(add_indicators(bars.select(*cols), ALL_INDICATORS, "symbol", params)).select(
        "ticker", "date", *BAR_COLUMNS, *FEATURE_COLUMNS
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of each indicator over the daily bars of the landed
# ``price_bars`` table: symbol, date and the indicator under its stored name.
# The recursive smoothers are written as recursive CTEs over the row number.

_NUMBERED = f"""
SELECT symbol, date, high, low, close, volume,
       row_number() OVER (PARTITION BY symbol ORDER BY date) AS t,
       lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev_close,
       (high + low + close) / 3 AS tp,
       lag((high + low + close) / 3) OVER (PARTITION BY symbol ORDER BY date) AS prev_tp,
       lag(close, 12) OVER (PARTITION BY symbol ORDER BY date) AS close_back,
       (high + low) / 2 AS mid
FROM ({_BARS}) bars
"""


def _rows(n: int) -> str:
    return f"(PARTITION BY symbol ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


ON_BALANCE_VOLUME_SQL = f"""
SELECT symbol, date,
       sum(CASE WHEN close < prev_close THEN -volume ELSE volume END)
         OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS volume_on_balance
FROM ({_NUMBERED}) n
"""

VOLUME_WEIGHTED_PRICE_SQL = f"""
SELECT symbol, date,
       CASE WHEN t >= 14 AND sum(volume) OVER {_rows(14)} <> 0
            THEN sum(tp * volume) OVER {_rows(14)} / sum(volume) OVER {_rows(14)} END
         AS volume_weighted_avg_price
FROM ({_NUMBERED}) n
"""

MONEY_FLOW_INDEX_SQL = f"""
SELECT symbol, date,
       CASE WHEN t >= 14 AND p + m <> 0 THEN 100 * p / (p + m) END AS volume_money_flow_index
FROM (
  SELECT symbol, date, t,
         sum(CASE WHEN tp > prev_tp THEN tp * volume ELSE 0 END) OVER {_rows(14)} AS p,
         sum(CASE WHEN tp < prev_tp THEN tp * volume ELSE 0 END) OVER {_rows(14)} AS m
  FROM ({_NUMBERED}) n
) flows
"""

BOLLINGER_WIDTH_SQL = f"""
SELECT symbol, date,
       CASE WHEN t >= 20 AND avg(close) OVER {_rows(20)} <> 0
            THEN 100 * 4 * stddev_pop(close) OVER {_rows(20)} / avg(close) OVER {_rows(20)} END
         AS volatility_bollinger_bands_width
FROM ({_NUMBERED}) n
"""

STOCHASTIC_OSCILLATOR_SQL = f"""
SELECT symbol, date,
       CASE WHEN t >= 14 AND max(high) OVER {_rows(14)} <> min(low) OVER {_rows(14)}
            THEN 100 * (close - min(low) OVER {_rows(14)})
                 / (max(high) OVER {_rows(14)} - min(low) OVER {_rows(14)}) END
         AS momentum_stochastic_oscillator
FROM ({_NUMBERED}) n
"""

RATE_OF_CHANGE_SQL = f"""
SELECT symbol, date,
       CASE WHEN t >= 13 AND close_back <> 0 THEN 100 * (close / close_back - 1) END AS momentum_rate_of_change
FROM ({_NUMBERED}) n
"""

AWESOME_OSCILLATOR_SQL = f"""
SELECT symbol, date,
       CASE WHEN t >= 34 THEN avg(mid) OVER {_rows(5)} - avg(mid) OVER {_rows(34)} END
         AS momentum_awesome_oscillator
FROM ({_NUMBERED}) n
"""

DAILY_RETURN_SQL = f"""
SELECT symbol, date,
       CASE WHEN t >= 2 AND prev_close <> 0 THEN 100 * (close / prev_close - 1) END AS daily_return
FROM ({_NUMBERED}) n
"""


def _ema_sql(alpha: str, first: int, column: str) -> str:
    return f"""
WITH RECURSIVE n AS ({_NUMBERED}),
e(symbol, t, date, v) AS (
  SELECT symbol, t, date, close FROM n WHERE t = 1
  UNION ALL
  SELECT n.symbol, n.t, n.date, e.v + {alpha} * (n.close - e.v)
  FROM e JOIN n ON n.symbol = e.symbol AND n.t = e.t + 1
)
SELECT symbol, date, CASE WHEN t >= {first} THEN v END AS {column} FROM e
"""


EMA_FAST_SQL = _ema_sql("(2.0 / 13)", 12, "trend_ema_fast")
EMA_SLOW_SQL = _ema_sql("(2.0 / 27)", 26, "trend_ema_slow")

MACD_SQL = f"""
WITH RECURSIVE n AS ({_NUMBERED}),
e(symbol, t, date, fast, slow) AS (
  SELECT symbol, t, date, close, close FROM n WHERE t = 1
  UNION ALL
  SELECT n.symbol, n.t, n.date, e.fast + (2.0 / 13) * (n.close - e.fast), e.slow + (2.0 / 27) * (n.close - e.slow)
  FROM e JOIN n ON n.symbol = e.symbol AND n.t = e.t + 1
)
SELECT symbol, date, CASE WHEN t >= 26 THEN fast - slow END AS trend_macd FROM e
"""

MACD_SIGNAL_SQL = f"""
WITH RECURSIVE n AS ({_NUMBERED}),
e(symbol, t, date, fast, slow, sig) AS (
  SELECT symbol, t, date, close, close, CAST(NULL AS DOUBLE) FROM n WHERE t = 1
  UNION ALL
  SELECT n.symbol, n.t, n.date,
         e.fast + (2.0 / 13) * (n.close - e.fast),
         e.slow + (2.0 / 27) * (n.close - e.slow),
         CASE WHEN n.t < 26 THEN NULL
              WHEN n.t = 26 THEN (e.fast + (2.0 / 13) * (n.close - e.fast)) - (e.slow + (2.0 / 27) * (n.close - e.slow))
              ELSE e.sig + 0.2 * (((e.fast + (2.0 / 13) * (n.close - e.fast))
                                  - (e.slow + (2.0 / 27) * (n.close - e.slow))) - e.sig) END
  FROM e JOIN n ON n.symbol = e.symbol AND n.t = e.t + 1
)
SELECT symbol, date, CASE WHEN t >= 34 THEN sig END AS trend_macd_signal FROM e
"""

RELATIVE_STRENGTH_INDEX_SQL = f"""
WITH RECURSIVE n AS ({_NUMBERED}),
e(symbol, t, date, g, d) AS (
  SELECT symbol, t, date, CAST(0 AS DOUBLE), CAST(0 AS DOUBLE) FROM n WHERE t = 1
  UNION ALL
  SELECT n.symbol, n.t, n.date,
         e.g + (greatest(n.close - n.prev_close, 0) - e.g) / 14,
         e.d + (greatest(n.prev_close - n.close, 0) - e.d) / 14
  FROM e JOIN n ON n.symbol = e.symbol AND n.t = e.t + 1
)
SELECT symbol, date,
       CASE WHEN t < 14 THEN NULL WHEN d = 0 THEN 100 ELSE 100 * g / (g + d) END AS relative_strength_index
FROM e
"""

AVERAGE_TRUE_RANGE_SQL = f"""
WITH RECURSIVE n AS (
  SELECT *, CASE WHEN t = 1 THEN high - low
                 ELSE greatest(high - low, abs(high - prev_close), abs(low - prev_close)) END AS tr
  FROM ({_NUMBERED}) b
),
seed AS (
  SELECT symbol, avg(tr) AS a FROM n WHERE t <= 10 GROUP BY symbol HAVING count(*) = 10
),
e(symbol, t, date, a) AS (
  SELECT n.symbol, n.t, n.date, seed.a FROM n JOIN seed ON seed.symbol = n.symbol WHERE n.t = 10
  UNION ALL
  SELECT n.symbol, n.t, n.date, e.a + (n.tr - e.a) / 10
  FROM e JOIN n ON n.symbol = e.symbol AND n.t = e.t + 1
)
SELECT n.symbol, n.date, e.a AS volatility_avg_true_range
FROM n LEFT JOIN e ON e.symbol = n.symbol AND e.t = n.t
"""
