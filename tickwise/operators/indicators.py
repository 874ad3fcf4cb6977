"""Technical indicators over per-symbol bar series.

The formulas are the project's own and differ from textbook versions on
purpose (they are what the models were trained on):

- ``rsi`` uses simple means of gains and losses, not Wilder smoothing; the
  first change counts as 0; no losses gives 100 and a flat window NULL.
- ``cmf`` is a money-flow share in [0, 1]: up-close money flow over total.
- ``adx`` is unbounded: a mean of 100 * |DI+ / DI-|.
- ``macd`` is the histogram (line minus signal), EMAs seeded at the first close.

All windows are per symbol in time order; a statistic over n rows is NULL
until n values are present.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickwise.functions import rolling as R
from tickwise.functions.numeric import div, nan_to_null


def by_date(key: str = "symbol", order: str | list[str] = "date") -> WindowSpec:
    order = [order] if isinstance(order, str) else order
    return Window.partitionBy(key).orderBy(*order)


def close_change(w: WindowSpec, c: str = "c") -> Column:
    """c - previous c, with the first row taken as 0."""
    return F.coalesce(F.col(c) - F.lag(c).over(w), F.lit(0.0))


def rsi(d: Column | str, n: int, w: WindowSpec) -> Column:
    d = F.col(d) if isinstance(d, str) else d
    up = R.ma(F.greatest(d, F.lit(0.0)), n, w)
    down = R.ma(F.greatest(-d, F.lit(0.0)), n, w)
    return F.lit(100.0) * div(up, up + down)


def roc(x: str, n: int, w: WindowSpec) -> Column:
    return F.lit(100.0) * R.pct(x, n, w)


def true_range(w: WindowSpec) -> Column:
    pc = F.lag("c").over(w)
    return F.greatest(F.col("h") - F.col("l"), F.abs(F.col("h") - pc), F.abs(F.col("l") - pc))


def daily_indicators(daily: DataFrame, rsi_n: int = 14, roc_n: int = 10, cmf_n: int = 20, bb_n: int = 20,
                     bb_k: float = 2.0) -> DataFrame:
    """RSI, ROC, money-flow share, Bollinger bands and true range per symbol and date."""
    w = by_date()
    base = daily.select("symbol", "date", "o", "h", "l", "c", "v", close_change(w).alias("d"))
    mf = F.col("v") * (F.col("h") + F.col("l") + F.col("c")) / 3.0
    pos = R.total(F.when(F.col("d") > 0, mf).otherwise(0.0), cmf_n, w)
    neg = R.total(F.when(F.col("d") < 0, mf).otherwise(0.0), cmf_n, w)
    bbm = R.ma("c", bb_n, w)
    band = F.lit(bb_k) * R.sd("c", bb_n, w)
    layer = base.select(
        "symbol", "date", "c",
        rsi("d", rsi_n, w).alias("rsi"),
        roc("c", roc_n, w).alias("roc"),
        div(pos, pos + neg).alias("cmf"),
        bbm.alias("bbm"), (bbm + band).alias("bbu"), (bbm - band).alias("bbl"),
        true_range(w).alias("TR"),
    )
    cat = (F.when(F.col("c") > F.col("bbu"), 1).when(F.col("c") < F.col("bbl"), -1).otherwise(0)).cast("int")
    return layer.select("symbol", "date", "rsi", "roc", "cmf", "bbm", "bbu", "bbl", cat.alias("bb_category"), "TR")


def adx_series(daily: DataFrame, n: int = 14) -> DataFrame:
    """Directional-movement indicator with every intermediate column."""
    w = by_date()
    pc = F.lag("c").over(w)
    a = daily.select(
        "symbol", "date",
        (F.col("h") - F.col("l")).alias("H_L"),
        (F.col("h") - pc).alias("H_PrevClose"),
        (pc - F.col("l")).alias("PrevClose_L"),
    )
    hp, pl = F.col("H_PrevClose"), F.col("PrevClose_L")
    b = a.select(
        "*",
        F.coalesce((hp > pl) & (hp > 0), F.lit(False)).alias("DMplus"),
        F.coalesce((pl > hp) & (pl > 0), F.lit(False)).alias("DMminus"),
    )
    plus = F.when(F.col("DMplus"), div(hp, F.col("H_L"))).otherwise(0.0)
    minus = F.when(F.col("DMminus"), div(pl, F.col("H_L"))).otherwise(0.0)
    c = b.select("*", R.ma(plus, n, w).alias("DIplus"), R.ma(minus, n, w).alias("DIminus"))
    d = c.select("*", F.abs(div(F.col("DIplus"), F.col("DIminus"))).alias("DX"))
    return d.select("*", R.ma(F.lit(100.0) * F.col("DX"), n, w).alias("adx"))


def rolling_slope(daily: DataFrame, lengths: tuple[int, ...] = (7, 14)) -> DataFrame:
    """Least-squares slope of close and volume over the last n rows.

    The slope is invariant to shifting x, so the row number stands in for
    x = 0..n-1. The first value appears on row n + 1.
    """
    w = by_date()
    rn = F.row_number().over(w)
    base = daily.select("symbol", "date", "c", "v", rn.alias("rn"))
    cols = []
    for y, name in (("c", "close"), ("v", "volume")):
        for n in lengths:
            frame = w.rowsBetween(-(n - 1), 0)
            ok = (F.col("rn") > n) & R.full(y, n, w)
            slope = F.regr_slope(F.col(y), F.col("rn").cast("double")).over(frame)
            cols.append(F.when(ok, slope).alias(f"{name}_slope_{n}"))
    return base.select("symbol", "date", *cols)


def garman_klass(daily: DataFrame, n: int = 20, periods: int = 252) -> DataFrame:
    """Annualized Garman-Klass volatility over the last n rows and over all rows so far."""
    w = by_date()
    g = (F.lit(0.5) * F.pow(F.log(F.col("h") / F.col("l")), 2)
         - F.lit(2.0 * np.log(2.0) - 1.0) * F.pow(F.log(F.col("c") / F.col("o")), 2))
    base = daily.select("symbol", "date", g.alias("g"))
    running = F.avg("g").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return base.select(
        "symbol", "date",
        nan_to_null(F.sqrt(F.lit(float(periods)) * R.ma("g", n, w))).alias(f"gk_{n}"),
        nan_to_null(F.sqrt(F.lit(float(periods)) * running)).alias("gk_all"),
    )


def recent_max_position(daily: DataFrame, n: int = 30) -> DataFrame:
    """Highest high of the last n rows and how many rows ago it was (earliest tie)."""
    w = by_date()
    rn = F.row_number().over(w)
    base = daily.select("symbol", "date", "h", rn.alias("rn"))
    best = F.max(F.struct(F.col("h").alias("h"), (-F.col("rn")).alias("neg_rn"))).over(w.rowsBetween(-(n - 1), 0))
    ok = R.full("h", n, w)
    layer = base.select("symbol", "date", "rn", F.when(ok, best).alias("best"))
    return layer.select(
        "symbol", "date",
        F.col("best.h").alias(f"max_{n}"),
        (F.col("rn") + F.col("best.neg_rn")).cast("int").alias("bars_since_max"),
    )


def _ema(x: np.ndarray, span: int) -> np.ndarray:
    return pd.Series(x).ewm(span=span, adjust=False).mean().to_numpy()


MACD_SCHEMA = "symbol string, date date, macd_line double, macd_signal double, macd double, macd_15MA double"


def _macd_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("date")
    c = pdf["c"].to_numpy(dtype="float64")
    line = _ema(c, 12) - _ema(c, 26)
    signal = _ema(line, 9)
    hist = line - signal
    ma15 = pd.Series(hist).rolling(15, min_periods=15).mean().to_numpy()
    return pd.DataFrame({
        "symbol": pdf["symbol"].to_numpy(), "date": pdf["date"].to_numpy(),
        "macd_line": line, "macd_signal": signal, "macd": hist, "macd_15MA": ma15,
    })


def macd_series(daily: DataFrame, first_date: str | None = None) -> DataFrame:
    """MACD histogram per symbol and date: EMA12 - EMA26 of close, less its EMA9.

    The EMA is a recursive fold, so each symbol's daily series (one row per
    trading day, bounded by the calendar) is folded in one pandas call.
    """
    d = daily.select("symbol", "date", "c")
    if first_date is not None:
        d = d.filter(F.col("date") >= F.lit(first_date).cast("date"))
    return d.groupBy("symbol").applyInPandas(_macd_group, MACD_SCHEMA)


def macd_restarted(macd: Column, macd_15ma: Column, first: Column, rows: Column) -> tuple[Column, Column]:
    """MACD and its 15-row mean as if all EMAs had started ``rows`` rows ago, at the row ``first``.

    ``first`` holds that row's close ``c`` and its EMAs over the longer history: ``_ema12``,
    ``_ema26`` and ``_signal``. An EMA that starts at a row differs from the longer one by
    its difference there, which shrinks by a constant factor each row. The signal line
    averages two such differences and adds its own, so the MACD's difference is a sum of
    three geometric series, and so is that of its mean.
    """
    fast, slow, smooth = (1 - 2 / (span + 1) for span in (12, 26, 9))
    off_fast, off_slow = first["c"] - first["_ema12"], first["c"] - first["_ema26"]
    through_fast, through_slow = ((1 - smooth) * q / (q - smooth) for q in (fast, slow))
    terms = [(fast, off_fast * (1 - through_fast)), (slow, -off_slow * (1 - through_slow)),
             (smooth, first["_signal"] + off_fast * through_fast - off_slow * through_slow)]
    now = [weight * F.pow(F.lit(q), rows) for q, weight in terms]
    mean = [x * ((1 - q ** -15) / (1 - 1 / q) / 15) for x, (q, _) in zip(now, terms)]
    return macd + now[0] + now[1] + now[2], macd_15ma + mean[0] + mean[1] + mean[2]
