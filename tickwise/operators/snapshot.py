"""Wide point-in-time feature rows per (symbol, decision slot).

A slot's row depends only on the latest session bar that ended by the slot,
so hourly and daily features are evaluated as of every session bar (see
``pointintime``) and each slot joins its bar. Benchmark-relative columns come
from the benchmark's own row at the same slot, a calendar-bounded side.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise import BENCHMARK_SYMBOL
from tickwise.functions.numeric import div, ratio_change, rel, rnd
from tickwise.operators import pointintime as PT
from tickwise.operators.alerts import HISTORY_DAYS, MIN_HISTORY_BARS, _history_counts, alert_types, cd_vol
from tickwise.operators.bars import daily_bars, hourly_bars, partial_day_rows, slot_states
from tickwise.operators.features import bar_volume_features
from tickwise.operators.indicators import _ema, macd_restarted

VOLUME_COLUMNS = [
    "volume_5MA", "volume_14MA", "volume_28MA", "volume_56MA", "volume_84MA", "volume_14_56MA_diff",
    "volume_14_84MA_diff", "volume_28_84MA_diff", "volume_sum15", "volume_sum15_5DMA", "volume_sum15_10DMA",
    "volume_sum15_5DMA_diff", "volume_sum15_10DMA_diff",
]
HOURLY_COLUMNS = [
    "price_change_absolute_H", "price_change_H", "price_range_H", "price_range_8MA", "price_range_8MA_diff",
    "return_vol_8H", "return_vol_8H_diff", "ret_vol_stddev40H", "ret_vol_stddev40H_diff", "volume_vol_stddev40H",
    "volume_vol_stddev40H_diff", "range_vol_stddev40H", "range_vol_stddev40H_diff", "rsiH", "rsiH_15MA",
    "rsiH_15MA_diff", "roc8H", "roc8H_15MA", "roc8H_15MA_diff",
]
DAILY_COLUMNS = [
    "price_change_absolute_D", "price_change_D", "price_range_D", "price_range_5DMA", "price_range_5DMA_diff",
    "return_vol_5D", "return_vol_5D_diff", "return_vol_10D", "return_vol_10D_diff", "ret_vol_stddev20D",
    "ret_vol_stddev20D_diff", "range_vol_stddev20D", "range_vol_stddev20D_diff", "price_3Ddiff", "price_5Ddiff",
    "price_10Ddiff", "price_20Ddiff", "price_3D20D_diff", "close_20DMA", "close_20DMA_diff", "close_10DMA",
    "close_10DMA_diff", "rsi", "rsi_15MA", "rsi_15MA_diff", "roc", "roc3", "roc5", "roc_15MA", "roc_15MA_diff",
    "High_Low", "High_Close", "Low_Close", "TR", "H_L", "H_PrevClose", "PrevClose_L", "DMplus", "DMminus",
    "DIplus", "DIminus", "DX", "adx", "macd", "macd_15MA", "macd_15MA_diff", "bbu", "bbl", "bbm", "bb_spread",
    "bb_trend", "bb_category", "cmf", "cmf_15MA", "cmf_15MA_diff", "max_30", "min_30", "max_30_diff",
    "min_30_diff", "roc_vol", "roc_vol3", "roc_vol5", "roc_vol_15MA", "roc_vol_15MA_diff",
]
BENCHMARK_COLUMNS = ["IDX_diff_H", "IDX_diff_D", "IDX_5d", "IDX_20d", "IDX_5d_diff", "IDX_20d_diff", "IDX_range_vol"]
# The model's input vector: 3 calendar, 13 volume, 19 hourly, 64 daily, 7 benchmark and 5 trailing columns,
# in the order the models were trained on (hyphens of the historical names written as underscores).
MODEL_INPUT_COLUMNS = (["hour", "day", "month"] + VOLUME_COLUMNS + HOURLY_COLUMNS + DAILY_COLUMNS
                       + BENCHMARK_COLUMNS + ["minute", "cd_vol", "day_of_week", "day_of_month", "year"])

EMA_SCHEMA = "symbol string, date date, _ema12 double, _ema26 double, _signal double"


def _ema_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("date")
    c = pdf["c"].to_numpy(dtype="float64")
    e12, e26 = _ema(c, 12), _ema(c, 26)
    return pd.DataFrame({"symbol": pdf["symbol"].to_numpy(), "date": pdf["date"].to_numpy(),
                         "_ema12": e12, "_ema26": e26, "_signal": _ema(e12 - e26, 9)})


def daily_ema_inputs(daily: DataFrame) -> DataFrame:
    """Closed-day EMA12, EMA26 and the EMA9 signal of their difference, per symbol (one fold per symbol)."""
    return daily.select("symbol", "date", "c").groupBy("symbol").applyInPandas(_ema_group, EMA_SCHEMA)


def _running(session: DataFrame, bucket: list[str]) -> DataFrame:
    w = Window.partitionBy("symbol", *bucket).orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    return session.select(
        "symbol", "t", *bucket,
        F.first("o").over(w).alias("o"), F.max("h").over(w).alias("h"), F.min("l").over(w).alias("l"),
        F.col("c"), F.sum("v").over(w).alias("v"),
    )


def _within_lookback(daily: DataFrame, lookback_days: int) -> DataFrame:
    """Adds to closed days how many days the lookback holds (``_days``) and its first day with its EMAs (``_first``)."""
    day = F.datediff("date", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("symbol").orderBy(day).rangeBetween(-lookback_days, 0)
    return daily.select("*", F.count(F.lit(1)).over(w).alias("_days"),
                        F.first(F.struct("c", "_ema12", "_ema26", "_signal")).over(w).alias("_first"))


def _from_lookback(asof: DataFrame) -> DataFrame:
    """Daily features as they are when history starts at the lookback, however much of it was read.

    EMAs start at the first day of the lookback. A feature that reads days before it is
    null; the flags and the band category are then 0, as at the start of any series.
    """
    days, rows = F.col("_days"), PT.reach(PT.daily_spec())
    macd, mean = macd_restarted(F.col("macd"), F.col("macd_15MA"), F.col("_first"), days - 1)
    asof = asof.withColumns({"macd": macd, "macd_15MA": mean}).withColumn("macd_15MA_diff", rel("macd", "macd_15MA"))
    start = {"DMplus": F.lit(False), "DMminus": F.lit(False), "bb_category": F.lit(0)}
    cut = {c: F.when(days > rows[c], F.col(c)) for c in DAILY_COLUMNS}
    return asof.select("symbol", "t", F.struct("return_vol_5D", "return_vol_10D").alias("volatility"),
                       *[(F.coalesce(x, start[c]) if c in start else x).alias(c) for c, x in cut.items()])


def bar_asof_features(session: DataFrame, bar_filter: Column | None = None, lookback_days: int = HISTORY_DAYS) -> DataFrame:
    """Hourly, daily and volume features of session bars as of their close.

    ``bar_filter`` (a predicate on session columns) limits the as-of
    evaluation to the bars it keeps; the closed series and running in-bucket
    aggregates still cover all bars.
    """
    hourly = hourly_bars(session)
    daily = daily_bars(session)
    hspec, dspec = PT.hourly_spec(), PT.daily_spec()

    h_closed = PT.closed_features(hourly.select("symbol", "date", "hour", "o", "h", "l", "c", "v"),
                                  hspec, "symbol", ["date", "hour"])
    keep = session.filter(bar_filter) if bar_filter is not None else session
    h_rows = _running(session.withColumn("hour", F.hour("ts")), ["date", "hour"])
    h_rows = h_rows.join(keep.select("symbol", "t"), ["symbol", "t"], "left_semi") if bar_filter is not None else h_rows
    h_asof = PT.asof_features(h_rows, h_closed, hspec, ["symbol", "date", "hour"])
    h_asof = h_asof.select("symbol", "t", *HOURLY_COLUMNS)

    d_in = daily.select("symbol", "date", "o", "h", "l", "c", "v").join(daily_ema_inputs(daily), ["symbol", "date"])
    d_closed = _within_lookback(PT.closed_features(d_in, dspec, "symbol", ["date"]), lookback_days)
    d_rows = _running(session, ["date"])
    d_rows = d_rows.join(keep.select("symbol", "t"), ["symbol", "t"], "left_semi") if bar_filter is not None else d_rows
    d_asof = _from_lookback(PT.asof_features(d_rows, d_closed, dspec, ["symbol", "date"], keep=("_days", "_first")))

    vol = bar_volume_features(session)
    by_start = Window.partitionBy("symbol").orderBy("t")
    half_hour = session.withColumns({"std_volatility": ratio_change("c", F.lag("c").over(by_start)),
                                     "range_volatility": div(F.col("h") - F.col("l"), "c")})
    half_hour = half_hour.filter(bar_filter) if bar_filter is not None else half_hour
    extra = half_hour.select("symbol", "t", "vw", "n", "std_volatility", "range_volatility")
    return extra.join(h_asof, ["symbol", "t"]).join(d_asof, ["symbol", "t"]).join(vol, ["symbol", "t"])


def feature_rows(session: DataFrame, benchmark: str = BENCHMARK_SYMBOL, min_history: int = MIN_HISTORY_BARS,
                 digits: int = 6, slot_filter: Column | None = None, bar_filter: Column | None = None,
                 lookback_days: int = HISTORY_DAYS, slot_columns: DataFrame | None = None) -> DataFrame:
    """One wide feature row per (symbol, date, slot) with at least ``min_history`` bars in 112 days.

    Daily features see the last ``lookback_days`` days, so a slot has the same row whether
    ``session`` holds just these days or years of history.

    ``slot_filter`` (on slot columns) and ``bar_filter`` (on session columns,
    a superset of the bars the kept slots use) restrict the work to, e.g., one
    decision time. Rows also carry ``alert_types``, the threshold screens the
    row passes, and ``volatility``, both from unrounded inputs exactly as in the slot alert job.

    ``slot_columns`` (symbol, date, hour, minute and more) adds its columns at the end and drops slots
    that it does not have. It meets the slots before their features do, so no wide row moves for it.
    """
    slot = ["symbol", "date", "hour", "minute"]
    slots = slot_states(session)
    if slot_filter is not None:
        slots = slots.filter(slot_filter)
    history = _history_counts(session, slots)
    per_bar = bar_asof_features(session, bar_filter, lookback_days)
    known = slots.join(history, slot).filter(F.col("history_bars") >= min_history)
    rows = known.join(per_bar, ["symbol", "t"])
    bench = rows.filter(F.col("symbol") == benchmark).select(
        "date", "hour", "minute",
        F.col("price_change_H").alias("_b_pc_h"), F.col("price_change_D").alias("_b_pc_d"),
        F.col("price_5Ddiff").alias("IDX_5d"), F.col("price_20Ddiff").alias("IDX_20d"),
        F.col("price_range_D").alias("IDX_range_vol"),
    )
    added = [c for c in slot_columns.columns if c not in slot] if slot_columns is not None else []
    if slot_columns is not None:
        rows = known.join(slot_columns, slot).join(per_bar, ["symbol", "t"])
    # One symbol has at most twelve slots a day: every task can hold them, and the wide rows stay where they are.
    j = rows.join(F.broadcast(bench), ["date", "hour", "minute"], "left")
    own_h, own_d = F.col("price_change_H"), F.col("price_change_D")
    bench_cols = [
        div(F.abs(own_h) - F.abs("_b_pc_h"), F.abs(own_h)).alias("IDX_diff_H"),
        div(F.abs(own_d) - F.abs("_b_pc_d"), F.abs(own_d)).alias("IDX_diff_D"),
        "IDX_5d", "IDX_20d",
        div(F.col("price_5Ddiff") - F.col("IDX_5d"), F.col("price_5Ddiff")).alias("IDX_5d_diff"),
        div(F.col("price_20Ddiff") - F.col("IDX_20d"), F.col("price_20Ddiff")).alias("IDX_20d_diff"),
        "IDX_range_vol",
    ]
    calendar = [F.dayofmonth("date").alias("day"), F.month("date").alias("month"),
                F.weekday("date").alias("day_of_week"), F.dayofmonth("date").alias("day_of_month"),
                F.year("date").alias("year")]
    screens = alert_types(cd_vol(F.col("price_change_D"), F.col("return_vol_5D")), F.col("volume_14_56MA_diff"))
    out = j.select("symbol", "date", "hour", "minute", "slot_ts", "alert_price", "vw", "n", "std_volatility",
                   "range_volatility", "history_bars",
                   *calendar, *VOLUME_COLUMNS, *HOURLY_COLUMNS, *DAILY_COLUMNS, *bench_cols,
                   screens.alias("alert_types"), "volatility", *added)
    rounded = [rnd(F.col(c), digits).alias(c) if isinstance(out.schema[c].dataType, T.DoubleType) and
               c not in ("alert_price", *added) else F.col(c) for c in out.columns]
    out = out.select(*rounded)
    return out.select(*[c for c in out.columns if c not in added], cd_vol(F.col("price_change_D"), F.col("return_vol_5D")).alias("cd_vol"),
                      rnd(div("price_3Ddiff", "return_vol_5D"), 3).alias("cd_vol3"), *added)


def model_inputs(features: DataFrame, keys: list[str]) -> DataFrame:
    """Keys plus the ordered model input columns, boolean flags as 0/1.

    ``hour`` and ``minute`` are model inputs themselves, so keys naming them
    are not repeated in front of the vector.
    """
    cols = [F.col(c).cast("int").alias(c) if c in ("DMplus", "DMminus") else F.col(c) for c in MODEL_INPUT_COLUMNS]
    return features.select(*[k for k in keys if k not in MODEL_INPUT_COLUMNS], *cols)


def legacy_daily_analytics(hourly: DataFrame, daily: DataFrame, hour: int = 15) -> DataFrame:
    """The legacy daily set per (symbol, date) as it stood at ``hour``: closed history plus the partial day."""
    w = Window.partitionBy("symbol").orderBy("date")
    closed = (daily.select("symbol", "date", "o", "h", "l", "c", "v", F.row_number().over(w).alias("_r"))
              .join(daily_ema_inputs(daily), ["symbol", "date"]))
    spec = PT.legacy_spec(hour)
    carried = PT.closed_features(closed, spec, "symbol", ["date"])
    asof = partial_day_rows(hourly, daily, (hour,)).select("symbol", "date", "o", "h", "l", "c", "v")
    asof = asof.join(closed.select("symbol", "date", "_r"), ["symbol", "date"])
    out = PT.asof_features(asof, carried, spec, ["symbol", "date"])
    return out.select("symbol", "date", F.lit(hour).alias("hour"), *PT.feature_names(spec))
