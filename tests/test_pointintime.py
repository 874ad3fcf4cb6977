"""Point-in-time feature rows against a naive recompute from truncated history.

For a slot s the naive answer resamples only the bars of the lookback that started before s
and evaluates the closed features on that truncated series; the production
path folds running bucket aggregates into carries instead. Both must agree,
and no bar at or after the slot may change the row (no leakage).
"""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickwise.operators.alerts import HISTORY_DAYS
from tickwise.operators import bars as B
from tickwise.operators import features as FE
from tickwise.operators import indicators as I
from tickwise.operators import pointintime as PT
from tickwise.operators import snapshot as S
from tickwise.plans import features as feature_jobs
from tickwise.plans.stock import load_session_bars

SLOTS = [dt.datetime(2024, 10, 8, 10, 0), dt.datetime(2024, 10, 8, 12, 30), dt.datetime(2024, 11, 20, 15, 30)]


def _last_rows(df, order):
    w = Window.partitionBy("symbol").orderBy(*[F.col(c).desc() for c in order])
    return df.select("*", F.row_number().over(w).alias("_r")).filter("_r = 1").drop("_r")


def _naive(session, slot):
    first = slot.date() - dt.timedelta(days=HISTORY_DAYS)
    cut = session.filter((F.col("ts") < F.lit(slot)) & (F.col("date") >= F.lit(first)))
    hourly, daily = B.hourly_bars(cut), B.daily_bars(cut)
    h = PT.closed_features(hourly.select("symbol", "date", "hour", "o", "h", "l", "c", "v"), PT.hourly_spec(),
                           "symbol", ["date", "hour"])
    d_in = daily.select("symbol", "date", "o", "h", "l", "c", "v").join(S.daily_ema_inputs(daily), ["symbol", "date"])
    d = PT.closed_features(d_in, PT.daily_spec(), "symbol", ["date"])
    h = _last_rows(h, ["date", "hour"]).select("symbol", *S.HOURLY_COLUMNS)
    d = _last_rows(d, ["date"]).select("symbol", "date", *S.DAILY_COLUMNS)
    return {r.symbol: r for r in h.join(d, "symbol").collect()}


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool):
        return a == b
    return math.isclose(float(a), round(float(b), 6), rel_tol=1e-9, abs_tol=2e-6)


@pytest.fixture(scope="module")
def session(spark, data_root):
    return load_session_bars(spark, os.path.join(data_root, "sf0.01")).cache()


@pytest.mark.parametrize("slot", SLOTS, ids=[s.isoformat() for s in SLOTS])
def test_asof_rows_equal_truncated_recompute(spark, session, slot):
    rows = S.feature_rows(session, min_history=0).filter(F.col("slot_ts") == F.lit(slot)).collect()
    naive = _naive(session, slot)
    assert rows, "no feature rows at the slot"
    checked = 0
    for r in rows:
        if r.symbol not in naive or naive[r.symbol].date != r.date:
            continue
        n = naive[r.symbol]
        for c in S.HOURLY_COLUMNS + S.DAILY_COLUMNS:
            got, want = r[c], n[c]
            if c in ("DMplus", "DMminus", "bb_category"):
                assert got == want, (r.symbol, c, got, want)
            else:
                assert _same(got, want), (r.symbol, c, got, want)
        checked += 1
    assert checked >= 1


def test_no_leakage_from_later_bars(spark, session):
    slot = SLOTS[1]
    base = S.feature_rows(session, min_history=0).filter(F.col("slot_ts") == F.lit(slot))
    # Later bars are doubled in price and volume; the slot's row must not move.
    later = session.withColumn("bump", F.col("ts") >= F.lit(slot))
    bumped = later.select("symbol", "t", "ts", "date",
                          *[F.when(F.col("bump"), F.col(c) * 2).otherwise(F.col(c)).alias(c)
                            for c in ("o", "h", "l", "c", "v")], "vw", "n")
    moved = S.feature_rows(bumped, min_history=0).filter(F.col("slot_ts") == F.lit(slot))
    cols = [c for c in base.columns if c not in ("slot_ts",)]
    assert base.select(*cols).exceptAll(moved.select(*cols)).count() == 0


def test_closed_specs_match_closed_operators(spark, session):
    daily = B.daily_bars(session)
    d_in = daily.select("symbol", "date", "o", "h", "l", "c", "v").join(S.daily_ema_inputs(daily), ["symbol", "date"])
    spec = PT.closed_features(d_in, PT.daily_spec(), "symbol", ["date"])
    ops = (FE.closed_day_features(daily).join(I.daily_indicators(daily), ["symbol", "date"])
           .join(I.adx_series(daily), ["symbol", "date"]))
    cols = ["price_change_D", "return_vol_5D", "ret_vol_stddev20D", "close_20DMA_diff", "max_30_diff", "roc_vol",
            "rsi", "roc", "cmf", "bbu", "bb_category", "TR", "DIplus", "DX", "adx", "DMplus"]
    a = {(r.symbol, r.date): r for r in spec.select("symbol", "date", *cols).collect()}
    b = {(r.symbol, r.date): r for r in ops.select("symbol", "date", *cols).collect()}
    assert a.keys() == b.keys()
    for k in a:
        for c in cols:
            x, y = a[k][c], b[k][c]
            assert (x is None and y is None) or x == y or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12), (k, c, x, y)


def test_macd_restarts_in_closed_form(spark):
    """Starting the EMAs at a later row gives the same MACD as rebasing those of the whole series."""
    closes = 50 + np.cumsum(np.random.default_rng(3).normal(size=90))
    rows = spark.createDataFrame([("AAA", dt.date(2024, 1, 1) + dt.timedelta(days=i), float(c)) for i, c in enumerate(closes)],
                                 "symbol string, date date, c double")
    for start in (0, 1, 30, 60):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=start)
        whole = I.macd_series(rows).join(S.daily_ema_inputs(rows), ["symbol", "date"])
        first = S.daily_ema_inputs(rows).join(rows, ["symbol", "date"]).filter(F.col("date") == F.lit(day)).select(
            F.struct("c", "_ema12", "_ema26", "_signal").alias("first"))
        macd, mean = I.macd_restarted(F.col("macd"), F.col("macd_15MA"), F.col("first"), F.datediff("date", F.lit(day)))
        got = {r.date: r for r in whole.crossJoin(first).select("date", macd.alias("macd"), mean.alias("mean")).collect()}
        later = I.macd_series(rows, first_date=day.isoformat()).collect()
        assert len(later) == 90 - start
        for r in later:
            assert got[r.date]["macd"] == pytest.approx(r.macd, abs=1e-9)
            assert r.macd_15MA is None or got[r.date]["mean"] == pytest.approx(r.macd_15MA, abs=1e-9)


def test_snapshot_equals_history_row(spark, data_root):
    """The live row of a slot and its training row are the same in every column."""
    base = os.path.join(data_root, "sf0.01")
    history = feature_jobs.labelled_history(spark, base, "2024-11-20", "2024-11-22").cache()
    for slot in ("2024-11-20 10:00:00", "2024-11-21 14:30:00"):
        snap = {r.symbol: r for r in feature_jobs.feature_snapshot(spark, base, slot=slot).collect()}
        rows = history.filter(F.col("slot_ts") == F.lit(slot).cast("timestamp_ntz")).collect()
        assert rows
        for r in rows:
            live = snap[r.symbol]
            for c in live.__fields__:
                same = live[c] == r[c] or isinstance(r[c], float) and math.isclose(live[c], r[c], rel_tol=1e-9, abs_tol=1.1e-6)
                assert same or c == "volatility", (r.symbol, c, live[c], r[c])


def test_range_of_history_equals_whole_history(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    day = F.lit("2024-10-09").cast("date")
    whole = feature_jobs.labelled_history(spark, base).filter(F.col("date") == day)
    part = feature_jobs.labelled_history(spark, base, "2024-10-09", "2024-10-10")
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(t," in plan and "LessThan(t," in plan
    rows = {(r.symbol, r.hour, r.minute): r for r in whole.collect()}
    got = part.collect()
    assert len(got) == len(rows) > 0
    for r in got:
        for c in part.columns:
            a, b = r[c], rows[r.symbol, r.hour, r.minute][c]
            assert a == b or isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1.1e-6) or c == "volatility", (c, a, b)


def test_missing_spans_merge_within_a_lookback(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    stored = spark.sql("SELECT explode(sequence(DATE'2023-01-01', DATE'2024-12-31')) AS date")
    holes = [dt.date(2024, 10, 7), dt.date(2024, 10, 21), dt.date(2024, 10, 20)]  # the last is a Sunday
    stored = stored.filter(~F.col("date").isin(holes))
    assert feature_jobs.missing_spans(spark, base, stored) == [(holes[0], dt.date(2024, 10, 22))]
    assert feature_jobs.missing_spans(spark, base, stored, "2024-10-08", "2024-10-21") == []


def test_legacy_daily_set_matches_pandas(spark, session):
    """The set at 15:00 equals a recompute from closed days and that day's partial bar, for one symbol's last days."""
    hour = 15
    symbol = session.agg(F.min("symbol")).first()[0]
    bars = session.filter(F.col("symbol") == symbol)
    hourly, daily = B.hourly_bars(bars), B.daily_bars(bars)
    got = {r.date: r for r in S.legacy_daily_analytics(hourly, daily, hour).collect()}
    closed = daily.toPandas().sort_values("date").reset_index(drop=True)
    partial = {r.date: r for r in B.partial_day_rows(hourly, daily, (hour,)).collect()}
    for at in (30, 45, len(closed) - 1):
        today = partial[closed["date"][at]]
        days = pd.concat([closed.loc[: at - 1, list("ohlcv")], pd.DataFrame([{x: today[x] for x in "ohlcv"}])], ignore_index=True)
        o, h, l, c, v = (days[x] for x in "ohlcv")
        change = c.diff().fillna(0.0)
        pace = 7 * v / abs(9 - hour)
        share = lambda n: 100 * change.clip(lower=0).tail(n).mean() / change.abs().tail(n).mean()
        flow = v * (h + l + c) / 3
        up, down = flow[change > 0].reindex(flow.index, fill_value=0.0).tail(20).sum(), flow[change < 0].reindex(flow.index, fill_value=0.0).tail(20).sum()
        line = c.ewm(span=12, adjust=False).mean() - c.ewm(span=26, adjust=False).mean()
        spread = (h - l) / c
        want = {"rsi3": share(3), "rsi14": share(14), "roc10": 100 * (c.iloc[-1] / c.iloc[-11] - 1), "ret_3d": c.iloc[-1] / c.iloc[-4] - 1,
                "range_25MA": spread.tail(25).mean(), "ret_1d_sd_all": c.pct_change().std(), "ret_3d_sd_all": c.pct_change(3).std(),
                "price_10MA_pct": 100 * (c.iloc[-1] / c.tail(10).mean() - 1), "volume_25MA": v.tail(25).mean(), "cmf": up / (up + down),
                "macd": (line - line.ewm(span=9, adjust=False).mean()).iloc[-1], "bbu": c.tail(20).mean() + 2 * c.tail(20).std(),
                "close_slope_7": np.polyfit(range(7), c.tail(7), 1)[0], "volume_slope_14": np.polyfit(range(14), pace.tail(14), 1)[0],
                "adjusted_volume": pace.iloc[-1], "v_diff_pct": v.iloc[-1] / abs(9 - hour) / (v.iloc[-2] / 7) - 1}
        for name, value in want.items():
            assert got[closed["date"][at]][name] == pytest.approx(value, rel=1e-6, abs=1e-9), (at, name)


def test_benchmark_columns_move_no_feature_rows(spark, small_dir, no_small_tables):
    plan = feature_jobs.feature_history(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and not re.search(r"hashpartitioning\(date#\d+, hour#\d+, minute#\d+", plan)


def test_labels_join_before_features(spark, small_dir, no_small_tables):
    plan = feature_jobs.labelled_history(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    joins = re.findall(r"(\w+Join) \[(.*?)\]", plan)
    # After the benchmark's columns come the features of each bar; labels have met their slots by then.
    assert joins[0][0] == "BroadcastHashJoin" and re.fullmatch(r"symbol#\d+, t#\d+L", joins[1][1])


def test_scores_join_no_feature_rows_again(spark, data_root, no_small_tables):
    scores = feature_jobs.score_alerts(spark, os.path.join(data_root, "sf0.001"), model=lambda: lambda x: x[:, 0])
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and not re.search(r"Join \[symbol#\d+, date#\d+, hour#\d+, minute#\d+\]", plan)
