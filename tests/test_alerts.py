"""Slot screens and forward labels against naive recomputations."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickwise.operators import alerts as A
from tickwise.operators import bars as B
from tickwise.operators import snapshot as S
from tickwise.operators.routing import trade_outcomes
from tickwise.plans import alerts as alert_jobs
from tickwise.plans import features as feature_jobs
from tickwise.plans.stock import load_session_bars

SLOTS = [dt.datetime(2024, 10, 8, 10, 0), dt.datetime(2024, 10, 9, 13, 30), dt.datetime(2024, 12, 2, 15, 30)]


@pytest.fixture(scope="module")
def session(spark, data_root):
    return load_session_bars(spark, os.path.join(data_root, "sf0.01")).cache()


def _naive_slot(pdf: pd.DataFrame, slot: dt.datetime):
    """Plain pandas: bars ending by the slot, daily closes, 5-day mean |change|, 14/56-bar volume means."""
    out = {}
    for symbol, g in pdf.groupby("symbol"):
        g = g[g["ts"] <= slot - dt.timedelta(minutes=30)].sort_values("t")
        today = g[g["date"] == slot.date()]
        if today.empty:
            continue
        closes = g.groupby("date")["c"].last().sort_index()
        pc = closes / closes.shift(1) - 1
        rv = pc.abs().rolling(5, min_periods=5).mean()
        ma14 = g["v"].tail(14).mean() if len(g) >= 14 else None
        ma56 = g["v"].tail(56).mean() if len(g) >= 56 else None
        out[symbol] = (today["c"].iloc[-1], pc.iloc[-1], rv.iloc[-1],
                       None if ma14 is None or ma56 is None else ma14 / ma56 - 1)
    return out


@pytest.mark.parametrize("slot", SLOTS, ids=[s.isoformat() for s in SLOTS])
def test_slot_inputs_match_naive(spark, session, slot):
    inputs = A.slot_alert_inputs(session, B.daily_bars(session))
    got = {r.symbol: r for r in inputs.filter(F.col("slot_ts") == F.lit(slot)).collect()}
    want = _naive_slot(session.select("symbol", "t", "ts", "date", "c", "v").toPandas(), slot)
    assert set(got) == set(want)
    for s, (price, pc, rv, vdiff) in want.items():
        r = got[s]
        assert r.alert_price == price
        assert r.price_change_D == pytest.approx(pc, rel=1e-12)
        assert (r.return_vol_5D is None and math.isnan(rv)) or r.return_vol_5D == pytest.approx(rv, rel=1e-9)
        assert (r.volume_14_56MA_diff is None and vdiff is None) or r.volume_14_56MA_diff == pytest.approx(vdiff)


def _naive_labels(g: pd.DataFrame, slot: dt.datetime, price: float):
    fwd = g[g["ts"] >= slot].sort_values("t")
    if fwd.empty:
        return None
    o = fwd["o"].iloc[0]

    def span(x):
        if x.empty:
            return (None, None, None)
        return (x["h"].max() / o - 1, x["l"].min() / o - 1, x["c"].iloc[-1] / price - 1)

    d = pd.Timestamp(slot.date())
    one, three = (d + pd.offsets.BDay(1)).date(), (d + pd.offsets.BDay(3)).date()
    return {"twoH": span(fwd.head(4)), "fourH": span(fwd.head(8)),
            "one": span(fwd[fwd["date"] <= one]), "three": span(fwd[fwd["date"] <= three])}


@pytest.mark.parametrize("slot", SLOTS, ids=[s.isoformat() for s in SLOTS])
def test_forward_labels_match_naive(spark, session, slot):
    labels = A.forward_labels(session).filter(
        (F.col("date") == F.lit(slot.date())) & (F.col("hour") == slot.hour) & (F.col("minute") == slot.minute))
    pdf = session.select("symbol", "t", "ts", "date", "o", "h", "l", "c").toPandas()
    rows = labels.collect()
    assert rows
    for r in rows:
        want = _naive_labels(pdf[pdf["symbol"] == r.symbol], slot, r.alert_price)
        for name in ("twoH", "fourH", "one", "three"):
            for part, value in zip(("max", "min", "pct"), want[name]):
                got = r[f"{name}_{part}"]
                assert (got is None and value is None) or got == pytest.approx(value, rel=1e-12), (r.symbol, name, part)


def test_partial_day_drops_latest_hour_when_several(spark):
    # Made-up bars: one symbol, one day, hourly closes 1..4 at hours 9..12.
    day = dt.date(2024, 3, 5)
    hourly = spark.createDataFrame([("AAA", day, h, float(h), float(h) + 1, float(h) - 1, float(h), 10.0)
                                    for h in (9, 10, 11, 12)],
                                   "symbol string, date date, hour int, o double, h double, l double, c double, v double")
    daily = spark.createDataFrame([("AAA", day, 9.0, 13.0, 8.0, 12.0, 40.0)],
                                  "symbol string, date date, o double, h double, l double, c double, v double")
    rows = {r.hour: r for r in B.partial_day_rows(hourly, daily).collect()}
    assert rows[10].c == 9.0 and rows[10].v == 10.0
    assert rows[11].c == 9.0
    assert rows[12].c == 10.0 and rows[12].v == 20.0
    assert rows[13].c == 11.0 and rows[14].c == 11.0 and rows[15].c == 11.0


def test_top_movers_break_ties_by_symbol(spark):
    day = dt.date(2024, 3, 5)
    syms = ["CCC", "AAA", "BBB"]
    hourly = spark.createDataFrame([(s, day, 9, 1.0, 1.0, 1.0, 1.0, 5.0) for s in syms],
                                   "symbol string, date date, hour int, o double, h double, l double, c double, v double")
    daily = spark.createDataFrame([(s, day, 1.0, 1.0, 1.0, 1.0, 5.0) for s in syms],
                                  "symbol string, date date, o double, h double, l double, c double, v double")
    out = A.top_movers_per_slot(hourly, daily, k=2).filter("list = 'most_actives' and hour = 10")
    assert [(r.rank, r.symbol) for r in out.orderBy("rank").collect()] == [(1, "AAA"), (2, "BBB")]


def test_two_hour_ends_match_pandas(session):
    symbol = session.agg(F.min("symbol")).first()[0]
    bars = session.filter(F.col("symbol") == symbol)
    pdf = bars.select("ts", "date").toPandas().sort_values("ts")
    got = A.two_hour_ends(bars).toPandas()
    assert len(got) and got["twoH_end"].isna().sum() <= 1  # only the last slot of all may have no bar after it
    for r in got.sample(60, random_state=1).itertuples():
        after = pdf[pdf["ts"] >= pd.Timestamp(r.date) + pd.Timedelta(hours=r.hour, minutes=r.minute)].head(4)
        assert r.twoH_end == (after["date"].iloc[-1] if len(after) else None)


def test_trade_outcomes(spark):
    """Made-up alerts: both sides, all horizons, one without labels and one without a target."""
    friday, monday, wednesday = dt.date(2024, 10, 4), dt.date(2024, 10, 7), dt.date(2024, 10, 9)
    routed = spark.createDataFrame(
        [("a", "X", friday, 12, 0, "cdvol_gainers", "call", "2H", 10.0), ("b", "X", friday, 12, 0, "cdvol_losers", "put", "1D", 10.0),
         ("c", "X", friday, 12, 0, "cdvol_losers", "put", "3D", 10.0), ("a", "Y", friday, 12, 0, "cdvol_gainers", "call", "1D", 5.0)],
        "strategy string, symbol string, date date, hour int, minute int, alert_type string, side string, horizon string, alert_price double")
    labels = spark.createDataFrame(
        [("X", friday, 12, 0, 10.0, monday, 0.03, -0.01, 0.02, 0.04, -0.05, -0.02, 0.06, -0.07, 0.01)],
        "symbol string, date date, hour int, minute int, alert_price double, twoH_end date, twoH_max double, twoH_min double, "
        "twoH_pct double, one_max double, one_min double, one_pct double, three_max double, three_min double, three_pct double")
    targets = spark.createDataFrame(
        [("a", "X", friday, 12, 0, monday, 0.03), ("b", "X", friday, 12, 0, monday, 0.06), ("a", "Y", friday, 12, 0, monday, 0.01)],
        "strategy string, symbol string, date date, hour int, minute int, week date, target_value double")
    got = {(r["strategy"], r["symbol"]): tuple(r)[8:] for r in trade_outcomes(routed, labels, targets).collect()}
    assert got == {("a", "X"): (monday, 0.03, 0.03, 0.02, True), ("b", "X"): (monday, 0.06, 0.05, 0.02, False),
                   ("c", "X"): (wednesday, None, 0.07, -0.01, None), ("a", "Y"): (monday, 0.01, None, None, None)}


def test_trade_outcomes_keep_every_routed_alert(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    keys = ["strategy", "symbol", "date", "hour", "minute"]
    out = alert_jobs.alert_trade_outcomes(spark, base).cache()
    routed = alert_jobs.strategy_routing(spark, base).select(*keys)
    assert out.count() and out.select(*keys).exceptAll(routed).isEmpty() and routed.exceptAll(out.select(*keys)).isEmpty()


def test_universe_rows_need_only_its_symbols(spark, data_root):
    """Features of the universe's symbols are the same with and without all other symbols."""
    base = os.path.join(data_root, "sf0.001")
    cut = S.model_inputs(feature_jobs.alert_feature_rows(spark, base), feature_jobs.ALERT_KEYS).toPandas()
    whole = S.model_inputs(feature_jobs.alert_feature_rows(spark, base, feats=feature_jobs.feature_history(spark, base)),
                           feature_jobs.ALERT_KEYS).toPandas()
    order = feature_jobs.ALERT_KEYS
    assert len(cut)
    pd.testing.assert_frame_equal(*(f.loc[:, ~f.columns.duplicated()].sort_values(order).reset_index(drop=True) for f in (cut, whole)))
