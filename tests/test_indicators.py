"""Indicator formulas on small hand-built series with hand-computed answers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tickwise.operators import indicators as I
from tickwise.operators.alerts import vol_adjusted_movers

CLOSES = [10.0, 11.0, 13.0, 12.0]


def daily_frame(spark, closes, symbol="AAA", volume=1.0):
    start = dt.date(2024, 1, 1)
    rows = [(symbol, start + dt.timedelta(days=i), c, c, c, c, volume) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, date date, o double, h double, l double, c double, v double")


def col(df, name):
    return [r[name] for r in df.orderBy("date").collect()]


def test_rsi_roc_cmf_short_windows(spark):
    out = I.daily_indicators(daily_frame(spark, CLOSES), rsi_n=3, roc_n=2, cmf_n=3, bb_n=3)
    rsi = col(out, "rsi")
    assert rsi[:2] == [None, None]
    assert rsi[2] == pytest.approx(100.0) and rsi[3] == pytest.approx(75.0)
    roc = col(out, "roc")
    assert roc[:2] == [None, None]
    assert roc[2] == pytest.approx(30.0) and roc[3] == pytest.approx(9.090909, rel=1e-6)
    cmf = col(out, "cmf")
    assert cmf[:2] == [None, None]
    assert cmf[2] == pytest.approx(1.0) and cmf[3] == pytest.approx(2.0 / 3.0)


def test_rsi_flat_is_null_and_bounds(spark):
    out = I.daily_indicators(daily_frame(spark, [5.0] * 20), rsi_n=14)
    assert all(v is None for v in col(out, "rsi"))
    rising = I.daily_indicators(daily_frame(spark, [float(i) for i in range(1, 30)]), rsi_n=14)
    assert [v for v in col(rising, "rsi") if v is not None] == [100.0] * (29 - 13)


def test_slope_first_value_on_row_n_plus_one(spark):
    d = daily_frame(spark, CLOSES)
    out = I.rolling_slope(d, lengths=(3,))
    assert col(out, "close_slope_3") == [None, None, None, pytest.approx(0.5)]


def test_ema_seeded_at_first_close():
    assert list(I._ema(np.array(CLOSES), 3)) == [10.0, 10.5, 11.75, 11.875]


def test_macd_per_symbol(spark):
    d = daily_frame(spark, CLOSES).unionByName(daily_frame(spark, [1.0, 2.0], symbol="BBB"))
    out = I.macd_series(d)
    rows = {(r.symbol, r.date): r for r in out.collect()}
    assert len(rows) == 6
    first = rows[("AAA", dt.date(2024, 1, 1))]
    assert first.macd_line == 0.0 and first.macd == 0.0 and first.macd_15MA is None


def test_true_range_ignores_missing_previous_close(spark):
    rows = [("AAA", dt.date(2024, 1, 1), 10.0, 12.0, 9.0, 11.0, 1.0),
            ("AAA", dt.date(2024, 1, 2), 11.0, 11.5, 10.0, 10.5, 1.0)]
    d = spark.createDataFrame(rows, "symbol string, date date, o double, h double, l double, c double, v double")
    tr = col(I.daily_indicators(d), "TR")
    assert tr == [pytest.approx(3.0), pytest.approx(1.5)]


def test_recent_max_position_takes_earliest_tie(spark):
    highs = [1.0, 5.0, 5.0, 2.0]
    rows = [("AAA", dt.date(2024, 1, 1) + dt.timedelta(days=i), h, h, h, h, 1.0) for i, h in enumerate(highs)]
    d = spark.createDataFrame(rows, "symbol string, date date, o double, h double, l double, c double, v double")
    out = I.recent_max_position(d, n=3)
    assert col(out, "max_3") == [None, None, 5.0, 5.0]
    assert col(out, "bars_since_max") == [None, None, 1, 2]


def test_adx_flags_false_on_first_row(spark):
    out = I.adx_series(daily_frame(spark, CLOSES), n=2)
    first = out.orderBy("date").first()
    assert first.DMplus is False and first.DMminus is False


def test_cd_vol_thresholds(spark):
    closes = [100.0, 101.0, 100.0, 102.0, 101.0, 103.0, 110.0, 95.0]
    out = vol_adjusted_movers(daily_frame(spark, closes))
    for r in out.collect():
        assert (r.alert_type == "cdvol_gainers") == (r.cd_vol > 0.36)
        assert (r.alert_type == "cdvol_losers") == (r.cd_vol < -0.21)
    assert {r.alert_type for r in out.collect()} == {"cdvol_gainers", "cdvol_losers"}
