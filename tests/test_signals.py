"""Signal research jobs against NumPy brute force, planted periods and decomposition laws."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickwise.operators import decompose as D
from tickwise.operators import signals as S
from tickwise.operators.bars import fill_gaps
from tickwise.plans.stock import load_session_bars
from tickwise.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def session(spark, data_root):
    return load_session_bars(spark, os.path.join(data_root, "sf0.01")).cache()


@pytest.fixture(scope="module")
def series(session):
    return S.volume_series(session).cache()


def _numpy_series(series, symbol):
    pdf = series.filter(F.col("symbol") == symbol).orderBy("t").toPandas()
    return pdf["t"].to_numpy(), pdf["v"].to_numpy(dtype="float64")


def test_autocorrelation_matches_numpy(spark, series):
    acf = {(r.symbol, r.lag): r.acf for r in S.autocorrelation(series).collect()}
    _, x = _numpy_series(series, "FYYB")
    d = x - x.mean()
    den = (d * d).sum()
    for k in (0, 1, 13, 26, 98):
        want = (d[: len(d) - k] * d[k:]).sum() / den
        assert acf[("FYYB", k)] == pytest.approx(want, rel=1e-9, abs=1e-12)
    assert max(k for s, k in acf if s == "FYYB") == 98


def _planted(spark, period=13, n=1300, seed=42):
    rng = np.random.default_rng(seed)
    i = np.arange(n)
    v = 1000 + 400 * np.sin(2 * np.pi * i / period) + 30 * rng.standard_normal(n)
    rows = [("PLANT", int(1_700_000_000_000 + k * 1_800_000), float(v[k]), int(k)) for k in range(n)]
    return spark.createDataFrame(rows, "symbol string, t long, v double, i int")


def test_planted_period_is_recovered(spark):
    s = _planted(spark)
    out = S.period_detection(S.autocorrelation(s)).first()
    assert out.peaks[:3] == [13, 26, 39]
    assert out.period_bars == pytest.approx(13.0)
    assert out.period_days == pytest.approx(1.0)


def test_window_anomalies_match_brute_force(spark, series):
    got = {r.window_start: r.score for r in S.window_anomalies(series).filter(F.col("symbol") == "GKQQ").collect()}
    t, x = _numpy_series(series, "GKQQ")
    for s in list(range(0, 40)) + [len(x) - 65]:
        w = x[s:s + 65]
        if w.std() == 0:
            assert got[int(t[s])] is None
            continue
        z = (w - w.mean()) / w.std()
        scores = [float((z[: 65 - k] * z[k:]).sum() / (z * z).sum()) for k in range(1, 33)]
        assert got[int(t[s])] == int(np.argmax(scores)) + 1
    assert len(got) == len(x) - 64


def test_seasonal_law_and_lowpass(spark, series, session):
    dec = S.seasonal_decomposition(series).filter(F.col("trend").isNotNull())
    bad = dec.filter(F.abs(F.col("v") - F.col("trend") - F.col("seasonal") - F.col("resid")) > 1e-6).count()
    assert bad == 0
    lp = S.lowpass_trend(session).groupBy("symbol").agg(F.sum("smooth").alias("s"), F.avg("v").alias("m"))
    assert all(abs(r.s) < 1e-6 * r.m * 1000 for r in lp.collect())


def test_volume_cycles_match_pandas(spark, series):
    got = S.volume_cycles(series).filter(F.col("symbol") == "FYYB").orderBy("t").toPandas()
    _, x = _numpy_series(series, "FYYB")
    n = len(x)
    pad = np.concatenate([np.zeros(35), x, np.zeros(35)])
    short = np.array([pad[35 + i - 7: 35 + i + 7].sum() / 14 for i in range(n)])
    long = np.array([pad[i: i + 70].sum() / 70 for i in range(n)])
    diff = short - long
    w = n // 10
    roll = pd.Series(diff).rolling(w, min_periods=w)
    z = (pd.Series(diff) - roll.mean()) / (roll.std() + 1e-8)
    z = z.ffill().bfill().to_numpy()
    assert np.allclose(got["short_cycle"], short) and np.allclose(got["long_cycle"], long)
    assert np.allclose(got["cycle_z"], z, rtol=1e-6, atol=1e-6)
    assert np.allclose(got["short_strength"], np.abs(short) / x.std())


def test_feature_scaling_laws(spark, session):
    scaled = S.feature_scaling(session)
    stats = scaled.groupBy("symbol").agg(F.avg("c_z").alias("m"), F.stddev_pop("c_z").alias("s"),
                                         F.min("elapsed").alias("e0"), F.max("elapsed").alias("e1"))
    for r in stats.collect():
        assert abs(r.m) < 1e-9 and r.s == pytest.approx(1.0) and r.e0 == 0.0 and r.e1 == 1.0
    drift = S.component_drift(scaled)
    per = drift.groupBy("symbol").agg(F.sum("explained").alias("e"), F.sum(F.col("strongest").cast("int")).alias("k"))
    assert all(math.isclose(r.e, 1.0, rel_tol=1e-9) and r.k == 1 for r in per.collect())


def test_wavelets_reconstruct_and_modes_sum(spark, session):
    rng = np.random.default_rng(42)
    x = np.abs(np.sin(np.linspace(0, 10, 1000)) + 0.5 * np.sin(5 * np.linspace(0, 10, 1000))
               + 0.3 * rng.standard_normal(1000))
    bands = D.wavelet_bands(x)
    assert np.allclose(sum(bands.values()), x, atol=1e-10)
    assert np.allclose(sum(D.intrinsic_modes(x)), x, atol=1e-10)
    h = D.daubechies_lowpass(8)
    assert h[:3] == pytest.approx([0.0544158422, 0.3128715909, 0.6756307363], abs=1e-9)
    modes = D.mode_decomposition(session)
    sums = modes.select("v", F.aggregate("component_values", F.lit(0.0), lambda a, b: a + b).alias("s"))
    assert sums.filter(F.abs(F.col("v") - F.col("s")) > 1e-6 * F.greatest(F.abs("v"), F.lit(1.0))).count() == 0
    wf = D.wavelet_features(session).groupBy("symbol", "t", "series").agg(F.sum("value").alias("s"))
    assert wf.count() == 2 * session.count()


def test_flat_windows_have_no_score_after_a_long_history(spark):
    """A made-up series: large uneven volumes for 20,000 bars, then 80 equal ones."""
    values = [1e6 * ((i * 37) % 101) + i % 7 for i in range(20_000)] + [5.0] * 80
    rows = spark.createDataFrame([("A", i, i, v) for i, v in enumerate(values)], "symbol string, t bigint, i int, v double")
    got = {r.window_start: r.score for r in S.window_anomalies(rows).collect()}
    assert all(got[i] is None for i in range(20_000, 20_016)) and got[19_000] is not None


def test_trend_change_by_hour_matches_pandas(series):
    parts = S.seasonal_decomposition(series)
    pdf = parts.select("symbol", "t", "trend_change").toPandas()
    pdf["hour"] = pd.to_datetime(pdf["t"], unit="ms", utc=True).dt.tz_convert("America/New_York").dt.hour
    want = pdf.groupby(["symbol", "hour"])["trend_change"].describe()
    got = S.trend_change_by_hour(parts).toPandas().set_index(["symbol", "hour"]).sort_index()
    assert list(got.index) == list(want.index)
    np.testing.assert_allclose(got.to_numpy(dtype="float64"), want[["count", "mean", "std", "min", "25%", "50%", "75%", "max"]].to_numpy(),
                               rtol=1e-9, atol=1e-12)


def test_quiet_stretch_after_a_loud_one(spark):
    """Volumes a hundred thousand times smaller than those before still show their own period, and their own z-scores."""
    rng = np.random.default_rng(8)
    i = np.arange(1200)
    x = 1e6 * (2 + np.sin(2 * np.pi * i / 13) + rng.normal(0, 0.2, len(i)))
    x[800:] = 10 * (2 + np.sin(2 * np.pi * i[800:] / 11) + rng.normal(0, 0.2, 400))
    rows = spark.createDataFrame([("AAA", int(t), int(t), float(v)) for t, v in zip(i, x)], "symbol string, t bigint, i bigint, v double")
    got = {r.window_start: r.score for r in S.window_anomalies(rows).collect()}
    assert len(got) == len(x) - 64
    for s in range(len(x) - 64):
        z = x[s: s + 65] - x[s: s + 65].mean()
        acf = np.array([(z[: 65 - k] * z[k:]).sum() for k in range(1, 33)]) / (z * z).sum()
        assert acf[got[s] - 1] >= acf.max() - 1e-4, s


def test_gaps_are_filled_in_one_pass(spark):
    """No frame runs from each row to the series' end: that takes time with the square of its length."""
    day = dt.date(2024, 4, 15)
    at = lambda m: dt.datetime(2024, 4, 15) + dt.timedelta(minutes=m)
    session = spark.createDataFrame([("AAA", day, at(600), 5.0, None), ("AAA", day, at(690), 7.0, 3.0)],
                                    "symbol string, date date, ts timestamp_ntz, c double, v double")
    filled = fill_gaps(session, spark.createDataFrame([], SCHEMAS["holidays"]))
    got = [(r.c, r.v, r.filled) for r in filled.orderBy("start").collect()]
    assert got == [(5.0, 3.0, True), (5.0, 3.0, False), *[(5.0, 3.0, True)] * 2, (7.0, 3.0, False), *[(7.0, 3.0, True)] * 8]
    assert "currentrow$(), unboundedfollowing$()" not in filled._jdf.queryExecution().toString()
