"""Signal research on every symbol's half-hour volume series at once.

The series of a symbol is its session-bar volume in time order, with missing
bars skipped (index i = 0..n-1). A symbol holds at most 13 session bars per
trading day, so per-symbol windows and per-symbol pandas groups are bounded by
the calendar. Wherever a statistic is a sum over pairs of rows at fixed lags,
it is expressed with window frames and grouped sums, never by pairing rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickwise.functions import clock
from tickwise.functions.numeric import div, ratio_change

SESSION_PERIOD = 13


def volume_series(session: DataFrame) -> DataFrame:
    """(symbol, t, i, v) with i the 0-based position in the symbol's series."""
    w = Window.partitionBy("symbol").orderBy("t")
    return session.select("symbol", "t", "v", (F.row_number().over(w) - 1).alias("i"))


def _centered(series: DataFrame) -> DataFrame:
    whole = Window.partitionBy("symbol")
    return series.select("*", (F.col("v") - F.avg("v").over(whole)).alias("d"), F.count(F.lit(1)).over(whole).alias("n"))


def autocorrelation(series: DataFrame, max_lag: int = 98) -> DataFrame:
    """ACF at lags 0..min(max_lag, n-1) with one mean per series (not per-lag Pearson).

    Each row emits its products with the next ``max_lag`` rows (a forward
    frame), and the products are summed per (symbol, lag) with map-side
    partial aggregation.
    """
    c = _centered(series)
    w = Window.partitionBy("symbol").orderBy("i").rowsBetween(0, max_lag)
    ahead = c.select("symbol", "d", F.collect_list("d").over(w).alias("ahead"))
    prod = ahead.select("symbol", F.posexplode("ahead").alias("lag", "d2"), "d") \
        .select("symbol", "lag", (F.col("d") * F.col("d2")).alias("p"))
    sums = prod.groupBy("symbol", "lag").agg(F.sum("p").alias("num"))
    den = sums.filter(F.col("lag") == 0).select("symbol", F.col("num").alias("den"))
    return sums.join(den, "symbol").select("symbol", F.col("lag").cast("int").alias("lag"),
                                           div("num", "den").alias("acf"))


def period_detection(acf: DataFrame, min_height: float = 0.1, min_distance: int = 13,
                     period: int = SESSION_PERIOD) -> DataFrame:
    """Periods from ACF peaks: local maxima >= min_height, greedily kept tallest first.

    A candidate is kept unless an already kept peak lies fewer than
    ``min_distance`` lags away. Candidates per symbol are at most ~100 lags,
    so the greedy pass is an array fold over a bounded list.
    """
    w = Window.partitionBy("symbol").orderBy("lag")
    a = acf.select("symbol", "lag", "acf", F.lag("acf").over(w).alias("prev"), F.lead("acf").over(w).alias("next"))
    cand = a.filter((F.col("lag") >= 1) & (F.col("acf") > F.col("prev")) & (F.col("acf") > F.col("next"))
                    & (F.col("acf") >= min_height))
    g = cand.groupBy("symbol").agg(F.collect_list(F.struct((-F.col("acf")).alias("neg"), "lag")).alias("c"))
    ordered = F.array_sort("c")
    kept = F.aggregate(
        ordered, F.array().cast("array<int>"),
        lambda acc, x: F.when(F.forall(acc, lambda p: F.abs(p - x["lag"]) >= min_distance),
                              F.array_append(acc, x["lag"])).otherwise(acc),
    )
    peaks = g.select("symbol", F.array_sort(kept).alias("peaks"))
    symbols = acf.select("symbol").distinct()
    p = symbols.join(peaks, "symbol", "left").select(
        "symbol", F.coalesce("peaks", F.array().cast("array<int>")).alias("peaks"))
    n = F.size("peaks")
    bars = F.when(n >= 2, (F.element_at("peaks", -1) - F.element_at("peaks", 1)) / (n - 1).cast("double"))
    return p.select("symbol", "peaks", bars.alias("period_bars"), (bars / float(period)).alias("period_days"))


def clock_hour_volumes(bars: DataFrame) -> DataFrame:
    """(symbol, date, hour, i, v): volume of every hour of each date with a bar, 0 where nothing was traded.

    ``bars`` are half-hour bars around the clock; i = 0..n-1 over all of a symbol's hours.
    """
    traded = bars.groupBy("symbol", "date", F.hour("ts").alias("hour")).agg(F.sum("v").alias("v"))
    hours = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.coalesce(F.element_at("traded", h), F.lit(0.0)))
    days = traded.groupBy("symbol", "date").agg(F.map_from_entries(F.collect_list(F.struct("hour", "v"))).alias("traded"))
    w = Window.partitionBy("symbol").orderBy("date")
    days = days.select("symbol", "date", F.row_number().over(w).alias("day"), F.posexplode(hours).alias("hour", "v"))
    return days.select("symbol", "date", "hour", ((F.col("day") - 1) * 24 + F.col("hour")).alias("i"), "v")


def seasonal_decomposition(series: DataFrame, period: int = SESSION_PERIOD) -> DataFrame:
    """Additive decomposition of ``v`` into trend, seasonal part and residual; the other columns of ``series`` stay.

    The trend is a centred mean over one period. An even period has no middle row: its
    mean covers a row more, of which the first and the last count half.
    """
    half = period // 2
    w = Window.partitionBy("symbol").orderBy("i")
    frame = w.rowsBetween(-half, half)
    mean = F.avg("v").over(frame) if period % 2 else (
        F.sum("v").over(frame) - (F.lag("v", half).over(w) + F.lead("v", half).over(w)) / 2.0) / float(period)
    keys = [c for c in series.columns if c not in ("i", "v")]
    a = series.select(*keys, "i", "v", F.when(F.count("v").over(frame) == 2 * half + 1, mean).alias("trend"))
    phase = a.select("symbol", (F.col("i") % period).alias("phase"), (F.col("v") - F.col("trend")).alias("dt"))
    means = phase.groupBy("symbol", "phase").agg(F.avg("dt").alias("pm"))
    means = means.select("symbol", "phase", (F.col("pm") - F.avg("pm").over(Window.partitionBy("symbol"))).alias("seasonal"))
    j = a.select("*", (F.col("i") % period).alias("phase")).join(means, ["symbol", "phase"], "left")
    return j.select(*keys, "v", "trend", "seasonal",
                    (F.col("v") - F.col("trend") - F.col("seasonal")).alias("resid"),
                    ratio_change(F.col("trend"), F.lag("trend").over(w)).alias("trend_change"))


def trend_change_by_hour(decomposed: DataFrame) -> DataFrame:
    """Count, mean, sample SD, min, quartiles and max of the trend's change per symbol and exchange hour."""
    x = F.col("trend_change")
    return decomposed.groupBy("symbol", F.hour(clock.epoch_ms_to_local("t")).alias("hour")).agg(
        F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"), F.min(x).alias("min"),
        *[F.percentile(x, F.lit(q / 100)).alias(f"p{q}") for q in (25, 50, 75)], F.max(x).alias("max"))


LOWPASS_SCHEMA = "symbol string, t long, v double, line double, smooth double"


def _lowpass_group(pdf: pd.DataFrame, cutoff: float) -> pd.DataFrame:
    pdf = pdf.sort_values("t")
    x = pdf["v"].to_numpy(dtype="float64")
    n = len(x)
    i = np.arange(n, dtype="float64")
    if n >= 2:
        b, a = np.polyfit(i, x, 1)
    else:
        b, a = 0.0, (x[0] if n else 0.0)
    line = a + b * i
    spec = np.fft.fft(x - line)
    freqs = np.fft.fftfreq(n)
    spec[np.abs(freqs) > cutoff] = 0
    smooth = np.real(np.fft.ifft(spec))
    return pd.DataFrame({"symbol": pdf["symbol"].to_numpy(), "t": pdf["t"].to_numpy(),
                         "v": x, "line": line, "smooth": smooth})


def lowpass_trend(session: DataFrame, cutoff: float = 0.1) -> DataFrame:
    """Remove the least-squares line, keep frequencies up to ``cutoff`` cycles per bar.

    The Fourier transform needs the whole series, so each symbol's series
    (calendar-bounded) is transformed in one vectorized pandas/NumPy call.
    """
    return session.select("symbol", "t", "v").groupBy("symbol").applyInPandas(
        lambda pdf: _lowpass_group(pdf, cutoff), LOWPASS_SCHEMA)


def abnormal_volatility(decomposed: DataFrame, window: int = 20, k: float = 2.0) -> DataFrame:
    """Rolling SD of the residual above its own mean + k SD over the symbol."""
    w = Window.partitionBy("symbol").orderBy("t")
    frame = w.rowsBetween(-(window - 1), 0)
    y = F.when(F.col("trend").isNotNull(), F.col("resid"))
    a = decomposed.select("symbol", "t", y.alias("y"))
    b = a.select("symbol", "t", F.when(F.count("y").over(frame) == window, F.stddev_samp("y").over(frame)).alias("rolling_sd"))
    whole = Window.partitionBy("symbol")
    c = b.select("*", (F.avg("rolling_sd").over(whole) + k * F.stddev_samp("rolling_sd").over(whole)).alias("threshold"))
    return c.select("symbol", "t", "rolling_sd", "threshold",
                    F.coalesce(F.col("rolling_sd") > F.col("threshold"), F.lit(False)).alias("abnormal"))


def _block_frames() -> tuple[WindowSpec, WindowSpec]:
    """Frames from a block's first row to the current one, and from the last row back to it; both only ever grow."""
    block = Window.partitionBy("symbol", "block")
    return tuple(block.orderBy(order).rowsBetween(Window.unboundedPreceding, 0) for order in (F.asc("i"), F.desc("i")))


def window_anomalies(series: DataFrame, size: int = 65, max_lag: int = 32, expected: int = SESSION_PERIOD,
                     tolerance: float = 0.5) -> DataFrame:
    """Dominant autocorrelation lag of every sliding window and whether it departs from the period.

    Within a window starting at s the lag-k autocovariance is
    sum(x_a x_{a+k}) - mu (sum x_a + sum x_{a+k}) + (size - k) mu^2 over
    a = s .. s+size-1-k. Every term is put together from running sums, so each bar costs
    O(max_lag) regardless of the window size. The sums restart every ``size`` rows: what
    a loud stretch leaves in them cannot reach a quiet one later on. The z-score
    denominator is the same for every k, so the argmax of the autocovariance is the
    window's dominant lag.
    """
    c = _centered(series)
    w = Window.partitionBy("symbol").orderBy("i")
    block = F.floor(F.col("i") / size)
    a = c.select("symbol", "t", "i", "n", block.alias("block"), "d",
                 *[(F.col("d") * F.lead("d", k).over(w)).alias(f"p{k}") for k in range(1, max_lag + 1)])
    upto, onward = _block_frames()
    terms = ["d"] + [f"p{k}" for k in range(1, max_lag + 1)]
    b = a.select("*", *[F.coalesce(F.sum(x).over(upto), F.lit(0.0)).alias(f"to_{x}") for x in terms],
                 *[F.coalesce(F.sum(x).over(onward), F.lit(0.0)).alias(f"from_{x}") for x in terms])
    ahead_rows = w.rowsBetween(0, size - 1)
    b = b.select("*", (F.max("d").over(ahead_rows) == F.min("d").over(ahead_rows)).alias("flat"))

    def window_sum(x: str, m: int) -> Column:
        """Sum of x over the next m rows, this one included."""
        end = F.lead(f"to_{x}", m - 1).over(w) if m > 1 else F.col(f"to_{x}")
        same = F.floor((F.col("i") + m - 1) / size) == F.col("block")
        return F.when(same, end - (F.col(f"to_{x}") - F.coalesce(x, F.lit(0.0)))).otherwise(F.col(f"from_{x}") + end)

    total = window_sum("d", size)
    mu = total / float(size)
    cov = []
    for k in range(1, max_lag + 1):
        # All rows but the last k, and all but the first k.
        first, last = window_sum("d", size - k), total - window_sum("d", k)
        cov.append(F.struct((window_sum(f"p{k}", size - k) - mu * (first + last) + (size - k) * mu * mu).alias("c"), F.lit(-k).alias("neg_k")))
    best = F.greatest(*cov)
    full = F.col("i") + size <= F.col("n")
    scored = b.select("symbol", "t", full.alias("full"), F.when(~F.col("flat"), -best["neg_k"]).cast("int").alias("score"))
    out = scored.filter("full").select("symbol", F.col("t").alias("window_start"), "score")
    return out.select("symbol", "window_start", "score",
                      (F.col("score").isNull() | (F.abs(F.col("score") - expected) > tolerance)).alias("anomaly"))


def feature_scaling(session: DataFrame) -> DataFrame:
    """Min-max elapsed time and population z-scores of close, volume and range per symbol."""
    whole = Window.partitionBy("symbol")
    rng = div(F.col("h") - F.col("l"), F.col("c"))
    a = session.select("symbol", "t", "c", "v", rng.alias("range"))
    span = F.max("t").over(whole) - F.min("t").over(whole)
    elapsed = F.when(span == 0, F.lit(0.0)).otherwise((F.col("t") - F.min("t").over(whole)) / span)

    def z(x: str) -> Column:
        sd = F.stddev_pop(x).over(whole)
        return F.when(sd > 0, (F.col(x) - F.avg(x).over(whole)) / sd)

    return a.select("symbol", "t", elapsed.cast("double").alias("elapsed"), z("c").alias("c_z"),
                    z("v").alias("v_z"), z("range").alias("range_z"))


EIGEN_SCHEMA = "symbol string, component int, explained double, w0 double, w1 double, w2 double"


def _eigen_rows(batches):
    for pdf in batches:
        out = []
        for r in pdf.itertuples(index=False):
            cov = np.array([[r.c00, r.c01, r.c02], [r.c01, r.c11, r.c12], [r.c02, r.c12, r.c22]], dtype="float64")
            if not np.all(np.isfinite(cov)):
                continue
            vals, vecs = np.linalg.eigh(cov)
            order = np.argsort(vals)[::-1]
            total = vals.sum()
            for k, j in enumerate(order, start=1):
                out.append((r.symbol, k, float(vals[j] / total) if total > 0 else None,
                            float(vecs[0, j]), float(vecs[1, j]), float(vecs[2, j])))
        yield pd.DataFrame(out, columns=["symbol", "component", "explained", "w0", "w1", "w2"])


def component_drift(scaled: DataFrame) -> DataFrame:
    """Principal components of (c_z, v_z, range_z) per symbol and their |correlation| with time.

    Covariances are grouped aggregates; only the 3x3 eigen-decomposition per
    symbol runs in Python (one small row per symbol); projections and
    correlations are again grouped aggregates.
    """
    x = scaled.filter(F.col("c_z").isNotNull() & F.col("v_z").isNotNull() & F.col("range_z").isNotNull())
    names = ["c_z", "v_z", "range_z"]
    cov = x.groupBy("symbol").agg(*[F.covar_samp(names[i], names[j]).alias(f"c{i}{j}")
                                    for i in range(3) for j in range(3) if i <= j])
    eig = cov.mapInPandas(_eigen_rows, EIGEN_SCHEMA)
    proj = x.join(eig, "symbol").select(
        "symbol", "component", "explained", "elapsed",
        (F.col("w0") * F.col("c_z") + F.col("w1") * F.col("v_z") + F.col("w2") * F.col("range_z")).alias("score"))
    g = proj.groupBy("symbol", "component").agg(F.first("explained").alias("explained"),
                                                 F.abs(F.corr("score", "elapsed")).alias("abs_corr_time"))
    w = Window.partitionBy("symbol").orderBy(F.col("abs_corr_time").desc_nulls_last(), "component")
    return g.select("symbol", "component", "explained", "abs_corr_time",
                    (F.row_number().over(w) == 1).alias("strongest"))


def volume_cycles(series: DataFrame, short: int = 14, long: int = 70) -> DataFrame:
    """Centred short and long volume cycles, their z-scored difference and strengths.

    The z-score uses the last n // 10 rows, a length that differs per symbol.
    Window frames are fixed, so the rows are cut in blocks of that length: the last
    rows are the end of one block and the start of the next, whose sums a join on the
    row index brings together. Nothing is subtracted, so nothing is lost in a long series.
    """
    w = Window.partitionBy("symbol").orderBy("i")
    whole = Window.partitionBy("symbol")
    sh, lh = short // 2, long // 2
    a = series.select(
        "symbol", "t", "i", "v",
        (F.sum("v").over(w.rowsBetween(-sh, sh - 1)) / float(short)).alias("short_cycle"),
        (F.sum("v").over(w.rowsBetween(-lh, lh - 1)) / float(long)).alias("long_cycle"),
        F.count(F.lit(1)).over(whole).alias("n"),
        F.stddev_pop("v").over(whole).alias("sd_x"),
    )
    b = a.select("*", (F.col("short_cycle") - F.col("long_cycle")).alias("cycle_difference"))
    b = b.select("*", (F.col("cycle_difference") - F.avg("cycle_difference").over(whole)).alias("dd"))
    c = b.withColumn("wn", F.greatest(F.floor(F.col("n") / 10), F.lit(1)).cast("int"))
    c = c.withColumn("block", F.floor(F.col("i") / F.col("wn")))
    upto, onward = _block_frames()
    square = F.col("dd") * F.col("dd")
    c = c.select("*", F.sum("dd").over(upto).alias("s1"), F.sum(square).over(upto).alias("s2"),
                 F.sum("dd").over(onward).alias("r1"), F.sum(square).over(onward).alias("r2"))
    back = c.select(F.col("symbol").alias("b_symbol"), F.col("i").alias("j"), F.col("r1").alias("b1"), F.col("r2").alias("b2"))
    # The rest of the window lies in the block before, unless this row ends its own block.
    whole_block = (F.col("i") + 1) % F.col("wn") == 0
    cond = (F.col("symbol") == F.col("b_symbol")) & (F.col("j") == F.col("i") - F.col("wn") + 1) & ~whole_block
    joined = c.join(back, cond, "left")
    wn = F.col("wn").cast("double")
    ok = (F.col("wn") >= 2) & (F.col("i") >= F.col("wn") - 1)
    s1 = F.col("s1") + F.coalesce(F.col("b1"), F.lit(0.0))
    s2 = F.col("s2") + F.coalesce(F.col("b2"), F.lit(0.0))
    mean = s1 / wn
    var = F.greatest((s2 - s1 * s1 / wn) / (wn - 1.0), F.lit(0.0))
    z = F.when(ok, (F.col("dd") - mean) / (F.sqrt(var) + 1e-8))
    d = joined.select("symbol", "t", "i", "short_cycle", "long_cycle", "cycle_difference", "n", "sd_x", z.alias("z"))
    run, whole = w.rowsBetween(Window.unboundedPreceding, 0), w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    z_filled = F.coalesce(F.last("z", ignorenulls=True).over(run), F.first("z", ignorenulls=True).over(whole))
    return d.select("symbol", "t", "short_cycle", "long_cycle", "cycle_difference", z_filled.alias("cycle_z"),
                    div(F.abs("short_cycle"), F.col("sd_x")).alias("short_strength"),
                    div(F.abs("long_cycle"), F.col("sd_x")).alias("long_strength"),
                    (F.col("n") < long).alias("short_series"))
