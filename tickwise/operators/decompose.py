"""Multi-resolution decompositions of each symbol's series: wavelet bands and intrinsic modes.

Both transforms need a symbol's whole series, so each symbol's half-hour
series (13 bars per trading day, bounded by the calendar) is transformed in
one NumPy call; the per-band statistics that follow are Spark windows and
aggregates over the long (symbol, t, band) rows.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions import rolling as R
from tickwise.functions.numeric import div

# ---------------------------------------------------------------- wavelets


def daubechies_lowpass(p: int) -> np.ndarray:
    """Daubechies scaling filter with p vanishing moments (2p taps), from its defining polynomial.

    The squared magnitude response is (cos^2)^p * P(sin^2) with
    P(y) = sum_k C(p-1+k, k) y^k; each root y of P gives the root of the
    filter inside the unit circle, and the filter is normalized to sum sqrt(2).
    """
    coeffs = [comb(p - 1 + k, k) for k in range(p)][::-1]
    poly = np.poly1d([1.0])
    for y in np.roots(coeffs):
        part = 2.0 * np.sqrt(y * (y - 1.0))
        z = (1.0 - 2.0 * y) + part
        if abs(z) >= 1.0:
            z = (1.0 - 2.0 * y) - part
        poly = poly * np.poly1d([1.0, -z])
    h = np.real((np.poly1d([1.0, 1.0]) ** p * poly).c)
    return h / h.sum() * np.sqrt(2.0)


def _analysis(x: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = len(x)
    idx = (2 * np.arange(n // 2)[:, None] + np.arange(len(lo))[None, :]) % n
    return (x[idx] * lo).sum(axis=1), (x[idx] * hi).sum(axis=1)


def _synthesis(a: np.ndarray, d: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    n = 2 * len(a)
    out = np.zeros(n)
    idx = (2 * np.arange(len(a))[:, None] + np.arange(len(lo))[None, :]) % n
    np.add.at(out, idx, a[:, None] * lo[None, :] + d[:, None] * hi[None, :])
    return out


def wavelet_bands(x: np.ndarray, levels: int = 4, p: int = 8) -> dict[str, np.ndarray]:
    """Periodized orthogonal DWT; each band reconstructed alone to the series length.

    The series is extended symmetrically to a multiple of 2^levels; the bands
    sum back to the series (perfect reconstruction), which the tests check.
    """
    lo = daubechies_lowpass(p)
    hi = lo[::-1] * np.where(np.arange(len(lo)) % 2 == 0, 1.0, -1.0)
    n = len(x)
    block = 2 ** levels
    size = max(block, -(-n // block) * block)
    ext = np.concatenate([x, x[::-1], x, x[::-1]])[:size] if n else np.zeros(size)
    approx, details = ext, []
    for _ in range(levels):
        approx, d = _analysis(approx, lo, hi)
        details.append(d)
    bands = {}
    zero = [np.zeros_like(d) for d in details]
    for name, keep in [(f"a{levels}", None)] + [(f"d{k + 1}", k) for k in range(levels)][::-1]:
        a = approx if keep is None else np.zeros_like(approx)
        for k in range(levels - 1, -1, -1):
            a = _synthesis(a, details[k] if k == keep else zero[k], lo, hi)
        bands[name] = a[:n]
    return bands


WAVELET_LONG_SCHEMA = "symbol string, t long, series string, band string, value double"


def _wavelet_group(pdf: pd.DataFrame, levels: int) -> pd.DataFrame:
    pdf = pdf.sort_values("t")
    out = []
    for series in ("volume", "range"):
        x = pdf[series].to_numpy(dtype="float64")
        x = np.nan_to_num(x)
        for band, vals in wavelet_bands(x, levels).items():
            out.append(pd.DataFrame({"symbol": pdf["symbol"].to_numpy(), "t": pdf["t"].to_numpy(),
                                     "series": series, "band": band, "value": vals}))
    return pd.concat(out, ignore_index=True) if out else pd.DataFrame(columns=["symbol", "t", "series", "band", "value"])


def wavelet_features(session: DataFrame, levels: int = 4, window: int = 20) -> DataFrame:
    """Wavelet bands of volume and range with differences, rolling SD, z-scores, energy shares and detail ratios."""
    base = session.select("symbol", "t", F.col("v").alias("volume"),
                          div(F.col("h") - F.col("l"), F.col("c")).alias("range"))
    long = base.groupBy("symbol").applyInPandas(lambda pdf: _wavelet_group(pdf, levels), WAVELET_LONG_SCHEMA)
    w = Window.partitionBy("symbol", "series", "band").orderBy("t")
    whole = Window.partitionBy("symbol", "series", "band")
    series_all = Window.partitionBy("symbol", "series")
    sq = F.col("value") * F.col("value")
    a = long.select(
        "*",
        (F.col("value") - F.lag("value").over(w)).alias("band_diff"),
        R.sd("value", window, w).alias("band_sd"),
        div(F.col("value") - F.avg("value").over(whole), F.stddev_pop("value").over(whole)).alias("band_z"),
        div(F.sum(sq).over(whole), F.sum(sq).over(series_all)).alias("energy_share"),
    )
    # Detail volatility ratio: a detail band's rolling SD over that of the next coarser detail band.
    level = F.when(F.col("band").startswith("d"), F.substring("band", 2, 3).cast("int"))
    per_bar = Window.partitionBy("symbol", "series", "t").orderBy(F.col("_level").asc_nulls_last())
    b = a.select("*", level.alias("_level"))
    nxt_level, nxt_sd = F.lead("_level").over(per_bar), F.lead("band_sd").over(per_bar)
    ratio = F.when(nxt_level == F.col("_level") + 1, div(F.col("band_sd"), nxt_sd))
    return b.select("symbol", "t", "series", "band", "value", "band_diff", "band_sd", "band_z", "energy_share",
                    ratio.alias("detail_vol_ratio"))


# ---------------------------------------------------------------- intrinsic modes


def _natural_spline(xk: np.ndarray, yk: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Natural cubic spline through (xk, yk) evaluated at x (Thomas algorithm for the moments)."""
    n = len(xk)
    if n < 3:
        return np.interp(x, xk, yk)
    hk = np.diff(xk).astype("float64")
    rhs = 6.0 * (np.diff(yk[1:]) / hk[1:] - np.diff(yk[:-1]) / hk[:-1])
    diag = 2.0 * (hk[:-1] + hk[1:])
    off = hk[1:-1].copy()
    m = len(diag)
    c, d = np.zeros(m), np.zeros(m)
    for i in range(m):
        denom = diag[i] - (off[i - 1] * c[i - 1] if i > 0 else 0.0)
        c[i] = off[i] / denom if i < m - 1 else 0.0
        d[i] = (rhs[i] - (off[i - 1] * d[i - 1] if i > 0 else 0.0)) / denom
    moments = np.zeros(n)
    for i in range(m - 1, -1, -1):
        moments[i + 1] = d[i] - (c[i] * moments[i + 2] if i < m - 1 else 0.0)
    j = np.clip(np.searchsorted(xk, x, side="right") - 1, 0, n - 2)
    dx = x - xk[j]
    slope = (yk[j + 1] - yk[j]) / hk[j] - hk[j] * (2.0 * moments[j] + moments[j + 1]) / 6.0
    return yk[j] + slope * dx + moments[j] / 2.0 * dx ** 2 + (moments[j + 1] - moments[j]) / (6.0 * hk[j]) * dx ** 3


def _extrema(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    d = np.diff(h)
    maxima = np.where((np.hstack([d, 0]) < 0) & (np.hstack([0, d]) > 0))[0]
    minima = np.where((np.hstack([d, 0]) > 0) & (np.hstack([0, d]) < 0))[0]
    return maxima, minima


def intrinsic_modes(x: np.ndarray, max_modes: int = 5, max_sift: int = 10, tol: float = 0.2) -> list[np.ndarray]:
    """Empirical mode decomposition: up to ``max_modes`` modes plus the residual, summing to ``x``."""
    n = len(x)
    idx = np.arange(n, dtype="float64")
    residual = x.astype("float64").copy()
    modes = []
    for _ in range(max_modes):
        h = residual.copy()
        maxima, minima = _extrema(h)
        if len(maxima) < 2 or len(minima) < 2:
            break
        for _ in range(max_sift):
            maxima, minima = _extrema(h)
            if len(maxima) < 2 or len(minima) < 2:
                break
            ends = np.array([0, n - 1])
            up_k = np.unique(np.concatenate([ends, maxima]))
            lo_k = np.unique(np.concatenate([ends, minima]))
            upper = _natural_spline(up_k.astype("float64"), h[up_k], idx)
            lower = _natural_spline(lo_k.astype("float64"), h[lo_k], idx)
            mean = (upper + lower) / 2.0
            prev = h
            h = h - mean
            if np.sum((prev - h) ** 2) / max(np.sum(prev ** 2), 1e-12) < tol:
                break
        modes.append(h)
        residual = residual - h
    return modes + [residual]


EMD_SCHEMA = "symbol string, t long, v double, component int, value double, is_residual boolean"


def _emd_group(pdf: pd.DataFrame, max_modes: int) -> pd.DataFrame:
    pdf = pdf.sort_values("t")
    x = pdf["v"].to_numpy(dtype="float64")
    parts = intrinsic_modes(x, max_modes) if len(x) else []
    out = []
    for k, comp in enumerate(parts, start=1):
        out.append(pd.DataFrame({"symbol": pdf["symbol"].to_numpy(), "t": pdf["t"].to_numpy(), "v": x,
                                 "component": k, "value": comp, "is_residual": k == len(parts)}))
    return pd.concat(out, ignore_index=True) if out else pd.DataFrame(
        columns=["symbol", "t", "v", "component", "value", "is_residual"])


def mode_decomposition(session: DataFrame, max_modes: int = 5) -> DataFrame:
    """Intrinsic modes of each symbol's volume series (long rows) and the detrended signal per bar.

    The detrended signal is the sum of all components but the last (the
    residual trend); it is a grouped sum over the long rows.
    """
    base = session.select("symbol", "t", "v")
    long = base.groupBy("symbol").applyInPandas(lambda pdf: _emd_group(pdf, max_modes), EMD_SCHEMA)
    per_bar = long.groupBy("symbol", "t").agg(
        F.first("v").alias("v"),
        F.sum(F.when(~F.col("is_residual"), F.col("value")).otherwise(0.0)).alias("detrended"),
        F.max("component").alias("components"),
        F.sort_array(F.collect_list(F.struct("component", "value"))).alias("_c"),
    )
    return per_bar.select("symbol", "t", "v", "components",
                          F.transform("_c", lambda s: s["value"]).alias("component_values"), "detrended")
