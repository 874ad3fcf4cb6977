"""Point-in-time features: each bucket as it stood when a given bar closed.

A feature row for a decision slot must see today's daily bar and the current
hour's bar only as far as they had formed by then. Recomputing history per
slot would re-read every bar hundreds of times, so each feature family is
written once as a declarative spec and evaluated in two modes:

closed mode
    Window functions over the closed bucket series (one row per hour or
    day). Alongside each feature it emits *carry* columns: for every trailing
    statistic over n rows, the count, mean, sum of squared deviations, sum,
    max and min of the n - 1 preceding rows, and every lagged value used.

as-of mode
    For every session bar, the running aggregate of its bucket up to that bar
    (first open, max high, min low, last close, summed volume) replaces the
    bucket's closed row; each statistic is folded from the carries and the
    as-of value (mean = (sum + x) / n; M2 merged with Chan's update), so no
    bar is paired with its history explicitly.

When the bar is the bucket's last, the as-of row equals the closed row, which
the tests use as a law. EMA-based columns carry the previous row's EMA.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickwise.functions.numeric import div, rel


@dataclass(frozen=True)
class Stat:
    """Trailing statistic of ``x`` over the last ``n`` rows (NULL unless all n present).

    ``n = 0`` means every row so far, skipping NULLs (an SD needs two values).
    """

    kind: str  # avg | sd | sum | max | min
    x: str
    n: int


@dataclass(frozen=True)
class Ema:
    """Exponential moving average of ``x`` seeded at the first value; closed values are given as input."""

    x: str
    span: int


Expr = Callable[["Env"], Column]


@dataclass
class Spec:
    """Ordered feature definitions over input columns ``inputs``."""

    inputs: tuple[str, ...]
    steps: list[tuple[str, Stat | Ema | Expr]] = field(default_factory=list)

    def add(self, name: str, how: Stat | Ema | Expr) -> None:
        self.steps.append((name, how))


class Env:
    """Column access for expression steps: current values and lagged closed values."""

    def __init__(self, lag: Callable[[str, int], Column]):
        self._lag = lag
        self.used_lags: set[tuple[str, int]] = set()
        self.used_names: set[str] = set()

    def __call__(self, name: str) -> Column:
        self.used_names.add(name)
        return F.col(name)

    def lag(self, name: str, k: int = 1) -> Column:
        self.used_lags.add((name, k))
        return self._lag(name, k)


def _carry(kind: str, name: str) -> str:
    return f"_cy_{kind}_{name}"


def _lag_col(name: str, k: int) -> str:
    return f"_lag{k}_{name}"


def _deps(spec: Spec) -> tuple[dict[str, set[str]], set[tuple[str, int]], list[tuple[str, Stat]]]:
    deps: dict[str, set[str]] = {}
    lags: set[tuple[str, int]] = set()
    stats: list[tuple[str, Stat]] = []
    for name, how in spec.steps:
        if isinstance(how, Stat):
            deps[name] = {how.x}
            stats.append((name, how))
        elif isinstance(how, Ema):
            deps[name] = {how.x}
            lags.add((name, 1))
        else:
            env = Env(lambda n, k: F.lit(None))
            how(env)
            deps[name] = env.used_names | {n for n, _ in env.used_lags}
            lags |= env.used_lags
    return deps, lags, stats


def _layers(spec: Spec) -> list[list[str]]:
    """Group steps into select layers: a step comes one layer after its latest dependency."""
    deps, _, _ = _deps(spec)
    depth: dict[str, int] = {}
    for name, _ in spec.steps:
        depth[name] = 1 + max((depth.get(d, 0) for d in deps[name]), default=0)
    out: dict[int, list[str]] = {}
    for name, _ in spec.steps:
        out.setdefault(depth[name], []).append(name)
    return [out[k] for k in sorted(out)]


def reach(spec: Spec) -> dict[str, int]:
    """How many earlier rows each feature reads. EMAs count as none: they start with their series."""
    rows = {name: 0 for name in spec.inputs}
    for layer in _layers(spec):
        for name in layer:
            how = dict(spec.steps)[name]
            if isinstance(how, Ema):
                rows[name] = 0
            elif isinstance(how, Stat):
                rows[name] = how.n - 1 + rows.get(how.x, 0)
            else:
                env = Env(lambda n, k: F.lit(None))
                how(env)
                rows[name] = max([rows.get(n, 0) for n in env.used_names] + [k + rows.get(n, 0) for n, k in env.used_lags], default=0)
    return rows


def closed_features(series: DataFrame, spec: Spec, key: str, order: list[str]) -> DataFrame:
    """Closed-mode features plus carry columns, one row per closed bucket."""
    w = Window.partitionBy(key).orderBy(*order)
    how_of = dict(spec.steps)
    env = Env(lambda n, k: F.lag(n, k).over(w))
    df = series
    for layer in _layers(spec):
        cols = []
        for name in layer:
            how = how_of[name]
            if isinstance(how, Stat):
                agg = {"avg": F.avg, "sd": F.stddev_samp, "sum": F.sum, "max": F.max, "min": F.min}[how.kind]
                if how.n == 0:
                    expr = agg(how.x).over(w.rowsBetween(Window.unboundedPreceding, 0))
                else:
                    frame = w.rowsBetween(-(how.n - 1), 0)
                    expr = F.when(F.count(how.x).over(frame) == how.n, agg(how.x).over(frame))
            elif isinstance(how, Ema):
                expr = F.col(name)
            else:
                expr = how(env)
            cols.append(expr.alias(name))
        keep = [c for c in df.columns if c not in layer]
        df = df.select(*keep, *cols)
    _, lags, stats = _deps(spec)
    carries = []
    for name, st in stats:
        prev = w.rowsBetween(Window.unboundedPreceding if st.n == 0 else -(st.n - 1), -1)
        carries.append(F.count(st.x).over(prev).alias(_carry("n", name)))
        if st.kind in ("avg", "sd", "sum"):
            carries.append(F.sum(st.x).over(prev).alias(_carry("sum", name)))
        if st.kind == "sd":
            carries.append(F.avg(st.x).over(prev).alias(_carry("mean", name)))
            carries.append((F.var_pop(st.x).over(prev) * F.count(st.x).over(prev)).alias(_carry("m2", name)))
        if st.kind == "max":
            carries.append(F.max(st.x).over(prev).alias(_carry("max", name)))
        if st.kind == "min":
            carries.append(F.min(st.x).over(prev).alias(_carry("min", name)))
    for name, k in sorted(lags):
        carries.append(F.lag(name, k).over(w).alias(_lag_col(name, k)))
    return df.select("*", *carries)


def _fold(st: Stat, name: str) -> Column:
    x = F.col(st.x)
    has = x.isNotNull().cast("int")
    n_prev = F.coalesce(F.col(_carry("n", name)), F.lit(0))
    full = (n_prev + has) == st.n if st.n else (n_prev + has) >= (2 if st.kind == "sd" else 1)
    if st.kind == "avg":
        val = (F.coalesce(F.col(_carry("sum", name)), F.lit(0.0)) + x) / float(st.n)
    elif st.kind == "sum":
        val = F.coalesce(F.col(_carry("sum", name)), F.lit(0.0)) + x
    elif st.kind == "max":
        val = F.greatest(F.col(_carry("max", name)), x)
    elif st.kind == "min":
        val = F.least(F.col(_carry("min", name)), x)
    else:
        mean = F.coalesce(F.col(_carry("mean", name)), F.lit(0.0))
        m2 = F.coalesce(F.col(_carry("m2", name)), F.lit(0.0))
        delta = x - mean
        total_m2 = m2 + F.when(x.isNotNull(), delta * delta * n_prev / (n_prev + 1)).otherwise(0.0)
        count = (n_prev + has) if st.n == 0 else F.lit(st.n)
        val = F.sqrt(F.greatest(total_m2, F.lit(0.0)) / (count - 1))
    return F.when(full, val)


def asof_features(asof_rows: DataFrame, carried: DataFrame, spec: Spec, join_keys: list[str],
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """As-of-mode features for rows holding as-of inputs, using the closed bucket's carries.

    ``keep`` names further columns of ``carried`` that the result shall have.
    """
    _, lags, stats = _deps(spec)
    carry_cols = [c for c in carried.columns if c.startswith("_cy_") or c.startswith("_lag")]
    df = asof_rows.join(carried.select(*join_keys, *carry_cols, *keep), join_keys, "left")
    how_of = dict(spec.steps)
    env = Env(lambda n, k: F.col(_lag_col(n, k)))
    for layer in _layers(spec):
        cols = []
        for name in layer:
            how = how_of[name]
            if isinstance(how, Stat):
                expr = _fold(how, name)
            elif isinstance(how, Ema):
                alpha = 2.0 / (how.span + 1.0)
                prev = F.col(_lag_col(name, 1))
                expr = F.when(prev.isNull(), F.col(how.x)).otherwise(alpha * F.col(how.x) + (1 - alpha) * prev)
            else:
                expr = how(env)
            cols.append(expr.alias(name))
        df = df.select(*[c for c in df.columns if c not in layer], *cols)
    return df.drop(*carry_cols)


# ---------------------------------------------------------------- feature specs


def _pct(e: Env, x: str, k: int) -> Column:
    return div(e(x), e.lag(x, k)) - F.lit(1.0)


def hourly_spec() -> Spec:
    """Hourly block: returns, range, volatility, volume dispersion, RSI(16), ROC(8)."""
    s = Spec(inputs=("o", "h", "l", "c", "v"))
    s.add("price_change_H", lambda e: _pct(e, "c", 1))
    s.add("price_change_absolute_H", lambda e: F.abs(e("price_change_H")))
    s.add("price_range_H", lambda e: div(e("h") - e("l"), e("c")))
    s.add("price_range_8MA", Stat("avg", "price_range_H", 8))
    s.add("price_range_8MA_diff", lambda e: rel(e("price_range_H"), e("price_range_8MA")))
    s.add("return_vol_8H", Stat("avg", "price_change_absolute_H", 8))
    s.add("return_vol_8H_diff", lambda e: rel(e("price_change_absolute_H"), e("return_vol_8H")))
    s.add("ret_vol_stddev40H", Stat("sd", "price_change_absolute_H", 40))
    s.add("ret_vol_stddev40H_diff", lambda e: rel(e("price_change_H"), e("ret_vol_stddev40H")))
    s.add("_vchg", lambda e: _pct(e, "v", 1))
    s.add("_avchg", lambda e: F.abs(e("_vchg")))
    s.add("volume_vol_stddev40H", Stat("sd", "_avchg", 40))
    s.add("volume_vol_stddev40H_diff", lambda e: rel(e("_vchg"), e("volume_vol_stddev40H")))
    s.add("range_vol_stddev40H", Stat("sd", "price_range_H", 40))
    s.add("range_vol_stddev40H_diff", lambda e: rel(e("price_range_H"), e("range_vol_stddev40H")))
    s.add("_d", lambda e: F.coalesce(e("c") - e.lag("c", 1), F.lit(0.0)))
    s.add("_gain", lambda e: F.greatest(e("_d"), F.lit(0.0)))
    s.add("_loss", lambda e: F.greatest(-e("_d"), F.lit(0.0)))
    s.add("_up", Stat("avg", "_gain", 16))
    s.add("_down", Stat("avg", "_loss", 16))
    s.add("rsiH", lambda e: F.lit(100.0) * div(e("_up"), e("_up") + e("_down")))
    s.add("rsiH_15MA", Stat("avg", "rsiH", 15))
    s.add("rsiH_15MA_diff", lambda e: rel(e("rsiH"), e("rsiH_15MA")))
    s.add("roc8H", lambda e: F.lit(100.0) * _pct(e, "c", 8))
    s.add("roc8H_15MA", Stat("avg", "roc8H", 15))
    s.add("roc8H_15MA_diff", lambda e: rel(e("roc8H"), e("roc8H_15MA")))
    return s


def daily_spec() -> Spec:
    """Daily block: returns, range, volatility, trend, oscillators, ADX, MACD, Bollinger, money flow."""
    s = Spec(inputs=("o", "h", "l", "c", "v", "_ema12", "_ema26", "_signal"))
    s.add("price_change_D", lambda e: _pct(e, "c", 1))
    s.add("price_change_absolute_D", lambda e: F.abs(e("price_change_D")))
    s.add("price_range_D", lambda e: div(e("h") - e("l"), e("c")))
    s.add("price_range_5DMA", Stat("avg", "price_range_D", 5))
    s.add("price_range_5DMA_diff", lambda e: rel(e("price_range_D"), e("price_range_5DMA")))
    s.add("return_vol_5D", Stat("avg", "price_change_absolute_D", 5))
    s.add("return_vol_5D_diff", lambda e: rel(e("price_change_absolute_D"), e("return_vol_5D")))
    s.add("return_vol_10D", Stat("avg", "price_change_absolute_D", 10))
    s.add("return_vol_10D_diff", lambda e: rel(e("price_change_absolute_D"), e("return_vol_10D")))
    s.add("ret_vol_stddev20D", Stat("sd", "price_change_absolute_D", 20))
    s.add("ret_vol_stddev20D_diff", lambda e: rel(e("price_change_D"), e("ret_vol_stddev20D")))
    s.add("range_vol_stddev20D", Stat("sd", "price_range_D", 20))
    s.add("range_vol_stddev20D_diff", lambda e: rel(e("price_range_D"), e("range_vol_stddev20D")))
    for k in (3, 5, 10, 20):
        s.add(f"price_{k}Ddiff", lambda e, k=k: _pct(e, "c", k))
    s.add("price_3D20D_diff", lambda e: rel(e("price_3Ddiff"), e("price_20Ddiff")))
    s.add("close_20DMA", Stat("avg", "c", 20))
    s.add("close_20DMA_diff", lambda e: rel(e("c"), e("close_20DMA")))
    s.add("close_10DMA", Stat("avg", "c", 10))
    s.add("close_10DMA_diff", lambda e: rel(e("c"), e("close_10DMA")))
    s.add("_d", lambda e: F.coalesce(e("c") - e.lag("c", 1), F.lit(0.0)))
    s.add("_gain", lambda e: F.greatest(e("_d"), F.lit(0.0)))
    s.add("_loss", lambda e: F.greatest(-e("_d"), F.lit(0.0)))
    s.add("_up", Stat("avg", "_gain", 14))
    s.add("_down", Stat("avg", "_loss", 14))
    s.add("rsi", lambda e: F.lit(100.0) * div(e("_up"), e("_up") + e("_down")))
    s.add("rsi_15MA", Stat("avg", "rsi", 15))
    s.add("rsi_15MA_diff", lambda e: rel(e("rsi"), e("rsi_15MA")))
    s.add("roc", lambda e: F.lit(100.0) * _pct(e, "c", 10))
    s.add("roc3", lambda e: F.lit(100.0) * _pct(e, "c", 3))
    s.add("roc5", lambda e: F.lit(100.0) * _pct(e, "c", 5))
    s.add("roc_15MA", Stat("avg", "roc", 15))
    s.add("roc_15MA_diff", lambda e: rel(e("roc"), e("roc_15MA")))
    s.add("High_Low", lambda e: e("h") - e("l"))
    s.add("High_Close", lambda e: F.abs(e("h") - e.lag("c", 1)))
    s.add("Low_Close", lambda e: F.abs(e("l") - e.lag("c", 1)))
    s.add("TR", lambda e: F.greatest(e("High_Low"), e("High_Close"), e("Low_Close")))
    s.add("H_L", lambda e: e("h") - e("l"))
    s.add("H_PrevClose", lambda e: e("h") - e.lag("c", 1))
    s.add("PrevClose_L", lambda e: e.lag("c", 1) - e("l"))
    s.add("DMplus", lambda e: F.coalesce((e("H_PrevClose") > e("PrevClose_L")) & (e("H_PrevClose") > 0), F.lit(False)))
    s.add("DMminus", lambda e: F.coalesce((e("PrevClose_L") > e("H_PrevClose")) & (e("PrevClose_L") > 0), F.lit(False)))
    s.add("_plus", lambda e: F.when(e("DMplus"), div(e("H_PrevClose"), e("H_L"))).otherwise(0.0))
    s.add("_minus", lambda e: F.when(e("DMminus"), div(e("PrevClose_L"), e("H_L"))).otherwise(0.0))
    s.add("DIplus", Stat("avg", "_plus", 14))
    s.add("DIminus", Stat("avg", "_minus", 14))
    s.add("DX", lambda e: F.abs(div(e("DIplus"), e("DIminus"))))
    s.add("_dx100", lambda e: F.lit(100.0) * e("DX"))
    s.add("adx", Stat("avg", "_dx100", 14))
    s.add("_ema12", Ema("c", 12))
    s.add("_ema26", Ema("c", 26))
    s.add("_macd_line", lambda e: e("_ema12") - e("_ema26"))
    s.add("_signal", Ema("_macd_line", 9))
    s.add("macd", lambda e: e("_macd_line") - e("_signal"))
    s.add("macd_15MA", Stat("avg", "macd", 15))
    s.add("macd_15MA_diff", lambda e: rel(e("macd"), e("macd_15MA")))
    s.add("bbm", Stat("avg", "c", 20))
    s.add("_sd20", Stat("sd", "c", 20))
    s.add("bbu", lambda e: e("bbm") + F.lit(2.0) * e("_sd20"))
    s.add("bbl", lambda e: e("bbm") - F.lit(2.0) * e("_sd20"))
    s.add("bb_spread", lambda e: div(e("bbu") - e("bbl"), e("c")))
    s.add("bb_trend", lambda e: rel(e("c"), e("bbm")))
    s.add("bb_category", lambda e: F.when(e("c") > e("bbu"), 1).when(e("c") < e("bbl"), -1).otherwise(0))
    s.add("_mf", lambda e: e("v") * (e("h") + e("l") + e("c")) / 3.0)
    s.add("_mf_up", lambda e: F.when(e("_d") > 0, e("_mf")).otherwise(0.0))
    s.add("_mf_down", lambda e: F.when(e("_d") < 0, e("_mf")).otherwise(0.0))
    s.add("_pos", Stat("sum", "_mf_up", 20))
    s.add("_neg", Stat("sum", "_mf_down", 20))
    s.add("cmf", lambda e: div(e("_pos"), e("_pos") + e("_neg")))
    s.add("cmf_15MA", Stat("avg", "cmf", 15))
    s.add("cmf_15MA_diff", lambda e: rel(e("cmf"), e("cmf_15MA")))
    s.add("max_30", Stat("max", "h", 30))
    s.add("min_30", Stat("min", "l", 30))
    s.add("max_30_diff", lambda e: rel(e("h"), e("max_30")))
    s.add("min_30_diff", lambda e: rel(e("l"), e("min_30")))
    s.add("roc_vol", lambda e: F.lit(100.0) * _pct(e, "price_range_D", 10))
    s.add("roc_vol3", lambda e: F.lit(100.0) * _pct(e, "price_range_D", 3))
    s.add("roc_vol5", lambda e: F.lit(100.0) * _pct(e, "price_range_D", 5))
    s.add("roc_vol_15MA", Stat("avg", "roc_vol", 15))
    s.add("roc_vol_15MA_diff", lambda e: rel(e("roc_vol"), e("roc_vol_15MA")))
    return s


def feature_names(spec: Spec) -> list[str]:
    return [n for n, _ in spec.steps if not n.startswith("_")]


def legacy_spec(hour: int) -> Spec:
    """Legacy daily set at hour H: slopes, RSI 3/5/14, ROC 3/5/10, returns, range and volume averages,
    whole-series return dispersion, money flow, ADX, MACD, Bollinger bands and volume pace.

    ``_r`` is the row number of the closed daily series; the slope over rows
    r-n+1..r uses the closed forms of sum(r) and the constant n^2 (n^2 - 1) / 12.
    As in the legacy set, a slope first appears on row n + 1.
    """
    k = float(abs(9 - hour))
    s = Spec(inputs=("o", "h", "l", "c", "v", "_r", "_ema12", "_ema26", "_signal"))
    s.add("_adj_volume", lambda e: div(F.lit(7.0) * e("v"), F.lit(k)))
    for y, name in (("c", "close"), ("_adj_volume", "volume")):
        s.add(f"_ry_{name}", lambda e, y=y: e("_r").cast("double") * e(y))
        for n in (7, 14):
            s.add(f"_sy_{name}{n}", Stat("sum", y, n))
            s.add(f"_sry_{name}{n}", Stat("sum", f"_ry_{name}", n))

            def slope(e, n=n, name=name):
                r = e("_r").cast("double")
                sum_r = F.lit(float(n)) * r - n * (n - 1) / 2.0
                num = F.lit(float(n)) * e(f"_sry_{name}{n}") - sum_r * e(f"_sy_{name}{n}")
                return F.when(e("_r") > n, num / (n * n * (n * n - 1) / 12.0))

            s.add(f"{name}_slope_{n}", slope)
    s.add("_d", lambda e: F.coalesce(e("c") - e.lag("c", 1), F.lit(0.0)))
    s.add("_gain", lambda e: F.greatest(e("_d"), F.lit(0.0)))
    s.add("_loss", lambda e: F.greatest(-e("_d"), F.lit(0.0)))
    for n in (3, 5, 14):
        s.add(f"_up{n}", Stat("avg", "_gain", n))
        s.add(f"_down{n}", Stat("avg", "_loss", n))
        s.add(f"rsi{n}", lambda e, n=n: F.lit(100.0) * div(e(f"_up{n}"), e(f"_up{n}") + e(f"_down{n}")))
    for n in (3, 5, 10):
        s.add(f"roc{n}", lambda e, n=n: F.lit(100.0) * _pct(e, "c", n))
    for n in (1, 3, 5):
        s.add(f"ret_{n}d", lambda e, n=n: _pct(e, "c", n))
    s.add("_range", lambda e: div(e("h") - e("l"), e("c")))
    for n in (5, 10, 25):
        s.add(f"range_{n}MA", Stat("avg", "_range", n))
    s.add("ret_1d_sd_all", Stat("sd", "ret_1d", 0))
    s.add("ret_3d_sd_all", Stat("sd", "ret_3d", 0))
    for n in (10, 25):
        s.add(f"price_{n}MA", Stat("avg", "c", n))
        s.add(f"price_{n}MA_pct", lambda e, n=n: F.lit(100.0) * rel(e("c"), e(f"price_{n}MA")))
        s.add(f"volume_{n}MA", Stat("avg", "v", n))
        s.add(f"volume_{n}MA_pct", lambda e, n=n: F.lit(100.0) * rel(e("v"), e(f"volume_{n}MA")))
    s.add("_mf", lambda e: e("v") * (e("h") + e("l") + e("c")) / 3.0)
    s.add("_mf_up", lambda e: F.when(e("_d") > 0, e("_mf")).otherwise(0.0))
    s.add("_mf_down", lambda e: F.when(e("_d") < 0, e("_mf")).otherwise(0.0))
    s.add("_pos", Stat("sum", "_mf_up", 20))
    s.add("_neg", Stat("sum", "_mf_down", 20))
    s.add("cmf", lambda e: div(e("_pos"), e("_pos") + e("_neg")))
    s.add("_hp", lambda e: e("h") - e.lag("c", 1))
    s.add("_pl", lambda e: e.lag("c", 1) - e("l"))
    s.add("_plus", lambda e: F.when((e("_hp") > e("_pl")) & (e("_hp") > 0), div(e("_hp"), e("h") - e("l")))
          .otherwise(0.0))
    s.add("_minus", lambda e: F.when((e("_pl") > e("_hp")) & (e("_pl") > 0), div(e("_pl"), e("h") - e("l")))
          .otherwise(0.0))
    s.add("_diplus", Stat("avg", "_plus", 14))
    s.add("_diminus", Stat("avg", "_minus", 14))
    s.add("_dx100", lambda e: F.lit(100.0) * F.abs(div(e("_diplus"), e("_diminus"))))
    s.add("adx", Stat("avg", "_dx100", 14))
    s.add("_ema12", Ema("c", 12))
    s.add("_ema26", Ema("c", 26))
    s.add("_macd_line", lambda e: e("_ema12") - e("_ema26"))
    s.add("_signal", Ema("_macd_line", 9))
    s.add("macd", lambda e: e("_macd_line") - e("_signal"))
    s.add("bbm", Stat("avg", "c", 20))
    s.add("_sd20", Stat("sd", "c", 20))
    s.add("bbu", lambda e: e("bbm") + F.lit(2.0) * e("_sd20"))
    s.add("bbl", lambda e: e("bbm") - F.lit(2.0) * e("_sd20"))
    s.add("bb_category", lambda e: F.when(e("c") > e("bbu"), 1).when(e("c") < e("bbl"), -1).otherwise(0))
    s.add("adjusted_volume", lambda e: F.when(e("_r") > 2, e("_adj_volume")))
    s.add("v_diff_pct", lambda e: F.when(e("_r") > 2, div(div(e("v"), F.lit(k)), e.lag("v", 1) / 7.0) - 1.0))
    return s
