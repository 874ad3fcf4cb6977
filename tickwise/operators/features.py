"""Feature blocks of the wide feature row, on closed bars.

Each block is one or two ``select`` layers over a shared per-symbol window, so
Spark evaluates all frames of a layer in a single Window operator on data that
is already clustered and sorted by symbol and time.

Conventions: MA_n, SD_n (sample), MAX_n, MIN_n cover the last n rows including
the current one and are NULL until n values exist; pct_k(x) = x / x[k back] - 1;
rel(a, b) = (a - b) / b; any division by zero is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise import BENCHMARK_SYMBOL
from tickwise.functions import rolling as R
from tickwise.functions.numeric import div, rel
from tickwise.operators.indicators import by_date, rsi


def closed_day_features(daily: DataFrame) -> DataFrame:
    """Daily return, range, volatility, trend and extreme features on closed days."""
    w = by_date()
    a = daily.select(
        "symbol", "date", "h", "l", "c",
        R.pct("c", 1, w).alias("pc"),
        div(F.col("h") - F.col("l"), F.col("c")).alias("rng"),
    )
    b = a.select(
        "symbol", "date", "h", "l", "c", "pc", "rng",
        F.abs("pc").alias("apc"),
        R.ma("rng", 5, w).alias("price_range_5DMA"),
        R.pct("c", 3, w).alias("price_3Ddiff"),
        R.pct("c", 5, w).alias("price_5Ddiff"),
        R.pct("c", 10, w).alias("price_10Ddiff"),
        R.pct("c", 20, w).alias("price_20Ddiff"),
        R.ma("c", 10, w).alias("close_10DMA"),
        R.ma("c", 20, w).alias("close_20DMA"),
        R.rmax("h", 30, w).alias("max_30"),
        R.rmin("l", 30, w).alias("min_30"),
        R.sd("rng", 20, w).alias("range_vol_stddev20D"),
        (F.lit(100.0) * R.pct("rng", 10, w)).alias("roc_vol"),
    )
    c = b.select(
        "*",
        R.ma("apc", 5, w).alias("return_vol_5D"),
        R.ma("apc", 10, w).alias("return_vol_10D"),
        R.sd("apc", 20, w).alias("ret_vol_stddev20D"),
    )
    return c.select(
        "symbol", "date",
        F.col("pc").alias("price_change_D"),
        F.col("rng").alias("price_range_D"),
        "price_range_5DMA", rel("rng", "price_range_5DMA").alias("price_range_5DMA_diff"),
        "return_vol_5D", rel("apc", "return_vol_5D").alias("return_vol_5D_diff"),
        "return_vol_10D", rel("apc", "return_vol_10D").alias("return_vol_10D_diff"),
        "ret_vol_stddev20D", rel("pc", "ret_vol_stddev20D").alias("ret_vol_stddev20D_diff"),
        "range_vol_stddev20D", rel("rng", "range_vol_stddev20D").alias("range_vol_stddev20D_diff"),
        "price_3Ddiff", "price_5Ddiff", "price_10Ddiff", "price_20Ddiff",
        rel("price_3Ddiff", "price_20Ddiff").alias("price_3D20D_diff"),
        "close_10DMA", rel("c", "close_10DMA").alias("close_10DMA_diff"),
        "close_20DMA", rel("c", "close_20DMA").alias("close_20DMA_diff"),
        "max_30", "min_30",
        rel("h", "max_30").alias("max_30_diff"), rel("l", "min_30").alias("min_30_diff"),
        "roc_vol",
    )


def hourly_indicators(hourly: DataFrame) -> DataFrame:
    """Hourly return, range, volatility, RSI and rate of change on clock-hour bars."""
    w = by_date(order=["date", "hour"])
    a = hourly.select(
        "symbol", "date", "hour", "c",
        R.pct("c", 1, w).alias("pc"),
        div(F.col("h") - F.col("l"), F.col("c")).alias("rng"),
        F.coalesce(F.col("c") - F.lag("c").over(w), F.lit(0.0)).alias("d"),
        (F.lit(100.0) * R.pct("c", 8, w)).alias("roc8H"),
    )
    b = a.select(
        "*",
        F.abs("pc").alias("apc"),
        R.ma("rng", 8, w).alias("price_range_8MA"),
        R.sd("rng", 40, w).alias("range_vol_stddev40H"),
        rsi("d", 16, w).alias("rsiH"),
    )
    c = b.select(
        "*",
        R.ma("apc", 8, w).alias("return_vol_8H"),
        R.sd("apc", 40, w).alias("ret_vol_stddev40H"),
    )
    return c.select(
        "symbol", "date", "hour",
        F.col("pc").alias("price_change_H"),
        F.col("rng").alias("price_range_H"),
        "price_range_8MA", rel("rng", "price_range_8MA").alias("price_range_8MA_diff"),
        "return_vol_8H", rel("apc", "return_vol_8H").alias("return_vol_8H_diff"),
        "ret_vol_stddev40H", rel("pc", "ret_vol_stddev40H").alias("ret_vol_stddev40H_diff"),
        "range_vol_stddev40H", rel("rng", "range_vol_stddev40H").alias("range_vol_stddev40H_diff"),
        "rsiH", "roc8H",
    )


def bar_volume_features(session: DataFrame) -> DataFrame:
    """Half-hour volume averages, ratios and rolling sums per symbol and bar.

    ``volume_sum15_5DMA`` / ``_10DMA`` are 5- and 10-bar means of raw volume;
    the names are historical and kept because models consume them.
    """
    w = Window.partitionBy("symbol").orderBy("t")
    a = session.select(
        "symbol", "t",
        *[R.ma("v", n, w).alias(f"volume_{n}MA") for n in (5, 14, 28, 56, 84)],
        R.total("v", 15, w).alias("volume_sum15"),
        R.ma("v", 5, w).alias("volume_sum15_5DMA"),
        R.ma("v", 10, w).alias("volume_sum15_10DMA"),
    )
    return a.select(
        "symbol", "t",
        *[f"volume_{n}MA" for n in (5, 14, 28, 56, 84)],
        rel("volume_14MA", "volume_56MA").alias("volume_14_56MA_diff"),
        rel("volume_14MA", "volume_84MA").alias("volume_14_84MA_diff"),
        rel("volume_28MA", "volume_84MA").alias("volume_28_84MA_diff"),
        "volume_sum15", "volume_sum15_5DMA", "volume_sum15_10DMA",
        rel("volume_sum15", "volume_sum15_5DMA").alias("volume_sum15_5DMA_diff"),
        rel("volume_sum15", "volume_sum15_10DMA").alias("volume_sum15_10DMA_diff"),
    )


def benchmark_relative_features(daily: DataFrame, benchmark: str = BENCHMARK_SYMBOL) -> DataFrame:
    """Closed-day features of each symbol against the benchmark fund on the same date.

    The benchmark's own rows are one symbol's daily series, so the joined side
    holds one row per trading day: a calendar-bounded table.
    """
    w = by_date()
    own = daily.select(
        "symbol", "date",
        R.pct("c", 1, w).alias("pc"),
        R.pct("c", 5, w).alias("p5"),
        R.pct("c", 20, w).alias("p20"),
        div(F.col("h") - F.col("l"), F.col("c")).alias("rng"),
    )
    bench = own.filter(F.col("symbol") == benchmark).select(
        "date", F.col("pc").alias("b_pc"), F.col("p5").alias("IDX_5d"),
        F.col("p20").alias("IDX_20d"), F.col("rng").alias("IDX_range_vol"),
    )
    j = own.join(bench, "date", "left")
    return j.select(
        "symbol", "date", "IDX_5d", "IDX_20d", "IDX_range_vol",
        div(F.abs("pc") - F.abs("b_pc"), F.abs("pc")).alias("IDX_diff_D"),
        div(F.col("p5") - F.col("IDX_5d"), F.col("p5")).alias("IDX_5d_diff"),
        div(F.col("p20") - F.col("IDX_20d"), F.col("p20")).alias("IDX_20d_diff"),
    )


def legacy_index_features(daily: DataFrame, benchmark: str = BENCHMARK_SYMBOL) -> DataFrame:
    """Benchmark change over 1, 3, 5 sessions and each symbol's 1-day change against them."""
    w = by_date()
    bench = daily.filter(F.col("symbol") == benchmark).select(
        "date", *[R.pct("c", k, w).alias(f"IDX_{k}D") for k in (1, 3, 5)]
    )
    own = daily.select("symbol", "date", (F.lit(100.0) * R.pct("c", 1, w)).alias("close_diff"))
    j = own.join(bench, "date", "left")
    cd = F.col("close_diff") / 100.0
    return j.select(
        "symbol", "date", "close_diff", "IDX_1D", "IDX_3D", "IDX_5D",
        rel(cd, F.col("IDX_1D")).alias("IDX_diff"),
        rel(cd, F.col("IDX_3D")).alias("IDX_diff3"),
        rel(cd, F.col("IDX_5D")).alias("IDX_diff5"),
    )


def relative_volatility(daily: DataFrame, long_rows: int = 70, short_rows: int = 50, max_days: int = 145,
                        ma_lengths: tuple[int, ...] = (5, 10, 25)) -> DataFrame:
    """Population volatility of 1/3/5-day returns over trailing rows within a day horizon.

    "The last n rows" and "rows dated within max_days" are both suffixes of the
    symbol's history ending at the current row, so their intersection is the
    shorter of the two. Both frames are evaluated and the one holding fewer
    rows is taken; short windows are allowed (one value gives 0).
    """
    w = by_date()
    a = daily.select(
        "symbol", "date",
        *[R.pct("c", k, w).alias(f"ret_{k}") for k in (1, 3, 5)],
        div(F.col("h") - F.col("l"), F.col("c")).alias("range_vol"),
        F.datediff("date", F.lit("1970-01-01").cast("date")).alias("dn"),
    )
    days = Window.partitionBy("symbol").orderBy("dn").rangeBetween(-max_days, 0)
    cols = []
    for rows, tag in ((long_rows, "stddev100"), (short_rows, "stddev50")):
        frame = w.rowsBetween(-(rows - 1), 0)
        use_days = F.count(F.lit(1)).over(days) < F.count(F.lit(1)).over(frame)
        for k in (1, 3, 5):
            x = F.col(f"ret_{k}")
            sd = F.when(use_days, F.stddev_pop(x).over(days)).otherwise(F.stddev_pop(x).over(frame))
            cols.append(sd.alias(f"ret_{k}_{tag}"))
    mas = [F.avg("range_vol").over(w.rowsBetween(-(n - 1), 0)).alias(f"range_vol_{n}MA") for n in ma_lengths]
    out = a.select("symbol", "date", *cols, "range_vol", *mas)
    order = [f"ret_{k}_stddev100" for k in (1, 3, 5)] + [f"ret_{k}_stddev50" for k in (1, 3, 5)]
    return out.select("symbol", "date", *order, "range_vol", *[f"range_vol_{n}MA" for n in ma_lengths])


MINUTE_SCALES = {"15M": 3, "30M": 6, "60M": 12, "120M": 24, "240M": 48, "450M": 90}
HOUR_SCALES = {"4H": 4, "8H": 8, "16H": 16}
DAY_SCALES = {"3D": 3, "5D": 5, "10D": 10, "30D": 30}
PRICE_SPREADS = [("15M", "240M"), ("30M", "240M"), ("4H", "16H"), ("3D", "10D"), ("3D", "30D")]
VOLUME_SPREADS = [("240M", "450M"), ("8H", "16H"), ("3D", "10D"), ("3D", "30D")]


def _scale_means(bars: DataFrame, order: list[str], scales: dict[str, int], keys: list[str]) -> DataFrame:
    w = Window.partitionBy("symbol").orderBy(*order)
    a = bars.select(*keys, *order, F.abs(R.pct("c", 1, w)).alias("_ap"), F.abs(R.pct("v", 1, w)).alias("_av"))
    cols = []
    for label, n in scales.items():
        cols += [R.ma("_ap", n, w).alias(f"price_vol_{label}"), R.ma("_av", n, w).alias(f"volume_vol_{label}")]
    return a.select(*keys, *order, *cols)


def _last_per_date(df: DataFrame, order: list[str]) -> DataFrame:
    w = Window.partitionBy("symbol", "date").orderBy(*[F.col(c).desc() for c in order])
    return df.select("*", F.row_number().over(w).alias("_k")).filter(F.col("_k") == 1).drop("_k", *order)


def multi_scale_volatility(five_minute: DataFrame, hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Mean absolute price and volume change over minute, hour and day scales with short-long spreads.

    Each scale is a trailing mean on its own bar series (5-minute bars from the
    vendor pages, clock-hour bars, daily bars); the row of a (symbol, date)
    holds each scale as of that date's last bar.
    """
    minutes = five_minute.select("symbol", F.to_date("ts").alias("date"), "t", "c", "v")
    m = _last_per_date(_scale_means(minutes, ["t"], MINUTE_SCALES, ["symbol", "date"]), ["t"])
    h = _last_per_date(_scale_means(hourly.select("symbol", "date", "hour", "c", "v"), ["date", "hour"],
                                    HOUR_SCALES, ["symbol"]).withColumnRenamed("hour", "_hour"), ["_hour"])
    d = _scale_means(daily.select("symbol", "date", "c", "v"), ["date"], DAY_SCALES, ["symbol"])
    j = d.join(h, ["symbol", "date"], "left").join(m, ["symbol", "date"], "left")
    spreads = []
    for kind, pairs in (("price", PRICE_SPREADS), ("volume", VOLUME_SPREADS)):
        for short, long in pairs:
            a, b = F.col(f"{kind}_vol_{short}"), F.col(f"{kind}_vol_{long}")
            spreads += [(a - b).alias(f"{kind}_spread_{short}_{long}"), rel(a, b).alias(f"{kind}_spread_{short}_{long}_rel")]
    labels = list(MINUTE_SCALES) + list(HOUR_SCALES) + list(DAY_SCALES)
    return j.select("symbol", "date", *[f"price_vol_{x}" for x in labels], *[f"volume_vol_{x}" for x in labels],
                    *spreads)
