"""Stock bar jobs: clean bars, resampled bars, indicators and closed-day features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise import BENCHMARK_SYMBOL
from tickwise.functions import clock
from tickwise.functions.numeric import ratio_change, rnd
from tickwise.operators import alerts as A
from tickwise.operators import bars as B
from tickwise.operators import features as FE
from tickwise.operators import indicators as I
from tickwise.operators import snapshot as SN
from tickwise.sources import sinks
from tickwise.plans.ingest import PAGE_BARS_CTE
from tickwise.sources.pages import bar_page_ingest
from tickwise.sources.tables import read_table


def load_session_bars(spark: SparkSession, base_dir: str, start_ms: int | None = None,
                      end_ms: int | None = None, symbols: DataFrame | None = None) -> DataFrame:
    """Clean session bars; a range of bar starts is applied to the stored times, so other bars are not read.

    With ``symbols`` only the bars of these are kept, before any bar moves between tasks.
    """
    landed = read_table(spark, base_dir, "stock_bars")
    if symbols is not None:
        landed = landed.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    if start_ms is not None:
        landed = landed.filter(F.col("t") >= start_ms)
    if end_ms is not None:
        landed = landed.filter(F.col("t") < end_ms)
    return B.session_bars(landed)


def load_bars(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(session, hourly, daily) bars from one read of the stored stock bars."""
    s = load_session_bars(spark, base_dir)
    return s, B.hourly_bars(s), B.daily_bars(s)


def latest_date(df: DataFrame, column: str = "date") -> Column:
    """Scalar subquery: the latest value of ``column``."""
    return df.select(F.max(column)).scalar()


def _date_param(date: str | None, default: Column) -> Column:
    return F.lit(date).cast("date") if date is not None else default


def session_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_session_bars(spark, base_dir)


STORED_BARS_DDL = ("symbol STRING, t BIGINT, ts TIMESTAMP_NTZ, o DOUBLE, h DOUBLE, l DOUBLE, c DOUBLE, v DOUBLE, "
                   "vw DOUBLE, n BIGINT, fetched_at TIMESTAMP, date DATE")


def run_session_bar_merge(spark: SparkSession, base_dir: str, store: str) -> None:
    """Merge the landed stock bars into the stored bar table, rewriting only the dates they touch.

    New (symbol, t) are inserted; a stored bar is replaced when the landed row
    was fetched later. The store is partitioned by date.
    """
    landed = B.session_bar_versions(read_table(spark, base_dir, "stock_bars"))
    stored = sinks.read_if_exists(spark, store, STORED_BARS_DDL)
    sinks.write_partitioned(B.merge_bars(stored, landed), store, ["date"])


def bar_clock(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.bar_clock(read_table(spark, base_dir, "stock_bars"))


def hourly_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_bars(spark, base_dir)[1]


def daily_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_bars(spark, base_dir)[2]


def latest_bar_per_symbol(spark: SparkSession, base_dir: str, cutoff: str | None = None) -> DataFrame:
    return B.latest_bar_per_symbol(load_session_bars(spark, base_dir), cutoff)


def vol_adjusted_movers(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.vol_adjusted_movers(load_bars(spark, base_dir)[2])


def daily_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.daily_indicators(load_bars(spark, base_dir)[2])


def macd_series(spark: SparkSession, base_dir: str, first_date: str | None = None) -> DataFrame:
    return I.macd_series(load_bars(spark, base_dir)[2], first_date)


def rolling_slope(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.rolling_slope(load_bars(spark, base_dir)[2])


def garman_klass_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.garman_klass(load_bars(spark, base_dir)[2])


def recent_max_position(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.recent_max_position(load_bars(spark, base_dir)[2])


def closed_day_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.closed_day_features(load_bars(spark, base_dir)[2])


def adx_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.adx_series(load_bars(spark, base_dir)[2])


def bar_volume_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.bar_volume_features(load_session_bars(spark, base_dir))


def hourly_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.hourly_indicators(load_bars(spark, base_dir)[1])


def benchmark_relative_features(spark: SparkSession, base_dir: str, benchmark: str = BENCHMARK_SYMBOL) -> DataFrame:
    return FE.benchmark_relative_features(load_bars(spark, base_dir)[2], benchmark)


def legacy_index_features(spark: SparkSession, base_dir: str, benchmark: str = BENCHMARK_SYMBOL) -> DataFrame:
    return FE.legacy_index_features(load_bars(spark, base_dir)[2], benchmark)


def relative_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.relative_volatility(load_bars(spark, base_dir)[2])


def fill_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.fill_gaps(load_session_bars(spark, base_dir), read_table(spark, base_dir, "holidays"))


def spot_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open of each hour's bar next to the whole day's close."""
    _, hourly, daily = load_bars(spark, base_dir)
    j = hourly.select("symbol", "date", "hour", F.col("o").alias("hour_open")).join(
        daily.select("symbol", "date", F.col("c").alias("day_close")), ["symbol", "date"], "left")
    return j.select("symbol", "date", "hour", "hour_open", "day_close")


def partial_day_bars(spark: SparkSession, base_dir: str, date: str | None = None, hour: int = 15) -> DataFrame:
    """Daily series through date D (default: the latest) with D's partial bar at ``hour``."""
    _, hourly, daily = load_bars(spark, base_dir)
    d = _date_param(date, latest_date(daily))
    return _partial_series(hourly, daily, d, hour)


def _partial_series(hourly: DataFrame, daily: DataFrame, d: Column, hour: int) -> DataFrame:
    earlier = daily.filter(F.col("date") < d).select("symbol", "date", "o", "h", "l", "c", "v")
    today = B.partial_day_rows(hourly.filter(F.col("date") == d), daily.filter(F.col("date") == d), (hour,))
    today = today.select("symbol", "date", "o", "h", "l", "c", "v")
    series = earlier.unionByName(today)
    w = Window.partitionBy("symbol").orderBy("date")
    return series.select("symbol", "date", "o", "h", "l", "c", "v",
                         rnd(ratio_change("c", F.lag("c").over(w)), 4).alias("close_diff"))


def volume_pace(spark: SparkSession, base_dir: str, date: str | None = None, hour: int = 15) -> DataFrame:
    _, hourly, daily = load_bars(spark, base_dir)
    d = _date_param(date, latest_date(daily))
    return A.volume_pace(_partial_series(hourly, daily, d, hour), hour)


def move_screens(spark: SparkSession, base_dir: str, date: str | None = None,
                 hours: tuple[int, ...] = tuple(range(10, 16))) -> DataFrame:
    """Partial-day movers of date D (default: the latest) at each hour."""
    _, hourly, daily = load_bars(spark, base_dir)
    d = _date_param(date, latest_date(daily))
    rows = B.partial_day_rows(hourly.filter(F.col("date") <= d), daily.filter(F.col("date") <= d), hours)
    return A.move_screens(rows.filter(F.col("date") == d))


def top_movers_per_slot(spark: SparkSession, base_dir: str, k: int = 50) -> DataFrame:
    _, hourly, daily = load_bars(spark, base_dir)
    return A.top_movers_per_slot(hourly, daily, k)


def forward_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.forward_labels(load_session_bars(spark, base_dir))


def date_slot_spine(spark: SparkSession, base_dir: str, date_from: str | None = None,
                    date_to: str | None = None) -> DataFrame:
    """Trading weekdays in [from, to) minus holidays, times the twelve decision slots."""
    bars = read_table(spark, base_dir, "stock_bars").select(F.to_date(clock.epoch_ms_to_local("t")).alias("d"))
    span = bars.agg(F.min("d").alias("d0"), F.max("d").alias("d1"))
    d0 = F.lit(date_from).cast("date") if date_from else F.col("d0")
    d1 = F.lit(date_to).cast("date") if date_to else F.date_add(F.col("d1"), 1)
    days = span.select(F.explode(F.sequence(d0, F.date_sub(d1, 1))).alias("date"))
    days = days.filter(F.weekday("date") < 5).join(read_table(spark, base_dir, "holidays").select("date"),
                                                  "date", "left_anti")
    minutes = F.sequence(F.lit(clock.FIRST_SLOT_MINUTE), F.lit(clock.LAST_SLOT_MINUTE), F.lit(clock.SLOT_STEP_MINUTES))
    out = days.select("date", F.explode(minutes).alias("m"))
    return out.select("date", (F.col("m") / 60).cast("int").alias("hour"), (F.col("m") % 60).cast("int").alias("minute"),
                      clock.at_minute("date", F.col("m")).alias("slot_ts"))


def legacy_daily_analytics(spark: SparkSession, base_dir: str, hour: int = 15) -> DataFrame:
    """Legacy daily feature set per symbol and date as it stood at ``hour``."""
    _, hourly, daily = load_bars(spark, base_dir)
    return SN.legacy_daily_analytics(hourly, daily, hour)


def multi_scale_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minute, hour and day scale volatility per symbol and date, minutes from the vendor page bars."""
    _, hourly, daily = load_bars(spark, base_dir)
    five = bar_page_ingest(read_table(spark, base_dir, "bar_pages")).filter(clock.in_session("ts"))
    return FE.multi_scale_volatility(five, hourly, daily)


# The same results stated independently in SQL (DuckDB dialect) over the stored tables as views;
# tests compare the jobs above with these statements.
SESSION_BARS_CTE = """
local_bars AS (
  SELECT *, timezone('America/New_York', to_timestamp(floor(t / 1000)::BIGINT)) AS ts FROM stock_bars
),
ranked_bars AS (
  SELECT *, row_number() OVER (
    PARTITION BY symbol, t
    ORDER BY fetched_at DESC, v DESC, c DESC, o DESC, h DESC, l DESC, vw DESC NULLS LAST, n DESC NULLS LAST) AS rk
  FROM local_bars
  WHERE hour(ts) * 60 + minute(ts) >= 570 AND hour(ts) * 60 + minute(ts) < 960
),
session AS (
  SELECT symbol, t, ts, CAST(ts AS DATE) AS date, o, h, l, c, v, vw, n FROM ranked_bars WHERE rk = 1
)"""

SESSION_BARS_SQL = f"WITH {SESSION_BARS_CTE} SELECT * FROM session"

DAILY_BARS_SQL = f"""WITH {SESSION_BARS_CTE}
SELECT symbol, date, arg_min(o, t) AS o, max(h) AS h, min(l) AS l, arg_max(c, t) AS c, sum(v) AS v,
       count(*) AS bar_count
FROM session GROUP BY symbol, date"""

HOURLY_BARS_SQL = f"""WITH {SESSION_BARS_CTE}
SELECT symbol, date, hour(ts) AS hour, CAST(date AS TIMESTAMP) + to_hours(hour(ts)) AS hour_start,
       arg_min(o, t) AS o, max(h) AS h, min(l) AS l, arg_max(c, t) AS c, sum(v) AS v, count(*) AS bar_count
FROM session GROUP BY symbol, date, hour(ts)"""

VOL_ADJUSTED_MOVERS_SQL = f"""WITH {SESSION_BARS_CTE},
daily AS (SELECT symbol, date, arg_max(c, t) AS c FROM session GROUP BY symbol, date),
chg AS (
  SELECT symbol, date, c, c / NULLIF(lag(c) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS pc FROM daily
),
vol AS (
  SELECT *, CASE WHEN count(pc) OVER w = 5 THEN avg(abs(pc)) OVER w END AS rv
  FROM chg WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
),
scored AS (
  SELECT *, round_even(round_even(pc, 6) / NULLIF(round_even(rv, 6), 0), 3) AS cd_vol FROM vol
)
SELECT symbol, date, CASE WHEN cd_vol > 0.36 THEN 'cdvol_gainers' ELSE 'cdvol_losers' END AS alert_type,
       c AS close, pc AS price_change_D, rv AS return_vol_5D, cd_vol
FROM scored WHERE cd_vol > 0.36 OR cd_vol < -0.21"""

DAILY_INDICATORS_SQL = f"""WITH {SESSION_BARS_CTE},
daily AS (
  SELECT symbol, date, max(h) AS h, min(l) AS l, arg_max(c, t) AS c, sum(v) AS v FROM session GROUP BY symbol, date
),
base AS (
  SELECT *, coalesce(c - lag(c) OVER (PARTITION BY symbol ORDER BY date), 0) AS d,
         lag(c) OVER (PARTITION BY symbol ORDER BY date) AS pc,
         lag(c, 10) OVER (PARTITION BY symbol ORDER BY date) AS c10,
         v * (h + l + c) / 3 AS mf,
         row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn
  FROM daily
),
win AS (
  SELECT *,
    avg(greatest(d, 0)) OVER w14 AS up, avg(greatest(-d, 0)) OVER w14 AS down,
    sum(CASE WHEN d > 0 THEN mf ELSE 0 END) OVER w20 AS pos, sum(CASE WHEN d < 0 THEN mf ELSE 0 END) OVER w20 AS neg,
    avg(c) OVER w20 AS m20, stddev_samp(c) OVER w20 AS s20
  FROM base
  WINDOW w14 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, date,
  CASE WHEN rn >= 14 THEN 100 * up / NULLIF(up + down, 0) END AS rsi,
  100 * (c / NULLIF(c10, 0) - 1) AS roc,
  CASE WHEN rn >= 20 THEN pos / NULLIF(pos + neg, 0) END AS cmf,
  CASE WHEN rn >= 20 THEN m20 END AS bbm,
  CASE WHEN rn >= 20 THEN m20 + 2 * s20 END AS bbu,
  CASE WHEN rn >= 20 THEN m20 - 2 * s20 END AS bbl,
  CAST(CASE WHEN rn >= 20 AND c > m20 + 2 * s20 THEN 1 WHEN rn >= 20 AND c < m20 - 2 * s20 THEN -1 ELSE 0 END AS INTEGER)
    AS bb_category,
  greatest(h - l, coalesce(abs(h - pc), h - l), coalesce(abs(l - pc), h - l)) AS TR
FROM win"""

LATEST_BAR_PER_SYMBOL_SQL = f"""WITH {SESSION_BARS_CTE}
SELECT symbol, max(t) AS t, arg_max(ts, t) AS ts, arg_max(o, t) AS o, arg_max(h, t) AS h, arg_max(l, t) AS l,
       arg_max(c, t) AS c, arg_max(v, t) AS v
FROM session GROUP BY symbol"""

DATE_SLOT_SPINE_SQL = """WITH bounds AS (
  SELECT min(CAST(timezone('America/New_York', to_timestamp(floor(t / 1000)::BIGINT)) AS DATE)) AS d0,
         max(CAST(timezone('America/New_York', to_timestamp(floor(t / 1000)::BIGINT)) AS DATE)) AS d1
  FROM stock_bars
),
days AS (
  SELECT CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds
),
slots AS (
  SELECT date, unnest(generate_series(600, 930, 30)) AS m FROM days
  WHERE isodow(date) <= 5 AND date NOT IN (SELECT date FROM holidays)
)
SELECT date, CAST(m // 60 AS INTEGER) AS hour, CAST(m % 60 AS INTEGER) AS minute,
       CAST(date AS TIMESTAMP) + to_minutes(CAST(m AS INTEGER)) AS slot_ts
FROM slots"""

DAILY_CTE = f"""{SESSION_BARS_CTE},
daily AS (
  SELECT symbol, date, arg_min(o, t) AS o, max(h) AS h, min(l) AS l, arg_max(c, t) AS c, sum(v) AS v
  FROM session GROUP BY symbol, date
)"""

CLOSED_DAY_FEATURES_SQL = f"""WITH {DAILY_CTE},
a AS (
  SELECT *, c / NULLIF(lag(c) OVER w, 0) - 1 AS pc, (h - l) / NULLIF(c, 0) AS rng,
    c / NULLIF(lag(c, 3) OVER w, 0) - 1 AS p3, c / NULLIF(lag(c, 5) OVER w, 0) - 1 AS p5,
    c / NULLIF(lag(c, 10) OVER w, 0) - 1 AS p10, c / NULLIF(lag(c, 20) OVER w, 0) - 1 AS p20,
    row_number() OVER w AS rn
  FROM daily WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
b AS (
  SELECT *, abs(pc) AS apc,
    CASE WHEN count(rng) OVER w5 = 5 THEN avg(rng) OVER w5 END AS rng5,
    CASE WHEN count(rng) OVER w20 = 20 THEN stddev_samp(rng) OVER w20 END AS rngsd20,
    CASE WHEN rn >= 10 THEN avg(c) OVER w10 END AS c10, CASE WHEN rn >= 20 THEN avg(c) OVER w20 END AS c20,
    CASE WHEN rn >= 30 THEN max(h) OVER w30 END AS mx30, CASE WHEN rn >= 30 THEN min(l) OVER w30 END AS mn30,
    100 * (rng / NULLIF(lag(rng, 10) OVER w, 0) - 1) AS roc_vol
  FROM a WINDOW w AS (PARTITION BY symbol ORDER BY date),
    w5 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
    w10 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
    w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
    w30 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
),
c AS (
  SELECT *,
    CASE WHEN count(apc) OVER w5 = 5 THEN avg(apc) OVER w5 END AS rv5,
    CASE WHEN count(apc) OVER w10 = 10 THEN avg(apc) OVER w10 END AS rv10,
    CASE WHEN count(apc) OVER w20 = 20 THEN stddev_samp(apc) OVER w20 END AS rvsd20
  FROM b WINDOW w5 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
    w10 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
    w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, date, pc AS price_change_D, rng AS price_range_D,
  rng5 AS price_range_5DMA, (rng - rng5) / NULLIF(rng5, 0) AS price_range_5DMA_diff,
  rv5 AS return_vol_5D, (apc - rv5) / NULLIF(rv5, 0) AS return_vol_5D_diff,
  rv10 AS return_vol_10D, (apc - rv10) / NULLIF(rv10, 0) AS return_vol_10D_diff,
  rvsd20 AS ret_vol_stddev20D, (pc - rvsd20) / NULLIF(rvsd20, 0) AS ret_vol_stddev20D_diff,
  rngsd20 AS range_vol_stddev20D, (rng - rngsd20) / NULLIF(rngsd20, 0) AS range_vol_stddev20D_diff,
  p3 AS price_3Ddiff, p5 AS price_5Ddiff, p10 AS price_10Ddiff, p20 AS price_20Ddiff,
  (p3 - p20) / NULLIF(p20, 0) AS price_3D20D_diff,
  c10 AS close_10DMA, (c - c10) / NULLIF(c10, 0) AS close_10DMA_diff,
  c20 AS close_20DMA, (c - c20) / NULLIF(c20, 0) AS close_20DMA_diff,
  mx30 AS max_30, mn30 AS min_30, (h - mx30) / NULLIF(mx30, 0) AS max_30_diff, (l - mn30) / NULLIF(mn30, 0) AS min_30_diff,
  roc_vol
FROM c"""

BAR_VOLUME_FEATURES_SQL = f"""WITH {SESSION_BARS_CTE},
a AS (
  SELECT symbol, t, row_number() OVER w AS rn,
    avg(v) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS m5,
    avg(v) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS m10,
    avg(v) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS m14,
    avg(v) OVER (w ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS m28,
    avg(v) OVER (w ROWS BETWEEN 55 PRECEDING AND CURRENT ROW) AS m56,
    avg(v) OVER (w ROWS BETWEEN 83 PRECEDING AND CURRENT ROW) AS m84,
    sum(v) OVER (w ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) AS s15
  FROM session WINDOW w AS (PARTITION BY symbol ORDER BY t)
),
b AS (
  SELECT symbol, t,
    CASE WHEN rn >= 5 THEN m5 END AS volume_5MA, CASE WHEN rn >= 14 THEN m14 END AS volume_14MA,
    CASE WHEN rn >= 28 THEN m28 END AS volume_28MA, CASE WHEN rn >= 56 THEN m56 END AS volume_56MA,
    CASE WHEN rn >= 84 THEN m84 END AS volume_84MA, CASE WHEN rn >= 15 THEN s15 END AS volume_sum15,
    CASE WHEN rn >= 5 THEN m5 END AS volume_sum15_5DMA, CASE WHEN rn >= 10 THEN m10 END AS volume_sum15_10DMA
  FROM a
)
SELECT *, (volume_14MA - volume_56MA) / NULLIF(volume_56MA, 0) AS volume_14_56MA_diff,
  (volume_14MA - volume_84MA) / NULLIF(volume_84MA, 0) AS volume_14_84MA_diff,
  (volume_28MA - volume_84MA) / NULLIF(volume_84MA, 0) AS volume_28_84MA_diff,
  (volume_sum15 - volume_sum15_5DMA) / NULLIF(volume_sum15_5DMA, 0) AS volume_sum15_5DMA_diff,
  (volume_sum15 - volume_sum15_10DMA) / NULLIF(volume_sum15_10DMA, 0) AS volume_sum15_10DMA_diff
FROM b"""

HOURLY_INDICATORS_SQL = f"""WITH {SESSION_BARS_CTE},
hourly AS (
  SELECT symbol, date, hour(ts) AS hour, max(h) AS h, min(l) AS l, arg_max(c, t) AS c FROM session
  GROUP BY symbol, date, hour(ts)
),
a AS (
  SELECT *, c / NULLIF(lag(c) OVER w, 0) - 1 AS pc, (h - l) / NULLIF(c, 0) AS rng,
    coalesce(c - lag(c) OVER w, 0) AS d, 100 * (c / NULLIF(lag(c, 8) OVER w, 0) - 1) AS roc8H,
    row_number() OVER w AS rn
  FROM hourly WINDOW w AS (PARTITION BY symbol ORDER BY date, hour)
),
b AS (
  SELECT *, abs(pc) AS apc,
    CASE WHEN count(rng) OVER w8 = 8 THEN avg(rng) OVER w8 END AS rng8,
    CASE WHEN count(rng) OVER w40 = 40 THEN stddev_samp(rng) OVER w40 END AS rngsd40,
    CASE WHEN rn >= 16 THEN avg(greatest(d, 0)) OVER w16 END AS up,
    CASE WHEN rn >= 16 THEN avg(greatest(-d, 0)) OVER w16 END AS down
  FROM a WINDOW w8 AS (PARTITION BY symbol ORDER BY date, hour ROWS BETWEEN 7 PRECEDING AND CURRENT ROW),
    w16 AS (PARTITION BY symbol ORDER BY date, hour ROWS BETWEEN 15 PRECEDING AND CURRENT ROW),
    w40 AS (PARTITION BY symbol ORDER BY date, hour ROWS BETWEEN 39 PRECEDING AND CURRENT ROW)
),
c AS (
  SELECT *, CASE WHEN count(apc) OVER w8 = 8 THEN avg(apc) OVER w8 END AS rv8,
    CASE WHEN count(apc) OVER w40 = 40 THEN stddev_samp(apc) OVER w40 END AS rvsd40
  FROM b WINDOW w8 AS (PARTITION BY symbol ORDER BY date, hour ROWS BETWEEN 7 PRECEDING AND CURRENT ROW),
    w40 AS (PARTITION BY symbol ORDER BY date, hour ROWS BETWEEN 39 PRECEDING AND CURRENT ROW)
)
SELECT symbol, date, hour, pc AS price_change_H, rng AS price_range_H,
  rng8 AS price_range_8MA, (rng - rng8) / NULLIF(rng8, 0) AS price_range_8MA_diff,
  rv8 AS return_vol_8H, (apc - rv8) / NULLIF(rv8, 0) AS return_vol_8H_diff,
  rvsd40 AS ret_vol_stddev40H, (pc - rvsd40) / NULLIF(rvsd40, 0) AS ret_vol_stddev40H_diff,
  rngsd40 AS range_vol_stddev40H, (rng - rngsd40) / NULLIF(rngsd40, 0) AS range_vol_stddev40H_diff,
  100 * up / NULLIF(up + down, 0) AS rsiH, roc8H
FROM c"""

ROLLING_SLOPE_SQL = f"""WITH {DAILY_CTE},
a AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn FROM daily)
SELECT symbol, date,
  CASE WHEN rn > 7 THEN regr_slope(c, rn) OVER w7 END AS close_slope_7,
  CASE WHEN rn > 14 THEN regr_slope(c, rn) OVER w14 END AS close_slope_14,
  CASE WHEN rn > 7 THEN regr_slope(v, rn) OVER w7 END AS volume_slope_7,
  CASE WHEN rn > 14 THEN regr_slope(v, rn) OVER w14 END AS volume_slope_14
FROM a WINDOW w7 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
  w14 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)"""

GARMAN_KLASS_VOLATILITY_SQL = f"""WITH {DAILY_CTE},
a AS (
  SELECT symbol, date, 0.5 * ln(h / l) ^ 2 - (2 * ln(2) - 1) * ln(c / o) ^ 2 AS g,
    row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn
  FROM daily
),
b AS (
  SELECT symbol, date,
    CASE WHEN rn >= 20 THEN 252 * avg(g) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS m20,
    252 * avg(g) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mall
  FROM a
)
SELECT symbol, date, CASE WHEN m20 >= 0 THEN sqrt(m20) END AS gk_20, CASE WHEN mall >= 0 THEN sqrt(mall) END AS gk_all
FROM b"""

RECENT_MAX_POSITION_SQL = f"""WITH {DAILY_CTE},
a AS (SELECT symbol, date, h, row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn FROM daily)
SELECT symbol, date, CASE WHEN rn >= 30 THEN max(h) OVER w END AS max_30,
  CAST(CASE WHEN rn >= 30 THEN rn - arg_min(rn, (-h, rn)) OVER w END AS INTEGER) AS bars_since_max
FROM a WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"""

RELATIVE_VOLATILITY_SQL = f"""WITH {DAILY_CTE},
a AS (
  SELECT symbol, date, (h - l) / NULLIF(c, 0) AS range_vol,
    c / NULLIF(lag(c, 1) OVER w, 0) - 1 AS r1, c / NULLIF(lag(c, 3) OVER w, 0) - 1 AS r3,
    c / NULLIF(lag(c, 5) OVER w, 0) - 1 AS r5
  FROM daily WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
b AS (
  SELECT *, count(*) OVER d145 AS n_days, count(*) OVER r70 AS n70, count(*) OVER r50 AS n50,
    stddev_pop(r1) OVER d145 AS d1, stddev_pop(r3) OVER d145 AS d3, stddev_pop(r5) OVER d145 AS d5,
    stddev_pop(r1) OVER r70 AS a1, stddev_pop(r3) OVER r70 AS a3, stddev_pop(r5) OVER r70 AS a5,
    stddev_pop(r1) OVER r50 AS b1, stddev_pop(r3) OVER r50 AS b3, stddev_pop(r5) OVER r50 AS b5,
    avg(range_vol) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS m5,
    avg(range_vol) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS m10,
    avg(range_vol) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 24 PRECEDING AND CURRENT ROW) AS m25
  FROM a WINDOW d145 AS (PARTITION BY symbol ORDER BY date RANGE BETWEEN INTERVAL 145 DAY PRECEDING AND CURRENT ROW),
    r70 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 69 PRECEDING AND CURRENT ROW),
    r50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
)
SELECT symbol, date,
  CASE WHEN n_days < n70 THEN d1 ELSE a1 END AS ret_1_stddev100, CASE WHEN n_days < n70 THEN d3 ELSE a3 END AS ret_3_stddev100,
  CASE WHEN n_days < n70 THEN d5 ELSE a5 END AS ret_5_stddev100, CASE WHEN n_days < n50 THEN d1 ELSE b1 END AS ret_1_stddev50,
  CASE WHEN n_days < n50 THEN d3 ELSE b3 END AS ret_3_stddev50, CASE WHEN n_days < n50 THEN d5 ELSE b5 END AS ret_5_stddev50,
  range_vol, m5 AS range_vol_5MA, m10 AS range_vol_10MA, m25 AS range_vol_25MA
FROM b"""

SPOT_LOOKUP_SQL = f"""WITH {DAILY_CTE},
hourly AS (SELECT symbol, date, hour(ts) AS hour, arg_min(o, t) AS hour_open FROM session GROUP BY 1, 2, 3)
SELECT h.symbol, h.date, h.hour, h.hour_open, d.c AS day_close FROM hourly h LEFT JOIN daily d USING (symbol, date)"""

FILL_GAPS_SQL = f"""WITH {SESSION_BARS_CTE},
span AS (SELECT symbol, min(date) AS d0, max(date) AS d1 FROM session GROUP BY symbol),
days AS (
  SELECT symbol, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS date FROM span
),
grid AS (
  SELECT symbol, date, CAST(date AS TIMESTAMP) + to_minutes(CAST(570 + 30 * unnest(generate_series(0, 12)) AS INTEGER))
    AS start
  FROM days WHERE isodow(date) <= 5 AND date NOT IN (SELECT date FROM holidays)
),
g AS (SELECT grid.*, s.c, s.v, s.c IS NULL AS filled FROM grid LEFT JOIN session s ON s.symbol = grid.symbol AND s.ts = grid.start)
SELECT symbol, date, start,
  coalesce(last_value(c IGNORE NULLS) OVER fwd, first_value(c IGNORE NULLS) OVER bwd) AS c,
  coalesce(last_value(v IGNORE NULLS) OVER fwd, first_value(v IGNORE NULLS) OVER bwd) AS v, filled
FROM g WINDOW fwd AS (PARTITION BY symbol ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
  bwd AS (PARTITION BY symbol ORDER BY start ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"""

BENCHMARK_RELATIVE_FEATURES_SQL = f"""WITH {DAILY_CTE},
own AS (
  SELECT symbol, date, c / NULLIF(lag(c) OVER w, 0) - 1 AS pc, c / NULLIF(lag(c, 5) OVER w, 0) - 1 AS p5,
    c / NULLIF(lag(c, 20) OVER w, 0) - 1 AS p20, (h - l) / NULLIF(c, 0) AS rng
  FROM daily WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
b AS (SELECT date, pc AS b_pc, p5 AS IDX_5d, p20 AS IDX_20d, rng AS IDX_range_vol FROM own WHERE symbol = 'QIX')
SELECT o.symbol, o.date, b.IDX_5d, b.IDX_20d, b.IDX_range_vol,
  (abs(o.pc) - abs(b.b_pc)) / NULLIF(abs(o.pc), 0) AS IDX_diff_D,
  (o.p5 - b.IDX_5d) / NULLIF(o.p5, 0) AS IDX_5d_diff, (o.p20 - b.IDX_20d) / NULLIF(o.p20, 0) AS IDX_20d_diff
FROM own o LEFT JOIN b USING (date)"""

LEGACY_INDEX_FEATURES_SQL = f"""WITH {DAILY_CTE},
b AS (
  SELECT date, c / NULLIF(lag(c) OVER w, 0) - 1 AS IDX_1D, c / NULLIF(lag(c, 3) OVER w, 0) - 1 AS IDX_3D,
    c / NULLIF(lag(c, 5) OVER w, 0) - 1 AS IDX_5D
  FROM daily WHERE symbol = 'QIX' WINDOW w AS (ORDER BY date)
),
o AS (SELECT symbol, date, 100 * (c / NULLIF(lag(c) OVER (PARTITION BY symbol ORDER BY date), 0) - 1) AS close_diff FROM daily)
SELECT o.symbol, o.date, o.close_diff, b.IDX_1D, b.IDX_3D, b.IDX_5D,
  (o.close_diff / 100 - b.IDX_1D) / NULLIF(b.IDX_1D, 0) AS IDX_diff,
  (o.close_diff / 100 - b.IDX_3D) / NULLIF(b.IDX_3D, 0) AS IDX_diff3,
  (o.close_diff / 100 - b.IDX_5D) / NULLIF(b.IDX_5D, 0) AS IDX_diff5
FROM o LEFT JOIN b USING (date)"""

BAR_CLOCK_SQL = """WITH k AS (SELECT DISTINCT symbol, t FROM stock_bars),
l AS (SELECT *, timezone('America/New_York', to_timestamp(floor(t / 1000)::BIGINT)) AS ts FROM k)
SELECT symbol, t, ts, CAST(ts AS DATE) AS date, year(ts) AS year, month(ts) AS month, day(ts) AS day, hour(ts) AS hour,
  minute(ts) AS minute, isodow(ts) - 1 AS day_of_week, CASE WHEN minute(ts) < 30 THEN 0 ELSE 30 END AS slot_minute,
  hour(ts) * 60 + minute(ts) BETWEEN 570 AND 959 AS in_session
FROM l"""

FEATURE_SCALING_SQL = f"""WITH {SESSION_BARS_CTE},
a AS (SELECT symbol, t, c, v, (h - l) / NULLIF(c, 0) AS r FROM session)
SELECT symbol, t,
  CASE WHEN max(t) OVER s = min(t) OVER s THEN 0.0 ELSE (t - min(t) OVER s) / (max(t) OVER s - min(t) OVER s) END AS elapsed,
  (c - avg(c) OVER s) / NULLIF(stddev_pop(c) OVER s, 0) AS c_z, (v - avg(v) OVER s) / NULLIF(stddev_pop(v) OVER s, 0) AS v_z,
  (r - avg(r) OVER s) / NULLIF(stddev_pop(r) OVER s, 0) AS range_z
FROM a WINDOW s AS (PARTITION BY symbol)"""

SEASONAL_DECOMPOSITION_SQL = f"""WITH {SESSION_BARS_CTE},
a AS (
  SELECT symbol, t, v, row_number() OVER (PARTITION BY symbol ORDER BY t) - 1 AS i,
    CASE WHEN count(v) OVER c13 = 13 THEN avg(v) OVER c13 END AS trend
  FROM session WINDOW c13 AS (PARTITION BY symbol ORDER BY t ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING)
),
ph AS (SELECT symbol, i % 13 AS phase, avg(v - trend) AS pm FROM a GROUP BY 1, 2),
sea AS (SELECT symbol, phase, pm - avg(pm) OVER (PARTITION BY symbol) AS seasonal FROM ph)
SELECT a.symbol, a.t, a.v, a.trend, s.seasonal, a.v - a.trend - s.seasonal AS resid,
  a.trend / NULLIF(lag(a.trend) OVER (PARTITION BY a.symbol ORDER BY a.t), 0) - 1 AS trend_change
FROM a LEFT JOIN sea s ON s.symbol = a.symbol AND s.phase = a.i % 13"""

PARTIAL_ROWS_CTE = f"""{DAILY_CTE},
hourly AS (
  SELECT symbol, date, hour(ts) AS hour, arg_min(o, t) AS o, max(h) AS h, min(l) AS l, arg_max(c, t) AS c, sum(v) AS v
  FROM session GROUP BY 1, 2, 3
),
hours AS (SELECT unnest(generate_series(10, 15)) AS at_hour),
cand AS (
  SELECT hb.*, hs.at_hour, count(*) OVER p AS cnt, max(hb.hour) OVER p AS latest
  FROM hourly hb JOIN hours hs ON hb.hour < hs.at_hour
  WINDOW p AS (PARTITION BY hb.symbol, hb.date, hs.at_hour)
),
partial AS (
  SELECT symbol, date, at_hour, arg_min(o, hour) AS o, max(h) AS h, min(l) AS l, arg_max(c, hour) AS c, sum(v) AS v
  FROM cand WHERE cnt = 1 OR hour < latest GROUP BY 1, 2, 3
),
dh AS (
  SELECT *, lag(c) OVER w AS prev_c, lag(v) OVER w AS prev_v, row_number() OVER w AS row_no
  FROM daily WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
rows_at AS (
  SELECT d.symbol, d.date, hs.at_hour AS hour, coalesce(p.o, d.o) AS o, coalesce(p.h, d.h) AS h,
    coalesce(p.l, d.l) AS l, coalesce(p.c, d.c) AS c, coalesce(p.v, d.v) AS v, d.prev_c, d.prev_v, d.row_no
  FROM dh d JOIN hours hs ON TRUE
  LEFT JOIN partial p ON p.symbol = d.symbol AND p.date = d.date AND p.at_hour = hs.at_hour
)"""

PARTIAL_DAY_BARS_SQL = f"""WITH {PARTIAL_ROWS_CTE},
d AS (SELECT max(date) AS d FROM daily),
series AS (
  SELECT symbol, date, o, h, l, c, v FROM daily WHERE date < (SELECT d FROM d)
  UNION ALL SELECT symbol, date, o, h, l, c, v FROM rows_at WHERE date = (SELECT d FROM d) AND hour = 15
)
SELECT *, round_even(c / NULLIF(lag(c) OVER (PARTITION BY symbol ORDER BY date), 0) - 1, 4) AS close_diff FROM series"""

VOLUME_PACE_SQL = f"""WITH b AS ({PARTIAL_DAY_BARS_SQL}),
r AS (SELECT *, lag(v) OVER w AS pv, row_number() OVER w AS rn FROM b WINDOW w AS (PARTITION BY symbol ORDER BY date))
SELECT symbol, date, 15 AS hour, v, CASE WHEN rn > 2 THEN 7 * v / 6.0 END AS adjusted_volume,
  CASE WHEN rn > 2 THEN (v / 6.0) / NULLIF(pv / 7.0, 0) - 1 END AS v_diff_pct
FROM r"""

MOVE_SCREENS_SQL = f"""WITH {PARTIAL_ROWS_CTE},
t AS (
  SELECT symbol, date, hour, round_even(c / NULLIF(prev_c, 0) - 1, 4) AS close_diff FROM rows_at
  WHERE date = (SELECT max(date) FROM daily)
)
SELECT 'all_alerts' AS screen, * FROM t
UNION ALL SELECT 'gt', * FROM t WHERE close_diff > 0.025
UNION ALL SELECT 'lt', * FROM t WHERE close_diff < -0.025"""

TOP_MOVERS_PER_SLOT_SQL = f"""WITH {PARTIAL_ROWS_CTE},
m AS (
  SELECT date, hour, symbol, round_even(c / NULLIF(prev_c, 0) - 1, 4) AS cd, v,
    CASE WHEN row_no > 2 THEN (v / abs(9 - hour)) / NULLIF(prev_v / 7.0, 0) - 1 END AS vd
  FROM rows_at
),
l AS (
  SELECT date, hour, 'gainers' AS list, symbol, cd AS value, -cd AS k FROM m WHERE cd IS NOT NULL
  UNION ALL SELECT date, hour, 'losers', symbol, cd, cd FROM m WHERE cd IS NOT NULL
  UNION ALL SELECT date, hour, 'most_actives', symbol, v, -v FROM m WHERE v IS NOT NULL
  UNION ALL SELECT date, hour, 'vdiff_gain', symbol, vd, -vd FROM m WHERE vd IS NOT NULL
  UNION ALL SELECT date, hour, 'vdiff_loss', symbol, vd, vd FROM m WHERE vd IS NOT NULL
)
SELECT date, hour, list, CAST(rank AS INTEGER) AS rank, symbol, value FROM (
  SELECT *, row_number() OVER (PARTITION BY date, hour, list ORDER BY k, symbol) AS rank FROM l
) WHERE rank <= 50"""

FORWARD_LABELS_SQL = f"""WITH {SESSION_BARS_CTE},
bars AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY t) AS k FROM session),
fwd AS (
  SELECT symbol, k, lead(o) OVER w AS o1,
    max(h) OVER (w ROWS BETWEEN 1 FOLLOWING AND 4 FOLLOWING) AS h4, min(l) OVER (w ROWS BETWEEN 1 FOLLOWING AND 4 FOLLOWING) AS l4,
    last_value(c) OVER (w ROWS BETWEEN 1 FOLLOWING AND 4 FOLLOWING) AS c4,
    count(*) OVER (w ROWS BETWEEN 1 FOLLOWING AND 4 FOLLOWING) AS n4,
    max(h) OVER (w ROWS BETWEEN 1 FOLLOWING AND 8 FOLLOWING) AS h8, min(l) OVER (w ROWS BETWEEN 1 FOLLOWING AND 8 FOLLOWING) AS l8,
    last_value(c) OVER (w ROWS BETWEEN 1 FOLLOWING AND 8 FOLLOWING) AS c8,
    max(h) OVER (d ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS rh,
    min(l) OVER (d ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS rl,
    last_value(c) OVER (d ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS rc
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY t), d AS (PARTITION BY symbol, date ORDER BY t)
),
daily AS (
  SELECT symbol, date, max(h) AS h, min(l) AS l, arg_max(c, t) AS c,
    (date_diff('day', DATE '1970-01-05', date) // 7) * 5 + least(isodow(date) - 1, 5) AS wdn
  FROM session GROUP BY symbol, date
),
dfw AS (
  SELECT symbol, date,
    max(h) OVER (x RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING) AS h1, min(l) OVER (x RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING) AS l1,
    last_value(c) OVER (x RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING) AS c1,
    max(h) OVER (x RANGE BETWEEN 1 FOLLOWING AND 3 FOLLOWING) AS h3, min(l) OVER (x RANGE BETWEEN 1 FOLLOWING AND 3 FOLLOWING) AS l3,
    last_value(c) OVER (x RANGE BETWEEN 1 FOLLOWING AND 3 FOLLOWING) AS c3
  FROM daily WINDOW x AS (PARTITION BY symbol ORDER BY wdn)
),
slots AS (
  SELECT symbol, date, m, CAST(date AS TIMESTAMP) + to_minutes(CAST(m AS INTEGER)) AS slot_ts
  FROM (SELECT DISTINCT symbol, date, unnest(generate_series(600, 930, 30)) AS m FROM session)
),
state AS (
  SELECT s.*, b.c AS alert_price, b.k
  FROM slots s ASOF JOIN bars b ON s.symbol = b.symbol AND s.date = b.date AND s.slot_ts - INTERVAL 30 MINUTE >= b.ts
),
j AS (SELECT * FROM state JOIN fwd USING (symbol, k) JOIN dfw USING (symbol, date))
SELECT symbol, date, CAST(m // 60 AS INTEGER) AS hour, CAST(m % 60 AS INTEGER) AS minute, alert_price,
  h4 / o1 - 1 AS twoH_max, l4 / o1 - 1 AS twoH_min, c4 / alert_price - 1 AS twoH_pct,
  h8 / o1 - 1 AS fourH_max, l8 / o1 - 1 AS fourH_min, c8 / alert_price - 1 AS fourH_pct,
  greatest(rh, h1) / o1 - 1 AS one_max, least(rl, l1) / o1 - 1 AS one_min, coalesce(c1, rc) / alert_price - 1 AS one_pct,
  greatest(rh, h3) / o1 - 1 AS three_max, least(rl, l3) / o1 - 1 AS three_min, coalesce(c3, rc) / alert_price - 1 AS three_pct,
  n4 >= 4 AS complete
FROM j"""

MACD_SERIES_SQL = f"""WITH RECURSIVE {DAILY_CTE},
d AS (SELECT symbol, date, c, row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn FROM daily),
ema (symbol, rn, date, e12, e26, sig) AS (
  SELECT symbol, rn, date, CAST(c AS DOUBLE), CAST(c AS DOUBLE), CAST(0 AS DOUBLE) FROM d WHERE rn = 1
  UNION ALL
  SELECT d.symbol, d.rn, d.date,
    2.0 / 13 * d.c + 11.0 / 13 * ema.e12, 2.0 / 27 * d.c + 25.0 / 27 * ema.e26,
    2.0 / 10 * ((2.0 / 13 * d.c + 11.0 / 13 * ema.e12) - (2.0 / 27 * d.c + 25.0 / 27 * ema.e26)) + 8.0 / 10 * ema.sig
  FROM ema JOIN d ON d.symbol = ema.symbol AND d.rn = ema.rn + 1
)
SELECT symbol, date, e12 - e26 AS macd_line, sig AS macd_signal, e12 - e26 - sig AS macd,
  CASE WHEN rn >= 15 THEN avg(e12 - e26 - sig) OVER (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) END
    AS macd_15MA
FROM ema"""

ABNORMAL_VOLATILITY_SQL = f"""WITH d AS ({SEASONAL_DECOMPOSITION_SQL}),
y AS (SELECT symbol, t, CASE WHEN trend IS NOT NULL THEN resid END AS y FROM d),
r AS (
  SELECT symbol, t, CASE WHEN count(y) OVER w = 20 THEN stddev_samp(y) OVER w END AS rolling_sd
  FROM y WINDOW w AS (PARTITION BY symbol ORDER BY t ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, t, rolling_sd, avg(rolling_sd) OVER s + 2 * stddev_samp(rolling_sd) OVER s AS threshold,
  coalesce(rolling_sd > avg(rolling_sd) OVER s + 2 * stddev_samp(rolling_sd) OVER s, false) AS abnormal
FROM r WINDOW s AS (PARTITION BY symbol)"""

ADX_SERIES_SQL = f"""WITH {DAILY_CTE},
a AS (
  SELECT symbol, date, h - l AS H_L, h - lag(c) OVER w AS H_PrevClose, lag(c) OVER w - l AS PrevClose_L,
    row_number() OVER w AS rn
  FROM daily WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
b AS (
  SELECT *, coalesce(H_PrevClose > PrevClose_L AND H_PrevClose > 0, false) AS DMplus,
    coalesce(PrevClose_L > H_PrevClose AND PrevClose_L > 0, false) AS DMminus
  FROM a
),
c AS (
  SELECT *,
    CASE WHEN count(pv) OVER w14 = 14 THEN avg(pv) OVER w14 END AS DIplus,
    CASE WHEN count(mv) OVER w14 = 14 THEN avg(mv) OVER w14 END AS DIminus
  FROM (SELECT *, CASE WHEN DMplus THEN H_PrevClose / NULLIF(H_L, 0) ELSE 0 END AS pv,
               CASE WHEN DMminus THEN PrevClose_L / NULLIF(H_L, 0) ELSE 0 END AS mv FROM b)
  WINDOW w14 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
d AS (SELECT *, abs(DIplus / NULLIF(DIminus, 0)) AS DX FROM c)
SELECT symbol, date, H_L, H_PrevClose, PrevClose_L, DMplus, DMminus, DIplus, DIminus, DX,
  CASE WHEN count(DX) OVER w14 = 14 THEN avg(100 * DX) OVER w14 END AS adx
FROM d WINDOW w14 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)"""

AUTOCORRELATION_SQL = f"""WITH {SESSION_BARS_CTE},
s AS (SELECT symbol, v, row_number() OVER (PARTITION BY symbol ORDER BY t) - 1 AS i FROM session),
c AS (SELECT symbol, i, v - avg(v) OVER (PARTITION BY symbol) AS d FROM s),
lagged AS (SELECT symbol, i, d, unnest(generate_series(0, 98)) AS lag FROM c),
p AS (
  SELECT l.symbol, l.lag, sum(l.d * c2.d) AS num
  FROM lagged l JOIN c c2 ON c2.symbol = l.symbol AND c2.i = l.i + l.lag GROUP BY 1, 2
),
den AS (SELECT symbol, num AS den FROM p WHERE lag = 0)
SELECT p.symbol, CAST(p.lag AS INTEGER) AS lag, p.num / NULLIF(den.den, 0) AS acf FROM p JOIN den USING (symbol)"""

VOLUME_CYCLES_SQL = f"""WITH {SESSION_BARS_CTE},
s AS (
  SELECT symbol, t, v, row_number() OVER (PARTITION BY symbol ORDER BY t) - 1 AS i,
    count(*) OVER (PARTITION BY symbol) AS n, stddev_pop(v) OVER (PARTITION BY symbol) AS sdx
  FROM session
),
c AS (
  SELECT *, sum(v) OVER (PARTITION BY symbol ORDER BY i ROWS BETWEEN 7 PRECEDING AND 6 FOLLOWING) / 14.0 AS short_cycle,
    sum(v) OVER (PARTITION BY symbol ORDER BY i ROWS BETWEEN 35 PRECEDING AND 34 FOLLOWING) / 70.0 AS long_cycle
  FROM s
),
d AS (
  SELECT *, short_cycle - long_cycle AS diff, n // 10 AS wn,
    sum(short_cycle - long_cycle) OVER run AS s1, sum((short_cycle - long_cycle) ^ 2) OVER run AS s2
  FROM c WINDOW run AS (PARTITION BY symbol ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
w AS (
  SELECT d.*, d.s1 - coalesce(b.s1, 0) AS ws1, d.s2 - coalesce(b.s2, 0) AS ws2
  FROM d LEFT JOIN d b ON b.symbol = d.symbol AND b.i = d.i - d.wn
),
z AS (
  SELECT *, CASE WHEN wn >= 2 AND i >= wn - 1 THEN
      (diff - ws1 / wn) / (sqrt(greatest((ws2 - ws1 * ws1 / wn) / (wn - 1), 0)) + 1e-8) END AS z0
  FROM w
)
SELECT symbol, t, short_cycle, long_cycle, diff AS cycle_difference,
  coalesce(last_value(z0 IGNORE NULLS) OVER f, first_value(z0 IGNORE NULLS) OVER b) AS cycle_z,
  abs(short_cycle) / NULLIF(sdx, 0) AS short_strength, abs(long_cycle) / NULLIF(sdx, 0) AS long_strength,
  n < 70 AS short_series
FROM z WINDOW f AS (PARTITION BY symbol ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
  b AS (PARTITION BY symbol ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"""

PERIOD_DETECTION_SQL = f"""WITH RECURSIVE a AS ({AUTOCORRELATION_SQL}),
cand AS (
  SELECT symbol, lag, acf FROM (
    SELECT *, lag(acf) OVER w AS prev, lead(acf) OVER w AS nxt FROM a WINDOW w AS (PARTITION BY symbol ORDER BY lag))
  WHERE lag >= 1 AND acf > prev AND acf > nxt AND acf >= 0.1
),
ranked AS (SELECT symbol, lag, row_number() OVER (PARTITION BY symbol ORDER BY acf DESC, lag) AS rn FROM cand),
greedy (symbol, rn, kept) AS (
  SELECT DISTINCT symbol, CAST(0 AS BIGINT), CAST([] AS INTEGER[]) FROM a
  UNION ALL
  SELECT g.symbol, r.rn,
    CASE WHEN coalesce(list_bool_and(list_transform(g.kept, lambda p: abs(p - r.lag) >= 13)), true)
      THEN list_append(g.kept, CAST(r.lag AS INTEGER)) ELSE g.kept END
  FROM greedy g JOIN ranked r ON r.symbol = g.symbol AND r.rn = g.rn + 1
),
final AS (SELECT symbol, arg_max(kept, rn) AS kept FROM greedy GROUP BY symbol)
SELECT symbol, list_sort(kept) AS peaks,
  CASE WHEN len(kept) >= 2 THEN (list_max(kept) - list_min(kept)) / (len(kept) - 1.0) END AS period_bars,
  CASE WHEN len(kept) >= 2 THEN (list_max(kept) - list_min(kept)) / (len(kept) - 1.0) / 13 END AS period_days
FROM final"""


def _scale_sql(name: str, src: str, order: str, scales: dict[str, int], keys: str) -> str:
    """Trailing means of |price change| and |volume change| on one bar series, NULL until n values exist."""
    cols = []
    for label, n in scales.items():
        frame = f"(PARTITION BY symbol ORDER BY {order} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
        cols.append(f"CASE WHEN count(ap) OVER {frame} = {n} THEN avg(ap) OVER {frame} END AS price_vol_{label}")
        cols.append(f"CASE WHEN count(av) OVER {frame} = {n} THEN avg(av) OVER {frame} END AS volume_vol_{label}")
    return f"""{name} AS (
  SELECT {keys}, {", ".join(cols)} FROM (
    SELECT *, abs(c / NULLIF(lag(c) OVER w, 0) - 1) AS ap, abs(v / NULLIF(lag(v) OVER w, 0) - 1) AS av
    FROM {src} WINDOW w AS (PARTITION BY symbol ORDER BY {order}))
)"""


_MINUTES = {"15M": 3, "30M": 6, "60M": 12, "120M": 24, "240M": 48, "450M": 90}
_HOURS = {"4H": 4, "8H": 8, "16H": 16}
_DAYS = {"3D": 3, "5D": 5, "10D": 10, "30D": 30}
_LABELS = list(_MINUTES) + list(_HOURS) + list(_DAYS)
_SPREADS = [("price", a, b) for a, b in (("15M", "240M"), ("30M", "240M"), ("4H", "16H"), ("3D", "10D"), ("3D", "30D"))] + \
    [("volume", a, b) for a, b in (("240M", "450M"), ("8H", "16H"), ("3D", "10D"), ("3D", "30D"))]

MULTI_SCALE_VOLATILITY_SQL = f"""WITH {SESSION_BARS_CTE}, {PAGE_BARS_CTE},
five AS (
  SELECT symbol, t, CAST(ts AS DATE) AS date, c, v FROM page_bars
  WHERE hour(ts) * 60 + minute(ts) BETWEEN 570 AND 959
  QUALIFY row_number() OVER (PARTITION BY symbol, t ORDER BY fetched_at DESC, page_id DESC) = 1
),
hourly AS (SELECT symbol, date, hour(ts) AS hour, arg_max(c, t) AS c, sum(v) AS v FROM session GROUP BY 1, 2, 3),
daily_cv AS (SELECT symbol, date, arg_max(c, t) AS c, sum(v) AS v FROM session GROUP BY 1, 2),
{_scale_sql("m_all", "five", "t", _MINUTES, "symbol, date, t")},
{_scale_sql("h_all", "hourly", "date, hour", _HOURS, "symbol, date, hour")},
{_scale_sql("d", "daily_cv", "date", _DAYS, "symbol, date")},
m AS (SELECT * EXCLUDE (t) FROM m_all QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY t DESC) = 1),
h AS (SELECT * EXCLUDE (hour) FROM h_all QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY hour DESC) = 1),
j AS (SELECT * FROM d LEFT JOIN h USING (symbol, date) LEFT JOIN m USING (symbol, date))
SELECT symbol, date, {", ".join(f"price_vol_{x}" for x in _LABELS)}, {", ".join(f"volume_vol_{x}" for x in _LABELS)},
  {", ".join(f"{k}_vol_{a} - {k}_vol_{b} AS {k}_spread_{a}_{b}, ({k}_vol_{a} - {k}_vol_{b}) / NULLIF({k}_vol_{b}, 0) AS {k}_spread_{a}_{b}_rel" for k, a, b in _SPREADS)}
FROM j"""
