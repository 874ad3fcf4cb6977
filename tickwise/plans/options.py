"""Option jobs: snapshots, gaps, grids, decoding, PCR features and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import BENCHMARK_SYMBOL
from tickwise.operators import options as O
from tickwise.operators import pcr as P
from tickwise.plans.stock import DAILY_CTE, load_bars
from tickwise.sources import sinks
from tickwise.sources.pages import chain_ingest as parse_chain
from tickwise.sources.tables import read_table

SNAPSHOT_DDL = ("underlying STRING, date DATE, hour INT, ticker STRING, option_type STRING, "
                "high DOUBLE, low DOUBLE, volume DOUBLE")


def load_option_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.option_bar_rows(read_table(spark, base_dir, "option_bars"))


def option_daily_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.option_daily_snapshots(load_option_rows(spark, base_dir))


def option_ticker_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.ticker_decode(O.option_days(read_table(spark, base_dir, "option_bars"), "ticker"))


def expiry_calendar(spark: SparkSession, base_dir: str, index_symbol: str = BENCHMARK_SYMBOL) -> DataFrame:
    return O.expiry_calendar(O.option_days(read_table(spark, base_dir, "option_bars"), "underlying"), index_symbol)


def contract_grid(spark: SparkSession, base_dir: str, band: float = 0.30, rule: str = "mwf") -> DataFrame:
    daily = load_bars(spark, base_dir)[2]
    return O.contract_grid(daily, read_table(spark, base_dir, "holidays"), band, rule)


def moneyness_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = load_option_rows(spark, base_dir)
    daily = load_bars(spark, base_dir)[2]
    return O.moneyness(O.option_daily_snapshots(rows), daily)


def option_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative hourly snapshots of every traded contract on non-holiday dates."""
    return O.cumulative_snapshots(load_option_rows(spark, base_dir), read_table(spark, base_dir, "holidays"))


def snapshot_gaps(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """(underlying, date) pairs with option bars but no stored snapshot under ``store``."""
    days = O.option_days(read_table(spark, base_dir, "option_bars"), "underlying")
    cands = O.snapshot_candidates(days, read_table(spark, base_dir, "holidays"))
    stored = sinks.read_if_exists(spark, store, SNAPSHOT_DDL) if store else spark.createDataFrame([], SNAPSHOT_DDL)
    return O.snapshot_gaps(cands, stored)


def option_snapshot_backfill(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Snapshots for the (underlying, date) pairs missing from ``store`` (all pairs when none)."""
    gaps = snapshot_gaps(spark, base_dir, store) if store else None
    rows = O.option_bar_rows(read_table(spark, base_dir, "option_bars"), gaps)
    return O.cumulative_snapshots(rows, read_table(spark, base_dir, "holidays"))


def run_option_snapshot_backfill(spark: SparkSession, base_dir: str, store: str) -> int:
    """Build and write only the missing days, partitioned by underlying, date and hour.

    Returns the number of snapshot rows written. Existing partitions are never
    rewritten, so the job can be re-run after a failure and resumes where it
    stopped.
    """
    out = option_snapshot_backfill(spark, base_dir, store).checkpoint(eager=True)
    sinks.write_partitioned(out, store, ["underlying", "date", "hour"])
    return out.count()


def pcr_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.pcr_history(option_snapshots(spark, base_dir))


def market_pcr_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """All put/call and option-volume features per underlying and snapshot hour."""
    return P.market_pcr_features(option_snapshots(spark, base_dir))


def run_market_pcr_features(spark: SparkSession, base_dir: str, out: str) -> None:
    sinks.write_partitioned(market_pcr_features(spark, base_dir), out, ["date", "hour"])


def run_pcr_history(spark: SparkSession, base_dir: str, out: str) -> None:
    sinks.write_partitioned(pcr_history(spark, base_dir), out, ["date", "hour"])


def trailing_pcr(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.trailing_pcr(load_option_rows(spark, base_dir))


def option_volume_dynamics(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.option_volume_dynamics(pcr_history(spark, base_dir))


def chain_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_chain(read_table(spark, base_dir, "chain_pages"))


def live_pcr_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.live_pcr_snapshot(chain_ingest(spark, base_dir))


def run_live_pcr_snapshot(spark: SparkSession, base_dir: str, out: str) -> None:
    """Overwrite the (date, hour) partitions present in the latest chain snapshots."""
    sinks.write_partitioned(live_pcr_snapshot(spark, base_dir), out, ["date", "hour"])


def vendor_pcr_series(spark: SparkSession, base_dir: str, date_from: str | None = None,
                      date_to: str | None = None) -> DataFrame:
    return P.vendor_pcr_series(read_table(spark, base_dir, "vendor_pcr"), read_table(spark, base_dir, "holidays"),
                               date_from, date_to)


def pcr_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    vendor = vendor_pcr_series(spark, base_dir)
    computed = P.computed_daily_pcr(option_daily_snapshots(spark, base_dir))
    return P.pcr_reconciliation(vendor, computed)


def market_pcr(spark: SparkSession, base_dir: str, benchmark: str = BENCHMARK_SYMBOL) -> DataFrame:
    return pcr_history(spark, base_dir).filter(F.col("underlying") == benchmark)


# The same results stated independently in SQL (DuckDB dialect) over the stored tables as views;
# tests compare the jobs above with these statements.
OPTION_ROWS_CTE = """
option_rows AS (
  SELECT DISTINCT underlying, ticker, t, o, h, l, c, v, vw, n,
         CAST(timezone('America/New_York', to_timestamp(floor(t / 1000)::BIGINT)) AS DATE) AS date,
         hour(timezone('America/New_York', to_timestamp(floor(t / 1000)::BIGINT))) AS hour
  FROM option_bars
)"""

OPTION_DAILY_SNAPSHOTS_SQL = f"""WITH {OPTION_ROWS_CTE}
SELECT underlying, ticker, date,
  CASE substr(ticker, length(ticker) - 8, 1) WHEN 'C' THEN 'call' WHEN 'P' THEN 'put' END AS option_type,
  max(h) AS high, min(l) AS low, sum(v) AS volume, count(*) AS bar_count
FROM option_rows GROUP BY underlying, ticker, date"""

TRAILING_PCR_SQL = f"""WITH {OPTION_ROWS_CTE},
hourly AS (
  SELECT underlying, date, hour,
    coalesce(sum(v) FILTER (WHERE substr(ticker, length(ticker) - 8, 1) = 'P'), 0) AS put_v,
    coalesce(sum(v) FILTER (WHERE substr(ticker, length(ticker) - 8, 1) = 'C'), 0) AS call_v
  FROM option_rows GROUP BY underlying, date, hour
),
r AS (
  SELECT underlying, date, hour,
    sum(put_v) OVER w1 / NULLIF(sum(call_v) OVER w1, 0) AS hour_pcr,
    sum(put_v) OVER w6 / NULLIF(sum(call_v) OVER w6, 0) AS day_pcr,
    sum(put_v) OVER w60 / NULLIF(sum(call_v) OVER w60, 0) AS ten_day_pcr
  FROM hourly
  WINDOW w1 AS (PARTITION BY underlying ORDER BY date, hour ROWS BETWEEN CURRENT ROW AND CURRENT ROW),
         w6 AS (PARTITION BY underlying ORDER BY date, hour ROWS BETWEEN 5 PRECEDING AND CURRENT ROW),
         w60 AS (PARTITION BY underlying ORDER BY date, hour ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
)
SELECT *, 100 * (hour_pcr / NULLIF(day_pcr, 0) - 1) AS hour_day_diff,
          100 * (hour_pcr / NULLIF(ten_day_pcr, 0) - 1) AS hour_ten_diff,
          100 * (day_pcr / NULLIF(ten_day_pcr, 0) - 1) AS day_ten_diff
FROM r"""

OPTION_SNAPSHOTS_SQL = f"""WITH {OPTION_ROWS_CTE},
hours AS (SELECT unnest(generate_series(10, 15)) AS snap_hour),
traded AS (
  SELECT o.underlying, o.ticker, o.date, o.hour, o.h, o.l, o.v
  FROM option_rows o WHERE o.hour BETWEEN 9 AND 15 AND o.date NOT IN (SELECT date FROM holidays)
)
SELECT t.underlying, t.date, s.snap_hour AS hour, t.ticker,
  CASE substr(t.ticker, length(t.ticker) - 8, 1) WHEN 'C' THEN 'call' WHEN 'P' THEN 'put' END AS option_type,
  max(t.h) AS high, min(t.l) AS low, sum(t.v) AS volume
FROM traded t JOIN hours s ON t.hour <= s.snap_hour
GROUP BY t.underlying, t.date, s.snap_hour, t.ticker"""

VENDOR_PCR_SERIES_SQL = """SELECT symbol, CAST(try_strptime(substr(x, 1, 10), '%Y-%m-%d') AS DATE) AS date, max(value) AS pcr
FROM vendor_pcr
WHERE try_strptime(substr(x, 1, 10), '%Y-%m-%d') IS NOT NULL
  AND isodow(CAST(try_strptime(substr(x, 1, 10), '%Y-%m-%d') AS DATE)) <= 5
  AND CAST(try_strptime(substr(x, 1, 10), '%Y-%m-%d') AS DATE) NOT IN (SELECT date FROM holidays)
GROUP BY 1, 2"""

SIDE_SQL = "CASE substr(ticker, length(ticker) - 8, 1) WHEN 'C' THEN 'call' WHEN 'P' THEN 'put' END"
EXPIRY_SQL = "CAST(try_strptime(substr(ticker, length(ticker) - 14, 6), '%y%m%d') AS DATE)"

PCR_HISTORY_SQL = f"""WITH {OPTION_ROWS_CTE},
hours AS (SELECT unnest(generate_series(10, 15)) AS snap_hour),
traded AS (
  SELECT underlying, ticker, date, hour, v FROM option_rows
  WHERE hour BETWEEN 9 AND 15 AND date NOT IN (SELECT date FROM holidays)
),
snaps AS (
  SELECT t.underlying, t.date, s.snap_hour AS hour, t.ticker, sum(t.v) AS volume
  FROM traded t JOIN hours s ON t.hour <= s.snap_hour GROUP BY t.underlying, t.date, s.snap_hour, t.ticker
),
active AS (SELECT *, {SIDE_SQL} AS side FROM snaps WHERE {EXPIRY_SQL} > date AND volume > 0),
hourly AS (
  SELECT underlying, date, hour, sum(volume) FILTER (WHERE side = 'call') AS call_volume_H,
    sum(volume) FILTER (WHERE side = 'put') AS put_volume_H, sum(volume) AS total_volume_H
  FROM active GROUP BY 1, 2, 3
),
daily AS (
  SELECT *, put_volume_H / NULLIF(call_volume_H, 0) AS PCR_H,
    sum(call_volume_H) OVER d AS call_volume_D, sum(put_volume_H) OVER d AS put_volume_D,
    sum(total_volume_H) OVER d AS total_volume_D
  FROM hourly WINDOW d AS (PARTITION BY underlying, date ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
r AS (SELECT *, put_volume_D / NULLIF(call_volume_D, 0) AS PCR_D FROM daily)
SELECT underlying, date, hour, call_volume_H, put_volume_H, total_volume_H, PCR_H, call_volume_D, put_volume_D,
  total_volume_D, PCR_D, PCR_H - PCR_D AS PCR_HD_diff,
  PCR_H / NULLIF(lag(PCR_H) OVER w, 0) - 1 AS PCR_H_change,
  CASE WHEN count(PCR_H) OVER w10 = 10 THEN avg(PCR_H) OVER w10 END AS PCR_H_10MA,
  PCR_D / NULLIF(lag(PCR_D) OVER w, 0) - 1 AS PCR_D_change,
  CASE WHEN count(PCR_D) OVER w10 = 10 THEN avg(PCR_D) OVER w10 END AS PCR_D_10MA
FROM r WINDOW w AS (PARTITION BY underlying ORDER BY date, hour),
  w10 AS (PARTITION BY underlying ORDER BY date, hour ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)"""

OPTION_TICKER_DECODE_SQL = f"""WITH {OPTION_ROWS_CTE},
k AS (SELECT DISTINCT ticker, date FROM option_rows),
m AS (SELECT *, regexp_matches(ticker, '^O:(.*)(\\d{{6}})([CP])(\\d{{8}})$') AS ok FROM k)
SELECT ticker, date,
  CASE WHEN ok THEN substr(ticker, 3, length(ticker) - 17) END AS root,
  CASE WHEN ok THEN {EXPIRY_SQL} END AS expiry,
  CASE WHEN ok THEN {SIDE_SQL} END AS option_type,
  CASE WHEN ok THEN CAST(right(ticker, 8) AS BIGINT) / 1000.0 END AS strike,
  CASE WHEN ok THEN CAST(date_diff('day', date, {EXPIRY_SQL}) AS INTEGER) END AS days_to_expiry
FROM m"""

CHAIN_INGEST_SQL = """WITH rows AS (
  SELECT page_id, underlying, requested_at AS snapshot_at, unnest(results) AS r FROM chain_pages WHERE status = 'OK'
),
flat AS (
  SELECT page_id, underlying, snapshot_at, r.details.ticker AS ticker, r.details.contract_type AS option_type,
    CAST(try_strptime(r.details.expiration_date, '%Y-%m-%d') AS DATE) AS expiration, r.details.strike_price AS strike,
    r.day.open AS open, r.day.high AS high, r.day.low AS low, r.day.close AS close, r.day.volume AS volume,
    r.day.vwap AS vwap, r.open_interest AS open_interest, r.implied_volatility AS implied_volatility
  FROM rows
)
SELECT underlying, snapshot_at, ticker, option_type, expiration, strike, open, high, low, close, volume, vwap,
  open_interest, implied_volatility
FROM flat QUALIFY row_number() OVER (PARTITION BY underlying, date_trunc('hour', snapshot_at), ticker ORDER BY page_id) = 1"""

LIVE_PCR_SNAPSHOT_SQL = f"""WITH c AS ({CHAIN_INGEST_SQL}),
l AS (SELECT *, timezone('America/New_York', snapshot_at) AS ny FROM c)
SELECT underlying, CAST(ny AS DATE) AS date, hour(ny) AS hour,
  sum(volume) FILTER (WHERE option_type = 'call') AS call_volume, sum(volume) FILTER (WHERE option_type = 'put') AS put_volume,
  sum(volume) AS total_volume,
  sum(volume) FILTER (WHERE option_type = 'put') / NULLIF(sum(volume) FILTER (WHERE option_type = 'call'), 0) AS pcr
FROM l WHERE expiration > CAST(ny AS DATE) AND volume > 0
GROUP BY 1, 2, 3"""

EXPIRY_CALENDAR_SQL = f"""WITH {OPTION_ROWS_CTE},
p AS (SELECT DISTINCT underlying, date, CAST(isodow(date) - 1 AS INTEGER) AS w FROM option_rows),
k AS (SELECT *, CAST(unnest(generate_series(0, 21)) AS INTEGER) AS k FROM p),
r AS (
  SELECT underlying, date, 'mwf' AS rule, date + k AS expiry FROM k WHERE isodow(date + k) IN (1, 3, 5)
  UNION ALL SELECT underlying, date, 'index_live', date + k FROM k WHERE k <= 20 AND isodow(date + k) <= 5 AND underlying = 'QIX'
  UNION ALL SELECT underlying, date, 'stock_live', date + k FROM k
    WHERE (w = 4 AND k IN (0, 7, 14, 21)) OR (w <> 4 AND k IN ((11 - w) % 7, (11 - w) % 7 + 7, (11 - w) % 7 + 14))
  UNION ALL SELECT underlying, date, 'three_fridays', date + k FROM k WHERE w = 0 AND k IN (4, 11, 18)
  UNION ALL SELECT underlying, date, 'two_weeks', date + k FROM k WHERE w = 0 AND k IN (0, 1, 2, 3, 4, 7, 8, 9, 10, 11)
  UNION ALL SELECT underlying, date, 'index_backfill', date + k FROM k
    WHERE k IN (0, 1, 2, 3, 4, 7, 8, 9, 10, 11, 12, 13, 14) AND isodow(date + k) <= 5
  UNION ALL SELECT underlying, date, 'ladder', date + k FROM k WHERE k = (11 - w) % 7 OR k = (11 - w) % 14
)
SELECT DISTINCT underlying, date, rule, CAST(expiry AS DATE) AS expiry FROM r"""

MONEYNESS_DISTANCE_SQL = f"""WITH {OPTION_ROWS_CTE}, {DAILY_CTE},
snap AS (SELECT DISTINCT underlying, ticker, date FROM option_rows),
spot AS (SELECT symbol AS underlying, date, c AS spot FROM daily)
SELECT s.underlying, s.ticker, s.date, {SIDE_SQL.replace("ticker", "s.ticker")} AS option_type,
  CAST(right(s.ticker, 8) AS BIGINT) / 1000.0 AS strike, p.spot,
  CASE WHEN p.spot IS NULL THEN NULL WHEN {SIDE_SQL.replace("ticker", "s.ticker")} = 'call'
       THEN CAST(right(s.ticker, 8) AS BIGINT) / 1000.0 < p.spot
       ELSE CAST(right(s.ticker, 8) AS BIGINT) / 1000.0 > p.spot END AS in_money,
  abs(CAST(right(s.ticker, 8) AS BIGINT) / 1000.0 - p.spot) AS distance,
  abs(CAST(right(s.ticker, 8) AS BIGINT) / 1000.0 - p.spot) / NULLIF(p.spot, 0) AS distance_pct
FROM snap s LEFT JOIN spot p USING (underlying, date)"""

OPTION_VOLUME_DYNAMICS_SQL = f"""WITH h AS ({PCR_HISTORY_SQL}),
a AS (
  SELECT *, total_volume_H / NULLIF(lag(total_volume_H) OVER w, 0) - 1 AS tv_change,
    total_volume_H / NULLIF(lag(total_volume_H, 8) OVER w, 0) - 1 AS tv_change8,
    CASE WHEN count(total_volume_H) OVER w8 = 8 THEN avg(total_volume_H) OVER w8 END AS tv_8ma,
    CASE WHEN count(PCR_H_change) OVER w10 = 10 THEN stddev_samp(PCR_H_change) OVER w10 END AS pcr_sd10,
    PCR_H / NULLIF(lag(PCR_H, 8) OVER w, 0) - 1 AS pcr_h8, PCR_D / NULLIF(lag(PCR_D, 5) OVER w, 0) - 1 AS pcr_d5
  FROM h WINDOW w AS (PARTITION BY underlying ORDER BY date, hour),
    w8 AS (PARTITION BY underlying ORDER BY date, hour ROWS BETWEEN 7 PRECEDING AND CURRENT ROW),
    w10 AS (PARTITION BY underlying ORDER BY date, hour ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
),
b AS (
  SELECT *, CASE WHEN count(tv_change) OVER w10 = 10 THEN stddev_samp(tv_change) OVER w10 END AS tv_sd10
  FROM a WINDOW w10 AS (PARTITION BY underlying ORDER BY date, hour ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
)
SELECT underlying, date, hour, tv_change AS total_volume_H_change, tv_change8 AS total_volume_H_change8,
  tv_8ma AS total_volume_H_8MA, total_volume_H / NULLIF(tv_8ma, 0) - 1 AS total_volume_H_8MA_diff,
  tv_sd10 AS total_volume_change_10std, tv_change / NULLIF(tv_sd10, 0) - 1 AS total_volume_change_10std_diff,
  pcr_sd10 AS PCR_H_change_10std, pcr_h8 AS PCR_H_change8, pcr_d5 AS PCR_D_change5
FROM b"""

PCR_RECONCILIATION_SQL = f"""WITH vendor AS ({VENDOR_PCR_SERIES_SQL}),
snap AS ({OPTION_DAILY_SNAPSHOTS_SQL}),
comp AS (
  SELECT underlying AS symbol, date,
    sum(volume) FILTER (WHERE option_type = 'put') / NULLIF(sum(volume) FILTER (WHERE option_type = 'call'), 0) AS computed_pcr
  FROM snap GROUP BY 1, 2
)
SELECT coalesce(v.symbol, c.symbol) AS symbol, coalesce(v.date, c.date) AS date, v.pcr AS vendor_pcr, c.computed_pcr,
  abs(c.computed_pcr - v.pcr) AS abs_diff,
  CASE WHEN v.symbol IS NOT NULL AND c.symbol IS NOT NULL THEN 'both' WHEN v.symbol IS NOT NULL THEN 'vendor_only'
       ELSE 'computed_only' END AS status
FROM vendor v FULL OUTER JOIN comp c ON v.symbol = c.symbol AND v.date = c.date"""

SNAPSHOT_GAPS_SQL = f"""WITH {OPTION_ROWS_CTE}
SELECT DISTINCT underlying, date FROM option_rows WHERE isodow(date) <= 5 AND date NOT IN (SELECT date FROM holidays)"""

CONTRACT_GRID_SQL = f"""WITH {DAILY_CTE},
d AS (SELECT symbol, date, c FROM daily WHERE date NOT IN (SELECT date FROM holidays)),
s AS (
  SELECT symbol, date,
    unnest(generate_series(CAST(floor(c * 0.7) * 1000 AS BIGINT), CAST(ceil(c * 1.3) * 1000 AS BIGINT) - 500, 500)) AS k
  FROM d
),
e AS (SELECT symbol, date, k, CAST(unnest(generate_series(0, 21)) AS INTEGER) AS off FROM s),
x AS (SELECT symbol, date, k, CAST(date + off AS DATE) AS expiry FROM e WHERE isodow(date + off) IN (1, 3, 5)),
sided AS (SELECT *, unnest(['C', 'P']) AS side FROM x)
SELECT symbol, date, expiry, side, k / 1000.0 AS strike,
  'O:' || symbol || strftime(expiry, '%y%m%d') || side || lpad(CAST(k AS VARCHAR), 8, '0') AS ticker
FROM sided"""
