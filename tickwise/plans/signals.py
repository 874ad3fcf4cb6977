"""Signal-research jobs over every symbol's half-hour volume series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import bars as B
from tickwise.operators import decompose as D
from tickwise.operators import signals as S
from tickwise.plans.stock import load_session_bars
from tickwise.sources.tables import read_table


def _series(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.volume_series(load_session_bars(spark, base_dir))


def autocorrelation(spark: SparkSession, base_dir: str, max_lag: int = 98) -> DataFrame:
    return S.autocorrelation(_series(spark, base_dir), max_lag)


def period_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.period_detection(autocorrelation(spark, base_dir))


def seasonal_decomposition(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.seasonal_decomposition(_series(spark, base_dir))


def clock_hour_decomposition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly volume around the clock, split into trend, hour-of-day pattern and residual."""
    bars = B.clean_bars(read_table(spark, base_dir, "stock_bars"))
    return S.seasonal_decomposition(S.clock_hour_volumes(bars), period=24).withColumnRenamed("v", "volume")


CLOCK_HOUR_DECOMPOSITION_SQL = """WITH bars AS (
  SELECT *, timezone('America/New_York', to_timestamp(t // 1000)) AS ts FROM stock_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, t ORDER BY fetched_at DESC, v DESC, c DESC) = 1
),
days AS (SELECT DISTINCT symbol, CAST(ts AS DATE) AS date FROM bars),
grid AS (SELECT symbol, date, CAST(unnest(generate_series(0, 23)) AS INTEGER) AS hour FROM days),
traded AS (SELECT symbol, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour, sum(v) AS v FROM bars GROUP BY ALL),
x AS (
  SELECT g.*, coalesce(t.v, 0) AS x, row_number() OVER w AS i, count(*) OVER (PARTITION BY g.symbol) AS n
  FROM grid g LEFT JOIN traded t USING (symbol, date, hour) WINDOW w AS (PARTITION BY g.symbol ORDER BY g.date, g.hour)
),
smooth AS (
  SELECT *, CASE WHEN i > 12 AND i <= n - 12 THEN (sum(x) OVER inner_rows + (lag(x, 12) OVER w + lead(x, 12) OVER w) / 2) / 24 END AS trend
  FROM x WINDOW w AS (PARTITION BY symbol ORDER BY i), inner_rows AS (PARTITION BY symbol ORDER BY i ROWS BETWEEN 11 PRECEDING AND 11 FOLLOWING)
),
hourly AS (SELECT symbol, hour, avg(x - trend) AS m FROM smooth GROUP BY ALL),
pattern AS (SELECT symbol, hour, m - avg(m) OVER (PARTITION BY symbol) AS seasonal FROM hourly)
SELECT symbol, date, hour, x AS volume, trend, seasonal, x - trend - seasonal AS resid,
  trend / nullif(lag(trend) OVER (PARTITION BY symbol ORDER BY i), 0) - 1 AS trend_change
FROM smooth JOIN pattern USING (symbol, hour)"""


def volume_trend_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """In which hours of the day each symbol's volume trend rises or falls."""
    return S.trend_change_by_hour(seasonal_decomposition(spark, base_dir))


def lowpass_trend(spark: SparkSession, base_dir: str, cutoff: float = 0.1) -> DataFrame:
    return S.lowpass_trend(load_session_bars(spark, base_dir), cutoff)


def abnormal_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.abnormal_volatility(seasonal_decomposition(spark, base_dir))


def window_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.window_anomalies(_series(spark, base_dir))


def feature_scaling(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.feature_scaling(load_session_bars(spark, base_dir))


def component_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.component_drift(feature_scaling(spark, base_dir))


def volume_cycles(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.volume_cycles(_series(spark, base_dir))


def wavelet_features(spark: SparkSession, base_dir: str, levels: int = 4) -> DataFrame:
    return D.wavelet_features(load_session_bars(spark, base_dir), levels)


def mode_decomposition(spark: SparkSession, base_dir: str, max_modes: int = 5) -> DataFrame:
    return D.mode_decomposition(load_session_bars(spark, base_dir), max_modes)
