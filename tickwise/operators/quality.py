"""Data-quality reports over landed bars and the alert price check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions import clock

LATE_AFTER_HOURS = 24
VALIDATION_TOLERANCE = 0.01


def bar_quality_report(stock_bars: DataFrame) -> DataFrame:
    """Per symbol and exchange date: repeats, corrections, late arrivals, missing and zero-volume bars.

    Copies are counted within each task before rows move.
    """
    full = ["symbol", "t", "o", "h", "l", "c", "v", "vw", "n", "fetched_at"]
    end = F.timestamp_millis(F.col("t") + 30 * 60 * 1000)
    late = F.col("fetched_at") > end + F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")
    copies = stock_bars.select(*full).groupBy(*full).agg(F.count(F.lit(1)).alias("copies"))
    per_bar = copies.groupBy("symbol", "t").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.sum(F.when(late, F.col("copies")).otherwise(0)).alias("late"),
        F.max(F.struct("fetched_at", "v", "c", "o", "h", "l", "vw", "n")).alias("w"),
    )
    ts = clock.epoch_ms_to_local("t")
    per_bar = per_bar.select("*", F.to_date(ts).alias("date"), clock.in_session(ts).alias("in_session"))
    g = per_bar.groupBy("symbol", "date").agg(
        F.sum("rows").alias("landed_rows"),
        F.count(F.lit(1)).alias("distinct_bars"),
        (F.sum("rows") - F.sum("versions")).alias("repeated_rows"),
        F.count(F.when(F.col("versions") >= 2, 1)).alias("corrected_bars"),
        F.sum("late").alias("late_rows"),
        F.count(F.when(F.col("in_session"), 1)).alias("session_bars"),
        F.count(F.when(F.col("in_session") & (F.col("w.v") == 0), 1)).alias("zero_volume_bars"),
    )
    return g.select("symbol", "date", "landed_rows", "distinct_bars", "repeated_rows", "corrected_bars",
                    F.col("late_rows").cast("bigint").alias("late_rows"), "session_bars",
                    (F.lit(clock.BARS_PER_SESSION) - F.col("session_bars")).cast("bigint").alias("missing_session_bars"),
                    "zero_volume_bars")


def feature_coverage(stock_bars: DataFrame) -> DataFrame:
    """Rows, symbols and non-null counts of every bar column per exchange month (NaN counts)."""
    month = F.trunc(F.to_date(clock.epoch_ms_to_local("t")), "month")
    cols = ["o", "h", "l", "c", "v", "vw", "n"]
    return stock_bars.select(month.alias("month"), "symbol", *cols).groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("symbol").alias("symbols"),
        *[F.count(c).alias(c) for c in cols])


def validate_alerts(alerts: DataFrame, five_minute_bars: DataFrame) -> DataFrame:
    """On-the-hour alerts checked against the open of the 5-minute bar starting at that hour."""
    a = alerts.filter(F.col("minute") == 0)
    a = a.select("universe", "alert_type", "symbol", "date", "hour", "alert_price",
                 clock.at_minute("date", F.col("hour") * 60).alias("ts"))
    b = five_minute_bars.select("symbol", "ts", F.col("o").alias("validation_price"))
    j = a.join(b, ["symbol", "ts"], "left")
    pct = F.try_divide(F.abs(F.col("validation_price") - F.col("alert_price")), F.col("alert_price"))
    verdict = F.when(pct < VALIDATION_TOLERANCE, F.lit("PASS")).otherwise(F.lit("FAIL"))
    return j.select("universe", "alert_type", "symbol", "date", "hour", "alert_price", "validation_price",
                    pct.alias("validation_pct"), verdict.alias("validation"))
