"""Put/call volume features per underlying.

Volume is first summed per (underlying, date, hour), which reduces the option
tables by orders of magnitude with map-side partial aggregation; all rolling
dynamics then run on that small hourly series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions import clock
from tickwise.functions import rolling as R
from tickwise.functions import tickers as TK
from tickwise.functions.numeric import div, ratio_change


def _side_sum(side: str, value: str = "volume"):
    return F.sum(F.when(F.col("option_type") == side, F.col(value)))


def pcr_history(snapshots: DataFrame) -> DataFrame:
    """Hourly and same-day cumulative put/call ratios with their rolling dynamics.

    Snapshots are cumulative within the day; the daily sums add the hourly
    snapshot sums up to H again, which is the established definition.
    """
    active = snapshots.filter((TK.decode_expiry("ticker") > F.col("date")) & (F.col("volume") > 0))
    hourly = active.groupBy("underlying", "date", "hour").agg(
        _side_sum("call").alias("call_volume_H"), _side_sum("put").alias("put_volume_H"),
        F.sum("volume").alias("total_volume_H"))
    wd = Window.partitionBy("underlying", "date").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    a = hourly.select(
        "*",
        div("put_volume_H", "call_volume_H").alias("PCR_H"),
        F.sum("call_volume_H").over(wd).alias("call_volume_D"),
        F.sum("put_volume_H").over(wd).alias("put_volume_D"),
        F.sum("total_volume_H").over(wd).alias("total_volume_D"),
    )
    b = a.select("*", div("put_volume_D", "call_volume_D").alias("PCR_D"))
    w = Window.partitionBy("underlying").orderBy("date", "hour")
    return b.select(
        "underlying", "date", "hour", "call_volume_H", "put_volume_H", "total_volume_H", "PCR_H",
        "call_volume_D", "put_volume_D", "total_volume_D", "PCR_D",
        (F.col("PCR_H") - F.col("PCR_D")).alias("PCR_HD_diff"),
        R.pct("PCR_H", 1, w).alias("PCR_H_change"), R.ma("PCR_H", 10, w).alias("PCR_H_10MA"),
        R.pct("PCR_D", 1, w).alias("PCR_D_change"), R.ma("PCR_D", 10, w).alias("PCR_D_10MA"),
    )


def option_volume_dynamics(history: DataFrame) -> DataFrame:
    """Changes, 8-row averages and 10-row dispersion of hourly option volume and PCR."""
    w = Window.partitionBy("underlying").orderBy("date", "hour")
    a = history.select(
        "underlying", "date", "hour", "total_volume_H", "PCR_H", "PCR_D", "PCR_H_change",
        R.pct("total_volume_H", 1, w).alias("total_volume_H_change"),
        R.pct("total_volume_H", 8, w).alias("total_volume_H_change8"),
        R.ma("total_volume_H", 8, w).alias("total_volume_H_8MA"),
        R.sd("PCR_H_change", 10, w).alias("PCR_H_change_10std"),
        R.pct("PCR_H", 8, w).alias("PCR_H_change8"),
        R.pct("PCR_D", 5, w).alias("PCR_D_change5"),
    )
    b = a.select("*", R.sd("total_volume_H_change", 10, w).alias("total_volume_change_10std"))
    return b.select(
        "underlying", "date", "hour", "total_volume_H_change", "total_volume_H_change8", "total_volume_H_8MA",
        ratio_change("total_volume_H", "total_volume_H_8MA").alias("total_volume_H_8MA_diff"),
        "total_volume_change_10std",
        ratio_change("total_volume_H_change", "total_volume_change_10std").alias("total_volume_change_10std_diff"),
        "PCR_H_change_10std", "PCR_H_change8", "PCR_D_change5",
    )


def _ratio_and_total(a: DataFrame, suffix: str) -> DataFrame:
    """PCR and total volume of put and call sums; both null where a side is missing."""
    put, call = F.col(f"put_{suffix}"), F.col(f"call_{suffix}")
    return a.withColumns({f"total_volume_{suffix}": put + call, f"PCR_{suffix}": div(put, call)})


def _spread(values):
    """Sample deviation of an array of ten values; null if one is missing or null."""
    mean = F.aggregate(values, F.lit(0.0), lambda a, x: a + x) / 10
    squares = F.aggregate(values, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean))
    return F.when(F.size(values) == 10, F.sqrt(squares / 9))


def market_pcr_features(snapshots: DataFrame) -> DataFrame:
    """23 put/call and volume features per (underlying, date, snapshot hour).

    Hourly statistics run over an underlying's snapshot hours. Daily ones run over its
    dates: earlier dates count with all their hours, the current one up to this hour,
    so each row compares the day so far with complete days.
    """
    active = snapshots.filter((TK.decode_expiry("ticker") > F.col("date")) & (F.col("volume") > 0))
    a = active.groupBy("underlying", "date", "hour").agg(_side_sum("put").alias("put_H"), _side_sum("call").alias("call_H"))
    day = Window.partitionBy("underlying", "date").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    a = a.withColumns({"put_D": F.sum("put_H").over(day), "call_D": F.sum("call_H").over(day)})
    a = _ratio_and_total(_ratio_and_total(a, "H"), "D")

    w = Window.partitionBy("underlying").orderBy("date", "hour")
    a = a.withColumns({
        "PCR_H_change": R.pct("PCR_H", 1, w), "PCR_H_change8": R.pct("PCR_H", 8, w), "PCR_H_10MA": R.ma("PCR_H", 10, w),
        "total_volume_H_change": R.pct("total_volume_H", 1, w), "total_volume_H_change8": R.pct("total_volume_H", 8, w),
        "total_volume_H_8MA": R.ma("total_volume_H", 8, w)})
    a = a.withColumns({"PCR_H_change_10std": R.sd("PCR_H_change", 10, w),
                       "total_volume_change_10std": R.sd("total_volume_H_change", 10, w)})

    dates = Window.partitionBy("underlying").orderBy("date")
    whole = a.groupBy("underlying", "date").agg(F.max_by("PCR_D", "hour").alias("full"))
    whole = whole.withColumns({"back1": F.lag("full", 1).over(dates), "back5": F.lag("full", 5).over(dates)})
    whole = whole.withColumn("change", ratio_change("full", "back1"))
    nine = dates.rowsBetween(-9, -1)
    whole = whole.select("underlying", "date", "back1", "back5", F.collect_list("full").over(nine).alias("fulls"),
                         F.collect_list("change").over(nine).alias("changes"))
    b = a.join(whole, ["underlying", "date"])
    b = b.withColumns({"PCR_D_change": ratio_change("PCR_D", "back1"), "PCR_D_change5": ratio_change("PCR_D", "back5")})
    now = F.aggregate("fulls", F.col("PCR_D"), lambda x, y: x + y)
    b = b.withColumns({"PCR_D_10MA": F.when(F.size("fulls") == 9, now / 10),
                       "PCR_D_change_10std": _spread(F.concat("changes", F.array("PCR_D_change")))})
    return b.select(
        "underlying", "date", "hour", "total_volume_H", "PCR_H", "PCR_H_change", "PCR_H_change_10std",
        ratio_change("PCR_H_change", "PCR_H_change_10std").alias("PCR_H_change_10std_diff"), "PCR_H_change8", "PCR_H_10MA",
        ratio_change("PCR_H", "PCR_H_10MA").alias("PCR_H_10MA_diff"), "total_volume_H_change", "total_volume_H_change8",
        "total_volume_H_8MA", ratio_change("total_volume_H", "total_volume_H_8MA").alias("total_volume_H_8MA_diff"),
        "total_volume_change_10std",
        ratio_change("total_volume_H_change", "total_volume_change_10std").alias("total_volume_change_10std_diff"),
        "total_volume_D", "PCR_D", "PCR_D_change", "PCR_D_change_10std",
        ratio_change("PCR_D_change", "PCR_D_change_10std").alias("PCR_D_change_10std_diff"), "PCR_D_change5", "PCR_D_10MA",
        ratio_change("PCR_D", "PCR_D_10MA").alias("PCR_D_10MA_diff"), (F.col("PCR_H") - F.col("PCR_D")).alias("PCR_HD_diff"))


ALERT_PCR_COLUMNS = (
    "PCR_H", "PCR_D", "PCR_HD_diff", "PCR_H_change", "PCR_H_change_10std_diff", "PCR_H_change8", "PCR_H_10MA_diff",
    "total_volume_H_change", "total_volume_H_change8", "total_volume_H_8MA_diff", "total_volume_change_10std_diff",
    "PCR_D_change", "PCR_D_change_10std_diff", "PCR_D_change5", "PCR_D_10MA_diff")


def trailing_pcr(rows: DataFrame, lengths: tuple[int, int, int] = (1, 6, 60)) -> DataFrame:
    """Sigma put / Sigma call volume over the last 1, 6 and 60 hourly rows per underlying."""
    side = TK.decode_option_type("ticker")
    hourly = rows.groupBy("underlying", "date", "hour").agg(
        F.coalesce(F.sum(F.when(side == "put", F.col("v"))), F.lit(0.0)).alias("put_v"),
        F.coalesce(F.sum(F.when(side == "call", F.col("v"))), F.lit(0.0)).alias("call_v"))
    w = Window.partitionBy("underlying").orderBy("date", "hour")
    names = ("hour_pcr", "day_pcr", "ten_day_pcr")
    cols = []
    for n, name in zip(lengths, names):
        f = w.rowsBetween(-(n - 1), 0)
        cols.append(div(F.sum("put_v").over(f), F.sum("call_v").over(f)).alias(name))
    a = hourly.select("underlying", "date", "hour", *cols)

    def pct100(x: str, y: str):
        return F.lit(100.0) * ratio_change(x, y)

    return a.select("underlying", "date", "hour", *names,
                    pct100("hour_pcr", "day_pcr").alias("hour_day_diff"),
                    pct100("hour_pcr", "ten_day_pcr").alias("hour_ten_diff"),
                    pct100("day_pcr", "ten_day_pcr").alias("day_ten_diff"))


def live_pcr_snapshot(chain: DataFrame) -> DataFrame:
    """Put/call ratio per underlying and snapshot hour from contracts not expiring that day."""
    local = clock.instant_to_local("snapshot_at")
    c = chain.select("*", F.to_date(local).alias("date"), F.hour(local).alias("hour"))
    active = c.filter((F.col("expiration") > F.col("date")) & (F.col("volume") > 0))
    g = active.groupBy("underlying", "date", "hour").agg(
        _side_sum("call").alias("call_volume"), _side_sum("put").alias("put_volume"),
        F.sum("volume").alias("total_volume"))
    return g.select("underlying", "date", "hour", "call_volume", "put_volume", "total_volume",
                    div("put_volume", "call_volume").alias("pcr"))


def vendor_pcr_series(vendor: DataFrame, holidays: DataFrame, date_from: str | None = None,
                      date_to: str | None = None) -> DataFrame:
    """Vendor PCR per symbol and requested date (weekdays, not holidays); repeats keep the largest."""
    d = F.try_to_date(F.substring("x", 1, 10), "yyyy-MM-dd")
    v = vendor.select("symbol", d.alias("date"), "value").filter(F.col("date").isNotNull())
    v = v.filter(F.weekday("date") < 5).join(holidays.select("date"), "date", "left_anti")
    if date_from is not None:
        v = v.filter(F.col("date") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        v = v.filter(F.col("date") <= F.lit(date_to).cast("date"))
    return v.groupBy("symbol", "date").agg(F.max("value").alias("pcr"))


def computed_daily_pcr(daily_snapshots: DataFrame) -> DataFrame:
    g = daily_snapshots.groupBy("underlying", "date").agg(
        _side_sum("call").alias("call_v"), _side_sum("put").alias("put_v"))
    return g.select(F.col("underlying").alias("symbol"), "date", div("put_v", "call_v").alias("computed_pcr"))


def pcr_reconciliation(vendor_series: DataFrame, computed: DataFrame) -> DataFrame:
    """Full outer match of vendor and traded-volume PCR per (symbol, date)."""
    v = vendor_series.select("symbol", "date", F.col("pcr").alias("vendor_pcr"), F.lit(True).alias("_v"))
    c = computed.select("symbol", "date", "computed_pcr", F.lit(True).alias("_c"))
    j = v.join(c, ["symbol", "date"], "full")
    status = (F.when(F.col("_v") & F.col("_c"), F.lit("both"))
              .when(F.col("_v"), F.lit("vendor_only")).otherwise(F.lit("computed_only")))
    return j.select("symbol", "date", "vendor_pcr", "computed_pcr",
                    F.abs(F.col("computed_pcr") - F.col("vendor_pcr")).alias("abs_diff"), status.alias("status"))


def attach_market_pcr(alerts: DataFrame, market: DataFrame,
                      columns: tuple[str, ...] = ("PCR_H", "PCR_D", "PCR_HD_diff", "total_volume_H",
                                                  "total_volume_D")) -> DataFrame:
    """Each alert takes the market PCR row of its date with the largest hour below the alert hour.

    A PCR row at hour H serves alert hours H+1 .. next PCR hour of that date, so
    the lookup is an equi-join after a short explode (left join: no alert is
    dropped or repeated).
    """
    w = Window.partitionBy("date").orderBy("hour")
    nxt = F.lead("hour").over(w)
    m = market.select("date", "hour", *columns, nxt.alias("_next"))
    served = F.sequence(F.col("hour") + 1, F.coalesce(F.col("_next"), F.lit(23)))
    m = m.select("date", F.explode(served).alias("alert_hour"), *columns)
    return alerts.join(m.withColumnRenamed("alert_hour", "hour"), ["date", "hour"], "left")
