"""Bar cleaning and resampling.

``session_bars`` is the entry point for every stock computation: it keeps
regular-session bars, resolves repeats and corrected re-deliveries, and
clusters the result by symbol. Everything downstream (daily and hourly
resampling, per-symbol windows) is keyed by symbol, so that one shuffle is
reused by all of them; a symbol holds at most 13 session bars per trading day,
which bounds every per-symbol partition by the calendar, not by data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise import EXCHANGE_TZ
from tickwise.functions import clock
from tickwise.functions.numeric import ratio_change, rnd

BAR_COLUMNS = ["o", "h", "l", "c", "v", "vw", "n"]
TASK_ROWS = 500_000  # rows that one task sorts


def clustered(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``df`` with all rows of a key in one task, in more tasks the more rows it has.

    With a set number of tasks, the rows that each of them sorts would grow with the table.
    """
    tasks = -(-rows // TASK_ROWS)
    return df.repartition(tasks, key) if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df.repartition(key)


def with_local_time(df: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    return df.withColumn("ts", clock.epoch_ms_to_local("t", tz))


def session_bars(stock_bars: DataFrame, tz: str = EXCHANGE_TZ, cluster: bool = True) -> DataFrame:
    """Regular-session 30-minute bars, one per (symbol, t), corrections applied.

    The latest ``fetched_at`` wins; exact repeats count once; a tie in
    ``fetched_at`` between differing rows goes to the larger v, then larger c
    (the remaining fields only make the choice deterministic).
    """
    return clean_bars(stock_bars, tz, cluster, clock.in_session("ts"))


def clean_bars(stock_bars: DataFrame, tz: str = EXCHANGE_TZ, cluster: bool = True, kept: Column | None = None) -> DataFrame:
    """All bars around the clock, one per (symbol, t), corrections applied as in ``session_bars``.

    ``kept``, a condition that may use the exchange time ``ts``, is applied before bars move between tasks.
    """
    b = with_local_time(stock_bars.select("symbol", "t", *BAR_COLUMNS, "fetched_at"), tz)
    b = b.filter(kept) if kept is not None else b
    if cluster:
        b = b.repartition("symbol")
    winner = F.max(F.struct("fetched_at", "v", "c", "o", "h", "l", "vw", "n")).alias("w")
    out = b.groupBy("symbol", "t").agg(winner, F.first("ts").alias("ts"))
    return out.select(
        "symbol", "t", "ts", F.to_date("ts").alias("date"),
        *[F.col(f"w.{c}").alias(c) for c in BAR_COLUMNS],
    )


def merge_bars(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Stored clean bars updated with newly landed session bars, per (symbol, t).

    Both sides carry ``fetched_at``; a landed bar is inserted when new and
    replaces the stored one only when fetched later (same tie rule as
    ``session_bars``). Only the dates present in ``landed`` are returned, so a
    dynamic partition overwrite rewrites exactly those dates.
    """
    cols = ["symbol", "t", "ts", "date", *BAR_COLUMNS, "fetched_at"]
    dates = landed.select("date").distinct()
    both = stored.select(*cols).join(dates, "date", "left_semi").unionByName(landed.select(*cols))
    winner = F.max(F.struct("fetched_at", "v", "c", "o", "h", "l", "vw", "n")).alias("w")
    g = both.groupBy("symbol", "t").agg(winner, F.first("ts").alias("ts"), F.first("date").alias("date"))
    return g.select("symbol", "t", "ts", "date", *[F.col(f"w.{c}").alias(c) for c in BAR_COLUMNS],
                    F.col("w.fetched_at").alias("fetched_at"))


def session_bar_versions(stock_bars: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Session bars of a landing with their fetch time: the winner per (symbol, t) within the landing."""
    b = with_local_time(stock_bars.select("symbol", "t", *BAR_COLUMNS, "fetched_at"), tz).filter(clock.in_session("ts"))
    winner = F.max(F.struct("fetched_at", "v", "c", "o", "h", "l", "vw", "n")).alias("w")
    g = b.groupBy("symbol", "t").agg(winner, F.first("ts").alias("ts"))
    return g.select("symbol", "t", "ts", F.to_date("ts").alias("date"), *[F.col(f"w.{c}").alias(c) for c in BAR_COLUMNS],
                    F.col("w.fetched_at").alias("fetched_at"))


def bar_clock(stock_bars: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Exchange calendar parts of every distinct (symbol, t)."""
    keys = stock_bars.select("symbol", "t").distinct()
    ts = F.col("ts")
    return with_local_time(keys, tz).select(
        "symbol", "t", "ts",
        F.to_date(ts).alias("date"),
        F.year(ts).alias("year"), F.month(ts).alias("month"), F.dayofmonth(ts).alias("day"),
        F.hour(ts).alias("hour"), F.minute(ts).alias("minute"),
        F.weekday(ts).alias("day_of_week"),
        F.when(F.minute(ts) < 30, 0).otherwise(30).alias("slot_minute"),
        clock.in_session(ts).alias("in_session"),
    )


def _ohlcv_aggs() -> list:
    return [
        F.min_by("o", "t").alias("o"),
        F.max("h").alias("h"),
        F.min("l").alias("l"),
        F.max_by("c", "t").alias("c"),
        F.sum("v").alias("v"),
        F.count(F.lit(1)).alias("bar_count"),
    ]


def hourly_bars(session: DataFrame) -> DataFrame:
    """Clock-hour bars; the 09:00 hour holds only the 09:30 bar."""
    out = (session.withColumn("hour", F.hour("ts"))
           .groupBy("symbol", "date", "hour").agg(*_ohlcv_aggs()))
    return out.select(
        "symbol", "date", "hour", clock.at_minute("date", F.col("hour") * 60).alias("hour_start"),
        "o", "h", "l", "c", "v", "bar_count",
    )


def daily_bars(session: DataFrame) -> DataFrame:
    """One bar per symbol and date with at least one session bar."""
    return session.groupBy("symbol", "date").agg(*_ohlcv_aggs())


def latest_bar_per_symbol(session: DataFrame, cutoff: str | None = None) -> DataFrame:
    """Latest bar per symbol whose end (start + 30 min) is at or before ``cutoff``."""
    b = session
    if cutoff is not None:
        end = F.col("ts") + F.expr("INTERVAL 30 MINUTES")
        b = b.filter(end <= F.lit(cutoff).cast("timestamp_ntz"))
    latest = F.max_by(F.struct("ts", "o", "h", "l", "c", "v"), "t").alias("b")
    return b.groupBy("symbol").agg(F.max("t").alias("t"), latest).select(
        "symbol", "t", *[F.col(f"b.{c}").alias(c) for c in ["ts", "o", "h", "l", "c", "v"]]
    )


def daily_with_history(daily: DataFrame) -> DataFrame:
    """Daily bars plus the previous row's close and volume and a row number."""
    w = Window.partitionBy("symbol").orderBy("date")
    return daily.select(
        "*",
        F.lag("c").over(w).alias("prev_c"),
        F.lag("v").over(w).alias("prev_v"),
        F.row_number().over(w).alias("row_no"),
    )


def partial_day_rows(hourly: DataFrame, daily: DataFrame, hours: tuple[int, ...] = tuple(range(10, 16))) -> DataFrame:
    """Every (symbol, date, hour H) row as it stood at hour H.

    The partial bar of date D at hour H aggregates D's hourly bars with hour < H,
    less the latest of them when there are two or more. Where no such bar exists
    the closed daily row is used. Each hourly row is the prefix end for a run of
    hours, so the partial bars come from one running window plus an explode.
    """
    w = Window.partitionBy("symbol", "date").orderBy("hour")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    hmin, hmax = min(hours), max(hours)
    prefix = hourly.select(
        "symbol", "date", "hour",
        F.first("o").over(run).alias("o"),
        F.max("h").over(run).alias("h"),
        F.min("l").over(run).alias("l"),
        F.col("c"),
        F.sum("v").over(run).alias("v"),
        F.row_number().over(w).alias("k"),
        F.lead("hour", 1).over(w).alias("h1"),
        F.lead("hour", 2).over(w).alias("h2"),
    )
    # Row k ends the prefix for H in (h_{k+1}, h_{k+2}]; the first row also serves H in (h_1, h_2].
    lo = F.when(F.col("k") == 1, F.col("hour") + 1).otherwise(F.col("h1") + 1)
    hi = (F.when(F.col("h1").isNull(), F.when(F.col("k") == 1, F.lit(hmax)))
          .otherwise(F.coalesce(F.col("h2"), F.lit(hmax))))
    # least/greatest skip NULLs, so clamp only bounds that exist.
    valid = lo.isNotNull() & hi.isNotNull()
    lo = F.greatest(lo, F.lit(hmin))
    hi = F.least(hi, F.lit(hmax))
    partial = prefix.select(
        "symbol", "date", "o", "h", "l", "c", "v",
        F.explode(F.when(valid & (lo <= hi), F.sequence(lo, hi))).alias("at_hour"),
    )
    base = daily_with_history(daily)
    grid = base.select("*", F.explode(F.array(*[F.lit(h) for h in hours])).alias("at_hour"))
    joined = grid.join(partial.withColumnsRenamed({c: f"p_{c}" for c in "ohlcv"}), ["symbol", "date", "at_hour"], "left")
    is_partial = F.col("p_c").isNotNull()
    pick = {c: F.when(is_partial, F.col(f"p_{c}")).otherwise(F.col(c)) for c in "ohlcv"}
    return joined.select(
        "symbol", "date", F.col("at_hour").alias("hour"),
        *[pick[c].alias(c) for c in "ohlcv"],
        "prev_c", "prev_v", "row_no", is_partial.alias("is_partial"),
        rnd(ratio_change(pick["c"], F.col("prev_c")), 4).alias("close_diff"),
    )


def partial_day_bars(hourly: DataFrame, daily: DataFrame, date: str, hour: int) -> DataFrame:
    """Daily series through ``date`` with that day's partial bar at ``hour``."""
    d = F.lit(date).cast("date")
    w = Window.partitionBy("symbol").orderBy("date")
    earlier = daily.filter(F.col("date") < d).select("symbol", "date", "o", "h", "l", "c", "v")
    today = partial_day_rows(hourly.filter(F.col("date") == d), daily.filter(F.col("date") <= d), (hour,))
    today = today.filter(F.col("date") == d).select("symbol", "date", "o", "h", "l", "c", "v")
    series = earlier.unionByName(today)
    return series.select(
        "symbol", "date", "o", "h", "l", "c", "v",
        rnd(ratio_change("c", F.lag("c").over(w)), 4).alias("close_diff"),
    )


def fill_gaps(session: DataFrame, holidays: DataFrame) -> DataFrame:
    """Complete half-hour grid per symbol over its trading days, forward then backward filled."""
    span = session.groupBy("symbol").agg(F.min("date").alias("d0"), F.max("date").alias("d1"))
    days = span.select("symbol", F.explode(F.sequence("d0", "d1")).alias("date"))
    days = days.filter(F.weekday("date") < 5).join(holidays.select("date"), "date", "left_anti")
    starts = F.sequence(F.lit(0), F.lit(clock.BARS_PER_SESSION - 1))
    grid = days.select(
        "symbol", "date",
        F.explode(F.transform(starts, lambda i: clock.SESSION_OPEN_MINUTE + i * 30)).alias("m"),
    ).select("symbol", "date", clock.at_minute("date", F.col("m")).alias("start"))
    bars = session.select("symbol", F.col("ts").alias("start"), "c", "v", F.lit(True).alias("present"))
    g = grid.join(bars, ["symbol", "start"], "left")
    w = Window.partitionBy("symbol").orderBy("start")
    back = w.rowsBetween(Window.unboundedPreceding, 0)
    # Only leading gaps have nothing before them; the next value is then the symbol's first.
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def filled(c: str):
        return F.coalesce(F.last(c, ignorenulls=True).over(back), F.first(c, ignorenulls=True).over(whole))

    return g.select(
        "symbol", "date", "start", filled("c").alias("c"), filled("v").alias("v"),
        F.col("present").isNull().alias("filled"),
    )


def slot_states(session: DataFrame, *more: str) -> DataFrame:
    """Each (symbol, date, slot) with the latest bar of that date ending by the slot.

    A bar starting at minute m ends at m + 30 and is the latest complete bar for
    every slot from m + 30 up to the next bar's end; the 15:30 bar serves no
    slot. Emitting those slots per bar avoids any slot x bar cross product.
    Output carries the bar's ``t`` so bar-level features join straight on, and the columns ``more`` of the bar.
    """
    w = Window.partitionBy("symbol", "date").orderBy("t")
    m = clock.minute_of_day("ts")
    nxt = F.lead(m).over(w)
    lo = F.greatest(F.ceil((m + 30) / 30) * 30, F.lit(clock.FIRST_SLOT_MINUTE)).cast("int")
    hi = F.least(F.coalesce(nxt, F.lit(clock.LAST_SLOT_MINUTE)), F.lit(clock.LAST_SLOT_MINUTE)).cast("int")
    per_bar = session.select("symbol", "date", "t", "c", *more, lo.alias("lo"), hi.alias("hi"))
    out = per_bar.select(
        "symbol", "date", "t", F.col("c").alias("alert_price"), *more,
        F.explode(F.when(F.col("lo") <= F.col("hi"), F.sequence("lo", "hi", F.lit(30)))).alias("slot_minute_of_day"),
    )
    return out.select(
        "symbol", "date",
        (F.col("slot_minute_of_day") / 60).cast("int").alias("hour"),
        (F.col("slot_minute_of_day") % 60).cast("int").alias("minute"),
        clock.at_minute("date", F.col("slot_minute_of_day")).alias("slot_ts"),
        "t", "alert_price", *more,
    )
