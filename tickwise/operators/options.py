"""Option contract tables: cleaned bars, daily and cumulative hourly snapshots,
ticker decoding, expiry calendars, strike grids, moneyness and strike ladders.

Option bars are the largest table. They are clustered once by ticker: exact
repeats are removed and every per-contract aggregate and window then runs on
that partitioning. A contract trades at most a handful of hour bars a day, so
no partition grows with the busiest underlying, which is spread over its
thousands of contracts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickwise import BENCHMARK_SYMBOL
from tickwise.functions import clock
from tickwise.functions import expiries as X
from tickwise.functions import tickers as TK
from tickwise.functions.numeric import ratio_change
from tickwise.operators.bars import clustered

FIRST_SNAPSHOT_HOUR = 10
LAST_SNAPSHOT_HOUR = 15
FIRST_BAR_HOUR = 9


def option_bar_rows(option_bars: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Option bars with exact repeats counted once, plus exchange date and hour.

    ``days``, distinct (underlying, date), limits the bars before they are shuffled.
    """
    cols = ["underlying", "ticker", "t", "o", "h", "l", "c", "v", "vw", "n"]
    ts = clock.epoch_ms_to_local("t")
    rows = option_bars.count()
    if days is not None:
        option_bars = option_bars.withColumn("date", F.to_date(ts)).join(days, ["underlying", "date"], "left_semi")
    b = clustered(option_bars.select(*cols), "ticker", rows).select(*cols, F.to_date(ts).alias("date"), F.hour(ts).alias("hour"))
    # Later windows over contract-days reuse the sort of this one. So rows are held once, where a distinct and the
    # aggregates after it would each hold them in a table of their own.
    copies = Window.partitionBy("date", "ticker", *[c for c in cols if c != "ticker"]).orderBy("t")
    return b.withColumn("_copy", F.row_number().over(copies)).filter("_copy = 1").drop("_copy")


def contract_day() -> WindowSpec:
    return Window.partitionBy("date", "ticker", "underlying")


def option_days(option_bars: DataFrame, *keys: str) -> DataFrame:
    """Distinct (keys, date) of the option bars; only the keys and times are read and shuffled."""
    return option_bars.select(*keys, F.to_date(clock.epoch_ms_to_local("t")).alias("date")).distinct()


def option_daily_snapshots(rows: DataFrame) -> DataFrame:
    """Daily high, low, total volume and bar count per contract, keyed by the bar's own date."""
    out = rows.groupBy("underlying", "ticker", "date").agg(
        F.max("h").alias("high"), F.min("l").alias("low"), F.sum("v").alias("volume"),
        F.count(F.lit(1)).alias("bar_count"),
    )
    return out.select("underlying", "ticker", "date", TK.decode_option_type("ticker").alias("option_type"),
                      "high", "low", "volume", "bar_count")


def cumulative_snapshots(rows: DataFrame, holidays: DataFrame | None = None) -> DataFrame:
    """Per contract, trading date and snapshot hour H in 10..15: high, low, volume of bars 9..H.

    Running aggregates per contract-day are taken at each traded hour; each
    traded hour then stands for every snapshot hour up to the next trade.
    """
    r = rows.filter((F.col("hour") >= FIRST_BAR_HOUR) & (F.col("hour") <= LAST_SNAPSHOT_HOUR))
    if holidays is not None:
        r = r.join(holidays.select("date"), "date", "left_anti")
    w = contract_day().orderBy("t")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    a = r.select(
        "underlying", "ticker", "date", "hour",
        F.max("h").over(run).alias("high"), F.min("l").over(run).alias("low"), F.sum("v").over(run).alias("volume"),
        F.lead("hour").over(w).alias("next"))
    # The last bar of an hour has seen all of that hour.
    a = a.filter(F.col("next").isNull() | (F.col("next") > F.col("hour")))
    a = a.withColumns({"lo": F.greatest("hour", F.lit(FIRST_SNAPSHOT_HOUR)),
                       "hi": F.coalesce(F.col("next") - 1, F.lit(LAST_SNAPSHOT_HOUR))})
    out = a.select("underlying", "ticker", "date", "high", "low", "volume",
                   F.explode(F.when(F.col("lo") <= F.col("hi"), F.sequence("lo", "hi"))).alias("hour"))
    return out.select("underlying", "date", "hour", "ticker", TK.decode_option_type("ticker").alias("option_type"),
                      "high", "low", "volume")


def snapshot_candidates(rows: DataFrame, holidays: DataFrame) -> DataFrame:
    """(underlying, date) pairs with option bars on non-holiday weekdays."""
    pairs = rows.select("underlying", "date").distinct()
    return pairs.filter(F.weekday("date") < 5).join(holidays.select("date"), "date", "left_anti") \
        .select("underlying", "date")


def snapshot_gaps(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Candidate pairs that have no stored snapshot row yet."""
    return candidates.join(stored.select("underlying", "date").distinct(), ["underlying", "date"], "left_anti")


def ticker_decode(rows: DataFrame) -> DataFrame:
    """Root, expiry, side, strike and days to expiry of every (ticker, date)."""
    keys = rows.select("ticker", "date").distinct()
    exp = TK.decode_expiry("ticker")
    return keys.select(
        "ticker", "date", TK.decode_root("ticker").alias("root"), exp.alias("expiry"),
        TK.decode_option_type("ticker").alias("option_type"), TK.decode_strike("ticker").alias("strike"),
        F.datediff(exp, F.col("date")).alias("days_to_expiry"),
    )


def expiry_calendar(rows: DataFrame, index_symbol: str = BENCHMARK_SYMBOL) -> DataFrame:
    """Expiry dates of every (underlying, date) under each of the seven rules."""
    pairs = rows.select("underlying", "date").distinct()
    is_index = F.col("underlying") == index_symbol
    per_rule = F.array(*[
        F.struct(F.lit(r).alias("rule"), X.rule_expiries(r, "date", is_index).alias("expiries")) for r in X.RULES
    ])
    a = pairs.select("underlying", "date", F.inline(per_rule))
    return a.select("underlying", "date", "rule", F.explode("expiries").alias("expiry"))


def contract_grid(daily: DataFrame, holidays: DataFrame, band: float = 0.30, rule: str = "mwf") -> DataFrame:
    """Candidate tickers per symbol and day: strikes in a band around the close x expiries x sides.

    Strikes run from floor(p(1-b)) in 0.5 steps while below ceil(p(1+b)); they
    are generated on integer thousandths so the grid has no float drift.
    """
    d = daily.select("symbol", "date", "c").join(holidays.select("date"), "date", "left_anti")
    # A day's few bytes give thousands of tickers, so days are dealt out by number and not by size.
    tasks = int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lo = (F.floor(F.col("c") * (1.0 - band)) * 1000).cast("bigint")
    hi = (F.ceil(F.col("c") * (1.0 + band)) * 1000).cast("bigint")
    strikes = F.transform(F.when(hi - 500 >= lo, F.sequence(lo, hi - 500, F.lit(500).cast("bigint"))), lambda k: F.struct(
        (k / 1000.0).alias("strike"), F.lpad(k.cast("string"), 8, "0").alias("code")))

    def series(side: str) -> Column:
        """All but the strike of a day's tickers."""
        return F.transform(X.rule_expiries(rule, "date"), lambda e: F.struct(
            e.alias("expiry"), F.lit(side).alias("side"), TK.encode_series("symbol", e, F.lit(side)).alias("series")))

    days = d.repartition(tasks, "symbol", "date").select(
        "symbol", "date", strikes.alias("strikes"), F.concat(series("C"), series("P")).alias("listed"))
    a = days.select("symbol", "date", "strikes", F.inline("listed"))
    return a.select("symbol", "date", "expiry", "side", "series", F.inline("strikes")).select(
        "symbol", "date", "expiry", "side", "strike", F.concat("series", "code").alias("ticker"))


def moneyness(snapshots: DataFrame, daily: DataFrame) -> DataFrame:
    """In/out of the money against the underlying's close, and strike distance."""
    spot = daily.select(F.col("symbol").alias("underlying"), "date", F.col("c").alias("spot"))
    j = (snapshots.select("underlying", "ticker", "date", "option_type", TK.decode_strike("ticker").alias("strike"))
         .join(spot, ["underlying", "date"], "left"))
    itm = (F.when(F.col("option_type") == "call", F.col("strike") < F.col("spot"))
           .when(F.col("option_type") == "put", F.col("strike") > F.col("spot")))
    dist = F.abs(F.col("strike") - F.col("spot"))
    return j.select("underlying", "ticker", "date", "option_type", "strike", "spot",
                    F.when(F.col("spot").isNotNull(), itm).alias("in_money"), dist.alias("distance"),
                    F.try_divide(dist, F.col("spot")).alias("distance_pct"))


def asof_latest(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                value: str) -> DataFrame:
    """For each left row, the latest right ``value`` at or before its time, per key.

    Both sides go on one timeline per key and a running ``last`` picks the
    value, so no left row is ever paired with more than one right row.
    """
    l_cols = left.columns
    lt = left.select(*l_cols, F.col(left_time).alias("_time"), F.lit(1).alias("_side"),
                     F.lit(None).cast(right.schema[value].dataType).alias("_value"))
    rt = right.select(
        *[F.col(key) if c == key else F.lit(None).cast(left.schema[c].dataType).alias(c) for c in l_cols],
        F.col(right_time).alias("_time"), F.lit(0).alias("_side"), F.col(value).alias("_value"),
    )
    w = Window.partitionBy(key).orderBy("_time", "_side").rowsBetween(Window.unboundedPreceding, 0)
    u = lt.unionByName(rt).select("*", F.last("_value", ignorenulls=True).over(w).alias(f"asof_{value}"))
    return u.filter(F.col("_side") == 1).drop("_time", "_side", "_value")


def otm_ladder(alerts: DataFrame, chain: DataFrame) -> DataFrame:
    """Ordered out-of-the-money contracts for each (strategy, symbol, date) alert.

    ``alerts`` has strategy, symbol, date, close and side. The chain is the
    symbol's latest listing at or before the alert date; calls above the close
    ascending, puts below it descending, re-dated to the two-week then the
    one-week expiry, without the ``O:`` prefix.
    """
    listing_dates = chain.select("symbol", "as_of").distinct()
    a = asof_latest(alerts, listing_dates, "symbol", "date", "as_of", "as_of")
    strikes = chain.select("symbol", F.col("as_of").alias("asof_as_of"), F.col("option_type").alias("side"),
                           "strike").distinct()
    j = a.join(strikes, ["symbol", "asof_as_of", "side"], "left")
    otm = F.when(((F.col("side") == "call") & (F.col("strike") > F.col("close")))
                 | ((F.col("side") == "put") & (F.col("strike") < F.col("close"))), F.col("strike"))
    g = j.groupBy("strategy", "symbol", "date", "close", "side").agg(F.array_sort(F.collect_set(otm)).alias("ks"))
    ordered = F.when(F.col("side") == "put", F.reverse("ks")).otherwise(F.col("ks"))
    one_week, two_week = X.ladder_expiries("date")
    letter = TK.side_letter("side")

    def dated(exp: Column) -> Column:
        return F.transform(ordered, lambda k: TK.encode_ticker(F.col("symbol"), exp, letter, k, prefix=False))

    return g.select("strategy", "symbol", "date", "close",
                    F.concat(dated(two_week), dated(one_week)).alias("contracts"))


def contract_returns(ladder: DataFrame, option_bars: DataFrame) -> DataFrame:
    """What every contract listed for an alert returned over the next one and three weekdays.

    ``ladder`` has strategy, symbol, date and contracts. Returns are relative to the
    open of the first bar after the alert's date; a contract without a trade in the
    three weekdays keeps its row, with 0 bars. Each listing looks up its own few
    days, so bars are joined by contract and day and never by a range. Of bars
    delivered twice for one hour the one with the larger volume, then close, counts.
    """
    listed = ladder.select("strategy", "symbol", "date", F.explode("contracts").alias("contract")).distinct()
    key = ["symbol", "date", "contract"]
    days = F.sequence(F.date_add("date", 1), clock.add_weekdays("date", 3))
    wanted = listed.select(*key).distinct().select("*", F.explode(days).alias("day"))
    bars = option_bars.select(
        F.col("underlying").alias("symbol"), F.regexp_replace("ticker", "^O:", "").alias("contract"),
        F.to_date(clock.epoch_ms_to_local("t")).alias("day"), "t", F.struct("v", "c", "o", "h", "l").alias("bar"))
    hours = wanted.join(bars, ["symbol", "contract", "day"]).groupBy(*key, "day", "t").agg(F.max("bar").alias("bar"))
    hours = hours.withColumn("soon", F.col("day") <= clock.add_weekdays("date", 1))
    spans = {"one": F.col("soon"), "three": F.lit(True)}
    sums = [F.count(F.lit(1)).alias("bars"), F.min_by("bar.o", "t").alias("entry_price")]
    for name, inside in spans.items():
        sums += [F.max(F.when(inside, F.col("bar.h"))).alias(f"{name}_max"), F.min(F.when(inside, F.col("bar.l"))).alias(f"{name}_min"),
                 F.max_by("bar.c", F.when(inside, F.col("t"))).alias(f"{name}_pct")]
    traded = hours.groupBy(*key).agg(*sums)
    returns = [ratio_change(F.col(f"{name}_{part}"), F.col("entry_price")).alias(f"{name}_{part}")
               for name in spans for part in ("max", "min", "pct")]
    return listed.join(traded, key, "left").select(
        "strategy", *key, F.coalesce("bars", F.lit(0)).cast("bigint").alias("bars"), "entry_price", *returns)
