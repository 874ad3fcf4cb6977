"""Threshold and top-k alert screens.

``cd_vol`` is the day's close change divided by its 5-day mean absolute
change, both rounded to 6 places first and the ratio to 3 (half to even).
Gainers exceed +0.36, losers fall below -0.21, and a volume surge is a 14-bar
over 56-bar mean volume ratio above 1.078. A row may match two screens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions import clock
from tickwise.functions import rolling as R
from tickwise.functions.numeric import div, ratio_change, rnd
from tickwise.operators.bars import partial_day_rows, slot_states
from tickwise.operators.indicators import by_date
from tickwise.operators.quantiles import exact_quantiles, tenth_edges

GAINER_THRESHOLD = 0.36
LOSER_THRESHOLD = -0.21
VOLUME_THRESHOLD = 0.078
MOVE_THRESHOLD = 0.025
MIN_HISTORY_BARS = 100
HISTORY_DAYS = 112


def cd_vol(change: Column, vol: Column) -> Column:
    return rnd(div(rnd(change, 6), rnd(vol, 6)), 3)


def alert_types(cdv: Column, vdiff: Column | None = None) -> Column:
    """array<string> of the screens a row passes (possibly empty)."""
    parts = [
        F.when(cdv > GAINER_THRESHOLD, F.lit("cdvol_gainers")),
        F.when(cdv < LOSER_THRESHOLD, F.lit("cdvol_losers")),
    ]
    if vdiff is not None:
        parts.append(F.when(vdiff > VOLUME_THRESHOLD, F.lit("volume_diff")))
    return F.array_compact(F.array(*parts))


def vol_adjusted_movers(daily: DataFrame) -> DataFrame:
    """Volatility-adjusted gainers and losers on closed days."""
    w = by_date()
    a = daily.select("symbol", "date", "c", R.pct("c", 1, w).alias("price_change_D"))
    b = a.select("*", R.ma(F.abs("price_change_D"), 5, w).alias("return_vol_5D"))
    c = b.select("*", cd_vol(F.col("price_change_D"), F.col("return_vol_5D")).alias("cd_vol"))
    out = c.select("*", F.explode(alert_types(F.col("cd_vol"))).alias("alert_type"))
    return out.select("symbol", "date", "alert_type", F.col("c").alias("close"),
                      "price_change_D", "return_vol_5D", "cd_vol")


def daily_carry(daily: DataFrame) -> DataFrame:
    """Per closed day: previous close and the |change| sums of the 4 and 9 preceding days.

    A slot on date D folds D's partial close into these carries, which gives
    trailing means that include the partial day without recomputing history.
    """
    w = by_date()
    pc = R.pct("c", 1, w)
    a = daily.select("symbol", "date", "c", F.lag("c").over(w).alias("prev_c"), F.abs(pc).alias("apc"))
    carry = []
    for n in (4, 9):
        frame = w.rowsBetween(-n, -1)
        carry += [F.sum("apc").over(frame).alias(f"apc_sum{n}"), F.count("apc").over(frame).alias(f"apc_n{n}")]
    return a.select("symbol", "date", "prev_c", *carry)


def slot_alert_inputs(session: DataFrame, daily: DataFrame) -> DataFrame:
    """Per (symbol, date, slot): alert price, partial-day change, cd_vol and volume ratio.

    Everything is as of the slot: the slot's day uses bars ending by it, earlier
    days are closed, and the volume means cover the last 14 and 56 bars ending
    by the slot. A row also needs 100 bars in the 112 days before the slot.
    """
    w = Window.partitionBy("symbol").orderBy("t")
    bar_feats = session.select(
        "symbol", "t",
        R.ma("v", 14, w).alias("volume_14MA"),
        R.ma("v", 56, w).alias("volume_56MA"),
    )
    slots = slot_states(session)
    history = _history_counts(session, slots)
    s = (slots.join(bar_feats, ["symbol", "t"])
         .join(daily_carry(daily), ["symbol", "date"])
         .join(history, ["symbol", "date", "hour", "minute"]))
    pc = ratio_change(F.col("alert_price"), F.col("prev_c"))
    rv5 = F.when((F.col("apc_n4") == 4) & pc.isNotNull(), (F.col("apc_sum4") + F.abs(pc)) / 5.0)
    rv10 = F.when((F.col("apc_n9") == 9) & pc.isNotNull(), (F.col("apc_sum9") + F.abs(pc)) / 10.0)
    return s.select(
        "symbol", "date", "hour", "minute", "slot_ts", "t", "alert_price",
        pc.alias("price_change_D"), rv5.alias("return_vol_5D"), rv10.alias("return_vol_10D"),
        cd_vol(pc, rv5).alias("cd_vol"),
        div(F.col("volume_14MA"), F.col("volume_56MA")).alias("_r"),
        "history_bars",
    ).select("*", (F.col("_r") - 1.0).alias("volume_14_56MA_diff")).drop("_r")


def _history_counts(session: DataFrame, slots: DataFrame) -> DataFrame:
    """Bars starting in [slot - 112 days, slot - 30 min] for every slot row.

    Slots and bars are put on one per-symbol timeline and counted with a range
    frame, so the count is exact even across missing bars and days.
    """
    secs = clock.wall_seconds
    bars = session.select("symbol", secs(F.col("ts")).alias("tsec"), F.lit(1).alias("is_bar"),
                          F.lit(None).cast("date").alias("date"), F.lit(None).cast("int").alias("hour"),
                          F.lit(None).cast("int").alias("minute"))
    marks = slots.select("symbol", secs(F.col("slot_ts")).alias("tsec"), F.lit(None).cast("int").alias("is_bar"),
                         "date", "hour", "minute")
    w = Window.partitionBy("symbol").orderBy("tsec").rangeBetween(-HISTORY_DAYS * 86400, -30 * 60)
    both = bars.unionByName(marks)
    counted = both.select("*", F.count("is_bar").over(w).alias("history_bars"))
    return counted.filter(F.col("is_bar").isNull()).select("symbol", "date", "hour", "minute", "history_bars")


def slot_alerts(inputs: DataFrame, min_history: int = MIN_HISTORY_BARS) -> DataFrame:
    """Explode slot inputs into one row per passed screen."""
    ok = inputs.filter(F.col("history_bars") >= min_history)
    types = alert_types(F.col("cd_vol"), F.col("volume_14_56MA_diff"))
    return ok.select("*", F.explode(types).alias("alert_type"))


def universe_alerts(alerts: DataFrame, members: DataFrame) -> DataFrame:
    """Alerts per universe: members are (universe, symbol), already cleaned."""
    out = alerts.join(members.select("universe", "symbol"), "symbol")
    return out.select("universe", "alert_type", "symbol", "date", "hour", "minute", "alert_price",
                      "cd_vol", "volume_14_56MA_diff")


def move_screens(rows: DataFrame) -> DataFrame:
    """'gt' / 'lt' screens at +-2.5% partial-day change, plus 'all_alerts' for every row."""
    cd = F.col("close_diff")
    screens = F.array_compact(F.array(
        F.lit("all_alerts"),
        F.when(cd > MOVE_THRESHOLD, F.lit("gt")),
        F.when(cd < -MOVE_THRESHOLD, F.lit("lt")),
    ))
    return rows.select(F.explode(screens).alias("screen"), "symbol", "date", "hour", "close_diff")


def volume_pace_columns(hour: Column, v: Column, prev_v: Column, row_no: Column) -> list[Column]:
    """adjusted_volume = 7 v / |9 - H|; v_diff_pct = (v / |9 - H|) / (prev v / 7) - 1."""
    k = F.abs(F.lit(9) - hour).cast("double")
    valid = row_no > 2
    adjusted = F.when(valid, div(F.lit(7.0) * v, k))
    vdiff = F.when(valid, div(div(v, k), prev_v / 7.0) - 1.0)
    return [adjusted.alias("adjusted_volume"), vdiff.alias("v_diff_pct")]


def volume_pace(series: DataFrame, hour: int) -> DataFrame:
    """Volume pace on a (partial-day) daily series computed at ``hour``."""
    w = by_date()
    a = series.select("symbol", "date", "v", F.lag("v").over(w).alias("prev_v"),
                      F.row_number().over(w).alias("row_no"))
    return a.select("symbol", "date", F.lit(hour).alias("hour"), "v",
                    *volume_pace_columns(F.lit(hour), F.col("v"), F.col("prev_v"), F.col("row_no")))


def top_movers_per_slot(hourly: DataFrame, daily: DataFrame, k: int = 50) -> DataFrame:
    """Top and bottom k symbols per (date, hour) by partial change, volume and volume pace."""
    rows = partial_day_rows(hourly, daily)
    rows = rows.select("date", "hour", "symbol", "close_diff", "v",
                       *volume_pace_columns(F.col("hour"), F.col("v"), F.col("prev_v"), F.col("row_no")))
    lists = F.array(
        F.struct(F.lit("gainers").alias("list"), F.col("close_diff").alias("value"), F.lit(True).alias("desc")),
        F.struct(F.lit("losers").alias("list"), F.col("close_diff").alias("value"), F.lit(False).alias("desc")),
        F.struct(F.lit("most_actives").alias("list"), F.col("v").alias("value"), F.lit(True).alias("desc")),
        F.struct(F.lit("vdiff_gain").alias("list"), F.col("v_diff_pct").alias("value"), F.lit(True).alias("desc")),
        F.struct(F.lit("vdiff_loss").alias("list"), F.col("v_diff_pct").alias("value"), F.lit(False).alias("desc")),
    )
    long = rows.select("date", "hour", "symbol", F.inline(lists)).filter(F.col("value").isNotNull())
    key = F.when(F.col("desc"), -F.col("value")).otherwise(F.col("value"))
    w = Window.partitionBy("date", "hour", "list").orderBy(key, "symbol")
    ranked = long.select("date", "hour", "list", F.row_number().over(w).alias("rank"), "symbol", "value")
    return ranked.filter(F.col("rank") <= k)


def forward_labels(session: DataFrame) -> DataFrame:
    """Best, worst and final return after every slot over four horizons.

    twoH / fourH are the first 4 / 8 bars starting at or after the slot (across
    nights); one / three are the bars dated up to D + 1 / D + 3 weekdays.
    Bar horizons are forward row frames; day horizons combine the rest of day
    D (a forward frame within the day) with forward range frames over a weekday
    number on the daily series, so no bar is paired with any other explicitly.
    """
    wt = Window.partitionBy("symbol").orderBy("t")
    wd = Window.partitionBy("symbol", "date").orderBy("t")
    rest = wd.rowsBetween(1, Window.unboundedFollowing)
    cols = [F.lead("o", 1).over(wt).alias("o_first")]
    for name, n in (("twoH", 4), ("fourH", 8)):
        f = wt.rowsBetween(1, n)
        cols += [F.max("h").over(f).alias(f"{name}_h"), F.min("l").over(f).alias(f"{name}_l"),
                 F.last("c").over(f).alias(f"{name}_c"), F.count(F.lit(1)).over(f).alias(f"{name}_n")]
    cols += [F.max("h").over(rest).alias("rest_h"), F.min("l").over(rest).alias("rest_l"),
             F.last("c").over(rest).alias("rest_c")]
    bar_fwd = session.select("symbol", "date", "t", *cols)

    daily = session.groupBy("symbol", "date").agg(
        F.max("h").alias("h"), F.min("l").alias("l"), F.max_by("c", "t").alias("c"))
    wdn = Window.partitionBy("symbol").orderBy("wdn")
    day_cols = []
    for name, n in (("one", 1), ("three", 3)):
        f = wdn.rangeBetween(1, n)
        day_cols += [F.max("h").over(f).alias(f"{name}_dh"), F.min("l").over(f).alias(f"{name}_dl"),
                     F.last("c").over(f).alias(f"{name}_dc")]
    day_fwd = (daily.select("symbol", "date", "h", "l", "c", clock.weekday_number("date").alias("wdn"))
               .select("symbol", "date", *day_cols))

    slots = slot_states(session)
    j = slots.join(bar_fwd, ["symbol", "date", "t"]).join(day_fwd, ["symbol", "date"])
    o = F.col("o_first")
    ap = F.col("alert_price")
    out = [F.col(c) for c in ("symbol", "date", "hour", "minute", "alert_price")]
    for name in ("twoH", "fourH"):
        out += [ratio_change(F.col(f"{name}_h"), o).alias(f"{name}_max"),
                ratio_change(F.col(f"{name}_l"), o).alias(f"{name}_min"),
                ratio_change(F.col(f"{name}_c"), ap).alias(f"{name}_pct")]
    for name in ("one", "three"):
        hh = F.greatest(F.col("rest_h"), F.col(f"{name}_dh"))
        ll = F.least(F.col("rest_l"), F.col(f"{name}_dl"))
        cc = F.coalesce(F.col(f"{name}_dc"), F.col("rest_c"))
        out += [ratio_change(hh, o).alias(f"{name}_max"), ratio_change(ll, o).alias(f"{name}_min"),
                ratio_change(cc, ap).alias(f"{name}_pct")]
    out.append((F.col("twoH_n") >= 4).alias("complete"))
    return j.select(*out)


def two_hour_ends(session: DataFrame) -> DataFrame:
    """The date of the last of the four bars after every slot; null where no bar follows."""
    after = Window.partitionBy("symbol").orderBy("t").rowsBetween(1, 4)
    ends = session.select("symbol", "date", "t", F.last("date").over(after).alias("twoH_end"))
    return slot_states(session).join(ends, ["symbol", "date", "t"]).select("symbol", "date", "hour", "minute", "twoH_end")


def outcomes_by_level(labelled: DataFrame) -> DataFrame:
    """Forward returns by tenth of each screening measure: (measure, bucket, count, low, high, mean labels, up_share).

    Equal values share a bucket, so some buckets may be absent. Rows without a
    value of a measure are left out of it.
    """
    measures = {
        "volume_14_56MA_diff": F.col("volume_14_56MA_diff"), "return_vol_8H": F.col("return_vol_8H"),
        "cd_vol": rnd(div("price_change_D", "return_vol_5D"), 3), "vol_ratio": rnd(div("return_vol_8H", "return_vol_5D"), 3)}
    labels = ["twoH_pct", "one_pct", "three_pct"]
    values = F.array(*[F.struct(F.lit(name).alias("measure"), x.cast("double").alias("x")) for name, x in measures.items()])
    # Read twice, for the edges and for the outcomes: the feature rows behind it are computed once.
    rows = labelled.select(*labels, F.inline(values)).filter("x IS NOT NULL").checkpoint(eager=True)
    level = rows.join(tenth_edges(rows, ["measure"], "x"), "measure").withColumn(
        "bucket", F.size(F.filter("edges", lambda e: e < F.col("x"))) + 1)
    return level.groupBy("measure", "bucket").agg(
        F.count("x").alias("count"), F.min("x").alias("low"), F.max("x").alias("high"),
        *[F.avg(name).alias(f"mean_{name}") for name in labels],
        (F.count_if(F.col("one_pct") > 0) / F.count("x")).alias("up_share"))


DESCRIBED = (0.1, 0.3, 0.4, 0.5, 0.6, 0.7, 0.9)


def describe_measures(labelled: DataFrame, members: DataFrame) -> DataFrame:
    """Distribution of volatility ratios and screening measures: overall, by hour and by universe.

    A row counts in every universe of ``members`` (distinct universe, symbol) that
    lists its symbol. Quantiles are interpolated between the ordered values; a
    measure without values has count 0.
    """
    measures = {
        "return_vol_8H": F.col("return_vol_8H"), "range_volatility": F.col("range_volatility"),
        "volume_14_56MA_diff": F.col("volume_14_56MA_diff"),
        "hour_vol_8hour_diff": ratio_change(F.abs("price_change_H"), "return_vol_8H"),
        "cd_vol": rnd(div("price_change_D", "return_vol_5D"), 3), "vol_ratio": rnd(div("return_vol_8H", "return_vol_5D"), 3)}
    # Read once for each grouping and again for the quantiles: the feature rows behind it are computed once.
    rows = labelled.select("symbol", "hour", *[x.cast("double").alias(f"_{name}") for name, x in measures.items()]).checkpoint(eager=True)
    values = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(f"_{name}").alias("x")) for name in measures])
    everywhere = F.array(F.struct(F.lit("all").alias("grouping"), F.lit("all").alias("group")),
                         F.struct(F.lit("hour").alias("grouping"), F.col("hour").cast("string").alias("group")))
    grouped = rows.select(F.inline(everywhere), values.alias("values")).union(
        rows.join(members, "symbol").select(F.lit("universe"), "universe", values))
    long = grouped.select("grouping", "group", F.inline("values"))
    keys = ["grouping", "group", "measure"]
    stats = long.groupBy(*keys).agg(F.count("x").alias("count"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
                                    F.min("x").alias("min"), F.max("x").alias("max"))
    places = [F.col(f"q_{i}").alias(f"p{round(q * 100)}") for i, q in enumerate(DESCRIBED)]
    return stats.join(exact_quantiles(long, keys, "x", DESCRIBED), keys, "left").select(
        *keys, "count", "mean", "std", "min", *places, "max")
