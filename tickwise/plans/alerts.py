"""Alert jobs: slot screens per universe, routing, targets, PCR enrichment, validation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tickwise import BENCHMARK_SYMBOL
from tickwise.functions import clock
from tickwise.operators import alerts as A
from tickwise.operators import bars as B
from tickwise.operators import options as O
from tickwise.operators import pcr as P
from tickwise.operators import quality as Q
from tickwise.operators import routing as RT
from tickwise.operators.features import relative_volatility
from tickwise.operators.indicators import garman_klass
from tickwise.operators.quantiles import exact_quantiles
from tickwise.operators.universes import members
from tickwise.plans.ingest import BAR_PAGE_INGEST_SQL
from tickwise.plans.options import PCR_HISTORY_SQL, market_pcr, market_pcr_features
from tickwise.plans.stock import (FORWARD_LABELS_SQL, GARMAN_KLASS_VOLATILITY_SQL, RELATIVE_VOLATILITY_SQL,
                                  SESSION_BARS_CTE, VOL_ADJUSTED_MOVERS_SQL, load_bars, load_session_bars)
from tickwise.sources import sinks
from tickwise.sources.pages import bar_page_ingest
from tickwise.sources.tables import read_table


class ValidationFailed(RuntimeError):
    """Raised after the validation report is written when any alert failed."""


def alert_datasets(spark: SparkSession, base_dir: str, universe: str | None = None) -> DataFrame:
    """Threshold alerts of every universe, or of one, at every slot; bars of other symbols are left out first."""
    listed = members(read_table(spark, base_dir, "universes"))
    listed = listed.filter(F.col("universe") == universe) if universe else listed
    session = load_session_bars(spark, base_dir, symbols=listed)
    return A.universe_alerts(A.slot_alerts(A.slot_alert_inputs(session, B.daily_bars(session))), listed)


def run_alert_datasets(spark: SparkSession, base_dir: str, out: str) -> None:
    """Write one partition per universe, alert type, date and slot; empty sets write nothing."""
    df = alert_datasets(spark, base_dir)
    sinks.write_partitioned(df, out, ["universe", "alert_type", "date", "hour", "minute"])


def alerts_with_pcr(spark: SparkSession, base_dir: str, universe: str = "trend",
                    benchmark: str = BENCHMARK_SYMBOL) -> DataFrame:
    alerts = alert_datasets(spark, base_dir, universe).select(
        "alert_type", "symbol", "date", "hour", "minute", "alert_price", "cd_vol")
    out = P.attach_market_pcr(alerts, market_pcr(spark, base_dir, benchmark))
    return out.select("alert_type", "symbol", "date", "hour", "minute", "alert_price", "cd_vol",
                      "PCR_H", "PCR_D", "PCR_HD_diff", "total_volume_H", "total_volume_D")


def alerts_with_pcr_features(spark: SparkSession, base_dir: str, universe: str = "trend",
                             benchmark: str = BENCHMARK_SYMBOL) -> DataFrame:
    """Gainer and loser alerts with the benchmark's fifteen put/call features of the last completed snapshot hour."""
    alerts = alert_datasets(spark, base_dir, universe).filter(
        F.col("alert_type").isin("cdvol_gainers", "cdvol_losers"))
    market = market_pcr_features(spark, base_dir).filter(F.col("underlying") == benchmark)
    keys = ["alert_type", "symbol", "date", "hour", "minute", "alert_price", "cd_vol"]
    return P.attach_market_pcr(alerts.select(*keys), market, P.ALERT_PCR_COLUMNS).select(*keys, *P.ALERT_PCR_COLUMNS)


def run_alerts_with_pcr_features(spark: SparkSession, base_dir: str, out: str) -> None:
    sinks.write_partitioned(alerts_with_pcr_features(spark, base_dir), out, ["alert_type", "date", "hour", "minute"])


def strategy_routing(spark: SparkSession, base_dir: str, universe: str = "trend") -> DataFrame:
    return RT.strategy_routing(alert_datasets(spark, base_dir, universe),
                               read_table(spark, base_dir, "strategies"))


def weekly_target_config(spark: SparkSession, base_dir: str) -> DataFrame:
    return RT.weekly_target_config(strategy_routing(spark, base_dir), read_table(spark, base_dir, "model_config"))


def alert_trade_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every routed alert came to: when to sell, how far the price moved its way, and the week's target."""
    routed = RT.with_weekly_target(strategy_routing(spark, base_dir), read_table(spark, base_dir, "model_config"))
    return RT.trade_outcomes(routed, trade_labels(spark, base_dir))


def trade_labels(spark: SparkSession, base_dir: str, universe: str = "trend") -> DataFrame:
    """Forward labels of the universe's symbols at every slot, with the date that the two-hour one ends on."""
    listed = members(read_table(spark, base_dir, "universes")).filter(F.col("universe") == universe)
    session = load_session_bars(spark, base_dir, symbols=listed)
    return A.forward_labels(session).join(A.two_hour_ends(session), ["symbol", "date", "hour", "minute"])


def latest_prediction_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return RT.latest_prediction_batch(strategy_routing(spark, base_dir))


def otm_contract_ladder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered out-of-the-money contracts for closed-day movers, per routed strategy."""
    daily = load_bars(spark, base_dir)[2]
    movers = A.vol_adjusted_movers(daily)
    s = read_table(spark, base_dir, "strategies").filter(F.col("enabled")).select("strategy", "alert_type", "side")
    alerts = movers.join(s, "alert_type").select("strategy", "symbol", "date", "close", "side")
    return O.otm_ladder(alerts, read_table(spark, base_dir, "listed_chain"))


def option_contract_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Returns of every out-of-the-money contract listed for a mover, at traded option prices."""
    return O.contract_returns(otm_contract_ladder(spark, base_dir), read_table(spark, base_dir, "option_bars"))


def labelled_alerts(spark: SparkSession, base_dir: str, universe: str = "backfill") -> DataFrame:
    labels = trade_labels(spark, base_dir, universe).drop("alert_price", "twoH_end")
    return alert_datasets(spark, base_dir, universe).join(labels, ["symbol", "date", "hour", "minute"], "left")


def alert_outcome_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per alert type and month: count, labelled count, 2-hour hit rate and mean forward returns."""
    r = labelled_alerts(spark, base_dir)
    hit = F.when(F.col("alert_type") == "cdvol_losers", F.col("twoH_pct") < 0).otherwise(F.col("twoH_pct") > 0)
    g = r.groupBy("alert_type", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count("twoH_pct").alias("labelled"),
        F.try_divide(F.count(F.when(hit, 1)).cast("double"), F.count("twoH_pct").cast("double")).alias("hit_rate_2h"),
        F.avg("twoH_pct").alias("mean_twoH_pct"), F.avg("one_pct").alias("mean_one_pct"),
        F.avg("three_pct").alias("mean_three_pct"),
    )
    return g


def feature_describe(spark: SparkSession, base_dir: str, metrics: tuple[str, ...] = ("cd_vol", "twoH_pct", "one_pct"),
                     ) -> DataFrame:
    """Count, mean, sample SD, min, quartiles and max of alert metrics by hour, weekday, year and overall."""
    r = labelled_alerts(spark, base_dir)
    groupings = F.array(
        F.struct(F.lit("hour").alias("grouping"), F.col("hour").cast("string").alias("group")),
        F.struct(F.lit("weekday").alias("grouping"), F.weekday("date").cast("string").alias("group")),
        F.struct(F.lit("year").alias("grouping"), F.year("date").cast("string").alias("group")),
        F.struct(F.lit("all").alias("grouping"), F.lit("all").alias("group")),
    )
    values = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("x")) for m in metrics])
    long = _describe_long(r, groupings, values)
    keys = ["alert_type", "grouping", "group", "metric"]
    stats = long.groupBy(*keys).agg(
        F.count("x").alias("count"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"), F.max("x").alias("max"))
    qs = exact_quantiles(long, keys, "x", (0.25, 0.5, 0.75))
    j = stats.join(qs, keys, "left")
    return j.select(*keys, "count", "mean", "std", "min", F.col("q_0").alias("p25"), F.col("q_1").alias("p50"),
                    F.col("q_2").alias("p75"), "max")


def _describe_long(r: DataFrame, groupings, values) -> DataFrame:
    a = r.select("alert_type", F.explode(groupings).alias("g"), values.alias("vals"))
    b = a.select("alert_type", "g.grouping", "g.group", F.explode("vals").alias("m"))
    return b.select("alert_type", "grouping", "group", F.col("m.metric").alias("metric"), F.col("m.x").alias("x"))


def alert_enrichment(spark: SparkSession, base_dir: str, universe: str = "backfill") -> DataFrame:
    """Previous-day volatility context on every alert, exactly one row per alert.

    Alert dates always have bars, so "the latest daily row before D" is the
    previous row of the daily series: a lag, then an equi-join.
    """
    daily = load_bars(spark, base_dir)[2]
    rv = relative_volatility(daily).select("symbol", "date", "ret_1_stddev50", "range_vol_5MA")
    gk = garman_klass(daily).select("symbol", "date", "gk_20")
    w = Window.partitionBy("symbol").orderBy("date")
    ctx = rv.join(gk, ["symbol", "date"]).select(
        "symbol", "date", *[F.lag(c).over(w).alias(c) for c in ("ret_1_stddev50", "range_vol_5MA", "gk_20")])
    return alert_datasets(spark, base_dir, universe).join(ctx, ["symbol", "date"], "left").select(
        "alert_type", "symbol", "date", "hour", "minute", "cd_vol", "ret_1_stddev50", "range_vol_5MA", "gk_20")


def validate_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    five = bar_page_ingest(read_table(spark, base_dir, "bar_pages"))
    return Q.validate_alerts(alert_datasets(spark, base_dir), five)


def run_validation(spark: SparkSession, base_dir: str, out: str) -> dict[str, int]:
    """Write the validation report, counting PASS and FAIL on the way, and fail the run on any FAIL.

    Only what this run checked decides; reports of other dates stay in the table.
    """
    counts = Observation("validation")
    report = validate_alerts(spark, base_dir).observe(
        counts, *[F.count_if(F.col("validation") == verdict).alias(verdict) for verdict in ("PASS", "FAIL")])
    sinks.write_partitioned(report, out, ["date"])
    result = {verdict: int(counts.get[verdict]) for verdict in ("PASS", "FAIL")}
    if result["FAIL"] > 0:
        raise ValidationFailed(f"{result['FAIL']} alert prices failed validation ({result['PASS']} passed)")
    return result


ALERT_SET = ["universe", "alert_type", "date", "hour", "minute"]
REFRESH_DAYS = 28  # how far back bars count as new without a stored mark
MARK = "fetched_at timestamp"


def latest_fetch(spark: SparkSession, base_dir: str) -> dt.datetime | None:
    """When the last of the landed stock bars was fetched."""
    return read_table(spark, base_dir, "stock_bars").agg(F.max("fetched_at")).first()[0]


def _changed_sets(spark: SparkSession, base_dir: str, mark: dt.datetime | None, upto: dt.datetime | None) -> tuple[DataFrame, DataFrame]:
    """(changed sets, new alerts around them) between the bars fetched by ``mark`` and those fetched by ``upto``.

    An alert needs 100 bars within 112 days, and everything it is made of lies within
    these. So slots before the earliest new bar keep their alerts, and for the others it
    is enough to read that many days more. The old alerts are only computed for
    symbols with new bars.
    """
    listed = members(read_table(spark, base_dir, "universes"))
    landed = read_table(spark, base_dir, "stock_bars").filter(F.col("fetched_at") <= F.lit(upto))
    fresh = landed.filter(F.col("fetched_at") > F.lit(mark)) if mark is not None else landed
    fresh = fresh.join(listed.select("symbol").distinct(), "symbol", "left_semi")
    first_ms = fresh.agg(F.min("t")).first()[0]
    first = F.to_date(clock.epoch_ms_to_local(F.lit(first_ms).cast("bigint")))
    start = clock.local_to_epoch_ms(F.date_sub(first, A.HISTORY_DAYS).cast("timestamp_ntz"))
    landed = landed.filter(F.col("t") >= start)

    def alerts(bars: DataFrame) -> DataFrame:
        session = B.session_bars(bars)
        found = A.slot_alerts(A.slot_alert_inputs(session, B.daily_bars(session))).filter(F.col("date") >= first)
        return A.universe_alerts(found, listed)

    new = alerts(landed.join(listed.select("symbol").distinct(), "symbol", "left_semi")).checkpoint(eager=True)
    touched = fresh.select("symbol").distinct()
    old = alerts(landed.filter(F.col("fetched_at") <= F.lit(mark)).join(touched, "symbol", "left_semi"))
    values = ["alert_price", "cd_vol", "volume_14_56MA_diff"]
    side = lambda df, name: df.select(*ALERT_SET, "symbol", F.struct(*values).alias(name))
    both = side(new.join(touched, "symbol", "left_semi"), "new").join(side(old, "old"), [*ALERT_SET, "symbol"], "full")

    def moved(c: str) -> Column:
        a, b = F.col(f"new.{c}"), F.col(f"old.{c}")
        return F.coalesce(F.abs(a - b) > 1e-9 * F.greatest(F.abs(a), F.abs(b)), a.isNull() != b.isNull())

    there = F.col("new").isNotNull() & F.col("old").isNotNull()
    counts = {"added": F.col("old").isNull(), "removed": F.col("new").isNull(), "changed": there & (moved(values[0]) | moved(values[1]) | moved(values[2]))}
    sets = both.groupBy(*ALERT_SET).agg(*[F.count_if(c).alias(name) for name, c in counts.items()]).filter("added + removed + changed > 0")
    held = new.groupBy(*ALERT_SET).agg(F.count(F.lit(1)).alias("alerts"))
    return sets.join(held, ALERT_SET, "left").select(
        *ALERT_SET, F.coalesce("alerts", F.lit(0)).alias("alerts"), "added", "removed", "changed"), new


def alert_refresh(spark: SparkSession, base_dir: str, mark: dt.datetime | None = None) -> DataFrame:
    """The alert sets that bars fetched after ``mark`` change, and how.

    A set is all alerts of a universe, type and slot. Without ``mark``, the bars of the
    last 28 days count as new.
    """
    latest = latest_fetch(spark, base_dir)
    if mark is None and latest is not None:
        mark = latest - dt.timedelta(days=REFRESH_DAYS)
    return _changed_sets(spark, base_dir, mark, latest)[0]


def run_alert_refresh(spark: SparkSession, base_dir: str, out: str, marks: str) -> None:
    """Bring the alert sets stored by ``run_alert_datasets`` up to date, rewriting only those that change.

    ``marks`` is the folder that keeps the latest fetch time already worked in. It is
    written last: a run that stops before is repeated as a whole, with the same result.
    Without a mark all sets are written. A set that lost its last alert keeps an empty
    file in its partition.
    """
    latest = latest_fetch(spark, base_dir)
    mark = sinks.read_if_exists(spark, marks, MARK).agg(F.max("fetched_at")).first()[0]
    if mark is None:
        run_alert_datasets(spark, base_dir, out)
    else:
        sets, new = _changed_sets(spark, base_dir, mark, latest)
        sets = sets.checkpoint(eager=True)
        sinks.write_partitioned(new.join(sets.select(*ALERT_SET), ALERT_SET, "left_semi"), out, ALERT_SET)
        for gone in sets.filter("alerts = 0").select(*ALERT_SET).toLocalIterator():
            folder = "/".join(f"{c}={gone[c]}" for c in ALERT_SET)
            new.drop(*ALERT_SET).limit(0).coalesce(1).write.mode("overwrite").parquet(f"{out}/{folder}")
    spark.createDataFrame([(latest,)], MARK).coalesce(1).write.mode("overwrite").parquet(marks)


# The same results stated independently in SQL (DuckDB dialect) over the stored tables as views;
# tests compare the jobs above with these statements.
ALERT_DATASETS_SQL = f"""WITH {SESSION_BARS_CTE},
bars AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY t) AS k,
    CASE WHEN count(v) OVER w14 = 14 THEN avg(v) OVER w14 END AS m14,
    CASE WHEN count(v) OVER w56 = 56 THEN avg(v) OVER w56 END AS m56
  FROM session
  WINDOW w14 AS (PARTITION BY symbol ORDER BY t ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
    w56 AS (PARTITION BY symbol ORDER BY t ROWS BETWEEN 55 PRECEDING AND CURRENT ROW)
),
daily AS (
  SELECT symbol, date, arg_max(c, t) AS c FROM session GROUP BY symbol, date
),
carry AS (
  SELECT symbol, date, lag(c) OVER w AS prev_c,
    sum(abs(pc)) OVER p4 AS s4, count(pc) OVER p4 AS n4
  FROM (SELECT *, c / NULLIF(lag(c) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS pc FROM daily)
  WINDOW w AS (PARTITION BY symbol ORDER BY date), p4 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
),
slots AS (
  SELECT symbol, date, m, CAST(date AS TIMESTAMP) + to_minutes(CAST(m AS INTEGER)) AS slot_ts
  FROM (SELECT DISTINCT symbol, date, unnest(generate_series(600, 930, 30)) AS m FROM session)
),
state AS (
  SELECT s.*, b.c AS alert_price, b.k, b.m14, b.m56
  FROM slots s ASOF JOIN bars b ON s.symbol = b.symbol AND s.date = b.date AND s.slot_ts - INTERVAL 30 MINUTE >= b.ts
),
hist AS (
  SELECT st.*, coalesce(a.k, 0) - coalesce(z.k, 0) AS history_bars
  FROM state st
  ASOF LEFT JOIN bars a ON st.symbol = a.symbol AND st.slot_ts - INTERVAL 30 MINUTE >= a.ts
  ASOF LEFT JOIN bars z ON st.symbol = z.symbol AND st.slot_ts - INTERVAL 112 DAY > z.ts
),
scored AS (
  SELECT h.*, h.alert_price / NULLIF(c.prev_c, 0) - 1 AS pc, c.s4, c.n4 FROM hist h JOIN carry c USING (symbol, date)
),
screens AS (
  SELECT *, round_even(round_even(pc, 6) / NULLIF(round_even(CASE WHEN n4 = 4 AND pc IS NOT NULL
      THEN (s4 + abs(pc)) / 5 END, 6), 0), 3) AS cd_vol,
    m14 / NULLIF(m56, 0) - 1 AS volume_14_56MA_diff
  FROM scored WHERE history_bars >= 100
),
typed AS (
  SELECT *, unnest(list_filter([CASE WHEN cd_vol > 0.36 THEN 'cdvol_gainers' END,
    CASE WHEN cd_vol < -0.21 THEN 'cdvol_losers' END,
    CASE WHEN volume_14_56MA_diff > 0.078 THEN 'volume_diff' END], lambda x: x IS NOT NULL)) AS alert_type
  FROM screens
),
members AS (SELECT DISTINCT universe, upper(trim(symbol)) AS symbol FROM universes)
SELECT m.universe, t.alert_type, t.symbol, t.date, CAST(t.m // 60 AS INTEGER) AS hour, CAST(t.m % 60 AS INTEGER) AS minute,
  t.alert_price, t.cd_vol, t.volume_14_56MA_diff
FROM typed t JOIN members m USING (symbol)"""

STRATEGY_ROUTING_SQL = f"""WITH a AS ({ALERT_DATASETS_SQL})
SELECT s.strategy, a.symbol, a.date, a.hour, a.minute, a.alert_type, s.side, s.horizon, a.alert_price
FROM a JOIN strategies s ON s.alert_type = a.alert_type AND s.enabled WHERE a.universe = 'trend'"""

WEEKLY_TARGET_CONFIG_SQL = f"""WITH r AS ({STRATEGY_ROUTING_SQL}),
cfg AS (SELECT strategy, week, arg_min(target_value, config_id) AS target_value FROM model_config GROUP BY 1, 2)
SELECT r.strategy, r.symbol, r.date, r.hour, r.minute, CAST(r.date - CAST(isodow(r.date) - 1 AS INTEGER) AS DATE) AS week,
  cfg.target_value
FROM r LEFT JOIN cfg ON cfg.strategy = r.strategy AND cfg.week = CAST(r.date - CAST(isodow(r.date) - 1 AS INTEGER) AS DATE)"""

LATEST_PREDICTION_BATCH_SQL = f"""WITH r AS ({STRATEGY_ROUTING_SQL})
SELECT strategy, symbol, date, hour, minute, alert_price FROM r
QUALIFY (date, hour, minute) = max((date, hour, minute)) OVER (PARTITION BY strategy)"""

ALERTS_WITH_PCR_SQL = f"""WITH a AS ({ALERT_DATASETS_SQL}),
p AS ({PCR_HISTORY_SQL}),
m AS (SELECT * FROM p WHERE underlying = 'QIX'),
t AS (SELECT * FROM a WHERE universe = 'trend')
SELECT t.alert_type, t.symbol, t.date, t.hour, t.minute, t.alert_price, t.cd_vol,
  m.PCR_H, m.PCR_D, m.PCR_HD_diff, m.total_volume_H, m.total_volume_D
FROM t ASOF LEFT JOIN m ON t.date = m.date AND t.hour > m.hour"""

VALIDATE_ALERTS_SQL = f"""WITH a AS ({ALERT_DATASETS_SQL}),
five AS ({BAR_PAGE_INGEST_SQL}),
j AS (
  SELECT a.universe, a.alert_type, a.symbol, a.date, a.hour, a.alert_price, f.o AS validation_price
  FROM a LEFT JOIN five f ON f.symbol = a.symbol AND f.ts = CAST(a.date AS TIMESTAMP) + to_hours(a.hour)
  WHERE a.minute = 0
)
SELECT *, abs(validation_price - alert_price) / NULLIF(alert_price, 0) AS validation_pct,
  CASE WHEN abs(validation_price - alert_price) / NULLIF(alert_price, 0) < 0.01 THEN 'PASS' ELSE 'FAIL' END AS validation
FROM j"""

_BACKFILL_LABELLED = f"""a AS ({ALERT_DATASETS_SQL}),
f AS ({FORWARD_LABELS_SQL}),
r AS (
  SELECT a.*, f.twoH_pct, f.one_pct, f.three_pct FROM a LEFT JOIN f USING (symbol, date, hour, minute)
  WHERE a.universe = 'backfill'
)"""

ALERT_OUTCOME_SUMMARY_SQL = f"""WITH {_BACKFILL_LABELLED}
SELECT alert_type, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS alerts, count(twoH_pct) AS labelled,
  CAST(count(*) FILTER (WHERE CASE WHEN alert_type = 'cdvol_losers' THEN twoH_pct < 0 ELSE twoH_pct > 0 END) AS DOUBLE)
    / NULLIF(count(twoH_pct), 0) AS hit_rate_2h,
  avg(twoH_pct) AS mean_twoH_pct, avg(one_pct) AS mean_one_pct, avg(three_pct) AS mean_three_pct
FROM r GROUP BY 1, 2"""

FEATURE_DESCRIBE_SQL = f"""WITH {_BACKFILL_LABELLED},
g AS (
  SELECT alert_type, 'hour' AS grouping, CAST(hour AS VARCHAR) AS grp, cd_vol, twoH_pct, one_pct FROM r
  UNION ALL SELECT alert_type, 'weekday', CAST(isodow(date) - 1 AS VARCHAR), cd_vol, twoH_pct, one_pct FROM r
  UNION ALL SELECT alert_type, 'year', CAST(year(date) AS VARCHAR), cd_vol, twoH_pct, one_pct FROM r
  UNION ALL SELECT alert_type, 'all', 'all', cd_vol, twoH_pct, one_pct FROM r
),
long AS (
  SELECT alert_type, grouping, grp, 'cd_vol' AS metric, cd_vol AS x FROM g
  UNION ALL SELECT alert_type, grouping, grp, 'twoH_pct', twoH_pct FROM g
  UNION ALL SELECT alert_type, grouping, grp, 'one_pct', one_pct FROM g
)
SELECT alert_type, grouping, grp AS "group", metric, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std,
  min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM long GROUP BY 1, 2, 3, 4"""

ALERT_ENRICHMENT_SQL = f"""WITH a AS ({ALERT_DATASETS_SQL}),
rv AS ({RELATIVE_VOLATILITY_SQL}),
gk AS ({GARMAN_KLASS_VOLATILITY_SQL}),
ctx AS (
  SELECT rv.symbol, rv.date, lag(rv.ret_1_stddev50) OVER w AS ret_1_stddev50,
    lag(rv.range_vol_5MA) OVER w AS range_vol_5MA, lag(gk.gk_20) OVER w AS gk_20
  FROM rv JOIN gk USING (symbol, date) WINDOW w AS (PARTITION BY rv.symbol ORDER BY rv.date)
)
SELECT a.alert_type, a.symbol, a.date, a.hour, a.minute, a.cd_vol, ctx.ret_1_stddev50, ctx.range_vol_5MA, ctx.gk_20
FROM a LEFT JOIN ctx USING (symbol, date) WHERE a.universe = 'backfill'"""

OTM_CONTRACT_LADDER_SQL = f"""WITH mv AS ({VOL_ADJUSTED_MOVERS_SQL}),
a AS (
  SELECT s.strategy, m.symbol, m.date, m.close, s.side
  FROM mv m JOIN strategies s ON s.alert_type = m.alert_type AND s.enabled
),
listing AS (SELECT DISTINCT symbol, as_of FROM listed_chain),
a2 AS (SELECT a.*, l.as_of FROM a ASOF LEFT JOIN listing l ON l.symbol = a.symbol AND a.date >= l.as_of),
k AS (
  SELECT a2.strategy, a2.symbol, a2.date, a2.close, a2.side,
    list_sort(list(DISTINCT c.strike) FILTER (WHERE (a2.side = 'call' AND c.strike > a2.close)
                                            OR (a2.side = 'put' AND c.strike < a2.close))) AS ks
  FROM a2 LEFT JOIN listed_chain c ON c.symbol = a2.symbol AND c.as_of = a2.as_of AND c.option_type = a2.side
  GROUP BY 1, 2, 3, 4, 5
),
o AS (
  SELECT *, CASE WHEN side = 'put' THEN list_reverse(coalesce(ks, [])) ELSE coalesce(ks, []) END AS ordered,
    CAST(isodow(date) - 1 AS INTEGER) AS w, CASE WHEN side = 'call' THEN 'C' ELSE 'P' END AS letter
  FROM k
)
SELECT strategy, symbol, date, close,
  list_concat(
    list_transform(ordered, lambda x: symbol || strftime(date + CAST((11 - w) % 14 AS INTEGER), '%y%m%d') || letter
      || lpad(CAST(CAST(round(x * 1000) AS BIGINT) AS VARCHAR), 8, '0')),
    list_transform(ordered, lambda x: symbol || strftime(date + CAST((11 - w) % 7 AS INTEGER), '%y%m%d') || letter
      || lpad(CAST(CAST(round(x * 1000) AS BIGINT) AS VARCHAR), 8, '0'))) AS contracts
FROM o"""

OPTION_CONTRACT_RETURNS_SQL = f"""WITH ladder AS ({OTM_CONTRACT_LADDER_SQL}),
listed AS (SELECT DISTINCT strategy, symbol, date, unnest(contracts) AS contract FROM ladder),
ends AS (
  SELECT *, date + CASE WHEN isodow(date) = 5 THEN 3 ELSE 1 END AS one_end,
    date + CASE WHEN isodow(date) <= 2 THEN 3 ELSE 5 END AS three_end
  FROM listed
),
bars AS (
  SELECT *, CAST(timezone('America/New_York', to_timestamp(t / 1000)) AS DATE) AS day FROM option_bars
  QUALIFY row_number() OVER (PARTITION BY underlying, ticker, t ORDER BY v DESC, c DESC) = 1
),
w AS (
  SELECT e.strategy, e.symbol, e.date, e.contract, count(b.t) AS bars, arg_min(b.o, b.t) AS entry_price,
    max(b.h) FILTER (WHERE b.day <= e.one_end) AS h1, min(b.l) FILTER (WHERE b.day <= e.one_end) AS l1,
    arg_max(b.c, b.t) FILTER (WHERE b.day <= e.one_end) AS c1, max(b.h) AS h3, min(b.l) AS l3, arg_max(b.c, b.t) AS c3
  FROM ends e LEFT JOIN bars b
    ON b.underlying = e.symbol AND b.ticker = 'O:' || e.contract AND b.day > e.date AND b.day <= e.three_end
  GROUP BY ALL
)
SELECT strategy, symbol, date, contract, bars, entry_price,
  h1 / nullif(entry_price, 0) - 1 AS one_max, l1 / nullif(entry_price, 0) - 1 AS one_min,
  c1 / nullif(entry_price, 0) - 1 AS one_pct, h3 / nullif(entry_price, 0) - 1 AS three_max,
  l3 / nullif(entry_price, 0) - 1 AS three_min, c3 / nullif(entry_price, 0) - 1 AS three_pct
FROM w"""
