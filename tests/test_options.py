"""Option snapshots, put/call ratios, strike grids, ladders and the incremental backfill."""

from __future__ import annotations

import datetime as dt
import os
import statistics

import pytest
from pyspark.sql import functions as F

from tickwise.operators import bars as B
from tickwise.operators import options as O
from tickwise.operators import pcr as P
from tickwise.plans import options as option_jobs
from tickwise.sources.tables import SCHEMAS

# 2024-06-18 is a Tuesday; 10:00 New York time is 14:00 UTC in June.
TEN = int(dt.datetime(2024, 6, 18, 14, 0, tzinfo=dt.timezone.utc).timestamp() * 1000)
HOUR = 3600 * 1000
CALL = "O:AAA240621C00100000"
PUT = "O:AAA240621P00100000"


def option_rows(spark, rows):
    df = spark.createDataFrame(rows, SCHEMAS["option_bars"])
    return O.option_bar_rows(df)


def bar(ticker, t, v, h=1.0, l=1.0):
    return ("AAA", ticker, t, 1.0, h, l, 1.0, float(v), 1.0, 1)


def test_hourly_and_daily_put_call_ratio(spark):
    rows = option_rows(spark, [bar(CALL, TEN, 10), bar(CALL, TEN + HOUR, 20), bar(PUT, TEN, 5),
                               bar(PUT, TEN, 5)])
    snaps = O.cumulative_snapshots(rows)
    hist = {r.hour: r for r in P.pcr_history(snaps).collect()}
    assert hist[10].PCR_H == pytest.approx(0.5)
    assert hist[11].PCR_H == pytest.approx(5 / 30)
    assert hist[11].PCR_D == pytest.approx(10 / 40)
    assert set(hist) == {10, 11, 12, 13, 14, 15}


def test_more_option_bars_are_sorted_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(B, "TASK_ROWS", 4)
    rows = [bar(f"O:AAA240621C{i:08d}", TEN + h * HOUR, 1) for i in range(50) for h in (0, 0, 1)]
    few, many = option_rows(spark, rows[:30]), option_rows(spark, rows)
    assert many.count() == 100
    # 150 bars, four to a task; up to the session's number of tasks Spark decides.
    assert "hashpartitioning(ticker" in (plan := many._jdf.queryExecution().executedPlan().toString()) and ", 38)" in plan
    assert ", 8)" in few._jdf.queryExecution().executedPlan().toString()


def test_cumulative_snapshot_hours(spark):
    rows = option_rows(spark, [bar(CALL, TEN - HOUR, 3, h=2.0, l=0.5), bar(CALL, TEN + 2 * HOUR, 4, h=3.0, l=1.0)])
    snaps = {r.hour: r for r in O.cumulative_snapshots(rows).collect()}
    assert sorted(snaps) == [10, 11, 12, 13, 14, 15]
    assert snaps[10].volume == 3 and snaps[11].volume == 3 and snaps[12].volume == 7 and snaps[15].volume == 7
    assert snaps[12].high == 3.0 and snaps[12].low == 0.5
    assert all(r.option_type == "call" for r in snaps.values())


def test_option_rows_are_held_once(spark):
    """Repeats and snapshots share one sort; no table of rows or groups is built beside it."""
    a, b = bar(CALL, TEN, 10), bar(CALL, TEN, 7)
    snaps = O.cumulative_snapshots(option_rows(spark, [a, b, a, bar(CALL, None, 1)]))
    assert {r.volume for r in snaps.collect()} == {17.0}
    plan = snaps._jdf.queryExecution().sparkPlan().toString() + snaps._jdf.queryExecution().executedPlan().initialPlan().toString()
    assert "Aggregate" not in plan and plan.count("Sort [") == 1


def test_contract_grid_of_one_symbol_is_spread_over_tasks(spark):
    bars = spark.createDataFrame([("AAA", dt.date(2024, 4, d), 100.0) for d in range(1, 27)], "symbol string, date date, c double")
    daily = bars.groupBy("symbol", "date").agg(F.max("c").alias("c"))
    grid = O.contract_grid(daily.coalesce(1), spark.createDataFrame([], SCHEMAS["holidays"]))
    assert grid.select(F.spark_partition_id().alias("task")).distinct().count() > 4


def test_contract_grid_band(spark):
    daily = spark.createDataFrame([("AAA", dt.date(2024, 4, 15), 100.0)], "symbol string, date date, c double")
    holidays = spark.createDataFrame([], SCHEMAS["holidays"])
    grid = O.contract_grid(daily, holidays, band=0.30, rule="three_fridays")
    strikes = sorted({r.strike for r in grid.collect()})
    assert len(strikes) == 120 and strikes[0] == 70.0 and strikes[-1] == 129.5
    assert grid.count() == 120 * 3 * 2
    assert grid.filter(F.col("strike") == 70.0).first().ticker.startswith("O:AAA2404")
    hol = spark.createDataFrame([(dt.date(2024, 4, 15), "x")], SCHEMAS["holidays"])
    assert O.contract_grid(daily, hol).count() == 0


def test_otm_ladder(spark):
    alerts = spark.createDataFrame(
        [("S1", "AAA", dt.date(2024, 4, 17), 100.0, "call"), ("S2", "AAA", dt.date(2024, 4, 17), 100.0, "put"),
         ("S1", "BBB", dt.date(2024, 4, 17), 50.0, "call")],
        "strategy string, symbol string, date date, close double, side string")
    chain = spark.createDataFrame(
        [(dt.date(2024, 4, 10), "AAA", dt.date(2024, 4, 19), "call", "x", 95.0),
         (dt.date(2024, 4, 16), "AAA", dt.date(2024, 4, 19), "call", "x", 105.0),
         (dt.date(2024, 4, 16), "AAA", dt.date(2024, 4, 19), "call", "x", 102.5),
         (dt.date(2024, 4, 16), "AAA", dt.date(2024, 4, 19), "call", "x", 102.5),
         (dt.date(2024, 4, 16), "AAA", dt.date(2024, 4, 19), "put", "x", 97.0),
         (dt.date(2024, 4, 16), "AAA", dt.date(2024, 4, 19), "put", "x", 90.0),
         (dt.date(2024, 4, 18), "AAA", dt.date(2024, 4, 19), "call", "x", 101.0)],
        SCHEMAS["listed_chain"])
    got = {(r.strategy, r.symbol): r.contracts for r in O.otm_ladder(alerts, chain).collect()}
    # Wednesday 2024-04-17: one-week expiry Friday 04-19, two-week expiry Friday 04-26.
    assert got[("S1", "AAA")] == ["AAA240426C00102500", "AAA240426C00105000",
                                  "AAA240419C00102500", "AAA240419C00105000"]
    assert got[("S2", "AAA")] == ["AAA240426P00097000", "AAA240426P00090000",
                                  "AAA240419P00097000", "AAA240419P00090000"]
    assert got[("S1", "BBB")] == []


def test_backfill_builds_only_missing_days(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "odd")
    store = os.path.join(scratch_dir, "snapshots")
    first = option_jobs.run_option_snapshot_backfill(spark, base, store)
    assert first > 0
    assert option_jobs.snapshot_gaps(spark, base, store).count() == 0
    assert option_jobs.option_snapshot_backfill(spark, base, store).count() == 0
    again = option_jobs.run_option_snapshot_backfill(spark, base, store)
    assert first == spark.read.parquet(store).count() and again == 0
    stored = spark.read.parquet(store)
    full = option_jobs.option_snapshot_backfill(spark, base)
    cols = ["underlying", "date", "hour", "ticker", "option_type", "high", "low", "volume"]
    assert stored.select(*cols).exceptAll(full.select(*cols)).count() == 0
    assert full.select(*cols).exceptAll(stored.select(*cols)).count() == 0


def test_attach_market_pcr_takes_last_completed_hour(spark):
    alerts = spark.createDataFrame([("A", dt.date(2024, 6, 18), 10, 0), ("A", dt.date(2024, 6, 18), 12, 30),
                                    ("A", dt.date(2024, 6, 19), 11, 0)],
                                   "symbol string, date date, hour int, minute int")
    market = spark.createDataFrame([(dt.date(2024, 6, 18), 10, 1.0), (dt.date(2024, 6, 18), 11, 2.0),
                                    (dt.date(2024, 6, 18), 13, 3.0)], "date date, hour int, PCR_H double")
    got = {(r.date, r.hour): r.PCR_H for r in P.attach_market_pcr(alerts, market, ("PCR_H",)).collect()}
    assert got == {(dt.date(2024, 6, 18), 10): None, (dt.date(2024, 6, 18), 12): 2.0,
                   (dt.date(2024, 6, 19), 11): None}


def test_market_pcr_features(spark):
    """Against a plain recomputation on made-up snapshots with a day that has no puts."""
    rows, volume = [], {}
    for i in range(14):
        day = dt.date(2024, 6, 3) + dt.timedelta(days=i)
        for hour in (10, 11, 12):
            put, call = (None if i == 1 else 10.0 + (i * 7 + hour * 3) % 11), 20.0 + (i * 5 + hour) % 13
            volume[day, hour] = put, call
            rows += [("Q", day, hour, f"O:Q240920{s}00010000", k, 1.0, 1.0, v)
                     for s, k, v in (("P", "put", put), ("C", "call", call)) if v is not None]
    got = {(r.date, r.hour): r for r in P.market_pcr_features(spark.createDataFrame(
        rows, "underlying string, date date, hour int, ticker string, option_type string, high double, low double, volume double")).collect()}
    assert len(got) == 42 and len(next(iter(got.values()))) == 26
    days = sorted({d for d, _ in volume})

    def pcr(day, upto):
        held = [volume[day, h] for h in (10, 11, 12) if h <= upto]
        return None if held[0][0] is None else sum(p for p, _ in held) / sum(c for _, c in held)

    last, r = days[13], got[days[13], 11]
    series = [pcr(d, 12) for d in days[4:13]] + [pcr(last, 11)]
    changes = [b / a - 1 for a, b in zip([pcr(days[3], 12), *series], series)]
    assert r.PCR_D == pytest.approx(series[-1]) and r.PCR_D_change == pytest.approx(changes[-1])
    assert r.PCR_D_change5 == pytest.approx(series[-1] / series[-6] - 1)
    assert r.PCR_D_10MA == pytest.approx(sum(series) / 10)
    assert r.PCR_D_change_10std == pytest.approx(statistics.stdev(changes))
    hours = [volume[d, h][0] / volume[d, h][1] for d in days[2:] for h in (10, 11, 12)][:-1]
    assert r.PCR_H_10MA_diff == pytest.approx(hours[-1] / (sum(hours[-10:]) / 10) - 1)
    assert r.PCR_H_change8 == pytest.approx(hours[-1] / hours[-9] - 1)
    assert got[days[1], 11].PCR_D is None and got[days[1], 11].total_volume_H is None
    assert got[days[10], 12].PCR_D_10MA is None  # the day without puts is among the ten
