"""Column helpers: exchange clock, weekday arithmetic, tickers, rounding, expiry rules."""

from __future__ import annotations

import datetime as dt

from tickwise.functions import clock
from tickwise.functions import expiries as X
from tickwise.functions.numeric import rnd


def one(spark, expr, ddl="x int", row=(1,)):
    return spark.createDataFrame([row], ddl).select(expr.alias("r")).first()["r"]


def test_epoch_to_exchange_time_across_dst(spark):
    df = spark.createDataFrame([(1710163800000,), (1709908200000,), (1710163800999,)], "t long")
    got = [r.ts for r in df.select(clock.epoch_ms_to_local("t").alias("ts")).collect()]
    assert got == [dt.datetime(2024, 3, 11, 9, 30), dt.datetime(2024, 3, 8, 9, 30), dt.datetime(2024, 3, 11, 9, 30)]


def test_local_round_trip(spark):
    df = spark.createDataFrame([(1710163800000,), (1730469600000,)], "t long")
    back = df.select(clock.local_to_epoch_ms(clock.epoch_ms_to_local("t")).alias("b"), "t").collect()
    assert all(r.b == r.t for r in back)


def test_add_weekdays_and_mondays(spark):
    ddl = "d date"
    assert one(spark, clock.add_weekdays("d", 3), ddl, (dt.date(2024, 4, 15),)) == dt.date(2024, 4, 18)
    assert one(spark, clock.add_weekdays("d", 4), ddl, (dt.date(2021, 6, 1),)) == dt.date(2021, 6, 7)
    assert one(spark, clock.add_weekdays("d", 1), ddl, (dt.date(2024, 4, 19),)) == dt.date(2024, 4, 22)
    assert one(spark, clock.previous_monday_strict("d"), ddl, (dt.date(2024, 4, 15),)) == dt.date(2024, 4, 8)
    assert one(spark, clock.previous_monday_strict("d"), ddl, (dt.date(2024, 4, 16),)) == dt.date(2024, 4, 15)
    assert one(spark, clock.monday_of_week("d"), ddl, (dt.date(2024, 4, 17),)) == dt.date(2024, 4, 15)


def test_weekday_number_is_consecutive_over_weekends(spark):
    days = [dt.date(2024, 4, 11) + dt.timedelta(days=i) for i in range(10)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    nums = {r.d: r.n for r in df.select("d", clock.weekday_number("d").alias("n")).collect()}
    weekdays = [d for d in days if d.weekday() < 5]
    assert [nums[b] - nums[a] for a, b in zip(weekdays, weekdays[1:])] == [1] * (len(weekdays) - 1)


def test_rnd_is_half_to_even_after_scaling(spark):
    df = spark.createDataFrame([(0.0625,), (0.0635,), (2.5,)], "x double")
    got = [r.r for r in df.select(rnd("x", 3).alias("r")).collect()]
    assert got[0] == 0.062 and got[1] == 0.064
    assert [r.r for r in df.select(rnd("x", 0).alias("r")).collect()][2] == 2.0


def test_expiry_rules(spark):
    monday = dt.date(2024, 4, 15)
    df = spark.createDataFrame([(monday,), (dt.date(2024, 4, 19),)], "d date")
    got = {r.d: r for r in df.select("d", *[X.rule_expiries(rule, "d").alias(rule) for rule in X.RULES]).collect()}
    m = got[monday]
    assert m.three_fridays == [dt.date(2024, 4, 19), dt.date(2024, 4, 26), dt.date(2024, 5, 3)]
    assert len(m.two_weeks) == 10 and m.two_weeks[0] == monday
    assert m.stock_live == [dt.date(2024, 4, 19), dt.date(2024, 4, 26), dt.date(2024, 5, 3)]
    assert m.ladder == [dt.date(2024, 4, 19), dt.date(2024, 4, 26)]
    assert all(d.weekday() in (0, 2, 4) for d in m.mwf)
    f = got[dt.date(2024, 4, 19)]
    assert f.stock_live == [dt.date(2024, 4, 19), dt.date(2024, 4, 26), dt.date(2024, 5, 3), dt.date(2024, 5, 10)]
    assert f.three_fridays == [] and f.two_weeks == []
