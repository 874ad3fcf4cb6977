"""Levels and distributions of screening measures, against a plain recount."""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest

from tickwise.operators.alerts import describe_measures, outcomes_by_level


def test_levels_match_a_recount(spark):
    draw = random.Random(5)
    rows = [(draw.choice([None, 0.1, 0.2, 0.2, draw.random()]), draw.choice([0.01, 0.02, None]), draw.gauss(0, 1),
             draw.choice([0.0, 0.5, 1.5]), draw.gauss(0, 1), draw.choice([None, -1.0, 0.0, 2.0]), 0.5) for _ in range(137)]
    names = ["volume_14_56MA_diff", "return_vol_8H", "price_change_D", "return_vol_5D", "twoH_pct", "one_pct", "three_pct"]
    got = outcomes_by_level(spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names))).collect()
    for measure, value in {
        "volume_14_56MA_diff": lambda r: r[0], "return_vol_8H": lambda r: r[1],
        "cd_vol": lambda r: round(r[2] / r[3] * 1000) / 1000 if r[3] else None,
    }.items():
        kept = [(value(r), r) for r in rows if value(r) is not None]
        ordered = sorted(x for x, _ in kept)
        edges = [ordered[math.ceil(k * len(ordered) / 10) - 1] for k in range(1, 10)]
        buckets: dict[int, list] = {}
        for x, r in kept:
            buckets.setdefault(1 + sum(e < x for e in edges), []).append((x, r))
        mine = {r.bucket: r for r in got if r.measure == measure}
        assert mine.keys() == buckets.keys()
        for bucket, held in buckets.items():
            row = mine[bucket]
            assert (row["count"], row.low, row.high) == (len(held), min(x for x, _ in held), max(x for x, _ in held))
            assert row.mean_twoH_pct == pytest.approx(sum(r[4] for _, r in held) / len(held))
            assert row.up_share == pytest.approx(sum((r[5] or 0) > 0 for _, r in held) / len(held))


def test_distributions_match_pandas(spark):
    draw = random.Random(6)
    names = ["return_vol_8H", "range_volatility", "volume_14_56MA_diff", "price_change_H", "price_change_D", "return_vol_5D"]
    rows = [(draw.choice(["AAA", "BBB", "CCC"]), draw.choice([10, 11]), draw.choice([0.0, 0.3, draw.random()]), draw.random(),
             None, draw.gauss(0, 1), draw.gauss(0, 1), draw.choice([None, 0.5])) for _ in range(90)]
    table = spark.createDataFrame(rows, "symbol string, hour int, " + ", ".join(f"{n} double" for n in names))
    lists = spark.createDataFrame([("u", "AAA"), ("u", "BBB"), ("w", "BBB"), ("none", "ZZZ")], "universe string, symbol string")
    got = {(r.grouping, r.group, r.measure): r for r in describe_measures(table, lists).collect()}
    frame = pd.DataFrame(rows, columns=["symbol", "hour", *names])
    frame["hour_vol_8hour_diff"] = frame["price_change_H"].abs() / frame["return_vol_8H"].where(lambda v: v != 0) - 1
    groups = {("all", "all"): frame, ("hour", "10"): frame[frame.hour == 10], ("hour", "11"): frame[frame.hour == 11],
              ("universe", "u"): frame[frame.symbol.isin(["AAA", "BBB"])], ("universe", "w"): frame[frame.symbol == "BBB"]}
    assert {k[:2] for k in got} == groups.keys() and len(got) == 6 * len(groups)
    for (grouping, group), part in groups.items():
        for measure in ("return_vol_8H", "range_volatility", "hour_vol_8hour_diff"):
            row, x = got[grouping, group, measure], part[measure].dropna()
            assert row["count"] == len(x)
            assert [row.mean, row["std"], row.min, row.p10, row.p50, row.p90, row.max] == pytest.approx(
                [x.mean(), x.std(), x.min(), x.quantile(0.1), x.quantile(0.5), x.quantile(0.9), x.max()])
        assert got[grouping, group, "volume_14_56MA_diff"]["count"] == 0
