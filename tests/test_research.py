"""Run rankings, feature-list parsing, stored-history repair and partitioned writes."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tickwise.operators import experiments as E
from tickwise.sources import sinks
from tickwise.sources.tables import SCHEMAS


def experiments(spark):
    rows = [
        (1, "S", "['roc', 'TR']", 2, 0.6, 0.7, 0.02, 0.03),
        (2, "S", '[ "roc" ,"bbm"  ,"roc"]', 3, 0.5, 0.8, 0.01, None),
        (3, "S", "[]", 0, None, 0.6, 0.03, 0.01),
        (4, "T", "['x']", 1, 0.1, 0.1, 0.1, 0.1),
    ]
    return spark.createDataFrame(rows, SCHEMAS["experiments"])


def test_rank_ensemble_nulls_last_and_ties(spark):
    got = {r.run_id: r for r in E.run_rank_ensemble(experiments(spark)).collect()}
    assert got[1].gross_acc_rank == 1 and got[2].gross_acc_rank == 2 and got[3].gross_acc_rank == 3
    assert got[2].gross_acc_median_rank == 1 and got[2].tp_avg_rank == 3
    assert got[1].weighted_rank == (2 + 2 + 1 + 1) / 4
    assert got[4].weighted_rank == 1.0


def test_feature_lists_parse_and_count_each_occurrence(spark):
    occ = E.feature_occurrences(experiments(spark))
    per_run = {r.run_id: r.n for r in occ.groupBy("run_id").agg(F.count("*").alias("n")).collect()}
    assert per_run == {1: 2, 2: 3, 4: 1}
    imp = {(r.strategy, r.feature): r for r in E.feature_importance_rank(experiments(spark)).collect()}
    assert imp[("S", "roc")].runs == 3
    board = {r.strategy: r for r in E.leaderboard(experiments(spark)).collect()}
    assert board["S"].runs == 3 and board["S"].top_features[0] == imp_first(imp, "S")
    union = {r.feature: r.strategies for r in E.top_feature_union(E.leaderboard(experiments(spark))).collect()}
    assert union == {"roc": 1, "TR": 1, "bbm": 1, "x": 1}


def imp_first(imp, strategy):
    return min(((r.position, f) for (s, f), r in imp.items() if s == strategy))[1]


def test_dynamic_overwrite_replaces_only_own_partitions(spark, scratch_dir):
    out = os.path.join(scratch_dir, "t")
    a = spark.createDataFrame([(dt.date(2024, 1, 1), 1), (dt.date(2024, 1, 2), 2)], "date date, x int")
    sinks.write_partitioned(a, out, ["date"])
    b = spark.createDataFrame([(dt.date(2024, 1, 2), 5)], "date date, x int")
    sinks.write_partitioned(b, out, ["date"])
    got = {r.date: r.x for r in spark.read.parquet(out).collect()}
    assert got == {dt.date(2024, 1, 1): 1, dt.date(2024, 1, 2): 5}
    empty = sinks.read_if_exists(spark, os.path.join(scratch_dir, "none"), "a int")
    assert empty.count() == 0
