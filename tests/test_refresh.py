"""Alert sets after late and corrected bars, and models that are trained month by month."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.operators import learning
from tickwise.operators import snapshot as S
from tickwise.plans import alerts as alert_jobs
from tickwise.plans import features as feature_jobs
from tickwise.sources.tables import read_table

VALUES = ["alert_price", "cd_vol", "volume_14_56MA_diff"]


def folder_with(spark, base, folder, bars):
    """The tables that alerts are made of, with other stock bars."""
    bars.write.parquet(os.path.join(folder, "stock_bars.parquet"))
    read_table(spark, base, "universes").write.parquet(os.path.join(folder, "universes.parquet"))
    return folder


def alert_sets(rows):
    sets = collections.defaultdict(dict)
    for r in rows:
        sets[tuple(r[c] for c in alert_jobs.ALERT_SET)][r["symbol"]] = tuple(r[c] for c in VALUES)
    return sets


def same(a, b):
    return all(x == y or None not in (x, y) and math.isclose(x, y, rel_tol=1e-9) for x, y in zip(a, b))


def test_refresh_finds_and_rewrites_changed_sets(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "sf0.001")
    bars = read_table(spark, base, "stock_bars")
    latest = alert_jobs.latest_fetch(spark, base)
    mark = latest - dt.timedelta(days=9)
    before = folder_with(spark, base, os.path.join(scratch_dir, "before"), bars.filter(F.col("fetched_at") <= F.lit(mark)))
    old, new = (alert_sets(alert_jobs.alert_datasets(spark, d).collect()) for d in (before, base))
    want = {}
    for key in old.keys() | new.keys():
        a, b = old.get(key, {}), new.get(key, {})
        moved = sum(not same(a[s], b[s]) for s in a.keys() & b.keys())
        if a.keys() != b.keys() or moved:
            want[key] = (len(b), len(b.keys() - a.keys()), len(a.keys() - b.keys()), moved)
    got = {tuple(r)[:5]: tuple(r)[5:] for r in alert_jobs.alert_refresh(spark, base, mark).collect()}
    assert got == want and len(want) < len(new)
    assert alert_jobs.alert_refresh(spark, base, latest).count() == 0

    out, marks = os.path.join(scratch_dir, "alerts"), os.path.join(scratch_dir, "marks")
    alert_jobs.run_alert_refresh(spark, before, out, marks)
    written = lambda: {f"{d}/{f}" for d, _, files in os.walk(out) for f in files if f.endswith(".parquet")}
    first = written()
    alert_jobs.run_alert_refresh(spark, base, out, marks)
    stored = alert_sets(spark.read.parquet(out).collect())
    assert stored.keys() == new.keys() and all(stored[k].keys() == new[k].keys() for k in new)
    kept = {"/".join(f"{c}={v}" for c, v in zip(alert_jobs.ALERT_SET, k)) for k in old.keys() - want.keys()}
    assert kept and kept <= {os.path.relpath(os.path.dirname(f), out) for f in first & written()}  # the same files as before
    assert {r[0] for r in spark.read.parquet(marks).collect()} == {latest}


def test_emptied_set_is_emptied_in_the_store(spark, data_root, scratch_dir):
    """A correction, made up here, takes back the only alert of a slot."""
    base = os.path.join(data_root, "sf0.001")
    alone = [k for k, v in alert_sets(alert_jobs.alert_datasets(spark, base).collect()).items() if len(v) == 1 and k[1] == "cdvol_gainers"]
    key = max(alone, key=lambda k: k[2:])
    symbol = alert_jobs.alert_datasets(spark, base, key[0]).filter(
        (F.col("alert_type") == key[1]) & (F.col("date") == F.lit(key[2])) & (F.col("hour") == key[3]) & (F.col("minute") == key[4])).first()["symbol"]
    bars, latest = read_table(spark, base, "stock_bars"), alert_jobs.latest_fetch(spark, base)
    day = F.to_date(F.from_utc_timestamp(F.timestamp_millis("t"), "America/New_York")) == F.lit(key[2])
    fixed = bars.filter((F.col("symbol") == symbol) & day).withColumns(
        {"c": F.col("c") * 0.5, "fetched_at": F.lit(latest + dt.timedelta(hours=1))})
    after = folder_with(spark, base, os.path.join(scratch_dir, "after"), bars.union(fixed.select(*bars.columns)))
    out, marks = os.path.join(scratch_dir, "alerts"), os.path.join(scratch_dir, "marks")
    alert_jobs.run_alert_refresh(spark, base, out, marks)
    assert key in alert_sets(spark.read.parquet(out).collect())
    alert_jobs.run_alert_refresh(spark, after, out, marks)
    stored, new = (alert_sets(d.collect()) for d in (spark.read.parquet(out), alert_jobs.alert_datasets(spark, after)))
    assert key not in stored and stored.keys() == new.keys()


def test_walk_forward_learns_only_from_the_past(spark):
    """Invented alerts whose first input decides the outcome, in the first month always a hit; the rest is noise."""
    draw = random.Random(4)
    rows = []
    for i in range(1500):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i % 120)
        if day.month == 1 and i % 5:
            continue
        x = [draw.gauss(0, 1), draw.gauss(0, 1) * 1e6, None if i % 3 else 2024.0]
        x[0] = abs(x[0]) if day.month == 1 else x[0]
        hit = None if i % 50 == 0 else x[0] > 0
        rows.append(("s", f"A{i}", day, 10, 0, day + dt.timedelta(days=3), hit, x))
    schema = "strategy string, symbol string, date date, hour int, minute int, sell_by date, target_hit boolean, inputs array<double>"
    alerts = spark.createDataFrame(rows, schema)
    got = {r["symbol"]: r for r in learning.walk_forward(alerts, 3).collect()}
    assert len(got) == len(rows)
    right = []
    for strategy, symbol, day, _, _, _, hit, _ in rows:
        past = [r[6] for r in rows if r[6] is not None and r[5] < day.replace(day=1)]
        r = got[symbol]
        assert (r["train_rows"], r["train_hits"], r["target_hit"]) == (len(past), sum(past), hit)
        assert (r["classifier_prediction"] is None) == (len(set(past)) < 2)
        if day.month >= 4 and hit is not None:
            right.append((r["classifier_prediction"] >= 0.5) == hit)
    assert np.mean(right) > 0.85
    # Later outcomes do not touch earlier months.
    cut = alerts.withColumn("target_hit", F.when(F.col("sell_by") < F.lit(dt.date(2024, 4, 1)), F.col("target_hit")))
    assert all(r["classifier_prediction"] == got[r["symbol"]]["classifier_prediction"] for r in learning.walk_forward(cut, 3).collect())
    report = {r["month"].month: r for r in learning.accuracy_by_month(learning.walk_forward(alerts, 3)).collect()}
    assert report[4]["accuracy"] > 0.85 and report[4]["true_positives"] > 0.8
    assert learning.walk_forward(alerts.limit(0), 3).count() == 0


def test_walk_forward_scores_cover_all_routed_alerts(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    keys = ["strategy", "symbol", "date", "hour", "minute"]
    scored = feature_jobs.walk_forward_scores(spark, base).cache()
    outcomes = alert_jobs.alert_trade_outcomes(spark, base).select(*keys, "target_hit")
    assert scored.select(*keys, "target_hit").exceptAll(outcomes).isEmpty() and outcomes.exceptAll(scored.select(*keys, "target_hit")).isEmpty()
    assert scored.filter("classifier_prediction NOT BETWEEN 0 AND 1").isEmpty()
    assert scored.filter("(classifier_prediction IS NULL) <> (train_hits IN (0, train_rows))").isEmpty()


def test_scores_of_a_model_from_outside_spark(spark, data_root):
    """A plain NumPy model gets the ordered inputs in batches."""
    base = os.path.join(data_root, "sf0.001")
    place = S.MODEL_INPUT_COLUMNS.index("cd_vol")

    def load():
        def predict(x):
            assert x.shape[1] == 111
            return 1 / (1 + np.exp(-x[:, place]))
        return predict

    scores = feature_jobs.score_alerts(spark, base, model=load).collect()
    assert scores
    inputs = {(r["symbol"], r["date"], r["hour"], r["minute"]): r["cd_vol"] for r in
              feature_jobs.alert_feature_rows(spark, base).select("symbol", "date", "hour", "minute", "cd_vol").collect()}
    for r in scores:
        at = r["recent_date"]
        assert r["classifier_prediction"] == pytest.approx(1 / (1 + math.exp(-inputs[r["symbol"], at.date(), at.hour, at.minute])), abs=1e-6)
