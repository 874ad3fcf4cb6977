"""Jobs that write: bar merge, alert partitions and the validation gate."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tickwise.operators import bars as B
from tickwise.plans import alerts as alert_jobs
from tickwise.plans import stock as stock_jobs
from tickwise.sources.tables import SCHEMAS


def landing(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["stock_bars"])


def test_merge_inserts_new_and_keeps_latest_fetch(spark, scratch_dir):
    # Made-up landings: 2024-06-18 09:30 New York is 13:30 UTC.
    t0 = int(dt.datetime(2024, 6, 18, 13, 30, tzinfo=dt.timezone.utc).timestamp() * 1000)
    first = landing(spark, [("AAA", t0, 1.0, 2.0, 0.5, 1.5, 10.0, None, None, dt.datetime(2024, 6, 18, 14, 1)),
                            ("AAA", t0 + 1_800_000, 1.5, 2.0, 1.0, 1.8, 5.0, None, None, dt.datetime(2024, 6, 18, 14, 31))])
    later = landing(spark, [("AAA", t0, 1.0, 2.2, 0.5, 1.6, 11.0, None, None, dt.datetime(2024, 6, 19, 9, 0)),
                            ("AAA", t0 + 1_800_000, 9.0, 9.0, 9.0, 9.0, 9.0, None, None, dt.datetime(2024, 6, 18, 14, 0))])
    store = os.path.join(scratch_dir, "bars")
    empty = spark.createDataFrame([], stock_jobs.STORED_BARS_DDL)
    B.merge_bars(empty, B.session_bar_versions(first)).write.partitionBy("date").parquet(store)
    stored = spark.read.parquet(store)
    merged = {r.t: r for r in B.merge_bars(stored, B.session_bar_versions(later)).collect()}
    assert merged[t0].c == 1.6 and merged[t0].v == 11.0
    assert merged[t0 + 1_800_000].c == 1.8


def test_run_merge_is_idempotent(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "odd")
    store = os.path.join(scratch_dir, "bars")
    stock_jobs.run_session_bar_merge(spark, base, store)
    once = spark.read.parquet(store).count()
    stock_jobs.run_session_bar_merge(spark, base, store)
    twice = spark.read.parquet(store)
    assert once == twice.count() == stock_jobs.session_bars(spark, base).count()
    cols = ["symbol", "t", "o", "h", "l", "c", "v"]
    assert twice.select(*cols).exceptAll(stock_jobs.session_bars(spark, base).select(*cols)).count() == 0


def test_alert_partitions_and_validation_gate(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch_dir, "alerts")
    alert_jobs.run_alert_datasets(spark, base, out)
    written = spark.read.parquet(out)
    assert written.count() == alert_jobs.alert_datasets(spark, base).count()
    assert set(written.columns) >= {"universe", "alert_type", "date", "hour", "minute"}
    report = os.path.join(scratch_dir, "validation")
    with pytest.raises(alert_jobs.ValidationFailed):
        alert_jobs.run_validation(spark, base, report)
    stored = spark.read.parquet(report)
    assert stored.filter(F.col("validation") == "FAIL").count() > 0
