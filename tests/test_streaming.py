"""Streaming jobs: the final result equals the batch statement, across a restart.

Input tables are split into files in fetch order and streamed one file per
trigger; the second half is added after the first run stops, and the query
resumes from its checkpoint.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from tickwise.operators import alerts as A
from tickwise.operators import bars as B
from tickwise.sources.tables import SCHEMAS, read_table
from tickwise.streaming import half_hour_bars as H


def _split_by_fetch(df, order_col, parts, folder):
    """Write ``df`` as ``parts`` files in fetch order with increasing modification times."""
    pdf = df.toPandas().sort_values(order_col, kind="mergesort").reset_index(drop=True)
    for c in pdf.columns:
        if str(pdf[c].dtype).startswith("datetime64") and pdf[c].dt.tz is None:
            pdf[c] = pdf[c].dt.tz_localize("UTC")
    chunk = -(-len(pdf) // parts)
    paths = []
    for i in range(parts):
        piece = pdf.iloc[i * chunk:(i + 1) * chunk]
        if piece.empty:
            continue
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        piece.to_parquet(path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def _move_in(paths, dest):
    for p in paths:
        os.link(p, os.path.join(dest, os.path.basename(p)))
        st = os.stat(p)
        os.utime(os.path.join(dest, os.path.basename(p)), (st.st_mtime, st.st_mtime))


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_half_hour_stream_equals_batch_after_restart(spark, base, scratch_dir):
    pages = read_table(spark, base, "bar_pages")
    staged, src = os.path.join(scratch_dir, "staged"), os.path.join(scratch_dir, "src")
    os.makedirs(staged)
    os.makedirs(src)
    files = _split_by_fetch(pages, "fetched_at", 12, staged)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    written = lambda: {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(out) for f in fs if f.endswith(".parquet")}
    _move_in(files[:8], src)
    H.start(spark, src, out, ckpt).awaitTermination()
    first = written()
    _move_in(files[8:], src)
    H.start(spark, src, out, ckpt).awaitTermination()
    streamed, batch = H.current_bars(spark, out, ckpt), H.final_bars(pages)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    # Finished windows are appended, and only the bars of the last days are still held.
    assert 0 < len(first) < len(written()) and first.items() <= written().items()
    held = spark.read.parquet(os.path.join(ckpt, "state", "bars"))
    assert held.select("batch").distinct().count() <= 2
    span = held.groupBy("batch").agg((F.max("t") - F.min("t")).alias("ms")).agg(F.max("ms")).first()[0]
    assert span <= 5 * 24 * 3600 * 1000  # a weekend may lie between


def _page(page_id, symbol, bar_ms, fetched):
    """A made-up page with a single five-minute bar."""
    body = '{"status":"OK","results":[{"v":1.0,"vw":1.0,"o":1.0,"c":1.0,"h":1.0,"l":1.0,"t":%d,"n":1}]}' % bar_ms
    return (page_id, symbol, 5, "minute", dt.date(2024, 6, 19), fetched, 200, body)


def test_pages_fetched_together_in_two_batches(spark, scratch_dir):
    """Only pages fetched strictly earlier make a bar late, also when a batch ends between two with one fetch time."""
    new, hour = 1718890200000, 3600 * 1000
    at = [dt.datetime(2024, 6, 20, 20), dt.datetime(2024, 6, 20, 21)]
    rows = [_page(1, "AAA", new, at[0]), _page(2, "BBB", new - 48 * hour, at[0]), _page(3, "CCC", new - 48 * hour, at[1]),
            _page(4, "AAA", new + 72 * hour, at[1]), _page(5, "BBB", new + hour, at[1])]
    pages = spark.createDataFrame(rows, SCHEMAS["bar_pages"])
    want = {(r.symbol, r.window_start) for r in H.final_bars(pages).collect()}
    assert {s for s, _ in want} == {"AAA", "BBB"} and len(want) == 4
    out, state = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "state")
    for batch_id in (0, 1, 2, 3, 4, 4):  # the last one is run again, as after a lost job
        H.add_pages(pages.filter(F.col("page_id") == batch_id + 1), batch_id, out, f"{state}/state")
    got = [(r.symbol, r.window_start) for r in H.current_bars(spark, out, state).collect()]
    assert len(got) == len(want) and set(got) == want


def test_lateness_rule_drops_old_bars(spark, scratch_dir):
    # Made-up pages for the test: the second page, fetched later, holds a bar 30 hours older.
    body = '{{"status":"OK","results":[{{"v":1.0,"vw":1.0,"o":1.0,"c":1.0,"h":1.0,"l":1.0,"t":{t},"n":1}}]}}'
    t_new = 1718890200000
    t_old = t_new - 30 * 3600 * 1000
    rows = [(1, "AAA", 5, "minute", dt.date(2024, 6, 20), dt.datetime(2024, 6, 20, 20), 200, body.format(t=t_new)),
            (2, "AAA", 5, "minute", dt.date(2024, 6, 19), dt.datetime(2024, 6, 20, 21), 200, body.format(t=t_old))]
    pages = spark.createDataFrame(rows, SCHEMAS["bar_pages"])
    kept = {r.t for r in H.accepted_bars(pages).collect()}
    assert kept == {t_new}
    # The stream drops it too, whether both pages come in one file or in two.
    for files in (1, 2):
        folder = os.path.join(scratch_dir, f"files-{files}")
        os.makedirs(os.path.join(folder, "src"))
        os.makedirs(os.path.join(folder, "staged"))
        _move_in(_split_by_fetch(pages, "fetched_at", files, os.path.join(folder, "staged")), os.path.join(folder, "src"))
        H.start(spark, os.path.join(folder, "src"), os.path.join(folder, "out"), os.path.join(folder, "ckpt")).awaitTermination()
        assert [r.bar_count for r in H.current_bars(spark, os.path.join(folder, "out"), os.path.join(folder, "ckpt")).collect()] == [1]


def _visible_slot_alerts(spark, stock_bars, trend, slot):
    cutoff = F.lit(slot + dt.timedelta(minutes=3)).cast("timestamp_ntz")
    local_fetch = F.convert_timezone(F.lit("UTC"), F.lit("America/New_York"),
                                     F.col("fetched_at").cast("timestamp_ntz"))
    visible = stock_bars.filter(local_fetch <= cutoff)
    session = B.session_bars(visible).filter(F.col("ts") <= F.lit(slot - dt.timedelta(minutes=30)))
    session = session.join(trend.select("symbol"), "symbol", "left_semi")
    inputs = A.slot_alert_inputs(session, B.daily_bars(session))
    at = inputs.filter(F.col("slot_ts") == F.lit(slot).cast("timestamp_ntz"))
    out = at.select("*", F.explode(A.alert_types(F.col("cd_vol"), F.col("volume_14_56MA_diff"))).alias("alert_type"))
    return {(r.alert_type, r.symbol, round(r.alert_price, 6), r.cd_vol) for r in out.collect()}


def _landed(symbol, day, hour, minute, close, volume, delay_minutes):
    """A made-up half-hour bar that starts at an exchange time and lands some minutes after its end."""
    start = dt.datetime.combine(day, dt.time(hour, minute), ZoneInfo("America/New_York"))
    fetched = start + dt.timedelta(minutes=30 + delay_minutes)
    return (symbol, int(start.timestamp() * 1000), close, close, close, close, volume, close, 1,
            fetched.astimezone(dt.timezone.utc))
