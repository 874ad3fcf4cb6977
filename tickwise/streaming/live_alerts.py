"""Streaming live slot screen over landed stock bars.

Rows are read in fetch order; an event-time watermark on the fetch time says
when every row a slot may see has landed. Per-symbol state (the visible bars
of the last trading dates) lives in ``applyInPandasWithState``; an event-time
timeout at the next slot's cutoff makes every symbol evaluate a slot even if no
new row arrives for it. A batch adds its alerts to those that are stored for the
same slots and then overwrites these partitions, so symbols that come in later
batches never remove earlier ones, and a repeated batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import live as L
from tickwise.sources import sinks
from tickwise.sources.tables import SCHEMAS


def stream_alerts(bar_stream: DataFrame, members: DataFrame) -> DataFrame:
    versions = L.session_versions(bar_stream, members)
    keyed = versions.withColumn("event_time", F.timestamp_millis("fetched_ms")).withWatermark("event_time", "0 seconds")
    return keyed.groupBy("symbol").applyInPandasWithState(
        L.stream_step, L.ALERT_SCHEMA, L.STATE_SCHEMA, "append", "EventTimeTimeout")


SLOT = ["date", "hour", "minute"]


def merge_slots(batch: DataFrame, out: str) -> None:
    """Add alerts to the stored ones of their slots; an alert that is there already is replaced."""
    batch = batch.checkpoint(eager=True)
    stored = sinks.read_if_exists(batch.sparkSession, out, L.ALERT_SCHEMA).select(*batch.columns)
    stored = stored.join(batch.select(*SLOT).distinct(), SLOT, "left_semi")
    merged = batch.unionByName(stored.join(batch, ["alert_type", "symbol", *SLOT], "left_anti"))
    # The stored rows are read before their partitions are overwritten.
    sinks.write_partitioned(merged.checkpoint(eager=True), out, SLOT)


def _write_slots(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        merge_slots(batch, out)
    return write


def start(spark: SparkSession, bars_dir: str, members: DataFrame, out: str, checkpoint: str | None = None,
          files_per_trigger: int = 1, available_now: bool = True):
    """Run the live screen; each micro-batch merges its alerts into the slot partitions."""
    checkpoint = checkpoint or f"{sinks.checkpoint_dir(spark).rstrip('/')}/live_slot_alerts"
    src = (spark.readStream.schema(SCHEMAS["stock_bars"])
           .option("maxFilesPerTrigger", files_per_trigger).parquet(bars_dir))
    writer = (stream_alerts(src, members).writeStream.foreachBatch(_write_slots(out))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
