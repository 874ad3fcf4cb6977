"""Tumbling half-hour bars from five-minute bars arriving in vendor pages.

Lateness rule: a five-minute bar is dropped when some page fetched strictly
earlier already held a bar (of any symbol) starting more than 24 hours after
it. A stream's watermark only moves between micro-batches, so the rule is applied
page by page inside each batch. It also says when a half-hour window is finished: once
no later page can add to it, it is appended to the bar table and its five-minute bars
are forgotten. ``final_bars`` gives the same result as a batch query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions import clock
from tickwise.sources import sinks
from tickwise.sources.pages import parse_bar_pages
from tickwise.sources.tables import SCHEMAS

LATENESS_HOURS = 24
LATE_MS = LATENESS_HOURS * 3600 * 1000
WINDOW = "30 minutes"


def page_bars(pages: DataFrame) -> DataFrame:
    """Five-minute bars of usable pages with their page's fetch time and exchange time."""
    p = parse_bar_pages(pages).filter(F.col("reason").isNull())
    bars = p.select("page_id", "symbol", "fetched_at", F.explode("b.results").alias("r")).select(
        "page_id", "symbol", "fetched_at", "r.*").filter(F.col("t").isNotNull())
    return bars.select("*", clock.epoch_ms_to_local("t").alias("ts"), F.timestamp_millis("t").alias("bar_time"))


def _earlier_page_max(bars: DataFrame) -> DataFrame:
    """Per page: the latest bar start held by any page fetched strictly earlier.

    A running maximum over fetch time. Pages are dealt out by ranges of fetch time
    of about equal size, however many were fetched within an hour; each range takes
    the maximum of the ranges before it from a table with one row per range.
    """
    spark = bars.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    pages = bars.groupBy("page_id", "fetched_at").agg(F.max("t").alias("page_max"))
    pages = pages.select("page_id", "page_max", F.unix_micros("fetched_at").alias("fu"))
    pages = pages.repartitionByRange(parts, "fu").withColumn("part", F.spark_partition_id()).checkpoint(eager=True)
    prior, latest = [], None
    for r in pages.groupBy("part").agg(F.max("page_max").alias("m")).orderBy("part").collect():
        prior.append((r["part"], latest))
        latest = r["m"] if latest is None else max(latest, r["m"])
    before = spark.createDataFrame(prior, "part int, prior_parts bigint")
    within = Window.partitionBy("part").orderBy("fu").rangeBetween(Window.unboundedPreceding, -1)
    p = pages.select("page_id", "part", F.max("page_max").over(within).alias("prior_in_part"))
    return p.join(before, "part").select("page_id", F.greatest("prior_in_part", "prior_parts").alias("earlier_max"))


def timely_bars(bars: DataFrame, earlier_max: Column | None = None) -> DataFrame:
    """Session bars that pass the lateness rule.

    ``earlier_max`` is the latest bar start of pages that are not among these and were
    fetched strictly earlier than a row's page.
    """
    known = F.greatest("earlier_max", earlier_max) if earlier_max is not None else F.col("earlier_max")
    b = bars.join(_earlier_page_max(bars), "page_id")
    return b.filter(known.isNull() | (known - F.col("t") <= LATE_MS)).filter(clock.in_session("ts"))


def first_copies(bars: DataFrame) -> DataFrame:
    """One bar per (symbol, t): the copy fetched first."""
    first = F.min_by(F.struct("o", "h", "l", "c", "v", "fetched_at", "page_id"), F.struct("fetched_at", "page_id")).alias("f")
    return bars.groupBy("symbol", "t").agg(first).select("symbol", "t", "f.*")


def accepted_bars(pages: DataFrame) -> DataFrame:
    """Session five-minute bars that pass the lateness rule, one per (symbol, t): the first accepted copy."""
    return first_copies(timely_bars(page_bars(pages)))


def aggregate_windows(bars: DataFrame) -> DataFrame:
    w = F.window(F.timestamp_millis("t"), WINDOW)
    g = bars.groupBy("symbol", w.alias("w")).agg(
        F.min_by("o", "t").alias("o"), F.max("h").alias("h"), F.min("l").alias("l"),
        F.max_by("c", "t").alias("c"), F.sum("v").alias("v"), F.count(F.lit(1)).alias("bar_count"))
    return g.select("symbol", F.col("w.start").alias("window_start"), "o", "h", "l", "c", "v", "bar_count")


def final_bars(pages: DataFrame) -> DataFrame:
    """The stream's final result as a batch query over all pages."""
    return aggregate_windows(accepted_bars(pages))


OPEN_BARS = "symbol string, t bigint, o double, h double, l double, c double, v double, fetched_at timestamp, page_id bigint"
FETCHES = "last_fetch bigint, at_last bigint, before_last bigint"  # fetch time in microseconds, latest bar starts
WINDOWS = "symbol string, window_start timestamp, o double, h double, l double, c double, v double, bar_count bigint"


def add_pages(pages: DataFrame, batch_id: int, out: str, state: str) -> None:
    """Apply one micro-batch: take its timely bars in, and append the windows that are finished now.

    ``state`` holds what the next batch needs, for this batch and the one before it: the
    five-minute bars of unfinished windows, and the latest bar start of the pages with the
    latest fetch time and of those before them. Its size is bounded by the lateness bound.
    Every batch writes a partition of its own to ``out``; running it again replaces just that.
    """
    spark, this, other = pages.sparkSession, batch_id % 2, (batch_id - 1) % 2
    bars = page_bars(pages).checkpoint(eager=True)
    # The other half of the state is the previous batch's, and empty for the first one.
    before = sinks.read_if_exists(spark, f"{state}/fetches", f"{FETCHES}, batch bigint, half int").filter(
        (F.col("half") == other) & (F.col("batch") == batch_id - 1))
    last_fetch, at_last, before_last = (before.first() or (None,) * 3)[:3]
    fetched, long = F.unix_micros("fetched_at"), lambda x: F.lit(x).cast("bigint")
    earlier = F.when(fetched > long(last_fetch), F.greatest(long(at_last), long(before_last))).otherwise(long(before_last))

    # Pages that come later may have the latest fetch time too: only those before it bind them.
    seen = bars.select(fetched.alias("fetched"), "t").union(spark.createDataFrame([(last_fetch, at_last)], "fetched bigint, t bigint"))
    seen = seen.filter("t IS NOT NULL")
    last_fetch, at_last = seen.agg(F.max(F.struct("fetched", "t")).alias("x")).select("x.*").first()
    before_last = seen.filter(F.col("fetched") < long(last_fetch)).agg(F.greatest(F.max("t"), long(before_last))).first()[0]

    open_bars = sinks.read_if_exists(spark, f"{state}/bars", f"{OPEN_BARS}, batch bigint, half int").filter(
        (F.col("half") == other) & (F.col("batch") == batch_id - 1))
    names = [c.split()[0] for c in OPEN_BARS.split(", ")]
    kept = first_copies(timely_bars(bars, earlier).select(*names).union(open_bars.select(*names))).checkpoint(eager=True)
    end = F.window(F.timestamp_millis("t"), WINDOW)["end"]
    finished = F.coalesce(F.unix_millis(end) + LATE_MS <= long(before_last), F.lit(False))

    windows = aggregate_windows(kept.filter(finished)).withColumns(
        {"date": F.to_date(clock.instant_to_local("window_start")), "batch": F.lit(batch_id).cast("bigint")})
    sinks.write_partitioned(windows, out, ["date", "batch"])
    mark = {"batch": F.lit(batch_id).cast("bigint"), "half": F.lit(this)}
    sinks.write_partitioned(kept.filter(~finished).withColumns(mark), f"{state}/bars", ["half"])
    fetches = spark.createDataFrame([(last_fetch, at_last, before_last)], FETCHES)
    sinks.write_partitioned(fetches.withColumns(mark), f"{state}/fetches", ["half"])


def _state_folder(spark: SparkSession, checkpoint: str | None) -> str:
    return checkpoint or f"{sinks.checkpoint_dir(spark).rstrip('/')}/half_hour_bars"


def current_bars(spark: SparkSession, out: str, checkpoint: str | None = None) -> DataFrame:
    """All half-hour bars so far: the finished ones, and unfinished ones as they stand after the last batch."""
    state = f"{_state_folder(spark, checkpoint)}/state"
    done = sinks.read_if_exists(spark, out, f"{WINDOWS}, date date, batch bigint").drop("date", "batch")
    last = sinks.read_if_exists(spark, f"{state}/fetches", f"{FETCHES}, batch bigint, half int").select(F.max("batch")).first()[0]
    unfinished = sinks.read_if_exists(spark, f"{state}/bars", f"{OPEN_BARS}, batch bigint, half int").filter(F.col("batch") == F.lit(last))
    return done.union(aggregate_windows(unfinished))


def start(spark: SparkSession, pages_dir: str, out: str, checkpoint: str | None = None,
          files_per_trigger: int = 1, available_now: bool = True):
    """Append half-hour bars to a Parquet table, partitioned by date and batch, as pages arrive.

    Files must arrive in fetch order. Restartable: progress and unfinished windows lie in
    the checkpoint, by default a folder under the cluster's ``spark.checkpoint.dir``.
    """
    checkpoint = _state_folder(spark, checkpoint)
    src = (spark.readStream.schema(SCHEMAS["bar_pages"])
           .option("maxFilesPerTrigger", files_per_trigger).parquet(pages_dir))

    def write(batch: DataFrame, batch_id: int) -> None:
        add_pages(batch, batch_id, out, f"{checkpoint}/state")

    writer = src.writeStream.foreachBatch(write).option("checkpointLocation", f"{checkpoint}/progress")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
