"""Exact grouped quantiles (linear interpolation) without gathering a group in one task.

Rows are range-partitioned and sorted by (group, value) across the cluster,
so a group holding a large share of the rows is spread over several tasks.
Each row's rank in its group is the number of its group's rows in earlier
partitions (from a small per-partition count table) plus its position within
its partition. The two order statistics around each quantile position are
then picked out and interpolated. The ranked rows are checkpointed once (a
reliable checkpoint in the cluster's checkpoint folder), so the count pass and
the rank pass read identical ids. The per-(partition, group) count table is
bounded by partitions x groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ID_BITS = 33  # monotonically_increasing_id keeps the partition id above the lower 33 bits


def ranked_values(df: DataFrame, keys: list[str], value: str) -> tuple[DataFrame, DataFrame]:
    """Every non-null value with its rank in its group (keys, _x, n, _rank from 0), and the groups' sizes (keys, n)."""
    x = df.select(*keys, F.col(value).cast("double").alias("_x")).filter(F.col("_x").isNotNull())
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = x.repartitionByRange(parts, *keys, "_x").sortWithinPartitions(*keys, "_x")
    ided = ordered.select(*keys, "_x", F.monotonically_increasing_id().alias("_id"))
    ided = ided.select("*", F.shiftrightunsigned("_id", _ID_BITS).alias("_pid"))
    # Materialize once in the shared checkpoint folder so both passes see the same ids.
    ided = ided.checkpoint(eager=True)
    counts = ided.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_c"), F.min("_id").alias("_first"))
    w = Window.partitionBy(*keys).orderBy("_pid")
    counts = counts.select("_pid", *keys, "_first",
                           F.coalesce(F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
                           .alias("_before"), F.sum("_c").over(Window.partitionBy(*keys)).alias("n"))
    ranked = ided.join(counts, ["_pid", *keys]).select(
        *keys, "_x", "n", (F.col("_before") + F.col("_id") - F.col("_first")).alias("_rank"))
    return ranked, counts.select(*keys, "n").distinct()


def tenth_edges(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """keys and ``edges``: the nine smallest values that 1, 2, ... 9 tenths of the group's values do not exceed."""
    ranked, sizes = ranked_values(df, keys, value)
    wanted = sizes.select(*keys, F.explode(F.sequence(F.lit(1), F.lit(9))).alias("k"), "n").select(
        *keys, "k", F.expr("(k * n + 9) div 10 - 1").alias("_rank"))
    found = wanted.join(ranked.select(*keys, "_rank", "_x"), [*keys, "_rank"])
    return found.groupBy(*keys).agg(F.array_sort(F.collect_list("_x")).alias("edges"))


def exact_quantiles(df: DataFrame, keys: list[str], value: str, qs: tuple[float, ...]) -> DataFrame:
    """One row per group: keys, n and ``q_<i>`` = quantile qs[i] (type 7, linear interpolation)."""
    ranked, sizes = ranked_values(df, keys, value)
    targets = []
    for i, q in enumerate(qs):
        pos = F.lit(q) * (F.col("n") - 1)
        targets.append(F.struct(F.lit(i).alias("i"), pos.alias("pos")))
    wanted = sizes.select(*keys, "n", F.explode(F.array(*targets)).alias("t")).select(
        *keys, "n", F.col("t.i").alias("i"), F.col("t.pos").alias("pos"))
    wanted = wanted.select("*", F.explode(F.array_distinct(F.array(F.floor("pos"), F.ceil("pos")))).alias("_rank"))
    picked = wanted.join(ranked.select(*keys, "_rank", "_x"), [*keys, "_rank"])
    frac = F.col("pos") - F.floor("pos")
    lo = F.max(F.when(F.col("_rank") == F.floor("pos"), F.col("_x")))
    hi = F.max(F.when(F.col("_rank") == F.ceil("pos"), F.col("_x")))
    per_q = picked.groupBy(*keys, "n", "i", "pos").agg(lo.alias("lo"), hi.alias("hi")).select(
        *keys, "n", "i", (F.col("lo") + (F.col("hi") - F.col("lo")) * frac).alias("qv"))
    out = per_q.groupBy(*keys, "n").pivot("i", list(range(len(qs)))).agg(F.first("qv"))
    return out.select(*keys, "n", *[F.col(str(i)).alias(f"q_{i}") for i in range(len(qs))])
