"""Balanced shards by vector bin packing of groups of equal texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.storage import stored

SHARDS = 8
BUNDLES = 4096  # small groups are packed in bundles, so the packing's size does not grow with the corpus
LARGE = 1 / 512  # a group with more than this share of all bytes, tokens or rows is packed by itself
BLOCK_ROWS = 50_000  # rows that are numbered together
_SIZES = ("size", "tokens", "rows")
WEIGHTS = (50.0, 1.0, 1.0)  # equal bytes come first; tokens and rows decide between shards with as much room


def pack(loads: np.ndarray, shards: int, weights: tuple[float, ...] = WEIGHTS) -> np.ndarray:
    """The shard of every item: largest first, each where its dot product with the residual capacity is highest.

    ``loads`` has a row for each item with its share of the total in every dimension;
    ``weights`` says how much each dimension counts.
    """
    residual = np.full((shards, loads.shape[1]), 1.0 / shards)
    shard = np.zeros(len(loads), np.int64)
    for item in np.argsort(-loads.max(axis=1), kind="stable"):
        shard[item] = np.argmax(residual @ (loads[item] * weights))
        residual[shard[item]] -= loads[item]
    return shard


def shard_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS) -> DataFrame:
    """One row per row of ``docs``: id, size, text_crc32, shard and its slot there.

    Bytes, tokens and rows are balanced jointly, bytes most closely. Equal texts form a group and stay in
    one shard; only a group larger than a whole shard is cut by id into parts that can
    be balanced. Small groups are bundled by hash.
    A size is the text's UTF-8 bytes plus one; slots of a shard count from 0 without gaps.

    A null text counts as empty. Rows that repeat an id each get a slot. Other
    columns of ``docs`` are not read.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("tokens"),
                       F.lit(1).alias("rows"), F.xxhash64(text).alias("group")).transform(stored)
    sums = [F.sum(c).cast("double").alias(c) for c in _SIZES]
    total = rows.agg(*sums).first()
    share = F.greatest(*(F.col(c) / max(total[c] or 0.0, 1.0) for c in _SIZES))
    # At most 3 * 512 groups can be this large.
    large = rows.groupBy("group").agg(*sums).withColumn("share", share).filter(F.col("share") > LARGE)
    parts = {r["group"]: int(np.ceil(r["share"] / LARGE)) if r["share"] > 1 / shards else 1
             for r in large.collect()}
    spread = docs.sparkSession.createDataFrame(list(parts.items()) or [(None, 1)], "group bigint, parts int")
    items = rows.join(F.broadcast(spread), "group", "left").withColumn("item", F.when(
        F.col("parts").isNull(), F.pmod("group", F.lit(BUNDLES))).otherwise(
        F.xxhash64("group", F.pmod(F.xxhash64("id"), F.col("parts")))))
    items = items.withColumn("large", F.col("parts").isNotNull())
    loads = items.groupBy("large", "item").agg(*sums).orderBy("large", "item").toPandas()
    placed = pack(loads[list(_SIZES)].to_numpy() / [max(total[c] or 0.0, 1.0) for c in _SIZES], shards)
    chosen = [(bool(a), int(b), int(s)) for a, b, s in zip(loads["large"], loads["item"], placed)]
    plan = docs.sparkSession.createDataFrame(chosen, "large boolean, item bigint, shard int")
    return number_slots(items.join(F.broadcast(plan), ["large", "item"]), "shard", "id", total["rows"] or 0).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot")


def number_slots(rows: DataFrame, shard: str, key: str, count: float) -> DataFrame:
    """Adds ``slot``: 0, 1, 2, ... within each shard, numbered in blocks of about ``BLOCK_ROWS`` rows."""
    blocks = int(count // BLOCK_ROWS) + 1
    rows = rows.withColumn("block", F.pmod(F.xxhash64(key), F.lit(blocks)))
    sizes = rows.groupBy(shard, "block").agg(F.count(F.lit(1)).alias("held"))
    before = Window.partitionBy(shard).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(shard, "block", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy(shard, "block").orderBy(key, "size", "text_crc32"))
    return rows.withColumn("place", place).join(sizes, [shard, "block"]).withColumn(
        "slot", (F.col("offset") + F.col("place") - 1).cast("bigint"))
