"""Near-duplicate documents by BagMinHash signatures, banding and exact multiset overlap."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm import bagminhash as B
from tickwise.llm import wordhash as W
from tickwise.llm.components import connected_components
from tickwise.llm.storage import stored

SIMILARITY = 0.8
PER_BAND = 5  # signature components in a band: 25 bands miss a pair of similarity 0.8 once in 20,000
HUBS = 4  # documents of a bucket that all others of it are compared with first
COUNTERS = 1 << 20  # of shingle frequencies; their number is fixed, whatever the corpus


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs``: the id and ``class_id``, the smallest id among its near duplicates.

    Two texts are linked when the multisets of their five-word shingles (words in
    lower case, punctuation ignored) have a weighted Jaccard similarity of at least
    ``similarity``; a class is a connected component of these links. Texts of equal
    words are one class and are compared once. Candidates share a band of their
    signatures. In a bucket of many documents each is first compared with the
    bucket's hubs, the documents that meet most others in all their buckets. Where a
    bucket still spans several classes, its documents are joined by their rarest
    shingles, which finds every link that is left (see ``_rare_pairs``).

    Null and empty texts, and texts without letters or digits, are each alone.
    Rows without an id have no class (null). Rows that repeat an id share its class.
    Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    signed = texts.filter("id IS NOT NULL").mapInArrow(
        _sign, f"id {id_type}, copy_a bigint, copy_b bigint, size bigint, bands array<bigint>").transform(stored)
    # Texts of equal words: the smallest id stands for all of them.
    worded = signed.filter("size > 0")
    first = worded.groupBy("copy_a", "copy_b").agg(F.min("id").alias("first")).transform(stored)
    copies = worded.select("id", "copy_a", "copy_b").join(first, ["copy_a", "copy_b"]).select("id", "first").transform(stored)
    members = signed.join(copies.filter("id = first").select("id").distinct(), "id").select(
        "id", "size", F.explode("bands").alias("bucket"))
    crowded = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("crowd")).filter("crowd > 1")
    members = members.join(crowded, "bucket").transform(stored)
    reach = members.groupBy("id").agg(F.sum("crowd").alias("reach"))
    members = members.join(reach, "id").select("id", "size", "bucket", "reach")
    # The ids grow with the corpus: the plan is the one for many of them, whatever their number.
    bags = texts.join(reach.select("id").hint("merge"), "id").mapInArrow(
        _bags, f"id {id_type}, bag binary").dropDuplicates(["id"]).transform(stored)

    links = _verified(bags, _hub_pairs(members, similarity), similarity).transform(stored)
    classes = connected_components(links).withColumnRenamed("node", "id")
    members = members.join(classes, "id", "left").select("id", "bucket", F.coalesce("component", "id").alias("class"))
    split = members.groupBy("bucket").agg(F.min("class").alias("a"), F.max("class").alias("b")).filter("a <> b")
    apart = members.join(split.select("bucket"), "bucket").select("id", "class").distinct()
    apart = apart.hint("merge").join(bags, "id").transform(stored)
    links = links.union(_verified(bags, _rare_pairs(apart, similarity), similarity).transform(stored))
    same = copies.filter("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    classes = connected_components(links)
    # Copies follow the document that stands for them; a class has the smallest id of all.
    near = same.select(F.col("a").alias("id"), F.col("b").alias("first")).join(
        classes.withColumnRenamed("node", "first"), "first", "left").select(
        "id", F.coalesce("component", "first").alias("class_id"))
    near = near.union(classes.select("node", "component")).groupBy("id").agg(F.min("class_id").alias("class_id"))
    out = texts.select("id").join(near, "id", "left").select("id", F.coalesce("class_id", "id").alias("class_id"))
    return out.withColumnRenamed("id", id_col)


def _hub_pairs(members: DataFrame, similarity: float) -> DataFrame:
    """Distinct pairs (a, b), a < b, of a bucket's hubs with its members; sizes must allow the similarity."""
    order = Window.partitionBy("bucket").orderBy(F.desc("reach"), "id")
    hubs = members.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= HUBS)
    hubs = hubs.select("bucket", F.col("id").alias("hub"), F.col("size").alias("hub_size"))
    near = (F.col("id") != F.col("hub")) & (F.least("size", "hub_size") >= similarity * F.greatest("size", "hub_size"))
    return members.join(hubs, "bucket").filter(near).select(
        F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()


def _rare_pairs(apart: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of different classes that may reach the similarity; none that reaches it is missing.

    With all shingles in one common order, two similar texts share one among the
    first fifth or so of each. The order is from rare to frequent, so such a shingle
    has few owners. What follows it in both texts must still suffice for the
    similarity, which also parts the members of large groups that only share a core.
    Frequencies come from a table of fixed size; shingles that share a counter only
    change the order, not the result.
    """
    id_type = apart.schema["id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for bag in batch["bag"]:
                np.add.at(total, _counter(_elements(bag)), 1)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["counter", "owners"])

    counted = apart.select("bag").mapInArrow(count, "counter bigint, owners bigint").groupBy("counter").agg(
        F.sum("owners").alias("owners")).toArrow()
    owners = np.zeros(COUNTERS, np.int64)
    owners[counted["counter"].to_numpy()] = counted["owners"].to_numpy()
    owners = apart.sparkSession.sparkContext.broadcast(owners)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, shingle, rank, size = [], [], [], []
            for i, bag in enumerate(batch["bag"]):
                element = _elements(bag)
                often = owners.value[_counter(element)]
                first = np.lexsort((element, often))[: len(element) - math.ceil(similarity * len(element) - 1e-9) + 1]
                place = np.flatnonzero(often[first] > 1)  # the others have no second owner
                row.append(np.full(len(place), i))
                shingle.append(element[first[place]].view(np.int64))
                rank.append(place)
                size.append(np.full(len(place), len(element)))
            if row:
                row = pa.array(np.concatenate(row))
                yield pa.RecordBatch.from_arrays([
                    batch["id"].take(row), batch["class"].take(row),
                    *(pa.array(np.concatenate(column)) for column in (shingle, rank, size))],
                    ["id", "class", "shingle", "rank", "size"])

    rare = apart.select("id", "class", "bag").mapInArrow(
        rarest, f"id {id_type}, class {id_type}, shingle bigint, rank bigint, size bigint").transform(stored)
    split = rare.groupBy("shingle").agg(F.min("class").alias("a"), F.max("class").alias("b")).filter("a <> b")
    rare = rare.join(split.select("shingle"), "shingle").transform(stored)
    x, y = rare.alias("x"), rare.alias("y")
    left = F.least(F.col("x.size") - F.col("x.rank"), F.col("y.size") - F.col("y.rank"))
    enough = left * (1 + similarity) >= similarity * (F.col("x.size") + F.col("y.size")) - 1e-6
    return x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.class") < F.col("y.class")) & enough).select(
        F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def _elements(bag: pa.BinaryScalar) -> np.ndarray:
    """Distinct 64-bit hashes for the shingles of a bag; the second copy of a shingle has another than the first."""
    shingle = np.frombuffer(bag.as_buffer(), np.uint32)
    copy = np.arange(len(shingle)) - np.searchsorted(shingle, shingle)
    return W.mix((shingle.astype(np.uint64) << np.uint64(32)) | copy.astype(np.uint64))


def _counter(element: np.ndarray) -> np.ndarray:
    return (element % np.uint64(COUNTERS)).astype(np.int64)


def _verified(bags: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose multisets of shingles reach the similarity."""
    id_type = bags.schema["id"].dataType.simpleString()
    both = pairs.join(bags.select(F.col("id").alias("a"), F.col("bag").alias("bag_a")), "a").join(
        bags.select(F.col("id").alias("b"), F.col("bag").alias("bag_b")), "b")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [B.overlap(np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32))
                    >= similarity for x, y in zip(batch["bag_a"], batch["bag_b"])]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return both.select("a", "b", "bag_a", "bag_b").mapInArrow(check, f"a {id_type}, b {id_type}")


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copy keys, number of shingles and band keys of every text."""
    for batch in batches:
        for first, data, offsets in W.text_chunks(batch["text"]):
            found = W.words(data, offsets)
            row, _, shingle = W.shingles(found)
            bands = B.band_keys(B.signatures(found.rows, *B.multisets(row, shingle)), PER_BAND)
            # Order matters for copies: words are summed with weights by their place in the text.
            place = np.arange(len(found.hash)) - np.repeat(np.cumsum(found.counts) - found.counts, found.counts)
            keys = [_row_sums(W.mix(found.hash ^ W.mix(place.astype(np.uint64) + np.uint64(salt))), found)
                    for salt in (1, 1 << 40)]
            ends = np.arange(found.rows + 1, dtype=np.int32) * bands.shape[1]
            yield pa.RecordBatch.from_arrays([
                batch["id"].slice(first, found.rows), *(pa.array(k.view(np.int64)) for k in keys),
                pa.array(np.bincount(row, minlength=found.rows)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel().view(np.int64)))],
                ["id", "copy_a", "copy_b", "size", "bands"])


def _row_sums(values: np.ndarray, found: W.Words) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
    ends = np.cumsum(found.counts)
    return total[ends] - total[ends - found.counts]


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted shingle hashes of every text, repeats included, 32 bits each."""
    for batch in batches:
        for first, data, offsets in W.text_chunks(batch["text"]):
            row, _, shingle = W.shingles(W.words(data, offsets))
            key = np.sort((row.astype(np.uint64) << np.uint64(32)) | (shingle >> np.uint64(32)))
            ends = np.searchsorted(key >> np.uint64(32), np.arange(len(offsets)).astype(np.uint64)) * 4
            bags = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [
                None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(key.astype(np.uint32))])
            yield pa.RecordBatch.from_arrays([batch["id"].slice(first, len(offsets) - 1), bags.cast(pa.binary())],
                                             ["id", "bag"])
