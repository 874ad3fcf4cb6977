"""Benchmark passages inside documents: SimHash of item-sized windows, Hamming blocks, exact overlap."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm import wordhash as W
from tickwise.llm.bagminhash import overlap
from tickwise.llm.storage import stored

SIMILARITY = 0.8
RADIUS = 20  # differing bits of 64; windows of similarity 0.8 differ in 10 on average
BLOCKS = RADIUS + 1  # fingerprints within the radius agree in at least one of so many blocks
_MAP_BITS = 22  # the map of benchmark shingles has a fixed size, whatever the benchmark's
_WINDOW = "size int, first_word bigint, shingles int, fingerprint bigint, bag binary"


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """(document id, item id, similarity, first_word, words) of every benchmark item that a document contains.

    For every length that items have, windows of as many words slide over the
    documents. A window and an item of its length are compared when their SimHash
    fingerprints differ in at most ``RADIUS`` bits, which blocks of the fingerprints
    find without comparing all pairs; the weighted Jaccard similarity of their
    five-word shingles then decides. A window only gets a fingerprint if enough of
    its shingles are marked in a map of the shingles of items of that length; the
    map has no false negatives, so no window that reaches the similarity is skipped.
    Of overlapping windows the best, then the first, is returned.

    Words are runs of letters and digits in lower case. Null texts count as empty.
    An item of fewer than five words is only found in a document of just these words;
    texts without words match nothing. Rows that repeat a document id or an item id
    count as one. Other columns are not read.
    """
    spark = docs.sparkSession
    item_type, id_type = items.schema[item_col].dataType.simpleString(), docs.schema[id_col].dataType.simpleString()
    wanted = items.select(F.col(item_col).alias("id"), F.col(item_text).cast("string").alias("text"))
    prints = wanted.mapInArrow(_fingerprint_items, f"id {item_type}, {_WINDOW}").transform(stored)
    sizes = sorted(r[0] for r in prints.select("size").distinct().collect())
    # At most 2**22 places, however many items there are.
    places = prints.select("size", "bag").mapInArrow(_mark, "place int").distinct().toPandas()["place"].to_numpy()
    marks = np.zeros(1 << _MAP_BITS, bool)
    marks[places] = True
    shared = spark.sparkContext.broadcast((np.packbits(marks), sizes))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed, lengths = shared.value
        marked = np.unpackbits(packed).astype(bool)
        for batch in batches:
            for first, data, offsets in W.text_chunks(batch["text"]):
                for row, *columns in _candidates(data, offsets, marked, lengths, similarity):
                    yield pa.RecordBatch.from_arrays([batch["id"].slice(first).take(pa.array(row)), *columns],
                                                     ["id", *_names()])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = _blocks(texts.mapInArrow(windows, f"id {id_type}, {_WINDOW}")).alias("d")
    known = _blocks(prints).alias("i")
    distance = F.bit_count(F.col("d.fingerprint").bitwiseXOR(F.col("i.fingerprint")))
    pairs = found.join(known, ["size", "block", "bits"]).filter(distance <= RADIUS).select(
        F.col("d.id").alias("id"), F.col("i.id").alias("item"), "size", "d.first_word", "d.bag",
        F.col("i.bag").alias("item_bag"))
    # A pair that agrees in several blocks is compared once.
    pairs = pairs.dropDuplicates(["id", "item", "size", "first_word"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = [overlap(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64))
                     for a, b in zip(batch["bag"], batch["item_bag"])]
            out = pa.RecordBatch.from_arrays([batch["id"], batch["item"], pa.array(value, pa.float64()),
                                              batch["first_word"], batch["size"]],
                                             ["id", "item", "similarity", "first_word", "words"])
            yield out.filter(pa.array([v >= similarity for v in value], pa.bool_()))

    hits = pairs.mapInArrow(verify, f"id {id_type}, item {item_type}, similarity double, first_word bigint, words int")
    short = wanted.mapInArrow(_short_texts, f"id {item_type}, words int, whole bigint").withColumnRenamed("id", "item").distinct()
    short = texts.mapInArrow(_short_texts, f"id {id_type}, words int, whole bigint").distinct().join(short, ["words", "whole"])
    hits = hits.union(short.select("id", "item", F.lit(1.0), F.lit(0).cast("bigint"), "words"))
    best = F.min(F.struct((-F.col("similarity")).alias("s"), "first_word", "words")).alias("best")
    return hits.groupBy("id", "item").agg(best).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), (-F.col("best.s")).alias("similarity"),
        "best.first_word", "best.words")


def _names() -> list[str]:
    return [part.split()[0] for part in _WINDOW.split(", ")]


def _blocks(prints: DataFrame) -> DataFrame:
    """One row for every block of the fingerprint: 20 blocks of three bits and one of four."""
    cut = F.transform(F.sequence(F.lit(0), F.lit(BLOCKS - 1)), lambda b: F.expr("0").cast("long") + b)
    rows = prints.select("*", F.explode(cut).alias("block"))
    wide = F.when(F.col("block") == BLOCKS - 1, 15).otherwise(7)
    return rows.withColumn("bits", F.expr("shiftrightunsigned(fingerprint, cast(block * 3 as int))").bitwiseAND(wide))


def _place(shingle: np.ndarray, size: int) -> np.ndarray:
    """Where the map marks a shingle of items of this length."""
    return (W.mix(shingle + np.uint64(size)) >> np.uint64(64 - _MAP_BITS)).astype(np.int64)


def _simhash(bag: np.ndarray) -> np.ndarray:
    """Fingerprints of windows, one per row of ``bag``: each bit as in most of the row's shingles."""
    bits = np.unpackbits(np.ascontiguousarray(bag).view(np.uint8).reshape(*bag.shape, 8), axis=2)
    return np.packbits(bits.sum(axis=1, dtype=np.int32) * 2 > bag.shape[1], axis=1).view(np.int64).ravel()


def _rows(size: int, first_word: np.ndarray, bag: np.ndarray) -> list[pa.Array]:
    n, m = bag.shape
    return [pa.array(np.full(n, size, np.int32)), pa.array(first_word), pa.array(np.full(n, m, np.int32)),
            pa.array(_simhash(bag)), pa.array([row.tobytes() for row in bag], pa.binary())]


def _fingerprint_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in W.text_chunks(batch["text"]):
            found = W.words(data, offsets)
            _, at, shingle = W.shingles(found)
            begin = np.cumsum(found.counts) - found.counts
            for row in np.flatnonzero(found.counts >= W.SHINGLE_WORDS):
                a, b = np.searchsorted(at, (begin[row], begin[row] + found.counts[row]))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(first + row, 1), *_rows(int(found.counts[row]), np.zeros(1, np.int64), shingle[None, a:b])],
                    ["id", *_names()])


def _short_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and joint hash of the words of texts that are too short for a shingle."""
    for batch in batches:
        for first, data, offsets in W.text_chunks(batch["text"]):
            found = W.words(data, offsets)
            row, _, shingle = W.shingles(found)
            short = found.counts[row] < W.SHINGLE_WORDS
            yield pa.RecordBatch.from_arrays([batch["id"].slice(first).take(pa.array(row[short])), pa.array(found.counts[row[short]].astype(np.int32)),
                                              pa.array(shingle[short].view(np.int64))], ["id", "words", "whole"])


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of the map for the shingles of each item, for its length and for any length (0)."""
    for batch in batches:
        for size, bag in zip(batch["size"].to_pylist(), batch["bag"]):
            shingle = np.frombuffer(bag.as_buffer(), np.uint64)
            place = np.unique(np.concatenate([_place(shingle, size), _place(shingle, 0)]))
            yield pa.RecordBatch.from_arrays([pa.array(place.astype(np.int32))], ["place"])


def _candidates(data: np.ndarray, offsets: np.ndarray, marked: np.ndarray, sizes: list[int],
                similarity: float) -> Iterator[tuple]:
    """Row, then the columns of a window, for the windows with enough marked shingles.

    Two bags of m and n shingles reach a weighted Jaccard similarity s only if they
    share at least s * (m + n) / (1 + s) shingles.
    """
    found = W.words(data, offsets)
    row, at, shingle = W.shingles(found)
    if not len(row) or not sizes:
        return
    known = marked[_place(shingle, 0)]
    enough = np.bincount(row[known], minlength=found.rows) >= similarity * (min(sizes) - W.SHINGLE_WORDS + 1)
    enough &= found.counts >= W.SHINGLE_WORDS
    keep = np.flatnonzero(enough[row])
    if not len(keep):
        return
    row, at, shingle, known = row[keep], at[keep], shingle[keep], known[keep]
    begin = np.cumsum(found.counts) - found.counts
    starts = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
    lengths = np.diff(np.append(starts, len(row)))
    for size in sizes:
        m = size - W.SHINGLE_WORDS + 1
        hit = np.zeros(len(row) + 1, np.int64)
        near = np.flatnonzero(known)
        hit[near + 1] = marked[_place(shingle[near], size)]
        hit = np.cumsum(hit)
        span = np.repeat(np.minimum(m, lengths), lengths)  # a shorter document is one window
        first = np.arange(len(row))
        inside = first + span <= np.repeat(starts + lengths, lengths)
        first, span = first[inside], span[inside]
        first = first[hit[first + span] - hit[first] >= similarity * (m + span) / (1 + similarity) - 1e-9]
        width = np.minimum(m, lengths[np.searchsorted(starts, first, "right") - 1])
        for n in np.unique(width):
            for part in np.array_split(first[width == n], len(first) * n // 200_000 + 1):
                if len(part):
                    yield row[part], *_rows(size, at[part] - begin[row[part]], shingle[part[:, None] + np.arange(n)])
