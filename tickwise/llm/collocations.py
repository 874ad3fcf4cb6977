"""Phrases whose words occur together more often than apart, mined with stripes.

A stripe belongs to a phrase and counts the words that follow it. The stripes of
one length give the phrases that are a word longer: their entries are the extensions,
an entry is the total of the next stripe, and the largest entries say which phrases
hardly occur outside a longer one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm import wordhash as W
from tickwise.llm.storage import stored

LONGEST = 5
LEAST = 100  # occurrences of a phrase
COVERED = 100  # per cent of a phrase's occurrences that lie in one longer phrase when it is dropped
TOP = 2000
UNKNOWN_LANGUAGE = "und"
MARKS = 26  # bits of the address in the map of frequent phrases: 8 MB, whatever the corpus
HEAVY = 1 << 12  # at most so many phrases of one length hold this part of all words; their stripes are split
SLICES = 1 << 12  # stripes travel in bundles; a phrase belongs to one, the parts of a split stripe to several
BLOCK_ENTRIES = 1 << 22  # occurrences that a task merges before it hands over stripes

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_WORDS = W.byte_codes(lambda b: b not in b" \t" + _BREAKS)
_BREAK = np.isin(np.arange(256), list(_BREAKS))
_LONGER = np.uint64(0xA24BAED4963EE407)


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST,
                 longest: int = LONGEST, covered: int = COVERED, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of every language.

    Texts are cut at ``. , ; : ! ?`` and line ends, and there into words at blanks and
    tabs; A-Z count as lower case. ``a`` is how often a phrase of 2 to ``longest`` words
    occurs, overlaps included, ``n`` the number of words of the language. A phrase can be
    cut in two parts that occur ``l`` and ``r`` times; the cut with the lowest score
    ``floor(1000 a n / (l r))`` counts, then the first. Phrases with fewer than ``least``
    occurrences are left out, and so are those of which one longer phrase covers
    ``covered`` per cent. Order: score, then ``a``, both descending, then the phrase in UTF-8.

    Null texts count as empty, a null language as ``und``. Repeated rows count each time.
    Without a frequent phrase the result is empty. Other columns are not read.
    """
    texts = docs.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
                        F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
    texts = texts.withColumn("salt", F.xxhash64("lang"))
    words = texts.mapInArrow(_count_words, "lang string, word string, key bigint, a bigint")
    words = words.groupBy("lang", "word", "key").agg(F.sum("a").alias("a")).transform(stored)
    totals = words.groupBy("lang").agg(F.sum("a").alias("n")).transform(stored)
    frequent = words.filter(F.col("a") >= least).transform(stored)

    # heads: occurrences of the first 1, 2, ... words; tails: of the last 1, 2, ... words.
    level = frequent.select("key", "lang", F.array("key").alias("words"), "a", F.array("a").alias("heads"), F.array("a").alias("tails"),
                            F.col("key").alias("rest"))
    total = totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    found = []
    for length in range(2, longest + 1):
        heavy = [r[0] for r in level.filter(F.col("a") * HEAVY >= total).select("key").collect()]  # at most HEAVY phrases
        known = docs.sparkSession.sparkContext.broadcast((marked(level), np.sort(np.array(heavy, np.int64).view(np.uint64))))
        stripes = texts.select("text", "salt").mapInArrow(
            _stripes(length, known), "slice int, stripes array<struct<prefix:bigint,next:array<bigint>,a:array<int>>>")
        level = _described(_merged(stripes, least), level, length).transform(stored)
        if level.isEmpty():
            break
        found.append(level)
    if not found:
        return texts.limit(0).select("lang", F.lit(0).cast("bigint").alias("rank"), F.col("text").alias("phrase"),
                                     *[F.lit(0).cast("bigint").alias(c) for c in ("a", "l", "r", "n", "score")])

    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.union(more)
    # A phrase within a longer one lies in one that is a word longer and at least as frequent.
    longer = phrases.select(F.explode(F.array_distinct(F.array("prefix", "rest"))).alias("key"), "a").groupBy("key").agg(F.max("a").alias("within"))
    phrases = phrases.join(longer, "key", "left").filter(F.col("within").isNull() | (100 * F.col("within") < covered * F.col("a")))
    scored = phrases.join(totals, "lang").select("lang", "key", "words", "a", "n", _weakest_cut().alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"))
    best = scored.withColumn("place", F.rank().over(order)).filter(F.col("place") <= top).transform(stored)
    # Only the phrases that stay, and those that tie with the last of them, are spelled out.
    spelled = best.select("key", F.posexplode("words").alias("at", "word_key")).join(
        frequent.select(F.col("key").alias("word_key"), "word"), "word_key")
    spelled = spelled.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelled"))
    best = best.join(spelled, "key").withColumn("phrase", F.array_join("spelled.word", " "))
    final = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return best.withColumn("rank", F.row_number().over(final).cast("bigint")).filter(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def _merged(stripes: DataFrame, least: int) -> DataFrame:
    """Add up the stripes of each phrase entry by entry; entries below ``least`` go."""
    dealt = stripes.repartition("slice").select("slice", F.inline("stripes")).select(
        "slice", "prefix", F.inline(F.arrays_zip("next", "a")))
    return dealt.groupBy("slice", "prefix", "next").agg(F.sum("a").alias("a")).filter(F.col("a") >= least).drop("slice")


def _described(longer: DataFrame, level: DataFrame, length: int) -> DataFrame:
    """Give the new phrases their keys, language, words, and how often their first and last words occur."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix, word, inner = (batch[c].to_numpy().view(np.uint64) for c in ("prefix", "next", "inner"))
            rest = W.mix(inner * _LONGER + word) if length > 2 else word
            keys = [pa.array(x.view(np.int64)) for x in (W.mix(prefix * _LONGER + word), rest)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *keys], [*batch.schema.names, "key", "rest"])

    first = longer.join(level.select(F.col("key").alias("prefix"), F.col("rest").alias("inner"), "lang", "words", "heads"), "prefix")
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in first.schema)
    last = level.select(F.col("key").alias("rest"), "tails")
    return first.mapInArrow(keyed, f"{kept}, key bigint, rest bigint").join(last, "rest").select(
        "key", "lang", F.array_append("words", F.col("next")).alias("words"), "a", F.array_append("heads", F.col("a")).alias("heads"),
        F.array_append("tails", F.col("a")).alias("tails"), "rest", "prefix")


def _weakest_cut() -> Column:
    """struct<score, after, l, r> of the cut with the lowest score; products take more than 64 bits."""
    wide = lambda x: x.cast("decimal(19,0)")

    def cut(after: Column) -> Column:
        l, r = F.get("heads", after - 1), F.get("tails", F.size("words") - after - 1)
        together = F.lit(1000).cast("decimal(4,0)") * (F.col("a").cast("decimal(15,0)") * wide(F.col("n")))
        return F.struct(F.call_function("div", together, wide(l) * wide(r)).alias("score"), after.alias("after"), l.alias("l"), r.alias("r"))

    return F.array_min(F.transform(F.sequence(F.lit(1), F.size("words") - 1), cut))


def marked(level: DataFrame) -> np.ndarray:
    """A map with a bit for every phrase; others rarely find theirs set, and then only cost some work."""
    place = F.shiftrightunsigned("key", 64 - MARKS)
    rows = level.select(F.shiftright(place, 6).alias("cell"), F.expr("shiftleft(1L, cast(shiftrightunsigned(key, %d) & 63 as int))" % (64 - MARKS))
                        .alias("bit")).groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()  # at most 2**20 rows
    cells = np.zeros(1 << (MARKS - 6), np.int64)
    cells[rows["cell"].to_numpy()] = rows["bits"].to_numpy()
    return cells.view(np.uint64)


def _is_marked(cells: np.ndarray, key: np.ndarray) -> np.ndarray:
    place = key >> np.uint64(64 - MARKS)
    return (cells[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) != 0


def _read(data: np.ndarray, offsets: np.ndarray, salt: np.ndarray) -> tuple[W.Words, np.ndarray, np.ndarray]:
    """The words of a chunk, their keys (by language) and the number of the piece that each lies in."""
    found = W.words(data, offsets, _WORDS)
    piece = np.cumsum(_BREAK[data])[found.start] + found.row if len(found.row) else found.row
    return found, W.mix(found.hash ^ salt[found.row]), piece


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, word, key, a) of the words in a partition, merged over many texts."""
    small = np.arange(256, dtype=np.uint8)
    small[65:91] += 32
    held, entries = [], 0
    for batch in batches:
        salt = batch["salt"].to_numpy().view(np.uint64)
        for first, data, offsets in W.text_chunks(batch["text"]):
            found, key, _ = _read(data, offsets, salt[first: first + len(offsets) - 1])
            if not len(key):
                continue
            key, at, a = np.unique(key, return_index=True, return_counts=True)
            length = found.stop[at] - found.start[at]
            end = np.cumsum(length)
            letters = small[data[np.repeat(found.start[at] - (end - length), length) + np.arange(end[-1])]]
            word = pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(np.concatenate([[0], end]).astype(np.int64)), pa.py_buffer(letters)])
            held.append((key, a, word, batch["lang"].take(pa.array(first + found.row[at]))))
            entries += len(key)
            if entries >= BLOCK_ENTRIES // 4:
                held = [_distinct_words(held)]
                if len(held[0][0]) >= BLOCK_ENTRIES // 8:
                    yield _word_batch(*held.pop())
                entries = sum(len(h[0]) for h in held)
    if held:
        yield _word_batch(*_distinct_words(held))


def _distinct_words(held: list[tuple]) -> tuple:
    key, at, back = np.unique(np.concatenate([h[0] for h in held]), return_index=True, return_inverse=True)
    a = np.bincount(back, np.concatenate([h[1] for h in held]), len(key)).astype(np.int64)
    return key, a, *(pa.concat_arrays([h[i] for h in held]).take(pa.array(at)) for i in (2, 3))


def _word_batch(key: np.ndarray, a: np.ndarray, word: pa.Array, lang: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([lang, word.cast(pa.string()), pa.array(key.view(np.int64)), pa.array(a)], ["lang", "word", "key", "a"])


def _stripes(length: int, known):
    """Stripes of the phrases of ``length - 1`` words in a partition, merged over many texts.

    Only words are counted with which both the first and the last ``length - 1`` words
    of the longer phrase are frequent: no other phrase can be frequent itself.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, heavy = known.value
        held, entries = [], 0
        for batch in batches:
            salt = batch["salt"].to_numpy().view(np.uint64)
            for first, data, offsets in W.text_chunks(batch["text"]):
                _, word, piece = _read(data, offsets, salt[first: first + len(offsets) - 1])
                key = word
                for size in range(2, length):
                    key = W.mix(key[:-1] * _LONGER + word[size - 1:])
                if len(word) < length:
                    continue
                frequent = _is_marked(cells, key)
                at = np.flatnonzero(frequent[:-1] & frequent[1:] & (piece[length - 1:] == piece[: 1 - length]))
                held.append(np.stack([key[at], word[at + length - 1]]))
                entries += len(at)
                if entries >= BLOCK_ENTRIES:
                    yield _pack(np.concatenate(held, axis=1), heavy)
                    held, entries = [], 0
        if entries:
            yield _pack(np.concatenate(held, axis=1), heavy)

    return run


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values starts in sorted columns."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _pack(occurrences: np.ndarray, heavy: np.ndarray) -> pa.RecordBatch:
    """Count equal occurrences and lay them out as stripes, in bundles by slice."""
    prefix, word = occurrences
    dealt = np.where(np.isin(prefix, heavy), W.mix(prefix ^ W.mix(word)), prefix) % np.uint64(SLICES)
    order = np.lexsort((word, prefix, dealt))
    prefix, word, dealt = prefix[order], word[order], dealt[order]
    entry = _changes(prefix, word)
    a = np.diff(np.append(entry, len(word)))
    stripe = np.searchsorted(entry, _changes(dealt, prefix))
    bundle = np.searchsorted(entry[stripe], _changes(dealt))
    ends = pa.array(np.append(stripe, len(entry)).astype(np.int32))
    stripes = pa.StructArray.from_arrays([
        pa.array(prefix[entry[stripe]].view(np.int64)), pa.ListArray.from_arrays(ends, pa.array(word[entry].view(np.int64))),
        pa.ListArray.from_arrays(ends, pa.array(a.astype(np.int32)))], ["prefix", "next", "a"])
    return pa.RecordBatch.from_arrays([
        pa.array(dealt[entry[stripe[bundle]]].astype(np.int32)),
        pa.ListArray.from_arrays(pa.array(np.append(bundle, len(stripe)).astype(np.int32)), stripes)], ["slice", "stripes"])
