"""A hidden Markov language model, trained by Baum-Welch over the whole corpus.

Latent states emit word classes: the commonest words are classes of their own, all
others share the class of their ending. Within its class a word has its smoothed
relative frequency. States, classes and the table of common words are bounded; the
counts of rare words stay in Spark, and their logarithms come to the documents by a
join. A rare word is one with less than a fixed share of all tokens, so that join
has no hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm import wordhash as W
from tickwise.llm.storage import stored

STATES = 8
ROUNDS = 4  # of Baum-Welch
OWN_CLASS = 2048  # class 0 is the end of a text, the others up to here are the commonest words
CLASSES = 4096
COMMON = 1 << 18  # at most so many words can have a share of 1 / COMMON of all tokens
STRETCH = 64  # tokens that are trained on together
_END = 0


@dataclass
class Chain:
    """Initial, transition and emission probabilities."""

    initial: np.ndarray  # (states)
    transition: np.ndarray  # (states, states)
    emission: np.ndarray  # (classes, states)

    @staticmethod
    def starting(class_counts: np.ndarray, states: int = STATES) -> Chain:
        """States that last, each with its own random tilt of the class frequencies."""
        tilt = np.random.default_rng(0).uniform(0.5, 1.5, (len(class_counts), states))
        emission = (class_counts[:, None] + 0.5) * tilt
        transition = np.full((states, states), 0.1 / max(states - 1, 1))
        np.fill_diagonal(transition, 0.9 if states > 1 else 1.0)
        return Chain(np.full(states, 1 / states), transition, emission / emission.sum(axis=0))

    def expected(self, observed: np.ndarray) -> np.ndarray:
        """Expected counts (initial, transition, emission in one flat array) of equally long, padded stretches.

        A class of -1 fills the end of a short stretch.
        """
        n, length = observed.shape
        states = len(self.initial)
        emission = np.vstack([self.emission, np.ones(states)])
        forward, scale = np.empty((length, n, states)), np.empty((length, n, 1))
        now = self.initial * emission[observed[:, 0]]
        for t in range(length):
            if t:
                now = (now @ self.transition) * emission[observed[:, t]]
            scale[t] = now.sum(axis=1, keepdims=True)
            now = forward[t] = now / scale[t]
        after, moves = np.ones((n, states)), np.zeros((states, states))
        for t in range(length - 1, -1, -1):
            onward = emission[observed[:, t]] * after / scale[t]
            forward[t] *= after
            if t:
                before = forward[t - 1] * (observed[:, t] >= 0)[:, None]
                moves += before.T @ onward
                after = onward @ self.transition.T
        held = observed.T.ravel() + 1
        emitted = [np.bincount(held, forward[:, :, k].ravel(), len(emission))[1:] for k in range(states)]
        return np.concatenate([forward[0].sum(axis=0), (moves * self.transition).ravel(), np.stack(emitted, 1).ravel()])

    def updated(self, counts: np.ndarray, class_counts: np.ndarray) -> Chain:
        """The next chain from summed expected counts; every state keeps a little of the overall frequencies."""
        k = len(self.initial)
        initial, moves, emitted = counts[:k] + 1, counts[k: k + k * k].reshape(k, k) + 1, counts[k + k * k:].reshape(-1, k)
        emitted = emitted + 0.5 * ((class_counts + 0.5) / (class_counts + 0.5).sum())[:, None] * len(class_counts)
        return Chain(initial / initial.sum(), moves / moves.sum(axis=1, keepdims=True), emitted / emitted.sum(axis=0))

    def log_likelihood(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural logarithm of the exact probability of each class sequence (scaled forward recursion)."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        length = np.array([len(texts[i]) for i in order])
        start = np.cumsum(length) - length
        flat = np.concatenate([texts[i] for i in order]) if len(texts) else np.zeros(0, int)
        total = np.zeros(len(texts))
        now = None
        for t in range(length[0] if len(length) else 0):
            live = int(np.searchsorted(-length, -t, "left"))  # texts that are longer than t
            now = (self.initial if now is None else now[:live] @ self.transition) * self.emission[flat[start[:live] + t]]
            scale = now.sum(axis=1)
            now /= scale[:, None]
            total[:live] += np.log(scale)
        out = np.empty(len(texts))
        out[order] = total
        return out


def _endings(data: np.ndarray, found: W.Words) -> np.ndarray:
    """The class of each word's ending: its length up to 3 and its last two bytes, lower case."""
    small = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint64)
    length = found.stop - found.start
    last, second = small[found.stop - 1], np.where(length > 1, small[np.maximum(found.stop - 2, 0)], 0)
    code = W.mix((np.minimum(length, 3).astype(np.uint64) << np.uint64(16)) | (second << np.uint64(8)) | last)
    return (OWN_CLASS + code % np.uint64(CLASSES - OWN_CLASS)).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, endings = [], []
        for _, data, offsets in W.text_chunks(batch["text"]):
            found = W.words(data, offsets, W.NON_SPACE)
            hashes.append(found.hash)
            endings.append(_endings(data, found))
        if hashes:
            word, at, n = np.unique(np.concatenate(hashes), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(np.concatenate(endings)[at]), pa.array(n)],
                                             ["word", "ending", "n"])


@dataclass
class _Tables:
    """Bounded tables that every task needs."""

    common: np.ndarray  # sorted hashes of the common words
    weight: np.ndarray  # log10 of their counts plus 0.5
    own: np.ndarray  # sorted hashes of words with a class of their own
    own_class: np.ndarray
    end_weight: float
    end_known: int


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position, whether it is there) of each key in a sorted table."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with two log10 probabilities of its whole text.

    ``held_out``, a condition over the columns of ``docs``, marks the texts that the
    model does not learn from (null counts as false). Tokens are words between ASCII
    white space, A-Z in lower case, and one end per text. ``base_score`` is a unigram
    model with 0.5 added to every count; ``score`` is the hidden Markov model.
    Columns: id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score, score.

    A null text counts as empty and has the end alone. Without training texts every
    token is unknown. Repeated rows are each scored, and each counts in training.
    Other columns of ``docs`` are not read.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    texts = texts.withColumn("key", F.xxhash64("id", "text"))
    learned = texts.filter(~F.col("held_out"))
    counts = learned.select("text").mapInArrow(_count_words, "word bigint, ending bigint, n bigint")
    counts = counts.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")).transform(stored)

    words, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    ends = learned.count()
    total, kinds = words + ends, kinds + (ends > 0)
    common = counts.filter(F.col("n") * COMMON >= total).toPandas()
    common["hash"] = common["word"].to_numpy(np.int64).view(np.uint64)
    common = common.sort_values("hash")
    own = common.sort_values(["n", "hash"], ascending=[False, True]).head(OWN_CLASS - 1)["hash"].to_numpy(np.uint64)
    by_ending = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("kinds")).toPandas()
    count, kind = np.zeros(CLASSES), np.zeros(CLASSES)
    count[by_ending["ending"]], kind[by_ending["ending"]] = by_ending["n"], by_ending["kinds"]
    own_class = np.arange(1, len(own) + 1)
    rows = common.set_index("hash").loc[own]
    np.subtract.at(count, rows["ending"].to_numpy(), rows["n"].to_numpy())
    np.subtract.at(kind, rows["ending"].to_numpy(), 1)
    count[own_class], kind[own_class] = rows["n"], 1
    count[_END] = ends
    # An unknown word can only come by its ending; a word or end with a class of its own is certain there.
    mass = count + 0.5 * kind + 0.5 * (np.arange(CLASSES) >= OWN_CLASS)
    mass[_END] = ends + 0.5
    order = np.argsort(own)
    tables = docs.sparkSession.sparkContext.broadcast(_Tables(
        common["hash"].to_numpy(np.uint64), np.log10(common["n"].to_numpy() + 0.5), own[order], own_class[order],
        float(np.log10(ends + 0.5)), int(ends > 0)))

    kept = [f.name for f in texts.schema if f.name != "text"]
    ddl = ", ".join(f"{c} {texts.schema[c].dataType.simpleString()}" for c in kept)
    read = texts.mapInArrow(_classes(tables, kept), f"{ddl}, n_tokens bigint, known bigint, rare bigint, "
                                                     "weight double, classes binary").transform(stored)
    chain = Chain.starting(count)
    stretches = read.filter(~F.col("held_out")).select("classes")
    for _ in range(ROUNDS if ends else 0):
        summed = stretches.mapInArrow(_expect(chain), "cell int, mass double").groupBy("cell").agg(F.sum("mass").alias("mass"))
        cells = summed.toPandas()  # one row for each parameter of the chain
        expected = np.zeros(STATES + STATES * STATES + CLASSES * STATES)
        expected[cells["cell"]] = cells["mass"]
        chain = chain.updated(expected, count)

    rare = texts.select("key", "text").mapInArrow(_rare_words(tables), "word bigint, keys array<bigint>")
    rare = rare.join(counts.select("word", "n"), "word", "left").select(
        F.explode("keys").alias("key"), F.log10(F.coalesce("n", F.lit(0)) + 0.5).alias("weight"),
        F.col("n").isNotNull().cast("bigint").alias("known"))
    rare = rare.groupBy("key").agg(F.sum("weight").alias("rare_weight"), F.sum("known").alias("rare_known"),
                                   F.count(F.lit(1)).alias("rare_all"))
    scored = read.mapInArrow(_likelihood(chain, np.log10(np.maximum(mass, 0.5)), kept), f"{ddl}, n_tokens bigint, known bigint, rare bigint, "
                                                       "weight double, chain double")
    # Rows that are repeated whole have one key: each gets its share of the sum.
    copies = F.coalesce(F.col("rare_all") / F.col("rare"), F.lit(1.0))
    weight = F.col("weight") + F.coalesce(F.col("rare_weight") / copies, F.lit(0.0))
    scale = float(np.log10(total + 0.5 * (kinds + 1)))
    return scored.join(rare, "key", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.col("known") + F.coalesce(F.round(F.col("rare_known") / copies), F.lit(0))).cast("bigint").alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"), (weight - F.col("n_tokens") * scale).alias("base_score"),
        (weight + F.col("chain")).alias("score"))


def _classes(tables, kept: list[str]):
    """Per text: tokens, common known ones, rare ones, summed log10 counts of common ones, and class numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = tables.value
        for batch in batches:
            for first, data, offsets in W.text_chunks(batch["text"]):
                found = W.words(data, offsets, W.NON_SPACE)
                at, common = _find(t.common, found.hash)
                weight = np.where(common, t.weight[at] if len(t.weight) else 0.0, 0.0)
                place, own = _find(t.own, found.hash)
                kind = np.where(own, t.own_class[place] if len(t.own) else 0, _endings(data, found)) if len(found.row) else place
                ends = np.cumsum(found.counts)
                flat = np.insert(kind, ends, _END).astype("<u2")
                known = np.bincount(found.row[common], minlength=found.rows)
                packed = pa.Array.from_buffers(pa.large_binary(), found.rows, [None, pa.py_buffer(
                    (np.concatenate([[0], ends + np.arange(1, found.rows + 1)]) * 2).astype(np.int64)), pa.py_buffer(flat)])
                yield pa.RecordBatch.from_arrays([
                    *(batch[c].slice(first, found.rows) for c in kept), pa.array(found.counts + 1),
                    pa.array(known + t.end_known), pa.array(found.counts - known),
                    pa.array(np.bincount(found.row, weight, found.rows) + t.end_weight), packed.cast(pa.binary())],
                    [*kept, "n_tokens", "known", "rare", "weight", "classes"])

    return run


def _rare_words(tables):
    """The words that are not common, each with the keys of the texts that hold it (once per occurrence)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = tables.value
        for batch in batches:
            hashes, keys = [], []
            key = batch["key"].to_numpy()
            for first, data, offsets in W.text_chunks(batch["text"]):
                found = W.words(data, offsets, W.NON_SPACE)
                rare = ~_find(t.common, found.hash)[1]
                hashes.append(found.hash[rare])
                keys.append(key[first + found.row[rare]])
            if hashes and sum(map(len, hashes)):
                word, key = np.concatenate(hashes), np.concatenate(keys)
                order = np.argsort(word, kind="stable")
                word = word[order]
                start = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
                lists = pa.ListArray.from_arrays(pa.array(np.append(start, len(word)).astype(np.int32)), pa.array(key[order]))
                yield pa.RecordBatch.from_arrays([pa.array(word[start].view(np.int64)), lists], ["word", "keys"])

    return run


def _sequences(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), "<u2").astype(np.int64) for x in batch["classes"]]


def _expect(chain: Chain):
    """Sum the expected counts of a partition's texts, cut into stretches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            texts = _sequences(batch)
            length = np.array([len(t) for t in texts])
            pieces = -(-length // STRETCH)
            flat = np.full((int(pieces.sum()), STRETCH), -1)
            begin = (np.cumsum(pieces) - pieces) * STRETCH
            flat.ravel()[np.repeat(begin - (np.cumsum(length) - length), length) + np.arange(length.sum())] = np.concatenate(texts)
            for part in range(0, len(flat), 2048):
                total = total + chain.expected(flat[part: part + 2048])
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["cell", "mass"])

    return run


def _likelihood(chain: Chain, log_mass: np.ndarray, kept: list[str]):
    """log10 of the probability of a text's classes, less the counts that its words are divided by."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _sequences(batch)
            value = chain.log_likelihood(texts) / np.log(10) - [log_mass[t].sum() for t in texts]
            names = [*kept, "n_tokens", "known", "rare", "weight"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(value)], [*names, "chain"])

    return run
