"""How two tokenizers cut the same texts: groups of tokens that cover the same bytes, and which tokens go together.

Tokens of both sides are byte intervals. Sorted by their starts, a new group begins
where a start reaches the largest end so far; only there do both tokenizers cut.
"""

from __future__ import annotations

import dataclasses
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tickwise.llm import byte_pairs as B
from tickwise.llm import wordhash as W

CACHED_WORDS = 2_000_000  # encoded words a Python worker keeps; beyond that it starts afresh
_BLANK = 32


@dataclasses.dataclass
class Pieces:
    """A piece model, the bytes that each of its tokens stands for, and words that are encoded already.

    Words are blanks and what follows them. No piece goes on after a word's end, so each
    word has the same tokens wherever it stands, and is encoded once.
    """

    model: SentencePieceProcessor
    token_bytes: np.ndarray
    token_start: np.ndarray
    known: np.ndarray = dataclasses.field(default_factory=lambda: np.zeros(0, np.uint64))  # sorted hashes
    place: np.ndarray = dataclasses.field(default_factory=lambda: np.zeros(0, np.int64))
    count: np.ndarray = dataclasses.field(default_factory=lambda: np.zeros(0, np.int64))
    tokens: np.ndarray = dataclasses.field(default_factory=lambda: np.zeros(0, np.int64))

    @property
    def token_length(self) -> np.ndarray:
        return np.diff(self.token_start)

    def encode(self, data: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(tokens, number of tokens of each row) of texts that start with a blank, which the model puts there itself."""
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(len(begin) - 1, np.int64)
        blank = data == _BLANK
        start = blank.copy()
        start[1:] &= ~blank[:-1]
        start[begin[:-1][np.diff(begin) > 0]] = True
        start = np.flatnonzero(start)
        stop = np.append(start[1:], len(data))
        up, down = W.Powers.upto(len(data) + 1)
        prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(W.mix(data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=prefix[1:])
        word, example, back = np.unique(W.mix((prefix[stop] - prefix[start]) * down[start]), return_index=True, return_inverse=True)
        if len(self.known) > CACHED_WORDS:
            self.known, self.tokens = np.zeros(0, np.uint64), np.zeros(0, np.int64)
            self.place = self.count = np.zeros(0, np.int64)
        at = np.searchsorted(self.known, word)
        there = at < len(self.known)
        there[there] = self.known[at[there]] == word[there]
        new = np.flatnonzero(~there)
        if len(new):
            text = data.tobytes()
            found = self.model.encode([text[start[i] + 1: stop[i]].decode("utf-8") for i in example[new]], num_threads=1)
            found = [x or [self.model.piece_to_id("▁")] for x in found]  # a single blank
            count = np.array([len(x) for x in found], np.int64)
            at = at[new]
            self.place = np.insert(self.place, at, len(self.tokens) + np.cumsum(count) - count)
            self.count = np.insert(self.count, at, count)
            self.known = np.insert(self.known, at, word[new])
            self.tokens = np.concatenate([self.tokens, np.fromiter(chain.from_iterable(found), np.int64, int(count.sum()))])
        at = np.searchsorted(self.known, word)[back]
        count = self.count[at]
        end = np.cumsum(count)
        tokens = self.tokens[np.repeat(self.place[at] - (end - count), count) + np.arange(end[-1])]
        return tokens, np.diff(np.concatenate([[0], end])[np.searchsorted(start, begin)])


@lru_cache(maxsize=2)
def load_pieces(content: bytes) -> Pieces:
    """Read a model file of the sentencepiece library."""
    model = SentencePieceProcessor(model_proto=content)
    spelled = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
               for i in range(model.vocab_size())]
    if any(b" " in s.lstrip(b" ") for s in spelled):
        raise ValueError("the model has pieces that reach from one word into the next")
    return Pieces(model, np.frombuffer(b"".join(spelled), np.uint8), np.concatenate([[0], np.cumsum([len(s) for s in spelled])]))


@lru_cache(maxsize=2)
def plain_vocabulary(content: str) -> B.Vocabulary:
    """A byte-level vocabulary that reads the names of special tokens in a text as plain text."""
    return dataclasses.replace(B.parse_vocabulary(content), special={})


def shared_model(spark: SparkSession, path: str):
    """The piece model's content for all tasks: read once, so that it may lie in any store."""
    if os.path.exists(path):
        with open(path, "rb") as file:
            return spark.sparkContext.broadcast(file.read())
    return spark.sparkContext.broadcast(bytes(spark.read.format("binaryFile").load(path).first()["content"]))


def align_tokens(docs: DataFrame, vocabulary: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_a, n_b, n_groups, groups, links, times) of every text.

    ``vocabulary`` is the path of a byte-level BPE file (side A), ``pieces`` that of a
    piece model (side B). Both read the text with a blank in front, A because it is put
    there, B by itself. ``groups`` spells the aligned ids: ``a1,a2|b1;a3|b2,b3``. A token
    of A and one of B are linked where they end at the same byte; ``links`` packs the
    distinct pairs of ids as 64-bit integers (A's id in the upper half), ``times`` how
    often each occurs as 32-bit ones.

    A text that is null, empty, or that either side does not spell exactly has no tokens.
    Rows that repeat an id each give a row. Other columns are not read.
    """
    content, model = B.shared_vocabulary(docs, vocabulary), shared_model(docs.sparkSession, pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_side, b_side = plain_vocabulary(content.value), load_pieces(model.value)
        for batch in batches:
            for first, data, offsets in W.text_chunks(batch["text"]):
                rows = [pa.array(column) for column in zip(*align_chunk(data, offsets, a_side, b_side))]
                yield pa.RecordBatch.from_arrays([batch["id"].slice(first, len(offsets) - 1), *rows], names)

    names = ["id", "n_a", "n_b", "n_groups", "groups", "links", "times"]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    out = texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, n_a bigint, n_b bigint, n_groups bigint, "
                                "groups string, links binary, times binary")
    return out.withColumnRenamed("id", id_col)


@lru_cache(maxsize=4)
def _digits(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal numbers below ``count``, each with a place for the sign that follows it, and where they start."""
    spelled = [b"%d," % i for i in range(count)]
    return np.frombuffer(b"".join(spelled), np.uint8), np.concatenate([[0], np.cumsum([len(s) for s in spelled])])


def coalesce(a_start: np.ndarray, a_end: np.ndarray, b_start: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every A and every B interval; groups are numbered from 0 and never overlap."""
    start, end = np.concatenate([a_start, b_start]), np.concatenate([a_end, b_end])
    order = np.lexsort((end, start))
    reach = np.maximum.accumulate(end[order])
    new = np.ones(len(order), bool)
    new[1:] = start[order][1:] >= reach[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new) - 1
    return group[: len(a_start)], group[len(a_start):]


def align_chunk(data: np.ndarray, offsets: np.ndarray, a_side: B.Vocabulary, b_side: Pieces) -> Iterator[tuple]:
    """(n_a, n_b, n_groups, groups, links, times) of each text of one chunk."""
    rows = len(offsets) - 1
    filled = np.diff(offsets) > 0
    # Every text with a blank in front.
    spaced = np.insert(data, offsets[:-1][filled], _BLANK)
    begin = np.concatenate([[0], np.cumsum(np.diff(offsets) + filled)])
    a, a_count = B.encode_chunk(spaced, begin, a_side)
    a = a.astype(np.int64)
    b, b_count = b_side.encode(spaced, begin)
    same = filled & _spells(a, a_count, a_side, spaced, begin) & _spells(b, b_count, b_side, spaced, begin)
    a, b = a[np.repeat(same, a_count)], b[np.repeat(same, b_count)]
    a_count, b_count = a_count * same, b_count * same

    a_end, b_end = np.cumsum(a_side.token_length[a]), np.cumsum(b_side.token_length[b])
    a_group, b_group = coalesce(a_end - a_side.token_length[a], a_end, b_end - b_side.token_length[b], b_end)
    # Within a group, the tokens of A come first; of every group, the last of both sides are linked.
    a_last = np.flatnonzero(np.append(a_group[1:] != a_group[:-1], True)[: len(a)])
    b_last = np.flatnonzero(np.append(b_group[1:] != b_group[:-1], True)[: len(b)])
    a_place = np.arange(len(a)) + np.searchsorted(b_group, a_group, "left")
    b_place = np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")
    token, sign = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    token[a_place], token[b_place] = a, b
    sign[a_place[a_last]], sign[b_place[b_last]] = ord("|"), ord(";")
    digits, starts = _digits(max(len(a_side.token_length), len(b_side.token_length)))
    length = np.diff(starts)[token]
    end = np.cumsum(length)
    written = digits[np.repeat(starts[token] - (end - length), length) + np.arange(end[-1] if len(end) else 0)]
    written[end - 1] = sign
    link = (a[a_last] << 32) | b[b_last]

    token_end = np.concatenate([[0], np.cumsum(a_count + b_count)])
    text_end = np.concatenate([[0], end])[token_end]
    link_end = np.searchsorted(a_last, np.concatenate([[0], np.cumsum(a_count)]))
    for i in range(rows):
        pair, times = np.unique(link[link_end[i]: link_end[i + 1]], return_counts=True)
        yield (int(a_count[i]), int(b_count[i]), int(link_end[i + 1] - link_end[i]),
               written[text_end[i]: max(text_end[i], text_end[i + 1] - 1)].tobytes().decode("ascii"),
               pair.astype("<i8").tobytes(), times.astype("<u4").tobytes())


def _spells(tokens: np.ndarray, count: np.ndarray, side, data: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Whether each row's tokens give exactly its bytes."""
    spelled, end = B.decode_tokens(tokens, side)
    at = np.concatenate([[0], end])[np.concatenate([[0], np.cumsum(count)])]
    same = np.diff(at) == np.diff(begin)
    if same.all():  # then a row's bytes lie at the same place on both sides
        wrong = np.flatnonzero(spelled != data)
        same[np.searchsorted(begin, wrong, "right") - 1] = False
        return same
    for i in np.flatnonzero(same):
        same[i] = np.array_equal(spelled[at[i]: at[i + 1]], data[begin[i]: begin[i + 1]])
    return same


def link_strengths(aligned: DataFrame) -> DataFrame:
    """Adds n_links, n_best and count_sum to the rows of ``align_tokens``, and drops the packed links.

    The count of a pair of ids is how often it is linked in all texts. ``n_best`` are a
    text's links whose pair has the highest count of all pairs with the same token of B,
    ties included; ``count_sum`` adds up the counts of the text's links.

    ``aligned`` is read twice and should be stored. Linked tokens end at the same byte, so
    one ends with the other: a token has no more partners than it and the vocabulary's
    longest tokens have bytes. The table of pairs that all tasks get is bounded by the two
    vocabularies, not by the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times, held = [], [], 0
        for batch in batches:
            for link, n in zip(batch["links"], batch["times"]):
                pairs.append(np.frombuffer(link.as_buffer(), "<i8"))
                times.append(np.frombuffer(n.as_buffer(), "<u4"))
                held += len(pairs[-1])
            if held > 1 << 22:
                pairs, times = ([x] for x in _summed(pairs, times))
                held = len(pairs[0])
        if held:
            pair, n = _summed(pairs, times)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], ["pair", "n"])

    counted = aligned.select("links", "times").mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pair, n = counted["pair"].to_numpy(), counted["n"].to_numpy()
    order = np.argsort(pair)
    pair, n = pair[order], n[order]
    highest = np.zeros(int((pair & 0xFFFFFFFF).max()) + 1 if len(pair) else 1, np.int64)
    np.maximum.at(highest, pair & 0xFFFFFFFF, n)
    table = aligned.sparkSession.sparkContext.broadcast((pair, n, n == highest[pair & 0xFFFFFFFF]))
    kept = [c for c in aligned.columns if c not in ("links", "times")]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count_of, best = table.value
        for batch in batches:
            times = [np.frombuffer(x.as_buffer(), "<u4").astype(np.int64) for x in batch["times"]]
            at = [np.searchsorted(known, np.frombuffer(x.as_buffer(), "<i8")) for x in batch["links"]]
            columns = [[int(t.sum()) for t in times], [int(t[best[i]].sum()) for i, t in zip(at, times)],
                       [int((t * count_of[i]).sum()) for i, t in zip(at, times)]]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *(pa.array(c, pa.int64()) for c in columns)],
                                             [*kept, "n_links", "n_best", "count_sum"])

    ddl = ", ".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in kept)
    return aligned.mapInArrow(look_up, f"{ddl}, n_links bigint, n_best bigint, count_sum bigint")


def _summed(pairs: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    pair, back = np.unique(np.concatenate(pairs), return_inverse=True)
    return pair, np.bincount(back, np.concatenate(times).astype(np.float64), len(pair)).astype(np.int64)
