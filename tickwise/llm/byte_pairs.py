"""Byte-level BPE encoding and decoding with batched NumPy merge rounds.

A chunk of texts is cut into pieces (words with their leading space, numbers,
runs of punctuation, white space) by comparing the classes of neighbouring
characters. Each distinct piece is encoded once: the symbols of all new pieces lie
in one flat array, and every round merges, in each piece, the neighbouring pair of
lowest rank, found by binary search over the sorted keys of all known pairs.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm import wordhash as W

CACHED_PIECES = 500_000  # known pieces a Python worker keeps; beyond that it starts afresh
_LETTER, _NUMBER, _SPACE, _OTHER = 1, 2, 3, 0
_NO_RANK = np.int64(1 << 40)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    every = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "\0" for c in range(0x110000))
    classes = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        for match in regex.finditer(pattern, every):
            classes[match.start(): match.end()] = kind
    return classes


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 bytes stand for themselves, the others for code points from 256 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass
class Vocabulary:
    """Tokens and merges of a vocabulary file, as arrays."""

    byte_token: np.ndarray  # the token of each single byte
    pair: np.ndarray  # sorted keys left << 32 | right
    rank: np.ndarray
    merged: np.ndarray
    token_bytes: np.ndarray  # the bytes of all tokens, one after the other
    token_start: np.ndarray
    special: dict[str, int]
    known: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))  # sorted hashes of encoded pieces
    known_start: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    known_count: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    tokens: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint32))

    @property
    def token_length(self) -> np.ndarray:
        return np.diff(self.token_start)


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE file in the JSON format of the tokenizers library."""
    with open(path, encoding="utf-8") as file:
        return parse_vocabulary(file.read())


@lru_cache(maxsize=2)
def parse_vocabulary(content: str) -> Vocabulary:
    stored = json.loads(content)
    ids, symbols = stored["model"]["vocab"], byte_symbols()
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    spelled = {i: bytes(symbols[c] for c in token) for token, i in ids.items() if token not in special}
    spelled |= {i: token.encode() for token, i in special.items()}
    parts = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
    merges = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
    pair = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
    order = np.argsort(pair)
    return Vocabulary(
        byte_token=np.array([ids[c] for c, _ in sorted(symbols.items(), key=lambda s: s[1])], np.int64),
        pair=pair[order], rank=order.astype(np.int64), merged=np.array([ids[a + b] for a, b in merges], np.int64)[order],
        token_bytes=np.frombuffer(b"".join(parts), np.uint8),
        token_start=np.concatenate([[0], np.cumsum([len(p) for p in parts])]), special=special)


def merge_rounds(symbols: np.ndarray, piece: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Merge the symbols of many pieces until no known pair is left; returns tokens and the piece of each."""
    done = []
    while len(symbols):
        together = piece[1:] == piece[:-1]
        key = symbols[:-1] << 32 | symbols[1:]
        at = np.minimum(np.searchsorted(vocabulary.pair, key), len(vocabulary.pair) - 1)
        rank = np.where(together & (vocabulary.pair[at] == key), vocabulary.rank[at], _NO_RANK)
        rank = np.append(rank, _NO_RANK)
        start = np.flatnonzero(np.concatenate([[True], ~together]))
        count = np.diff(np.append(start, len(symbols)))
        lowest = np.minimum.reduceat(rank, start)
        live = np.repeat(lowest < _NO_RANK, count)
        done.append((symbols[~live], piece[~live]))  # finished pieces leave the array
        chosen = live & (rank == np.repeat(lowest, count))
        # In a run such as "aaaa" the pairs overlap: every second one is merged, from the left.
        place = np.flatnonzero(chosen)
        first = np.concatenate([[True], np.diff(place) > 1]) if len(place) else np.zeros(0, bool)
        run = np.arange(len(place)) - np.maximum.accumulate(np.where(first, np.arange(len(place)), 0))
        place = place[run % 2 == 0]
        symbols = symbols.copy()
        symbols[place] = vocabulary.merged[at[place]]
        live[place + 1] = False
        symbols, piece = symbols[live], piece[live]
    if not done:
        return symbols, piece
    tokens, piece = (np.concatenate(x) for x in zip(*done))
    order = np.argsort(piece, kind="stable")
    return tokens[order], piece[order]


def _cut(points: np.ndarray, edge: np.ndarray) -> np.ndarray:
    """Where pieces start, for code points with True in ``edge`` where a text starts (and at the end)."""
    n = len(points)
    kind = character_classes()[points]
    start = edge[:-1].copy()
    start[1:] |= kind[1:] != kind[:-1]
    space = kind == _SPACE
    # The last white space before other text starts a piece, and a blank there belongs to what follows.
    follows = np.zeros(n, bool)
    follows[:-1] = ~space[1:] & ~edge[1:-1]
    last = space & follows
    blank = last & (points == 32)
    start |= last
    start[1:] &= ~blank[:-1]
    # 's 't 'm 'd 're 've 'll at the start of a piece stand alone.
    mark = np.flatnonzero((points == 39) & start)
    if len(mark):
        end = np.append(np.flatnonzero(edge)[1:], n)
        limit = end[np.searchsorted(end, mark, "right")]
        ahead = np.append(points, [0, 0])
        one, two = ahead[mark + 1], ahead[mark + 2]
        short = np.isin(one, [ord(c) for c in "stmd"]) & (mark + 1 < limit)
        long = np.zeros(len(mark), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b)) & (mark + 2 < limit)
        for chosen, length in ((mark[short], 2), (mark[long & ~short], 3)):
            start[chosen + 1] = False
            after = chosen + length
            start[after[after < n]] = True
    return start


def encode_chunk(data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """(tokens, number of tokens of each row) for the texts of one chunk."""
    rows = len(offsets) - 1
    if not len(data):
        return np.zeros(0, np.uint32), np.zeros(rows, np.int64)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    first_byte = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    row_start = np.searchsorted(first_byte, offsets)
    edge = np.zeros(len(points) + 1, bool)
    edge[row_start] = True
    edge[-1] = True
    specials = []
    for token, number in vocabulary.special.items():
        letters = np.frombuffer(token.encode("utf-32-le"), np.uint32)
        at = np.flatnonzero(points[: max(0, len(points) - len(letters) + 1)] == letters[0])
        for k in range(1, len(letters)):
            at = at[points[at + k] == letters[k]]
        at = at[np.searchsorted(row_start, at, "right") == np.searchsorted(row_start, at + len(letters) - 1, "right")]
        edge[at] = edge[at + len(letters)] = True
        specials.append((at, len(letters), number))
    start = _cut(points, edge)
    for at, length, _ in specials:
        for k in range(1, length):
            start[at + k] = False
    begin = np.flatnonzero(start)
    stop = np.append(begin[1:], len(points))
    up, down = W.Powers.upto(len(points) + 1)
    prefix = np.zeros(len(points) + 1, np.uint64)
    np.cumsum(W.mix(points.astype(np.uint64) + np.uint64(1)) * up[:-1], out=prefix[1:])
    piece = W.mix((prefix[stop] - prefix[begin]) * down[begin])
    for at, _, number in specials:
        piece[np.searchsorted(begin, at)] = np.uint64(number)  # hashes this small do not occur otherwise
    known, where = _lookup(piece, begin, stop, data, first_byte, vocabulary, {n for _, _, n in specials})
    count = vocabulary.known_count[where]
    token_end = np.cumsum(count)
    from_start = np.repeat(vocabulary.known_start[where] - (token_end - count), count)
    tokens = vocabulary.tokens[from_start + np.arange(token_end[-1] if len(token_end) else 0)]
    upto = np.concatenate([[0], token_end])[np.searchsorted(begin, row_start)]
    return tokens, np.diff(upto)


def _lookup(piece: np.ndarray, begin: np.ndarray, stop: np.ndarray, data: np.ndarray, first_byte: np.ndarray,
            vocabulary: Vocabulary, special: set[int]) -> tuple[np.ndarray, np.ndarray]:
    """Encode the pieces that are new, then find every piece among the known ones."""
    distinct, example, back = np.unique(piece, return_index=True, return_inverse=True)
    if len(vocabulary.known) > CACHED_PIECES:
        vocabulary.known, vocabulary.tokens = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        vocabulary.known_start = vocabulary.known_count = np.zeros(0, np.int64)
    at = np.searchsorted(vocabulary.known, distinct)
    new = np.ones(len(distinct), bool)
    inside = at < len(vocabulary.known)
    new[inside] = vocabulary.known[at[inside]] != distinct[inside]
    fresh = np.flatnonzero(new)
    if len(fresh):
        low, high = first_byte[begin[example[fresh]]], first_byte[stop[example[fresh]]]
        length = high - low
        flat = np.repeat(low - (np.cumsum(length) - length), length) + np.arange(length.sum())
        tokens, owner = merge_rounds(vocabulary.byte_token[data[flat]], np.repeat(np.arange(len(fresh)), length), vocabulary)
        count = np.bincount(owner, minlength=len(fresh))
        begins = np.cumsum(count) - count
        for number in special:
            own = np.flatnonzero(distinct[fresh] == np.uint64(number))
            tokens = np.append(tokens, number)
            begins[own], count[own] = len(tokens) - 1, 1
        begins = begins + len(vocabulary.tokens)
        vocabulary.tokens = np.concatenate([vocabulary.tokens, tokens.astype(np.uint32)])
        vocabulary.known = np.insert(vocabulary.known, at[fresh], distinct[fresh])
        vocabulary.known_start = np.insert(vocabulary.known_start, at[fresh], begins)
        vocabulary.known_count = np.insert(vocabulary.known_count, at[fresh], count)
    return distinct, np.searchsorted(vocabulary.known, distinct)[back]


def decode_tokens(tokens: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, end of each token in them)."""
    length = vocabulary.token_length[tokens]
    end = np.cumsum(length)
    flat = np.repeat(vocabulary.token_start[tokens] - (end - length), length) + np.arange(end[-1] if len(end) else 0)
    return vocabulary.token_bytes[flat], end


def shared_vocabulary(df: DataFrame, path: str):
    """The vocabulary file's content for all tasks: read once, by Spark, so that it may lie in any store."""
    if os.path.exists(path):
        with open(path, encoding="utf-8") as file:
            return df.sparkSession.sparkContext.broadcast(file.read())
    return df.sparkSession.sparkContext.broadcast(df.sparkSession.read.text(path, wholetext=True).first()[0])


def encode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, tokens) of every text; ``tokens`` packs the ids as little-endian unsigned 32-bit integers.

    ``vocabulary`` is the path of a byte-level BPE file. The result equals that of
    the tokenizers library without truncation, padding or added special tokens;
    special tokens that are spelled out in a text are recognised. Null texts count
    as empty and have no tokens. Rows that repeat an id each give a row. Other
    columns of ``docs`` are not read.
    """
    content = shared_vocabulary(docs, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = parse_vocabulary(content.value)
        for batch in batches:
            for first, data, offsets in W.text_chunks(batch["text"]):
                tokens, count = encode_chunk(data, offsets, known)
                ends = np.concatenate([[0], np.cumsum(count)]) * 4
                packed = pa.Array.from_buffers(pa.large_binary(), len(count), [
                    None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(tokens.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([batch["id"].slice(first, len(count)), pa.array(count.astype(np.int64)),
                                                  packed.cast(pa.binary())], ["id", "n_tokens", "tokens"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    out = texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, n_tokens bigint, tokens binary")
    return out.withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, vocabulary: str, tokens_col: str = "tokens", text_col: str = "text") -> DataFrame:
    """Replace packed tokens by the text they spell, special tokens included.

    Bytes that are no valid UTF-8 become the replacement character. Null tokens
    give an empty text. All other columns stay.
    """
    content = shared_vocabulary(encoded, vocabulary)
    others = [c for c in encoded.columns if c != tokens_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = parse_vocabulary(content.value)
        for batch in batches:
            texts = []
            for value in batch[tokens_col]:
                raw = value.as_buffer()
                spelled, _ = decode_tokens(np.frombuffer(raw, "<u4") if raw is not None else np.zeros(0, np.uint32), known)
                texts.append(spelled.tobytes().decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), pa.array(texts, pa.string())], [*others, text_col])

    kept = ", ".join(f"`{c}` {encoded.schema[c].dataType.simpleString()}" for c in others)
    return encoded.mapInArrow(run, f"{kept}, `{text_col}` string")
