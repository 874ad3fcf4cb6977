"""Token counts of the sections of documents, from one encoding of each whole document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm import byte_pairs as P
from tickwise.llm import wordhash as W

RULES = ("most", "first", "last")


def allocate(token_end: np.ndarray, section_start: np.ndarray, rule: str = "most") -> np.ndarray:
    """The section of every token.

    Tokens and sections follow each other without gaps from 0. A token within one
    section belongs there. One that crosses a boundary belongs to the section with
    ``most`` of it (the earlier one on a tie), or where it starts (``first``) or ends (``last``).
    """
    token_start = np.concatenate([[0], token_end[:-1]]).astype(np.int64)
    first = np.searchsorted(section_start, token_start, "right") - 1
    last = np.searchsorted(section_start, token_end - 1, "right") - 1
    if rule == "first":
        return first
    if rule == "last":
        return last
    if rule != "most":
        raise ValueError(f"rule must be one of {RULES}")
    crossing = np.flatnonzero(first != last)
    begin, end, owner = token_start[crossing], token_end[crossing], first[crossing].copy()
    bound = np.append(section_start, token_end[-1] if len(token_end) else 0)
    most = np.zeros(len(crossing), np.int64)
    for step in range(int((last - first).max(initial=0)) + 1):
        section = np.minimum(first[crossing] + step, last[crossing])
        held = np.minimum(end, bound[section + 1]) - np.maximum(begin, bound[section])
        better = held > most
        owner[better], most[better] = section[better], held[better]
    first[crossing] = owner
    return first


def section_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                   rule: str = "most") -> DataFrame:
    """(id, section, start, stop, n_tokens) for every line of every document.

    A section is a line with its line feed; ``start`` and ``stop`` are its character
    offsets. The document is encoded once as a whole, and its tokens are joined to
    the sections by their offsets, so the counts of a document's sections add up to
    the document's tokens. ``rule`` says who gets a token that crosses a boundary
    (see ``allocate``).

    A null or empty text has one empty section without tokens. Rows that repeat an id
    each give their sections. Other columns of ``docs`` are not read.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    content = P.shared_vocabulary(docs, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = P.parse_vocabulary(content.value)
        for batch in batches:
            for first, data, offsets in W.text_chunks(batch["text"]):
                tokens, _ = P.encode_chunk(data, offsets, known)
                # Every text starts a section, and so does every line feed within it, unless the text ends there.
                feed = np.setdiff1d(np.flatnonzero(data == 10) + 1, offsets)
                row = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, feed, "right") - 1])
                order = np.argsort(row, kind="stable")
                row, start = row[order], np.concatenate([offsets[:-1], feed])[order]
                stop = np.append(start[1:], len(data))
                owner = allocate(np.cumsum(known.token_length[tokens]), start, rule) if len(tokens) else np.zeros(0, int)
                characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                base = characters[offsets[row]]
                number = np.arange(len(row)) - np.searchsorted(row, row)
                yield pa.RecordBatch.from_arrays([
                    batch["id"].slice(first).take(pa.array(row)), pa.array(number), pa.array(characters[start] - base),
                    pa.array(characters[stop] - base), pa.array(np.bincount(owner, minlength=len(start)))],
                    ["id", "section", "start", "stop", "n_tokens"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, section bigint, start bigint, stop bigint, n_tokens bigint").withColumnRenamed("id", id_col)
