"""BagMinHash signatures: weighted minwise hashing of multisets, for many texts at once.

The weight of a shingle is how often it occurs. The weight axis is cut at 1, 2,
4, 8, ... and every piece of it has its own Poisson process of points in time,
seeded by the shingle and the piece. A text sees the points that lie below its
weight; each point falls on one signature component, which keeps its earliest
point. Two texts then agree in a component with exactly the probability of their
weighted Jaccard similarity. Points are drawn in order of time, and a process ends
as soon as it is later than every component's earliest point so far.
"""

from __future__ import annotations

import numpy as np

from tickwise.llm.wordhash import mix

COMPONENTS = 125
_TEXT_BITS = np.uint64(12)  # chunks hold up to 4096 texts
_SHINGLE_BITS = np.uint64(52)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def multisets(row: np.ndarray, shingle: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, shingle, weight) of the distinct shingles of each row; rows are numbered below 4096."""
    key = np.sort((row.astype(np.uint64) << _SHINGLE_BITS) | (shingle >> _TEXT_BITS))
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    weight = np.diff(np.append(first, len(key)))
    key = key[first]
    return (key >> _SHINGLE_BITS).astype(np.int64), key & ((np.uint64(1) << _SHINGLE_BITS) - np.uint64(1)), weight


def signatures(rows: int, row: np.ndarray, shingle: np.ndarray, weight: np.ndarray,
               components: int = COMPONENTS) -> np.ndarray:
    """The earliest point of every component: a (rows, components) array, infinite for rows without shingles."""
    earliest = np.full(rows * components, np.inf)
    pieces = np.ceil(np.log2(weight)).astype(np.int64) + 1  # pieces [0,1), [1,2), [2,4), ... below the weight
    of = np.repeat(np.arange(len(row)), pieces)
    piece = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    low = np.where(piece > 0, 2.0 ** (piece - 1), 0.0)
    rate = np.maximum(low, 1.0)
    share = np.minimum((weight[of] - low) / rate, 1.0)  # the part of the piece that lies below the weight
    owner = row[of] * components
    seed = mix(shingle[of] * np.uint64(64) + piece.astype(np.uint64))
    time = np.zeros(len(of))
    while len(owner):
        seed = seed + _STEP
        bits = mix(seed)
        time = time - np.log(((bits >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53) / rate
        latest = earliest.reshape(rows, components).max(axis=1)
        live = np.flatnonzero(time < latest[owner // components])
        owner, seed, time, rate, share = owner[live], seed[live], time[live], rate[live], share[live]
        place = mix(bits[live] ^ _STEP)  # the component and the height within the piece
        seen = np.flatnonzero((place >> np.uint64(32)).astype(np.float64) * 2.0 ** -32 < share)
        component = ((place[seen] & np.uint64(0xFFFFFFFF)) * np.uint64(components)) >> np.uint64(32)
        np.minimum.at(earliest, owner[seen] + component.astype(np.int64), time[seen])
    return earliest.reshape(rows, components)


def band_keys(signature: np.ndarray, per_band: int) -> np.ndarray:
    """One 64-bit key for every band of ``per_band`` components: (rows, bands)."""
    bits = np.ascontiguousarray(signature).view(np.uint64)
    rows, n = bits.shape
    bands = n // per_band
    bits = bits[:, : bands * per_band].reshape(rows, bands, per_band)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64) * _STEP, (rows, bands))
    for k in range(per_band):
        key = mix(key ^ bits[:, :, k])
    return key


def overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted arrays of shingle hashes, repeats counted."""
    if not len(a) or not len(b):
        return 0.0
    value, count = np.unique(a, return_counts=True)
    other, times = np.unique(b, return_counts=True)
    at = np.minimum(np.searchsorted(value, other), len(value) - 1)
    shared = int(np.minimum(count[at], times)[value[at] == other].sum())
    return shared / (len(a) + len(b) - shared)
