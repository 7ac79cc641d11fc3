"""Word and shingle hashes of whole Arrow batches of texts.

The functions work on the UTF-8 buffer that Arrow hands over, so no Python string is made per
word. A word's hash is a polynomial over its bytes, read off running sums; a shingle's hash
combines the hashes of its words. Words are runs of anything but ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE = 5
PART = 1 << 22  # bytes of texts whose hashes are in memory at a time
CHUNK = 1 << 20  # bytes hashed at a time, which bounds the memory of the running sums

_rng = np.random.default_rng(20130101)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTE.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_PLACE = _rng.integers(1, 2**63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 2**64)
_POWERS: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        size = max(n, CHUNK + 1)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def in_parts(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that their texts hold about :data:`PART` bytes, or one text if that is longer."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(sizes):
            upto = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + PART, side="right")))
            yield batch.slice(at, upto - at)
            at = upto


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null rows are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def hash_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each row the index of its first word (plus the total)."""
    values = _FOLDED if fold_case else _BYTE
    space = _SPACE[data]
    opens = np.zeros(len(data) + 1, dtype=bool)  # a word can begin here: after white space or at a row's start
    opens[1:] = space
    opens[offsets] = True
    starts = np.flatnonzero(opens[:-1] & ~space)
    closes = np.append(space, True)
    closes[offsets] = True
    stops = np.flatnonzero(closes[1:] & ~space) + 1
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        upto = max(at + 1, int(np.searchsorted(stops, starts[at] + CHUNK, side="right")))
        low, high = starts[at], stops[upto - 1]
        up, down = _powers(int(high - low) + 1)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(values[data[low:high]] * up[:-1], out=sums[1:])
        s, e = starts[at:upto] - low, stops[at:upto] - low
        out[at:upto] = (sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64)
        at = upto
    return mix(out), np.searchsorted(starts, offsets)


def hash_shingles(words: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """Each row's distinct shingle hashes, ascending. Fewer words than a shingle count as one; no words give none."""
    n = len(words) - SHINGLE + 1
    runs = np.zeros(max(n, 0), dtype=np.uint64)
    for k in range(SHINGLE):
        if n > 0:
            runs += words[k:k + n] * _PLACE[k]
    runs = mix(runs)
    out = []
    for low, high in zip(first[:-1], first[1:]):
        if high - low >= SHINGLE:
            out.append(np.unique(runs[low:high - SHINGLE + 1]))
        elif high > low:
            total = (words[low:high] * _PLACE[:high - low]).sum(dtype=np.uint64)
            out.append(mix(np.array([total + np.uint64(high - low)], dtype=np.uint64)))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out
