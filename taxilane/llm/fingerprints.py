"""Fingerprints of texts from locally consistent parsing.

A text's symbols are grouped into phrases by rules that look at a few neighbours only, each phrase gets a
name from its content, and the names are grouped again, level by level. The cuts come from
deterministic coin tossing: each symbol is reduced to the place and value of the lowest bit in which it differs
from its left neighbour, twice, and phrases begin where the result is lower than on both
sides. So a passage is parsed alike wherever it stands, except for a few symbols at its ends. A MinHash
sketch over the names of the upper levels is the fingerprint.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from taxilane.llm.hashing import mix

SLOTS = 64  # of the sketch, 16 bits each
FIRST_LEVEL = 2  # phrases of lower levels are a few letters long and shared by all texts of a language
SHORT = 64  # bytes; texts up to this length have few upper phrases and keep the lowest as well
CHUNK = 1 << 18  # bytes of texts parsed together
PLACE = np.uint64(0xD6E8FEB86659FD93)

_SEEDS = np.random.default_rng(9).integers(1, 2**63, SLOTS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES = np.random.default_rng(10).permutation(256).astype(np.uint8)
_PLACED = mix(np.arange(1, 16 * 256 + 1, dtype=np.uint64))  # by place in the phrase and byte


def _tossed(names: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Reduce each symbol against its left neighbour: twice the lowest differing bit, plus its value there.

    The first symbol of a text has no neighbour and becomes 0.
    """
    one = names.dtype.type(1)
    differ = names[1:] ^ names[:-1]
    lowest = differ & (~differ + one)
    out = np.zeros(len(names), dtype=np.uint8)
    out[1:] = 2 * np.bitwise_count(lowest - one) + ((names[1:] & lowest) != 0)
    out[starts] = 0
    return out


def _begins(labels: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where phrases begin: at a text's first symbol, and at lowest labels with a neighbour on both sides."""
    begins = np.zeros(len(labels), dtype=bool)
    begins[1:-1] = (labels[1:-1] < labels[:-2]) & (labels[1:-1] <= labels[2:])
    begins[starts[1:] - 1] = False
    begins[starts] = True
    return np.flatnonzero(begins)


def _places(first: np.ndarray, total: int) -> np.ndarray:
    """Each symbol's distance from the beginning of its phrase."""
    return np.arange(total) - np.repeat(first, np.diff(np.append(first, total)))


def _letter_phrases(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first level: names of phrases of bytes, and where each text's begin."""
    codes = _CODES[data]
    first = _begins(_tossed(_tossed(codes, starts), starts), starts)
    place = _places(first, len(data))
    values = _PLACED[(np.minimum(place, 15) << 8) | data]
    far = np.flatnonzero(place > 15)
    values[far] = mix(values[far] + place[far].astype(np.uint64) * PLACE)
    return mix(np.add.reduceat(values, first)), np.searchsorted(first, starts)


def _phrases(names: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of an upper level. A run of one name counts as one symbol."""
    changes = np.append(True, names[1:] != names[:-1])
    changes[starts] = True
    run = np.flatnonzero(changes)
    lengths = np.diff(np.append(run, len(names)))
    symbols, starts = names[run], np.searchsorted(run, starts)
    long = np.flatnonzero(lengths > 1)
    symbols[long] = mix(symbols[long] + lengths[long].astype(np.uint64) * PLACE)
    first = _begins(_tossed(_tossed(symbols, starts), starts), starts)
    place = _places(first, len(symbols)).astype(np.uint64)
    return mix(np.add.reduceat(mix(symbols + place * PLACE), first)), np.searchsorted(first, starts)


def _sketches(texts: list[bytes]) -> np.ndarray:
    """The least seeded values of all phrase names of each text, from the first upper level to the name of the whole text."""
    least = np.full((SLOTS, len(texts)), 2**64 - 1, dtype=np.uint64)
    sizes = np.array([len(t) for t in texts])
    docs, short = np.flatnonzero(sizes), sizes <= SHORT
    if len(docs):
        names, starts = _letter_phrases(np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum(sizes[docs]) - sizes[docs])
    level = 1
    while len(docs):
        sizes = np.diff(np.append(starts, len(names)))
        done = sizes == 1
        kept = done | (level >= FIRST_LEVEL) | short[docs]
        if kept.any():
            part = names if kept.all() else names[np.repeat(kept, sizes)]
            at = np.cumsum(sizes[kept]) - sizes[kept]
            for slot, seed in enumerate(_SEEDS):
                least[slot, docs[kept]] = np.minimum(least[slot, docs[kept]], np.minimum.reduceat(part * seed, at))
        if done.any():
            names, docs, sizes = names[np.repeat(~done, sizes)], docs[~done], sizes[~done]
            starts = np.cumsum(sizes) - sizes
        if len(docs):
            names, starts = _phrases(names, starts)
            level += 1
    return least.T


def fingerprints(texts: list[str]) -> list[str]:
    """The sketch of each text as hexadecimal digits. Equal texts have equal ones; the empty text has all zeros."""
    out, group, size = [], [], 0
    for i, text in enumerate(texts):
        group.append(text.encode("utf-8", "replace"))
        size += len(group[-1])
        if size >= CHUNK or i == len(texts) - 1:
            values = (mix(_sketches(group)) >> np.uint64(48)).astype(">u2")
            out += [row.tobytes().hex() if text else "0" * 4 * SLOTS for row, text in zip(values, group)]
            group, size = [], 0
    return out


@F.pandas_udf(StringType())
def text_fingerprint(text: pd.Series) -> pd.Series:
    """The fingerprint of a text column. Null texts count as empty."""
    return pd.Series(fingerprints([t or "" for t in text]), dtype=object)


def likeness(a: list[str], b: list[str]) -> np.ndarray:
    """Share of equal slots of each two fingerprints: about the share of phrases that the texts have in common."""
    x, y = (np.frombuffer(bytes.fromhex("".join(s)), dtype=">u2").reshape(len(s), SLOTS) for s in (a, b))
    return (x == y).mean(axis=1)


@F.pandas_udf(DoubleType())
def fingerprint_likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """The likeness of two columns of fingerprints, 0 to 1."""
    return pd.Series(likeness(list(a), list(b)), dtype=float)


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Add ``fingerprint`` to ``documents (text, ...)``, replacing a column of that name.

    Every row gets one, whatever its length; repeated rows and equal texts get equal ones, and null counts as empty.
    """
    return documents.withColumn("fingerprint", text_fingerprint(F.col("text").cast("string")))
