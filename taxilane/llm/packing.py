"""Pack tokenised documents into training sequences of a fixed length by harmonic classes.

A document is cut into pieces of the full length, then of 1/2, 1/4, ... 1/32 of it, each of which
belongs to the class of that capacity. A class with pieces of 1/k fills a sequence with exactly k of
them, so sequences come out full without any search. Every partition fills its own sequences:
there is no shuffle, and a task holds less than one open sequence for each class.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

LENGTH = 1024
SMALLEST = 32  # shorter ends of documents share sequences one after the other
END = 0  # closes every document
ROWS = 2000  # pieces handed on at a time
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_GAP = re.compile(r"\s{10000}")
COLUMNS = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]


def load_tokenizer(path: str) -> tiktoken.Encoding:
    """Read a byte-level BPE tokenizer in JSON form whose ids are its merge ranks.

    The file writes bytes as printable characters: those of Latin-1 that print stand for themselves,
    the others for code points from 256 on.
    """
    with open(path, encoding="utf-8") as file:
        parsed = json.load(file)
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = sorted(set(range(256)) - set(printable))
    to_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(other)}
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    ranks = {bytes(to_byte[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def load_encoder(path: str) -> Callable[[str], list[int]]:
    """The function that turns a text into token ids.

    The fast tokenizer overflows its stack on very long runs of white space; texts with one go to the slower one, with the same ids.
    """
    fast, slow = load_tokenizer(path), []

    def encode(text: str) -> list[int]:
        if not LONG_GAP.search(text):
            return fast.encode(text, allowed_special="all")
        if not slow:
            slow.append(Tokenizer.from_file(path))
        return slow[0].encode(text, add_special_tokens=False).ids

    return encode


class _Sequences:
    """Open sequences of one partition."""

    def __init__(self, partition: int) -> None:
        self.next_id = partition << 40
        self.open: dict[int, list[tuple]] = {LENGTH >> k: [] for k in range(LENGTH.bit_length()) if LENGTH >> k >= SMALLEST}
        self.ends: list[tuple] = []
        self.ends_length = 0
        self.rows: list[tuple] = []

    def close(self, pieces: list[tuple]) -> None:
        """Give these pieces (doc_id, start, ids, doc_tokens) a sequence of their own."""
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids), ids.tobytes(), total, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def add(self, doc_id: object, ids: np.ndarray) -> None:
        at, total = 0, len(ids)
        for size, waiting in self.open.items():
            while total - at >= size:
                waiting.append((doc_id, at, ids[at:at + size], total))
                at += size
                if len(waiting) * size == LENGTH:
                    self.close(waiting)
                    waiting.clear()
        if at < total:
            self.add_end((doc_id, at, ids[at:], total))

    def add_end(self, piece: tuple) -> None:
        """Put a short end into the sequence of ends, cut where that is full."""
        doc_id, start, ids, total = piece
        room = LENGTH - self.ends_length
        self.ends.append((doc_id, start, ids[:room], total))
        self.ends_length += min(room, len(ids))
        if self.ends_length == LENGTH:
            self.close(self.ends)
            self.ends, self.ends_length = [], 0
            if len(ids) > room:
                self.add_end((doc_id, start + room, ids[room:], total))

    def finish(self) -> None:
        """Join what is still open; the last rest becomes sequences whose lengths are powers of two."""
        for waiting in self.open.values():
            for piece in waiting:
                self.add_end(piece)
        while self.ends:
            size, taken, rest = 1 << (self.ends_length.bit_length() - 1), [], []
            for doc_id, start, ids, total in self.ends:
                room = max(0, size - sum(len(p[2]) for p in taken))
                if room:
                    taken.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    rest.append((doc_id, start + room, ids[room:], total))
            self.close(taken)
            self.ends, self.ends_length = rest, self.ends_length - size


def pack_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Pack ``documents (doc_id, text, ...)`` into sequences of at most 1,024 tokens.

    Returns a row per piece: ``doc_id``, ``start`` (tokens of the document before it), ``length``, ``ids``
    (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.
    A document is its token ids and a closing 0; each of them is in exactly one piece. Sequences are full
    except at the end of a partition, where their lengths are powers of two, so none needs padding.

    Null and empty texts are a single 0. Repeated rows are packed once each. A null ``doc_id`` is
    kept. Other columns are ignored. ``tokenizer_file`` must be readable under this path on every executor.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = load_encoder(tokenizer_file)
        sequences = _Sequences(TaskContext.get().partitionId())
        for batch in batches:
            for doc_id, text in zip(batch.doc_id, batch.text):
                ids = encode(text) if text else []
                sequences.add(doc_id, np.array([*ids, END], dtype="<u4"))
                if len(sequences.rows) >= ROWS:
                    yield pd.DataFrame(sequences.rows, columns=COLUMNS)
                    sequences.rows = []
        sequences.finish()
        yield pd.DataFrame(sequences.rows, columns=COLUMNS)

    # Ids travel as text: pandas would turn a column with nulls into floats.
    packed = documents.select(F.col("doc_id").cast("string"), F.col("text").cast("string")).mapInPandas(
        pack, "doc_id string, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    return packed.withColumn("doc_id", F.col("doc_id").cast("long"))
