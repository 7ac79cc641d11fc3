"""Find collocations: short phrases whose words stand together far more often than apart.

Phrases are counted by length, shortest first. A phrase can only be frequent if the phrases without its first and
without its last word are, so longer ones are counted where a filter of the frequent shorter ones lets them pass. The filter has a
fixed greatest size and lets some rare phrases through, which the exact counts then drop.

The counts of frequent phrases are streams in two orders, by prefix and by suffix. Spark's sort-merge joins walk them
in lockstep: each cut of a phrase finds the count of its left part in one order and that of its right part in the other,
and each phrase passes its count on to the shorter ones that it extends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilane.llm.hashing import hash_words, in_parts, mix, text_buffer
from taxilane.llm.store import stored
from taxilane.llm.words import split_words

LONGEST = 3  # words
LEAST_COUNT = 10
EXTENDED_PERCENT = 50  # share of a phrase's uses in a longer one from which on only the longer one counts
LEADING = 2000  # phrases reported for each language
UNKNOWN = "und"
SCALE = 1_000_000
FILTER_BITS = 1 << 25  # 4 MB

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32
_BREAK = np.zeros(256, dtype=bool)  # ends a piece of text
_BREAK[[ord(c) for c in ".,;:!?\n\x0b\f\r"]] = True
_APART = _BREAK.copy()
_APART[[ord(" "), ord("\t")]] = True


def _slots(lang: np.ndarray, *words: np.ndarray) -> np.ndarray:
    """The filter's bit of each phrase, from the hashes of its language and words."""
    key = lang
    for word in words:
        key = mix(key * np.uint64(31) + word)
    return key % np.uint64(FILTER_BITS)


def _word_hashes(words: pa.Array) -> np.ndarray:
    return hash_words(*text_buffer(words))[0]


def _lang_hashes(langs: pa.Array) -> np.ndarray:
    """A hash for each language; blanks in its name don't count."""
    return _word_hashes(pc.binary_join_element_wise("=", pc.replace_substring_regex(langs.cast(pa.string()), r"[ \t-\r]", "_"), ""))


class _Words:
    """The words of a batch of texts, with their languages and the pieces that they stand in."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        data, offsets = text_buffer(batch.column("text"))
        data, new_text = _FOLD[data], np.zeros(len(data) + 1, dtype=bool)
        new_text[offsets] = True
        starts, words = split_words(data, offsets, _APART)
        self.pieces = np.cumsum(_BREAK[data] | new_text[:-1])[starts]
        langs = batch.column("lang").cast(pa.large_string()).dictionary_encode()
        self.words, self.ids = words.dictionary, words.indices.to_numpy().astype(np.int64)
        self.langs, of_row = langs.dictionary, langs.indices.to_numpy().astype(np.int64)
        self.lang_ids = of_row[np.searchsorted(offsets, starts, side="right") - 1]

    def counts(self, length: int, frequent: np.ndarray | None) -> pa.RecordBatch:
        """The phrases of this many words and how often each occurs."""
        at = np.arange(max(0, len(self.ids) - length + 1))
        at = at[self.pieces[at] == self.pieces[at + length - 1]]
        if frequent is not None and len(at):
            words, lang = _word_hashes(self.words)[self.ids], _lang_hashes(self.langs)[self.lang_ids]
            for shift in (0, 1):
                slots = _slots(lang[at], *[words[at + shift + k] for k in range(length - 1)])
                at = at[frequent[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1 == 1]
        codes = self.lang_ids[at]
        for k in range(length):
            codes = np.unique(codes, return_inverse=True)[1] * len(self.words) + self.ids[at + k]
        _, one, counts = np.unique(codes, return_index=True, return_counts=True)
        one = at[one]
        words = [self.words.take(pa.array(self.ids[one + k])) for k in range(length)]
        phrases = pc.binary_join_element_wise(*words, pa.scalar(" ", pa.large_string()))
        langs = self.langs.take(pa.array(self.lang_ids[one]))
        return pa.RecordBatch.from_arrays([langs.cast(pa.string()), phrases.cast(pa.string()), pa.array(counts, pa.int64())],
                                          names=["lang", "phrase", "a"])


def count_phrases(texts: DataFrame, length: int, frequent: Broadcast | None = None) -> DataFrame:
    """``(lang, phrase, a)``: all phrases of ``length`` words in ``texts (lang, text)``, or those that ``frequent`` lets pass."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            yield _Words(batch).counts(length, frequent and frequent.value)

    return texts.mapInArrow(count, "lang string, phrase string, a long").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def _filter(phrases: DataFrame, length: int) -> Broadcast:
    """A bitmap of ``phrases (lang, phrase)``, at most :data:`FILTER_BITS` long however many there are."""
    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _word_hashes(batch.column("phrase")).reshape(-1, length)
            slots = np.unique(_slots(_lang_hashes(batch.column("lang")), *words.T))
            yield pa.RecordBatch.from_arrays([pa.array((slots >> np.uint64(6)).astype(np.int64)), pa.array((np.uint64(1) << (slots & np.uint64(63))).view(np.int64))],
                                             names=["at", "bits"])

    words = phrases.select("lang", "phrase").mapInArrow(bits, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitmap = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    bitmap[words["at"].to_numpy()] = words["bits"].to_numpy()
    return phrases.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def score(a: Column, l: Column, r: Column) -> Column:
    """A million times the squared count of a phrase over the product of its parts' counts, rounded down."""
    a, l, r = (c.cast("decimal(15,0)") for c in (a, l, r))
    return F.call_function("div", F.lit(SCALE).cast("decimal(7,0)") * a * a, l * r)


def find_collocations(documents: DataFrame) -> DataFrame:
    """The leading collocations of each language in ``documents (lang, text, ...)``.

    A-Z count as a-z. Texts are split into pieces at line ends and ``.,;:!?``, and these into words at blanks and tabs. Phrases
    of two to :data:`LONGEST` words that occur at least :data:`LEAST_COUNT` times within pieces are scored:
    a million times their squared count ``a``, over the product of the counts ``l`` and ``r`` of the two parts that
    they are cut into, rounded down. Of several cuts the lowest-scoring, then the first one counts. A phrase goes if half of its
    uses or more lie in one longer frequent phrase.

    Returns ``lang, rank, phrase, a, l, r, n, score``, with ``n`` the number of all words in the language. Ties in score and count go by
    the bytes of the phrase. Texts without a language are in ``und``. Repeated rows count each; null and empty texts have no
    words; an empty table gives an empty result. Scores are exact while counts have at most 15 digits.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("string"))
    words = stored(count_phrases(texts, 1), "words")
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    streams = [stored(words.where(F.col("a") >= LEAST_COUNT), "phrases-1")]
    for length in range(2, LONGEST + 1):
        frequent = _filter(streams[-1], length - 1)
        streams.append(stored(count_phrases(texts, length, frequent).where(F.col("a") >= LEAST_COUNT), f"phrases-{length}"))
        frequent.unpersist()
    counted = streams[0]
    for stream in streams[1:]:
        counted = counted.union(stream)
    phrases = counted.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)

    def part(first: Column, size: Column) -> Column:
        return F.array_join(F.slice("words", first, size), " ")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    by_prefix = counted.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")).hint("merge")
    by_suffix = counted.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")).hint("merge")
    scored = cuts.join(by_prefix, ["lang", "left"]).join(by_suffix, ["lang", "right"]).withColumn("score", score(F.col("a"), F.col("l"), F.col("r")))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.where(F.size("words") > 2).withColumn("size", F.explode(F.sequence(F.lit(2), F.size("words") - 1)))
    inner = inner.withColumn("at", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)))
    longer = inner.groupBy("lang", part(F.col("at"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = lowest.join(longer.hint("merge"), ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < EXTENDED_PERCENT * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    leading = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= LEADING)
    return leading.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
