"""Mix the sources of a corpus to target weights, as fixed-length blocks dealt to output shards.

Each source is one long stream of words, cut into blocks. The slots of the mix are dealt out shard
by shard: how many slots of a shard each source fills is a multinomial draw, conditioned on the
source's total. A source numbers its slots through all shards, and a pseudorandom permutation maps slot
numbers to block numbers, so a block is used again only after all others. Joining slots and
blocks on these numbers spreads a source of any size evenly over the cluster.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilane.llm.hashing import mix
from taxilane.llm.store import pack_others, stored, unpack_others

WEIGHTS = (5, 2, 1)  # of the sources in code point order, repeating
MOST_REPEATS = 3
BLOCK = 128  # words
SHARD_SLOTS = 8192
LANE_WORDS = 1_000_000  # a source is laid out in lanes of about this size, one task each at most
SEED = 4
WORD = r"[^\x20\x09-\x0D]+"


def share_out(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> list[float]:
    """Share the sum of ``sizes`` by repeating weights; nobody gets more than ``most`` times its size."""
    targets, free = [0.0] * len(sizes), [i for i, size in enumerate(sizes) if size > 0]
    left = float(sum(sizes))
    while free:
        unit = left / sum(weights[i % len(weights)] for i in free)
        above = [i for i in free if unit * weights[i % len(weights)] > most * sizes[i]]
        for i in above or free:
            targets[i] = float(most * sizes[i]) if above else unit * weights[i % len(weights)]
            left -= targets[i] if above else 0
        free = [i for i in free if i not in set(above)] if above else []
    return targets


def _permuted(slots: np.ndarray, size: int, key: int) -> np.ndarray:
    """Map 0..size-1 onto itself: a keyed Feistel network over the next power of four, walked until inside."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask, out = np.uint64((1 << half) - 1), slots.astype(np.uint64)
    walking = np.ones(len(out), dtype=bool)
    while walking.any():
        left, right = out[walking] >> np.uint64(half), out[walking] & mask
        for turn in range(4):
            left, right = right, left ^ (mix(right + np.uint64((key * 4 + turn) * 0x9E3779B9 % 2**63)) & mask)
        out[walking] = (left << np.uint64(half)) | right
        walking = out >= size
    return out.astype(np.int64)


def _drawn(left: np.ndarray, take: int, draw: np.random.Generator) -> np.ndarray:
    """How many of ``take`` slots fall to each source with ``left`` slots.

    Source by source, the smallest first, slots are drawn with the share that is still to be taken; the largest makes up the exact sum.
    """
    out, total = np.zeros_like(left), int(left.sum())
    for no in np.argsort(left, kind="stable"):
        own = int(left[no])
        rest = total - own
        out[no] = min(max(int(draw.binomial(own, take / max(total, 1))), take - rest, 0), own, take)
        take, total = take - int(out[no]), rest
    return out


def _shard_counts(shard: int, shards: int, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each source before this shard and in it.

    Shards are halved again and again. Each half's share is drawn from the slots left, seeded by the
    range, so every task finds the same numbers for a shard without knowing the others.
    """
    low, high, before, left = 0, shards, np.zeros_like(totals), totals
    while high - low > 1:
        middle = (low + high) // 2
        take = int(left.sum()) * (middle - low) // (high - low)
        first = _drawn(left, take, np.random.default_rng([SEED, low, high]))
        if shard < middle:
            high, left = middle, first
        else:
            low, before, left = middle, before + first, left - first
    return before, left


def _slots(sources: pd.DataFrame, spark: SparkSession) -> DataFrame:
    """A row per slot of the mix: ``shard``, ``source_no``, ``block`` and ``epoch``, the block's earlier uses."""
    totals, blocks = sources.slots.to_numpy(dtype=np.int64), sources.blocks.to_numpy(dtype=np.int64)
    shards = max(1, -(-int(totals.sum()) // SHARD_SLOTS))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch.id:
                before, here = _shard_counts(int(shard), shards, totals)
                for no in np.flatnonzero(here):
                    slot = np.arange(before[no], before[no] + here[no])
                    epoch = slot // blocks[no]
                    block = np.concatenate([_permuted(slot[epoch == e] % blocks[no], int(blocks[no]), int(no) * 8 + int(e))
                                            for e in np.unique(epoch)])
                    yield pd.DataFrame({"shard": shard, "source_no": no, "block": block, "epoch": epoch})

    return spark.range(shards).mapInPandas(deal, "shard long, source_no long, block long, epoch long")


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_sources(documents: DataFrame, keep_text: bool = True) -> DataFrame:
    """Say how often the mix takes each part of each row of ``documents (doc_id, text, source, ...)``.

    Keeps the rows and their columns (``text`` only if asked to, which spares it a shuffle) and adds ``size`` (words), ``source_size``, ``target`` (words the mix should
    take from the source), ``taken`` (words it takes from the row, repeats counted) and ``runs``, the parts: ``epoch``,
    ``first_word``, ``words``. Sources weigh 5, 2, 1, repeating in code point order, the null source last, and
    stop at three times their size. The same input gives the same mix.

    A source's words differ from its target by a few blocks at most. Null, empty and blank texts have no words and no parts.
    Repeated rows are taken each for itself. The driver holds one row per source.
    """
    added = ("size", "source_size", "target", "taken", "runs")
    columns = [c for c in documents.columns if c not in added and (keep_text or c != "text")]
    spark = documents.sparkSession
    sized = pack_others(documents.drop(*added), "doc_id", "source", "text").withColumn("size", count_words(F.col("text")))
    sized = sized if keep_text else sized.drop("text")
    lane = F.pmod(F.xxhash64("doc_id", F.lit("lane")), 1 + F.floor(F.col("source_size") / LANE_WORDS))
    names = sized.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
    names.sort(key=lambda r: (r.source is None, r.source or ""))
    table = spark.createDataFrame(
        [(r.source, no, r.source_size, target) for no, (r, target) in enumerate(zip(names, share_out([r.source_size for r in names])))],
        "name string, source_no long, source_size long, target double")
    placed = (sized.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumn("lane", lane)
              .withColumn("start", F.sum("size").over(
                  Window.partitionBy("source_no", "lane").orderBy(F.xxhash64("doc_id"), "doc_id", "size")
                  .rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")))
    placed = stored(placed, "placed-documents")

    lanes = placed.groupBy("source_no", "lane").agg(F.ceil(F.sum("size") / BLOCK).alias("n"))
    lanes = stored(lanes.withColumn("base", F.sum("n").over(
        Window.partitionBy("source_no").orderBy("lane").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")), "lanes")
    sources = lanes.groupBy("source_no").agg(F.sum("n").alias("blocks")).join(table, "source_no").orderBy("source_no").toPandas()
    every = pd.DataFrame({"source_no": range(len(names))}).merge(sources, "left").fillna({"blocks": 0, "target": 0, "source_size": 0})
    words = (every.source_size / every.blocks.clip(lower=1)).clip(lower=1)
    every["slots"] = np.minimum((every.target / words).round(), MOST_REPEATS * every.blocks).astype(np.int64)

    span = F.sequence(F.floor(F.col("start") / BLOCK), F.floor((F.col("start") + F.col("size") - 1) / BLOCK))
    pieces = (placed.where("size > 0").join(lanes.drop("n"), ["source_no", "lane"])
              .select("source_no", "lane", "start", "size", "base", F.explode(span).alias("at"))
              .withColumn("first_word", F.greatest(F.col("at") * BLOCK - F.col("start"), F.lit(0)))
              .withColumn("words", F.least((F.col("at") + 1) * BLOCK - F.col("start"), "size") - F.col("first_word"))
              .withColumn("block", F.col("base") + F.col("at")))
    # Slots grow with the corpus, which Spark can't see from their generator: never broadcast them.
    used = (pieces.join(_slots(every, spark).hint("merge"), ["source_no", "block"]).groupBy("source_no", "lane", "start")
            .agg(F.sum("words").alias("taken"), F.sort_array(F.collect_list(F.struct("epoch", "first_word", "words"))).alias("runs")))
    keys = ["source_no", "lane", "start"]
    # Rows without words share their start with the next row, and take nothing.
    empty = placed.where("size = 0").withColumns({"taken": F.lit(0).cast("long"), "runs": F.lit(None).cast(used.schema["runs"].dataType)})
    full = placed.where("size > 0").join(used, keys, "left").withColumn("taken", F.coalesce("taken", F.lit(0)))
    return unpack_others(full.unionByName(empty), columns, *added)


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The texts of the mix, with the columns of ``documents``: a row per document and use.

    A document used whole comes back as it is. Where the last, partial use takes only some of its blocks, neighbouring
    blocks stay together and each such part is a row with the part as its ``text``. ``n_chars``, if there, follows the text.
    """
    columns, word = documents.columns, re.compile(WORD)

    def parts(text: str, size: int, runs: list[dict]) -> list[str]:
        joined: list[list[int]] = []  # epoch, first word, word after the last
        for run in runs:
            if joined and joined[-1][0] == run["epoch"] and joined[-1][2] == run["first_word"]:
                joined[-1][2] += run["words"]
            else:
                joined.append([run["epoch"], run["first_word"], run["first_word"] + run["words"]])
        at = [m.span() for m in word.finditer(text)] if any(b - a < size for _, a, b in joined) else []
        return [text if b - a == size else text[at[a][0]:at[b - 1][1]] for _, a, b in joined]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [parts(*row) for row in zip(*(batch.column(c).to_pylist() for c in ("text", "size", "runs")))]
            rows = batch.select(names).take(pa.array(np.repeat(np.arange(len(texts)), [len(t) for t in texts])))
            yield rows.set_column(names.index("text"), "text", pa.array([t for ts in texts for t in ts], pa.string()))

    packed = pack_others(documents, "doc_id", "source", "text")
    names = packed.columns
    taken = mix_sources(packed).where("taken > 0").select(*names, "size", "runs")
    out = unpack_others(taken.mapInArrow(cut, packed.schema), columns)
    if "n_chars" in columns:
        out = out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return out
