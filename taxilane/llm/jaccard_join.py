"""Join documents on the Jaccard similarity of their word shingles, with signature trees.

A tree node holds the OR of its documents' token bitmaps and the range of their set sizes. From
two nodes alone follows the largest overlap that any pair of documents below them can have, so
a pair of nodes that cannot reach the threshold is dropped with all pairs below it.

One tree over a whole corpus prunes nothing near its root, where every bitmap is full. The upper
levels are therefore keyed: a document hangs in one subtree for each band of its MinHash
signature, and two documents meet only in the subtrees that they share. With
:data:`BANDS` bands of :data:`ROWS` rows, a pair at similarity 0.8 shares none with probability
7e-6, and more similar pairs still less often. Every pair that survives is compared on its exact sets.

Equal sets are one node of the link graph, however many documents have them. Within a subtree,
all documents are first compared with the one that meets most others in all its subtrees; what this joins is one component, and the
traversal then skips pairs of nodes inside one component. So a group of thousands of near copies
costs a comparison per copy instead of one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from taxilane.llm.components import connected_components
from taxilane.llm.hashing import hash_shingles, hash_words, in_parts, mix, text_buffer
from taxilane.llm.store import stored

SIMILARITY_PERCENT = 80
BANDS, ROWS = 30, 5
WORDS = 32  # 64-bit words of a token bitmap
LEAF, BRANCH = 16, 16  # documents below a leaf, leaves below a branch
MAP = [f"w{i}" for i in range(WORDS)]
BROADCAST_IDS = 2_000_000  # ids of at most 16 bytes each; larger tables are joined by a shuffle

_SEEDS = np.random.default_rng(80).integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _bands(sets: np.ndarray) -> np.ndarray:
    least = np.array([(sets * seed).min() for seed in _SEEDS], dtype=np.uint64).reshape(BANDS, ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in range(ROWS):
        keys = mix(keys * np.uint64(31) + least[:, row])
    return keys.view(np.int64)


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _sets(column: pa.Array) -> list[np.ndarray]:
    return hash_shingles(*hash_words(*text_buffer(column), fold_case=True))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        sets = _sets(batch.column("text"))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("text_key"), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
            pa.array([_bands(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
        ], names=["doc_id", "text_key", "n_shingles", "set_id", "bands"])


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    bits = np.zeros(WORDS * 64, dtype=bool)
    bits[(shingles >> np.uint64(20)) % np.uint64(WORDS * 64)] = True
    return np.packbits(bits).view(np.int64)


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The set of each document, its bitmap, and how many of its shingles share a bit with another one."""
    for batch in in_parts(batches):
        sets = _sets(batch.column("text"))
        maps = [_bitmap(s) for s in sets]
        sizes = pa.array([len(s) for s in sets], pa.int64())
        yield pa.RecordBatch.from_arrays([
            batch.column("set_id"), pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()), sizes, sizes,
            pa.array([len(s) - int(np.bitwise_count(m.view(np.uint64)).sum()) for s, m in zip(sets, maps)], pa.int64()),
            pa.array(maps, pa.list_(pa.int64())), pa.array([s.tobytes() for s in sets], pa.binary()),
        ], names=["set_id", "own_id", "low", "high", "excess", "bitmap", "shingles"])


@F.pandas_udf(LongType())
def common_shingles(a: pd.Series, b: pd.Series) -> pd.Series:
    """Size of the intersection of two ascending sets."""
    return pd.Series([len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
                      for x, y in zip(a, b)], dtype="int64")


def _reaches(overlap, total):
    """Whether an overlap suffices for two sets with this total size: 100 * i >= s * (total - i)."""
    return overlap * (100 + SIMILARITY_PERCENT) >= total * SIMILARITY_PERCENT


def _possible(pairs: DataFrame) -> DataFrame:
    """Keep pairs of nodes (columns a_*, b_*) whose largest possible overlap reaches the threshold.

    A shingle of both sets sets a bit of both bitmaps; ``excess`` counts the shingles beyond one per bit.
    """
    total, sizes = F.col("a_low") + F.col("b_low"), F.least("a_high", "b_high")
    common = sum((F.bit_count(F.col(f"a_w{i}").bitwiseAND(F.col(f"b_w{i}"))) for i in range(WORDS)), F.lit(0))
    return pairs.where(_reaches(sizes, total)).where(_reaches(common + F.least("a_excess", "b_excess"), total))


def _sided(df: DataFrame, side: str, *keep: str) -> DataFrame:
    return df.select(*[F.col(c).alias(c if c in keep else f"{side}_{c}") for c in df.columns])


def _linked(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b) of set ids that are similar enough, compared first by bitmap, then by exact sets."""
    def both(left: DataFrame, *columns: str) -> DataFrame:
        for side in "ab":
            left = left.join(_sided(nodes.select("set_id", *columns), side), F.col(side) == F.col(f"{side}_set_id"))
        return left

    near = stored(_possible(both(pairs, "low", "high", "excess", *MAP)).select("a", "b"), "near-pairs")
    overlap = common_shingles("a_shingles", "b_shingles")
    return both(near, "low", "shingles").where(_reaches(overlap, F.col("a_low") + F.col("b_low"))).select("a", "b")


def _gathered(below: DataFrame, *by: str) -> DataFrame:
    return below.groupBy("band", "part", *by).agg(
        F.min("low").alias("low"), F.max("high").alias("high"), F.max("excess").alias("excess"),
        *[F.bit_or(w).alias(w) for w in MAP])


def _compare_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last step down: of two leaves, the pairs of documents whose largest possible overlap reaches the threshold."""
    def leaf(docs: pa.StructScalar) -> tuple[np.ndarray, ...]:
        rows = docs.values
        bitmaps = rows.field("bitmap").flatten().to_numpy(zero_copy_only=False).view(np.uint64).reshape(len(rows), WORDS)
        return (*(rows.field(c).to_numpy(zero_copy_only=False) for c in ("set_id", "low", "excess")), bitmaps)

    for batch in batches:
        found = [np.zeros((2, 0), dtype=np.int64)]
        for left, right in zip(batch.column("a_docs"), batch.column("b_docs")):
            (ids, sizes, excess, maps), (other_ids, other_sizes, other_excess, other_maps) = leaf(left), leaf(right)
            common = np.bitwise_count(maps[:, None] & other_maps[None]).sum(axis=2, dtype=np.int64)
            overlap = np.minimum(common + np.minimum.outer(excess, other_excess), np.minimum.outer(sizes, other_sizes))
            a, b = np.nonzero(_reaches(overlap, np.add.outer(sizes, other_sizes)))
            found.append(np.sort([ids[a], other_ids[b]], axis=0))
        a, b = np.unique(np.concatenate(found, axis=1), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])


def _traverse(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs of documents that the trees below ``members (band, set_id, part)`` cannot rule out.

    ``part`` is a document's component so far, or null. A leaf holds documents of one part.
    """
    sizes = members.groupBy("band", F.col("part").alias("of")).agg(F.count("*").alias("docs")).withColumnRenamed("band", "key")
    leaf = F.pmod(F.xxhash64("set_id"), F.ceil(F.col("docs") / LEAF))
    docs = stored(members.join(sizes, (F.col("band") == F.col("key")) & F.col("part").eqNullSafe(F.col("of")))
                  .select("band", "part", "set_id", F.xxhash64("part", F.floor(leaf / BRANCH)).alias("branch"),
                          F.xxhash64("part", leaf).alias("leaf"))
                  .join(nodes.select("set_id", "low", "high", "excess", *MAP), "set_id"), "tree-documents")
    leaves = stored(_gathered(docs, "branch", "leaf"), "tree-leaves")
    branches = _gathered(leaves, "branch")
    apart = "(a_part is null or b_part is null or a_part != b_part)"
    pairs = _possible(_sided(branches, "a", "band").join(_sided(branches, "b", "band"), "band")
                      .where("a_branch <= b_branch").where(apart)).select("band", "a_branch", "b_branch")
    pairs = _possible(pairs.join(_sided(leaves, "a", "band"), ["band", "a_branch"]).join(_sided(leaves, "b", "band"), ["band", "b_branch"])
                      .where("a_branch != b_branch or a_leaf <= b_leaf").where(apart)).select("band", "a_leaf", "b_leaf")
    filled = docs.groupBy("band", "leaf").agg(F.collect_list(F.struct(
        "set_id", "low", "excess", F.array(*MAP).alias("bitmap"))).alias("docs"))
    both = pairs.join(_sided(filled, "a", "band"), ["band", "a_leaf"]).join(_sided(filled, "b", "band"), ["band", "b_leaf"])
    return both.select("a_docs", "b_docs").mapInArrow(_compare_leaves, "a long, b long").distinct()


def _labelled(members: DataFrame, links: DataFrame) -> DataFrame:
    """Give ``members (band, set_id)`` their component; keep the bands that hold more than one."""
    parts = connected_components(links).select(F.col("node").alias("set_id"), F.col("root").alias("part"))
    members = stored(members.join(parts, "set_id", "left"), "labelled-members")
    open_bands = (members.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high"),
                                              F.count("*").alias("all"), F.count("part").alias("linked"))
                  .where("linked < all or low != high").select("band"))
    return members.join(open_bands, "band", "left_semi")


def similar_documents(documents: DataFrame) -> DataFrame:
    """Group documents whose sets of 5-word shingles have a Jaccard similarity of at least 0.8.

    Takes ``documents (doc_id, text, ...)`` and returns ``(doc_id, n_shingles, component_id, text_key)``, one
    row per input row; ``text_key`` is the ``xxhash64`` of the text. ``component_id`` is the smallest ``doc_id`` reachable over links.

    A-Z count as a-z. A text of fewer than five words is one shingle. Null, empty and blank texts
    have no shingle and link with nothing: each is its own component, also where such texts are
    equal. Repeated rows stay and share a component. Rows with a null ``doc_id`` are compared like others
    and get the component of their texts, null if it has no other id. An empty table gives an empty result.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_key"))
    signed = stored(documents.mapInArrow(_signatures, "doc_id long, text_key long, n_shingles long, set_id long, bands array<long>"),
                    "signatures")
    sets = stored(signed.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id")), "sets")
    members = signed.select("set_id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"), F.count("*").alias("company")).where("low < high")
    members = stored(members.distinct().join(shared.select("band", "company"), "band"), "subtrees")
    # The text that others were edited from is similar to all of them, while they may not be to each other. It meets most of them.
    central = members.groupBy("set_id").agg(F.sum("company").alias("company"))
    hubs = members.select("band", "set_id").join(central, "set_id").groupBy("band").agg(F.max(F.struct("company", "set_id"))["set_id"].alias("hub"))
    members = stored(members.select("band", "set_id").join(hubs, "band"), "hubs")

    ids = stored(signed.join(members.select("set_id").distinct(), "set_id", "left_semi").where("set_id is not null")
                 .groupBy("set_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("d"))
                 .select("set_id", "d.doc_id", "d.text_key"), "compared-ids")
    few = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    chosen = documents.join(few, documents.doc_id.eqNullSafe(few.doc_id) & (documents.text_key == few.text_key)).select("set_id", "text")
    nodes = stored(chosen.mapInArrow(_nodes, "set_id long, own_id long, low long, high long, excess long, "
                                             "bitmap array<long>, shingles binary")
                   .where("set_id = own_id").dropDuplicates(["set_id"])
                   .select("set_id", "low", "high", "excess", "shingles",
                           *[F.col("bitmap")[i].alias(w) for i, w in enumerate(MAP)]), "nodes")

    links = stored(_linked(members.where("set_id != hub").select(F.col("hub").alias("a"), F.col("set_id").alias("b"))
                           .distinct(), nodes), "hub-links")
    apart = _labelled(members.select("band", "set_id"), links)
    links = links.union(_linked(stored(_traverse(apart, nodes), "tree-pairs"), nodes))

    # A component's id is the smallest document id below its sets.
    roots = sets.join(connected_components(links), F.col("set_id") == F.col("node"), "left").select(
        "set_id", "first_id", F.coalesce("root", "set_id").alias("root"))
    least = roots.groupBy("root").agg(F.min("first_id").alias("component"))
    of_set = roots.join(least, "root").select("set_id", "component")
    return signed.join(of_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component")).alias("component_id"),
        "text_key")


def distinct_documents(documents: DataFrame) -> DataFrame:
    """Keep one of each group of similar ``documents (doc_id, text, ...)``, that of the smallest id, with all columns.

    Texts without a word are alone in their groups, so all their ids stay. Rows without an id stay if no document with an id
    is similar; of equal such texts one stays.
    """
    grouped = similar_documents(documents)
    first = (grouped.where("doc_id = component_id").groupBy("component_id").agg(F.min("text_key").alias("text_key"))
             .union(grouped.where("component_id is null").select("component_id", "text_key").distinct()))
    first = first.select(F.col("component_id").alias("kept_id"), F.col("text_key").alias("kept_text"))
    keyed = documents.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_key"), F.struct("*").alias("row"))
    chosen = keyed.join(first, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("text_key") == F.col("kept_text")), "left_semi")
    return chosen.dropDuplicates(["id", "text_key"]).select("row.*")
