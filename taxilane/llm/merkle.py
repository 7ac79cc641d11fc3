"""A Merkle manifest of a table: one root digest for all rows, and a proof for each of them.

The rows of a tree are ranked and the binary digits of their ranks are grouped away one after the other, the last
digit first. Each grouping nests the nodes below a parent into it, so after :data:`LEVELS` groupings a whole
block of rows hangs in one nested struct. A transform over that struct hands every node the digests beside
it, and an explode emits the proofs; no node is ever joined with its siblings.

Blocks have at most 2 ** :data:`LEVELS` rows, so neither a task nor a row grows with the table. The digests of the blocks
are the rows of the next tier, which is built the same way until a tree has one node. On the way down a block gets the
upper end of its proofs by one join on a row per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilane.llm.store import stored

LEVELS = 8
SLICE_BITS = 33  # Spark's row ids hold the partition above these bits
PROOF = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or a dash for null."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the digests beside its path."""
    return F.aggregate(proof, leaf, lambda below, step: digest(step["before"], below, step["after"]))


def proof_digest(proof: Column) -> Column:
    """Digest of all digests of a proof, from the leaf up, left to right."""
    return digest(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""))


def _ranked(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``rank`` from 0 within each ``tree``, and ``size``, the rows of the tree.

    A range partitioning puts the rows in order, however many one tree has. Only the sizes of its partitions are summed up.
    """
    placed = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order, "digest")
                    .withColumn("row_id", F.monotonically_increasing_id()), "merkle-rows")
    piece = F.shiftright("row_id", SLICE_BITS).alias("piece")
    pieces = placed.groupBy("tree", piece).agg(F.min("row_id").alias("first"), F.count("*").alias("n"))
    before = "sum(n) over (partition by tree order by piece) - n"
    pieces = pieces.select("tree", "piece", "first", F.expr(before).alias("before"), F.expr("sum(n) over (partition by tree)").alias("size"))
    return (placed.withColumn("piece", piece).join(pieces, ["tree", "piece"])
            .withColumn("rank", F.col("row_id") - F.col("first") + F.col("before")).drop("row_id", "piece", "first", "before"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nest ``nodes (tree, rank, size, digest, item)`` into a row per block: ``tree, rank, size, levels, digest, nodes``."""
    digits = [f"digit{i}" for i in range(LEVELS)]
    # A tree that is complete below this tier's top keeps its digest from there on.
    levels = F.when(F.col("size") > 1, F.least(F.length(F.bin(F.col("size") - 1)), F.lit(LEVELS))).otherwise(0)
    rows = nodes.select("tree", F.shiftright("rank", LEVELS).alias("block"), "size", levels.alias("levels"),
                        *[F.shiftright("rank", i).bitwiseAND(F.lit(1)).alias(d) for i, d in enumerate(digits)],
                        F.struct("digest", F.col("item").alias("below")).alias("node")).repartition("tree", "block")
    for i, digit in enumerate(digits):
        nested = rows.groupBy("tree", "block", "size", "levels", *digits[i + 1:]).agg(
            F.transform(F.sort_array(F.collect_list(F.struct(digit, "node"))), lambda n: n["node"]).alias("below"))
        above = F.when(F.col("levels") > i, digest(F.array_join("below.digest", ""))).otherwise(F.col("below")[0]["digest"])
        rows = nested.select("tree", "block", "size", "levels", *digits[i + 1:], F.struct(above.alias("digest"), "below").alias("node"))
    return rows.select("tree", F.col("block").alias("rank"), F.shiftright(F.col("size") + (1 << LEVELS) - 1, LEVELS).alias("size"), "levels",
                       F.col("node.digest").alias("digest"), F.col("node.below").alias("nodes"))


def _proofs(nodes: Column, above: Column, levels: Column) -> Column:
    """The items below ``nodes``, the two halves of a block, each with the digests beside its path and then ``above``."""
    paths = F.array(F.struct(nodes.alias("below"), above.alias("proof")))
    for level in range(LEVELS, 0, -1):
        def down(path: Column) -> Column:
            def prove(node: Column, at: Column) -> Column:
                other = F.coalesce(F.get(path["below"], 1 - at)["digest"], F.lit(""))
                step = F.struct(F.when(at == 1, other).otherwise("").alias("before"), F.when(at == 0, other).otherwise("").alias("after"))
                here = F.when(levels >= level, F.array(step)).otherwise(F.array().cast(PROOF))
                return F.struct(node["below"].alias("below"), F.concat(here, path["proof"]).alias("proof"))
            return F.transform(path["below"], prove)
        paths = F.flatten(F.transform(paths, down))
    return paths


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """The tiers of blocks over ``nodes (tree, rank, size, digest, item)``; the last one has a row per tree."""
    tiers: list[DataFrame] = []
    while not tiers or tiers[-1].where("size > 1").limit(1).count():
        tiers.append(stored(_blocks(nodes), "merkle-blocks"))
        nodes = tiers[-1].select("tree", "rank", "size", "digest", F.col("rank").alias("item"))
    return tiers


def _prove(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Continue the proofs of ``tops (tree, subroot, root, proof)`` down to the items below the tiers."""
    above = tops.withColumn("item", F.lit(0))
    for blocks in reversed(tiers):
        above = above.withColumnRenamed("item", "rank").join(blocks, ["tree", "rank"]).select(
            "tree", "subroot", "root", F.inline(_proofs(F.col("nodes"), F.col("proof"), F.col("levels"))))
        above = above.withColumnRenamed("below", "item")
    return above


def merkle_manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Prove every row of ``rows`` in a tree per ``group``, whose roots are the leaves of one more tree.

    ``leaf`` names the column with the digests of the rows (see :func:`row_digest`). In each group the rows ascend by
    ``order``, null first; rows equal in it ascend by their digest. While a tree has several nodes, each two that
    follow one another, or the last one alone, become the digest of their digests. The groups ascend bytewise, null first.

    Returns ``row``, a struct of all columns, ``subroot``, ``root`` and ``proof``: for each level from the leaf to the root the
    digests ``before`` and ``after`` the node, empty where there is none. :func:`fold_proof` leads from leaf to root.
    Repeated rows get a leaf each. An empty table gives an empty manifest.
    """
    name = F.col(f"`{group}`").cast("string")
    leaves = stored(rows.select(
        F.coalesce(F.concat(F.lit("="), name), F.lit("")).alias("tree"), F.col(f"`{order}`").alias("place"),
        F.col(f"`{leaf}`").alias("digest"), F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("item")), "merkle-leaves")
    trees = _grow(_ranked(leaves, "place"))
    subroots = trees[-1].select("tree", "digest")
    whole = _grow(_ranked(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("item"), "digest"), "item"))
    root = whole[-1].select("tree", F.lit("").alias("subroot"), F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    tops = _prove(whole, root).select(F.col("item").alias("tree"), "root", "proof").join(subroots, "tree")
    proven = _prove(trees, tops.withColumnRenamed("digest", "subroot"))
    return proven.select(F.col("item").alias("row"), "subroot", "root", "proof")
