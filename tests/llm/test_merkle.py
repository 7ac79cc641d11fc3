"""The Merkle manifest against a plain recursive version."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from taxilane.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def grow(nodes):
    """The root over the nodes, and for each of them the digests beside its path."""
    proofs, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for at, below in enumerate(groups):
            other = at ^ 1
            for i in below:
                proofs[i].append((nodes[other] if other < at else "", nodes[other] if at < other < len(nodes) else ""))
        nodes = [sha("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
        groups = [sum(groups[i:i + 2], []) for i in range(0, len(groups), 2)]
    return nodes[0], proofs


@pytest.fixture(scope="module")
def rows(spark):
    sizes = {"en": 700, "de": 257, "fr": 256, None: 3, "": 1, "é": 2}
    out = [(n, lang, None if n % 9 == 0 else f"téxt {n}") for lang, size in sizes.items() for n in range(size)]
    out += [(None, "en", "x"), (None, "en", "x"), (5, "en", "again")]
    return spark.createDataFrame(out, "id long, lang string, tree string").repartition(5)


def test_manifest_equals_a_plain_tree(rows):
    leaves = rows.withColumn("leaf", merkle.row_digest(F.col("id"), F.col("lang"), F.col("tree")))
    got = merkle.merkle_manifest(leaves, "lang", "id").withColumn("folded", merkle.fold_proof(F.col("row.leaf"), F.col("proof"))).collect()
    trees = defaultdict(list)
    for r in rows.collect():
        leaf = sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r))
        trees[r.lang].append((r.id is not None, r.id or 0, leaf))
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    grown = {n: grow([leaf for *_, leaf in sorted(trees[n])]) for n in names}
    root, tops = grow([grown[n][0] for n in names])
    expected = [(leaf, grown[n][0], root, tuple(proof + top)) for n, top in zip(names, tops)
                for (*_, leaf), proof in zip(sorted(trees[n]), grown[n][1])]
    assert sorted((r.row.leaf, r.subroot, r.root, tuple((s.before, s.after) for s in r.proof)) for r in got) == sorted(expected)
    assert all(r.folded == root for r in got)


def test_lone_row_is_the_root_and_no_rows_give_none(rows):
    leaves = rows.where("lang = ''").withColumn("leaf", F.lit("ab"))
    one = merkle.merkle_manifest(leaves, "lang", "id").collect()
    assert [(r.subroot, r.root, r.proof) for r in one] == [("ab", "ab", [])]
    assert merkle.merkle_manifest(leaves.limit(0), "lang", "id").count() == 0
