"""Collocations against a brute-force version with unbounded integers."""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from taxilane.llm import collocations

# Made-up texts over a small vocabulary, with odd white space and separators.
WORDS = ["New", "york", "NEW", "taxi", "cab", "é", "E\xa0E", "fare", "ride", "-", "zone", "a", "b", "c"]


def expected(rows, least, leading):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            for n in (1, 2, 3):
                counts["und" if lang is None else lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        n, found = sum(c for p, c in f.items() if len(p) == 1), []
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in frequent.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in frequent.items()):
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:leading])]
    return sorted(out)


def test_collocations_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(collocations, "LEADING", 40)
    draw = random.Random(3)
    rows = [(lang, "".join(draw.choice(WORDS) + draw.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ","]) for _ in range(draw.randrange(60))))
            for lang in ("en", None, "", "p t", "de") * 30]
    rows += [("en", None), (None, ""), ("en", "taxi cab " * 3000), ("xx", " . "), ("en", "New york taxi")] + [("de", "zwei wort")] * 11
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, a int").repartition(3)
    assert sorted(map(tuple, collocations.find_collocations(docs).collect())) == expected(rows, 10, 40)
    assert collocations.find_collocations(docs.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [(10**15 - 1, 10**15 - 1, 10**15 - 1), (123_456_789_012_345, 987_654_321_098_765, 123_456_789_012_346), (1, 3, 7)]
    got = spark.createDataFrame(rows, "a long, l long, r long").select("*", collocations.score(F.col("a"), F.col("l"), F.col("r"))).collect()
    assert all(s == 10**6 * a * a // (l * r) for a, l, r, s in got)
