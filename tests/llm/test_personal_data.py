"""Personal data: patterns against plain searches, decoding against all sequences, and made-up texts."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest

from taxilane.llm import personal_data as P
from taxilane.llm import queries


@pytest.fixture(scope="module")
def model():
    return P.train_personal_data()


def searched(text):
    """What the patterns define, by plain regular expressions."""
    out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        if 12 <= len(digits) <= 19 and sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0:
            out.append((m.start(), 2, m.end()))
    out += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(out)


def test_patterns_equal_plain_searches():
    draw = random.Random(1)
    parts = ["a.b", "@", "c-d", ".", "com", " ", "+1", "4111", "1111", "-", "255", "0", "256", "é", "(", ")", "\n", "%", "@x.y", "12345678"]
    for _ in range(4000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(30)))
        assert P.find_patterns(text) == searched(text), text


def test_decoding_finds_the_best_sequence():
    rng = np.random.default_rng(2)
    for _ in range(60):
        n, follows = rng.integers(1, 6), rng.normal(size=(5, 5))
        scores = rng.normal(size=(n, 5)) + [1.5, 0, 0, 0, 0]
        best = max(product(range(5), repeat=n), key=lambda p: sum(scores[i, k] for i, k in enumerate(p)) + sum(follows[a, b] for a, b in zip((0, *p), (*p, 0))))
        open_words = P._open_words(scores, follows)
        assert all(open_words[i] for i, k in enumerate(best) if k)
        assert tuple(P._viterbi(np.concatenate([scores, scores[:1], scores]), np.array([n, 1, n]), follows)[-n:]) == best


def test_model_finds_what_patterns_miss(spark, model):
    # Made-up personal data in made-up sentences.
    texts = ["Please ring 555-222-9876 now.", "Die Telefonnummer: 030 1234567", "é mail: tom (at) firma (dot) de", "Mail me@here.example.com or +1 (212) 555-0123",
             "the order 6625883203433323 of 1998 weighs 12.5 kg", None, "", "word " * 300_000, "7" * 300_000, "see you at noon", "My card is 4000 1234 5678 9010 , ok"]
    docs = spark.createDataFrame([(i if i else None, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.doc_id or 0: [(s.kind, texts[r.doc_id or 0][s.start:s.end], s.fixed) for s in r.spans] for r in P.find_personal_data(docs, model).collect()}
    assert got == {i: [] for i in range(len(texts))} | {
        0: [("phone", "555-222-9876", False)], 1: [("phone", "030 1234567", False)], 2: [("email", "tom (at) firma (dot) de", False)],
        3: [("email", "me@here.example.com", True), ("phone", "+1 (212) 555-0123", True)], 10: [("card", "4000 1234 5678 9010", False)]}
    assert P.find_personal_data(docs.limit(0), model).count() == 0


def test_query_lists_what_patterns_find(spark, small_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    got = queries.personal_data(spark, small_dir).collect()
    assert len(got) == len(texts)
    for r in got:
        found = searched(texts[r.doc_id])
        listed = [f"{P.KINDS[k]}:{a}:{b}" for a, k, b in found]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for _, k, _ in found) for kind in range(4)]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest() and set(listed) <= {*r.spans.split(","), ""}
