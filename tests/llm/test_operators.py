"""Corpus operators against brute force, round trips and made-up rows, odd ones included."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxilane.llm import archives, fingerprints, jaccard_join, line_cleaning, line_spread, mixing, packing, quality, toxicity, url_filter
from taxilane.llm.components import connected_components
from taxilane.llm.labels import isotonic
from taxilane.session import fresh_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SHAPE = "doc_id long, text string, source string, n_words string"
# Made-up prose; every text is drawn from one small vocabulary.
VOCABULARY = [f"{a}{b}" for a in ("sun", "tree", "road", "lake", "stone") for b in ("light", "side", "way", "fall", "works", "mill", "yard", "gate")]


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(VOCABULARY) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def odd(spark):
    long = prose(1, 300)
    texts = [None, "", " \n\t", "one", "One", long, long, long.replace("lakegate", "seagate", 1), long.upper(), prose(2, 30), "a b c d e\x0bf", prose(3, 12) * 3,
             prose(4, 4000), "é ü\n" + prose(5, 20)]
    rows = [(i, t, "s" if i % 2 else None, "clash") for i, t in enumerate(texts)] + [(None, long, "s", "clash"), (9, prose(2, 30), None, "clash")]
    return spark.createDataFrame(rows, SHAPE)


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents_equal_brute_force(spark, odd):
    base = WORD.findall(prose(7, 200))
    rows = [(100 + k, " ".join(w if random.Random(k * 999 + i).random() > k / 400 else "x" for i, w in enumerate(base)), "s", "") for k in range(24)]
    docs = odd.union(spark.createDataFrame(rows, SHAPE))
    sets = [(r.doc_id, shingles(r.text)) for r in docs.collect()]
    root = list(range(len(sets)))
    for _ in range(len(sets)):
        for a, b in combinations(range(len(sets)), 2):
            x, y = sets[a][1], sets[b][1]
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                root[a] = root[b] = min(root[a], root[b])
    ids = {k: min((i for (i, _), r in zip(sets, root) if r == k and i is not None), default=None) for k in set(root)}
    got = jaccard_join.similar_documents(docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == Counter((i, len(s), ids[r]) for (i, s), r in zip(sets, root))
    assert jaccard_join.similar_documents(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(7, 7), (90, 91), (91, 90), (None, 3)], "a long, b long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 90: 90, 91: 90}


def test_line_measures_equal_brute_force(odd):
    for r in line_cleaning.clean_lines(odd).collect():
        text = r.text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert line_cleaning.clean_lines(odd.limit(0)).count() == 0


def test_faulty_lines_go_and_mostly_faulty_documents_are_rejected(spark):
    good = prose(11, 40)
    rows = [(1, good + "\nHome | News | Sport | Contact\nHome"), (2, "\n".join([prose(12, 12)] + ["Buy*** now*** cheap*** offer*** today***"] * 1 + ["A | b | c | d | e | f | g | h | i | j | k | l | m | n | o | p | q | r | s | t"] * 9))]
    one, two = line_cleaning.clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert one.clean_text == good and one.kept and not two.kept


def test_text_in_scripts_without_blanks_is_no_menu(spark):
    # Made-up lines: a Thai paragraph, Japanese and Hindi sentences and an Arabic question stay; a short entry without an end goes.
    kept = ["ภาษาไทยเขียนติดกันโดยไม่เว้นวรรคระหว่างคำ" * 3, "今日はとても良い天気ですね！", "यह अच्छा है।", "هل هذا صحيح؟"]
    lines = spark.createDataFrame([(line,) for line in [*kept, "ホーム", "Contact us"]], "line string")
    faults = [r.fault for r in lines.select(line_cleaning.line_fault(F.col("line")).alias("fault")).collect()]
    assert faults == [None] * 4 + ["navigation"] * 2


def test_spread_lines_go_from_pages_but_not_from_copies(spark):
    notice = "All pages here are under one licence."
    rows = [(i, prose(i, 40) + "\n" + notice, f"site{i}") for i in range(6)] + [(9, notice, "site9"), (10, None, "s"), (11, "", None)]
    got = {r.doc_id: r for r in line_spread.remove_spread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(got[i].text == prose(i, 40) and got[i].removed_lines == 1 for i in range(6))
    assert got[9].text == notice and got[10].text is None and got[11].text == ""


def test_long_shared_passages_go_from_short_pages_and_copied_documents_stay(spark):
    passage = "\n".join(prose(100 + i, 20) for i in range(3))
    copied = [prose(200 + i, 12) for i in range(6)]
    edited = ["\n".join(prose(300 + i, 12) if n == i else line for n, line in enumerate(copied)) for i in range(6)]
    pages = [prose(i, 10) + "\n" + passage if i % 2 else passage + "\n" + prose(i, 10) for i in range(8)]
    texts = pages + ["\n".join(copied)] * 6 + edited
    rows = [(i, text, f"site{i}") for i, text in enumerate(texts)]
    got = {r.doc_id: r.text for r in line_spread.remove_spread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [got[i] for i in range(8)] == [prose(i, 10) for i in range(8)]
    assert [got[i] for i in range(8, len(texts))] == texts[8:]


def test_mix_meets_targets(spark):
    rows = [(i, prose(i, 50 + i % 90), "ab"[i % 10 == 0]) for i in range(600)] + [(700, None, "a"), (701, "", None), (None, "x y", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows) and all(r.taken <= 3 * r.size for r in got)
    for source in "ab":
        own = [r for r in got if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.03)
    assert sorted((r.doc_id or 0, r.taken) for r in mixing.mix_sources(docs).collect()) == sorted((r.doc_id or 0, r.taken) for r in got)
    words = mixing.mixed_documents(docs).agg(F.sum(mixing.count_words(F.col("text")))).first()[0]
    assert words == sum(r.taken for r in got)
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    for n in (1, 2, 7, 1000):
        assert sorted(mixing._permuted(np.arange(n), n, 5)) == list(range(n))
    assert mixing.share_out([10, 100, 0]) == [30.0, 80.0, 0.0]


def test_very_large_mixes_are_drawn_too():
    totals = np.array([6 * 10**9, 3 * 10**9, 1000, 0])
    shards = [mixing._shard_counts(i, 4, totals) for i in range(4)]
    counts = np.array([here for _, here in shards])
    assert (counts.sum(axis=0) == totals).all() and (counts.sum(axis=1) == totals.sum() // 4).all()
    assert all((before == counts[:i].sum(axis=0)).all() for i, (before, _) in enumerate(shards))
    off = np.abs(counts[:, :3] - totals[:3] / 4)
    assert (off.max(axis=0) > 0).all() and (off <= 6 * np.sqrt(totals[:3])).all()


def test_packing_is_a_round_trip(spark, odd):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference, pieces = Tokenizer.from_file(path), packing.pack_documents(odd.where("doc_id < 9"), path).collect()
    for row in odd.where("doc_id < 9").collect():
        own = sorted((p for p in pieces if p.doc_id == row.doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist()
        assert ids == [*reference.encode(row.text or "", add_special_tokens=False).ids, 0]
    lengths = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == lengths[p.sequence_id]
        lengths[p.sequence_id] += p.length
    assert all(n <= 1024 and n & (n - 1) == 0 for n in lengths.values())


def test_fingerprints_recognise_edited_texts():
    text, other = prose(20, 400), prose(21, 400)
    a, b, c, same, none = (np.frombuffer(bytes.fromhex(f), ">u2") for f in fingerprints.fingerprints(
        [text, "shifted " + text[:2000] + other[:700], " ".join(reversed(other)), text, ""]))
    assert (a == same).all() and not none.any()
    assert (a == b).mean() > 0.3 > (a == c).mean()


def test_archives_are_a_round_trip(spark):
    page = "<p>" + prose(30, 40)
    rows = [(3, "http://b.test/x", page), (1, "http://a.test/x y", page), (2, None, page), (4, "x", "short"), (5, "x", "short"), (6, "http://a.test/", None), (7, "http://a.test/", "é" * 60)]
    got = {r.page_id: r for r in archives.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), fresh_path(spark, "archives")).collect()}
    assert len(got) == 7
    for i, _, html in rows:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 1) if i in (2, 3) else ("response", None))


def test_urls_are_judged_by_the_longest_rule_then_the_model(spark):
    rows = [(1, "http://A.Example.org/en/12"), (2, None), (3, "nothing"), (4, "http://x.org/y"), (5, "http://forg/"), (6, "http://cheap-pills.test/en/1"), (7, "http://x.com/de/1?q")]
    model = url_filter.train_url_model(url_filter.labelled_urls(spark))
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), model).collect()}
    assert got == {1: ("example.org/en/1", "block"), 2: (None, "allow"), 3: (None, "allow"), 4: ("org/", "allow"), 5: (None, "allow"),
                   6: (None, "block"), 7: ("com/de/", "block")}


def test_classifiers_tell_made_up_classes_apart(spark):
    # Made-up labels: odd ids carry insults or broken text.
    rows = [(i, prose(i, 80) + (" you utter nincompoop and blatherskite" * 3 if i % 2 else ""), prose(i, 80).replace(" ", "*** ") if i % 2 else prose(i, 80)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, worse string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"), (1 - F.col("doc_id") % 2).alias("quality"))
    train, test = labels.where("doc_id < 200"), labels.where("doc_id >= 200")
    scores = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, train)).join(test, "doc_id")
    assert scores.where("(score >= 0.3) != (toxic = 1)").count() <= 5
    measured = quality.text_statistics(docs.select("doc_id", F.col("worse").alias("text")))
    scores = quality.score_quality(measured, quality.train_quality(measured, train)).join(test, "doc_id")
    assert scores.where("(score >= 0.3) != (quality = 1)").count() <= 3
    blank = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(blank, toxicity.train_toxicity(docs, labels.limit(0))).collect())


def test_toxic_texts_are_found_by_the_stem_of_many_rare_words(spark):
    # Made-up insults: odd ids use three of 60 forms of one stem, so every form is rare. Others may hold one.
    draw = random.Random(5)
    forms = [f"grumpf{a}{b}" for a in ("ol", "ar", "ish", "et", "un", "ow") for b in ("ing", "ed", "er", "est", "ly", "s", "y", "en", "ard", "ock")]
    rows = [(i, prose(i, 80) + " " + " ".join(draw.sample(forms, 3 if i % 2 else i % 20 == 0)), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(docs, docs.where("doc_id < 300"))
    scores = toxicity.score_toxicity(docs.where("doc_id >= 300"), model)
    assert scores.where("(score >= 0.3) != (doc_id % 2 = 1)").count() == 0


def test_toxic_texts_below_a_common_banner_are_learned(spark):
    # Made-up insults below the same long opening.
    rows = [(i, prose(1, 40) + "\n" + prose(i, 40) + " you utter nincompoop" * (i % 2), i % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, docs))
    assert scores.where("(score >= 0.3) != (doc_id % 2 = 1)").count() == 0


def test_isotonic_rises():
    x, y = isotonic(np.array([1.0, 2, 3, 4]), np.array([0.0, 1, 0, 1]))
    assert (np.diff(y) >= 0).all() and (np.diff(x) >= 0).all()
