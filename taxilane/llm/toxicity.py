"""Find toxic documents by words, and starts of words, that toxic texts use far more than ordinary ones.

Abuse takes many forms of few stems, each form rare by itself. So every start of every word is counted in
labelled texts, and of each family of starts the most telling one is kept, however few texts use it. A
document is judged by all uses of these starts, whatever its length: one use of a stem that ordinary
texts know too says little, three say much.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilane.llm.labels import isotonic, training_labels
from taxilane.llm.store import stored

TRAINING_DOCUMENTS = 20_000  # labelled documents that training reads at most, about
SHORTEST_START = 4  # letters; whole words may have three
MOST_USES = 3  # of one start in one text; more say nothing new
TELLING_RATIO = 8
TELLING_EVIDENCE = 20  # log-likelihood ratio, in texts; chance reaches it for one start in 100,000
COUNTED_AT_ONCE = 200_000  # starts that a task holds before it passes their counts on
WORD = re.compile(r"[^\W\d_]{3,}")


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of telling starts of words, and the calibration of their sum to a probability.

    A start that ends with a blank is a whole word.
    """

    weights: dict[str, float] = field(default_factory=dict)
    evidence: tuple[float, ...] = (0.0,)
    score: tuple[float, ...] = (0.5,)


def word_starts(word: str) -> list[str]:
    """All starts of a word from :data:`SHORTEST_START` letters on, then the word itself with a blank."""
    return [word[:n] for n in range(SHORTEST_START, len(word) + 1)] + [word + " "]


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, evidence, score)`` per row of ``documents (doc_id, text, ...)``.

    ``score`` is the probability of the toxic label. Null and empty texts hold no evidence and get the
    score of text without any telling word. Other columns are ignored; repeated rows score alike.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        @lru_cache(maxsize=COUNTED_AT_ONCE)
        def telling(word: str) -> str | None:
            return next((s for s in word_starts(word) if s in model.weights), None)

        for batch in batches:
            evidence = np.zeros(len(batch))
            for i, text in enumerate(batch.text):
                uses = Counter(map(telling, WORD.findall((text or "").lower())))
                evidence[i] = sum(model.weights[s] * min(n, MOST_USES) for s, n in uses.items() if s)
            yield pd.DataFrame({"doc_id": batch.doc_id, "evidence": evidence, "score": np.interp(evidence, model.evidence, model.score)})

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        score, "doc_id long, evidence double, score double")


def _count_starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Uses of every start of a word in toxic and in ordinary texts, in parts that are still to be summed."""
    def counted() -> pd.DataFrame:
        return pd.DataFrame([(s, uses[1][s], uses[0][s]) for s in uses[0].keys() | uses[1].keys()], columns=["start", "toxic", "ordinary"])

    uses = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.text, batch.label):
            own: Counter[str] = Counter()
            for word, n in Counter(WORD.findall(text.lower())).items():
                for start in word_starts(word):
                    own[start] += n
            uses[int(label)].update({s: min(n, MOST_USES) for s, n in own.items()})
            if len(uses[0]) + len(uses[1]) >= COUNTED_AT_ONCE:
                yield counted()
                uses = Counter(), Counter()
    yield counted()


def _telling_starts(learned: DataFrame) -> dict[str, float]:
    """Weights of the starts that are much more frequent in toxic texts, one of each family."""
    sizes = {r.label: MOST_USES * r["count"] for r in learned.groupBy("label").count().collect()}
    toxic, ordinary = sizes.get(1.0, 0), sizes.get(0.0, 0)
    if not toxic or not ordinary:
        return {}
    # The texts are few and lie in few files, but each holds thousands of starts.
    parts = int(learned.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (learned.select("text", "label").repartition(parts).mapInPandas(_count_starts, "start string, toxic long, ordinary long")
              .groupBy("start").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))
    expected = (F.col("toxic") + F.col("ordinary")) / (toxic + ordinary)
    evidence = sum((F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / (n * expected))).otherwise(0.0)
                    for c, n in (("toxic", toxic), ("ordinary", ordinary))), F.lit(0.0)) * 2 / MOST_USES
    found = (counts.where(F.col("toxic") * ordinary >= TELLING_RATIO * F.col("ordinary") * toxic)
             .withColumn("evidence", F.round(evidence, 6)).where(F.col("evidence") >= TELLING_EVIDENCE).collect())
    weights: dict[str, float] = {}
    shorter: set[str] = set()  # starts of the chosen ones
    for row in sorted(found, key=lambda r: (-r.evidence, -len(r.start), r.start)):
        own = {row.start[:n] for n in range(1, len(row.start) + 1)}
        if row.start not in shorter and not own & weights.keys():
            weights[row.start] = log((row.toxic + 0.5) / toxic * ordinary / (row.ordinary + 0.5))
            shorter |= own
    return weights


def train_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on ``documents (doc_id, text)`` with ``labels (doc_id, toxic)`` of 0 or 1.

    Reads about :data:`TRAINING_DOCUMENTS` labelled documents at most; equal texts count
    once, as the one of the smallest id, so that copies don't pass for evidence. Three quarters of them give the telling starts
    of words, the last quarter calibrates their sum. Without usable labels every document scores 0.5.
    """
    chosen = training_labels(labels, "toxic", TRAINING_DOCUMENTS, F.lit(True))
    texts = stored(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                   .join(F.broadcast(chosen), "doc_id").where("text is not null")
                   .groupBy(F.xxhash64("text")).agg(F.min_by(F.struct("doc_id", "text", "label"), "doc_id").alias("first")).select("first.*")
                   .withColumn("calibrates", F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0), "toxicity-texts")
    model = ToxicityModel(_telling_starts(texts.where("not calibrates")))
    known = score_toxicity(texts.where("calibrates"), model).join(F.broadcast(chosen), "doc_id").select("evidence", "label").toPandas()
    evidence, score = isotonic(known.evidence.to_numpy(), known.label.to_numpy())
    return ToxicityModel(model.weights, tuple(evidence), tuple(score))
