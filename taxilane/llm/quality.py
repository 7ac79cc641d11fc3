"""Score text quality from document statistics with a kernel method.

Each text is reduced to a few statistics of its characters and words. Random Fourier features turn
a Gaussian kernel over them into a linear model, ridge regression fits it from sums that every
partition makes for itself, and isotonic regression turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilane.llm.hashing import hash_words, in_parts, text_buffer
from taxilane.llm.labels import isotonic, training_labels
from taxilane.llm.store import stored

TRAINING_DOCUMENTS = 1_000_000  # labelled documents that the fit uses at most, about
TRAINING_PARTITIONS = 16  # each sends one matrix of FEATURES squared numbers to the driver
FEATURES = 192
WIDTH = 3.0  # of the kernel, in standard deviations of the statistics
RIDGE = 1e-3
CALIBRATION_BINS = 4096

#: Shares of the bytes of a text that fall into these classes.
CLASSES = ("upper", "digit", "line_end", "stop", "symbol", "separator")
STATISTICS = ("log_words", "word_bytes", *CLASSES, "distinct_words", "distinct_pairs", "same_as_last")

_CLASS = np.full(256, len(CLASSES), dtype=np.int64)
for _i, _chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"\n", b".,;:!?", b"#*$%&<>=_~^@\\{}[]", b"|/+")):
    _CLASS[list(_chars)] = _i


def _distinct(values: np.ndarray) -> float:
    return len(np.unique(values)) / len(values) if len(values) else 1.0


def _statistics(column: pa.Array) -> np.ndarray:
    data, offsets = text_buffer(column)
    words, first = hash_words(data, offsets, fold_case=True)
    out = np.zeros((len(column), len(STATISTICS)))
    for i, (low, high, start, stop) in enumerate(zip(offsets[:-1], offsets[1:], first[:-1], first[1:])):
        counts = np.zeros(len(CLASSES) + 1)
        for at in range(low, high, 1 << 20):
            counts += np.bincount(_CLASS[data[at:min(high, at + (1 << 20))]], minlength=len(CLASSES) + 1)
        own = words[start:stop]
        n = max(len(own), 1)
        out[i] = (np.log1p(len(own)), min((high - low) / n, 50.0), *(counts[:-1] / max(high - low, 1)), _distinct(own),
                  _distinct(own[1:] * np.uint64(3) + own[:-1]), (own[1:] == own[:-1]).sum() / n)
    return out


def text_statistics(documents: DataFrame) -> DataFrame:
    """``(doc_id, statistics)`` of every text, in the order of :data:`STATISTICS`; null texts count as empty."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(list(_statistics(batch.column("text"))), pa.list_(pa.float64()))],
                names=["doc_id", "statistics"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        measure, "doc_id long, statistics array<double>")


@dataclass(frozen=True)
class QualityModel:
    """Scaling of the statistics, random features, their weights, and the calibration."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    score: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features, and a constant."""
        scaled = np.clip((statistics - self.mean) / self.scale, -10, 10)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(waves), 1))])

    def output(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()) if len(column) else np.zeros((0, len(STATISTICS)))


def train_quality(statistics: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on ``statistics (doc_id, statistics)`` and ``labels (doc_id, quality)`` of 0 or 1.

    Uses about :data:`TRAINING_DOCUMENTS` labelled documents at most. The driver receives one matrix for
    each of :data:`TRAINING_PARTITIONS` partitions and sums per bin of output, never the rows. Both labels
    weigh the same in the fit; the calibration restores their shares. Without usable labels every document scores 0.5.
    """
    rows = stored(statistics.join(training_labels(labels, "quality", TRAINING_DOCUMENTS, F.lit(True)), "doc_id")
                  .select("statistics", "label").repartition(TRAINING_PARTITIONS), "quality-training")
    moments = rows.agg(F.count("*"), F.avg("label"), *[f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop)
                                                       for i in range(len(STATISTICS))]).first()
    count, positive = moments[0], moments[1] or 0.0
    mean, scale = np.array([x or 0.0 for x in moments[2:]]).reshape(2, -1)
    draw = np.random.default_rng(6)
    blank = QualityModel(mean, np.maximum(scale, 1e-6), draw.normal(0, 1 / WIDTH, (len(STATISTICS), FEATURES)),
                         draw.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))
    if not count:
        return blank
    weigh = {1.0: 0.5 / max(positive, 1e-9), 0.0: 0.5 / max(1 - positive, 1e-9)}

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x, y = blank.features(_matrix(batch.statistics)), batch.label.to_numpy()
            w = batch.label.map(weigh).to_numpy()[:, None]
            total += (x * w).T @ np.column_stack([x, y])
        yield pd.DataFrame({"total": [total.tobytes()]})

    total = sum(np.frombuffer(r.total).reshape(FEATURES + 1, -1) for r in rows.mapInPandas(sums, "total binary").toLocalIterator())
    weights = np.linalg.solve(total[:, :-1] + RIDGE * count * np.eye(FEATURES + 1), total[:, -1])
    fitted = QualityModel(blank.mean, blank.scale, blank.directions, blank.phases, weights, blank.raw, blank.score)

    def binned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"bin": _bin(fitted.output(_matrix(batch.statistics))), "label": batch.label})

    bins = (rows.mapInPandas(binned, "bin long, label double").groupBy("bin", "label").count().toPandas())
    raw, score = isotonic(bins["bin"].to_numpy() / CALIBRATION_BINS, bins.label.to_numpy(), bins["count"].to_numpy())
    return QualityModel(blank.mean, blank.scale, blank.directions, blank.phases, weights, raw, score)


def _bin(output: np.ndarray) -> np.ndarray:
    return np.round(np.clip(output, -1, 2) * CALIBRATION_BINS).astype(np.int64)


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)`` for every row of statistics; ``score`` is the probability of the good label."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            raw = _bin(model.output(_matrix(batch.statistics))) / CALIBRATION_BINS
            yield pd.DataFrame({"doc_id": batch.doc_id, "score": np.interp(raw, model.raw, model.score)})

    return statistics.select("doc_id", "statistics").mapInPandas(score, "doc_id long, score double")


def good_documents(documents: DataFrame, model: QualityModel, least: float = 0.3) -> DataFrame:
    """Keep the rows of ``documents (text, ...)`` whose score reaches ``least``, with all columns.

    Texts are measured, scored and filtered in one pass. Null and empty texts are scored like others.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            raw = _bin(model.output(_statistics(batch.column("text")))) / CALIBRATION_BINS
            yield batch.filter(pa.array(np.interp(raw, model.raw, model.score) >= least))

    return documents.mapInArrow(keep, documents.schema)
