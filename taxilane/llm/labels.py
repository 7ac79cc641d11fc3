"""Labelled training rows and the calibration of scores, shared by the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Assign a document to a fold by the CRC-32 of its id as text; null for a null id."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)).cast("int")


def training_labels(labels: DataFrame, column: str, most: int, usable: Column) -> DataFrame:
    """``(doc_id, label)`` of at most about ``most`` usable rows, chosen by the hash of the id.

    Rows without an id or with a label other than 0 and 1 are left out. A document labelled more
    than once counts once, with its highest label.
    """
    rows = (labels.where(usable & F.col("doc_id").isNotNull() & F.col(column).isin(0, 1))
            .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(column).cast("double").alias("label")))
    share = min(1.0, most / max(rows.count(), 1))
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) < int(share * (1 << 20)))


def isotonic(scores: np.ndarray, labels: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Fit a rising step function from score to share of positive labels, as points for ``np.interp``.

    Adjacent groups of scores whose shares fall are pooled. Each group counts one pseudo row of
    the overall share, so that no small group reaches 0 or 1. Without rows the share is 0.5.
    ``counts`` says how many rows each score and label stand for.
    """
    if not len(scores):
        return np.array([0.0]), np.array([0.5])
    order = np.argsort(scores, kind="stable")
    values, first = np.unique(scores[order], return_index=True)
    counts = np.ones(len(scores)) if counts is None else counts.astype(float)
    sums, sizes = (np.add.reduceat(x[order], first) for x in (labels * counts, counts))
    groups: list[list[float]] = []  # lowest score, highest score, positive rows, rows
    for value, total, size in zip(values, sums, sizes):
        groups.append([value, value, total, size])
        while len(groups) > 1 and groups[-2][2] * groups[-1][3] >= groups[-1][2] * groups[-2][3]:
            _, high, total, size = groups.pop()
            groups[-1] = [groups[-1][0], high, groups[-1][2] + total, groups[-1][3] + size]
    prior = sums.sum() / sizes.sum()
    shares = np.maximum.accumulate([(total + prior) / (size + 1) for _, _, total, size in groups])
    return np.array([x for g in groups for x in g[:2]]), np.repeat(shares, 2)
