"""Bounded samples of labelled texts, and turning raw scores into probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A fold number from the CRC-32 of the id's decimal digits; null ids get fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int
) -> tuple[list[str], np.ndarray, float]:
    """Texts and 0/1 labels of at most ``2 * per_class`` documents, and the share of label 1 among all labels.

    From each class the documents with the smallest hashed ids are taken, leaving
    out texts of more than ``max_chars`` characters: that bounds what reaches the
    driver. Null ids, labels and texts are left out, repeated rows count once.
    """
    rows = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label in (0, 1) and doc_id is not null")
    share = rows.agg(F.avg("label")).first()[0]
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = None
    for value in (0, 1):
        # The ids are drawn with a margin for those that have no usable text.
        part = rows.where(F.col("label") == value).distinct().orderBy(*order).limit(2 * per_class)
        picked = part if picked is None else picked.unionByName(part)
    texts = docs.select("doc_id", "text").where(F.length("text").between(1, max_chars))
    found = texts.join(F.broadcast(picked), "doc_id").distinct()
    sample = []
    for value in (0, 1):
        sample += found.where(F.col("label") == value).orderBy(*order, "text").limit(per_class).collect()
    return [r["text"] for r in sample], np.array([r["label"] for r in sample], dtype=float), 0.5 if share is None else share


def calibrate(scores: np.ndarray, labels: np.ndarray, share: float) -> tuple[float, float]:
    """``(slope, shift)`` of the logistic curve that turns a score into the probability of label 1.

    Fitted by Newton's method with a small penalty on the slope. The classes are
    weighted to have label 1 in a share of ``share``.
    """
    scale = float(np.abs(scores).max()) or 1.0
    x = np.stack([scores / scale, np.ones(len(scores))])
    weights = np.where(labels == 1, share / max(1, (labels == 1).sum()), (1 - share) / max(1, (labels == 0).sum()))
    weights, w = weights * len(labels), np.zeros(2)
    penalty = np.array([1e-3, 1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
        slope = x @ (weights * (labels - p)) - penalty * w
        bend = (x * (weights * p * (1 - p))) @ x.T + np.diag(penalty)
        step = np.linalg.solve(bend, slope)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w[0] / scale, w[1]


def probability(score: float, curve: tuple[float, float]) -> float:
    return float(1 / (1 + np.exp(-np.clip(curve[0] * score + curve[1], -30, 30))))
