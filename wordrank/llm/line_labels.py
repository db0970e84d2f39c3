"""Quality rules by line labelling: a conditional random field tells content lines from boilerplate.

Each line has a few yes-or-no features, and neighbouring lines tend to share
their label. Viterbi decoding finds the likeliest labels of all lines of a
document; the share of words in content lines decides whether it stays. Simple
counts over the whole text reject short and repetitive documents before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordrank.llm.labelled import labelled_sample
from wordrank.llm.shingles import run_numbers, shingles
from wordrank.llm.workers import ship_package

SYMBOLS, SPACES = "#*$%&|<>", " \t\n\v\f\r"
WINDOW = 8
_SPACE = np.isin(np.arange(256), [*range(9, 14), 32])
FEATURES = (
    "any line", "one or two words", "under six words", "ends a sentence", "some symbols", "many symbols",
    "table", "capitals", "few different words", "a repeat in a row", "many digits", "seen before",
)


def features(line: str, seen: bool) -> list[int]:
    """The numbers of the features that a line has; ``seen``: it stands further up too."""
    words = line.split()
    count, size = len(words), max(1, len(line))
    symbols = sum(map(line.count, SYMBOLS))
    found = [0]
    if count < 3:
        found.append(1)
    if count < 6:
        found.append(2)
    if line.rstrip()[-1:] in tuple(".!?:") and line.rstrip()[-2:] != "!!":
        found.append(3)
    if symbols * 50 > size:
        found.append(4)
    if symbols * 12 > size:
        found.append(5)
    if line.count(" | ") * 4 > count:
        found.append(6)
    if line.isupper() or sum(map(str.isupper, words)) * 2 > count:
        found.append(7)
    if len(set(words)) * 2 < count:
        found.append(8)
    if sum(a == b for a, b in zip(words, words[1:])) * 5 > count:
        found.append(9)
    if sum(map(line.count, "0123456789")) * 5 > size:
        found.append(10)
    if seen:
        found.append(11)
    return found


def text_features(text: str) -> tuple[list[list[int]], list[int]]:
    """The features and the number of words of each line that has a word."""
    known, rows, words = set(), [], []
    for line in text.split("\n"):
        if count := len(line.split()):
            rows.append(features(line, line in known))
            words.append(count)
            known.add(line)
    return rows, words


def viterbi(rows: list[list[int]], weights: np.ndarray, stay: float) -> list[bool]:
    """The likeliest labels, true for content. ``weights``: what each feature adds to content; ``stay``: to an unchanged label."""
    content, other, back = 0.0, 0.0, []
    for row in rows:
        back.append((content + stay >= other, other + stay >= content))
        gain = sum(map(weights.__getitem__, row))
        content, other = max(content + stay, other) + gain, max(other + stay, content)
    labels, now = [], content >= other
    for from_content, from_other in reversed(back):
        labels.append(now)
        now = from_content if now else not from_other
    return labels[::-1]


def fit_field(texts: list[list[list[int]]], labels: np.ndarray, passes: int = 6) -> tuple[np.ndarray, float]:
    """Feature weights and the weight of an unchanged label, by gradient steps on the labels' log probability.

    All lines of a text have its label, 1 for content.
    """
    weights, stay, step = np.zeros(len(FEATURES)), 0.0, 0.1
    for turn in range(passes):
        for k in np.random.default_rng(turn).permutation(len(texts)):
            rows, y = texts[k], labels[k]
            if not rows:
                continue
            gains = np.array([weights[r].sum() for r in rows])
            same = 1 / (1 + np.exp(-stay))
            move = np.array([[same, 1 - same], [1 - same, same]])
            emit = np.stack([1 / (1 + np.exp(-gains)), 1 / (1 + np.exp(gains))], axis=1)
            ahead, behind = np.empty_like(emit), np.ones_like(emit)
            ahead[0] = emit[0] / emit[0].sum()
            for i in range(1, len(rows)):
                ahead[i] = emit[i] * (ahead[i - 1] @ move)
                ahead[i] /= ahead[i].sum()
            for i in range(len(rows) - 2, -1, -1):
                behind[i] = move @ (emit[i + 1] * behind[i + 1])
                behind[i] /= behind[i].sum()
            content = ahead * behind
            content = content[:, 0] / content.sum(axis=1)
            rate = step / (1 + turn) / len(rows)
            for r, p in zip(rows, content):
                weights[r] += rate * (y - p)
            if len(rows) > 1:
                pair = ahead[:-1, :, None] * move * (emit[1:] * behind[1:])[:, None, :]
                kept = (pair[:, 0, 0] + pair[:, 1, 1]) / pair.sum(axis=(1, 2))
                stay += rate * (1 - kept).sum()
            weights -= 1e-5 * weights
            stay -= 1e-3 * stay
    return weights, stay


def base_counts(text: str) -> tuple[int, int, int, int, int]:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of a text; only ASCII white space parts words.

    ``n_repeat_words`` are the words in windows of ``WINDOW`` words that stand in the text twice or more.
    """
    words = run_numbers(np.frombuffer(text.encode(), np.uint8), ~_SPACE)
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    repeated = 0
    windows = shingles(words, WINDOW)
    if len(windows):
        _, place, counts = np.unique(windows, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(counts[place] > 1)
        if len(starts):
            repeated = int(np.minimum(np.diff(starts, append=len(words)), WINDOW).sum())
    chars = len(text) - sum(map(text.count, SPACES))
    return len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


def train_lines(docs: DataFrame, labels: DataFrame, per_class: int = 1500, max_chars: int = 20_000) -> tuple[np.ndarray, float]:
    """The field from ``labels`` (``[doc_id, quality]``): lines of good texts as content, of bad ones as boilerplate.

    It learns from at most ``per_class`` texts of each class, of at most ``max_chars`` characters.
    """
    texts, y, _ = labelled_sample(docs, labels, "quality", per_class, max_chars)
    if len(set(y)) < 2:
        return np.eye(len(FEATURES))[0], 0.0
    return fit_field([text_features(t)[0] for t in texts], y)


def apply_rules(docs: DataFrame, field: tuple[np.ndarray, float], content_share: float = 0.5) -> DataFrame:
    """``[doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, content_share, kept]`` per document.

    ``base_failed``: under 20 words, or over 30 in 100 in repeated windows. The
    others are kept if ``content_share`` of their words stand in content lines.
    Null texts count as empty and fail; repeated rows and null ids stay.
    """
    ship_package(docs.sparkSession)
    weights, stay = field[0].tolist(), field[1]

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = []
            for text in texts:
                counts = base_counts(text)
                rows, words = text_features(text)
                content = sum(n for n, good in zip(words, viterbi(rows, weights, stay)) if good)
                failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
                share = content / max(1, sum(words))
                out.append((*counts, failed, share, not failed and share >= content_share))
            yield pd.DataFrame(out, columns=names)

    kinds = [*[(n, "long") for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]]
    kinds += [("base_failed", "boolean"), ("content_share", "double"), ("kept", "boolean")]
    names = [n for n, _ in kinds]
    judged = F.pandas_udf(judge, ", ".join(map(" ".join, kinds)))(F.coalesce(F.col("text"), F.lit("")))
    return docs.select("doc_id", judged.alias("r")).select("doc_id", "r.*")
