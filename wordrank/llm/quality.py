"""Quality classifier by compression: text compresses best with a dictionary of its own kind.

One zstandard dictionary is built from texts labelled good and one from bad
ones. The difference of the compressed sizes, over their sum, becomes the score
on a logistic curve. Texts are compressed in two views:

* words: the text, with each repeat of a word in a row written as its number
  (``no no no`` as ``no #1 #2``), so that stuttering takes space unless the
  dictionary knows it;
* shapes: the same with all letters alike but for their case, which shows
  symbols, capitals and layout without the words.

They are compressed in blocks, so the end of a long text weighs as much as its
beginning.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordrank.llm.labelled import calibrate, labelled_sample, probability
from wordrank.llm.workers import ship_package

LEVEL = 3
# Bytes compressed at a time and bytes of each dictionary, for words and for shapes.
BLOCK, DICTIONARY = (4000, 500), (64_000, 16_000)
# Bytes added to both sizes, so that a text of a few words stays near the middle.
DAMPING = 40
_SHAPE = bytes(65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else b for b in range(256))


def number_repeats(text: str) -> str:
    words, count, last = [], 0, None
    for word in text.split(" "):
        if word == last:
            count += 1
            words.append(f"#{count}")
        else:
            count, last = 0, word
            words.append(word)
    return " ".join(words)


def views(text: str) -> tuple[bytes, bytes]:
    words = number_repeats(text).encode()
    return words, words.translate(_SHAPE)


def blocks(data: bytes, size: int) -> list[bytes]:
    return [data[i : i + size] for i in range(0, len(data), size)]


def without_shared_passages(texts: list[str], window: int = 8) -> list[str]:
    """The texts without passages that stand in several of them: these tell where a text comes from, not how good it is.

    A passage is ``window`` words in a row, most of them different; stuttering therefore stays.
    """
    split = [t.split(" ") for t in texts]
    seen: Counter[tuple[str, ...]] = Counter()
    for words in split:
        seen.update({w for w in zip(*(words[k:] for k in range(window))) if len(set(w)) > window // 2})
    kept = []
    for words in split:
        shared = np.zeros(len(words), dtype=bool)
        for k, w in enumerate(zip(*(words[k:] for k in range(window)))):
            if seen[w] > 1:
                shared[k : k + window] = True
        kept.append(" ".join(itertools.compress(words, ~shared)))
    return kept


def build_dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary; from too few samples to train one, their own last bytes."""
    try:
        return zstandard.train_dictionary(size, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


@dataclass
class QualityModel:
    """``dictionaries``: for each view those of good and of bad texts. Without both classes, every score is ``curve``'s shift."""

    dictionaries: list[tuple[bytes, bytes]]
    curve: tuple[float, float] = (0.0, 0.0)

    def __post_init__(self) -> None:
        self._squeeze = None

    def difference(self, text: str) -> float:
        if self._squeeze is None:
            self._squeeze = [
                [
                    zstandard.ZstdCompressor(
                        level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False
                    ).compress
                    for d in pair
                ]
                for pair in self.dictionaries
            ]
        total = 0.0
        for view, size, (good, bad) in zip(views(text), BLOCK, self._squeeze):
            parts = blocks(view, size)
            a, b = sum(len(good(p)) for p in parts), sum(len(bad(p)) for p in parts)
            total += (b - a) / (a + b + DAMPING)
        return total

    def score(self, text: str) -> float:
        return probability(self.difference(text) if self.dictionaries else 0.0, self.curve)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_squeeze": None}


def fit_quality(texts: list[str], labels: np.ndarray, share: float) -> QualityModel:
    """Dictionaries from two thirds of the texts, the curve from the rest. ``share``: of good texts among all."""
    if len(set(labels)) < 2:
        odds = np.clip(share, 0.01, 0.99)
        return QualityModel([], (0.0, float(np.log(odds / (1 - odds)))))
    held = np.arange(len(texts)) % 3 == 0
    if len(set(labels[held])) < 2 or len(set(labels[~held])) < 2:
        held = np.zeros(len(texts), dtype=bool)
    seen = [views(t) for t in without_shared_passages(list(itertools.compress(texts, ~held)))]
    dictionaries = []
    for k, (block, size) in enumerate(zip(BLOCK, DICTIONARY)):
        pair = []
        for value in (1, 0):
            parts = [blocks(v[k], block)[:8] for v, y in zip(seen, labels[~held]) if y == value]
            pair.append(build_dictionary(list(dict.fromkeys(itertools.chain.from_iterable(parts))), size))
        dictionaries.append(tuple(pair))
    model = QualityModel(dictionaries)
    check = held if held.any() else ~held
    model.curve = calibrate(np.array([model.difference(t) for t in itertools.compress(texts, check)]), labels[check], share)
    return model


def train_quality(docs: DataFrame, labels: DataFrame, per_class: int = 1500, max_chars: int = 20_000) -> QualityModel:
    """A model from ``labels`` (``[doc_id, quality]``, 1 good and 0 bad) and the texts of ``docs``.

    It learns from at most ``per_class`` texts of each class, of at most
    ``max_chars`` characters.
    """
    return fit_quality(*labelled_sample(docs, labels, "quality", per_class, max_chars))


def with_quality(docs: DataFrame, model: QualityModel, column: str = "quality_score") -> DataFrame:
    """``docs`` with the probability, from 0 to 1, that each whole text is good; a null text counts as empty.

    A column of that name is replaced.
    """
    ship_package(docs.sparkSession)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return docs.withColumn(column, F.pandas_udf(score, "double")(F.coalesce(F.col("text"), F.lit(""))))
