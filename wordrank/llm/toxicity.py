"""Toxicity: a support vector machine on a string kernel that counts shared subsequences.

Two strings are alike as far as they share short subsequences, where each gap
costs a factor. An insult therefore keeps most of its similarity when
characters are put between its letters (``id-io-t``) or an ending is added.

Texts are compared with a few landmark strings only (Nyström's method): letter
sequences that stand in many toxic texts of the sample and in hardly any clean
one. A sentence's features are its words' kernel values with the landmarks, added
up; a document scores as its worst sentence. Labels are known for whole documents,
so training takes those sentences of toxic ones that hold a word like a landmark, and every
sentence of the clean ones, as labelled sentences.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordrank.llm.labelled import calibrate, labelled_sample, probability
from wordrank.llm.workers import ship_package

# Length of the subsequences, and the factor for each character that they span.
LENGTH, DECAY = 4, 0.7
# Longer words are compared in pieces of this many characters, half overlapping.
PIECE = 32
_SENTENCE = re.compile(r"(?<=[.!?])\s+|\n")
# Four or more single letters with up to three other characters of one line between each: a spelled-out word.
_SPELLED = re.compile(r"(?<![^\W\d_])[^\W\d_](?:(?:(?!\n)[\W\d_]){1,3}[^\W\d_](?![^\W\d_])){3,}")
_BETWEEN = re.compile(r"[\W\d_]")
# Marks for the beginning and the end of a word, so that a landmark can tell a word from a part of one.
BEGIN, FINISH = "\x02", "\x03"
_EDGES = " .,;:!?()[]\"'*#$%&|"


def sentences(text: str) -> list[set[str]]:
    """The different lower-case words of each sentence, spelled-out words joined."""
    text = _SPELLED.sub(lambda m: _BETWEEN.sub("", m[0]), text.lower())
    return [words for s in _SENTENCE.split(text) if (words := set(s.split()))]


def marked(word: str) -> str:
    return BEGIN + word.strip(_EDGES) + FINISH


def code_points(words: list[str]) -> np.ndarray:
    """One row per word, padded with zeros."""
    width = max(map(len, words))
    return np.array(words, dtype=f"<U{width}").view("<u4").reshape(len(words), width)


def letter_sets(codes: np.ndarray) -> np.ndarray:
    """The characters of each row as bits; those equal modulo 64 share one."""
    bits = np.where(codes > 0, np.uint64(1) << (codes % 64).astype(np.uint64), np.uint64(0))
    return np.bitwise_or.reduce(bits, axis=1)


def subsequence_kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each pair of rows, the weighted number of common subsequences of ``LENGTH`` characters.

    A subsequence weighs ``DECAY`` to the power of the characters that it spans
    in both strings. ``ending[x][y]`` gathers those that end before position
    ``x`` of ``a`` and ``y`` of ``b``, weighted up to there.
    """
    pairs, n, m = len(a), a.shape[1], b.shape[1]
    same = [[(a[:, x] == b[:, y]) & (a[:, x] > 0) for y in range(m)] for x in range(n)]
    ending = np.ones((n + 1, m + 1, pairs), dtype=np.float32)
    for _ in range(LENGTH - 1):
        longer = np.zeros_like(ending)
        for x in range(n):
            row = np.zeros(pairs, dtype=np.float32)
            for y in range(m):
                row = DECAY * row + DECAY * DECAY * same[x][y] * ending[x, y]
                longer[x + 1, y + 1] = DECAY * longer[x, y + 1] + row
        ending = longer
    return DECAY * DECAY * sum(same[x][y] * ending[x, y] for x in range(n) for y in range(m))


@dataclass
class Landmarks:
    strings: list[str]

    def __post_init__(self) -> None:
        if self.strings:
            self.codes = code_points(self.strings)
            self.letters = letter_sets(self.codes)
            different = np.bitwise_count(self.letters)
            edges = np.array([(BEGIN in s) + (FINISH in s) for s in self.strings])
            self.needed = different - (different - edges >= 7)
            self.own = subsequence_kernel(self.codes, self.codes)

    def between(self) -> np.ndarray:
        """The landmarks' kernel values with each other, scaled to 1 on the diagonal."""
        a, b = np.indices((len(self.strings),) * 2).reshape(2, -1)
        values = subsequence_kernel(self.codes[a], self.codes[b]) / np.sqrt(self.own[a] * self.own[b])
        return values.reshape(len(self.strings), -1).astype(float)

    def features(self, words: list[str]) -> np.ndarray:
        """Likeness of each word to each landmark, from the kernel value as a share of the landmark's own.

        It is 0 up to one half, so that long texts don't add up chance likenesses,
        and 1 from ``DECAY`` on, where one character is put in. More of them would fall
        below one half, so a word's letters alone are compared too, and every second character
        where the others are one or two different ones; these count in full or not at all. A word
        without the landmark's letters isn't compared; one may be missing from seven or more.
        """
        out = np.zeros((len(words), len(self.strings)), dtype=np.float32)
        forms = [(k, marked(w), False) for k, w in enumerate(words)]
        bare = [w.strip(_EDGES) for w in words]
        forms += [(k, marked(w[::2]), True) for k, w in enumerate(bare) if len(w) >= 2 * LENGTH - 1 and len(set(w[1::2])) <= 2]
        forms += [(k, marked(_BETWEEN.sub("", w)), True) for k, w in enumerate(words) if _BETWEEN.search(bare[k])]
        pieces = [(k, w[i : i + PIECE], thin) for k, w, thin in forms for i in range(0, max(1, len(w) - PIECE // 2), PIECE // 2)]
        pieces.sort(key=lambda p: len(p[1]))
        for at in range(0, len(pieces), 4096):
            part = pieces[at : at + 4096]
            codes = code_points([p for _, p, _ in part])
            shared = np.bitwise_count(letter_sets(codes)[:, None] & self.letters)
            word, mark = np.nonzero(shared >= self.needed)
            if len(word):
                values = subsequence_kernel(codes[word], self.codes[mark]) / self.own[mark]
                likeness = np.clip((values - 0.5) / (DECAY - 0.5), 0, 1)
                thin = np.array([t for _, _, t in part])[word]
                np.maximum.at(out, (np.array([k for k, _, _ in part])[word], mark), np.where(thin, values >= DECAY, likeness))
        return out


def runs(word: str) -> set[str]:
    """The pieces of a marked word to start a landmark from: ``LENGTH`` letters anywhere, or 5 to 8 from its beginning."""
    return {word[i : i + LENGTH] for i in range(len(word) - LENGTH + 1)} | {word[:n] for n in range(6, min(9, len(word)) + 1)}


def is_telling(n: int, other: int, toxic: int, clean: int) -> bool:
    """Whether ``n`` of ``toxic`` texts and ``other`` of ``clean`` ones are too many and too few for chance.

    The share must be over 20 times as high, and the likelihood ratio to equal shares 1000 at least.
    """
    share = max(1, toxic) / (max(1, toxic) + max(1, clean))
    if n * max(1, clean) <= 20 * other * max(1, toxic):
        return False
    both = n + other
    ratio = n * np.log(n / both / share) + (other * np.log(other / both / (1 - share)) if other else 0.0)
    return ratio >= np.log(1000)


def find_landmarks(toxic: list[str], clean: list[str]) -> list[str]:
    """All letter sequences that stand in more toxic texts than chance explains, and in hardly any clean one.

    The most frequent one is taken each
    time and grown as long as nearly all words that hold it agree; these words
    are then explained and left out of the next search. Words count once a text,
    and once for each different word before them, so that copies of a text add
    nothing. A sequence must count three at least. Were it as usual in clean texts,
    its counts would have a chance of about one in a thousand at most, whatever the
    number of texts.
    """

    def holders_in(texts: list[str]) -> Counter[str]:
        total, seen = Counter(), set()
        for text in texts:
            last, new = "", set()
            for word in text.lower().split():
                if (pair := hash((last, word))) not in seen:
                    seen.add(pair)
                    new.add(word)
                last = word
            total.update(new)
        holders: Counter[str] = Counter()
        for word, n in total.items():
            holders[marked(word)] += n
        return holders

    holders, least = holders_in(toxic), 3
    often: Counter[str] = Counter()
    for word, n in holders.items():
        often.update(dict.fromkeys(runs(word), n))
    often = Counter({r: n for r, n in often.items() if n >= least})
    usual: Counter[str] = Counter()
    for word, n in holders_in(clean).items():
        usual.update(dict.fromkeys(runs(word) & often.keys(), n))
    odd = {r for r, n in often.items() if is_telling(n, usual[r], len(toxic), len(clean))}
    left = {w: n for w, n in holders.items() if runs(w) & odd}
    found: list[str] = []
    while True:
        counts = Counter()
        for word, n in left.items():
            counts.update(dict.fromkeys(runs(word) & odd, n))
        grown, total = max(counts.items(), key=lambda c: (c[1], c[0]), default=("", 0))
        if total < least or not is_telling(total, usual[grown], len(toxic), len(clean)):
            break
        explained = {w: n for w, n in left.items() if grown in w}
        while len(grown) < 14:
            longer: Counter[str] = Counter()
            for word, n in explained.items():
                at = word.find(grown)
                if at > 0:
                    longer[word[at - 1] + grown] += n
                if 0 <= at < len(word) - len(grown):
                    longer[grown + word[at + len(grown)]] += n
            best, agree = max(longer.items(), key=lambda c: (c[1], c[0]), default=("", 0))
            if agree < 0.9 * total:
                break
            grown = best
        found.append(grown)
        left = {w: n for w, n in left.items() if w not in explained}
    return found


def fit_svm(x: np.ndarray, y: np.ndarray, steps: int = 400, penalty: float = 1e-3) -> np.ndarray:
    """Weights and bias of a linear support vector machine with equally heavy classes, by subgradient descent."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weights = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y <= 0).sum()))
    w, mean = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for k in range(steps):
        inside = y * (x @ w) < 1
        w -= (penalty * w - x[inside].T @ (weights * y)[inside]) * 20 / (1 + k / 20)
        mean += w * (k >= steps // 2)
    return mean / (steps - steps // 2)


@dataclass
class ToxicityModel:
    """``weights``: for each landmark, what a word adds to its sentence. About ``keep`` words are remembered."""

    landmarks: Landmarks
    weights: np.ndarray
    curve: tuple[float, float]
    keep: int = 200_000
    _known: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": {}}

    def forget(self) -> None:
        self._known.clear()

    def worst(self, texts: list[str]) -> Iterator[float]:
        """The score of each text's worst sentence; 0 at least, as for a text without words."""
        for at in range(0, len(texts), 200):
            part = [sentences(t) for t in texts[at : at + 200]]
            words = set().union(*(s for text in part for s in text))
            if len(self._known) > self.keep:
                self._known.clear()
            if new := [w for w in words if w not in self._known]:
                self._known.update(zip(new, (self.landmarks.features(new) @ self.weights).tolist()))
            value = self._known.__getitem__
            yield from (max((sum(map(value, s)) for s in text), default=0.0) for text in part)

    def score(self, texts: list[str]) -> list[float]:
        if not self.landmarks.strings:
            return [probability(0.0, self.curve)] * len(texts)
        return [probability(max(0.0, s), self.curve) for s in self.worst(texts)]


def fit_toxicity(texts: list[str], labels: np.ndarray, share: float) -> ToxicityModel:
    """``share``: of toxic texts among all. Without landmarks it is every text's probability, but less than one half."""
    split = [sentences(t) for t in texts]
    words = [{w for s in text for w in s} for text in split]
    toxic, clean = ([t for t, y in zip(texts, labels) if y == value] for value in (1, 0))
    marks = Landmarks(find_landmarks(toxic, clean))
    odds = np.clip(share, 0.01, 0.49)
    unknown = ToxicityModel(Landmarks([]), np.zeros(0), (0.0, float(np.log(odds / (1 - odds)))))
    if not marks.strings:
        return unknown
    vocabulary = list(set().union(*words))
    values = marks.features(vocabulary)
    # Words that are only like a landmark may be usual. Then it tells nothing.
    alike = {vocabulary[k]: values[k] >= 0.5 for k in np.flatnonzero((values >= 0.5).any(axis=1))}
    none = np.zeros(len(marks.strings), dtype=bool)
    holds = np.array([np.logical_or.reduce([alike[w] for w in text if w in alike], initial=False) | none for text in words])
    counts = zip(holds[labels == 1].sum(axis=0).tolist(), holds[labels == 0].sum(axis=0).tolist())
    telling = [k for k, (n, other) in enumerate(counts) if is_telling(n, other, len(toxic), len(clean))]
    marks, values = Landmarks([marks.strings[k] for k in telling]), values[:, telling]
    if not marks.strings:
        return unknown
    # The clean words that are most like a landmark become landmarks too, to tell them apart.
    usual = Counter(w for text, y in zip(words, labels) if y == 0 for w in text)
    often = np.array([usual[w] for w in vocabulary])[:, None] * values
    rivals = {marked(vocabulary[k]) for k in often.argmax(axis=0)[often.max(axis=0) >= 3]}
    marks = Landmarks(marks.strings + sorted(rivals - set(marks.strings)))
    values = marks.features(vocabulary)
    known = {vocabulary[k]: values[k] for k in np.flatnonzero(values.any(axis=1))}
    nothing = np.zeros(len(marks.strings))
    # Nyström: in the space of the landmarks the kernel is a scalar product.
    values, vectors = np.linalg.eigh(marks.between() + 1e-3 * np.eye(len(marks.strings)))
    to_space = vectors / np.sqrt(np.maximum(np.abs(values), 1e-3))
    owner = np.array([k for k, text in enumerate(split) for _ in text])
    x = np.array([sum((known[w] for w in s if w in known), nothing) for text in split for s in text])
    y = labels[owner]
    # A toxic text's sentences with a word like a landmark are toxic; nothing is known about its others.
    rows = np.flatnonzero((y == 0) | (x.max(axis=1) >= 0.5))
    svm = fit_svm(x[rows] @ to_space, np.where(y[rows] == 1, 1.0, -1.0))
    weights = to_space @ svm[:-1]
    model = ToxicityModel(marks, weights, (0.0, 0.0))
    model.curve = calibrate(np.maximum(0.0, list(model.worst(texts))), labels, share)
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 1200, max_chars: int = 20_000) -> ToxicityModel:
    """A model from ``labels`` (``[doc_id, toxic]``, 1 toxic and 0 clean) and the texts of ``docs``.

    It learns from at most ``per_class`` texts of each class, of at most
    ``max_chars`` characters. One task does so, since the words of the sample take more
    memory than Spark's driver may have.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts, known, share = labelled_sample(docs, labels, "toxic", per_class, max_chars)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if rows := [b for b in batches if len(b)]:
            sample = pd.concat(rows)
            yield pd.DataFrame({"model": [pickle.dumps(fit_toxicity(list(sample["text"]), sample["label"].to_numpy(), share))]})

    sample = spark.createDataFrame(list(zip(texts, known.tolist())), "text string, label double").coalesce(1)
    found = sample.mapInPandas(fit, "model binary").first()
    return pickle.loads(found["model"]) if found else fit_toxicity([], known, share)


def with_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity_score") -> DataFrame:
    """``docs`` with the probability, from 0 to 1, that each whole text is toxic; a null text counts as empty.

    A column of that name is replaced.
    """
    ship_package(docs.sparkSession)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(list(texts)), dtype="float64")
        # The worker goes on with other tasks, which need the memory.
        model.forget()
        pa.default_memory_pool().release_unused()

    return docs.withColumn(column, F.pandas_udf(score, "double")(F.coalesce(F.col("text"), F.lit(""))))
