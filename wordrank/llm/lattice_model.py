"""Language-model scores from a subword lattice: a word's probability adds up all its segmentations.

The pieces are those of an existing vocabulary with one score each. Its order
gives the first probabilities; expected piece counts over all different training
words (the forward-backward algorithm) make them fit the corpus. A word is a piece
sequence that begins with a space.

A word seen in training is an arc of the lattice in its own right, weighted by its
count. The pieces get the chance that the next word is new, estimated by the number
of different words (Witten and Bell), so all texts together have probability 1.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordrank.llm.shingles import mix
from wordrank.llm.workers import ship_package, stored

# Pieces of more bytes are left out of the lattice.
LONGEST = 16
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str) -> list[bytes]:
    """The words of a text, in UTF-8 with A to Z lower-cased; only ASCII white space parts them."""
    return text.encode().translate(_LOWER).split()


def read_pieces(path: str) -> tuple[list[bytes], np.ndarray]:
    """The pieces of a sentencepiece file and their first probabilities, single bytes included.

    The file's scores give ranks, and the probabilities fall with the rank.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ranked = sorted(range(model.get_piece_size()), key=lambda i: -model.get_score(i))
    texts = [model.id_to_piece(i).replace("▁", " ").encode() for i in ranked if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = list(dict.fromkeys([t for t in texts if len(t) <= LONGEST] + [bytes([b]) for b in range(256)]))
    weights = 1 / (np.arange(len(pieces)) + 10.0)
    return pieces, weights / weights.sum()


def hash_bytes(rows: list[np.ndarray]) -> np.ndarray:
    """The number of a byte string of which ``rows`` hold the first, second ... byte."""
    total = np.zeros(len(rows[0]), np.uint64)
    for row in rows:
        total = total * _FACTOR + _BYTE[row]
    return total


@dataclass
class Lattice:
    """Pieces by their numbers, in ascending order, with natural log probabilities."""

    numbers: np.ndarray
    log_p: np.ndarray

    def __post_init__(self) -> None:
        self._bits = np.zeros(1 << 22, bool)
        self._bits[self.numbers >> np.uint64(42)] = True

    def arcs(self, raw: np.ndarray, room: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length, the positions where a piece starts and the piece; ``room`` is the number of bytes left in the word."""
        total, at = np.zeros(len(raw), np.uint64), np.arange(len(raw))
        for length in range(1, LONGEST + 1):
            fits = room[at] >= length
            at, total = at[fits], total[fits]
            total = total * _FACTOR + _BYTE[raw[at + length - 1]]
            some = np.flatnonzero(self._bits[total >> np.uint64(42)])
            piece = np.minimum(np.searchsorted(self.numbers, total[some]), len(self.numbers) - 1)
            same = self.numbers[piece] == total[some]
            yield length, at[some[same]], piece[same]

    def run(self, words: list[bytes], weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probability of each word and, given ``weights``, the expected count of each piece.

        The words are laid out in one array, longest first. ``before[p]`` is the
        log probability of all ways to the byte ``p`` of a word, and has a place
        more per word for its end.
        """
        order = sorted(range(len(words)), key=lambda k: -len(words[k]))
        texts = [b" " + words[k] for k in order]
        lengths = np.array([len(t) for t in texts])
        raw = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
        first = (lengths + 1).cumsum() - lengths - 1
        room = np.repeat(first + lengths, lengths + 1) - np.arange(len(raw))
        score = np.full((LONGEST + 1, len(raw)), -np.inf)
        found = [(n, at, piece) for n, at, piece in self.arcs(raw, room)]
        for n, at, piece in found:
            score[n, at] = self.log_p[piece]
        before = np.full(len(raw), -np.inf)
        before[first] = 0
        active = len(texts)
        for step in range(1, int(lengths[0]) + 1):
            while lengths[active - 1] < step:
                active -= 1
            ends = first[:active] + step
            back = np.arange(1, min(step, LONGEST) + 1)[:, None]
            before[ends] = _log_sum(before[ends - back] + score[back, ends - back])
        total = before[first + lengths]
        out = np.empty(len(words))
        out[order] = total
        if weights is None:
            return out, None
        after, active = np.full(len(raw) + LONGEST, -np.inf), len(texts)
        after[first + lengths] = 0
        for left in range(1, int(lengths[0]) + 1):
            while lengths[active - 1] < left:
                active -= 1
            starts = first[:active] + lengths[:active] - left
            ahead = np.arange(1, min(left, LONGEST) + 1)[:, None]
            after[starts] = _log_sum(after[starts + ahead] + score[ahead, starts])
        share = np.repeat(np.log(weights[order]) - total, lengths + 1)
        counts = np.zeros(len(self.numbers))
        for n, at, piece in found:
            use = np.exp(before[at] + self.log_p[piece] + after[at + n] + share[at])
            counts += np.bincount(piece, use, len(counts))
        return out, counts


def _log_sum(x: np.ndarray) -> np.ndarray:
    top = x.max(axis=0)
    top = np.where(np.isinf(top), 0, top)
    with np.errstate(divide="ignore"):
        return np.log(np.exp(x - top).sum(axis=0)) + top


def count_words(docs: DataFrame, training: str) -> DataFrame:
    """``[word, n, trained]``: how often each word occurs in all texts, and in those where the column ``training`` is true."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = {True: Counter(), False: Counter()}

        def rows() -> pd.DataFrame:
            parts = [pd.DataFrame({"word": list(c), "n": list(c.values()), "t": t}) for t, c in seen.items()]
            for c in seen.values():
                c.clear()
            return pd.concat(parts)

        for batch in batches:
            for text, train in zip(batch["text"], batch[training]):
                seen[bool(train)].update(split_words(text))
                if len(seen[True]) + len(seen[False]) > 300_000:
                    yield rows()
        yield rows()

    found = docs.select("text", training).mapInPandas(count, "word binary, n long, t boolean")
    return found.groupBy("word").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("t"), F.col("n")).otherwise(0)).alias("trained"))


def fit_lattice(words: DataFrame, pieces: str, rounds: int = 3) -> Lattice:
    """The lattice that spells the different words of the training counts ``[word, trained]`` best.

    Each round adds up expected piece counts over all words on the workers; one
    row per piece comes back.
    """
    found, p = read_pieces(pieces)
    numbers = np.array([hash_bytes([np.array([b]) for b in t])[0] for t in found])
    order = np.argsort(numbers)
    lattice = Lattice(numbers[order], np.log(p[order]))
    trained = words.where("trained > 0")
    for _ in range(rounds):

        def expect(batches: Iterator[pd.DataFrame], lattice: Lattice = lattice) -> Iterator[pd.DataFrame]:
            total = np.zeros(len(lattice.numbers))
            for rows in batches:
                for at in range(0, len(rows), 5000):
                    part = rows.iloc[at : at + 5000]
                    total += lattice.run(list(part["word"]), np.ones(len(part)))[1]
            used = np.flatnonzero(total)
            yield pd.DataFrame({"piece": used, "n": total[used]})

        counts = trained.select("word").mapInPandas(expect, "piece int, n double").groupBy("piece")
        counts = counts.agg(F.sum("n").alias("n")).toPandas()
        n = np.full(len(numbers), 0.01)
        n[counts["piece"]] += counts["n"]
        lattice = Lattice(lattice.numbers, np.log(n / n.sum()))
    return lattice


def score_texts(docs: DataFrame, pieces: str, training: str, frequent: int = 80_000) -> DataFrame:
    """``docs`` (``[doc_id, text, training]``) as ``[doc_id, trained, n_tokens, n_known, train_tokens, base_score, score]``.

    Both scores are log10 probabilities of the whole text, its end counted as a
    token: ``score`` by the lattice, ``base_score`` by smoothed word counts. Both
    learn from the texts where the column ``training`` is true. Null texts are
    empty; repeated rows and null ids are kept.

    Every word is counted and scored once, in a table. The ``frequent`` most
    frequent ones of at most 40 bytes go to all tasks, a bounded table that
    covers most of any text. The other words are joined with the table by a
    shuffle, so that no word comes often there.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    words = stored(count_words(docs, "training"), "word_counts")
    texts = docs.where("training").count()
    tokens, known = words.agg(F.sum("trained"), F.count_if(F.col("trained") > 0)).first()
    tokens, known = (tokens or 0) + texts, known + (texts > 0)
    lattice, seen = fit_lattice(words, pieces), tokens + known + 1

    def weigh(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for batch, counts in batches:
            parts = [lattice.run(list(batch[at : at + 5000]))[0] for at in range(0, len(batch), 5000)]
            spelled = np.concatenate([*parts, []]) + np.log(known + 0.5)
            with np.errstate(divide="ignore"):
                whole = np.log(counts.to_numpy(dtype=float))
            yield pd.Series((np.logaddexp(whole, spelled) - np.log(seen)) / np.log(10))

    divisor = tokens + 0.1 * (known + 1)
    base = F.log10((F.col("trained") + 0.1) / F.lit(divisor))
    values = words.select("word", "n", "trained", base.alias("base"), F.pandas_udf(weigh, "double")("word", "trained").alias("score"))
    values = stored(values, "word_scores")
    top = values.where(F.length("word") <= 40).orderBy(F.desc("n"), "word").limit(frequent).toPandas()
    table = spark.sparkContext.broadcast(
        ({bytes(w): k for k, w in enumerate(top["word"])}, np.append((top["trained"] > 0).to_numpy(), 0), np.append(top["base"], 0.0), np.append(top["score"], 0.0))
    )

    def add_up(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        place, seen, base_of, score_of = table.value
        for texts in batches:
            rows = []
            for text in texts:
                found = split_words(text)
                at = np.fromiter(map(place.get, found, repeat(-1)), np.int64, len(found))
                rare = [found[k] for k in np.flatnonzero(at < 0)]
                rows.append((len(found) + 1, seen[at].sum(), base_of[at].sum(), score_of[at].sum(), rare))
            yield pd.DataFrame(rows, columns=["n_tokens", "n_known", "base", "score", "rare"])

    schema = "n_tokens long, n_known long, base double, score double, rare array<binary>"
    summed = docs.select("doc_id", "training", F.pandas_udf(add_up, schema)("text").alias("s"))
    summed = stored(summed.select(F.monotonically_increasing_id().alias("row"), "doc_id", "training", "s.*"), "text_scores")
    rare = summed.select("row", F.explode("rare").alias("word")).join(values, "word").groupBy("row")
    rare = rare.agg(F.count_if(F.col("trained") > 0).alias("k"), F.sum("base").alias("b"), F.sum("score").alias("s"))
    end_base = float(np.log10((texts + 0.1) / divisor))
    zero = F.lit(0)
    return summed.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        F.col("training").alias("trained"),
        "n_tokens",
        (F.col("n_known") + F.coalesce("k", zero) + int(texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("b", zero) + end_base).alias("base_score"),
        (F.col("score") + F.coalesce("s", zero) + float(np.log10((texts + 0.5) / seen))).alias("score"),
    )
