"""How two tokenizers cut the same texts: groups of tokens that cover the same bytes, and which ids go together.

Equal texts are brought together by a shuffle on the full text, so each is
tokenized and aligned once and counts as often as it occurs.

Both tokenizers start a new token at a space that follows other characters.
So each such part of a text, mostly one word, is aligned once as well, and a worker
remembers it for its next texts. A task gathers its texts in blocks with the parts and the
linked id pairs that they use. Only a block's different pairs are shuffled to be counted over the corpus; their counts
then come back to the block, where the texts' sums are made.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordrank.llm.bpe import byte_symbols
from wordrank.llm.workers import ship_package, stored

# A space after white space stays with it, because both tokenizers may join them.
_AFTER_SPACE = re.compile(r"\s ")
_PART = re.compile(r"(?<!\s) ")
# A block ends after so many characters of text.
CHARS = 8_000_000
# A worker forgets its parts once they are more, or hold more characters.
PARTS, PART_CHARS = 600_000, 16_000_000
# Of a text: its tokens, groups and links, the digest of its groups, and the parts that it holds.
BLOCK = (
    "block long, keys array<binary>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, digests array<string>,"
    " part_ends array<int>, parts array<int>, times array<int>, link_ends array<int>, links array<int>, pairs array<long>, docs array<long>"
)
MEASURES = "key binary, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class Tokenizers:
    """The two tokenizers and the bytes of their tokens."""

    def __init__(self, byte_file: str, piece_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        value = {symbol: byte for byte, symbol in byte_symbols().items()}
        special = {k: t.content.encode() for k, t in self.a.get_added_tokens_decoder().items()}
        names = self.a.get_vocab(with_added_tokens=False).items()
        self.bytes_a = {k: bytes(value[c] for c in name) for name, k in names if k not in special} | special
        self.bytes_b = [self._piece(k) for k in range(self.b.get_piece_size())]
        self.space = self.b.piece_to_id("▁")
        self.size_a, self.size_b = (np.array([len(of.get(k, b"")) for k in range(max(of) + 1)]) for of in (self.bytes_a, dict(enumerate(self.bytes_b))))
        ids = range(max(len(self.size_a), len(self.size_b)))
        # An id as it stands within one side of a group, at the end of the first side, and at the end of the group.
        self.written = np.array([[f"{k}{after}" for k in ids] for after in ",|;"], dtype=object)

    def _piece(self, k: int) -> bytes:
        piece = self.b.id_to_piece(k)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(k) else piece.replace("▁", " ").encode()

    def encode(self, parts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of each part after a space. The second tokenizer adds that space itself, but not to nothing."""
        coded = self.a.encode_batch_fast([" " + p for p in parts], add_special_tokens=False)
        return [c.ids for c in coded], [b if p else [self.space] for p, b in zip(parts, self.b.encode(parts, num_threads=1))]

    def gives_back(self, part: str, a: list[int], b: list[int]) -> bool:
        """Whether the bytes of the tokens are those of the part."""
        return b"".join(map(self.bytes_a.__getitem__, a)) == b"".join(map(self.bytes_b.__getitem__, b)) == b" " + part.encode()


def flat(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of ``rows`` in one array, and where each row ends in it."""
    ends = np.fromiter(map(len, rows), np.int64, len(rows)).cumsum()
    return np.fromiter(chain.from_iterable(rows), np.int64, ends[-1] if len(ends) else 0), ends


@dataclass
class Aligned:
    """Parts of texts in a row: the linked ids, where each part's links end, its number of groups, and these as text."""

    link_a: np.ndarray
    link_b: np.ndarray
    link_ends: np.ndarray
    n_groups: np.ndarray
    groups: list[str]


def align(tokenizers: Tokenizers, a: list[list[int]], b: list[list[int]]) -> Aligned:
    """Align the tokens of parts whose bytes both give back, all parts at once.

    Laid end to end, the tokens of both end at known bytes. Each stretch between two such
    places lies in one token of either side, so it is one link; where both end, a group ends.
    """
    (a, rows_a), (b, rows_b) = flat(a), flat(b)
    ends_a, ends_b = tokenizers.size_a[a].cumsum(), tokenizers.size_b[b].cumsum()
    part_ends = ends_a[rows_a - 1]
    both, either = np.intersect1d(ends_a, ends_b, assume_unique=True), np.union1d(ends_a, ends_b)
    last_a, last_b = np.isin(ends_a, both, assume_unique=True), np.isin(ends_b, both, assume_unique=True)
    written = np.concatenate([tokenizers.written[last_a.astype(int), a], tokenizers.written[2 * last_b, b]])
    group = np.concatenate([2 * np.searchsorted(both, ends_a), 2 * np.searchsorted(both, ends_b) + 1])
    written, ends = written[np.argsort(group, kind="stable")].tolist(), (rows_a + rows_b).tolist()
    return Aligned(
        a[np.searchsorted(ends_a, either)],
        b[np.searchsorted(ends_b, either)],
        np.searchsorted(either, part_ends, side="right"),
        np.diff(np.searchsorted(both, part_ends, side="right"), prepend=0),
        ["".join(written[i:j])[:-1] for i, j in zip([0, *ends], ends)],
    )


def parts_of(text: str) -> list[str]:
    """The parts of a text, each without the space before it; the whole text has one before it too."""
    return _PART.split(" " + text)[1:] if _AFTER_SPACE.search(" " + text) else text.split(" ")


def ranges(ends: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the ``chosen`` rows' items in a list where row ``k`` ends at ``ends[k]``, and which choice each is for."""
    starts = np.concatenate([[0], ends[:-1]])[chosen] if len(ends) else np.zeros(0, np.int64)
    sizes = (ends[chosen] - starts) if len(ends) else starts
    owner = np.repeat(np.arange(len(chosen)), sizes)
    return np.arange(sizes.sum()) + np.repeat(starts - (sizes.cumsum() - sizes), sizes), owner


def summed(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of each row's values, exact in 64 bits."""
    total = np.concatenate([[0], values.astype(np.int64).cumsum()])
    return np.diff(total[np.concatenate([[0], ends]).astype(np.int64)])


class Parts:
    """The parts aligned so far, and the id pairs that they link, each numbered from 0."""

    def __init__(self, tokenizers: Tokenizers):
        self.tokenizers = tokenizers
        self.forget()

    def forget(self) -> None:
        self.numbers, self.groups, self.changed, self.pairs, self.chars = {}, [], set(), {}, 0
        # Of each part: its tokens of both sides, groups and links.
        self.sizes, self.link_ends, self.links = array("q"), array("q"), array("q")

    def full(self) -> bool:
        return len(self.groups) > PARTS or self.chars > PART_CHARS

    def learn(self, parts: list[str]) -> None:
        if not parts:
            return
        a, b = self.tokenizers.encode(parts)
        if changed := {k for k, part in enumerate(zip(parts, a, b)) if not self.tokenizers.gives_back(*part)}:
            # They hold no tokens, and neither do their texts. A space stands in for them here.
            (space_a,), (space_b,) = self.tokenizers.encode([""])
            a, b = ([s if k in changed else ids for k, ids in enumerate(side)] for side, s in ((a, space_a), (b, space_b)))
        found, first = align(self.tokenizers, a, b), len(self.groups)
        self.changed.update(first + k for k in changed)
        self.numbers.update(zip(parts, range(first, first + len(parts))))
        self.groups.extend(found.groups)
        self.chars += sum(map(len, parts))
        pairs, place = np.unique(found.link_a << 32 | found.link_b, return_inverse=True)
        numbers = np.array([self.pairs.setdefault(pair, len(self.pairs)) for pair in pairs.tolist()])
        sizes = [list(map(len, a)), list(map(len, b)), found.n_groups, np.diff(found.link_ends, prepend=0)]
        self.sizes.frombytes(np.stack(sizes, axis=1).astype(np.int64).tobytes())
        self.link_ends.frombytes((found.link_ends + len(self.links)).astype(np.int64).tobytes())
        self.links.frombytes(numbers[place].astype(np.int64).tobytes())

    def links_of(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the pairs that ``parts`` link, and which part each is for."""
        at, choice = ranges(np.frombuffer(self.link_ends, np.int64), parts)
        return np.frombuffer(self.links, np.int64)[at], choice


@functools.lru_cache(maxsize=1)
def known_parts(byte_file: str, piece_file: str) -> Parts:
    return Parts(Tokenizers(byte_file, piece_file))


class Block:
    """Texts with the parts that they use, and in how many documents each id pair is linked."""

    def __init__(self, known: Parts):
        self.known, self.docs, self.chars = known, np.zeros(0, np.int64), 0
        self.texts: list[pd.DataFrame] = []
        self.entries: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, keys: list[bytes], texts: list[str], copies: np.ndarray) -> None:
        known, split = self.known, [parts_of(t) for t in texts]
        known.learn(list(set().union(*split) - known.numbers.keys()))
        numbers = [list(map(known.numbers.__getitem__, parts)) for parts in split]
        if known.changed:
            # A text that its tokens don't give back has none.
            numbers = [[] if known.changed.intersection(found) else found for found in numbers]
        group = known.groups.__getitem__
        digests = [hashlib.sha256(";".join(map(group, found)).encode()).hexdigest() if found else "" for found in numbers]
        part, ends = flat(numbers)
        owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
        both, times = np.unique(owner * len(known.groups) + part, return_counts=True)
        owner, part = np.divmod(both, len(known.groups))
        ends = np.searchsorted(owner, np.arange(len(texts)), side="right")
        sizes = np.frombuffer(known.sizes, np.int64).reshape(-1, 4)[part] * times[:, None]
        counts = {name: summed(sizes[:, c], ends) for c, name in enumerate(("n_a", "n_b", "n_groups", "n_links"))}
        self.texts.append(pd.DataFrame({"keys": keys, **counts, "digests": digests}))
        self.entries.append((np.diff(ends, prepend=0), part, times))
        links, choice = known.links_of(part)
        text, pair = np.divmod(np.unique(owner[choice] * len(known.pairs) + links), len(known.pairs))
        docs = np.zeros(len(known.pairs), np.int64)
        docs[: len(self.docs)] = self.docs
        np.add.at(docs, pair, copies[text])
        self.docs, self.chars = docs, self.chars + sum(map(len, texts))

    def row(self, number: int) -> pd.DataFrame:
        """The block with its parts and pairs numbered anew, from 0."""
        texts = pd.concat(self.texts)
        sizes, parts, times = (np.concatenate(c) for c in zip(*self.entries))
        used, parts = np.unique(parts, return_inverse=True)
        links, owner = self.known.links_of(used)
        pairs, links = np.unique(links, return_inverse=True)
        codes = np.fromiter(self.known.pairs, np.int64, len(self.known.pairs))[pairs]
        fields = {"block": number} | {c: texts[c].to_numpy() for c in texts} | {"part_ends": sizes.cumsum(), "parts": parts, "times": times}
        fields |= {"link_ends": np.bincount(owner, minlength=len(used)).cumsum(), "links": links, "pairs": codes, "docs": self.docs[pairs]}
        return pd.DataFrame({name: [value] for name, value in fields.items()})


def _blocks(byte_file: str, piece_file: str):
    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = known_parts(byte_file, piece_file)
        block, number = Block(known), TaskContext.get().partitionId() << 32
        for rows in batches:
            for at in range(0, len(rows), 100):
                part = rows[at : at + 100]
                block.add(list(part["key"]), list(part["text"]), part["copies"].to_numpy())
                if block.chars > CHARS:
                    yield block.row(number)
                    if known.full():
                        known.forget()
                    block, number = Block(known), number + 1
        if block.texts:
            yield block.row(number)
        if known.full():
            known.forget()

    return gather


def _measures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text's links added up, from its block and the corpus-wide counts of the block's pairs."""
    for blocks in batches:
        for b in blocks.itertuples(index=False):
            links = b.links.astype(np.int64)
            value, best = (summed(v[links], b.link_ends)[b.parts] * b.times for v in (b.n, b.best.astype(np.int64)))
            texts = {"key": b.keys, "n_a": b.n_a, "n_b": b.n_b, "n_groups": b.n_groups, "n_links": b.n_links}
            sums = {"n_best": summed(best, b.part_ends), "count_sum": summed(value, b.part_ends)}
            yield pd.DataFrame(texts | sums | {"groups_sha256": b.digests})


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Measures of how the tokens of two tokenizers match in every row of ``docs``.

    ``byte_file`` is a tokenizers file with a byte-level split (A), ``piece_file`` a
    sentencepiece model with byte fallback whose pieces hold spaces only at their beginning
    (B), both readable on the workers. The text is encoded with a space before it, and
    control tokens in it are plain text.

    Columns: ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups`` (cut where tokens of both end),
    ``n_links`` (pairs of an A and a B token with a byte in common), ``n_best`` (links whose id pair
    stands in most documents among those of its A id, ties included), ``count_sum`` (over the
    links, the number of documents that hold their id pair linked) and ``groups_sha256``, the
    digest of ``a1,a2|b1;a3|b2,b3``: the ids of each group.

    Null and empty texts, and those whose tokens don't give back their bytes, have no tokens: zeros and
    an empty string. Repeated rows count and are returned each. Only ``doc_id`` and ``text`` are read.
    """
    ship_package(docs.sparkSession)
    digest = F.unhex(F.sha2("text", 256)).alias("key")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = rows.where("text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies")).select(digest, "text", "copies")
    blocks = stored(texts.mapInPandas(_blocks(byte_file, piece_file), BLOCK), "aligned_blocks")
    linked = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "docs")).alias("at", "p")).select("block", "at", "p.*")
    counts = linked.groupBy("pairs").agg(F.sum("docs").alias("n")).withColumn("a", F.shiftright("pairs", 32))
    # One row per id of the first tokenizer.
    highest = counts.groupBy("a").agg(F.max("n").alias("most"))
    counts = counts.join(F.broadcast(highest), "a").select("pairs", "n", (F.col("n") == F.col("most")).alias("best"))
    known = linked.select("block", "at", "pairs").join(counts, "pairs").groupBy("block")
    known = known.agg(F.sort_array(F.collect_list(F.struct("at", "n", "best"))).alias("v")).select("block", "v.n", "v.best")
    measures = blocks.drop("pairs", "docs").join(known, "block").mapInPandas(_measures, MEASURES)
    found = rows.select("doc_id", digest).join(stored(measures, "text_measures"), "key", "left").drop("key")
    return found.select("doc_id", *(F.coalesce(c, F.lit("" if c == "groups_sha256" else 0)).alias(c) for c in found.columns[1:]))
