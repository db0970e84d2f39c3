"""Documents whose sets of three-word shingles are nearly equal, and the components that these links make.

An exact set-similarity join. Shingles are ordered from rare to common, the same way
for all sets. Two sets that overlap enough share one of the first few of each, so
each set stands in the index lists of these only, with its size and the shingle's
position. What makes the lists short to search is what sets have to do with each other:

1. Equal sets are one entry, so thousands of copies cost no more than one.
2. The set with the earliest position in a list has the fewest rare shingles of its own.
   Near copies of a text differ from it in such shingles, so this set is most like them.
   All sets of a list are compared with it first; that links most near copies.
3. Lists are read in blocks of equal size and position. What follows a position is all
   that two sets can share beyond it, so whole blocks are skipped when that is too little,
   and when their sets are in one component already.
4. A set that was compared with such a central set takes over its answers: how many
   shingles both share with it bounds what two sets share with each other.

Each set also has a row of bits that its shingles switch on and off. Two sets differ in
at least as many shingles as bits, which rules out nearly all pairs that aren't similar.
Only the others are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordrank.llm.near_duplicates import connected
from wordrank.llm.shingles import bitmap, in_bitmap, mix, run_numbers, shingles
from wordrank.llm.workers import columns, give_back_memory, ship_package, stored

SHINGLE = 3
# Shingles are counted in this many bins, to tell common from rare ones.
BINS = 1 << 18
_IN_WORD = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def shingle_set(text: str) -> np.ndarray:
    """The different shingles of a text as sorted numbers; fewer than three words are one shingle, no words none."""
    words = run_numbers(_LOWER[np.frombuffer(text.encode(), np.uint8)], _IN_WORD)
    if 0 < len(words) < SHINGLE:
        return mix(shingles(words, len(words)) + np.uint64(len(words)))
    return np.unique(shingles(words, SHINGLE))


def set_number(found: np.ndarray) -> int:
    return int.from_bytes(xxhash.xxh3_64_digest(found.tobytes()), "big", signed=True)


def switched_bits(found: np.ndarray) -> np.ndarray:
    """A power of two of bits, at least half as many as shingles: each is on where an odd number of shingles fall."""
    count = 512
    while count < len(found):
        count *= 2
    odd = np.bincount((found >> np.uint64(20)).astype(np.int64) & (count - 1), minlength=count) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def different_bits(x: str, y: str) -> Column:
    """In how many bits two rows of ``switched_bits`` differ; the longer one is folded to the length of the other."""
    length = F.least(F.size(x), F.size(y))

    def xor(a: Column, b: Column) -> Column:
        return a.bitwiseXOR(b)

    def folded(bits: str) -> Column:
        return F.when(F.size(bits) > length, F.zip_with(F.slice(bits, 1, length), F.slice(bits, length + 1, length), xor)).otherwise(F.col(bits))

    return F.aggregate(F.zip_with(folded(x), folded(y), xor), F.lit(0), lambda total, word: total + F.bit_count(word))


def least_shared(size_a: Column, size_b: Column, percent: int) -> Column:
    """How many shingles sets of these sizes share at least if that is ``percent`` of their union."""
    return F.ceil(percent * (size_a + size_b) / (100 + percent) - 1e-9)


def _count_bins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    give_back_memory()
    total = np.zeros(BINS, np.int64)
    for rows in batches:
        for at in range(0, len(rows), 256):
            found = np.concatenate([shingle_set(t) for t in rows["text"][at : at + 256]])
            total += np.bincount((found % np.uint64(BINS)).astype(np.int64), minlength=BINS)
    used = np.flatnonzero(total)
    yield pd.DataFrame({"bin": used, "n": total[used]})


def usual_shingles(texts: DataFrame) -> np.ndarray:
    """How many shingles of all ``texts`` fall into each bin.

    It only sets the order of the shingles. Any order finds all links; this one keeps the lists short.
    """
    bins, n = columns(texts.select("text").mapInPandas(_count_bins, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")))
    usual = np.zeros(BINS, np.int64)
    usual[bins] = n
    return usual


def _entries(usual: np.ndarray, percent: int):
    """Each text's set by number and size, and the first shingles of its order that any similar set shares one of."""

    def first(found: np.ndarray) -> np.ndarray:
        count = len(found) - (percent * len(found) + 99) // 100 + 1
        return found[np.lexsort((found, usual[(found % np.uint64(BINS)).astype(np.int64)]))[:count]].view(np.int64)

    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        give_back_memory()
        for texts in batches:
            sets = [shingle_set(t) for t in texts]
            yield pd.DataFrame(
                {
                    "node": pd.Series([set_number(s) if len(s) else None for s in sets], dtype="Int64"),
                    "size": [len(s) for s in sets],
                    "first": [first(s) if len(s) else s.view(np.int64) for s in sets],
                    "bits": [switched_bits(s) for s in sets],
                }
            )

    return find


def _wanted_sets(wanted: np.ndarray):
    """The sets of texts that may be wanted, each once per task."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        give_back_memory()
        sent: set[int] = set()
        for rows in batches:
            rows = rows[in_bitmap(wanted, rows["text_hash"].to_numpy().view(np.uint64))].drop_duplicates("text_hash")
            rows = rows[~rows["text_hash"].isin(sent)]
            sent.update(rows["text_hash"])
            if len(rows):
                sets = [shingle_set(t) for t in rows["text"]]
                yield pd.DataFrame({"node": [set_number(s) for s in sets], "members": [s.view(np.int64) for s in sets]})

    return find


def worth_comparing(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``[a, b]``) whose bits leave enough shingles to share, with both sizes."""
    for side in "ab":
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("size").alias(f"size_{side}"), F.col("bits").alias(f"bits_{side}")), side)
    sizes = F.col("size_a") + F.col("size_b")
    return pairs.where(sizes - different_bits("bits_a", "bits_b") >= 2 * least_shared(F.col("size_a"), F.col("size_b"), percent)).select("a", "b", "size_a", "size_b")


def compared(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (``[a, b, size_a, size_b]``) with the number of shingles they share (``shared``) and whether that links them (``linked``)."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = bitmap(nodes.join(ends, "node", "left_semi"), "text_hash")
    sets = texts.mapInPandas(_wanted_sets(wanted), "node long, members array<long>")
    sets = stored(sets.join(ends, "node", "left_semi").groupBy("node").agg(F.any_value("members").alias("members")), "sets")
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("members").alias("x")), "a")
    both = both.join(sets.select(F.col("node").alias("b"), F.col("members").alias("y")), "b")
    both = both.select("a", "b", "size_a", "size_b", F.size(F.array_intersect("x", "y")).alias("shared"))
    linked = F.col("shared") >= least_shared(F.col("size_a"), F.col("size_b"), percent)
    return stored(both.withColumn("linked", linked), "compared")


def may_link(a: str, b: str, percent: int) -> Column:
    """Whether the sets ``a`` and ``b`` can share enough, given their sizes and the positions of a shared shingle.

    It is the first one that they share in the order of one of the lists at least, and
    there both share no more than follows it.
    """
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    rest = F.least(size_a - F.col(f"{a}.at"), size_b - F.col(f"{b}.at"))
    return rest >= least_shared(size_a, size_b, percent)


def central_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """``[a, b]``: each set with the most central one, ``a``, of every list that it stands in."""
    central = entries.groupBy("shingle").agg(F.min(F.struct("at", "size", "node")).alias("c"))
    met = entries.select("shingle", F.struct("at", "size", "node").alias("e")).join(central, "shingle")
    return met.where((F.col("e.node") != F.col("c.node")) & may_link("e", "c", percent)).select(
        F.col("c.node").alias("a"), F.col("e.node").alias("b")
    ).distinct()


def pairs_between(entries: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """``[a, b]``: all sets of different components that may be similar, found block by block."""
    entries = entries.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = entries.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    entries = stored(entries.join(mixed.select("shingle"), "shingle", "left_semi"), "mixed_lists")
    place = ["shingle", "size", "at"]
    blocks = entries.groupBy(*place).agg(F.min("root").alias("low"), F.max("root").alias("high"))
    block = F.struct("size", "at", "low", "high")
    left, right = blocks.select("shingle", block.alias("x")), blocks.select("shingle", block.alias("y"))
    ordered = (F.col("x.size") < F.col("y.size")) | ((F.col("x.size") == F.col("y.size")) & (F.col("x.at") <= F.col("y.at")))
    several = F.least("x.low", "y.low") < F.greatest("x.high", "y.high")
    met = left.join(right, "shingle").where(ordered & several & may_link("x", "y", percent))
    met = met.select("shingle", *(F.col(f"{s}.{c}").alias(f"{c}_{s}") for s in "xy" for c in ("size", "at")))

    def members(side: str) -> DataFrame:
        return entries.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("size", "at", "node", "root")))

    for side in "xy":
        met = met.join(members(side), ["shingle", f"size_{side}", f"at_{side}"])
    met = met.where("root_x != root_y")
    return met.select(F.least("node_x", "node_y").alias("a"), F.greatest("node_x", "node_y").alias("b")).distinct()


def still_open(pairs: DataFrame, answers: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` that the answers of their central sets don't rule out.

    Of two sets compared with the same central one, what they share lies within it or
    outside it, so it is no more than the smaller share of each.
    """
    near = answers.groupBy(F.col("b").alias("node")).agg(F.max_by(F.struct(F.col("a").alias("center"), "shared"), "shared").alias("of"))
    for side in "ab":
        pairs = pairs.join(near.select(F.col("node").alias(side), F.col("of").alias(f"of_{side}")), side, "left")
    inside = F.least("of_a.shared", "of_b.shared")
    outside = F.least(F.col("size_a") - F.col("of_a.shared"), F.col("size_b") - F.col("of_b.shared"))
    too_few = (F.col("of_a.center") == F.col("of_b.center")) & (
        inside + outside < least_shared(F.col("size_a"), F.col("size_b"), percent)
    )
    return pairs.where(~F.coalesce(too_few, F.lit(False))).select("a", "b", "size_a", "size_b")


def similar_components(docs: DataFrame, percent: int = 90) -> DataFrame:
    """``[doc_id, n_shingles, component_id]`` for every row of ``docs``.

    Two documents are linked when they share ``percent`` of all their different
    three-word shingles; ``component_id`` is the lowest ``doc_id`` reachable over links.
    Words are runs of characters other than white space of ASCII, compared
    without regard to the case of A to Z. A text of one or two words is one shingle.
    Null texts and those without words are linked with nothing, so they
    have their own id. Null ids take part, and name no component that has another id.
    Repeated rows are all returned. Only ``doc_id`` and ``text`` are read.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(text.alias("text"), F.xxhash64(text).alias("text_hash"))
    found = F.pandas_udf(_entries(usual_shingles(texts), percent), "node long, size int, first array<long>, bits array<long>")(F.col("text"))
    rows = docs.select("doc_id", text.alias("text")).select("doc_id", F.xxhash64("text").alias("text_hash"), found.alias("s"))
    rows = stored(rows.select("doc_id", "text_hash", "s.*"), "shingle_sets")
    nodes = rows.where("node is not null").groupBy("node").agg(
        *(F.any_value(c).alias(c) for c in ("size", "first", "bits")), F.min("doc_id").alias("doc_id"), F.min("text_hash").alias("text_hash")
    )
    entries = nodes.select("node", "size", F.posexplode("first").alias("at", "shingle"))
    lists = entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("shingle")
    entries = stored(entries.join(lists, "shingle", "left_semi"), "index_lists")
    answers = compared(stored(worth_comparing(central_pairs(entries, percent), nodes, percent), "pairs"), nodes, texts, percent)
    links = answers.where("linked").select("a", "b")
    open_pairs = worth_comparing(pairs_between(entries, connected(links), percent), nodes, percent)
    more = compared(stored(still_open(open_pairs, answers, percent), "pairs"), nodes, texts, percent)
    roots = connected(links.unionByName(more.where("linked").select("a", "b")))
    named = nodes.select("node", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = named.join(names, "root").select("node", "component_id")
    return rows.join(named, "node", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
