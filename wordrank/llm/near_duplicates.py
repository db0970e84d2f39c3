"""Near-duplicate documents by BagMinHash signatures, banding and exact multiset overlap.

Two texts are near duplicates when their bags of five-word shingles, repeats
counted, overlap by ``threshold`` of their union. Documents linked over others
form one class.

1. Equal texts become one node, so thousands of copies cost no more than one.
2. Each node gets a signature: two agree in a component with a probability equal
   to their overlap. Nodes with an equal band of components share a bucket.
3. In each bucket every node meets two of its members, the lowest one and one that
   changes from band to band, never all others. It also meets the central node of each
   rare shingle that it has: the one with the fewest rarer shingles, which is most like
   the text that the others were copied from. It is compared with the lowest node that it
   met in each way and with the one that it met most often, so a large group costs a few
   pairs a node. The pairs are verified on their whole bags, and the links joined to classes.
4. Links between these classes are then found exactly: two near duplicates share
   one of their rarest shingles at least, so nodes of different classes that
   share one are compared as well. How many rarer shingles each of them has limits
   what they can share. An edited copy that is linked with nothing has too many, so it is
   compared with few members of a large class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordrank.llm.shingles import bitmap, in_bitmap, mix, shingles, word_numbers
from wordrank.llm.workers import columns, give_back_memory, rows_in, ship_package, stored

BANDS, ROWS = 24, 5
# Shingles are counted in this many bins, to tell common from rare ones.
BINS = 1 << 18
# Of the nodes that share a shingle, each is compared with about this many in one task.
CELL = 500


def text_node(words: np.ndarray) -> int:
    """A signed 64-bit number that stands for the sequence of words.

    Among ten billion different texts, about three are taken for another one.
    """
    return int.from_bytes(xxhash.xxh3_64_digest(words.tobytes()), "big", signed=True)


def bag(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of a text and how often each occurs; a text of fewer words is one shingle."""
    found = shingles(words)
    if not len(found) and len(words):
        found = np.array([text_node(words)]).view(np.uint64)
    return np.unique(found, return_counts=True)


def members(shingle_bag: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """A bag as a set of numbers: a repeated shingle gets another one each time."""
    found, counts = shingle_bag
    repeat = np.arange(counts.sum()) - np.repeat(counts.cumsum() - counts, counts)
    return mix(np.repeat(found, counts) + repeat.astype(np.uint64))


def signatures(bags: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """BagMinHash: for each bag, the earliest points of ``size`` random processes over its weights.

    Points fall at random on the plane of time and weight, the same ones for
    the same shingle everywhere. A bag owns those below its shingle's weight,
    and each component keeps the earliest of its points. Weights are cut into
    the ranges 0 to 1, 1 to 2, 2 to 4, 4 to 8 and so on, each with a process of
    its own, so a weight ``w`` costs the logarithm of ``w``. Points are drawn in
    order of time, up to a limit that leaves hardly any component empty; it is
    doubled for bags that have one. Bags without shingles get all zeros.
    """
    out = np.full((len(bags), size), np.inf)
    weight = np.array([c.sum() for _, c in bags], dtype=float)
    open_bags = np.flatnonzero(weight > 0)
    limit = np.zeros(len(bags))
    limit[open_bags] = size * (np.log(size) + 3) / weight[open_bags]
    while len(open_bags):
        owner = np.repeat(open_bags, [len(bags[k][0]) for k in open_bags])
        shingle = np.concatenate([bags[k][0] for k in open_bags])
        count = np.concatenate([bags[k][1] for k in open_bags])
        low, width, level = 0, 1, 0
        while len(owner):
            _draw(out, owner, mix(shingle + np.uint64(level)), count, low, width, limit)
            low, width, level = low + width, max(1, low + width), level + 1
            more = count > low
            owner, shingle, count = owner[more], shingle[more], count[more]
        open_bags = open_bags[np.isinf(out[open_bags]).any(axis=1)]
        limit[open_bags] *= 2
    out[weight == 0] = 0
    return out


def _draw(out: np.ndarray, owner: np.ndarray, state: np.ndarray, count: np.ndarray, low: int, width: int, limit: np.ndarray):
    """Put the points of one weight range, in order of time and up to each bag's limit, into the signatures."""
    size, time, unit = out.shape[1], np.zeros(len(owner)), 2.0**-53
    while len(owner):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)) + np.uint64(1)) * unit) / width
        early = time <= limit[owner]
        owner, state, count, time = owner[early], state[early], count[early], time[early]
        place = mix(state ^ np.uint64(0x5851F42D4C957F2D))
        component, height = (place % np.uint64(size)).astype(np.int64), (place >> np.uint64(32)) * 2.0**-32 * width + low
        below = height < count
        np.minimum.at(out, (owner[below], component[below]), time[below])


def band_keys(signature: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """One 64-bit number for each band of ``rows`` components, different for different bands."""
    bits = signature.view(np.uint64).reshape(len(signature), -1, rows)
    keys = np.broadcast_to(np.arange(bits.shape[1], dtype=np.uint64), bits.shape[:2]).copy()
    for k in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bits[:, :, k])
    return keys.view(np.int64)


def _count_bins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    give_back_memory()
    total = np.zeros(BINS, np.int64)
    for rows in batches:
        for at in range(0, len(rows), 256):
            found = np.concatenate([members(bag(word_numbers(t))) for t in rows["text"][at : at + 256]])
            total += np.bincount((found % np.uint64(BINS)).astype(np.int64), minlength=BINS)
    used = np.flatnonzero(total)
    yield pd.DataFrame({"bin": used, "n": total[used]})


def rarest(found: np.ndarray, usual: np.ndarray, threshold: float) -> np.ndarray:
    """So many of a bag's rarest members that any bag overlapping by ``threshold`` has one of them among its own.

    The bags share ``threshold`` of the larger one at least, so not all that they
    share can come after these. That holds for any order that is the same for all
    bags; ``usual``, the members counted in each bin, only keeps common ones out.
    """
    count = len(found) - int(np.ceil(threshold * len(found) - 1e-9)) + 1
    return found[np.lexsort((found, usual[(found % np.uint64(BINS)).astype(np.int64)]))[:count]]


def bin_counts(texts: DataFrame) -> np.ndarray:
    """How many members of the bags of all ``texts`` fall into each bin."""
    bins, n = columns(texts.select("text").mapInPandas(_count_bins, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")))
    usual = np.zeros(BINS, np.int64)
    usual[bins] = n
    return usual


def _sign(usual: np.ndarray, threshold: float):
    """Each text's node, bands, size of its bag and the bag's rarest members."""

    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        give_back_memory()
        for texts in batches:
            nodes, bands, sizes, parts = [], [], [], []
            for at in range(0, len(texts), 256):
                words = [word_numbers(t) for t in texts[at : at + 256]]
                bags = [bag(w) for w in words]
                nodes += map(text_node, words)
                bands += list(band_keys(signatures(bags, BANDS * ROWS)))
                for found in map(members, bags):
                    sizes.append(len(found))
                    parts.append(rarest(found, usual, threshold).view(np.int64))
            yield pd.DataFrame({"node": nodes, "bands": bands, "size": sizes, "parts": parts})

    return sign


def _bags(needed: np.ndarray):
    """The bags of texts whose node may be needed, each once per task."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        give_back_memory()
        sent = set()
        for rows in batches:
            nodes, bags = [], []
            for text in rows["text"]:
                words = word_numbers(text)
                node = text_node(words)
                if node in sent or not in_bitmap(needed, np.array([node]).view(np.uint64))[0]:
                    continue
                sent.add(node)
                nodes.append(node)
                bags.append(members(bag(words)).view(np.int64))
            if nodes:
                yield pd.DataFrame({"node": nodes, "bag": bags})

    return find


def least_shared(size_a: Column, size_b: Column, threshold: float) -> Column:
    """How many members bags of these sizes share at least if they overlap by ``threshold``."""
    return threshold / (1 + threshold) * (size_a + size_b) - 1e-6


def may_overlap(a: str, b: str, threshold: float) -> Column:
    """Whether two bags can overlap by ``threshold`` if a member at ``at_a`` and ``at_b`` of their orders is the first they share."""
    rest = F.least(F.col(f"size_{a}") - F.col(f"at_{a}"), F.col(f"size_{b}") - F.col(f"at_{b}"))
    return rest >= least_shared(F.col(f"size_{a}"), F.col(f"size_{b}"), threshold)


def _known_parts(several: np.ndarray):
    """The rarest members of each bag, with 0 in place of those that no other bag has among its own."""

    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for bags in batches:
            yield bags.map(lambda parts: np.where(in_bitmap(several, parts.view(np.uint64)), parts, 0))

    return find


def shared_parts(nodes: DataFrame, threshold: float) -> DataFrame:
    """``[part, at_a, size_a, a, at_b, size_b, b]``: each rare member of a node ``a`` that others have too, and its central node ``b``.

    ``nodes`` has ``[node, size, parts]``, ``parts`` being the rarest members of its bag in
    order. Left out are those that come too late to be the first one shared with a near
    duplicate, even with the smallest bag that has it.
    """
    # Most are in one bag only. A bitmap leaves nearly all of these out before the others are shuffled with their nodes.
    several = nodes.select(F.explode("parts").alias("part")).groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    several = stored(several.where("n > 1").select("part"), "parts")
    bits = min(27, max(16, (16 * several.count()).bit_length()))
    known = F.pandas_udf(_known_parts(bitmap(several, "part", bits)), "array<long>")(F.col("parts"))
    parts = nodes.select(F.posexplode(known).alias("at_a", "part"), F.col("size").alias("size_a"), F.col("node").alias("a"))
    parts = stored(parts.where("part != 0").join(several, "part", "left_semi"), "shared")
    lists = parts.groupBy("part").agg(F.min("size_a").alias("least"), F.min(F.struct("at_a", "size_a", "a")).alias("central"))
    parts = parts.join(lists, "part")
    parts = parts.where(F.col("size_a") - F.col("at_a") >= least_shared(F.col("size_a"), F.col("least"), threshold))
    central = [F.col(f"central.{c}_a").alias(f"{c}_b") for c in ("at", "size")]
    return parts.select("part", "at_a", "size_a", "a", *central, F.col("central.a").alias("b"))


def likeliest(met: DataFrame) -> DataFrame:
    """``[a, b]``, ``a < b``: of all that a node met (``[node, other]``), the one it met most often and the lowest one.

    The first is most like it. The second is the same for most nodes of a large group, so it
    holds the group together. More pairs would only find the same class again.
    """
    often = met.groupBy("node", "other").agg(F.count(F.lit(1)).alias("n"))
    best = often.groupBy("node").agg(F.min("other").alias("lowest"), F.max_by("other", F.struct("n", "other")).alias("nearest"))
    pairs = best.select("node", F.explode(F.array_distinct(F.array("lowest", "nearest"))).alias("other"))
    return pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def central_pairs(parts: DataFrame, threshold: float) -> DataFrame:
    """``[a, b]``, ``a < b``: every node with the likeliest of the central ones of its rare members (``shared_parts``)."""
    met = parts.where((F.col("a") != F.col("b")) & may_overlap("a", "b", threshold))
    return likeliest(met.select(F.col("a").alias("node"), F.col("b").alias("other")))


def pairs_between(parts: DataFrame, roots: DataFrame, threshold: float) -> DataFrame:
    """``[a, b]``, ``a < b``: all nodes of different classes that may overlap by ``threshold``.

    ``parts`` comes from ``shared_parts``; ``roots`` are the classes of more than one node, ``[node, root]``.
    """
    parts = parts.select("part", F.col("at_a").alias("at"), F.col("size_a").alias("size"), F.col("a").alias("node"))
    parts = parts.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = parts.groupBy("part").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.ceil(F.count(F.lit(1)) / CELL).alias("cells")
    )
    parts = stored(parts.join(mixed.where("low < high").select("part", "cells"), "part"), "parts")

    def side(name: str, cell: Column) -> DataFrame:
        return parts.select("part", cell.alias("cell"), F.col("node").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("at", "size", "root")))

    # Every node has one cell of its shingle on the left and all of them on the right, so no task gets all pairs of a common one.
    left, right = side("a", F.expr("pmod(xxhash64(node), cells)")), side("b", F.explode(F.expr("sequence(0L, cells - 1)")))
    met = left.join(right, ["part", "cell"]).where((F.col("a") < F.col("b")) & (F.col("root_a") != F.col("root_b")))
    return met.where(may_overlap("a", "b", threshold)).select("a", "b").distinct()


def worth_verifying(pairs: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs`` whose rarest members don't rule out that they overlap by ``threshold``.

    Of two bags, the one whose rarest members end first shares no more than those and all its others.
    """
    for side in "ab":
        pairs = pairs.join(nodes.select(F.col("node").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in ("size", "parts"))), side)
    rest = F.greatest(F.col("size_a") - F.size("parts_a"), F.col("size_b") - F.size("parts_b"))
    most = F.size(F.array_intersect("parts_a", "parts_b")) + rest
    return pairs.where(most >= least_shared(F.col("size_a"), F.col("size_b"), threshold)).select("a", "b")


def verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs`` whose whole bags overlap by ``threshold``."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    needed = bitmap(ends, "node")
    bags = texts.mapInPandas(_bags(needed), "node long, bag array<long>")
    bags = stored(bags.join(ends, "node", "left_semi").groupBy("node").agg(F.any_value("bag").alias("bag")), "bags")
    both = pairs.join(bags.select(F.col("node").alias("a"), F.col("bag").alias("x")), "a")
    both = both.join(bags.select(F.col("node").alias("b"), F.col("bag").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return stored(both.where(shared >= threshold * (F.size("x") + F.size("y") - shared)).select("a", "b"), "links")


def candidate_pairs(nodes: DataFrame) -> DataFrame:
    """``[a, b]``, ``a < b``, from ``[node, bands]``: every node with the likeliest of those it meets, two in each bucket."""
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    other = F.max_by("node", F.xxhash64("node", "bucket"))
    pivots = members.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last"), other.alias("other"))
    pivots = pivots.where("first < last").select("bucket", F.array("first", "other").alias("pivots"))
    return likeliest(members.join(pivots, "bucket").select("node", F.explode("pivots").alias("other")).where("node != other"))


def connected(edges: DataFrame) -> DataFrame:
    """``[node, root]`` for every node of ``edges`` (``[a, b]``): the lowest node that it is linked to.

    Each round links every node's higher neighbours to its lowest one, then its
    lower ones, until nothing changes; paths shrink to half or less each time.
    """

    def star(links: DataFrame, both: bool) -> DataFrame:
        ends = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        around = ends.unionByName(ends.select(F.col("v").alias("u"), F.col("u").alias("v"))) if both else ends
        lowest = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        joined = around.join(lowest, "u")
        linked = joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        if not both:
            linked = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
                lowest.select(F.col("u").alias("a"), F.col("m").alias("b"))
            )
        return linked.where("a != b").distinct()

    def mark(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before = None
    while before != (now := mark(edges)):
        before = now
        edges = stored(star(star(edges, both=True), both=False), "links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``[doc_id, text_hash, class_id]`` for every row of ``docs``; ``class_id`` is the lowest ``doc_id`` of its class.

    Texts with the same words are copies, whatever their case and punctuation; so
    are all texts without words, null ones included. Texts of fewer than five
    words are only equal or different. Rows without ``doc_id`` take part, and
    name a class only where it has no other rows. ``text_hash`` tells rows with
    equal ids apart. Only ``doc_id`` and ``text`` are read.
    """
    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = rows.select("text")
    fields = "node long, bands array<long>, size int, parts array<long>"
    signed = F.pandas_udf(_sign(bin_counts(texts), threshold), fields)(F.col("text"))
    signed = stored(
        rows.select("doc_id", F.xxhash64("text").alias("text_hash"), signed.alias("s")).select("doc_id", "text_hash", "s.*"),
        "signatures",
    )
    nodes = signed.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands"))
    rare = stored(signed.groupBy("node").agg(F.any_value("size").alias("size"), F.any_value("parts").alias("parts")), "nodes")
    parts = stored(shared_parts(rare, threshold), "shared")
    central = worth_verifying(central_pairs(parts, threshold), rare, threshold)
    pairs = candidate_pairs(nodes).unionByName(central).distinct()
    roots = connected(verified(stored(pairs, "candidates"), texts, threshold))
    pairs = worth_verifying(pairs_between(parts, roots, threshold), rare, threshold)
    links = verified(stored(pairs, "candidates"), texts, threshold)
    known = roots.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b"))
    roots = connected(links.unionByName(known))
    named = nodes.select("node", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = named.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    labels = named.join(names, "root").select("node", "class_id")
    return signed.select("doc_id", "text_hash", "node").join(labels, "node").select("doc_id", "text_hash", "class_id")


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each near-duplicate class, the one with the lowest ``doc_id``."""
    classes = near_duplicate_classes(docs, threshold)
    first = classes.where(F.col("doc_id").eqNullSafe(F.col("class_id")))
    # Different texts may share an id; of these, one stays too.
    return rows_in(docs, first.groupBy("doc_id", "class_id").agg(F.min("text_hash").alias("text_hash")), keep=True)
