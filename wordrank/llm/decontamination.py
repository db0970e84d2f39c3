"""Benchmark decontamination: which documents hold which test items, found by size-partitioned MinHash search.

MinHash finds texts of like size, but a test item is short and a document may
be long. So items are grouped by size, in powers of two, and documents are cut
for each group into overlapping windows that fit its items: an item that stands
in a document fills a good part of at least one window. The windows' minima are
compared with the items' signatures, one hash function per band, which misses
a contained item once in tens of thousands. What is found is verified by the exact
share of the item's shingles in the whole document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordrank.llm.shingles import bitmap, in_bitmap, mix, shingles, word_numbers
from wordrank.llm.workers import give_back_memory, rows_in, ship_package, stored

HASHES = 48
_SEEDS = mix(np.arange(1, HASHES + 1, dtype=np.uint64))


def size_group(count: int) -> int:
    """The power of two that ``count`` shingles, one at least, fit into."""
    return max(0, int(count - 1).bit_length())


def hashed(found: np.ndarray) -> np.ndarray:
    """One row per hash function over the shingles."""
    x = (found ^ _SEEDS[:, None]) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


def band_values(minima: np.ndarray, group: int) -> np.ndarray:
    """Minima made different for each hash function and size group."""
    return mix(minima ^ mix(np.arange(len(minima), dtype=np.uint64) * np.uint64(64) + np.uint64(group))[:, None])


def item_signature(found: np.ndarray) -> np.ndarray:
    return band_values(hashed(found).min(axis=1, keepdims=True), size_group(len(found)))[:, 0]


def window_signatures(found: np.ndarray, groups: list[int]) -> Iterator[np.ndarray]:
    """For each size group, the band values of all windows of twice its size, one starting every group size."""
    minima, at = None, 0
    for group in sorted(groups):
        if minima is None:
            minima = np.minimum.reduceat(hashed(found), np.arange(0, len(found), 1 << group), axis=1)
        else:
            step = min(1 << (group - at), 1 << 62)
            minima = np.minimum.reduceat(minima, np.arange(0, minima.shape[1], step), axis=1)
        at = group
        windows = np.minimum(minima[:, :-1], minima[:, 1:]) if minima.shape[1] > 1 else minima
        yield band_values(windows, group)


def _items(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        found = [np.unique(shingles(word_numbers(t))) for t in texts]
        yield pd.DataFrame(
            {
                "shingles": [f.view(np.int64) for f in found],
                "bands": [item_signature(f).view(np.int64) if len(f) else np.zeros(0, np.int64) for f in found],
                "size_group": [size_group(len(f)) if len(f) else -1 for f in found],
            }
        )


def _search(bands: np.ndarray, wanted: np.ndarray, groups: list[int]):
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        give_back_memory()
        for texts in batches:
            hits, shared = [], []
            for text in texts:
                found, seen = shingles(word_numbers(text)), np.zeros(0, np.uint64)
                if len(found):
                    values = np.concatenate([v.ravel() for v in window_signatures(found, groups)])
                    seen = np.unique(values[in_bitmap(bands, values)])
                hits.append(seen.view(np.int64))
                shared.append(np.unique(found[in_bitmap(wanted, found)] if len(seen) else seen).view(np.int64))
            yield pd.DataFrame({"hits": hits, "shared": shared})

    return search


def find_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``[doc_id, text_hash, item_id, shingles, shared, containment]`` for each document that holds a test item.

    An item (``[item_id, text]``) is held when at least ``threshold`` of its
    different five-word shingles stand in the document (``[doc_id, text]``).
    Items of fewer than five words have none and can't be found; null texts are
    empty. Repeated rows of either table give repeated results, an empty table
    gives none. ``text_hash`` tells documents with equal ids apart.

    Only documents with a possible match are shuffled. They are recognised by
    two bitmaps of fixed size made from the items, however many these are.
    """
    ship_package(docs.sparkSession)
    made = F.pandas_udf(_items, "shingles array<long>, bands array<long>, size_group int")
    text = F.coalesce(F.col("text"), F.lit(""))
    items = items.select("item_id", made(text).alias("i")).select(F.monotonically_increasing_id().alias("item"), "item_id", "i.*")
    items = stored(items.where("size_group >= 0"), "items")
    groups = [r[0] for r in items.select("size_group").distinct().collect()]
    bands = items.select("item", F.explode("bands").alias("band"))
    if not groups:
        groups = [0]
    search = F.pandas_udf(
        _search(bitmap(bands, "band"), bitmap(items.select(F.explode("shingles").alias("s")), "s"), groups),
        "hits array<long>, shared array<long>",
    )
    found = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), search(text).alias("f"))
    found = found.select(F.monotonically_increasing_id().alias("doc"), "doc_id", "text_hash", "f.*").where("size(hits) > 0")
    found = stored(found, "possible_matches")
    pairs = found.select("doc", F.explode("hits").alias("band")).join(bands, "band").select("doc", "item").distinct()
    both = pairs.join(found.select("doc", "doc_id", "text_hash", "shared"), "doc").join(items.drop("bands"), "item")
    shared = F.size(F.array_intersect("shared", "shingles"))
    return (
        both.select(
            "doc_id",
            "text_hash",
            "item_id",
            F.size("shingles").alias("shingles"),
            shared.alias("shared"),
            (shared / F.size("shingles")).alias("containment"),
        )
        .where(F.col("containment") >= threshold)
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` without the documents that hold a test item."""
    return rows_in(docs, find_items(docs, items, threshold), keep=False)
