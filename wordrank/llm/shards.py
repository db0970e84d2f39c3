"""Sharding by jump consistent hashing: the key and the number of shards decide, without a ring table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordrank.llm.workers import ship_package, stored


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, 0 to ``shards - 1``, of each 64-bit key.

    Each key jumps ahead along its own random sequence of shard numbers and
    stays at the last one below ``shards``. With one shard more, a key keeps its
    place or moves to the new shard; one in ``shards + 1`` moves.
    """
    keys = keys.astype(np.uint64)
    at, ahead = np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        at[moving] = ahead[moving]
        keys[moving] = keys[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        step = float(1 << 31) / ((keys[moving] >> np.uint64(33)).astype(np.float64) + 1.0)
        ahead[moving] = ((at[moving] + 1) * step).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return at


def _place(shards: int):
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, taken = TaskContext.get().partitionId(), np.zeros(shards, dtype=np.int64)
        for rows in batches:
            keys = rows.pop("shard_key").to_numpy()
            shard = jump_hash(keys, shards)
            local = pd.Series(shard).groupby(shard).cumcount().to_numpy() + taken[shard]
            taken += np.bincount(shard, minlength=shards)
            yield rows.assign(part=part, shard=shard, local=local, grown_shard=jump_hash(keys, shards + 1))

    return place


def assign_shards(rows: DataFrame, keys: Sequence[str], shards: int) -> DataFrame:
    """``rows`` with ``shard``, ``slot`` and ``grown_shard``.

    ``slot`` numbers the rows of a shard from 0 without gaps; ``grown_shard`` is
    the shard that the row has with one shard more. Rows with equal keys, null
    ones included, share a shard; no rows give no rows.

    Rows are numbered within their input partition and shard, and moved up by
    what earlier partitions put into the shard. So no shard's rows meet in one
    task, however many have the same key. Give only the columns that are
    needed, under other names than the three new ones: they are written once.
    """
    ship_package(rows.sparkSession)
    made = "part int, shard int, local long, grown_shard int"
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema] + [made])
    placed = stored(rows.withColumn("shard_key", F.xxhash64(*keys)).mapInPandas(_place(shards), schema), "shards")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("part", "shard").agg(F.count(F.lit(1)).alias("n"))
    first = counts.select("part", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return placed.join(first, ["part", "shard"]).select(
        *rows.columns, "shard", (F.col("first") + F.col("local")).alias("slot"), "grown_shard"
    )


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Every document's shard by its ``doc_id``, with the size and checksum of its text.

    ``size`` is the text's UTF-8 length plus one separator; a null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = assign_shards(rows, ["doc_id"], shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
