r"""Token-ID files: one zstandard frame per document and a seek table at the end.

A file is a sequence of zstandard frames, so any zstandard tool can read it:

    document frames   the ids of one document each, little-endian unsigned 32-bit
    seek table        a skippable frame: per document one ``ENTRY``, then ``FOOTER``
    an empty skippable frame of 8 bytes after each of them

The table names each document's frame by position, length and checksum, so a
reader fetches the end of the file, then only the frames it wants. Spark's text
writer stores the frames as rows with the empty frame as the line separator.
The files thereby go through Spark's commit protocol to any file system that it
knows, and a task that is lost or run twice leaves no half-written file.
"""

from __future__ import annotations

import functools
import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordrank.llm.bpe import byte_symbols
from wordrank.llm.workers import give_back_memory, ship_package, stored

ENTRY = np.dtype(
    [("doc_id", "<i8"), ("no_id", "<u4"), ("checksum", "<u4"), ("offset", "<u8"), ("length", "<u8"), ("ids", "<u8")]
)
FOOTER = np.dtype([("entries", "<u4"), ("magic", "<u4")])
MAGIC = 0x5445454B
SKIPPABLE = b"\x5e\x2a\x4d\x18"
# An empty skippable frame: magic number 0x184D2A50, length 0. All bytes are ASCII.
SEPARATOR = "P*M\x18\0\0\0\0"

# White space that ends the document or is followed by more of it. At any other space a new token starts.
_UNSURE = re.compile(r" (?:\s|\Z)")
_NEXT_WORD = re.compile(r" (?=\S)")


class WordIds(dict):
    """Encodes texts with the tokenizers library, each distinct space-separated word once.

    The byte-level split pattern starts a token at every space that stands
    before a character other than white space. So a text's ids are those of its
    parts, cut before these spaces. It also parts letters from punctuation, so a
    word of letters goes straight to the library's merging model. The dictionary
    keeps about ``keep`` words.
    """

    def __init__(self, path: str, keep: int = 450_000):
        # Spark runs one task per core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.keep = Tokenizer.from_file(path), keep
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge, self.symbols = self.tokenizer.model.tokenize, byte_symbols()
        self.marks = functools.cache(self.whole)

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        """The ids of ``word`` after a space, or after the line feed that it starts with."""
        before, feed, after = word.partition("\n")
        if before and after and not after[0].isspace() and not before[-1].isspace():
            return self[before] + self[feed + after]
        letters = word.rstrip(".,;:!?")
        plain = letters.removeprefix("\n")
        if not plain.isalpha():
            ids = self.whole(word if word[:1] == "\n" else " " + word)
        elif letters != word:
            ids = self[letters] + self.marks(word[len(letters) :])
        else:
            coded = plain if plain.isascii() else "".join(map(self.symbols.__getitem__, plain.encode()))
            found = [t.id for t in self.merge(coded if feed else self.symbols[32] + coded)]
            ids = (self.marks(feed) if feed else b"") + struct.pack(f"<{len(found)}I", *found)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if len(self) > self.keep:
            self.clear()
        # A space before white space stays with it, so no part starts with a line feed here.
        first, *words = _NEXT_WORD.split(text) if _UNSURE.search(text) else text.split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, words))


_ENCODERS: dict[str, WordIds] = {}


def _frames(tokenizer: str, end_id: int):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        give_back_memory()
        words = _ENCODERS.get(tokenizer) or _ENCODERS.setdefault(tokenizer, WordIds(tokenizer))
        squeeze, end = zstandard.ZstdCompressor(level=3).compress, np.array([end_id], dtype="<u4").tobytes()
        table, at = [], 0
        for rows in batches:
            frames = []
            for doc_id, no_id, text in zip(rows["doc_id"], rows["no_id"], rows["text"]):
                ids = words.encode(text) + end
                frame = squeeze(ids)
                table.append((doc_id, no_id, zlib.crc32(frame), at, len(frame), len(ids) // 4))
                frames.append(frame)
                at += len(frame) + len(SEPARATOR)
            yield pd.DataFrame({"frame": frames})
        if table:
            body = np.array(table, ENTRY).tobytes() + np.array([(len(table), MAGIC)], FOOTER).tobytes()
            yield pd.DataFrame({"frame": [SKIPPABLE + len(body).to_bytes(4, "little") + body]})

    return write


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, file_bytes: int = 32 << 20
) -> None:
    """Write the ids of every ``text``, each followed by ``end_id``, in ascending ``doc_id`` order to the new folder ``path``.

    ``tokenizer`` is a tokenizers file with a byte-level split, readable on the
    workers. Files hold about ``file_bytes`` of text each and follow each other
    by name. Null texts are empty; a null ``doc_id`` comes first; rows with equal
    ids are all kept, next to each other, and may be spread over several files.
    An empty table gives no documents.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    total = docs.agg(F.sum(F.octet_length(text))).first()[0]
    rows = docs.select(
        F.coalesce(F.col("doc_id"), F.lit(0)).cast("long").alias("doc_id"),
        F.when(F.col("doc_id").isNull(), 1).otherwise(0).alias("no_id"),
        text.alias("text"),
        F.xxhash64("text").alias("tie"),
    )
    order = [F.desc("no_id"), F.asc("doc_id"), F.asc("tie")]
    dealt = rows.repartitionByRange(1 + (total or 0) // file_bytes, *order).sortWithinPartitions(*order)
    frames = dealt.mapInPandas(_frames(tokenizer, end_id), "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).text(path)


def seek_table(content: bytes) -> np.ndarray:
    """The entries of a file's seek table, from the file or from its end."""
    end = len(content) - len(SEPARATOR)
    count, magic = np.frombuffer(content[end - FOOTER.itemsize : end], FOOTER)[0].tolist()
    if magic != MAGIC:
        raise ValueError("not a token file: the seek table is missing")
    end -= FOOTER.itemsize
    return np.frombuffer(content[end - count * ENTRY.itemsize : end], ENTRY)


def read_document(content: bytes, entry: np.void) -> np.ndarray:
    """The ids of one document, from its own frame alone."""
    frame = content[int(entry["offset"]) : int(entry["offset"]) + int(entry["length"])]
    if zlib.crc32(frame) != entry["checksum"]:
        raise ValueError(f"damaged frame of document {entry['doc_id']}")
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(frame), "<u4")


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    give_back_memory()
    for files in batches:
        for file, content in zip(files["file"], files["content"]):
            table = seek_table(content)
            yield pd.DataFrame(
                {
                    "file": file,
                    "doc_id": pd.Series(table["doc_id"], dtype="Int64").mask(table["no_id"] == 1),
                    "local_start": (table["ids"].cumsum() - table["ids"]).astype("int64"),
                    "n_tokens": table["ids"].astype("int64"),
                    "ids_crc32": [zlib.crc32(read_document(content, e)) for e in table],
                }
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``[doc_id, start, n_tokens, ids_crc32]`` per document of the files below ``path``, every frame checked.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of the document's ids as they are stored.
    """
    ship_package(spark)
    number = F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("long")
    files = spark.read.format("binaryFile").load(path).where("length > 0").select(number.alias("file"), "content")
    docs = stored(
        files.mapInPandas(_read, "file long, doc_id long, local_start long, n_tokens long, ids_crc32 long"),
        "token_file_entries",
    )
    # One row per file, so the running total needs no partitions.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    first = docs.groupBy("file").agg(F.sum("n_tokens").alias("total")).select(
        "file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("first")
    )
    return docs.join(first, "file").select(
        "doc_id", (F.col("first") + F.col("local_start")).alias("start"), "n_tokens", "ids_crc32"
    )
