"""Byte-pair encoding in linear time by backtracking over longest matches, and decoding with an offset table.

A sequence of tokens is what byte-pair merging makes of a word exactly when
every two neighbours are: no merge across their border would have come before
the merges that made them. So the encoder takes the longest token at each
position, found by one Aho-Corasick pass, checks it against the token before,
and tries the next shorter one, or goes a token back, where the two don't fit.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from wordrank.llm.workers import give_back_memory, ship_package

# The last symbol of a word, with the end-of-word suffix, is a symbol of its own: moved up by this much.
_LAST = 0x1000
# Token ids go back to Spark in pieces of about this many, so a worker never holds those of a whole batch.
PIECE = 1 << 16


def byte_symbols() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else the next from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class Merges:
    """Tokens, their merges and the pair checks of one vocabulary."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], suffix: str):
        import ahocorasick

        def symbols(token: str) -> str:
            if suffix and token.endswith(suffix):
                token = token[: -len(suffix)]
                return token[:-1] + chr(ord(token[-1]) + _LAST)
            return token

        count = max(vocab.values()) + 1
        self.made, self.parts, self.pairs = [-1] * count, [(-1, -1)] * count, {}
        for rank, (a, b) in enumerate(merges):
            left, right, whole = vocab[a], vocab[b], vocab[a + b]
            if self.made[whole] >= 0:
                raise ValueError(f"two merges make the token {a + b!r}")
            self.made[whole], self.parts[whole], self.pairs[left, right] = rank, (left, right), rank
        ids = {symbols(token): i for token, i in vocab.items() if len(token) > len(suffix) or not token.endswith(suffix)}
        self.size, self.shorter, self.fitting = [0] * count, [-1] * count, {}
        self.finder = ahocorasick.Automaton()
        for token, i in ids.items():
            self.size[i] = len(token)
            self.shorter[i] = next((ids[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in ids), -1)
            self.finder.add_word(token, i)
        self.finder.make_automaton()

    def fit(self, left: int, right: int) -> bool:
        """Whether merging leaves the border between two tokens alone: undo their merges, latest first, and look for an earlier one across."""
        made, before = self.made, len(self.made)
        while True:
            if self.pairs.get((left, right), before) < before:
                return False
            if made[left] > made[right]:
                before, left = made[left], self.parts[left][1]
            elif made[right] >= 0:
                # The same merge is done from left to right, so across the border first.
                before, right = made[right] + 1, self.parts[right][0]
            else:
                return True

    def encode(self, word: str) -> list[int]:
        """The tokens of a non-empty word of byte symbols, the last one moved up where the vocabulary has a suffix."""
        longest = [-1] * len(word)
        for end, token in self.finder.iter(word):
            longest[end + 1 - self.size[token]] = token
        out, at, dead, token = [], 0, set(), longest[0]
        while at < len(word):
            while token >= 0:
                end = at + self.size[token]
                if end not in dead:
                    if not out:
                        break
                    pair = (out[-1], token)
                    fits = self.fitting.get(pair)
                    if fits is None:
                        if len(self.fitting) > 100_000:
                            self.fitting.clear()
                        fits = self.fitting[pair] = self.fit(*pair)
                    if fits:
                        break
                token = self.shorter[token]
            if token >= 0:
                out.append(token)
                at = end
                token = longest[at] if at < len(word) else -1
            elif out:
                dead.add(at)
                token = out.pop()
                at -= self.size[token]
            else:
                raise ValueError(f"no tokens for {word!r}")
        return out


class WordEncoder(dict):
    """Encodes and decodes texts with a lower-casing byte-level tokenizers file that drops white space.

    Works as the tokenizers library does: texts are composed (NFC) and
    lower-cased, the file's pattern finds the words, and the strings of special
    tokens give these tokens. As no word holds a space, the dictionary keeps the
    ids of about ``keep`` space-separated parts, half of them in ``earlier``: parts that
    return are taken from there, and the others go when the dictionary is full again.
    """

    def __init__(self, path: str, keep: int = 900_000):
        import regex

        with open(path, encoding="utf-8") as f:
            config = json.load(f)
        model = config["model"]
        self.suffix, self.keep = model["end_of_word_suffix"] or "", keep
        self.earlier: dict[str, bytes] = {}
        self.merges = Merges(model["vocab"], [tuple(m) for m in model["merges"]], self.suffix)
        pattern = config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}")).findall
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.symbols = byte_symbols()
        texts = {i: t for t, i in [*model["vocab"].items(), *self.special.items()]}
        stored = [(texts.get(i, "") + " ").encode() for i in range(max(texts) + 1)]
        self.text = np.frombuffer(b"".join(stored), np.uint8)
        self.lengths = np.array([len(t) for t in stored])
        self.offsets = self.lengths.cumsum() - self.lengths

    def __missing__(self, part: str) -> bytes:
        if (known := self.earlier.pop(part, None)) is not None:
            self[part] = known
            return known
        letters = part.rstrip(".,;:!?")
        if letters != part and letters.lower().isalpha():
            # The pattern parts letters from punctuation.
            self[part] = found = self[letters] + self[part[len(letters) :]]
            return found
        ids: list[int] = []
        for piece in self.cut(part) if "<|" in part else [part]:
            if piece in self.special:
                ids.append(self.special[piece])
                continue
            if not piece.isascii():
                # Lower-casing goes character by character, so a final sigma is an ordinary one.
                piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ")
            for word in self.words(piece.lower()):
                coded = word if word.isascii() and word.isprintable() else "".join(map(self.symbols.__getitem__, word.encode()))
                if self.suffix:
                    coded = coded[:-1] + chr(ord(coded[-1]) + _LAST)
                ids += self.merges.encode(coded)
        self[part] = found = np.array(ids, dtype="<u4").tobytes()
        return found

    def encode(self, text: str) -> np.ndarray:
        if len(self) > self.keep // 2:
            self.earlier = self.copy()
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' own texts with a space between, in UTF-8: each id's bytes are copied from its offset."""
        lengths = self.lengths[ids]
        ends = lengths.cumsum()
        if not len(ids):
            return b""
        source = np.repeat(self.offsets[ids] - ends + lengths, lengths) + np.arange(ends[-1])
        return self.text[source[:-1]].tobytes()


_ENCODERS: dict[str, WordEncoder] = {}


def _coder(tokenizer: str, keep: int = 900_000) -> WordEncoder:
    """The worker's encoder for this file, which remembers about ``keep`` parts from now on."""
    if tokenizer not in _ENCODERS:
        _ENCODERS[tokenizer] = WordEncoder(tokenizer)
    _ENCODERS[tokenizer].keep = keep
    return _ENCODERS[tokenizer]


def encoded_pieces(coder: WordEncoder, texts: Iterable[str]) -> Iterator[pd.DataFrame]:
    """The ids of each text, in order; a piece ends with the text that brings it to ``PIECE`` ids."""
    ids, size = [], 0
    for text in texts:
        ids.append(coder.encode(text).view("<i4"))
        size += len(ids[-1])
        if size >= PIECE:
            yield pd.DataFrame({"ids": ids})
            ids, size = [], 0
    if ids:
        yield pd.DataFrame({"ids": ids})


def encode_documents(docs: DataFrame, tokenizer: str, keep: int = 100_000) -> DataFrame:
    """``[doc_id, ids]``: the token ids of every whole text.

    ``tokenizer`` is a file of the kind that ``WordEncoder`` reads, on a path
    that the workers can open. A null text is empty; an empty one has no ids.
    Repeated rows and null document ids are kept, other columns ignored. Each
    worker remembers the ids of about ``keep`` words, in some 200 bytes each; more
    save time where rare words return.
    """

    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back_memory()
        for rows in batches:
            at = 0
            # Only one text at a time becomes a Python string.
            for piece in encoded_pieces(_coder(tokenizer, keep), (t.as_py() for t in rows.column("text"))):
                ends = piece["ids"].map(len).cumsum()
                ids = pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), pa.array(np.concatenate(piece["ids"].tolist())))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id").slice(at, len(piece)), ids], names=["doc_id", "ids"])
                at += len(piece)

    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return texts.mapInArrow(encode, StructType([texts.schema["doc_id"]]).add("ids", ArrayType(IntegerType())))


def decode_documents(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """``[doc_id, text]`` from ``[doc_id, ids]``; null ids give an empty text."""
    ship_package(tokens.sparkSession)

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            yield pd.Series([_coder(tokenizer).decode(np.asarray(i, dtype=np.int64)).decode() for i in ids], dtype=object)

    ids = F.coalesce("ids", F.array().cast("array<int>"))
    return tokens.select("doc_id", F.pandas_udf(decode, "string")(ids).alias("text"))


def _with_tokens(docs: DataFrame, function, schema: str) -> DataFrame:
    ship_package(docs.sparkSession)
    coded = F.pandas_udf(function, schema)
    return docs.select("doc_id", coded(F.coalesce(F.col("text"), F.lit(""))).alias("tokens"))


def encoding_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``[doc_id, n_tokens, ids_sha256, decoded_sha256]``: digests of every text's ids and of the text decoded from them.

    The ids count as little-endian unsigned 32-bit integers, the decoded text as UTF-8.
    """

    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = _coder(tokenizer)
        for texts in batches:
            rows = []
            for text in texts:
                ids = coder.encode(text)
                decoded = coder.decode(ids)
                rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return _with_tokens(docs, digest, schema).select("doc_id", "tokens.*")
