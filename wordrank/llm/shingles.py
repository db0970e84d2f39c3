"""Word shingles as 64-bit numbers, and bounded bitmaps to find rows worth sending.

Words are runs of letters and digits, compared in lower case. Characters outside
ASCII all count as letters. Words can have any length.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordrank.llm.workers import columns

SHINGLE = 5
_MIX = [np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit number for each 64-bit number."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[1]
    x = (x ^ (x >> np.uint64(27))) * _MIX[2]
    return x ^ (x >> np.uint64(31))


# Bytes that belong to words in UTF-8: letters and digits, and all of other scripts.
_IN_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
# Texts are hashed in pieces of about this many bytes. Powers of an odd number, and those of its inverse.
_PIECE = 1 << 16
_POWER = np.cumprod(np.full(2 * _PIECE, _MIX[0]))
_INVERSE = np.cumprod(np.full(2 * _PIECE, np.uint64(pow(int(_MIX[0]), -1, 1 << 64))))


def word_numbers(text: str) -> np.ndarray:
    """A 64-bit number for each word of ``text``."""
    return run_numbers(np.frombuffer(text.lower().encode(), np.uint8), _IN_WORD)


def run_numbers(raw: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """A 64-bit number for each run of bytes that ``inside`` marks: the bytes, each with a random factor, as a polynomial.

    The polynomial runs over the whole piece, so a word's own is the difference
    between its ends, moved back to the first power.
    """
    found = []
    while len(raw):
        end = len(raw)
        if end > 2 * _PIECE:
            breaks = np.flatnonzero(~inside[raw[_PIECE : 2 * _PIECE]])
            before = np.flatnonzero(~inside[raw[:_PIECE]])
            if len(breaks):
                end = _PIECE + int(breaks[0])
            elif len(before):
                end = int(before[-1]) + 1
            else:
                number, end = _first_run(raw, inside)
                found.append(np.array([number], np.uint64))
                raw = raw[end:]
                continue
        piece, raw = raw[:end], raw[end:]
        edges = np.flatnonzero(np.diff(inside[piece], prepend=False, append=False))
        total = np.zeros(end + 1, np.uint64)
        np.cumsum(_BYTE[piece] * _POWER[:end], out=total[1:])
        found.append((total[edges[1::2]] - total[edges[::2]]) * _INVERSE[edges[::2]])
    return mix(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def _first_run(raw: np.ndarray, inside: np.ndarray) -> tuple[int, int]:
    """The polynomial of a long run at the start of ``raw``, added up piece by piece, and where the run ends."""
    total, factor, end = 0, int(_INVERSE[0]), 0
    while end < len(raw):
        piece = raw[end : end + _PIECE]
        breaks = np.flatnonzero(~inside[piece])
        size = int(breaks[0]) if len(breaks) else len(piece)
        total += factor * int((_BYTE[piece[:size]] * _POWER[:size]).sum())
        factor = factor * int(_POWER[_PIECE - 1]) % (1 << 64)
        end += size
        if len(breaks):
            break
    return total % (1 << 64), end


def shingles(words: np.ndarray, length: int = SHINGLE) -> np.ndarray:
    """The number of every ``length`` words in a row; fewer words make no shingle."""
    count = len(words) - length + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    total = words[:count].copy()
    for k in range(1, length):
        total = total * _MIX[0] + words[k : k + count]
    return mix(total)


def bitmap(numbers: DataFrame, column: str, bits: int = 24) -> np.ndarray:
    """One bit for the lowest ``bits`` bits of each value, as 64-bit words.

    Spark joins the bits; at most ``2 ** bits / 8`` bytes reach the driver,
    whatever the table's size. A larger table only lets more other values pass.
    """
    low = F.col(column).bitwiseAND((1 << bits) - 1)
    word, value = columns(
        numbers.groupBy(F.shiftright(low, 6).alias("word")).agg(
            F.bit_or(F.expr(f"shiftleft(1L, cast({column} & 63 as int))")).alias("set")
        )
    )
    found = np.zeros(1 << (bits - 6), np.uint64)
    found[word] = value.view(np.uint64)
    return found


def in_bitmap(found: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    low = numbers & np.uint64(len(found) * 64 - 1)
    return (found[low >> np.uint64(6)] >> (low & np.uint64(63))) & np.uint64(1) == 1
