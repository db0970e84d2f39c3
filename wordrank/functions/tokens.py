"""Tokenizing expressions.

A token is a maximal run of characters other than the five separators
space, tab, line feed, carriage return and form feed. Nothing else splits
tokens: vertical tab, no-break space and other Unicode spaces stay inside
words, and words keep their case and punctuation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: runs of space, TAB, LF, CR and FF. Java's regex engine reads the escapes.
SEPARATOR_PATTERN = r"[ \t\n\r\f]+"

# White-space-like characters that do NOT separate tokens: vertical tab, next line,
# no-break space, ogham space mark, U+2000 to U+200B (en quad .. zero width space),
# line separator, paragraph separator, narrow no-break space, medium mathematical space,
# ideographic space and zero width no-break space (byte order mark).
ODD_SPACE_PATTERN = (
    r"[\u000B\u0085\u00A0\u1680\u2000-\u200B\u2028\u2029\u202F\u205F\u3000\uFEFF]"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens_of(text: str | Column) -> Column:
    """Array of the tokens of ``text`` in order; null text gives null (no tokens).

    Splitting leaves an empty string before a leading separator and after a
    trailing one (and for empty text); those are removed.
    """
    return F.array_remove(F.split(_col(text), SEPARATOR_PATTERN), "")


def token_count(text: str | Column) -> Column:
    """Number of tokens of ``text``; 0 for null, empty or blank text."""
    return F.coalesce(F.size(tokens_of(text)), F.lit(0)).cast("long")


def has_odd_space(word: str | Column) -> Column:
    """True when ``word`` holds a white-space-like character that does not split tokens."""
    return _col(word).rlike(ODD_SPACE_PATTERN)
