"""Parsing of two-field count lines.

Count tables are stored as text lines with two fields, either word first
(``word<TAB>count``) or count first (``count<TAB>word``). The separator is
chosen per line: TAB when the line holds one, otherwise comma. There is no
quoting. Trailing empty fields are dropped before splitting, fields after
the second are ignored, the word is kept exactly as written and the count is
trimmed of white space and must be an optionally signed run of ASCII digits
that fits a 64-bit integer.

A bad line gets a reason: ``fields`` when fewer than two fields remain,
``count`` when the count field is not a valid integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELDS_ERROR = "fields"
COUNT_ERROR = "count"

# Characters trimmed around a count: ASCII control characters and space, plus
# every character Java treats as white space.
_TRIM = r"[\x00-\x20\p{javaWhitespace}]"
_TRIM_PATTERN = rf"\A{_TRIM}+|{_TRIM}+\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def _fields(line: Column) -> Column:
    tab = line.contains("\t")
    kept = F.when(tab, F.regexp_replace(line, r"\t+\z", "")).otherwise(
        F.regexp_replace(line, r",+\z", "")
    )
    return F.when(tab, F.split(kept, "\t")).otherwise(F.split(kept, ","))


def parse_count(field: Column) -> Column:
    """BIGINT value of a count field, or null when it is not a valid integer."""
    trimmed = F.regexp_replace(field, _TRIM_PATTERN, "")
    return F.when(trimmed.rlike(_INTEGER_PATTERN), trimmed.try_cast("long"))


def parse_line(line: str | Column, count_first: bool) -> Column:
    """Struct ``(word, cnt, error)`` for one count line.

    For a good line ``error`` is null; for a bad one ``word`` and ``cnt`` are null.
    """
    line = F.col(line) if isinstance(line, str) else line
    parts = _fields(line)
    enough = F.size(parts) >= 2
    word_field = F.get(parts, 1 if count_first else 0)
    cnt = parse_count(F.get(parts, 0 if count_first else 1))
    error = F.when(~enough, F.lit(FIELDS_ERROR)).when(cnt.isNull(), F.lit(COUNT_ERROR))
    good = error.isNull()
    return F.struct(
        F.when(good, word_field).alias("word"),
        F.when(good, cnt).alias("cnt"),
        error.alias("error"),
    )
