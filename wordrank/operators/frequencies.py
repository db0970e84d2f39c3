"""Tokenizing and counting.

Counting is a hash aggregation with a partial (map-side) step, so every task
ships one row per distinct word it saw instead of one row per occurrence, and a
hot word such as ``the`` never concentrates its occurrences in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordrank.functions.tokens import tokens_of


def tokenize(df: DataFrame, col: str = "text", keep: Sequence[str] = (), position: bool = False) -> DataFrame:
    """One row per token occurrence of ``col``: the ``keep`` columns and ``word``.

    With ``position`` a 0-based ``pos`` column gives the token's index within its row.
    Null, empty and blank text yield no rows.
    """
    cols = [F.col(c) for c in keep]
    if position:
        return df.select(*cols, F.posexplode(tokens_of(col)).alias("pos", "word")).withColumn(
            "pos", F.col("pos").cast("int")
        )
    return df.select(*cols, F.explode(tokens_of(col)).alias("word"))


def word_frequencies(df: DataFrame, col: str = "text", by: Sequence[str] = ()) -> DataFrame:
    """``[*by, word, cnt]``: the number of occurrences of each distinct word, per ``by`` group."""
    return tokenize(df, col, keep=by).groupBy(*by, "word").agg(F.count(F.lit(1)).alias("cnt"))


def exact_sum(cnt: str) -> Column:
    """The 64-bit sum of a column of counts. Only the whole sum must fit, not those on the way to it."""
    return F.sum(F.col(cnt).cast("decimal(38,0)")).cast("long")


def sum_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``[*by, word, cnt]``: partial counts ``(word, cnt)`` added up per exact word.

    Rows with a null word are dropped; the empty string is a word. Sums are 64-bit.
    """
    return (
        df.where(F.col("word").isNotNull())
        .groupBy(*by, "word")
        .agg(exact_sum("cnt").alias("cnt"))
    )
