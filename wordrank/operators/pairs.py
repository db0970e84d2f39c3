"""Neighbouring words: how often each pair occurs, and how much more often than its words alone suggest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordrank.functions.tokens import tokens_of


def word_pairs(df: DataFrame, col: str = "text") -> DataFrame:
    """``[first, second, cnt, lift]`` per distinct pair of tokens that follow each other within a row.

    ``lift`` is ``cnt`` over the count expected if first and second words were
    drawn independently of each other. Pairs may overlap.
    """
    tokens = df.select(tokens_of(col).alias("first")).where(F.size("first") > 1)
    neighbours = tokens.select("first", F.slice("first", 2, F.size("first")).alias("second"))
    occurrences = neighbours.select(F.inline(F.arrays_zip("first", "second"))).where(F.col("second").isNotNull())
    pairs = occurrences.groupBy("first", "second").agg(F.count(F.lit(1)).alias("cnt"))
    firsts = pairs.groupBy("first").agg(F.sum("cnt").alias("as_first"))
    seconds = pairs.groupBy("second").agg(F.sum("cnt").alias("as_second"))
    # One row.
    total = F.broadcast(pairs.agg(F.sum("cnt").cast("double").alias("total")))
    lift = F.col("cnt") * F.col("total") / (F.col("as_first").cast("double") * F.col("as_second"))
    return (
        pairs.join(firsts, "first").join(seconds, "second").crossJoin(total).select("first", "second", "cnt", lift.alias("lift"))
    )
