"""Words that are typical of a group of texts compared with all others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keywords(counts: DataFrame, group: str, k: int = 100) -> DataFrame:
    """``[group, word, cnt, other_cnt, score]``: each group's ``k`` words of highest log-likelihood, ties kept.

    ``counts`` holds ``[group, word, cnt]``. Only words that are more frequent in
    the group than in all texts together take part. Spark keeps the best ``k``
    of each task before it brings a group together.
    """
    # One row per group.
    sizes = counts.groupBy(F.col(group).alias("in_group")).agg(F.sum("cnt").alias("size"))
    total = sizes.agg(F.sum("size").alias("total"))
    in_all = counts.groupBy("word").agg(F.sum("cnt").alias("in_all"))
    a, both, size, total_size = (F.col(c).cast("double") for c in ("cnt", "in_all", "size", "total"))
    b, others = both - a, total_size - size
    expected, other_expected = size * both / total_size, others * both / total_size
    score = 2 * (a * F.ln(a / expected) + F.when(b > 0, b * F.ln(b / other_expected)).otherwise(0.0))
    scored = (
        counts.join(in_all, "word")
        .join(sizes, F.col(group).eqNullSafe(F.col("in_group")))
        .crossJoin(F.broadcast(total))
        .where(a > expected)
        .select(group, "word", "cnt", (F.col("in_all") - F.col("cnt")).alias("other_cnt"), score.alias("score"))
    )
    place = F.rank().over(Window.partitionBy(group).orderBy(F.desc("score")))
    return scored.withColumn("place", place).where(F.col("place") <= k).drop("place")
