"""Profiles of a corpus: summary, per-file statistics, spectrum, histogram and odd tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordrank.functions.tokens import has_odd_space, token_count
from wordrank.operators.frequencies import tokenize, word_frequencies
from wordrank.operators.ranking import count_spectrum


def corpus_summary(lines: DataFrame) -> DataFrame:
    """One row: rows, distinct line ids, tokens, distinct words, null lines and blank lines."""
    n = token_count("text")
    per_line = lines.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("line_id").alias("distinct_lines"),
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("tokens"),
        F.count(F.when(F.col("text").isNull(), 1)).alias("null_lines"),
        F.count(F.when(F.col("text").isNotNull() & (n == 0), 1)).alias("blank_lines"),
    )
    vocabulary = word_frequencies(lines).agg(F.count(F.lit(1)).alias("distinct_words"))
    return per_line.select(
        "rows", "distinct_lines", "tokens", vocabulary.scalar().alias("distinct_words"), "null_lines", "blank_lines"
    )


def count_of_counts(counts: DataFrame) -> DataFrame:
    """``[cnt, words]``: the frequency spectrum of a count table."""
    return count_spectrum(counts)


def file_stats(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per file of ``files``: lines, null lines, tokens and distinct words over its rows."""
    per_file = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("text").isNull(), 1)).alias("null_lines"),
        F.coalesce(F.sum(token_count("text")), F.lit(0)).cast("long").alias("tokens"),
    )
    vocab = (
        word_frequencies(lines, by=["file_id"]).groupBy("file_id").agg(F.count(F.lit(1)).alias("distinct_words"))
    )
    return (
        files.select("file_id", "path")
        .join(per_file, "file_id", "left")
        .join(vocab, "file_id", "left")
        .select(
            "file_id",
            "path",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("lines", "null_lines", "tokens", "distinct_words")],
        )
    )


def tokens_per_line_histogram(lines: DataFrame) -> DataFrame:
    """``[bucket, lines, tokens]``: lines by token count in decades (0, 1, 10, 100, ...)."""
    n = token_count("text")
    bucket = F.when(n == 0, F.lit(0)).otherwise(F.pow(F.lit(10), F.length(n.cast("string")) - 1)).cast("long")
    return (
        lines.select(n.alias("n"), bucket.alias("bucket"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("n").cast("long").alias("tokens"))
    )


def odd_space_tokens(lines: DataFrame, col: str = "text") -> DataFrame:
    """``[word, cnt]`` for words holding a white-space-like character that does not split tokens."""
    return (
        tokenize(lines, col)
        .where(has_odd_space("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def word_file_frequency(lines: DataFrame) -> DataFrame:
    """``[word, files, cnt]``: in how many files each word occurs and how often in total."""
    per_file = word_frequencies(lines, by=["file_id"])
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"), F.sum("cnt").cast("long").alias("cnt"))
