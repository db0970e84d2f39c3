"""Word-frequency analytics on Spark.

Count the tokens of large text corpora, rank them, keep the most frequent
words with ties, and load, merge and write the resulting frequency tables.
Every operator is a lazy ``DataFrame -> DataFrame`` function built from
Spark's built-in expressions, so Catalyst plans and distributes the work.
"""

from wordrank.functions.tokens import SEPARATOR_PATTERN, tokens_of
from wordrank.operators.frequencies import sum_counts, tokenize, word_frequencies
from wordrank.operators.ranking import (
    filter_min_count,
    kth_count,
    sort_by_count,
    top_k_with_ties,
    top_words,
)

__all__ = [
    "SEPARATOR_PATTERN",
    "tokens_of",
    "tokenize",
    "word_frequencies",
    "sum_counts",
    "filter_min_count",
    "kth_count",
    "sort_by_count",
    "top_k_with_ties",
    "top_words",
]
