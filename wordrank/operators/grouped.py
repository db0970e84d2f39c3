"""Word counts grouped by an attribute of the file a line comes from (language, source, ...)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wordrank.operators.frequencies import word_frequencies


def word_frequencies_by_file_attribute(lines: DataFrame, files: DataFrame, attr: str, keep_unmatched: bool) -> DataFrame:
    """``[attr, word, cnt]``: word counts per value of a file attribute.

    With ``keep_unmatched`` lines whose file is unknown fall into the null
    group; otherwise they are dropped. Each line gets its value before the words
    are counted, so a task holds one row per word and value, however many files
    it reads. Adaptive execution splits the share of a very large file.
    """
    known = lines.select("file_id", "text").join(files.select("file_id", attr), "file_id", "left" if keep_unmatched else "inner")
    return word_frequencies(known, by=[attr])
