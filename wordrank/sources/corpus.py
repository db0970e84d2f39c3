"""Corpus sources.

Text files are read with Spark's line reader, which splits on LF, CR and CRLF,
drops a leading UTF-8 byte order mark, decodes compressed files by their
extension and skips markers and temporary files, whose names start with ``_``
or ``.``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordrank.operators.lines import lines_of_visible_files


def read_text_corpus(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``[text]``: every line of the files at ``path`` (a file, folder or glob); a missing path fails."""
    return spark.read.text(path).withColumnRenamed("value", "text")


def read_corpus_table(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``[line_id, file_id, text]``: rows of visible files from a line table, unchanged, copies kept."""
    return lines_of_visible_files(lines, files).select("line_id", "file_id", "text")
