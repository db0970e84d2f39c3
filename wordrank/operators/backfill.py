"""Recorded counting runs carried out again, all in one job that scans the corpus once.

A run reads the visible files of one folder whose names fit a pattern. Files that
the same inputs take are one group. Lines are counted per group first, and the counts
of a group then go to every input that takes it. Runs with the same input share its counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordrank.functions.paths import file_name, is_visible
from wordrank.operators.frequencies import sum_counts, word_frequencies
from wordrank.operators.ranking import cutoffs_by_k

INPUT = ["folder", "pattern"]


def parent_folder(path: str) -> Column:
    """The path up to its last slash."""
    return F.regexp_replace(path, r"[^/]*\z", "")


def fits(name: str, pattern: str) -> Column:
    """Whether a file name fits a pattern: ``*`` stands for any characters, ``?`` for one; an empty pattern fits all."""
    literal = F.regexp_replace(pattern, r"([\\%_])", r"\\$1")
    like = F.translate(literal, "*?", "%_")
    return (F.col(pattern) == "") | F.like(F.col(name), like)


def input_files(inputs: DataFrame, files: DataFrame) -> DataFrame:
    """``[folder, pattern, file_id]``: the visible files that each input reads."""
    visible = files.where(is_visible("path")).select("file_id", parent_folder("path").alias("folder"), file_name("path").alias("name"))
    return inputs.join(visible, "folder").where(fits("name", "pattern")).select(*INPUT, "file_id")


def file_groups(taken: DataFrame) -> DataFrame:
    """``[file_id, group, inputs]``: files that the same inputs take, named by the lowest of their ids."""
    per_file = taken.groupBy("file_id").agg(F.sort_array(F.collect_list(F.struct(*INPUT))).alias("inputs"))
    groups = per_file.groupBy("inputs").agg(F.min("file_id").alias("group"))
    return per_file.join(groups, "inputs").select("file_id", "group", "inputs")


def backfill(runs: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """``[run_id, word, cnt]`` of every ``count`` and ``top_words`` run, each over its own input.

    ``count`` keeps every word, ``top_words`` the ``k`` most frequent with ties: 100 where ``k``
    is null, and nothing where it is below 1.
    """
    k = F.when(F.col("job") == "top_words", F.coalesce("k", F.lit(100)))
    asked = runs.where(F.col("job").isin("count", "top_words")).select(
        "run_id", parent_folder("input_path").alias("folder"), file_name("input_path").alias("pattern"), k.alias("k")
    ).where("k is null or k >= 1")
    grouped = file_groups(input_files(asked.select(*INPUT).distinct(), files))
    per_group = word_frequencies(lines.join(grouped.select("file_id", "group"), "file_id"), by=["group"])
    takers = grouped.where("file_id = group").select("group", F.inline("inputs"))
    counts = sum_counts(per_group.join(takers, "group"), by=INPUT)
    cuts = cutoffs_by_k(counts, asked.where("k is not null").select(*INPUT, "k").distinct(), INPUT)
    limits = asked.join(cuts, [*INPUT, "k"], "left").select("run_id", *INPUT, F.coalesce("threshold", F.lit(0)).alias("threshold"))
    return counts.join(limits, INPUT).where("cnt >= threshold").select("run_id", "word", "cnt")
