"""The program's three jobs over tables, two of them also from files to files, and their tolerant variants.

Each job writes its result as text lines into an output folder it replaces.
Strict jobs look for a bad input line first and fail naming it, so a failed
run writes nothing. Tolerant jobs set bad lines aside in a quarantine folder
(``line_id``, ``run_id``, ``line``, ``reason``) and go on with the good ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordrank.operators.frequencies import exact_sum, sum_counts, word_frequencies
from wordrank.operators.lines import lines_of_visible_files
from wordrank.operators.ranking import sort_by_count, top_k_with_ties, top_words
from wordrank.operators.validation import parse_lines
from wordrank.sources.output_guard import check_output, check_table_output
from wordrank.sources.writers import write_counts
from wordrank.tables import new_work_dir


_KEEP = ("line_id", "run_id", "line")


def fail_on_bad_line(parsed: DataFrame) -> None:
    """Raise naming one bad line, if ``parsed`` has any; reads no further than the first one found."""
    found = parsed.where(F.col("error").isNotNull()).drop("word", "cnt").first()
    if found:
        place = f", line_id {found['line_id']}" if "line_id" in parsed.columns else ""
        raise ValueError(f"bad count line ({found['error']}){place}: '{found['line']}'")


def split_lines(lines: DataFrame, count_first: bool, quarantine_path: str) -> DataFrame:
    """The good lines, ``[line_id, word, cnt]``; the bad ones go to ``quarantine_path`` with their run and reason.

    Each line is parsed once, into the cluster's shared folder. ``quarantine_path`` is replaced, as a Parquet table.
    """
    check_table_output(quarantine_path, lines)
    path = new_work_dir(lines.sparkSession, "parsed_lines")
    parsed = parse_lines(lines, count_first, keep=_KEEP)
    parsed.withColumn("line", F.when(F.col("error").isNotNull(), F.col("line"))).write.parquet(path)
    parsed = lines.sparkSession.read.parquet(path)
    bad = parsed.where(F.col("error").isNotNull()).select("line_id", "run_id", "line", F.col("error").alias("reason"))
    bad.write.mode("overwrite").parquet(quarantine_path)
    return parsed.where(F.col("error").isNull()).select("line_id", "word", "cnt")


def word_count_job(lines: DataFrame, files: DataFrame, output: str, table: str, part_files: int | None = None) -> DataFrame:
    """First job: count every token of the visible files' lines and write ``word<TAB>count`` lines.

    The counts are stored once as Parquet at ``table`` and returned from there.
    ``part_files`` sets the number of text files; by default it follows the size of the counts.
    """
    check_table_output(output, lines, files)
    check_table_output(table, lines, files)
    word_frequencies(lines_of_visible_files(lines, files)).write.mode("overwrite").parquet(table)
    counts = lines.sparkSession.read.parquet(table)
    write_counts(counts.repartition(part_files) if part_files else counts, output, count_first=False)
    return counts


def top_words_job(lines: DataFrame, files: DataFrame, output: str, k: int = 100) -> None:
    """The whole program over a line table: visible files' top k words with ties as ``count<TAB>word`` lines."""
    check_table_output(output, lines, files)
    write_counts(top_words(lines_of_visible_files(lines, files), "text", k), output, count_first=True)


def sort_job(freq_lines: DataFrame, output: str) -> DataFrame:
    """Second job: word-first lines to ``count<TAB>word`` lines by descending count; any bad line fails it."""
    check_table_output(output, freq_lines)
    parsed = parse_lines(freq_lines, count_first=False, keep=_KEEP)
    fail_on_bad_line(parsed)
    ranked = sort_by_count(parsed)
    write_counts(ranked, output, count_first=True)
    return ranked


def filter_job(ranked_lines: DataFrame, output: str, k: int = 100) -> DataFrame:
    """Third job: count-first lines at or above the count on the k-th row; any bad line fails it."""
    check_table_output(output, ranked_lines)
    parsed = parse_lines(ranked_lines, count_first=True, keep=_KEEP)
    fail_on_bad_line(parsed)
    kept = sort_by_count(top_k_with_ties(parsed, k))
    write_counts(kept, output, count_first=True)
    return kept


def _strict_folder(spark: SparkSession, input_path: str, output: str, count_first: bool) -> DataFrame:
    """The parsed lines of the text files at ``input_path``, all good, for a job that replaces ``output``."""
    lines = spark.read.text(input_path).withColumnRenamed("value", "line")
    check_output(spark, input_path, output)
    parsed = parse_lines(lines, count_first, keep=("line",))
    fail_on_bad_line(parsed)
    return parsed


def sort_folder(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Second job from files to files: word-first lines to ``count<TAB>word`` lines by descending count.

    A missing input, an output folder that is or holds the input, and a bad line
    fail the job before it touches ``output``.
    """
    ranked = sort_by_count(_strict_folder(spark, input_path, output, count_first=False))
    write_counts(ranked, output, count_first=True)
    return ranked


def filter_folder(spark: SparkSession, input_path: str, output: str, k: int = 100) -> DataFrame:
    """Third job from files to files: count-first lines at or above the count on the k-th row; fails as ``sort_folder``."""
    kept = sort_by_count(top_k_with_ties(_strict_folder(spark, input_path, output, count_first=True), k))
    write_counts(kept, output, count_first=True)
    return kept


def rank_lines_job(freq_lines: DataFrame, output: str, quarantine_path: str) -> DataFrame:
    """Tolerant second job: good word-first lines ranked by count, then word, then line id."""
    check_table_output(output, freq_lines)
    good = split_lines(freq_lines, count_first=False, quarantine_path=quarantine_path)
    ranked = good.select("line_id", "cnt", "word").orderBy(F.desc("cnt"), F.asc("word"), F.asc("line_id"))
    write_counts(ranked, output, count_first=True)
    return ranked


def filter_lines_job(ranked_lines: DataFrame, output: str, quarantine_path: str, k: int = 100) -> DataFrame:
    """Tolerant third job: good count-first lines whose count reaches the k-th good line's count."""
    check_table_output(output, ranked_lines)
    good = split_lines(ranked_lines, count_first=True, quarantine_path=quarantine_path).select("line_id", "cnt", "word")
    kept = top_k_with_ties(good, k).orderBy(F.desc("cnt"), F.asc("word"), F.asc("line_id"))
    write_counts(kept, output, count_first=True)
    return kept


def merge_count_lines(freq_lines: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """``[word, cnt, lines]``: good word-first lines of all runs merged per exact word."""
    if quarantine_path is None:
        good = parse_lines(freq_lines, count_first=False).where(F.col("error").isNull())
    else:
        good = split_lines(freq_lines, count_first=False, quarantine_path=quarantine_path)
    return good.groupBy("word").agg(exact_sum("cnt").alias("cnt"), F.count(F.lit(1)).alias("lines"))


def top_words_from_count_lines(freq_lines: DataFrame, quarantine_path: str | None = None, k: int = 100) -> DataFrame:
    """``[cnt, word]``: top k with ties of the merged good word-first lines, by descending count."""
    merged = merge_count_lines(freq_lines, quarantine_path).select("word", "cnt")
    return sort_by_count(top_k_with_ties(merged, k))


def overflow_words(freq_lines: DataFrame) -> DataFrame:
    """``[word, cnt, max_line_cnt]``: words whose merged count leaves the 32-bit integer range."""
    good = parse_lines(freq_lines, count_first=False).where(F.col("error").isNull())
    merged = good.groupBy("word").agg(exact_sum("cnt").alias("cnt"), F.max("cnt").alias("max_line_cnt"))
    return merged.where((F.col("cnt") > 2_147_483_647) | (F.col("cnt") < -2_147_483_648))


def merged_tallies(tallies: DataFrame) -> DataFrame:
    """``[word, cnt]``: every tally row with a word added up per exact word."""
    return sum_counts(tallies.select("word", "cnt"))
