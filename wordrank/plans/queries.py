"""Batch queries over the word-frequency workload's tables.

Each query takes a session and the folder holding the tables (Parquet files
named after them: ``corpus_lines``, ``corpus_files``, ``runs``, ``freq_lines``,
``ranked_lines``, ``word_tallies``, ``word_totals``) and returns a DataFrame.
Queries that stand for a job write that job's output first, into a fresh
folder below the cluster's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordrank.functions.paths import is_visible
from wordrank.operators import lines as line_ops, pairs, profile, ranking, timeline, totals
from wordrank.operators.frequencies import tokenize, word_frequencies as count_words
from wordrank.operators.grouped import word_frequencies_by_file_attribute
from wordrank.operators.keywords import keywords
from wordrank.operators.backfill import backfill
from wordrank.plans import jobs, rerun
from wordrank.plans.totals_store import TotalsStore
from wordrank.sources.count_files import read_ranked_counts, read_word_counts
from wordrank.sources.corpus import read_corpus_table
from wordrank.tables import load, new_work_dir


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "corpus_lines")


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "corpus_files")


def _corpus_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_words(_lines(spark, tables_dir))


# Corpus counts and rankings.


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token occurrence of every line: ``[line_id, pos, word]``."""
    return tokenize(_lines(spark, tables_dir), keep=["line_id"], position=True).select("line_id", "pos", "word")


def word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each distinct word over all lines: ``[word, cnt]``."""
    return _corpus_counts(spark, tables_dir)


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 100 words with ties over all lines, ``[cnt, word]`` by descending count."""
    return ranking.top_words(_lines(spark, tables_dir), "text", 100)


def top_words_large_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10000 words with ties, ``[cnt, word]`` by descending count."""
    return ranking.top_words(_lines(spark, tables_dir), "text", 10_000)


def filter_min_count(spark: SparkSession, tables_dir: str, threshold: int = 50) -> DataFrame:
    """Words counted at least ``threshold`` times: ``[word, cnt]``."""
    return ranking.filter_min_count(_corpus_counts(spark, tables_dir), threshold)


def sort_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole frequency table, ``[cnt, word]`` by descending count, then word."""
    return ranking.sort_by_count(_corpus_counts(spark, tables_dir))


def kth_count(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The top-words cutoff: the count on the k-th row, ``[threshold]``."""
    return ranking.kth_count(_corpus_counts(spark, tables_dir), k, occurrences=True)


def word_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word with its count and competition rank: ``[word, cnt, rank]``."""
    return ranking.word_rank(_corpus_counts(spark, tables_dir))


def count_of_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The frequency spectrum ``[cnt, words]``."""
    return profile.count_of_counts(_corpus_counts(spark, tables_dir))


def top_words_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 100 with ties and their token shares: ``[word, cnt, share, cum_share]``."""
    return ranking.coverage(_corpus_counts(spark, tables_dir), 100)


def cutoff_by_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cutoff and kept words for k = 1, 10, 100, 1000, 10000: ``[k, threshold, rows]``."""
    return ranking.cutoff_table(_corpus_counts(spark, tables_dir))


def corpus_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile of the corpus."""
    return profile.corpus_summary(_lines(spark, tables_dir))


def tokens_per_line_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and tokens per decade of tokens per line."""
    return profile.tokens_per_line_histogram(_lines(spark, tables_dir))


def odd_space_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words holding white-space-like characters that do not split tokens, with counts."""
    return profile.odd_space_tokens(_lines(spark, tables_dir))


# Delivered lines.


def read_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of visible files: ``[line_id, file_id, text]``."""
    return read_corpus_table(_lines(spark, tables_dir), _files(spark, tables_dir))


def dedupe_corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the first delivery of each line as a Parquet table and returns it."""
    out = new_work_dir(spark, "dedupe_corpus_lines")
    line_ops.first_deliveries(_lines(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered more than one hour after they were written."""
    return line_ops.late_lines(_lines(spark, tables_dir))


def word_frequencies_distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts with each line counted once: ``[word, cnt]``."""
    return count_words(line_ops.one_copy_per_line(_lines(spark, tables_dir)))


def top_words_distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 100 with ties, each line counted once: ``[cnt, word]``."""
    return ranking.top_words(line_ops.one_copy_per_line(_lines(spark, tables_dir)), "text", 100)


# Sketches and samples.


# Per file, language, source and day.


def word_frequencies_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``[file_id, word, cnt]``."""
    return count_words(_lines(spark, tables_dir), by=["file_id"])


def word_frequencies_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``[lang, word, cnt]``; unknown files and files without a language form the null group."""
    return word_frequencies_by_file_attribute(_lines(spark, tables_dir), _files(spark, tables_dir), "lang", True)


def word_frequencies_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``[source, word, cnt]`` over lines of known files."""
    return word_frequencies_by_file_attribute(_lines(spark, tables_dir), _files(spark, tables_dir), "source", False)


def word_frequencies_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``[day, word, cnt]`` per UTC day of writing."""
    return timeline.word_frequencies_by_day(_lines(spark, tables_dir)).select("day", "word", "cnt")


def top_words_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's top 10 words with ties: ``[file_id, word, cnt]``."""
    counts = count_words(_lines(spark, tables_dir), by=["file_id"])
    return ranking.top_k_with_ties(counts, 10, by=["file_id"])


def top_words_per_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's top 100 words with ties: ``[lang, word, cnt]``."""
    return ranking.top_k_with_ties(word_frequencies_by_lang(spark, tables_dir), 100, by=["lang"])


def top_words_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's top 100 words with ties: ``[source, word, cnt]``."""
    return ranking.top_k_with_ties(word_frequencies_by_source(spark, tables_dir), 100, by=["source"])


def top_words_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each UTC day's top 20 words with ties: ``[day, word, cnt]``."""
    return ranking.top_k_with_ties(word_frequencies_by_day(spark, tables_dir), 20, by=["day"])


def top_words_by_file_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's top 10 words with ties and their share of its tokens: ``[file_id, word, cnt, share]``."""
    counts = count_words(_lines(spark, tables_dir), by=["file_id"])
    tokens = counts.groupBy("file_id").agg(F.sum("cnt").alias("tokens"))
    top = ranking.top_k_with_ties(counts, 10, by=["file_id"])
    return top.join(tokens, top["file_id"].eqNullSafe(tokens["file_id"])).select(
        top["file_id"], "word", "cnt", (F.col("cnt") / F.col("tokens")).alias("share")
    )


def word_file_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``[word, files, cnt]``."""
    return profile.word_file_frequency(_lines(spark, tables_dir))


def file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``[file_id, path, lines, null_lines, tokens, distinct_words]`` per file."""
    return profile.file_stats(_lines(spark, tables_dir), _files(spark, tables_dir))


def daily_word_count_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``[word, day, cnt, prev_cnt, change]``."""
    return timeline.daily_change(word_frequencies_by_day(spark, tables_dir))


def vocabulary_growth_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``[day, new_words, distinct_words, tokens]`` per UTC day of arrival."""
    return timeline.vocabulary_growth(_lines(spark, tables_dir))


def cumulative_top_words_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day by day top 10 words with ties over all lines arrived so far: ``[day, word, cnt]``."""
    return timeline.cumulative_top_words_by_day(_lines(spark, tables_dir), 10)


# Partial counts and totals.


def sum_tallies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All tally rows with a word, added up per exact word: ``[word, cnt]``."""
    return jobs.merged_tallies(load(spark, tables_dir, "word_tallies"))


def top_k_with_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 100 with ties of the merged tallies: ``[word, cnt]``."""
    return ranking.top_k_with_ties(sum_tallies(spark, tables_dir), 100)


def run_tally_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reporting run: tallies, words, null words and net count."""
    return totals.run_tally_summary(load(spark, tables_dir, "word_tallies"), load(spark, tables_dir, "runs"))


def upsert_word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges the tallies into a versioned copy of the totals table and returns the new totals."""
    store = TotalsStore(spark, new_work_dir(spark, "word_totals"))
    store.initialize(load(spark, tables_dir, "word_totals"))
    store.apply(load(spark, tables_dir, "word_tallies"))
    return store.totals()


def word_totals_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words whose stored total differs from a fresh count of the corpus."""
    return totals.totals_drift(load(spark, tables_dir, "word_totals"), _corpus_counts(spark, tables_dir))


def cumulative_totals_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run by run replay of the tallies over the totals; top 10 with ties after each run."""
    return totals.cumulative_totals_by_run(
        load(spark, tables_dir, "word_totals"), load(spark, tables_dir, "word_tallies"), load(spark, tables_dir, "runs")
    )


# Count files of earlier runs.


def word_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbouring words with their count and lift: ``[first, second, cnt, lift]``."""
    return pairs.word_pairs(_lines(spark, tables_dir))


def source_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 words most typical of each source collection: ``[source, word, cnt, other_cnt, score]``."""
    return keywords(word_frequencies_by_source(spark, tables_dir), "source", 100)


def merge_count_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good word-first lines merged per word, ``[word, cnt, lines]``; bad lines quarantined."""
    work = new_work_dir(spark, "merge_count_files")
    return jobs.merge_count_lines(load(spark, tables_dir, "freq_lines"), f"{work}/quarantine")


def top_words_from_count_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 100 with ties of the merged count files, ``[cnt, word]``; bad lines quarantined."""
    work = new_work_dir(spark, "top_words_from_count_files")
    return jobs.top_words_from_count_lines(load(spark, tables_dir, "freq_lines"), f"{work}/quarantine")


def overflow_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words whose merged count leaves the 32-bit range."""
    return jobs.overflow_words(load(spark, tables_dir, "freq_lines"))


# The program's jobs, writing their outputs.


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the counting job over the visible files and returns the counts that it stored: ``[word, cnt]``."""
    work = new_work_dir(spark, "word_count_job")
    return jobs.word_count_job(_lines(spark, tables_dir), _files(spark, tables_dir), f"{work}/out", f"{work}/counts")


def top_words_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the whole program over the visible files and returns its output loaded back, ``[cnt, word]`` in order."""
    out = new_work_dir(spark, "top_words_run")
    jobs.top_words_job(_lines(spark, tables_dir), _files(spark, tables_dir), out)
    return ranking.sort_by_count(read_ranked_counts(spark, out))


def word_count_job_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops the counting job half way, runs it again over the same folder and returns its output: ``[word, cnt]``.

    Fails unless the lines are those of a run that nothing disturbed.
    """
    return rerun.rerun_word_count(spark, tables_dir)


def backfill_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded counting and top-words run carried out again over its own input: ``[run_id, word, cnt]``."""
    return backfill(load(spark, tables_dir, "runs"), _files(spark, tables_dir), _lines(spark, tables_dir))


def sort_by_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the sorting job over the word-first lines; fails naming a bad line if there is one."""
    out = new_work_dir(spark, "sort_by_count_job")
    return jobs.sort_job(load(spark, tables_dir, "freq_lines"), out)


def filter_top_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the filtering job over the count-first lines; fails naming a bad line if there is one."""
    out = new_work_dir(spark, "filter_top_job")
    return jobs.filter_job(load(spark, tables_dir, "ranked_lines"), out)


def _lay_out(lines: DataFrame, folder: str) -> None:
    """The lines of visible files as text files below ``folder``, one subfolder a file."""
    rows = lines.where(is_visible("file_name")).select("file_name", "line_no", "line")
    rows.sortWithinPartitions("file_name", "line_no").drop("line_no").write.partitionBy("file_name").text(folder)


def sort_count_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the sorting job from one folder of text files to another: ``[cnt, word]`` in order."""
    work = new_work_dir(spark, "sort_count_folder")
    _lay_out(load(spark, tables_dir, "count_folder"), f"{work}/in")
    return jobs.sort_folder(spark, f"{work}/in", f"{work}/out")


def filter_ranked_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the filtering job from one folder of text files to another: ``[cnt, word]`` in order."""
    work = new_work_dir(spark, "filter_ranked_folder")
    _lay_out(load(spark, tables_dir, "ranked_folder"), f"{work}/in")
    return jobs.filter_folder(spark, f"{work}/in", f"{work}/out")


def rank_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tolerant sort job: good word-first lines ranked, ``[line_id, cnt, word]``; bad lines quarantined."""
    work = new_work_dir(spark, "rank_count_lines")
    return jobs.rank_lines_job(load(spark, tables_dir, "freq_lines"), f"{work}/out", f"{work}/quarantine")


def filter_ranked_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tolerant filter job: good count-first lines at or above the 100th, ``[line_id, cnt, word]``."""
    work = new_work_dir(spark, "filter_ranked_lines")
    return jobs.filter_lines_job(load(spark, tables_dir, "ranked_lines"), f"{work}/out", f"{work}/quarantine")
