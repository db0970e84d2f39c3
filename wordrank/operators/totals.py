"""Running word totals: merging partial counts, replaying them run by run, and drift checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordrank.operators.frequencies import exact_sum, sum_counts
from wordrank.operators.timeline import running_top_k


def distinct_tallies(tallies: DataFrame) -> DataFrame:
    """One row per ``tally_id``: a retried write delivers the same tally again."""
    return tallies.dropDuplicates(["tally_id"])


def tally_deltas(tallies: DataFrame) -> DataFrame:
    """``[word, delta, last_tallied_at]`` over distinct tallies with a non-null word."""
    return (
        distinct_tallies(tallies)
        .where(F.col("word").isNotNull())
        .groupBy("word")
        .agg(exact_sum("cnt").alias("delta"), F.max("tallied_at").alias("last_tallied_at"))
    )


def upsert_totals(totals: DataFrame, tallies: DataFrame) -> DataFrame:
    """``[word, cnt, updated_at]``: totals plus the distinct tallies; new words are inserted."""
    deltas = tally_deltas(tallies)
    merged = totals.select("word", "cnt", "updated_at").join(deltas, "word", "full")
    return merged.select(
        "word",
        (F.coalesce(F.col("cnt"), F.lit(0)) + F.coalesce(F.col("delta"), F.lit(0))).cast("long").alias("cnt"),
        F.coalesce(F.col("last_tallied_at"), F.col("updated_at")).alias("updated_at"),
    )


def totals_drift(totals: DataFrame, corpus_counts: DataFrame) -> DataFrame:
    """``[word, total_cnt, corpus_cnt, diff]`` for words whose stored total differs from a fresh count."""
    both = totals.select("word", F.col("cnt").alias("total_cnt")).join(
        corpus_counts.select("word", F.col("cnt").alias("corpus_cnt")), "word", "full"
    )
    total = F.coalesce(F.col("total_cnt"), F.lit(0)).cast("long")
    corpus = F.coalesce(F.col("corpus_cnt"), F.lit(0)).cast("long")
    return both.where(total != corpus).select(
        "word", total.alias("total_cnt"), corpus.alias("corpus_cnt"), (corpus - total).alias("diff")
    )


def run_tally_summary(tallies: DataFrame, runs: DataFrame) -> DataFrame:
    """Per reporting run: tallies, distinct words, tallies without a word and net count, retries counted once."""
    per_run = distinct_tallies(tallies).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("tallies"),
        F.count_distinct("word").alias("words"),
        F.count(F.when(F.col("word").isNull(), 1)).alias("null_words"),
        exact_sum("cnt").alias("net_cnt"),
    )
    return per_run.join(runs.select("run_id", "job", "status"), "run_id", "left").select(
        "run_id", "job", "status", "tallies", "words", "null_words", "net_cnt"
    )


def cumulative_totals_by_run(totals: DataFrame, tallies: DataFrame, runs: DataFrame, k: int = 10) -> DataFrame:
    """``[run_id, word, cnt]``: after each run with tallies, in start order, the totals' top k with ties."""
    applied = distinct_tallies(tallies)
    # A run whose tallies all lack a word changes nothing, and repeats the ranking before it.
    active = runs.join(applied.select("run_id").distinct(), "run_id", "left_semi")
    # One row per run: the step order of the replay.
    order = Window.orderBy("started_at", "run_id")
    steps = active.select("run_id", (F.row_number().over(order) - 1).alias("step"))
    deltas = sum_counts(applied, by=["run_id"]).join(steps, "run_id").select(
        "step", "word", F.col("cnt").alias("delta")
    )
    ranked = running_top_k(deltas, steps.count(), k, base=totals.select("word", "cnt"))
    return ranked.join(steps, "step").select("run_id", "word", "cnt")
