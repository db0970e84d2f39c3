"""Stopping a counting job half way and running it again over what it left behind."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordrank.plans.jobs import word_count_job
from wordrank.sources.count_files import read_word_counts
from wordrank.tables import load, new_work_dir


def stop_after_first_file(spark: SparkSession, job: Callable[[], object], part_files: int) -> bool:
    """Run ``job`` and cancel it once the stage that writes its ``part_files`` files has written some.

    Returns whether it was stopped; otherwise it had finished before.
    """
    sc, group, ended = spark.sparkContext, uuid.uuid4().hex, []

    def run() -> None:
        sc.setJobGroup(group, "a job that is stopped half way", interruptOnCancel=True)
        try:
            job()
            ended.append(None)
        except Exception as err:
            ended.append(err)

    thread, tracker, stopped = InheritableThread(run), sc.statusTracker(), False
    thread.start()
    while thread.is_alive():
        for number in tracker.getJobIdsForGroup(group):
            found = tracker.getJobInfo(number)
            stages = [tracker.getStageInfo(s) for s in found.stageIds] if found else []
            if not stopped and any(s and s.numTasks == part_files and s.numCompletedTasks for s in stages):
                sc.cancelJobGroup(group)
                stopped = True
        time.sleep(0.005)
    thread.join()
    if ended[0] is not None and not stopped:
        raise ended[0]
    return ended[0] is not None


def different_lines(spark: SparkSession, one: str, other: str) -> DataFrame:
    """``[line, more]``: the lines that the text files at ``one`` hold more or less often than those at ``other``."""
    sides = [spark.read.text(path).select(F.col("value").alias("line"), F.lit(n).alias("n")) for path, n in ((one, 1), (other, -1))]
    return sides[0].unionByName(sides[1]).groupBy("line").agg(F.sum("n").alias("more")).where("more != 0")


def rerun_word_count(spark: SparkSession, tables_dir: str, part_files: int = 199, tries: int = 5) -> DataFrame:
    """``[word, cnt]`` from the output of a counting job that was stopped and run again over the same folder.

    The first run puts each finished part file into the output folder at once, so some are there when
    it is stopped. The second run must leave the same lines as a run into a new folder; if not, this fails.
    """
    work = new_work_dir(spark, "word_count_job_rerun")
    # Settings of this session alone; it shares everything else with the other.
    first = spark.newSession()
    first.conf.set("mapreduce.fileoutputcommitter.algorithm.version", "2")

    def count(session: SparkSession, out: str, table: str, files: int | None = None) -> None:
        word_count_job(load(session, tables_dir, "corpus_lines"), load(session, tables_dir, "corpus_files"), out, f"{work}/{table}", files)

    for k in range(tries):
        out = f"{work}/out_{k}"
        if stop_after_first_file(spark, lambda: count(first, out, f"stopped_{k}", part_files), part_files):
            left = spark.read.format("binaryFile").load(out).select("length").count()
            if 0 < left < part_files:
                break
    else:
        raise RuntimeError(f"the first run ended before it could be stopped, {tries} times")
    count(spark, out, "again")
    count(spark, f"{work}/clean", "clean_counts")
    wrong = different_lines(spark, out, f"{work}/clean").first()
    if wrong:
        raise RuntimeError(f"the second run left {wrong['more']:+d} of the line {wrong['line']!r}")
    return read_word_counts(spark, out)
