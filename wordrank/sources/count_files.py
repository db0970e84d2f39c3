"""Loading count tables stored as text lines.

Word-first files hold ``word<TAB>count`` (or ``word,count``) lines and
count-first files ``count<TAB>word``. A strict load fails on the first bad
line and names it; a tolerant load splits good lines from bad ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordrank.functions.count_lines import parse_line


def strict(parsed: DataFrame, line_col: str = "line") -> DataFrame:
    """``parsed`` with a check that fails the job on a bad line, quoting it.

    The check is a filter, so it survives column pruning and counting.
    """
    ok = F.when(F.col("error").isNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("bad count line ("), F.col("error"), F.lit("): "), F.col(line_col)))
    )
    return parsed.where(ok)


def _load(spark: SparkSession, path: str | list[str], count_first: bool, fail_on_bad: bool) -> DataFrame:
    raw = spark.read.text(path).select(F.col("value").alias("line"))
    parsed = raw.select("line", parse_line("line", count_first).alias("p")).select("line", "p.*")
    if fail_on_bad:
        parsed = strict(parsed)
    else:
        parsed = parsed.where(F.col("error").isNull())
    cols = ["cnt", "word"] if count_first else ["word", "cnt"]
    return parsed.select(*cols)


def read_word_counts(spark: SparkSession, path: str | list[str], fail_on_bad: bool = True) -> DataFrame:
    """``[word, cnt]`` from word-first count files; repeated words are not merged."""
    return _load(spark, path, count_first=False, fail_on_bad=fail_on_bad)


def read_ranked_counts(spark: SparkSession, path: str | list[str], fail_on_bad: bool = True) -> DataFrame:
    """``[cnt, word]`` from count-first files."""
    return _load(spark, path, count_first=True, fail_on_bad=fail_on_bad)
