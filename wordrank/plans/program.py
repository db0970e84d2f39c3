"""The top-words program: corpus files in, ``count<TAB>word`` lines out.

Counts every token of the corpus, keeps the k most frequent words with ties
and writes them highest count first. It is one Spark plan: the corpus is
scanned once, counted with a partial aggregation, cut at the k-th count and
range-sorted for the write.

Run it with ``spark-submit -m wordrank.plans.program INPUT OUTPUT [--k N]``
or ``python -m wordrank.plans.program ...``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from wordrank.operators.ranking import top_words
from wordrank.sources.corpus import read_text_corpus
from wordrank.sources.output_guard import check_output
from wordrank.sources.writers import write_counts


def run(spark: SparkSession, input_path: str, output_path: str, k: int = 100) -> None:
    """Write the top ``k`` words with ties of the corpus at ``input_path`` to ``output_path``.

    A missing input fails before the output is touched; an earlier output,
    also a partial one from a stopped run, is replaced.
    """
    corpus = read_text_corpus(spark, input_path)
    check_output(spark, input_path, output_path)
    write_counts(top_words(corpus, "text", k), output_path, count_first=True)


def session(app_name: str = "wordrank") -> SparkSession:
    """A session with adaptive execution on: coalesced shuffles, skew-join splitting, runtime broadcasts."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Write the k most frequent words of a corpus, ties kept.")
    parser.add_argument("input", help="corpus file, folder or glob")
    parser.add_argument("output", help="output folder, replaced")
    parser.add_argument("--k", type=int, default=100, help="number of top words (default 100)")
    args = parser.parse_args(argv)
    spark = session()
    try:
        run(spark, args.input, args.output, args.k)
    except Exception as err:
        print(f"top words failed: {err}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
