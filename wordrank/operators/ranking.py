"""Ordering, cutoffs and top-k with ties.

"Top k" here is a count threshold, not a row limit: ``T`` is the count on the
k-th row when words are ordered by descending count (0 when there are fewer
than k words) and every word with a count of at least ``T`` is kept, so ties
at ``T`` can give more than k rows.

``T`` is found from the frequency spectrum -- one row per distinct count with
the number of words having it -- instead of by sorting the vocabulary, so any
``k`` works and tied words stay distributed. Summed tallies can have as many
distinct counts as words. The search therefore reads the spectrum 16 bits of
the count at a time, and no task sees more than 65,536 groups.

Occurrences counted in a corpus have few distinct values: those that add up to
``N`` number at most ``sqrt(2 N)``. Ranks, shares and, with ``occurrences``, the
search for ``T`` take such counts and order the whole spectrum at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordrank.operators.frequencies import word_frequencies


def _check_k(k: int) -> None:
    if not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be a positive integer, got {k!r}")


def _null_safe_on(left: DataFrame, right: DataFrame, by: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in by])


def count_spectrum(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``[*by, cnt, words]``: how many words have each count, per ``by`` group."""
    return counts.groupBy(*by, "cnt").agg(F.count(F.lit(1)).alias("words"))


def _spectrum_with_depth(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The spectrum with ``at_or_above`` (words counted at least ``cnt``), ``tokens_above`` and the group's ``tokens``."""
    spec = count_spectrum(counts, by)
    order = Window.partitionBy(*by).orderBy(F.desc("cnt"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    above = order.rowsBetween(Window.unboundedPreceding, -1)
    return spec.select(
        *by,
        "cnt",
        "words",
        F.sum("words").over(running).alias("at_or_above"),
        F.coalesce(F.sum(F.col("words") * F.col("cnt")).over(above), F.lit(0)).alias("tokens_above"),
        F.sum(F.col("words") * F.col("cnt")).over(Window.partitionBy(*by)).alias("tokens"),
    )


def cutoffs(counts: DataFrame, k: int = 100, by: Sequence[str] = ()) -> DataFrame:
    """``[*by, threshold]``: the count on the k-th row of each group, 0 for groups with fewer than k words."""
    _check_k(k)
    depth = _spectrum_with_depth(counts, by)
    return depth.groupBy(*by).agg(
        F.coalesce(F.max(F.when(F.col("at_or_above") >= k, F.col("cnt"))), F.lit(0)).cast("long").alias("threshold")
    )


def cutoffs_by_k(counts: DataFrame, wanted: DataFrame, by: Sequence[str]) -> DataFrame:
    """``[*by, k, threshold]``: as ``cutoffs``, for each group and ``k`` of ``wanted``; groups without words are left out."""
    depth = _spectrum_with_depth(counts, by).join(wanted, list(by))
    reached = F.when(F.col("at_or_above") >= F.col("k"), F.col("cnt"))
    return depth.groupBy(*by, "k").agg(F.coalesce(F.max(reached), F.lit(0)).cast("long").alias("threshold"))


def kth_count(counts: DataFrame, k: int = 100, occurrences: bool = False) -> DataFrame:
    """One row ``[threshold]``: the k-th largest count with repeats, or 0 with fewer than k words."""
    _check_k(k)
    if occurrences:
        reached = F.when(F.col("at_or_above") >= k, F.col("cnt"))
        return _spectrum_with_depth(counts).agg(F.coalesce(F.max(reached), F.lit(0)).cast("long").alias("threshold"))
    spectrum = count_spectrum(counts.where(F.col("cnt").isNotNull()))
    from_top = Window.orderBy(F.desc("high")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = None
    for low_bits in (48, 32, 16, 0):
        high = F.shiftright(F.col("cnt").cast("long"), low_bits).alias("high")
        if found is None:
            part = spectrum.select(high, "words", F.lit(k).cast("long").alias("wanted"))
        else:
            # One row: the leading bits of the k-th count, and its place among the counts that share them.
            same = F.shiftright(F.col("cnt").cast("long"), low_bits + 16) == F.col("found")
            part = spectrum.join(F.broadcast(found), same).select(high, "words", "wanted")
        groups = part.groupBy("high").agg(F.sum("words").alias("words"), F.first("wanted").alias("wanted"))
        reached = groups.withColumn("from_top", F.sum("words").over(from_top)).where("from_top >= wanted")
        place = F.col("wanted") - F.col("from_top") + F.col("words")
        found = reached.agg(F.max("high").alias("found"), F.max_by(place, "high").alias("wanted"))
    return found.select(F.coalesce("found", F.lit(0)).cast("long").alias("threshold"))


def top_k_with_ties(
    counts: DataFrame, k: int = 100, by: Sequence[str] = (), occurrences: bool = False
) -> DataFrame:
    """Rows of ``counts`` whose count reaches their group's k-th count; ties at the cutoff are all kept."""
    if not by:
        # The cutoff is exactly one row, so broadcasting it is always safe.
        threshold = F.broadcast(kth_count(counts, k, occurrences))
        return counts.join(threshold, F.col("cnt") >= threshold["threshold"], "left_semi")
    cut = cutoffs(counts, k, by).alias("cut")
    kept = counts.alias("c").join(cut, _null_safe_on(counts.alias("c"), cut, by), "inner")
    return kept.where(F.col("c.cnt") >= F.col("cut.threshold")).select("c.*")


def filter_min_count(counts: DataFrame, threshold: int) -> DataFrame:
    """Rows whose count is at least ``threshold``."""
    return counts.where(F.col("cnt") >= F.lit(threshold))


def sort_by_count(counts: DataFrame) -> DataFrame:
    """``[cnt, word]`` ordered by descending count, then by word in code point order.

    The global sort range-partitions on both keys, so even a count shared by
    millions of words is spread over many tasks.
    """
    return counts.select("cnt", "word").orderBy(F.desc("cnt"), F.asc("word"))


def word_rank(counts: DataFrame) -> DataFrame:
    """``[word, cnt, rank]`` with competition rank: 1 + the number of words with a larger count."""
    depth = _spectrum_with_depth(counts)
    ranks = depth.select("cnt", (F.col("at_or_above") - F.col("words") + 1).alias("rank"))
    return counts.join(ranks, "cnt").select("word", "cnt", "rank")


def cutoff_table(counts: DataFrame, ks: Sequence[int] = (1, 10, 100, 1000, 10000)) -> DataFrame:
    """``[k, threshold, rows]`` for several k: each cutoff and how many words the top k with ties keeps."""
    for k in ks:
        _check_k(k)
    depth = _spectrum_with_depth(counts)
    reaches = {k: F.col("at_or_above") >= k for k in ks}
    total = F.coalesce(F.max(F.when(F.col("cnt") >= 0, F.col("at_or_above"))), F.lit(0))
    aggs = []
    for k in ks:
        aggs.append(F.coalesce(F.max(F.when(reaches[k], F.col("cnt"))), F.lit(0)).cast("long").alias(f"t{k}"))
        aggs.append(F.coalesce(F.min(F.when(reaches[k], F.col("at_or_above"))), total).cast("long").alias(f"r{k}"))
    wide = depth.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(k).cast("int").alias("k"), F.col(f"t{k}").alias("threshold"), F.col(f"r{k}").alias("rows"))
            for k in ks
        ]
    )
    return wide.select(F.inline(rows))


def global_row_index(ordered: DataFrame, name: str = "row_index") -> DataFrame:
    """``ordered`` with a 0-based position in its sort order, computed without a single-partition window.

    The sorted rows are written once to the shared checkpoint folder with their
    partition and in-partition ids; the row counts of the partitions (one row
    per partition) then give each partition's starting offset.
    """
    tagged = ordered.select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
    ).checkpoint(eager=True)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sorted table.
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    in_partition = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + in_partition)
        .drop("_pid", "_mid", "_offset")
    )


def coverage(counts: DataFrame, k: int = 100) -> DataFrame:
    """``[word, cnt, share, cum_share]`` for the top k with ties, in rank order.

    ``share`` is the word's part of all tokens and ``cum_share`` the running
    share down the ranking (count descending, then word). The tokens of all
    higher counts come from the spectrum; a word's place among the words tied
    with it comes from its global row position, so a huge tie is never
    numbered in one task.
    """
    depth = _spectrum_with_depth(counts).select(
        "cnt",
        "tokens_above",
        (F.col("at_or_above") - F.col("words")).alias("rows_above"),
        F.col("tokens").cast("double").alias("n"),
    )
    kept = top_k_with_ties(counts, k, occurrences=True).select("word", "cnt").orderBy(F.desc("cnt"), F.asc("word"))
    numbered = global_row_index(kept)
    place_in_tie = F.col("row_index") - F.col("rows_above") + 1
    return (
        numbered.join(depth, "cnt")
        .select(
            "word",
            "cnt",
            (F.col("cnt") / F.col("n")).alias("share"),
            ((F.col("tokens_above") + F.col("cnt") * place_in_tie) / F.col("n")).alias("cum_share"),
        )
        .orderBy(F.desc("cnt"), F.asc("word"))
    )


def top_words(df: DataFrame, col: str = "text", k: int = 100) -> DataFrame:
    """The k most frequent tokens of ``col`` with ties, as ``[cnt, word]`` by descending count."""
    return sort_by_count(top_k_with_ties(word_frequencies(df, col), k, occurrences=True))
