"""Counts over time: per day, day-over-day change, vocabulary growth and running top-k.

Running top-k replays additive updates step by step (days, job runs) and
gives the top k with ties after every step. A word's count only changes at the
steps where it has updates, so it is described by a few spans of steps with one
count each. The changes in how many words have about each count give a floor
for every step's cutoff, and a span is repeated only for the steps whose floor
it reaches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordrank.functions.time_buckets import utc_day
from wordrank.operators.frequencies import exact_sum, word_frequencies
from wordrank.operators.ranking import top_k_with_ties


def word_frequencies_by_day(lines: DataFrame, ts: str = "written_at") -> DataFrame:
    """``[day, word, cnt]`` with ``day`` the UTC date of ``ts``."""
    return word_frequencies(lines.withColumn("day", utc_day(ts)), by=["day"])


def daily_change(counts_by_day: DataFrame) -> DataFrame:
    """``[word, day, cnt, prev_cnt, change]``: each day's count against the calendar day before."""
    by_word = Window.partitionBy("word").orderBy("day")
    prev_day = F.lag("day").over(by_word)
    prev = F.when(prev_day == F.date_sub("day", 1), F.lag("cnt").over(by_word)).otherwise(F.lit(0)).cast("long")
    return counts_by_day.select("word", "day", "cnt", prev.alias("prev_cnt")).withColumn(
        "change", F.col("cnt") - F.col("prev_cnt")
    )


def day_range(lines: DataFrame, ts: str = "arrived_at") -> DataFrame:
    """``[day]``: every UTC date from the first to the last value of ``ts``."""
    bounds = lines.agg(F.min(utc_day(ts)).alias("lo"), F.max(utc_day(ts)).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))


def vocabulary_growth(lines: DataFrame, ts: str = "arrived_at") -> DataFrame:
    """``[day, new_words, distinct_words, tokens]`` per UTC day of ``ts``, cumulative."""
    # One count per (day, word) feeds both the first-seen days and the daily token totals.
    per_day = word_frequencies(lines.withColumn("day", utc_day(ts)), by=["day"])
    first_seen = per_day.groupBy("word").agg(F.min("day").alias("day"))
    new_words = first_seen.groupBy("day").agg(F.count(F.lit(1)).alias("new_words"))
    tokens = per_day.groupBy("day").agg(F.sum("cnt").alias("day_tokens"))
    days = day_range(lines, ts)
    # One row per calendar day: the running sums run over a table the size of the date span.
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = days.join(new_words, "day", "left").join(tokens, "day", "left").fillna(0, ["new_words", "day_tokens"])
    return daily.select(
        "day",
        F.col("new_words").cast("long"),
        F.sum("new_words").over(upto).cast("long").alias("distinct_words"),
        F.sum("day_tokens").over(upto).cast("long").alias("tokens"),
    )


def count_spans(deltas: DataFrame, n_steps: int, base: DataFrame | None = None) -> DataFrame:
    """``[word, lo, hi, cnt]``: the steps from ``lo`` to ``hi`` after which the word's running count is ``cnt``."""
    updates = deltas.select("word", F.col("step").cast("int").alias("step"), "delta")
    if base is not None:
        updates = updates.unionByName(base.select("word", F.lit(-1).alias("step"), F.col("cnt").alias("delta")))
    by_word = Window.partitionBy("word").orderBy("step")
    return (
        updates.groupBy("word", "step")
        .agg(exact_sum("delta").alias("delta"))
        .select(
            "word",
            F.greatest("step", F.lit(0)).alias("lo"),
            (F.lead("step", 1, n_steps).over(by_word) - 1).alias("hi"),
            F.sum("delta").over(by_word).alias("cnt"),
        )
        .where("lo <= hi")
    )


def cutoff_floors(spans: DataFrame, n_steps: int, k: int) -> DataFrame:
    """``[step, floor]``: the k-th count after each step, rounded down to its seven leading bits.

    0 after steps with fewer than k words; steps before the first word are left
    out. Rounded counts have at most some thousand values, whatever the data.
    """
    # Shifting rounds negative counts down, too.
    level = F.expr(
        "shiftleft(shiftright(cnt, greatest(length(bin(if(cnt < 0, ~cnt, cnt))) - 7, 0)),"
        " greatest(length(bin(if(cnt < 0, ~cnt, cnt))) - 7, 0))"
    )
    enters = F.struct(F.col("lo").alias("step"), F.lit(1).alias("words"))
    leaves = F.struct((F.col("hi") + 1).alias("step"), F.lit(-1).alias("words"))
    changes = (
        spans.select(level.alias("level"), F.inline(F.array(enters, leaves)))
        .groupBy("level", "step")
        .agg(F.sum("words").alias("words"))
        .where("words != 0")
    )
    by_level = Window.partitionBy("level").orderBy("step")
    held = changes.select(
        "level",
        F.col("step").alias("lo"),
        (F.lead("step", 1, n_steps).over(by_level) - 1).alias("hi"),
        F.sum("words").over(by_level).alias("words"),
    ).where("words > 0 and lo <= hi")
    per_step = held.select("level", "words", F.explode(F.sequence("lo", "hi")).alias("step"))
    from_top = F.sum("words").over(Window.partitionBy("step").orderBy(F.desc("level")))
    return (
        per_step.withColumn("from_top", from_top)
        .groupBy("step")
        .agg(F.coalesce(F.max(F.when(F.col("from_top") >= k, F.col("level"))), F.lit(0)).alias("floor"))
    )


def reached_steps(spans: DataFrame, floors: DataFrame) -> DataFrame:
    """``[step, word, cnt]``: each span repeated for those of its steps whose floor its count reaches."""
    onwards = Window.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per step, gathered in one row: a span below every floor from its first step on is dropped at once.
    listed = (
        floors.withColumn("least", F.min("floor").over(onwards))
        .agg(F.array_sort(F.collect_list(F.struct("step", "floor", "least"))).alias("floors"))
        .select("floors", F.get("floors", F.lit(0))["step"].alias("first"))
    )
    least = F.get("floors", F.col("lo") - F.col("first"))["least"]
    reached = F.filter(
        F.sequence("lo", "hi"), lambda step: F.get("floors", step - F.col("first"))["floor"] <= F.col("cnt")
    )
    return (
        spans.join(F.broadcast(listed), F.col("cnt") >= least).select(F.explode(reached).alias("step"), "word", "cnt")
    )


def running_top_k(deltas: DataFrame, n_steps: int, k: int, base: DataFrame | None = None) -> DataFrame:
    """``[step, word, cnt]``: after each step, the words whose running count reaches the k-th.

    ``deltas`` holds ``[step, word, delta]`` with ``step`` counted from 0 to
    ``n_steps - 1``; ``base`` optionally gives starting counts ``[word, cnt]``,
    one row per word. A word takes part from its first update (from the start
    when it has a base count).
    """
    # Floors and ranking both read the spans: store them once instead of counting the input again.
    spans = count_spans(deltas, n_steps, base).checkpoint(eager=True)
    candidates = reached_steps(spans, cutoff_floors(spans, n_steps, k))
    return top_k_with_ties(candidates, k, by=["step"]).select("step", "word", "cnt")


def cumulative_top_words_by_day(lines: DataFrame, k: int = 10, ts: str = "arrived_at") -> DataFrame:
    """``[day, word, cnt]``: each day's top k with ties over everything arrived by the end of that day."""
    spark = lines.sparkSession
    first, last = lines.agg(F.min(utc_day(ts)), F.max(utc_day(ts))).first()
    if first is None:
        return spark.createDataFrame([], "day date, word string, cnt long")
    n_steps = (last - first).days + 1
    d0 = F.lit(first)
    counts = word_frequencies(lines.withColumn("day", utc_day(ts)), by=["day"])
    deltas = counts.select(F.datediff("day", d0).alias("step"), "word", F.col("cnt").alias("delta"))
    ranked = running_top_k(deltas, n_steps, k)
    return ranked.select(F.date_add(d0, F.col("step").cast("int")).alias("day"), "word", "cnt")
