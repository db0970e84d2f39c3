"""What each of five text filters removes, alone and in every order, and its fair share of the whole.

Filters overlap, so how much one removes depends on those before it. For a set
of filters (a coalition), the documents that fail at least one of them are its
removals. They are counted for all 32 coalitions; any order's steps are
differences between two of them.

The fair share of a filter, its Shapley value, is its removals averaged over all
orders. It comes from the potential of Hart and Mas-Colell: a coalition's potential
is its removals plus the potentials of the coalitions with one filter less, divided
by its size. A filter's share is the potential of all five minus the one without it.

The filters, each a bit of a document's ``failed`` number:

    A   fewer than 200 words
    B   fewer than half of the words are different
    C   more than two in a hundred characters are capital letters A to Z
    D   holds one of # $ % & * |
    E   the text of a document with a smaller ``doc_id``
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordrank.llm.workers import stored

FILTERS = "ABCDE"
COPY, ALL = 1 << FILTERS.index("E"), (1 << len(FILTERS)) - 1
# Potentials have the sizes 1 to 5 as divisors, so this multiple of them is whole.
WHOLE = 60
ORDERS = 120


def failed_alone(text: Column) -> Column:
    """The bits of the filters A to D, which need only the text itself."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    fails = [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * capitals > 2 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]
    return sum((F.when(f, 1 << k).otherwise(0) for k, f in enumerate(fails)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``[part, failed, n, good, toxic]``: how many documents of each part fail exactly these filters.

    Of equal texts only the first is no copy. Each text's first document is found by
    an aggregation, so a text that stands in a third of all rows costs one row a
    task; all others are what is left of the total.
    """
    text = F.coalesce("text", F.lit(""))
    known = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    rows = docs.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        failed_alone(text).alias("failed"),
        F.unhex(F.sha2(text, 256)).alias("key"),
    )
    kind = ["part", "failed", "good", "toxic"]
    rows = stored(rows.join(known, "doc_id", "left").fillna(0, ["good", "toxic"]), "filter_failures")
    first = rows.groupBy("key").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *kind)).alias("f")).select("f.*")
    every, first = (df.groupBy(*kind).agg(F.count(F.lit(1)).alias("n")) for df in (rows, first))
    copy = F.col("failed").bitwiseOR(COPY).alias("failed")
    counts = (
        every.select("part", copy, "good", "toxic", "n")
        .unionByName(first.select("part", copy, "good", "toxic", (-F.col("n")).alias("n")))
        .unionByName(first.select(*kind, "n"))
    )
    return counts.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def removals(cells: Column, field: str) -> Column:
    """For each coalition, in the order of its bits, how many documents it removes."""

    def removed_by(coalition: Column) -> Column:
        return F.aggregate(
            cells, F.lit(0).cast("long"), lambda total, c: total + F.when(c["failed"].bitwiseAND(coalition) != 0, c[field]).otherwise(0)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(ALL)), removed_by)


def potentials(removed: Column) -> Column:
    """``WHOLE`` times the potential of each coalition; those with one filter less come before it."""

    def extended(known: Column, coalition: Column) -> Column:
        smaller = [
            F.when(coalition.bitwiseAND(bit) != 0, F.get(known, coalition.bitwiseXOR(F.lit(bit)))).otherwise(0)
            for bit in (1 << k for k in range(len(FILTERS)))
        ]
        total = WHOLE * F.get(removed, coalition) + sum(smaller, F.lit(0))
        return F.array_append(known, F.call_function("div", total, F.bit_count(coalition)))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ALL)), F.array(F.lit(0).cast("long")), extended)


def orders() -> Column:
    """Every step of every order: its filter's bit, and those of the filters before it."""
    steps = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            steps.append((F.lit("".join(order)), F.lit(step), F.lit(before), F.lit(bit)))
            before |= bit
    return F.array(*(F.struct(*(c.alias(n) for c, n in zip(s, ("filter_order", "step", "before", "bit")))) for s in steps))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each ``source``'s document counts after every step of every order of the filters, and each filter's fair share.

    Columns: ``part`` (the source; empty for null), ``filter_order``, ``step``, and the
    counts ``kept`` after the step, ``removed`` in it, ``redundant`` (failing its filter, but
    removed before), ``unique_fails`` (failing no other filter), ``good_lost`` and
    ``toxic_lost`` (removed here, of quality 1 or toxic). ``shapley`` is the filter's
    removals added up over all orders, 120 times its Shapley value.

    Null texts are empty. Of documents with equal texts and ids, one is the first
    and the others are copies; null ids come last. Without label a document is
    neither good nor toxic, and of repeated labels the highest counts. An empty table
    has no parts. Of ``docs`` only ``doc_id``, ``text`` and ``source`` are read.
    """
    cell = F.struct("failed", "n", "good", "toxic")
    # A part has 32 cells at most.
    parts = failure_counts(docs, labels).groupBy("part").agg(F.collect_list(cell).alias("cells"))
    total = F.aggregate("cells", F.lit(0).cast("long"), lambda t, c: t + c["n"]).alias("total")
    games = parts.select("part", total, *(removals(F.col("cells"), c).alias(c) for c in ("n", "good", "toxic")))
    steps = games.withColumn("potential", potentials(F.col("n"))).withColumn("s", F.explode(orders()))
    before, bit = F.col("s.before"), F.col("s.bit")
    after, others = before.bitwiseOR(bit), F.lit(ALL).bitwiseXOR(bit)

    def added(game: str, more: Column, less: Column) -> Column:
        return F.get(game, more) - F.get(game, less)

    return steps.select(
        "part",
        "s.filter_order",
        "s.step",
        (F.col("total") - F.get("n", after)).alias("kept"),
        added("n", after, before).alias("removed"),
        (F.get("n", bit) - added("n", after, before)).alias("redundant"),
        added("n", F.lit(ALL), others).alias("unique_fails"),
        added("good", after, before).alias("good_lost"),
        added("toxic", after, before).alias("toxic_lost"),
        (added("potential", F.lit(ALL), others) * (ORDERS // WHOLE)).alias("shapley"),
    )
