import datetime as dt
import random
from collections import defaultdict


from wordrank.operators.timeline import count_spans, cutoff_floors, reached_steps, running_top_k
from wordrank.plans.totals_store import TotalsStore
from pyspark.sql import functions as F
from wordrank.operators.frequencies import sum_counts as exact_sums

T0 = dt.datetime(2026, 3, 1)


def test_totals_store_applies_each_tally_once(spark, tmp_path):
    totals = spark.createDataFrame([("a", 5, T0), ("b", 1, T0)], "word string, cnt long, updated_at timestamp")
    tallies = spark.createDataFrame(
        [
            (1, 1, "a", 2, T0 + dt.timedelta(days=1)),
            (1, 1, "a", 2, T0 + dt.timedelta(days=1)),  # a retried write
            (2, 1, "c", -3, T0 + dt.timedelta(days=2)),
            (3, 1, None, 9, T0 + dt.timedelta(days=3)),
            (4, 1, "", 1, T0 + dt.timedelta(days=4)),
        ],
        "tally_id long, run_id long, word string, cnt long, tallied_at timestamp",
    )
    store = TotalsStore(spark, str(tmp_path / "totals"))
    store.initialize(totals)
    store.apply(tallies)
    first = sorted(tuple(r) for r in store.totals().collect())
    store.apply(tallies)
    assert sorted(tuple(r) for r in store.totals().collect()) == first
    assert first == sorted(
        [
            ("a", 7, T0 + dt.timedelta(days=1)),
            ("b", 1, T0),
            ("c", -3, T0 + dt.timedelta(days=2)),
            ("", 1, T0 + dt.timedelta(days=4)),
        ]
    )
    assert store.versions() == [1, 2, 3]


def _brute_force(base, deltas, n_steps, k):
    current = dict(base)
    out = set()
    by_step = defaultdict(list)
    for s, w, d in deltas:
        by_step[s].append((w, d))
    for s in range(n_steps):
        for w, d in by_step[s]:
            current[w] = current.get(w, 0) + d
        ordered = sorted(current.values(), reverse=True)
        t = ordered[k - 1] if len(ordered) >= k else 0
        out |= {(s, w, c) for w, c in current.items() if c >= t}
    return out


def test_running_top_k_matches_replay(spark):
    rng = random.Random(11)
    for trial in range(4):
        words = [f"w{i}" for i in range(40)]
        base = {w: rng.randint(0, 50) for w in words[:15]} if trial % 2 else {}
        n_steps = rng.randint(1, 8)
        deltas = [(rng.randrange(n_steps), rng.choice(words), rng.randint(-5, 30)) for _ in range(150)]
        d = spark.createDataFrame(deltas, "step int, word string, delta long")
        b = spark.createDataFrame(list(base.items()), "word string, cnt long") if base else None
        got = {tuple(r) for r in running_top_k(d, n_steps, 5, base=b).collect()}
        assert got == _brute_force(base, deltas, n_steps, 5)


def test_running_top_k_repeats_no_word_below_the_cutoff(spark):
    """The first step has a single word, fewer than k; 20,000 others follow."""
    first = spark.createDataFrame([(0, "first", 1)], "step int, word string, delta long")
    many = spark.range(20_000).select(
        F.lit(1).alias("step"), F.concat(F.lit("w"), "id").alias("word"), (F.col("id") % 1000 + 1).alias("delta")
    )
    deltas = first.unionByName(many)
    spans = count_spans(deltas, 30)
    repeated = reached_steps(spans, cutoff_floors(spans, 30, 10)).count()
    result = running_top_k(deltas, 30, 10)
    # 20 words share the highest count.
    assert repeated == result.count() == 1 + 29 * 20


def test_running_top_k_without_steps_or_words(spark):
    none = spark.createDataFrame([], "step int, word string, delta long")
    assert running_top_k(none, 0, 3).count() == 0
    assert running_top_k(none, 4, 3).count() == 0


def test_sums_need_only_fit_in_the_end(spark):
    top = 2**63 - 1
    counts = spark.createDataFrame([("a", top), ("a", top), ("a", -top)], "word string, cnt long")
    assert exact_sums(counts.coalesce(1)).first()["cnt"] == top
