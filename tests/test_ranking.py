import random
from collections import Counter

import pytest

from wordrank.operators.frequencies import sum_counts, word_frequencies
from wordrank.operators.ranking import (
    cutoff_table,
    filter_min_count,
    kth_count,
    sort_by_count,
    top_k_with_ties,
    top_words,
    word_rank,
)


def counts_df(spark, counts):
    return spark.createDataFrame([(f"w{i:04d}", c) for i, c in enumerate(counts)], "word string, cnt long")


CUTOFF_CASES = [
    ([], 100, 0, 0),
    (list(range(1, 100)), 100, 0, 99),
    (list(range(1, 101)), 100, 1, 100),
    (list(range(1, 102)), 100, 2, 100),
    ([9] * 98 + [5] * 5 + [1] * 10, 100, 5, 103),
    ([9] * 100 + [5] * 5, 100, 9, 100),
    ([1] * 250, 100, 1, 250),
    ([7, 7, 3], 1, 7, 2),
]


@pytest.mark.parametrize("counts,k,threshold,kept", CUTOFF_CASES)
def test_cutoff_and_ties(spark, counts, k, threshold, kept):
    df = counts_df(spark, counts)
    assert kth_count(df, k).collect()[0].threshold == threshold
    assert top_k_with_ties(df, k).count() == kept


def test_k_must_be_positive(spark):
    with pytest.raises(ValueError):
        kth_count(counts_df(spark, [1]), 0)


def test_sum_counts_merges_exact_words(spark):
    df = spark.createDataFrame([("a", 2), ("A", 1), ("a", 3), (None, 5), ("", 1)], "word string, cnt long")
    assert sorted(tuple(r) for r in sum_counts(df).collect()) == [("", 1), ("A", 1), ("a", 5)]


def test_sum_counts_does_not_wrap(spark):
    df = spark.createDataFrame([("a", 2147483647), ("a", 1)], "word string, cnt long")
    assert sum_counts(df).collect()[0].cnt == 2147483648


def test_sort_by_count_breaks_ties_by_code_point(spark):
    df = spark.createDataFrame([("b", 9), ("c", 10), ("a", 9), ("Z", 9), ("é", 9)], "word string, cnt long")
    assert [tuple(r) for r in sort_by_count(df).collect()] == [(10, "c"), (9, "Z"), (9, "a"), (9, "b"), (9, "é")]


def test_word_rank_is_competition_rank(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 3), ("d", 1)], "word string, cnt long")
    assert sorted(tuple(r) for r in word_rank(df).collect()) == [("a", 5, 1), ("b", 5, 1), ("c", 3, 3), ("d", 1, 4)]


def test_cutoff_table_never_rises(spark):
    rng = random.Random(3)
    df = counts_df(spark, [rng.randint(1, 40) for _ in range(300)])
    rows = cutoff_table(df, (1, 10, 100, 1000)).collect()
    thresholds = [r.threshold for r in rows]
    assert thresholds == sorted(thresholds, reverse=True)
    assert rows[-1].threshold == 0 and rows[-1].rows == 300


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_top_words_matches_a_counter(spark, seed):
    rng = random.Random(seed)
    vocab = [f"w{i}" for i in range(60)] + ["W0", "w0,", "ü"]
    texts = [" ".join(rng.choice(vocab[: rng.randint(1, len(vocab))]) for _ in range(rng.randint(0, 30))) for _ in range(80)]
    df = spark.createDataFrame([(t,) for t in texts], "text string").repartition(5)
    counter = Counter(w for t in texts for w in t.split(" ") if w)
    for k in (1, 7, 30, 500):
        ordered = sorted(counter.values(), reverse=True)
        t = ordered[k - 1] if len(ordered) >= k else 0
        expected = sorted(((c, w) for w, c in counter.items() if c >= t), key=lambda x: (-x[0], x[1]))
        assert [tuple(r) for r in top_words(df, "text", k).collect()] == expected
        got = {r.word: r.cnt for r in filter_min_count(word_frequencies(df), 3).collect()}
        assert got == {w: c for w, c in counter.items() if c >= 3}


def test_coverage_with_a_large_tie(spark):
    from wordrank.operators.ranking import coverage

    counts = [5, 4] + [1] * 3000
    df = counts_df(spark, counts).repartition(7)
    rows = coverage(df, 100).collect()
    assert len(rows) == len(counts)
    n = sum(counts)
    expected, running = [], 0
    for c, w in sorted(((c, f"w{i:04d}") for i, c in enumerate(counts)), key=lambda x: (-x[0], x[1])):
        running += c
        expected.append((w, c, c / n, running / n))
    assert [(r.word, r.cnt) for r in rows] == [(w, c) for w, c, _, _ in expected]
    assert all(abs(r.share - e[2]) < 1e-12 and abs(r.cum_share - e[3]) < 1e-12 for r, e in zip(rows, expected))


def test_kth_count_of_counts_of_any_size(spark):
    top = 2**63 - 1
    wide = [top, top, top - 1, 2**40 + 5, 2**40, 70_000, 3, 0, -1, -70_000, -(2**40), -(2**63)]
    counts = spark.createDataFrame([(f"w{i}", c) for i, c in enumerate(wide)] + [("none", None)], "word string, cnt long")
    for k in range(1, len(wide) + 1):
        assert kth_count(counts, k).first()["threshold"] == wide[k - 1]
    assert kth_count(counts, len(wide) + 1).first()["threshold"] == 0


def test_kth_count_of_many_distinct_counts(spark):
    counts = spark.range(200_000).selectExpr("cast(id as string) word", "id * 1000003 cnt")
    assert kth_count(counts, 150_000).first()["threshold"] == 50_000 * 1000003
