import pytest
from pyspark.errors import PySparkException

from wordrank.functions.count_lines import parse_line
from wordrank.sources.count_files import read_ranked_counts, read_word_counts

WORD_FIRST = [
    ("a\t3", ("a", 3, None)),
    ("b,4", ("b", 4, None)),
    ("c,d\t5", ("c,d", 5, None)),
    (" g \t +9 ", (" g ", 9, None)),
    ("h\t-1", ("h", -1, None)),
    ("f\t7\tx", ("f", 7, None)),
    ("\t8", ("", 8, None)),
    ("n\t2147483648", ("n", 2147483648, None)),
    ("", (None, None, "fields")),
    ("i", (None, None, "fields")),
    ("j\t", (None, None, "fields")),
    ("k\t1.5", (None, None, "count")),
    ("l,m,2", (None, None, "count")),
    ("b,4\t", (None, None, "fields")),
    ("x\t７５", (None, None, "count")),
    ("y\tn/a", (None, None, "count")),
    ("z\t99999999999999999999", (None, None, "count")),
]
COUNT_FIRST = [
    ("3\ta,", (3, "a,", None)),
    ("4,b", (4, "b", None)),
    ("4,b,c", (4, "b", None)),
    ("5\t\tx", (5, "", None)),
    ("5\t", (None, None, "fields")),
    ("5,,", (None, None, "fields")),
    ("a\t3", (None, None, "count")),
    ("\t\t", (None, None, "fields")),
]


def _parse(spark, lines, count_first):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, line string")
    rows = df.select("i", parse_line("line", count_first).alias("p")).orderBy("i").collect()
    return [
        ((r.p.cnt, r.p.word, r.p.error) if count_first else (r.p.word, r.p.cnt, r.p.error)) for r in rows
    ]


def test_word_first_lines(spark):
    assert _parse(spark, [l for l, _ in WORD_FIRST], False) == [e for _, e in WORD_FIRST]


def test_count_first_lines(spark):
    assert _parse(spark, [l for l, _ in COUNT_FIRST], True) == [e for _, e in COUNT_FIRST]


def _write_lines(path, lines):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(l + "\n" for l in lines))


def test_strict_load_fails_naming_the_line(spark, scratch):
    _write_lines(f"{scratch}/part-0", ["a\t3", "b,4", "k\t1.5"])
    with pytest.raises(PySparkException, match="k\t1.5"):
        read_word_counts(spark, scratch).collect()
    # The check is a filter, so it also holds when only rows are counted.
    with pytest.raises(PySparkException, match="bad count line"):
        read_word_counts(spark, scratch).select("word").count()


def test_loads_mixed_separators_in_one_file(spark, scratch):
    good = [l for l, e in WORD_FIRST if e[2] is None]
    _write_lines(f"{scratch}/part-0", good)
    rows = sorted(tuple(r) for r in read_word_counts(spark, scratch).collect())
    assert rows == sorted((w, c) for (_, (w, c, e)) in [(l, e) for l, e in WORD_FIRST if e[2] is None])


def test_tolerant_load_skips_bad_lines(spark, scratch):
    _write_lines(f"{scratch}/part-0", ["3\ta", "5\t", "4,b"])
    rows = sorted(tuple(r) for r in read_ranked_counts(spark, scratch, fail_on_bad=False).collect())
    assert rows == [(3, "a"), (4, "b")]
