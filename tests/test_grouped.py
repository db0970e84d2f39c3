"""Word counts per file attribute. All texts are made up."""

from wordrank.operators.grouped import word_frequencies_by_file_attribute

LINES = [(k, "a b a" if k % 2 else "b") for k in range(6)] + [(2, None), (99, "c")]


def test_each_line_gets_its_attribute_before_words_are_counted(spark):
    lines = spark.createDataFrame(LINES, "file_id long, text string")
    files = spark.createDataFrame([(k, "en" if k < 4 else None) for k in range(6)], "file_id long, lang string")
    counts = word_frequencies_by_file_attribute(lines, files, "lang", True)
    assert sorted(map(tuple, counts.collect()), key=str) == sorted(
        [("en", "a", 4), ("en", "b", 4), (None, "a", 2), (None, "b", 2), (None, "c", 1)], key=str
    )
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert [line for line in plan.splitlines() if "Aggregate" in line and "file_id" in line] == []
    known = word_frequencies_by_file_attribute(lines, files, "lang", False)
    assert sorted(r.cnt for r in known.where("lang is null").collect()) == [2, 2]
