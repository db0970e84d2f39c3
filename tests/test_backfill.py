"""Recorded runs carried out again: files of the same inputs are counted once. All paths and texts are made up."""

from wordrank.operators.backfill import backfill, file_groups

LINES = [(k, "a b a" if k % 2 else "b") for k in range(6)] + [(2, None), (99, "c")]


def test_files_of_the_same_inputs_are_counted_as_one_group(spark):
    taken = spark.createDataFrame(
        [("/d/", p, k) for k in range(4) for p in ("", "x*") if k < 2 or not p], "folder string, pattern string, file_id long"
    )
    groups = file_groups(taken).select("file_id", "group").collect()
    assert sorted(map(tuple, groups)) == [(0, 0), (1, 0), (2, 2), (3, 2)]


def test_runs_share_the_counts_of_their_files(spark):
    lines = spark.createDataFrame(LINES, "file_id long, text string")
    files = spark.createDataFrame([(k, f"/d/{'x' if k < 2 else 'y'}{k}") for k in range(6)], "file_id long, path string")
    runs = spark.createDataFrame(
        [(1, "count", None, "/d/"), (2, "top_words", 1, "/d/x*"), (3, "count", None, "/d/y?"), (4, "sort", None, "/d/")],
        "run_id long, job string, k int, input_path string",
    )
    assert sorted(map(tuple, backfill(runs, files, lines).collect())) == [
        (1, "a", 6), (1, "b", 6), (2, "a", 2), (2, "b", 2), (3, "a", 4), (3, "b", 4)
    ]
