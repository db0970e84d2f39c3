import functools
import gzip
import os
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from wordrank.plans import jobs
from wordrank.plans.program import run


def part_bytes(folder) -> bytes:
    parts = sorted(p for p in Path(folder).iterdir() if p.name.startswith("part-"))
    return b"".join(p.read_bytes() for p in parts)


@pytest.fixture()
def corpus(tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    (src / "a.txt").write_bytes(b'\xef\xbb\xbfa b\r\nb\r"q"\n\na')
    (src / "b.txt.gz").write_bytes(gzip.compress(b"a x,y\n"))
    (src / "empty.txt").write_bytes(b"")
    (src / "_skip").write_bytes(b"hidden\n")
    (src / ".skip").write_bytes(b"hidden\n")
    return src


def test_file_to_file(spark, corpus, tmp_path):
    out = tmp_path / "out"
    run(spark, str(corpus), str(out))
    assert part_bytes(out) == b'3\ta\n2\tb\n1\t"q"\n1\tx,y\n'


def test_rerun_replaces_the_output(spark, corpus, tmp_path):
    out = tmp_path / "out"
    out.mkdir()
    (out / "part-99999-stale.txt").write_bytes(b"9\tstale\n")
    run(spark, str(corpus), str(out))
    first = part_bytes(out)
    run(spark, str(corpus), str(out))
    assert part_bytes(out) == first == b'3\ta\n2\tb\n1\t"q"\n1\tx,y\n'


def test_empty_input_gives_no_lines(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    (src / "empty.txt").write_bytes(b"")
    run(spark, str(src), str(tmp_path / "out"))
    assert part_bytes(tmp_path / "out") == b""


def test_missing_input_fails_and_keeps_the_output(spark, tmp_path):
    out = tmp_path / "out"
    out.mkdir()
    (out / "keep.txt").write_bytes(b"1\tx\n")
    with pytest.raises(PySparkException):
        run(spark, str(tmp_path / "missing"), str(out))
    assert (out / "keep.txt").read_bytes() == b"1\tx\n"


@pytest.mark.parametrize("output", ["in", ".", "in/"])
def test_output_holding_the_input_is_refused(spark, corpus, tmp_path, output):
    target = str(tmp_path / output) if output != "." else str(tmp_path)
    with pytest.raises(ValueError, match="is or contains the input"):
        run(spark, str(corpus), target)
    assert sorted(os.listdir(corpus)) == sorted([".skip", "_skip", "a.txt", "b.txt.gz", "empty.txt"])


def test_output_reached_by_a_wildcard_is_refused(spark, tmp_path):
    for name in ("my dir", "été"):
        (tmp_path / "g" / name).mkdir(parents=True)
        (tmp_path / "g" / name / "a.txt").write_text("a b")
    for name in ("my dir", "été"):
        with pytest.raises(ValueError, match="is or contains the input"):
            run(spark, f"{tmp_path}/g/*/a.txt", str(tmp_path / "g" / name))
    assert (tmp_path / "g" / "my dir" / "a.txt").read_text() == "a b"


def test_relative_output_is_refused(spark, corpus):
    with pytest.raises(ValueError, match="is or contains the input"):
        run(spark, str(corpus), os.path.relpath(corpus))
    assert (corpus / "a.txt").exists()


def test_jobs_refuse_the_folder_of_their_table(spark, tmp_path):
    table = str(tmp_path / "my tables" / "lines")
    spark.createDataFrame([(1, 1, 0, 0, "a\t1")], "line_id long, run_id long, part_file int, line_no long, line string").write.parquet(table)
    lines = spark.read.parquet(table)
    for job in (jobs.sort_job, jobs.filter_job):
        with pytest.raises(ValueError, match="is or contains the input"):
            job(lines, str(tmp_path / "my tables"))
    assert lines.count() == 1


def test_bad_line_is_quoted_unchanged(spark, tmp_path):
    lines = spark.createDataFrame([(7, 1, "a\t1"), (8, 1, "word\t")], "line_id long, run_id long, line string")
    with pytest.raises(ValueError, match="line_id 8: 'word\t'"):
        jobs.sort_job(lines.repartition(2).checkpoint(), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "job, lines, expected",
    [
        (jobs.sort_folder, b"b\t2\na,10\nc\t 2\t\nb\t2\n", b"10\ta\n2\tb\n2\tb\n2\tc\n"),
        (functools.partial(jobs.filter_folder, k=2), b"2\tb\n10,a\n2\tc\n1\td\n", b"10\ta\n2\tb\n2\tc\n"),
    ],
)
def test_jobs_from_files_to_files(spark, tmp_path, job, lines, expected):
    src, out = tmp_path / "in", tmp_path / "out"
    src.mkdir()
    (src / "part-0").write_bytes(lines)
    (src / "_hidden").write_bytes(b"bad\n")
    job(spark, str(src), str(out))
    assert part_bytes(out) == expected
    (src / "part-1").write_bytes(b"bad\t\n")
    with pytest.raises(ValueError, match="'bad\t'"):
        job(spark, str(src), str(out))
    with pytest.raises(ValueError, match="is or contains the input"):
        job(spark, str(src), str(tmp_path))
    with pytest.raises(PySparkException):
        job(spark, str(tmp_path / "missing"), str(out))
    assert part_bytes(out) == expected


@pytest.mark.parametrize(
    "job",
    [
        lambda lines, out, bad: jobs.rank_lines_job(lines, out, bad),
        lambda lines, out, bad: jobs.filter_lines_job(lines, out, bad),
        lambda lines, out, bad: jobs.merge_count_lines(lines, bad),
        lambda lines, out, bad: jobs.top_words_from_count_lines(lines, bad),
    ],
)
def test_tolerant_jobs_refuse_a_quarantine_folder_that_holds_their_table(spark, tmp_path, job):
    table = str(tmp_path / "bad" / "lines")
    spark.createDataFrame([(1, 1, "1\t1"), (2, 1, "a")], "line_id long, run_id long, line string").write.parquet(table)
    lines = spark.read.parquet(table)
    for source in (lines, lines.groupBy("line_id", "run_id", "line").count()):
        with pytest.raises(ValueError, match="is or contains the input"):
            job(source, str(tmp_path / "out"), str(tmp_path / "bad"))
    assert lines.count() == 2
    assert job(lines, str(tmp_path / "out"), str(tmp_path / "quarantine")).count() == 1
    assert [r.reason for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()] == ["fields"]
