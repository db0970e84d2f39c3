import datetime as dt

from wordrank.operators.lines import first_deliveries, late_lines, lines_of_visible_files

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)
LINE_SCHEMA = "line_id long, file_id long, byte_offset long, text string, written_at timestamp, arrived_at timestamp"


def test_late_lines_exclude_exactly_one_hour(spark):
    rows = [
        (1, 1, 0, "a", T0, T0 + dt.timedelta(hours=1)),
        (2, 1, 2, "b", T0, T0 + dt.timedelta(hours=1, microseconds=1)),
        (3, 1, 4, None, T0, T0 + dt.timedelta(hours=3)),
    ]
    got = {r.line_id: r.delay_seconds for r in late_lines(spark.createDataFrame(rows, LINE_SCHEMA)).collect()}
    assert got == {2: 3600.000001, 3: 10800.0}


def test_first_delivery_keeps_the_earliest_copy(spark):
    rows = [
        (1, 1, 0, "a b", T0, T0 + dt.timedelta(hours=5)),
        (1, 1, 0, "a b", T0, T0 + dt.timedelta(minutes=1)),
        (1, 1, 0, "a b", T0, T0 + dt.timedelta(minutes=1)),
        (2, 1, 4, None, T0, T0),
    ]
    got = sorted(tuple(r) for r in first_deliveries(spark.createDataFrame(rows, LINE_SCHEMA)).collect())
    assert got == [(1, 1, 0, "a b", T0, T0 + dt.timedelta(minutes=1)), (2, 1, 4, None, T0, T0)]


def test_hidden_and_unknown_files_are_skipped(spark):
    files = spark.createDataFrame(
        [(1, "/c/a.txt"), (2, "/c/_SUCCESS"), (3, "/c/.a.txt.crc"), (4, "/c/_tmp/b.txt")], "file_id long, path string"
    )
    lines = spark.createDataFrame([(i, f) for i, f in enumerate([1, 2, 3, 4, 5, 1])], "line_id long, file_id long")
    assert sorted(r.line_id for r in lines_of_visible_files(lines, files).collect()) == [0, 3, 5]
