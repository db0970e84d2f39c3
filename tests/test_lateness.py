"""The lateness report follows arrival times, wherever batches begin."""

import datetime as dt
import os
import random

import pytest
from wordrank.streaming.lateness import read_lateness_report, start_lateness_report

START = dt.datetime(2026, 3, 1)


def plain_report(rows):
    """Row by row, as the report is defined."""
    hours = {}
    for arrived, written in rows:
        mark = max((w for a, w in rows if a < arrived), default=None)
        start = written.replace(minute=0, second=0)
        late = mark is not None and start + dt.timedelta(hours=1) <= mark - dt.timedelta(hours=2)
        hours.setdefault(start, [0, 0])[late] += 1
    end = max(w for _, w in rows) - dt.timedelta(hours=2)
    return sorted((h, *n) for h, n in hours.items() if h + dt.timedelta(hours=1) <= end)


@pytest.mark.parametrize("cuts", [[], [9, 30, 31]])
def test_report_is_the_same_for_any_batches(spark, tmp_path, cuts):
    chance = random.Random(5)
    # Several rows share each arrival time, also across the cuts.
    arrivals = [START + dt.timedelta(minutes=20 * (k // 4)) for k in range(60)]
    rows = [(a, a - dt.timedelta(minutes=chance.choice([0, 1, 30, 200, 500]))) for a in arrivals]
    schema = "arrived_at timestamp, written_at timestamp"
    for low, high in zip([0, *cuts], [*cuts, len(rows)]):
        spark.createDataFrame(rows[low:high], schema).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(schema).parquet(str(tmp_path / "in"))
        start_lateness_report(stream, str(tmp_path / "t"), str(tmp_path / "c")).awaitTermination()
    got = sorted(map(tuple, read_lateness_report(spark, str(tmp_path / "t")).collect()))
    assert got == plain_report(rows) and any(late for _, _, late in got)
