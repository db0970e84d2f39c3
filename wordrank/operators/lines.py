"""Delivered-line hygiene: visible files, first deliveries, one copy per line, late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordrank.functions.paths import is_visible

LINE_COLUMNS = ["line_id", "file_id", "byte_offset", "text", "written_at", "arrived_at"]


def visible_file_ids(files: DataFrame) -> DataFrame:
    """``[file_id]`` of files whose name starts with neither ``_`` nor ``.``."""
    return files.where(is_visible("path")).select("file_id").distinct()


def lines_of_visible_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of ``lines`` whose ``file_id`` names a visible file; other rows are dropped."""
    return lines.join(visible_file_ids(files), "file_id", "left_semi")


def first_deliveries(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``: the copy with the earliest ``arrived_at``, all columns unchanged.

    A single aggregation on ``line_id`` (the struct minimum orders by arrival
    first); copies equal in ``line_id`` and ``arrived_at`` are identical, so the
    pick is deterministic.
    """
    rest = [c for c in LINE_COLUMNS if c not in ("line_id", "arrived_at")]
    first = lines.groupBy("line_id").agg(F.min(F.struct("arrived_at", *rest)).alias("f"))
    return first.select("line_id", *[F.col(f"f.{c}").alias(c) for c in rest], F.col("f.arrived_at").alias("arrived_at"))


def one_copy_per_line(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``, any copy: copies of a line share their text."""
    return lines.dropDuplicates(["line_id"])


def late_lines(lines: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Rows delivered more than ``max_delay_seconds`` after being written, with the delay in seconds."""
    delay = F.unix_micros("arrived_at") - F.unix_micros("written_at")
    return lines.where(delay > max_delay_seconds * 1_000_000).select(
        "line_id", "file_id", "written_at", "arrived_at", (delay / F.lit(1_000_000.0)).alias("delay_seconds")
    )
