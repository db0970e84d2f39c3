"""Helpers that every operator of this subpackage shares: work tables, and this package on the Python workers."""

from __future__ import annotations

import ctypes
import os
import tempfile
import zipfile
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import wordrank
from wordrank.tables import new_work_dir

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Give this package to the application's Python workers, once per application.

    The functions that run there are imported from it, so a worker that is used
    again keeps its loaded models and word caches. Where the package is
    installed on the workers as well, the copy is the same.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = Path(wordrank.__file__).resolve().parent
    archive = os.path.join(tempfile.mkdtemp(prefix="wordrank-"), "wordrank-package.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for path in sorted(root.rglob("*.py")):
            z.write(path, Path("wordrank") / path.relative_to(root))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def give_back_memory() -> None:
    """Return to the system what earlier tasks of this Python worker left behind; called when a task begins."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if os.name == "posix" else None
    if trim:
        trim(0)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a new table in the cluster's shared folder, and read from there.

    Cuts the lineage: what follows neither repeats the work nor sees other row
    numbers when an executor is lost.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def columns(df: DataFrame) -> list[np.ndarray]:
    """The columns of ``df``, numbers without nulls, on the driver.

    They come as Arrow batches: as rows, each number would become an object, which
    takes some twenty times the memory, in the JVM and again in Python.
    """
    return [column.to_numpy() for column in df.toArrow().columns]


def rows_in(docs: DataFrame, listed: DataFrame, keep: bool) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` and text are listed (``[doc_id, text_hash]``), or with ``keep`` false the others.

    Listed rows that are repeated are returned once. The two helper columns get
    longer names than any column of ``docs``.
    """
    tail = "_" * max(map(len, docs.columns))
    row_id, row_text = f"id{tail}", f"text{tail}"

    def keyed(rows: DataFrame, text_hash) -> DataFrame:
        return rows.withColumns({row_id: F.coalesce(F.col("doc_id").cast("string"), F.lit("")), row_text: text_hash})

    docs = keyed(docs, F.xxhash64(F.coalesce("text", F.lit(""))))
    listed = keyed(listed, F.col("text_hash")).select(row_id, row_text)
    found = docs.join(listed, [row_id, row_text], "left_semi" if keep else "left_anti")
    return (found.dropDuplicates([row_id, row_text]) if keep else found).drop(row_id, row_text)
