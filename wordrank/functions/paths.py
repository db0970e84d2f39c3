"""Path expressions: hidden files and output paths that would overwrite their input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_name(path: str | Column) -> Column:
    """Last segment of a slash-separated path."""
    path = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(path, r"[^/]*\z", 0)


def is_visible(path: str | Column) -> Column:
    """A file is visible unless its name starts with ``_`` or ``.``, as markers and temporary files do."""
    name = file_name(path)
    return ~(name.startswith("_") | name.startswith("."))


def input_folder(input_path: str | Column) -> Column:
    """The folder an input path reads: a last segment holding a glob character is dropped, then trailing slashes."""
    p = F.col(input_path) if isinstance(input_path, str) else input_path
    without_glob = F.when(
        file_name(p).rlike(r"[*?]"), F.regexp_replace(p, r"[^/]*\z", "")
    ).otherwise(p)
    return F.regexp_replace(without_glob, r"/+\z", "")


def overwrites_input(input_path: str | Column, output_path: str | Column) -> Column:
    """True when the output folder is the input folder or one of its ancestors."""
    out = F.col(output_path) if isinstance(output_path, str) else output_path
    src = input_folder(input_path)
    dst = F.regexp_replace(out, r"/+\z", "")
    return (src == dst) | src.startswith(F.concat(dst, F.lit("/")))
