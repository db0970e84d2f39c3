"""Run a query on Spark and its reference SQL on DuckDB over the same Parquet tables and compare the rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "wordrank" / "plans" / "sql"
TABLES = ["corpus_lines", "corpus_files", "runs", "freq_lines", "ranked_lines", "word_tallies", "word_totals"]


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "item"):
        return v.item()
    return v


def normalize(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def compare(spark_cols, spark_rows, sql_cols, sql_rows, ordered: bool = False) -> str | None:
    """None when equal, else a short description of the difference."""
    if list(spark_cols) != list(sql_cols):
        return f"columns differ: {spark_cols} vs {sql_cols}"
    a, b = normalize(spark_rows), normalize(sql_rows)
    if ordered:
        if a != b:
            first = next(i for i, (x, y) in enumerate(zip(a + [None] * len(b), b + [None] * len(a))) if x != y)
            return f"order or rows differ at {first}: {a[first:first+2]} vs {b[first:first+2]}"
        return None
    ca, cb = Counter(a), Counter(b)
    if ca != cb:
        only_a = list((ca - cb).elements())[:3]
        only_b = list((cb - ca).elements())[:3]
        return f"{len(a)} vs {len(b)} rows; only spark {only_a}; only sql {only_b}"
    return None
