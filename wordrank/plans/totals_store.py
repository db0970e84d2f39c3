"""A versioned word-totals table that applies each partial count exactly once.

Layout below the store's folder::

    v=<n>/totals    word, cnt, updated_at     -- the whole table after version n
    v=<n>/applied   tally_id                  -- tallies first applied in version n
    _commits/       one text line per committed version

A version becomes visible only when its commit line is written, after both of
its folders are complete, so readers never see half a merge. A version whose
writing was interrupted is rewritten by the next attempt. Tallies already
listed as applied by a committed version are skipped, so rerunning a merge with
the same input adds nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wordrank.operators.totals import distinct_tallies, upsert_totals


class TotalsStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        """Committed version numbers, ascending."""
        try:
            rows = self.spark.read.text(f"{self.root}/_commits").collect()
        except AnalysisException:
            return []
        return sorted({int(r.value) for r in rows})

    def totals(self) -> DataFrame:
        """The current totals ``[word, cnt, updated_at]``."""
        versions = self.versions()
        if not versions:
            raise LookupError(f"no committed totals in {self.root}")
        return self.spark.read.parquet(f"{self.root}/v={versions[-1]}/totals")

    def applied(self) -> DataFrame | None:
        """``[tally_id]`` of every tally applied by a committed version."""
        paths = [f"{self.root}/v={v}/applied" for v in self.versions()]
        return self.spark.read.parquet(*paths) if paths else None

    def _commit(self, totals: DataFrame, applied: DataFrame) -> int:
        versions = self.versions()
        version = versions[-1] + 1 if versions else 1
        totals.write.mode("overwrite").parquet(f"{self.root}/v={version}/totals")
        applied.write.mode("overwrite").parquet(f"{self.root}/v={version}/applied")
        self.spark.createDataFrame([(str(version),)], "value string").coalesce(1).write.mode("append").text(
            f"{self.root}/_commits"
        )
        return version

    def initialize(self, totals: DataFrame) -> int:
        """Commit ``totals`` as the first version; an existing store is left as it is."""
        versions = self.versions()
        if versions:
            return versions[-1]
        empty = self.spark.createDataFrame([], "tally_id bigint")
        return self._commit(totals.select("word", "cnt", "updated_at"), empty)

    def apply(self, tallies: DataFrame) -> int:
        """Merge the not yet applied tallies into a new version and commit it; returns that version."""
        fresh = distinct_tallies(tallies)
        applied = self.applied()
        if applied is not None:
            fresh = fresh.join(applied, "tally_id", "left_anti")
        merged = upsert_totals(self.totals(), fresh)
        return self._commit(merged, fresh.select("tally_id"))
