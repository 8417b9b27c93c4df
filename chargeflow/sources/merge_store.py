"""Tables that merges keep up to date between runs.

Each run that merges something writes a new version ``<folder>/v-<number>`` with
the table's ``rows``, or several tables by name, and the list of ``snapshots`` merged so far.  The list is put
in place last, by a rename, so a run that stops half-way leaves the version before
it in force.  Earlier versions stay for the store's retention policy.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.functions.columns import utc_datetime
from chargeflow.sources import files

SNAPSHOTS = "source_file string, snapshot_at timestamp"


class MergeStore:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _versions(self) -> list[str]:
        return sorted(n for n in files.names(self.spark, self.folder) if n.startswith("v-"))

    def _current(self) -> str | None:
        for name in reversed(self._versions()):
            if files.exists(self.spark, f"{self.folder}/{name}/snapshots"):
                return f"{self.folder}/{name}"
        return None

    def merged(self) -> dict[str, datetime]:
        """Snapshot files merged so far, with their times; one entry per file."""
        current = self._current()
        if current is None:
            return {}
        rows = self.spark.read.schema(SNAPSHOTS).parquet(f"{current}/snapshots")
        return {r[0]: utc_datetime(r[1]) for r in rows.select("source_file", F.unix_micros("snapshot_at")).collect()}

    def table(self, name: str = "rows") -> DataFrame:
        """The rows of the version in force; there must be one."""
        return self.spark.read.parquet(f"{self._current()}/{name}")

    def parts(self, name: str) -> DataFrame:
        """The rows that all versions put in force so far added to table ``name``, for tables that only grow."""
        versions = [f"{self.folder}/{v}" for v in self._versions() if files.exists(self.spark, f"{self.folder}/{v}/snapshots")]
        return self.spark.read.option("mergeSchema", "true").parquet(*(f"{v}/{name}" for v in versions))

    def commit(self, rows: DataFrame, merged: dict[str, datetime]) -> None:
        version = self.new_version()
        rows.write.parquet(f"{version}/rows")
        self.put_in_force(version, merged)

    def new_version(self) -> str:
        """The folder for a next version, to write its tables into."""
        last = max((int(n[2:]) for n in self._versions()), default=0)
        return f"{self.folder}/v-{last + 1:09d}"

    def put_in_force(self, version: str, merged: dict[str, datetime]) -> None:
        self.spark.createDataFrame(list(merged.items()), SNAPSHOTS).coalesce(1).write.parquet(f"{version}/_snapshots")
        files.rename(self.spark, f"{version}/_snapshots", f"{version}/snapshots")
