"""Bringing stored silver tables up to a newer snapshot, and telling what changed.

Old and new rows are compared as multisets: both sides are grouped by everything but
their audit times, so repeats count and one shuffle finds all differences.  Rows that
did not change keep the times at which they came in.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chargeflow.sources.merge_store import MergeStore

AUDIT = ["modified", "processed"]
CHANGES = "table_name string, rows_before bigint, rows_removed bigint, rows_added bigint, rows_after bigint"


def differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each distinct row (apart from its audit times) with how often it is in ``old`` and
    ``new``, and the latest audit times there."""
    columns = [c for c in new.columns if c not in AUDIT]
    sides = [df.select(*columns, F.struct(*AUDIT).alias("times"), F.lit(k).alias("side")) for k, df in enumerate((old, new))]
    mine = [F.when(F.col("side") == k, F.col("times")) for k in range(2)]
    return sides[0].unionByName(sides[1]).groupBy(*columns).agg(
        F.count(mine[0]).cast("int").alias("before"), F.count(mine[1]).cast("int").alias("after"),
        F.max(mine[0]).alias("old_times"), F.max(mine[1]).alias("new_times"))


def applied(changes: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of the new side; those also in the old one keep their old audit times."""
    kept = F.array_repeat("old_times", F.least("before", "after"))
    added = F.array_repeat("new_times", F.greatest(F.col("after") - F.col("before"), F.lit(0)))
    rows = changes.where("after > 0").withColumn("times", F.explode(F.concat(kept, added)))
    return rows.select(*(F.col(f"times.{c}").alias(c) if c in AUDIT else F.col(c) for c in columns))


def refresh_tables(spark: SparkSession, store: MergeStore, tables: dict[str, DataFrame],
                   merged: dict[str, datetime]) -> DataFrame:
    """Bring the tables in ``store`` to ``tables``; ``merged`` names the snapshots they stand for.

    All tables come into force together once each is written, so a run that stops
    half-way changes nothing and can be repeated.  Returns for each table its rows before and
    after, and how many were removed and added."""
    known, version, counts = store.merged(), store.new_version(), []
    for name, new in tables.items():
        old = store.table(name) if known else new.where("false")
        seen = Observation(name)
        changes = differences(old, new).observe(
            seen, F.sum("before").alias("rows_before"), F.sum(F.greatest(F.expr("before - after"), F.lit(0))).alias("rows_removed"),
            F.sum(F.greatest(F.expr("after - before"), F.lit(0))).alias("rows_added"), F.sum("after").alias("rows_after"))
        # Removed rows are dropped only after the counts are taken.
        applied(changes, new.columns).write.parquet(f"{version}/{name}")
        found = seen.get
        counts.append((name, *(int(found[c] or 0) for c in ("rows_before", "rows_removed", "rows_added", "rows_after"))))
    if not known or any(removed or added for _, _, removed, added, _ in counts) or merged.keys() - known.keys():
        store.put_in_force(version, known | merged)
    return spark.createDataFrame(counts, CHANGES)
