"""The feed's history kept as changes from snapshot to snapshot instead of full dumps.

``contents`` holds every distinct record once, under a digest of all its fields.  ``changes``
tells for each snapshot how many copies of a record came (above 0) or went (below 0)
since the snapshot before; the first one is all additions.  Adding up a record's
changes gives its copies in any snapshot, so repeats and records without ID come back too.

A snapshot is placed by the time in its name.  One that arrives late changes only its own
entries and those of the snapshot after it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chargeflow.plans.history import row_fingerprint
from chargeflow.sources.merge_store import MergeStore

KEY = "record_key"


def _in_order(found: dict[str, datetime]) -> list[str]:
    return sorted(found, key=lambda path: (found[path], path))


def _keyed(records: DataFrame) -> DataFrame:
    return records.withColumn(KEY, row_fingerprint(records.drop("source_file")))


def archive_snapshots(store: MergeStore, records: DataFrame, found: dict[str, datetime]) -> None:
    """Take those of the snapshots ``found`` (files and their times) into the archive that it lacks."""
    known = store.merged()
    new = {path: at for path, at in found.items() if path not in known}
    if not new:
        return
    files, spark = _in_order(known | new), store.spark
    after, before = dict(zip(files, files[1:])), dict(zip(files[1:], files))
    redone = new.keys() | {after[p] for p in new if p in after}
    fresh = _keyed(records.where(F.col("source_file").isin(list(new))))
    counts = fresh.groupBy("source_file", KEY).agg(F.count(F.lit(1)).alias("copies"))
    stored = (redone | {before[p] for p in redone if p in before}) - new.keys()
    if stored:
        counts = counts.unionByName(archived_copies(store, stored))
    # A snapshot's copies count for its own change, and against that of the next one.
    steps = [(p, p, 1) for p in files if p in redone] + [(before[p], p, -1) for p in redone if p in before]
    steps = F.broadcast(spark.createDataFrame(steps, "source_file string, changed string, sign int"))  # two rows a file
    changes = counts.join(steps, "source_file").groupBy(F.col("changed").alias("source_file"), KEY) \
        .agg(F.sum(F.col("copies") * F.col("sign")).alias("change")).where("change != 0")
    contents = fresh.drop("source_file").dropDuplicates([KEY])
    if known:
        changes = changes.unionByName(store.table("changes").where(~F.col("source_file").isin(list(redone))))
        contents = contents.join(store.parts("contents").select(KEY), KEY, "left_anti")
    version = store.new_version()
    changes.write.parquet(f"{version}/changes")
    contents.write.parquet(f"{version}/contents")
    store.put_in_force(version, known | new)


def archived_copies(store: MergeStore, wanted: set[str]) -> DataFrame:
    """``source_file``, record key and number of ``copies`` for the ``wanted`` snapshots."""
    files = _in_order(store.merged())
    rows = [(path, place) for place, path in enumerate(files)]
    places = store.spark.createDataFrame(rows, "source_file string, place int")  # one row a file
    asked = [place for path, place in rows if path in wanted]
    in_time = Window.partitionBy(KEY).orderBy("place")
    held = store.table("changes").join(F.broadcast(places), "source_file").select(
        KEY, F.sum("change").over(in_time).alias("copies"), F.greatest("place", F.lit(min(asked))).alias("start"),
        (F.least(F.lead("place", 1, len(files)).over(in_time), F.lit(max(asked) + 1)) - 1).alias("end"))
    held = held.where("copies > 0 AND start <= end").select(KEY, "copies", F.explode(F.sequence("start", "end")).alias("place"))
    return held.join(F.broadcast(places.where(F.col("place").isin(asked))), "place").select("source_file", KEY, "copies")


def restored_records(store: MergeStore, wanted: set[str]) -> DataFrame:
    """The records of the ``wanted`` snapshots as they were landed, from the archive alone."""
    back = archived_copies(store, wanted).join(store.parts("contents"), KEY)
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return back.withColumn("copy", copies).drop(KEY, "copies", "copy")


def archive_report(store: MergeStore, records: DataFrame) -> DataFrame:
    """Per archived snapshot: records added, removed and restored.

    Every snapshot is restored and compared with its landed ``records``, where these are still
    there; a difference raises ValueError."""
    found = store.merged()
    columns = [c for c in restored_records(store, set(found)).columns if c in records.columns]
    sides = [_keyed(df.select(columns)).select("source_file", KEY, F.lit(back).alias("back"), F.lit(1 - back).alias("landed"))
             for df, back in ((restored_records(store, set(found)), 1), (records.where(F.col("source_file").isin(list(found))), 0))]
    copies = sides[0].unionByName(sides[1]).groupBy("source_file", KEY).agg(F.sum("back").alias("back"), F.sum("landed").alias("landed"))
    restored = copies.groupBy("source_file").agg(
        F.sum("back").alias("restored"), F.sum("landed").alias("landed"), F.sum(F.abs(F.col("back") - F.col("landed"))).alias("wrong"))
    changed = store.table("changes").groupBy("source_file").agg(
        F.sum(F.greatest("change", F.lit(0))).alias("added"), F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("removed"))
    rows = restored.join(changed, "source_file", "left").na.fill(0).collect()  # one row a file
    if wrong := [r.source_file for r in rows if r.landed and r.wrong]:
        raise ValueError(f"the archive does not give back {min(wrong)} as it was landed")
    told = [(r.source_file, found[r.source_file], r.added, r.removed, r.restored) for r in rows]
    return store.spark.createDataFrame(told, "source_file string, snapshot_at timestamp, added bigint, removed bigint, restored bigint")
