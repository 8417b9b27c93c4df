"""Streaming jobs over snapshot files as they land.

Landed record files (``source_file`` plus the site fields, the layout of the
records table) are read with Spark's file source one file per micro-batch,
oldest modification time first.  Every job is a keyed streaming aggregation,
so its state lives in Spark's checkpointed state store and a restart resumes
from the last committed batch.

The sink is idempotent: each micro-batch writes the keys it changed to its
own folder ``<output>/batch_id=<n>`` with overwrite, so a batch replayed after
a failure replaces its own output instead of adding to it.  Readers merge the
batch folders, taking each key's row from its newest batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from chargeflow.functions import canonical_text, snapshot_time
from chargeflow.schemas import RECORD


def read_record_stream(spark: SparkSession, folder: str, fmt: str = "parquet",
                       files_per_batch: int = 1) -> DataFrame:
    """Landed record files of ``folder`` as a stream, with each file's ``arrival``
    (its modification time)."""
    df = (spark.readStream.format(fmt).schema(RECORD)
          .option("maxFilesPerTrigger", files_per_batch).option("latestFirst", "false")
          .load(folder))
    return df.select("*", F.col("_metadata.file_modification_time").alias("arrival"))


def _batch_writer(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch_id={batch_id}")
    return write


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_to_end(updates: DataFrame, checkpoint: str, output: str, name: str) -> StreamingQuery:
    """Run a keyed aggregation over every file available now, then stop.

    ``update`` mode emits only the keys a batch changed.  State is kept in RocksDB, on
    the executors' disks, so it may outgrow their memory."""
    conf = updates.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)  # a query keeps the store that it starts with
    try:
        q = (updates.writeStream.outputMode("update").queryName(name)
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_batch_writer(output))
             .trigger(availableNow=True).start())
    finally:
        conf.set(STATE_STORE, before)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def merged_output(spark: SparkSession, output: str, keys: list[str]) -> DataFrame:
    """Each key's row from the newest batch that changed it.

    Rows of one key are few (one per batch that touched it), so the window
    over a key never holds a large group."""
    df = spark.read.parquet(output)
    newest = F.max("batch_id").over(Window.partitionBy(*keys))
    return df.withColumn("_newest", newest).where(F.col("batch_id") == F.col("_newest")) \
        .drop("_newest", "batch_id")


def state_counts(records: DataFrame) -> DataFrame:
    """Records per file and canonical state."""
    state = canonical_text(F.col("AddressInfo.StateOrProvince"))
    return records.groupBy("source_file", state.alias("state")).agg(F.count(F.lit(1)).alias("records"))


def first_sightings(records: DataFrame) -> DataFrame:
    """Per site ID, the earliest-arriving file that contained it."""
    first = F.min(F.struct(F.col("arrival"), F.col("source_file")))
    return records.where(F.col("ID").isNotNull()).groupBy("ID").agg(first.alias("_first")) \
        .select("ID", F.col("_first.source_file").alias("first_file"),
                F.col("_first.arrival").alias("first_arrival"))


def latest_site_state(records: DataFrame) -> DataFrame:
    """Per site ID, the used record of the newest snapshot seen so far.

    The ranking is (snapshot time, has status time, status time), so within a
    snapshot the most recently updated record wins and a late file of an older
    snapshot can never replace a newer one."""
    snap = snapshot_time("source_file")
    upd = F.col("DateLastStatusUpdate")
    rank: Column = F.struct(snap.alias("s"), upd.isNotNull().alias("p"), upd.alias("u"))
    values = F.struct(
        snap.alias("snapshot_at"), F.col("UUID"), F.col("OperatorID"),
        F.col("AddressInfo.StateOrProvince").alias("state"),
        F.col("AddressInfo.Latitude").alias("latitude"),
        F.col("AddressInfo.Longitude").alias("longitude"))
    agg = records.where(F.col("ID").isNotNull()).groupBy("ID").agg(F.max_by(values, rank).alias("v"))
    return agg.select("ID", "v.snapshot_at", "v.UUID", "v.OperatorID", "v.state", "v.latitude",
                      "v.longitude")


STREAM_KEYS = {
    "state_counts": ["source_file", "state"],
    "first_sightings": ["ID"],
    "latest_site_state": ["ID"],
}


def run_stream(spark: SparkSession, kind: str, folder: str, checkpoint: str, output: str,
               fmt: str = "parquet", files_per_batch: int = 1) -> DataFrame:
    """Run one of the snapshot streams over the files in ``folder`` and return the
    merged result.  Calling it again with the same checkpoint picks up only new
    files."""
    build = {"state_counts": state_counts, "first_sightings": first_sightings,
             "latest_site_state": latest_site_state}[kind]
    run_to_end(build(read_record_stream(spark, folder, fmt, files_per_batch)), checkpoint, output, f"snapshot_{kind}")
    return merged_output(spark, output, STREAM_KEYS[kind])
