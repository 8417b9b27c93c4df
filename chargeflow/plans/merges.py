"""Incremental tables kept up to date snapshot by snapshot.

Each merge is a keyed full outer join between the current table and one
snapshot's rows, so it runs as one shuffle on the key and never loads the table
onto the driver.  The first load takes all snapshots, sites and versions in one pass;
the jobs in :mod:`chargeflow.jobs` then merge only those that came since, oldest first.
"""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from chargeflow.functions import feed_time, list_length, power_decimal, snapshot_time
from chargeflow.operators import expand_by_quantity, latest_per_key
from chargeflow.plans.history import distinct_records
from chargeflow.sources import files

SITE_COLUMNS = ["UUID", "OperatorID", "operator_title", "state", "latitude", "longitude"]


def site_view(used: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The current-sites columns of records (plus ``keep`` columns)."""
    return used.select(
        *(keep or []), "ID", "UUID", "OperatorID", F.col("OperatorInfo.Title").alias("operator_title"),
        F.col("AddressInfo.StateOrProvince").alias("state"),
        F.col("AddressInfo.Latitude").alias("latitude"),
        F.col("AddressInfo.Longitude").alias("longitude"))


CURRENT_SITES_SCHEMA = T.StructType([
    T.StructField("ID", T.LongType()), T.StructField("UUID", T.StringType()),
    T.StructField("OperatorID", T.LongType()), T.StructField("operator_title", T.StringType()),
    T.StructField("state", T.StringType()), T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()), T.StructField("first_seen_at", T.TimestampType()),
    T.StructField("last_seen_at", T.TimestampType()), T.StructField("in_latest", T.BooleanType()),
])


def upsert_sites(current: DataFrame, incoming: DataFrame, incoming_at: datetime,
                 newest_at: datetime) -> DataFrame:
    """Merge one snapshot's used site records (``site_view``) into the current-sites table.

    A row is replaced only by a snapshot at least as new as the one it came from,
    so merging a snapshot twice, or an older one late, changes nothing.
    ``newest_at`` is the newest snapshot time merged so far, including this one."""
    at = F.lit(incoming_at).cast("timestamp")
    inc = incoming.select("ID", *[F.col(c).alias(f"i_{c}") for c in SITE_COLUMNS])
    cur = current.select("ID", *[F.col(c).alias(f"c_{c}") for c in SITE_COLUMNS],
                         "first_seen_at", "last_seen_at")
    has_inc = F.col("_inc_present")
    j = cur.join(inc.withColumn("_inc_present", F.lit(True)), "ID", "full")
    take_new = has_inc.isNotNull() & (F.col("last_seen_at").isNull() | (at >= F.col("last_seen_at")))
    first = F.when(has_inc.isNull(), F.col("first_seen_at")).otherwise(
        F.least(F.col("first_seen_at"), at))
    last = F.when(has_inc.isNull(), F.col("last_seen_at")).otherwise(
        F.greatest(F.col("last_seen_at"), at))
    out = j.select(
        "ID",
        *[F.when(take_new, F.col(f"i_{c}")).otherwise(F.col(f"c_{c}")).alias(c) for c in SITE_COLUMNS],
        first.alias("first_seen_at"), last.alias("last_seen_at"))
    return out.withColumn("in_latest", F.col("last_seen_at") == F.lit(newest_at).cast("timestamp"))


def first_sites(records: DataFrame, newest_at: datetime) -> DataFrame:
    """The current-sites table of many snapshots at once, as merging them in turn gives it.

    One aggregate per ID picks the newest snapshot's most recently updated record;
    records that tie are told apart by their content, so the pick never varies."""
    rows = site_view(records.where(F.col("ID").isNotNull()),
                     keep=[snapshot_time("source_file").alias("at"), "DateLastStatusUpdate"])
    updated = F.col("DateLastStatusUpdate")
    rank = F.struct(F.col("at"), updated.isNotNull().alias("has"), updated.alias("updated"),
                    F.xxhash64(*SITE_COLUMNS).alias("content"))
    found = rows.groupBy("ID").agg(F.max_by(F.struct(*SITE_COLUMNS), rank).alias("r"),
                                   F.min("at").alias("first_seen_at"), F.max("at").alias("last_seen_at"))
    return found.select("ID", "r.*", "first_seen_at", "last_seen_at",
                        (F.col("last_seen_at") == F.lit(newest_at).cast("timestamp")).alias("in_latest"))


HISTORY_SCHEMA = T.StructType([
    T.StructField("ID", T.LongType()), T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()), T.StructField("is_current", T.BooleanType()),
    T.StructField("UUID", T.StringType()), T.StructField("OperatorID", T.LongType()),
    T.StructField("operator_title", T.StringType()), T.StructField("state", T.StringType()),
    T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
    T.StructField("connection_count", T.IntegerType()), T.StructField("content_hash", T.StringType()),
])

HISTORY_VALUES = ["UUID", "OperatorID", "operator_title", "state", "latitude", "longitude",
                  "connection_count", "content_hash"]


def history_view(used: DataFrame, content: list[str], keep: list[str] | None = None) -> DataFrame:
    """Used records as history values plus a SHA-256 of their whole content.

    The hash stands in for the content in comparisons, so the history table
    never stores the feed's long free-text fields."""
    digest = F.sha2(F.to_json(F.struct(*[c for c in content if c != "ID"])), 256)
    return used.select(
        *(keep or []), "ID", "UUID", "OperatorID", F.col("OperatorInfo.Title").alias("operator_title"),
        F.col("AddressInfo.StateOrProvince").alias("state"),
        F.col("AddressInfo.Latitude").alias("latitude"),
        F.col("AddressInfo.Longitude").alias("longitude"),
        list_length("Connections").alias("connection_count"), digest.alias("content_hash"))


def used_contents(views: DataFrame) -> DataFrame:
    """One row per snapshot and ID from all its records (``history_view`` with their
    ``source_file`` and ``DateLastStatusUpdate``).

    Several distinct records can share the greatest update time.  ``content_hash`` then
    stands for the set of their contents, so a change in any of them shows; the other
    values are those of the smallest record, compared column by column, NULL first."""
    shown = [c for c in HISTORY_VALUES if c != "content_hash"]
    tied = views.groupBy("source_file", "ID", "DateLastStatusUpdate").agg(
        F.min(F.struct(*shown)).alias("r"), F.array_sort(F.collect_set("content_hash")).alias("hashes"))
    used = latest_per_key(tied, ["source_file", "ID"], "DateLastStatusUpdate", ["r", "hashes"])
    content = F.when(F.size("hashes") == 1, F.col("hashes")[0]).otherwise(F.sha2(F.array_join("hashes", ","), 256))
    return used.select("source_file", "ID", "r.*", content.alias("content_hash"))


def scd2_merge(history: DataFrame, incoming: DataFrame, incoming_at: datetime,
               last_merged_at: datetime | None = None) -> DataFrame:
    """Close and open versions for one snapshot's used records (``history_view``).

    Unchanged sites keep their open version; changed sites get their open
    version closed at this snapshot and a new one opened; sites the snapshot
    lacks are closed.  One full outer join on ID against the open versions
    (closed versions pass through it unmatched) yields every output row, so the
    history is read once per merge.  Merging the newest merged snapshot again
    changes nothing; a snapshot older than ``last_merged_at`` is ignored, since
    versions are opened and closed in snapshot order."""
    if last_merged_at is not None and incoming_at < last_merged_at:
        return history
    at = F.lit(incoming_at).cast("timestamp")
    h = history.select(*[F.col(c).alias(f"h_{c}") for c in history.columns])
    inc = incoming.select(*[F.col(c).alias(f"i_{c}") for c in incoming.columns])
    j = h.join(inc, (F.col("h_ID") == F.col("i_ID")) & F.col("h_is_current"), "full")
    has_h, has_i = F.col("h_ID").isNotNull(), F.col("i_ID").isNotNull()
    same = has_h & has_i & (F.col("h_content_hash") == F.col("i_content_hash"))
    closes = has_h & F.col("h_is_current") & ~same
    old = F.when(has_h, F.struct(
        F.col("h_ID").alias("ID"), F.col("h_valid_from").alias("valid_from"),
        F.when(closes, at).otherwise(F.col("h_valid_to")).alias("valid_to"),
        (F.col("h_is_current") & ~closes).alias("is_current"),
        *[F.col(f"h_{c}").alias(c) for c in HISTORY_VALUES]))
    new = F.when(has_i & ~same, F.struct(
        F.col("i_ID").alias("ID"), at.alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"), F.lit(True).alias("is_current"),
        *[F.col(f"i_{c}").alias(c) for c in HISTORY_VALUES]))
    rows = j.select(F.explode(F.filter(F.array(old, new), lambda r: r.isNotNull())).alias("r"))
    return rows.select("r.*")


def first_history(views: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The version history of many snapshots at once, as merging them in turn gives it.

    ``views`` holds the used records (``history_view``) with their ``source_file``,
    ``snapshots`` the files as ``snapshot_index`` numbers them.  A version is a run of
    consecutive snapshots with equal content; the snapshot after the run closes it."""
    index = snapshots.withColumn("next_at", F.lead("snapshot_at").over(Window.orderBy("snap_idx")))
    site = Window.partitionBy("ID").orderBy("snap_idx")
    rows = views.join(F.broadcast(index), "source_file")  # one row per landed file
    goes_on = (F.lag("snap_idx").over(site) == F.col("snap_idx") - 1) \
        & (F.lag("content_hash").over(site) == F.col("content_hash"))
    rows = rows.withColumn("opens", F.when(goes_on, 0).otherwise(1)) \
        .withColumn("version", F.sum("opens").over(site))
    found = rows.groupBy("ID", "version").agg(
        F.min("snapshot_at").alias("valid_from"), F.max_by("next_at", "snap_idx").alias("valid_to"),
        F.min_by(F.struct(*HISTORY_VALUES), "snap_idx").alias("r"))
    return found.select("ID", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "r.*")


UNITS_SCHEMA = T.StructType([
    T.StructField("location_id", T.LongType()), T.StructField("evse_id", T.LongType()),
    T.StructField("ordinal", T.IntegerType()), T.StructField("power_kw", T.DecimalType(7, 2)),
    T.StructField("connector_type", T.StringType()),
])
UNIT_KEY = ["location_id", "evse_id", "ordinal"]


def snapshot_units(records: DataFrame) -> DataFrame:
    """Units of one snapshot keyed (site, connection, ordinal): identical records
    once, NULL site or connection IDs skipped, one row per key."""
    distinct = distinct_records(records.where(F.col("ID").isNotNull()))
    conns = distinct.select(F.col("ID").alias("location_id"), F.explode("Connections").alias("c")) \
        .where(F.col("c.ID").isNotNull())
    units = expand_by_quantity(conns, F.col("c.Quantity"))
    rows = units.select("location_id", F.col("c.ID").alias("evse_id"), "ordinal",
                        power_decimal(F.col("c.PowerKW")).alias("power_kw"),
                        F.col("c.ConnectionType.Title").alias("connector_type"))
    return rows.dropDuplicates(UNIT_KEY)


def merge_units(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Insert new unit keys, update present ones and delete keys the snapshot lacks.

    Returns the merged table with an ``action`` column (insert, update, keep or
    delete); deleted rows are those a writer drops."""
    cur = current.select(*UNIT_KEY, F.struct("power_kw", "connector_type").alias("_cur"))
    inc = incoming.select(*UNIT_KEY, F.struct("power_kw", "connector_type").alias("_inc"))
    j = cur.join(inc, UNIT_KEY, "full")
    action = (F.when(F.col("_inc").isNull(), "delete").when(F.col("_cur").isNull(), "insert")
              .when(F.col("_cur").eqNullSafe(F.col("_inc")), "keep").otherwise("update"))
    return j.select(*UNIT_KEY, F.col("_inc.power_kw").alias("power_kw"),
                    F.col("_inc.connector_type").alias("connector_type"), action.alias("action"))


def file_key(path: str) -> str:
    """Stable partition name for one landed file."""
    return hashlib.sha1(path.encode("utf-8")).hexdigest()[:20]


LEDGER_SCHEMA = T.StructType([
    T.StructField("storage_path", T.StringType()), T.StructField("file_key", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty one before the first run wrote it."""
    if files.exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def write_history_files(records: DataFrame, files: list[str], history_path: str) -> None:
    """Write the bronze history rows of ``files``, one partition per file.

    Dynamic partition overwrite replaces exactly those files' partitions, so a
    re-run after a stop rewrites a half-written file instead of appending twice."""
    keys = F.create_map(*[x for f in files for x in (F.lit(f), F.lit(file_key(f)))])
    rows = records.where(F.col("source_file").isin(files)).select(
        F.col("source_file").alias("storage_path"), "ID", "UUID",
        feed_time("DateCreated").alias("created_timestamp"),
        keys[F.col("source_file")].alias("file_key"))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_key").parquet(history_path))


def record_loaded(spark: SparkSession, files: list[str], ledger_path: str, at: datetime) -> None:
    """Append ledger rows marking ``files`` as loaded."""
    rows = [(f, file_key(f), at) for f in files]
    spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(ledger_path)


def backfill_bronze_history(spark: SparkSession, records: DataFrame, snapshots: DataFrame,
                            history_path: str, ledger_path: str, at: datetime) -> DataFrame:
    """Load every listed snapshot file not yet in the ledger into the append-only
    bronze history, then return the history as readers see it.

    Readers only see partitions whose file the ledger lists, so a file is either
    wholly present or absent.  The list of pending files is bounded by the
    number of landed files."""
    ledger = _read_or_empty(spark, ledger_path, LEDGER_SCHEMA)
    pending = [r["path"] for r in snapshots.join(
        ledger.select(F.col("storage_path").alias("path")), "path", "left_anti")
        .orderBy("modification_time", "path").select("path").collect()]
    if pending:
        write_history_files(records, pending, history_path)
        record_loaded(spark, pending, ledger_path, at)
    return read_history(spark, history_path, ledger_path)


def read_history(spark: SparkSession, history_path: str, ledger_path: str) -> DataFrame:
    ledger = _read_or_empty(spark, ledger_path, LEDGER_SCHEMA).select("file_key").distinct()
    schema = T.StructType([T.StructField("storage_path", T.StringType()),
                           T.StructField("ID", T.LongType()), T.StructField("UUID", T.StringType()),
                           T.StructField("created_timestamp", T.TimestampType()),
                           T.StructField("file_key", T.StringType())])
    hist = _read_or_empty(spark, history_path, schema)
    return hist.join(F.broadcast(ledger), "file_key", "left_semi").select(
        "storage_path", "ID", "UUID", "created_timestamp")

