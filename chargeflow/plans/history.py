"""Reports and tables over the whole snapshot history.

A snapshot is all landed records of one file; its time is the UTC time in the
file name, never the order of arrival.  Per snapshot and site ID the *used*
record is the one with the greatest ``DateLastStatusUpdate`` text (NULL
lowest).  Snapshot order is derived from a per-file table whose size is the
number of landed files, so it is the only thing ever broadcast here; every
per-site step is keyed by site ID and shuffles on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chargeflow.functions import list_length, snapshot_time, unit_count
from chargeflow.operators import latest_per_key

SNAP = "snapshot_at"
# Fields that make up a record's content: everything except lineage and the
# status-update time, which changes without the site changing.
NON_CONTENT = ("source_file", "DateLastStatusUpdate")


def with_snapshot_time(records: DataFrame) -> DataFrame:
    return records.withColumn(SNAP, snapshot_time("source_file"))


def snapshot_index(records: DataFrame) -> DataFrame:
    """``(source_file, snapshot_at, snap_idx)``: files numbered 1.. by snapshot time.

    One row per landed file; the window runs over that small table only."""
    files = records.select("source_file").distinct().withColumn(SNAP, snapshot_time("source_file"))
    return files.withColumn("snap_idx", F.row_number().over(Window.orderBy(SNAP, "source_file")))


def content_columns(records: DataFrame) -> list[str]:
    return [c for c in records.columns if c not in NON_CONTENT and c != SNAP]


def used_records(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The used record per (source_file, non-NULL ID), with the chosen ``columns``."""
    cols = columns if columns is not None else [c for c in records.columns
                                                if c not in ("source_file", "ID")]
    keyed = records.where(F.col("ID").isNotNull())
    return latest_per_key(keyed, ["source_file", "ID"], "DateLastStatusUpdate", cols)


def row_fingerprint(records: DataFrame) -> Column:
    """SHA-256 of a whole row's JSON text: equal for identical rows, and 32 bytes
    to shuffle instead of the row (feed rows carry kilobytes of free text)."""
    return F.sha2(F.to_json(F.struct(*records.columns)), 256)


# Free-text fields no report reads; distinct records leave them behind.
FREE_TEXT = ("UsageCost", "GeneralComments")


def distinct_records(records: DataFrame, drop: tuple[str, ...] = FREE_TEXT) -> DataFrame:
    """Records identical in every field counted once, keyed by their fingerprint,
    carrying every column except ``drop``."""
    keep = [c for c in records.columns if c not in drop]
    return records.select(*keep, row_fingerprint(records).alias("_fp")).dropDuplicates(["_fp"]) \
        .drop("_fp")


def row_multiplicity(records: DataFrame, keys: list[str], carry: list[str] = ()) -> DataFrame:
    """Distinct whole rows (by fingerprint) with their repeat count ``_n``, their
    ``keys`` and the ``carry`` columns; exact repeats combine map-side before
    the shuffle, which moves only the fingerprint and these columns."""
    return records.select(*keys, *carry, row_fingerprint(records).alias("_fp")) \
        .groupBy("_fp", *keys) \
        .agg(F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(c) for c in carry])


def element_units(connections: Column) -> Column:
    """Sum of physical units over a connections array (NULL counts 1, below 0 counts 0)."""
    return F.aggregate(F.coalesce(connections, F.array()), F.lit(0).cast("long"),
                       lambda acc, c: acc + unit_count(c["Quantity"]).cast("long"))


def snapshot_inventory(records: DataFrame) -> DataFrame:
    """Per snapshot file: records, distinct sites, NULL-ID records, repeated rows,
    connections and physical units."""
    per_row = records.select(
        "*", F.coalesce(list_length("Connections"), F.lit(0)).alias("_conns"),
        element_units(F.col("Connections")).alias("_units"))
    m = row_multiplicity(per_row, ["source_file", "ID"], ["_conns", "_units"])
    n = F.col("_n")
    return m.groupBy("source_file").agg(
        F.sum(n).alias("records"),
        F.count_distinct("ID").alias("distinct_sites"),
        F.sum(F.when(F.col("ID").isNull(), n).otherwise(0)).alias("null_id_records"),
        (F.sum(n) - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum(n * F.col("_conns")).cast("long").alias("connections"),
        F.sum(n * F.col("_units")).cast("long").alias("units"),
    ).select("source_file", snapshot_time("source_file").alias(SNAP), "records", "distinct_sites",
             "null_id_records", "repeated_rows", "connections", "units")


def deduplicate_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One record per (source_file, non-NULL ID) plus the quarantine of NULL-ID rows.

    The kept record is the most recently updated one and carries
    ``record_count``, the number of rows it stood for."""
    cols = [c for c in records.columns if c not in ("source_file", "ID")]
    keyed = records.where(F.col("ID").isNotNull())
    rank = F.struct(F.col("DateLastStatusUpdate").isNotNull(), F.col("DateLastStatusUpdate"))
    kept = keyed.groupBy("source_file", "ID").agg(
        F.max_by(F.struct(*cols), rank).alias("_r"), F.count(F.lit(1)).alias("record_count"))
    kept = kept.select("source_file", "ID", *[F.col(f"_r.{c}").alias(c) for c in cols], "record_count")
    quarantine = records.where(F.col("ID").isNull()).withColumn("reason", F.lit("null_id"))
    return kept, quarantine


def duplicate_record_report(records: DataFrame) -> DataFrame:
    """Site IDs carried by two or more rows of one file, exact repeats told from conflicts."""
    m = row_multiplicity(records.where(F.col("ID").isNotNull()), ["source_file", "ID"])
    g = m.groupBy("source_file", "ID").agg(F.sum("_n").alias("records"),
                                           F.count(F.lit(1)).alias("distinct_records"))
    return g.where(F.col("records") >= 2).select(
        "source_file", "ID", "records", "distinct_records",
        (F.col("distinct_records") > 1).alias("conflicting"))


FILL_FIELDS = ("ID", "UUID", "OperatorID", "DateCreated", "DatePlanned", "AddressInfo",
               "AddressInfo.StateOrProvince", "AddressInfo.Postcode", "AddressInfo.Latitude",
               "OperatorInfo", "Connections")


def field_fill_rates(records: DataFrame, fields: tuple[str, ...] = FILL_FIELDS) -> DataFrame:
    """Per file and field: rows, non-NULL rows and the fill rate, in one aggregation."""
    aliases = {f: f"f{i}" for i, f in enumerate(fields)}
    wide = records.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(F.col(f)).alias(a) for f, a in aliases.items()])
    stacked = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(a).alias("non_null"))
                                  for f, a in aliases.items()]))
    out = wide.select("source_file", "rows", stacked.alias("s"))
    return out.select("source_file", "s.field", "rows", "s.non_null",
                      (F.col("s.non_null") / F.col("rows")).alias("fill_rate"))


def site_presence(records: DataFrame) -> DataFrame:
    """Distinct (source_file, ID) pairs of non-NULL IDs, numbered by snapshot."""
    idx = snapshot_index(records)
    pres = records.where(F.col("ID").isNotNull()).select("source_file", "ID").distinct()
    return pres.join(F.broadcast(idx), "source_file")


def removed_sites(records: DataFrame) -> DataFrame:
    """Sites seen in some snapshot but missing from the newest one."""
    pres = site_presence(records)
    newest = snapshot_index(records).agg(F.max("snap_idx")).first()[0]
    per_id = pres.groupBy("ID").agg(F.max(SNAP).alias("last_seen_at"),
                                    F.max("snap_idx").alias("_last"),
                                    F.count(F.lit(1)).cast("int").alias("snapshots_present"))
    return per_id.where(F.col("_last") < F.lit(newest)).select("ID", "last_seen_at",
                                                               "snapshots_present")


def site_churn_per_snapshot(records: DataFrame) -> DataFrame:
    """New, returning and removed sites at each snapshot."""
    idx = snapshot_index(records)
    pres = site_presence(records)
    w = Window.partitionBy("ID").orderBy("snap_idx")
    flagged = pres.select(
        "ID", "snap_idx", F.lag("snap_idx").over(w).alias("_prev"),
        F.lead("snap_idx").over(w).alias("_next"))
    arrivals = flagged.select(
        F.col("snap_idx").alias("at"),
        F.col("_prev").isNull().cast("long").alias("new_sites"),
        (F.col("_prev").isNotNull() & (F.col("_prev") < F.col("snap_idx") - 1)).cast("long")
        .alias("returning_sites"),
        F.lit(0).cast("long").alias("removed_sites"))
    # A site leaves at the snapshot after its presence when it is absent there.
    leavers = flagged.where(F.col("_next").isNull() | (F.col("_next") > F.col("snap_idx") + 1)) \
        .select((F.col("snap_idx") + 1).alias("at"), F.lit(0).cast("long").alias("new_sites"),
                F.lit(0).cast("long").alias("returning_sites"),
                F.lit(1).cast("long").alias("removed_sites"))
    counts = arrivals.unionByName(leavers).groupBy("at").agg(
        F.sum("new_sites").alias("new_sites"), F.sum("returning_sites").alias("returning_sites"),
        F.sum("removed_sites").alias("removed_sites"))
    out = F.broadcast(idx).join(counts, idx["snap_idx"] == counts["at"], "left")
    return out.select(SNAP, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                              for c in ("new_sites", "returning_sites", "removed_sites")])


def operator_site_trend(records: DataFrame) -> DataFrame:
    """Distinct sites per snapshot and operator (NULL operator its own group)."""
    return records.groupBy("source_file", "OperatorID").agg(F.count_distinct("ID").alias("sites")) \
        .select(snapshot_time("source_file").alias(SNAP), "OperatorID", "sites")


def connection_change_log(records: DataFrame) -> DataFrame:
    """Power or quantity changes of each connection between consecutive snapshots
    of its site that both contain it."""
    used = used_records(records, ["Connections"])
    conns = used.select("source_file", "ID", F.posexplode("Connections").alias("_pos", "c")) \
        .where(F.col("c.ID").isNotNull())
    # A record listing one connection ID twice contributes its first element.
    first = conns.groupBy("source_file", "ID", F.col("c.ID").alias("connection_id")).agg(
        F.min_by(F.struct(F.col("c.PowerKW").alias("kw"), F.col("c.Quantity").alias("q")),
                 F.col("_pos")).alias("v"))
    first = first.withColumn(SNAP, snapshot_time("source_file"))
    w = Window.partitionBy("ID", "connection_id").orderBy(SNAP, "source_file")
    seq = first.select("ID", "connection_id", SNAP, F.col("v.kw").alias("new_power_kw"),
                       F.col("v.q").alias("new_quantity"),
                       F.lag("v").over(w).alias("_old"))
    changed = seq.where(F.col("_old").isNotNull() & (
        ~F.col("_old.kw").eqNullSafe(F.col("new_power_kw"))
        | ~F.col("_old.q").eqNullSafe(F.col("new_quantity"))))
    return changed.select("ID", "connection_id", SNAP, F.col("_old.kw").alias("old_power_kw"),
                          "new_power_kw", F.col("_old.q").alias("old_quantity"), "new_quantity")


def snapshot_diff(records: DataFrame, old_file: str | None = None,
                  new_file: str | None = None) -> DataFrame:
    """Sites added, removed or changed between two snapshots (default: the two
    latest by snapshot time), comparing each ID's set of distinct contents."""
    if old_file is None or new_file is None:
        latest = snapshot_index(records).orderBy(F.col("snap_idx").desc()).limit(2).collect()
        if len(latest) < 2:
            raise ValueError("snapshot_diff needs two snapshots")
        new_file = new_file or latest[0]["source_file"]
        old_file = old_file or latest[1]["source_file"]
    cols = content_columns(records)
    keyed = records.where(F.col("ID").isNotNull())

    def side(path: str, flag: str) -> DataFrame:
        # A SHA-256 of the content stands in for it, so the join shuffles
        # 32 bytes per record instead of the feed's free text.
        digest = F.sha2(F.to_json(F.struct(*[c for c in cols if c != "ID"])), 256)
        return keyed.where(F.col("source_file") == path).select(
            "ID", digest.alias("content")).distinct().withColumn(flag, F.lit(True))

    o, n = side(old_file, "_old"), side(new_file, "_new")
    j = o.join(n, ["ID", "content"], "full")
    per_id = j.groupBy("ID").agg(
        F.max(F.col("_old").isNotNull()).alias("in_old"),
        F.max(F.col("_new").isNotNull()).alias("in_new"),
        F.max(F.col("_old").isNull() | F.col("_new").isNull()).alias("differs"))
    kind = (F.when(~F.col("in_old"), "added").when(~F.col("in_new"), "removed")
            .when(F.col("differs"), "changed"))
    return per_id.select("ID", kind.alias("change_type")).where(F.col("change_type").isNotNull())


def evse_status_changes(records: DataFrame) -> DataFrame:
    """Status-code changes of each connection between consecutive snapshots of
    its site that both contain it (NULL against a code counts as a change).

    Uses each snapshot's used record per site and, where a record lists a
    connection ID twice, its first element."""
    used = used_records(records, ["Connections"])
    conns = used.select("source_file", "ID", F.posexplode("Connections").alias("_pos", "c")) \
        .where(F.col("c.ID").isNotNull())
    first = conns.groupBy("source_file", "ID", F.col("c.ID").alias("connection_id")).agg(
        F.min_by(F.col("c.StatusTypeID"), F.col("_pos")).alias("status"))
    first = first.withColumn(SNAP, snapshot_time("source_file"))
    w = Window.partitionBy("ID", "connection_id").orderBy(SNAP, "source_file")
    seq = first.select("ID", "connection_id", SNAP, F.lag("status").over(w).alias("old_status"),
                       F.col("status").alias("new_status"),
                       F.lag(SNAP).over(w).alias("_prev"))
    return seq.where(F.col("_prev").isNotNull() & ~F.col("old_status").eqNullSafe(F.col("new_status"))) \
        .drop("_prev")


def snapshot_volume_drops(records: DataFrame, max_drop: float = 0.1) -> DataFrame:
    """Snapshots whose record count or distinct sites fell by more than
    ``max_drop`` (a share) from the previous snapshot, a sign of a truncated feed.

    Counts come from one aggregation per file; the window then runs over the
    per-file table, whose size is the number of landed files."""
    per_file = records.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("ID").alias("distinct_sites"))
    per_file = per_file.withColumn(SNAP, snapshot_time("source_file"))
    w = Window.orderBy(SNAP, "source_file")
    prev_r, prev_s = F.lag("records").over(w), F.lag("distinct_sites").over(w)
    out = per_file.select(
        "source_file", SNAP, "records", "distinct_sites",
        F.when(prev_r > 0, (prev_r - F.col("records")) / prev_r).alias("record_drop"),
        F.when(prev_s > 0, (prev_s - F.col("distinct_sites")) / prev_s).alias("site_drop"))
    return out.where((F.col("record_drop") > max_drop) | (F.col("site_drop") > max_drop))
