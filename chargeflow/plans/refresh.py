"""The refresh entry point: newest snapshot to bronze, silver tables and gold views."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.operators import row_counts
from chargeflow.plans import layers
from chargeflow.plans.gold import GOLD_VIEW_SQL, charger_master_info
from chargeflow.sources import landing
from chargeflow.sources.tables import publish_view, switch_table, write_version


def full_refresh(spark: SparkSession, snapshots: DataFrame, records: DataFrame, zones: DataFrame,
                 location: str, run_at: datetime | str | None = None,
                 source_label: str = layers.DEFAULT_SOURCE_NAME,
                 bronze_name: str = layers.BRONZE_TABLE, fmt: str = "parquet") -> DataFrame:
    """Rebuild bronze, location, EVSE and connector from the newest snapshot.

    ``snapshots`` is the listing of snapshot files and ``records`` the landed
    records (``source_file`` plus site fields), e.g. from
    :func:`chargeflow.sources.landing.read_json_snapshot`.  The snapshot is chosen
    before anything is written, so an empty landing folder fails cleanly.  Each step
    reads what the step before wrote, and the tables are switched to their new
    versions only when all four are complete.  Returns
    ``(table_name, row_count)`` for the four tables."""
    chosen = landing.latest_snapshot(snapshots)
    return rebuild_tables(spark, landing.snapshot_records(records, chosen.path), zones, location, run_at, source_label,
                          bronze_name, fmt)


def rebuild_tables(spark: SparkSession, records: DataFrame, zones: DataFrame, location: str,
                   run_at: datetime | str | None = None, source_label: str = layers.DEFAULT_SOURCE_NAME,
                   bronze_name: str = layers.BRONZE_TABLE, fmt: str = "parquet") -> DataFrame:
    """The four tables from one snapshot's records, as :func:`full_refresh` makes them."""
    names = {"bronze": bronze_name, "location": layers.LOCATION_TABLE, "evse": layers.EVSE_TABLE,
             "connector": layers.CONNECTOR_TABLE}
    versions = {}

    def written(step: str, df: DataFrame) -> DataFrame:
        versions[names[step]] = write_version(df, names[step], location, fmt)
        return spark.read.format(fmt).load(versions[names[step]])

    b = written("bronze", layers.bronze(records, run_at, source_label))
    sites = written("location", layers.silver_location(b, zones, bronze_name))
    devices = written("evse", layers.silver_evse(b, sites))
    written("connector", layers.silver_connector(b, devices))
    for name, version in versions.items():
        switch_table(spark, name, version, fmt)
    return row_counts({n: spark.table(n) for n in names.values()})


def soundness(records: DataFrame, previous: str | None, newest: str, min_share: float = 0.9) -> DataFrame:
    """Whether the newest snapshot holds enough to replace the previous one's tables.

    One row per measure, each a count of distinct sites: all, those with coordinates, with an operator
    and with connections.  A measure passes if it is above 0 and at least ``min_share`` of its
    previous value; ``published`` is true if all pass."""
    measures = {
        "sites": F.lit(True), "operator_sites": F.col("OperatorID").isNotNull(), "equipped_sites": F.size("Connections") > 0,
        "located_sites": F.col("AddressInfo.Latitude").isNotNull() & F.col("AddressInfo.Longitude").isNotNull()}
    files_ = [newest] if previous is None else [previous, newest]
    sites = records.where(F.col("source_file").isin(files_) & F.col("ID").isNotNull()).groupBy(
        (F.col("source_file") == newest).alias("new"), "ID").agg(
        *(F.coalesce(F.max(held), F.lit(False)).alias(name) for name, held in measures.items()))
    counts = sites.agg(*(F.count_if(F.col(name) & (F.col("new") == new)).alias(f"{name}_{int(new)}")
                         for name in measures for new in (False, True)))
    listed = F.array(*(F.struct(F.lit(name).alias("measure"), F.col(f"{name}_0").alias("previous_value"),
                                F.col(f"{name}_1").alias("newest_value")) for name in measures))

    def passed(m: Column) -> Column:
        return (m["newest_value"] > 0) & (m["newest_value"] >= min_share * m["previous_value"])

    return counts.select(listed.alias("all")).select(F.explode("all").alias("m"), F.forall("all", passed).alias("published")) \
        .select("m.*", passed(F.col("m")).alias("passed"), "published")


def refresh_from_landing(spark: SparkSession, folder: str, name: str, zones: DataFrame, location: str,
                         run_at: datetime) -> DataFrame:
    """Rebuild all tables from the snapshot ``name`` in a landing folder and return the master
    charger listing over them."""
    listed = landing.list_snapshots(landing.list_folder(spark, folder), folder)
    chosen = listed.where(F.element_at(F.split("path", "/"), -1) == name)
    records = landing.read_json_snapshot(spark, landing.latest_snapshot(chosen).path)
    full_refresh(spark, chosen, records, zones, location, run_at)
    return charger_master_info(*map(spark.table, (layers.LOCATION_TABLE, layers.EVSE_TABLE, layers.CONNECTOR_TABLE)))


def publish_gold_views(spark: SparkSession, location_table: str = layers.LOCATION_TABLE,
                       evse_table: str = layers.EVSE_TABLE,
                       connector_table: str = layers.CONNECTOR_TABLE) -> DataFrame:
    """Create or replace the five gold views over the silver tables and return
    each view's row count right after publishing."""
    for name, sql in GOLD_VIEW_SQL.items():
        publish_view(spark, name, sql.format(location=location_table, evse=evse_table,
                                             connector=connector_table))
    counts = row_counts({name: spark.table(name) for name in GOLD_VIEW_SQL},
                        name_col="view_name")
    return counts.select("view_name", F.col("row_count").cast("long"))
