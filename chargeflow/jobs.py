"""Runnable jobs: each reads the feed tables of one folder and returns a DataFrame.

A folder holds the landed records (``poi_records``), recorded feed responses
(``api_responses``), the landing listing (``landing_files``) and the zone
polygons (``time_zones``), one Parquet dataset each.  Every job is a function
``(spark, folder) -> DataFrame`` composed from the library's operators.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.functions.columns import snapshot_time, utc_datetime
from chargeflow.plans import (
    approx,
    archive,
    documents,
    gold,
    history,
    incremental,
    layers,
    merges,
    models,
    overlap,
    refresh,
    reports,
    spatial,
    states,
    upgrades,
)
from chargeflow.session import run_folder, work_dir
from chargeflow.sources import api, field_profile, landing, snapshots
from chargeflow.sources.merge_store import MergeStore
from chargeflow.sources.tables import replace_table

# The landing folder the feed's snapshots are written to.
LANDING_FOLDER = "/data/landing/charge_sites/"


@dataclass
class FeedTables:
    spark: SparkSession
    folder: str
    landing_folder: str = LANDING_FOLDER

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    @property
    def records(self) -> DataFrame:
        return self.table("poi_records")

    @property
    def responses(self) -> DataFrame:
        return self.table("api_responses")

    @property
    def listing(self) -> DataFrame:
        return self.table("landing_files")

    @property
    def zones(self) -> DataFrame:
        return self.table("time_zones")

    @property
    def snapshots(self) -> DataFrame:
        return landing.list_snapshots(self.listing, self.landing_folder)

    @cached_property
    def latest(self) -> landing.Snapshot:
        return landing.latest_snapshot(self.snapshots)

    @property
    def newest_records(self) -> DataFrame:
        return landing.snapshot_records(self.records, self.latest.path)

    @property
    def run_at(self):
        # Runs are pinned to the time the chosen snapshot landed, so re-running
        # a job on the same inputs reproduces every ingest timestamp.
        return self.latest.modification_time

    @cached_property
    def bronze(self) -> DataFrame:
        return layers.bronze(self.newest_records, self.run_at)

    @cached_property
    def location(self) -> DataFrame:
        return layers.silver_location(self.bronze, self.zones)

    @cached_property
    def site_rows(self) -> DataFrame:
        """The location table without its time zone, for results that never read it."""
        return layers.silver_location(self.bronze, None)

    @cached_property
    def evse(self) -> DataFrame:
        return layers.silver_evse(self.bronze, self.site_rows)

    @cached_property
    def connector(self) -> DataFrame:
        return layers.silver_connector(self.bronze, self.evse)


def list_landing_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return FeedTables(spark, folder).snapshots


def latest_landing_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedTables(spark, folder)
    chosen = t.latest
    return t.snapshots.where(F.col("path") == chosen.path).select("path", "modification_time")


def bronze_sorted_by_id(spark: SparkSession, folder: str) -> DataFrame:
    b = FeedTables(spark, folder).bronze
    return b.select("ID", "UUID", "OperatorID", "created_timestamp", "DatePlanned").orderBy(
        b["ID"].asc_nulls_first())


def _stored(df: DataFrame, name: str, location: str | None) -> DataFrame:
    """Replace table ``name`` by ``df`` under ``location`` (by default a new folder); its rows."""
    spark = df.sparkSession
    return spark.read.parquet(replace_table(df, name, location or run_folder(spark, "silver-tables")))


def silver_location(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Replace the stored location table by that of the newest snapshot."""
    return _stored(FeedTables(spark, folder).location, layers.LOCATION_TABLE, location)


def silver_evse(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Replace the stored EVSE table by that of the newest snapshot."""
    return _stored(FeedTables(spark, folder).evse, layers.EVSE_TABLE, location)


def silver_connector(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Replace the stored connector table by that of the newest snapshot."""
    return _stored(FeedTables(spark, folder).connector, layers.CONNECTOR_TABLE, location)


def charger_master_info(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedTables(spark, folder)
    return gold.charger_master_info(t.site_rows, t.evse, t.connector)


def charger_count_by_state(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedTables(spark, folder)
    return gold.charger_count_by_state(t.site_rows, t.evse, t.connector)


def classify_charging_speed(spark: SparkSession, folder: str) -> DataFrame:
    return gold.classify_charging_speed(FeedTables(spark, folder).connector)


def charger_power_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return gold.charger_power_distribution(FeedTables(spark, folder).connector)


def charging_stations_over_time(spark: SparkSession, folder: str) -> DataFrame:
    return gold.charging_stations_over_time(FeedTables(spark, folder).site_rows)


def cumulative_stations_over_time(spark: SparkSession, folder: str) -> DataFrame:
    stations = gold.charging_stations_over_time(FeedTables(spark, folder).site_rows)
    return gold.cumulative_stations_over_time(stations)


def key_metrics(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedTables(spark, folder)
    return gold.key_metrics(t.site_rows, t.evse, t.connector)


def power_kw_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return gold.power_kw_histogram(FeedTables(spark, folder).connector)


def speed_class_by_state(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedTables(spark, folder)
    return gold.speed_class_by_state(t.site_rows, t.evse, t.connector)


def commissioning_by_month_and_state(spark: SparkSession, folder: str) -> DataFrame:
    return gold.commissioning_by_month_and_state(FeedTables(spark, folder).site_rows)


def sites_per_timezone(spark: SparkSession, folder: str) -> DataFrame:
    return gold.sites_per_timezone(FeedTables(spark, folder).location)


def orphan_evse(spark: SparkSession, folder: str) -> DataFrame:
    return gold.orphan_evse(FeedTables(spark, folder).evse)


def assign_timezone(spark: SparkSession, folder: str) -> DataFrame:
    from chargeflow.operators.geo import assign_timezone as assign
    t = FeedTables(spark, folder)
    pts = t.records.select("AddressInfo.Latitude", "AddressInfo.Longitude")
    return assign(pts, t.zones, lat="Latitude", lon="Longitude")


# ---------------------------------------------------------------- history


def _snapshot_files(records: DataFrame) -> dict[str, datetime]:
    """Landed files and their times in snapshot order; one row per file reaches the driver."""
    idx = history.snapshot_index(records).orderBy("snap_idx")
    return {r[0]: utc_datetime(r[1]) for r in idx.select("source_file", F.unix_micros("snapshot_at")).collect()}


def _merge_new(spark: SparkSession, records: DataFrame, store: str, load: Callable, merge: Callable,
               in_order: bool = False) -> DataFrame:
    """Bring the table in ``store`` up to date with the snapshots it has not merged yet.

    ``load(records, files)`` makes the table on the first run; ``merge(table, path, at,
    newest)`` then adds one snapshot, ``newest`` being the latest time merged before.  ``in_order`` tells that ``merge`` only takes
    snapshots later than all before."""
    kept = MergeStore(spark, store)
    merged, found = kept.merged(), _snapshot_files(records)
    new = {path: at for path, at in found.items() if path not in merged}
    if in_order and merged and new and min(new.values()) < max(merged.values()):
        # A late snapshot changes what was made of later ones, so all are loaded again.
        if gone := merged.keys() - found.keys():
            raise ValueError(f"a late snapshot needs all earlier ones, but {min(gone)} is no longer there")
        merged, new = {}, found
    if merged and not new:
        return kept.table()
    if merged:
        table, newest = kept.table(), max(merged.values())
        for path, at in new.items():
            table = merge(table, path, at, newest).checkpoint()
            newest = max(newest, at)
    else:
        table = load(records, new)
    kept.commit(table, merged | new)
    return kept.table()


def snapshot_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return history.snapshot_inventory(FeedTables(spark, folder).records)


def deduplicate_snapshot_records(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedTables(spark, folder)
    kept, quarantine = history.deduplicate_records(t.records)
    out = run_folder(spark, "dedup")
    kept.write.mode("overwrite").parquet(f"{out}/records")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/records").select(
        "source_file", "ID", "UUID", "OperatorID", "DateLastStatusUpdate", "record_count")


def duplicate_record_report(spark: SparkSession, folder: str) -> DataFrame:
    return history.duplicate_record_report(FeedTables(spark, folder).records)


def field_fill_rates(spark: SparkSession, folder: str) -> DataFrame:
    return history.field_fill_rates(FeedTables(spark, folder).records)


def removed_sites(spark: SparkSession, folder: str) -> DataFrame:
    return history.removed_sites(FeedTables(spark, folder).records)


def site_churn_per_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return history.site_churn_per_snapshot(FeedTables(spark, folder).records)


def operator_site_trend(spark: SparkSession, folder: str) -> DataFrame:
    return history.operator_site_trend(FeedTables(spark, folder).records)


def connection_change_log(spark: SparkSession, folder: str) -> DataFrame:
    return history.connection_change_log(FeedTables(spark, folder).records)


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedTables(spark, folder)
    diff = history.snapshot_diff(t.records)
    out = run_folder(spark, "snapshot-diff")
    diff.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def location_upsert_latest(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The current-sites table in ``store`` (by default a new one), with every snapshot merged."""
    records = FeedTables(spark, folder).records
    store = store or run_folder(spark, "current-sites")

    def load(rows, found):
        return merges.first_sites(rows, max(found.values()))

    def merge(table, path, at, newest):
        rows = merges.first_sites(records.where(F.col("source_file") == path), at)
        return merges.upsert_sites(table, rows.select("ID", *merges.SITE_COLUMNS), at, max(newest, at))

    return _merge_new(spark, records, store, load, merge)


def location_history_scd2(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The site version history in ``store`` (by default a new one), with every snapshot merged."""
    records = FeedTables(spark, folder).records
    store = store or run_folder(spark, "site-history")
    content = history.content_columns(records)

    def views(rows):
        # Hash every record's content before choosing the used records, so the
        # shuffle carries only the narrow history values and a 256-bit digest.
        narrow = merges.history_view(rows.where(F.col("ID").isNotNull()), content,
                                     keep=["source_file", "DateLastStatusUpdate"])
        return merges.used_contents(narrow)

    def load(rows, found):
        return merges.first_history(views(rows), history.snapshot_index(rows))

    def merge(table, path, at, newest):
        return merges.scd2_merge(table, views(records.where(F.col("source_file") == path)).drop("source_file"),
                                 at, newest)

    return _merge_new(spark, records, store, load, merge, in_order=True).drop("content_hash")


def connector_units_merge(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The current units table in ``store`` (by default a new one), with every snapshot merged.

    The first load takes the oldest snapshot and merges the later ones in turn."""
    records = FeedTables(spark, folder).records
    store = store or run_folder(spark, "current-units")

    def units(path):
        return merges.snapshot_units(records.where(F.col("source_file") == path))

    def load(rows, found):
        (oldest, newest), *later = found.items()
        table = units(oldest)
        for path, at in later:
            table, newest = merge(table, path, at, newest).checkpoint(), at
        return table

    def merge(table, path, at, newest):
        if at < newest:
            return table
        return merges.merge_units(table, units(path)).where(F.col("action") != "delete").drop("action")

    return _merge_new(spark, records, store, load, merge)


def bronze_history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedTables(spark, folder)
    out = run_folder(spark, "bronze-history")
    return merges.backfill_bronze_history(spark, t.records, t.snapshots, f"{out}/history",
                                          f"{out}/ledger", t.run_at)


# ---------------------------------------------------------------- newest-snapshot reports


def _distinct_newest(t: FeedTables) -> DataFrame:
    """The newest snapshot with records identical in every field counted once."""
    return history.distinct_records(t.newest_records)


def validate_snapshot_records(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The rules that records of the newest snapshot break.  Under ``output`` (by default a
    new folder) ``passed`` holds the records that break none, ``quarantine`` the others."""
    out = output or run_folder(spark, "validated")
    passed, quarantine = reports.validate_records(FeedTables(spark, folder).newest_records)
    passed.write.parquet(f"{out}/passed")
    quarantine.write.parquet(f"{out}/quarantine")
    return reports.broken_rules(spark.read.parquet(f"{out}/quarantine"))


def connection_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.connection_id_conflicts(FeedTables(spark, folder).newest_records)


def connector_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.connector_id_collisions(FeedTables(spark, folder).newest_records)


def connections_without_units(spark: SparkSession, folder: str) -> DataFrame:
    return reports.connections_without_units(FeedTables(spark, folder).newest_records)


def locations_without_connections(spark: SparkSession, folder: str) -> DataFrame:
    return reports.locations_without_connections(FeedTables(spark, folder).newest_records)


def number_of_points_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return reports.number_of_points_mismatch(FeedTables(spark, folder).newest_records)


def stale_status_sites(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedTables(spark, folder)
    return reports.stale_status_sites(t.newest_records, t.latest.path)


def state_value_variants(spark: SparkSession, folder: str) -> DataFrame:
    return reports.state_value_variants(FeedTables(spark, folder).newest_records)


def operator_title_variants(spark: SparkSession, folder: str) -> DataFrame:
    return reports.operator_title_variants(FeedTables(spark, folder).records)


def operator_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.operator_summary(_distinct_newest(FeedTables(spark, folder)))


def top_operators_by_units(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_operators_by_units(_distinct_newest(FeedTables(spark, folder)))


def top_cities_per_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_cities_per_state(FeedTables(spark, folder).newest_records)


def connector_type_mix_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.connector_type_mix_by_state(_distinct_newest(FeedTables(spark, folder)))


def power_capacity_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.power_capacity_by_state(_distinct_newest(FeedTables(spark, folder)))


def status_mix_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.status_mix_by_state(FeedTables(spark, folder).newest_records)


def grid_cell_density(spark: SparkSession, folder: str) -> DataFrame:
    return reports.grid_cell_density(_distinct_newest(FeedTables(spark, folder)))


def power_class_by_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return reports.power_class_by_snapshot(FeedTables(spark, folder).records)


def invalid_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    from chargeflow.operators.geo import assign_timezone as assign
    t = FeedTables(spark, folder)
    newest = t.newest_records
    lat, lon = F.col("AddressInfo.Latitude"), F.col("AddressInfo.Longitude")
    zoned = assign(newest.select(lat.alias("latitude"), lon.alias("longitude")), t.zones)
    return reports.invalid_coordinates(newest, zoned)


# ---------------------------------------------------------------- feed responses


def parse_api_responses(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Sites of the usable responses.  Unusable ones are written to ``quarantine`` (by
    default a new folder) with the reason."""
    t = FeedTables(spark, folder)
    api.quarantined_responses(t.responses).write.parquet(quarantine or run_folder(spark, "quarantined-responses"))
    return api.site_summary(api.parse_responses(t.responses))


def api_fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return api.fetch_outcomes(FeedTables(spark, folder).responses)


def _last_response_at(responses: DataFrame) -> datetime:
    last = api.classify_responses(responses).where("usable").agg(F.unix_micros(F.max("fetched_at"))).first()[0]
    if last is None:
        raise landing.NoSnapshotError("no usable feed response to land")
    return utc_datetime(last)


def next_fetch_requests(spark: SparkSession, folder: str, cap: int | None = None) -> DataFrame:
    """Requests for the next fetch: failed ones again, and quarters of areas with too many sites."""
    return api.next_requests(FeedTables(spark, folder).responses, cap)


def write_landing_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Land the usable feed responses as one snapshot, stamped with the time the
    last usable response arrived, in a fresh landing folder.  Elements that are no site
    objects are left out and kept in a folder beside it."""
    responses, landing_dir = FeedTables(spark, folder).responses, run_folder(spark, "landing")
    run_at = _last_response_at(responses)
    api.stray_elements(responses).write.parquet(f"{landing_dir}-stray")
    path = snapshots.write_snapshot(api.site_objects(responses), landing_dir, run_at)
    return snapshots.snapshot_report(spark, path)


# ---------------------------------------------------------------- refresh and views


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedTables(spark, folder)
    out = run_folder(spark, "warehouse")
    counts = refresh.full_refresh(spark, t.snapshots, t.records, t.zones, out, run_at=t.run_at)
    return spark.createDataFrame(counts.collect(), counts.schema)


def feed_to_gold(spark: SparkSession, folder: str, run_at: datetime | None = None,
                 store: str | None = None) -> DataFrame:
    """The whole way from fetched responses to the master charger listing.

    The sites of all usable responses are landed in ``store`` (by default a new folder) as one
    snapshot named by ``run_at``, by default the time of the last usable response.
    That snapshot alone then replaces the bronze, location, EVSE and connector tables, all
    when complete.  Unusable responses are kept under ``quarantine``.  Without any
    site nothing is landed and no table replaced."""
    t, store = FeedTables(spark, folder), store or run_folder(spark, "feed")
    run_at = run_at or _last_response_at(t.responses)
    sites = api.site_objects(t.responses)
    if sites.isEmpty():
        raise landing.NoSnapshotError("no usable feed response holds a site")
    quarantine = f"{store}/quarantine/{snapshots.snapshot_name(run_at)}"
    api.quarantined_responses(t.responses).write.mode("overwrite").parquet(f"{quarantine}/responses")
    api.stray_elements(t.responses).write.mode("overwrite").parquet(f"{quarantine}/elements")
    written = snapshots.write_snapshot(sites, f"{store}/landing", run_at)
    return refresh.refresh_from_landing(spark, f"{store}/landing", written.rsplit("/", 1)[-1], t.zones,
                                        f"{store}/tables", run_at)


def _previous_snapshot(t: FeedTables) -> tuple[str, datetime] | None:
    """The snapshot whose name has the greatest time before the newest one's."""
    name = snapshot_time(F.lit(t.latest.path))
    newest = utc_datetime(t.spark.range(1).select(F.unix_micros(name)).first()[0])
    earlier = [found for found in _snapshot_files(t.records).items() if found[1] < newest]
    return earlier[-1] if earlier else None


def incremental_silver_refresh(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """What the newest snapshot changes in the location, EVSE and connector tables in ``store``.

    A new store (the default) first gets the tables of the snapshot before."""
    t = FeedTables(spark, folder)
    kept = MergeStore(spark, store or run_folder(spark, "silver"))
    newest, previous = t.latest.path, _previous_snapshot(t)
    if previous and not kept.merged():
        path, at = previous
        before = layers.silver_tables(layers.bronze(landing.snapshot_records(t.records, path), at), t.zones)
        incremental.refresh_tables(spark, kept, before, {path: at})
    return incremental.refresh_tables(spark, kept, layers.silver_tables(t.bronze, t.zones), {newest: t.run_at})


def guarded_refresh(spark: SparkSession, folder: str, location: str | None = None, min_share: float = 0.9) -> DataFrame:
    """Replace the stored tables by those of the newest snapshot only if it is sound.

    Without a ``location`` the tables are new and first get the snapshot before."""
    t = FeedTables(spark, folder)
    newest, previous = t.latest, _previous_snapshot(t)
    found = refresh.soundness(t.records, previous[0] if previous else None, newest.path, min_share).collect()  # four rows
    if location is None:
        location = run_folder(spark, "guarded")
        path, at = previous or (None, newest.modification_time)
        records = t.records.where(F.col("source_file") == F.lit(path))
        refresh.rebuild_tables(spark, records, t.zones, location, at)
    if found[0]["published"]:
        refresh.rebuild_tables(spark, t.newest_records, t.zones, location, newest.modification_time)
    return spark.createDataFrame(found, "measure string, previous_value bigint, newest_value bigint, passed boolean, published boolean")


def location_documents(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The newest snapshot's sites as JSON documents, one per line under ``output`` (by default a new folder)."""
    t, output = FeedTables(spark, folder), output or run_folder(spark, "location-documents")
    made = documents.location_documents(t.newest_records, t.zones)
    made.write.json(output, ignoreNullFields=False)
    return spark.read.schema(made.schema).json(output)


def snapshot_change_archive(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Take all snapshots into the archive in ``store`` (by default a new one), restore and compare them."""
    records = FeedTables(spark, folder).records
    kept = MergeStore(spark, store or run_folder(spark, "snapshot-archive"))
    archive.archive_snapshots(kept, records, _snapshot_files(records))
    return archive.archive_report(kept, records)


def publish_gold_views(spark: SparkSession, folder: str) -> DataFrame:
    full_refresh(spark, folder)
    counts = refresh.publish_gold_views(spark)
    return spark.createDataFrame(counts.collect(), counts.schema)


# ---------------------------------------------------------------- estimates and overlap


def approx_distinct_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_by_state(FeedTables(spark, folder).records)


def approx_power_quantiles_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_power_quantiles_by_state(_distinct_newest(FeedTables(spark, folder)))


def approx_top_towns(spark: SparkSession, folder: str) -> DataFrame:
    return approx.top_towns(FeedTables(spark, folder).records)


def operator_cell_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return overlap.operator_cell_overlap(FeedTables(spark, folder).newest_records)


# ---------------------------------------------------------------- distances


def site_pairs_within_100m(spark: SparkSession, folder: str) -> DataFrame:
    work_dir(spark)
    return spatial.pairs_within(spatial.site_points(FeedTables(spark, folder).newest_records), 100.0)


def nearest_site_distance(spark: SparkSession, folder: str) -> DataFrame:
    work_dir(spark)
    pts = spatial.site_points(FeedTables(spark, folder).newest_records).checkpoint()
    out = spatial.nearest(pts, pts, exclude_same_id=True)
    return out.select("ID", "latitude", "longitude", F.col("target_id").alias("nearest_id"),
                      "distance_km")


def _points_and_fast(t: FeedTables) -> tuple[DataFrame, DataFrame]:
    """The newest snapshot's site points, and those of sites with a DC unit of 50 kW or more."""
    # Repeated records add neither points nor fast sites, so they need not be told apart.
    pts = spatial.site_points(t.newest_records).checkpoint()
    units = reports.connection_rows(t.newest_records.where(F.col("ID").isNotNull()), ["ID"])
    fast_ids = units.where((F.col("power_type") == "DC") & (F.col("power_kw") >= 50)
                           & (F.col("q") > 0)).select("ID").distinct()
    return pts, pts.join(fast_ids, "ID", "left_semi")


def nearest_fast_charger(spark: SparkSession, folder: str) -> DataFrame:
    work_dir(spark)
    out = spatial.nearest(*_points_and_fast(FeedTables(spark, folder)), exclude_same_id=False)
    return out.select("ID", "latitude", "longitude", F.col("target_id").alias("fast_id"),
                      "distance_km")


def coverage_gaps_by_cell(spark: SparkSession, folder: str, max_km: float = 50.0) -> DataFrame:
    """Grid cells whose sites are all far from any fast charger."""
    return spatial.coverage_gaps(nearest_fast_charger(spark, folder), max_km)


def fast_charging_reach(spark: SparkSession, folder: str, range_km: float = 250.0,
                        start_id: int | None = None) -> DataFrame:
    """How many drives from fast charger to fast charger lead to each of them."""
    work_dir(spark)
    _, fast = _points_and_fast(FeedTables(spark, folder))
    return spatial.stops_from(fast.checkpoint(), range_km, start_id)


def fast_charger_upgrade_plan(spark: SparkSession, folder: str, max_km: float = 50.0) -> DataFrame:
    """Sites to upgrade to fast charging, most useful first, until every site has a fast charger near."""
    return upgrades.upgrade_plan(nearest_fast_charger(spark, folder), max_km)


def resolve_site_state(spark: SparkSession, folder: str) -> DataFrame:
    """A state code for every site of the newest snapshot."""
    work_dir(spark)
    return states.resolve_states(FeedTables(spark, folder).newest_records)


def repair_site_coordinates(spark: SparkSession, folder: str, max_km: float = 1000.0) -> DataFrame:
    """Sites of the newest snapshot far from the state they name, with corrected coordinates."""
    return states.repair_coordinates(FeedTables(spark, folder).newest_records, max_km)


def charging_price_by_operator(spark: SparkSession, folder: str) -> DataFrame:
    return reports.charging_price_by_operator(FeedTables(spark, folder).newest_records)


def feed_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and JSON types in the usable feed responses, beside those the records declare."""
    t = FeedTables(spark, folder)
    return field_profile.profile_fields(api.chosen_responses(t.responses), t.records.schema)


def duplicate_site_clusters(spark: SparkSession, folder: str) -> DataFrame:
    work_dir(spark)
    return spatial.duplicate_site_clusters(FeedTables(spark, folder).newest_records)


def connector_units(spark: SparkSession, folder: str) -> DataFrame:
    return layers.connector_units(_distinct_newest(FeedTables(spark, folder)))


def site_kmeans_clusters(spark: SparkSession, folder: str) -> DataFrame:
    work_dir(spark)
    pts = spatial.site_points(FeedTables(spark, folder).newest_records)
    return models.kmeans_sites(pts, k=40)


def impute_missing_power(spark: SparkSession, folder: str) -> DataFrame:
    return models.impute_missing_power(_distinct_newest(FeedTables(spark, folder)))


def evse_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    return history.evse_status_changes(FeedTables(spark, folder).records)


def operator_power_growth(spark: SparkSession, folder: str) -> DataFrame:
    return reports.operator_power_growth(FeedTables(spark, folder).records)


def snapshot_volume_drops(spark: SparkSession, folder: str) -> DataFrame:
    return history.snapshot_volume_drops(FeedTables(spark, folder).records)
