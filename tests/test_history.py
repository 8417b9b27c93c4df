"""Snapshot-history reports and incremental tables against DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chargeflow import jobs
from chargeflow.plans import history, merges
from chargeflow.plans import history_sql as H
from tests.conftest import assert_matches

# (job, reference SQL, columns compared when ties leave others open)
CASES = [
    ("snapshot_inventory", H.SNAPSHOT_INVENTORY_SQL, None),
    ("deduplicate_snapshot_records", H.DEDUPLICATE_SNAPSHOT_RECORDS_SQL, [0, 1, 4, 5]),
    ("duplicate_record_report", H.DUPLICATE_RECORD_REPORT_SQL, None),
    ("field_fill_rates", H.FIELD_FILL_RATES_SQL, None),
    ("removed_sites", H.REMOVED_SITES_SQL, None),
    ("site_churn_per_snapshot", H.SITE_CHURN_PER_SNAPSHOT_SQL, None),
    ("operator_site_trend", H.OPERATOR_SITE_TREND_SQL, None),
    ("connection_change_log", H.CONNECTION_CHANGE_LOG_SQL, None),
    ("snapshot_diff", H.SNAPSHOT_DIFF_SQL, None),
    ("location_history_scd2", H.LOCATION_HISTORY_SCD2_SQL, None),
    ("location_upsert_latest", H.LOCATION_UPSERT_LATEST_SQL, [0, 7, 8, 9]),
    ("connector_units_merge", H.CONNECTOR_UNITS_MERGE_SQL, [0, 1, 2]),
    ("bronze_history_backfill", H.BRONZE_HISTORY_BACKFILL_SQL, None),
    ("evse_status_changes", H.EVSE_STATUS_CHANGES_SQL, None),
    ("operator_power_growth", H.OPERATOR_POWER_GROWTH_SQL, None),
]


@pytest.mark.parametrize("name,sql,cols", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql, cols):
    df = getattr(jobs, name)(spark, sf001)
    if cols is not None:
        df = df.select(*[df.columns[i] for i in cols])
        sql = f"SELECT {', '.join(f'#{i + 1}' for i in cols)} FROM ({sql})"
    assert_matches(df, sql, sf001)


def test_version_opens_when_any_tied_record_changes(spark):
    # Made-up sites: two records of each snapshot share the greatest update time, and
    # either of them changes once.
    def record(month, uuid, comment, updated="2026-01-01T00:00:00Z"):
        return (f"/l/2026-0{month}-01T00_00_00Z.json", 1, uuid, comment, updated)

    def versions(rows):
        df = spark.createDataFrame(rows, "source_file string, ID long, UUID string, note string, "
                                         "DateLastStatusUpdate string")
        views = df.select("source_file", "ID", "DateLastStatusUpdate", "UUID", *[
            F.lit(None).cast(merges.HISTORY_SCHEMA[c].dataType).alias(c)
            for c in merges.HISTORY_VALUES if c not in ("UUID", "content_hash")],
            F.sha2(F.concat_ws(",", "UUID", "note"), 256).alias("content_hash"))
        found = merges.first_history(merges.used_contents(views), history.snapshot_index(df))
        return [(r["valid_from"].month, r["UUID"]) for r in found.orderBy("valid_from").collect()]

    same = [record(m, u, "x") for m in (1, 2, 3) for u in ("a", "b")]
    assert versions(same) == [(1, "a")]
    for changed in ("a", "b"):
        rows = [record(m, u, "y" if m > 1 and u == changed else "x") for m in (1, 2, 3) for u in ("a", "b")]
        assert versions(rows) == [(1, "a"), (2, "a")]
    assert versions([*same, record(2, "0", "older", None)]) == [(1, "a")]


def test_backfill_catches_up_after_a_stop_without_duplicates(spark, sf001):
    import tempfile

    t = jobs.FeedTables(spark, sf001)
    out = tempfile.mkdtemp(prefix="history-")
    hist, ledger = f"{out}/history", f"{out}/ledger"
    files = [r["path"] for r in t.snapshots.orderBy("modification_time").collect()]
    # A first run loads two files; a second run writes the next file's rows and
    # stops before recording it in the ledger.
    merges.write_history_files(t.records, files[:2], hist)
    merges.record_loaded(spark, files[:2], ledger, t.run_at)
    merges.write_history_files(t.records, files[2:3], hist)
    partial = merges.read_history(spark, hist, ledger)
    assert partial.where(F.col("storage_path") == files[2]).count() == 0
    full = merges.backfill_bronze_history(spark, t.records, t.snapshots, hist, ledger, t.run_at)
    again = merges.backfill_bronze_history(spark, t.records, t.snapshots, hist, ledger, t.run_at)
    want = t.records.where(F.col("source_file").isin(files)).count()
    assert full.count() == want and again.count() == want


def test_snapshot_volume_drops(spark, sf001):
    assert_matches(jobs.snapshot_volume_drops(spark, sf001), H.SNAPSHOT_VOLUME_DROPS_SQL, sf001)


def test_snapshot_volume_drop_is_flagged(spark):
    # Made-up records: the third snapshot loses half of its sites.
    rows = [(f"/l/2026-0{m}-01T00_00_00Z.json", i) for m, n in ((1, 10), (2, 10), (3, 5)) for i in range(n)]
    df = spark.createDataFrame(rows, "source_file string, ID long")
    got = history.snapshot_volume_drops(df).collect()
    assert [(r["source_file"], r["record_drop"]) for r in got] == [("/l/2026-03-01T00_00_00Z.json", 0.5)]
