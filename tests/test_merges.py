"""Incremental merges: re-merging a snapshot, or an older one late, changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from chargeflow import jobs
from chargeflow.operators import latest_per_key
from chargeflow.plans import history, merges


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _snapshots(spark, sf001):
    t = jobs.FeedTables(spark, sf001)
    files = [(r["source_file"], r["snapshot_at"]) for r in
             history.snapshot_index(t.records).orderBy("snap_idx").collect()]
    return t, files


def test_upsert_is_idempotent_and_ignores_late_older_snapshots(spark, sf001):
    t, files = _snapshots(spark, sf001)
    narrow = merges.site_view(t.records.where(F.col("ID").isNotNull()),
                              keep=["source_file", "DateLastStatusUpdate"])
    used = latest_per_key(narrow, ["source_file", "ID"], "DateLastStatusUpdate", merges.SITE_COLUMNS)

    def incoming(path):
        return used.where(F.col("source_file") == path).drop("source_file")

    current = spark.createDataFrame([], merges.CURRENT_SITES_SCHEMA)
    for path, at in files[:3]:
        current = merges.upsert_sites(current, incoming(path), at, at).checkpoint()
    newest = files[2][1]
    again = merges.upsert_sites(current, incoming(files[2][0]), newest, newest)
    late = merges.upsert_sites(current, incoming(files[0][0]), files[0][1], newest)
    assert _rows(again) == _rows(current) == _rows(late)


def test_version_history_remerge_and_late_snapshot(spark, sf001):
    t, files = _snapshots(spark, sf001)
    content = history.content_columns(t.records)
    narrow = merges.history_view(t.records.where(F.col("ID").isNotNull()), content,
                                 keep=["source_file", "DateLastStatusUpdate"])
    views = latest_per_key(narrow, ["source_file", "ID"], "DateLastStatusUpdate", merges.HISTORY_VALUES)

    def incoming(path):
        return views.where(F.col("source_file") == path).drop("source_file")

    hist = spark.createDataFrame([], merges.HISTORY_SCHEMA)
    for path, at in files[:3]:
        hist = merges.scd2_merge(hist, incoming(path), at).checkpoint()
    last = files[2][1]
    again = merges.scd2_merge(hist, incoming(files[2][0]), last, last)
    late = merges.scd2_merge(hist, incoming(files[0][0]), files[0][1], last)
    assert _rows(again) == _rows(hist) == _rows(late)
    opened = hist.where(F.col("is_current")).count()
    assert opened == incoming(files[2][0]).count()


def test_unit_merge_twice_changes_nothing(spark, sf001):
    t, files = _snapshots(spark, sf001)
    units = merges.snapshot_units(t.records.where(F.col("source_file") == files[-1][0]))
    first = merges.merge_units(spark.createDataFrame([], merges.UNITS_SCHEMA), units)
    table = first.where(F.col("action") != "delete").drop("action").checkpoint()
    second = merges.merge_units(table, units)
    assert {r["action"] for r in second.collect()} == {"keep"}
    assert _rows(second.drop("action")) == _rows(table)
