"""Merged tables kept between runs: one pass first, then only what is new."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from chargeflow import jobs
from chargeflow.plans import history, merges
from chargeflow.session import run_folder
from chargeflow.sources import files


def _rows(df):
    return sorted((tuple(r) for r in df.select(sorted(df.columns)).collect()), key=str)


@pytest.fixture(scope="module")
def two_folders(spark, sf001):
    """The feed's first six snapshots, and all eight."""
    records = jobs.FeedTables(spark, sf001).records
    found = [r["source_file"] for r in history.snapshot_index(records).orderBy("snap_idx").collect()]
    folder = run_folder(spark, "early-feed")
    records.where(F.col("source_file").isin(found[:6])).write.parquet(f"{folder}/poi_records.parquet")
    return folder, sf001


@pytest.mark.parametrize("job", [jobs.location_upsert_latest, jobs.location_history_scd2, jobs.connector_units_merge])
def test_later_runs_merge_only_new_snapshots(spark, two_folders, job):
    early, full = two_folders
    store = run_folder(spark, "kept-table")
    job(spark, early, store)
    grown = _rows(job(spark, full, store))
    assert len(files.names(spark, store)) == 2
    assert _rows(job(spark, full, store)) == grown and len(files.names(spark, store)) == 2
    once = _rows(job(spark, full))
    if job is jobs.connector_units_merge:  # a key that repeats in a snapshot may keep either unit
        assert len(once) == len(grown)
    else:
        assert once == grown


def test_first_run_merges_the_units_of_every_snapshot(spark, sf001, monkeypatch):
    merged = []
    merge = merges.merge_units
    monkeypatch.setattr(merges, "merge_units", lambda *tables: merged.append(1) or merge(*tables))
    jobs.connector_units_merge(spark, sf001)
    assert len(merged) == jobs.snapshot_inventory(spark, sf001).count() - 1


def test_times_do_not_follow_the_machine_clock(spark, sf001, monkeypatch):
    def times():
        landed = jobs.write_landing_snapshot(spark, sf001).first()["snapshot_name"]
        stamps = jobs.silver_location(spark, sf001).select(
            *[F.unix_micros(n) for n, kind in jobs.silver_location(spark, sf001).dtypes if kind == "timestamp"])
        return landed, _rows(stamps.distinct())

    here = times()
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert times() == here
    finally:
        monkeypatch.undo()
        time.tzset()


def test_snapshots_in_any_order_give_one_history(spark, two_folders):
    _, full = two_folders
    records = jobs.FeedTables(spark, full).records
    found = [r["source_file"] for r in history.snapshot_index(records).orderBy("snap_idx").collect()]
    store, seen = run_folder(spark, "late-snapshots"), []
    for k in (0, 3, 1, 2):  # the second and third arrive late
        seen.append(found[k])
        folder = run_folder(spark, "feed-so-far")
        records.where(F.col("source_file").isin(seen)).write.parquet(f"{folder}/poi_records.parquet")
        kept = _rows(jobs.location_history_scd2(spark, folder, store))
    assert kept == _rows(jobs.location_history_scd2(spark, folder))
    lost = run_folder(spark, "feed-without-history")
    records.where(F.col("source_file") == found[0]).withColumn("source_file", F.regexp_replace("source_file", "-01-05", "-01-02")) \
        .write.parquet(f"{lost}/poi_records.parquet")
    with pytest.raises(ValueError, match="no longer there"):
        jobs.location_history_scd2(spark, lost, store)
    assert _rows(jobs.location_history_scd2(spark, folder, store)) == kept
