"""Full refresh and gold views: counts, idempotence, failure before writing, live views."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from chargeflow import jobs
from chargeflow.plans import gold_sql, refresh
from chargeflow.sources.landing import NoSnapshotError
from tests.conftest import assert_matches


def test_full_refresh_counts(spark, sf001):
    assert_matches(jobs.full_refresh(spark, sf001), gold_sql.FULL_REFRESH_SQL, sf001)


def test_gold_view_counts(spark, sf001):
    assert_matches(jobs.publish_gold_views(spark, sf001), gold_sql.PUBLISH_GOLD_VIEWS_SQL, sf001)


def test_refresh_is_idempotent_and_views_follow_tables(spark, sf001):
    t = jobs.FeedTables(spark, sf001)
    out = tempfile.mkdtemp(prefix="warehouse-")
    first = {r[0]: r[1] for r in refresh.full_refresh(spark, t.snapshots, t.records, t.zones, out,
                                                       run_at=t.run_at).collect()}
    refresh.publish_gold_views(spark)
    before = sorted(map(tuple, spark.table("charger_connector").collect()), key=str)
    second = {r[0]: r[1] for r in refresh.full_refresh(spark, t.snapshots, t.records, t.zones, out,
                                                        run_at=t.run_at).collect()}
    after = sorted(map(tuple, spark.table("charger_connector").collect()), key=str)
    assert first == second and before == after
    # Views read the current tables: refresh from an older snapshot and watch them change.
    master_before = spark.table("charger_master_info").count()
    older = t.snapshots.where(F.col("path").contains("2026-01-05"))
    refresh.full_refresh(spark, older, t.records, t.zones, out, run_at=t.run_at)
    older_rows = t.records.where(F.col("source_file").contains("2026-01-05")).count()
    assert spark.table("charger_location").count() == older_rows
    assert spark.table("charger_master_info").count() != master_before


def test_no_snapshot_fails_before_writing(spark, sf001):
    t = jobs.FeedTables(spark, sf001)
    out = tempfile.mkdtemp(prefix="warehouse-")
    empty = t.snapshots.where(F.lit(False))
    with pytest.raises(NoSnapshotError):
        refresh.full_refresh(spark, empty, t.records, t.zones, out)
    import os
    assert os.listdir(out) == []
