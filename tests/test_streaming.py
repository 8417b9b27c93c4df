"""Snapshot streams: restart from the checkpoint without loss or double counting."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from chargeflow.schemas import RECORD
from chargeflow.streaming import snapshot_streams as S


def _record(path, site_id, state, updated):
    # Made-up site records for the test.
    return {"source_file": path, "ID": site_id, "UUID": f"U{site_id}", "OperatorID": 1,
            "DateLastStatusUpdate": updated,
            "AddressInfo": {"StateOrProvince": state, "Latitude": 1.0, "Longitude": 2.0}}


def _land(spark, inbox, name, rows, mtime):
    tmp = tempfile.mkdtemp(prefix="part-")
    spark.createDataFrame(rows, RECORD).coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.startswith("part-")][0]
    dst = os.path.join(inbox, f"{name}.parquet")
    os.replace(os.path.join(tmp, part), dst)
    os.utime(dst, (mtime, mtime))


def test_restart_resumes_without_double_counting(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    inbox = os.path.join(base, "inbox")
    os.makedirs(inbox)
    a = "/landing/2026-01-01T00_00_00Z.json"
    b = "/landing/2026-02-01T00_00_00Z.json"
    c = "/landing/2026-03-01T00_00_00Z.json"
    _land(spark, inbox, "a", [_record(a, 1, "ca ", "2026-01-01T00:00:00Z"),
                              _record(a, 1, "ca ", "2026-01-01T00:00:00Z"),
                              _record(a, 2, "TX", None)], 1_000)
    _land(spark, inbox, "c", [_record(c, 1, "OR", "2026-02-20T00:00:00Z")], 2_000)
    ck, out = os.path.join(base, "ck"), os.path.join(base, "out")
    counts = S.run_stream(spark, "state_counts", inbox, ck, out)
    assert counts.count() == 3
    # The older snapshot b lands late, after c; it must not replace c's state.
    _land(spark, inbox, "b", [_record(b, 1, "WA", "2026-01-15T00:00:00Z"),
                              _record(b, 3, None, None)], 3_000)
    counts = {(r["source_file"], r["state"]): r["records"]
              for r in S.run_stream(spark, "state_counts", inbox, ck, out).collect()}
    assert counts == {(a, "CA"): 2, (a, "TX"): 1, (c, "OR"): 1, (b, "WA"): 1, (b, None): 1}

    ck2, out2 = os.path.join(base, "ck2"), os.path.join(base, "out2")
    latest = {r["ID"]: r["state"] for r in
              S.run_stream(spark, "latest_site_state", inbox, ck2, out2).collect()}
    assert latest == {1: "OR", 2: "TX", 3: None}
    first = {r["ID"]: r["first_file"] for r in
             S.run_stream(spark, "first_sightings", inbox, os.path.join(base, "ck3"),
                          os.path.join(base, "out3")).collect()}
    assert first == {1: a, 2: a, 3: b}
    # Re-running on the same checkpoint with no new files changes nothing.
    again = S.run_stream(spark, "state_counts", inbox, ck, out).where(F.col("records") > 0).count()
    assert again == 5
