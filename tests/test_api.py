"""Feed responses: parsing, outcomes, landing a snapshot and fetching with a fake transport."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from chargeflow import jobs
from chargeflow.sources import api, api_sql, landing, snapshots
from tests.conftest import assert_matches


@pytest.mark.parametrize("name,sql", [
    ("parse_api_responses", api_sql.PARSE_API_RESPONSES_SQL),
    ("api_fetch_outcomes", api_sql.API_FETCH_OUTCOMES_SQL),
    ("write_landing_snapshot", api_sql.WRITE_LANDING_SNAPSHOT_SQL),
])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_matches(getattr(jobs, name)(spark, sf001), sql, sf001)


def test_quarantine_reasons(spark):
    # Made-up responses for the test: good, truncated, error object, empty array, NULL.
    rows = [
        (1, 1, 1, 200, '[{"ID": 1, "UUID": "A"}]'),
        (2, 2, 1, 200, '[{"ID": 2, "UUID": '),
        (3, 3, 1, 200, '{"error": "x"}'),
        (4, 4, 1, 200, "[]"),
        (5, 5, 1, 200, None),
        (6, 5, 2, 500, None),
        (7, 7, 1, 200, '[{"ID": 7}] cut'),
        (8, 8, 1, 200, "[1, 2]"),
    ]
    df = spark.createDataFrame(rows, "response_id long, request_id long, attempt int, status_code int, body string")
    q = {r["response_id"]: r["reason"] for r in api.quarantined_responses(df).collect()}
    assert q == {2: "not_a_complete_json_array", 3: "not_a_complete_json_array", 5: "null_body",
                 7: "not_a_complete_json_array"}
    out = {r["request_id"]: (r["succeeded"], r["record_count"]) for r in api.fetch_outcomes(df).collect()}
    assert out == {1: (True, 1), 2: (False, 0), 3: (False, 0), 4: (True, 0), 5: (False, 0),
                   7: (False, 0), 8: (True, 2)}


def test_fetch_with_fake_transport_retries_then_succeeds(spark):
    calls = {"n": 0}

    def flaky(url, params, headers, timeout):
        calls["n"] += 1
        if params.get("page") == "bad":
            return 503, "unavailable"
        return 200, json.dumps([{"ID": 7, "UUID": "U7"}])

    reqs = spark.createDataFrame([(1, "https://feed.invalid/poi", {"page": "ok"}),
                                  (2, "https://feed.invalid/poi", {"page": "bad"})],
                                 "request_id long, url string, params map<string,string>")
    responses = api.fetch_responses(reqs, transport=flaky, max_attempts=3, backoff=0.0)
    got = responses.collect()
    assert len({r["response_id"] for r in got}) == 4
    assert [(r["request_id"], r["ID"]) for r in api.parse_responses(responses).collect()] == [(1, 7)]
    assert api.capped_responses(responses).count() == 0
    by_req = {}
    for r in got:
        by_req.setdefault(r["request_id"], []).append(r["status_code"])
    assert by_req == {1: [200], 2: [503, 503, 503]}


def test_write_snapshot_round_trip_and_replace(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    from datetime import datetime
    at = datetime(2026, 8, 3, 6, 0, 0)
    texts = spark.createDataFrame([('{"ID": 1, "UUID": "A", "Extra": 5}',), ('{"ID": 1, "UUID": "A", "Extra": 5}',)],
                                  "value string")
    path = snapshots.write_snapshot(texts, folder, at)
    assert path.endswith("2026-08-03T06_00_00Z.json")
    rep = snapshots.snapshot_report(spark, path).first()
    assert (rep["record_count"], rep["distinct_ids"]) == (2, 1)
    back = spark.read.json(path)
    assert "Extra" in back.columns
    # Writing again with the same run time replaces, never adds.
    snapshots.write_snapshot(texts.limit(1), folder, at)
    assert snapshots.snapshot_report(spark, path).first()["record_count"] == 1
    visible = [p for p in os.listdir(folder) if not p.startswith("_")]
    assert visible == ["2026-08-03T06_00_00Z.json"]
    listed = landing.list_folder(spark, folder)
    assert listed.where(F.col("path").contains("_2026")).count() == 0


def test_capped_responses_are_flagged(spark):
    # Made-up responses: one body reaches its request's cap, one stays below it.
    rows = [(1, 1, 1, 200, '[{"ID": 1}, {"ID": 2}]', 2, "(0,0),(1,1)"),
            (2, 2, 1, 200, '[{"ID": 3}]', 5, "(1,1),(2,2)")]
    df = spark.createDataFrame(rows, "response_id long, request_id long, attempt int, status_code int, "
                                     "body string, max_results long, bounding_box string")
    assert [r["response_id"] for r in api.capped_responses(df).collect()] == [1]
