"""Whole runs over the feed: responses to gold, stored tables brought up to date, fields profiled."""

import json
import random
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from chargeflow import jobs
from chargeflow.plans import incremental, layers, refresh
from chargeflow.session import run_folder
from chargeflow.sources import api, field_profile, landing, snapshots
from chargeflow.sources.merge_store import MergeStore
from chargeflow.sources.tables import replace_table

AT = datetime(2026, 9, 1, tzinfo=timezone.utc)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def responses(spark, bodies):
    """Invented responses, one request each."""
    return spark.createDataFrame([(i, i, 1, "u", 100, "b", 200, AT, b) for i, b in enumerate(bodies)], api.RESPONSE_SCHEMA)


def test_responses_reach_gold_as_landed_records_do(spark, sf001):
    t = jobs.FeedTables(spark, sf001)
    found = jobs.feed_to_gold(spark, sf001, AT)
    # The same sites as records of a feed folder of their own.
    folder, path = run_folder(spark, "as-records"), f"{jobs.LANDING_FOLDER}2026-09-01T00_00_00Z.json"
    sites = api.parse_responses(t.responses).drop("request_id", "response_id", "position")
    sites.select(F.lit(path).alias("source_file"), "*").write.parquet(f"{folder}/poi_records.parquet")
    spark.createDataFrame([(path, AT, 1)], "path string, modification_time timestamp, size_bytes long") \
        .write.parquet(f"{folder}/landing_files.parquet")
    t.zones.write.parquet(f"{folder}/time_zones.parquet")
    assert rows(found) == rows(jobs.charger_master_info(spark, folder)) and found.count()
    tables = {n: rows(spark.table(n)) for n in (layers.LOCATION_TABLE, layers.CONNECTOR_TABLE)}
    jobs.feed_to_gold(spark, sf001, AT)
    assert {n: rows(spark.table(n)) for n in tables} == tables
    # The same snapshot as one indented array.
    array = json.dumps([json.loads(r.value) for r in api.site_objects(t.responses).collect()], indent=1, ensure_ascii=False)
    indented = f"{run_folder(spark, 'indented')}"
    spark.createDataFrame([(array,)], "value string").coalesce(1).write.text(f"{indented}/landing/dump.json")
    assert rows(refresh.refresh_from_landing(spark, f"{indented}/landing", "dump.json", t.zones, f"{indented}/t", AT)) == rows(found)


def test_no_site_replaces_nothing(spark, sf001):
    folder = run_folder(spark, "empty-responses")
    responses(spark, ["[]", "[1, null]", "[{"]).write.parquet(f"{folder}/api_responses.parquet")
    spark.read.parquet(f"{sf001}/time_zones.parquet").write.parquet(f"{folder}/time_zones.parquet")
    before = rows(spark.table(layers.LOCATION_TABLE)) if spark.catalog.tableExists(layers.LOCATION_TABLE) else None
    with pytest.raises(landing.NoSnapshotError):
        jobs.feed_to_gold(spark, folder, AT)
    if before is not None:
        assert rows(spark.table(layers.LOCATION_TABLE)) == before


def test_elements_that_are_no_sites_are_left_out(spark):
    got = responses(spark, ['[{"ID": 1}, 2, null, "{x", [3]]'])
    assert [r.value for r in api.site_objects(got).collect()] == ['{"ID":1}']
    assert api.stray_elements(got).count() == 4
    path = snapshots.write_snapshot(api.site_objects(got), run_folder(spark, "landing"), AT)
    assert snapshots.snapshot_report(spark, path).first()[1:] == (1, 1)


def test_fields_may_change_their_type(spark):
    where = run_folder(spark, "retyped")
    for value, kind in (("ten", "string"), (10, "int"), (2.5, "double")):
        replace_table(spark.createDataFrame([(1, value)], f"ID int, novelty {kind}"), "retyped_fields", where)
        assert [tuple(r) for r in spark.table("retyped_fields").collect()] == [(1, value)]


def test_stored_tables_follow_the_newest_snapshot(spark, sf001):
    t, store = jobs.FeedTables(spark, sf001), run_folder(spark, "silver")
    found = {r.table_name: tuple(r)[1:] for r in jobs.incremental_silver_refresh(spark, sf001, store).collect()}
    times = jobs._snapshot_files(t.records)
    previous = max((p for p in times if times[p] < times[t.latest.path]), key=times.get)
    old = layers.silver_tables(layers.bronze(landing.snapshot_records(t.records, previous), AT), t.zones)
    new = layers.silver_tables(t.bronze, t.zones)
    for name in new:
        columns = [c for c in new[name].columns if c not in incremental.AUDIT]
        a, b, kept = (Counter(map(tuple, x.select(columns).collect())) for x in (
            old[name], new[name], MergeStore(spark, store).table(name)))
        assert found[name] == (a.total(), (a - b).total(), (b - a).total(), b.total()) and kept == b
    stored = {n: rows(MergeStore(spark, store).table(n)) for n in new}
    MergeStore(spark, store).new_version()
    again = jobs.incremental_silver_refresh(spark, sf001, store).collect()
    assert all(r.rows_removed == r.rows_added == 0 and r.rows_before == r.rows_after for r in again)
    assert {n: rows(MergeStore(spark, store).table(n)) for n in new} == stored


def test_stopped_refresh_can_be_repeated(spark):
    store, schema = MergeStore(spark, run_folder(spark, "stopped")), "a int, modified int, processed int"

    def table(values, at):
        return spark.createDataFrame([(v, at, at) for v in values], schema)

    incremental.refresh_tables(spark, store, {"x": table([1, 1, 2, None], 1), "y": table([5], 1)}, {"one": AT})
    broken = table([6], 2).withColumn("a", F.expr("if(a = 6, raise_error('stopped'), a)").cast("int"))
    with pytest.raises(Exception, match="stopped"):
        incremental.refresh_tables(spark, store, {"x": table([1, 3], 2), "y": broken}, {"two": AT})
    assert rows(store.table("x")) == rows(table([1, 1, 2, None], 1))
    counts = incremental.refresh_tables(spark, store, {"x": table([1, 3, None, None], 2), "y": table([6], 2)}, {"two": AT})
    assert [tuple(r) for r in counts.collect()] == [("x", 4, 2, 2, 4), ("y", 1, 1, 1, 1)]
    assert rows(store.table("x")) == rows(table([1, None], 1).unionAll(table([3, None], 2)))  # old rows keep their times
    gone = incremental.refresh_tables(spark, store, {"x": table([], 3), "y": table([6], 3)}, {"three": AT})
    assert gone.first()[1:] == (4, 4, 0, 0) and store.table("x").count() == 0


def test_fields_are_profiled_at_any_depth(spark, sf001):
    # Invented sites of odd shapes.
    sites = [{"ID": 1, "a": [[1, 2.0], [], None], "é": {"b.c": True}}, {"ID": "x", "a": 1e3, "Connections": [{"ID": None}]}, {}]
    got = responses(spark, [json.dumps(sites), json.dumps(sites[:1], ensure_ascii=False), "[]", "[{"])
    schema = jobs.FeedTables(spark, sf001).records.schema
    found = {(r.path, r.json_type): (r.occurrences, r.sites, r.declared) for r in
             field_profile.profile_fields(api.chosen_responses(got), schema).collect()}
    assert found == {
        ("", "object"): (4, 4, True), ("ID", "integer"): (2, 2, True), ("ID", "string"): (1, 1, True),
        ("a", "array"): (2, 2, False), ("a[]", "array"): (4, 2, False), ("a[]", "null"): (2, 2, False),
        ("a[][]", "integer"): (2, 2, False), ("a[][]", "decimal"): (2, 2, False), ("a", "decimal"): (1, 1, False),
        ("é", "object"): (2, 2, False), ("é.b.c", "boolean"): (2, 2, False), ("Connections", "array"): (1, 1, True),
        ("Connections[]", "object"): (1, 1, True), ("Connections[].ID", "null"): (1, 1, True)}


def test_requests_are_refined_until_no_answer_is_capped(spark):
    # An invented feed of 60 sites that answers with at most 5.
    draw = random.Random(3)
    sites = [(i, draw.uniform(10, 20), draw.uniform(-90, -80)) for i in range(60)]
    asked, found, rounds = [(20.0, -80.0, 10.0, -90.0)], set(), 0
    while asked:
        answers = []
        for i, (a, b, c, d) in enumerate(asked):
            inside = [s[0] for s in sites if min(a, c) <= s[1] <= max(a, c) and min(b, d) <= s[2] <= max(b, d)][:5]
            found |= set(inside)
            answers.append((i, i, 1, "u", 5, f"({a},{b}),({c}, {d})", 200, AT, json.dumps([{"ID": s} for s in inside])))
        new = api.next_requests(spark.createDataFrame(answers, api.RESPONSE_SCHEMA)).collect()
        assert {r.reason for r in new} <= {"split"} and len(new) % 4 == 0
        asked, rounds = [(r.south, r.west, r.north, r.east) for r in new], rounds + 1
    assert found == set(range(60)) and rounds > 2


def test_failed_small_and_unreadable_areas(spark):
    def row(i, attempt, status, box, body, most=1):
        return i * 10 + attempt, i, attempt, "u", most, box, status, AT, body

    got = api.next_requests(spark.createDataFrame([
        row(1, 1, 500, "(1,2),(3,4)", None), row(1, 2, 200, "(3,4),(1,2)", "[{"), row(2, 1, 200, "(1,2),(1.0004,2.0004)", "[{}]"),
        row(3, 1, 200, "here", "[{}]"), row(4, 1, 200, "(1,2),(3,4)", "[]"), row(5, 1, 200, "(0,0),(2,4)", "[{},{}]"),
        row(6, 1, 200, "(0,0),(2,4)", "[{}]", None)], api.RESPONSE_SCHEMA))
    assert {tuple(r) for r in got.collect()} == {
        (1, "retry", 0, 1.0, 2.0, 3.0, 4.0), (2, "full", 0, 1.0, 2.0, 1.0004, 2.0004), (3, "full", 0, None, None, None, None),
        (5, "split", 1, 0.0, 0.0, 1.0, 2.0), (5, "split", 2, 0.0, 2.0, 1.0, 4.0),
        (5, "split", 3, 1.0, 0.0, 2.0, 2.0), (5, "split", 4, 1.0, 2.0, 2.0, 4.0)}


def test_broken_snapshots_replace_nothing(spark, sf001):
    t = jobs.FeedTables(spark, sf001)
    good = jobs.guarded_refresh(spark, sf001).collect()
    assert len(good) == 4 and all(r.published == all(x.passed for x in good) for r in good)
    expected = rows(layers.silver_location(layers.bronze(t.newest_records, t.run_at), t.zones))
    if good[0].published:
        assert rows(spark.table(layers.LOCATION_TABLE)) == expected
    folder = run_folder(spark, "truncated")
    half = (F.col("source_file") != t.latest.path) | (F.col("ID") % 2 == 0)
    t.records.where(half).write.parquet(f"{folder}/poi_records.parquet")
    for name, table in (("landing_files", t.listing), ("time_zones", t.zones)):
        table.write.parquet(f"{folder}/{name}.parquet")
    bad = jobs.guarded_refresh(spark, folder).collect()
    assert not any(r.published or r.passed for r in bad)
    path, at = jobs._previous_snapshot(t)
    before = layers.silver_location(layers.bronze(landing.snapshot_records(t.records, path), at), t.zones)
    assert rows(spark.table(layers.LOCATION_TABLE)) == rows(before)
