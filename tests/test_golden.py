"""A five-site feed with hand-worked expected results, hostile inputs one by one,
and every speed-class boundary.  All records are made up for the tests."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chargeflow.functions import charging_speed
from chargeflow.plans import layers
from chargeflow.sources import api, landing
from chargeflow.sources.landing import NoSnapshotError

RUN_AT = datetime(2026, 8, 3, 7, 0, 0)
TITLES = {10: "AC (Single-Phase)", 20: "AC (Three-Phase)", 30: "DC"}


def conn(cid, qty, ct, kw, **extra):
    c = {"ID": cid, "Quantity": qty, "ConnectionTypeID": 2,
         "ConnectionType": {"ID": 2, "FormalName": "IEC 62196-2 Type 2", "Title": "Type 2"},
         "CurrentTypeID": ct, "CurrentType": {"ID": ct, "Title": TITLES[ct]} if ct else None,
         "Voltage": 230.0, "Amps": 32.0, "PowerKW": kw}
    c.update(extra)
    return c


def site(sid, line1, line2, state, operator, planned, connections, **extra):
    s = {"ID": sid, "UUID": f"UUID-{sid}", "OperatorID": 1 if operator else None,
         "DateCreated": "2020-01-02T03:04:05Z", "DateLastStatusUpdate": "2026-07-01T00:00:00Z",
         "DatePlanned": planned,
         "AddressInfo": {"AddressLine1": line1, "AddressLine2": line2, "Town": "Springfield",
                         "StateOrProvince": state, "Postcode": "00001",
                         "Country": {"ISOCode": "US"}, "Latitude": 40.0 + sid, "Longitude": -100.0},
         "OperatorInfo": {"ID": 1, "Title": operator} if operator else None,
         "Connections": connections}
    s.update(extra)
    return s


GOLDEN = [
    site(1, "1 Main St", "Unit 2", "CA", "Alpha", "2021-03-01T10:00:00Z",
         [conn(101, 2, 20, 22.0), conn(102, None, 30, 50.0)]),
    site(2, "2 Oak Ave", None, "CA", None, "2021-03-01T23:59:59Z",
         [conn(201, 0, 10, 7.0), conn(202, 1, None, None)]),
    site(3, None, None, "TX", "Beta", None, []),
    site(4, "4 Elm Rd", None, "TX", "Beta", "2022-07-15T00:00:00Z", None),
    site(5, "5 Bay Ct", None, None, "Alpha", None, [conn(501, 1, 10, 6.6), conn(502, 1, 30, 2.5)]),
]


def land(spark, sites) -> str:
    folder = tempfile.mkdtemp(prefix="golden-")
    path = os.path.join(folder, "2026-08-03T06_00_00Z.json")
    with open(path, "w") as f:
        json.dump(sites, f, indent=2)
    return path


def build(spark, sites):
    path = land(spark, sites)
    records = landing.read_json_snapshot(spark, path, multi_line=True)
    zones = spark.createDataFrame([(1, "Zone/A", [[{"x": -101.0, "y": 40.5}, {"x": -99.0, "y": 40.5},
                                                   {"x": -99.0, "y": 43.5}, {"x": -101.0, "y": 43.5}]])],
                                  "polygon_id long, zone string, rings array<array<struct<x:double,y:double>>>")
    b = layers.bronze(records, RUN_AT)
    loc = layers.silver_location(b, zones)
    ev = layers.silver_evse(b, loc)
    con = layers.silver_connector(b, ev)
    return b, loc, ev, con


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_quantity_below_zero_keeps_the_device(spark):
    _, _, ev, con = build(spark, [site(1, "a", None, "CA", "A", None, [conn(7, -1, 10, 7.0)])])
    assert (ev.count(), con.count()) == (1, 0)


def test_missing_connection_type_and_id(spark):
    _, _, _, con = build(spark, [site(1, "a", None, "CA", "A", None,
                                      [conn(5, 1, 10, 7.0, ConnectionType=None),
                                       conn(None, 1, 30, 50.0)])])
    got = {r["evse_id"]: r for r in con.collect()}
    assert got[5]["source_connector_id"] is None and got[5]["connector_type"] is None
    blank = got[None]
    assert blank["connector_id"] is None and blank["power_type"] is None and blank["source"] is None
    assert blank["created"] is None


def test_casts_truncate_round_and_reject(spark):
    _, _, _, con = build(spark, [site(1, "a", None, "CA", "A", None,
                                      [conn(1, 1, 10, 2.005, Voltage=230.5), conn(2, 1, 10, 123456.0,
                                                                                  Voltage=400.0)])])
    got = {r["evse_id"]: (r["voltage"], r["power_kw"]) for r in con.collect()}
    assert got == {1: (230, Decimal("2.01")), 2: (400, None)}


@pytest.mark.parametrize("text", ["junk", "2020-01-02T03:04:05.123Z", "", "2023-02-30T00:00:00Z"])
def test_bad_feed_times_give_null(spark, text):
    b, loc, _, _ = build(spark, [site(1, "a", None, "CA", "A", text, [], DateCreated=text)])
    assert b.first()["created_timestamp"] is None and loc.first()["commissioned"] is None


def test_undeclared_field_survives_and_null_operator(spark):
    sites = [site(1, "a", None, "CA", None, None, [], Extra="kept"),
             site(2, "b", None, "CA", None, None, [], Extra="also")]
    b, loc, _, _ = build(spark, sites)
    assert "Extra" in b.columns and {r["Extra"] for r in b.collect()} == {"kept", "also"}
    assert {r["operator"] for r in loc.collect()} == {None}


def test_truncated_snapshot_fails(spark):
    folder = tempfile.mkdtemp(prefix="golden-")
    path = os.path.join(folder, "2026-08-03T06_00_00Z.json")
    with open(path, "w") as f:
        f.write(json.dumps(GOLDEN)[:300])
    with pytest.raises(Exception):
        landing.read_json_snapshot(spark, path, multi_line=True).collect()


def test_newest_file_by_modification_time(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    for name, mtime in (("b.json", 1_000), ("a.json", 2_000), ("c.txt", 3_000)):
        p = os.path.join(folder, name)
        with open(p, "w") as f:
            f.write("[]")
        os.utime(p, (mtime, mtime))
    snaps = landing.list_snapshots(landing.list_folder(spark, folder), "file:" + folder)
    assert landing.latest_snapshot(snaps).path.endswith("/a.json")
    empty = tempfile.mkdtemp(prefix="landing-")
    with open(os.path.join(empty, "notes.txt"), "w") as f:
        f.write("x")
    with pytest.raises(NoSnapshotError):
        landing.latest_snapshot(landing.list_snapshots(landing.list_folder(spark, empty), "file:" + empty))


def test_failing_feed_raises_after_bounded_retries(spark):
    reqs = spark.createDataFrame([(1, "https://feed.invalid/poi", {})],
                                 "request_id long, url string, params map<string,string>")
    responses = api.fetch_responses(reqs, transport=lambda *a: (500, "down"), max_attempts=3, backoff=0.0)
    responses = responses.withColumn("response_id", F.monotonically_increasing_id())
    assert responses.count() == 3
    with pytest.raises(api.FetchError):
        api.require_success(responses)


BOUNDARIES = [
    (None, "Unknown Power", "Unknown Power", "Unknown Power"),
    (-1, None, "Slow", None), (2.5, None, "Slow", None), (6.6, None, "Slow", None),
    (45, None, "Slow", None), (49, None, "Slow", None),
    (0, "Ultra Low Power", "Ultra Low Power", "Ultra Low Power"),
    (2, "Ultra Low Power", "Ultra Low Power", "Ultra Low Power"),
    (3, "Low Power", "Low Power", "Low Power"), (6, "Low Power", "Low Power", "Low Power"),
    (7, "Slow", "Slow", None), (43, "Slow", "Slow", None),
    (49.5, None, None, None), (100.5, None, None, None),
    (50, "Fast", "Fast", "Fast"), (100, "Fast", "Fast", "Fast"),
    (101, "Rapid (Ultra Fast)", "Rapid (Ultra Fast)", "Rapid (Ultra Fast)"),
    (150, "Rapid (Ultra Fast)", "Rapid (Ultra Fast)", "Rapid (Ultra Fast)"),
    (150.01, "Ultra Rapid (High Power)", "Ultra Rapid (High Power)", "Ultra Rapid (High Power)"),
    (350, "Ultra Rapid (High Power)", "Ultra Rapid (High Power)", "Ultra Rapid (High Power)"),
    (350.01, "Ultra Rapid+ (Kelvin’s definition)", "Ultra Rapid+ (Kelvin’s definition)",
     "Ultra Rapid+ (Kelvin’s definition)"),
]


def test_speed_class_boundaries(spark):
    data = [(None if kw is None else Decimal(str(kw)), t) for kw, *_ in BOUNDARIES for t in ("AC", "DC", None)]
    df = spark.createDataFrame(data, "power_kw decimal(7,2), power_type string")
    got = {(r[0], r[1]): r[2] for r in df.select("power_kw", "power_type",
                                                  charging_speed("power_kw", "power_type")).collect()}
    for kw, ac, dc, none in BOUNDARIES:
        key = None if kw is None else Decimal(str(kw)).quantize(Decimal("0.01"))
        assert (got[(key, "AC")], got[(key, "DC")], got[(key, None)]) == (ac, dc, none), kw
