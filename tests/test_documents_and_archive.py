"""Nested site documents, the archive of snapshot changes and corrected coordinates, each beside a plain version."""

import math
import statistics
from collections import Counter
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from chargeflow import jobs
from chargeflow.plans import archive, documents, states
from chargeflow.session import run_folder
from chargeflow.sources.merge_store import MergeStore
from tests.conftest import data_dir


def plain(value):
    """Nested rows as tuples that can be compared and counted."""
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


def null_first(value):
    if isinstance(value, tuple):
        return 1, tuple(map(null_first, value))
    return (0, ()) if value is None else (1, value.encode() if isinstance(value, str) else value)


def planned(text):
    try:
        return datetime.strptime(text or "", "%Y-%m-%dT%H:%M:%SZ").date()
    except ValueError:
        return None


def test_documents_hold_each_site_once(spark):
    folder = data_dir("sf0.001")
    t = jobs.FeedTables(spark, folder)
    site = {r.location_id: r for r in t.location.collect()}
    zones = {(r.latitude, r.longitude): r.timezone for r in site.values()}
    best = {}
    for r in t.newest_records.where("ID IS NOT NULL").collect():
        a, devices = r.AddressInfo, []
        for c in r.Connections or []:
            title = c.CurrentType.Title if c.CurrentType else None
            power = None if c.PowerKW is None else Decimal(repr(c.PowerKW)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            power = None if power is not None and power >= 100_000 else power
            unit = (c.ConnectionType.Title if c.ConnectionType else None, "AC" if title and title.startswith("AC (") else title,
                    3 if c.CurrentTypeID == 20 else 1, None if c.Voltage is None else int(c.Voltage),
                    None if c.Amps is None else int(c.Amps), power)
            devices.append((c.ID, tuple((k + 1, *unit) for k in range(1 if c.Quantity is None else max(c.Quantity, 0)))))
        place = (a.Latitude, a.Longitude) if a else (None, None)
        document = (a.Country.ISOCode if a and a.Country else None, " ".join(x for x in (a.AddressLine1, a.AddressLine2) if x is not None)
                    if a else "", *((a.Town, a.StateOrProvince, a.Postcode) if a else (None,) * 3), *place, zones.get(place),
                    r.OperatorInfo.Title if r.OperatorInfo else None, planned(r.DatePlanned), tuple(devices))
        rank = (r.DateLastStatusUpdate is not None, r.DateLastStatusUpdate or "")
        old = best.get(r.ID)
        if old is None or rank > old[0] or (rank == old[0] and null_first(document) < null_first(old[1])):
            best[r.ID] = rank, document
    found = jobs.location_documents(spark, folder).collect()
    assert len(found) == len(best) > 50
    for r in found:
        assert plain(tuple(r))[1:] == best[r.location_id][1]


def test_written_documents_equal_the_rows(spark):
    t, output = jobs.FeedTables(spark, data_dir("sf0.001")), run_folder(spark, "documents")
    jobs.location_documents(spark, t.folder, output)
    made = documents.location_documents(t.newest_records, t.zones)
    back = spark.read.schema(made.schema).json(output)
    assert Counter(plain(tuple(r)) for r in back.collect()) == Counter(plain(tuple(r)) for r in made.collect())
    assert spark.read.text(output).count() == made.count()


def snapshot_rows(spark, snapshots):
    """Invented snapshots: each letter is a site, a dash one that has no ID."""
    rows = [(f"/l/2026-01-{day:02d}T00_00_00Z.json", None if c == "-" else ord(c), [(c, None)] if c != "-" else None)
            for day, sites in snapshots.items() for c in sites]
    return spark.createDataFrame(rows, "source_file string, ID long, parts array<struct<name: string, size: int>>")


def test_archive_restores_every_snapshot_in_any_order(spark):
    history = {1: "aab-", 2: "abbc--", 3: "abbc--", 4: "xa", 5: "aab-"}
    records = snapshot_rows(spark, history)
    times = jobs._snapshot_files(records)
    changes = []
    for batches in ([[1, 2, 3, 4, 5]], [[4], [1, 3], [5], [2], [2, 4]]):
        store = MergeStore(spark, run_folder(spark, "archive"))
        for days in batches:
            chosen = {p: at for p, at in times.items() if at.day in days}
            archive.archive_snapshots(store, records.where(F.col("source_file").isin(list(chosen))), chosen)
        changes.append(Counter(map(tuple, store.table("changes").select("source_file", archive.KEY, "change").collect())))
        got = {r.snapshot_at.day: (r.added, r.removed, r.restored) for r in archive.archive_report(store, records).collect()}
        before = Counter()
        for day, sites in history.items():
            now = Counter(sites)
            assert got[day] == ((now - before).total(), (before - now).total(), now.total())
            before = now
        back = archive.restored_records(store, {p for p, at in times.items() if at.day in (2, 4)}).select(records.columns)
        landed = records.where("source_file LIKE '%-02T%' OR source_file LIKE '%-04T%'")
        assert Counter(plain(tuple(r)) for r in back.collect()) == Counter(plain(tuple(r)) for r in landed.collect())
        assert store.parts("contents").count() == len(set("".join(history.values())))
    assert changes[0] == changes[1]


def km(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(1, h)))


def test_misplaced_sites_get_the_nearest_correction(spark):
    # Invented places: Texas is right but for three sites, Ohio has no valid site.
    places = [(31.0, -99.5, "TX"), (31.5, -98.0, " texas "), (30.0, -97.7, "TX"), (32.8, -96.8, "tx"), (31.0, 99.5, "TX"),
              (-97.7, 30.3, "TX"), (60.0, 10.0, "Texas"), (0.0, 0.0, "TX"), (0.0, 0.0, "OH"), (95.0, 500.0, "Ohio"), (50.0, 8.0, "Hesse"), (None, 8.0, "TX")]
    records = spark.createDataFrame([(i, (s, a, b)) for i, (a, b, s) in enumerate(places + places[4:5])],
                                    "ID long, AddressInfo struct<StateOrProvince: string, Latitude: double, Longitude: double>")
    right = [p[:2] for p in places[:7] + places[4:5] if abs(p[0]) <= 90 and abs(p[1]) <= 180]
    right = [p for p in right if p != (-97.7, 30.3)]
    centre = tuple(statistics.median(p[k] for p in right) for k in range(2))
    found = {r.ID: tuple(r)[4:] for r in states.repair_coordinates(records).collect()}
    want = {}
    for i, (a, b, s) in enumerate(places + places[4:5]):
        if a is None or s == "Hesse":
            continue
        def far(p):
            ok = abs(p[0]) <= 90 and abs(p[1]) <= 180 and p != (0, 0) and s.strip().lower() in ("tx", "texas")
            return km(p, centre) if ok and km(p, centre) <= 1000 else None
        if far((a, b)) is None:
            tried = [(far(p), k, name, *p) for k, (name, p) in enumerate(
                (("swapped", (b, a)), ("longitude_sign", (a, -b)), ("latitude_sign", (-a, b)))) if far(p) is not None]
            want[i] = min(tried)[2:] if tried else (None, None, None)
    assert found == want and found[4][0] == "longitude_sign" and found[5][0] == "swapped" and found[8] == (None,) * 3
