"""Landing, listing, reading and refreshing as one chain."""

import json
from datetime import datetime, timezone

import pytest

from chargeflow.plans import refresh
from chargeflow.sources import landing, snapshots

# Invented sites; the second snapshot has a field the first lacks.
SITES = [{"ID": 1, "AddressInfo": {"Latitude": 40.0, "Longitude": -100.0},
          "Connections": [{"ID": 7, "Quantity": 2}, {"ID": 8, "Quantity": 1}]},
         {"ID": 2, "AddressInfo": {"Latitude": 41.0, "Longitude": -101.0}, "Connections": []}]


@pytest.mark.parametrize("as_array", [False, True])
def test_landed_snapshots_reach_the_tables(spark, sf001, tmp_path, as_array):
    folder, warehouse = str(tmp_path / "landing"), str(tmp_path / "tables")
    zones = spark.read.parquet(f"{sf001}/time_zones.parquet")
    bronze = f"bronze_chain_{int(as_array)}"
    for day, extra in ((1, {}), (2, {"Novelty": "yes"})):
        sites = [site | extra for site in SITES]
        if as_array:
            (tmp_path / "landing").mkdir(exist_ok=True)
            (tmp_path / "landing" / f"2026-01-0{day}.json").write_text(json.dumps(sites, indent=2))
        else:
            texts = spark.createDataFrame([(json.dumps(s),) for s in sites], "value string")
            snapshots.write_snapshot(texts, folder, datetime(2026, 1, day, tzinfo=timezone.utc))
        listed = landing.list_snapshots(landing.list_folder(spark, folder), folder)
        assert listed.count() == day
        newest = landing.latest_snapshot(listed)
        records = landing.read_json_snapshot(spark, newest.path)
        counts = refresh.full_refresh(spark, listed, records, zones, warehouse, bronze_name=bronze)
        assert [r.row_count for r in counts.collect()] == [2, 2, 2, 3]
    assert [r.Novelty for r in spark.table(bronze).collect()] == ["yes", "yes"]
