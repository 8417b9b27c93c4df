"""Silver tables and gold views against independent DuckDB statements."""

from __future__ import annotations

import pytest

from chargeflow import jobs
from chargeflow.plans import gold_sql, silver_sql
from tests.conftest import assert_matches, duck_rows

CASES = [
    ("list_landing_snapshots", silver_sql.LIST_LANDING_SNAPSHOTS_SQL),
    ("latest_landing_snapshot", silver_sql.LATEST_LANDING_SNAPSHOT_SQL),
    ("bronze_sorted_by_id", silver_sql.BRONZE_SORTED_BY_ID_SQL),
    ("silver_location", silver_sql.SILVER_LOCATION_SQL),
    ("silver_evse", silver_sql.SILVER_EVSE_SQL),
    ("silver_connector", silver_sql.SILVER_CONNECTOR_SQL),
    ("assign_timezone", silver_sql.ASSIGN_TIMEZONE_SQL),
    ("charger_master_info", gold_sql.CHARGER_MASTER_INFO_SQL),
    ("charger_count_by_state", gold_sql.CHARGER_COUNT_BY_STATE_SQL),
    ("classify_charging_speed", gold_sql.CLASSIFY_CHARGING_SPEED_SQL),
    ("charger_power_distribution", gold_sql.CHARGER_POWER_DISTRIBUTION_SQL),
    ("charging_stations_over_time", gold_sql.CHARGING_STATIONS_OVER_TIME_SQL),
    ("cumulative_stations_over_time", gold_sql.CUMULATIVE_STATIONS_OVER_TIME_SQL),
    ("key_metrics", gold_sql.KEY_METRICS_SQL),
    ("power_kw_histogram", gold_sql.POWER_KW_HISTOGRAM_SQL),
    ("speed_class_by_state", gold_sql.SPEED_CLASS_BY_STATE_SQL),
    ("commissioning_by_month_and_state", gold_sql.COMMISSIONING_BY_MONTH_AND_STATE_SQL),
    ("sites_per_timezone", gold_sql.SITES_PER_TIMEZONE_SQL),
    ("orphan_evse", gold_sql.ORPHAN_EVSE_SQL),
]

ORDERED = {"charging_stations_over_time", "cumulative_stations_over_time"}


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    df = getattr(jobs, name)(spark, sf001)
    assert_matches(df, sql, sf001, ordered=name in ORDERED)


def test_bronze_order_is_by_id_nulls_first(spark, sf001):
    got = [r["ID"] for r in jobs.bronze_sorted_by_id(spark, sf001).collect()]
    want = [r[0] for r in duck_rows(silver_sql.BRONZE_SORTED_BY_ID_SQL, sf001)]
    assert got == want


def test_silver_schemas(spark, sf001):
    loc = jobs.silver_location(spark, sf001)
    assert dict(loc.dtypes)["location_id"] == "int"
    assert dict(loc.dtypes)["commissioned"] == "date"
    con = jobs.silver_connector(spark, sf001)
    assert dict(con.dtypes)["power_kw"] == "decimal(7,2)"
    km = jobs.key_metrics(spark, sf001)
    assert dict(km.dtypes)["average_connector_power"] == "decimal(11,6)"
