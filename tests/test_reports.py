"""Single-snapshot reports against DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chargeflow import jobs
from chargeflow.plans import reports
from chargeflow.plans import reports_sql as R
from tests.conftest import assert_matches

CASES = [
    ("validate_snapshot_records", R.VALIDATE_SNAPSHOT_RECORDS_SQL),
    ("connection_id_conflicts", R.CONNECTION_ID_CONFLICTS_SQL),
    ("connector_id_collisions", R.CONNECTOR_ID_COLLISIONS_SQL),
    ("connections_without_units", R.CONNECTIONS_WITHOUT_UNITS_SQL),
    ("locations_without_connections", R.LOCATIONS_WITHOUT_CONNECTIONS_SQL),
    ("number_of_points_mismatch", R.NUMBER_OF_POINTS_MISMATCH_SQL),
    ("stale_status_sites", R.STALE_STATUS_SITES_SQL),
    ("state_value_variants", R.STATE_VALUE_VARIANTS_SQL),
    ("operator_title_variants", R.OPERATOR_TITLE_VARIANTS_SQL),
    ("operator_summary", R.OPERATOR_SUMMARY_SQL),
    ("top_operators_by_units", R.TOP_OPERATORS_BY_UNITS_SQL),
    ("top_cities_per_state", R.TOP_CITIES_PER_STATE_SQL),
    ("connector_type_mix_by_state", R.CONNECTOR_TYPE_MIX_BY_STATE_SQL),
    ("power_capacity_by_state", R.POWER_CAPACITY_BY_STATE_SQL),
    ("status_mix_by_state", R.STATUS_MIX_BY_STATE_SQL),
    ("grid_cell_density", R.GRID_CELL_DENSITY_SQL),
    ("power_class_by_snapshot", R.POWER_CLASS_BY_SNAPSHOT_SQL),
    ("invalid_coordinates", R.INVALID_COORDINATES_SQL),
    ("connector_units", R.CONNECTOR_UNITS_SQL),
    ("charging_price_by_operator", R.CHARGING_PRICE_BY_OPERATOR_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_matches(getattr(jobs, name)(spark, sf001), sql, sf001)


def test_prices_in_free_text(spark):
    # Invented cost texts.
    said = ["Free", " FREE\t", "$ 0.35 /kwh", "first hour free, then $0.4/kWh or $0.9/kWh", "$2/hour", None, "$.5/kWh", "$3 / KWH"]
    rows = [(7 if i % 2 else None, i, t) for i, t in enumerate(said)] + [(7, i, f"${i % 9 + 1}.25/kWh") for i in range(100, 3100)]
    found = {r.OperatorID: tuple(r)[1:] for r in reports.charging_price_by_operator(
        spark.createDataFrame(rows * 2, "OperatorID long, ID long, UsageCost string")).collect()}
    assert found[None] == (4, 2, 1, 0.35, 0.35, 0.35)
    assert found[7] == (3004, 3003, 1, 0.4, 5.25, 9.25)


def test_operators_without_connections_are_ranked(spark, sf001):
    newest = jobs.FeedTables(spark, sf001).newest_records.where("OperatorID IS NOT NULL").limit(400).checkpoint()
    kept = newest.select("OperatorID").distinct().orderBy("OperatorID").limit(6)
    few = newest.join(kept, "OperatorID", "left_semi").select(*newest.columns)
    bare = few.withColumn("Connections", F.lit(None).cast(dict(few.dtypes)["Connections"]))
    assert reports.top_operators_by_units(bare).count() == 6
