"""Reference SQL (DuckDB dialect) for the landing, bronze and silver steps.

These are independent statements of what the Spark jobs compute, written
against the four feed tables registered as views under their own names.
The test suite runs them in DuckDB and compares the results with the jobs'.
The ingest time is pinned to the chosen snapshot's modification time, as the
jobs pin it.
"""

LANDING_FOLDER = "/data/landing/charge_sites/"

# Snapshot files: directly in the landing folder, lower-case .json suffix.
SNAPSHOTS_CTE = f"""
snapshots AS (
  SELECT path, timezone('UTC', modification_time) AS modification_time, size_bytes
  FROM landing_files
  WHERE starts_with(path, '{LANDING_FOLDER}')
    AND position('/' IN substr(path, {len(LANDING_FOLDER) + 1})) = 0
    AND suffix(path, '.json')
),
latest AS (
  SELECT path, modification_time FROM snapshots
  ORDER BY modification_time DESC, path DESC LIMIT 1
)"""

# A feed time is exactly yyyy-MM-ddTHH:mm:ssZ with a valid date and time.
FEED_TIME_SQL = ("CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z') "
                 "THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%SZ') END")

BRONZE_CTE = SNAPSHOTS_CTE + f""",
bronze AS (
  SELECT r.* EXCLUDE (source_file, DateCreated),
         {FEED_TIME_SQL.format(c='r.DateCreated')} AS created_timestamp,
         r.source_file AS storage_path, 'OCM_API' AS source_name,
         l.modification_time AS ingest_timestamp
  FROM poi_records r JOIN latest l ON r.source_file = l.path
)"""

ZONES_CTE = """
zone_rings AS (
  SELECT polygon_id, zone, unnest(rings) AS ring FROM time_zones
),
zone_points AS (
  SELECT polygon_id, zone, ring, len(ring) AS n, unnest(generate_series(1, len(ring))) AS i
  FROM zone_rings WHERE len(ring) >= 3
),
zone_edges AS (
  SELECT polygon_id, zone, ring[i].x AS x1, ring[i].y AS y1,
         ring[(i % n) + 1].x AS x2, ring[(i % n) + 1].y AS y2
  FROM zone_points
),
oriented_edges AS (
  SELECT polygon_id, zone,
         CASE WHEN y1 < y2 THEN x1 ELSE x2 END AS xa, least(y1, y2) AS ya,
         CASE WHEN y1 < y2 THEN x2 ELSE x1 END AS xb, greatest(y1, y2) AS yb
  FROM zone_edges WHERE y1 <> y2
)"""


def zone_lookup_cte(points_sql: str) -> str:
    """CTEs ``zone_pts`` and ``point_zone(lat, lon, timezone)`` over a point query."""
    return ZONES_CTE + f""",
zone_pts AS ({points_sql}),
zone_hits AS (
  SELECT p.lat, p.lon, e.polygon_id, e.zone, count(*) AS crossings
  FROM zone_pts p JOIN oriented_edges e
    ON e.ya <= p.lat AND p.lat < e.yb
   AND p.lon < e.xa + (p.lat - e.ya) * (e.xb - e.xa) / (e.yb - e.ya)
  GROUP BY ALL
),
point_zone AS (
  SELECT p.lat, p.lon, min(h.zone) FILTER (WHERE h.crossings % 2 = 1) AS timezone
  FROM zone_pts p LEFT JOIN zone_hits h ON p.lat = h.lat AND p.lon = h.lon
  GROUP BY p.lat, p.lon
)"""


LOCATION_CTE = BRONZE_CTE + "," + zone_lookup_cte(
    "SELECT DISTINCT AddressInfo.Latitude AS lat, AddressInfo.Longitude AS lon FROM bronze "
    "WHERE AddressInfo.Latitude IS NOT NULL AND AddressInfo.Longitude IS NOT NULL") + f""",
location AS (
  SELECT TRY_CAST(b.ID AS INTEGER) AS location_id, b.UUID AS operator_location_id,
         CAST(b.ID AS VARCHAR) AS source_location_id, 'PUBLIC' AS location_type,
         NULL::VARCHAR AS location_sub_type, NULL::VARCHAR AS name,
         b.AddressInfo.Country.ISOCode AS country_code,
         concat_ws(' ', b.AddressInfo.AddressLine1, b.AddressInfo.AddressLine2) AS address,
         b.AddressInfo.Town AS city, b.AddressInfo.StateOrProvince AS county,
         b.AddressInfo.Postcode AS postal_code,
         b.AddressInfo.Latitude AS latitude, b.AddressInfo.Longitude AS longitude,
         z.timezone, 'active' AS status,
         b.OperatorInfo.Title AS operator, b.OperatorInfo.Title AS owning_company,
         'bronze_poi' AS source, b.created_timestamp AS created,
         b.ingest_timestamp AS modified, b.ingest_timestamp AS processed,
         CASE WHEN {FEED_TIME_SQL.format(c='b.DatePlanned')} IS NOT NULL
              THEN CAST(substr(b.DatePlanned, 1, 10) AS DATE) END AS commissioned,
         NULL::DATE AS decommissioned
  FROM bronze b LEFT JOIN point_zone z
    ON b.AddressInfo.Latitude = z.lat AND b.AddressInfo.Longitude = z.lon
)"""

EVSE_CTE = LOCATION_CTE + """,
bronze_connections AS (
  SELECT TRY_CAST(ID AS INTEGER) AS site_id, UUID AS chargepoint_id, unnest(Connections) AS c
  FROM bronze
),
evse AS (
  SELECT TRY_CAST(bc.c.ID AS INTEGER) AS evse_id, l.location_id, l.source,
         CAST(bc.c.ID AS VARCHAR) AS source_evse_id, NULL::VARCHAR AS operator_evse_id,
         NULL::VARCHAR AS ocpi_evse_id, bc.chargepoint_id, NULL::VARCHAR AS manufacturer,
         NULL::VARCHAR AS model, l.latitude, l.longitude, l.created, l.modified, l.processed,
         l.commissioned, l.decommissioned
  FROM bronze_connections bc LEFT JOIN location l ON bc.site_id = l.location_id
)"""

CONNECTOR_CTE = EVSE_CTE + """,
units AS (
  SELECT c, unnest(generate_series(1, greatest(coalesce(c.Quantity, 1), 0))) AS ordinal
  FROM bronze_connections
),
unit_rows AS (
  SELECT c.ID AS connection_id,
         TRY_CAST(CAST(c.ID AS VARCHAR) || CAST(ordinal AS VARCHAR) AS INTEGER) AS connector_id,
         TRY_CAST(c.ID AS INTEGER) AS evse_id,
         c.ConnectionType.FormalName AS source_connector_id,
         CAST(c.ConnectionTypeID AS VARCHAR) AS ocpi_connector_id,
         c.ConnectionType.Title AS connector_type,
         CASE WHEN c.CurrentTypeID = 20 THEN 3 ELSE 1 END AS phase,
         TRY_CAST(trunc(c.Voltage) AS INTEGER) AS voltage,
         TRY_CAST(trunc(c.Amps) AS INTEGER) AS amperage,
         TRY_CAST(CAST(c.PowerKW AS VARCHAR) AS DECIMAL(7, 2)) AS power_kw
  FROM units
),
power_types AS (
  SELECT c.ID AS type_id, regexp_replace(c.CurrentType.Title, 'AC \\(.*\\)', 'AC', 'g') AS power_type
  FROM bronze_connections
),
connector AS (
  SELECT u.connector_id, u.evse_id, e.source, u.source_connector_id,
         NULL::VARCHAR AS operator_connector_id, u.ocpi_connector_id, u.connector_type,
         t.power_type, u.phase, u.voltage, u.amperage, u.power_kw,
         e.created, e.modified, e.processed
  FROM unit_rows u
  LEFT JOIN power_types t ON u.connection_id = t.type_id
  LEFT JOIN evse e ON u.evse_id = e.evse_id
)"""

LIST_LANDING_SNAPSHOTS_SQL = "WITH " + SNAPSHOTS_CTE + "\nSELECT path, modification_time, size_bytes FROM snapshots"
LATEST_LANDING_SNAPSHOT_SQL = "WITH " + SNAPSHOTS_CTE + "\nSELECT path, modification_time FROM latest"
BRONZE_SORTED_BY_ID_SQL = ("WITH " + BRONZE_CTE +
                           "\nSELECT ID, UUID, OperatorID, created_timestamp, DatePlanned FROM bronze "
                           "ORDER BY ID ASC NULLS FIRST")
SILVER_LOCATION_SQL = "WITH " + LOCATION_CTE + "\nSELECT * FROM location"
SILVER_EVSE_SQL = "WITH " + EVSE_CTE + "\nSELECT * FROM evse"
SILVER_CONNECTOR_SQL = "WITH " + CONNECTOR_CTE + "\nSELECT * FROM connector"
ASSIGN_TIMEZONE_SQL = "WITH " + zone_lookup_cte(
    "SELECT DISTINCT AddressInfo.Latitude AS lat, AddressInfo.Longitude AS lon FROM poi_records "
    "WHERE AddressInfo.Latitude IS NOT NULL AND AddressInfo.Longitude IS NOT NULL") + \
    "\nSELECT lat AS latitude, lon AS longitude, timezone FROM point_zone"
